"""A quality classifier that weighs the passages of a text by attention.

Labels mark whole documents, but often only some passages make a document bad.
Every passage of a hundred words is encoded by its words, each with learned weights
that words of one hash share, and by statistics of its characters. A gated attention
layer learns, from the document labels alone, how much each passage counts; the
weighted mean of the encoded passages is then scored.

The classifier is fitted on a bounded sample of labelled documents and scores
every document in one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareframe.llm.words import hash_words, split_words

PASSAGE_WORDS = 100
#: Hashes that words are told apart by.
WORD_HASHES = 256
#: Labelled documents that the classifier is fitted on, at most.
MAX_TRAINING_DOCUMENTS = 3000
HIDDEN, STEPS, LEARNING_RATE, DECAY = 12, 200, 0.05, 1e-4

_KIND = np.full(256, 5, np.uint8)
_KIND[[b for b in range(33, 127) if not chr(b).isalnum()]] = 0
_KIND[list(b"#*$%&|<>=_~^\\{}[]@")] = 1
_KIND[list(b"0123456789")] = 2
_KIND[ord("A") : ord("Z") + 1] = 3
_KIND[128:] = 4


def encode_passages(text: str | None) -> np.ndarray:
    """One row for each passage: ten statistics, then the share of words with each hash, as a root.

    A text without words is one passage of its own kind. Words count without regard to A-Z's case.
    """
    words, rows = split_words(text), []
    for at in range(0, len(words), PASSAGE_WORDS):
        part = words[at : at + PASSAGE_WORDS]
        joined = b"".join(part)
        shares = np.sqrt(np.bincount(_KIND[np.frombuffer(joined, np.uint8)], minlength=6)[:5] / len(joined))
        same = sum(a == b for a, b in zip(part, part[1:], strict=False)) / len(part)
        rows.append([*shares, np.log(len(joined) / len(part)), len(set(part)) / len(part), same, np.log(len(part)), 0.0])
    if not words:
        return np.array([[0.0] * 9 + [1.0] + [0.0] * WORD_HASHES], np.float32)
    hashes = (hash_words([w.lower() for w in words]) % np.uint64(WORD_HASHES)).astype(np.int64)
    passage = np.arange(len(words)) // PASSAGE_WORDS
    counts = np.bincount(passage * WORD_HASHES + hashes, minlength=len(rows) * WORD_HASHES).reshape(len(rows), -1)
    return np.hstack([rows, np.sqrt(counts / np.bincount(passage)[:, None])]).astype(np.float32)


@dataclass
class Classifier:
    """Gated attention over passages; ``weights`` are the layers in order."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def level(self, passages: np.ndarray) -> np.ndarray:
        """Encoded passages with every column brought to the same range."""
        return np.clip((passages - self.centre) / self.scale, -6, 6)

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the documents whose levelled passages begin at the rows ``first``, with all that leads to them."""
        encode, shift, attend, gate, rate, out, bias = self.weights
        hidden = np.tanh(x @ encode + shift)
        towards, open_ = np.tanh(hidden @ attend), 1 / (1 + np.exp(-hidden @ gate))
        raw = (towards * open_) @ rate
        doc = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        powers = np.exp(raw - np.maximum.reduceat(raw, first)[doc])
        share = powers / np.add.reduceat(powers, first)[doc]
        mean = np.add.reduceat(hidden * share[:, None], first)
        score = 1 / (1 + np.exp(-np.clip(mean @ out + bias[0], -30, 30)))
        return {"x": x, "hidden": hidden, "towards": towards, "open": open_, "share": share, "doc": doc, "mean": mean, "score": score}

    def gradients(self, f: dict[str, np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, for each layer."""
        _, _, attend, gate, rate, out, _ = self.weights
        error = (f["score"] - labels) / len(labels)
        doc, share, hidden = f["doc"], f["share"], f["hidden"]
        to_mean = np.outer(error, out)[doc]
        raw = share * ((hidden - f["mean"][doc]) * to_mean).sum(axis=1)
        towards = np.outer(raw, rate) * f["open"] * (1 - f["towards"] ** 2)
        open_ = np.outer(raw, rate) * f["towards"] * f["open"] * (1 - f["open"])
        back = (to_mean * share[:, None] + towards @ attend.T + open_ @ gate.T) * (1 - hidden**2)
        return [
            f["x"].T @ back,
            back.sum(axis=0),
            hidden.T @ towards,
            hidden.T @ open_,
            (f["towards"] * f["open"]).T @ raw,
            f["mean"].T @ error,
            np.array([error.sum()]),
        ]


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 5) -> Classifier:
    """Fit the classifier to documents given as passages; without documents it scores all 0.5."""
    size, random = encode_passages("").shape[1], np.random.default_rng(seed)
    shapes = [(size, HIDDEN), (HIDDEN,), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
    if not bags:
        return Classifier(np.zeros(size), np.ones(size), [np.zeros(s) for s in shapes])
    passages = np.concatenate(bags)
    first = np.cumsum([0, *(len(b) for b in bags[:-1])])
    model = Classifier(passages.mean(axis=0), passages.std(axis=0) + np.float32(0.02), [random.normal(0, 0.3, s).astype(np.float32) for s in shapes])
    x = model.level(passages)
    speed, spread = [np.zeros(s, np.float32) for s in shapes], [np.zeros(s, np.float32) for s in shapes]
    for step in range(1, STEPS + 1):
        for i, slope in enumerate(model.gradients(model.forward(x, first), labels)):
            slope = slope + DECAY * model.weights[i]
            speed[i] = 0.9 * speed[i] + 0.1 * slope
            spread[i] = 0.99 * spread[i] + 0.01 * slope**2
            model.weights[i] = model.weights[i] - LEARNING_RATE * (speed[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-8)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a third of them, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [encode_passages(t.as_py()).tobytes() for t in batch.column("text")]
        yield batch.drop_columns(["text"]).append_column("passages", pa.array(packed, pa.binary()))


def train(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_DOCUMENTS) -> Classifier:
    """Fit on at most ``most`` labelled documents, spread over all that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); other values and nulls are left out.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = rows.mapInArrow(_encode, "doc_id long, quality int, passages binary").collect()
    found.sort(key=lambda r: (r["doc_id"], r["quality"], bytes(r["passages"])))
    bags = [np.frombuffer(r["passages"], np.float32).reshape(-1, encode_passages("").shape[1]) for r in found]
    return fit(bags, np.array([r["quality"] for r in found], np.float32))


def score_documents(docs: DataFrame, model: Classifier) -> DataFrame:
    """Every column of ``docs`` and ``score``: near 1 for texts like those labelled 1.

    Null and empty texts get the score of a text without words. Repeated rows score alike; an
    empty table gives an empty result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = batch.column("row").field("text")
                bags = [encode_passages(t.as_py()) for t in texts]
                first = np.cumsum([0, *(len(b) for b in bags[:-1])])
                yield batch.append_column("score", pa.array(model.forward(model.level(np.concatenate(bags)), first)["score"].astype(float)))

    rows = docs.drop("score").select(F.struct("*").alias("row"))
    schema = T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(score, schema).select("row.*", "score")


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document under ``root``."""
    docs, labels = (spark.read.parquet(f"{root.rstrip('/')}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_documents(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
