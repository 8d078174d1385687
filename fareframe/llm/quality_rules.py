"""Rejecting odd texts: fixed rules, then robust multivariate outliers.

The fixed rules drop texts that are too short or repeat themselves. The others
are compared with texts of the same language and source. Four shares describe a
text: word length, symbols, other punctuation and capitals, each transformed so
that its spread does not depend on its size. Their centre and covariance come
from the minimum-covariance-determinant estimate: the tightest three quarters of
the texts, so that junk does not widen the norm it is judged by. A text too far
from the centre, by Mahalanobis distance, is rejected. Shares of a short text vary
by chance: the variance that a text of its length has is added to the norm's.

A source may hold any share of the corpus. Its texts are dealt at random into
chunks of bounded size, the estimate is found in every chunk, and the tightest
three quarters of all chunks are summed into the source's estimate. The fewer texts
a source has, the more the estimate from all texts of its language counts, and for a
rare language that from all texts; one text more or less changes little.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.llm.stored import store
from fareframe.llm.words import covered, hash_words, split_words, window_hashes

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
#: Texts from which one chunk's estimate is made, and from how many texts on a source's or language's own estimate counts alone.
CHUNK_ROWS, FULL_NORM_ROWS = 4000, 200
#: Names the estimate from the texts of all languages.
ALL_TEXTS = "all"
#: Part of a chunk that supports its estimate.
SUPPORT = 0.75
#: Smallest spread of a transformed share that counts as usual.
LEAST_SPREAD = 0.03
#: Squared distance above which a text is an outlier: chance takes one normal text in 200,000 there (chi-squared, 4 dimensions).
MAX_DISTANCE = 30.0

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_KIND = np.zeros(256, np.uint8)
_KIND[[b for b in range(33, 127) if not chr(b).isalnum()]] = 1
_KIND[list(SYMBOLS.encode())] = 2
_KIND[ord("A") : ord("Z") + 1] = 3


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated runs of five words."""
    words = split_words(text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if line.strip(" \t\r\v\f"):
            repeated += line in seen
            seen.add(line)
    windows = window_hashes(hash_words(words), REPEAT_WINDOW)
    in_repeats = 0
    if len(windows):
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[which] > 1)
        in_repeats = int(covered(starts, REPEAT_WINDOW, len(words)).sum()) if len(starts) else 0
    blank = sum(text.count(c) for c in " \t\n\v\f\r")
    return len(words), len(text) - blank, sum(text.count(c) for c in SYMBOLS), repeated, in_repeats


def text_shape(text: str, n_words: int, word_chars: int) -> list[float]:
    """Word length and the shares of punctuation, symbols and capitals, transformed to an even spread."""
    if not n_words:
        return [0.0, 0.0, 0.0, 0.0]
    counts = np.bincount(_KIND[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=4)
    return [math.log(word_chars / n_words) / 2, *(math.sqrt(min(1.0, c / word_chars)) for c in counts[1:].tolist())]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for batch in batches:
        rows, shapes = [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            rows.append(text_statistics(text))
            shapes.append(text_shape(text, *rows[-1][:2]))
        out = batch.drop_columns(["text"])
        for name, column in zip(names, zip(*rows, strict=True) if rows else [[]] * 5, strict=True):
            out = out.append_column(name, pa.array(column, pa.int64()))
        yield out.append_column("shape", pa.array(shapes, pa.list_(pa.float64())))


def tightest(points: np.ndarray, starts: int = 8, seed: int = 1) -> np.ndarray:
    """The points that support the minimum-covariance-determinant estimate.

    From a robust start and some random ones, the centre and covariance of the closest points
    are computed again until they stay; the smallest determinant wins.
    """
    n, size = points.shape
    keep = math.ceil(SUPPORT * n)
    if n <= 2 * size:
        return np.arange(n)
    random, best = np.random.default_rng(seed), (math.inf, np.arange(n))
    middle = np.median(points, axis=0)
    scale = np.median(np.abs(points - middle), axis=0) + LEAST_SPREAD
    robust = np.argsort((((points - middle) / scale) ** 2).sum(axis=1), kind="stable")[:keep]
    for chosen in [robust, *(random.choice(n, size * 4, replace=n < size * 4) for _ in range(starts))]:
        for _ in range(40):
            centre, spread = points[chosen].mean(axis=0), np.cov(points[chosen].T) + np.eye(size) * LEAST_SPREAD**2
            away = points - centre
            nearest = np.argsort((away @ np.linalg.inv(spread) * away).sum(axis=1), kind="stable")[:keep]
            if len(nearest) == len(chosen) and np.array_equal(np.sort(nearest), np.sort(chosen)):
                break
            chosen = nearest
        determinant = np.linalg.det(np.cov(points[chosen].T) + np.eye(size) * LEAST_SPREAD**2)
        if determinant < best[0]:
            best = (determinant, chosen)
    return best[1]


def _chunk_sums(rows: pd.DataFrame) -> pd.DataFrame:
    points = np.array(rows.sort_values("doc_id")["shape"].tolist())
    chosen = points[tightest(points)]
    sums = np.concatenate([[len(chosen)], chosen.sum(axis=0), (chosen.T @ chosen).ravel()])
    return pd.DataFrame({"norm": [rows["norm"].iloc[0]] * len(sums), "at": range(len(sums)), "value": sums})


def _widening(size: int) -> float:
    """By how much the closest three quarters of normal points understate the covariance (even ``size``)."""

    def within(x: float, dims: int) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dims // 2))

    low, high = 0.0, 100.0
    for _ in range(60):
        low, high = ((low + high) / 2, high) if within((low + high) / 2, size) < SUPPORT else (low, (low + high) / 2)
    return SUPPORT / within(low, size + 2)


def _estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and covariance of each source: the weighted mean of its estimate, its language's and that of all texts."""
    for batch in batches:
        out = []
        for own, parts in zip(batch["own"], batch["parts"], strict=True):
            size = math.isqrt(len(parts[0]["sums"]) - 1)
            centre, spread, total = np.zeros(size), np.eye(size) * LEAST_SPREAD**2, sum(p["weight"] for p in parts)
            for part in parts:
                value, share = np.array([s["value"] for s in sorted(part["sums"], key=lambda s: s["at"])]), part["weight"] / total
                middle = value[1 : size + 1] / value[0]
                centre += share * middle
                spread += share * _widening(size) * (value[size + 1 :].reshape(size, size) / value[0] - np.outer(middle, middle))
            variances, axes = np.linalg.eigh(spread)
            out.append((own, centre.tolist(), axes.T.ravel().tolist(), variances.tolist()))
        yield pd.DataFrame(out, columns=["own", "centre", "axes", "variances"])


def _distance(size: int = 4) -> Column:
    """Squared distance along the norm's principal axes.

    The root of a share of n characters has a sampling variance of 1 / 4n, whatever the share,
    and so has half the logarithm of the mean word length, if lengths vary like counts.
    """
    chance = 1 / (4 * F.greatest("word_chars", F.lit(1)))
    away = [F.col("shape")[i] - F.col("centre")[i] for i in range(size)]
    along = [sum((away[j] * F.col("axes")[i * size + j] for j in range(size)), F.lit(0.0)) for i in range(size)]
    return sum((along[i] * along[i] / (F.col("variances")[i] + chance) for i in range(size)), F.lit(0.0))


def _norms_of_groups(described: DataFrame) -> DataFrame:
    """For each language and source (``own``), the ``norms`` that judge it with their ``weight``, and the ``supports``: norms that its texts help to estimate."""
    groups = described.groupBy("own", "wide").agg(F.count_if(~F.col("base_failed")).alias("n"))
    wides = groups.groupBy("wide").agg(F.sum("n").alias("n_wide"), F.min("n").alias("least"))
    whole = wides.agg(F.sum("n_wide").alias("n_all"), F.min("n_wide").alias("least_wide"))
    own, wide = (F.least(F.col(n) / FULL_NORM_ROWS, F.lit(1.0)) for n in ("n", "n_wide"))
    levels = (  # name, texts, weight, whether any source needs it
        ("own", "n", own, F.col("n") > 0),
        ("wide", "n_wide", (1 - own) * wide, F.col("least") < FULL_NORM_ROWS),
        ("all", "n_all", (1 - own) * (1 - wide), F.col("least_wide") < FULL_NORM_ROWS),
    )
    norms = F.array(*(F.when(weight > 0, F.struct(F.col(name).alias("norm"), weight.alias("weight"))) for name, _, weight, _ in levels))
    supports = F.array(*(F.when(needed, F.struct(F.col(name).alias("norm"), F.col(size).alias("n"))) for name, size, _, needed in levels))
    return (
        groups.join(wides, "wide")
        .crossJoin(whole)
        .withColumn("all", F.lit(ALL_TEXTS))
        .select("own", F.array_compact(norms).alias("norms"), F.array_compact(supports).alias("supports"))
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """The statistics, ``base_failed``, ``distance`` and ``kept`` for every row of ``doc_id, text, lang, source``.

    ``base_failed`` marks texts under ten words and those with over a fifth of their words in
    repeated runs of five words. ``distance`` is the squared Mahalanobis distance from texts of
    the same language and source; with few of them, all texts of the language count as well, and
    with few of those, all texts. It is null only where every text fails the base rules. Null
    texts are empty; a null language or source is a value of its own. An empty table gives an
    empty result; other columns are ignored.
    """
    own, wide = (F.to_json(F.struct(*names), {"ignoreNullFields": "false"}) for names in (("lang", "source"), ("lang",)))
    described = store(
        docs.select("doc_id", "text", own.alias("own"), wide.alias("wide"))
        .mapInArrow(_describe, f"doc_id long, own string, wide string, {STATISTICS}, shape array<double>")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))),
        "text-statistics",
    )
    groups = store(_norms_of_groups(described), "text-groups")
    usable = described.where("NOT base_failed").select("doc_id", "own", "shape").join(groups.select("own", "supports"), "own")
    chunks = usable.select("doc_id", "shape", F.inline("supports")).withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / CHUNK_ROWS)))
    # Dealt by chunk, too: after the join, all texts of a source could still lie in one partition.
    sums = chunks.drop("n").repartition("norm", "chunk").groupBy("norm", "chunk").applyInPandas(_chunk_sums, "norm string, at int, value double")
    pooled = sums.groupBy("norm", "at").agg(F.sum("value").alias("value")).groupBy("norm").agg(F.collect_list(F.struct("at", "value")).alias("sums"))
    # At most three for each source: its own, its language's and that of all texts.
    parts = groups.select("own", F.inline("norms")).join(pooled, "norm").groupBy("own").agg(F.collect_list(F.struct("weight", "sums")).alias("parts"))
    norms = store(parts.mapInPandas(_estimates, "own string, centre array<double>, axes array<double>, variances array<double>"), "text-norms")
    return (
        described.join(norms, "own", "left")
        .withColumn("distance", _distance())
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
    )


def judge_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document under ``root``."""
    return judge_quality(spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"))
