"""Groups of near-identical documents, found with b-bit MinHash.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. The steps:

1. Each text becomes 128 minima of hashed shingles. Groups of four minima are
   its band keys; the lowest four bits of each minimum are packed into a
   64-byte signature. Texts with equal word sequences continue as one.
2. Documents that share a band key are connected into candidate groups. A pair
   at the threshold shares none of the 32 keys with a probability of 5e-6.
3. Within a candidate group, counting equal bits of two signatures estimates
   the similarity, corrected for bits that agree by chance. Pairs that can
   reach the threshold are confirmed on their full shingle sets. Pairs that are
   already connected are not compared again.
4. The confirmed links are joined into components.

A candidate group of any size is compared in blocks, so no task holds more than
two blocks of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.llm.components import connected_components
from fareframe.llm.stored import store
from fareframe.llm.words import hash_words, split_words, window_hashes

SHINGLE = 5
SIMILARITY_PERCENT = 75
HASHES, BAND_ROWS, BITS = 128, 4, 4
#: Shingles in one block of a candidate group.
BLOCK_SHINGLES = 1_000_000
#: How far below the threshold an estimate may lie for the pair to be confirmed: five standard errors.
ESTIMATE_SLACK = 0.2

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 1 << 63, (HASHES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 1 << 63, (HASHES, 1), np.uint64)
_LOW = np.uint64(0x1111111111111111)


def shingles(words: list[bytes]) -> np.ndarray:
    """The sorted distinct hashes of five-word shingles; a shorter text is one shingle."""
    hashes = hash_words(words)
    return np.unique(window_hashes(hashes, min(SHINGLE, len(hashes)))) if words else hashes


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of the 128 hash functions over a non-empty set."""
    out = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        np.minimum(out, (_FACTORS * hashes[at : at + 4096] + _SHIFTS).min(axis=1), out=out)
    return out


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One key for each group of four minima; keys of different groups differ."""
    rows = lowest.reshape(-1, BAND_ROWS)
    keys = np.arange(len(rows), dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + (rows[:, i] ^ (rows[:, i] >> np.uint64(29)))
    return keys.view(np.int64)


def pack_signature(lowest: np.ndarray) -> np.ndarray:
    """The lowest four bits of all minima, sixteen to a 64-bit number."""
    low = (lowest & np.uint64(15)).reshape(-1, 16)
    return np.bitwise_or.reduce(low << (np.arange(16, dtype=np.uint64) * np.uint64(BITS)), axis=1)


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarities of one signature to others, corrected for minima whose low bits agree by chance."""
    differ = one ^ others
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    share = 1 - np.bitwise_count(differ & _LOW).sum(axis=1) / HASHES
    chance = 2.0**-BITS
    return (share - chance) / (1 - chance)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sizes, keys, bands, signatures = batch.column(1), [], [], [], []
        for text in texts:
            words = split_words((text.as_py() or "").translate(_LOWER))
            found = shingles(words)
            sizes.append(len(found))
            lowest = minima(found) if words else None
            keys.append(xxhash.xxh3_128_digest(b" ".join(words)) if words else None)
            bands.append(band_keys(lowest) if words else None)
            signatures.append(pack_signature(lowest).tobytes() if words else None)
        yield pa.record_batch(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "text_key", "bands", "signature"],
        )


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(split_words(t.as_py().translate(_LOWER))).tobytes() for t in batch.column("text")]
        yield batch.drop_columns(["text"]).append_column("shingles", pa.array(sets, pa.binary()))


def link_documents(ids: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Enough confirmed links among the documents to connect all that are linked in any way."""
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    present, label, links = np.zeros(len(distinct), bool), np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        open_pairs = i + 1 + np.flatnonzero(label[i + 1 :] != label[i])
        if not len(open_pairs):
            continue
        near = estimate(signatures[i], signatures[open_pairs]) >= SIMILARITY_PERCENT / 100 - ESTIMATE_SLACK
        near &= 100 * np.minimum(sizes[open_pairs], sizes[i]) >= SIMILARITY_PERCENT * np.maximum(sizes[open_pairs], sizes[i])
        others = open_pairs[near]
        if not len(others):
            continue
        own = codes[ends[i] - sizes[i] : ends[i]]
        present[own] = True
        hits = present[np.concatenate([codes[ends[j] - sizes[j] : ends[j]] for j in others])]
        common = np.add.reduceat(hits, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        present[own] = False
        for j in others[100 * common >= SIMILARITY_PERCENT * (sizes[others] + sizes[i] - common)]:
            if label[j] != label[i]:
                links.append((int(ids[j]), int(ids[i])))
                label[label == label[j]] = label[i]
    return links


def _link_cell(rows: pd.DataFrame) -> pd.DataFrame:
    links: list[tuple[int, int]] = []
    for _, group in rows.groupby("candidate", sort=False):
        if len(group) > 1:
            signatures = np.frombuffer(b"".join(group["signature"]), np.uint64).reshape(len(group), -1)
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
            links += link_documents(group["doc_id"].to_numpy(), signatures, sets)
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _candidate_groups(texts: DataFrame) -> DataFrame:
    """``id, component`` of documents that share a band key, directly or through others."""
    banded = texts.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return connected_components(banded.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``doc_id, text``.

    ``component_id`` is the smallest document that links lead to, the document itself included;
    ``kept`` marks that document. Null texts and texts without words have no shingles and no links.
    Only A-Z is lower-cased. Rows that repeat a document id share its component. An empty table
    gives an empty result; other columns are ignored.
    """
    signed = store(docs.select("doc_id", "text").mapInArrow(_sign, "doc_id long, n_shingles long, text_key binary, bands array<long>, signature binary"), "signatures")
    keyed = signed.where("text_key IS NOT NULL")
    firsts = keyed.groupBy("text_key").agg(F.min("doc_id").alias("first"))
    distinct = keyed.join(firsts.select(F.col("first").alias("doc_id"), "text_key"), ["doc_id", "text_key"], "left_semi")
    groups = _candidate_groups(distinct)

    members = store(
        distinct.select("doc_id", "n_shingles", "signature").join(groups.withColumnsRenamed({"id": "doc_id", "component": "candidate"}), "doc_id"),
        "candidates",
    )
    weights = members.groupBy("candidate").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"), F.sum("n_shingles").alias("weight"))
    # Small groups share a cell; a large one is spread over the pairs of its blocks.
    n_cells = (weights.agg(F.ceil(F.sum("weight") / BLOCK_SHINGLES)).first()[0] or 1) * 4
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    cells = (
        members.join(weights.drop("weight"), "candidate")
        .join(docs.select("doc_id", "text"), "doc_id")
        .select("doc_id", "candidate", "blocks", "signature", "text")
        .mapInArrow(_shingle_sets, "doc_id long, candidate long, blocks long, signature binary, shingles binary")
        .select("*", other)
        .withColumn("cell", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("candidate"), F.lit(n_cells)) - n_cells).otherwise(F.col("candidate")))
        .withColumns({"low": F.least(block, "other"), "high": F.greatest(block, "other")})
    )
    links = cells.groupBy("cell", "low", "high").applyInPandas(_link_cell, "a long, b long")
    linked = connected_components(links).withColumnsRenamed({"id": "first"})
    classes = firsts.join(linked, "first", "left").select("text_key", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(classes, "text_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def _name_rows(docs: DataFrame) -> DataFrame:
    """Add ``row_id``: the document's id where it names one text only, else a large number derived from id and text."""
    version = F.xxhash64("doc_id", "text")
    shared = store(
        docs.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min(version).alias("own"), F.max(version).alias("last"))
        .where("own <> last")
        .select(F.col("doc_id").alias("shared_id"), "own"),
        "shared-ids",
    )
    derived = F.shiftrightunsigned(version, 2) + F.lit(1 << 62)
    named = docs.select(F.struct("*").alias("row"), "doc_id", "text").join(shared, F.col("doc_id") == F.col("shared_id"), "left")
    row_id = F.when(F.col("doc_id").isNull() | (version != F.col("own")), derived).otherwise(F.col("doc_id"))
    return named.select("row", "text", row_id.alias("row_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: that with the smallest id.

    Rows without an id are documents of their own, which give way to those with one; so are
    different texts under one id. Of rows that repeat both id and text, one stays. Texts without
    words are linked with nothing. An empty table gives an empty result.
    """
    named = _name_rows(docs)
    found = find_near_duplicates(named.select(F.col("row_id").alias("doc_id"), "text"))
    # Most documents stay as they are, so only the others are listed: while Spark can broadcast that list, no text is shuffled.
    others = store(
        found.groupBy(F.col("doc_id").alias("row_id")).agg(F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1 OR NOT kept").drop("n"),
        "dropped-or-repeated",
    )
    single = named.join(others, "row_id", "left_anti").select("row.*")
    repeated = named.join(others.where("kept"), "row_id", "left_semi").groupBy("row_id").agg(F.first("row").alias("row"))
    return single.unionByName(repeated.select("row.*"))


def find_near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group the near duplicates among all documents under ``root``."""
    return find_near_duplicates(spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"))
