"""Removing passages that already stand in an earlier document, by a partitioned table of word windows.

Every run of thirteen words is a window, named by a 64-bit fingerprint. A longer
repeat is a chain of repeated windows, so no other lengths are compared. The
smallest document that holds a window owns it; in all other documents its words
are removed.

The windows are dealt by prefixes of variable length: short ones where few
windows begin alike, longer ones below common words, until each group of prefixes
fits into memory. Equal windows are reduced to those of one document before they
are shuffled, so a passage that a third of all documents share stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.llm.words import covered, hash_words, split_words, window_hashes

WINDOW = 13
#: Suffixes that one subtree group may hold.
GROUP_SUFFIXES = 2_000_000
#: Prefixes have at most this many words; each word counts by its first six hash bits.
PREFIX_WORDS, WORD_BITS = 3, 6
#: Words that one task handles at a time.
CHUNK_WORDS = 4_000_000


def prefix_codes(hashes: np.ndarray) -> np.ndarray:
    """For every suffix of at least thirteen words, the hash bits of its first words as one number."""
    n = max(0, len(hashes) - WINDOW + 1)
    code = np.zeros(n, np.int64)
    for i in range(PREFIX_WORDS):
        code = (code << WORD_BITS) | (hashes[i : i + n] >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    return code


def _count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << (PREFIX_WORDS * WORD_BITS), np.int64)
    for batch in batches:
        for text in batch.column(0):
            codes = prefix_codes(hash_words(split_words(text.as_py())))
            np.add.at(counts, codes, 1)
    codes = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(codes), pa.array(counts[codes])], ["code", "n"])


def group_prefixes(counts: np.ndarray, most: int = GROUP_SUFFIXES) -> np.ndarray:
    """The group of each longest prefix: the tree is descended until a prefix has few enough suffixes.

    Neighbouring prefixes share a group as long as they fit.
    """
    groups = np.zeros(len(counts), np.int32)
    state = [0, 0]  # group, suffixes in it

    def place(low: int, high: int) -> None:
        size = int(counts[low:high].sum())
        if size > most and high - low > 1:
            step = (high - low) >> WORD_BITS
            for at in range(low, high, step):
                place(at, at + step)
            return
        if state[1] and state[1] + size > most:
            state[:] = [state[0] + 1, 0]
        groups[low:high] = state[0]
        state[1] += size

    place(0, len(counts))
    return groups


def _suffixes(groups: np.ndarray):
    """Suffixes by group: packed fingerprints with their document and first word, and what is already known to repeat."""

    def pack(docs: list[int], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([max(0, len(h) - WINDOW + 1) for h in texts])
        if not sizes.sum():
            return
        paths = np.concatenate([window_hashes(h, WINDOW) for h in texts])
        owner = np.repeat(np.array(docs, np.int64), sizes)
        start = np.arange(len(paths)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        group = groups[np.concatenate([prefix_codes(h) for h in texts])]
        order = np.argsort(group, kind="stable")
        cuts = np.flatnonzero(np.diff(group[order])) + 1
        for part in np.split(order, cuts):
            first = first_owner(paths[part], owner[part])
            repeat = owner[part] > first
            rows = [part[~repeat], part[repeat]]
            columns = [pa.array([int(group[part[0]])], pa.int32()), pa.array([paths[rows[0]].tobytes()], pa.binary())]
            for row in rows:
                columns += [pa.array([x], pa.binary()) for x in pack_places(owner[row], start[row])]
            yield pa.record_batch(columns, ["part", "paths", "docs", "starts", "known_docs", "known_starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, texts, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                docs.append(doc)
                texts.append(hash_words(split_words(text.as_py())))
                held += len(texts[-1])
                if held >= CHUNK_WORDS:
                    yield from pack(docs, texts)
                    docs, texts, held = [], [], 0
        yield from pack(docs, texts)

    return run


def first_owner(paths: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each suffix, the smallest document below its node of thirteen words."""
    order = np.argsort(paths, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = paths[order][1:] != paths[order][:-1]
    node = np.cumsum(new) - 1
    out = np.empty(len(order), owner.dtype)
    if len(order):
        out[order] = np.minimum.reduceat(owner[order], np.flatnonzero(new))[node]
    return out


def pack_places(docs: np.ndarray, starts: np.ndarray) -> tuple[bytes, bytes]:
    """Documents in runs of equal ids, and word positions as 32-bit differences within a run, compressed."""
    cut = np.flatnonzero(np.diff(docs)) + 1
    first = np.concatenate([[0], cut]).astype(np.int64) if len(docs) else cut
    lengths = np.diff(np.append(first, len(docs)))
    steps = np.diff(starts, prepend=0)
    steps[first] = starts[first]
    runs = np.stack([docs[first], lengths]).tobytes()
    return pa.compress(runs, "zstd", asbytes=True) + len(runs).to_bytes(8, "little"), pa.compress(steps.astype(np.uint32).tobytes(), "zstd", asbytes=True)


def unpack_places(docs: bytes, starts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`pack_places`."""
    size = int.from_bytes(docs[-8:], "little")
    ids, lengths = np.frombuffer(pa.decompress(docs[:-8], size, "zstd", asbytes=True), np.int64).reshape(2, -1)
    n = int(lengths.sum())
    steps = np.frombuffer(pa.decompress(starts, 4 * n, "zstd", asbytes=True), np.uint32).astype(np.int64)
    total = np.cumsum(steps)
    first = np.cumsum(lengths) - lengths
    return np.repeat(ids, lengths), total - np.repeat(total[first] - steps[first], lengths)


def _repeats(n_parts: int):
    """Of one group of subtrees, where repeated passages start, packed for ``n_parts`` groups of documents."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        places = [unpack_places(r["docs"], r["starts"]) for r in rows]
        owner, start = (np.concatenate([p[i] for p in places]) for i in (0, 1))
        repeat = owner > first_owner(np.concatenate([np.frombuffer(r["paths"], np.uint64) for r in rows]), owner)
        known = [unpack_places(r["known_docs"], r["known_starts"]) for r in rows]
        owner = np.concatenate([owner[repeat], *(k[0] for k in known)])
        start = np.concatenate([start[repeat], *(k[1] for k in known)])
        mixed = owner.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        part = ((mixed >> np.uint64(32)) % np.uint64(n_parts)).astype(np.int32)
        order = np.lexsort((start, owner, part))
        cuts = np.flatnonzero(np.diff(part[order])) + 1
        found = [(int(part[rows[0]]), *pack_places(owner[rows], start[rows])) for rows in np.split(order, cuts) if len(rows)]
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.table({"part": pa.array(columns[0], pa.int32()), "docs": pa.array(columns[1], pa.binary()), "starts": pa.array(columns[2], pa.binary())})

    return run


def _runs(table: pa.Table) -> pa.Table:
    """For one group of documents, the first and last start of each unbroken run of repeats."""
    places = [unpack_places(r["docs"], r["starts"]) for r in table.to_pylist()]
    owner, start = (np.concatenate([p[i] for p in places]) for i in (0, 1))
    order = np.lexsort((start, owner))
    owner, start = owner[order], start[order]
    new_doc = np.diff(owner) != 0
    breaks = np.flatnonzero(new_doc | (np.diff(start) > 1))
    first, last = np.append(0, breaks + 1), np.append(breaks, len(owner) - 1)
    runs, docs = np.stack([start[first], start[last]], axis=1).astype(np.uint32), owner[first]
    cuts = np.flatnonzero(np.diff(docs)) + 1
    packed = [r.tobytes() for r in np.split(runs, cuts)]
    return pa.table({"doc_id": pa.array(docs[np.append(0, cuts)], pa.int64()), "runs": pa.array(packed, pa.binary())})


def find_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, runs``: for each document with repeated passages, the words at which they start.

    ``runs`` holds packed pairs of 32-bit word numbers: a repeat starts at every word from the
    first to the second of a pair.
    """
    texts = docs.select("text").where("text IS NOT NULL")
    tally = texts.mapInArrow(_count_prefixes, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    counts = np.zeros(1 << (PREFIX_WORDS * WORD_BITS), np.int64)
    for row in tally.toLocalIterator():
        counts[row["code"]] = row["n"]
    groups = group_prefixes(counts)
    suffixes = docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(
        _suffixes(groups), "part int, paths binary, docs binary, starts binary, known_docs binary, known_starts binary"
    )
    found = suffixes.groupBy("part").applyInArrow(_repeats(int(groups.max()) + 1), "part int, docs binary, starts binary")
    return found.groupBy("part").applyInArrow(_runs, "doc_id long, runs binary")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, runs in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
            words = split_words(text.as_py())
            gone = 0
            if runs:
                first, last = np.frombuffer(runs, np.uint32).astype(np.int64).reshape(-1, 2).T
                out = covered(first, last - first + WINDOW, len(words))
                gone = int(out.sum())
            sizes.append(len(words))
            removed.append(gone)
            kept.append(b" ".join([w for w, x in zip(words, out, strict=True) if not x] if gone else words))
        yield pa.record_batch(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``doc_id, text``.

    A run of thirteen words that also starts in a document with a smaller id is a repeat; every
    word in such a run is removed, and the others are joined by one space. Texts are compared as
    they come in, before any removal. Null texts have no words and become empty; texts under
    thirteen words stay whole; rows that repeat a document id do not count as each other's source;
    rows without an id are no source and stay whole.
    An empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select("doc_id", "text")
    marked = rows.join(find_repeats(docs).hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "runs")
    return marked.mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept binary").withColumn("text", F.col("kept").cast("string")).drop("kept")


def remove_repeats_from_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document under ``root``, with a digest of the remaining text."""
    kept = remove_repeated_passages(spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
