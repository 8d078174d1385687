"""Byte-level BPE over a table of distinct words.

A tokenizer splits a text into words and merges each word's bytes by itself, so
equal words always get the same ids. Texts are therefore taken apart in blocks:
a block keeps its distinct words once, and its texts as numbers of these words.
Equal words of a section, some thirty blocks, meet in one group; each distinct one is
encoded once, and its ids go back to the places that it came from. The number of sections
follows the corpus, so that even the most common word meets a bounded number of blocks.
Decoding looks every id up in the vocabulary's table of byte pieces.

The vocabulary has a fixed size and travels with the tasks; the words of the
corpus are only ever shuffled. A block is named by a hash of its content, so a
task that runs again produces the same block.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE splits a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters of text in a block, if no single text is longer.
BLOCK_CHARS = 8_000_000
#: Bytes of text whose words are encoded together, about.
SECTION_BYTES = 256_000_000
#: Groups that the distinct words of a section are dealt to; a task encodes one at a time.
WORD_GROUPS = 64
#: Bytes of ids that are decoded at a time, if no single text has more.
DECODED_BYTES = 1_000_000


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's content; by default ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = json.load(file)
    content.update(truncation=None, padding=None)
    return json.dumps(content)


def special_tokens(vocabulary: str) -> list[str]:
    """Strings that are tokens by themselves wherever they occur, longest first."""
    return sorted((t["content"] for t in json.loads(vocabulary)["added_tokens"]), key=lambda t: (-len(t), t))


def word_splitter(specials: list[str]) -> Callable[[str], list[str]]:
    """A function that splits texts into words, with each special token as a word of its own."""
    if not specials:
        return WORD.findall
    apart = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")")

    def split(text: str) -> list[str]:
        if not any(s in text for s in specials):
            return WORD.findall(text)
        return [w for i, part in enumerate(apart.split(text)) for w in ([part] if i % 2 else WORD.findall(part))]

    return split


@functools.lru_cache(maxsize=1)
def byte_pieces(vocabulary: str) -> list[bytes]:
    """The bytes of every id: the vocabulary writes each byte as a printable character."""
    content = json.loads(vocabulary)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    added = {t["id"]: t["content"].encode() for t in content["added_tokens"]}
    words = content["model"]["vocab"]
    pieces = [b""] * (max([*words.values(), *added]) + 1)
    for word, i in words.items():
        pieces[i] = bytes(byte_of[c] for c in word)
    for i, text in added.items():
        pieces[i] = text
    return pieces


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list, list[str | None]]]:
    """Documents in blocks of bounded text, each named by its content."""
    ids, texts, size, name = [], [], 0, xxhash.xxh3_64()

    for batch in batches:
        for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = value.as_py() or ""
            if ids and size + len(text) > BLOCK_CHARS:
                yield name.intdigest() >> 1, ids, texts
                ids, texts, size, name = [], [], 0, xxhash.xxh3_64()
            ids.append(doc)
            texts.append(text)
            size += len(text)
            name.update(f"{doc} {len(text)} ")
            name.update(text)
    if ids:
        yield name.intdigest() >> 1, ids, texts
    # The process stays for later tasks; memory that Arrow keeps for itself goes back to the system.
    del ids, texts
    pa.default_memory_pool().release_unused()


def _number_words(texts: list[str], split: Callable[[str], list[str]]) -> tuple[dict[str, int], list[np.ndarray]]:
    """The distinct words by order of appearance, and each text as numbers of them."""
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__  # a new word gets the next number
    places = []
    for text in texts:
        words = split(text)
        places.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
    numbers.default_factory = None  # it refers back to the table, which would outlive its block
    return numbers, places


def _pack(**columns: pa.Array) -> bytes:
    """Columns of equal length as one compressed value."""
    batch, sink = pa.record_batch(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(value: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(value).read_next_batch()


def _words(specials: list[str], n_sections: int):
    """Each block's distinct words, dealt by hash to groups that all blocks of a section share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = word_splitter(specials)
        for block, _, texts in _blocks(batches):
            # In order of appearance, which is how the texts number them.
            words = pa.array(dict.fromkeys(w for text in texts for w in split(text)), pa.string())
            group = np.fromiter((xxhash.xxh3_64_intdigest(w) % WORD_GROUPS for w in words.to_pylist()), np.int32, len(words))
            order = np.argsort(group, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []:
                packed = _pack(word=words.take(pa.array(part)), number=pa.array(part.astype(np.uint32)))
                columns = [pa.array([block % n_sections], pa.int64()), pa.array([int(group[part[0]])], pa.int32()), pa.array([block], pa.int64()), pa.array([packed], pa.binary())]
                yield pa.record_batch(columns, ["section", "part", "block", "words"])

    return run


def _texts(specials: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = word_splitter(specials)
        for block, ids, texts in _blocks(batches):
            numbers, places = _number_words(texts, split)
            packed = np.concatenate(places)
            # The bytes of all numbers by significance compress far better than number by number.
            planes = packed.view(np.uint8).reshape(-1, 4).T.tobytes()
            columns = [
                pa.array([block], pa.int64()),
                pa.array([len(numbers)], pa.int32()),
                pa.array([ids], pa.list_(pa.int64())),
                pa.array([[len(p) for p in places]], pa.list_(pa.int64())),
                pa.array([pa.compress(planes, "zstd", asbytes=True)], pa.binary()),
            ]
            yield pa.record_batch(columns, ["block", "n_distinct", "ids", "sizes", "places"])

    return run


@functools.lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(vocabulary)


def _gather(flat: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that begin at ``begin``, one after another."""
    return flat[np.repeat(begin - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


def _encode(vocabulary: str):
    """One group of a section's words: each distinct one is encoded once, and its ids go to all its blocks."""

    def run(rows: pa.Table) -> pa.Table:
        packs = [_unpack(w) for w in rows.column("words").to_pylist()]
        words = pa.concat_arrays([p.column("word") for p in packs]).dictionary_encode()
        flat, sizes = [], []
        for at in range(0, len(words.dictionary), 10_000):
            for encoded in _tokenizer(vocabulary).encode_batch(words.dictionary[at : at + 10_000].to_pylist(), add_special_tokens=False):
                flat += encoded.ids
                sizes.append(len(encoded.ids))
        ids, size = np.array(flat, np.uint32), np.array(sizes, np.int64)
        begin, which, out, at = np.cumsum(size) - size, words.indices.to_numpy(), [], 0
        for pack in packs:
            own = which[at : at + len(pack)]
            at += len(pack)
            # One value holds the words' numbers, the next one their ids.
            out.append([_pack(number=pack.column("number"), size=pa.array(size[own].astype(np.uint32))), _pack(id=pa.array(_gather(ids, begin[own], size[own])))])
        return pa.table({"block": rows.column("block"), "ids": pa.array(out, pa.list_(pa.binary()))})

    return run


def _join_back(texts: pa.Table, words: pa.Table) -> pa.Table:
    """The ids of one block's texts: every word number is replaced by the word's ids."""
    n_words = max(texts.column("n_distinct").to_pylist(), default=0)
    size_of, begin_of, flat, at = np.full(n_words, -1), np.zeros(n_words, np.int64), [np.empty(0, np.uint32)], 0
    for packed, ids in words.column("ids").to_pylist():
        part = _unpack(packed)
        number, size = part.column("number").to_numpy(), part.column("size").to_numpy().astype(np.int64)
        size_of[number], begin_of[number] = size, at + np.cumsum(size) - size
        flat.append(_unpack(ids).column("id").to_numpy())
        at += len(flat[-1])
    if (size_of < 0).any():
        raise ValueError("a block's words are incomplete")
    every, docs, out = np.concatenate(flat), [], []
    for row in texts.to_pylist():
        n = sum(row["sizes"])
        planes = np.frombuffer(pa.decompress(row["places"], 4 * n, "zstd", asbytes=True), np.uint8)
        places, begin = planes.reshape(4, -1).T.copy().view(np.uint32).ravel(), 0
        for doc, length in zip(row["ids"], row["sizes"], strict=True):
            own = places[begin : begin + length]
            begin += length
            docs.append(doc)
            out.append(_gather(every, begin_of[own], size_of[own]).tobytes())
    return pa.table({"doc_id": pa.array(docs, pa.int64()), "ids": pa.array(out, pa.binary())})


def encode_texts(docs: DataFrame, vocabulary: str, finish: Callable[[pa.Table], pa.Table] | None = None, schema: str = "doc_id long, ids binary") -> DataFrame:
    """``doc_id`` and ``ids``, packed as 32-bit numbers, for every row of ``doc_id, text``.

    The ids are those that the tokenizers library gives for the whole text without adding special
    tokens. Null and empty texts have no ids. Repeated rows give repeated results, an empty table
    an empty one; other columns are ignored. ``finish`` turns the rows of each block into those of
    ``schema`` where they are made, which saves a second Python process for every task.
    """
    specials, rows = special_tokens(vocabulary), docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    words = rows.mapInArrow(_words(specials, 1 + size // SECTION_BYTES), "section long, part int, block long, words binary")
    ids = words.groupBy("section", "part").applyInArrow(_encode(vocabulary), "block long, ids array<binary>")
    texts = rows.mapInArrow(_texts(specials), "block long, n_distinct int, ids array<long>, sizes array<long>, places binary")

    def join_back(texts: pa.Table, words: pa.Table) -> pa.Table:
        joined = _join_back(texts, words)
        return finish(joined) if finish else joined

    return texts.groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(join_back, schema)


def decode_ids(ids: bytes, pieces: list[bytes]) -> str:
    """The text of packed ids; bytes that are not UTF-8 become replacement characters."""
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids, np.uint32).tolist())).decode("utf-8", "replace")


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in turn, a bounded number of bytes at a time: decoded texts take several times the memory."""
    if len(batch):
        ends = np.cumsum(pc.binary_length(batch.column("ids")).to_numpy(zero_copy_only=False).astype(np.int64))
        bounds = [0, *(np.flatnonzero(np.diff(ends // DECODED_BYTES)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in itertools.pairwise(bounds))


def _decode(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = byte_pieces(vocabulary)
        for batch in batches:
            for part in _slices(batch):
                ids = part.column("ids").to_pylist()
                sizes, texts = [len(i) // 4 for i in ids], [decode_ids(i, pieces) for i in ids]
                yield pa.record_batch([part.column("doc_id"), pa.array(sizes, pa.int64()), part.column("ids"), pa.array(texts, pa.string())], ["doc_id", "n_tokens", "ids", "text"])

    return run


DECODED = "doc_id long, n_tokens long, ids binary, text string"


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` and the ``text`` that the ids decode to."""
    return encoded.select("doc_id", "ids").mapInArrow(_decode(vocabulary), DECODED)


def decode_rows(rows: pa.Table, vocabulary: str) -> pa.Table:
    """What ``decode_texts`` gives, for one block's rows: with it, ``encode_texts`` decodes ids where it makes them."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("text", pa.string())])
    return pa.Table.from_batches(_decode(vocabulary)(rows.to_batches()), schema)


DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _digest(rows: pa.Table, vocabulary: str) -> pa.Table:
    pieces = byte_pieces(vocabulary)
    names, sizes, listed, decoded = list(map(str, range(len(pieces)))), [], [], []
    for value in rows.column("ids"):
        ids = value.as_py()
        sizes.append(len(ids) // 4)
        listed.append(hashlib.sha256(",".join(map(names.__getitem__, np.frombuffer(ids, np.uint32).tolist())).encode()).hexdigest())
        decoded.append(hashlib.sha256(decode_ids(ids, pieces).encode()).hexdigest())
    columns = [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(listed, pa.string()), pa.array(decoded, pa.string())]
    return pa.table(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def digest_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens`` and digests of each text's ids and of the text that they decode to."""
    return encode_texts(docs, vocabulary, lambda rows: _digest(rows, vocabulary), DIGESTS)


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document under ``root``."""
    vocabulary = read_vocabulary()
    return digest_tokens(spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"), vocabulary)
