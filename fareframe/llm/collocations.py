"""Mining phrases whose words belong together, per language, by best-first growth.

A phrase of two or three words scores high if its parts seldom stand apart: for each cut into two
parts, the squared count of the phrase over the product of the parts' counts, and the lowest cut
counts. A phrase that a longer one mostly covers is left out.

Phrases grow from their prefixes, and counting is the costly step: one pass over the texts for
each length. Counts bound what can grow. A phrase with a rare word is rare, so only frequent words
are joined to pairs. A phrase that begins with ``x y`` stands at most ``f(x y)`` times, so its
first cut scores at most ``f(x y) / f(x)``. Pairs are therefore extended best bound first, down to
a score that each language takes from its best pairs. All phrases that reach this score are then
known. Where fewer than the wanted number survive, the frontier moves on, until the last wanted
score is settled, ties included, or no pair is left.

Texts are counted in chunks inside the tasks, so a word or phrase that fills a third of the corpus
reaches a shuffle as one row a chunk. Which prefixes to extend travels as a bitmap of fixed size;
a prefix that it lets through by mistake costs a few rows and is dropped by the exact join.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareframe.llm.stored import store

#: Phrases reported for each language, and how often a phrase must stand in the texts.
TOP, LEAST_COUNT = 2000, 10
#: A phrase is left out if a longer one holds it in at least this percentage of its places.
COVERED_PERCENT = 50
#: Scores are in millionths.
SCALE = 1_000_000
#: Characters that one task counts at a time, if no single text has more, and phrases that it hands on at a time.
CHUNK_CHARS, BLOCK = 4_000_000, 50_000
#: Places that the pairs of one word are dealt to.
PLACES = 8
#: Bits of the map of prefixes to extend: 8 MB.
MAP_BITS = 26

_SPACE, _BREAK = b"", b"\n"
# Lower-cases A-Z, and turns tabs into spaces and the characters that end a piece into line breaks.
_PIECES = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)).lower()


def number_words(texts: list[str]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of the texts, and all words in order as numbers of them; 0 stands between pieces."""
    numbers: defaultdict[bytes, int] = defaultdict(None, {_BREAK: 0, _SPACE: 1})
    numbers.default_factory = numbers.__len__
    tokens = b"\n".join(t.encode() for t in texts).translate(_PIECES).replace(b"\n", b" \n ").split(b" ")
    ids = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
    numbers.default_factory = None  # it refers back to the table
    return list(numbers), ids[ids != 1]


def _is_marked(places: np.ndarray, marks: np.ndarray) -> np.ndarray:
    places &= (1 << MAP_BITS) - 1
    return (marks[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1) == 1


def _blocks(*columns: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Columns of equal length in slices, so that few values become Python objects at once."""
    for at in range(0, len(columns[0]), BLOCK):
        yield [column[at : at + BLOCK] for column in columns]


def grow_phrases(texts: list[str], lang: str, size: int, marks: np.ndarray | None) -> Iterator[tuple[list[bytes], list[bytes], np.ndarray]]:
    """Prefix, last word and count of each phrase of ``size`` words whose prefix, or for pairs each word, is marked."""
    words, ids = number_words(texts)
    if size == 1:
        counts = np.bincount(ids, minlength=len(words))[2:]
        for numbers, n in _blocks(np.arange(2, len(words)), counts):
            yield [b""] * len(n), [words[i] for i in numbers.tolist()], n
        return
    begin = zlib.crc32(lang.encode() + b" ")
    if size == 2:
        frequent = _is_marked(np.fromiter((zlib.crc32(w, begin) for w in words), np.int64, len(words)), marks)
        frequent[:2] = False
        ids = np.where(frequent[ids], ids, 0)  # no frequent phrase reaches over a rare word
        prefix, first, second = ids[:-1], None, None
    else:
        pairs, prefix = np.unique(ids[:-1] * len(words) + ids[1:], return_inverse=True)
        first, second = np.divmod(pairs, len(words))
        # The checksum of a pair goes on from that of its first word.
        begins = [zlib.crc32(w + b" ", begin) for w in words]
        places = [np.fromiter((zlib.crc32(words[b], begins[a]) for a, b in zip(x.tolist(), y.tolist(), strict=True)), np.int64, len(x)) for x, y in _blocks(first, second)]
        wanted = (first > 0) & (second > 0) & (_is_marked(np.concatenate(places), marks) if places else True)
        prefix = np.where(wanted[prefix], prefix + 1, 0)[:-1]  # 0 stands for none, as break 0 does for words
    last = ids[size - 1 :]
    grown = (prefix > 0) & (last > 0)
    phrases, counts = np.unique(prefix[grown] * len(words) + last[grown], return_counts=True)
    for phrase, n in _blocks(phrases, counts):
        prefix, last = np.divmod(phrase, len(words))
        if size == 2:
            names = [words[i] for i in prefix.tolist()]
        else:
            names = [words[a] + b" " + words[b] for a, b in zip(first[prefix - 1].tolist(), second[prefix - 1].tolist(), strict=True)]
        yield names, [words[i] for i in last.tolist()], n


def _counter(size: int, marks: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, list[str]] = defaultdict(list)
        chars = 0

        def flush() -> Iterator[pa.RecordBatch]:
            while held:
                lang, texts = held.popitem()
                for prefix, last, counts in grow_phrases(texts, lang, size, marks):
                    columns = [pa.array(x, pa.binary()).cast(pa.string()) for x in (prefix, last)]
                    yield pa.record_batch([pa.array([lang] * len(counts)), *columns, pa.array(counts, pa.int64())], ["lang", "prefix", "last", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held[lang].append(text.as_py())
                chars += len(held[lang][-1])
                if chars >= CHUNK_CHARS:
                    yield from flush()
                    chars = 0
        yield from flush()

    return run


def _count(docs: DataFrame, size: int, marks: np.ndarray | None = None) -> DataFrame:
    """``lang, prefix, last, n`` over all texts.

    The tasks have counted already, so the counts are dealt out first and added up only then:
    another table of the same phrases before the shuffle would take memory and save nothing.
    """
    parts = docs.mapInArrow(_counter(size, marks), "lang string, prefix string, last string, n long")
    return parts.repartition("lang", "prefix", "last").groupBy("lang", "prefix", "last").agg(F.sum("n").alias("n"))


def map_phrases(phrases: DataFrame) -> np.ndarray:
    """A bitmap of the phrases in ``lang, phrase``, merged on the executors; its size never grows."""
    place = F.crc32(F.concat_ws(" ", "lang", "phrase")) % (1 << MAP_BITS)
    bits = phrases.select((place / 64).cast("int").alias("at"), F.expr("1L").alias("one"), (place % 64).cast("int").alias("bit"))
    merged = bits.groupBy("at").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow()
    marks = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    marks[merged["at"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return marks


def cut_score(n: str, left: str, right: str) -> Column:
    """The score of one cut, exact in decimals: counts up to 10**15 are allowed."""
    n, left, right = (f"cast({c} as decimal(15,0))" for c in (n, left, right))
    return F.expr(f"cast({SCALE} as decimal(8,0)) * ({n} * {n}) div ({left} * {right})")


def join_by_word(pairs: DataFrame, words: DataFrame, word: str, how: str = "inner") -> DataFrame:
    """``pairs`` with the columns of ``words (lang, word, ...)``, where ``word`` names the pairs' first or last word.

    A common word begins or ends a large part of all pairs, so the pairs of each word are dealt to
    several places by their other word, and ``words`` goes to all of them.
    """
    other = "last" if word == "prefix" else "prefix"
    everywhere = words.withColumnRenamed("word", word).withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1))))
    return pairs.withColumn("place", F.pmod(F.hash(other), F.lit(PLACES))).join(everywhere, ["lang", word, "place"], how).drop("place")


def score_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs with the counts ``l, r`` of their words, their score, and ``reach``: the best score for which they must be extended.

    That is the bound on what begins with the pair, or the score of the best pair that begins with
    its second word, since a longer phrase may cover that one.
    """
    left, right = (words.select("lang", F.col("last").alias("word"), F.col("n").alias(name)) for name in ("l", "r"))
    counted = join_by_word(join_by_word(pairs, left, "prefix"), right, "last")
    scored = store(counted.withColumn("score", cut_score("n", "l", "r")), "scored-pairs")
    best = scored.groupBy("lang", F.col("prefix").alias("word")).agg(F.max("score").alias("next"))
    bound = F.expr(f"cast({SCALE} as decimal(8,0)) * cast(n as decimal(15,0)) div l")
    reached = join_by_word(scored, best, "last", "left").withColumn("reach", F.greatest(bound, F.coalesce("next", F.lit(0))))
    return reached.select("lang", F.concat_ws(" ", "prefix", "last").alias("phrase"), "n", "l", "r", "score", "reach")


def frontier_scores(pairs: DataFrame, wanted: int) -> DataFrame:
    """``lang, down_to``: a score that at least ``wanted`` pairs of a language reach, or 0 if it has fewer."""
    step = SCALE // 1000
    counts = pairs.groupBy("lang", F.expr(f"score div {step}").alias("step")).agg(F.count(F.lit(1)).alias("n"))
    # At most 1001 rows for each language.
    reached = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("step")))
    enough = F.max(F.when(F.col("reached") >= wanted, F.col("step") * step))
    return counts.withColumn("reached", reached).groupBy("lang").agg(F.coalesce(enough, F.lit(0)).alias("down_to"))


def score_triples(triples: DataFrame, extended: DataFrame, pairs: DataFrame) -> DataFrame:
    """Three-word phrases with the counts and the score of their lower cut; ``begin`` and ``end`` are the pairs in them."""
    begin = extended.select("lang", F.col("phrase").alias("prefix"), F.col("n").alias("n_begin"), F.col("l").alias("n_first"))
    end = pairs.select("lang", F.col("phrase").alias("end"), F.col("n").alias("n_end"), F.col("r").alias("n_last"))
    rows = triples.withColumn("end", F.concat_ws(" ", F.substring_index("prefix", " ", -1), "last"))
    rows = rows.join(begin, ["lang", "prefix"]).join(end, ["lang", "end"])
    rows = rows.withColumns({"first_cut": cut_score("n", "n_first", "n_end"), "second_cut": cut_score("n", "n_begin", "n_last")})
    second = F.col("second_cut") < F.col("first_cut")
    return rows.select(
        "lang",
        F.concat_ws(" ", "prefix", "last").alias("phrase"),
        "n",
        F.when(second, F.col("n_begin")).otherwise(F.col("n_first")).alias("l"),
        F.when(second, F.col("n_last")).otherwise(F.col("n_end")).alias("r"),
        F.least("first_cut", "second_cut").alias("score"),
        F.col("prefix").alias("begin"),
        "end",
    )


def surviving(pairs: DataFrame, triples: DataFrame, down_to: DataFrame) -> DataFrame:
    """All phrases that score at least ``down_to`` and that no longer phrase covers."""
    holders = triples.select("lang", F.explode(F.array("begin", "end")).alias("phrase"), F.col("n").alias("n_longer"))
    holders = holders.groupBy("lang", "phrase").agg(F.max("n_longer").alias("n_longer"))
    columns = ["lang", "phrase", "n", "l", "r", "score"]
    good = pairs.join(down_to, "lang").where("score >= down_to").join(holders, ["lang", "phrase"], "left")
    good = good.where(f"n_longer IS NULL OR 100 * n_longer < {COVERED_PERCENT} * n").select(*columns)
    return good.unionByName(triples.join(down_to, "lang").where("score >= down_to").select(*columns))


def mine_collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language in ``lang, text``.

    ``a`` is the phrase's count, ``l`` and ``r`` those of the parts at its lowest cut, ``n`` all
    words of the language. Equal scores are ordered by count and then by the phrase's bytes. Words
    are compared in lower case (A-Z) and never joined over punctuation or line ends. A null
    language counts as ``und``; null and empty texts have no words. Languages without a frequent
    phrase have no rows, and an empty table gives an empty result; repeated rows count each time,
    and other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    all_words = store(_count(texts, 1), "word-counts")
    words = all_words.where(F.col("n") >= LEAST_COUNT)
    marks = map_phrases(words.select("lang", F.col("last").alias("phrase")))
    pairs = store(score_pairs(_count(texts, 2, marks).where(F.col("n") >= LEAST_COUNT), words), "pairs")

    triples, done, wanted = None, None, 2 * top
    while True:
        down_to = store(frontier_scores(pairs, wanted), "frontier")
        reachable = pairs.join(down_to, "lang").where("reach >= down_to")
        if done is not None:
            reachable = reachable.drop("down_to").join(done, "lang").where("reach < down_to")
        extended = store(reachable.drop("down_to"), "extended-pairs")
        grown = _count(texts, 3, map_phrases(extended)).where(F.col("n") >= LEAST_COUNT)
        new = store(score_triples(grown, extended, pairs), "triples")
        triples = new if triples is None else triples.unionByName(new)
        found = store(surviving(pairs, triples, down_to), "collocations")
        settled = found.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
        if down_to.where("down_to > 0").join(settled, "lang", "left").where(F.coalesce("n", F.lit(0)) < top).isEmpty():
            break
        done, wanted = down_to, 8 * wanted

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("total"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")


def mine_document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases that belong together in each language of the documents under ``root``."""
    return mine_collocations(spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"))
