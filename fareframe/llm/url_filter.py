"""Judging URLs by a list of host and path rules with a cascade of Bloom filters.

A rule such as ``example.com/en/`` fits every URL whose host is ``example.com``
or one of its subdomains and whose path starts with ``/en/``. The longest rule
that fits a URL decides; a URL that no rule fits is allowed.

The rules are not joined to the URLs. Each URL has a fixed, small number of
keys that could be rules: the last labels of its host and the first characters
of its path, in the lengths that occur among the rules. A Bloom filter holds
the rules; a second one holds the keys of the corpus that the first takes for
rules by mistake; a third one the rules that the second takes for mistakes; and
so on until a level makes no mistake. Because the levels are built over all keys
that the corpus has, the answers for this corpus are exact. The filters' size
follows the length of the rule list and the logarithm of the corpus, so they
travel inside the plan as constants. A list too long for that is dealt into parts
by hash; the URLs are judged by one part after another, and the longest rule of
all parts decides.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.llm.stored import store

#: Site sections to keep or drop.
PAGE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Rules whose filters are sent with one plan, about; longer lists are judged in several passes.
RULES_PER_PASS = 1_000_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class Level:
    """One Bloom filter: ``words`` of 32 bits each, as comma-separated numbers."""

    words: str
    n_bits: int
    n_hashes: int
    seed: int


def _positions(key: Column, n_bits: int, n_hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed), F.lit(i), key), F.lit(n_bits)) for i in range(n_hashes)]


def _bit(position: Column) -> Column:
    """The position's bit within its 32-bit word."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), (position % 32).cast("int"))


def _contains(key: Column, level: Level) -> Column:
    words = F.split(F.lit(level.words), ",").cast("array<bigint>")
    tests = [
        F.element_at(words, (F.shiftright(p, 5) + 1).cast("int")).bitwiseAND(_bit(p)) != 0
        for p in _positions(key, level.n_bits, level.n_hashes, level.seed)
    ]
    return reduce(Column.__and__, tests)


def _build_level(keys: DataFrame, n_keys: int, bits_per_key: float, n_hashes: int, seed: int) -> Level:
    n_bits = max(32, -(-int(n_keys * bits_per_key) // 32) * 32)
    bits = keys.select(F.explode(F.array(*_positions(F.col("key"), n_bits, n_hashes, seed))).alias("bit"))
    words = (
        bits.groupBy(F.shiftright("bit", 5).alias("word"))
        .agg(F.bit_or(_bit(F.col("bit"))).alias("value"))
        .collect()
    )
    values = ["0"] * (n_bits // 32)
    for row in words:
        values[row["word"]] = str(row["value"])
    return Level(",".join(values), n_bits, n_hashes, seed)


def build_cascade(universe: DataFrame) -> list[Level]:
    """The levels that tell listed keys from all others in ``universe``.

    ``universe`` has one row per ``key``, with ``listed`` true or false. The
    first level leaves about as many mistakes as there are listed keys, the
    next ones halve them, so all levels together stay small.
    """
    sizes = {r["listed"]: r["n"] for r in universe.groupBy("listed").agg(F.count(F.lit(1)).alias("n")).collect()}
    inside, outside = sizes.get(True, 0), sizes.get(False, 0)
    levels: list[Level] = []
    wanted, rest, n = True, universe, inside
    while n:
        # Bits for each key so that about n of the other side's keys slip through at first, half of them later.
        spread = max(1.0, (outside / n) if not levels else 2.0)
        n_hashes = max(1, round(math.log2(spread)))
        levels.append(_build_level(rest.where(F.col("listed") == wanted), n, 1.45 * n_hashes + 1, n_hashes, len(levels)))
        passed = rest.where((F.col("listed") == wanted) | _contains(F.col("key"), levels[-1]))
        mistakes = passed.where(F.col("listed") != wanted)
        rest, wanted, n = passed, not wanted, mistakes.count()
    return levels


def in_cascade(key: Column, levels: list[Level]) -> Column:
    """Whether a key of the universe is listed: the first level without it tells."""
    answer: Column = F.lit(len(levels) % 2 == 1)
    for i, level in reversed(list(enumerate(levels))):
        answer = F.when(~_contains(key, level), F.lit(i % 2 == 1)).otherwise(answer)
    return answer


def _shapes(listed: DataFrame) -> list[tuple[int, int]]:
    """The numbers of host labels and of path characters that occur together in a rule; few, however many rules there are."""
    host = F.substring_index("key", "/", 1)
    shape = listed.select(F.size(F.split(host, r"\.")).alias("labels"), (F.length("key") - F.length(host)).alias("chars"))
    return sorted((r["labels"], r["chars"]) for r in shape.distinct().collect())


def _key(host: Column, path: Column, labels: int, chars: int) -> Column:
    """The URL's key of this shape; null if its host or path is shorter."""
    fits = (F.size(F.split(host, r"\.")) >= labels) & (F.length(path) >= chars) & (host != "")
    return F.when(fits, F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, chars)))


def _listed(spark: SparkSession, rules: Mapping[str, str] | DataFrame) -> DataFrame:
    """The rules as rows of ``key, verdict``."""
    if isinstance(rules, DataFrame):
        return rules.select(F.col("rule").alias("key"), "verdict").where("key IS NOT NULL AND verdict IN ('allow', 'block')")
    given = F.from_json(F.lit(json.dumps(dict(rules))), "map<string,string>")
    return spark.range(1).select(F.explode(given).alias("key", "verdict"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Mapping[str, str] | DataFrame = PAGE_RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; long lists are tables of ``rule`` and
    ``verdict``, of any length (rows with other verdicts or nulls are ignored; a rule listed as both
    blocks). ``rule`` is the longest fitting rule (of equally long ones, that with the longer host), or
    null; then the verdict is ``allow``. A null URL, or one without ``://``, has
    an empty host and path and fits no rule. Repeated rows are judged alike; an
    empty table gives an empty result; other columns are ignored.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    listed = _listed(spark, rules)
    shapes = _shapes(listed)
    keys = [_key(F.col("host"), F.col("path"), *shape) for shape in shapes]
    if not keys:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    seen = urls.select(F.explode(F.array_distinct(F.array(*keys))).alias("key")).where("key IS NOT NULL")
    universe = store(
        seen.select("key", F.lit(None).cast("string").alias("verdict")).unionByName(listed).groupBy("key").agg(F.max("verdict").alias("verdict")),
        "url-keys",
    )
    passes = max(1, -(-universe.where("verdict IS NOT NULL").count() // RULES_PER_PASS))
    judged = urls.withColumn("best", F.lit(None).cast("struct<length int, labels int, rule string, verdict string>"))
    for at in range(passes):
        part = F.pmod(F.xxhash64("key"), F.lit(passes)) == at
        fitting = [F.col("best")]
        for verdict in ("allow", "block"):
            levels = build_cascade(universe.where(part).select("key", F.coalesce(F.col("verdict") == verdict, F.lit(False)).alias("listed")))
            for key, (labels, _) in zip(keys, shapes, strict=True):
                fits = key.isNotNull() & (F.pmod(F.xxhash64(key), F.lit(passes)) == at) & in_cascade(key, levels)
                found = F.struct(F.length(key).alias("length"), F.lit(labels).alias("labels"), key.alias("rule"), F.lit(verdict).alias("verdict"))
                fitting.append(F.when(fits, found))
        judged = judged.withColumn("best", F.greatest(*fitting))
        if at < passes - 1:  # so that no plan holds the filters of several parts
            judged = store(judged, "url-verdicts")
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Apply :data:`PAGE_RULES` to every page under ``root``."""
    return judge_urls(spark, spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"))
