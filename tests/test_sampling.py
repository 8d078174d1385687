"""Lowest-hash samples against a brute-force sort, with repeats, ties and skew."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fareframe.operators.sampling import lowest_hash_sample


def md5(x: str) -> str:
    return hashlib.md5(x.encode()).hexdigest()


def data(spark, n_rows=3000, hot_share=0.0, groups=3):
    rows = []
    for i in range(n_rows):
        key = 0 if i < n_rows * hot_share else i
        rows.append((key, i % groups, float(i % 7)))
    rows.append((None, 0, 1.0))  # a NULL key
    return spark.createDataFrame(rows, "k int, g int, v double")


def brute(rows, n, by=None):
    out = {}
    for r in rows:
        out.setdefault(r["g"] if by else None, []).append(md5(str(r["k"]) if r["k"] is not None else ""))
    return {g: sorted(hs)[:n] for g, hs in out.items()}


def key_hash():
    return F.md5(F.concat_ws("|", F.col("k").cast("string")))


@pytest.mark.parametrize("hot_share", [0.0, 0.34])
def test_overall_sample_equals_sorted_prefix(spark, hot_share):
    df = data(spark, hot_share=hot_share)
    sample = lowest_hash_sample(df, key_hash(), 200)
    got = sorted(r.sample_hash for r in sample.collect())
    assert got == brute(df.collect(), 200)[None]
    assert sample.columns == ["k", "g", "v", "sample_hash"]


@pytest.mark.parametrize("hot_share", [0.0, 0.34])
def test_per_group_sample(spark, hot_share):
    df = data(spark, hot_share=hot_share)
    sample = lowest_hash_sample(df, key_hash(), 150, by=["g"])
    got = {}
    for r in sample.collect():
        got.setdefault(r.g, []).append(r.sample_hash)
    expected = brute(df.collect(), 150, by=True)
    assert {g: sorted(h) for g, h in got.items()} == expected


def test_small_groups_take_everything(spark):
    df = data(spark, n_rows=30)
    assert lowest_hash_sample(df, key_hash(), 1000, by=["g"]).count() == 31


def test_same_rows_whatever_the_partitioning(spark):
    df = data(spark, hot_share=0.2)
    a = sorted(tuple(r) for r in lowest_hash_sample(df, key_hash(), 100).collect())
    b = sorted(tuple(r) for r in lowest_hash_sample(df.repartition(13), key_hash(), 100).collect())
    assert a == b


def test_threshold_widens_when_repeats_crowd_the_group(spark):
    # A key with a high hash holds 90% of the rows, so the first threshold,
    # sized for the row count, finds too few candidates and must widen.
    hot = next(k for k in range(10_000, 20_000) if md5(str(k)).startswith("f"))
    rows = [(hot, 0, 1.0)] * 900 + [(i, 0, float(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "k int, g int, v double").repartition(4)
    got = sorted(r.sample_hash for r in lowest_hash_sample(df, key_hash(), 50).collect())
    assert got == sorted(md5(str(r[0])) for r in rows)[:50]
    per_group = sorted(r.sample_hash for r in lowest_hash_sample(df, key_hash(), 150, by=["g"]).collect())
    assert per_group == sorted(md5(str(r[0])) for r in rows)[:150]
