"""Whole-table replacement, by-partition replacement and key upserts."""

import os

import pytest
from pyspark.sql import functions as F

from fareframe.operators import merge
from fareframe.operators.merge import merge_into_parts, part_paths, publish_parts, upsert_by_key
from fareframe.sources.storage import publish_partitions, publish_table


def test_publish_table_replaces_in_full(spark, scratch_dir):
    a = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    b = spark.createDataFrame([(3, "c")], "k int, v string")
    publish_table(a, "pub_test", scratch_dir)
    assert spark.table("pub_test").count() == 2
    publish_table(b, "pub_test", scratch_dir)
    assert [tuple(r) for r in spark.table("pub_test").collect()] == [(3, "c")]


def test_partitions_replace_only_months_present(spark, scratch_dir):
    path = os.path.join(scratch_dir, "by_month")
    first = spark.createDataFrame([(1, "2026-01"), (2, "2026-01"), (3, "2026-02")], "k int, m string")
    counts = {r.m: r.trips for r in publish_partitions(first, path, "m").collect()}
    assert counts == {"2026-01": 2, "2026-02": 1}
    second = spark.createDataFrame([(4, "2026-02"), (5, "2026-03")], "k int, m string")
    counts = {r.m: r.trips for r in publish_partitions(second, path, "m").collect()}
    assert counts == {"2026-02": 1, "2026-03": 1}
    stored = sorted((r.k, r.m) for r in spark.read.parquet(path).collect())
    assert stored == [(1, "2026-01"), (2, "2026-01"), (4, "2026-02"), (5, "2026-03")]
    publish_partitions(second, path, "m")
    assert sorted((r.k, r.m) for r in spark.read.parquet(path).collect()) == stored


def test_upsert_replaces_keys_and_is_idempotent(spark, scratch_dir):
    start = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 9)], "k string, v int")
    batch = spark.createDataFrame([("b", 3), ("b", 4), ("c", 5), ("c", 5)], "k string, v int")
    merged = sorted((tuple(r) for r in upsert_by_key(start, batch, "k").collect()), key=str)
    assert merged == sorted([("a", 1), ("b", 3), ("b", 4), ("c", 5), (None, 9)], key=str)
    publish_parts(start, "merge_test", scratch_dir, F.col("k"))
    once = sorted(map(tuple, merge_into_parts(spark, "merge_test", batch, "k", scratch_dir, F.col("k")).collect()), key=str)
    twice = sorted(map(tuple, merge_into_parts(spark, "merge_test", batch, "k", scratch_dir, F.col("k")).collect()), key=str)
    assert once == twice == sorted(merged, key=str)


def shuffled_bytes(node) -> int:
    """Bytes that a plan which has run sent through its shuffles."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return shuffled_bytes(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return shuffled_bytes(node.plan())
    own = node.metrics().apply("dataSize").value() if node.nodeName() == "Exchange" else 0
    return own + sum(shuffled_bytes(node.children().apply(i)) for i in range(node.children().size()))


@pytest.mark.parametrize("most_broadcast", [merge._MOST_BROADCAST, 0])
def test_a_merge_shuffles_whole_only_rows_that_share_a_key(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(merge, "_MOST_BROADCAST", most_broadcast)
    wide = F.repeat(F.lit("x"), 1000).alias("v")
    start = spark.range(0, 2000).select("id", wide)
    batch = spark.range(1990, 4000).select("id", F.concat(wide, F.lit("new")).alias("v"))
    merged = upsert_by_key(start.union(start.limit(5)), batch.union(batch.where("id = 3000")), "id")
    rows = merged.collect()
    assert sorted(r.id for r in rows) == list(range(4000))
    assert all(r.v.endswith("new") == (r.id >= 1990) for r in rows)
    if most_broadcast:
        assert shuffled_bytes(merged._jdf.queryExecution().executedPlan()) < 200_000  # of 4 MB


def test_a_merge_rewrites_only_the_parts_it_touches(spark, scratch_dir):
    def rows(*values):
        return spark.createDataFrame(values, "k string, v int")

    part = F.substring("k", 1, 1)
    publish_parts(rows(("a1", 1), ("a2", 1), ("b1", 1), ("c1", 1)), "parts_test", scratch_dir, part)
    before = part_paths(spark, "parts_test")
    failing = rows(("a1", 2), ("b1", 2)).withColumn("v", F.when(F.col("k") == "b1", F.raise_error(F.lit("stopped"))).otherwise(F.col("v")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        merge_into_parts(spark, "parts_test", failing, "k", scratch_dir, part)
    assert part_paths(spark, "parts_test") == before
    merged = merge_into_parts(spark, "parts_test", rows(("a1", 3), ("d1", 3)), "k", scratch_dir, part)
    assert sorted(map(tuple, merged.collect())) == [("a1", 3), ("a2", 1), ("b1", 1), ("c1", 1), ("d1", 3)]
    after = part_paths(spark, "parts_test")
    assert {p for p in before if after[p] == before[p]} == {"b", "c"}
    assert merge_into_parts(spark, "parts_test", rows().limit(0), "k", scratch_dir, part).count() == 5


def test_failed_write_leaves_the_stored_table(spark, scratch_dir):
    good = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    publish_table(good, "atomic_test", scratch_dir)
    # A replacement whose rows fail while being written, like a job stopped mid-write.
    failing = spark.range(0, 1000).select(
        F.when(F.col("id") == 999, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("int").alias("k"),
        F.lit("x").alias("v"),
    )
    with pytest.raises(Exception):
        publish_table(failing, "atomic_test", scratch_dir)
    assert sorted(tuple(r) for r in spark.table("atomic_test").collect()) == [(1, "a"), (2, "b")]


def test_a_replaced_table_shows_its_new_columns(spark, scratch_dir):
    for schema in ("k int", "k int, extra string", "extra string"):
        publish_table(spark.createDataFrame([], schema), "columns_test", scratch_dir)
        assert spark.table("columns_test").columns == [c.split()[0] for c in schema.split(", ")]
