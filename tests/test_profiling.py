"""Generic profiling operators against direct computations."""

import random

from pyspark.sql import functions as F

from fareframe.operators.profiling import exact_medians, flag_shared_counts, share_of_group, stack_columns


def test_exact_medians_match_spark_median(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(20000):
        g = rnd.choice(["a", "b", "c", None])
        x = None if rnd.random() < 0.05 else round(rnd.lognormvariate(2, 1), 2)
        if g == "c":
            x = 7.0
        rows.append((g, x, rnd.randint(-5, 50)))
    rows.append(("empty", None, None))
    df = spark.createDataFrame(rows, "g string, x double, y long").repartition(5)
    # A small sketch accuracy makes the median band wide enough to exercise the histogram.
    got = {r.g: (r.median_x, r.median_y) for r in exact_medians(df, {"x": "x", "y": "y"}, by=["g"], accuracy=200).collect()}
    expected = {
        r.g: (r.mx, None if r.my is None else float(r.my))
        for r in df.groupBy("g").agg(F.median("x").alias("mx"), F.median("y").alias("my")).collect()
    }
    assert got == expected
    overall = exact_medians(df, {"x": "x"}, accuracy=200).collect()[0].median_x
    assert overall == df.agg(F.median("x")).collect()[0][0]


def test_exact_median_even_count_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert exact_medians(df, {"v": "v"}).collect()[0].median_v == 2.5


def test_shares_and_shared_counts(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 0), ("d", 0), ("e", 10)], "k string, n long")
    out = {r.k: (r.pct, r.shared) for r in df.select("k", share_of_group("n", [], 2).alias("pct"), flag_shared_counts("n").alias("shared")).collect()}
    assert out["a"] == (25.0, True) and out["c"] == (0.0, False) and out["e"] == (50.0, False)


def test_stack_columns_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None), (None, "Y")], "a int, b string")
    rows = sorted(stack_columns(df, {"a": "a", "b": "b"}).collect(), key=repr)
    assert [tuple(r) for r in rows] == sorted([("a", "1"), ("b", None), ("a", None), ("b", "Y")], key=repr)


def test_small_generic_operators(spark):
    import datetime as dt

    from fareframe.operators.dedupe import distinct_with_counts, key_versions
    from fareframe.operators.joins import attach_total
    from fareframe.operators.profiling import order_report, row_count_and_span, stack_aggregates, value_counts

    df = spark.createDataFrame(
        [("a", 1, dt.datetime(2026, 1, 2)), ("a", 1, dt.datetime(2026, 1, 1)), ("b", None, None), ("b", 2, dt.datetime(2026, 3, 1))],
        "k string, v int, t timestamp_ntz",
    )
    span = df.agg(*row_count_and_span("t")).collect()[0]
    assert (span.total_rows, span.earliest, span.latest) == (4, dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 1))
    counts = {(r.k, r.v): r["count"] for r in value_counts(df, ["k", "v"]).collect()}
    assert counts == {("a", 1): 2, ("b", None): 1, ("b", 2): 1}
    totals = attach_total(value_counts(df, ["k"]), df).collect()
    assert {r.total_rows for r in totals} == {4}
    stacked = {r.name: r.value for r in stack_aggregates(df, {"rows": F.count(F.lit(1)), "nulls": F.count_if(F.col("v").isNull())}).collect()}
    assert stacked == {"rows": 4, "nulls": 1}
    ordered = order_report(value_counts(df, ["k", "v"]), ["k", F.col("count").desc()]).collect()
    assert [(r.k, r["count"]) for r in ordered][0] == ("a", 2)
    versions = key_versions(distinct_with_counts(df.select("k", "v"), None, "n_copies"), "k")
    assert {r.k: (r.n_records, r.n_versions) for r in versions.collect()} == {"a": (2, 1), "b": (2, 2)}
