"""Generic profiling operators: counts, ranges, medians, shares and reshaping.

All of them aggregate in one pass with partial aggregation before any
shuffle; the grouped ones shuffle only the already combined groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareframe.functions.casts import round_half_away
from fareframe.sources.storage import store_rows


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_count_and_span(ts: str, prefix: str = "") -> list[Column]:
    """Aggregates: row count, earliest and latest ``ts``."""
    return [
        F.count(F.lit(1)).alias(f"{prefix}total_rows"),
        F.min(ts).alias(f"{prefix}earliest"),
        F.max(ts).alias(f"{prefix}latest"),
    ]


def count_distinct_tuples(cols: Sequence[str]) -> Column:
    """Exact number of distinct tuples, NULL fields included (NULLs equal each other).

    The columns are wrapped in a struct: a struct with NULL fields is itself
    not NULL, so rows with NULLs are counted rather than dropped.
    """
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))


def value_counts(df: DataFrame, cols: Sequence[str], name: str = "count") -> DataFrame:
    """Row count per value combination; NULL is its own group."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def conditional_counts(predicates: Mapping[str, Column]) -> list[Column]:
    """Aggregates counting rows where each predicate is true (NULL does not count)."""
    return [F.count_if(p).cast("long").alias(name) for name, p in predicates.items()]


def column_ranges(cols: Mapping[str, Column | str]) -> list[Column]:
    """Aggregates ``min_<label>`` and ``max_<label>`` per column."""
    out = []
    for label, c in cols.items():
        out += [F.min(_col(c)).alias(f"min_{label}"), F.max(_col(c)).alias(f"max_{label}")]
    return out


def column_medians(cols: Mapping[str, Column | str], approximate: bool = False, accuracy: int = 10_000) -> list[Column]:
    """Aggregates ``median_<label>``: exact and interpolated, or a sketch-based value.

    The exact median buffers the values of each aggregation group; the
    approximate one keeps a bounded sketch (rank error about 1/``accuracy``)
    and returns one of the values.
    """
    out = []
    for label, c in cols.items():
        if approximate:
            value = F.percentile_approx(_col(c), 0.5, accuracy)
        else:
            value = F.median(_col(c))
        out.append(value.cast("double").alias(f"median_{label}"))
    return out


def share_of_group(count: str, by: Sequence[str] = (), digits: int | None = None) -> Column:
    """``100 * count / sum(count) over group``, optionally rounded (ties away from zero)."""
    total = F.sum(count).over(Window.partitionBy(*by))
    share = F.col(count).cast("double") * F.lit(100.0) / total
    return round_half_away(share, digits) if digits is not None else share


def flag_shared_counts(count: str) -> Column:
    """True when ``count`` is positive and another row carries the same count."""
    return (F.col(count) > 0) & (F.count(F.lit(1)).over(Window.partitionBy(count)) > 1)


def stack_columns(df: DataFrame, columns: Mapping[str, Column | str], label: str = "column_name", value: str = "code") -> DataFrame:
    """Turn labelled columns into ``(label, value)`` string rows, NULLs kept, in one scan."""
    cast = df.select(*[_col(c).cast("string").alias(name) for name, c in columns.items()])
    return cast.unpivot([], list(columns), label, value)


def stack_aggregates(df: DataFrame, aggregates: Mapping[str, Column], label: str = "name", value: str = "value") -> DataFrame:
    """One aggregation of labelled expressions, turned into ``(label, value)`` rows."""
    wide = df.agg(*[a.alias(name) for name, a in aggregates.items()])
    return wide.unpivot([], list(aggregates), label, value)


def order_report(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sort a (small) report by mixed-direction keys."""
    return df.orderBy(*keys)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where NULL equals NULL; the keys appear once, from ``left``."""
    if not keys:
        return left.join(right, how=how) if how != "inner" else left.join(right)
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def exact_medians(
    df: DataFrame,
    columns: Mapping[str, Column | str],
    by: Sequence[str] = (),
    accuracy: int = 100_000,
) -> DataFrame:
    """Exact medians (interpolating between the two middle values), NULLs ignored.

    Returns one row per group with ``median_<label>`` doubles (NULL for a
    group without values). No task ever holds a whole group's values:

    1. one aggregation gives each group's value count and a quantile sketch
       with a guaranteed rank error of ``n / accuracy``; two sketch quantiles
       just below and above the middle bracket the middle ranks;
    2. one more pass counts the values below the bracket and builds a
       histogram (value, count) of the values inside it, which is narrow:
       about ``8 n / accuracy`` rows, fewer distinct values;
    3. a running count over that small histogram locates the two middle values.

    Both passes handle all columns at once. The statistics are stored in between,
    so Spark joins them by their real size.
    """
    by = list(by)
    labels = list(columns)
    keys = [*by, "_label"]
    margin = 4.0 / accuracy
    lo_q, hi_q = max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)
    long = df.select(
        *by,
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("_label"), _col(c).cast("double").alias("_v")) for k, c in columns.items()])
        ).alias("_s"),
    ).select(*by, "_s._label", "_s._v")
    # Every group and column gets a row here, even one whose values are all NULL.
    stats = long.groupBy(*keys).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", [lo_q, hi_q], accuracy).alias("_b"),
    ).select(*keys, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    # Stored once: the band pass and the result both use it.
    stats = store_rows(stats, "median-bands")
    joined = join_on_keys(long.where(F.col("_v").isNotNull()), stats, keys)
    # One aggregation gives both the band histogram and the count below it:
    # values outside the band fall into a NULL bucket that only counts.
    in_band = F.col("_v").between(F.col("_lo"), F.col("_hi"))
    buckets = joined.groupBy(*keys, F.when(in_band, F.col("_v")).alias("_bv"), "_n").agg(
        F.count(F.lit(1)).alias("_c"), F.count_if(F.col("_v") < F.col("_lo")).alias("_lt")
    )
    per_key = Window.partitionBy(*keys)
    band = (
        buckets.withColumn("_below", F.sum("_lt").over(per_key))
        .where(F.col("_bv").isNotNull())
        .select(*keys, F.col("_bv").alias("_v"), "_n", "_c", "_below")
    )
    ordered = per_key.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    positioned = band.withColumn("_last", F.col("_below") + F.sum("_c").over(ordered) - 1)
    positioned = positioned.withColumn("_first", F.col("_last") - F.col("_c") + 1)
    k1 = F.floor((F.col("_n") - 1) / 2)
    k2 = F.ceil((F.col("_n") - 1) / 2)
    hit1 = F.when((F.col("_first") <= k1) & (k1 <= F.col("_last")), F.col("_v"))
    hit2 = F.when((F.col("_first") <= k2) & (k2 <= F.col("_last")), F.col("_v"))
    lower, upper = F.max(hit1), F.max(hit2)
    medians = positioned.groupBy(*keys).agg((lower + (upper - lower) * F.lit(0.5)).alias("_median"))
    every = join_on_keys(stats.select(*keys), medians, keys, "left")
    wide = every.groupBy(*by).pivot("_label", labels).agg(F.first("_median"))
    return wide.select(*by, *[F.col(k).cast("double").alias(f"median_{k}") for k in labels])
