"""Data-quality checks and a suite runner.

Each check returns a DataFrame of its violations; an empty result is a pass.
The suite runner turns checks into a report of failure counts with severities
and evaluates all row-level checks on a relation in a single aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareframe.operators.profiling import stack_aggregates

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_unique(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """One row per non-NULL value of ``column`` that occurs on more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, null_rows)`` for each column, zero included, from one scan."""
    return stack_aggregates(df, {c: F.count_if(F.col(c).isNull()) for c in columns}, "column_name", "null_rows")


def check_accepted_values(df: DataFrame, column: str, values: Iterable, count_name: str = "n_records") -> DataFrame:
    """One row per non-NULL value outside ``values``, with its row count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def check_relationships(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` has no ``pk`` in ``parent``.

    Spark broadcasts the parent keys when they are few, as those of a dimension are.
    """
    keys = parent.select(F.col(pk).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_parent_key"), "left_anti")


def column_set_mismatch(actual: Sequence[str], declared: Sequence[str]) -> tuple[str, str] | None:
    """``(missing, extra)`` name lists joined by ', ', or None when the sets match.

    Case-sensitive; order and types are ignored. Missing names keep the
    declared order and extra names the actual order.
    """
    missing = [c for c in declared if c not in actual]
    extra = [c for c in actual if c not in declared]
    if not missing and not extra:
        return None
    return ", ".join(missing), ", ".join(extra)


def check_column_set(spark: SparkSession, actual: Sequence[str], declared: Sequence[str]) -> DataFrame:
    """One row ``(missing_columns, extra_columns)`` on a mismatch, else none. Reads no rows."""
    schema = T.StructType(
        [T.StructField("missing_columns", T.StringType()), T.StructField("extra_columns", T.StringType())]
    )
    found = column_set_mismatch(actual, declared)
    return spark.createDataFrame([found] if found else [], schema)


def check_rows(df: DataFrame, predicate: Column, columns: Sequence[str]) -> DataFrame:
    """Rows where ``predicate`` is true (a NULL result does not fire), with ``columns``."""
    return df.where(predicate).select(*columns)


@dataclass(frozen=True)
class Check:
    """One check in a suite.

    Exactly one way of counting failures is given:

    * ``violation`` marks a violating row (a row check); with ``distinct_of``
      the count is of distinct values of that column among violating rows;
    * ``count_of`` names ``(count table, column)``: a one-row DataFrame shared
      by several checks (for example all uniqueness counts of one shuffle);
    * ``constant`` is a count known without reading rows (schema checks).
    """

    relation: str
    check: str
    column: str | None
    severity: str = "error"
    violation: Column | None = field(default=None, compare=False)
    distinct_of: Column | None = field(default=None, compare=False)
    count_of: tuple[str, str] | None = None
    constant: int | None = None


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("relation", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def status_of(failures: Column, severity: Column) -> Column:
    """'pass' for zero failures, else 'warn' or 'fail' by severity."""
    return F.when(failures == 0, F.lit("pass")).when(severity == "warn", F.lit("warn")).otherwise(F.lit("fail"))


def _row_check_counts(df: DataFrame, members: Sequence[tuple[int, Check]]) -> DataFrame:
    """All row checks on ``df`` in one aggregation, as rows ``(_col, failures)``.

    Distinct-value checks do not expand every row once per check: the rows
    are grouped by the (rare) offending values, which puts nearly all rows in
    one all-NULL group per partition before the shuffle, and the distinct
    values are then counted over those few groups.
    """
    plain = [(i, c) for i, c in members if c.distinct_of is None]
    distinct = [(i, c) for i, c in members if c.distinct_of is not None]
    counts = [F.count_if(c.violation).alias(f"c{i}") for i, c in plain] or [F.count(F.lit(1)).alias("_rows")]
    if distinct:
        keys = [
            (F.when(c.violation, c.distinct_of) if c.violation is not None else c.distinct_of).alias(f"c{i}")
            for i, c in distinct
        ]
        grouped = df.groupBy(*keys).agg(*counts)
        wide = grouped.agg(
            *[F.coalesce(F.sum(f"c{i}"), F.lit(0)).cast("long").alias(f"c{i}") for i, _ in plain],
            *[F.count_distinct(F.col(f"c{i}")).cast("long").alias(f"c{i}") for i, _ in distinct],
        )
    else:
        wide = df.agg(*counts)
    return wide.unpivot([], [f"c{i}" for i, _ in members], "_col", "failures")


def run_checks(
    spark: SparkSession,
    checks: Sequence[Check],
    scans: dict[str, DataFrame],
    counts: dict[str, DataFrame] | None = None,
    scan_of: Callable[[Check], str] | None = None,
) -> DataFrame:
    """Evaluate a suite into ``(relation, check, column, severity, failures, status)``.

    Row checks are grouped by the DataFrame they scan (``scan_of`` names it in
    ``scans``, defaulting to the check's relation) and each group is a single
    aggregation. Each shared count table in ``counts`` is evaluated once.
    Every check runs, whatever the others find. The result is lazy, small
    (one row per check) and in suite order.
    """
    counts = counts or {}
    scan_of = scan_of or (lambda c: c.relation)
    spec_rows = []
    grouped: dict[str, list[tuple[int, Check]]] = {}
    for i, c in enumerate(checks):
        if c.constant is not None:
            src, col = None, None
        elif c.count_of is not None:
            src, col = c.count_of
        else:
            src, col = f"scan:{scan_of(c)}", f"c{i}"
            grouped.setdefault(scan_of(c), []).append((i, c))
        spec_rows.append((i, src, col, c.relation, c.check, c.column, c.severity, c.constant))
    spec = spark.createDataFrame(
        spec_rows,
        "_order int, _src string, _col string, relation string, check string, column string, "
        "severity string, _constant long",
    )
    parts: list[DataFrame] = []
    for scan, members in grouped.items():
        part = _row_check_counts(scans[scan], members)
        parts.append(part.select(F.lit(f"scan:{scan}").alias("_src"), "_col", "failures"))
    for name, table in counts.items():
        long = table.unpivot([], table.columns, "_col", "failures")
        parts.append(long.select(F.lit(name).alias("_src"), "_col", F.col("failures").cast("long")))
    if parts:
        found = reduce(DataFrame.unionByName, parts)
        report = spec.join(F.broadcast(found), ["_src", "_col"], "left")
    else:
        report = spec.withColumn("failures", F.lit(None).cast("long"))
    failures = F.coalesce(F.col("_constant"), F.col("failures"), F.lit(0)).cast("long")
    return report.orderBy("_order").select(
        "relation",
        "check",
        "column",
        "severity",
        failures.alias("failures"),
        status_of(failures, F.col("severity")).alias("status"),
    )
