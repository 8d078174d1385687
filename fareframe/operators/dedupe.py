"""Exact-duplicate collapsing and per-key version analysis.

Both work in two aggregation levels: rows are first collapsed to distinct
versions with a copy count (partial aggregation merges repeats inside each
partition before the shuffle, so a key repeated on a third of all rows
arrives as one row per partition), then versions are grouped per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareframe.sources.storage import store_rows


def distinct_with_counts(df: DataFrame, cols: Sequence[str] | None = None, count_name: str = "n_copies") -> DataFrame:
    """One row per distinct combination of ``cols`` (NULLs equal), with its row count."""
    cols = list(cols or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))


def key_versions(versions: DataFrame, key: str, copies: str = "n_copies") -> DataFrame:
    """Per key over distinct versions: ``n_records`` rows and ``n_versions`` versions."""
    return versions.groupBy(key).agg(
        F.sum(copies).cast("long").alias("n_records"),
        F.count(F.lit(1)).alias("n_versions"),
    )


def conflicting_columns(versions: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """For keys with more than one version, the columns holding more than one value.

    NULL counts as a value. Returns ``(key, column_name, n_values)``.
    """
    multi = versions.groupBy(key).agg(F.count(F.lit(1)).alias("_versions")).where(F.col("_versions") > 1)
    conflicted = versions.join(multi.select(key), key, "left_semi")
    per_key = conflicted.groupBy(key).agg(
        *[
            (F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).cast("long").alias(c)
            for c in columns
        ]
    )
    long = per_key.unpivot([key], list(columns), "column_name", "n_values")
    return long.where(F.col("n_values") > 1)


def rows_of_repeated_keys(df: DataFrame, key: str, count_name: str = "n_records") -> tuple[DataFrame, DataFrame]:
    """Rows whose non-NULL ``key`` occurs more than once, and those keys' row counts.

    Only the key is shuffled to find repeats (partial aggregation first). The
    repeated keys are stored once, so that Spark knows their real size when it
    plans the semi-join that keeps the rows.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    repeated = store_rows(counts.where(F.col(count_name) > 1), "repeated-keys")
    rows = df.join(repeated.select(key), key, "left_semi")
    return rows, repeated
