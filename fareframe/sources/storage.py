"""Storing results: session views, whole-table replacement and partition replacement.

A stored table is a directory of Parquet files under a storage location, one
directory per written version, with the catalog table pointing at the newest
one. A new version is written in full before the pointer moves, so a reader
(or a job stopped halfway) sees either the old table or the new one, never a
mix. Earlier versions stay in place for recovery.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession, *parts: str) -> str:
    """A folder for stored tables and stream progress under the shared storage.

    Uses the cluster's ``spark.checkpoint.dir`` when it is set, else the SQL
    warehouse directory. ``parts`` are appended as sub-folders.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    base = base.rstrip("/")
    return "/".join([base, "fareframe", *parts])


def store_rows(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared storage and read it back, with its real size known."""
    path = work_root(df.sparkSession, "steps", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _columns(df: DataFrame) -> list[tuple[str, str, str | None]]:
    return [(f.name, f.dataType.simpleString(), f.metadata.get("comment")) for f in df.schema.fields]


def publish_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Store ``df`` as table ``name``, replacing any earlier content in full.

    The rows go to a new version folder under ``location/name``; only after
    the write has committed does the catalog entry move to it.
    """
    spark = df.sparkSession
    version = f"v{time.time_ns()}_{uuid.uuid4().hex[:8]}"
    path = f"{location.rstrip('/')}/{name}/{version}"
    df.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(name) and _columns(spark.table(name)) != _columns(df):
        # The catalog cannot change a table's columns; dropping the entry leaves the files.
        spark.sql(f"DROP TABLE {_quote(name)}")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def publish_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Store ``df`` partitioned by ``partition_col``, replacing only the partitions it holds.

    Partitions absent from ``df`` keep their stored rows. The set of values
    written is observed during the write itself (one value per partition, so
    it is as small as the partition count), and the stored row count of each
    of those partitions is returned.
    """
    spark = df.sparkSession
    seen = Observation(f"written_{uuid.uuid4().hex[:8]}")
    # One writer per partition value, and several for a large one.
    observed = df.hint("rebalance", F.col(partition_col)).observe(seen, F.collect_set(F.col(partition_col)).alias("values"))
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    values = list(seen.get["values"] or [])
    stored = spark.read.parquet(path)
    touched = stored.where(F.col(partition_col).isin(values)) if values else stored.limit(0)
    return touched.groupBy(partition_col).agg(F.count(F.lit(1)).alias("trips"))
