"""Upserting a batch by key into a table that is stored in parts, rewriting only the parts that the batch touches."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareframe.sources.storage import publish_table, store_rows

_PART = "_part"
_HASH = "_hash"
#: Parts that a task writes at the same time; rows of any further ones are sorted first.
_OPEN_PARTS = 16
#: Shared hashes that travel to all executors, some tens of bytes each; more are joined by a shuffle.
_MOST_BROADCAST = 2_000_000


def _shared(hashes: DataFrame) -> DataFrame:
    """Hashes found on several rows, stored once and broadcast unless they are too many."""
    shared = store_rows(hashes.groupBy(_HASH).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(_HASH), "shared-keys")
    return F.broadcast(shared) if shared.count() <= _MOST_BROADCAST else shared


def _rows_by_hash(rows: DataFrame, by: list[str], hashes: DataFrame, how: str) -> DataFrame:
    return rows.withColumn(_HASH, F.xxhash64(*by)).join(hashes, _HASH, how).select(*rows.columns)


def distinct_rows(rows: DataFrame, by: list[str]) -> DataFrame:
    """The distinct rows, found by columns ``by`` that tell most rows apart.

    Only hashes of these columns are shuffled, and the rows that share one. If more than
    two million hashes are shared, Spark may shuffle all rows to look them up.
    """
    shared = _shared(rows.select(F.xxhash64(*by).alias(_HASH)))
    return _rows_by_hash(rows, by, shared, "left_anti").unionByName(_rows_by_hash(rows, by, shared, "left_semi").distinct())


def upsert_by_key(current: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Distinct batch rows plus distinct current rows whose key the batch does not carry.

    Rows are distinct over all columns with NULLs equal, so the result holds
    no exact repeats; several differing batch versions of a key are all kept.
    Applying the same batch again gives the same rows. A row whose key no other
    row has stays as it is, so only hashes of the keys are shuffled, and the
    rows that share one.
    """
    shared = _shared(current.select(F.xxhash64(key).alias(_HASH)).unionByName(batch.select(F.xxhash64(key).alias(_HASH))))
    alone = [_rows_by_hash(rows, [key], shared, "left_anti") for rows in (batch, current)]
    old, new = (_rows_by_hash(rows, [key], shared, "left_semi") for rows in (current, batch))
    new_keys = new.select(key).where(F.col(key).isNotNull()).distinct()
    # Exact copies collapse before the join, so a key repeated on many stored
    # rows reaches the anti-join as one row per partition.
    survivors = old.distinct().join(new_keys, key, "left_anti")
    return alone[0].unionByName(alone[1]).unionByName(new.distinct()).unionByName(survivors)


def _index(name: str) -> str:
    return f"{name}_parts"


def _write_parts(rows: DataFrame, name: str, location: str, part: Column) -> dict[str, str]:
    """Write ``rows`` to a new folder and return the path of each part, of which there are few."""
    folder = f"{location.rstrip('/')}/{name}/v{time.time_ns()}_{uuid.uuid4().hex[:8]}"
    seen = Observation(f"parts_{uuid.uuid4().hex[:8]}")
    labelled = rows.withColumn(_PART, F.coalesce(part, F.lit("none"))).observe(seen, F.collect_set(_PART).alias("parts"))
    conf, writers = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    # Each task writes its rows where they are: neither a shuffle nor a sort moves whole rows.
    conf.set(writers, _OPEN_PARTS)
    try:
        labelled.write.partitionBy(_PART).parquet(folder)
    finally:
        conf.set(writers, before)
    return {p: f"{folder}/{_PART}={p}" for p in seen.get["parts"] or []}


def _publish_index(spark: SparkSession, paths: dict[str, str], name: str, location: str) -> None:
    publish_table(spark.createDataFrame(sorted(paths.items()), "part string, path string").coalesce(1), _index(name), location)


def part_paths(spark: SparkSession, name: str) -> dict[str, str]:
    """Where each part of a stored table lies at present."""
    return {r["part"]: r["path"] for r in spark.table(_index(name)).collect()}


def read_parts(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def publish_parts(rows: DataFrame, name: str, location: str, part: Column, key: str | None = None) -> None:
    """Store ``rows`` as table ``name`` in one folder for each value of ``part``, a short text such as a month.

    Exact repeats are stored once, as they are after a merge, which leaves most parts as they are.
    They are looked for among rows with the same ``key``, or by all columns if none is given.
    """
    _publish_index(rows.sparkSession, _write_parts(distinct_rows(rows, [key] if key else rows.columns), name, location, part), name, location)


def merge_into_parts(spark: SparkSession, name: str, batch: DataFrame, key: str, location: str, part: Column) -> DataFrame:
    """Upsert ``batch`` into the table ``name`` by ``key`` and return the table's content.

    The key determines the part, so rows that the batch can replace lie in its own parts. Only these
    are read and written anew; all others keep their files. An index says where each part lies, and
    it moves in one step once everything is written. So a stop midway leaves the old table whole.
    """
    paths = part_paths(spark, name)
    touched = [r[0] for r in batch.select(F.coalesce(part, F.lit("none"))).distinct().collect()]
    current = read_parts(spark, [paths[p] for p in touched if p in paths], batch.schema)
    paths |= _write_parts(upsert_by_key(current, batch, key), name, location, part)
    _publish_index(spark, paths, name, location)
    return read_parts(spark, list(paths.values()), batch.schema)
