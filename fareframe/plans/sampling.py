"""Repeatable trip samples chosen by the lowest trip-key hash.

The sample hash is the trip key (MD5 of the describing columns), so the same
trip is sampled wherever it appears, the sample is spread across the whole
period rather than its first rows, and the choice never changes between runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.functions import month_start
from fareframe.operators.sampling import lowest_hash_sample
from fareframe.plans.model import RAW_COLUMNS, TripModel, trip_key, trip_paths
from fareframe.sources.files import file_schemas, table_of_row
from fareframe.sources.storage import work_root

SAMPLE_ROWS = 10_000


def hash_sample(spark: SparkSession, root: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """The ``n`` raw trips with the smallest key hash across the whole source."""
    raw = TripModel(spark, root).raw()
    return lowest_hash_sample(raw, trip_key(), n).select(*RAW_COLUMNS, "sample_hash")


def hash_sample_by_month(spark: SparkSession, root: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """Per pickup month, the ``n`` raw trips with the smallest key hash."""
    raw = TripModel(spark, root).raw().withColumn("pickup_month", month_start("tpep_pickup_datetime"))
    return lowest_hash_sample(raw, trip_key(), n, by=["pickup_month"]).select(
        *RAW_COLUMNS, "pickup_month", "sample_hash"
    )


def write_samples(spark: SparkSession, paths, out: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """Write each input file's lowest-hash sample as Parquet under ``out``.

    Files that share a schema are sampled together, grouped by file; each
    sample keeps its file's own column names, order and types, and lands in
    ``out/file_name=<base name>/`` as a single file. Returns the rows written
    per file.
    """
    groups: dict[str, list[str]] = {}
    schemas = {}
    for path, schema in file_schemas(spark, paths):
        groups.setdefault(schema.json(), []).append(path)
        schemas[schema.json()] = schema
    for key, files in groups.items():
        raw = spark.read.schema(schemas[key]).parquet(*files)
        tagged = raw.withColumn("file_name", table_of_row(files))
        sample = lowest_hash_sample(tagged, trip_key(), n, by=["file_name"]).drop("sample_hash")
        (
            sample.repartition("file_name")
            .write.mode("append")
            .partitionBy("file_name")
            .parquet(out)
        )
    written = spark.read.parquet(out).select("file_name")
    return written.groupBy("file_name").agg(F.count(F.lit(1)).alias("sample_rows"))


def write_file_samples(spark: SparkSession, root: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """Sample every raw trip file into a fresh folder under the shared storage."""
    out = work_root(spark, "samples", uuid.uuid4().hex)
    return write_samples(spark, trip_paths(root), out, n)
