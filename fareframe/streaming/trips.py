"""Structured Streaming builds of the staged trips, the fact and hourly counts.

Trip files drift in types between layouts (a count stored as bigint in one
file and double in another), which a streaming Parquet source with one fixed
schema cannot read. So the stream tracks *files*: the file source lists newly
landed files and records them in the checkpoint, and each micro-batch reads
its files, aligning every file's columns to the declared raw schema by name
(ignoring case) and casting to the declared types.

Each micro-batch writes its output to a folder named after its batch id. A
batch replayed after a stop (one that ran but was not yet committed to the
checkpoint) finds its folder's commit marker and is skipped, or, if the
earlier attempt did not finish, rewrites the folder. So the output holds each
raw row exactly once, however often the job stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fareframe.functions import hour_start
from fareframe.operators.temporal import find_spells, merge_spells
from fareframe.plans.model import (
    FACT_COLUMNS,
    RAW_SCHEMA,
    ZONE_LOOKUP_SCHEMA,
    add_metrics,
    enrich_with_zones,
    load_zone_lookup,
    plausible_trips,
    stage_trips,
    stage_zones,
)
from fareframe.sources.files import read_by_name

BATCH_COLUMN = "batch_id"

# Fixed schema of the binary-file source; only ``path`` is ever read.
_FILE_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def landed_files(spark: SparkSession, pattern: str, max_files_per_trigger: int = 100) -> DataFrame:
    """A stream with one row (``path``) per newly landed file matching ``pattern``."""
    return (
        spark.readStream.format("binaryFile")
        .schema(_FILE_LISTING)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(pattern)
        .select("path")
    )


def _committed(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a finished write (its ``_SUCCESS`` marker)."""
    try:
        spark.read.text(f"{folder}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def _batch_writer(out: str, build: Callable[[SparkSession, list[str]], DataFrame]):
    """foreachBatch function: build rows from the batch's files into ``out/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{out.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
        if _committed(spark, folder):
            return
        files = sorted(r["path"] for r in batch.select("path").collect())
        if not files:
            return
        build(spark, files).write.mode("overwrite").parquet(folder)

    return write


def read_raw_fixed(spark: SparkSession, files: list[str]) -> DataFrame:
    """Raw rows of ``files`` in the declared schema, fixed up front."""
    return read_by_name(spark, files, schema=RAW_SCHEMA)


def start_file_stream(
    spark: SparkSession,
    pattern: str,
    out: str,
    checkpoint: str,
    build: Callable[[SparkSession, list[str]], DataFrame],
    available_now: bool = True,
    max_files_per_trigger: int = 100,
) -> StreamingQuery:
    """Start a stream that applies ``build`` to each batch of landed files."""
    writer = (
        landed_files(spark, pattern, max_files_per_trigger)
        .writeStream.foreachBatch(_batch_writer(out, build))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stage_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """Staged trips of the given raw files."""
    return stage_trips(read_raw_fixed(spark, files))


def fact_builder(zone_lookup_path: str) -> Callable[[SparkSession, list[str]], DataFrame]:
    """A batch builder of fact rows, joined to the static zone lookup."""

    def build(spark: SparkSession, files: list[str]) -> DataFrame:
        zones = stage_zones(load_zone_lookup(spark, zone_lookup_path))
        plausible = plausible_trips(stage_files(spark, files))
        return add_metrics(enrich_with_zones(plausible, zones)).select(*FACT_COLUMNS)

    return build


def read_batches(spark: SparkSession, out: str, template: DataFrame) -> DataFrame:
    """The table a file stream has written so far, with ``template``'s columns.

    Before the first batch lands the result is ``template`` itself, which
    should be empty.
    """
    try:
        return spark.read.parquet(out).select(*template.columns)
    except AnalysisException:
        return template


def empty_staged(spark: SparkSession) -> DataFrame:
    """An empty staged-trips table (the shape of a stream's staged output)."""
    return stage_trips(spark.createDataFrame([], RAW_SCHEMA))


def empty_fact(spark: SparkSession) -> DataFrame:
    """An empty fact table (the shape of a stream's fact output)."""
    zones = stage_zones(spark.createDataFrame([], ZONE_LOOKUP_SCHEMA))
    return add_metrics(enrich_with_zones(plausible_trips(empty_staged(spark)), zones)).select(*FACT_COLUMNS)


def hourly_counter(zone_lookup_path: str) -> Callable[[SparkSession, list[str]], DataFrame]:
    """A batch builder of plausible trips per pickup hour and zone.

    The counts of a batch are stored under its id, so a batch that is replayed replaces its own
    counts; :func:`current_hourly_counts` adds the batches up. Rows count however late they land.
    """
    facts = fact_builder(zone_lookup_path)

    def build(spark: SparkSession, files: list[str]) -> DataFrame:
        hour = hour_start("pickup_datetime").alias("hour_start")
        return facts(spark, files).groupBy(hour, "pickup_location_id").agg(F.count(F.lit(1)).alias("trips"))

    return build


def current_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """The count of each (hour, zone) over all batches so far."""
    template = spark.createDataFrame([], "hour_start timestamp_ntz, pickup_location_id int, trips long")
    return read_batches(spark, out, template).groupBy("hour_start", "pickup_location_id").agg(F.sum("trips").alias("trips"))


#: A pause of more minutes than this ends a spell of pickups.
SPELL_PAUSE = 30
_SPELL_KEYS = ["vendor_id", "pickup_location_id"]


def find_trip_spells(spark: SparkSession, files: list[str]) -> DataFrame:
    """Each vendor's runs of plausible pickups in a zone, among the given raw files alone."""
    return find_spells(plausible_trips(stage_files(spark, files)), _SPELL_KEYS, "pickup_datetime", SPELL_PAUSE)


def current_spells(spark: SparkSession, out: str) -> DataFrame:
    """The spells over all batches so far.

    A batch stores only its own spells. Joined with those of other batches, they give the spells
    of all rows together, so a row that arrives late can lengthen a spell or join two of them.
    """
    template = spark.createDataFrame([], "vendor_id int, pickup_location_id int, first timestamp_ntz, last timestamp_ntz, n long")
    spells = merge_spells(read_batches(spark, out, template), _SPELL_KEYS, "first", "last", "n", SPELL_PAUSE)
    return spells.select(*_SPELL_KEYS, F.col("first").alias("first_pickup"), F.col("last").alias("last_pickup"), F.col("n").alias("trips"))
