"""Reading drifting trip files and the typed zone lookup."""

import os

import pytest
from pyspark.sql import functions as F

from fareframe.operators.checks import column_set_mismatch
from fareframe.plans import audit, profiles, publishing
from fareframe.plans.model import RAW_COLUMNS, ZONE_LOOKUP_SCHEMA, load_zone_lookup, read_trip_source
from fareframe.sources.files import list_tables, schema_groups
from tests.conftest import data_dir
from tests.rows import trips


def write(df, folder, name):
    path = os.path.join(folder, name)
    df.coalesce(1).write.parquet(path)
    return path


def test_reordered_and_missing_columns_align(spark, scratch_dir):
    base = trips(spark, {}, {"VendorID": 2})
    write(base.select(*reversed(base.columns)), scratch_dir, "a.parquet")
    write(base.drop("Airport_fee"), scratch_dir, "b.parquet")
    out = read_trip_source(spark, os.path.join(scratch_dir, "*.parquet"))
    assert out.columns == RAW_COLUMNS
    assert out.count() == 4
    assert out.where(F.col("Airport_fee").isNull()).count() == 2
    assert column_set_mismatch(out.columns, RAW_COLUMNS) is None


def test_column_missing_everywhere_or_extra(spark, scratch_dir):
    base = trips(spark, {})
    write(base.drop("Airport_fee"), scratch_dir, "a.parquet")
    write(base.drop("Airport_fee").withColumn("new_fee", F.lit(1.0)), scratch_dir, "b.parquet")
    out = read_trip_source(spark, os.path.join(scratch_dir, "*.parquet"))
    assert column_set_mismatch(out.columns, RAW_COLUMNS) == ("Airport_fee", "new_fee")
    assert out.where(F.col("new_fee").isNull()).count() == 1


def test_case_variants_merge_and_types_widen(spark, scratch_dir):
    base = trips(spark, {})
    write(base.withColumn("passenger_count", F.col("passenger_count").cast("long")), scratch_dir, "a.parquet")
    write(base.withColumnRenamed("Airport_fee", "airport_fee").withColumn("airport_fee", F.lit(1.75)), scratch_dir, "b.parquet")
    out = read_trip_source(spark, os.path.join(scratch_dir, "*.parquet"))
    assert out.columns == RAW_COLUMNS
    assert dict(out.dtypes)["passenger_count"] == "double"
    assert sorted(r.Airport_fee for r in out.collect()) == [0.0, 1.75]


def test_given_tables_union(spark):
    out = read_trip_source(spark, os.path.join(data_dir("sf0.001"), "yellow_tripdata*.parquet"))
    types = dict(out.dtypes)
    assert out.columns == RAW_COLUMNS
    assert types["passenger_count"] == "double" and types["RatecodeID"] == "double"
    assert types["payment_type"] == "bigint" and types["VendorID"] == "int"


def test_lookup_keeps_placeholders_and_fails_on_bad_types(spark, scratch_dir):
    good = os.path.join(scratch_dir, "zones.csv")
    with open(good, "w") as f:
        # Lookup rows in the published form, placeholders included.
        f.write('"LocationID","Borough","Zone","service_zone"\n')
        f.write('1,"EWR","Newark Airport","EWR"\n')
        f.write('264,"Unknown","N/A","N/A"\n')
        f.write('265,"N/A","Outside of NYC","N/A"\n')
    rows = load_zone_lookup(spark, good).collect()
    assert rows[1].Zone == "N/A" and rows[2].Borough == "N/A"
    assert load_zone_lookup(spark, good).schema == ZONE_LOOKUP_SCHEMA
    bad = os.path.join(scratch_dir, "bad.csv")
    with open(bad, "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n')
        f.write('x1,"EWR","Newark Airport","EWR"\n')
    with pytest.raises(Exception):
        load_zone_lookup(spark, bad).collect()


def test_parquet_lookup_with_text_ids_fails(spark, scratch_dir):
    df = spark.createDataFrame([("7", "Queens", "Z", "Boro Zone"), ("seven", "Queens", "Z", "Boro Zone")],
                               "LocationID string, Borough string, Zone string, service_zone string")
    path = write(df, scratch_dir, "lookup.parquet")
    with pytest.raises(Exception):
        load_zone_lookup(spark, path).collect()


def test_lookup_keeps_repeats_and_spaces(spark, scratch_dir):
    path = os.path.join(scratch_dir, "zones.csv")
    with open(path, "w") as f:
        # Made-up lookup rows for the test: a repeated id and padded text.
        f.write('"LocationID","Borough","Zone","service_zone"\n')
        f.write('7,"Queens"," Astoria ","Boro Zone"\n')
        f.write('7,"Queens","Astoria Copy","Boro Zone"\n')
    rows = load_zone_lookup(spark, path).collect()
    assert len(rows) == 2
    assert rows[0].Zone == " Astoria "


@pytest.mark.parametrize("value", [7.5, 3e9])
def test_lookup_fails_on_ids_that_do_not_fit(spark, scratch_dir, value):
    rows = [(value, "Queens", "Z", "Boro Zone")]
    stored = write(spark.createDataFrame(rows, "LocationID double, Borough string, Zone string, service_zone string"), scratch_dir, "zones.parquet")
    text = os.path.join(scratch_dir, "zones.csv")
    with open(text, "w") as f:
        f.write(f"LocationID,Borough,Zone,service_zone\n{value:.1f},Queens,Z,Boro Zone\n")
    for path in (stored, text):
        with pytest.raises(Exception, match="does not fit"):
            load_zone_lookup(spark, path).collect()


def test_tables_may_be_folders_of_files(spark, scratch_dir):
    """Every job that tells tables apart gives the same answer for a file and for a folder."""
    source, root = data_dir("sf0.001"), scratch_dir
    for name in ("yellow_tripdata", "yellow_tripdata_legacy", "taxi_zone_lookup"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(5).write.parquet(f"{root}/{name}.parquet")
    for job in (audit.redelivered_trips, profiles.profile_schema, profiles.schema_drift_report, publishing.merge_batch_into_fact):
        one, many = (sorted(map(str, job(spark, r).collect())) for r in (source, root))
        assert one and one == many


def test_a_folder_may_hold_conflicting_types(spark, scratch_dir):
    base, path = trips(spark, {}), os.path.join(scratch_dir, "trips.parquet")
    for kind in ("long", "double", "long", "double"):
        base.withColumn("passenger_count", F.col("passenger_count").cast(kind)).write.mode("append").parquet(path)
    assert [r.passenger_count for r in read_trip_source(spark, path).collect()] == [1.0] * 4


def test_many_files_are_few_groups(spark, scratch_dir):
    spark.range(60).repartition(60).write.parquet(os.path.join(scratch_dir, "many.parquet"))
    assert len(schema_groups(spark, list_tables(spark, os.path.join(scratch_dir, "many.parquet", "part*")))) == 1
