"""Jobs whose answer allows a choice or an error, checked by brute force and bounds."""

import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fareframe.plans import estimates, profiles, sampling
from fareframe.plans.model import TripModel, trip_key
from tests.conftest import data_dir


def test_hash_sample_is_the_lowest_hashes(spark):
    root = data_dir("sf0.01")
    raw = TripModel(spark, root).raw()
    hashes = sorted(r.h for r in raw.select(trip_key().alias("h")).collect())
    sample = sampling.hash_sample(spark, root, n=5000)
    got = sorted(r.sample_hash for r in sample.select("sample_hash").collect())
    assert got == hashes[:5000]
    assert sample.columns[-1] == "sample_hash" and len(sample.columns) == 21


def test_hash_sample_by_month_per_month(spark):
    root = data_dir("sf0.01")
    raw = TripModel(spark, root).raw().select(
        F.trunc(F.to_date("tpep_pickup_datetime"), "month").alias("m"), trip_key().alias("h")
    )
    by_month: dict = {}
    for r in raw.collect():
        by_month.setdefault(r.m, []).append(r.h)
    sample = sampling.hash_sample_by_month(spark, root, n=3000)
    got: dict = {}
    for r in sample.select("pickup_month", "sample_hash").collect():
        got.setdefault(r.pickup_month, []).append(r.sample_hash)
    assert {m: sorted(h) for m, h in got.items()} == {m: sorted(h)[:3000] for m, h in by_month.items()}


def test_file_samples_keep_each_files_schema(spark, scratch_dir):
    root = data_dir("sf0.01")
    out = os.path.join(scratch_dir, "samples")
    counts = {r.file_name: r.sample_rows for r in sampling.write_samples(spark, os.path.join(root, "yellow_tripdata*.parquet"), out, 5000).collect()}
    for name in ("yellow_tripdata.parquet", "yellow_tripdata_legacy.parquet"):
        source = pq.read_schema(os.path.join(root, name))
        folder = os.path.join(out, f"file_name={name}")
        files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        assert len(files) == 1
        written = pq.read_schema(os.path.join(folder, files[0]))
        assert written.names == source.names
        assert [str(t) for t in written.types] == [str(t) for t in source.types]
        assert counts[name] == min(5000, pq.read_metadata(os.path.join(root, name)).num_rows)
    again = os.path.join(scratch_dir, "again")
    sampling.write_samples(spark, os.path.join(root, "yellow_tripdata*.parquet"), again, 5000)
    for name in ("yellow_tripdata.parquet", "yellow_tripdata_legacy.parquet"):
        tables = []
        for base in (out, again):
            folder = os.path.join(base, f"file_name={name}")
            table = pq.read_table(os.path.join(folder, next(f for f in os.listdir(folder) if f.endswith(".parquet"))))
            tables.append(sorted((tuple(r.values()) for r in table.to_pylist()), key=repr))
        assert tables[0] == tables[1]


def test_approx_top_zones_bounds(spark):
    root = data_dir("sf0.01")
    fact = TripModel(spark, root).fact()
    n = fact.count()
    true = Counter({r.pickup_location_id: r["count"] for r in fact.groupBy("pickup_location_id").count().collect()})
    tenth = sorted(true.values(), reverse=True)[9]
    got = {r.pickup_location_id: r.est_trips for r in estimates.approx_top_pickup_zones(spark, root).collect()}
    assert len(got) == 10
    for zone, est in got.items():
        assert abs(est - true[zone]) <= 0.001 * n
        assert true[zone] >= tenth - 0.002 * n
    for zone, c in true.items():
        if c > tenth + 0.002 * n:
            assert zone in got


def test_approx_quantiles_by_borough_bounds(spark):
    root = data_dir("sf0.01")
    fact = TripModel(spark, root).fact()
    values: dict = {}
    for r in fact.select("pickup_borough", "trip_duration_minutes").collect():
        values.setdefault(r.pickup_borough, []).append(r.trip_duration_minutes)
    for r in estimates.approx_duration_quantiles_by_borough(spark, root).collect():
        xs = values[r.pickup_borough]
        assert r.trips == len(xs)
        for q, v in ((0.5, r.p50_minutes), (0.9, r.p90_minutes), (0.99, r.p99_minutes)):
            assert v in xs
            assert sum(x <= v for x in xs) >= (q - 0.01) * len(xs)
            assert sum(x >= v for x in xs) >= (1 - q - 0.01) * len(xs)


def test_approx_distinct_keys_within_five_percent(spark):
    root = data_dir("sf0.01")
    exact = profiles.profile_key(spark, root).collect()[0]
    est = estimates.approx_distinct_trip_keys(spark, root).collect()[0]
    assert est.total_rows == exact.total_rows
    assert abs(est.approx_distinct_keys - exact.distinct_natural_keys) <= 0.05 * exact.distinct_natural_keys


def test_approx_range_profile_medians_within_rank_error(spark):
    root = data_dir("sf0.01")
    exact = profiles.profile_ranges(spark, root).collect()[0].asDict()
    approx = profiles.approx_profile_ranges(spark, root).collect()[0].asDict()
    raw = TripModel(spark, root).raw()
    fares = [r.fare_amount for r in raw.select("fare_amount").collect() if r.fare_amount is not None]
    v = approx["median_fare"]
    assert v in fares
    assert sum(x <= v for x in fares) >= 0.49 * len(fares) and sum(x >= v for x in fares) >= 0.49 * len(fares)
    for k in exact:
        if not k.startswith("median_"):
            assert exact[k] == approx[k], k


def test_file_inventory_matches_file_metadata(spark):
    root = data_dir("sf0.01")
    got = {r.file_name: (r.row_count, r.size_bytes) for r in profiles.file_inventory(spark, root).collect()}
    expected = {}
    for name in ("yellow_tripdata.parquet", "yellow_tripdata_legacy.parquet"):
        path = os.path.join(root, name)
        expected[name] = (pq.read_metadata(path).num_rows, os.path.getsize(path))
    expected["total"] = tuple(sum(v[i] for v in expected.values()) for i in range(2))
    assert got == expected


def test_profile_schema_lists_stored_columns(spark):
    root = data_dir("sf0.01")
    spark_names = {"int32": "int", "int64": "bigint", "double": "double", "string": "string", "large_string": "string", "timestamp[us]": "timestamp_ntz"}
    expected = set()
    for name in ("yellow_tripdata", "yellow_tripdata_legacy"):
        schema = pq.read_schema(os.path.join(root, name + ".parquet"))
        for i, (col, typ) in enumerate(zip(schema.names, schema.types)):
            expected.add((name, i + 1, col, spark_names[str(typ)]))
    got = {tuple(r) for r in profiles.profile_schema(spark, root).collect()}
    assert got == expected and len(got) == 39


def test_schema_drift_report_flags_drift(spark):
    rows = {r.column_name: r for r in profiles.schema_drift_report(spark, data_dir("sf0.01")).collect()}
    assert len(rows) == 20
    assert rows["passenger_count"].drifted and rows["passenger_count"].data_types == ["bigint", "double"]
    assert rows["Airport_fee"].spellings == ["Airport_fee", "airport_fee"] and rows["Airport_fee"].drifted
    assert rows["cbd_congestion_fee"].missing_from == ["yellow_tripdata_legacy"]
    assert not rows["VendorID"].drifted
    assert rows["VendorID"].present_in == ["yellow_tripdata", "yellow_tripdata_legacy"]
