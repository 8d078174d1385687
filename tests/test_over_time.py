"""Histories, matches in time, version comparisons and the cube, against plain versions and their laws."""

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fareframe.operators.diff import diff_versions
from fareframe.operators.history import apply_load, attach_versions, start_history
from fareframe.operators.temporal import find_spells, merge_spells, next_within
from fareframe.plans import cube, deliveries, demand, streams, zones
from fareframe.plans.model import MONEY_COLUMNS, TripSource
from tests.conftest import data_dir
from tests.rows import BASE_TRIP, trips, zone_lookup

NOON = dt.datetime(2026, 3, 8, 12)
MINUTE = dt.timedelta(minutes=1)


def day(n):
    return dt.date(2026, 1, n)


# ---------------------------------------------------------------- history


def load(spark, *rows):
    return spark.createDataFrame(rows, "id int, label string, note string")


def rows_of(history):
    return sorted(((r.id, r.label, r.valid_from, r.valid_to) for r in history.collect()), key=str)


@pytest.fixture(scope="module")
def history(spark):
    loads = [load(spark, (1, "a", "x"), (2, "b", "x"), (3, None, "x")), load(spark, (3, None, "y"), (1, "A", "x"), (4, "d", "x")), load(spark, (1, "A", "x"), (2, "b", "x"), (4, "d", "x"))]
    now = start_history(loads[0], day(1), "id")
    for n, rows in enumerate(loads[1:], 2):
        now = apply_load(now, rows, day(n), "id", ["label"])
    return loads, now.cache()


def test_history_keeps_unbroken_runs(history):
    expected = [(1, "a", day(1), day(2)), (1, "A", day(2), None), (2, "b", day(1), day(2)), (2, "b", day(3), None), (3, None, day(1), day(3)), (4, "d", day(2), None)]
    assert rows_of(history[1]) == sorted(expected, key=str)


def test_any_load_applied_again_changes_nothing(history):
    for n, rows in enumerate(history[0], 1):
        assert rows_of(apply_load(history[1], rows, day(n), "id", ["label"])) == rows_of(history[1])


def test_the_newest_load_can_be_corrected_and_older_ones_cannot(spark, history):
    right = load(spark, (1, "A", "x"), (3, None, "x"), (4, "D", "x"), (4, "D", "x"), (None, "?", "x"))
    found = rows_of(apply_load(history[1], right, day(3), "id", ["label"]))
    expected = [(1, "a", day(1), day(2)), (1, "A", day(2), None), (2, "b", day(1), day(2)), (3, None, day(1), None), (4, "d", day(2), day(3)), (4, "D", day(3), None)]
    assert found == sorted(expected, key=str)
    with pytest.raises(ValueError, match="order"):
        apply_load(history[1], right, day(2), "id", ["label"])


def test_versions_hold_from_their_first_to_before_their_last_moment(spark, history):
    midnight = dt.datetime(2026, 1, 2)
    times = [midnight - dt.timedelta(microseconds=1), midnight, dt.datetime(2025, 12, 31), dt.datetime(2026, 2, 1)]
    rows = spark.createDataFrame([(i, at) for i in (1, 2, 3, 9, None) for at in times], "a int, at timestamp_ntz")
    found = {(r.a, r.at): r.one_label for r in attach_versions(rows, history[1], "id", {"one": "a"}, ["label"], "at").collect()}
    assert len(found) == 20
    assert [found[1, t] for t in times] == ["a", "A", None, "A"]
    assert [found[2, t] for t in times] == ["b", None, None, "b"]
    assert {found[i, t] for i in (3, 9, None) for t in times} == {None}


def test_stored_zone_history_takes_later_lookups(spark):
    root = data_dir("sf0.001")
    before = zones.zone_history(spark, root).count()
    renamed = zone_lookup(spark, [(300, "Queens", "New", "Boro Zone")])
    for _ in range(2):
        history = zones.apply_zone_lookup(spark, renamed, dt.date(2026, 9, 1))
        open_rows = history.where("valid_to IS NULL")
        assert sorted(r.location_id for r in open_rows.collect()) == [*range(1, 266), 300]
    assert history.count() > before


def test_trips_since_the_revision_have_the_present_labels(spark):
    from fareframe.plans import marts

    root, revision = data_dir("sf0.001"), dt.datetime.combine(zones.REVISION, dt.time())
    then, now = (job(spark, root).where(F.col("pickup_datetime") >= F.lit(revision)) for job in (zones.trips_with_labels_at_pickup, marts.int_yellow_trips_derived_metrics))
    assert then.exceptAll(now.select(*then.columns)).isEmpty()
    assert then.count() == now.count() > 0


# ---------------------------------------------------------------- following in time


@pytest.mark.parametrize(("minutes", "bucket"), [(15, 60), (15, 10), (90, 60)])
def test_next_within_matches_a_search_of_all_pairs(spark, minutes, bucket):
    draw = random.Random(minutes + bucket)

    def rows(n):
        return [(draw.choice(["hot", "hot", "b", None]), NOON + draw.randrange(0, 400) * MINUTE, f"t{draw.randrange(1000):03}") for _ in range(n)]

    left, right = rows(300), rows(150)
    left += left[:5]
    frames = (spark.createDataFrame(r, "k string, at timestamp_ntz, id string") for r in (left, right))
    expected = []
    for k, at, i in left:
        later = [(t, j) for q, t, j in right if q == k and k and at < t <= at + minutes * MINUTE]
        expected.append((k, at, i, min(later, default=None)))
    found = [(r.k, r.at, r.id, r.next and tuple(r.next)) for r in next_within(*frames, ["k"], "at", minutes, bucket).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_spells_match_a_walk_through_time_in_any_parts(spark):
    draw = random.Random(3)
    rows = [(draw.choice("ab"), NOON + draw.randrange(0, 9000) * 5 * MINUTE) for _ in range(900)]
    rows += [("c", NOON), ("c", NOON + 30 * MINUTE), ("d", NOON), ("d", NOON + 30 * MINUTE + dt.timedelta(seconds=1))]
    expected, last = Counter(), {}
    for k, at in sorted(rows):
        if k not in last or at > last[k][1] + 30 * MINUTE:
            last[k] = [at, at]
            spell = (k, at)
        last[k][1] = at
        expected[k, last[k][0]] += 1
    draw.shuffle(rows)
    parts = [find_spells(spark.createDataFrame(rows[i::3], "k string, at timestamp_ntz"), ["k"], "at", 30) for i in range(3)]
    merged = merge_spells(parts[2].union(parts[0]).union(parts[1]), ["k"], "first", "last", "n", 30)
    assert {(r.k, r.first): r.n for r in merged.select("k", "first", "n").collect()} == expected


# ---------------------------------------------------------------- streams


REFUND = {c: -BASE_TRIP[c] for c in MONEY_COLUMNS}


def test_refunds_are_matched_once_or_set_aside(spark, tmp_path):
    def at(days, **changes):
        return {k: BASE_TRIP[k] + dt.timedelta(days=days) for k in ("tpep_pickup_datetime", "tpep_dropoff_datetime")} | changes

    late = {"tpep_dropoff_datetime": BASE_TRIP["tpep_dropoff_datetime"] + dt.timedelta(microseconds=300)}
    months = {
        "trip_delivery_2026_01.parquet": [{}, {}, at(1), at(2)],
        # A folder without a suffix. The first refund comes twice; the second differs by microseconds.
        "trip_delivery_2026_02": [REFUND, REFUND, REFUND | late, at(3)],
        # Its trip came two deliveries before, so it is set aside.
        "trip_delivery_2026_03.parquet": [at(1) | REFUND, at(3) | REFUND, at(4, tip_amount=None) | {c: -v for c, v in BASE_TRIP.items() if c in MONEY_COLUMNS and c != "tip_amount"}],
    }
    source = TripSource(f"{tmp_path}/trip_delivery_*", "")
    for name, rows in months.items():
        trips(spark, *rows).repartition(2).write.parquet(f"{tmp_path}/{name}")
        for _ in range(2):  # a restart finds nothing new
            pairs = sorted((r.pickup_datetime.day, r.refunded_amount) for r in streams.stream_refund_matches(spark, source).collect())
    assert pairs == [(15, Decimal("25.00")), (18, Decimal("25.00"))]
    aside = spark.table("unmatched_refunds").collect()
    assert sorted((r.pickup_datetime.day, r.total_amount) for r in aside) == [(15, Decimal("-25.00")), (16, Decimal("-25.00")), (19, Decimal("-25.00"))]
    found = deliveries.negative_total_refund_pairs(spark, source).collect()
    assert sorted((r.pickup_datetime.day, r.original_rows, r.refund_rows) for r in found) == [(15, 2, 2), (16, 1, 1), (18, 1, 1)]


def test_a_late_file_joins_two_spells(spark, tmp_path):
    def land(name, *minutes):
        rows = [{"tpep_pickup_datetime": NOON + m * MINUTE, "tpep_dropoff_datetime": NOON + (m + 9) * MINUTE} for m in minutes]
        trips(spark, *rows).coalesce(1).write.parquet(f"{tmp_path}/yellow_tripdata_{name}.parquet")

    def spells():
        found = streams.stream_vendor_sessions(spark, str(tmp_path)).collect()
        return sorted(((r.first_pickup - NOON) // MINUTE, (r.last_pickup - NOON) // MINUTE, r.trips) for r in found)

    land("a", 0, 10, 60, 60)
    assert spells() == [(0, 10, 2), (60, 60, 2)]
    land("b", 35, 200)
    assert spells() == spells() == [(0, 60, 5), (200, 200, 1)]


# ---------------------------------------------------------------- versions


def test_versions_differ_where_their_rows_do(spark):
    base = spark.range(3000).selectExpr("CAST(id AS string) AS id", "timestamp_ntz '2026-01-01 00:00:00' + make_dt_interval(CAST(id % 40 AS int)) AS at", "if(id % 7 = 0, null, id) AS a", "'x' AS b")
    new = base.where("id <> '5'").selectExpr("id", "at", "if(id = '7', 1, if(id = '8', null, a)) AS a", "if(id IN ('8', '9'), 'X', b) AS b").union(base.where("id = '5'").selectExpr("'new'", "at", "a", "b"))
    for part in ("at", None):
        found = {(r.id, r.change, tuple(r.changed_columns)) for r in diff_versions(base, new, "id", part).collect()}
        changed = {("7", "changed", ("a",)), ("8", "changed", ("a", "b")), ("9", "changed", ("b",))}
        assert found == changed | {("5", "removed", ()), ("new", "added", ())}
        back = {(r.id, r.change, tuple(r.changed_columns)) for r in diff_versions(new, base, "id", part).collect()}
        assert back == changed | {("5", "added", ()), ("new", "removed", ())}
        assert diff_versions(base, base.repartition(5), "id", part).isEmpty()


def test_fact_versions_differ_as_their_rows_do(spark):
    root = data_dir("sf0.001")
    tables = deliveries.delivery_tables(spark, root)
    old = deliveries.build_fact_version(spark, tables[:-1], f"{root}/earlier_zone_lookup.parquet")
    new = deliveries.build_fact_version(spark, tables, f"{root}/taxi_zone_lookup.parquet")
    gone, come = ({r.trip_id for r in a.exceptAll(b).collect()} for a, b in ((old, new), (new, old)))
    found = defaultdict(set)
    for r in deliveries.diff_fact_versions(spark, root).collect():
        found[r.change].add(r.trip_id)
    assert found["changed"] == gone & come
    assert found["removed"] == gone - come
    assert found["added"] == come - gone


# ---------------------------------------------------------------- cube and breaks


def test_cube_levels_equal_full_aggregates(spark):
    from fareframe.plans import marts

    root = data_dir("sf0.001")
    found = {(r.level, r.pickup_borough, r.pickup_month, r.payment_type_desc): r for r in cube.revenue_cube(spark, root).collect()}
    expected = defaultdict(list)
    for r in marts.int_yellow_trips_derived_metrics(spark, root).collect():
        values = {"pickup_borough": r.pickup_borough, "pickup_month": r.pickup_datetime.date().replace(day=1), "payment_type_desc": r.payment_type_desc}
        for mask in range(8):
            chosen = {d: v for i, (d, v) in enumerate(values.items()) if mask >> i & 1}
            expected[",".join(chosen), *(chosen.get(d) for d in values)].append((r.trip_id, r.total_amount))
    assert found.keys() == expected.keys()
    for key, rows in expected.items():
        distinct = len({i for i, _ in rows})
        assert (found[key].trips, found[key].revenue) == (len(rows), sum(a for _, a in rows))
        assert abs(found[key].approx_distinct_trips - distinct) <= max(1, 0.05 * distinct)


def plain_split(values, first=0):
    """The rule as stated, with means and exact fractions."""
    n, best = len(values), (0, None)
    for a in range(14, n - 13):
        left, right = values[:a], values[a:]
        gain = Fraction(a * (n - a), n) * (statistics.mean(map(Fraction, left)) - statistics.mean(map(Fraction, right))) ** 2
        if gain > best[0]:
            best = (gain, a)
    gain, a = best
    if a:
        noise = sum((x - statistics.mean(map(Fraction, part))) ** 2 for part in (values[:a], values[a:]) for x in part) / Fraction(n - 2)
        if gain > 16 * noise:
            return plain_split(values[:a], first) + plain_split(values[a:], first + a)
    return [(first, first + n - 1)]


def test_series_split_where_the_rule_says():
    draw = random.Random(8)
    series = [[5] * 151, [0] * 151, [1] * 14 + [2] * 14, [1] * 13 + [9] * 14, [3] * 60 + [9] * 91, [0] * 150 + [500]]
    for _ in range(12):
        levels = [draw.randrange(0, 30) for _ in range(3)]
        series.append([max(0, levels[i // 51] + draw.randrange(-4, 5)) for i in range(151)])
    for values in series:
        assert demand.split_series(values) == plain_split(values)
    assert demand.split_series([3] * 60 + [9] * 91) == [(0, 59), (60, 150)]


def test_breaks_count_days_without_trips(spark, tmp_path):
    """Zone 7 has two trips a day in February and none before or after; zone 8 has one trip in all."""
    start = dt.datetime(2026, 2, 1, 9)
    times = [start + dt.timedelta(days=d, hours=h) for d in range(28) for h in (0, 5)]
    rows = [{"PULocationID": 7, "tpep_pickup_datetime": t, "tpep_dropoff_datetime": t + MINUTE} for t in times]
    trips(spark, *rows, {"PULocationID": 8}).coalesce(1).write.parquet(f"{tmp_path}/yellow_tripdata.parquet")
    zone_lookup(spark).coalesce(1).write.parquet(f"{tmp_path}/taxi_zone_lookup.parquet")
    found = defaultdict(list)
    for r in demand.zone_volume_breaks(spark, str(tmp_path)).collect():
        found[r.location_id].append((r.first_date, r.last_date, r.mean_daily_trips))
    ends = dt.date(2026, 1, 1), dt.date(2026, 5, 31)
    assert sorted(found) == [*range(1, 264)]
    assert sorted(found[7]) == [(ends[0], dt.date(2026, 1, 31), 0.0), (dt.date(2026, 2, 1), dt.date(2026, 2, 28), 2.0), (dt.date(2026, 3, 1), ends[1], 0.0)]
    assert found[8] == [(*ends, 1 / 151)]
    assert found[9] == [(*ends, 0.0)]
