"""Small hand-built trips and histories with results worked out by hand.

All rows are made up for these tests. Zone ids 2 and 3 share the name Beta; id 99
has no zone. VendorID carries a trip number so selections can be compared.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripkit import schemas
from tripkit.functions import trip_category
from tripkit.operators import aggregates as agg
from tripkit.operators import changes, filters, history
from tripkit.operators.conform import unify_fleets
from tripkit.operators.enrich import (
    PICKUP_DROPOFF_NAMES,
    ZoneLookup,
    add_time_features,
    either_fleet_time,
)

T = dt.datetime
TRIPS = [
    # id, fleet, pickup, dropoff, PU, DO, passengers, distance, fare, tip, total
    (1, "yellow", T(2024, 1, 7, 8, 0), T(2024, 1, 7, 8, 10), 1, 2, 1, 2.0, 10.0, 2.0, 12.0),
    (2, "yellow", T(2024, 1, 7, 23, 55), T(2024, 1, 8, 0, 25), 1, 3, 6, 10.0, 35.0, 5.0, 40.0),
    (3, "yellow", T(2024, 1, 8, 9, 0), T(2024, 1, 8, 9, 1), 1, 2, 1, 1.0, 30.0, 0.0, 30.0),
    (4, "green", T(2024, 1, 8, 10, 0), T(2024, 1, 8, 10, 20), 1, 2, 2, 11.0, 40.0, 1.0, 41.0),
    (5, "yellow", T(2024, 1, 9, 12, 0), T(2024, 1, 9, 12, 5), 2, 1, 1, 0.1, 5.0, None, 5.0),
    (6, "green", T(2024, 1, 10, 13, 0), T(2024, 1, 10, 13, 15), 3, 99, 0, 3.9, 12.0, 3.0, 15.0),
    (7, "yellow", T(2024, 1, 13, 14, 0), T(2024, 1, 13, 14, 30), 99, 1, 7, 5.0, 2.0, 29.0, 31.0),
    (8, "green", T(2024, 1, 11, 15, 0), T(2024, 1, 11, 14, 59), None, 1, 1, None, -4.0, 0.0, -4.0),
    (9, "green", T(2024, 1, 12, 16, 0), T(2024, 1, 12, 16, 10), 1, 3, 1, 0.0, 20.0, 2.0, 22.0),
]


@pytest.fixture(scope="module")
def golden(spark):
    zones = spark.createDataFrame([(1, "Alpha"), (2, "Beta"), (3, "Beta")], "LocationID bigint, Zone string")
    yellow = spark.createDataFrame(
        [(t[0], t[2], t[3], float(t[6]), t[7], t[4], t[5], t[8], t[9], t[10]) for t in TRIPS if t[1] == "yellow"],
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, trip_distance double, PULocationID bigint, DOLocationID bigint, "
        "fare_amount double, tip_amount double, total_amount double",
    )
    green = spark.createDataFrame(
        [(t[0], t[2], t[3], float(t[6]), t[7], t[4], t[5], t[8], t[9], t[10]) for t in TRIPS if t[1] == "green"],
        "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, trip_distance double, PULocationID int, DOLocationID int, "
        "fare_amount double, tip_amount double, total_amount double",
    )
    return yellow, green, zones, unify_fleets(yellow, green)


def _ids(df):
    return sorted(r["VendorID"] for r in df.select("VendorID").collect())


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))


def test_zone_summary(golden):
    _, _, zones, trips = golden
    out = agg.zone_summary(ZoneLookup(zones).attach(trips, "PULocationID", "pickup_zone"))
    assert _rows(out, out.columns) == _rows_expected([
        ("Alpha", 5, 4.8, 29.0, 2.0, 11.0, 0.0, 60.0, 40.0),
        ("Beta", 2, 2.0, 10.0, 3.0, 3.9, 3.0, 50.0, 50.0),
        (None, 2, 5.0, 13.5, 14.5, 5.0, 0.0, 50.0, 50.0),
    ])


def _rows_expected(rows):
    return sorted(rows, key=lambda r: tuple(str(x) for x in r))


def test_weekday_summary(golden):
    _, _, zones, trips = golden
    trips = trips.withColumn("pickup_day_of_week", F.dayofweek("tpep_pickup_datetime"))
    out = agg.zone_weekday_summary(ZoneLookup(zones).attach(trips, "PULocationID", "pickup_zone"))
    assert _rows(out, out.columns) == _rows_expected([
        ("Alpha", "Sunday", 50.0), ("Alpha", "Monday", 0.0), ("Beta", "Tuesday", 0.0), (None, "Saturday", 100.0)])


def test_green_routes(golden):
    _, green, zones, _ = golden
    routes = ZoneLookup(zones).attach_roles(green, PICKUP_DROPOFF_NAMES)
    rev = agg.route_revenue(routes)
    stats = agg.route_stats(routes)
    assert _rows(rev, rev.columns) == _rows_expected([
        ("Alpha", "Beta", 2, 63.0, 30.0), ("Beta", None, 1, 15.0, 12.0), (None, "Alpha", 1, -4.0, -4.0)])
    assert _rows(stats, stats.columns) == _rows_expected([
        ("Alpha", "Beta", 5.5, 30.0, 2), ("Beta", None, 3.9, 12.0, 1), (None, "Alpha", None, -4.0, 1)])


def test_selections(golden):
    _, _, _, trips = golden
    assert _ids(filters.filter_plausible_trips(add_time_features(trips))) == [1, 2]
    unified = add_time_features(trips, either_fleet_time("pickup"), either_fleet_time("dropoff"))
    assert _ids(filters.filter_plausible_trips(unified)) == [1, 2, 4, 6]
    assert _ids(filters.filter_valid_trips(trips)) == [1, 2, 3, 4, 5]
    labelled = trips.withColumn("c", trip_category("trip_distance"))
    assert _ids(labelled.filter("c = 'Short'")) == [3, 5, 9]
    assert _ids(labelled.filter("c = 'Medium'")) == [1, 2, 6, 7]
    assert _ids(labelled.filter("c = 'Long'")) == [4]


def test_delete_zone_leaves_the_rest(spark, golden):
    _, _, zones, trips = golden
    named = ZoneLookup(zones).attach(trips, "PULocationID", "pickup_zone_name")
    hist = named.select(
        F.lit(0).cast("bigint").alias("_version"), F.col("VendorID").cast("string").alias("_row_id"),
        F.lit("INSERT").alias("_action"), "VendorID", "pickup_zone_name")
    deletes = history.delete_where(hist, F.col("pickup_zone_name") == "Alpha", 1)
    after = history.state_at(hist.unionByName(deletes))
    assert _ids(after) == [5, 6, 7, 8]


HISTORY = [
    (0, "r1", "INSERT", "Alpha", 1.0), (0, "r2", "INSERT", "Beta", 2.0), (0, "r3", "INSERT", "Beta", 2.0),
    (1, "r4", "INSERT", None, 3.0), (2, "r4", "DELETE", None, 3.0),
    (3, "r1", "DELETE", "Alpha", 1.0), (3, "r1", "INSERT", "Alpha", 9.0),
    (4, "r2", "DELETE", "Beta", 2.0), (4, "r3", "DELETE", "Beta", 2.0),
    (5, "r5", "INSERT", "Beta", 2.0), (5, "r6", "INSERT", "Beta", 2.0),
]


@pytest.mark.parametrize("a,b,expected", [
    (0, 1, [("r4", "INSERT", False, 3.0)]),
    (1, 2, [("r4", "DELETE", False, 3.0)]),
    (0, 2, []),
    (0, 3, [("r1", "DELETE", True, 1.0), ("r1", "INSERT", True, 9.0)]),
    (3, 5, [("r2", "DELETE", False, 2.0), ("r3", "DELETE", False, 2.0),
            ("r5", "INSERT", False, 2.0), ("r6", "INSERT", False, 2.0)]),
])
def test_net_change_scenarios(spark, a, b, expected):
    hist = spark.createDataFrame(HISTORY, "_version bigint, _row_id string, _action string, zone string, amount double")
    out = changes.net_changes(hist, a, b)
    assert sorted((r["_row_id"], r["action"], r["is_update"], r["amount"]) for r in out.collect()) == sorted(expected)


def test_state_plus_net_changes_is_the_later_state(spark):
    hist = spark.createDataFrame(HISTORY, "_version bigint, _row_id string, _action string, zone string, amount double")
    for a in range(6):
        for b in range(a, 6):
            before = {r["_row_id"]: tuple(r)[1:] for r in history.state_at(hist, a).collect()}
            for r in changes.net_changes(hist, a, b).orderBy("action").collect():
                if r["action"] == "DELETE":
                    del before[r["_row_id"]]
                else:
                    before[r["_row_id"]] = (r["zone"], r["amount"])
            after = {r["_row_id"]: tuple(r)[1:] for r in history.state_at(hist, b).collect()}
            assert before == after, (a, b)


def test_schema_columns():
    assert len(schemas.UNIFIED_TRIP_SCHEMA.fields) == 24
    assert len(schemas.RAW_TRIP_SCHEMA.fields) == 23
