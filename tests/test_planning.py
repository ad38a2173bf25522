"""Peak usage, column profiles, forecasts, fare checks and repeated deliveries of monthly files."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tripkit.config import new_work_dir
from tripkit.operators.demand import forecast_demand
from tripkit.operators.fares import expect_fares, usual_fares
from tripkit.operators.quality import profile_columns
from tripkit.operators.usage import peak_usage
from tripkit.plans import files, reports
from tripkit.schemas import YELLOW_FILE_SCHEMA, ZONE_SCHEMA
from tripkit.sinks.monthly_trips import MonthlyTrips

CASES = [
    (reports.fleet_peak_usage, reports.FLEET_PEAK_USAGE_SQL),
    (reports.zone_demand_forecast, reports.ZONE_DEMAND_FORECAST_SQL),
    (files.trip_file_profile, files.TRIP_FILE_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[query.__name__ for query, _ in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    assert_matches(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


# ---------------------------------------------------------------- peak usage

def test_peak_usage_counts_days_between_and_ends_before_midnight(spark):
    def at(day, hour, minute=0):
        return dt.datetime(2024, 2, day, hour, minute)

    trips = [
        ("a", at(1, 10), at(1, 11)), ("a", at(1, 11), at(1, 12)),  # one ends as the other starts
        ("a", at(1, 23), at(4, 0)),  # on the road for two whole days, gone at midnight
        ("a", at(2, 5), at(2, 6)), ("a", at(2, 5), at(2, 6)),
        ("a", at(8, 9), at(8, 9)), ("a", at(9, 9), at(8, 9)), ("a", None, at(8, 9)),  # never underway
        ("b", at(5, 0), at(5, 1)),
    ]
    rows = peak_usage(spark.createDataFrame(trips, "fleet string, p timestamp_ntz, d timestamp_ntz"), "fleet", "p", "d")
    assert {tuple(r) for r in rows.collect()} == {
        ("a", dt.date(2024, 2, 1), 1, at(1, 10)), ("a", dt.date(2024, 2, 2), 3, at(2, 5)),
        ("a", dt.date(2024, 2, 3), 1, at(3, 0)), ("b", dt.date(2024, 2, 5), 1, at(5, 0))}


# ---------------------------------------------------------------- profiles

def test_profile_counts_values_exactly(spark):
    rows = [("f", 0.0, "é", None), ("f", -0.0, "e", None), ("f", None, "E ", None), ("f", 2.5, "E ", None), ("g", None, "", 7)]
    found = profile_columns(spark.createDataFrame(rows, "file string, n double, s string, k long"), ["file"], ["n", "s", "k"])
    assert {tuple(r) for r in found.collect()} == {
        ("f", "n", 4, 1, 2, 0.0, 2.5), ("f", "s", 4, 0, 3, None, None), ("f", "k", 4, 4, 0, None, None),
        ("g", "n", 1, 1, 0, None, None), ("g", "s", 1, 0, 1, None, None), ("g", "k", 1, 0, 1, 7.0, 7.0)}


def test_profile_counts_values_of_every_type(spark):
    nan, moment = float("nan"), dt.datetime(2020, 3, 8, 2, 30)
    values = [
        (nan, 2**53, Decimal("0.10"), moment, True), (nan, 2**53 + 1, Decimal("0.10"), moment.replace(microsecond=1), False),
        (None, None, None, None, None), (1.5, -1, Decimal("-2.00"), moment, None), (1.5, -1, Decimal("-2.00"), moment, None)]
    rows = spark.createDataFrame([(None, *v) for v in values],
                                 "file string, d double, k long, m decimal(20,2), t timestamp_ntz, b boolean")
    found = {r.column_name: tuple(r)[2:] for r in profile_columns(rows, ["file"], rows.columns[1:]).collect()}
    assert str(found.pop("d")) == "(5, 1, 2, 1.5, nan)"
    assert found == {"k": (5, 1, 3, -1.0, 2.0**53), "m": (5, 1, 2, -2.0, 0.1), "t": (5, 1, 2, None, None), "b": (5, 3, 2, None, None)}
    assert not profile_columns(rows.limit(0), ["file"], ["d", "t"]).collect()


def test_profile_sends_numbers_and_times_as_they_are(spark):
    rows = spark.createDataFrame([], "file string, d double, t timestamp_ntz")
    plan = profile_columns(rows, ["file"], ["d", "t"])._jdf.queryExecution().optimizedPlan().toString()
    assert "as string" not in plan


def test_profile_names_columns_after_counting(spark):
    rows = spark.createDataFrame([], "file string, d double, t timestamp_ntz")
    found = profile_columns(rows, ["file"], ["d", "t"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert found.columns[:2] == ["file", "column_name"]
    assert "column_name" not in plan[plan.index("Generate"):]


def test_profile_deals_out_rows_before_it_counts_values(spark):
    rows = spark.range(10).selectExpr("'f' AS file", "id")
    plan = profile_columns(rows, ["file"], ["id"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Generate") < plan.index("RebalancePartitions")


# ---------------------------------------------------------------- forecasts and fares

def test_forecast_ignores_later_trips(spark):
    first = dt.date(2024, 3, 4)
    before = [("Hill", first - dt.timedelta(7))] * 3 + [("Hill", first - dt.timedelta(14)), (None, first - dt.timedelta(400))]
    later = [("Hill", first)] * 5 + [("New", first)]

    def forecast(trips):
        rows = forecast_demand(spark.createDataFrame(trips, "pickup_zone string, pickup_date date"), first, 14, 2).collect()
        return {(r.pickup_zone, (r.pickup_date - first).days): (r.trips, r.forecast) for r in rows}

    found, without = forecast(before + later), forecast(before)
    assert len(found) == 28 and {zone for zone, _ in found} == {"Hill", None}
    assert found["Hill", 0] == (5, 2.0) and found["Hill", 7] == (0, 2.0) and found["Hill", 1] == found[None, 0] == (0, 0.0)
    assert {k: v[1] for k, v in found.items()} == {k: v[1] for k, v in without.items()}


def test_forecast_beats_repeating_the_last_week(spark, sf_small):
    forecast = reports.zone_demand_forecast(spark, sf_small).collect()
    seen = {(r.pickup_zone, r.pickup_date): r.trips for r in reports.zone_daily_demand(spark, sf_small).collect()}

    def last_week(r):
        days = (r.pickup_date - dt.date(2023, 12, 4)).days % 7
        return seen.get((r.pickup_zone, dt.date(2023, 11, 27) + dt.timedelta(days)), 0)

    assert sum((r.forecast - r.trips) ** 2 for r in forecast) < sum((last_week(r) - r.trips) ** 2 for r in forecast)


TRIP = "RatecodeID double, trip_distance double, p timestamp_ntz, d timestamp_ntz, fare_amount double"


def test_expected_fare_comes_from_the_narrowest_known_kind(spark):
    start = dt.datetime(2022, 5, 1)

    def trip(rate, miles, minutes, fare):
        return rate, miles, start, start + dt.timedelta(minutes=minutes), fare

    earlier = [trip(1.0, 2.0, 10, 12.0)] * 11 + [trip(1.0, 2.0, 40, 30.0)] * 10 + [trip(2.0, 17.0, 40, 70.0)] * 9
    fares = usual_fares(spark.createDataFrame(earlier, TRIP), "p", "d")
    later = [trip(1.0, 2.0, 10, 99.0), trip(1.0, 2.0, 40, 30.0), trip(None, 2.0, 3, 1.0), trip(2.0, 17.0, 40, 70.0)]
    rows = expect_fares(spark.createDataFrame(later, TRIP), fares, "p", "d").collect()
    assert Counter((r.expected_fare, r.fare_gap) for r in rows) == Counter([(12.0, 87.0), (30.0, 0.0), (12.0, -11.0), (30.0, 40.0)])
    nothing = expect_fares(spark.createDataFrame(later, TRIP), fares.limit(0), "p", "d").collect()
    assert {r.expected_fare for r in nothing} == {0.0}


def test_fare_check_explains_most_of_the_fares(spark, sf_small):
    rows = reports.fare_check_job(spark, sf_small)
    trips = spark.read.parquet(f"{sf_small}/yellow_trips.parquet").where(
        "trip_distance > 0.1 and fare_amount > 2 and timestampdiff(SECOND, date_trunc('SECOND', tpep_pickup_datetime),"
        " date_trunc('SECOND', tpep_dropoff_datetime)) > 60")
    usual = trips.where("source_file not like '%2023-%'").agg(F.median("fare_amount")).first()[0]
    found = rows.agg(F.count("*"), F.count("expected_fare"), F.avg(F.abs("fare_gap")), F.avg(F.abs(F.col("fare_amount") - usual))).first()
    assert found[0] == found[1] == trips.where("source_file like '%2023-%'").count()
    assert found[2] < found[3] / 2


# ---------------------------------------------------------------- repeated deliveries

def test_a_delivery_replaces_its_file_only(spark):
    blank = dict.fromkeys(YELLOW_FILE_SCHEMA.fieldNames())

    def trips(*rows):
        return spark.createDataFrame([tuple({**blank, "source_file": f, "PULocationID": zone, "trip_distance": miles}.values())
                                      for f, zone, miles in rows], YELLOW_FILE_SCHEMA)

    zones = spark.createDataFrame([(1, "North", "One", "x"), (2, "North", "Two", "x")], ZONE_SCHEMA)
    store = MonthlyTrips(spark, f"{new_work_dir(spark, 'test')}/trips", zones)
    store.deliver("yellow", trips(("y/01", 1, 1.0), ("y/01", 2, 5.0), ("y/02", 1, 3.0), ("y/02", 1, 3.0)))
    store.deliver("green", trips(("y/01", 1, 7.0)).drop("Airport_fee"))

    def state():
        summary = {r.pickup_zone: (r.total_trips, r.avg_trip_distance, r.yellow_share) for r in store.store_summary().collect()}
        return summary, sorted((r.source_file, r.trip_distance) for r in store.trips("yellow", YELLOW_FILE_SCHEMA).collect())

    assert state()[0] == {"One": (4, 3.5, 75.0), "Two": (1, 5.0, 100.0)}
    corrected = trips(("y/01", 1, 2.0), ("y/01", None, 4.0))
    for _ in range(2):
        store.deliver("yellow", corrected)
        summary, stored = state()
        assert summary == {"One": (4, 3.75, 75.0), None: (1, 4.0, 100.0)}
        assert stored == [("y/01", 2.0), ("y/01", 4.0), ("y/02", 3.0), ("y/02", 3.0)]
