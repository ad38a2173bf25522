"""Column functions on hand-made rows, including odd values, under a DST session zone."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripkit.functions import (
    epoch_seconds,
    exact_mean,
    hour_from_epoch_micros,
    percent_share,
    trip_category,
    weekday_name,
)


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_epoch_seconds_floor_and_zone_free(new_york):
    rows = [
        (dt.datetime(1969, 12, 31, 23, 59, 59, 500000), -1),
        (dt.datetime(1969, 12, 31, 23, 59, 58), -2),
        (dt.datetime(1970, 1, 1, 0, 0, 0, 900000), 0),
        (dt.datetime(2024, 3, 10, 2, 30, 0), 1710037800),  # no such local time in New York
        (dt.datetime(2024, 11, 3, 1, 30, 0, 250000), 1730597400),  # an ambiguous one
        (None, None),
    ]
    df = new_york.createDataFrame([(r[0],) for r in rows], "ts timestamp_ntz")
    got = [r[0] for r in df.select(epoch_seconds("ts")).collect()]
    assert got == [r[1] for r in rows]


def test_hour_from_epoch_micros(spark):
    df = spark.createDataFrame([(0,), (-1,), (3_600_000_000 * 25 + 5,), (1432337641000000,), (None,)], "m bigint")
    assert [r[0] for r in df.select(hour_from_epoch_micros("m")).collect()] == [0, 23, 1, 23, None]


def test_weekday_names_and_categories(spark):
    df = spark.createDataFrame([(1, 1.99), (7, 2.0), (0, 10.0), (None, 10.01), (3, None)], "d int, km double")
    got = df.select(weekday_name("d"), trip_category("km")).collect()
    assert [tuple(r) for r in got] == [
        ("Sunday", "Short"), ("Saturday", "Medium"), ("NA", "Medium"), ("NA", "Long"), ("Tuesday", None)]


def test_exact_mean_and_share(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1), (None, 0), (0.3, 1)], "x double, y int")
    r = df.agg(exact_mean("x").alias("m"), percent_share(F.sum("y"), F.count("*")).alias("s")).first()
    assert r["m"] == 0.6 / 3 and r["s"] == 75.0  # exact cents sum, then one division
    assert df.agg(percent_share(F.sum("y"), F.lit(0))).first()[0] is None
    empty = df.filter("x IS NULL").agg(exact_mean("x")).first()[0]
    assert empty is None


def test_scale_settings():
    from tripkit.config import MiB, scale_settings

    tb = 1024 * 1024 * MiB
    conf = scale_settings(100 * tb, total_cores=8000)
    parts = int(conf["spark.sql.shuffle.partitions"])
    assert parts % 8000 == 0 and parts * 256 * MiB >= 100 * tb
    small = scale_settings(10 * MiB, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "8"


_EPOCH = dt.datetime(1970, 1, 1)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)),
                min_size=1, max_size=40))
def test_time_features_match_calendar_arithmetic(new_york, values):
    from tripkit.functions import pickup_hour, weekday_number

    df = new_york.createDataFrame([(v,) for v in values], "ts timestamp_ntz")
    got = df.select(epoch_seconds("ts"), pickup_hour("ts"), weekday_number("ts")).collect()
    for v, row in zip(values, got):
        delta = v - _EPOCH
        seconds = delta.days * 86400 + delta.seconds  # floor: timedelta normalizes microseconds
        assert tuple(row) == (seconds, v.hour, (v.isoweekday() % 7) + 1)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-10**9, 10**9)), min_size=1, max_size=50))
def test_exact_measures_match_decimal_arithmetic(spark, cents):
    from decimal import Decimal

    from tripkit.functions import exact_sum

    values = [None if c is None else c / 100 for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(exact_sum("x").alias("s"), exact_mean("x").alias("m")).first()
    present = [Decimal(c) / 100 for c in cents if c is not None]
    if not present:
        assert got["s"] is None and got["m"] is None
    else:
        total = sum(present)
        assert got["s"] == float(total)
        assert got["m"] == float(total) / len(present)
