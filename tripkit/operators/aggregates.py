"""Summaries by zone, weekday, hour and route.

Groups are keyed by zone *name* (ids sharing a name merge; unmatched trips form one
null group). Each summary is a single ``groupBy().agg``: Spark aggregates partially
before the shuffle, so a zone holding a large share of trips costs one partial row per
task, not a hot reducer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions import exact_mean, exact_sum, percent_share, weekday_name
from tripkit.functions.measures import SCALE
from tripkit.operators.filters import passes, plausible_condition

HIGH_PRICE = 30


def row_count(df: DataFrame) -> int:
    return df.count()


def zone_stats_columns():
    return [
        F.count(F.lit(1)).alias("total_trips"),
        exact_mean("trip_distance").alias("avg_trip_distance"),
        exact_mean("total_amount").alias("avg_total_amount"),
        exact_mean("tip_amount").alias("avg_tip_amount"),
        F.max("trip_distance").alias("max_trip_distance"),
        F.min("tip_amount").alias("min_tip_amount"),
    ]


def zone_stats(trips: DataFrame, zone_col="pickup_zone") -> DataFrame:
    return trips.groupBy(zone_col).agg(*zone_stats_columns())


def zone_fleet_counts(trips: DataFrame, zone_col="pickup_zone") -> DataFrame:
    return trips.groupBy(zone_col).agg(
        F.count_if(F.col("taxi_type") == "yellow").alias("yellow_trips"),
        F.count_if(F.col("taxi_type") == "green").alias("green_trips"),
    )


def zone_summary(trips: DataFrame, zone_col="pickup_zone") -> DataFrame:
    """Per zone: count, mean distance/amount/tip, max distance, min tip, fleet shares."""
    agg = trips.groupBy(zone_col).agg(
        *zone_stats_columns(),
        F.count_if(F.col("taxi_type") == "yellow").alias("_yellow"),
        F.count_if(F.col("taxi_type") == "green").alias("_green"),
    )
    return agg.select(
        zone_col, "total_trips", "avg_trip_distance", "avg_total_amount", "avg_tip_amount",
        "max_trip_distance", "min_tip_amount",
        percent_share("_yellow", "total_trips").alias("yellow_share"),
        percent_share("_green", "total_trips").alias("green_share"),
    )


def zone_weekday_counts(trips: DataFrame, threshold=HIGH_PRICE, zone_col="pickup_zone") -> DataFrame:
    """Per zone and weekday number: trips, and trips with total_amount above threshold.

    Trips without a weekday (null pickup time) are dropped before the shuffle.
    """
    return (
        trips.filter(F.col("pickup_day_of_week").between(1, 7))
        .groupBy(zone_col, "pickup_day_of_week")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.count_if(F.col("total_amount") > threshold).alias("high_price_trip"),
        )
    )


def zone_weekday_summary(trips: DataFrame, threshold=HIGH_PRICE, zone_col="pickup_zone") -> DataFrame:
    """Exactly three columns: zone, weekday name, percentage of high-price trips."""
    counts = zone_weekday_counts(trips, threshold, zone_col)
    return counts.select(
        zone_col,
        weekday_name("pickup_day_of_week").alias("pickup_day_of_week"),
        percent_share("high_price_trip", "total_trips").alias("high_fare_share"),
    )


ROUTE_KEYS = ("pickup_zone_name", "dropoff_zone_name")


def route_revenue(trips: DataFrame, keys=ROUTE_KEYS) -> DataFrame:
    return trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_cnt"),
        exact_sum("total_amount").alias("total_amount"),
        exact_mean("fare_amount").alias("avg_fare_amount"),
    )


def route_stats(trips: DataFrame, keys=ROUTE_KEYS) -> DataFrame:
    return trips.groupBy(*keys).agg(
        exact_mean("trip_distance").alias("avg_distance"),
        exact_mean("fare_amount").alias("avg_fare_amount"),
        F.count(F.lit(1)).alias("trips_cnt"),
    )


def all_route_stats(trips: DataFrame) -> DataFrame:
    return trips.groupBy("taxi_type", *ROUTE_KEYS).agg(
        exact_mean("trip_distance").alias("avg_distance"),
        exact_mean("fare_amount").alias("avg_fare_amount"),
        exact_sum("total_amount").alias("total_amount"),
        F.count(F.lit(1)).alias("trips_cnt"),
    )


def zone_hour_counts(trips: DataFrame, pickup, zone_col="pickup_zone") -> DataFrame:
    """Per zone and pickup hour: trips and mean total amount; rows without a time drop."""
    return (
        trips.withColumn("pickup_hour", F.hour(pickup))
        .filter(F.col("pickup_hour").isNotNull())
        .groupBy(zone_col, "pickup_hour")
        .agg(F.count(F.lit(1)).alias("trips"), exact_mean("total_amount").alias("avg_total_amount"))
    )


def zone_fare_quantiles(trips: DataFrame, zone_col="pickup_zone", accuracy=1_000) -> DataFrame:
    """Approximate median and 90th percentile fare per zone (rank error <= n/accuracy).

    The quantile sketch merges partial sketches, so a hot zone is never gathered in
    one task. The default accuracy keeps the rank error at a tenth of one percent while
    bounding the sketch each task holds per zone.
    """
    return (
        trips.filter(F.col("fare_amount").isNotNull())
        .groupBy(zone_col)
        .agg(
            F.percentile_approx("fare_amount", [0.5, 0.9], accuracy).alias("_q"),
            F.count(F.lit(1)).alias("fares"),
        )
        .select(zone_col, F.col("_q")[0].alias("p50_fare"), F.col("_q")[1].alias("p90_fare"), "fares")
    )


def approx_dropoff_zone_count(trips: DataFrame, zone_col="pickup_zone", rsd=0.01) -> DataFrame:
    """HyperLogLog estimate of distinct dropoff names per pickup zone, exact trip count."""
    return trips.groupBy(zone_col).agg(
        F.approx_count_distinct("dropoff_zone", rsd).alias("distinct_dropoffs"),
        F.count(F.lit(1)).alias("trips"),
    )


# ---------------------------------------------------------------- one-pass rollup

def rollup_measures(threshold=HIGH_PRICE):
    """Sums, counts and extremes that merge into the measures of the zone reports."""
    def cents(c):
        return F.round(F.col(c) * SCALE).cast("bigint")

    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(cents("trip_distance")).alias("dist_cents"),
        F.count("trip_distance").alias("dist_n"),
        F.sum(cents("total_amount")).alias("total_cents"),
        F.count("total_amount").alias("total_n"),
        F.sum(cents("tip_amount")).alias("tip_cents"),
        F.count("tip_amount").alias("tip_n"),
        F.max("trip_distance").alias("dist_max"),
        F.min("tip_amount").alias("tip_min"),
        F.count_if(F.col("total_amount") > threshold).alias("high"),
    ]


def zone_rollup(trips: DataFrame, threshold=HIGH_PRICE, zone_col="pickup_zone") -> DataFrame:
    """Decomposable partial measures at (zone, weekday, fleet, plausible) grain.

    Every zone report, weekday report and row count can be finished from this small
    table, so a publishing job scans and shuffles the trips once. ``trips`` needs
    time features (``pickup_day_of_week``, ``duration_min``) and ``taxi_type``.
    """
    return trips.groupBy(
        zone_col, "pickup_day_of_week", "taxi_type", passes(plausible_condition()).alias("plausible")
    ).agg(*rollup_measures(threshold))


def zone_summary_from_rollup(rollup: DataFrame, zone_col="pickup_zone") -> DataFrame:
    def mean(cents, n):
        return F.sum(cents).cast("double") / SCALE / F.sum(n)

    agg = rollup.groupBy(zone_col).agg(
        F.sum("n").cast("bigint").alias("total_trips"),
        mean("dist_cents", "dist_n").alias("avg_trip_distance"),
        mean("total_cents", "total_n").alias("avg_total_amount"),
        mean("tip_cents", "tip_n").alias("avg_tip_amount"),
        F.max("dist_max").alias("max_trip_distance"),
        F.min("tip_min").alias("min_tip_amount"),
        F.sum(F.when(F.col("taxi_type") == "yellow", F.col("n")).otherwise(0)).alias("_yellow"),
        F.sum(F.when(F.col("taxi_type") == "green", F.col("n")).otherwise(0)).alias("_green"),
    )
    return agg.select(
        zone_col, "total_trips", "avg_trip_distance", "avg_total_amount", "avg_tip_amount",
        "max_trip_distance", "min_tip_amount",
        percent_share("_yellow", "total_trips").alias("yellow_share"),
        percent_share("_green", "total_trips").alias("green_share"),
    )


def zone_weekday_summary_from_rollup(rollup: DataFrame, zone_col="pickup_zone") -> DataFrame:
    counts = (
        rollup.filter(F.col("pickup_day_of_week").between(1, 7))
        .groupBy(zone_col, "pickup_day_of_week")
        .agg(F.sum("n").alias("total_trips"), F.sum("high").alias("high_price_trip"))
    )
    return counts.select(
        zone_col,
        weekday_name("pickup_day_of_week").alias("pickup_day_of_week"),
        percent_share("high_price_trip", "total_trips").alias("high_fare_share"),
    )


def counts_from_rollup(rollup: DataFrame) -> DataFrame:
    """Row counts per fleet and of plausible trips."""
    return rollup.groupBy().agg(
        F.sum(F.when(F.col("taxi_type") == "yellow", F.col("n")).otherwise(0)).cast("bigint").alias("yellow"),
        F.sum(F.when(F.col("taxi_type") == "green", F.col("n")).otherwise(0)).cast("bigint").alias("green"),
        F.sum(F.when(F.col("plausible"), F.col("n")).otherwise(0)).cast("bigint").alias("plausible"),
    ).select(F.inline(F.array(
        F.struct(F.lit("yellow").alias("measure"), F.coalesce(F.col("yellow"), F.lit(0)).alias("row_count")),
        F.struct(F.lit("green").alias("measure"), F.coalesce(F.col("green"), F.lit(0)).alias("row_count")),
        F.struct(F.lit("plausible").alias("measure"), F.coalesce(F.col("plausible"), F.lit(0)).alias("row_count")),
    )))


def monthly_fleet_summary(trips: DataFrame, pickup) -> DataFrame:
    """Per fleet and pickup month: trips, revenue, and mean fare, distance and tip."""
    return (
        trips.withColumns({"pickup_year": F.year(pickup), "pickup_month": F.month(pickup)})
        .groupBy("taxi_type", "pickup_year", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_sum("total_amount").alias("revenue"),
            exact_mean("fare_amount").alias("avg_fare_amount"),
            exact_mean("trip_distance").alias("avg_trip_distance"),
            exact_mean("tip_amount").alias("avg_tip_amount"),
        )
    )


def borough_flows(trips: DataFrame) -> DataFrame:
    """Per pickup and dropoff borough: trips, mean distance and fare, revenue."""
    return trips.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_mean("trip_distance").alias("avg_trip_distance"),
        exact_mean("fare_amount").alias("avg_fare_amount"),
        exact_sum("total_amount").alias("revenue"),
    )
