"""The usual fare of a trip, learned from earlier trips of the same kind."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.features import whole_seconds_between

FARE_SCHEMA = "kind string, usual_fare double, trips bigint"


def trip_kinds(pickup, dropoff):
    """The kinds a trip belongs to, from narrow to wide.

    They combine its rate code with its distance and duration in bands whose width grows
    with the value (a fifth of a doubling), so their number stays small at any scale.
    """
    def band(value):
        return F.floor(F.log2(value) * 5).cast("string")

    rate = F.coalesce(F.col("RatecodeID").cast("string"), F.lit("none"))
    miles = band(F.col("trip_distance"))
    time = band(whole_seconds_between(F.col(pickup), F.col(dropoff)))
    return [F.concat_ws("/", F.lit("rate, miles, time"), rate, miles, time),
            F.concat_ws("/", F.lit("rate, miles"), rate, miles),
            F.concat_ws("/", F.lit("rate, time"), rate, time),
            F.concat_ws("/", F.lit("miles"), miles)]


ALL_TRIPS = "all"


def usual_fares(trips: DataFrame, pickup, dropoff, least_trips=10) -> DataFrame:
    """Median fare of every kind with at least ``least_trips`` trips, and of all trips.

    Medians come from mergeable sketches, so a kind that holds most trips reaches its
    reducer as one sketch per task. They hardly move with a few mistyped fares.
    """
    kinds = F.explode(F.array(*trip_kinds(pickup, dropoff), F.lit(ALL_TRIPS))).alias("kind")
    fares = trips.select(kinds, "fare_amount").groupBy("kind").agg(
        F.percentile_approx("fare_amount", 0.5, 1_000).alias("usual_fare"), F.count(F.lit(1)).alias("trips"))
    return fares.where((F.col("trips") >= least_trips) | (F.col("kind") == ALL_TRIPS))


def expect_fares(trips: DataFrame, fares: DataFrame, pickup, dropoff) -> DataFrame:
    """Add ``expected_fare``, the usual fare of the narrowest known kind of each trip, and ``fare_gap``.

    Without any earlier trip to learn from, 0 is expected.
    """
    overall = fares.where(F.col("kind") == ALL_TRIPS).first()
    overall = F.lit(float(overall.usual_fare) if overall and overall.usual_fare is not None else 0.0)
    kinds = trip_kinds(pickup, dropoff)
    for n, kind in enumerate(kinds):
        side = fares.select(F.col("kind").alias(f"_kind{n}"), F.col("usual_fare").alias(f"_fare{n}"))
        trips = trips.join(side, kind == F.col(f"_kind{n}"), "left").drop(f"_kind{n}")
    known = [f"_fare{n}" for n in range(len(kinds))]
    trips = trips.withColumn("expected_fare", F.coalesce(*known, overall)).drop(*known)
    return trips.withColumn("fare_gap", F.col("fare_amount") - F.col("expected_fare"))
