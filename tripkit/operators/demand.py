"""Daily demand per zone on a complete calendar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_demand(trips: DataFrame, zone_col="pickup_zone", day_col="pickup_date", days=7) -> DataFrame:
    """Trips per zone and day, with the mean over the last ``days`` days.

    Every zone has a row for each day from its first to its last trip, also for days
    without trips; days before the first one don't enter the mean. Trips are counted
    before anything is ordered, so the windows run over a zone's days, not its trips,
    and both use the same partitioning.
    """
    counted = trips.groupBy(zone_col, day_col).agg(F.count(F.lit(1)).alias("trips"))
    by_day = Window.partitionBy(zone_col).orderBy(day_col)
    following = F.coalesce(F.lead(day_col).over(by_day), F.date_add(day_col, 1))
    gaps = counted.withColumn("_days", F.datediff(following, F.col(day_col)))
    filled = gaps.select(zone_col, day_col, "trips", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)).alias("_later"))
    filled = filled.select(
        zone_col,
        F.date_add(day_col, F.col("_later")).alias(day_col),
        F.when(F.col("_later") == 0, F.col("trips")).otherwise(0).alias("trips"),
    )
    recent = by_day.rowsBetween(1 - days, Window.currentRow)
    return filled.withColumn(f"avg_trips_{days}d", F.avg("trips").over(recent))


def forecast_demand(trips: DataFrame, first_day, days=28, weeks=8, zone_col="pickup_zone", day_col="pickup_date") -> DataFrame:
    """Expected and actual trips per zone for ``days`` days from ``first_day`` on.

    A day's forecast is the zone's mean over the same weekday of the ``weeks`` weeks before
    ``first_day``, days without trips included. Zones first seen later are left out, and
    no later trip changes a forecast.

    After counting, a zone needs one row with its counts of those weeks and days only.
    """
    first = F.lit(first_day).cast("date")
    counted = trips.groupBy(zone_col, day_col).agg(F.count(F.lit(1)).alias("trips"))
    recent = F.col(day_col) >= F.date_sub(first, 7 * weeks)
    zones = counted.where(F.col(day_col) < F.date_add(first, days)).groupBy(zone_col).agg(
        F.min(day_col).alias("_since"),
        F.map_from_entries(F.collect_list(F.when(recent, F.struct(day_col, "trips")))).alias("_trips"),
    ).where(F.col("_since") < first)

    def trips_on(day):
        return F.coalesce(F.try_element_at("_trips", day), F.lit(0))

    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_later")
    weekday = F.date_add(first, F.col("_later") % 7)
    usual = sum((trips_on(F.date_sub(weekday, 7 * week)) for week in range(1, weeks + 1)), F.lit(0)) / weeks
    day = F.date_add(first, F.col("_later"))
    return zones.select("*", later).select(
        zone_col, day.alias(day_col), trips_on(day).alias("trips"), usual.alias("forecast"))
