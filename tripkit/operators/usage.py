"""How many trips are underway at the same moment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_usage(trips: DataFrame, group_col, start_col, end_col) -> DataFrame:
    """Per group and calendar day, the most trips underway at once and when that was first reached.

    A trip is underway from its start to just before its end; one that doesn't end after
    it starts never is. Days on which no trip is underway have no row.

    Starts and ends are summed per moment before anything is ordered. One window runs
    within each day; only the days' totals are then carried from day to day, so no task
    orders the moments of a whole group.
    """
    ends = F.array(F.struct(F.col(start_col).alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col(end_col).alias("at"), F.lit(-1).alias("change")))
    moments = trips.where(F.col(end_col) > F.col(start_col)).select(group_col, F.inline(ends))
    moments = moments.groupBy(group_col, "at").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("usage_date", F.col("at").cast("date"))

    midnight = F.col("usage_date").cast("timestamp_ntz")
    within_day = Window.partitionBy(group_col, "usage_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("fewer", -F.sum("change").over(within_day))
    days = running.groupBy(group_col, "usage_date").agg(
        F.sum("change").alias("total"),
        F.min(F.struct("fewer", "at")).alias("busiest"),
        F.sum(F.when(F.col("at") == midnight, -F.col("change")).otherwise(0)).alias("fewer_at_midnight"),
    )
    busiest = F.least("busiest", F.struct(F.col("fewer_at_midnight").alias("fewer"), midnight.alias("at")))

    by_day = Window.partitionBy(group_col).orderBy("usage_date")
    days = days.select(
        group_col, "usage_date", "total", busiest.alias("busiest"),
        F.coalesce(F.sum("total").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.datediff(F.lead("usage_date").over(by_day), "usage_date").alias("gap"),
    )
    # Trips that last for days are also underway on days when none starts or ends.
    after = F.col("before") + F.col("total")
    later = F.explode(F.sequence(F.lit(0), F.when(after > 0, F.col("gap") - 1).otherwise(0))).alias("later")
    own = F.col("later") == 0
    day = F.date_add("usage_date", F.col("later"))
    return days.select("*", later).select(
        group_col, day.alias("usage_date"),
        F.when(own, F.col("before") - F.col("busiest.fewer")).otherwise(after).alias("peak_trips"),
        F.when(own, F.col("busiest.at")).otherwise(day.cast("timestamp_ntz")).alias("peak_time"),
    ).where("peak_trips > 0")
