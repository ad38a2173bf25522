"""The per-pickup-zone summary maintained over streams of both fleets.

Both trip streams are conformed, tagged and unioned, joined to the static zone
lookup, and aggregated with Spark's stateful streaming aggregation. Running state
(counts, exact cent sums, extremes) lives in the checkpointed state store, so a
restart resumes without counting a row twice. Each micro-batch replaces the result
folder with the complete current summary.
"""

from pyspark.sql import functions as F

from tripkit import schemas
from tripkit.functions import percent_share
from tripkit.functions.measures import SCALE
from tripkit.operators.conform import conform, tag_source
from tripkit.operators.enrich import ZoneLookup


def _cents(c):
    return F.round(F.col(c) * SCALE).cast("bigint")


def running_zone_summary(yellow_stream, green_stream, zones):
    raw = schemas.RAW_TRIP_SCHEMA
    trips = tag_source(conform(yellow_stream, raw), "yellow").unionByName(
        tag_source(conform(green_stream, raw), "green"))
    trips = ZoneLookup(zones).attach(trips, "PULocationID", "pickup_zone")
    state = trips.groupBy("pickup_zone").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum(_cents("trip_distance")).alias("_dist"), F.count("trip_distance").alias("_dist_n"),
        F.sum(_cents("total_amount")).alias("_total"), F.count("total_amount").alias("_total_n"),
        F.sum(_cents("tip_amount")).alias("_tip"), F.count("tip_amount").alias("_tip_n"),
        F.max("trip_distance").alias("max_trip_distance"),
        F.min("tip_amount").alias("min_tip_amount"),
        F.count_if(F.col("taxi_type") == "yellow").alias("_yellow"),
        F.count_if(F.col("taxi_type") == "green").alias("_green"),
    )

    def mean(s, n):
        return F.col(s).cast("double") / SCALE / F.col(n)

    return state.select(
        "pickup_zone", "total_trips",
        mean("_dist", "_dist_n").alias("avg_trip_distance"),
        mean("_total", "_total_n").alias("avg_total_amount"),
        mean("_tip", "_tip_n").alias("avg_tip_amount"),
        "max_trip_distance", "min_tip_amount",
        percent_share("_yellow", "total_trips").alias("yellow_share"),
        percent_share("_green", "total_trips").alias("green_share"),
    )


def start_summary(summary, result_path, checkpoint, available_now=True, processing_time=None):
    def publish(batch_df, batch_id):
        batch_df.write.mode("overwrite").parquet(result_path)

    writer = summary.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
