"""Quality checks on the delivered trip and zone tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.config import new_work_dir
from tripkit.operators import quality
from tripkit.sources.tables import read_table


def duplicate_trips(spark, data_dir) -> DataFrame:
    """Whole yellow rows occurring more than once, with their count."""
    return quality.duplicate_rows(read_table(spark, data_dir, "yellow_trips"))


DUPLICATE_TRIPS_SQL = "SELECT *, COUNT(*) AS cnt FROM yellow_trips GROUP BY ALL HAVING COUNT(*) > 1"


def deduplicated_trips(spark, data_dir) -> DataFrame:
    """One copy of each distinct whole yellow row."""
    return quality.deduplicate(read_table(spark, data_dir, "yellow_trips"))


DEDUPLICATED_TRIPS_SQL = "SELECT DISTINCT * FROM yellow_trips"


def _fleet_rows(spark, data_dir):
    cols = ["source_file", "trip_distance", "fare_amount", "total_amount", "passenger_count"]
    yellow = read_table(spark, data_dir, "yellow_trips").select(
        *cols, F.col("PULocationID").cast("bigint").alias("PULocationID"), F.lit("yellow").alias("fleet"),
        F.col("tpep_pickup_datetime").alias("pickup"), F.col("tpep_dropoff_datetime").alias("dropoff"),
    )
    green = read_table(spark, data_dir, "green_trips").select(
        *cols, F.col("PULocationID").cast("bigint").alias("PULocationID"), F.lit("green").alias("fleet"),
        F.col("lpep_pickup_datetime").alias("pickup"), F.col("lpep_dropoff_datetime").alias("dropoff"),
    )
    return yellow.unionByName(green)


def trip_validation_counts(spark, data_dir) -> DataFrame:
    """Per monthly file: rows failing each plausibility and quality check."""
    counts = quality.validation_counts(_fleet_rows(spark, data_dir), read_table(spark, data_dir, "taxi_zones"))
    return counts.select("source_file", "fleet", "total_rows", "implausible", "unknown_pickup",
                         "negative_total", "null_passengers")


def _secs(ts):
    us = f"epoch_us({ts})"
    return f"(({us} - (({us} % 1000000) + 1000000) % 1000000) // 1000000)"


_FLEET_ROWS_SQL = """
SELECT source_file, 'yellow' AS fleet, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
       trip_distance, fare_amount, total_amount, passenger_count, PULocationID FROM yellow_trips
UNION ALL
SELECT source_file, 'green', lpep_pickup_datetime, lpep_dropoff_datetime,
       trip_distance, fare_amount, total_amount, passenger_count, CAST(PULocationID AS BIGINT) FROM green_trips"""

TRIP_VALIDATION_COUNTS_SQL = f"""
SELECT source_file, fleet, COUNT(*) AS total_rows,
  CAST(COALESCE(COUNT_IF(NOT COALESCE(trip_distance > 0.1 AND fare_amount > 2
       AND {_secs('dropoff')} - {_secs('pickup')} > 60, false)), 0) AS BIGINT) AS implausible,
  CAST(COALESCE(COUNT_IF(z.LocationID IS NULL), 0) AS BIGINT) AS unknown_pickup,
  CAST(COALESCE(COUNT_IF(total_amount < 0), 0) AS BIGINT) AS negative_total,
  CAST(COALESCE(COUNT_IF(passenger_count IS NULL), 0) AS BIGINT) AS null_passengers
FROM ({_FLEET_ROWS_SQL}) t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY source_file, fleet"""


def trip_quality_split(spark, data_dir) -> DataFrame:
    """Split yellow trips into clean and quarantined tables; return the quarantined rows."""
    labelled = quality.label_failures(read_table(spark, data_dir, "yellow_trips"))
    root = f"{new_work_dir(spark, 'quality-split')}/trips"
    quality.write_quality_split(labelled, root)
    return quality.read_quality_split(spark, root, labelled.schema)[1]


TRIP_QUALITY_SPLIT_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN NOT COALESCE(trip_distance > 0.1, false) THEN 'distance'
                 WHEN NOT COALESCE(fare_amount > 2, false) THEN 'fare'
                 WHEN NOT COALESCE({_secs('tpep_dropoff_datetime')} - {_secs('tpep_pickup_datetime')} > 60, false)
                   THEN 'duration' END AS reason
  FROM yellow_trips) WHERE reason IS NOT NULL"""


def zone_lookup_check(spark, data_dir) -> DataFrame:
    """Zone names shared by several location ids, and the null name, with their ids."""
    zones = read_table(spark, data_dir, "taxi_zones")
    return (
        zones.groupBy("Zone")
        .agg(F.array_sort(F.collect_list(F.col("LocationID").cast("bigint"))).alias("location_ids"),
             F.count(F.lit(1)).alias("id_count"))
        .filter((F.col("id_count") >= 2) | F.col("Zone").isNull())
    )


ZONE_LOOKUP_CHECK_SQL = """
SELECT Zone, list_sort(list(LocationID)) AS location_ids, COUNT(*) AS id_count
FROM taxi_zones GROUP BY Zone HAVING COUNT(*) >= 2 OR Zone IS NULL"""
