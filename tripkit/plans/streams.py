"""Streaming entry points over the tables of a data folder.

Each runs its stream to the end of the available input (``availableNow``) with a
checkpoint, then returns the table it maintains. Given the ``root`` of an earlier run,
it goes on where that run ended; without one it starts afresh in a new folder.
"""

from pyspark.sql import DataFrame

from tripkit import schemas
from tripkit.config import new_work_dir
from tripkit.operators.history import data_columns
from tripkit.sources.tables import read_table
from tripkit.streaming import ingest
from tripkit.streaming.change_log import StreamingChangeLog
from tripkit.streaming.zone_summary import running_zone_summary, start_summary


def trip_file_stream_ingest(spark, data_dir, max_files_per_trigger=None, root=None) -> DataFrame:
    """Stream yellow trip files into a raw table with a declared schema; return the table."""
    root = root or new_work_dir(spark, "stream-ingest")
    stream = ingest.table_stream(
        spark, data_dir, "yellow_trips", schemas.YELLOW_FILE_SCHEMA, max_files_per_trigger)
    query = ingest.start_ingest(ingest.yellow_raw_columns(stream), f"{root}/raw", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/raw")


def trip_change_log_stream(spark, data_dir, start=0, root=None) -> DataFrame:
    """Drain the trip history, version by version, into a change log; return the log."""
    root = root or new_work_dir(spark, "stream-change-log")
    history = read_table(spark, data_dir, "trip_history")
    history_schema = history.schema
    log = StreamingChangeLog(spark, root, data_columns(history), start, history_schema=history_schema)
    stream = ingest.table_stream(spark, data_dir, "trip_history", history_schema)
    log.start_stream(stream, f"{root}/checkpoint").awaitTermination()
    log.flush()
    return log.read()


def streaming_zone_summary(spark, data_dir, root=None) -> DataFrame:
    """The zone summary maintained over streams of both fleets; returns the final result."""
    root = root or new_work_dir(spark, "stream-zone-summary")
    yellow = ingest.table_stream(spark, data_dir, "yellow_trips", schemas.YELLOW_FILE_SCHEMA)
    green = ingest.table_stream(spark, data_dir, "green_trips", schemas.GREEN_FILE_SCHEMA)
    summary = running_zone_summary(yellow, green, read_table(spark, data_dir, "taxi_zones"))
    start_summary(summary, f"{root}/result", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/result")


TRIP_FILE_STREAM_INGEST_SQL = "SELECT * RENAME (Airport_fee AS airport_fee) FROM yellow_trips"

TRIP_CHANGE_LOG_STREAM_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, PULocationID,
       DOLocationID, payment_type, fare_amount, tip_amount, total_amount, pickup_zone_name, dropoff_zone_name,
       _action AS action_name, _version AS change_version
FROM trip_history WHERE _version > 0"""
