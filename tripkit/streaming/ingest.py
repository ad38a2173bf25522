"""Ingest trip files as a stream into a raw Parquet table.

The file sink commits each micro-batch in its metadata log together with the
checkpointed source offsets, so stopping and restarting from the checkpoint neither
loses nor repeats a file's rows.
"""

from pyspark.sql import functions as F

from tripkit import schemas


def trip_file_stream(spark, source_dir, pattern, schema, max_files_per_trigger=None):
    """A stream of the files, or folders of files, in ``source_dir`` that match ``pattern``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def table_stream(spark, data_dir, name, schema, max_files_per_trigger=None):
    """A stream of one table of a data folder, stored as a file or as a folder of files.

    A streaming source takes a folder or a pattern, so the name is given as a pattern
    that only this table matches.
    """
    return trip_file_stream(spark, data_dir, f"{name}.parque[t]", schema, max_files_per_trigger)


def yellow_raw_columns(df):
    """Yellow rows with the fee stored as ``airport_fee``; all other columns unchanged."""
    return df.select(*[
        F.col(f.name).alias("airport_fee" if f.name == "Airport_fee" else f.name)
        for f in schemas.YELLOW_FILE_SCHEMA.fields
    ])


def start_ingest(stream, sink_path, checkpoint, available_now=True, processing_time=None):
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink_path)
