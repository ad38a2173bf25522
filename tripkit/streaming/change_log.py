"""Drain a history table into an append-only change log as a restartable stream.

Each version is logged whole, in its own log partition. Every micro-batch is staged
under ``stage/batch=<id>`` by version (a retried batch overwrites its own folder). Then
the versions that it touched, and staged ones not yet logged, are written again. Which
versions are staged or logged shows in the folder names, and only the folders of those to
write are read, whatever the number of earlier batches. So rows may arrive in any order, and a retry or a late row replaces a
version's partition instead of adding to it. The newest version is held back until a
later one arrives, or until ``flush`` says that the input has ended.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.schemas import ACTION, VERSION
from tripkit.sources.files import partition_values

CHANGE_VERSION = "change_version"


class StreamingChangeLog:
    def __init__(self, spark, root, data_columns, start=0, history_schema=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data_columns = list(data_columns)
        self.start = start
        self.history_schema = history_schema

    @property
    def stage_path(self):
        return f"{self.root}/stage"

    @property
    def log_path(self):
        return f"{self.root}/log"

    def _read(self, path, version, schema=None):
        """A table partitioned by version, typed as bigint; None before its first write."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            rows = reader.parquet(path)
        except AnalysisException:
            return None
        if version not in rows.columns:  # only empty batches so far
            return None
        return rows.withColumn(version, F.col(version).cast("bigint"))

    def _stage_schema(self):
        if self.history_schema is None:
            return None
        fields = [self.history_schema[c] for c in (ACTION, *self.data_columns)]
        return T.StructType([*fields, T.StructField(VERSION, T.LongType())])

    def staged_rows(self, versions):
        """All staged rows of some versions; other versions' folders are not read."""
        return self._read(self.stage_path, VERSION, self._stage_schema()).where(F.col(VERSION).isin(versions))

    def _publish(self, touched=None):
        """Log the versions in ``touched`` and those not logged yet; all of them at the end."""
        staged = partition_values(self.spark, self.stage_path, VERSION)
        if not staged:
            return
        newest = staged[-1]
        again = {newest} if touched is None else set(touched)
        wanted = set(staged) - set(partition_values(self.spark, self.log_path, CHANGE_VERSION)) | again
        if touched is not None:
            wanted.discard(newest)
        if not wanted:
            return
        (
            self.staged_rows(sorted(wanted))
            .select(*self.data_columns, F.col(ACTION).alias("action_name"), F.col(VERSION).alias(CHANGE_VERSION))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(CHANGE_VERSION)
            .parquet(self.log_path)
        )

    def process_batch(self, batch_df, batch_id):
        rows = batch_df.filter(F.col(VERSION) > self.start).select(VERSION, ACTION, *self.data_columns)
        folder = f"{self.stage_path}/batch={batch_id}"
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(VERSION).parquet(folder)
        self._publish(partition_values(self.spark, folder, VERSION))

    def flush(self):
        """Log every staged version, including the newest one."""
        self._publish()

    def start_stream(self, history_stream, checkpoint, available_now=True, processing_time=None):
        writer = history_stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def read(self):
        """The log; ``change_version`` is read back from folder names, typed as bigint."""
        return self._read(self.log_path, CHANGE_VERSION)
