"""Change logs drained from a history table.

The log is append-only Parquet partitioned by ``_to_version``, the history version a
drain reached. When its partition is complete, a drain records that version in a small
table beside the log. The cursor is the largest recorded version (or the version current
when the log was created), and only recorded partitions are read. So reading pending
changes never moves the cursor, a drain without net changes does, and a retry after a
failure replaces a partial attempt instead of adding to it.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.operators.changes import net_changes, net_changes_by_version
from tripkit.operators.history import data_columns, latest_version
from tripkit.schemas import VERSION

TO_VERSION = "_to_version"


class ChangeLog:
    def __init__(self, spark, path, start, with_update_flag=False):
        self.spark = spark
        self.path = path
        self.start = start
        self.with_update_flag = with_update_flag

    def _existing(self, history=None):
        reader = self.spark.read
        if history is not None:
            stored = T.StructType(self.log_schema(history).fields + [T.StructField(TO_VERSION, T.LongType())])
            reader = reader.schema(stored)
        try:
            return reader.parquet(self.path)
        except AnalysisException:
            return None

    def _drains(self):
        """Versions that completed drains reached."""
        try:
            return self.spark.read.schema(f"{TO_VERSION} bigint").parquet(f"{self.path.rstrip('/')}_drains")
        except AnalysisException:
            return self.spark.createDataFrame([], f"{TO_VERSION} bigint")

    def cursor(self, history=None):
        """The version that the last completed drain reached."""
        reached = self._drains().agg(F.max(TO_VERSION)).first()[0]
        return self.start if reached is None else max(reached, self.start)

    def log_schema(self, history: DataFrame):
        fields = [history.schema[c] for c in data_columns(history)]
        fields.append(T.StructField("action_name", T.StringType(), True))
        if self.with_update_flag:
            fields.append(T.StructField("is_updated", T.StringType(), True))
        return T.StructType(fields)

    def log_rows(self, changes: DataFrame, data_cols, to_version):
        cols = [F.col(f"`{c}`") for c in data_cols] + [F.col("action").alias("action_name")]
        if self.with_update_flag:
            cols.append(F.col("is_update").cast("string").alias("is_updated"))
        return changes.select(*cols, to_version.cast("bigint").alias(TO_VERSION))

    def _append(self, rows, drained):
        """Write the rows' partitions, then record the drained versions."""
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(TO_VERSION)
            .parquet(self.path)
        )
        drained.write.mode("append").parquet(f"{self.path.rstrip('/')}_drains")

    def drain(self, history: DataFrame) -> DataFrame:
        """Append the net changes from the cursor to the latest version; return them."""
        target = latest_version(history)
        cursor = self.cursor(history)
        if target is None or target <= cursor:
            return self.spark.createDataFrame([], self.log_schema(history))
        rows = self.log_rows(net_changes(history, cursor, target), data_columns(history), F.lit(target))
        self._append(rows, self.spark.createDataFrame([(target,)], f"{TO_VERSION} bigint"))
        return self._existing(history).filter(F.col(TO_VERSION) == target).drop(TO_VERSION)

    def drain_each_version(self, history: DataFrame) -> DataFrame:
        """Append the changes of every version after the cursor, each as a drain of its own.

        The log is the same as if it had been drained after every version, in one job.
        """
        cursor = self.cursor(history)
        versions = history.filter(F.col(VERSION) > cursor).select(F.col(VERSION).alias(TO_VERSION)).distinct()
        changes = net_changes_by_version(history, cursor)
        self._append(self.log_rows(changes, data_columns(history), F.col(VERSION)), versions)
        return self._existing(history).filter(F.col(TO_VERSION) > cursor).drop(TO_VERSION)

    def rows_per_drain(self, history: DataFrame) -> DataFrame:
        """How many rows each drain that found changes appended, by the version it reached."""
        return self._existing(history).groupBy(TO_VERSION).agg(F.count(F.lit(1)).alias("logged_rows"))

    def read(self) -> DataFrame:
        existing = self._existing()
        if existing is None or TO_VERSION not in existing.columns:
            return None
        return existing.join(self._drains().distinct(), TO_VERSION, "left_semi").drop(TO_VERSION)
