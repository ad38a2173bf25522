"""An append-only history table stored as Parquet.

The table is the union of its base files (for example a delivered snapshot, never
modified) and a folder of appended batches partitioned by ``_version``. Each append
replaces only the partitions of the versions it writes, so retrying a failed append
of version ``n`` cannot double it.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.schemas import VERSION
from tripkit.sources.files import partition_values


class HistoryTable:
    def __init__(self, spark, base_paths, append_dir, schema=None):
        self.spark = spark
        self.base_paths = list(base_paths)
        self.append_dir = append_dir
        reader = spark.read.schema(schema) if schema is not None else spark.read
        self.base = reader.parquet(*self.base_paths) if self.base_paths else None
        self.schema = schema if schema is not None else self.base.schema
        self.columns = [f.name for f in self.schema.fields]

    def _appended(self):
        try:
            df = self.spark.read.schema(self.schema).parquet(self.append_dir)
        except AnalysisException:
            return None
        return df.select(*self.columns)

    def read(self) -> DataFrame:
        appended = self._appended()
        if self.base is None:
            return appended if appended is not None else self.spark.createDataFrame([], self.schema)
        return self.base if appended is None else self.base.unionByName(appended)

    def append(self, rows: DataFrame) -> None:
        (
            rows.select(*self.columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(VERSION)
            .parquet(self.append_dir)
        )

    def rows_at(self, version) -> DataFrame:
        return self.read().filter(F.col(VERSION) == version)

    def _base_latest(self):
        """Largest version of the base files, which may have grown since the last call."""
        return None if self.base is None else self.base.agg(F.max(VERSION)).first()[0]

    def _appended_latest(self):
        """Largest appended version, from the partition folder names alone."""
        found = partition_values(self.spark, self.append_dir, VERSION)
        return found[-1] if found else None

    def latest_version(self):
        known = [v for v in (self._base_latest(), self._appended_latest()) if v is not None]
        return max(known) if known else None

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1
