"""A materialized table kept current from a history table by row id.

Each merged version is a complete snapshot in ``<path>/snapshots/v=<version>``; a
one-row record in ``<path>/commits`` is appended only after the snapshot is fully
written. The table is the snapshot of the largest committed version, so a merge
stopped half way leaves the previous version in force, a restart redoes only the
unfinished version, and merging an already committed version changes nothing.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.operators.history import data_columns, event_struct
from tripkit.schemas import ROW_ID, VERSION


class MergedSnapshot:
    def __init__(self, spark, path):
        self.spark = spark
        self.path = path.rstrip("/")

    def _snapshot_path(self, version):
        return f"{self.path}/snapshots/v={version}"

    def last_merged(self):
        """The largest committed version, or None before the first snapshot."""
        try:
            commits = self.spark.read.schema(f"{VERSION} bigint").parquet(f"{self.path}/commits")
        except AnalysisException:
            return None
        return commits.agg(F.max(VERSION)).first()[0]

    def _commit(self, version):
        self.spark.range(1).select(F.lit(version).cast("bigint").alias(VERSION)).write.mode("append").parquet(
            f"{self.path}/commits"
        )

    def _write(self, df: DataFrame, version):
        df.write.mode("overwrite").parquet(self._snapshot_path(version))
        self._commit(version)

    def initialize(self, state: DataFrame, version):
        """Write the starting snapshot unless one is already committed."""
        if self.last_merged() is None:
            self._write(state, version)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self._snapshot_path(self.last_merged()))

    def merge_versions(self, history: DataFrame, after, upto):
        """Merge the net effect of versions in (after, upto] by row id, as version ``upto``.

        A row id whose last change ends in an INSERT is inserted or replaced with that
        data; one that ends in only a DELETE is removed. Applying the versions one by
        one in order gives the same table, because a row id's last change decides it.
        """
        data_cols = data_columns(history)
        events = history.filter((F.col(VERSION) > after) & (F.col(VERSION) <= upto))
        last = events.groupBy(ROW_ID).agg(F.max(event_struct(history, data_cols)).alias("_e"))
        upserts = last.filter(F.col("_e.ins")).select(ROW_ID, *[F.col(f"_e.d.`{c}`").alias(c) for c in data_cols])
        current = self.spark.read.parquet(self._snapshot_path(after))
        merged = current.join(last.select(ROW_ID), ROW_ID, "left_anti").unionByName(upserts)
        self._write(merged, upto)

    def merge_pending(self, history: DataFrame, one_version_at_a_time=False):
        """Merge every version after the last merged one; return the version reached.

        By default all pending versions are merged in one rewrite of the table. With
        ``one_version_at_a_time`` each version is merged and committed in order, which
        gives the same table at the cost of one rewrite per version.
        """
        done = self.last_merged()
        pending = sorted(
            r[0] for r in history.filter(F.col(VERSION) > done).select(VERSION).distinct().collect()
        )
        if not pending:
            return done
        if one_version_at_a_time:
            for v in pending:
                self.merge_versions(history, done, v)
                done = v
        else:
            self.merge_versions(history, done, pending[-1])
        return pending[-1]
