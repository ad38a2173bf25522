"""A table whose rows have no key, changed by recorded edits.

Rows are told apart by their content alone, and equal rows count one by one. The table is
its first rows, plus all inserted ones, minus all deleted ones. Edits are kept in order,
so the net changes since any of them can be read: a row inserted and then deleted leaves
none. Only rows that an edit concerns are ever compared, never the whole table.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.schemas import ACTION, DELETE, INSERT, VERSION


class EditedTable:
    def __init__(self, spark, root, first_rows: DataFrame):
        """Store ``first_rows`` as version 0 under ``root``, a folder of this table alone."""
        self.spark, self.root = spark, root.rstrip("/")
        first_rows.write.mode("errorifexists").parquet(f"{self.root}/rows")
        self.first_rows = spark.read.schema(first_rows.schema).parquet(f"{self.root}/rows")
        self.version = 0

    def _edits(self, action, since=0) -> DataFrame:
        layout = T.StructType([*self.first_rows.schema, T.StructField(VERSION, T.LongType()),
                               T.StructField(ACTION, T.StringType())])
        try:
            edits = self.spark.read.schema(layout).parquet(f"{self.root}/edits")
        except AnalysisException:  # no edit yet
            return self.first_rows.limit(0)
        wanted = (F.col(VERSION) > since) & (F.col(VERSION) <= self.version) & (F.col(ACTION) == action)
        return edits.where(wanted).select(self.first_rows.columns)

    def rows(self, condition: Column = None) -> DataFrame:
        """The table's rows, or those for which ``condition`` is true."""
        wanted = F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))
        present = self.first_rows.where(wanted).unionByName(self._edits(INSERT).where(wanted))
        return present.exceptAll(self._edits(DELETE).where(wanted))

    def _append(self, rows, action):
        version = self.version + 1
        (
            rows.select(self.first_rows.columns).withColumns({VERSION: F.lit(version), ACTION: F.lit(action)})
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(VERSION, ACTION).parquet(f"{self.root}/edits")
        )
        self.version = version

    def insert(self, rows: DataFrame):
        """Append rows, repeats included."""
        self._append(rows, INSERT)

    def delete_where(self, condition: Column):
        """Delete every row for which ``condition`` is true."""
        self._append(self.rows(condition), DELETE)

    def changes(self, since) -> DataFrame:
        """Net changes after version ``since``, one row each; reading them consumes nothing.

        Rows without a key cannot be updated in place, so ``is_update`` is always false.
        """
        inserted, deleted = self._edits(INSERT, since), self._edits(DELETE, since)

        def tagged(rows, action):
            return rows.select(F.lit(action).alias("action"), F.lit(False).alias("is_update"), "*")

        return tagged(inserted.exceptAll(deleted), INSERT).unionByName(tagged(deleted.exceptAll(inserted), DELETE))
