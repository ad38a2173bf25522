"""Stored trips of monthly files, with a zone summary that follows when a file is delivered again.

Trips and their figures per zone are partitioned by fleet and source file. A delivery
replaces the partitions of its files and nothing else, and the zone summary is finished
from the figures: only the delivered trips are read. Delivering the same file again gives
the same partitions, so a delivery that was stopped is simply repeated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.operators.aggregates import rollup_measures, zone_summary_from_rollup
from tripkit.operators.enrich import ZoneLookup


class MonthlyTrips:
    def __init__(self, spark, root, zones: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.zones = ZoneLookup(zones)

    def _replace(self, rows, name, partitions):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(
            f"{self.root}/{name}")

    def deliver(self, fleet, trips: DataFrame):
        """Store ``trips`` in place of all earlier rows of their files; other files stay as they are.

        The rows of one file are written by as many tasks as its size needs.
        """
        self._replace(trips.hint("rebalance", "source_file"), f"{fleet}_trips", ["source_file"])
        figures = self.zones.attach(trips, "PULocationID", "pickup_zone").groupBy("source_file", "pickup_zone").agg(
            *rollup_measures())
        figures = figures.withColumn("taxi_type", F.lit(fleet)).repartition("source_file")
        self._replace(figures, "zone_figures", ["taxi_type", "source_file"])

    def trips(self, fleet, schema) -> DataFrame:
        """The stored trips of one fleet, with the columns of ``schema``."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/{fleet}_trips").select(schema.fieldNames())

    def zone_summary(self) -> DataFrame:
        """The zone summary over all stored trips."""
        figures = self.spark.read.parquet(f"{self.root}/zone_figures")
        return zone_summary_from_rollup(figures)

    def store_summary(self) -> DataFrame:
        """Bring the stored zone summary up to date and return it."""
        summary = self.zone_summary()
        summary.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/zone_summary")
        layout = T.StructType([T.StructField(f.name, f.dataType) for f in summary.schema.fields])
        return self.spark.read.schema(layout).parquet(f"{self.root}/zone_summary")
