"""Route statistics kept up to date file by file.

Means cannot be merged, so the table keeps sums and counts. A refresh aggregates only
the files it has not seen, adds them to the stored figures in file order, and appends
to a log which routes each file added or changed.

Each refresh writes its figures and its log rows under its own number and records its
files last. What a stopped refresh left is never read, and the next one writes over it.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.measures import SCALE
from tripkit.operators.aggregates import ROUTE_KEYS
from tripkit.schemas import DELETE, INSERT

SUMS = ("distance_cents", "distance_count", "fare_cents", "fare_count", "trips_cnt")


def partial_figures(trips: DataFrame) -> DataFrame:
    """Mergeable figures per file and route."""
    def cents(c):
        return F.sum(F.round(F.col(c) * SCALE).cast("bigint"))

    return trips.groupBy("source_file", *ROUTE_KEYS).agg(
        cents("trip_distance").alias("distance_cents"), F.count("trip_distance").alias("distance_count"),
        cents("fare_amount").alias("fare_cents"), F.count("fare_amount").alias("fare_count"),
        F.count(F.lit(1)).alias("trips_cnt"),
    )


def _statistics(figures):
    """The columns of the route statistics, from a struct of sums and counts."""
    def mean(name):
        return F.col(f"{figures}.{name}_cents").cast("double") / SCALE / F.col(f"{figures}.{name}_count")

    return [mean("distance").alias("avg_distance"), mean("fare").alias("avg_fare_amount"),
            F.col(f"{figures}.trips_cnt").alias("trips_cnt")]


class RouteStatistics:
    def __init__(self, spark, root):
        self.spark = spark
        self.root = root.rstrip("/")

    def _refreshes(self) -> DataFrame:
        """The files of every completed refresh."""
        layout = "run bigint, source_file string"
        try:
            return self.spark.read.schema(layout).parquet(f"{self.root}/refreshes")
        except AnalysisException:
            return self.spark.createDataFrame([], layout)

    def _last_run(self):
        return self._refreshes().agg(F.max("run")).first()[0]

    def _figures(self, run) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/figures/{run}")

    def new_files(self, trips: DataFrame) -> list:
        """Files of ``trips`` that no refresh has read, in order."""
        names = trips.select("source_file").distinct().join(self._refreshes(), "source_file", "left_anti")
        return sorted((r[0] for r in names.collect()), key=str.encode)

    def refresh(self, trips: DataFrame) -> list:
        """Add the new files of ``trips``; returns them. Without any, nothing is written.

        ``trips`` needs zone names, ``trip_distance``, ``fare_amount`` and ``source_file``.
        Several new files count as one refresh each, in the order of their names.
        """
        files = self.new_files(trips)
        if not files:
            return files
        last = self._last_run()
        run = 0 if last is None else last + 1
        figures = partial_figures(trips.where(F.col("source_file").isin(files)))
        if last is not None:  # the stored figures come first: they have no file
            stored = self._figures(last).where("latest").select(*ROUTE_KEYS, "now.*")
            figures = figures.unionByName(stored.withColumn("source_file", F.lit(None).cast("string")))
        in_order = Window.partitionBy(*ROUTE_KEYS).orderBy(F.col("source_file").asc_nulls_first())
        so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = figures.select("source_file", *ROUTE_KEYS, F.struct(*(F.sum(c).over(so_far).alias(c) for c in SUMS)).alias("now"))
        running = running.withColumns({
            "before": F.lag("now").over(in_order), "latest": F.lead("source_file").over(in_order).isNull()})
        running.write.mode("overwrite").parquet(f"{self.root}/figures/{run}")
        self._log_rows(self._figures(run)).write.mode("overwrite").parquet(f"{self.root}/log/{run}")
        self.spark.createDataFrame([(run, name) for name in files], "run bigint, source_file string").write.mode(
            "append").parquet(f"{self.root}/refreshes")
        return files

    @staticmethod
    def _log_rows(figures: DataFrame) -> DataFrame:
        known = F.col("before").isNotNull()
        old = F.struct(*_statistics("before"), F.lit(DELETE).alias("action_name"), F.lit("true").alias("is_updated"))
        new = F.struct(*_statistics("now"), F.lit(INSERT).alias("action_name"), known.cast("string").alias("is_updated"))
        images = F.when(known, F.array(old, new)).otherwise(F.array(new))
        return figures.where("source_file is not null").select("source_file", *ROUTE_KEYS, F.inline(images))

    def read(self) -> DataFrame:
        """The route statistics over all files so far; None before the first refresh."""
        last = self._last_run()
        return None if last is None else self._figures(last).where("latest").select(*ROUTE_KEYS, *_statistics("now"))

    def log(self) -> DataFrame:
        """All changes of completed refreshes; None before the first one."""
        last = self._last_run()
        return None if last is None else self.spark.read.parquet(*(f"{self.root}/log/{run}" for run in range(last + 1)))
