"""End-to-end publishing and maintenance jobs.

Each job function takes explicit inputs and output locations; the ``(spark, data_dir)``
entry points below run them over the tables of a data folder with outputs in a fresh
folder under the shared checkpoint root.
"""

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit import schemas
from tripkit.config import new_work_dir
from tripkit.operators import aggregates as agg
from tripkit.operators.conform import conform, unify_fleets, union_all
from tripkit.operators.enrich import (
    PICKUP_DROPOFF,
    PICKUP_DROPOFF_NAMES,
    ZoneLookup,
    add_time_features,
)
from tripkit.sinks import tables
from tripkit.sinks.concurrent import run_all
from tripkit.plans.reports import zone_summary
from tripkit.sources.files import list_files, scan_drifting
from tripkit.sources.tables import read_table, table_path

DEFAULT_RUN_DATE = dt.date(2024, 1, 15)


# ---------------------------------------------------------------- zone reports

def publish_zone_reports(spark, yellow_paths, green_paths, zones: DataFrame, out_root, run_date,
                         work_dir=None) -> dict:
    """From monthly trip files to the dated zone and weekday summaries.

    Files are read grouped by their own schema and conformed (drift-safe). The trips
    are scanned and shuffled once into a small rollup, written to shared storage, and
    both summaries and the row counts are finished from it. Rerunning for the same
    ``run_date`` replaces only that date's folders.
    """
    raw = schemas.RAW_TRIP_SCHEMA
    yellow = scan_drifting(spark, yellow_paths, raw)
    green = scan_drifting(spark, green_paths, raw)
    trips = add_time_features(unify_fleets(yellow, green))
    trips = ZoneLookup(zones).attach(trips, "PULocationID", "pickup_zone")
    rollup_path = f"{work_dir or new_work_dir(spark, 'zone-rollup')}/rollup"
    agg.zone_rollup(trips).write.mode("overwrite").parquet(rollup_path)
    rollup = spark.read.parquet(rollup_path)
    outputs = {
        "zone_summary": agg.zone_summary_from_rollup(rollup),
        "zone_weekday_summary": agg.zone_weekday_summary_from_rollup(rollup),
        "trip_counts": agg.counts_from_rollup(rollup).unionByName(
            zones.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("zones").alias("measure"), "row_count")),
    }
    paths = run_all(
        (lambda n=n, df=df: tables.write_dated_parquet(df, out_root, n, run_date)) for n, df in outputs.items()
    )
    return dict(zip(outputs, paths))


def zone_report_job(spark, data_dir, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Publish the dated zone reports from both fleets' files; return the zone summary."""
    root = new_work_dir(spark, "zone-report")
    out = publish_zone_reports(
        spark, discover_files(spark, table_path(data_dir, "yellow_trips")),
        discover_files(spark, table_path(data_dir, "green_trips")),
        read_table(spark, data_dir, "taxi_zones"), f"{root}/reports", run_date, work_dir=root,
    )
    return spark.read.parquet(out["zone_summary"])


def write_dated_zone_summary(spark, data_dir, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Write the zone summary under its run-date folder and read it back."""
    path = tables.write_dated_parquet(zone_summary(spark, data_dir), new_work_dir(spark, "dated"), "zone_summary",
                                      run_date)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- catalog tables

def discover_files(spark, root, pattern="*.parquet"):
    """Every matching file below ``root`` at any depth (or ``root`` itself if a file)."""
    return sorted(r[0] for r in list_files(spark, root, pattern).select("path").collect())


def publish_catalog_tables(spark, yellow_root, green_root, zones: DataFrame, schema, location) -> dict:
    """Discover trip files at any depth and save trips and summaries as named tables.

    Files are read drift-safe, grouped by their own schema. The enriched trips are
    written once; both summaries are computed from the stored
    table, reading only the columns they need.
    """
    tables.create_schema(spark, schema, f"{location}/db")
    raw = schemas.RAW_TRIP_SCHEMA
    yellow = scan_drifting(spark, discover_files(spark, yellow_root), raw)
    green = scan_drifting(spark, discover_files(spark, green_root), raw)
    trips = add_time_features(unify_fleets(yellow, green))
    enriched = ZoneLookup(zones).attach_roles(trips, PICKUP_DROPOFF)
    names = {
        "trips": f"{schema}.enriched_trips",
        "zone_summary": f"{schema}.zone_summary",
        "zone_weekday_summary": f"{schema}.zone_weekday_summary",
    }
    tables.save_table(enriched, names["trips"], f"{location}/enriched_trips")
    stored = spark.table(names["trips"])
    run_all([
        lambda: tables.save_table(agg.zone_summary(stored), names["zone_summary"], f"{location}/zone_summary"),
        lambda: tables.save_table(agg.zone_weekday_summary(stored), names["zone_weekday_summary"],
                                  f"{location}/zone_weekday_summary"),
    ])
    return names


def catalog_report_job(spark, data_dir) -> DataFrame:
    """Save enriched trips and both summaries as catalog tables; return the trips table."""
    root = new_work_dir(spark, "catalog-report")
    names = publish_catalog_tables(
        spark, table_path(data_dir, "yellow_trips"), table_path(data_dir, "green_trips"),
        read_table(spark, data_dir, "taxi_zones"), f"trips_{uuid.uuid4().hex[:8]}", root,
    )
    return spark.table(names["trips"])


# ---------------------------------------------------------------- route tables

def publish_route_tables(spark, yellow: DataFrame, green: DataFrame, zones: DataFrame, schema, location) -> dict:
    """Typed raw tables, enriched fleets, route revenue and statistics, all trips."""
    tables.create_schema(spark, schema, f"{location}/db")
    t = {n: f"{schema}.{n}" for n in (
        "yellow_raw", "green_raw", "yellow_enriched", "green_enriched", "route_revenue", "route_stats", "all_trips")}
    tables.create_typed_table(spark, t["yellow_raw"], schemas.RAW_TRIP_SCHEMA, f"{location}/yellow_raw", replace=True)
    tables.create_typed_table(spark, t["green_raw"], schemas.GREEN_RAW_SCHEMA, f"{location}/green_raw", replace=True)
    # The raw tables are external (explicit location), so dropping them keeps their
    # files; loading with an overwriting insert makes a rerun replace, not append.
    run_all([
        lambda: tables.insert_select(conform(yellow, schemas.RAW_TRIP_SCHEMA), t["yellow_raw"], overwrite=True),
        lambda: tables.insert_select(conform(green, schemas.GREEN_RAW_SCHEMA), t["green_raw"], overwrite=True),
    ])
    lookup = ZoneLookup(zones)

    def save_enriched(fleet):
        enriched = lookup.attach_roles(spark.table(t[f"{fleet}_raw"]), PICKUP_DROPOFF_NAMES)
        tables.save_table(enriched, t[f"{fleet}_enriched"], f"{location}/{fleet}_enriched")

    def save_all_trips():
        all_trips = conform(spark.table(t["yellow_raw"]), schemas.RAW_TRIP_SCHEMA).unionByName(
            conform(spark.table(t["green_raw"]), schemas.RAW_TRIP_SCHEMA))
        tables.save_table(all_trips, t["all_trips"], f"{location}/all_trips")

    run_all([lambda: save_enriched("yellow"), lambda: save_enriched("green"), save_all_trips])
    green_enriched = spark.table(t["green_enriched"])
    run_all([
        lambda: tables.save_table(agg.route_revenue(green_enriched), t["route_revenue"], f"{location}/route_revenue"),
        lambda: tables.save_table(agg.route_stats(green_enriched), t["route_stats"], f"{location}/route_stats"),
    ])
    return t


def route_report_job(spark, data_dir) -> DataFrame:
    """Store raw, enriched, route and combined tables; return the green route statistics."""
    root = new_work_dir(spark, "route-report")
    names = publish_route_tables(
        spark, read_table(spark, data_dir, "yellow_trips"), read_table(spark, data_dir, "green_trips"),
        read_table(spark, data_dir, "taxi_zones"), f"routes_{uuid.uuid4().hex[:8]}", root,
    )
    return spark.table(names["route_stats"])


# ---------------------------------------------------------------- layout and copies

def cluster_green_trips(spark, data_dir) -> DataFrame:
    """Green trips rewritten range-partitioned and sorted by passenger count."""
    path = f"{new_work_dir(spark, 'cluster')}/green_trips"
    tables.cluster_table(read_table(spark, data_dir, "green_trips"), ["passenger_count"], path)
    return spark.read.parquet(path)


CLONED_TABLES = ("yellow_trips", "green_trips", "taxi_zones", "zone_csv_lines", "trip_history",
                 "route_source", "route_target", "insert_requests", "load_log")


def register_tables(spark, data_dir, schema, location, names=CLONED_TABLES):
    """Register the data folder's tables in a database, reading the files in place."""
    tables.create_schema(spark, schema, location)
    for n in names:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{schema}`.`{n}` USING parquet LOCATION '{table_path(data_dir, n)}'")


def dev_environment_clone(spark, data_dir) -> DataFrame:
    """Copy every table of the trip database into a new development database."""
    root = new_work_dir(spark, "dev-clone")
    token = uuid.uuid4().hex[:8]
    source, target = f"trips_{token}", f"trips_dev_{token}"
    register_tables(spark, data_dir, source, f"{root}/source_db")
    tables.copy_schema(spark, source, target, f"{root}/dev")
    counts = run_all(
        (lambda n=n: (n.lower(), spark.table(f"{source}.{n}").count(), spark.table(f"{target}.{n}").count()))
        for n in CLONED_TABLES
    )
    rows = list(counts)
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, copy_rows bigint")


# ---------------------------------------------------------------- incremental load

class IncrementalLoader:
    """Append not-yet-loaded monthly files to the raw fleet tables, exactly once.

    Raw tables are partitioned by ``_source_file``; a load rewrites only the
    partitions of the files it loads, so a restart after a stop replaces a partial
    attempt instead of doubling it. A file counts as loaded once its row is in the
    load log, which is appended only after its data is written.
    """

    def __init__(self, spark, root, base_log: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_log = base_log.select("source_file")

    def _log_path(self):
        return f"{self.root}/load_log"

    def loaded_files(self) -> DataFrame:
        try:
            ours = self.spark.read.parquet(self._log_path()).select("source_file")
        except AnalysisException:
            return self.base_log
        return self.base_log.unionByName(ours)

    def raw_path(self, fleet):
        return f"{self.root}/{fleet}_raw"

    def load(self, fleets: dict, stop_after_data=False) -> DataFrame:
        """``fleets`` maps fleet name to (rows with source_file, raw schema).

        The source rows are read once; the row counts come from the written partitions.
        """
        done = self.loaded_files().dropDuplicates()
        run = uuid.uuid4().hex[:8]
        for fleet, (rows, schema) in fleets.items():
            new_rows = rows.join(done, "source_file", "left_anti")
            typed = conform(new_rows, schema, keep=["source_file"]).withColumnRenamed("source_file", "_source_file")
            typed = typed.withColumn("_run_id", F.lit(run))
            (typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("_source_file").parquet(self.raw_path(fleet)))
        if stop_after_data:
            return None
        records = [self._written(fleet, run) for fleet in fleets]
        (
            union_all(records)
            .withColumns({"loaded_at": F.current_timestamp().cast("timestamp_ntz"), "run_id": F.lit(run)})
            .write.mode("append").parquet(self._log_path())
        )
        return (
            self.spark.read.parquet(self._log_path()).filter(F.col("run_id") == run)
            .select("source_file", "fleet", "rows_loaded")
        )

    def _written(self, fleet, run) -> DataFrame:
        """Rows per file that a run wrote into the raw table; files of other runs are skipped."""
        raw = self.spark.read.schema("_run_id string, _source_file string").parquet(self.raw_path(fleet))
        files = raw.where(F.col("_run_id") == run).groupBy(F.col("_source_file").alias("source_file"))
        return files.agg(F.count(F.lit(1)).alias("rows_loaded")).select("source_file", F.lit(fleet).alias("fleet"), "rows_loaded")

    def load_new_files(self, fleet_roots: dict, pattern="*.parquet") -> DataFrame:
        """Load files found below each fleet's folder that the log does not list yet.

        ``fleet_roots`` maps fleet name to (root folder, raw schema). The file listing,
        not the rows, is compared with the log, so only new files are read; each row
        keeps its file path as ``source_file``.
        """
        done = self.loaded_files().dropDuplicates()
        sources = {}
        for fleet, (root, schema) in fleet_roots.items():
            listing = list_files(self.spark, root, pattern).select(F.col("path").alias("source_file"))
            new = [r[0] for r in listing.join(done, "source_file", "left_anti").collect()]
            if new:
                rows = scan_drifting(self.spark, new, schema, with_file=True).withColumnRenamed(
                    "_source_file", "source_file")
                sources[fleet] = (rows, schema)
        if not sources:
            return self.spark.createDataFrame([], "source_file string, fleet string, rows_loaded bigint")
        return self.load(sources)

    def raw_table(self, fleet) -> DataFrame:
        return self.spark.read.parquet(self.raw_path(fleet)).drop("_run_id")


def incremental_trip_load(spark, data_dir, root=None) -> DataFrame:
    """Load trip files missing from the load log; return the files loaded by this run.

    A later run with the same ``root`` loads only what has arrived since.
    """
    root = root or new_work_dir(spark, "incremental")
    loader = IncrementalLoader(spark, root, read_table(spark, data_dir, "load_log"))
    return loader.load(_fleet_sources(spark, data_dir))


def _fleet_sources(spark, data_dir):
    return {
        "yellow": (read_table(spark, data_dir, "yellow_trips"), schemas.RAW_TRIP_SCHEMA),
        "green": (read_table(spark, data_dir, "green_trips"), schemas.GREEN_RAW_SCHEMA),
    }



# Reference SQL for the job results (DuckDB), beside the jobs they check.
DEV_ENVIRONMENT_CLONE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS copy_rows FROM {n}" for n in CLONED_TABLES
)

CLUSTER_GREEN_TRIPS_SQL = "SELECT * FROM green_trips"

INCREMENTAL_TRIP_LOAD_SQL = """
SELECT source_file, fleet, COUNT(*) AS rows_loaded FROM (
  SELECT source_file, 'yellow' AS fleet FROM yellow_trips
  UNION ALL SELECT source_file, 'green' FROM green_trips)
WHERE source_file NOT IN (SELECT source_file FROM load_log)
GROUP BY source_file, fleet"""
