"""Publishing and maintenance jobs: results, reruns and restarts."""

import datetime as dt
import os

from tests.oracle import assert_matches
from tripkit import schemas
from tripkit.config import new_work_dir
from tripkit.plans import jobs, reports
from tripkit.sources.tables import read_table, table_path


def test_zone_report_job(spark, sf_small):
    assert_matches(jobs.zone_report_job(spark, sf_small), sf_small, reports.ZONE_SUMMARY_SQL)


def test_zone_reports_rerun_replaces_only_that_date(spark, sf_small):
    out = new_work_dir(spark, "zone-report-test")
    zones = read_table(spark, sf_small, "taxi_zones")
    y, g = [table_path(sf_small, "yellow_trips")], [table_path(sf_small, "green_trips")]
    first = jobs.publish_zone_reports(spark, y, g, zones, out, dt.date(2024, 1, 1))
    jobs.publish_zone_reports(spark, y, g, zones, out, dt.date(2024, 1, 2))
    again = jobs.publish_zone_reports(spark, y, g, zones, out, dt.date(2024, 1, 1))
    assert first == again
    assert_matches(spark.read.parquet(again["zone_summary"]), sf_small, reports.ZONE_SUMMARY_SQL)
    assert_matches(spark.read.parquet(again["zone_weekday_summary"]), sf_small, reports.ZONE_WEEKDAY_SUMMARY_SQL)
    assert os.path.isdir(f"{out}/zone_summary/2024-01-02")
    counts = {r["measure"]: r["row_count"] for r in spark.read.parquet(again["trip_counts"]).collect()}
    expected = {r["measure"]: r["row_count"] for r in reports.trip_counts(spark, sf_small).collect()}
    assert counts == expected


def test_write_dated_zone_summary(spark, sf_small):
    assert_matches(jobs.write_dated_zone_summary(spark, sf_small), sf_small, reports.ZONE_SUMMARY_SQL)


def test_catalog_report_job(spark, sf_small):
    assert_matches(jobs.catalog_report_job(spark, sf_small), sf_small, reports.ENRICHED_TRIPS_SQL)


def test_route_report_job(spark, sf_small):
    assert_matches(jobs.route_report_job(spark, sf_small), sf_small, reports.ROUTE_STATS_SQL)


def test_cluster_green_trips(spark, sf_small):
    assert_matches(jobs.cluster_green_trips(spark, sf_small), sf_small, jobs.CLUSTER_GREEN_TRIPS_SQL)


def test_dev_environment_clone(spark, sf_small):
    rows = jobs.dev_environment_clone(spark, sf_small).collect()
    assert len(rows) == 9
    assert all(r["source_rows"] == r["copy_rows"] for r in rows)


def test_incremental_load_once_and_restart(spark, sf_small):
    root = new_work_dir(spark, "incremental-test")
    log = read_table(spark, sf_small, "load_log")
    sources = {
        "yellow": (read_table(spark, sf_small, "yellow_trips"), schemas.RAW_TRIP_SCHEMA),
        "green": (read_table(spark, sf_small, "green_trips"), schemas.GREEN_RAW_SCHEMA),
    }
    loader = jobs.IncrementalLoader(spark, root, log)
    loader.load(sources, stop_after_data=True)  # a run stopped before it logged anything
    first = jobs.IncrementalLoader(spark, root, log).load(sources)
    assert_matches(first, sf_small, jobs.INCREMENTAL_TRIP_LOAD_SQL)
    second = jobs.IncrementalLoader(spark, root, log).load(sources)
    assert second.count() == 0
    loaded = {r["source_file"]: r["rows_loaded"] for r in first.collect()}
    raw = loader.raw_table("yellow").groupBy("_source_file").count().collect()
    raw_counts = {r["_source_file"]: r["count"] for r in raw}
    assert raw_counts == {k: v for k, v in loaded.items() if k.startswith("yellow/")}


def test_clustering_spreads_a_hot_value(spark):
    from pyspark.sql import functions as F

    from tripkit.sinks.tables import cluster_table

    # Made-up rows: one passenger count holds most of them.
    df = spark.range(4000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1.0)).otherwise((F.col("id") % 5).cast("double")).alias("passenger_count"),
        F.col("id"),
    )
    path = f"{new_work_dir(spark, 'cluster-test')}/t"
    cluster_table(df, ["passenger_count"], path, partitions=8)
    out = spark.read.parquet(path)
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in df.collect())
    per_file = out.groupBy(F.input_file_name().alias("f")).agg(
        F.count(F.lit(1)).alias("n"), F.min("passenger_count").alias("lo"), F.max("passenger_count").alias("hi"))
    rows = per_file.collect()
    assert max(r["n"] for r in rows) < 0.5 * 4000  # the hot value is split across files
    assert sum(1 for r in rows if r["lo"] != r["hi"]) <= 4  # files stay narrow in passenger count


def test_copies_are_independent(spark, sf_small):
    from tripkit.plans import routes

    copy = routes.copy_table(spark, sf_small)
    n = copy.count()
    # The copy is a table of its own; appending to it leaves the original alone and back.
    schema = copy.inputFiles()[0].split("/route_target_copy/")[0]
    original = spark.read.parquet(f"{schema}/route_target")
    before = original.count()
    copy.limit(1).write.mode("append").parquet(f"{schema}/route_target_copy")
    assert spark.read.parquet(f"{schema}/route_target").count() == before
    assert spark.read.parquet(f"{schema}/route_target_copy").count() == n + 1
    original.limit(2).write.mode("append").parquet(f"{schema}/route_target")
    assert spark.read.parquet(f"{schema}/route_target_copy").count() == n + 1


def test_incremental_load_of_new_files_only(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    root = new_work_dir(spark, "incremental-files-test")
    # Made-up monthly files: passenger counts stored as int in one file and double in another.
    def month(path, n, pc_type):
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(pa.table({"VendorID": pa.array(range(n), pa.int64()),
                                 "passenger_count": pa.array([1] * n, pc_type)}), path)

    month(f"{root}/yellow/2020/yellow_tripdata_2020-01.parquet", 3, pa.int32())
    month(f"{root}/yellow/2020/yellow_tripdata_2020-02.parquet", 2, pa.float64())
    log = spark.createDataFrame([("none",)], "source_file string")
    loader = jobs.IncrementalLoader(spark, f"{root}/state", log)
    fleets = {"yellow": (f"{root}/yellow", schemas.RAW_TRIP_SCHEMA)}
    first = sorted((r["rows_loaded"]) for r in loader.load_new_files(fleets).collect())
    assert first == [2, 3]
    assert loader.load_new_files(fleets).count() == 0
    month(f"{root}/yellow/2020/yellow_tripdata_2020-03.parquet", 4, pa.int64())
    assert [r["rows_loaded"] for r in loader.load_new_files(fleets).collect()] == [4]
    raw = loader.raw_table("yellow")
    assert raw.count() == 9 and dict(raw.dtypes)["passenger_count"] == "double"


def test_table_jobs_rerun_replace_not_append(spark, sf_small):
    import uuid

    root = new_work_dir(spark, "rerun-test")
    yellow, green, zones = (read_table(spark, sf_small, n) for n in ("yellow_trips", "green_trips", "taxi_zones"))
    schema = f"rerun_{uuid.uuid4().hex[:8]}"
    first = jobs.publish_route_tables(spark, yellow, green, zones, schema, f"{root}/routes")
    counts = {k: spark.table(v).count() for k, v in first.items()}
    second = jobs.publish_route_tables(spark, yellow, green, zones, schema, f"{root}/routes")
    assert {k: spark.table(v).count() for k, v in second.items()} == counts
    cat = f"cat_{uuid.uuid4().hex[:8]}"
    y, g = table_path(sf_small, "yellow_trips"), table_path(sf_small, "green_trips")
    names = jobs.publish_catalog_tables(spark, y, g, zones, cat, f"{root}/catalog")
    before = {k: spark.table(v).count() for k, v in names.items()}
    jobs.publish_catalog_tables(spark, y, g, zones, cat, f"{root}/catalog")
    assert {k: spark.table(v).count() for k, v in names.items()} == before


def _monthly_tree(spark, data_dir, root):
    """Split the delivered tables into monthly files; some green months store ids as bigint."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    for fleet in ("yellow", "green"):
        table = pq.read_table(os.path.join(data_dir, f"{fleet}_trips.parquet"))
        frame = table.to_pandas()
        for i, (name, part) in enumerate(frame.groupby("source_file")):
            out = pa.Table.from_pandas(part.drop(columns=["source_file"]), preserve_index=False)
            if fleet == "green" and i % 3 == 0:
                out = out.set_column(out.schema.get_field_index("PULocationID"), "PULocationID",
                                     out.column("PULocationID").cast(pa.int64()))
            path = os.path.join(root, name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            pq.write_table(out, path)


def test_reports_from_a_monthly_file_tree(spark, sf_small):
    import uuid

    root = new_work_dir(spark, "monthly-tree")
    _monthly_tree(spark, sf_small, root)
    zones = read_table(spark, sf_small, "taxi_zones")
    y = jobs.discover_files(spark, f"{root}/yellow")
    g = jobs.discover_files(spark, f"{root}/green")
    assert y and g
    out = jobs.publish_zone_reports(spark, y, g, zones, f"{root}/reports", dt.date(2024, 2, 1))
    assert_matches(spark.read.parquet(out["zone_summary"]), sf_small, reports.ZONE_SUMMARY_SQL)
    assert_matches(spark.read.parquet(out["zone_weekday_summary"]), sf_small, reports.ZONE_WEEKDAY_SUMMARY_SQL)
    names = jobs.publish_catalog_tables(spark, f"{root}/yellow", f"{root}/green", zones,
                                        f"tree_{uuid.uuid4().hex[:8]}", f"{root}/catalog")
    assert_matches(spark.table(names["trips"]), sf_small, reports.ENRICHED_TRIPS_SQL)
