"""Streaming jobs: final results, and restarts from the checkpoint at batch boundaries."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tripkit import schemas
from tripkit.config import new_work_dir
from tripkit.operators.history import data_columns
from tripkit.plans import reports, streams
from tripkit.streaming import ingest
from tripkit.streaming.change_log import StreamingChangeLog
from tripkit.streaming.zone_summary import running_zone_summary, start_summary


def test_trip_file_stream_ingest(spark, sf_small):
    assert_matches(streams.trip_file_stream_ingest(spark, sf_small), sf_small, streams.TRIP_FILE_STREAM_INGEST_SQL)


def test_trip_change_log_stream(spark, sf_small):
    assert_matches(streams.trip_change_log_stream(spark, sf_small), sf_small, streams.TRIP_CHANGE_LOG_STREAM_SQL)


def test_streaming_zone_summary(spark, sf_small):
    assert_matches(streams.streaming_zone_summary(spark, sf_small), sf_small, reports.ZONE_SUMMARY_SQL)


def _split(df, folder, n, order_col=None):
    """Write ``df`` as ``n`` files, one per slice, into ``folder``."""
    ordered = df.withColumn("_slice", F.ntile(n).over(Window.orderBy(F.monotonically_increasing_id() if order_col is None else order_col)))
    for i in range(1, n + 1):
        ordered.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/part{i:02d}")
    return [f"{folder}/part{i:02d}" for i in range(1, n + 1)]


def _link_into(src_dirs, target):
    os.makedirs(target, exist_ok=True)
    for d in src_dirs:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(target, f"{os.path.basename(d)}-{f}"))


def test_ingest_restart_has_no_loss_or_repeat(spark, sf_small):
    root = new_work_dir(spark, "ingest-restart-test")
    yellow = spark.read.parquet(f"{sf_small}/yellow_trips.parquet")
    parts = _split(yellow, f"{root}/parts", 4)
    src = f"{root}/source"
    _link_into(parts[:2], src)

    def run():
        stream = ingest.trip_file_stream(spark, src, "*.parquet", schemas.YELLOW_FILE_SCHEMA, 1)
        ingest.start_ingest(ingest.yellow_raw_columns(stream), f"{root}/raw", f"{root}/ck").awaitTermination()

    run()
    run()  # restarting with nothing new adds nothing
    _link_into(parts[2:], src)
    run()
    assert_matches(spark.read.parquet(f"{root}/raw"), sf_small, streams.TRIP_FILE_STREAM_INGEST_SQL)


def test_change_log_stream_restart_logs_versions_whole(spark, sf_small):
    root = new_work_dir(spark, "changelog-restart-test")
    hist = spark.read.parquet(f"{sf_small}/trip_history.parquet")
    parts = _split(hist, f"{root}/parts", 5, order_col=F.col("_version"))
    src = f"{root}/source"
    log = StreamingChangeLog(spark, f"{root}/log", data_columns(hist), start=0)

    def run():
        stream = spark.readStream.schema(hist.schema).option("maxFilesPerTrigger", "1").parquet(src)
        log.start_stream(stream, f"{root}/ck").awaitTermination()

    _link_into(parts[:3], src)
    run()
    partial = log.read()
    seen = {r[0] for r in partial.select("change_version").distinct().collect()}
    expected_per_version = {r[0]: r[1] for r in hist.groupBy("_version").count().collect()}
    for v in seen:  # every version already logged is logged whole
        assert partial.filter(F.col("change_version") == v).count() == expected_per_version[v]
    _link_into(parts[3:], src)
    run()
    log.flush()
    assert_matches(log.read(), sf_small, streams.TRIP_CHANGE_LOG_STREAM_SQL)


def test_zone_summary_stream_restart_counts_once(spark, sf_small):
    root = new_work_dir(spark, "zone-stream-restart-test")
    yparts = _split(spark.read.parquet(f"{sf_small}/yellow_trips.parquet"), f"{root}/y", 3)
    gparts = _split(spark.read.parquet(f"{sf_small}/green_trips.parquet"), f"{root}/g", 3)
    ysrc, gsrc = f"{root}/ysrc", f"{root}/gsrc"
    zones = spark.read.parquet(f"{sf_small}/taxi_zones.parquet")

    def run():
        y = spark.readStream.schema(schemas.YELLOW_FILE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(ysrc)
        g = spark.readStream.schema(schemas.GREEN_FILE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(gsrc)
        start_summary(running_zone_summary(y, g, zones), f"{root}/result", f"{root}/ck").awaitTermination()

    _link_into(yparts[:1], ysrc)
    _link_into(gparts[:2], gsrc)
    run()
    _link_into(yparts[1:], ysrc)
    _link_into(gparts[2:], gsrc)
    run()
    assert_matches(spark.read.parquet(f"{root}/result"), sf_small, reports.ZONE_SUMMARY_SQL)


def test_change_log_types(spark, sf_small):
    log = streams.trip_change_log_stream(spark, sf_small)
    assert dict(log.dtypes)["change_version"] == "bigint"


def test_change_log_stream_skips_versions_up_to_start(spark, sf_small):
    log = streams.trip_change_log_stream(spark, sf_small, start=50)
    hist = spark.read.parquet(f"{sf_small}/trip_history.parquet")
    assert log.agg(F.min("change_version")).first()[0] == 51
    assert log.count() == hist.filter("_version > 50").count()


def test_late_rows_complete_their_version(spark):
    """Versions spread over batches, and a stop inside a version, log every row once."""
    root = new_work_dir(spark, "late-rows-test")
    layout = "_version bigint, _action string, fare bigint"
    log = StreamingChangeLog(spark, f"{root}/log", ["fare"])
    batches = [[(1, 10), (2, 20)], [(1, 11), (3, 30)], [(2, 21), (3, 31)]]
    for number, rows in enumerate(batches):
        log.process_batch(spark.createDataFrame([(v, "INSERT", f) for v, f in rows], layout), number)
        if number == 1:
            log.flush()
    log.flush()
    got = sorted((r.change_version, r.fare) for r in log.read().collect())
    assert got == sorted(row for rows in batches for row in rows)


def test_tables_stored_as_folders_and_resumed(spark, sf_small):
    folder = new_work_dir(spark, "folder-tables-test")
    for name in ("yellow_trips", "trip_history"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    root = new_work_dir(spark, "resume-test")
    for _ in range(2):  # the second run finds nothing new
        log = streams.trip_change_log_stream(spark, folder, root=root)
        assert_matches(log, sf_small, streams.TRIP_CHANGE_LOG_STREAM_SQL)
    assert_matches(streams.trip_file_stream_ingest(spark, folder), sf_small, streams.TRIP_FILE_STREAM_INGEST_SQL)


def test_change_log_reads_only_the_versions_it_writes(spark):
    history = spark.createDataFrame([(v, f"r{v}", "INSERT", v) for v in range(1, 6)], "_version long, _row_id string, _action string, x long")
    log = StreamingChangeLog(spark, new_work_dir(spark, "log-test"), ["x"], history_schema=history.schema)
    for batch in range(5):
        log.process_batch(history.where(f"_version = {batch + 1}"), batch)
    plan = log.staged_rows([5])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "_version" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert [r[0] for r in log.staged_rows([5]).select("x").collect()] == [5]
    log.flush()
    assert sorted(r.x for r in log.read().collect()) == [1, 2, 3, 4, 5]
