"""History states and change sets against reference SQL on the sf0.01 tables."""

import pytest

from tests.oracle import assert_matches, duck
from tripkit.plans import history as hq

CASES = [
    ("table_state_at", hq.TABLE_STATE_AT_SQL),
    ("table_state_before", hq.TABLE_STATE_BEFORE_SQL),
    ("live_rows_per_version", hq.LIVE_ROWS_PER_VERSION_SQL),
    ("history_pickup_hours", hq.HISTORY_PICKUP_HOURS_SQL),
    ("change_history_summary", hq.CHANGE_HISTORY_SUMMARY_SQL),
    ("net_changes", hq.NET_CHANGES_SQL),
    ("update_pairs", hq.UPDATE_PAIRS_SQL),
    ("pending_changes", hq.PENDING_CHANGES_SQL),
    ("trip_change_log", hq.TRIP_CHANGE_LOG_SQL),
    ("delete_zone_trips", hq.DELETE_ZONE_TRIPS_SQL),
    ("update_trip_rows", hq.UPDATE_TRIP_ROWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_history_query_matches_sql(spark, sf_small, name, sql):
    assert_matches(getattr(hq, name)(spark, sf_small), sf_small, sql)


def test_merge_equals_latest_state(spark, sf_small):
    merged = hq.merge_trip_changes(spark, sf_small)
    assert_matches(merged, sf_small, hq.MERGED_STATE_SQL)


def test_restore_reinserts_zone_rows_under_new_ids(spark, sf_small):
    restored = hq.restore_deleted_trips(spark, sf_small)
    expected, _ = duck(sf_small, f"SELECT * FROM ({hq._state_sql(39)}) WHERE pickup_zone_name = 'Heron Hill East'")
    rows = restored.collect()
    assert len(rows) == len(expected) > 0
    old_ids = {r[0] for r in duck(sf_small, "SELECT DISTINCT _row_id FROM trip_history")[0]}
    assert all(r["_row_id"] not in old_ids for r in rows)
    assert len({r["_row_id"] for r in rows}) == len(rows)
    assert {r["_action"] for r in rows} == {"INSERT"}
    data = sorted(tuple(r)[3:] for r in rows)
    assert data == sorted(tuple(e)[1:] for e in expected)


def test_delete_restore_job_round_trip(spark, sf_small):
    from tripkit.operators.history import state_at

    out = hq.zone_delete_restore_job(spark, sf_small)
    rows = out.collect()
    versions = sorted({r["_version"] for r in rows})
    assert len(versions) == 2
    n = versions[0]
    base = spark.read.parquet(f"{sf_small}/trip_history.parquet")
    full = base.unionByName(out)
    before = sorted(tuple(r)[1:] for r in state_at(base).collect())
    after = sorted(tuple(r)[1:] for r in state_at(full, n + 1).collect())
    assert before == after


def test_merge_modes_agree_and_rerun_is_a_no_op(spark, sf_small):
    from tripkit.config import new_work_dir
    from tripkit.operators.history import state_at
    from tripkit.sinks.snapshot import MergedSnapshot

    hist = spark.read.parquet(f"{sf_small}/trip_history.parquet")
    results = []
    for one_by_one in (True, False):
        target = MergedSnapshot(spark, f"{new_work_dir(spark, 'merge-test')}/target")
        target.initialize(state_at(hist, 50), 50)
        reached = target.merge_pending(hist, one_version_at_a_time=one_by_one)
        assert target.merge_pending(hist) == reached  # merging again changes nothing
        target.initialize(state_at(hist, 10), 10)  # a repeated start keeps the merged table
        assert target.last_merged() == reached
        results.append(sorted(tuple(r) for r in target.read().collect()))
    assert results[0] == results[1]


def test_next_version_from_base_and_appended_folders(spark, sf_small):
    from pyspark.sql import functions as F

    from tripkit.config import new_work_dir
    from tripkit.operators.history import delete_where
    from tripkit.schemas import HISTORY_SCHEMA
    from tripkit.sinks.history_table import HistoryTable

    table = HistoryTable(spark, [f"{sf_small}/trip_history.parquet"], f"{new_work_dir(spark, 'nv')}/appended",
                         schema=HISTORY_SCHEMA)
    assert table.next_version() == 60
    table.append(delete_where(table.read(), F.col("pickup_zone_name") == "Beacon Central", 60))
    table.append(delete_where(table.read(), F.col("pickup_zone_name") == "Heron Hill East", 61))
    assert table.next_version() == 62
    assert table.read().agg(F.max("_version")).first()[0] == 61
