"""Physical plan shapes that the queries are designed to have."""

import contextlib
import io
import re

from tripkit.plans import history, reports


def _shuffles(plan):
    return sum(1 for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning"))


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_zone_summary_is_broadcast_joins_and_one_shuffle(spark, sf_small):
    plan = _plan(reports.zone_summary(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert _shuffles(plan) == 1
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    scans = [line.split("ReadSchema:")[1] for line in plan.splitlines() if "ReadSchema:" in line]
    trip_scans = [s for s in scans if "trip_distance" in s]
    assert len(trip_scans) == 2
    assert all("extra" not in s and "store_and_fwd_flag" not in s and "tpep" not in s for s in trip_scans)


def test_enrichment_is_map_only(spark, sf_small):
    plan = _plan(reports.enriched_trips(spark, sf_small))
    assert sum(1 for line in plan.splitlines() if re.match(r"^\(\d+\) BroadcastHashJoin", line)) == 2
    assert _shuffles(plan) == 0


def test_filters_reach_the_scan(spark, sf_small):
    plan = _plan(reports.plausible_trips(spark, sf_small))
    assert "GreaterThan(trip_distance,0.1)" in plan and "GreaterThan(fare_amount,2.0)" in plan
    plan = _plan(reports.valid_green_trips(spark, sf_small))
    assert "GreaterThan(total_amount,0.0)" in plan


def test_net_changes_shuffle_history_once(spark, sf_small):
    plan = _plan(history.net_changes(spark, sf_small))
    # One shuffle for the ids of touched rows and one for the states of those rows.
    assert _shuffles(plan) == 2
    assert "LessThanOrEqual(_version,45)" in plan
    assert "LeftSemi" in plan


def test_bucketed_history_needs_no_shuffle(spark, sf_small):
    import uuid

    from tripkit.config import new_work_dir
    from tripkit.operators import changes
    from tripkit.operators import history as ops
    from tripkit.sinks.tables import create_schema

    root = new_work_dir(spark, "bucketed-history")
    db = f"hist_{uuid.uuid4().hex[:8]}"
    create_schema(spark, db, f"{root}/db")
    base = spark.read.parquet(f"{sf_small}/trip_history.parquet")
    stored = ops.store_bucketed_history(base, f"{db}.trip_history", f"{root}/trip_history", buckets=8)
    state = ops.state_at(stored, 40)
    assert _shuffles(_plan(state)) == 0
    assert _shuffles(_plan(changes.net_changes(stored, 30, 45))) == 0
    assert sorted(tuple(r) for r in state.collect()) == sorted(tuple(r) for r in ops.state_at(base, 40).collect())


def test_publishing_rollup_shuffles_trips_once(spark, sf_small):
    from tripkit.operators import aggregates as agg
    from tripkit.operators.conform import unify_fleets
    from tripkit.operators.enrich import ZoneLookup, add_time_features
    from tripkit.sources.tables import read_table

    trips = add_time_features(unify_fleets(read_table(spark, sf_small, "yellow_trips"),
                                           read_table(spark, sf_small, "green_trips")))
    trips = ZoneLookup(read_table(spark, sf_small, "taxi_zones")).attach(trips, "PULocationID", "pickup_zone")
    plan = _plan(agg.zone_rollup(trips))
    assert _shuffles(plan) == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
