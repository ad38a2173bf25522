"""Guarded route inserts: fixed cases, a brute-force sequential check, and the queries."""

import random

import pytest

from tests.oracle import assert_matches
from tripkit.operators import guard
from tripkit.plans import routes
from tripkit.schemas import ROUTE_SCHEMA

A = ("Alpha", "Beta", 1.0, 2.0, 3)
A2 = ("Alpha", "Beta", 1.5, 2.0, 3)
B = ("Gamma", "Delta", 4.0, 5.0, 6)
REQ = "request_id bigint, pickup_zone_name string, dropoff_zone_name string"


def _decide(spark, target, source, requests, scope):
    t = spark.createDataFrame(target, ROUTE_SCHEMA)
    s = spark.createDataFrame(source, ROUTE_SCHEMA)
    r = spark.createDataFrame(requests, REQ)
    out = guard.report(guard.decide(t, s, r, scope=scope)).orderBy("request_id").collect()
    return [(x["status"] == guard.ACCEPTED, x["inserted_rows"]) for x in out]


@pytest.mark.parametrize(
    "target,source,route,accepted",
    [
        ([A], [B], B[:2], True),
        ([A], [A], A[:2], False),
        ([A, A], [B], B[:2], False),
        ([A], [B, B], B[:2], False),
        ([A], [A2], A[:2], True),
        ([A], [], B[:2], True),
    ],
)
def test_fixed_cases(spark, target, source, route, accepted):
    got = _decide(spark, target, source, [(1, *route)], "table")
    assert got[0][0] is accepted


def _simulate(target, source, requests, scope):
    """Run the calls one at a time exactly as described: the slow, obvious way."""
    target = list(target)
    out = []
    for _, p, d in sorted(requests):
        cands = [r for r in source if p is not None and d is not None and r[0] == p and r[1] == d]
        bag = (target if scope == "table" else [r for r in target if r[0] == p and r[1] == d]) + cands
        if len(set(bag)) < len(bag):
            out.append((False, 0))
        else:
            target.extend(cands)
            out.append((True, len(cands)))
    return out


def test_matches_sequential_simulation(spark):
    rng = random.Random(7)
    names = ["N1", "N2", "n1", None]
    for trial in range(6):
        def row():
            return (rng.choice(names), rng.choice(names), float(rng.randint(0, 2)), 1.0, rng.randint(1, 2))
        target = [row() for _ in range(rng.randint(0, 6))]
        if trial % 2 == 0:
            target = list(dict.fromkeys(target))  # a clean target makes acceptances possible
        source = [row() for _ in range(rng.randint(0, 8))]
        requests = [(i, rng.choice(names), rng.choice(names)) for i in range(1, 9)]
        for scope in ("table", "route"):
            assert _decide(spark, target, source, requests, scope) == _simulate(target, source, requests, scope)


def test_every_accepted_call_has_its_own_log_partition(spark):
    source = spark.createDataFrame([A, A2, B], ROUTE_SCHEMA)
    target = spark.createDataFrame([("Own", "Own", 1.0, 1.0, 1)] * 2, ROUTE_SCHEMA)
    requests = spark.createDataFrame(
        [(1, "Alpha", "Beta"), (2, "Alpha", "Beta"), (3, "None", "None"), (4, "Gamma", "Delta")], REQ)
    report = routes.insert_into_clean_target(spark, source, target, requests).orderBy("request_id").collect()
    assert [(r["status"] == guard.ACCEPTED, r["inserted_rows"], r["logged_rows"]) for r in report] == [
        (True, 2, 2), (False, 0, 0), (True, 0, 0), (True, 1, 1)]
    _, logged, store = routes.run_guarded_inserts(spark, source, target.distinct(), requests, "table", "log-test")
    assert logged.count() == 3
    per_drain = store.log.rows_per_drain(store.history.read()).collect()
    assert sorted(tuple(r) for r in per_drain) == [(1, 2), (2, 1)]
    assert store.log.drain_each_version(store.history.read()).count() == 0


def test_route_scope_groups_only_requested_routes(spark, sf_small):
    target, source = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("route_target", "route_source"))
    requests = spark.read.parquet(f"{sf_small}/insert_requests.parquet")
    plan = guard.decide(target, source, requests, scope="route")._jdf.queryExecution().optimizedPlan().toString()
    target_id = target._jdf.queryExecution().analyzed().output().head().exprId().id()
    above_scan = [line for line in plan.splitlines() if f"pickup_zone_name#{target_id}" in line]
    # The target's rows meet the requests before they are grouped.
    assert any("Join Inner" in line for line in above_scan)


def test_union_candidates(spark, sf_small):
    assert_matches(routes.union_candidates(spark, sf_small), sf_small, routes.UNION_CANDIDATES_SQL)


def test_duplicate_group_count(spark, sf_small):
    assert_matches(routes.duplicate_group_count(spark, sf_small), sf_small, routes.DUPLICATE_GROUP_COUNT_SQL)


def test_guarded_insert_refused_by_target_repeat(spark, sf_small):
    rows = routes.guarded_insert(spark, sf_small).collect()
    assert [(r["status"], r["inserted_rows"]) for r in rows] == [(guard.REFUSED, 0)]


def test_guarded_insert_requests_all_refused(spark, sf_small):
    rows = routes.guarded_insert_requests(spark, sf_small).collect()
    assert len(rows) == 38 and all(r["status"] == guard.REFUSED and r["inserted_rows"] == 0 for r in rows)


def test_route_scope_requests_match_simulation(spark, sf_small):
    src = [tuple(r) for r in spark.read.parquet(f"{sf_small}/route_source.parquet").collect()]
    tgt = [tuple(r) for r in spark.read.parquet(f"{sf_small}/route_target.parquet").collect()]
    req = [tuple(r)[:3] for r in spark.read.parquet(f"{sf_small}/insert_requests.parquet").collect()]
    got = routes.guarded_insert_requests_route_scope(spark, sf_small).orderBy("request_id").collect()
    assert [(r["status"] == guard.ACCEPTED, r["inserted_rows"]) for r in got] == _simulate(tgt, src, req, "route")


def test_guarded_insert_logged_writes_candidates(spark, sf_small):
    rows = routes.guarded_insert_logged(spark, sf_small).collect()
    src = spark.read.parquet(f"{sf_small}/route_source.parquet")
    cands = src.filter("pickup_zone_name = 'Trial Zone A' AND dropoff_zone_name = 'Trial Zone B'").collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(tuple(r) for r in cands)
    assert {(r["action_name"], r["is_updated"]) for r in rows} == {("INSERT", "false")}


def test_route_change_log_job(spark, sf_small):
    rows = routes.route_change_log_job(spark, sf_small).collect()
    assert sorted(r["action_name"] for r in rows) == ["DELETE", "INSERT"]
    assert {r["is_updated"] for r in rows} == {"true"}
    new = [r for r in rows if r["action_name"] == "INSERT"][0]
    old = [r for r in rows if r["action_name"] == "DELETE"][0]
    assert new["avg_distance"] == 99999 and old["avg_distance"] != 99999
    assert (new["pickup_zone_name"], new["dropoff_zone_name"], new["trips_cnt"]) == (
        old["pickup_zone_name"], old["dropoff_zone_name"], old["trips_cnt"])


def test_copy_and_insert_values(spark, sf_small):
    assert_matches(routes.copy_table(spark, sf_small), sf_small, routes.COPY_TABLE_SQL)
    assert_matches(routes.insert_route_values(spark, sf_small), sf_small, routes.INSERT_ROUTE_VALUES_SQL)


def test_create_change_log_tables(spark, sf_small):
    rows = routes.create_change_log_tables(spark, sf_small).collect()
    trip = [r["column_name"] for r in sorted(rows, key=lambda r: r["position"]) if r["table_name"] == "trip_log"]
    route = [r["column_name"] for r in sorted(rows, key=lambda r: r["position"]) if r["table_name"] == "route_log"]
    assert trip[-1] == "action_name" and trip[0] == "VendorID" and len(trip) == 14
    assert route == ["pickup_zone_name", "dropoff_zone_name", "avg_distance", "avg_fare_amount", "trips_cnt",
                     "action_name", "is_updated"]


@pytest.mark.parametrize("name,sql", [
    ("guarded_insert", routes.GUARDED_INSERT_SQL),
    ("guarded_insert_logged", routes.GUARDED_INSERT_LOGGED_SQL),
    ("guarded_insert_requests", routes.GUARDED_INSERT_REQUESTS_SQL),
    ("guarded_insert_requests_route_scope", routes.GUARDED_INSERT_REQUESTS_ROUTE_SCOPE_SQL),
    ("guarded_insert_requests_clean_target", routes.GUARDED_INSERT_REQUESTS_CLEAN_TARGET_SQL),
    ("route_change_log_job", routes.ROUTE_CHANGE_LOG_JOB_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_route_jobs_match_sql(spark, data_root, folder, name, sql):
    import os

    data = os.path.join(data_root, folder)
    if not os.path.isdir(data):
        pytest.skip("tables absent")
    assert_matches(getattr(routes, name)(spark, data), data, sql)
