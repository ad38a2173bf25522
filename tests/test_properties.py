"""Properties of the history and change operators on random small histories."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripkit.config import new_work_dir
from tripkit.operators import changes, history
from tripkit.sinks.change_log import ChangeLog

SCHEMA = "_version bigint, _row_id string, _action string, zone string, amount double"

steps = st.lists(
    st.tuples(st.sampled_from(["insert", "delete", "update", "next"]), st.integers(0, 7),
              st.sampled_from(["Alpha", "Beta", None]), st.sampled_from([1.0, 2.0, None])),
    min_size=1, max_size=25,
)


def build_history(ops):
    """A valid history: inserts of new ids, deletes and updates of live ids, version bumps."""
    rows, live, version, next_id = [], {}, 0, 0
    for op, pick, zone, amount in ops:
        ids = sorted(live)
        if op == "next":
            version += 1
        elif op == "insert" or not ids:
            rid = f"r{next_id}"
            next_id += 1
            live[rid] = (zone, amount)
            rows.append((version, rid, "INSERT", zone, amount))
        else:
            rid = ids[pick % len(ids)]
            if any(r[0] == version and r[1] == rid for r in rows):
                continue  # one change per row id and version
            old = live.pop(rid)
            rows.append((version, rid, "DELETE", *old))
            if op == "update":
                live[rid] = (zone, amount)
                rows.append((version, rid, "INSERT", zone, amount))
    return rows, version


def _state(df):
    return {r["_row_id"]: (r["zone"], r["amount"]) for r in df.collect()}


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(ops=steps, a=st.integers(0, 6), b=st.integers(0, 6))
def test_state_plus_net_changes_is_later_state(spark, ops, a, b):
    rows, _ = build_history(ops)
    a, b = min(a, b), max(a, b)
    hist = spark.createDataFrame(rows, SCHEMA)
    state = _state(history.state_at(hist, a))
    for r in changes.net_changes(hist, a, b).orderBy("action").collect():
        if r["action"] == "DELETE":
            assert state.pop(r["_row_id"]) == (r["zone"], r["amount"])
        else:
            state[r["_row_id"]] = (r["zone"], r["amount"])
    assert state == _state(history.state_at(hist, b))


@SETTINGS
@given(ops=steps)
def test_delete_then_restore_gives_back_the_bag(spark, ops):
    rows, last = build_history(ops)
    hist = spark.createDataFrame(rows, SCHEMA)
    cond = F.col("zone") == "Alpha"
    deleted = history.delete_where(hist, cond, last + 1)
    hist2 = hist.unionByName(deleted)
    restored = history.restore_rows(hist2, last, cond, last + 2, "new-")
    hist3 = hist2.unionByName(restored)
    before = sorted(map(str, _state(history.state_at(hist, last)).values()))
    after = sorted(map(str, _state(history.state_at(hist3, last + 2)).values()))
    assert before == after


@SETTINGS
@given(ops=steps)
def test_second_drain_adds_nothing(spark, ops):
    rows, _ = build_history(ops)
    hist = spark.createDataFrame(rows, SCHEMA)
    log = ChangeLog(spark, f"{new_work_dir(spark, 'drain-prop')}/log", start=0)
    first = log.drain(hist).count()
    assert log.drain(hist).count() == 0
    expected = changes.net_changes(hist, 0).count()
    assert first == expected


trips = st.lists(
    st.tuples(st.sampled_from(["yellow", "green"]), st.sampled_from([1, 2, 3, 99, None]),
              st.sampled_from([0.0, 1.25, 3.5, None]), st.sampled_from([-4.0, 0.0, 12.75, None])),
    min_size=1, max_size=30,
)


@SETTINGS
@given(rows=trips)
def test_zone_summary_laws(spark, rows):
    from tripkit.operators import aggregates as agg
    from tripkit.operators.enrich import ZoneLookup

    zones = spark.createDataFrame([(1, "Alpha"), (2, "Beta"), (3, "Beta")], "LocationID bigint, Zone string")
    df = spark.createDataFrame(rows, "taxi_type string, PULocationID bigint, trip_distance double, total_amount double")
    df = df.withColumn("tip_amount", F.col("total_amount"))
    enriched = ZoneLookup(zones).attach(df, "PULocationID", "pickup_zone")
    assert enriched.count() == len(rows)
    out = agg.zone_summary(enriched).collect()
    assert sum(r["total_trips"] for r in out) == len(rows)
    for r in out:
        assert abs(r["yellow_share"] + r["green_share"] - 100.0) < 1e-9
