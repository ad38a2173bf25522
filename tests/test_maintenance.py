"""Jobs that keep stored tables right: results, repeated runs, and the laws they promise."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tripkit import schemas
from tripkit.config import new_work_dir
from tripkit.operators import changes, history
from tripkit.operators.demand import daily_demand
from tripkit.plans import maintenance, reports
from tripkit.schemas import HISTORY_SCHEMA, ROUTE_HISTORY_SCHEMA
from tripkit.sinks.edited_table import EditedTable
from tripkit.sinks.history_table import HistoryTable
from tripkit.sinks.route_statistics import RouteStatistics

CASES = [
    (reports.zone_daily_demand, reports.ZONE_DAILY_DEMAND_SQL),
    (maintenance.route_stats_refresh_job, maintenance.ROUTE_STATS_REFRESH_JOB_SQL),
    (maintenance.compact_trip_history, maintenance.COMPACT_TRIP_HISTORY_SQL),
    (maintenance.trip_validity_table, maintenance.TRIP_VALIDITY_TABLE_SQL),
    (maintenance.trip_edit_review_job, maintenance.TRIP_EDIT_REVIEW_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    assert_matches(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def bag(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


# ---------------------------------------------------------------- daily demand

def test_daily_demand_fills_days_and_averages_what_there_is(spark):
    day = dt.date(2024, 2, 27)
    trips = [("Hill", day)] * 6 + [("Hill", day + dt.timedelta(8))] * 2 + [(None, day)]
    rows = daily_demand(spark.createDataFrame(trips, "pickup_zone string, pickup_date date")).collect()
    found = {(r.pickup_zone, (r.pickup_date - day).days): (r.trips, r.avg_trips_7d) for r in rows}
    assert len(found) == len(rows) == 10
    assert found["Hill", 0] == (6, 6.0) and found["Hill", 2] == (0, 2.0) and found["Hill", 6] == (0, 6 / 7)
    assert found["Hill", 7] == (0, 0.0) and found["Hill", 8] == (2, 2 / 7) and found[None, 0] == (1, 1.0)


def test_daily_demand_orders_days_not_trips(spark, sf_small):
    plan = reports.zone_daily_demand(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    # From the top: both windows above one exchange by zone, which is above the counting.
    assert plan.index("Window") < plan.index("hashpartitioning(pickup_zone") < plan.index("HashAggregate")
    assert plan.count("Exchange hashpartitioning") == 2


# ---------------------------------------------------------------- route statistics

TRIPS = "source_file string, pickup_zone_name string, dropoff_zone_name string, trip_distance double, fare_amount double"


def test_refreshes_read_new_files_only_and_log_what_changed(spark):
    table = RouteStatistics(spark, f"{new_work_dir(spark, 'test')}/routes")
    january = [("01", "A", "B", 2.0, 10.0), ("01", "A", "B", 4.0, None), ("01", None, "B", None, None)]
    february = [("02", "A", "B", 6.0, 20.0), ("02", "C", None, 1.0, 5.0)]
    assert table.read() is None and table.log() is None
    assert table.refresh(spark.createDataFrame(january, TRIPS)) == ["01"]
    # January's rows are changed: figures that came from them again would show it.
    later = [(f, p, d, 99.0, 99.0) for f, p, d, *_ in january] + february
    assert table.refresh(spark.createDataFrame(later, TRIPS)) == ["02"]
    assert table.refresh(spark.createDataFrame(later, TRIPS)) == []
    assert bag(table.read()) == bag(spark.createDataFrame(
        [("A", "B", 4.0, 15.0, 3), (None, "B", None, None, 1), ("C", None, 1.0, 5.0, 1)],
        "pickup_zone_name string, dropoff_zone_name string, avg_distance double, avg_fare_amount double, trips_cnt long"))
    log = {(r.source_file, r.pickup_zone_name, r.action_name): (r.avg_distance, r.trips_cnt, r.is_updated)
           for r in table.log().collect()}
    assert log == {
        ("01", "A", "INSERT"): (3.0, 2, "false"), ("01", None, "INSERT"): (None, 1, "false"),
        ("02", "A", "DELETE"): (3.0, 2, "true"), ("02", "A", "INSERT"): (4.0, 3, "true"),
        ("02", "C", "INSERT"): (1.0, 1, "false")}


def test_refreshing_file_by_file_equals_one_refresh(spark):
    rows = [(f"{f:02}", p, "B", float(f + n), 3.0 * n) for f in range(4) for n, p in enumerate("AAC") if (f + n) % 3]
    trips = spark.createDataFrame(rows, TRIPS)
    root = new_work_dir(spark, "test")
    single, together = RouteStatistics(spark, f"{root}/single"), RouteStatistics(spark, f"{root}/together")
    for name in range(4):
        single.refresh(trips.where(f"source_file <= '{name:02}'"))
    together.refresh(trips)
    assert bag(single.log()) == bag(together.log()) and bag(single.read()) == bag(together.read())


# ---------------------------------------------------------------- history upkeep

def test_compacted_history_reads_the_same(spark, sf_small):
    full = spark.read.parquet(f"{sf_small}/trip_history.parquet")
    short = maintenance.compact_trip_history(spark, sf_small)
    assert short.count() < full.count()
    for version in (50, 55, None):
        assert bag(history.state_at(short, version)) == bag(history.state_at(full, version))
    assert bag(changes.net_changes(short, 50, 57)) == bag(changes.net_changes(full, 50, 57))
    assert bag(history.compact(short, 50)) == bag(short)


ROUTES = [  # version, row id, action, names and figures
    (0, "kept", "INSERT", "A", "B", 1.0, 1.0, 1), (0, "changed", "INSERT", "A", "C", 1.0, 1.0, 1),
    (0, "gone", "INSERT", "A", "D", 1.0, 1.0, 1), (0, "again", "INSERT", "A", "E", 1.0, 1.0, 1),
    (1, "changed", "DELETE", "A", "C", 1.0, 1.0, 1), (1, "changed", "INSERT", "A", "C", 9.0, 1.0, 1),
    (1, "gone", "DELETE", "A", "D", 1.0, 1.0, 1), (1, "new", "INSERT", "A", "F", None, 1.0, 1),
    (1, "again", "DELETE", "A", "E", 1.0, 1.0, 1), (1, "again", "INSERT", "A", "E", 9.0, 1.0, 1),
    (2, "again", "DELETE", "A", "E", 9.0, 1.0, 1), (2, "kept", "DELETE", "A", "B", 1.0, 1.0, 1),
]


def test_changes_by_version_equal_single_steps(spark):
    table = spark.createDataFrame(ROUTES, ROUTE_HISTORY_SCHEMA)
    steps = changes.net_changes_by_version(table, 0)
    for version in (1, 2):
        assert bag(steps.where(f"_version = {version}").drop("_version")) == bag(changes.net_changes(table, version - 1, version))


def test_revert_undoes_one_version_and_leaves_later_changes(spark):
    table = HistoryTable(spark, [], f"{new_work_dir(spark, 'test')}/routes", schema=ROUTE_HISTORY_SCHEMA)
    table.append(spark.createDataFrame(ROUTES, ROUTE_HISTORY_SCHEMA))
    rows, conflicts = maintenance.revert_trip_version(table, 1)
    assert [r[0] for r in conflicts.collect()] == ["again"]
    assert {(r[0], r[1], r[2], r.avg_distance) for r in rows.collect()} == {
        (3, "changed", "DELETE", 9.0), (3, "changed", "INSERT", 1.0), (3, "gone", "INSERT", 1.0), (3, "new", "DELETE", None)}
    assert {r[0] for r in history.state_at(table.read()).collect()} == {"changed", "gone"}
    again, _ = maintenance.revert_trip_version(table, 1)
    assert again.count() == 0


def test_validity_gives_every_state(spark, sf_small):
    images = maintenance.trip_validity_table(spark, sf_small)
    full = spark.read.parquet(f"{sf_small}/trip_history.parquet")
    for version in (0, 40, 59):
        valid = images.where(f"valid_from <= {version} and (valid_to > {version} or valid_to is null)")
        assert bag(valid.drop("valid_from", "valid_to")) == bag(history.state_at(full, version))


# ---------------------------------------------------------------- revised zone names

def test_revised_names_reach_live_rows_once(spark):
    blank = dict.fromkeys(HISTORY_SCHEMA.fieldNames())

    def trip(row_id, pickup, dropoff, names, version=0, action="INSERT"):
        return {**blank, "_version": version, "_row_id": row_id, "_action": action, "PULocationID": pickup,
                "DOLocationID": dropoff, "pickup_zone_name": names[0], "dropoff_zone_name": names[1]}

    rows = [trip("both", 1, 2, ("Old", None)), trip("same", 2, 2, ("Two", "Two")), trip("unknown", None, 9, ("X", "Y")),
            trip("deleted", 1, 1, ("Old", "Old")), trip("deleted", 1, 1, ("Old", "Old"), 1, "DELETE")]
    table = HistoryTable(spark, [], f"{new_work_dir(spark, 'test')}/trips", schema=HISTORY_SCHEMA)
    table.append(spark.createDataFrame([tuple(r.values()) for r in rows], HISTORY_SCHEMA))
    lines = ["id,borough,zone", "1,North,One", " 2 ,,Two", "1,North,Later", "3,,", "x,,None", '9,"a"', "2.5,,Half"]
    lines = spark.createDataFrame([("rev", n, line) for n, line in enumerate(lines, 1)], schemas.ZONE_CSV_LINES_SCHEMA)
    names = maintenance.revised_names(lines, "rev")
    assert {tuple(r) for r in names.collect()} == {(1, "One"), (2, "Two")}
    added = {(r[0], r[1], r[2], r.pickup_zone_name, r.dropoff_zone_name)
             for r in maintenance.refresh_zone_names(table, names).collect()}
    assert added == {(2, "both", "DELETE", "Old", None), (2, "both", "INSERT", "One", "Two")}
    assert maintenance.refresh_zone_names(table, names).count() == 0


def test_zone_name_refresh_job_corrects_every_live_row(spark, sf_small):
    added = maintenance.zone_name_refresh_job(spark, sf_small)
    names = {r[0]: r[1] for r in maintenance.revised_names(
        spark.read.parquet(f"{sf_small}/zone_csv_lines.parquet"), maintenance.REVISED_ZONE_FILE).collect()}
    live = history.state_at(spark.read.parquet(f"{sf_small}/trip_history.parquet")).collect()

    def stale(r):
        return any(names.get(zone, name) != name for zone, name in (
            (r.PULocationID, r.pickup_zone_name), (r.DOLocationID, r.dropoff_zone_name)))

    rows = added.collect()
    assert sorted(r._row_id for r in rows if r._action == "DELETE") == sorted(r._row_id for r in live if stale(r)) != []
    assert not any(stale(r) for r in rows if r._action == "INSERT")


# ---------------------------------------------------------------- edits by hand

def test_edited_table_counts_equal_rows_one_by_one(spark):
    def rows(*values):
        return spark.createDataFrame([(v,) for v in values], "v string")

    table = EditedTable(spark, f"{new_work_dir(spark, 'test')}/edited", rows("a", "a", "b", None))
    table.insert(rows("a", "c", None))
    assert bag(table.changes(0)) == bag(rows("a", "c", None).selectExpr("'INSERT' action", "false is_update", "v"))
    table.delete_where(F.col("v") == "a")
    assert bag(table.rows()) == bag(rows("b", "c", None, None))
    found = [(r.action, r.v) for r in table.changes(0).collect()]
    assert sorted(found, key=str) == [("DELETE", "a"), ("DELETE", "a"), ("INSERT", "c"), ("INSERT", None)]
    assert [(r.action, r.v) for r in table.changes(1).collect()] == [("DELETE", "a")] * 3
    table.insert(rows("a"))
    assert table.rows(F.col("v") == "a").count() == 1
