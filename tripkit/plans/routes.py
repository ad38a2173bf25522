"""Route tables: candidates, duplicate guards, corrections with change logs, copies.

The working route target is kept as a history table (version 0 holds its starting
rows), so accepted inserts and corrections are appended versions and its change log
is drained with the same net-change machinery as the trip table.
"""

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.config import new_work_dir
from tripkit.operators import guard, history
from tripkit.operators.aggregates import route_stats as route_stats_agg
from tripkit.operators.enrich import PICKUP_DROPOFF_NAMES, ZoneLookup
from tripkit.operators.quality import deduplicate
from tripkit.schemas import ACTION, INSERT, ROUTE_COLUMNS, ROUTE_HISTORY_SCHEMA, ROW_ID, VERSION
from tripkit.sinks import tables
from tripkit.sinks.change_log import TO_VERSION, ChangeLog
from tripkit.sinks.history_table import HistoryTable
from tripkit.sources.tables import read_table

TRIAL_PICKUP, TRIAL_DROPOFF = "Trial Zone A", "Trial Zone B"


def _with_history_columns(rows: DataFrame, version, id_prefix) -> DataFrame:
    return rows.select(
        F.lit(version).cast("bigint").alias(VERSION),
        F.concat(F.lit(id_prefix), F.monotonically_increasing_id().cast("string")).alias(ROW_ID),
        F.lit(INSERT).alias(ACTION),
        *ROUTE_COLUMNS,
    )


class RouteStore:
    """A route table with its history and change log in one work folder."""

    def __init__(self, spark, label):
        root = new_work_dir(spark, label)
        self.root = root
        self.spark = spark
        self.history = HistoryTable(spark, [], f"{root}/history", schema=ROUTE_HISTORY_SCHEMA)
        self.log = ChangeLog(spark, f"{root}/log", start=0, with_update_flag=True)

    def load(self, rows: DataFrame):
        """Version 0: the starting rows; the log's cursor starts after it."""
        self.history.append(_with_history_columns(rows.select(*ROUTE_COLUMNS), 0, f"0-{uuid.uuid4().hex[:8]}-"))

    def current(self) -> DataFrame:
        return history.state_at(self.history.read()).select(*ROUTE_COLUMNS)


def _route_tables(spark, data_dir):
    return read_table(spark, data_dir, "route_source"), read_table(spark, data_dir, "route_target")


def union_candidates(spark, data_dir, pickup=TRIAL_PICKUP, dropoff=TRIAL_DROPOFF) -> DataFrame:
    """The whole route target plus one route's source rows, repeats kept."""
    source, target = _route_tables(spark, data_dir)
    return guard.union_candidates(target, source, pickup, dropoff)


UNION_CANDIDATES_SQL = """
SELECT * FROM route_target
UNION ALL
SELECT * FROM route_source WHERE pickup_zone_name = 'Trial Zone A' AND dropoff_zone_name = 'Trial Zone B'"""


def duplicate_group_count(spark, data_dir, pickup=TRIAL_PICKUP, dropoff=TRIAL_DROPOFF) -> DataFrame:
    """Distinct whole rows occurring more than once in target plus candidates."""
    source, target = _route_tables(spark, data_dir)
    return guard.duplicate_group_count(target, source, pickup, dropoff)


DUPLICATE_GROUP_COUNT_SQL = f"""
SELECT COUNT(*) AS dup_groups FROM (
  SELECT pickup_zone_name, dropoff_zone_name, avg_distance, avg_fare_amount, trips_cnt
  FROM ({UNION_CANDIDATES_SQL}) GROUP BY ALL HAVING COUNT(*) > 1)"""


def run_guarded_inserts(spark, source: DataFrame, target: DataFrame, requests: DataFrame, scope, label):
    """Decide a batch of requests, apply the accepted inserts and log each of them.

    Each accepted call that inserts rows becomes its own history version, in request
    order, and has its own drain of the change log. Returns the decisions with the call's
    ``_version`` (null if it inserted nothing), the logged rows and the store.
    """
    store = RouteStore(spark, label)
    store.load(target)
    # Decide once and keep the decisions: the inserts and the returned report both
    # come from this stored copy.
    guard.decide(target, source, requests, scope=scope).write.parquet(f"{store.root}/decisions")
    decisions = spark.read.parquet(f"{store.root}/decisions")
    inserted = guard.inserted_rows(decisions, source)
    token = uuid.uuid4().hex[:8]
    # One version per inserting call, in call order; the window runs over the
    # requests (one row each), never over route rows.
    calls = decisions.filter(F.col("accepted") & (F.col("n_candidates") > 0)).select(
        "request_id", F.row_number().over(Window.orderBy("request_id")).cast("bigint").alias(VERSION)
    )
    versioned = inserted.join(calls, "request_id", "inner")
    store.history.append(
        versioned.select(
            VERSION,
            F.concat(F.lit(f"{token}-"), F.col(VERSION).cast("string"), F.lit("-"),
                     F.monotonically_increasing_id().cast("string")).alias(ROW_ID),
            F.lit(INSERT).alias(ACTION),
            *ROUTE_COLUMNS,
        )
    )
    logged = store.log.drain_each_version(store.history.read())
    return decisions.join(calls, "request_id", "left"), logged, store


def _run_requests(spark, data_dir, requests, scope, label):
    return run_guarded_inserts(spark, *_route_tables(spark, data_dir), requests, scope, label)


def guarded_insert(spark, data_dir, pickup=TRIAL_PICKUP, dropoff=TRIAL_DROPOFF) -> DataFrame:
    """One guarded insert checked against the whole target; returns status and count."""
    req = spark.createDataFrame([(1, pickup, dropoff)], "request_id bigint, pickup_zone_name string, dropoff_zone_name string")
    decisions, _, _ = _run_requests(spark, data_dir, req, "table", "guarded-insert")
    return guard.report(decisions).select("status", "inserted_rows")


def guarded_insert_logged(spark, data_dir, pickup=TRIAL_PICKUP, dropoff=TRIAL_DROPOFF) -> DataFrame:
    """Guarded insert checked within the route; returns the change-log rows it wrote."""
    req = spark.createDataFrame([(1, pickup, dropoff)], "request_id bigint, pickup_zone_name string, dropoff_zone_name string")
    _, logged, _ = _run_requests(spark, data_dir, req, "route", "guarded-insert-logged")
    return logged


def guarded_insert_requests(spark, data_dir) -> DataFrame:
    """Every row of insert_requests run in order against the whole-target guard."""
    requests = read_table(spark, data_dir, "insert_requests")
    decisions, _, _ = _run_requests(spark, data_dir, requests, "table", "insert-requests")
    return guard.report(decisions)


def guarded_insert_requests_route_scope(spark, data_dir) -> DataFrame:
    """Every row of insert_requests run in order, each checked within its own route."""
    requests = read_table(spark, data_dir, "insert_requests")
    decisions, _, _ = _run_requests(spark, data_dir, requests, "route", "insert-requests-route")
    return guard.report(decisions)


def insert_into_clean_target(spark, source: DataFrame, target: DataFrame, requests: DataFrame) -> DataFrame:
    """Guarded inserts into a copy of ``target`` without repeated rows, with the rows each one logged."""
    decisions, _, store = run_guarded_inserts(
        spark, source, deduplicate(target), requests, "table", "insert-requests-clean")
    logged = store.log.rows_per_drain(store.history.read()).withColumnRenamed(TO_VERSION, VERSION)
    report = guard.report(decisions).join(decisions.select("request_id", VERSION), "request_id")
    return report.join(logged, VERSION, "left").select(
        "request_id", "status", "inserted_rows", F.coalesce("logged_rows", F.lit(0)).alias("logged_rows"))


def guarded_insert_requests_clean_target(spark, data_dir) -> DataFrame:
    """Every row of insert_requests run in order on a copy of the target without repeats."""
    return insert_into_clean_target(spark, *_route_tables(spark, data_dir), read_table(spark, data_dir, "insert_requests"))


def route_change_log_job(spark, data_dir) -> DataFrame:
    """Green route statistics, one correction to the busiest route, and its change log.

    Version 0 is the route statistics table; the log cursor starts after it. Version 1
    sets avg_distance to 99999 on the route with the most trips (ties: smaller pickup,
    then dropoff name, nulls last). Returns the drained log rows.
    """
    green = read_table(spark, data_dir, "green_trips")
    zones = ZoneLookup(read_table(spark, data_dir, "taxi_zones"))
    stats = route_stats_agg(zones.attach_roles(green, PICKUP_DROPOFF_NAMES)).select(*ROUTE_COLUMNS)
    store = RouteStore(spark, "route-change-log")
    store.load(stats)
    top = (
        store.current()
        .orderBy(F.col("trips_cnt").desc(), F.col("pickup_zone_name").asc_nulls_last(),
                 F.col("dropoff_zone_name").asc_nulls_last())
        .limit(1)
        .collect()
    )
    if top:
        p, d = top[0]["pickup_zone_name"], top[0]["dropoff_zone_name"]
        cond = F.col("pickup_zone_name").eqNullSafe(F.lit(p)) & F.col("dropoff_zone_name").eqNullSafe(F.lit(d))
        store.history.append(history.update_where(store.history.read(), cond, {"avg_distance": 99999}, 1))
    return store.log.drain(store.history.read())


def copy_table(spark, data_dir) -> DataFrame:
    """An independent copy of route_target; returns the copy's rows."""
    root = new_work_dir(spark, "copy-table")
    schema = f"routes_{uuid.uuid4().hex[:8]}"
    tables.create_schema(spark, schema, f"{root}/db")
    tables.save_table(read_table(spark, data_dir, "route_target"), f"{schema}.route_target", f"{root}/route_target")
    tables.copy_table(spark, f"{schema}.route_target", f"{schema}.route_target_copy", f"{root}/route_target_copy")
    return spark.table(f"{schema}.route_target_copy")


COPY_TABLE_SQL = "SELECT * FROM route_target"


def insert_route_values(spark, data_dir) -> DataFrame:
    """A copy of route_source with one literal route appended by column name."""
    root = new_work_dir(spark, "insert-values")
    schema = f"routes_{uuid.uuid4().hex[:8]}"
    tables.create_schema(spark, schema, f"{root}/db")
    tables.save_table(read_table(spark, data_dir, "route_source"), f"{schema}.routes", f"{root}/routes")
    tables.insert_values(
        spark, f"{schema}.routes",
        ["pickup_zone_name", "dropoff_zone_name", "avg_distance", "avg_fare_amount", "trips_cnt"],
        [("Trial Zone C", "Trial Zone D", 3333, 3333, 3333)],
    )
    return spark.table(f"{schema}.routes")


INSERT_ROUTE_VALUES_SQL = """
SELECT * FROM route_source
UNION ALL SELECT 'Trial Zone C', 'Trial Zone D', 3333.0, 3333.0, 3333"""


def create_change_log_tables(spark, data_dir) -> DataFrame:
    """Empty trip and route change-log tables shaped like their sources; their columns."""
    root = new_work_dir(spark, "log-tables")
    schema = f"logs_{uuid.uuid4().hex[:8]}"
    tables.create_schema(spark, schema, f"{root}/db")
    hist = read_table(spark, data_dir, "trip_history")
    trip_cols = hist.drop(VERSION, ROW_ID, ACTION).limit(0)
    tables.save_table(trip_cols, f"{schema}.trip_source", f"{root}/trip_source")
    tables.save_table(read_table(spark, data_dir, "route_source").limit(0), f"{schema}.route_source", f"{root}/route_source")
    for _ in range(2):  # a second run keeps the existing tables
        tables.create_table_like(spark, f"{schema}.trip_log", f"{schema}.trip_source", f"{root}/trip_log")
        tables.add_columns(spark, f"{schema}.trip_log", [("action_name", "STRING")])
        tables.create_table_like(spark, f"{schema}.route_log", f"{schema}.route_source", f"{root}/route_log")
        tables.add_columns(spark, f"{schema}.route_log", [("action_name", "STRING"), ("is_updated", "STRING")])
    rows = []
    for name in ("trip_log", "route_log"):
        for i, f in enumerate(spark.table(f"{schema}.{name}").schema.fields, start=1):
            rows.append((name, i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ROUTE_NULL_SAFE = " AND ".join(f"cg.{c} IS NOT DISTINCT FROM tg.{c}" for c in ROUTE_COLUMNS)


def _guard_decisions_sql(requests_sql, scope):
    """Decisions of ordered guarded inserts, by the closed form in operators.guard."""
    if scope == "table":
        target_repeat = "(SELECT COALESCE(bool_or(t > 1), false) FROM tg)"
    else:
        target_repeat = """COALESCE((SELECT bool_or(t > 1) FROM tg WHERE tg.pickup_zone_name = req.p
                              AND tg.dropoff_zone_name = req.d), false)"""
    return f"""
WITH req AS ({requests_sql}),
cands AS (SELECT s.* FROM route_source s
          JOIN (SELECT DISTINCT p, d FROM req) r ON s.pickup_zone_name = r.p AND s.dropoff_zone_name = r.d),
cg AS (SELECT *, COUNT(*) AS c FROM cands GROUP BY ALL),
tg AS (SELECT *, COUNT(*) AS t FROM route_target GROUP BY ALL),
per_route AS (
  SELECT cg.pickup_zone_name AS p, cg.dropoff_zone_name AS d, SUM(c) AS n, bool_or(c > 1 OR tg.t IS NOT NULL) AS rep
  FROM cg LEFT JOIN tg ON {_ROUTE_NULL_SAFE} GROUP BY 1, 2),
dec AS (
  SELECT req.request_id, req.p, req.d, CAST(COALESCE(per_route.n, 0) AS BIGINT) AS n,
         row_number() OVER (PARTITION BY req.p, req.d ORDER BY req.request_id) = 1 AS first_call,
         NOT {target_repeat} AND NOT COALESCE(per_route.rep, false) AS ok
  FROM req LEFT JOIN per_route ON req.p = per_route.p AND req.d = per_route.d),
decided AS (SELECT *, ok AND (n = 0 OR first_call) AS accepted FROM dec)"""


_REPORT_SELECT = f"""
SELECT request_id,
       CASE WHEN accepted THEN '{guard.ACCEPTED}' ELSE '{guard.REFUSED}' END AS status,
       CASE WHEN accepted THEN n ELSE 0 END AS inserted_rows
FROM decided"""

_REQUESTS = "SELECT request_id, pickup_zone_name AS p, dropoff_zone_name AS d FROM insert_requests"
_TRIAL_REQUEST = "SELECT 1 AS request_id, 'Trial Zone A' AS p, 'Trial Zone B' AS d"

GUARDED_INSERT_REQUESTS_SQL = _guard_decisions_sql(_REQUESTS, "table") + _REPORT_SELECT

GUARDED_INSERT_REQUESTS_ROUTE_SCOPE_SQL = _guard_decisions_sql(_REQUESTS, "route") + _REPORT_SELECT

# Without repeats in the target, every accepted call logs exactly the rows it inserts.
GUARDED_INSERT_REQUESTS_CLEAN_TARGET_SQL = (
    _guard_decisions_sql(_REQUESTS, "table").replace(
        "tg AS (SELECT *, COUNT(*) AS t FROM route_target GROUP BY ALL)",
        "tg AS (SELECT DISTINCT *, 1 AS t FROM route_target)")
    + f" SELECT *, inserted_rows AS logged_rows FROM ({_REPORT_SELECT})"
)

GUARDED_INSERT_SQL = (
    _guard_decisions_sql(_TRIAL_REQUEST, "table")
    + f" SELECT status, inserted_rows FROM ({_REPORT_SELECT})"
)

GUARDED_INSERT_LOGGED_SQL = _guard_decisions_sql(_TRIAL_REQUEST, "route") + """
SELECT s.*, 'INSERT' AS action_name, 'false' AS is_updated
FROM route_source s JOIN decided ON s.pickup_zone_name = decided.p AND s.dropoff_zone_name = decided.d
WHERE decided.accepted"""

ROUTE_CHANGE_LOG_JOB_SQL = """
WITH rs AS (
  SELECT pz.Zone AS pickup_zone_name, dz.Zone AS dropoff_zone_name,
         CAST(SUM(CAST(g.trip_distance AS DECIMAL(18,2))) AS DOUBLE) / COUNT(g.trip_distance) AS avg_distance,
         CAST(SUM(CAST(g.fare_amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(g.fare_amount) AS avg_fare_amount,
         COUNT(*) AS trips_cnt
  FROM green_trips g
  LEFT JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
  GROUP BY pz.Zone, dz.Zone),
top AS (SELECT * FROM rs ORDER BY trips_cnt DESC, pickup_zone_name ASC NULLS LAST,
                                  dropoff_zone_name ASC NULLS LAST LIMIT 1)
SELECT *, 'DELETE' AS action_name, 'true' AS is_updated FROM top WHERE avg_distance IS DISTINCT FROM 99999
UNION ALL
SELECT pickup_zone_name, dropoff_zone_name, CAST(99999 AS DOUBLE), avg_fare_amount, trips_cnt, 'INSERT', 'true'
FROM top WHERE avg_distance IS DISTINCT FROM 99999"""
