"""Keeping stored trip tables right: revised zone names, corrections by hand, a shorter history.

Each job reads the tables of ``data_dir``, writes to a fresh folder under the shared
checkpoint root and returns what it wrote. The ``*_SQL`` constants state the same results
in DuckDB SQL.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit import schemas
from tripkit.config import new_work_dir
from tripkit.operators import history
from tripkit.operators.conform import conform
from tripkit.operators.enrich import PICKUP_DROPOFF_NAMES, ZoneLookup
from tripkit.plans.history import _history_table, _state_sql
from tripkit.plans.reports import ENRICHED_YELLOW_SQL, enriched_yellow
from tripkit.schemas import HISTORY_DATA_COLUMNS, HISTORY_SCHEMA
from tripkit.sinks.edited_table import EditedTable
from tripkit.sinks.route_statistics import RouteStatistics
from tripkit.sources import zone_csv
from tripkit.sources.tables import read_table

REVISED_ZONE_FILE = "zones/2022/taxi_zone_lookup_rev2.csv"


# ---------------------------------------------------------------- route statistics

def route_stats_refresh_job(spark, data_dir) -> DataFrame:
    """Green route statistics refreshed with every monthly file; returns the log of changes."""
    zones = ZoneLookup(read_table(spark, data_dir, "taxi_zones"))
    trips = zones.attach_roles(read_table(spark, data_dir, "green_trips"), PICKUP_DROPOFF_NAMES)
    table = RouteStatistics(spark, f"{new_work_dir(spark, 'route-statistics')}/table")
    table.refresh(trips)
    return table.log()


ROUTE_STATS_REFRESH_JOB_SQL = """
WITH parts AS (
  SELECT source_file, pz.Zone AS p, dz.Zone AS d, SUM(CAST(trip_distance AS DECIMAL(18,2))) AS dist,
         COUNT(trip_distance) AS dist_n, SUM(CAST(fare_amount AS DECIMAL(18,2))) AS fare, COUNT(fare_amount) AS fare_n,
         COUNT(*) AS n
  FROM green_trips LEFT JOIN taxi_zones pz ON PULocationID = pz.LocationID
                   LEFT JOIN taxi_zones dz ON DOLocationID = dz.LocationID
  GROUP BY ALL),
so_far AS (
  SELECT source_file, p, d, CAST(SUM(dist) OVER w AS DOUBLE) / NULLIF(SUM(dist_n) OVER w, 0) AS dist,
         CAST(SUM(fare) OVER w AS DOUBLE) / NULLIF(SUM(fare_n) OVER w, 0) AS fare, CAST(SUM(n) OVER w AS BIGINT) AS n
  FROM parts WINDOW w AS (PARTITION BY p, d ORDER BY source_file ROWS UNBOUNDED PRECEDING)),
steps AS (
  SELECT *, lag(dist) OVER w AS old_dist, lag(fare) OVER w AS old_fare, lag(n) OVER w AS old_n
  FROM so_far WINDOW w AS (PARTITION BY p, d ORDER BY source_file))
SELECT source_file, p AS pickup_zone_name, d AS dropoff_zone_name, dist AS avg_distance, fare AS avg_fare_amount,
       n AS trips_cnt, 'INSERT' AS action_name, CASE WHEN old_n IS NULL THEN 'false' ELSE 'true' END AS is_updated
FROM steps
UNION ALL
SELECT source_file, p, d, old_dist, old_fare, old_n, 'DELETE', 'true' FROM steps WHERE old_n IS NOT NULL"""


# ---------------------------------------------------------------- history upkeep

def compact_trip_history(spark, data_dir, v=50) -> DataFrame:
    """Fold the versions up to ``v`` into one starting state; returns the stored new history."""
    path = f"{new_work_dir(spark, 'compact-history')}/history"
    history.compact(read_table(spark, data_dir, "trip_history"), v).write.parquet(path)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


_HISTORY_COLUMNS = ", ".join(HISTORY_SCHEMA.fieldNames())

COMPACT_TRIP_HISTORY_SQL = f"""
SELECT 50 AS _version, _row_id, 'INSERT' AS _action, {", ".join(HISTORY_DATA_COLUMNS)} FROM ({_state_sql(50)})
UNION ALL SELECT {_HISTORY_COLUMNS} FROM trip_history WHERE _version > 50"""


def trip_validity_table(spark, data_dir) -> DataFrame:
    """Every row image of the trip history with the versions it was valid for, stored as a table."""
    path = f"{new_work_dir(spark, 'validity')}/table"
    images = history.validity(read_table(spark, data_dir, "trip_history"))
    images.write.parquet(path)
    return spark.read.schema(images.schema).parquet(path)


TRIP_VALIDITY_TABLE_SQL = f"""
SELECT _row_id, _version AS valid_from,
       (SELECT min(_version) FROM trip_history n WHERE n._row_id = h._row_id AND n._version > h._version) AS valid_to,
       {", ".join(HISTORY_DATA_COLUMNS)}
FROM trip_history h WHERE _action = 'INSERT'"""


def revert_trip_version(table, undone) -> tuple:
    """Append what undoes one version of a history table; returns those rows and the conflicts.

    Nothing is appended when there is nothing to undo, so a second call has no effect.
    """
    version = table.next_version()
    rows, conflicts = history.revert(table.read(), undone, version)
    table.append(rows)
    return table.rows_at(version), conflicts


def revert_version_job(spark, data_dir, u=50) -> DataFrame:
    """Undo version ``u`` of the trip history where no later change builds on it.

    Returns the appended rows. The row ids that changed again are stored beside them, in
    ``conflicts``.
    """
    table = _history_table(spark, data_dir, "revert-version")
    rows, conflicts = revert_trip_version(table, u)
    conflicts.write.parquet(f"{table.append_dir}_conflicts")
    return rows


# ---------------------------------------------------------------- revised zone names

def revised_names(lines: DataFrame, file_name) -> DataFrame:
    """Zone names by id from one edition of the lookup file; the first line of an id counts."""
    parsed = zone_csv.parse_lines(zone_csv.file_lines(lines, file_name))
    named = parsed.select(F.trim("LocationID").try_cast("bigint").alias("LocationID"), "Zone", "line_no")
    named = named.where("LocationID is not null and Zone is not null")
    return named.groupBy("LocationID").agg(F.min_by("Zone", "line_no").alias("Zone"))


def refresh_zone_names(table, names: DataFrame) -> DataFrame:
    """Carry revised zone names into the live rows of a history table; returns the appended rows.

    Only rows whose names change get new images. Ids without a revised name keep theirs.
    """
    version = table.next_version()
    state = history.state_at(table.read())
    roles = {"pickup_zone_name": "_pickup", "dropoff_zone_name": "_dropoff"}
    lookup = ZoneLookup(names)
    revised = lookup.attach_roles(state, [(i, roles[name]) for i, name in PICKUP_DROPOFF_NAMES])
    values = {name: F.coalesce(F.col(new), F.col(name)) for name, new in roles.items()}
    changed = revised.where(" or ".join(f"({new} is not null and not {new} <=> {name})" for name, new in roles.items()))
    table.append(history.record_updates(changed, values, version, history.data_columns(state)))
    return table.rows_at(version)


def zone_name_refresh_job(spark, data_dir, file_name=REVISED_ZONE_FILE) -> DataFrame:
    """Correct the zone names stored with live trips by a revised lookup; returns the corrections."""
    names = revised_names(read_table(spark, data_dir, "zone_csv_lines"), file_name)
    return refresh_zone_names(_history_table(spark, data_dir, "zone-names"), names)


# ---------------------------------------------------------------- edits by hand

def _unmatched_trip(trips: DataFrame):
    """Pickup time and tip of the latest trip without a pickup zone; of several, the smallest tip."""
    unmatched = trips.where("pickup_zone_name is null and tip_amount is not null and tpep_pickup_datetime is not null")
    return unmatched.select("tpep_pickup_datetime", "tip_amount").orderBy(
        F.desc("tpep_pickup_datetime"), "tip_amount").first()


def trip_edit_review_job(spark, data_dir, pickup=None, tip=None) -> DataFrame:
    """Insert one trip again, delete all its copies, and list the pending changes after each edit.

    The trips are those with the given pickup time and tip; by default, of the latest trip
    without a known pickup zone.
    """
    table = EditedTable(spark, f"{new_work_dir(spark, 'trip-edits')}/trips", enriched_yellow(spark, data_dir))
    cursor = table.version
    if pickup is None:
        pickup, tip = _unmatched_trip(table.first_rows) or (None, None)
    same_trip = (F.col("tpep_pickup_datetime") == F.lit(str(pickup)).try_cast("timestamp_ntz")) & (F.col("tip_amount") == tip)

    again = conform(read_table(spark, data_dir, "yellow_trips"), schemas.RAW_TRIP_SCHEMA).where(same_trip)
    table.insert(again.withColumns({name: F.lit(None).cast("string") for _, name in PICKUP_DROPOFF_NAMES}))
    after_insert = table.changes(cursor)
    table.delete_where(same_trip & F.col("pickup_zone_name").isNull())
    after_delete = table.changes(cursor)
    return after_insert.select(F.lit(1).alias("edit"), "*").unionByName(after_delete.select(F.lit(2).alias("edit"), "*"))


TRIP_EDIT_REVIEW_JOB_SQL = f"""
WITH enriched AS ({ENRICHED_YELLOW_SQL}),
trip AS (SELECT tpep_pickup_datetime AS p, tip_amount AS t FROM enriched
         WHERE pickup_zone_name IS NULL AND tip_amount IS NOT NULL ORDER BY p DESC, t LIMIT 1)
SELECT 1 AS edit, 'INSERT' AS action, false AS is_update,
       e.* REPLACE (CAST(NULL AS VARCHAR) AS pickup_zone_name, CAST(NULL AS VARCHAR) AS dropoff_zone_name)
FROM enriched e JOIN trip ON tpep_pickup_datetime = p AND tip_amount = t
UNION ALL
SELECT 2, 'DELETE', false, e.* FROM enriched e JOIN trip ON tpep_pickup_datetime = p AND tip_amount = t
WHERE pickup_zone_name IS NULL"""
