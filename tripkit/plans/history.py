"""Corrections, historical states and change capture on the enriched trip history.

Input is ``trip_history`` in ``data_dir``. Jobs that change the table append to a
history segment in a fresh folder under the shared checkpoint root and return the
rows they wrote, read back from storage.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.config import new_work_dir
from tripkit.functions import hour_from_epoch_micros
from tripkit.operators import changes, history
from tripkit.schemas import HISTORY_DATA_COLUMNS, HISTORY_SCHEMA, VERSION
from tripkit.sinks.change_log import ChangeLog
from tripkit.sinks.history_table import HistoryTable
from tripkit.sinks.snapshot import MergedSnapshot
from tripkit.sources.tables import read_table, table_path

_DATA = ", ".join(HISTORY_DATA_COLUMNS)
# A version bound above every version: the state "at" it is the latest state.
ABOVE_ALL = 10**9


def _state_sql(v, table="trip_history"):
    return f"""
SELECT h._row_id, {", ".join("h." + c for c in HISTORY_DATA_COLUMNS)}
FROM (SELECT * FROM {table} WHERE _version <= {v}) h
JOIN (SELECT _row_id, max(_version) AS v FROM {table} WHERE _version <= {v} GROUP BY _row_id) l
  ON h._row_id = l._row_id AND h._version = l.v
WHERE h._action = 'INSERT'"""


def _differs(left, right):
    return " OR ".join(f"{left}.{c} IS DISTINCT FROM {right}.{c}" for c in HISTORY_DATA_COLUMNS)


def _net_changes_sql(a, b):
    sa, sb = _state_sql(a), _state_sql(b)
    return f"""
WITH sa AS ({sa}), sb AS ({sb})
SELECT sa._row_id, 'DELETE' AS action, sb._row_id IS NOT NULL AS is_update,
       {", ".join("sa." + c for c in HISTORY_DATA_COLUMNS)}
FROM sa LEFT JOIN sb ON sa._row_id = sb._row_id
WHERE sb._row_id IS NULL OR {_differs('sa', 'sb')}
UNION ALL
SELECT sb._row_id, 'INSERT', sa._row_id IS NOT NULL, {", ".join("sb." + c for c in HISTORY_DATA_COLUMNS)}
FROM sb LEFT JOIN sa ON sa._row_id = sb._row_id
WHERE sa._row_id IS NULL OR {_differs('sa', 'sb')}"""


def _history(spark, data_dir):
    return read_table(spark, data_dir, "trip_history")


def _history_table(spark, data_dir, label):
    return HistoryTable(spark, [table_path(data_dir, "trip_history")], f"{new_work_dir(spark, label)}/appended",
                        schema=HISTORY_SCHEMA)


# ---------------------------------------------------------------- states

def table_state_at(spark, data_dir, v=40) -> DataFrame:
    """The enriched trip table right after version ``v``."""
    return history.state_at(_history(spark, data_dir), v)


TABLE_STATE_AT_SQL = _state_sql(40)


def table_state_before(spark, data_dir, v=40) -> DataFrame:
    """The enriched trip table just before version ``v``."""
    return history.state_before(_history(spark, data_dir), v)


TABLE_STATE_BEFORE_SQL = _state_sql(39)


def live_rows_per_version(spark, data_dir) -> DataFrame:
    """Live row count after every version."""
    return history.live_rows_per_version(_history(spark, data_dir))


LIVE_ROWS_PER_VERSION_SQL = """
WITH per_row AS (
  SELECT _row_id, _version, bool_or(_action = 'INSERT') AS live FROM trip_history GROUP BY _row_id, _version),
nxt AS (SELECT *, lead(_version) OVER (PARTITION BY _row_id ORDER BY _version) AS nv FROM per_row),
versions AS (SELECT range AS v FROM range((SELECT min(_version) FROM trip_history),
                                           (SELECT max(_version) FROM trip_history) + 1))
SELECT v AS _version,
       CAST((SELECT count(*) FROM nxt WHERE live AND _version <= v AND (nv IS NULL OR nv > v)) AS BIGINT) AS live_rows
FROM versions"""


def history_pickup_hours(spark, data_dir) -> DataFrame:
    """Live trips at the latest version counted by pickup hour (times in epoch microseconds)."""
    live = history.state_at(_history(spark, data_dir))
    return (
        live.groupBy(hour_from_epoch_micros("tpep_pickup_datetime").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


HISTORY_PICKUP_HOURS_SQL = f"""
SELECT CAST(hour(make_timestamp(tpep_pickup_datetime)) AS INTEGER) AS pickup_hour, COUNT(*) AS trips
FROM ({_state_sql(ABOVE_ALL)}) GROUP BY 1"""


def change_history_summary(spark, data_dir) -> DataFrame:
    """Per version, row ids inserted, deleted and updated."""
    return history.change_summary(_history(spark, data_dir))


CHANGE_HISTORY_SUMMARY_SQL = """
WITH per_row AS (
  SELECT _version, _row_id, bool_or(_action = 'INSERT') AS ins, bool_or(_action = 'DELETE') AS del
  FROM trip_history GROUP BY _version, _row_id)
SELECT _version,
       CAST(COALESCE(COUNT_IF(ins AND NOT del), 0) AS BIGINT) AS inserted,
       CAST(COALESCE(COUNT_IF(del AND NOT ins), 0) AS BIGINT) AS deleted,
       CAST(COALESCE(COUNT_IF(ins AND del), 0) AS BIGINT) AS updated
FROM per_row GROUP BY _version"""


# ---------------------------------------------------------------- change sets

def net_changes(spark, data_dir, a=30, b=45) -> DataFrame:
    """Net row changes from version ``a`` to ``b``."""
    return changes.net_changes(_history(spark, data_dir), a, b)


NET_CHANGES_SQL = _net_changes_sql(30, 45)


def update_pairs(spark, data_dir, a=30, b=45) -> DataFrame:
    """Old and new images of rows changed in place between ``a`` and ``b``."""
    return changes.update_pairs(_history(spark, data_dir), a, b)


UPDATE_PAIRS_SQL = f"""
WITH sa AS ({_state_sql(30)}), sb AS ({_state_sql(45)})
SELECT sa._row_id, 'old' AS image, {", ".join("sa." + c for c in HISTORY_DATA_COLUMNS)}
FROM sa JOIN sb ON sa._row_id = sb._row_id WHERE {_differs('sa', 'sb')}
UNION ALL
SELECT sb._row_id, 'new', {", ".join("sb." + c for c in HISTORY_DATA_COLUMNS)}
FROM sa JOIN sb ON sa._row_id = sb._row_id WHERE {_differs('sa', 'sb')}"""


def pending_changes(spark, data_dir, since=50) -> DataFrame:
    """Changes not yet consumed since the cursor ``since``; reading moves nothing."""
    return changes.pending_changes(_history(spark, data_dir), since)


PENDING_CHANGES_SQL = _net_changes_sql(50, ABOVE_ALL)


def trip_change_log(spark, data_dir, start=50) -> DataFrame:
    """Drain pending trip changes into a change log; returns the appended rows."""
    log = ChangeLog(spark, f"{new_work_dir(spark, 'trip-change-log')}/log", start)
    return log.drain(_history(spark, data_dir))


TRIP_CHANGE_LOG_SQL = f"SELECT {_DATA}, action AS action_name FROM ({_net_changes_sql(50, ABOVE_ALL)})"


# ---------------------------------------------------------------- corrections

def delete_zone_trips(spark, data_dir, zone="Beacon Central") -> DataFrame:
    """Append DELETE events for the live trips of one pickup zone; return them."""
    table = _history_table(spark, data_dir, "delete-zone")
    n = table.next_version()
    table.append(history.delete_where(table.read(), F.col("pickup_zone_name") == zone, n))
    return table.rows_at(n)


def _latest_state_filtered(cond):
    return f"SELECT * FROM ({_state_sql(ABOVE_ALL)}) WHERE {cond}"


DELETE_ZONE_TRIPS_SQL = f"""
SELECT (SELECT max(_version) + 1 FROM trip_history) AS _version, _row_id, 'DELETE' AS _action, {_DATA}
FROM ({_latest_state_filtered("pickup_zone_name = 'Beacon Central'")})"""


def update_trip_rows(spark, data_dir, zone="Kestrel International Airport", distance=99999) -> DataFrame:
    """Set trip_distance on the live trips of one pickup zone as old/new image pairs."""
    table = _history_table(spark, data_dir, "update-rows")
    n = table.next_version()
    table.append(history.update_where(table.read(), F.col("pickup_zone_name") == zone, {"trip_distance": distance}, n))
    return table.rows_at(n)


UPDATE_TRIP_ROWS_SQL = f"""
WITH live AS ({_latest_state_filtered("pickup_zone_name = 'Kestrel International Airport'")}),
n AS (SELECT max(_version) + 1 AS v FROM trip_history)
SELECT (SELECT v FROM n) AS _version, _row_id, 'DELETE' AS _action, {_DATA} FROM live
UNION ALL
SELECT (SELECT v FROM n), _row_id, 'INSERT', VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       passenger_count, CAST(99999 AS DOUBLE), PULocationID, DOLocationID, payment_type, fare_amount,
       tip_amount, total_amount, pickup_zone_name, dropoff_zone_name
FROM live"""


def _new_id_prefix(version):
    return f"{version}-{uuid.uuid4().hex[:10]}-"


def restore_deleted_trips(spark, data_dir, as_of=39, zone="Heron Hill East") -> DataFrame:
    """Re-insert one zone's rows from the state at ``as_of`` under new row ids."""
    table = _history_table(spark, data_dir, "restore")
    n = table.next_version()
    rows = history.restore_rows(table.read(), as_of, F.col("pickup_zone_name") == zone, n, _new_id_prefix(n))
    table.append(rows)
    return table.rows_at(n)


def zone_delete_restore_job(spark, data_dir, zone="Beacon Central") -> DataFrame:
    """Delete one zone's live trips, read the state before the delete, restore them.

    Appends DELETEs at version n and re-inserts the same rows at n + 1 under new row
    ids, so the state at n + 1 equals the state before n as a bag of data rows.
    Returns the appended rows.
    """
    table = _history_table(spark, data_dir, "delete-restore")
    n = table.next_version()
    cond = F.col("pickup_zone_name") == zone
    table.append(history.delete_where(table.read(), cond, n))
    # The rows to restore are read from the state before the delete (version n - 1).
    restored = history.restore_rows(table.read(), n - 1, cond, n + 1, _new_id_prefix(n + 1))
    table.append(restored)
    return table.read().filter(F.col(VERSION) >= n)


MERGED_STATE_SQL = _state_sql(ABOVE_ALL)


def merge_trip_changes(spark, data_dir, start=50) -> DataFrame:
    """Keep a materialized copy of the trip table current by merging later versions."""
    hist = _history(spark, data_dir)
    target = MergedSnapshot(spark, f"{new_work_dir(spark, 'merge')}/target")
    target.initialize(history.state_at(hist, start), start)
    target.merge_pending(hist)
    return target.read()

