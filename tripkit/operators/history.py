"""Table states and corrections over an append-only history table.

A history table holds the data columns plus ``_version`` (increasing batch number),
``_row_id`` (identity kept across updates) and ``_action`` (``INSERT`` or
``DELETE``; an update is one of each with the same row id and version).

The state at version ``v``: for each row id take its events at versions ``<= v``; at
the largest such version the row is live if an ``INSERT`` exists there (with that
insert's data) and gone if there is only a ``DELETE``. This is one aggregate per row
id: the maximum of ``(version, is_insert, data)``. Spark aggregates partially before
the shuffle and a row id has at most two events per version, so no group is hot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.schemas import ACTION, DELETE, INSERT, ROW_ID, VERSION
from tripkit.sinks.tables import save_bucketed

BOOKKEEPING = (VERSION, ROW_ID, ACTION)


def data_columns(history: DataFrame):
    return [c for c in history.columns if c not in BOOKKEEPING]


def event_struct(history: DataFrame, data_cols=None) -> Column:
    """Orderable event: version first, then INSERT above DELETE, then the data."""
    data_cols = data_cols or data_columns(history)
    return F.struct(
        F.col(VERSION).alias("v"),
        (F.col(ACTION) == INSERT).alias("ins"),
        F.struct(*[F.col(f"`{c}`") for c in data_cols]).alias("d"),
    )


def state_at(history: DataFrame, version=None) -> DataFrame:
    """Live rows right after ``version`` (the latest when None): row id and data."""
    data_cols = data_columns(history)
    h = history if version is None else history.filter(F.col(VERSION) <= version)
    last = h.groupBy(ROW_ID).agg(F.max(event_struct(history, data_cols)).alias("_e"))
    return last.filter(F.col("_e.ins")).select(ROW_ID, *[F.col(f"_e.d.`{c}`").alias(c) for c in data_cols])


def state_before(history: DataFrame, version=None) -> DataFrame:
    """Live rows just before ``version``; with None, the state before the latest version."""
    if version is None:
        version = latest_version(history)
    return state_at(history, version - 1)


def latest_version(history: DataFrame):
    """Largest version present (one scalar brought to the driver)."""
    return history.agg(F.max(VERSION)).first()[0]


def _as_history(rows: DataFrame, version, action, data_cols) -> DataFrame:
    return rows.select(
        F.lit(version).cast("bigint").alias(VERSION),
        F.col(ROW_ID),
        F.lit(action).alias(ACTION),
        *[F.col(f"`{c}`") for c in data_cols],
    )


def delete_where(history: DataFrame, cond: Column, version) -> DataFrame:
    """DELETE events for live rows where ``cond`` is true; null or false rows stay."""
    data_cols = data_columns(history)
    live = state_at(history)
    return _as_history(live.filter(F.coalesce(cond, F.lit(False))), version, DELETE, data_cols)


def record_updates(rows: DataFrame, values: dict, version, data_cols) -> DataFrame:
    """Old image (DELETE) and new image (INSERT) of every row; ``values`` maps columns to new values."""
    old = F.struct(F.lit(DELETE).alias(ACTION), *[F.col(f"`{c}`") for c in data_cols])
    new = F.struct(
        F.lit(INSERT).alias(ACTION),
        *[(F.lit(values[c]).cast(rows.schema[c].dataType) if c in values else F.col(f"`{c}`")).alias(c)
          for c in data_cols],
    )
    images = rows.select(ROW_ID, F.inline(F.array(old, new)))
    return images.select(F.lit(version).cast("bigint").alias(VERSION), ROW_ID, ACTION, *data_cols)


def update_where(history: DataFrame, cond: Column, values: dict, version) -> DataFrame:
    """Old image (DELETE) and new image (INSERT) of every live row matching ``cond``."""
    live = state_at(history).filter(F.coalesce(cond, F.lit(False)))
    return record_updates(live, values, version, data_columns(history))


def compact(history: DataFrame, version) -> DataFrame:
    """The history with everything up to ``version`` folded into one starting state.

    Each row live at ``version`` becomes one INSERT there; later rows stay as they are. So
    every state from ``version`` on, and the net changes between any two of them, stay the
    same. Rows deleted by then and never seen again leave no trace.
    """
    start = _as_history(state_at(history, version), version, INSERT, data_columns(history))
    return start.unionByName(history.filter(F.col(VERSION) > version))


def validity(history: DataFrame) -> DataFrame:
    """One row per row image, with the versions from and up to which it was valid.

    An image ends at the next version that has any event of its row id, where ``valid_to``
    is that version; null means that it is still live.
    """
    events = Window.partitionBy(ROW_ID).orderBy(VERSION)
    later = events.rangeBetween(1, Window.unboundedFollowing)
    ended = history.withColumn("_ends", F.min(VERSION).over(later)).filter(F.col(ACTION) == INSERT)
    return ended.select(ROW_ID, F.col(VERSION).alias("valid_from"), F.col("_ends").alias("valid_to"), *data_columns(history))


def revert(history: DataFrame, undone, version):
    """Undo one version: the history rows that do it, and the row ids that changed again since.

    Row ids with an event at ``undone`` go back to their state just before it, as events of
    ``version``. Those with later events are left as they are and returned apart.
    """
    data_cols = data_columns(history)
    ids = history.filter(F.col(VERSION) >= undone).groupBy(ROW_ID).agg(
        F.min(VERSION).alias("_first"), F.max(VERSION).alias("_last")).filter(F.col("_first") == undone)
    conflicts = ids.filter(F.col("_last") > undone).select(ROW_ID)
    free = ids.filter(F.col("_last") == undone).select(ROW_ID)
    event = event_struct(history, data_cols)
    both = history.join(free, ROW_ID, "left_semi").groupBy(ROW_ID).agg(
        F.max(F.when(F.col(VERSION) < undone, event)).alias("_old"), F.max(event).alias("_now"))
    was_live, is_live = F.coalesce(F.col("_old.ins"), F.lit(False)), F.col("_now.ins")
    both = both.filter((was_live != is_live) | (was_live & ~F.col("_old.d").eqNullSafe(F.col("_now.d"))))

    def image(action, side):
        return F.struct(F.lit(action).alias(ACTION), *[F.col(f"{side}.d.`{c}`").alias(c) for c in data_cols])

    images = F.filter(F.array(F.when(is_live, image(DELETE, "_now")), F.when(was_live, image(INSERT, "_old"))),
                      lambda i: i.isNotNull())
    rows = both.select(ROW_ID, F.inline(images))
    return rows.select(F.lit(version).cast("bigint").alias(VERSION), ROW_ID, ACTION, *data_cols), conflicts


def restore_rows(history: DataFrame, as_of, cond: Column, version, id_prefix: str) -> DataFrame:
    """Re-insert rows live at ``as_of`` that match ``cond``, under new row ids.

    A plain append: restoring twice gives two copies. A new id is ``id_prefix`` (which
    must be unused, e.g. carry the new version and a run token) followed by the row's
    old id, so ids are unique (a state has one row per id) and a retried task derives
    the same ids.
    """
    data_cols = data_columns(history)
    rows = state_at(history, as_of).filter(F.coalesce(cond, F.lit(False)))
    rows = rows.withColumn(ROW_ID, F.concat(F.lit(id_prefix), F.col(ROW_ID)))
    return _as_history(rows, version, INSERT, data_cols)


def change_summary(history: DataFrame) -> DataFrame:
    """Per version: row ids inserted only, deleted only, and updated (both)."""
    per_row = history.groupBy(VERSION, ROW_ID).agg(
        F.max(F.col(ACTION) == INSERT).alias("ins"),
        F.max(F.col(ACTION) == DELETE).alias("del"),
    )
    return per_row.groupBy(VERSION).agg(
        F.count_if(F.col("ins") & ~F.col("del")).alias("inserted"),
        F.count_if(F.col("del") & ~F.col("ins")).alias("deleted"),
        F.count_if(F.col("ins") & F.col("del")).alias("updated"),
    )


def live_rows_per_version(history: DataFrame) -> DataFrame:
    """Live row count after every version from the smallest to the largest.

    Each row id contributes a live interval from a version where it ends live to its
    next event version: +1 at the start and -1 at the end. History rows are shuffled
    once, by row id, which serves both the per-version status and the ordering of a
    row id's events; the counts are the running sum of the per-version deltas, the
    only global step, over one row per version.
    """
    w = Window
    per_row = (
        history.repartition(ROW_ID)
        .groupBy(ROW_ID, VERSION)
        .agg(F.max(F.col(ACTION) == INSERT).alias("live"))
    )
    nxt = per_row.withColumn("_next", F.lead(VERSION).over(w.partitionBy(ROW_ID).orderBy(VERSION)))
    edges = F.array(
        F.struct(F.col(VERSION).alias("v"), F.lit(1).alias("delta")),
        F.when(F.col("_next").isNotNull(), F.struct(F.col("_next").alias("v"), F.lit(-1).alias("delta"))),
    )
    deltas = (
        nxt.filter("live")
        .select(F.explode(edges).alias("_e"))
        .filter(F.col("_e").isNotNull())
        .groupBy("_e.v")
        .agg(F.sum("_e.delta").alias("delta"))
    )
    versions = history.agg(F.min(VERSION).alias("lo"), F.max(VERSION).alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("v")
    )
    running = w.orderBy("v").rowsBetween(w.unboundedPreceding, w.currentRow)
    return (
        versions.join(deltas, "v", "left")
        .select(
            F.col("v").alias(VERSION),
            F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("bigint").alias("live_rows"),
        )
    )


def store_bucketed_history(history: DataFrame, name, path, buckets):
    """Store a history as a catalog table bucketed by row id, sorted by version.

    State, net-change and live-row computations group by row id; on the stored table
    they read each bucket as one partition instead of shuffling the whole history.
    """
    save_bucketed(history, name, path, buckets, ROW_ID, sort_by=[ROW_ID, VERSION])
    return history.sparkSession.table(name)
