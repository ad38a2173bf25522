"""Net change sets between two states of a history table.

Changes from version ``a`` to ``b`` compare the two states by row id: live only at
``b`` is an ``INSERT``; live only at ``a`` is a ``DELETE`` of ``a``'s data; live at both
with different data (nulls equal nulls) is a ``DELETE`` of the old image and an
``INSERT`` of the new one, both flagged as updates. Rows inserted and deleted between
``a`` and ``b`` never appear.

Both states come from one aggregate per row id over the events up to ``b``; only row
ids with an event after ``a`` can differ, so the rest are dropped right after the
aggregate, before any row is expanded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.operators.history import data_columns, event_struct
from tripkit.schemas import DELETE, INSERT, ROW_ID, VERSION


def _both_states(history: DataFrame, a, b=None):
    data_cols = data_columns(history)
    h = history if b is None else history.filter(F.col(VERSION) <= b)
    # Rows without an event after ``a`` cannot have changed: leave them out of the shuffle.
    touched = h.filter(F.col(VERSION) > a).select(ROW_ID).distinct()
    h = h.join(touched, ROW_ID, "left_semi")
    ev = event_struct(history, data_cols)
    g = (
        h.groupBy(ROW_ID)
        .agg(
            F.max(F.when(F.col(VERSION) <= a, ev)).alias("_old"),
            F.max(ev).alias("_new"),
            F.max(VERSION).alias("_last"),
        )
        .filter(F.col("_last") > a)
    )
    return _compare(g, ROW_ID), data_cols


def _compare(states: DataFrame, *keys):
    """Whether a row is live in ``_old`` and ``_new``, and whether its data differ."""
    old_live = F.coalesce(F.col("_old.ins"), F.lit(False))
    new_live = F.col("_new.ins")
    same = F.col("_old.d").eqNullSafe(F.col("_new.d"))
    return states.select(
        *keys, "_old", "_new",
        old_live.alias("_old_live"), new_live.alias("_new_live"),
        (old_live & new_live & ~same).alias("_changed"),
    )


def _image(action, is_update, side, data_cols):
    return F.struct(
        F.lit(action).alias("action"),
        is_update.alias("is_update"),
        *[F.col(f"{side}.d.`{c}`").alias(c) for c in data_cols],
    )


def net_changes(history: DataFrame, a, b=None) -> DataFrame:
    """Net changes from version ``a`` to ``b`` (the latest when None)."""
    return _change_rows(*_both_states(history, a, b), ROW_ID)


def net_changes_by_version(history: DataFrame, since) -> DataFrame:
    """Net changes of every version after ``since`` against the one before it, with ``_version``."""
    data_cols = data_columns(history)
    touched = history.filter(F.col(VERSION) > since).select(ROW_ID).distinct()
    events = history.join(touched, ROW_ID, "left_semi").groupBy(ROW_ID, VERSION).agg(
        F.max(event_struct(history, data_cols)).alias("_new"))
    before = F.lag("_new").over(Window.partitionBy(ROW_ID).orderBy(VERSION))
    steps = events.withColumn("_old", before).filter(F.col(VERSION) > since)
    return _change_rows(_compare(steps, VERSION, ROW_ID), data_cols, VERSION, ROW_ID)


def _change_rows(g, data_cols, *keys):
    upd = F.col("_changed")
    deleted = F.when(F.col("_old_live") & (~F.col("_new_live") | upd), _image(DELETE, upd, "_old", data_cols))
    inserted = F.when(F.col("_new_live") & (~F.col("_old_live") | upd), _image(INSERT, upd, "_new", data_cols))
    out = g.select(*keys, F.explode(F.array(deleted, inserted)).alias("_c")).filter(F.col("_c").isNotNull())
    return out.select(*keys, "_c.*")


def update_pairs(history: DataFrame, a, b=None) -> DataFrame:
    """Old and new images of rows live at both versions whose data changed."""
    g, data_cols = _both_states(history, a, b)

    def image(label, side):
        return F.struct(F.lit(label).alias("image"), *[F.col(f"{side}.d.`{c}`").alias(c) for c in data_cols])

    out = g.filter("_changed").select(ROW_ID, F.inline(F.array(image("old", "_old"), image("new", "_new"))))
    return out


def pending_changes(history: DataFrame, since) -> DataFrame:
    """Net changes since a cursor version up to the latest; reading moves no cursor."""
    return net_changes(history, since, None)
