"""Duplicate-guarded inserts into a route table.

A call inserts the source rows of one route (the candidates) into the target unless
some whole row (all columns, nulls equal) would occur more than once in the checked
bag: the whole target plus the candidates (``scope="table"``), or only the target's
rows of that route plus the candidates (``scope="route"``). It is all or nothing; a
call with no candidates succeeds and inserts nothing.

Calls run in order, but their outcomes have a closed form, so a whole batch of
requests is decided with joins and one window instead of a loop:

* an accepted call can only add rows of its own route, and only when its bag had no
  repeat, so the check for any other route is unaffected by it;
* after an accepted call with candidates, the same route's candidates are in the
  target, so every later call for that route is refused;
* a refused call changes nothing, so later calls for that route are refused too.

Hence a call is accepted exactly when its route's bag (against the original target)
has no repeat and it is either the first call for the route or has no candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.operators.quality import duplicate_rows
from tripkit.schemas import ROUTE_COLUMNS

PICKUP, DROPOFF = "pickup_zone_name", "dropoff_zone_name"
REFUSED = "Duplicate found. Row not inserted."
ACCEPTED = "Row inserted successfully. Logs updated successfully"


def candidates(source: DataFrame, routes: DataFrame) -> DataFrame:
    """Source rows of the requested routes (exact names; a null never matches)."""
    keys = routes.select(PICKUP, DROPOFF).dropDuplicates()
    return source.join(keys, [PICKUP, DROPOFF], "inner").select(*ROUTE_COLUMNS)


def union_candidates(target: DataFrame, source: DataFrame, pickup, dropoff) -> DataFrame:
    """The whole target plus one route's candidates, repeats kept."""
    cands = source.filter((F.col(PICKUP) == pickup) & (F.col(DROPOFF) == dropoff))
    return target.select(*ROUTE_COLUMNS).unionByName(cands.select(*ROUTE_COLUMNS))


def duplicate_group_count(target: DataFrame, source: DataFrame, pickup, dropoff) -> DataFrame:
    """One row: how many distinct whole rows repeat in target plus one route's candidates."""
    dups = duplicate_rows(union_candidates(target, source, pickup, dropoff))
    return dups.agg(F.count(F.lit(1)).alias("dup_groups"))


def _null_safe_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    cond = None
    for c in ROUTE_COLUMNS:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return left.join(right, cond, how)


def decide(target: DataFrame, source: DataFrame, requests: DataFrame, scope="table",
           request_id="request_id") -> DataFrame:
    """Outcome of every request, in request order semantics.

    Returns the request columns plus ``accepted`` (boolean), ``n_candidates`` and
    ``first_of_route``. ``requests`` needs ``request_id``, ``pickup_zone_name`` and
    ``dropoff_zone_name``.

    Candidates can only equal target rows of their own route, so only those are grouped.
    ``scope="table"`` also has to know whether any target row repeats; that check alone
    reads the whole target.
    """
    cands = candidates(source.select(*ROUTE_COLUMNS), requests)
    near = candidates(target.select(*ROUTE_COLUMNS), requests)

    # Candidate rows grouped whole: counts per route and repeats among candidates.
    cand_groups = cands.groupBy(*ROUTE_COLUMNS).agg(F.count(F.lit(1)).alias("c_cnt"))
    target_groups = near.groupBy(*ROUTE_COLUMNS).agg(F.count(F.lit(1)).alias("t_cnt"))
    cand_vs_target = _null_safe_join(cand_groups, target_groups, "left").select(
        cand_groups[PICKUP].alias(PICKUP), cand_groups[DROPOFF].alias(DROPOFF), "c_cnt", "t_cnt"
    )
    per_route = cand_vs_target.groupBy(PICKUP, DROPOFF).agg(
        F.sum("c_cnt").alias("n_candidates"),
        F.max((F.col("c_cnt") > 1) | F.col("t_cnt").isNotNull()).alias("cand_repeat"),
    )

    if scope == "table":
        target_repeat = not duplicate_rows(target.select(*ROUTE_COLUMNS)).isEmpty()
        route_target_repeat = None
    elif scope == "route":
        target_repeat = False
        route_target_repeat = (
            target_groups.filter(F.col("t_cnt") > 1)
            .select(PICKUP, DROPOFF).distinct().withColumn("target_repeat", F.lit(True))
        )
    else:
        raise ValueError(f"unknown scope {scope!r}")

    req = requests.select(request_id, PICKUP, DROPOFF)
    out = req.join(per_route, [PICKUP, DROPOFF], "left")
    if route_target_repeat is not None:
        out = out.join(route_target_repeat, [PICKUP, DROPOFF], "left")
    else:
        out = out.withColumn("target_repeat", F.lit(target_repeat))
    first = F.row_number().over(Window.partitionBy(PICKUP, DROPOFF).orderBy(request_id)) == 1
    n = F.coalesce(F.col("n_candidates"), F.lit(0)).cast("bigint")
    ok = ~F.coalesce(F.col("target_repeat"), F.lit(False)) & ~F.coalesce(F.col("cand_repeat"), F.lit(False))
    return out.select(
        request_id, PICKUP, DROPOFF,
        n.alias("n_candidates"),
        first.alias("first_of_route"),
        (ok & ((n == 0) | first)).alias("accepted"),
    )


def report(decisions: DataFrame, request_id="request_id") -> DataFrame:
    """Status text and inserted row count per request."""
    return decisions.select(
        request_id,
        F.when(F.col("accepted"), F.lit(ACCEPTED)).otherwise(F.lit(REFUSED)).alias("status"),
        F.when(F.col("accepted"), F.col("n_candidates")).otherwise(F.lit(0)).cast("bigint").alias("inserted_rows"),
    )


def inserted_rows(decisions: DataFrame, source: DataFrame, request_id="request_id") -> DataFrame:
    """Candidate rows actually inserted, tagged with the request that inserted them."""
    inserting = decisions.filter(F.col("accepted") & (F.col("n_candidates") > 0)).select(request_id, PICKUP, DROPOFF)
    return source.select(*ROUTE_COLUMNS).join(inserting, [PICKUP, DROPOFF], "inner").select(request_id, *ROUTE_COLUMNS)
