"""Near-duplicate vectors by an exact range join in metric space.

The angle between vectors is a metric. Pivots partition the vectors into cells by the
nearest pivot. By the triangle inequality, a vector can only have a partner in a cell if
its angle to that pivot is at most the cell's radius plus the join's range: it is copied
there, and nowhere else. Cells join independently, large ones in blocks.
"""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tripkit.llm.graph import components
from tripkit.llm.shared import smallest_by_hash, stored


def _matrix(column):
    """Unit vectors in double precision."""
    found = np.vstack([np.frombuffer(v, "<f8") for v in column])
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def distinct_vectors(vectors, key, embedding):
    """One node per distinct usable vector: ``node`` (smallest key), ``copies``, ``vector``.

    Usable vectors are not null, not zero, and hold finite numbers only.
    """
    value = F.col(embedding)
    usable = (
        value.isNotNull()
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0)
    )
    return (
        vectors.where(usable & F.col(key).isNotNull())
        .select(F.col(key).alias("id"), value.cast("array<double>").alias("vector"))
        .groupBy("vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    )


def _pack(column):
    """Arrays of doubles as bytes, which travel and stack faster."""

    @F.pandas_udf("binary")
    def pack(values: pd.Series) -> pd.Series:
        return values.map(lambda v: np.asarray(v, "<f8").tobytes())

    return pack(column)


def _cells(nodes, pivots):
    """The nearest pivot of every node, and the angle to each pivot."""

    def place(batches):
        for rows in batches:
            if len(rows):
                angles = np.arccos(np.clip(_matrix(rows["vector"]) @ pivots.T, -1, 1))
                yield rows.assign(cell=angles.argmin(axis=1), angles=list(angles))

    layout = "node long, copies long, vector binary, cell long, angles array<double>"
    return nodes.mapInPandas(place, layout)


def _link_block(least):
    """Joins two blocks: per node the linked vectors, and the links that connect the nodes."""

    def link(rows):
        rows = rows.sort_values("node")
        left, right = rows[rows.side == 0], rows[rows.side == 1]
        same = rows.one.iloc[0] == rows.two.iloc[0]
        if same:
            right = left
        if not len(left) or not len(right):
            return pd.DataFrame({"node": [], "other": [], "linked": []}).astype("int64")
        near = _matrix(left["vector"]) @ _matrix(right["vector"]).T >= least
        if same:
            np.fill_diagonal(near, False)
        of_left, of_right = _linked_copies(near, left.copies.values, right.copies.values)
        counts = [(left.node.values, of_left)]
        if not same:
            counts.append((right.node.values, of_right))
        found = [pd.DataFrame({"node": n, "other": n, "linked": c})[c > 0] for n, c in counts]
        found.append(_forest(near, left.node.values, right.node.values))
        return pd.concat(found).astype("int64")

    return link


def _linked_copies(near, left, right):
    """How many copies each row and each column of ``near`` links with, given those of both sides."""
    of_left, of_right = np.zeros(len(left), "int64"), np.zeros(len(right), "int64")
    for i in np.flatnonzero(near.any(axis=1)):  # most vectors link with none in another block
        of_left[i] = right[near[i]].sum()
        of_right[near[i]] += left[i]
    return of_left, of_right


def _forest(near, left, right):
    """Links that connect what ``near`` connects, fewer than there are nodes."""
    nodes, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    of_left, of_right = place[: len(left)], place[len(left) :]
    group, kept = np.arange(len(nodes)), []
    for i in np.flatnonzero(near.any(axis=1)):
        linked, own = of_right[near[i]], group[of_left[i]]
        while len(apart := linked[group[linked] != own]):
            kept.append((left[i], nodes[apart[0]], 0))
            group[group == group[apart[0]]] = own
    return pd.DataFrame(kept, columns=["node", "other", "linked"])


def near_vectors(vectors, key="vec_id", embedding="embedding", least=0.9, block=4096, most_pivots=64):
    """Link vectors whose cosine is at least ``least``, in double precision.

    Returns one row per vector: the key, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest key reachable by links, itself included) and ``kept`` (it is
    that key). Null and zero vectors, and those with null or non-finite components, link
    with nothing. All vectors must have one length. Keys are integers.

    Equal vectors are one node that counts its copies. There is about one pivot for each
    ``block`` nodes, ``most_pivots`` at most; cells above the block size are cut by hash, so
    a task holds two blocks however large a cell is. Where vectors do not cluster, angles
    exclude little and the work grows with the square of the nodes: that is the price of
    finding every link.
    """
    rows = stored(vectors.select(F.col(key).alias("id"), F.col(embedding).alias("embedding")), "vectors")
    groups = stored(distinct_vectors(rows, "id", "embedding"), "distinct-vectors")
    nodes = groups.select("node", "copies", _pack(F.col("vector")).alias("vector"))
    n_pivots = int(np.clip(groups.count() // block, 1, most_pivots))
    chosen = smallest_by_hash(groups, "node", n_pivots)
    pivots = [r.vector for r in nodes.join(F.broadcast(chosen), "node").orderBy("node").collect()]
    if not pivots:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    placed = stored(_cells(nodes, _matrix(pivots)), "cells")
    sizes = placed.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.element_at("angles", (F.col("cell") + 1).cast("int"))).alias("radius"),
    ).collect()
    joined = _block_pairs(placed, {r.cell: (-(-r.n // block), r.radius) for r in sizes}, np.arccos(least))
    found = stored(
        joined.groupBy("one", "two").applyInPandas(_link_block(least), "node long, other long, linked long"), "links")
    linked = found.where("node = other").groupBy("node").agg(F.sum("linked").alias("linked"))
    links = found.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b"))
    summary = (
        groups.join(linked, "node", "left")
        .join(components(links).withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
        .select("vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component_id", "node").alias("component"))
    )
    vector = F.col("embedding").cast("array<double>")
    same = (F.xxhash64(vector) == F.xxhash64("vector")) & (vector == F.col("vector"))  # hashes sort faster than arrays
    return (
        rows.join(summary, same & F.col("id").isNotNull(), "left")
        .select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False)))
    )


def _block_pairs(placed, cells, reach):
    """Copies of the nodes for every pair of blocks that may hold a link.

    ``cells`` maps a cell to its number of blocks and its radius. Blocks are numbered
    through all cells; a pair is ``one`` <= ``two``, and ``side`` says which of them a row
    belongs to. A node goes to a pair only if the other block's cell is within its reach.
    """
    first, count = {}, 0
    for cell in sorted(cells):
        first[cell], count = count, count + cells[cell][0]
    owner = np.repeat(sorted(cells), [cells[c][0] for c in sorted(cells)])
    radius = np.array([cells[c][1] for c in owner])

    def spread(batches):
        for rows in batches:
            if not len(rows):
                continue
            part = pd.util.hash_array(rows.node.values.astype("uint64")) % np.array([cells[c][0] for c in rows.cell]).astype("uint64")
            own = np.array([first[c] for c in rows.cell]) + part.astype("int64")
            near = np.vstack(rows.angles)[:, owner] <= radius + reach + 1e-9
            at, other = np.nonzero(near | (own[:, None] == np.arange(len(owner))))
            home = own[at]
            for start in range(0, len(at), 20_000):
                i, o, h = (x[start : start + 20_000] for x in (at, other, home))
                picked = rows.iloc[i][["node", "copies", "vector"]]
                yield picked.assign(one=np.minimum(o, h), two=np.maximum(o, h), side=(h > o).astype("int64"))

    return placed.mapInPandas(spread, "node long, copies long, vector binary, one long, two long, side long")
