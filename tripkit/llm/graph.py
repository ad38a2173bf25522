"""Connected components of a graph held as a table of links."""

from pyspark.sql import functions as F

from tripkit.llm.shared import stored


def components(links):
    """The smallest node reachable from every linked node: rows ``node``, ``component_id``.

    ``links`` has columns ``a`` and ``b``. Alternates two steps until nothing changes:
    every node ties its larger neighbours to its smallest one, then itself and its
    smaller neighbours. Links stay as many as they were and the number of rounds grows
    with the logarithm of the nodes. A node's neighbours are never gathered: their
    minimum is aggregated and joined back, so a node with very many links is no hot spot.
    """
    links = _distinct(links.where(F.col("a") != F.col("b")))
    links = stored(links, "links")
    before = None
    while True:
        links = stored(_distinct(_tie(_tie(links, larger=True), larger=False)), "links")
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    return members.unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component_id"))).distinct()


def _distinct(links):
    """Each link once, from the larger node to the smaller one."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _tie(links, larger):
    """Tie neighbours to the smallest node among them and the node itself."""
    if larger:  # seen from both ends; only the larger neighbours move
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:  # seen from the larger end: all neighbours are smaller
        ends = links
    smallest = ends.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("low"))
    tied = ends.join(smallest, F.col("a") == F.col("node"))
    if larger:
        tied = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = tied.select(F.col("b").alias("a"), F.col("low").alias("b"))
        tied = moved.unionByName(smallest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return tied.where(F.col("a") != F.col("b"))
