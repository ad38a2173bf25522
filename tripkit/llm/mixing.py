"""Mixing sources to target weights under a limit on repetition.

Every source is due a share of the mix by its weight, but no more than ``max_epochs``
times its own size. What a full source cannot take is shared among the others by
weight, until none is over its limit (capped water-filling). A target is then met with
whole repetitions of the source plus a seeded sample for the fractional one.
"""

from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripkit.llm.shared import WORD_PATTERN, numbered, stored

#: The top bits of the hash cut each source into 1024 cells. Only the cell in which a
#: sample ends is looked at row by row.
CELL_SHIFT = 52


def word_count(text):
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def fill_targets(sources, share, max_epochs):
    """Targets of the sources (``source_size``, ``weight``), as column ``target``.

    The level is the mix per unit of weight. A source is full when its limit lies below
    level times weight. Taken in ascending order of limit per weight, the full sources
    are a prefix, and the rest divide what those leave. ``sources`` has one row for each
    source of the mix, so it is small enough to be ordered in one place. Sources without
    words get 0. If the limits of all together are below the share, all are full.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    ordered = W.orderBy((limit / F.col("weight")), "source")
    before = ordered.rowsBetween(W.unboundedPreceding, -1)
    onward = ordered.rowsBetween(0, W.unboundedFollowing)
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    full = level * F.col("weight") >= limit
    # The first source that is not full fixes the level for itself and all after it.
    return (
        sources.withColumn("_open_level", F.when(~full, level))
        .withColumn("_level", F.first("_open_level", ignorenulls=True).over(
            ordered.rowsBetween(W.unboundedPreceding, 0)))
        .withColumn("full", F.col("_level").isNull())
        .withColumn("target", F.when(F.col("full"), limit).otherwise(F.col("_level") * F.col("weight")))
        .drop("_open_level", "_level")
    )


def cycle_weights(sizes, weights):
    """One row per source of ``sizes`` with its size and a weight, by code point, null last."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.pmod(place, F.lit(len(weights)))
    picked = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int"))
    return totals.withColumn("weight", picked)


def plan_mix(sizes, weights=(3, 1, 2), share=1.5, max_epochs=2.0, seed=17):
    """How often each source repeats, and up to which hash its documents repeat once more.

    ``sizes`` has a row per document: ``key``, ``source`` and ``size`` in words. Returns a
    row per source: ``source``, ``source_size``, ``target``, ``whole`` and ``cut``. A
    document is taken ``whole`` times, and once more if its seeded hash is at most
    ``cut``. The cut is where the running size, in hash order, comes nearest to what the
    whole repetitions leave of the target, so the sample misses it by half a document.
    """
    sources = fill_targets(cycle_weights(sizes, weights), share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.when(F.col("full"), F.floor(F.lit(float(max_epochs)))).otherwise(F.floor(epochs))
    sources = stored(
        sources.withColumn("whole", whole.cast("long"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")),
        "mix-sources",
    )
    same_source = F.col("s.source").eqNullSafe(F.col("d.source"))
    hashed = sizes.select("source", "size", order_of(F.col("key"), seed).alias("order"))
    hashed = hashed.withColumn("cell", F.shiftright("order", CELL_SHIFT))
    by_hash = W.partitionBy("source").orderBy("cell").rowsBetween(W.unboundedPreceding, 0)
    # The cell of each source in which the running size passes the rest of the target.
    ends = (
        hashed.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
        .withColumn("until", F.sum("cell_size").over(by_hash))
        .alias("d").join(sources.alias("s"), same_source)
        .where((F.col("until") > F.col("rest")) & (F.col("until") - F.col("cell_size") <= F.col("rest")))
        .select("s.source", "cell", (F.col("rest") - F.col("until") + F.col("cell_size")).alias("left"))
    )
    running = F.sum("size").over(
        W.partitionBy("s.source").orderBy("order").rangeBetween(W.unboundedPreceding, 0))
    same_order = F.sum("size").over(W.partitionBy("s.source", "order"))
    cuts = (
        hashed.alias("d").join(ends.alias("s"), same_source & (F.col("d.cell") == F.col("s.cell")))
        .select("s.source", "order", "left", running.alias("running"), same_order.alias("step"))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("running") - F.col("step") / 2 <= F.col("left"), F.col("order"))).alias("last"),
            F.min("order").alias("first"),
        )
        # Nothing of this cell is taken: the sample ends just before its first row.
        .select("source", F.coalesce("last", F.col("first") - 1).alias("cut"))
    )
    cut = F.when(F.col("rest") > 0, F.coalesce("cut", F.lit(2**62))).otherwise(F.lit(-1))
    return stored(
        sources.alias("s").join(cuts.alias("d"), same_source, "left")
        .select("s.source", "source_size", "target", "whole", cut.alias("cut")),
        "mix-plan",
    )


def order_of(key, seed):
    """A document's place in the sample: a seeded hash of its key, from 0 to 2^62 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.coalesce(key.cast("string"), F.lit(""))), 2)


def _copies(key, seed):
    """Times the mix takes a document, next to the columns of ``plan_mix``."""
    return F.col("whole") + (order_of(key, seed) <= F.col("cut")).cast("long")


def _sizes(docs, key, source, text):
    columns = F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")
    return stored(docs.select(*columns), "mix-sizes")


def mix(docs, key="doc_id", source="source", text="text", seed=17, **options):
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, or not at all.

    Rows with equal keys are taken together. A null source is a source of its own, a
    null key counts as the empty key, and texts without words have size 0: they follow
    their hash like the rest. An empty table gives an empty mix. ``options`` are those of
    ``plan_mix``.
    """
    names = docs.columns
    docs, numbers = numbered(docs)
    key, source, text = numbers[key], numbers[source], numbers[text]
    plan = plan_mix(_sizes(docs, key, source, text), seed=seed, **options).withColumnRenamed("source", "planned")
    times = _copies(F.col(key), seed).cast("int")
    return (
        docs.join(plan, F.col(source).eqNullSafe(F.col("planned")))
        .select(*docs.columns, F.explode(F.array_repeat(F.lit(0), times)).alias("copy"))
        .drop("copy").toDF(*names)
    )


def mixed_sizes(docs, key="doc_id", source="source", text="text", seed=17, **options):
    """Per document, the words it has and the words that the mix takes of it.

    Returns the key, ``size``, ``source_size``, ``target`` (of its source) and ``taken``.
    The rules of ``mix`` hold.
    """
    sizes = _sizes(docs, key, source, text)
    plan = plan_mix(sizes, seed=seed, **options)
    return (
        sizes.alias("d").join(plan.alias("s"), F.col("s.source").eqNullSafe(F.col("d.source")))
        .select(F.col("key").alias(key), "size", "source_size", "target",
                (F.col("size") * _copies(F.col("key"), seed)).alias("taken"))
    )
