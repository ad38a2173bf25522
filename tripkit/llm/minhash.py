"""Near-duplicate documents by min-max hashing, confirmed on their full shingle sets.

Each hash function contributes both its smallest and its largest value over a document's
shingles, so a signature needs half as many evaluations. Documents that agree on all
values of a band are candidates; a link needs enough common shingles. Links between
documents that no band brought together are then found by the shingles they must share.
"""

import numpy as np
import xxhash
from pyspark import StorageLevel
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripkit.llm.graph import components
from tripkit.llm.shared import map_texts, stored

SHINGLE = 5
#: One in so many shingles is looked up beyond those that similar sets must have one of in common.
SPARE = 20
#: Up to so many wanted ids go to every task (some 250 MB); beyond, texts and ids are shuffled.
MOST_BROADCAST = 5_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def shingles(text):
    """Sorted distinct 64-bit hashes of a text's five-word shingles.

    A-Z are lower-cased and words end at ASCII blanks. With fewer words, the whole
    sequence is the one shingle; without a word, or for null, there is none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    count = len(words) - size + 1
    mixed = np.full(count, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ codes[k : k + count]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * _SPREAD)


class MinMaxHasher:
    """Band keys of a shingle set; ``functions`` hash functions make each band."""

    def __init__(self, bands, functions, seed):
        draw = np.random.default_rng(seed)
        self.factors = draw.integers(1, 2**63, bands * functions, np.uint64) * np.uint64(2) + np.uint64(1)
        self.weights = draw.integers(1, 2**63, (2, functions), np.uint64) * np.uint64(2) + np.uint64(1)
        self.shape = bands, functions
        self.band = np.arange(bands, dtype=np.uint64) * _MIX

    def keys(self, found):
        low = np.full(len(self.factors), np.iinfo(np.uint64).max, np.uint64)
        high = np.zeros(len(self.factors), np.uint64)
        for at in range(0, len(found), 512):  # a block's products stay in the cache
            values = self.factors[:, None] * found[None, at : at + 512]
            np.minimum(low, values.min(axis=1), out=low)
            np.maximum(high, values.max(axis=1), out=high)
        low, high = low.reshape(self.shape), high.reshape(self.shape)
        mixed = ((low ^ low >> np.uint64(31)) * self.weights[0]).sum(axis=1, dtype=np.uint64)
        mixed += ((high ^ high >> np.uint64(31)) * self.weights[1]).sum(axis=1, dtype=np.uint64)
        mixed = (mixed + self.band) * _SPREAD
        return mixed ^ mixed >> np.uint64(32)


def signatures(docs, key, text, hasher, similarity):
    """Per document, the size and fingerprint of its shingle set, its band keys and its first shingles.

    Two sets that share ``similarity`` % have ``least`` of their ``first`` shingles in common,
    whichever of the two ``least`` is taken from. Without a ``hasher`` there are no band keys.
    """

    def sign(texts):
        sizes, prints, keys, first, least = [], [], [], [], []
        for value in texts:
            found = shingles(value)
            sizes.append(len(found))
            prints.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            keys.append(hasher.keys(found).view(np.int64) if hasher and len(found) else [])
            needed = -(-len(found) * similarity // 100)
            first.append(found[: len(found) - needed + len(found) // SPARE + 1].view(np.int64))
            least.append(needed // SPARE + 1)  # the other set has ``needed`` shingles or more
        return sizes, prints, keys, first, least

    layout = "n_shingles long, print binary, bands array<long>, first array<long>, least long"
    return map_texts(docs, (key,), sign, layout, text).withColumnRenamed(key, "doc")


def _shingle_sets(docs, wanted, key, text):
    """The shingle sets of the ``wanted`` documents: ``doc`` and ``found``, a row for each different text.

    They are kept dealt out by ``doc``, so that joins on it do not send them again.
    """
    if wanted.count() <= MOST_BROADCAST:  # then only the wanted documents leave their place
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).join(wanted, "doc", "left_semi")
    sets = map_texts(
        texts, ("doc",), lambda rows: ([shingles(t).view(np.int64) for t in rows],), "found array<long>")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sets.repartition(parts, "doc").distinct().persist(StorageLevel.DISK_ONLY)


def _banded(sets, hashers):
    """The documents of ``sets`` in buckets: one for each band of each of the ``hashers``."""

    def sign(rows):
        found = [np.array(row, np.int64).view(np.uint64) for row in rows]
        return ([np.concatenate([h.keys(f) for h in hashers]).view(np.int64) for f in found],)

    banded = map_texts(sets, ("doc",), sign, "bands array<long>", "found")
    return banded.select("doc", F.explode("bands").alias("bucket"))


def _confirmed(pairs, sets, similarity):
    """The pairs whose full shingle sets are similar enough; ``similarity`` in hundredths.

    Many pairs can have the same ``b``. It is looked up first, while the pairs are small.
    """
    first, second = (sets.select(F.col("doc").alias(side), F.col("found").alias(f"of_{side}")) for side in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    similar = 100 * common.cast("long") >= similarity * union
    return stored(pairs.join(second, "b").join(first, "a").where(similar).select("a", "b"), "confirmed")


def _in_groups(members, groups):
    """``members`` with the ``group`` that each document is in by now."""
    return members.join(groups, F.col("doc") == F.col("node"), "left").select(
        "bucket", "doc", F.coalesce("component_id", "doc").alias("group"))


def _undecided(placed):
    """The members of buckets that span at least two groups."""
    bucket = Window.partitionBy("bucket")
    ends = placed.select("*", F.min("group").over(bucket).alias("low"), F.max("group").over(bucket).alias("high"))
    return stored(ends.where("low != high").drop("low", "high"), "undecided")


def _pairs_with_ends(placed, both):
    """Members paired with one document of their bucket's first group and, if ``both``, of its last.

    A group's id is its smallest document, so the first group tends to be the largest one.
    Its members are left out: they are linked already. Every other member is in two pairs
    a bucket at most, however large the bucket is.
    """
    by_group = F.struct("group", F.xxhash64("doc", "bucket").alias("order"), "doc")
    ends = placed.groupBy("bucket").agg(F.min(by_group).alias("first"), F.max(by_group).alias("last"))
    chosen = F.array("first", "last") if both else F.array("first")
    met = placed.join(ends, "bucket").where(F.col("group") != F.col("first.group")).select(
        "doc", "group", F.explode(chosen).alias("end"))
    return met.where(F.col("group") != F.col("end.group")).select(
        F.greatest("doc", "end.doc").alias("a"), F.least("doc", "end.doc").alias("b")).distinct()


def _sharing(signed, nodes):
    """The nodes that share enough of their first shingles with other texts to resemble one of them.

    A shingle is in other texts too if more documents hold it than are ``copies`` of the
    node. So the copies need not be taken out before, which would send all signatures.
    """
    held = signed.where(F.col("doc").isNotNull()).select("doc", F.explode("first").alias("bucket"))
    docs = F.count("doc").over(Window.partitionBy("bucket"))
    shared = held.select("doc", docs.alias("docs")).where("docs > 1").join(nodes, "doc").where("docs > copies")
    common = shared.groupBy("doc", "least").agg(F.count("docs").alias("common"))
    return stored(common.where("common >= least").select("doc").distinct(), "sharing")


def _shared_shingles(held, groups):
    """The shingles that documents of several groups hold, with the number of documents that do.

    ``held`` has the ``shingles`` of each ``doc``, and the ``least`` number of them that any
    similar document has too.
    """
    bucket = Window.partitionBy("bucket")
    placed = held.join(groups, F.col("doc") == F.col("node"), "left").select(
        "doc", F.coalesce("component_id", "doc").alias("group"), "least", F.explode("shingles").alias("bucket"))
    return placed.select(
        "*", F.min("group").over(bucket).alias("low"), F.max("group").over(bucket).alias("high"),
        F.count("doc").over(bucket).alias("docs")).where("low != high").drop("low", "high")


def _resembling(held, groups):
    """The documents that share enough shingles with other groups to resemble one of them.

    The others only have a passage in common with them.
    """
    shared = _shared_shingles(held, groups).groupBy("doc", "least").agg(F.count("bucket").alias("common"))
    return stored(shared.where("common >= least").select("doc").distinct(), "resembling")


def _by_rare_shingles(held, groups):
    """Documents in a bucket for each of their rarest shared shingles.

    Of ``n`` shared ones, two similar documents have one of the first ``n - least + 1`` of
    each in common, in any order that is the same for all. With the rarest first, few
    documents meet. ``left`` is the number of shared shingles from this one on.
    """
    common = _shared_shingles(held, groups).groupBy("doc", "group", "least").agg(
        F.sort_array(F.collect_list(F.struct("docs", "bucket"))).alias("common"))
    first = F.greatest(F.size("common") - F.col("least") + 1, F.lit(0)).cast("int")
    return common.select(
        "doc", "group", "least", F.size("common").alias("n"),
        F.posexplode(F.slice("common", F.lit(1), first)).alias("at", "item"),
    ).select("item.bucket", "doc", "group", "least", (F.col("n") - F.col("at")).alias("left"))


def _pairs_with_enough_left(placed, similarity):
    """Documents of different groups that meet in a bucket and can still be similar enough.

    All shingles that two documents share come after the first one they share, so neither
    can have fewer ``left`` there than a link needs. Most texts that resemble a crowd without
    belonging to it have too many shingles of their own for that, and make no pair.
    """
    other = placed.select("bucket", *(F.col(name).alias(f"other_{name}") for name in ("doc", "group", "least", "left")))
    sizes = F.col("least") + F.col("other_least") - 2  # times 100, less than ``similarity`` times both sizes
    enough = (100 + similarity) * F.least("left", "other_left") > 100 * sizes
    apart = (F.col("doc") > F.col("other_doc")) & (F.col("group") != F.col("other_group"))
    return placed.join(other, "bucket").where(apart & enough).select(
        F.col("doc").alias("a"), F.col("other_doc").alias("b")).distinct()


def _joined(groups, found):
    """The groups after the ``found`` links have joined some of them."""
    ties = groups.select(F.col("node").alias("a"), F.col("component_id").alias("b"))
    return stored(components(ties.unionByName(found)), "groups")


def _search_all(sets, groups, similarity):
    """The groups once no link between the documents of ``sets`` is missing."""
    size = F.size("found")
    least = F.ceil(size * F.lit(similarity) / 100)
    first = F.slice("found", F.lit(1), (size - least + F.floor(size / SPARE) + 1).cast("int"))
    close = _resembling(
        sets.select("doc", (F.floor(least / SPARE) + 1).alias("least"), first.alias("shingles")), groups)
    held = sets.join(close, "doc", "left_semi").select("doc", least.alias("least"), F.col("found").alias("shingles"))
    placed = stored(_by_rare_shingles(held, groups), "rare-shingles")
    found = _confirmed(_pairs_with_enough_left(placed, similarity), sets, similarity)
    return groups if found.isEmpty() else _joined(groups, found)


def near_duplicates(
        docs, key="doc_id", text="text", similarity=75, bands=48, functions=3, longer=3, exhaustive=True, seed=11):
    """Group documents that share at least ``similarity`` % of their distinct shingles.

    Returns one row per row of ``docs``; other columns play no part. It has the key, ``n_shingles``, ``component_id`` (the smallest
    key reachable by links, itself included) and ``kept`` (it is that smallest key).
    Documents without words link with nothing. Keys are integers; a row without one stays
    alone, with a null component, and is not kept. Rows with equal keys are one document
    if their texts are equal.

    Documents with equal sets are one node. Those that share too few of their first shingles
    with other texts for any link are set aside; the others are hashed. A band holds the minima and maxima of
    ``functions`` hash functions; with 48 bands of 6 values, two documents at the least
    similarity share no band once in 10,000 times. The members of a bucket are compared
    with one of them, not with each other. Those in buckets that then still span several
    groups are banded anew in ``longer`` ways, each with one more function a band than the
    one before: these buckets are smaller and their members more alike. So the pairs grow
    with the documents, not with the square of a group.

    Bands can miss a link, for one that only two members of a large bucket share if the
    others resemble them nearly as much. So the documents that share enough of their first
    shingles with other groups are then searched for the links that are missing. Only those are
    compared that can be similar enough by the number of shingles they share with others.
    Without ``exhaustive``, all documents are hashed and the search ends with the bands.
    """
    hasher = MinMaxHasher(bands, functions, seed)
    signed = signatures(docs, key, text, None if exhaustive else hasher, similarity).persist(StorageLevel.DISK_ONLY)
    sizes = stored(signed.select("doc", "n_shingles", "print"), "sizes")
    nodes = stored(
        signed.where(F.col("print").isNotNull() & F.col("doc").isNotNull())
        .groupBy("print").agg(F.min("doc").alias("doc"), F.count("doc").alias("copies"), F.min("least").alias("least")),
        "nodes")
    if exhaustive:
        sets = _shingle_sets(docs, _sharing(signed, nodes), key, text)
        placed = _banded(sets, [hasher])
    else:
        placed = signed.join(nodes, "doc", "left_semi").select("doc", F.explode("bands").alias("bucket"))
    placed = _undecided(placed.withColumn("group", F.col("doc")))
    signed.unpersist()
    if not exhaustive:
        sets = _shingle_sets(docs, placed.select("doc").distinct(), key, text)

    groups = stored(components(_confirmed(_pairs_with_ends(placed, both=False), sets, similarity)), "groups")
    placed = _undecided(_in_groups(placed.drop("group"), groups))
    hashers = [MinMaxHasher(bands, functions + more, seed + more) for more in range(1, longer + 1)]
    if hashers and not placed.isEmpty():
        again = sets.join(placed.select("doc").distinct(), "doc", "left_semi")
        anew = _undecided(_in_groups(_banded(again, hashers), groups))
        found = _confirmed(_pairs_with_ends(anew, both=True), sets, similarity)
        if not found.isEmpty():
            groups = _joined(groups, found)
    if exhaustive:
        groups = _search_all(sets, groups, similarity)
    sets.unpersist()
    return (
        sizes.join(nodes.select("print", F.col("doc").alias("node")), "print", "left")
        .join(groups.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left")
        .select(
            F.col("doc").alias(key), "n_shingles",
            F.coalesce("component_id", "node", "doc").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False)))
    )
