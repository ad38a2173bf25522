"""Lexical search: the documents that match each item best, by weighted terms.

A term counts by its rarity and by its impact, which grows with its occurrences in the
document and falls with the document's length. All scores are whole numbers. Items of
one block have a compact vocabulary; their weights and the impacts of a block of
documents are dense tiles, multiplied in double precision. Tiles are small enough for
every partial sum to stay below 2**53, so the products are exact.
"""

import heapq
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.llm.shared import batch_slices, stored

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
#: Bytes of a text in UTF-8: other ASCII characters become blanks, A-Z lower case.
TERM_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in bytes(range(256)).lower())
#: An impact is below 10**6 < 2**20. A tile holds at most 2**12 terms and weights below
#: 2**20 (larger ones are split), so its sums stay below 2**52.
IMPACT = 1_000_000_000
TILE_TERMS, WEIGHT_BITS = 2**12, 20
TILE_DOCUMENTS = 512
#: Percent of a document's length that counts against it.
LENGTH_PERCENT = 25


def terms_of(data):
    """The terms of a text given as UTF-8 bytes (None: none)."""
    return data.translate(TERM_BYTES).split() if data else []


def count_terms(docs, key, text, vocabulary):
    """Per document with a term: its number of terms, and which of ``vocabulary`` occur how often."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    layout = T.StructType([
        rows.schema["key"], *T.StructType.fromDDL("n long, terms array<int>, counts array<int>").fields])

    def run(batches):
        for batch in batches:
            for part in batch_slices(batch, 1):
                lengths, terms, counts = [], [], []
                for value in part.column(1).to_pylist():
                    found = terms_of(value)
                    known = Counter(number for number in map(vocabulary.get, found) if number is not None)
                    lengths.append(len(found))
                    terms.append(list(known))
                    counts.append(list(known.values()))
                kinds = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, (lengths, terms, counts), kinds)], layout.names)

    return rows.mapInArrow(run, layout).where("n > 0")


def weight_tiles(items, weights):
    """Tiles ``(first term, matrix of terms by items, factor)`` whose sum is each item's weights."""
    tiles = []
    for first in range(0, len(weights), TILE_TERMS):
        whole = np.zeros((min(TILE_TERMS, len(weights) - first), len(items)), np.int64)
        for column, terms in enumerate(items):
            for term, times in terms.items():
                if first <= term < first + len(whole):
                    whole[term - first, column] = weights[term] * times
        shift = 0
        while whole.any():
            tiles.append((first, (whole & (2**WEIGHT_BITS - 1)).astype(float), 2**shift))
            whole, shift = whole >> WEIGHT_BITS, shift + WEIGHT_BITS
    return tiles


class Best:
    """The best documents per item so far; of equal scores, the smaller key is better."""

    def __init__(self, items, most):
        self.most, self.found, self.least = most, [[] for _ in range(items)], np.zeros(items, np.int64)

    def add(self, keys, scores):
        """``scores`` has a row per document and a column per item."""
        # Ties with the last place stay in: their keys decide.
        for item in np.flatnonzero((scores >= np.maximum(self.least, 1)).any(0)):
            column = scores[:, item]
            rows = np.flatnonzero(column >= max(self.least[item], 1))
            if len(rows) > self.most:
                last = np.partition(column[rows], -self.most)[-self.most]
                rows = rows[column[rows] >= last]
            candidates = self.found[item] + [(-int(column[row]), keys[row]) for row in rows]
            self.found[item] = heapq.nsmallest(self.most, candidates)
            if len(self.found[item]) == self.most:
                self.least[item] = -self.found[item][-1][0]


def score_documents(counted, tiles, items, documents, terms, most):
    """Each task's best documents per item: columns ``item`` (number), ``key`` and ``score``."""
    layout = T.StructType([
        T.StructField("item", T.IntegerType()), counted.schema["key"], T.StructField("score", T.LongType())])

    def run(batches):
        best, kind = Best(items, most), None
        for batch in batches:
            kind = batch.schema.field(0).type
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(start, TILE_DOCUMENTS)
                keys, lengths = part.column(0).to_pylist(), part.column(1).to_numpy()
                sizes = np.array([len(found) for found in part.column(2)])
                rows = np.repeat(np.arange(len(keys)), sizes)
                columns, times = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * documents // terms
                impacts = IMPACT * times // (1000 * times + 12 * length[rows])
                scores = np.zeros((len(keys), items), np.int64)
                dense, filled = None, None
                for first, weights, factor in tiles:
                    if first != filled:
                        inside = (columns >= first) & (columns < first + len(weights))
                        dense, filled = np.zeros((len(keys), len(weights))), first
                        dense[rows[inside], columns[inside] - first] = impacts[inside]
                    scores += (dense @ weights).astype(np.int64) * factor
                best.add(keys, scores)
        found = [(item, key, -score) for item, places in enumerate(best.found) for score, key in places]
        if found:
            kinds = (pa.int32(), kind, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, k) for values, k in zip(zip(*found), kinds)], layout.names)

    return counted.mapInArrow(run, layout)


def _best_rows(rows, most, *groups):
    places = Window.partitionBy(*groups).orderBy(F.desc("score"), "key")
    return rows.withColumn("rank", F.row_number().over(places)).where(F.col("rank") <= most)


def _search_block(docs, items, key, text, most):
    """Rank all documents for one block of items, given as ``{id: counted terms}``."""
    spark = docs.sparkSession
    names = {term: number for number, term in enumerate(sorted(set().union(*items.values())))}
    counted = stored(count_terms(docs, key, text, names), "search-terms")
    documents, terms = counted.agg(F.count("*"), F.sum("n")).first()
    frequency = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [
        math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency.get(number, 0) + 1)))
        for number in range(len(names))]
    tiles = weight_tiles([{names[term]: times for term, times in found.items()} for found in items.values()], weights)
    scored = score_documents(counted, tiles, len(items), documents, terms or 1, most)
    # Two steps, so that no task ranks the places of very many tasks at once.
    few = _best_rows(scored.withColumn("group", F.spark_partition_id() % 64), most, "item", "group")
    ids = spark.createDataFrame(list(enumerate(items)), "item int, item_key string")
    return _best_rows(few.drop("rank", "group"), most, "item").join(F.broadcast(ids), "item")


def search(docs, items, key="doc_id", text="text", item_key="item_id", item_text="text", most=20, block_items=512):
    """The ``most`` best documents for each item, over whole texts.

    Returns the item's key, ``rank`` (from 1), the document's key and ``score``. Equal
    scores rank by ascending key; only scores above 0 count, so an item may have fewer
    documents or none. Items are read in blocks of about ``block_items``, each ranked
    against all documents.

    Null or empty texts have no terms, and an item without terms finds nothing. Equal item
    rows count once; different texts of one item are searched together. Documents or items
    without a key are left out; of documents that share a key, each has its own place.
    Other columns are ignored, and an empty table on either side gives no rows.
    """
    wanted = items.select(F.col(item_key).cast("string").alias("id"), F.col(item_text).cast("binary").alias("text"))
    wanted = wanted.where("id is not null and text is not null").distinct()
    blocks = -(-wanted.select("id").distinct().count() // block_items)
    docs = docs.where(F.col(key).isNotNull())
    result = docs.sparkSession.createDataFrame(
        [], T.StructType([T.StructField("item_key", T.StringType()), T.StructField("rank", T.IntegerType()),
                          T.StructField("key", docs.schema[key].dataType), T.StructField("score", T.LongType())]))
    for block in range(blocks):
        found = defaultdict(Counter)
        inside = F.pmod(F.xxhash64("id"), F.lit(blocks)) == block
        for name, value in wanted.where(inside).toLocalIterator():
            found[name].update(terms_of(bytes(value)))
        found = {name: terms for name, terms in sorted(found.items()) if terms}
        if found:
            ranked = _search_block(docs, found, key, text, most)
            result = result.unionByName(ranked.select("item_key", "rank", "key", "score"))
    return result.select(
        F.col("item_key").cast(items.schema[item_key].dataType).alias(item_key), "rank", F.col("key").alias(key), "score")
