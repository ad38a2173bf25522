"""Whitening of embedding vectors, each distinct vector once.

Vectors are first rounded to a grid of whole numbers, so repeated ones are found exactly
and their sums are exact too. Identical vectors are grouped; the covariance weighs each
by its number of copies (or by one), is computed from centred blocks by matrix
multiplication, and its eigenvectors whiten every distinct vector once. The results are
joined back to the rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tripkit.llm.shared import batch_slices, stored

#: The grid: a unit is cut into 64 steps, and 1,000,000 makes all steps positive.
STEPS, OFFSET = 64, 1_000_000
#: Entries of this size or more have no place on the grid.
TOO_LARGE = 2.0**24
LONGEST = 2**63 - 1


def on_grid(vector):
    """The vector in whole steps; null if it is null or holds an entry that is no finite number."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    off = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= TOO_LARGE))
    steps = F.transform(entries, lambda c: F.floor(c * STEPS) + OFFSET)
    return F.when(vector.isNotNull() & ~off, steps)


def _matrix(column, size):
    """A batch's list column as a matrix of ``size`` columns."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def weighted_sums(df, column, size):
    """Summed weight, and the weighted sum of every entry of ``column``."""
    entries = (F.sum(F.col(column)[i] * F.col("weight")) for i in range(size))
    total, *sums = df.agg(F.sum("weight"), *entries).first()
    return total, sums


def weighted_covariance(df, column, size, total, centre):
    """Covariance of ``column`` by ``weight``; ``centre`` takes the mean off a block of rows.

    Each task multiplies its blocks and passes on one matrix, which Spark adds up entry
    by entry; only the sum reaches the driver.
    """
    upper = np.triu_indices(size)

    def run(batches):
        product = np.zeros((size, size))
        for batch in batches:
            for part in batch_slices(batch, 0):
                rows = centre(_matrix(part.column(0), size))
                product += rows.T @ (rows * part.column(1).to_numpy()[:, None])
        yield pa.RecordBatch.from_arrays([*map(pa.array, upper), pa.array(product[upper])], ["i", "j", "product"])

    parts = df.select(column, "weight").mapInArrow(run, "i long, j long, product double")
    covariance = np.zeros((size, size))
    for i, j, product in parts.groupBy("i", "j").agg(F.sum("product")).collect():
        covariance[i, j] = covariance[j, i] = product / total
    return covariance


def whiten(vectors, key="vec_id", vector="embedding", components=32, weight_by="copies"):
    """Project vectors on the main components of their covariance, scaled to unit variance.

    ``weight_by="copies"`` fits to all rows, ``"one"`` to each distinct vector once.
    Returns a row per vector and component: the key, ``component`` (from 1, by falling
    variance), ``n`` (vectors fitted to), ``deviation`` (the summed square of ``n`` times
    the vector's distance from the mean, in steps; null beyond a long), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far
    the covariance of the result is from the identity).

    Rows without a usable vector are left out: null, with a null, non-finite or huge entry,
    or not of the most frequent length (of equally frequent ones, the longest). Repeated
    rows and ids each get their results, and other columns are ignored. Components without
    variance are left out, so equal vectors only, or no rows, give no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("key"), on_grid(F.col(vector)).alias("x")).where("x is not null")
    distinct = stored(rows.groupBy("x").agg(F.count("*").alias("copies")), "whitening-distinct")
    distinct = distinct.withColumn("weight", F.col("copies") if weight_by == "copies" else F.lit(1).cast("long"))
    lengths = distinct.where("size(x) > 0").groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("copies"))
    longest = lengths.orderBy(F.desc("copies"), F.desc("size")).first()
    layout = (f"{key} {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if longest is None:
        return spark.createDataFrame([], layout)
    size = longest["size"]
    distinct = distinct.where(F.size("x") == size)

    n, sums = weighted_sums(distinct, "x", size)
    # The mean is a whole part and a rest below one, so centring loses no digits.
    whole, rest = np.array([s // n for s in sums]), np.array([s % n for s in sums])

    def centre(x):
        return (x - whole) - rest / n

    covariance = weighted_covariance(distinct, "x", size, n, centre)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > variances.max() * size * np.finfo(float).eps]
    if not len(order):
        return spark.createDataFrame([], layout)
    projection = directions[:, order] / np.sqrt(variances[order])

    def deviations(x):
        """Sum of (n * x - sums) ** 2 per row, in whole numbers of any size."""
        steps = x - whole
        if np.abs(steps).max(initial=0) * max(int(np.abs(steps).max(initial=0)), n) * size > LONGEST:
            steps = steps.astype(object)
        squares, products, constant = (steps * steps).sum(1), steps @ rest, sum(int(r) ** 2 for r in rest)
        exact = (n * n * int(s) - 2 * n * int(p) + constant for s, p in zip(squares, products))
        return [d if d <= LONGEST else None for d in exact]

    def run(batches):
        for batch in batches:
            for part in batch_slices(batch, 0):
                x = _matrix(part.column(0), size)
                whitened = centre(x) @ projection
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(deviations(x), pa.int64()),
                     pa.array(list(whitened), pa.list_(pa.float64()))],
                    ["x", "weight", "deviation", "whitened"])

    done = stored(
        distinct.select("x", "weight").mapInArrow(
            run, "x array<long>, weight long, deviation long, whitened array<double>"),
        "whitening-projected")
    _, totals = weighted_sums(done, "whitened", len(order))
    mean = np.array(totals) / n
    error = weighted_covariance(done, "whitened", len(order), n, lambda w: w - mean) - np.eye(len(order))
    shares = F.array(*(F.lit(float(v)) for v in variances[order] / np.trace(covariance)))

    joined = rows.join(done, "x").select("key", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return joined.select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", shares[F.col("at")].alias("explained"), F.lit(float(np.abs(error).max())).alias("identity_error"))
