"""Helpers shared by the corpus operators."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.config import new_work_dir

#: A word is a run of characters other than the ASCII blanks.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_ARROW_TYPES = {
    T.LongType(): pa.int64(),
    T.IntegerType(): pa.int32(),
    T.BooleanType(): pa.bool_(),
    T.DoubleType(): pa.float64(),
    T.StringType(): pa.string(),
    T.BinaryType(): pa.binary(),
    T.ArrayType(T.LongType()): pa.list_(pa.int64()),
    T.ArrayType(T.BinaryType()): pa.list_(pa.binary()),
}


def stored(df, label):
    """Write ``df`` as Parquet in the shared working folder and read it back.

    Cuts the lineage: a lost executor costs at most the tasks after this table. The shuffle
    files behind it are not read again, so Spark removes them when the table is written.
    """
    path = f"{new_work_dir(df.sparkSession, label)}/table"
    conf = df.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP, None)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(_SHUFFLE_CLEANUP)
        else:
            conf.set(_SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs):
    """``docs`` with columns named by their place, and those names by the old ones.

    No column of the caller then clashes with one that an operator adds for itself.
    """
    names = {name: f"column{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def map_texts(df, keep, function, outputs, text="text"):
    """One output row per input row: the ``keep`` columns as they are, plus ``outputs``.

    ``function`` takes a list of texts (None where null) and returns one list per output
    column; ``outputs`` is their layout as a DDL string. Texts are handled in slices of
    bounded size, so one batch of long texts does not fill a worker's memory.
    """
    rows = df.select(*keep, F.col(text).alias("__text"))
    added = T.StructType.fromDDL(outputs).fields
    kinds = [_ARROW_TYPES[f.dataType] for f in added]
    names = [*keep, *(f.name for f in added)]

    def run(batches):
        for batch in batches:
            for part in batch_slices(batch, len(keep)):
                results = function(part.column(len(keep)).to_pylist())
                arrays = [part.column(i) for i in range(len(keep))]
                arrays += [pa.array(values, kind) for values, kind in zip(results, kinds)]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return rows.mapInArrow(run, T.StructType([*(rows.schema[k] for k in keep), *added]))


def batch_slices(batch, at, most_bytes=16 * 1024 * 1024):
    """Cut a batch into slices of about ``most_bytes`` of its column number ``at``."""
    size = max(1, batch.column(at).nbytes)
    step = max(1, batch.num_rows * most_bytes // size)
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def id_remainder(column, divisor):
    """crc32 of the id's text modulo ``divisor``: a stable split into folds."""
    return F.pmod(F.crc32(F.col(column).cast("string")), F.lit(divisor))


def smallest_by_hash(df, column, most):
    """At most ``most`` distinct values of ``column``, chosen by hash: the same on every run."""
    order = F.xxhash64(F.col(column).cast("string"))
    return (
        df.select(column).where(F.col(column).isNotNull()).distinct()
        .orderBy(order, column).limit(most)
    )
