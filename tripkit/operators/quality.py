"""Data-quality operators: exact repeats, per-file validation counts, quarantine split."""

from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.features import whole_seconds_between
from tripkit.operators.filters import passes, quality_rules


def duplicate_rows(df: DataFrame, count_col="cnt") -> DataFrame:
    """Each whole row occurring more than once, with its count (nulls compare equal).

    Spark counts partially before the shuffle, so even a row repeated across a large
    share of the table reaches its reducer as one partial count per task.
    """
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(count_col)).filter(
        F.col(count_col) > 1
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """One copy of each distinct whole row."""
    return df.dropDuplicates()


def first_failed_rule(rules) -> F.Column:
    """Name of the first rule whose condition is not true, or null when all pass."""
    expr = None
    for name, cond in rules:
        fail = ~passes(cond)
        expr = F.when(fail, F.lit(name)) if expr is None else expr.when(fail, F.lit(name))
    return expr


def validation_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per source file: rows, implausible rows, unknown pickups, negative totals, null passengers.

    ``trips`` needs source_file, fleet, pickup, dropoff, trip_distance, fare_amount,
    total_amount, passenger_count and PULocationID.
    """
    known = zones.select(F.col("LocationID").cast("bigint").alias("_known_id"))
    joined = trips.join(known, trips["PULocationID"].cast("bigint") == known["_known_id"], "left")
    plausible = passes(
        (F.col("trip_distance") > 0.1) & (F.col("fare_amount") > 2)
        & (whole_seconds_between(F.col("pickup"), F.col("dropoff")) > 60)
    )
    return joined.groupBy("source_file", "fleet").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~plausible).alias("implausible"),
        F.count_if(F.col("_known_id").isNull()).alias("unknown_pickup"),
        F.count_if(F.col("total_amount") < 0).alias("negative_total"),
        F.count_if(F.col("passenger_count").isNull()).alias("null_passengers"),
    )


def profile_columns(rows: DataFrame, group_cols, columns) -> DataFrame:
    """Per group and column: rows, nulls, exact number of different values, and numeric range.

    Rows are counted per value before the shuffle, so a column with few values costs a few
    rows per task, and no task holds all values of a column. 0 and -0 are one value.
    Rows are dealt into parts of even size first: a task keeps all values of its rows in
    memory, and a large file would give it too many.
    """
    def entry(position, name):
        # Floating point numbers and times are counted as they are: as texts they cost more to make and to send.
        value, kind = F.col(name), rows.schema[name].dataType
        number = value if isinstance(kind, T.NumericType) else F.lit(None)
        time = value if isinstance(kind, T.TimestampNTZType) else F.lit(None)
        text = F.lit(None) if isinstance(kind, (T.DoubleType, T.FloatType, T.TimestampNTZType)) else value
        return F.struct(F.lit(position).alias("_column"), number.cast("double").alias("_number"),
                        time.cast("timestamp_ntz").alias("_time"), text.cast("string").alias("_text"))

    parts = rows.select(*group_cols, *columns).hint("rebalance", *map(F.col, columns))
    values = parts.select(*group_cols, F.inline(F.array(*starmap(entry, enumerate(columns, 1))))).groupBy(
        *group_cols, "_column", "_number", "_time", "_text").agg(F.count(F.lit(1)).alias("_rows"))
    missing = F.col("_number").isNull() & F.col("_time").isNull() & F.col("_text").isNull()
    found = values.groupBy(*group_cols, "_column").agg(
        F.sum("_rows").alias("total_rows"),
        F.sum(F.when(missing, F.col("_rows")).otherwise(0)).alias("null_rows"),
        F.count_if(~missing).alias("distinct_values"),
        F.min("_number").alias("min_number"),
        F.max("_number").alias("max_number"),
    )
    name = F.element_at(F.array(*map(F.lit, columns)), F.col("_column"))
    return found.withColumn("_column", name).withColumnRenamed("_column", "column_name")


def label_failures(trips: DataFrame, pickup="tpep_pickup_datetime", dropoff="tpep_dropoff_datetime") -> DataFrame:
    """Add ``reason``: the first broken rule (distance, fare, duration), null when clean."""
    return trips.withColumn("reason", first_failed_rule(quality_rules(pickup, dropoff)))


def write_quality_split(labelled: DataFrame, root) -> tuple:
    """Write clean and quarantined rows in one pass; return (clean_path, quarantine_path).

    Output is partitioned by ``quality`` and replaces both parts of an earlier one, also
    when one side is now empty. A side without rows has no folder: read the split with
    ``read_quality_split``.
    """
    (
        labelled.withColumn("quality", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
        .write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("quality")
        .parquet(root)
    )
    return f"{root}/quality=clean", f"{root}/quality=quarantine"


def read_quality_split(spark, root, schema):
    """(clean rows without ``reason``, quarantined rows with it) of labelled rows ``schema``."""
    layout = T.StructType([*schema.fields, T.StructField("quality", T.StringType())])
    rows = spark.read.schema(layout).parquet(root)
    clean, quarantined = (rows.where(F.col("quality") == side).drop("quality") for side in ("clean", "quarantine"))
    return clean.drop("reason"), quarantined
