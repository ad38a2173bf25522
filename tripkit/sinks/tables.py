"""Result folders and catalog tables.

Tables are Parquet at explicit locations, so every output lands in a chosen (shared)
folder rather than in the session's working directory.
"""

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.sinks.concurrent import run_all


def _q(name):
    return ".".join(f"`{part}`" for part in name.split("."))


def write_dated_parquet(df: DataFrame, root, name, run_date) -> str:
    """Overwrite ``<root>/<name>/<run_date>``; other dates' folders are left alone."""
    if isinstance(run_date, (_dt.date, _dt.datetime)):
        run_date = run_date.strftime("%Y-%m-%d")
    path = f"{root.rstrip('/')}/{name}/{run_date}"
    df.write.mode("overwrite").parquet(path)
    return path


def create_schema(spark, schema, location=None):
    """Create a database if absent, optionally at an explicit location."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_q(schema)}{loc}")


def save_table(df: DataFrame, name, path, fmt="parquet"):
    """Overwrite a named table stored at an explicit path (a rerun replaces it)."""
    df.write.format(fmt).mode("overwrite").option("path", path).saveAsTable(name)


def create_typed_table(spark, name, schema, path=None, replace=False):
    """Create an empty table with a declared schema; keep an existing one unless replacing."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
    loc = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_q(name)} ({schema.toDDL()}) USING parquet{loc}")


def create_table_as(df: DataFrame, name, replace=False, path=None):
    """Store a query result as a table; without ``replace`` an existing table is an error."""
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def create_table_like(spark, name, source, path=None):
    """Create an empty table with another table's columns (kept if it exists)."""
    loc = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_q(name)} LIKE {_q(source)} USING parquet{loc}")


def add_columns(spark, table, fields):
    """Append nullable columns, given as ``[(name, sql_type), ...]``, that are absent."""
    present = {c.lower() for c in spark.table(table).columns}
    todo = [(n, t) for n, t in fields if n.lower() not in present]
    if todo:
        spark.sql(f"ALTER TABLE {_q(table)} ADD COLUMNS ({', '.join(f'`{n}` {t}' for n, t in todo)})")


def insert_select(df: DataFrame, table, overwrite=False):
    """Append a query result by position (duplicates kept), or replace the table's rows."""
    df.write.insertInto(table, overwrite=overwrite)


def insert_values(spark, table, columns, rows):
    """Append literal rows to the named columns; other columns get nulls.

    Values are cast to the table's column types (so integer literals become doubles
    where the column is a double).
    """
    target = spark.table(table).schema
    typed = {f.name.lower(): f.dataType for f in target.fields}
    data = spark.createDataFrame([tuple(r) for r in rows], [f"_c{i}" for i in range(len(columns))])
    by_name = {c.lower(): F.col(f"_c{i}") for i, c in enumerate(columns)}
    out = data.select(*[
        (by_name[f.name.lower()] if f.name.lower() in by_name else F.lit(None)).cast(typed[f.name.lower()]).alias(f.name)
        for f in target.fields
    ])
    out.write.insertInto(table)


def cluster_table(df: DataFrame, cols, path, partitions=None):
    """Rewrite ``df`` range-partitioned and sorted by ``cols``.

    Each output file then covers a narrow range of ``cols`` and Parquet min/max
    statistics let range filters skip most files and row groups. A deterministic hash
    of the whole row is the last range key, so a value held by a large share of the
    rows is spread over many files instead of one task, and a retried task
    reproduces the same split. Rows are unchanged.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    (
        df.repartitionByRange(n, *[F.col(c) for c in cols], spread)
        .sortWithinPartitions(*cols)
        .write.mode("overwrite")
        .parquet(path)
    )


def copy_table(spark, source, target, path=None):
    """An independent copy: new files, so later writes to either side stay apart."""
    writer = spark.table(source).write.mode("errorifexists").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(target)


def copy_schema(spark, source_schema, target_schema, location):
    """Copy every table of one database into a new one at ``location``."""
    create_schema(spark, target_schema, location)
    names = [t.name for t in spark.catalog.listTables(source_schema) if not t.isTemporary]
    run_all(
        (lambda n=n: copy_table(spark, f"{source_schema}.{n}", f"{target_schema}.{n}", f"{location.rstrip('/')}/{n}"))
        for n in names
    )
    return names


def save_bucketed(df: DataFrame, name, path, buckets, by, sort_by=None):
    """Save a table bucketed (and sorted within buckets) by ``by`` at an explicit path.

    Later aggregations and joins keyed on ``by`` read each bucket as one partition and
    need no shuffle.
    """
    writer = df.write.format("parquet").mode("overwrite").option("path", path).bucketBy(buckets, by)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.saveAsTable(name)
