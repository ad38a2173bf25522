"""Monthly trip files: path selection, recursive discovery, inventories and drift.

Files are laid out as ``<fleet>/<YYYY>/<fleet>_tripdata_<YYYY>-<MM>.parquet``. Month
selection works on paths (or on the ``source_file`` column that records them), so a
skipped month is never read.
"""

import json

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.operators.conform import conform, union_all
from tripkit.sinks.concurrent import run_all

FILE_MONTH_PATTERN = r"(\d{4})-(\d{2})\.parquet$"


def month_paths(root, fleet, years, skip_years=(), skip_months=()):
    """Paths of the wanted monthly files; ``skip_months`` holds ``"YYYY-MM"`` strings."""
    skip_months = set(skip_months)
    out = []
    for y in years:
        if y in skip_years:
            continue
        for m in range(1, 13):
            if f"{y}-{m:02d}" in skip_months:
                continue
            out.append(f"{root.rstrip('/')}/{fleet}/{y}/{fleet}_tripdata_{y}-{m:02d}.parquet")
    return out


def scan_parquet(spark, paths, schema=None):
    """Query Parquet files in place (any Hadoop URI)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def _month_key(path):
    return tuple(path.split("/")[-3:])


def scan_months(spark, root, fleet, years, skip_years=(), skip_months=(), target_schema=None):
    """Read the chosen monthly files of one fleet; months without a file are skipped.

    With ``target_schema`` the files are read drift-safe (see ``scan_drifting``).
    """
    wanted = month_paths(root, fleet, years, skip_years, skip_months)
    # Spark may spell the root another way, so files are matched by fleet, year and name.
    listed = list_files(spark, f"{root.rstrip('/')}/{fleet}").select("path").collect()
    present = {_month_key(row.path): row.path for row in listed}
    paths = [present[_month_key(p)] for p in wanted if _month_key(p) in present]
    if not paths:
        return None
    if target_schema is not None:
        return scan_drifting(spark, paths, target_schema)
    return scan_parquet(spark, paths)


def file_month(path_col):
    """(year, month) integers parsed from a monthly file name; null when it has none."""
    return (
        F.regexp_extract(path_col, FILE_MONTH_PATTERN, 1).try_cast("int"),
        F.regexp_extract(path_col, FILE_MONTH_PATTERN, 2).try_cast("int"),
    )


def select_file_months(df, years, skip_years=(), skip_months=(), path_col="source_file", fleets=("yellow", "green")):
    """Keep rows of ``fleets`` whose file month lies in ``years`` and is not skipped.

    Selection is by file, not by pickup time, so rows that arrived late stay with
    their file. The wanted files are named one by one, which Spark pushes into the scan:
    row groups of other months are not read.
    """
    wanted = [path for fleet in fleets for path in month_paths("", fleet, years, skip_years, skip_months)]
    return df.filter(F.col(path_col).isin([path.lstrip("/") for path in wanted]))


def list_files(spark, root, pattern="*.parquet"):
    """Every file below ``root`` at any depth: path, size and modification time.

    Listing runs as a Spark job over the file system, not a driver-side walk.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
    )


def scan_recursive(spark, root, schema=None):
    """Read every Parquet file below a folder (or a single file) at any depth."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def partition_values(spark, root, column):
    """Values (bigint) of a partition column below ``root``, from folder names alone.

    No data is read; a folder that does not exist yet has none.
    """
    try:
        listing = list_files(spark, root)
    except AnalysisException:
        return []
    value = F.regexp_extract("path", rf"/{column}=(-?\d+)/", 1).try_cast("bigint")
    return sorted(r[0] for r in listing.select(value.alias("v")).where("v is not null").distinct().collect())


def file_schemas(spark, paths, store=None, at_once=16):
    """The schema of each Parquet file, as ``{path: StructType}``.

    Spark reads one footer per file, several files at a time. With ``store``, a folder for
    this purpose alone, each file's schema is kept there and read only once, however often
    the files are scanned; a monthly file is taken never to change after delivery.
    """
    paths, known = list(paths), {}
    if store is not None:
        try:
            kept = spark.read.schema("path string, layout string").parquet(store)
            wanted = spark.createDataFrame([(p,) for p in paths], "path string")
            known = {r.path: T.StructType.fromJson(json.loads(r.layout)) for r in kept.join(wanted, "path").collect()}
        except AnalysisException:  # nothing kept yet
            pass
    new = [p for p in dict.fromkeys(paths) if p not in known]
    read = dict(zip(new, run_all([lambda p=p: spark.read.parquet(p).schema for p in new], max_workers=at_once)))
    if store is not None and read:
        rows = [(p, schema.json()) for p, schema in read.items()]
        spark.createDataFrame(rows, "path string, layout string").coalesce(1).write.mode("append").parquet(store)
    return known | read


def group_by_file_schema(spark, paths, store=None):
    """Group paths by the names (ignoring case) and types of their columns."""
    paths, groups = list(paths), {}
    schemas = file_schemas(spark, paths, store)
    for path in paths:
        key = tuple((f.name.lower(), f.dataType.simpleString()) for f in schemas[path].fields)
        groups.setdefault(key, []).append(path)
    return list(groups.values())


def scan_drifting(spark, paths, target_schema, with_file=False, schema_store=None):
    """Read files whose column types drift into one table of ``target_schema``.

    Files are grouped by their own schema; each group is one scan, conformed (names
    matched ignoring case, types cast, absent columns null) and the groups unioned.
    ``mergeSchema`` cannot do this: it rejects long against double. ``schema_store`` is a
    folder in which to remember the files' schemas (see ``file_schemas``).
    """
    parts = []
    for group_paths in group_by_file_schema(spark, paths, schema_store):
        df = spark.read.parquet(*group_paths)
        if with_file:
            df = df.withColumn("_source_file", F.col("_metadata.file_path"))
        parts.append(conform(df, target_schema, keep=["_source_file"] if with_file else ()))
    return union_all(parts)
