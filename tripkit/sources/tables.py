"""Named Parquet tables in a data folder (``<folder>/<name>.parquet``)."""

from tripkit.schemas import TABLE_SCHEMAS

TRIP_TABLES = ("yellow_trips", "green_trips")


def table_path(data_dir, name):
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark, data_dir, name, infer=False):
    """Read one table; Catalyst prunes columns and pushes filters into the scan.

    Known tables are read with their declared layout, which skips the schema
    inference job; ``infer=True`` (or an unknown name) takes the files' own schema.
    """
    declared = None if infer else TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(declared) if declared is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark, data_dir, *names):
    return tuple(read_table(spark, data_dir, n) for n in names)
