"""Zone lookup CSV editions: lenient parsing, positional selection and typed loading."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.config import new_work_dir
from tripkit.schemas import ZONE_SCHEMA
from tripkit.sinks import tables
from tripkit.sources import zone_csv
from tripkit.sources.tables import read_table


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "zone_csv_lines")


def zone_csv_lenient(spark, data_dir) -> DataFrame:
    """Every edition parsed into four text fields per line."""
    return zone_csv.parse_lines(_lines(spark, data_dir))


def zone_csv_positional(spark, data_dir) -> DataFrame:
    """Fields one to four of the main lookup file, selected by position."""
    main = zone_csv.file_lines(_lines(spark, data_dir), zone_csv.MAIN_ZONE_FILE)
    return zone_csv.parse_lines(main, names=("c1", "c2", "c3", "c4")).drop("file_name")


def load_zone_csv(spark, data_dir) -> DataFrame:
    """Load the main lookup file into an empty typed table by position; return the table."""
    root = new_work_dir(spark, "load-zones")
    schema = f"zones_{uuid.uuid4().hex[:8]}"
    tables.create_schema(spark, schema, f"{root}/db")
    table = f"{schema}.taxi_zone_lookup"
    tables.create_typed_table(spark, table, ZONE_SCHEMA, f"{root}/taxi_zone_lookup")
    main = zone_csv.file_lines(_lines(spark, data_dir), zone_csv.MAIN_ZONE_FILE)
    parsed = zone_csv.parse_lines(main).drop("file_name", "line_no")
    tables.insert_select(parsed.withColumn("LocationID", F.trim("LocationID").cast("bigint")), table)
    return spark.table(table)


def zone_csv_inferred(spark, data_dir) -> DataFrame:
    """The main lookup file read with a header line and inferred column types."""
    path = f"{new_work_dir(spark, 'zone-csv')}/taxi_zone_lookup"
    main = zone_csv.file_lines(_lines(spark, data_dir), zone_csv.MAIN_ZONE_FILE)
    zone_csv.write_csv_file(main, path)
    return zone_csv.scan_csv_inferred(spark, path)
