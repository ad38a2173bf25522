"""Monthly trip files: month selection, inventory against the load log, out-of-month rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.operators.quality import profile_columns
from tripkit.schemas import GREEN_FILE_SCHEMA, YELLOW_FILE_SCHEMA, field_names
from tripkit.sources.files import file_month, select_file_months
from tripkit.sources.tables import read_table


def scan_selected_months(spark, data_dir, years=range(2020, 2024), skip_years=(2021,),
                         skip_months=("2020-02", "2023-10", "2023-11", "2023-12")) -> DataFrame:
    """Yellow rows whose file month is in the year range and not skipped."""
    trips = read_table(spark, data_dir, "yellow_trips")
    return select_file_months(trips, years, skip_years, skip_months, fleets=("yellow",))


SCAN_SELECTED_MONTHS_SQL = """
SELECT * FROM yellow_trips
WHERE CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})\\.parquet$', 1) AS INTEGER) BETWEEN 2020 AND 2023
  AND CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})\\.parquet$', 1) AS INTEGER) <> 2021
  AND regexp_extract(source_file, '(\\d{4}-\\d{2})\\.parquet$', 1) NOT IN ('2020-02', '2023-10', '2023-11', '2023-12')"""


def _file_rows(spark, data_dir):
    yellow = read_table(spark, data_dir, "yellow_trips").select(
        "source_file", F.lit("yellow").alias("fleet"), F.col("tpep_pickup_datetime").alias("pickup"))
    green = read_table(spark, data_dir, "green_trips").select(
        "source_file", F.lit("green").alias("fleet"), F.col("lpep_pickup_datetime").alias("pickup"))
    return yellow.unionByName(green)


def source_file_inventory(spark, data_dir) -> DataFrame:
    """Every delivered trip file: fleet, month, rows, pickup range, and whether loaded."""
    per_file = _file_rows(spark, data_dir).groupBy("source_file", "fleet").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("pickup").alias("min_pickup"), F.max("pickup").alias("max_pickup"))
    logged = read_table(spark, data_dir, "load_log").select(F.col("source_file").alias("_logged")).dropDuplicates()
    year, month = file_month(F.col("source_file"))
    return per_file.join(logged, per_file["source_file"] == logged["_logged"], "left").select(
        "source_file", "fleet", year.alias("file_year"), month.alias("file_month"), "row_count",
        "min_pickup", "max_pickup", F.col("_logged").isNotNull().alias("loaded"))


_FILE_ROWS_SQL = """
SELECT source_file, 'yellow' AS fleet, tpep_pickup_datetime AS pickup FROM yellow_trips
UNION ALL SELECT source_file, 'green', lpep_pickup_datetime FROM green_trips"""

SOURCE_FILE_INVENTORY_SQL = f"""
SELECT f.source_file, fleet,
       CAST(regexp_extract(f.source_file, '(\\d{{4}})-(\\d{{2}})\\.parquet$', 1) AS INTEGER) AS file_year,
       CAST(regexp_extract(f.source_file, '(\\d{{4}})-(\\d{{2}})\\.parquet$', 2) AS INTEGER) AS file_month,
       COUNT(*) AS row_count, MIN(pickup) AS min_pickup, MAX(pickup) AS max_pickup,
       bool_or(l.source_file IS NOT NULL) AS loaded
FROM ({_FILE_ROWS_SQL}) f LEFT JOIN (SELECT DISTINCT source_file FROM load_log) l ON f.source_file = l.source_file
GROUP BY f.source_file, fleet"""


def out_of_month_rows(spark, data_dir) -> DataFrame:
    """Per monthly file: rows, and rows picked up before or after the file's month."""
    rows = _file_rows(spark, data_dir)
    year, month = file_month(F.col("source_file"))
    start = F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    rows = rows.withColumn("_start", start)
    rows = rows.withColumn("_end", F.col("_start") + F.expr("INTERVAL 1 MONTH"))
    return rows.groupBy("source_file", "fleet").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("pickup") < F.col("_start")).alias("before_rows"),
        F.count_if(F.col("pickup") >= F.col("_end")).alias("after_rows"),
    )


OUT_OF_MONTH_ROWS_SQL = f"""
WITH f AS (
  SELECT *, make_timestamp(CAST(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})\\.parquet$', 1) AS BIGINT),
                           CAST(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})\\.parquet$', 2) AS BIGINT),
                           1, 0, 0, 0) AS m_start
  FROM ({_FILE_ROWS_SQL}))
SELECT source_file, fleet, COUNT(*) AS total_rows,
       CAST(COALESCE(COUNT_IF(pickup < m_start), 0) AS BIGINT) AS before_rows,
       CAST(COALESCE(COUNT_IF(pickup >= m_start + INTERVAL 1 MONTH), 0) AS BIGINT) AS after_rows
FROM f GROUP BY source_file, fleet"""


_FLEET_COLUMNS = {
    "yellow": [name for name in field_names(YELLOW_FILE_SCHEMA) if name != "source_file"],
    "green": [name for name in field_names(GREEN_FILE_SCHEMA) if name != "source_file"],
}


def trip_file_profile(spark, data_dir) -> DataFrame:
    """Every column of every monthly file: how far it is filled, and its values' number and range."""
    yellow, green = (
        profile_columns(read_table(spark, data_dir, f"{fleet}_trips"), ["source_file"], columns)
        .select(F.lit(fleet).alias("fleet"), "*")
        for fleet, columns in _FLEET_COLUMNS.items())
    return yellow.unionByName(green)


def _profile_sql(fleet, column):
    value = f'"{column}"'
    numeric = not column.endswith(("datetime", "flag"))
    low, high = (f"CAST({f}({value}) AS DOUBLE)" if numeric else "CAST(NULL AS DOUBLE)" for f in ("MIN", "MAX"))
    return f"""
SELECT '{fleet}' AS fleet, source_file, '{column}' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) - COUNT({value}) AS null_rows, COUNT(DISTINCT {value}) AS distinct_values,
       {low} AS min_number, {high} AS max_number
FROM {fleet}_trips GROUP BY source_file"""


TRIP_FILE_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(fleet, column) for fleet, columns in _FLEET_COLUMNS.items() for column in columns)
