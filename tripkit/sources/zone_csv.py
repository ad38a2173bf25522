"""Zone lookup CSV files given as lines of text.

Each physical line is parsed on its own with Spark's CSV parser (``from_csv``), so
parsing is fully parallel and stays in the JVM: commas split fields outside double
quotes, quotes are removed with the text inside kept exactly, spaces outside quotes
are trimmed, an empty field or ``""`` is null, short rows are padded with nulls and
fields past the last wanted one are dropped. Line 1 of a file is its header; empty
lines are skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LENIENT_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
}

ZONE_FIELDS = ("LocationID", "Borough", "Zone", "service_zone")
MAIN_ZONE_FILE = "zones/taxi_zone_lookup.csv"


def parse_lines(lines: DataFrame, names=ZONE_FIELDS, header_lines=1) -> DataFrame:
    """``file_name, line_no`` plus one text column per field, a row for each line.

    A field never spans lines, so a stray quote costs no other line its row.
    """
    schema = ", ".join(f"`{n}` STRING" for n in names)
    body = lines.filter((F.col("line_no") > header_lines) & (F.trim(F.col("line")) != ""))
    parsed = body.select("file_name", "line_no", F.from_csv(F.col("line"), schema, LENIENT_OPTIONS).alias("_r"))
    return parsed.select("file_name", "line_no", *[F.col(f"_r.`{n}`").alias(n) for n in names])


def file_lines(lines: DataFrame, file_name) -> DataFrame:
    return lines.filter(F.col("file_name") == file_name)


def write_csv_file(lines: DataFrame, path) -> str:
    """Materialize one file's lines, in line order, as a text file under ``path``."""
    lines.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(path)
    return path


def scan_csv_inferred(spark, path) -> DataFrame:
    """Read CSV with a header line and column types inferred from the text."""
    return spark.read.csv(path, header=True, inferSchema=True)


def scan_csv_lenient(spark, path, schema) -> DataFrame:
    """Read CSV files leniently into a declared schema (one header line skipped)."""
    return spark.read.schema(schema).options(header="true", **LENIENT_OPTIONS).csv(path)


def scan_csv_positional(spark, path, n_fields=4):
    """The first ``n_fields`` fields of each CSV line as text columns ``c1`` ... ``cn``.

    The header line is skipped; short rows are padded with nulls and extra fields are
    dropped.
    """
    schema = ", ".join(f"c{i} STRING" for i in range(1, n_fields + 1))
    return scan_csv_lenient(spark, path, schema)


def load_csv(spark, table, path):
    """Append a CSV file to a typed table by position (text cast to the column types)."""
    target = spark.table(table).schema
    text = scan_csv_positional(spark, path, len(target.fields))
    typed = text.select(*[
        (F.col(f"c{i}") if isinstance(f.dataType, T.StringType) else F.trim(F.col(f"c{i}")).cast(f.dataType)).alias(f.name)
        for i, f in enumerate(target.fields, start=1)
    ])
    typed.write.insertInto(table)
