"""Catalog table builders on small made-up frames."""

import uuid

import pytest
from pyspark.errors import AnalysisException

from tripkit.config import new_work_dir
from tripkit.schemas import ROUTE_SCHEMA
from tripkit.sinks import tables


@pytest.fixture
def db(spark):
    root = new_work_dir(spark, "sinks-test")
    name = f"sinks_{uuid.uuid4().hex[:8]}"
    tables.create_schema(spark, name, f"{root}/db")
    return name, root


def test_create_table_as_and_replace(spark, db):
    name, root = db
    df = spark.createDataFrame([(1, "a"), (1, "a")], "k bigint, v string")
    tables.create_table_as(df, f"{name}.t", path=f"{root}/t")
    assert spark.table(f"{name}.t").count() == 2  # repeats are kept
    with pytest.raises(AnalysisException):
        tables.create_table_as(df, f"{name}.t", path=f"{root}/t")
    tables.create_table_as(df.limit(1), f"{name}.t", replace=True, path=f"{root}/t")
    assert spark.table(f"{name}.t").count() == 1


def test_typed_table_keep_or_replace_and_positional_insert(spark, db):
    name, root = db
    table = f"{name}.routes"
    tables.create_typed_table(spark, table, ROUTE_SCHEMA, f"{root}/routes")
    tables.insert_select(spark.createDataFrame([("A", "B", 1.0, 2.0, 3)], ROUTE_SCHEMA), table)
    tables.create_typed_table(spark, table, ROUTE_SCHEMA, f"{root}/routes")  # kept
    assert spark.table(table).count() == 1
    tables.insert_values(spark, table, ["trips_cnt", "pickup_zone_name"], [(7, "C")])
    rows = sorted(spark.table(table).collect(), key=lambda r: r["trips_cnt"])
    assert tuple(rows[1]) == ("C", None, None, None, 7)
    tables.create_typed_table(spark, table, ROUTE_SCHEMA, f"{root}/routes2", replace=True)
    assert spark.table(table).count() == 0


def test_table_like_with_added_columns(spark, db):
    name, root = db
    tables.save_table(spark.createDataFrame([(1.5,)], "x double"), f"{name}.src", f"{root}/src")
    tables.create_table_like(spark, f"{name}.log", f"{name}.src", f"{root}/log")
    tables.add_columns(spark, f"{name}.log", [("action_name", "STRING"), ("x", "DOUBLE")])
    assert spark.table(f"{name}.log").dtypes == [("x", "double"), ("action_name", "string")]
    assert spark.table(f"{name}.log").count() == 0


def test_dated_folders_replace_only_their_date(spark):
    root = new_work_dir(spark, "dated-test")
    one = spark.createDataFrame([(1,)], "n int")
    two = spark.createDataFrame([(2,), (3,)], "n int")
    p1 = tables.write_dated_parquet(one, root, "r", "2024-01-01")
    tables.write_dated_parquet(two, root, "r", "2024-01-02")
    tables.write_dated_parquet(two, root, "r", "2024-01-01")
    assert spark.read.parquet(p1).count() == 2
    assert spark.read.parquet(f"{root}/r/2024-01-02").count() == 2
