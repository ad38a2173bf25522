"""File readers on files the tests write: schema drift, month selection, listings, CSV."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tripkit import schemas
from tripkit.config import new_work_dir
from tripkit.operators.conform import align_columns, pad_columns
from tripkit.plans.files import scan_selected_months
from tripkit.sources import files, zone_csv
from tripkit.sources.files import list_files, month_paths, scan_drifting, scan_months, scan_recursive


def _write(path, table):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


def _drift_files(root):
    """Three monthly files: passengers as int, long and double; the fee spelt two ways or absent."""
    t = pa.timestamp("us")
    ts = [dt.datetime(2021, 1, 1, 8, 0)]
    a = pa.table({"VendorID": pa.array([1], pa.int64()), "tpep_pickup_datetime": pa.array(ts, t),
                  "passenger_count": pa.array([1], pa.int32()), "airport_fee": pa.array([1.25])})
    b = pa.table({"VendorID": pa.array([2], pa.int64()), "tpep_pickup_datetime": pa.array(ts, t),
                  "passenger_count": pa.array([2], pa.int64()), "Airport_fee": pa.array([0.0])})
    c = pa.table({"VendorID": pa.array([3], pa.int64()), "tpep_pickup_datetime": pa.array(ts, t),
                  "passenger_count": pa.array([3.0])})
    paths = [f"{root}/yellow/2021/yellow_tripdata_2021-01.parquet",
             f"{root}/yellow/2021/yellow_tripdata_2021-02.parquet",
             f"{root}/yellow/2022/yellow_tripdata_2022-05.parquet"]
    for p, tbl in zip(paths, [a, b, c]):
        _write(p, tbl)
    return paths


def test_scan_drifting_reconciles_types_and_names(spark):
    root = new_work_dir(spark, "drift-test")
    paths = _drift_files(root)
    out = scan_drifting(spark, paths, schemas.RAW_TRIP_SCHEMA, with_file=True)
    assert dict(out.dtypes)["passenger_count"] == "double"
    rows = {r["VendorID"]: r for r in out.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert [rows[i]["passenger_count"] for i in (1, 2, 3)] == [1.0, 2.0, 3.0]
    assert [rows[i]["airport_fee"] for i in (1, 2, 3)] == [1.25, 0.0, None]
    assert rows[3]["_source_file"].endswith("yellow_tripdata_2022-05.parquet")
    assert out.columns[:23] == [f.name for f in schemas.RAW_TRIP_SCHEMA.fields]


def test_month_selection_and_discovery(spark):
    root = new_work_dir(spark, "months-test")
    _drift_files(root)
    wanted = month_paths(root, "yellow", range(2021, 2023), skip_months=["2021-02"])
    assert f"{root}/yellow/2021/yellow_tripdata_2021-01.parquet" in wanted
    assert not any(p.endswith("2021-02.parquet") for p in wanted)
    picked = scan_months(spark, root, "yellow", range(2021, 2023), skip_months=["2021-02"],
                         target_schema=schemas.RAW_TRIP_SCHEMA)
    assert sorted((r["VendorID"], r["passenger_count"]) for r in picked.collect()) == [(1, 1.0), (3, 3.0)]
    listing = list_files(spark, root).collect()
    assert len(listing) == 3 and all(r["size"] > 0 for r in listing)
    assert scan_recursive(spark, f"{root}/yellow", schema=None).count() >= 2


def test_select_file_months_by_name(spark):
    df = spark.createDataFrame(
        [("yellow/2020/yellow_tripdata_2020-01.parquet",), ("yellow/2020/yellow_tripdata_2020-02.parquet",),
         ("yellow/2021/yellow_tripdata_2021-03.parquet",), ("yellow/2023/yellow_tripdata_2023-11.parquet",),
         ("yellow/2019/yellow_tripdata_2019-12.parquet",), ("notes/readme.txt",), (None,)],
        "source_file string",
    )
    out = files.select_file_months(df, range(2020, 2024), skip_years=(2021,), skip_months=("2020-02", "2023-11"))
    assert [r[0] for r in out.collect()] == ["yellow/2020/yellow_tripdata_2020-01.parquet"]


def test_pad_and_align(spark):
    a = spark.createDataFrame([(1, 2.0)], "b bigint, A double")
    b = spark.createDataFrame([("x",)], "c string")
    padded = pad_columns(a, {"a": "double", "d": "string"})
    assert padded.columns == ["b", "A", "d"]
    x, y = align_columns([a, b])
    assert x.columns == y.columns == ["A", "b", "c"]
    assert y.collect()[0]["c"] == "x" and y.collect()[0]["A"] is None


def test_lenient_csv_file(spark):
    root = new_work_dir(spark, "csv-test")
    path = f"{root}/zones.csv"
    with open(path, "w") as fh:
        fh.write('id,a,b,c\n1, A ,"x, y",k\n2,B\n3,C,z,k,extra\n4,,"",N/A\n')
    schema = "id string, a string, b string, c string"
    got = [tuple(r) for r in zone_csv.scan_csv_lenient(spark, path, schema).orderBy("id").collect()]
    assert got == [("1", "A", "x, y", "k"), ("2", "B", None, None), ("3", "C", "z", "k"), ("4", None, None, "N/A")]
    inferred = zone_csv.scan_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["id"] == "int"


def test_positional_csv_and_typed_load(spark):
    import uuid

    from tripkit.sinks import tables

    root = new_work_dir(spark, "csv-load-test")
    path = f"{root}/zones.csv"
    with open(path, "w") as fh:
        fh.write('LocationID,Borough,Zone,service_zone\n 1 ,North,"Pier 9, Lower",Core\n2,South\n3,East,Flats,Outer,x\n')
    pos = [tuple(r) for r in zone_csv.scan_csv_positional(spark, path).orderBy("c1").collect()]
    assert pos == [("1", "North", "Pier 9, Lower", "Core"), ("2", "South", None, None), ("3", "East", "Flats", "Outer")]
    db = f"csv_{uuid.uuid4().hex[:8]}"
    tables.create_schema(spark, db, f"{root}/db")
    tables.create_typed_table(spark, f"{db}.zones", schemas.ZONE_SCHEMA, f"{root}/zones_table")
    zone_csv.load_csv(spark, f"{db}.zones", path)
    got = sorted(tuple(r) for r in spark.table(f"{db}.zones").collect())
    assert got == [(1, "North", "Pier 9, Lower", "Core"), (2, "South", None, None), (3, "East", "Flats", "Outer")]


def test_files_grouped_by_schema(spark):
    root = new_work_dir(spark, "footer-test")
    paths = _drift_files(root)
    uris = [f"file:{p}" for p in paths[:1]] + paths[1:]
    assert sorted(map(len, files.group_by_file_schema(spark, uris))) == [1, 1, 1]
    assert files.group_by_file_schema(spark, [paths[0], paths[0]]) == [[paths[0], paths[0]]]


def test_many_files_are_scanned_as_few_are(spark):
    root = new_work_dir(spark, "many-test")
    months = month_paths(root, "yellow", range(2018, 2024))[:65]
    for n, path in enumerate(months):  # passengers change their type half way
        _write(path, pa.table({"passenger_count": pa.array([n], pa.int64() if n < 33 else pa.float64())}))

    def scans(paths, **options):
        out = scan_drifting(spark, paths, schemas.RAW_TRIP_SCHEMA, **options)
        return out, out._jdf.queryExecution().executedPlan().toString().count("FileScan")

    few, many = scans(months[32:35]), scans(months)
    assert few[1] == many[1] == 2 and many[0].count() == 65


def test_schemas_are_read_once_with_a_store(spark):
    root = new_work_dir(spark, "store-test")
    paths = _drift_files(root)
    first = files.file_schemas(spark, paths[:2], store=f"{root}/schemas")
    os.remove(paths[0])  # a second look at this file would fail
    again = files.file_schemas(spark, paths, store=f"{root}/schemas")
    assert {p: again[p] for p in paths[:2]} == first and len(again) == 3
    with pytest.raises(AnalysisException):
        files.file_schemas(spark, paths[:1])


def test_wanted_months_are_pushed_into_the_scan(spark, sf_small):
    plan = scan_selected_months(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):]
    assert "In(source_file, [yellow/2020/yellow_tripdata_2020-01.parquet" in pushed
