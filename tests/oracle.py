"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import math
import os

import duckdb

TABLES = [
    "yellow_trips", "green_trips", "taxi_zones", "zone_csv_lines", "trip_history",
    "route_source", "route_target", "insert_requests", "load_log",
]


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, float(v))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    return (3, v)


def _key(row):
    return tuple((k[0], str(k[1])) for k in (_norm(v) for v in row))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-12)
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches(df, data_dir, sql):
    """Same column names, row count and bag of rows (floats to 1e-12 relative)."""
    expected, cols = duck(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted((tuple(r) for r in expected), key=_key)
    for a, e in zip(a_sorted, e_sorted):
        assert all(_close(x, y) for x, y in zip(a, e)), (a, e)
