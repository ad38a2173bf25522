"""Reconcile drifting trip schemas and combine the fleets.

Every conform step is a single ``select``: names matched ignoring case, values cast to
the target type, absent columns padded with typed nulls. Catalyst collapses these
projections into the scan, so conforming costs nothing beyond reading.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit import schemas


def _by_lower_name(df):
    out = {}
    for c in df.columns:
        out.setdefault(c.lower(), c)
    return out


def conform(df: DataFrame, schema, keep=()) -> DataFrame:
    """Project ``df`` onto ``schema`` (plus the ``keep`` columns, unchanged)."""
    names = _by_lower_name(df)
    cols = []
    for f in schema.fields:
        src = names.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[src].dataType == f.dataType:
            cols.append(F.col(f"`{src}`").alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
    cols.extend(F.col(f"`{k}`") for k in keep)
    return df.select(*cols)


def cast_columns(df: DataFrame, types: dict) -> DataFrame:
    """Cast the named columns, keeping every column in place."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def pad_columns(df: DataFrame, fields: dict) -> DataFrame:
    """Add typed null columns that are absent (ignoring case); never overwrite one."""
    present = {c.lower() for c in df.columns}
    return df.withColumns({n: F.lit(None).cast(t) for n, t in fields.items() if n.lower() not in present})


def align_columns(dfs):
    """Pad every frame to the sorted union of all column names and order them alike."""
    types = {}
    for df in dfs:
        for f in df.schema.fields:
            types.setdefault(f.name.lower(), (f.name, f.dataType))
    order = sorted(types.values(), key=lambda nt: nt[0])
    out = []
    for df in dfs:
        names = _by_lower_name(df)
        out.append(df.select(*[
            F.col(f"`{names[n.lower()]}`").alias(n) if n.lower() in names else F.lit(None).cast(t).alias(n)
            for n, t in order
        ]))
    return out


def tag_source(df: DataFrame, value: str, name: str = "taxi_type") -> DataFrame:
    return df.withColumn(name, F.lit(value))


def union_all(dfs) -> DataFrame:
    """Union keeping duplicates, matching columns by name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def conform_green(green: DataFrame) -> DataFrame:
    """Green files in stored order with ids, codes and passengers as bigint."""
    return conform(green, schemas.GREEN_CONFORMED_SCHEMA)


def unify_fleets(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """The 24-column two-fleet table: each fleet keeps its own time columns."""
    raw = schemas.RAW_TRIP_SCHEMA
    return union_all([
        tag_source(conform(yellow, raw), "yellow"),
        tag_source(conform(green, raw), "green"),
    ])


def combine_raw_fleets(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Both fleets in the 23-column raw layout, without fleet tag or zone names."""
    raw = schemas.RAW_TRIP_SCHEMA
    return conform(yellow, raw).unionByName(conform(green, raw))
