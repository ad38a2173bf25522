"""Target schemas of the trip tables.

Column order matters: several tables are appended to by position, and the unified
table keeps the yellow fleet's order followed by the green-only columns.
"""

from pyspark.sql import types as T

_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_I = T.IntegerType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 23 columns of the declared yellow raw table; green rows use the same layout.
RAW_TRIP_FIELDS = [
    ("VendorID", _L),
    ("tpep_pickup_datetime", _TS),
    ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _D),
    ("trip_distance", _D),
    ("RatecodeID", _D),
    ("store_and_fwd_flag", _S),
    ("PULocationID", _L),
    ("DOLocationID", _L),
    ("payment_type", _L),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("congestion_surcharge", _D),
    ("airport_fee", _D),
    ("lpep_pickup_datetime", _TS),
    ("lpep_dropoff_datetime", _TS),
    ("ehail_fee", _D),
    ("trip_type", _D),
]
RAW_TRIP_SCHEMA = _struct(RAW_TRIP_FIELDS)

# The unified two-fleet table: the raw layout plus the fleet tag.
UNIFIED_TRIP_SCHEMA = _struct(RAW_TRIP_FIELDS + [("taxi_type", _S)])

# Time features added to unified trips.
FEATURE_FIELDS = [
    ("pickup_unix", _L),
    ("dropoff_unix", _L),
    ("duration_min", _D),
    ("pickup_hour", _I),
    ("pickup_day_of_week", _I),
]

# Yellow monthly files as delivered (the fee is spelt Airport_fee in later files).
YELLOW_FILE_SCHEMA = _struct(
    [(n, t) for n, t in RAW_TRIP_FIELDS[:18]] + [("Airport_fee", _D), ("source_file", _S)]
)

# Green monthly files as delivered, with their older, narrower types.
GREEN_FILE_SCHEMA = _struct([
    ("VendorID", _L),
    ("lpep_pickup_datetime", _TS),
    ("lpep_dropoff_datetime", _TS),
    ("store_and_fwd_flag", _S),
    ("RatecodeID", _D),
    ("PULocationID", _I),
    ("DOLocationID", _I),
    ("passenger_count", _D),
    ("trip_distance", _D),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("ehail_fee", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("payment_type", _D),
    ("trip_type", _D),
    ("congestion_surcharge", _D),
    ("source_file", _S),
])

# Green raw table: the green layout with ids, codes and passenger count as bigint.
GREEN_RAW_SCHEMA = _struct([
    (f.name, _L if f.name in ("PULocationID", "DOLocationID", "passenger_count", "payment_type") else f.dataType)
    for f in GREEN_FILE_SCHEMA.fields
    if f.name != "source_file"
])

# Green's conformed file layout keeps source_file.
GREEN_CONFORMED_SCHEMA = _struct(
    [(f.name, f.dataType) for f in GREEN_RAW_SCHEMA.fields] + [("source_file", _S)]
)

# Zone lookup as loaded.
ZONE_SCHEMA = _struct([
    ("LocationID", _L),
    ("Borough", _S),
    ("Zone", _S),
    ("service_zone", _S),
])

# Data columns of the enriched trip table kept in the change history; pickup and
# dropoff times are epoch microseconds there.
HISTORY_DATA_FIELDS = [
    ("VendorID", _L),
    ("tpep_pickup_datetime", _L),
    ("tpep_dropoff_datetime", _L),
    ("passenger_count", _D),
    ("trip_distance", _D),
    ("PULocationID", _L),
    ("DOLocationID", _L),
    ("payment_type", _L),
    ("fare_amount", _D),
    ("tip_amount", _D),
    ("total_amount", _D),
    ("pickup_zone_name", _S),
    ("dropoff_zone_name", _S),
]
HISTORY_DATA_COLUMNS = [n for n, _ in HISTORY_DATA_FIELDS]

# Bookkeeping columns of a history table.
VERSION, ROW_ID, ACTION = "_version", "_row_id", "_action"
INSERT, DELETE = "INSERT", "DELETE"

# Stored route aggregate.
ROUTE_SCHEMA = _struct([
    ("pickup_zone_name", _S),
    ("dropoff_zone_name", _S),
    ("avg_distance", _D),
    ("avg_fare_amount", _D),
    ("trips_cnt", _L),
])
ROUTE_COLUMNS = [f.name for f in ROUTE_SCHEMA.fields]

# A route table kept as a history table.
ROUTE_HISTORY_SCHEMA = _struct([(VERSION, _L), (ROW_ID, _S), (ACTION, _S)] + [(f.name, f.dataType) for f in ROUTE_SCHEMA.fields])


def field_names(schema):
    return [f.name for f in schema.fields]


# Layouts of the tables in a data folder; reading with them skips schema inference.
HISTORY_SCHEMA = _struct(
    [(VERSION, _L), (ROW_ID, _S), (ACTION, _S)] + HISTORY_DATA_FIELDS
)
ZONE_CSV_LINES_SCHEMA = _struct([("file_name", _S), ("line_no", _L), ("line", _S)])
INSERT_REQUESTS_SCHEMA = _struct([
    ("request_id", _L), ("pickup_zone_name", _S), ("dropoff_zone_name", _S), ("requested_at", _TS),
])
LOAD_LOG_SCHEMA = _struct([("source_file", _S), ("fleet", _S), ("loaded_at", _TS)])

TABLE_SCHEMAS = {
    "yellow_trips": YELLOW_FILE_SCHEMA,
    "green_trips": GREEN_FILE_SCHEMA,
    "taxi_zones": ZONE_SCHEMA,
    "zone_csv_lines": ZONE_CSV_LINES_SCHEMA,
    "trip_history": HISTORY_SCHEMA,
    "route_source": ROUTE_SCHEMA,
    "route_target": ROUTE_SCHEMA,
    "insert_requests": INSERT_REQUESTS_SCHEMA,
    "load_log": LOAD_LOG_SCHEMA,
}
