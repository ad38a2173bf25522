"""Reference SQL (DuckDB dialect) for the trip queries, used by the test suite.

The building blocks below are plain SQL text that each query's statement extends.
Averages and money sums are computed exactly in cents, as the library does.
"""

# Both fleets unified into 24 columns; green ids and codes become bigint.
UNIFIED_TRIPS_CTE = """
unified AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
         mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
         Airport_fee AS airport_fee,
         CAST(NULL AS TIMESTAMP) AS lpep_pickup_datetime, CAST(NULL AS TIMESTAMP) AS lpep_dropoff_datetime,
         CAST(NULL AS DOUBLE) AS ehail_fee, CAST(NULL AS DOUBLE) AS trip_type, 'yellow' AS taxi_type
  FROM yellow_trips
  UNION ALL
  SELECT VendorID, CAST(NULL AS TIMESTAMP), CAST(NULL AS TIMESTAMP), passenger_count, trip_distance,
         RatecodeID, store_and_fwd_flag, CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT),
         CAST(trunc(payment_type) AS BIGINT), fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, CAST(NULL AS DOUBLE),
         lpep_pickup_datetime, lpep_dropoff_datetime, ehail_fee, trip_type, 'green'
  FROM green_trips
)"""


def _floor_seconds(ts):
    us = f"epoch_us({ts})"
    return f"CAST(({us} - (({us} % 1000000) + 1000000) % 1000000) // 1000000 AS BIGINT)"


# Time features from the yellow time columns.
FEATURES_CTE = UNIFIED_TRIPS_CTE + f""",
features AS (
  SELECT *,
         {_floor_seconds('tpep_pickup_datetime')} AS pickup_unix,
         {_floor_seconds('tpep_dropoff_datetime')} AS dropoff_unix,
         ({_floor_seconds('tpep_dropoff_datetime')} - {_floor_seconds('tpep_pickup_datetime')}) / 60 AS duration_min,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week
  FROM unified
)"""

# Time features from whichever fleet's time column is present.
UNIFIED_TIME_FEATURES_CTE = UNIFIED_TRIPS_CTE + f""",
features AS (
  SELECT *,
         {_floor_seconds('coalesce(tpep_pickup_datetime, lpep_pickup_datetime)')} AS pickup_unix,
         {_floor_seconds('coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime)')} AS dropoff_unix,
         ({_floor_seconds('coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime)')}
           - {_floor_seconds('coalesce(tpep_pickup_datetime, lpep_pickup_datetime)')}) / 60 AS duration_min,
         CAST(hour(coalesce(tpep_pickup_datetime, lpep_pickup_datetime)) AS INTEGER) AS pickup_hour,
         CAST(dayofweek(coalesce(tpep_pickup_datetime, lpep_pickup_datetime)) + 1 AS INTEGER) AS pickup_day_of_week
  FROM unified
)"""

FEATURE_COLUMNS = "pickup_unix, dropoff_unix, duration_min, pickup_hour, pickup_day_of_week"

UNIFIED_COLUMNS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, "
    "lpep_pickup_datetime, lpep_dropoff_datetime, ehail_fee, trip_type, taxi_type"
)


def exact_avg(c):
    return f"CAST(SUM(CAST({c} AS DECIMAL(18,2))) AS DOUBLE) / COUNT({c})"


def exact_total(c):
    return f"CAST(SUM(CAST({c} AS DECIMAL(18,2))) AS DOUBLE)"


def share(part, total):
    return f"CAST({part} AS DOUBLE) / {total} * 100"


ZONE_SUMMARY_SELECT = f"""
SELECT z.Zone AS pickup_zone, COUNT(*) AS total_trips,
       {exact_avg('t.trip_distance')} AS avg_trip_distance,
       {exact_avg('t.total_amount')} AS avg_total_amount,
       {exact_avg('t.tip_amount')} AS avg_tip_amount,
       MAX(t.trip_distance) AS max_trip_distance,
       MIN(t.tip_amount) AS min_tip_amount,
       {share("COALESCE(COUNT_IF(t.taxi_type = 'yellow'), 0)", 'COUNT(*)')} AS yellow_share,
       {share("COALESCE(COUNT_IF(t.taxi_type = 'green'), 0)", 'COUNT(*)')} AS green_share
"""

WEEKDAY_NAME_CASE = """CASE pickup_day_of_week WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday'
  WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' WHEN 7 THEN 'Saturday' ELSE 'NA' END"""
