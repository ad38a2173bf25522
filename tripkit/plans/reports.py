"""Trip tables and summaries over both fleets.

Each function reads the raw tables from ``data_dir`` and returns the result as a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over tables
registered under their names; the test suite checks the two against each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit import schemas
from tripkit.config import new_work_dir
from tripkit.functions import trip_category as trip_category_col
from tripkit.operators import aggregates as agg
from tripkit.operators import filters
from tripkit.operators.conform import combine_raw_fleets, conform, conform_green, unify_fleets
from tripkit.operators.demand import daily_demand, forecast_demand
from tripkit.operators.enrich import (
    PICKUP_DROPOFF,
    PICKUP_DROPOFF_NAMES,
    ZoneLookup,
    add_time_features,
    either_fleet_time,
)
from tripkit.operators.fares import FARE_SCHEMA, expect_fares, usual_fares
from tripkit.operators.usage import peak_usage
from tripkit.plans.trip_sql import (
    FEATURE_COLUMNS,
    FEATURES_CTE,
    UNIFIED_COLUMNS,
    UNIFIED_TIME_FEATURES_CTE,
    UNIFIED_TRIPS_CTE,
    WEEKDAY_NAME_CASE,
    ZONE_SUMMARY_SELECT,
    exact_avg,
    exact_total,
    share,
)
from tripkit.sources.files import file_month
from tripkit.sources.tables import read_table

PICKUP = ("PULocationID", "pickup_zone")


def load_unified(spark, data_dir) -> DataFrame:
    yellow = read_table(spark, data_dir, "yellow_trips")
    green = read_table(spark, data_dir, "green_trips")
    return unify_fleets(yellow, green)


def load_zones(spark, data_dir) -> ZoneLookup:
    return ZoneLookup(read_table(spark, data_dir, "taxi_zones"))


def unified_with_pickup_zone(spark, data_dir) -> DataFrame:
    return load_zones(spark, data_dir).attach(load_unified(spark, data_dir), *PICKUP)


# ---------------------------------------------------------------- trip tables

def unified_trips(spark, data_dir) -> DataFrame:
    """Both fleets reconciled into one tagged 24-column table, every row kept."""
    return load_unified(spark, data_dir)


UNIFIED_TRIPS_SQL = f"WITH {UNIFIED_TRIPS_CTE} SELECT * FROM unified"


def conform_green_files(spark, data_dir) -> DataFrame:
    """Green rows with ids, codes and passenger count cast to bigint (fractions dropped)."""
    return conform_green(read_table(spark, data_dir, "green_trips"))


CONFORM_GREEN_FILES_SQL = """
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID,
       CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
       CAST(trunc(passenger_count) AS BIGINT) AS passenger_count, trip_distance, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
       CAST(trunc(payment_type) AS BIGINT) AS payment_type, trip_type, congestion_surcharge, source_file
FROM green_trips"""


def trip_features(spark, data_dir) -> DataFrame:
    """Unified trips plus epoch seconds, duration, pickup hour and weekday (yellow times)."""
    return add_time_features(load_unified(spark, data_dir))


TRIP_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"


def enriched_trips(spark, data_dir) -> DataFrame:
    """The 31-column trip table: unified trips, time features, pickup and dropoff zones."""
    trips = add_time_features(load_unified(spark, data_dir))
    return load_zones(spark, data_dir).attach_roles(trips, PICKUP_DROPOFF)


ENRICHED_TRIPS_SQL = f"""
WITH {FEATURES_CTE}
SELECT f.*, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone
FROM features f
LEFT JOIN taxi_zones pz ON f.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON f.DOLocationID = dz.LocationID"""


def enriched_green(spark, data_dir) -> DataFrame:
    """Green raw table (bigint ids and codes) with pickup and dropoff zone names."""
    green = conform(read_table(spark, data_dir, "green_trips"), schemas.GREEN_RAW_SCHEMA)
    return load_zones(spark, data_dir).attach_roles(green, PICKUP_DROPOFF_NAMES)


ENRICHED_GREEN_SQL = """
SELECT g.VendorID, g.lpep_pickup_datetime, g.lpep_dropoff_datetime, g.store_and_fwd_flag, g.RatecodeID,
       CAST(g.PULocationID AS BIGINT) AS PULocationID, CAST(g.DOLocationID AS BIGINT) AS DOLocationID,
       CAST(trunc(g.passenger_count) AS BIGINT) AS passenger_count, g.trip_distance, g.fare_amount, g.extra,
       g.mta_tax, g.tip_amount, g.tolls_amount, g.ehail_fee, g.improvement_surcharge, g.total_amount,
       CAST(trunc(g.payment_type) AS BIGINT) AS payment_type, g.trip_type, g.congestion_surcharge,
       pz.Zone AS pickup_zone_name, dz.Zone AS dropoff_zone_name
FROM green_trips g
LEFT JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID"""


def enriched_yellow(spark, data_dir) -> DataFrame:
    """Yellow rows in the 23-column raw layout with pickup and dropoff zone names."""
    yellow = conform(read_table(spark, data_dir, "yellow_trips"), schemas.RAW_TRIP_SCHEMA)
    return load_zones(spark, data_dir).attach_roles(yellow, PICKUP_DROPOFF_NAMES)


_YELLOW_RAW_SELECT = """
SELECT y.VendorID, y.tpep_pickup_datetime, y.tpep_dropoff_datetime, y.passenger_count, y.trip_distance,
       y.RatecodeID, y.store_and_fwd_flag, y.PULocationID, y.DOLocationID, y.payment_type, y.fare_amount,
       y.extra, y.mta_tax, y.tip_amount, y.tolls_amount, y.improvement_surcharge, y.total_amount,
       y.congestion_surcharge, y.Airport_fee AS airport_fee,
       CAST(NULL AS TIMESTAMP) AS lpep_pickup_datetime, CAST(NULL AS TIMESTAMP) AS lpep_dropoff_datetime,
       CAST(NULL AS DOUBLE) AS ehail_fee, CAST(NULL AS DOUBLE) AS trip_type,
       pz.Zone AS pickup_zone_name, dz.Zone AS dropoff_zone_name
FROM yellow_trips y
LEFT JOIN taxi_zones pz ON y.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON y.DOLocationID = dz.LocationID"""

ENRICHED_YELLOW_SQL = _YELLOW_RAW_SELECT


def all_trips(spark, data_dir) -> DataFrame:
    """Both fleets in the 23-column raw layout; no zone names, no fleet tag."""
    return combine_raw_fleets(read_table(spark, data_dir, "yellow_trips"), read_table(spark, data_dir, "green_trips"))


ALL_TRIPS_SQL = f"WITH {UNIFIED_TRIPS_CTE} SELECT * EXCLUDE (taxi_type) FROM unified"


def trip_category(spark, data_dir) -> DataFrame:
    """Green trips as stored, labelled Short, Medium or Long by distance."""
    green = read_table(spark, data_dir, "green_trips")
    return green.withColumn("trip_category", trip_category_col("trip_distance"))


TRIP_CATEGORY_SQL = """
SELECT *, CASE WHEN trip_distance < 2 THEN 'Short' WHEN trip_distance <= 10 THEN 'Medium'
               WHEN trip_distance > 10 THEN 'Long' END AS trip_category
FROM green_trips"""


# ---------------------------------------------------------------- filters

def plausible_trips(spark, data_dir) -> DataFrame:
    """Trips with features whose distance, fare and duration are all plausible."""
    return filters.filter_plausible_trips(add_time_features(load_unified(spark, data_dir)))


PLAUSIBLE_TRIPS_SQL = f"""
WITH {FEATURES_CTE}
SELECT * FROM features WHERE trip_distance > 0.1 AND fare_amount > 2 AND duration_min > 1"""


def plausible_trips_unified_times(spark, data_dir) -> DataFrame:
    """As plausible_trips, with times taken from whichever fleet column is present."""
    trips = add_time_features(load_unified(spark, data_dir), either_fleet_time("pickup"), either_fleet_time("dropoff"))
    return filters.filter_plausible_trips(trips)


PLAUSIBLE_TRIPS_UNIFIED_TIMES_SQL = f"""
WITH {UNIFIED_TIME_FEATURES_CTE}
SELECT * FROM features WHERE trip_distance > 0.1 AND fare_amount > 2 AND duration_min > 1"""


def valid_green_trips(spark, data_dir) -> DataFrame:
    """Green trips with positive distance and amount and one to six passengers."""
    return filters.filter_valid_trips(read_table(spark, data_dir, "green_trips"))


VALID_GREEN_TRIPS_SQL = """
SELECT * FROM green_trips
WHERE trip_distance > 0 AND total_amount > 0 AND passenger_count BETWEEN 1 AND 6"""


def trips_in_zone(spark, data_dir, zone="Heron Hill East") -> DataFrame:
    """Enriched green trips starting in one zone (exact name)."""
    return filters.filter_equals(enriched_green(spark, data_dir), {"pickup_zone_name": zone})


TRIPS_IN_ZONE_SQL = f"SELECT * FROM ({ENRICHED_GREEN_SQL}) WHERE pickup_zone_name = 'Heron Hill East'"


def unmatched_zone_trips(spark, data_dir) -> DataFrame:
    """Enriched yellow trips whose pickup location has no zone name."""
    return filters.filter_unmatched(enriched_yellow(spark, data_dir), "pickup_zone_name")


UNMATCHED_ZONE_TRIPS_SQL = f"SELECT * FROM ({ENRICHED_YELLOW_SQL}) WHERE pickup_zone_name IS NULL"


def sample_trips(spark, data_dir, n=100) -> DataFrame:
    """Any ``n`` yellow trip rows for inspection."""
    return read_table(spark, data_dir, "yellow_trips").limit(n)


# ---------------------------------------------------------------- summaries

def zone_summary(spark, data_dir) -> DataFrame:
    """Per pickup zone: count, means, extremes and fleet shares over all trips."""
    return agg.zone_summary(unified_with_pickup_zone(spark, data_dir))


_PICKUP_JOIN = "FROM unified t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID"

ZONE_SUMMARY_SQL = f"WITH {UNIFIED_TRIPS_CTE} {ZONE_SUMMARY_SELECT} {_PICKUP_JOIN} GROUP BY z.Zone"


def zone_summary_clean(spark, data_dir) -> DataFrame:
    """The zone summary over plausible trips only."""
    trips = filters.filter_plausible_trips(add_time_features(load_unified(spark, data_dir)))
    return agg.zone_summary(load_zones(spark, data_dir).attach(trips, *PICKUP))


ZONE_SUMMARY_CLEAN_SQL = f"""
WITH {FEATURES_CTE}, unified_clean AS (
  SELECT * FROM features WHERE trip_distance > 0.1 AND fare_amount > 2 AND duration_min > 1)
{ZONE_SUMMARY_SELECT}
FROM unified_clean t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID GROUP BY z.Zone"""


def zone_fleet_counts(spark, data_dir) -> DataFrame:
    """Per pickup zone, yellow and green trip counts."""
    return agg.zone_fleet_counts(unified_with_pickup_zone(spark, data_dir))


ZONE_FLEET_COUNTS_SQL = f"""
WITH {UNIFIED_TRIPS_CTE}
SELECT z.Zone AS pickup_zone,
       CAST(COALESCE(COUNT_IF(t.taxi_type = 'yellow'), 0) AS BIGINT) AS yellow_trips,
       CAST(COALESCE(COUNT_IF(t.taxi_type = 'green'), 0) AS BIGINT) AS green_trips
{_PICKUP_JOIN} GROUP BY z.Zone"""


def _weekday_trips(spark, data_dir, unified_times=False):
    trips = load_unified(spark, data_dir)
    if unified_times:
        trips = trips.withColumn("pickup_day_of_week", F.dayofweek(either_fleet_time("pickup")))
    else:
        trips = trips.withColumn("pickup_day_of_week", F.dayofweek("tpep_pickup_datetime"))
    return load_zones(spark, data_dir).attach(trips, *PICKUP)


def zone_weekday_counts(spark, data_dir) -> DataFrame:
    """Per pickup zone and weekday number: trips and trips above 30 in total amount."""
    return agg.zone_weekday_counts(_weekday_trips(spark, data_dir))


_WEEKDAY_COUNTS = """
SELECT z.Zone AS pickup_zone, pickup_day_of_week, COUNT(*) AS total_trips,
       CAST(COALESCE(COUNT_IF(total_amount > 30), 0) AS BIGINT) AS high_price_trip
FROM features t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE pickup_day_of_week BETWEEN 1 AND 7
GROUP BY z.Zone, pickup_day_of_week"""

ZONE_WEEKDAY_COUNTS_SQL = f"WITH {FEATURES_CTE} {_WEEKDAY_COUNTS}"


def zone_weekday_summary(spark, data_dir) -> DataFrame:
    """Per pickup zone and weekday name, the share of trips above 30 (yellow times)."""
    return agg.zone_weekday_summary(_weekday_trips(spark, data_dir))


_WEEKDAY_SUMMARY = f"""
SELECT pickup_zone, {WEEKDAY_NAME_CASE} AS pickup_day_of_week,
       {share('high_price_trip', 'total_trips')} AS high_fare_share
FROM counts"""

ZONE_WEEKDAY_SUMMARY_SQL = f"WITH {FEATURES_CTE}, counts AS ({_WEEKDAY_COUNTS}) {_WEEKDAY_SUMMARY}"


def zone_weekday_summary_unified(spark, data_dir) -> DataFrame:
    """As zone_weekday_summary, with weekdays from either fleet's pickup time."""
    return agg.zone_weekday_summary(_weekday_trips(spark, data_dir, unified_times=True))


ZONE_WEEKDAY_SUMMARY_UNIFIED_SQL = (
    f"WITH {UNIFIED_TIME_FEATURES_CTE}, counts AS ({_WEEKDAY_COUNTS}) {_WEEKDAY_SUMMARY}"
)


def zone_weekday_counts_unified(spark, data_dir) -> DataFrame:
    """As zone_weekday_counts, with weekdays from either fleet's pickup time."""
    return agg.zone_weekday_counts(_weekday_trips(spark, data_dir, unified_times=True))


ZONE_WEEKDAY_COUNTS_UNIFIED_SQL = f"WITH {UNIFIED_TIME_FEATURES_CTE} {_WEEKDAY_COUNTS}"


def _green_routes(spark, data_dir):
    green = read_table(spark, data_dir, "green_trips")
    return load_zones(spark, data_dir).attach_roles(green, PICKUP_DROPOFF_NAMES)


def route_revenue(spark, data_dir) -> DataFrame:
    """Per green route: trip count, summed total amount, mean fare."""
    return agg.route_revenue(_green_routes(spark, data_dir))


_GREEN_ROUTES = """
FROM green_trips g
LEFT JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
GROUP BY pz.Zone, dz.Zone"""

ROUTE_REVENUE_SQL = f"""
SELECT pz.Zone AS pickup_zone_name, dz.Zone AS dropoff_zone_name, COUNT(*) AS total_cnt,
       {exact_total('g.total_amount')} AS total_amount, {exact_avg('g.fare_amount')} AS avg_fare_amount
{_GREEN_ROUTES}"""


def route_stats(spark, data_dir) -> DataFrame:
    """Per green route: mean distance, mean fare, trip count."""
    return agg.route_stats(_green_routes(spark, data_dir))


ROUTE_STATS_SQL = f"""
SELECT pz.Zone AS pickup_zone_name, dz.Zone AS dropoff_zone_name,
       {exact_avg('g.trip_distance')} AS avg_distance, {exact_avg('g.fare_amount')} AS avg_fare_amount,
       COUNT(*) AS trips_cnt
{_GREEN_ROUTES}"""


def all_route_stats(spark, data_dir) -> DataFrame:
    """Per fleet and route over both fleets: mean distance and fare, summed amount, count."""
    trips = load_zones(spark, data_dir).attach_roles(load_unified(spark, data_dir), PICKUP_DROPOFF_NAMES)
    return agg.all_route_stats(trips)


ALL_ROUTE_STATS_SQL = f"""
WITH {UNIFIED_TRIPS_CTE}
SELECT t.taxi_type, pz.Zone AS pickup_zone_name, dz.Zone AS dropoff_zone_name,
       {exact_avg('t.trip_distance')} AS avg_distance, {exact_avg('t.fare_amount')} AS avg_fare_amount,
       {exact_total('t.total_amount')} AS total_amount, COUNT(*) AS trips_cnt
FROM unified t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
GROUP BY t.taxi_type, pz.Zone, dz.Zone"""


def zone_hour_counts(spark, data_dir) -> DataFrame:
    """Per pickup zone and hour (either fleet's time): trips and mean total amount."""
    return agg.zone_hour_counts(unified_with_pickup_zone(spark, data_dir), either_fleet_time("pickup"))


ZONE_HOUR_COUNTS_SQL = f"""
WITH {UNIFIED_TIME_FEATURES_CTE}
SELECT z.Zone AS pickup_zone, pickup_hour, COUNT(*) AS trips, {exact_avg('total_amount')} AS avg_total_amount
FROM features t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE pickup_hour IS NOT NULL
GROUP BY z.Zone, pickup_hour"""


def zone_fare_quantiles(spark, data_dir) -> DataFrame:
    """Approximate median and 90th percentile fare per pickup zone."""
    return agg.zone_fare_quantiles(unified_with_pickup_zone(spark, data_dir))


def approx_dropoff_zone_count(spark, data_dir) -> DataFrame:
    """Approximate distinct dropoff zones reached from each pickup zone."""
    trips = load_zones(spark, data_dir).attach_roles(load_unified(spark, data_dir), PICKUP_DROPOFF)
    return agg.approx_dropoff_zone_count(trips)


def trip_counts(spark, data_dir) -> DataFrame:
    """Row counts of each fleet, of the plausible trips and of the zone lookup."""
    yellow = read_table(spark, data_dir, "yellow_trips")
    green = read_table(spark, data_dir, "green_trips")
    zones = read_table(spark, data_dir, "taxi_zones")
    plausible = filters.filter_plausible_trips(add_time_features(unify_fleets(yellow, green)))

    def counted(df, measure):
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(measure).alias("measure"), "row_count")

    return (
        counted(yellow, "yellow")
        .unionByName(counted(green, "green"))
        .unionByName(counted(plausible, "plausible"))
        .unionByName(counted(zones, "zones"))
    )


TRIP_COUNTS_SQL = f"""
WITH {FEATURES_CTE}
SELECT 'yellow' AS measure, (SELECT COUNT(*) FROM yellow_trips) AS row_count
UNION ALL SELECT 'green', (SELECT COUNT(*) FROM green_trips)
UNION ALL SELECT 'plausible', (SELECT COUNT(*) FROM features
                               WHERE trip_distance > 0.1 AND fare_amount > 2 AND duration_min > 1)
UNION ALL SELECT 'zones', (SELECT COUNT(*) FROM taxi_zones)"""


# ---------------------------------------------------------------- further reports

def monthly_fleet_summary(spark, data_dir) -> DataFrame:
    """Per fleet and month of each trip's own pickup time: trips, revenue and means.

    Rows without a pickup time form their own (null month) group.
    """
    return agg.monthly_fleet_summary(load_unified(spark, data_dir), either_fleet_time("pickup"))


MONTHLY_FLEET_SUMMARY_SQL = f"""
WITH {UNIFIED_TRIPS_CTE}, m AS (
  SELECT *, CAST(year(coalesce(tpep_pickup_datetime, lpep_pickup_datetime)) AS INTEGER) AS pickup_year,
            CAST(month(coalesce(tpep_pickup_datetime, lpep_pickup_datetime)) AS INTEGER) AS pickup_month
  FROM unified)
SELECT taxi_type, pickup_year, pickup_month, COUNT(*) AS trips, {exact_total('total_amount')} AS revenue,
       {exact_avg('fare_amount')} AS avg_fare_amount, {exact_avg('trip_distance')} AS avg_trip_distance,
       {exact_avg('tip_amount')} AS avg_tip_amount
FROM m GROUP BY taxi_type, pickup_year, pickup_month"""


def borough_flows(spark, data_dir) -> DataFrame:
    """Trips between pickup and dropoff boroughs over both fleets."""
    trips = ZoneLookup(read_table(spark, data_dir, "taxi_zones"), name_col="Borough").attach_roles(
        load_unified(spark, data_dir), (("PULocationID", "pickup_borough"), ("DOLocationID", "dropoff_borough")))
    return agg.borough_flows(trips)


BOROUGH_FLOWS_SQL = f"""
WITH {UNIFIED_TRIPS_CTE}
SELECT pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough, COUNT(*) AS trips,
       {exact_avg('t.trip_distance')} AS avg_trip_distance, {exact_avg('t.fare_amount')} AS avg_fare_amount,
       {exact_total('t.total_amount')} AS revenue
FROM unified t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
GROUP BY pz.Borough, dz.Borough"""


# ---------------------------------------------------------------- daily demand

def _daily_pickups(spark, data_dir, since="2020-01-01", until="2024-01-01") -> DataFrame:
    """Zone and day of every trip of both fleets picked up from ``since`` to before ``until``.

    The period leaves out mistyped dates.
    """
    def pickups(table, time):
        in_period = (F.col(time) >= F.lit(since).cast("timestamp_ntz")) & (F.col(time) < F.lit(until).cast("timestamp_ntz"))
        return read_table(spark, data_dir, table).where(in_period).select(
            F.col("PULocationID").cast("bigint").alias("PULocationID"), F.col(time).cast("date").alias("pickup_date"))

    trips = pickups("yellow_trips", "tpep_pickup_datetime").unionByName(pickups("green_trips", "lpep_pickup_datetime"))
    return load_zones(spark, data_dir).attach(trips, *PICKUP)


def zone_daily_demand(spark, data_dir, since="2020-01-01", until="2024-01-01") -> DataFrame:
    """Trips per pickup zone and calendar day, and their mean over seven days.

    Days without trips between a zone's first and last are filled in.
    """
    return daily_demand(_daily_pickups(spark, data_dir, since, until))


ZONE_DAILY_DEMAND_SQL = """
WITH trips AS (
  SELECT z.Zone AS pickup_zone, CAST(pickup AS DATE) AS pickup_date
  FROM (SELECT PULocationID, tpep_pickup_datetime AS pickup FROM yellow_trips
        UNION ALL SELECT PULocationID, lpep_pickup_datetime FROM green_trips) t
  LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
  WHERE pickup >= '2020-01-01' AND pickup < '2024-01-01'),
counted AS (SELECT pickup_zone, pickup_date, COUNT(*) AS trips FROM trips GROUP BY ALL),
days AS (SELECT pickup_zone, CAST(unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY)) AS DATE) AS day
         FROM counted GROUP BY pickup_zone)
SELECT d.pickup_zone, d.day AS pickup_date, COALESCE(c.trips, 0) AS trips,
       AVG(COALESCE(c.trips, 0)) OVER (PARTITION BY d.pickup_zone ORDER BY d.day ROWS 6 PRECEDING) AS avg_trips_7d
FROM days d LEFT JOIN counted c ON d.pickup_zone IS NOT DISTINCT FROM c.pickup_zone AND d.day = c.pickup_date"""


def zone_demand_forecast(spark, data_dir, first_day="2023-12-04") -> DataFrame:
    """Each pickup zone's expected trips for the four weeks from ``first_day``, beside the actual ones."""
    return forecast_demand(_daily_pickups(spark, data_dir), first_day)


ZONE_DEMAND_FORECAST_SQL = """
WITH trips AS (
  SELECT z.Zone AS pickup_zone, CAST(pickup AS DATE) AS day
  FROM (SELECT PULocationID, tpep_pickup_datetime AS pickup FROM yellow_trips
        UNION ALL SELECT PULocationID, lpep_pickup_datetime FROM green_trips) t
  LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
  WHERE pickup >= '2020-01-01' AND pickup < '2024-01-01'),
zones AS (SELECT DISTINCT pickup_zone FROM trips WHERE day < '2023-12-04'),
actual AS (SELECT pickup_zone, day, COUNT(*) AS n FROM trips GROUP BY ALL),
usual AS (SELECT pickup_zone, dayofweek(day) AS weekday, COUNT(*) / 8 AS n FROM trips
          WHERE day >= DATE '2023-12-04' - 56 AND day < '2023-12-04' GROUP BY ALL)
SELECT z.pickup_zone, CAST(d.day AS DATE) AS pickup_date, COALESCE(a.n, 0) AS trips, COALESCE(u.n, 0) AS forecast
FROM zones z CROSS JOIN generate_series(TIMESTAMP '2023-12-04', TIMESTAMP '2023-12-31', INTERVAL 1 DAY) d(day)
LEFT JOIN actual a ON a.pickup_zone IS NOT DISTINCT FROM z.pickup_zone AND a.day = d.day
LEFT JOIN usual u ON u.pickup_zone IS NOT DISTINCT FROM z.pickup_zone AND u.weekday = dayofweek(d.day)"""


# ---------------------------------------------------------------- fleet size and fares

def fleet_peak_usage(spark, data_dir) -> DataFrame:
    """Per fleet and day, the most trips underway at the same moment, and when that was first reached."""
    def times(fleet, prefix):
        return read_table(spark, data_dir, f"{fleet}_trips").select(
            F.lit(fleet).alias("fleet"), F.col(f"{prefix}_pickup_datetime").alias("pickup"),
            F.col(f"{prefix}_dropoff_datetime").alias("dropoff"))

    return peak_usage(times("yellow", "tpep").unionByName(times("green", "lpep")), "fleet", "pickup", "dropoff")


FLEET_PEAK_USAGE_SQL = """
WITH trips AS (
  SELECT 'yellow' AS fleet, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM yellow_trips WHERE d > p
  UNION ALL SELECT 'green', lpep_pickup_datetime AS p, lpep_dropoff_datetime AS d FROM green_trips WHERE d > p),
changes AS (
  SELECT fleet, p AS moment, 1 AS n FROM trips
  UNION ALL SELECT fleet, d, -1 FROM trips
  UNION ALL SELECT fleet, unnest(generate_series(date_trunc('day', p), d, INTERVAL 1 DAY)), 0 FROM trips),
underway AS (SELECT fleet, moment, SUM(n) OVER (PARTITION BY fleet ORDER BY moment) AS n FROM changes)
SELECT fleet, CAST(moment AS DATE) AS usage_date, CAST(n AS BIGINT) AS peak_trips, moment AS peak_time
FROM underway WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY fleet, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1"""


def fare_check_job(spark, data_dir, year=2023) -> DataFrame:
    """Every plausible yellow trip of one year's files with the fare that earlier years lead one to expect.

    The usual fares are stored as a table of their own and joined from there: by their
    known size, Spark broadcasts them.
    """
    pickup, dropoff = "tpep_pickup_datetime", "tpep_dropoff_datetime"
    trips = read_table(spark, data_dir, "yellow_trips")
    for _, rule in filters.quality_rules(pickup, dropoff):
        trips = trips.where(rule)
    file_year = file_month(F.col("source_file"))[0]
    path = f"{new_work_dir(spark, 'fare-check')}/usual_fares"
    usual_fares(trips.where(file_year < year), pickup, dropoff).write.parquet(path)
    checked = trips.where(file_year == year).select(
        "VendorID", pickup, dropoff, "passenger_count", "trip_distance", "RatecodeID", "PULocationID", "DOLocationID",
        "fare_amount")
    return expect_fares(checked, spark.read.schema(FARE_SCHEMA).parquet(path), pickup, dropoff)
