"""Each trip report against its reference SQL on the sf0.01 tables."""

import pytest

from tests.oracle import assert_matches
from tripkit.plans import reports

CASES = [
    ("unified_trips", reports.UNIFIED_TRIPS_SQL),
    ("conform_green_files", reports.CONFORM_GREEN_FILES_SQL),
    ("trip_features", reports.TRIP_FEATURES_SQL),
    ("enriched_trips", reports.ENRICHED_TRIPS_SQL),
    ("enriched_green", reports.ENRICHED_GREEN_SQL),
    ("enriched_yellow", reports.ENRICHED_YELLOW_SQL),
    ("all_trips", reports.ALL_TRIPS_SQL),
    ("trip_category", reports.TRIP_CATEGORY_SQL),
    ("plausible_trips", reports.PLAUSIBLE_TRIPS_SQL),
    ("plausible_trips_unified_times", reports.PLAUSIBLE_TRIPS_UNIFIED_TIMES_SQL),
    ("valid_green_trips", reports.VALID_GREEN_TRIPS_SQL),
    ("trips_in_zone", reports.TRIPS_IN_ZONE_SQL),
    ("unmatched_zone_trips", reports.UNMATCHED_ZONE_TRIPS_SQL),
    ("zone_summary", reports.ZONE_SUMMARY_SQL),
    ("zone_summary_clean", reports.ZONE_SUMMARY_CLEAN_SQL),
    ("zone_fleet_counts", reports.ZONE_FLEET_COUNTS_SQL),
    ("zone_weekday_counts", reports.ZONE_WEEKDAY_COUNTS_SQL),
    ("zone_weekday_summary", reports.ZONE_WEEKDAY_SUMMARY_SQL),
    ("zone_weekday_summary_unified", reports.ZONE_WEEKDAY_SUMMARY_UNIFIED_SQL),
    ("zone_weekday_counts_unified", reports.ZONE_WEEKDAY_COUNTS_UNIFIED_SQL),
    ("route_revenue", reports.ROUTE_REVENUE_SQL),
    ("route_stats", reports.ROUTE_STATS_SQL),
    ("all_route_stats", reports.ALL_ROUTE_STATS_SQL),
    ("zone_hour_counts", reports.ZONE_HOUR_COUNTS_SQL),
    ("trip_counts", reports.TRIP_COUNTS_SQL),
    ("monthly_fleet_summary", reports.MONTHLY_FLEET_SUMMARY_SQL),
    ("borough_flows", reports.BOROUGH_FLOWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_small, name, sql):
    assert_matches(getattr(reports, name)(spark, sf_small), sf_small, sql)
