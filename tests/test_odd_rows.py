"""Every SQL-checked query on the small copy of the tables with nulls and repeats."""

import os

import pytest

from tests.oracle import assert_matches
from tripkit.plans import files, history, jobs, quality, reports, routes, streams

CASES = [
    (reports, "unified_trips", reports.UNIFIED_TRIPS_SQL),
    (reports, "conform_green_files", reports.CONFORM_GREEN_FILES_SQL),
    (reports, "trip_features", reports.TRIP_FEATURES_SQL),
    (reports, "enriched_trips", reports.ENRICHED_TRIPS_SQL),
    (reports, "enriched_green", reports.ENRICHED_GREEN_SQL),
    (reports, "enriched_yellow", reports.ENRICHED_YELLOW_SQL),
    (reports, "all_trips", reports.ALL_TRIPS_SQL),
    (reports, "trip_category", reports.TRIP_CATEGORY_SQL),
    (reports, "plausible_trips", reports.PLAUSIBLE_TRIPS_SQL),
    (reports, "plausible_trips_unified_times", reports.PLAUSIBLE_TRIPS_UNIFIED_TIMES_SQL),
    (reports, "valid_green_trips", reports.VALID_GREEN_TRIPS_SQL),
    (reports, "trips_in_zone", reports.TRIPS_IN_ZONE_SQL),
    (reports, "unmatched_zone_trips", reports.UNMATCHED_ZONE_TRIPS_SQL),
    (reports, "zone_summary", reports.ZONE_SUMMARY_SQL),
    (reports, "zone_summary_clean", reports.ZONE_SUMMARY_CLEAN_SQL),
    (reports, "zone_fleet_counts", reports.ZONE_FLEET_COUNTS_SQL),
    (reports, "zone_weekday_counts", reports.ZONE_WEEKDAY_COUNTS_SQL),
    (reports, "zone_weekday_summary", reports.ZONE_WEEKDAY_SUMMARY_SQL),
    (reports, "zone_weekday_summary_unified", reports.ZONE_WEEKDAY_SUMMARY_UNIFIED_SQL),
    (reports, "route_revenue", reports.ROUTE_REVENUE_SQL),
    (reports, "route_stats", reports.ROUTE_STATS_SQL),
    (reports, "all_route_stats", reports.ALL_ROUTE_STATS_SQL),
    (reports, "zone_hour_counts", reports.ZONE_HOUR_COUNTS_SQL),
    (reports, "trip_counts", reports.TRIP_COUNTS_SQL),
    (reports, "monthly_fleet_summary", reports.MONTHLY_FLEET_SUMMARY_SQL),
    (reports, "borough_flows", reports.BOROUGH_FLOWS_SQL),
    (history, "table_state_at", history.TABLE_STATE_AT_SQL),
    (history, "live_rows_per_version", history.LIVE_ROWS_PER_VERSION_SQL),
    (history, "history_pickup_hours", history.HISTORY_PICKUP_HOURS_SQL),
    (history, "change_history_summary", history.CHANGE_HISTORY_SUMMARY_SQL),
    (history, "net_changes", history.NET_CHANGES_SQL),
    (history, "update_pairs", history.UPDATE_PAIRS_SQL),
    (history, "trip_change_log", history.TRIP_CHANGE_LOG_SQL),
    (history, "merge_trip_changes", history.MERGED_STATE_SQL),
    (files, "scan_selected_months", files.SCAN_SELECTED_MONTHS_SQL),
    (files, "source_file_inventory", files.SOURCE_FILE_INVENTORY_SQL),
    (files, "out_of_month_rows", files.OUT_OF_MONTH_ROWS_SQL),
    (quality, "duplicate_trips", quality.DUPLICATE_TRIPS_SQL),
    (quality, "deduplicated_trips", quality.DEDUPLICATED_TRIPS_SQL),
    (quality, "trip_validation_counts", quality.TRIP_VALIDATION_COUNTS_SQL),
    (quality, "trip_quality_split", quality.TRIP_QUALITY_SPLIT_SQL),
    (quality, "zone_lookup_check", quality.ZONE_LOOKUP_CHECK_SQL),
    (routes, "union_candidates", routes.UNION_CANDIDATES_SQL),
    (routes, "duplicate_group_count", routes.DUPLICATE_GROUP_COUNT_SQL),
    (jobs, "zone_report_job", reports.ZONE_SUMMARY_SQL),
    (jobs, "incremental_trip_load", jobs.INCREMENTAL_TRIP_LOAD_SQL),
    (streams, "streaming_zone_summary", reports.ZONE_SUMMARY_SQL),
    (streams, "trip_change_log_stream", streams.TRIP_CHANGE_LOG_STREAM_SQL),
    (streams, "trip_file_stream_ingest", streams.TRIP_FILE_STREAM_INGEST_SQL),
    (jobs, "route_report_job", reports.ROUTE_STATS_SQL),
    (jobs, "catalog_report_job", reports.ENRICHED_TRIPS_SQL),
    (jobs, "write_dated_zone_summary", reports.ZONE_SUMMARY_SQL),
    (jobs, "cluster_green_trips", jobs.CLUSTER_GREEN_TRIPS_SQL),
    (jobs, "dev_environment_clone", jobs.DEV_ENVIRONMENT_CLONE_SQL),
    (routes, "copy_table", routes.COPY_TABLE_SQL),
    (routes, "insert_route_values", routes.INSERT_ROUTE_VALUES_SQL),
    (history, "table_state_before", history.TABLE_STATE_BEFORE_SQL),
    (history, "pending_changes", history.PENDING_CHANGES_SQL),
    (history, "delete_zone_trips", history.DELETE_ZONE_TRIPS_SQL),
    (history, "update_trip_rows", history.UPDATE_TRIP_ROWS_SQL),
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale factors")
    return path


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, mod, name, sql):
    assert_matches(getattr(mod, name)(spark, odd_dir), odd_dir, sql)
