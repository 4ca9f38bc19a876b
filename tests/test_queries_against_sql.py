"""Check that each standard query with reference SQL returns exactly the same rows as that SQL."""

import re

import pytest

from daybook.queries import (
    bookings,
    cohorts,
    coverage,
    drills,
    loads,
    merges,
    profiles,
    quality,
    reloads,
    sessions,
)
from tests.helpers import assert_matches_sql, get_physical_plan

SQL_BY_QUERY = {
    bookings.typed_bookings: bookings.TYPED_BOOKINGS_SQL,
    bookings.typed_passengers: bookings.TYPED_PASSENGERS_SQL,
    bookings.booking_csv_ingest: bookings.BOOKING_CSV_INGEST_SQL,
    bookings.booking_validation: bookings.BOOKING_VALIDATION_SQL,
    bookings.latest_bookings: bookings.LATEST_BOOKINGS_SQL,
    bookings.sorted_booking_export: bookings.SORTED_BOOKING_EXPORT_SQL,
    bookings.ordered_session_export_job: bookings.ORDERED_SESSION_EXPORT_SQL,
    cohorts.new_passenger_counts: cohorts.NEW_PASSENGER_COUNTS_SQL,
    cohorts.new_passengers_backfill: cohorts.NEW_PASSENGERS_BACKFILL_SQL,
    cohorts.new_passenger_bookings: cohorts.NEW_PASSENGER_BOOKINGS_SQL,
    cohorts.cohort_retention: cohorts.COHORT_RETENTION_SQL,
    coverage.daily_counts_gap_free: coverage.DAILY_COUNTS_SQL,
    coverage.slice_coverage: coverage.SLICE_COVERAGE_SQL,
    coverage.missing_date_ranges: coverage.MISSING_DATE_RANGES_SQL,
    coverage.slice_reconciliation: coverage.SLICE_RECONCILIATION_SQL,
    coverage.source_target_diff: coverage.SOURCE_TARGET_DIFF_SQL,
    coverage.load_run_audit: coverage.LOAD_RUN_AUDIT_SQL,
    coverage.volume_anomaly_check: coverage.VOLUME_ANOMALY_SQL,
    coverage.load_window_plan: coverage.LOAD_WINDOW_PLAN_SQL,
    coverage.equal_date_chunks: coverage.EQUAL_DATE_CHUNKS_SQL,
    coverage.balanced_date_chunks: coverage.BALANCED_DATE_CHUNKS_SQL,
    drills.step_load_restart: drills.STEP_LOAD_RESTART_SQL,
    drills.chunked_backfill_restart: drills.CHUNKED_BACKFILL_RESTART_SQL,
    loads.full_table_load_job: loads.FULL_TABLE_LOAD_SQL,
    loads.free_filter_load: loads.FREE_FILTER_LOAD_SQL,
    loads.query_load_job: loads.QUERY_LOAD_SQL,
    loads.capped_day_load_job: loads.CAPPED_DAY_LOAD_SQL,
    loads.step_load_job: loads.STEP_LOAD_SQL,
    loads.sharded_country_load_job: loads.SHARDED_COUNTRY_LOAD_SQL,
    loads.daily_window_load_job: loads.DAILY_WINDOW_LOAD_SQL,
    loads.high_water_load: loads.HIGH_WATER_LOAD_SQL,
    loads.session_copy_job: loads.SESSION_COPY_SQL,
    loads.serial_insert_job: loads.SERIAL_INSERT_SQL,
    merges.keyed_upsert_job: merges.KEYED_UPSERT_SQL,
    merges.nightly_warehouse_job: merges.NIGHTLY_WAREHOUSE_SQL,
    merges.change_feed_merge: merges.CHANGE_FEED_MERGE_SQL,
    merges.change_history: merges.CHANGE_HISTORY_SQL,
    merges.records_as_of: merges.RECORDS_AS_OF_SQL,
    merges.session_merge: merges.SESSION_MERGE_SQL,
    merges.expired_sessions_purge: merges.EXPIRED_SESSIONS_PURGE_SQL,
    merges.target_deduplication: merges.TARGET_DEDUPLICATION_SQL,
    profiles.table_statistics_job: profiles.TABLE_STATISTICS_SQL,
    profiles.common_values: profiles.COMMON_VALUES_SQL,
    profiles.late_arrival_profile: profiles.LATE_ARRIVAL_PROFILE_SQL,
    profiles.adaptive_shard_plan: profiles.ADAPTIVE_SHARD_PLAN_SQL,
    quality.session_quality_job: quality.SESSION_QUALITY_SQL,
    quality.slice_quality_job: quality.SLICE_QUALITY_SQL,
    quality.declarative_filter: quality.DECLARATIVE_FILTER_SQL,
    quality.duplicate_keys: quality.DUPLICATE_KEYS_SQL,
    quality.composite_duplicate_keys: quality.COMPOSITE_DUPLICATE_KEYS_SQL,
    quality.candidate_keys: quality.CANDIDATE_KEYS_SQL,
    quality.linked_session_groups: quality.LINKED_SESSION_GROUPS_SQL,
    reloads.rolling_reload_job: reloads.ROLLING_RELOAD_SQL,
    reloads.historical_reload_job: reloads.HISTORICAL_RELOAD_SQL,
    reloads.date_set_backfill_job: reloads.DATE_SET_BACKFILL_SQL,
    reloads.date_range_purge_job: reloads.DATE_RANGE_PURGE_SQL,
    reloads.catch_up_job: reloads.CATCH_UP_SQL,
    reloads.new_country_backfill_job: reloads.NEW_COUNTRY_BACKFILL_SQL,
    reloads.backfill_requests_job: reloads.BACKFILL_REQUESTS_SQL,
    reloads.missing_slices_load: reloads.MISSING_SLICES_LOAD_SQL,
    reloads.differing_slices_reload: reloads.DIFFERING_SLICES_RELOAD_SQL,
    reloads.gated_slice_publish: reloads.GATED_SLICE_PUBLISH_SQL,
    sessions.booking_sessions: sessions.BOOKING_SESSIONS_SQL,
    sessions.sessions_tie_reset: sessions.SESSIONS_TIE_RESET_SQL,
    sessions.booking_gaps: sessions.BOOKING_GAPS_SQL,
    sessions.session_summary: sessions.SESSION_SUMMARY_SQL,
    sessions.daily_country_sessions: sessions.DAILY_COUNTRY_SESSIONS_SQL,
    sessions.longest_sessions: sessions.LONGEST_SESSIONS_SQL,
    sessions.session_gap_sweep: sessions.SESSION_GAP_SWEEP_SQL,
    sessions.passenger_busy_spans: sessions.PASSENGER_BUSY_SPANS_SQL,
    sessions.bounded_length_sessions: sessions.BOUNDED_LENGTH_SESSIONS_SQL,
    sessions.incremental_sessions: sessions.INCREMENTAL_SESSIONS_SQL,
}

pytestmark = pytest.mark.parametrize("query", SQL_BY_QUERY)


def test_matches_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), SQL_BY_QUERY[query], sample_dir)


def test_matches_sql_on_edge_case_data_with_hot_keys(
    spark, awkward_dir, as_at_scale, query
):
    result_df = query(spark, awkward_dir)
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, SQL_BY_QUERY[query], awkward_dir)


def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), SQL_BY_QUERY[query], empty_dir)
