"""Check the standard reports against manually computed results on a small synthetic dataset."""

from datetime import date, datetime, timedelta

import pytest

from daybook.queries import (
    bookings,
    cohorts,
    coverage,
    merges,
    profiles,
    quality,
    sessions,
)
from tests.awkward_tables import write_tables
from tests.helpers import to_multiset, collect_multiset

day = date.fromisoformat
moment = datetime.fromisoformat
FILED = day("2021-07-13")
RESENT = day("2021-07-14")
MARCH_1 = day("2025-03-01")
MARCH_9 = day("2025-03-09")
TODAY = day("2025-03-10")

TABLES = {
    "bookings": [
        # A's first session crosses midnight with a gap of exactly 300 s, and the next gap is 301 s.
        ("1", "A", "2021-06-30 23:58:00", None, FILED),
        ("1", "A", "2021-06-30 23:58:00", "2021-06-30 23:57:59", FILED),
        ("2", "A", "2021-07-01T02:03:00.9+02:00", "soon", FILED),
        (None, "A", "2021-07-01 00:08:01", None, FILED),
        ("3", "B", "2021-07-01 09:00:00", "2021-07-01 09:00:00", FILED),
        ("3", "B", "2021-02-30", None, RESENT),
        ("4", "A ", "2021-07-01 09:00:00", None, FILED),
        ("5", None, "2021-07-01 09:00:00", None, FILED),
    ],
    "passengers": [
        ("A", "2021-04-16", "FR", FILED),
        ("A", "2021-04-17", "DE", RESENT),
        ("B", "2021-08-01", None, RESENT),
        ("C", "2021-04-16 23:59:59", "DE", RESENT),
    ],
    "huge_table": [
        (0, "IN", MARCH_9, moment("2025-03-08 23:00"), 1, None),
        (0, "IN", MARCH_9, moment("2025-03-17 23:59"), 1, None),
        (-1, "IN", day("2025-03-02"), moment("2025-03-11 00:00"), 1, None),
        (1, "IN", day("2025-02-23"), None, 1, None),
        (None, None, day("2024-12-30"), moment("2024-12-31 00:00"), 1, None),
        (7, "HK", day("2024-12-31"), None, 1, None),
    ],
    "huge_table_parallel": [
        (10, MARCH_9, "", "IN", None),
        (9, MARCH_1, None, "IN", None),
        (None, None, None, "in", None),
        (None, None, None, None, None),
    ],
    "load_runs": [
        (1, MARCH_9, "IN", "success"),
        (2, MARCH_1, "IN", "success"),
        (3, day("2025-03-02"), "IN", "success"),
        (4, day("2025-03-02"), "IN", "failed"),
        (5, day("2024-12-31"), "HK", "success"),
        (6, MARCH_9, "HK", "success"),
    ],
    "load_overrides": [
        (1, "stale", MARCH_9, MARCH_1, MARCH_1, None, ["HK"]),
        (2, "wide", TODAY, MARCH_1, MARCH_1, MARCH_1, ["HK"]),
        (3, "wide", TODAY, MARCH_1, None, None, ["IN", "IN", None]),
        (4, "reversed", TODAY, MARCH_9, MARCH_1, None, None),
        (5, "nobody", TODAY, None, None, None, []),
    ],
    "huge_table_changes": [
        (1, 1, "upsert", moment("2025-03-01"), "IN", None, 5, None),
        (2, 1, "upsert", moment("2025-03-02"), "IN", None, 5, None),
        (4, 1, "upsert", moment("2025-03-06"), "IN", None, None, None),
        (3, 1, "delete", moment("2025-03-06"), None, None, None, None),
        (5, 1, "delete", moment("2025-03-07"), None, None, None, None),
        (6, 2, "upsert", moment("2025-03-01"), "IN", None, 7, None),
        (7, 2, "delete", moment("2025-03-06"), None, None, None, None),
        (8, 3, "UPSERT", moment("2025-03-01"), "IN", None, 9, None),
    ],
    "session_tgt": [
        (1, None, None, "s", day("2025-01-01")),
        (1, None, None, "t", day("2025-01-31")),
        (2, "", None, "t", day("2025-01-31")),
        (3, "", None, "t", day("2025-02-01")),
    ],
}
FIRST = moment("2021-06-30 23:58")
BRIDGE = moment("2021-07-01 00:03")
NEXT = moment("2021-07-01 00:08:01")
NINE = moment("2021-07-01 09:00")

# Expected rows per query, after applying any filter in CONDITIONS and projection in COLUMNS.
EXPECTED = {
    sessions.session_summary: [
        ("A", 0, FIRST, BRIDGE, 300, 3, 2, None),
        ("A", 1, NEXT, NEXT, 0, 1, 0, 301),
        ("A ", 0, NINE, NINE, 0, 1, 1, None),
        ("B", 0, NINE, NINE, 0, 1, 1, None),
    ],
    sessions.daily_country_sessions: [
        (FIRST.date(), "DE", 1, 1, 3, 1.0),
        (NINE.date(), "DE", 1, 1, 1, 0.0),
        (NINE.date(), "OTHER", 2, 2, 2, 0.0),
    ],
    sessions.longest_sessions: [
        ("DE", 1, "A", FIRST, 3),
        ("DE", 2, "A", NEXT, 1),
        ("OTHER", 1, "A ", NINE, 1),
        ("OTHER", 2, "B", NINE, 1),
    ],
    sessions.session_gap_sweep: [
        *[(gap, 5, 4, 2) for gap in (60, 120)],
        (300, 4, 3, 3),
        *[(gap, 3, 2, 4) for gap in (600, 1800, 3600)],
    ],
    cohorts.new_passengers_backfill: [
        (FILED, "FR", 1),
        *[(RESENT, "FR", 1), (RESENT, "DE", 2), (RESENT, "OTHER", 1)],
        *[(day("2021-07-15"), country, 1) for country in ("DE", "OTHER")],
    ],
    cohorts.new_passenger_bookings: [("DE", 1, 1, 2), ("OTHER", 1, 1, 1)],
    cohorts.cohort_retention: [
        (day("2021-04-01"), months, 2, 1, 0.5) for months in (2, 3)
    ],
    bookings.booking_validation: [
        *[
            ("1", "valid"),
            ("1", "closed_before_created"),
            ("2", "bad_close"),
            (None, "missing_id"),
        ],
        *[("3", "valid"), ("3", "bad_created")],
        *[("4", "unknown_passenger"), ("5", "missing_passenger")],
    ],
    bookings.latest_bookings: [
        (*TABLES["bookings"][index], count)
        for index, count in ((1, 2), (2, 1), (5, 2), (6, 1), (7, 1))
    ],
    quality.duplicate_keys: [(None, 2)],
    quality.candidate_keys: [
        ("id", 3, 1, 1, 0),
        ("data", 2, 2, 2, 2),
        ("session_id", 2, 1, 2, 0),
        ("inserted_dt", 3, 1, 1, 0),
        ("id,session_id", 4, 0, 0, 0),
    ],
    profiles.common_values: [
        *[
            ("id", 1, "10", 1, 0.25),
            ("id", 2, "9", 1, 0.25),
            ("payload", 1, "", 1, 0.25),
        ],
        *[
            ("created_at", 1, "2025-03-01", 1, 0.25),
            ("created_at", 2, "2025-03-09", 1, 0.25),
        ],
        *[("country", 1, "IN", 2, 0.5), ("country", 2, "in", 1, 0.25)],
    ],
    profiles.late_arrival_profile: [("IN", 3, 2, 1, 9, 9), (None, 1, 1, 0, 1, 1)],
    profiles.adaptive_shard_plan: [
        *[("IN", 1024, 0, 2), ("IN", 4, 1, 1), ("IN", 4, 3, 1)],
        *[("HK", 1, 0, 1), (None, 1, 0, 1)],
    ],
    coverage.missing_date_ranges: [
        ("IN", day("2024-12-01"), day("2025-02-28"), 90, 1),
        ("IN", day("2025-03-02"), day("2025-03-08"), 7, 1),
        ("IN", TODAY, TODAY, 1, 0),
        ("HK", day("2024-12-01"), TODAY, 100, 1),
    ],
    coverage.volume_anomaly_check: [
        (MARCH_9 - timedelta(weeks=2), "IN", 1, 0.0, "high"),
        (MARCH_9 - timedelta(weeks=1), "IN", 1, 0.0, "high"),
        (MARCH_9, "IN", 2, 0.5, "high"),
    ],
    coverage.load_window_plan: [
        ("stale", "daily", TODAY, MARCH_9, MARCH_9, 7, 2),
        ("wide", "historical", TODAY, MARCH_1, MARCH_9, 1, 3),
        ("reversed", "historical", TODAY, MARCH_9, MARCH_1, 7, 0),
        ("nobody", "historical", TODAY, MARCH_9, MARCH_9, 0, 0),
    ],
    coverage.load_run_audit: [
        (MARCH_9, "IN", 2, 1, "short"),
        (MARCH_1, "IN", 0, 1, "surplus"),
        (day("2024-12-31"), "HK", 1, 0, "empty"),
    ],
    coverage.equal_date_chunks: [
        (day("2024-12-01"), day("2024-12-30"), 1),
        (day("2024-12-31"), day("2025-01-29"), 1),
        (day("2025-01-30"), day("2025-02-28"), 1),
        (MARCH_1, TODAY, 3),
    ],
    merges.change_history: [
        (1, 1, moment("2025-03-01"), moment("2025-03-06"), "IN", None, 5, None),
        (1, 2, moment("2025-03-06"), moment("2025-03-07"), "IN", None, None, None),
        (2, 1, moment("2025-03-01"), moment("2025-03-06"), "IN", None, 7, None),
    ],
    merges.records_as_of: [(1, None, None, "IN", None, 2)],
}
CONDITIONS = {
    quality.candidate_keys: "key_cols NOT LIKE '%,%' OR key_cols = 'id,session_id'",
    coverage.missing_date_ranges: "country IN ('IN', 'HK')",
    coverage.volume_anomaly_check: "status != 'pass' OR row_count > 0",
}
COLUMNS = {bookings.booking_validation: ["id", "verdict"]}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by_hand"), TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, query):
    result_df = query(spark, data_dir).where(CONDITIONS.get(query, "true"))
    assert collect_multiset(result_df, *COLUMNS.get(query, [])) == to_multiset(
        EXPECTED[query]
    )
