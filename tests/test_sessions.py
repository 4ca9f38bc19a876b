import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    lit,
    spark_partition_id,
)

from daybook.jobs.session_table import SessionTable
from daybook.operators.bounded_sessions import build_bounded_sessions
from daybook.operators.sessions import (
    aggregate_sessions,
    events_to_intervals,
    compare_session_gaps,
    sessionize,
    get_latest_session_labels,
    merge_intervals,
    sessionize_incrementally,
)
from daybook.rides.sessions import (
    assign_sessions,
    compute_booking_gaps,
    sessions_per_day_and_country,
)
from daybook.settings import HOT_KEY_ROWS, TASK_ROWS, session_setting
from daybook.sources.datasets import SCHEMAS
from daybook.sources.tables import Target
from tests.helpers import to_multiset, get_physical_plan, collect_multiset

# Passenger, timestamp, gap in seconds, session id, legacy session id.
WORKED_EXAMPLE = [
    ("A", "2021-07-01 10:00:00", 0, "A_0", "A_0"),
    ("A", "2021-07-01T12:05:00+02:00", 300, "A_0", "A_0"),
    ("A", "2021-07-01 10:10:01", 301, "A_1", "A_1"),
    ("A", "2021-07-01 10:10:01", 0, "A_1", "A_0"),
    ("A", "2021-07-01 10:12:00", 119, "A_1", "A_0"),
    ("A", "2021-07-01 11:00:00", 2880, "A_2", "A_1"),
    ("B", "2021-07-01 23:58:00", 0, "B_0", "B_0"),
    ("B", "2021-07-02 00:03:00.900", 300, "B_0", "B_0"),
    ("B", "not-a-date", None, None, None),
    (None, "2021-07-01 10:00:00", 0, "0", "0"),
]

EVENT_GAPS = st.lists(
    st.sampled_from([0, 1, 4, 9, 10, 10, 11, 25]), min_size=30, max_size=90
)


@pytest.fixture
def bookings(frame):
    rows = [(str(index), *row[:2]) for index, row in enumerate(WORKED_EXAMPLE)]
    return frame("id string, id_passenger string, date_created string", reversed(rows))


@pytest.fixture
def many_events(spark):
    """Yield enough events for 20 tasks: 1,000 keys, each with five two-event sessions."""
    with session_setting(spark, HOT_KEY_ROWS, "50"), session_setting(
        spark, TASK_ROWS, "500"
    ):
        yield spark.range(10_000).selectExpr(
            "id % 1000 AS key", "id div 2000 * 400 AS second"
        )


def max_partition_rows(df, size_expr):
    return max(
        size for _, size in df.groupBy(spark_partition_id()).agg(size_expr).collect()
    )


def shuffle_partition_counts(df, key):
    """Return the distinct partition counts of shuffles on `key` in the physical plan."""
    return set(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({key}#[^)]*, (\d+)\)", get_physical_plan(df)
            ),
        )
    )


def generate_events(event_gaps):
    """Generate events for two hot keys (one null) and a low-volume key, starting before the epoch."""
    seconds = list(accumulate(event_gaps, initial=-50))
    times_by_key = {"hot": seconds, None: seconds[::2], "quiet": seconds[:5]}
    return [(key, second) for key, times in times_by_key.items() for second in times]


def compute_expected_sessions(events, gap, max_length=float("inf")):
    """Sessionize events sequentially as a reference, returning (key, session_no, times) tuples."""
    sessions_by_key = defaultdict(list)
    for key, second in sorted(events, key=lambda event: event[1]):
        sessions = sessions_by_key[key]
        if (
            not sessions
            or second - sessions[-1][-1] > gap
            or second - sessions[-1][0] > max_length
        ):
            sessions.append([])
        sessions[-1].append(second)
    return [
        (key, *session)
        for key, sessions in sessions_by_key.items()
        for session in enumerate(sessions)
    ]


@pytest.mark.parametrize("reset_on_tie, field", [(False, 3), (True, 4)])
def test_session_ids_match_worked_example(bookings, reset_on_tie, field):
    labelled_df = assign_sessions(bookings, reset_on_tie=reset_on_tie).orderBy(
        "id_booking"
    )
    assert [row.id_session for row in labelled_df.collect()] == [
        row[field] for row in WORKED_EXAMPLE
    ]


def test_booking_gaps_match_worked_example(bookings):
    gap_minutes = [
        row.gap_minutes
        for row in compute_booking_gaps(bookings).orderBy("id_booking").collect()
    ]
    assert gap_minutes == [row[2] and row[2] / 60 for row in WORKED_EXAMPLE]


@given(EVENT_GAPS)
def test_session_labels_and_intervals_match_reference(frame, as_at_scale, event_gaps):
    events = generate_events(event_gaps)
    null_time_events = [("hot", None)] * 12 + [("quiet", None)]
    df = frame("key string, second bigint", events + null_time_events)
    sessions = compute_expected_sessions(events, gap=10)

    labels = [
        (key, second, session_no)
        for key, session_no, times in sessions
        for second in times
    ]
    labels += [(key, None, None) for key, _ in null_time_events]
    assert collect_multiset(sessionize(df, "key", "second", 10)) == to_multiset(labels)

    intervals = [(key, times[0], times[-1], len(times)) for key, _, times in sessions]
    assert collect_multiset(
        merge_intervals(events_to_intervals(df, "key", "second"), "key", 10)
    ) == to_multiset(intervals)


@given(EVENT_GAPS, st.integers(-60, 200))
@settings(max_examples=4)
def test_incremental_sessionization_matches_full_recompute(
    frame, as_at_scale, event_gaps, cutoff
):
    sessions = compute_expected_sessions(generate_events(event_gaps), gap=10)
    labels = [
        (key, second, session_no)
        for key, session_no, times in sessions
        for second in times
    ]
    labelled_df = frame("key string, second bigint, session_no bigint", labels)
    latest_labels_df = get_latest_session_labels(
        labelled_df.where(labelled_df.second < cutoff), "key", "second"
    )
    expected_df = labelled_df.where(labelled_df.second >= cutoff)
    actual_df = sessionize_incrementally(
        expected_df.drop("session_no"), latest_labels_df, "key", "second", 10
    )
    assert collect_multiset(actual_df) == collect_multiset(expected_df)


def test_aggregate_sessions_bounds_partition_size(many_events):
    sessions_df = aggregate_sessions(
        many_events, "key", "second", [count("*").alias("row_count")]
    )
    assert max_partition_rows(sessions_df, F.sum("row_count")) <= 750
    assert collect_multiset(sessions_df) == to_multiset(
        (key, n, 400 * n, 400 * n, 2, 400 if n else None)
        for key in range(1_000)
        for n in range(5)
    )


def test_sessionization_bounds_partition_size(frame, many_events):
    latest_labels_df = frame(
        "key bigint, second bigint, session_no bigint", [(7, -1, 0)]
    )
    expected = to_multiset(
        [(key, 400 * n, n) for key in range(1_000) for n in range(5)] * 2
    )
    for labelled_df in (
        sessionize(many_events, "key", "second"),
        sessionize_incrementally(many_events, latest_labels_df, "key", "second"),
    ):
        assert max_partition_rows(labelled_df, count("session_no")) <= 750
        assert collect_multiset(labelled_df) == expected


def test_key_exceeding_task_size_is_split_despite_small_row_share(spark, many_events):
    hot_key_df = spark.range(300, numPartitions=10).selectExpr(
        "-1L AS key", "id AS second"
    )
    with session_setting(spark, TASK_ROWS, "250"):
        labelled_df = sessionize(many_events.union(hot_key_df), "key", "second").where(
            "key = -1"
        )
    assert max_partition_rows(labelled_df, count("session_no")) <= 250
    assert collect_multiset(labelled_df) == to_multiset(
        (-1, second, 0) for second in range(300)
    )


@pytest.mark.parametrize("hot_key", [-1, None])
def test_merge_intervals_bounds_partition_size(spark, many_events, hot_key):
    hot_key_df = spark.range(2_000).select(lit(hot_key), "id")
    merged_df = merge_intervals(
        events_to_intervals(many_events.union(hot_key_df), "key", "second"), "key"
    )
    assert max_partition_rows(merged_df, count("start")) <= 375
    unskewed_intervals = [
        (key, 400 * n, 400 * n, 2) for key in range(1_000) for n in range(5)
    ]
    assert collect_multiset(merged_df) == to_multiset(
        [*unskewed_intervals, (hot_key, 0, 1_999, 2_000)]
    )


def test_gap_comparison_scales_shuffle_partitions_to_input_size(many_events):
    comparison_df = compare_session_gaps(many_events, "key", "second", [300, 400])
    assert shuffle_partition_counts(comparison_df, "key") == {20}
    assert collect_multiset(comparison_df) == to_multiset(
        [(300, 5_000, 0, 2), (400, 1_000, 0, 10)]
    )


def test_daily_report_preserves_partition_count_through_shuffle_join(
    spark, many_events
):
    date_created = format_string("2021-07-01 10:%02d:00", expr("second div 60")).alias(
        "date_created"
    )
    bookings_df = many_events.select(
        col("key").cast("string").alias("id_passenger"), date_created
    )
    passengers_df = spark.range(600).selectExpr(
        "string(id) AS id", "'RO' AS country_code", "DATE '2021-07-01' AS file_date"
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        report_df = sessions_per_day_and_country(bookings_df, passengers_df)
        assert shuffle_partition_counts(report_df, "id_passenger") == {20}
        expected = [("RO", 3_000, 600, 6_000, 1.0), ("OTHER", 2_000, 400, 4_000, 1.0)]
        assert collect_multiset(report_df) == to_multiset(
            (date(2021, 7, 1), *row) for row in expected
        )


def test_long_interval_merges_neighbours_and_null_start_is_ignored(frame):
    intervals = [
        ("a", 0, 100, 1),
        ("a", 50, 51, 2),
        ("a", 110, 110, 1),
        ("a", 121, 121, 1),
    ]
    intervals.append(("a", None, 999, 1))
    df = frame("key string, start bigint, end bigint, row_count bigint", intervals)
    assert collect_multiset(merge_intervals(df, "key", 10)) == to_multiset(
        [("a", 0, 110, 4), ("a", 121, 121, 1)]
    )


@given(EVENT_GAPS, st.sampled_from([30, 100]))
@example([1] * 700, 10)
@example([3, 10, 0, 7] * 3, 4)
def test_bounded_sessions_match_reference(frame, event_gaps, max_length):
    events = generate_events(event_gaps)
    expected = [
        (key, session_no, times[0], times[-1], len(times))
        for key, session_no, times in compute_expected_sessions(events, 10, max_length)
        if key is not None
    ]
    df = frame("key string, second bigint", events + [("hot", None)])
    sessions_df = build_bounded_sessions(df, "key", "second", max_length, gap=10)
    assert collect_multiset(
        sessions_df, "key", "session_no", "start", "end", "row_count"
    ) == to_multiset(expected)


def test_session_table_renumbers_only_sessions_affected_by_late_booking(spark, frame):
    def make_delivery(file_date, *bookings):
        return frame(
            SCHEMAS["bookings"], [(*booking, None, file_date) for booking in bookings]
        )

    def list_june_files():
        return {
            path
            for path in spark.table("stored_sessions").inputFiles()
            if "=2021-06" in path
        }

    session_table = SessionTable(spark, "stored_sessions")
    session_table.add(
        make_delivery(date(2021, 6, 10), ("0", "A", "2021-06-10 08:00:00"))
    )
    july_bookings = [
        ("1", "A", "2021-07-06 10:00:00"),
        ("2", "A", "2021-07-06 10:09:00"),
    ]
    session_table.add(
        make_delivery(
            date(2021, 7, 6), *july_bookings, ("3", "B", "2021-07-06 10:00:00")
        )
    )
    original_june_files = list_june_files()

    late_df = make_delivery(
        date(2021, 7, 15), ("4", "A", "2021-07-06 10:05:00"), ("5", "A", "n/a")
    )
    expected = [
        ("0", "A_0", "A_0"),
        ("1", "A_1", "A_1"),
        ("2", "A_1", "A_2"),
        ("3", "B_0", "B_0"),
    ]
    expected += [("4", "A_1", None), ("5", None, None)]
    for _ in range(2):
        session_table.add(late_df)
        labels = collect_multiset(
            session_table.read(), "id_booking", "id_session", "previous_session"
        )
        assert labels == to_multiset(expected)
    assert list_june_files() == original_june_files != set()

    session_table.add(make_delivery(date(2021, 7, 16), ("6", "A", "n/a")))
    assert collect_multiset(
        session_table.read(), "id_booking", "id_session"
    ) == to_multiset([*(label[:2] for label in expected), ("6", None)])


def test_empty_delivery_counts_as_run_without_changing_sessions(spark, frame):
    initial_df = frame(
        SCHEMAS["bookings"], [("1", "A", "2021-07-06", None, date(2021, 7, 6))]
    )
    session_table = SessionTable(spark, "sessions_of_an_idle_day")
    for delivery_df, previous_session in (
        (initial_df, None),
        (initial_df, None),
        (initial_df.limit(0), "A_0"),
    ):
        session_table.add(delivery_df)
        assert collect_multiset(
            session_table.read(), "id_session", "previous_session"
        ) == to_multiset([("A_0", previous_session)])


def test_delivery_prunes_week_partitions_older_than_its_bookings(spark, frame):
    def make_delivery(file_date, *bookings):
        return frame(
            SCHEMAS["bookings"], [(*booking, None, file_date) for booking in bookings]
        )

    session_table = SessionTable(spark, "sessions_with_a_past")
    june_bookings = [
        ("1", "A", "2021-06-09"),
        ("2", "A", "2021-06-10"),
        ("3", None, "2021-06-10"),
    ]
    session_table.add(make_delivery(date(2021, 6, 10), *june_bookings))
    # Corrupt the June files so the job fails if it reads them.
    for file_uri in spark.table("sessions_with_a_past").inputFiles():
        Path(urlsplit(file_uri).path).write_text("unreadable")
    session_table.add(
        make_delivery(
            date(2021, 7, 6), ("4", "A", "2021-07-06"), ("5", None, "2021-07-06")
        )
    )
    session_table.add(
        make_delivery(
            date(2021, 7, 15), ("6", "A", "2021-07-01"), ("7", "new", "1999-01-01")
        )
    )
    july_df = spark.table("sessions_with_a_past").where("file_week > '2021-07-01'")
    expected = [("4", "A_3"), ("5", "1"), ("6", "A_2"), ("7", "new_0")]
    assert collect_multiset(july_df, "id_booking", "id_session") == to_multiset(
        expected
    )


def test_out_of_order_and_interrupted_deliveries_match_full_recompute(
    spark, frame, monkeypatch
):
    rng = random.Random(0)
    original_rewrite = Target.rewrite
    rows = []
    session_table = SessionTable(spark, "sessions_out_of_order")

    def make_delivery(week):
        file_date = date(2021, 7, 1) + timedelta(weeks=week)
        start = datetime(2021, 7, 1)
        for _ in range(200):
            offset = timedelta(seconds=150 * rng.randrange(24) + rng.randrange(2))
            passenger_id = rng.choice([None, *map(str, range(100))])
            rows.append(
                (str(len(rows)), passenger_id, str(start + offset), None, file_date)
            )
        return frame(SCHEMAS["bookings"], rows[-200:])

    def fail_on_summary_rewrite(target, *args):
        if target.name.endswith("_last"):
            raise InterruptedError
        return original_rewrite(target, *args)

    session_table.add(make_delivery(0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Target, "rewrite", fail_on_summary_rewrite)
        session_table.add(make_delivery(1))
    for week in (3, 2):
        session_table.add(make_delivery(week))
    expected_df = assign_sessions(frame(SCHEMAS["bookings"], rows))
    label_columns = ("id_booking", "id_session")
    assert collect_multiset(session_table.read(), *label_columns) == collect_multiset(
        expected_df, *label_columns
    )
