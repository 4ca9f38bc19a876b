from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.operators.coverage import count_rows_by_day, count_rows_by_slice
from daybook.plans.backfills import requests_from_config
from daybook.plans.dates import DateRange, build_date_ranges
from daybook.plans.slices import Slices
from daybook.plans.windows import LoadWindow, overrides_from_config, resolve_window
from tests.helpers import to_multiset, collect_multiset

TODAY = date(2025, 3, 10)
DAILY_WINDOW = LoadWindow.daily(TODAY, ["IN", "HK"])
RANGES = st.builds(
    lambda start, days: DateRange(start, start + timedelta(days)),
    st.dates(date(2023, 1, 1), date(2025, 1, 1)),
    st.integers(-3, 90),
)


@settings(max_examples=200)
@given(RANGES, st.integers(1, 40))
def test_chunks_cover_range_without_gaps_or_overlaps(date_range, chunk_size):
    chunks = date_range.chunks(chunk_size)
    assert [day for chunk in chunks for day in chunk] == list(date_range)
    assert all(len(chunk) == chunk_size for chunk in chunks[:-1])


@settings(max_examples=200)
@given(RANGES, st.lists(st.integers(0, 50)), st.integers(1, 12))
def test_balanced_chunks_cover_range_within_row_limit(
    date_range, daily_counts, num_chunks
):
    rows_per_day = dict(zip(date_range, daily_counts))
    chunks = date_range.balanced_chunks(rows_per_day, num_chunks)
    assert [day for chunk in chunks for day in chunk] == list(date_range)
    for chunk in chunks:
        row_count = sum(rows_per_day.get(day, 0) for day in chunk)
        assert len(chunk) == 1 or (row_count - 1) * num_chunks < sum(
            rows_per_day.values()
        )


def test_build_date_ranges_deduplicates_dates_and_ignores_open_ended_ranges():
    dates = [date(2025, 1, 2), date(2025, 1, 9)]
    ranges = build_date_ranges(dates, date(2025, 1, 1), date(2025, 1, 3))
    assert list(map(str, ranges)) == [
        "2025-01-01..2025-01-03",
        "2025-01-09..2025-01-09",
    ]
    for single_bound in ({"start": date(2024, 1, 1)}, {"end": TODAY}):
        assert build_date_ranges(dates, **single_bound) == build_date_ranges(dates)


def test_daily_windows():
    assert str(DAILY_WINDOW.days) == "2025-03-09..2025-03-09"
    assert str(LoadWindow.daily(TODAY, ["IN"], 7, 1).days) == "2025-03-03..2025-03-09"
    assert not LoadWindow.daily(TODAY, ["IN"], 2, 3).slices()
    assert not LoadWindow.daily(TODAY, [None]).slices()


def test_resolve_window_uses_last_override_for_run_date_with_daily_defaults(spark):
    requests = [
        {
            "sales": {
                "execution_time": "2025-03-10",
                "aod_end": "2025-01-31",
                "cc_list": ["PK"],
            }
        },
        {
            "sales": {
                "execution_time": "2025-03-10",
                "aod_start": "2025-01-01",
                "aod": "2025-02-01",
            }
        },
        {"sales": {"execution_time": "2025-03-12", "cc_list": ["MY"]}},
        {"Sales": {"execution_time": "2025-03-10", "cc_list": ["ID", None, "ID"]}},
    ]
    overrides = overrides_from_config(spark, {"pipeline_name": requests})
    since_new_year = DateRange(date(2025, 1, 1), DAILY_WINDOW.days.end)
    expected = LoadWindow(
        date(2025, 2, 1), since_new_year, DAILY_WINDOW.countries, "historical"
    )
    assert resolve_window(overrides, "sales", DAILY_WINDOW, TODAY) == expected
    assert resolve_window(overrides, "Sales", DAILY_WINDOW, TODAY).countries == ("ID",)
    assert (
        resolve_window(overrides, "sales", DAILY_WINDOW, date(2025, 3, 11))
        == DAILY_WINDOW
    )
    assert resolve_window(overrides, "stock", DAILY_WINDOW, TODAY) == DAILY_WINDOW


def test_row_counts_include_leap_day_and_cover_full_days(frame):
    timestamps = [
        datetime(2024, 2, 29, 23, 59),
        datetime(2024, 3, 1, 12),
        datetime(2024, 3, 2),
        None,
    ]
    df = frame(
        "created_at timestamp_ntz, country string", [(ts, "IN") for ts in timestamps]
    )
    date_range = DateRange(date(2024, 2, 28), date(2024, 3, 1))
    assert collect_multiset(count_rows_by_day(df, date_range)) == to_multiset(
        zip(date_range, [0, 1, 1])
    )
    assert df.where(Slices.of(date_range, ["IN"]).contain_row()).count() == 2

    reversed_range = DateRange(date_range.end, date_range.start)
    assert count_rows_by_day(df, reversed_range).isEmpty()
    assert count_rows_by_slice(df, reversed_range, ["IN"]).isEmpty()
    assert count_rows_by_slice(df, date_range, []).isEmpty()


def test_non_contiguous_slices_select_only_matching_rows(frame):
    date_range = DateRange.days_back(TODAY, 59, 0)
    all_slices = [(day, country) for day in date_range for country in ("IN", "HK")]
    selected = all_slices[::7]
    df = frame(
        "created_at date, country string", [*all_slices, (None, "IN"), (TODAY, None)]
    )
    assert collect_multiset(
        df.where(Slices.listed(selected).contain_row())
    ) == to_multiset(selected)
    assert df.where(Slices.listed(selected[:-1]).on_their_days()).count() == 2 * len(
        selected[:-1]
    )


@pytest.mark.parametrize(
    "config, complaint",
    [
        ({"source": "s", "dates": ["2025-01-01"]}, "needs a target"),
        ({"target": "t", "action": "reload"}, "needs a source"),
        ({"target": "t", "action": "truncate"}, "not a valid Action"),
        ({"target": "t", "action": "delete", "country": "IN"}, "unknown settings"),
        ({"target": "t", "action": "delete", "countries": "IN"}, "a list of countries"),
    ],
)
def test_rejects_invalid_backfill_requests(config, complaint):
    with pytest.raises(ValueError, match=complaint):
        requests_from_config(config)
