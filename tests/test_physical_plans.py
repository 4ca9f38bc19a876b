"""Check the physical plan properties that determine job performance on large tables."""

import re

import pytest

from daybook.operators.sampling import sample_per_key
from daybook.plans.windows import LoadWindow
from daybook.queries import cohorts, coverage, merges, profiles, quality, sessions
from daybook.queries.standing import RUN_DATE, STAGING_TABLE
from daybook.settings import session_setting
from daybook.sources.datasets import read_dataset
from tests.helpers import get_physical_plan, collect_multiset


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        yield


def pushed_filters(df):
    return re.search(r"PushedFilters: \[(.*)\], ReadSchema", get_physical_plan(df))[1]


@pytest.mark.parametrize(
    "query",
    [
        sessions.booking_sessions,
        sessions.sessions_tie_reset,
        sessions.booking_gaps,
        sessions.session_summary,
    ],
)
def test_unskewed_sessions_shuffle_once_and_read_three_columns(spark, data_root, query):
    plan = get_physical_plan(query(spark, str(data_root / "sf0.001")))
    assert plan.count("Exchange") == 1
    assert (
        "ReadSchema: struct<id:string,id_passenger:string,date_created:string>" in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        sessions.session_gap_sweep,
        quality.candidate_keys,
        quality.declarative_filter,
        coverage.volume_anomaly_check,
        profiles.late_arrival_profile,
    ],
)
def test_multi_part_reports_scan_table_once(spark, sample_dir, query):
    assert get_physical_plan(query(spark, sample_dir)).count("FileScan") == 1


def test_load_window_predicate_is_pushed_down(spark, sample_dir):
    in_window = LoadWindow.daily(RUN_DATE, ["IN", "HK"]).slices().contain_row()
    filters = pushed_filters(
        read_dataset(spark, sample_dir, STAGING_TABLE).where(in_window)
    )
    assert "GreaterThanOrEqual(created_at,2025-03-09)" in filters
    assert (
        "LessThan(created_at,2025-03-10)" in filters
        and "In(country, [HK,IN])" in filters
    )


def test_rankings_apply_window_group_limit_before_each_shuffle(spark, sample_dir):
    plan = get_physical_plan(sessions.longest_sessions(spark, sample_dir))
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2


def test_load_window_plan_pushes_down_date_and_country_filters(spark, sample_dir):
    plan = get_physical_plan(coverage.load_window_plan(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(created_at,2025-03-09)" in plan and "In(country, [" in plan
    )


def test_records_as_of_pushes_down_timestamp_filter(spark, sample_dir):
    filters = pushed_filters(merges.records_as_of(spark, sample_dir))
    assert "LessThanOrEqual(changed_at,2025-03-06" in filters


def test_bookings_are_filtered_to_new_passengers_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(cohorts.new_passenger_bookings(spark, sample_dir))
    assert (
        "Exchange"
        not in re.search(r"LeftSemi(.*?)bookings.parquet", plan, re.DOTALL)[1]
    )


def test_sampling_avoids_shuffle_and_is_independent_of_file_splits(spark, awkward_dir):
    def sample():
        return sample_per_key(
            read_dataset(spark, awkward_dir, STAGING_TABLE), "country", {"IN": 0.5}, 1
        )

    assert "Exchange" not in get_physical_plan(sample())
    baseline = collect_multiset(sample())
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4k"):
        assert collect_multiset(sample()) == baseline != {}
