from datetime import date

import pytest

from daybook.jobs import backfills, reloads
from daybook.plans.backfills import requests_from_config
from daybook.plans.dates import DateRange
from daybook.plans.slices import SliceColumns, Slices
from daybook.plans.windows import LoadWindow
from daybook.sources.datasets import SCHEMAS
from tests.helpers import to_multiset, collect_multiset

SCHEMA = "id int, created_at date, country string"
D1, D2, D3, D4 = DateRange(date(2025, 3, 1), date(2025, 3, 4))
TARGET_ROWS = [
    (1, D1, "IN"),
    (2, D1, "HK"),
    (3, D1, None),
    (4, D2, "IN"),
    (5, D3, "IN"),
]
TARGET_ROWS += [(6, None, "IN")]
STAGING_ROWS = [
    (11, D1, "IN"),
    (11, D1, "IN"),
    (12, D1, "HK"),
    (13, D3, "IN"),
    (14, D3, None),
]
STAGING_ROWS += [(15, D4, "IN"), (16, None, "IN")]


@pytest.fixture(
    params=[[], ["created_at"], ["country"], ["created_at", "country"]],
    ids=lambda columns: "+".join(columns) or "unpartitioned",
)
def any_target(request, table):
    return table(SCHEMA, TARGET_ROWS, request.param)


@pytest.fixture
def target(table):
    return table(SCHEMA, TARGET_ROWS, ["created_at"])


@pytest.fixture
def source(frame):
    return frame(SCHEMA, STAGING_ROWS)


def collect_sorted_ids(target):
    return sorted(row.id for row in target.read().collect())


@pytest.mark.parametrize(
    "countries, expected", [(["IN"], [2, 3, 5, 6, 11, 11]), (None, [5, 6, 11, 11, 12])]
)
def test_replace_slices_is_exact_and_idempotent_for_any_partitioning(
    any_target, source, countries, expected
):
    for _ in range(2):
        reloads.replace_slices(
            any_target, source, Slices.of(DateRange(D1, D2), countries)
        )
        assert collect_sorted_ids(any_target) == expected


def test_delete_slices_returns_affected_dates(any_target):
    assert reloads.delete_slices(any_target, Slices.of(DateRange(D1, D4), ["HK"])) == [
        D1
    ]
    assert reloads.delete_slices(any_target, Slices.of(DateRange(D2, D4))) == [D2, D3]
    assert reloads.delete_slices(any_target, Slices.of(DateRange(D2, D4))) == []
    assert collect_sorted_ids(any_target) == [1, 3, 6]


def test_unaffected_partitions_are_not_rewritten(target, source):
    def get_unaffected_files():
        return {path for path in target.read().inputFiles() if f"={D1}" not in path}

    files_before = get_unaffected_files()
    first_day = DateRange(D1, D1)
    reloads.replace_slices(target, source, Slices.of(first_day, ["IN"]))
    reloads.replace_slices(target, source, Slices.of(first_day))
    reloads.delete_slices(target, Slices.of(first_day))
    assert get_unaffected_files() == files_before and len(files_before) == 3


def test_empty_slice_selection_is_noop(target, source):
    files_before = target.read().inputFiles()
    for empty_slices in (
        Slices.of(DateRange(D3, D1)),
        Slices.of(DateRange(D1, D3), []),
    ):
        reloads.replace_slices(target, source, empty_slices)
        assert reloads.delete_slices(target, empty_slices) == []
    assert sorted(target.read().inputFiles()) == sorted(files_before)


def test_supports_custom_slice_columns(table, source):
    target = table("id int, dt date, market string", TARGET_ROWS, ["dt"])
    renamed_df = source.toDF("id", "dt", "market")
    slice_cols = SliceColumns("dt", "market")
    reloads.reload_recent_days(target, renamed_df, D4, ["IN"], days=2, by=slice_cols)
    assert collect_sorted_ids(target) == [1, 2, 3, 4, 6, 13, 15]


def test_load_missing_slices_skips_existing_slices_and_is_idempotent(target, source):
    slices = Slices.of(DateRange(D1, D4))
    report_df = reloads.load_missing_slices(target, source, slices)
    assert reloads.load_missing_slices(target, source, slices).isEmpty()
    assert collect_multiset(report_df) == to_multiset([(D3, None, 1), (D4, "IN", 1)])
    assert collect_sorted_ids(target) == [1, 2, 3, 4, 5, 6, 14, 15]


def test_reloads_only_differing_slices(target, frame):
    source = frame(
        SCHEMA,
        [
            TARGET_ROWS[0],
            (12, D1, "HK"),
            TARGET_ROWS[4],
            TARGET_ROWS[4],
            (15, D4, "IN"),
        ],
    )
    window = LoadWindow.daily(D4, ["IN", "HK"], start_offset=3, end_offset=0)
    differing_slices = [(D1, "HK"), (D2, "IN"), (D3, "IN"), (D4, "IN")]
    assert reloads.reload_differing_slices(target, source, window) == differing_slices
    assert reloads.reload_differing_slices(target, source, window) == []
    assert collect_sorted_ids(target) == [1, 3, 5, 5, 6, 12, 15]


def test_slices_failing_validation_keep_existing_rows(target, source):
    window = LoadWindow.daily(D3, ["IN", "HK"], start_offset=2)
    for _ in range(2):
        report_df = reloads.publish_validated_slices(target, source, window)
        assert collect_sorted_ids(target) == [1, 3, 4, 5, 6, 12]
    held_slices = [
        (D1, "IN", 2, 1, "held"),
        (D2, "IN", 0, 0, "held"),
        (D2, "HK", 0, 0, "held"),
    ]
    assert collect_multiset(report_df) == to_multiset(
        [*held_slices, (D1, "HK", 1, 0, "published")]
    )


def test_catch_up_uses_latest_run_state_per_slice(target, source, table):
    attempts = [(1, D1, "IN", "success"), (2, D1, "IN", None), (3, D3, "IN", "failed")]
    run_log = table(SCHEMAS["load_runs"], [*attempts, (7, D3, "IN", "queued")])

    def run_catch_up():
        return backfills.reload_unsettled_slices(
            target, source, run_log, DateRange(D1, D4), ["IN", "HK"]
        )

    first_run = run_catch_up()
    second_run = run_catch_up()
    assert first_run.reloaded == [(D1, "IN"), (D1, "HK"), (D3, "HK")]
    assert first_run.skipped == {(D3, "IN"): "queued"}
    assert second_run.reloaded == [] and len(second_run.skipped) == 4
    assert collect_sorted_ids(target) == [3, 4, 5, 6, 11, 11, 12]
    logged_runs = collect_multiset(
        run_log.read().where("run_id > 7"), "run_id", "run_state"
    )
    assert logged_runs == to_multiset((run_id, "success") for run_id in (8, 9, 10))


def test_backfill_requests_apply_sequentially_and_are_idempotent(spark, target, table):
    tables = {"target": target.name, "source": table(SCHEMA, STAGING_ROWS).name}
    config = [
        tables | {"action": "delete", "dates": [str(D1)], "start": str(D2)},
        tables
        | {"action": "only_new", "start": str(D1), "end": str(D3), "countries": ["IN"]},
    ]
    for _ in range(2):
        backfills.apply_requests(spark, requests_from_config(config))
        assert collect_sorted_ids(target) == [4, 5, 6, 11, 11]
    (single_request,) = requests_from_config(tables | {"dates": [str(D3)]})
    backfills.apply_requests(spark, single_request)
    assert collect_sorted_ids(target) == [4, 6, 11, 11, 13, 14]
