from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from daybook.jobs import cleanup, merges
from daybook.sources.datasets import SCHEMAS
from tests.helpers import to_multiset, collect_multiset

SCHEMA = "id bigint, amount int, day date"
D1, D2, D3 = (date(2025, 3, day) for day in (1, 2, 3))
TARGET_ROWS = [(1, 10, D1), (1, 10, D1), (2, 20, None), (3, 30, D3), (None, 40, D3)]
NOON = datetime(2025, 3, 5, 12)
ONE = datetime(2025, 3, 5, 13)


@pytest.fixture(params=[[], ["day"]], ids=["unpartitioned", "by_day"])
def target(request, table):
    return table(SCHEMA, TARGET_ROWS, request.param)


def test_upsert_updates_inserts_and_quarantines_invalid_changes(
    spark, target, frame, tmp_path
):
    invalid_rows = [(3, 31, D2), (3, 31, D2), (None, 1, D2), (2, 21, D3), (6, 60, None)]
    changes_df = frame(SCHEMA, [(1, None, D2), (5, 50, D2), *invalid_rows])
    parents_df = frame("day date", [(D2,), (D2,), (None,)])
    expected = to_multiset(
        [(1, None, D2), (1, None, D2), *TARGET_ROWS[2:], (5, 50, D2)]
    )

    for expected_counts in (merges.UpsertCounts(2, 1), merges.UpsertCounts(3, 0)):
        assert (
            merges.upsert(target, changes_df, f"{tmp_path}/changes", parents=parents_df)
            == expected_counts
        )
        assert collect_multiset(target.read()) == expected
    quarantined_df = spark.read.parquet(f"{tmp_path}/changes/outcome=quarantined")
    reasons = ["ambiguous", "ambiguous", "missing_key", "no_parent", "no_parent"]
    assert collect_multiset(quarantined_df) == to_multiset(
        (*row, reason) for row, reason in zip(invalid_rows, reasons)
    )


def test_change_feed_applies_latest_change_and_skips_unaffected_partitions(
    spark, target, frame, tmp_path
):
    changes_df = frame(
        f"change_id bigint, change_type string, changed_at timestamp_ntz, {SCHEMA}",
        [
            (1, "upsert", ONE, 1, 11, D2),
            (2, "delete", NOON, 1, None, None),
            (3, "upsert", NOON, 2, 21, D2),
            (4, "delete", NOON, 2, None, None),
            (5, "delete", NOON, 9, None, None),
            (6, "DELETE", NOON, 3, None, None),
            (7, "delete", None, 3, None, None),
            (8, "delete", NOON, None, None, None),
        ],
    )
    unaffected_files = {path for path in target.read().inputFiles() if f"={D3}" in path}
    for _ in range(2):
        merges.merge_change_feed(target, changes_df, f"{tmp_path}/unusable")
        assert collect_multiset(target.read()) == to_multiset(
            [(1, 11, D2), *TARGET_ROWS[3:]]
        )
    assert unaffected_files <= set(target.read().inputFiles())
    quarantined_rows = collect_multiset(
        spark.read.parquet(f"{tmp_path}/unusable"), "change_id", "reason"
    )
    assert quarantined_rows == to_multiset(
        [(6, "unknown_type"), (7, "missing_time"), (8, "missing_key")]
    )


@pytest.mark.parametrize("partition_by", [[], ["inserted_dt"]])
def test_login_sessions_merge_by_token(spark, table, frame, tmp_path, partition_by):
    target_rows = [
        (1, "a", ONE, "t", D2),
        (1, "a", ONE, "t", D1),
        (2, "b", None, "u", None),
    ]
    target = table(
        SCHEMAS["session_tgt"], [*target_rows, (3, "c", None, None, D1)], partition_by
    )
    source_rows = [(4, "d", NOON, "t"), (5, "e", None, "t"), (6, "f", None, "T")]
    source_df = frame(
        SCHEMAS["session_src"], [*source_rows, *[(7, "g", None, None)] * 2]
    )
    unaffected_files = {
        path for path in target.read().inputFiles() if "DEFAULT_PARTITION" in path
    }
    for run_date in (D3, date(2025, 4, 1)):
        merges.merge_login_sessions(
            target, source_df, f"{tmp_path}/tokenless", run_date
        )
        assert collect_multiset(target.read()) == to_multiset(
            [(*source_rows[0], D1), target_rows[2], (*source_rows[2], D3)]
        )
    assert unaffected_files <= set(target.read().inputFiles())
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/tokenless"), "id"
    ) == to_multiset(zip([3, 7, 7]))


def test_delete_where_keeps_rows_when_predicate_is_null(target):
    assert [cleanup.delete_where(target, col("id") != 3) for _ in range(2)] == [3, 0]
    assert collect_multiset(target.read()) == to_multiset(TARGET_ROWS[3:])


def test_deduplicate_rows_is_idempotent(target):
    unaffected_files = {path for path in target.read().inputFiles() if f"={D3}" in path}
    assert [cleanup.deduplicate_rows(target) for _ in range(2)] == [1, 0]
    assert unaffected_files <= set(target.read().inputFiles())
    assert collect_multiset(target.read()) == to_multiset(TARGET_ROWS[1:])
