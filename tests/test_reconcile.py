from daybook.operators.duplicates import count_duplicate_versions
from daybook.operators.reconcile import find_mismatched_keys, reconcile_groups
from tests.helpers import to_multiset, collect_multiset

SCHEMA = "id int, text string"
LONG_TEXT = "x" * 20_000
SOURCE_ROWS = [
    (1, LONG_TEXT),
    (2, LONG_TEXT + "a"),
    (3, None),
    (4, ""),
    (5, "a"),
    (None, "a"),
]
TARGET_ROWS = [
    (1, LONG_TEXT),
    (2, LONG_TEXT + "b"),
    (3, None),
    (3, None),
    (4, None),
    (6, "a"),
]


def test_classifies_each_mismatch_type(frame):
    mismatches_df = find_mismatched_keys(
        frame(SCHEMA, SOURCE_ROWS), frame(SCHEMA, TARGET_ROWS), "id", ["text"]
    )
    expected = {2: "changed", 3: "copies", 4: "changed", 5: "missing", 6: "orphan"}
    assert collect_multiset(mismatches_df, "id", "difference") == to_multiset(
        expected.items()
    )


def test_reconciliation_matches_identical_rows_one_to_one(frame):
    reconciled_df = reconcile_groups(
        frame(SCHEMA, SOURCE_ROWS), frame(SCHEMA, TARGET_ROWS), ["id"], ["text"]
    )
    unmatched = collect_multiset(
        reconciled_df.where("NOT in_sync"), "id", "missing_rows", "surplus_rows"
    )
    assert unmatched == to_multiset(
        [(2, 1, 1), (3, 0, 1), (4, 1, 1), (5, 1, 0), (6, 0, 1), (None, 1, 0)]
    )


def test_version_count_compares_long_strings_in_full(frame):
    versions_df = count_duplicate_versions(
        frame(SCHEMA, SOURCE_ROWS + TARGET_ROWS), ["id"], ["text"]
    )
    assert collect_multiset(versions_df) == to_multiset(
        [(1, 2, 1), (2, 2, 2), (3, 3, 1), (4, 2, 2)]
    )
