"""Detect duplicate keys. Comparisons are null-safe, and strings must match exactly."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    grouping,
    isnull,
    when,
)

from daybook.functions.predicates import any_of
from daybook.operators.shaping import hash_long_strings
from daybook.sources.literals import create_literal_df

_MAX_KEY_CANDIDATE_COLUMNS = 10


def duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each key that occurs more than once, with its `duplicate_count`."""
    key_counts = df.groupBy(*key_cols).agg(count("*").alias("duplicate_count"))
    return key_counts.where(col("duplicate_count") > 1)


def count_duplicate_versions(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Like `duplicate_keys`, but add a `version_count`, which is 1 for exact duplicates."""
    return (
        hash_long_strings(df, value_cols)
        .groupBy(*key_cols, *value_cols)
        .agg(count("*").alias("_copies"))
        .groupBy(*key_cols)
        .agg(
            F.sum("_copies").alias("duplicate_count"), count("*").alias("version_count")
        )
        .where(col("duplicate_count") > 1)
    )


def count_duplicates_per_group(
    df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str]
) -> DataFrame:
    """Return each group's `row_count` and its number of duplicated keys as `duplicate_keys`."""
    return (
        df.groupBy(*group_cols, *key_cols)
        .agg(count("*").alias("_copies"))
        .groupBy(*group_cols)
        .agg(
            F.sum("_copies").alias("row_count"),
            count_if(col("_copies") > 1).alias("duplicate_keys"),
        )
    )


def profile_candidate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute uniqueness and null metrics for every non-empty subset of `columns` in one scan."""
    if not 0 < len(columns) <= _MAX_KEY_CANDIDATE_COLUMNS:
        raise ValueError(f"give between 1 and {_MAX_KEY_CANDIDATE_COLUMNS} columns")
    subsets = [
        subset
        for size in range(1, len(columns) + 1)
        for subset in combinations(columns, size)
    ]
    in_grouping_set = {name: grouping(name) == 0 for name in columns}
    key_counts = df.groupingSets(subsets, *columns).agg(
        concat_ws(",", *[when(in_grouping_set[name], name) for name in columns]).alias(
            "key_cols"
        ),
        any_of(in_grouping_set[name] & isnull(name) for name in columns).alias(
            "_has_null"
        ),
        count("*").alias("_copies"),
    )
    # Placeholders ensure that every subset has an output row, even if the table is empty.
    placeholders = create_literal_df(
        df.sparkSession,
        [(",".join(subset), False, 0) for subset in subsets],
        "key_cols string, _has_null boolean, _copies bigint",
    )
    rows_per_key = col("_copies")
    return (
        key_counts.select(*placeholders.columns)
        .unionByName(placeholders)
        .groupBy("key_cols")
        .agg(
            count_if(rows_per_key > 0).alias("distinct_keys"),
            count_if(rows_per_key > 1).alias("duplicate_keys"),
            (F.sum(rows_per_key) - count_if(rows_per_key > 0)).alias("surplus_rows"),
            F.sum(when(col("_has_null"), rows_per_key).otherwise(0)).alias("null_rows"),
        )
    )
