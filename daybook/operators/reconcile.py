"""Reconcile a load's source with its target.

The two sides are unioned and counted per distinct row rather than joined. Duplicate rows and keys
are therefore aggregated before the shuffle and cannot fan out, and comparisons are null-safe
without special handling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, greatest, lit, when

from daybook.operators.shaping import hash_long_strings


def reconcile_groups(
    source: DataFrame,
    target: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Count each side's total and unmatched rows per group, matching equal rows one-to-one."""
    count_diff = col("source_rows") - col("target_rows")
    return (
        _count_row_versions(source, target, group_cols, value_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("target_rows").alias("target_rows"),
            F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
            F.sum(greatest(-count_diff, lit(0))).alias("surplus_rows"),
        )
        .withColumn("in_sync", (col("missing_rows") == 0) & (col("surplus_rows") == 0))
    )


def find_mismatched_keys(
    source: DataFrame, target: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the non-null keys whose rows differ between source and target.

    `difference` is `missing` (not in the target), `orphan` (not in the source), `changed`
    (different values) or `copies` (same values but different row counts).
    """
    source_count = col("source_rows")
    target_count = col("target_rows")
    difference = (
        when(F.sum(target_count) == 0, "missing")
        .when(F.sum(source_count) == 0, "orphan")
        .when(bool_or((source_count == 0) | (target_count == 0)), "changed")
        .when(bool_or(source_count != target_count), "copies")
    )
    return (
        _count_row_versions(source, target, [key], value_cols)
        .where(col(key).isNotNull())
        .groupBy(key)
        .agg(
            difference.alias("difference"),
            F.sum(source_count).alias("source_rows"),
            F.sum(target_count).alias("target_rows"),
        )
        .where(col("difference").isNotNull())
    )


def find_missing_groups(
    source: DataFrame, target: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the groups that exist only in the source, with their `source_rows`."""
    group_counts = count_source_and_target_rows(source, target, group_cols)
    return group_counts.where(col("target_rows") == 0).drop("target_rows")


def count_source_and_target_rows(
    source: DataFrame, target: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count `source_rows` and `target_rows` for each combination of values in `group_cols`."""
    return (
        source.select(*group_cols, lit(True).alias("_in_source"))
        .unionByName(target.select(*group_cols, lit(False).alias("_in_source")))
        .groupBy(*group_cols)
        .agg(
            count_if(col("_in_source")).alias("source_rows"),
            count_if(~col("_in_source")).alias("target_rows"),
        )
    )


def _count_row_versions(
    source: DataFrame,
    target: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    hashed_dfs = (hash_long_strings(df, value_cols) for df in (source, target))
    return count_source_and_target_rows(*hashed_dfs, [*key_cols, *value_cols])
