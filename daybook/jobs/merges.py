"""Idempotent merges of changes into a target table by key.

On a partitioned target, only the old and new partitions of the changed keys are rewritten.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from daybook.functions.names import column
from daybook.operators.changes import UPSERT, ChangeFeed, update_rows
from daybook.operators.duplicates import duplicate_keys
from daybook.operators.shaping import align_to_schema
from daybook.operators.skew import HotKeys, find_hot_keys, salted_lookup_join
from daybook.sources.files import exists, require_no_path_overlap
from daybook.sources.quarantine import write_with_quarantine
from daybook.sources.scratch import ScratchFolder
from daybook.sources.tables import Target


@dataclass(frozen=True)
class UpsertCounts:
    """Number of target rows updated and inserted by an upsert."""

    updated: int
    inserted: int


def upsert(
    target: Target,
    changes: DataFrame,
    quarantine_dir: str,
    key: str = "id",
    parents: DataFrame | None = None,
) -> UpsertCounts:
    """Update target rows that match a change by key, and insert changes with new keys.

    Invalid changes are quarantined in `quarantine_dir` with a `reason`: `missing_key` (null key),
    `ambiguous` (duplicate key) or `no_parent` (no match in `parents` on all of its columns).
    """
    flagged_df = _with_rejection_reason(changes, key, parents)
    valid_df = align_to_schema(
        write_with_quarantine(flagged_df, isnull("reason"), quarantine_dir).accepted,
        target.schema,
    )
    with ScratchFolder(target.spark) as scratch:
        hot_keys = find_hot_keys(target.read(), [key])
        matched_df = _find_matched_rows(target, valid_df, key, hot_keys)
        matched_df, updated_count = scratch.store_and_measure(matched_df, count("*"))
        inserts_df = valid_df.join(matched_df.select(key).distinct(), key, "left_anti")
        counts = UpsertCounts(updated_count, inserts_df.count())
        partition_filter = target.partitions_holding(
            matched_df.unionByName(valid_df.select(matched_df.columns))
        )
        merged_df = update_rows(
            target.read(partition_filter), valid_df, key, hot_keys
        ).unionByName(inserts_df)
        target.rewrite(merged_df, partition_filter)
    return counts


def select_parent_keys(parents: DataFrame, key_mapping: Mapping[str, str]) -> DataFrame:
    """Build the `parents` argument of `upsert` from a mapping of change to parent columns."""
    if not key_mapping:
        raise ValueError("a parent table needs a key")
    return parents.select(*map(column, key_mapping.values())).toDF(*key_mapping)


def merge_change_feed(
    target: Target,
    changes: DataFrame,
    quarantine_path: str,
    feed: ChangeFeed = ChangeFeed(),
) -> None:
    """Apply the latest upsert or delete per key, writing invalid changes to `quarantine_path`."""
    require_no_path_overlap(changes, quarantine_path)
    feed.unusable(changes).write.parquet(quarantine_path, "overwrite")
    merge_latest_changes(target, feed.latest(changes), feed)


def merge_latest_changes(
    target: Target, latest_df: DataFrame, feed: ChangeFeed = ChangeFeed()
) -> None:
    """Apply changes that are already deduplicated by key, evaluating them only once."""
    with ScratchFolder(target.spark) as scratch:
        latest_df = scratch.store(latest_df)
        hot_keys, partition_filter = find_hot_keys(target.read(), [feed.key]), None
        if target.partition_columns:
            matched_df = _find_matched_rows(target, latest_df, feed.key, hot_keys)
            upserts_df = latest_df.where(col(feed.kind) == UPSERT).select(
                matched_df.columns
            )
            partition_filter = target.partitions_holding(
                matched_df.unionByName(upserts_df)
            )
        target.rewrite(
            feed.apply(target.read(partition_filter), latest_df, hot_keys),
            partition_filter,
        )


def merge_login_sessions(
    target: Target, source: DataFrame, quarantine_path: str, run_date: date
) -> None:
    """Merge and deduplicate by `session_id`, preferring source rows, then the latest expiry.

    Existing sessions keep their earliest `inserted_dt`, and new ones get the run date. Rows with a
    null `session_id` are saved to `quarantine_path` before being removed from the target. Reruns
    do not quarantine them again.
    """
    partition_filter = _build_merge_partition_filter(target, source, run_date)
    combined_df = (
        target.read(partition_filter)
        .withColumn("in_source", lit(False))
        .unionByName(
            source.withColumn("in_source", lit(True)), allowMissingColumns=True
        )
    )
    null_key_df = combined_df.where(isnull("session_id"))
    if exists(target.spark, quarantine_path):
        quarantined_df = target.spark.read.schema(null_key_df.schema).parquet(
            quarantine_path
        )
        null_key_df = null_key_df.exceptAll(quarantined_df)
    null_key_df.write.parquet(quarantine_path, "append")

    preferred_row = F.max(struct("in_source", "expiry", "id", "data"))
    earliest_inserted_dt = F.min(when(~col("in_source"), col("inserted_dt")))
    inserted_dt = when(bool_and("in_source"), run_date).otherwise(earliest_inserted_dt)
    target.rewrite(
        combined_df.where(col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(preferred_row.alias("best"), inserted_dt.alias("inserted_dt"))
        .select("best.*", "session_id", "inserted_dt"),
        partition_filter,
    )


def _build_merge_partition_filter(
    target: Target, source: DataFrame, run_date: date
) -> Column | None:
    """Match the run date and partitions with a `session_id` that is null, duplicated or in `source`."""
    if target.partition_columns != ["inserted_dt"]:
        return None
    affected_days_df = (
        target.read()
        .select("session_id", struct("inserted_dt").alias("day"))
        .unionByName(source.select("session_id"), allowMissingColumns=True)
        .groupBy("session_id")
        .agg(count("*").alias("rows"), collect_set("day").alias("days"))
        .where((col("rows") > 1) | isnull("session_id"))
        .select(inline("days"))
    )
    return target.partitions_holding(affected_days_df) | (
        col("inserted_dt") == run_date
    )


def _with_rejection_reason(
    changes: DataFrame, key: str, parents: DataFrame | None
) -> DataFrame:
    flagged_df = salted_lookup_join(changes, duplicate_keys(changes, [key]), [key])
    reason = when(isnull(key), "missing_key").when(
        isnotnull("duplicate_count"), "ambiguous"
    )
    if parents is not None:
        parent_keys_df = parents.distinct().withColumn("_has_parent", lit(True))
        flagged_df = salted_lookup_join(flagged_df, parent_keys_df, parents.columns)
        reason = reason.when(isnull("_has_parent"), "no_parent")
    return flagged_df.select(*changes.columns, reason.alias("reason"))


def _find_matched_rows(
    target: Target, changes: DataFrame, key: str, hot_keys: HotKeys
) -> DataFrame:
    """Return the key and partition columns of target rows that match a change."""
    target_keys_df = target.read().select(
        *dict.fromkeys([key, *target.partition_columns])
    )
    return salted_lookup_join(
        target_keys_df, changes.select(key), [key], "left_semi", hot=hot_keys
    )
