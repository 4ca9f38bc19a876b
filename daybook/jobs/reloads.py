"""Idempotent jobs that replace, delete and backfill slices of a target table.

If the target is partitioned by day, only the affected partitions are read or written. Other
layouts give the same result but require a full table rewrite.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from daybook.functions.predicates import is_not_true
from daybook.operators.duplicates import count_duplicates_per_group
from daybook.operators.reconcile import find_missing_groups, reconcile_groups
from daybook.operators.shaping import align_to_schema
from daybook.operators.skew import salted_lookup_join
from daybook.plans.dates import build_date_ranges
from daybook.plans.slices import DEFAULT_SLICE_COLUMNS, SliceColumns, Slices
from daybook.plans.windows import LoadWindow
from daybook.sources.literals import create_literal_df
from daybook.sources.scratch import materialize
from daybook.sources.tables import Target

log = logging.getLogger(__name__)

ROLLING_DAYS = 9


def replace_slices(target: Target, source: DataFrame, slices: Slices) -> None:
    """Overwrite each slice with its source rows, clearing it if the source has none."""
    if not slices:
        return
    replacement_df = align_to_schema(source.where(slices.contain_row()), target.schema)
    if _is_partition_aligned(target, slices):
        target.rewrite(replacement_df, slices.contain_row())
        return
    is_partitioned_by_day = slices.by.day in target.partition_columns
    partition_filter = slices.on_their_days() if is_partitioned_by_day else None
    unchanged_df = target.read(partition_filter).where(
        is_not_true(slices.contain_row())
    )
    target.rewrite(unchanged_df.unionByName(replacement_df), partition_filter)


def delete_slices(target: Target, slices: Slices) -> list[date]:
    """Delete all rows in the given slices and return the affected days."""
    if _is_partition_aligned(target, slices):
        partitions_to_drop = target.partitions(slices.contain_row())
        day_index = target.partition_columns.index(slices.by.day)
        days = {
            date.fromisoformat(partition[day_index][:10])
            for partition in partitions_to_drop
        }
        target.drop_partitions(partitions_to_drop)
    else:
        days = _collect_distinct_days(
            target.read().where(slices.contain_row()), slices.by
        )
        if days:
            replace_slices(target, target.read().limit(0), slices)
    log.info(
        "deleted from %s: %s",
        target.name,
        ", ".join(map(str, build_date_ranges(days))) or "nothing",
    )
    return sorted(days)


def reload_window(
    target: Target,
    source: DataFrame,
    window: LoadWindow,
    by: SliceColumns = DEFAULT_SLICE_COLUMNS,
) -> None:
    """Replace the slices in a load window, setting `load_type` if the target has that column."""
    log.info("%s reload of %s", window.load_type, window.days)
    tagged_df = source.withColumn("load_type", lit(window.load_type))
    replace_slices(target, tagged_df, window.slices(by))


def reload_recent_days(
    target: Target,
    source: DataFrame,
    run_date: date,
    countries: list[str],
    days: int = ROLLING_DAYS,
    by: SliceColumns = DEFAULT_SLICE_COLUMNS,
) -> None:
    """Reload a rolling window ending on the run date to pick up late data and corrections."""
    reload_window(
        target, source, LoadWindow.daily(run_date, countries, days - 1, 0), by
    )


def load_missing_slices(target: Target, source: DataFrame, slices: Slices) -> DataFrame:
    """Append source slices that have no rows in the target and return a report of them.

    A null country is treated as a distinct value.
    """
    by = slices.by
    source, target_df = (
        df.where(slices.contain_row()).withColumn("_day", to_date(by.day))
        for df in (source, target.read())
    )
    slice_key = ["_day", by.country]
    missing_df = materialize(find_missing_groups(source, target_df, slice_key))
    report = missing_df.withColumnRenamed("_day", by.day)
    if date_ranges := build_date_ranges(_collect_distinct_days(report, by)):
        log.info("%s lacks slices on %s", target.name, ", ".join(map(str, date_ranges)))
        candidates_df = source.where(Slices.of(date_ranges, by=by).on_their_days())
        target.append(
            salted_lookup_join(
                candidates_df, missing_df, slice_key, "left_semi", nulls_match=True
            )
        )
    return report


def reload_differing_slices(
    target: Target,
    source: DataFrame,
    window: LoadWindow,
    by: SliceColumns = DEFAULT_SLICE_COLUMNS,
) -> list[tuple[date, str]]:
    """Reload the slices in a window that differ from the source and return their keys."""
    source_df, target_df = (
        df.where(window.slices(by).contain_row()).withColumn("_day", to_date(by.day))
        for df in (align_to_schema(source, target.schema), target.read())
    )
    value_columns = [name for name in target.schema.names if name != by.country]
    comparison_df = reconcile_groups(
        source_df, target_df, ["_day", by.country], value_columns
    )
    # Safe to collect: at most one row per day and country in the window.
    mismatched_slices = sorted(
        row[:2] for row in comparison_df.where(~col("in_sync")).collect()
    )
    replace_slices(target, source, Slices.listed(mismatched_slices, by))
    return mismatched_slices


def publish_validated_slices(
    target: Target,
    source: DataFrame,
    window: LoadWindow,
    key: str = "id",
    by: SliceColumns = DEFAULT_SLICE_COLUMNS,
) -> DataFrame:
    """Publish non-empty slices with no duplicate keys and report on every slice in the window.

    Slices that fail validation are reported as `held` and left unchanged in the target.
    """
    candidates_df = source.where(window.slices(by).contain_row()).withColumn(
        by.day, to_date(by.day)
    )
    # Safe to collect: at most one row per day and country in the window.
    count_rows = count_duplicates_per_group(candidates_df, by, [key]).collect()
    counts_by_slice = {(day, country): counts for day, country, *counts in count_rows}

    report_rows, valid_slices = [], []
    for day in window.days:
        for country in window.countries:
            row_count, duplicate_count = counts_by_slice.get((day, country), (0, 0))
            is_valid = row_count > 0 and duplicate_count == 0
            report_rows.append(
                (
                    day,
                    country,
                    row_count,
                    duplicate_count,
                    "published" if is_valid else "held",
                )
            )
            if is_valid:
                valid_slices.append((day, country))
    replace_slices(target, source, Slices.listed(valid_slices, by))

    schema = "day date, country string, source_rows bigint, duplicate_keys bigint, status string"
    return create_literal_df(target.spark, report_rows, schema).withColumnsRenamed(
        by._asdict()
    )


def _is_partition_aligned(target: Target, slices: Slices) -> bool:
    filter_columns = [slices.by.day] if slices.are_whole_days else slices.by
    return set(filter_columns) <= set(target.partition_columns)


def _collect_distinct_days(df: DataFrame, by: SliceColumns) -> set[date]:
    return {day for (day,) in df.select(to_date(by.day)).distinct().collect()}
