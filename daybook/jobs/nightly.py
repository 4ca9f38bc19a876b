"""Nightly pipeline for one table: reload, upsert, run quality checks and refresh statistics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs.merges import UpsertCounts, select_parent_keys, upsert
from daybook.jobs.reloads import ROLLING_DAYS, reload_recent_days
from daybook.operators.changes import UPSERT, ChangeFeed
from daybook.operators.quality import enforce, run_checks
from daybook.plans.checks import DUPLICATES, ROW_COUNT, Check
from daybook.plans.slices import DEFAULT_SLICE_COLUMNS, SliceColumns
from daybook.sources.statistics import refresh_statistics
from daybook.sources.tables import Target, read_table


@dataclass(frozen=True)
class NightlyConfig:
    """Tables and settings for a nightly run.

    Attributes:
        source: The staging table.
        target: The table to update.
        changes: The table of pending changes. Only upserts are applied.
        screening_folder: The quarantine directory for rejected changes and their reasons.
        countries: The countries to reload.
        days: The number of days to reload, ending on the run date.
        key: The merge key, which is expected to be unique.
        parent_table: An optional table in which each change must have a matching row.
        parent_key: A mapping from foreign key columns in `changes` to parent table columns.
    """

    source: str
    target: str
    changes: str
    screening_folder: str
    countries: Sequence[str]
    days: int = ROLLING_DAYS
    key: str = "id"
    parent_table: str | None = None
    parent_key: Mapping[str, str] = field(default_factory=dict)
    day_column: str = DEFAULT_SLICE_COLUMNS.day
    country_column: str = DEFAULT_SLICE_COLUMNS.country


def run_nightly_pipeline(
    spark: SparkSession, config: NightlyConfig, run_date: date
) -> tuple[UpsertCounts, DataFrame]:
    """Run the four stages in order and return the upsert counts and data quality report.

    An empty target is a critical failure; duplicate keys are not. A failed stage or critical check
    aborts the run without rolling back earlier writes.
    """
    target = Target(spark, config.target)
    source = read_table(spark, config.source)
    changes = read_table(spark, config.changes)
    upserts_df = changes.where(changes[ChangeFeed.kind] == UPSERT)
    parents = None
    if config.parent_table:
        parents = select_parent_keys(
            read_table(spark, config.parent_table), config.parent_key
        )

    slice_columns = SliceColumns(config.day_column, config.country_column)
    reload_recent_days(
        target, source, run_date, config.countries, config.days, slice_columns
    )
    counts = upsert(target, upserts_df, config.screening_folder, config.key, parents)
    row_count_check = Check(1, ROW_COUNT, target.name, lower=1)
    uniqueness_check = Check(
        2, DUPLICATES, target.name, key_columns=(config.key,), upper=0, critical=False
    )
    report = run_checks(spark, [row_count_check, uniqueness_check])
    enforce(report)
    refresh_statistics(spark, target.name)
    return counts, report
