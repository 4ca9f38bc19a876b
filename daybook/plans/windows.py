"""Load windows: the dates and countries a run covers, from daily defaults or an override."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from daybook.plans.dates import DateRange, as_date
from daybook.plans.slices import (
    DEFAULT_SLICE_COLUMNS,
    SliceColumns,
    Slices,
    distinct_countries,
)
from daybook.sources.datasets import SCHEMAS
from daybook.sources.literals import create_literal_df


@dataclass(frozen=True)
class LoadWindow:
    """The dates and countries covered by one run. `load_type` is `daily` or `historical`."""

    as_of: date
    days: DateRange
    countries: tuple[str, ...]
    load_type: str = "daily"

    @classmethod
    def daily(
        cls,
        as_of: date,
        countries: list[str],
        start_offset: int = 1,
        end_offset: int = 1,
    ) -> "LoadWindow":
        """Create a window between two day offsets before `as_of`. Defaults to the previous day."""
        date_range = DateRange.days_back(as_of, start_offset, end_offset)
        return cls(as_of, date_range, distinct_countries(countries))

    def slices(self, by: SliceColumns = DEFAULT_SLICE_COLUMNS) -> Slices:
        return Slices.of(self.days, self.countries, by)


def resolve_windows(
    overrides_df: DataFrame, daily_window: LoadWindow, today: date
) -> DataFrame:
    """Return today's load window for each job in the override table, one row per job.

    A job's latest override for today takes precedence. Null fields fall back to `daily_window`.
    """
    override_fields = struct("aod", "aod_start", "aod_end", "cc_list")
    active_entry_id = when(col("execution_time") == today, col("entry_id"))
    daily_countries = lit(list(daily_window.countries)).cast("array<string>")
    countries = array_distinct(
        array_compact(coalesce("request.cc_list", daily_countries))
    )
    load_type = when(isnull("request"), daily_window.load_type).otherwise("historical")
    return (
        overrides_df.groupBy("job_name")
        .agg(max_by(override_fields, active_entry_id).alias("request"))
        .select(
            "job_name",
            load_type.alias("load_type"),
            coalesce("request.aod", lit(daily_window.as_of)).alias("aod"),
            coalesce("request.aod_start", lit(daily_window.days.start)).alias(
                "aod_start"
            ),
            coalesce("request.aod_end", lit(daily_window.days.end)).alias("aod_end"),
            countries.alias("cc_list"),
        )
    )


def resolve_window(
    overrides_df: DataFrame, job_name: str, daily_window: LoadWindow, today: date
) -> LoadWindow:
    """Return today's load window for a single job."""
    row = resolve_windows(
        overrides_df.where(col("job_name") == job_name), daily_window, today
    ).first()
    if row is None:
        return daily_window
    date_range = DateRange(row.aod_start, row.aod_end)
    return LoadWindow(row.aod, date_range, tuple(row.cc_list), row.load_type)


def overrides_from_config(spark: SparkSession, config: Mapping[str, Any]) -> DataFrame:
    """Build an override table from parsed JSON: `{"pipeline_name": [{JOB: {FIELD: VALUE}}]}`."""
    date_fields = ("execution_time", "aod_start", "aod_end", "aod")
    requests = (
        item for entry in config.get("pipeline_name", ()) for item in entry.items()
    )
    rows = [
        (
            entry_id,
            job_name,
            *(as_date(request.get(name)) for name in date_fields),
            request.get("cc_list"),
        )
        for entry_id, (job_name, request) in enumerate(requests, start=1)
    ]
    return create_literal_df(spark, rows, SCHEMAS["load_overrides"])
