"""Backfill jobs for explicit requests, long date ranges and gaps in the run log."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.jobs.journal import Journal
from daybook.jobs.reloads import delete_slices, load_missing_slices, replace_slices
from daybook.jobs.serial import insert_with_serial
from daybook.operators.run_log import SKIP_RERUN_STATES, SUCCESS, get_latest_run_states
from daybook.plans.backfills import BackfillAction, BackfillRequest
from daybook.plans.dates import DateRange, build_date_ranges
from daybook.plans.slices import (
    DEFAULT_SLICE_COLUMNS,
    SliceColumns,
    Slices,
    distinct_countries,
)
from daybook.sources.literals import create_literal_df
from daybook.sources.tables import Target, read_table


@dataclass(frozen=True)
class CatchUpResult:
    """Result of a catch-up run: reloaded slices, and skipped slices with their run states."""

    reloaded: list[tuple[date, str]]
    skipped: dict[tuple[date, str], str]


def apply_requests(
    spark: SparkSession, requests: BackfillRequest | Sequence[BackfillRequest]
) -> None:
    """Apply backfill requests in order, so each sees the results of earlier ones."""
    for request in [requests] if isinstance(requests, BackfillRequest) else requests:
        target = Target(spark, request.target)
        if request.action == BackfillAction.DELETE:
            delete_slices(target, request.slices)
        elif request.action == BackfillAction.RELOAD:
            replace_slices(target, read_table(spark, request.source), request.slices)
        else:
            load_missing_slices(
                target, read_table(spark, request.source), request.slices
            )


def reload_in_chunks(
    target: Target,
    source: DataFrame,
    chunks: Sequence[DateRange],
    journal: Journal,
    verify: Callable[[DateRange], None] | None = None,
    by: SliceColumns = DEFAULT_SLICE_COLUMNS,
) -> dict[DateRange, int]:
    """Reload date range chunks, oldest first, and return the attempt number that completed each.

    Chunks marked as finished in the journal are skipped. `verify` is called after each chunk is
    written; if it raises, the run stops and the next run retries that chunk.
    """
    for chunk in sorted(chunks):
        if str(chunk) not in journal.finished:
            replace_slices(target, source, Slices.of(chunk, by=by))
            if verify:
                verify(chunk)
            journal.finish(str(chunk))
    return {chunk: journal.finished[str(chunk)] for chunk in chunks}


def reload_unsettled_slices(
    target: Target,
    source: DataFrame,
    run_log: Target,
    date_range: DateRange,
    countries: Sequence[str],
    by: SliceColumns = DEFAULT_SLICE_COLUMNS,
) -> CatchUpResult:
    """Reload slices unless their latest attempt is running, queued or successful.

    Only days with a logged run are considered. Each reloaded slice is logged as a success, so a
    rerun is a no-op.
    """
    runs = run_log.read().where(date_range.covers("slice_date"))
    countries = distinct_countries(countries)
    states = get_latest_run_states(
        runs.where(col("country").isin(*countries))
    ).collect()
    skipped = {
        (day, country): state
        for day, country, state in states
        if state in SKIP_RERUN_STATES
    }
    to_reload = [
        (day, country)
        for day in _get_days_with_runs(runs, date_range)
        for country in countries
        if (day, country) not in skipped
    ]
    if to_reload:
        replace_slices(target, source, Slices.listed(to_reload, by))
        attempts = create_literal_df(
            target.spark, to_reload, "slice_date date, country string"
        )
        insert_with_serial(
            run_log, attempts, key="run_id", defaults={"run_state": SUCCESS}
        )
    return CatchUpResult(to_reload, skipped)


def backfill_country(
    target: Target,
    source: DataFrame,
    runs: DataFrame,
    date_range: DateRange,
    country: str,
    by: SliceColumns = DEFAULT_SLICE_COLUMNS,
) -> None:
    """Backfill a new country for days with a logged run, leaving other slices unchanged."""
    replace_slices(
        target,
        source,
        Slices.of(
            build_date_ranges(_get_days_with_runs(runs, date_range)), [country], by
        ),
    )


def _get_days_with_runs(runs: DataFrame, date_range: DateRange) -> list[date]:
    logged_days = (
        runs.where(date_range.covers("slice_date")).select("slice_date").distinct()
    )
    return sorted(day for (day,) in logged_days.collect())
