"""Commands that replace, delete or backfill slices of warehouse tables."""

from daybook.cli.commands import (
    COUNTRIES,
    END,
    JOURNAL,
    RUN_DATE,
    SLICE_COLUMN_ARGS,
    SOURCE,
    START,
    TARGET,
    CommandRegistry,
    argument,
    number,
    read_json,
    get_slice_columns,
    load_target_and_source,
)
from daybook.jobs import backfills, reloads
from daybook.jobs.journal import Journal
from daybook.plans.backfills import requests_from_config
from daybook.plans.dates import DateRange
from daybook.plans.windows import LoadWindow
from daybook.sources.tables import Target, read_table

commands = CommandRegistry()

TABLE_ARGS = (SOURCE, TARGET, *SLICE_COLUMN_ARGS)
RUN_LOG = argument("run_log", "table of load attempts")


@commands.add(
    *TABLE_ARGS,
    COUNTRIES,
    RUN_DATE,
    number("--days", "days to reload", reloads.ROLLING_DAYS),
)
def rolling_reload(spark, options):
    """Reload recent days to pick up late-arriving rows and corrections."""
    target, source = load_target_and_source(spark, options)
    reloads.reload_recent_days(
        target,
        source,
        options.run_date,
        options.countries,
        options.days,
        get_slice_columns(options),
    )


@commands.add(
    *TABLE_ARGS, COUNTRIES, RUN_DATE, number("--days", "days before the run date", 7)
)
def publish(spark, options):
    """Reload slices that are non-empty and have no duplicate ids; skip the rest."""
    window = LoadWindow.daily(
        options.run_date, options.countries, start_offset=options.days
    )
    target, source = load_target_and_source(spark, options)
    report = reloads.publish_validated_slices(
        target, source, window, by=get_slice_columns(options)
    )
    report.show(report.count())


@commands.add(
    *TABLE_ARGS, COUNTRIES, RUN_DATE, number("--days", "days before the run date", 30)
)
def repair(spark, options):
    """Reload only the slices that differ from the source."""
    window = LoadWindow.daily(
        options.run_date, options.countries, start_offset=options.days
    )
    target, source = load_target_and_source(spark, options)
    for day, country in reloads.reload_differing_slices(
        target, source, window, get_slice_columns(options)
    ):
        print(f"reloaded {day} {country}")


@commands.add(
    argument("config", "JSON file with one backfill request or a list"),
    *SLICE_COLUMN_ARGS,
)
def backfill(spark, options):
    """Delete or reload the requested dates, or load their missing slices."""
    requests = requests_from_config(
        read_json(options.config), get_slice_columns(options)
    )
    backfills.apply_requests(spark, requests)


@commands.add(
    *TABLE_ARGS, START, END, JOURNAL, number("--chunk-days", "days per chunk", 30)
)
def chunked_backfill(spark, options):
    """Reload a long date range in chunks, resuming from the first incomplete chunk."""
    chunks = DateRange(options.start, options.end).chunks(options.chunk_days)
    target, source = load_target_and_source(spark, options)
    journal = Journal(spark, options.journal)
    backfills.reload_in_chunks(
        target, source, chunks, journal, by=get_slice_columns(options)
    )


@commands.add(*TABLE_ARGS, RUN_LOG, START, END, COUNTRIES)
def catch_up(spark, options):
    """Reload the slices whose latest attempt is not running, queued or successful."""
    target, source = load_target_and_source(spark, options)
    run_log = Target(spark, options.run_log)
    date_range = DateRange(options.start, options.end)
    slice_columns = get_slice_columns(options)
    result = backfills.reload_unsettled_slices(
        target, source, run_log, date_range, options.countries, slice_columns
    )
    for (day, country), state in sorted(result.skipped.items()):
        print(f"skipped {day} {country}: {state}")
    print(f"reloaded {len(result.reloaded)} slices")


@commands.add(*TABLE_ARGS, RUN_LOG, argument("country", "the new country"), START, END)
def add_country(spark, options):
    """Backfill a newly configured country for the days that have a logged run."""
    runs = read_table(spark, options.run_log)
    date_range = DateRange(options.start, options.end)
    target, source = load_target_and_source(spark, options)
    backfills.backfill_country(
        target, source, runs, date_range, options.country, get_slice_columns(options)
    )
