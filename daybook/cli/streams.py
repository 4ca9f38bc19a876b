"""Streaming commands that process all available files and exit. Rerun to pick up new files."""

from daybook.cli.commands import (
    COUNTRIES,
    MULTILINE,
    SLICE_COLUMN_ARGS,
    SOURCE,
    TARGET,
    CommandRegistry,
    argument,
    day,
    get_slice_columns,
    load_target_and_source,
)
from daybook.sources.datasets import SCHEMAS
from daybook.sources.tables import Target, read_table
from daybook.streaming import checks, loads, rides, sessions
from daybook.streaming.base import read_file_stream

commands = CommandRegistry()

STREAM_ARGS = (
    argument("inbox", "folder in which files arrive"),
    argument("folder", "shared folder for the job's checkpoints and output"),
    argument(
        "--format", "format of the files", choices=["parquet", "csv"], default="parquet"
    ),
    MULTILINE,
)
# Only for jobs that do not need a full day of data in a single micro-batch.
BATCHED_STREAM_ARGS = (
    *STREAM_ARGS,
    argument("--batch-bytes", "most bytes of files per batch", type=int),
)


def _get_stream_and_folder(spark, options, dataset):
    reader_args = (
        options.format,
        options.multiline,
        getattr(options, "batch_bytes", None),
    )
    return (
        read_file_stream(spark, options.inbox, SCHEMAS[dataset], *reader_args),
        options.folder,
    )


@commands.add(
    *BATCHED_STREAM_ARGS, TARGET, argument("--countries", "load only these", nargs="+")
)
def stream_load(spark, options):
    """Append each new staging file to a target exactly once."""
    stream, folder = _get_stream_and_folder(spark, options, "huge_table")
    loads.FileLoader(
        stream, folder, Target(spark, options.target), options.countries
    ).run()


@commands.add(*STREAM_ARGS, SOURCE, TARGET, COUNTRIES, *SLICE_COLUMN_ARGS)
def stream_ready_days(spark, options):
    """Stream a run log and append each day once all its countries have succeeded."""
    stream_and_folder = _get_stream_and_folder(spark, options, "load_runs")
    tables = load_target_and_source(spark, options)
    loads.DependentLoader(
        *stream_and_folder, *tables, options.countries, get_slice_columns(options)
    ).run()


@commands.add(*BATCHED_STREAM_ARGS, TARGET)
def stream_changes(spark, options):
    """Merge new upserts and deletes into a table of current records."""
    stream, folder = _get_stream_and_folder(spark, options, "huge_table_changes")
    loads.ChangeApplier(stream, folder, Target(spark, options.target)).run()


@commands.add(*BATCHED_STREAM_ARGS)
def stream_slice_totals(spark, options):
    """Add new staging rows to the totals per day and country."""
    checks.SliceAggregator(*_get_stream_and_folder(spark, options, "huge_table")).run()


@commands.add(*BATCHED_STREAM_ARGS)
def stream_duplicates(spark, options):
    """Update the list of duplicate login tokens."""
    stream, folder = _get_stream_and_folder(spark, options, "session_tgt")
    checks.DuplicateKeyMonitor(
        stream, folder, key="session_id", day="inserted_dt"
    ).run()


@commands.add(*STREAM_ARGS)
def stream_gate(spark, options):
    """Publish or quarantine each new day of bookings."""
    checks.DeliveryQualityGate(
        *_get_stream_and_folder(spark, options, "bookings")
    ).run()


@commands.add(*STREAM_ARGS)
def stream_sessions(spark, options):
    """Update sessions with new bookings."""
    sessions.SessionTracker(*_get_stream_and_folder(spark, options, "bookings")).run()


@commands.add(*STREAM_ARGS)
def stream_labels(spark, options):
    """Assign immutable session ids to new bookings."""
    sessions.SessionLabeller(*_get_stream_and_folder(spark, options, "bookings")).run()


@commands.add(*STREAM_ARGS)
def stream_first_deliveries(spark, options):
    """Deduplicate bookings, emitting only the first occurrence of each."""
    rides.BookingDeduplicator(*_get_stream_and_folder(spark, options, "bookings")).run()


@commands.add(*STREAM_ARGS, day("--as-of", "the day to count for"))
def stream_new_passengers(spark, options):
    """Update new-passenger counts with registrations and corrections."""
    stream, folder = _get_stream_and_folder(spark, options, "passengers")
    rides.NewPassengerCounter(stream, folder, options.as_of).run()


@commands.add(*BATCHED_STREAM_ARGS, argument("passengers", "table of registrations"))
def stream_hourly(spark, options):
    """Add new bookings to the counts per hour and home country."""
    stream, folder = _get_stream_and_folder(spark, options, "bookings")
    rides.HourlyBookingCounter(
        stream, folder, read_table(spark, options.passengers)
    ).run()


@commands.add(
    argument("registrations", "folder in which passenger files arrive"), *STREAM_ARGS
)
def stream_signups(spark, options):
    """Join registrations to bookings made within 24 hours of signup."""
    passengers = read_file_stream(
        spark,
        options.registrations,
        SCHEMAS["passengers"],
        options.format,
        options.multiline,
    )
    rides.SignupMatcher(
        passengers, *_get_stream_and_folder(spark, options, "bookings")
    ).run()
