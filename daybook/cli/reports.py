"""Commands that build reports from booking and passenger files and run standard queries."""

from daybook.cli.commands import (
    MULTILINE,
    CommandRegistry,
    argument,
    day,
    number,
    flag_argument,
)
from daybook.jobs import ingest
from daybook.jobs import ride_reports as jobs
from daybook.jobs.session_table import SessionTable
from daybook.operators.sessions import SESSION_GAP
from daybook.queries.catalog import standard_queries
from daybook.rides.bookings import BOOKING_FIELDS
from daybook.sources.csv import read_csv
from daybook.sources.tables import read_table

commands = CommandRegistry()

BOOKINGS = argument("bookings", "booking CSV file or folder")
PASSENGERS = argument("passengers", "passenger CSV file or folder")
OUTPUT = argument("output", "folder to write; earlier output is replaced")
AS_OF = day("--as-of", "the day on which registrations must be under 90 days old")
SINGLE_FILE = flag_argument("--single-file", "write one file; only for small results")
SESSION_REPORT_ARGS = (
    number("--gap", "longest pause within a session, in seconds", SESSION_GAP),
    flag_argument("--reset-on-tie", "use the legacy numbering"),
    flag_argument(
        "--legacy-order", "sort by the time of each passenger's previous booking"
    ),
    SINGLE_FILE,
)


def _build_session_report(options) -> jobs.SessionReport:
    return jobs.SessionReport(
        options.gap, options.reset_on_tie, options.legacy_order, options.single_file
    )


@commands.add(BOOKINGS, OUTPUT, *SESSION_REPORT_ARGS, MULTILINE)
def booking_sessions(spark, options):
    """Assign a per-passenger session id to each booking."""
    report = _build_session_report(options)
    jobs.write_booking_sessions(
        spark, options.bookings, options.output, report, options.multiline
    )


@commands.add(
    BOOKINGS,
    OUTPUT,
    argument("quarantine", "folder for bad lines"),
    *SESSION_REPORT_ARGS,
)
def feed_sessions(spark, options):
    """Sessionize raw booking files and quarantine malformed lines."""
    paths = options.bookings, options.output, options.quarantine
    print(
        f"quarantined {jobs.write_feed_sessions(spark, *paths, _build_session_report(options))} lines"
    )


@commands.add(PASSENGERS, OUTPUT, AS_OF, MULTILINE)
def new_passengers(spark, options):
    """Count recent registrations per country."""
    paths = options.passengers, options.output
    jobs.write_new_passengers(spark, *paths, options.as_of, options.multiline)


@commands.add(
    BOOKINGS,
    PASSENGERS,
    OUTPUT,
    AS_OF,
    argument("--only", "write just this report", choices=jobs.REPORTS),
    MULTILINE,
)
def ride_reports(spark, options):
    """Write the new-passenger and session reports."""
    reports = [options.only] if options.only else jobs.REPORTS
    paths = options.bookings, options.passengers, options.output
    jobs.write_ride_reports(spark, *paths, options.as_of, reports, options.multiline)


@commands.add(BOOKINGS, OUTPUT, SINGLE_FILE, MULTILINE)
def export_bookings(spark, options):
    """Export bookings sorted by passenger and time."""
    bookings = read_csv(spark, options.bookings, BOOKING_FIELDS, options.multiline)
    jobs.export_sorted_bookings(bookings, options.output, options.single_file)


@commands.add(BOOKINGS, PASSENGERS, OUTPUT, MULTILINE)
def validate_bookings(spark, options):
    """Write valid bookings and quarantine invalid ones."""
    bookings = read_csv(spark, options.bookings, BOOKING_FIELDS, options.multiline)
    passengers = read_csv(spark, options.passengers, ["id"], options.multiline)
    ingest.validate_bookings(bookings, passengers, options.output)


@commands.add(argument("lines", "table of file_name, line_no and raw_line"), OUTPUT)
def ingest_lines(spark, options):
    """Ingest raw booking lines as records and quarantine malformed lines."""
    ingest.ingest_booking_lines(read_table(spark, options.lines), options.output)


@commands.add(
    argument("delivery", "Parquet file or folder with whole days of bookings"),
    argument("table", "the session table, which is created if it is absent"),
)
def update_sessions(spark, options):
    """Add a batch of bookings to a session table, renumbering sessions affected by late data."""
    SessionTable(spark, options.table).add(spark.read.parquet(options.delivery))


@commands.add(
    argument(
        "name",
        "one of: %(choices)s",
        choices=sorted(standard_queries()),
        metavar="name",
    ),
    argument("data_dir", "folder of NAME.parquet tables"),
    argument(
        "--output",
        "new folder to write the result to as Parquet, instead of showing it",
    ),
)
def query(spark, options):
    """Run a standard report or a sandboxed standard job against a data folder."""
    result = standard_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
