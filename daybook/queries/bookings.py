"""Parsing, validation and export of raw bookings and registrations."""

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.times import parse_instant
from daybook.jobs.ingest import ingest_booking_lines, validate_bookings
from daybook.jobs.ride_reports import SessionReport, export_sorted_bookings
from daybook.queries import sql_parts as sql
from daybook.queries.sandbox import Sandbox
from daybook.rides.bookings import get_latest_bookings, parse_booking_timestamps
from daybook.rides.passengers import type_passengers
from daybook.rides.sessions import SESSION_COLUMNS
from daybook.sources.csv import read_csv_with_row_numbers
from daybook.sources.datasets import read_dataset


def typed_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings with parsed timestamps alongside the original strings."""
    return parse_booking_timestamps(read_dataset(spark, data_dir, "bookings")).drop(
        "file_date"
    )


TYPED_BOOKINGS_SQL = f"""
    SELECT id, id_passenger, date_created, date_close,
        {sql.parse_utc_timestamp("date_created")} AS ts_date_created,
        {sql.parse_utc_timestamp("date_close")} AS ts_date_close
    FROM bookings"""


def typed_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations with a parsed timestamp and date, and a non-null country code."""
    return type_passengers(read_dataset(spark, data_dir, "passengers")).drop(
        "file_date"
    )


TYPED_PASSENGERS_SQL = f"""
    SELECT id, date_registered, coalesce(country_code, 'OTHER') AS country_code,
        {sql.parse_utc_timestamp("date_registered")} AS ts_date_registered,
        {sql.parse_date_prefix("date_registered")} AS dt_date_registered
    FROM passengers"""


def booking_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the second booking feed's raw CSV lines and return both valid and malformed records."""
    sandbox = Sandbox(spark, data_dir)
    result = ingest_booking_lines(sandbox.read("booking_lines"), sandbox.path("lines"))
    return result.accepted.unionByName(result.quarantined).drop("raw_line")


BOOKING_CSV_INGEST_SQL = """
    WITH lines AS (
        SELECT *, '^' || repeat('("(?:[^"]|"")*"|[^",]*),', 3) || '("(?:[^"]|"")*"|[^",]*)$' AS form
        FROM booking_lines
        WHERE trim(raw_line, ' ') <> '' AND raw_line <> 'id,id_passenger,date_created,date_close'
    ), split AS (
        SELECT *, list_transform(
            [regexp_extract(raw_line, form, 1), regexp_extract(raw_line, form, 2),
             regexp_extract(raw_line, form, 3), regexp_extract(raw_line, form, 4)],
            lambda part: nullif(
                CASE WHEN part LIKE '"%' THEN replace(part[2:-2], '""', '"') ELSE part END, '')
        ) AS parts
        FROM lines
    )
    SELECT file_name, line_no,
        CASE WHEN regexp_matches(raw_line, form) THEN 'ok' ELSE 'malformed' END AS status,
        parts[1] AS id, parts[2] AS id_passenger, parts[3] AS date_created, parts[4] AS date_close
    FROM split"""


def booking_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bookings and return both accepted and quarantined rows with their `verdict`."""
    sandbox = Sandbox(spark, data_dir)
    result = validate_bookings(
        sandbox.read("bookings"), sandbox.read("passengers"), sandbox.path("bookings")
    )
    return result.accepted.unionByName(result.quarantined)


BOOKING_VALIDATION_SQL = f"""
    SELECT * EXCLUDE (created, closed), CASE
        WHEN coalesce(id, '') = '' THEN 'missing_id'
        WHEN coalesce(id_passenger, '') = '' THEN 'missing_passenger'
        WHEN id_passenger NOT IN (SELECT id FROM passengers WHERE id IS NOT NULL)
            THEN 'unknown_passenger'
        WHEN created IS NULL THEN 'bad_created'
        WHEN date_close IS NOT NULL AND closed IS NULL THEN 'bad_close'
        WHEN closed < created THEN 'closed_before_created'
        ELSE 'valid' END AS verdict
    FROM (
        SELECT *, {sql.parse_utc_timestamp("date_created")} AS created, {sql.parse_utc_timestamp("date_close")} AS closed
        FROM bookings)"""


def latest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently delivered version of each booking."""
    return get_latest_bookings(read_dataset(spark, data_dir, "bookings"))


LATEST_BOOKINGS_SQL = """
    SELECT *, count(*) OVER (PARTITION BY id) AS delivery_count FROM bookings WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY file_date DESC, date_close DESC NULLS LAST,
            date_created DESC NULLS LAST, id_passenger DESC NULLS LAST) = 1"""


def sorted_booking_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bookings as sorted CSV and return the written rows, numbered in file order."""
    sandbox = Sandbox(spark, data_dir)
    export_sorted_bookings(sandbox.read("bookings"), sandbox.path("export"))
    return read_csv_with_row_numbers(spark, sandbox.path("export")).select(
        "row_no",
        "id_passenger",
        parse_instant("ts_date_created").alias("ts_date_created"),
        "id_booking",
    )


SORTED_BOOKING_EXPORT_SQL = f"""
    SELECT row_number() OVER (
        ORDER BY id_passenger NULLS FIRST, ts_date_created NULLS FIRST, id_booking NULLS FIRST
    ) AS row_no, *
    FROM (
        SELECT nullif(id_passenger, '') AS id_passenger,
            {sql.parse_utc_timestamp("date_created")} AS ts_date_created, nullif(id, '') AS id_booking
        FROM bookings)"""


def ordered_session_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session report in legacy order and return its rows, numbered in file order."""
    sandbox = Sandbox(spark, data_dir)
    # CSV readers treat empty strings as null, so they must also group and sort as null.
    bookings_df = sandbox.read("bookings").replace("", None)
    SessionReport(legacy_order=True).write(bookings_df, sandbox.path("sessions"))
    return read_csv_with_row_numbers(spark, sandbox.path("sessions")).select(
        "row_no", *SESSION_COLUMNS
    )


_BOOKINGS_WITH_PREVIOUS_SQL = f"""(
    SELECT *, date_trunc('second', created) AS made, coalesce(lag(created) OVER (
        PARTITION BY id_passenger ORDER BY created NULLS FIRST, id NULLS FIRST
    ), created) AS previous
    FROM (
        SELECT nullif(id, '') AS id, nullif(id_passenger, '') AS id_passenger,
            {sql.parse_utc_timestamp("date_created")} AS created
        FROM bookings))"""

ORDERED_SESSION_EXPORT_SQL = f"""
    SELECT row_number() OVER (
        ORDER BY previous NULLS FIRST, id_passenger NULLS FIRST, created NULLS FIRST, id NULLS FIRST
    ) AS row_no, id AS id_booking, id_passenger, {sql.SESSION_ID} AS id_session
    FROM {sql.with_session_number(_BOOKINGS_WITH_PREVIOUS_SQL)}"""
