"""Booking sessionization queries and session reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.jobs.session_table import SessionTable
from daybook.operators.sessions import compare_session_gaps
from daybook.queries import sql_parts as sql
from daybook.queries.sandbox import Sandbox
from daybook.queries.standing import RIDES_AS_OF
from daybook.rides import sessions
from daybook.rides.bookings import PASSENGER_KEY, get_passenger_events
from daybook.sources.datasets import read_dataset

CANDIDATE_GAPS = (60, 120, 300, 600, 1_800, 3_600)


def booking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a per-passenger session ID to each booking."""
    return sessions.assign_sessions(read_dataset(spark, data_dir, "bookings"))


BOOKING_SESSIONS_SQL = f"""
    SELECT id AS id_booking, id_passenger, {sql.SESSION_ID} AS id_session
    FROM {sql.with_session_number(sql.TIMESTAMPED_BOOKINGS)}"""


def sessions_tie_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign session IDs using the legacy numbering, for comparison with legacy reports."""
    return sessions.assign_sessions(
        read_dataset(spark, data_dir, "bookings"), reset_on_tie=True
    )


SESSIONS_TIE_RESET_SQL = f"""
    WITH paused AS (
        SELECT *, row_number() OVER by_time AS place,
            epoch(made) - lag(epoch(made)) OVER by_time AS pause
        FROM {sql.TIMESTAMPED_BOOKINGS}
        WINDOW by_time AS (
            PARTITION BY id_passenger ORDER BY {sql.parse_utc_timestamp("date_created")}, id NULLS FIRST)
    ), stretches AS (
        SELECT *,
            count(*) FILTER (pause = 0) OVER (PARTITION BY id_passenger ORDER BY place) AS resets
        FROM paused
    ), counted AS (
        SELECT *, CASE WHEN made IS NOT NULL THEN
            count(*) FILTER (pause > 300) OVER (PARTITION BY id_passenger, resets ORDER BY place)
        END AS session_no
        FROM stretches
    )
    SELECT id AS id_booking, id_passenger, {sql.SESSION_ID} AS id_session FROM counted"""


def booking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking with the minutes elapsed since the passenger's previous booking."""
    return sessions.compute_booking_gaps(read_dataset(spark, data_dir, "bookings"))


BOOKING_GAPS_SQL = f"""
    SELECT *, (floor(epoch(ts_date_created)) - floor(epoch(previous_created))) / 60 AS gap_minutes
    FROM (
        SELECT *, coalesce(lag(ts_date_created) OVER (
            PARTITION BY id_passenger ORDER BY ts_date_created NULLS FIRST, id_booking NULLS FIRST
        ), ts_date_created) AS previous_created
        FROM (
            SELECT id AS id_booking, id_passenger, {sql.parse_utc_timestamp("date_created")} AS ts_date_created
            FROM bookings))"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time and booking count of each session."""
    return sessions.summarize_sessions(read_dataset(spark, data_dir, "bookings"))


SESSION_SUMMARY_SQL = f"""
    SELECT id_passenger, session_no, session_start, session_end,
        date_diff('second', session_start, session_end) AS duration_seconds,
        row_count, booking_count,
        date_diff(
            'second', lag(session_end) OVER (PARTITION BY id_passenger ORDER BY session_no),
            session_start
        ) AS idle_seconds
    FROM {sql.sessions(sql.VALID_BOOKINGS)}"""


def daily_country_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, active passengers and retries by day and home country."""
    return sessions.sessions_per_day_and_country(
        read_dataset(spark, data_dir, "bookings"),
        read_dataset(spark, data_dir, "passengers"),
    )


DAILY_COUNTRY_SESSIONS_SQL = f"""
    SELECT CAST(session_start AS DATE) AS session_date,
        coalesce(country_code, 'OTHER') AS country_code, count(*) AS session_count,
        count(DISTINCT id_passenger) AS passenger_count, sum(row_count)::BIGINT AS row_count,
        count(*) FILTER (row_count > 1) / count(*) AS retry_share
    FROM {sql.sessions(sql.VALID_BOOKINGS)} LEFT JOIN {sql.CURRENT_PASSENGERS} USING (id_passenger)
    GROUP BY 1, 2"""


def longest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sessions per country by booking count."""
    return sessions.largest_sessions_per_country(
        read_dataset(spark, data_dir, "bookings"),
        read_dataset(spark, data_dir, "passengers"),
    )


LONGEST_SESSIONS_SQL = f"""
    SELECT coalesce(country_code, 'OTHER') AS country_code,
        CAST(row_number() OVER (
            PARTITION BY coalesce(country_code, 'OTHER')
            ORDER BY row_count DESC, session_start, id_passenger) AS INTEGER) AS place,
        id_passenger, session_start, row_count
    FROM {sql.sessions(sql.VALID_BOOKINGS)} LEFT JOIN {sql.CURRENT_PASSENGERS} USING (id_passenger)
    QUALIFY place <= 10"""


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session metrics across gap thresholds to evaluate the five-minute default."""
    events = get_passenger_events(read_dataset(spark, data_dir, "bookings"))
    return compare_session_gaps(events, PASSENGER_KEY, "second", CANDIDATE_GAPS)


SESSION_GAP_SWEEP_SQL = " UNION ALL ".join(f"""
    SELECT {gap} AS gap_seconds, count(*) AS session_count,
        count(*) FILTER (row_count = 1) AS single_row_sessions,
        coalesce(max(row_count), 0) AS max_rows
    FROM {sql.sessions(sql.VALID_BOOKINGS, gap)}""" for gap in CANDIDATE_GAPS)


def passenger_busy_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each passenger had an active booking."""
    return sessions.build_busy_intervals(read_dataset(spark, data_dir, "bookings"))


PASSENGER_BUSY_SPANS_SQL = f"""
    WITH intervals AS (
        SELECT id_passenger, made, greatest(made, {sql.second("date_close")}) AS ended
        FROM {sql.VALID_BOOKINGS}
    ), paused AS (
        SELECT *, epoch(made) - max(epoch(ended)) OVER (
            PARTITION BY id_passenger ORDER BY made ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS pause
        FROM intervals
    )
    SELECT id_passenger, min(made) AS span_start, max(ended) AS span_end, count(*) AS row_count
    FROM (
        SELECT *,
            count(*) FILTER (pause > 300) OVER (PARTITION BY id_passenger ORDER BY made) AS span
        FROM paused)
    GROUP BY id_passenger, span"""


def bounded_length_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions with a maximum duration of 30 minutes."""
    return sessions.build_length_limited_sessions(
        read_dataset(spark, data_dir, "bookings")
    )


BOUNDED_LENGTH_SESSIONS_SQL = f"""
    WITH RECURSIVE used AS (FROM {sql.VALID_BOOKINGS}), starts AS (
        SELECT id_passenger, session_start, session_end AS last_made FROM {sql.sessions("used")}
        UNION ALL
        SELECT id_passenger, min(made), last_made
        FROM starts JOIN used USING (id_passenger)
        WHERE last_made > session_start + INTERVAL 1800 SECOND
            AND made > session_start + INTERVAL 1800 SECOND
        GROUP BY id_passenger, last_made
    )
    SELECT used.id_passenger,
        row_number() OVER (PARTITION BY used.id_passenger ORDER BY session_start) - 1 AS session_no,
        session_start, max(made) AS session_end, count(*) AS row_count
    FROM used ASOF JOIN starts ON used.id_passenger = starts.id_passenger AND made >= session_start
    GROUP BY used.id_passenger, session_start"""


def incremental_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sessions through yesterday, add today's file, and show which session IDs changed."""
    sandbox = Sandbox(spark, data_dir)
    table = SessionTable(spark, sandbox.table_name("sessions"))
    is_historical = col("file_date") < RIDES_AS_OF
    table.add(sandbox.read("bookings").where(is_historical))
    table.add(sandbox.read("bookings").where(~is_historical))
    return table.read()


INCREMENTAL_SESSIONS_SQL = f"""
    WITH delivered AS (FROM {sql.TIMESTAMPED_BOOKINGS} WHERE file_date < DATE '2021-07-15'),
    first_run AS (
        SELECT DISTINCT id_passenger AS passenger, made AS moment, {sql.SESSION_ID} AS id_then
        FROM {sql.with_session_number("delivered")}
    )
    SELECT id AS id_booking, id_passenger, file_date, {sql.SESSION_ID} AS id_session,
        CASE WHEN file_date < DATE '2021-07-15' THEN id_then END AS previous_session
    FROM {sql.with_session_number(sql.TIMESTAMPED_BOOKINGS)}
    LEFT JOIN first_run ON passenger IS NOT DISTINCT FROM id_passenger AND moment = made"""
