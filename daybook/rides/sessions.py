"""Booking sessionization: group a passenger's closely spaced attempts to book a single ride."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    timestamp_seconds,
    unix_seconds,
    when,
)

from daybook.functions.times import parse_instant, parse_second, utc_date
from daybook.operators.bounded_sessions import build_bounded_sessions
from daybook.operators.ordering import Ordered
from daybook.operators.ranking import top_n_per_key
from daybook.operators.sessions import (
    SESSION_GAP,
    aggregate_sessions,
    events_to_intervals,
    sessionize,
    sessionize_with_tie_reset,
    merge_intervals,
)
from daybook.operators.skew import HotKeys
from daybook.rides.bookings import (
    PASSENGER_KEY,
    get_passenger_events,
    with_epoch_second,
)
from daybook.rides.passengers import with_home_country

SESSION_COLUMNS = ("id_booking", PASSENGER_KEY, "id_session")
LEGACY_SORT_COLUMNS = (
    "previous_created",
    PASSENGER_KEY,
    "ts_date_created",
    "id_booking",
)


def session_id() -> Column:
    """Build `id_session` from the passenger ID and `session_no`, omitting a null passenger ID."""
    session_no = col("session_no")
    return when(
        session_no.isNotNull(), concat_ws("_", PASSENGER_KEY, session_no)
    ).alias("id_session")


def interval_timestamp_columns(prefix: str = "session") -> list[Column]:
    """Convert an interval's `start` and `end` epoch seconds to timestamp columns."""
    return [
        timestamp_seconds(bound).alias(f"{prefix}_{bound}")
        for bound in ("start", "end")
    ]


def select_creation_times(bookings: DataFrame) -> DataFrame:
    """Select `id_booking`, the passenger ID and the parsed `ts_date_created`."""
    return bookings.select(
        col("id").alias("id_booking"),
        PASSENGER_KEY,
        parse_instant("date_created").alias("ts_date_created"),
    )


def assign_sessions(
    bookings: DataFrame,
    gap: int = SESSION_GAP,
    reset_on_tie: bool = False,
    include_timestamps: bool = False,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return one row per booking with `id_booking`, `id_passenger` and `id_session`.

    Bookings with a null passenger ID are sessionized as one group. A booking with an unparseable
    timestamp gets a null session ID and does not affect other bookings. `reset_on_tie` enables the
    legacy numbering, which restarts at 0 whenever two bookings fall in the same second.
    `include_timestamps` adds the timestamp columns required by `LEGACY_SORT_COLUMNS`.
    """
    events = (
        compute_booking_gaps(bookings, hot_keys)
        if include_timestamps
        else select_creation_times(bookings)
    )
    if reset_on_tie:
        order_by = "ts_date_created", "id_booking"
        sessionized_df = sessionize_with_tie_reset(
            events, PASSENGER_KEY, *order_by, gap, hot_keys
        )
    else:
        events = events.withColumn("second", unix_seconds("ts_date_created"))
        sessionized_df = sessionize(events, PASSENGER_KEY, "second", gap, hot_keys)
    timestamp_columns = (
        ["ts_date_created", "previous_created"] if include_timestamps else []
    )
    return sessionized_df.select(
        "id_booking", PASSENGER_KEY, session_id(), *timestamp_columns
    )


def compute_booking_gaps(
    bookings: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the passenger's previous booking time (or the row's own time) and the gap in minutes."""
    created_at = col("ts_date_created")
    gap_seconds = unix_seconds(created_at) - unix_seconds("previous_created")
    return (
        Ordered.by(
            select_creation_times(bookings),
            PASSENGER_KEY,
            ["ts_date_created", "id_booking"],
            hot_keys,
        )
        .lag(created_at, "previous_created")
        .rows()
        .withColumn("previous_created", coalesce("previous_created", created_at))
        .withColumn("gap_minutes", gap_seconds / 60)
    )


def build_session_intervals(bookings: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return `start` and `end` seconds and `row_count` per session, excluding null passengers."""
    return merge_intervals(
        events_to_intervals(get_passenger_events(bookings), PASSENGER_KEY, "second"),
        PASSENGER_KEY,
        gap,
    )


def summarize_sessions(bookings: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return each session's times, row and distinct booking counts, and preceding idle time."""
    aggregations = [
        count("*").alias("row_count"),
        count_distinct("id").alias("booking_count"),
    ]
    events = get_passenger_events(bookings).select("id", PASSENGER_KEY, "second")
    return aggregate_sessions(
        events, PASSENGER_KEY, "second", aggregations, gap
    ).select(
        PASSENGER_KEY,
        "session_no",
        *interval_timestamp_columns(),
        (col("end") - col("start")).alias("duration_seconds"),
        "row_count",
        "booking_count",
        col("idle").alias("idle_seconds"),
    )


def build_length_limited_sessions(
    bookings: DataFrame, max_duration: int = 1_800, gap: int = SESSION_GAP
) -> DataFrame:
    """Build sessions capped at `max_duration` seconds, so they stay bounded for busy accounts."""
    sessions = build_bounded_sessions(
        with_epoch_second(bookings), PASSENGER_KEY, "second", max_duration, gap
    )
    return sessions.select(
        PASSENGER_KEY, "session_no", *interval_timestamp_columns(), "row_count"
    )


def build_busy_intervals(bookings: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Merge booking intervals, measuring the gap from the latest end time of earlier bookings."""
    end = greatest("second", parse_second("date_close"))
    intervals = events_to_intervals(
        get_passenger_events(bookings), PASSENGER_KEY, "second", end
    )
    return merge_intervals(intervals, PASSENGER_KEY, gap).select(
        PASSENGER_KEY, *interval_timestamp_columns("span"), "row_count"
    )


def sessions_per_day_and_country(
    bookings: DataFrame, passengers: DataFrame, gap: int = SESSION_GAP
) -> DataFrame:
    """Aggregate sessions, passengers, bookings and retry rate by UTC start date and country."""
    return (
        with_home_country(build_session_intervals(bookings, gap), passengers)
        .groupBy(utc_date(col("start")).alias("session_date"), "country_code")
        .agg(
            count("*").alias("session_count"),
            count_distinct(PASSENGER_KEY).alias("passenger_count"),
            F.sum("row_count").alias("row_count"),
            (count_if(col("row_count") > 1) / count("*")).alias("retry_share"),
        )
    )


def largest_sessions_per_country(
    bookings: DataFrame, passengers: DataFrame, limit: int = 10, gap: int = SESSION_GAP
) -> DataFrame:
    """Return top sessions by bookings per home country to find retry storms and shared accounts."""
    sessions = with_home_country(build_session_intervals(bookings, gap), passengers)
    order_by = [desc("row_count"), "start", PASSENGER_KEY]
    return top_n_per_key(sessions, ["country_code"], order_by, limit).select(
        "country_code",
        "place",
        PASSENGER_KEY,
        timestamp_seconds("start").alias("session_start"),
        "row_count",
    )
