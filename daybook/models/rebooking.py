"""Predict which bookings will be retried within the same session."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    log,
    log1p,
    timestamp_seconds,
    when,
)

from daybook.functions.times import parse_second
from daybook.models.logistic import fit_logistic_regression, piecewise_linear_features
from daybook.operators.ordering import Ordered
from daybook.operators.sessions import SESSION_GAP
from daybook.rides.bookings import PASSENGER_KEY, get_passenger_events
from daybook.sources.scratch import materialize

# Knots in log-seconds, up to about an hour for durations and about two days for booking gaps.
_DURATION_KNOTS = (0, 3, 4, 5, 5.5, 6, 7, 8)
_PAUSE_KNOTS = (0, 3, 6, 8, 12)


def score_rebookings(
    bookings_df: DataFrame, cutoff: datetime, gap: int = SESSION_GAP
) -> DataFrame:
    """Train on bookings before the timezone-aware `cutoff` and score those at or after it.

    Return one row per passenger and second, with the observed label (`rebooked`) and its predicted
    probability (`score`). A score never uses data from later bookings.
    """
    examples_df = materialize(_build_examples(bookings_df, gap))
    cutoff_second = int(cutoff.timestamp())
    # Exclude bookings just before the cutoff, whose labels would leak post-cutoff data.
    train_df = examples_df.where(col("second") + gap < cutoff_second)
    score = fit_logistic_regression(train_df, "rebooked", _build_features())
    return examples_df.where(col("second") >= cutoff_second).select(
        PASSENGER_KEY,
        timestamp_seconds("second").alias("booked_at"),
        "rebooked",
        score.alias("score"),
    )


def _build_examples(bookings_df: DataFrame, gap: int) -> DataFrame:
    """Keep the shortest booking per passenger and second, adding its history and label."""
    second = col("second")
    since_previous = col("second") - col("previous")
    events_df = (
        get_passenger_events(bookings_df)
        .select(
            PASSENGER_KEY,
            second,
            (parse_second("date_close") - second).alias("duration"),
        )
        .withColumn("duration", when(col("duration") >= 0, col("duration")))
        .withColumn("has_no_end", isnull("duration"))
    )
    return (
        Ordered.by(events_df, PASSENGER_KEY, ["second", "has_no_end", "duration"])
        .lag(second, "previous")
        .where(~second.eqNullSafe(col("previous")))
        .running_count(since_previous <= gap, "retries")
        .running_count(since_previous > gap, "fresh_starts")
        .lead(second, "next")
        .rows()
        .withColumn("rebooked", coalesce(col("next") - second <= gap, lit(False)))
        .drop("next")
    )


def _build_features() -> list[Column]:
    """Build features for duration, time since the last booking and the passenger's retry odds."""
    return [
        *piecewise_linear_features(log1p("duration"), _DURATION_KNOTS),
        col("has_no_end").cast("double"),
        *piecewise_linear_features(
            log1p(col("second") - col("previous")), _PAUSE_KNOTS
        ),
        isnull("previous").cast("double"),
        log((col("retries") + 2) / (col("fresh_starts") + 4)),
    ]
