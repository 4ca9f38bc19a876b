"""Predict which recently active passengers will book again."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    struct,
    when,
)

from daybook.functions.times import utc_date
from daybook.models.logistic import fit_logistic_regression, piecewise_linear_features
from daybook.rides.bookings import PASSENGER_KEY, get_passenger_events
from daybook.sources.scratch import materialize


def score_returns(
    bookings_df: DataFrame, cut: date, history_days: int = 90, horizon_days: int = 30
) -> DataFrame:
    """Score each recently active passenger's probability of booking in the horizon from `cut`.

    The model trains on a snapshot taken one horizon earlier, so all its labels are known by the
    cutoff. Bookings on or after the cutoff only determine `returned` and never affect `score`.
    """
    activity_df = materialize(
        get_passenger_events(bookings_df)
        .select(PASSENGER_KEY, datediff(utc_date(col("second")), lit(cut)).alias("day"))
        .distinct()
        .groupBy(PASSENGER_KEY)
        .agg(
            _aggregate_activity(-horizon_days, history_days, horizon_days).alias(
                "earlier"
            ),
            _aggregate_activity(0, history_days, horizon_days).alias("at_cut"),
        )
    )
    was_active = col("active_days") > 0
    score = fit_logistic_regression(
        activity_df.select("earlier.*").where(was_active), "returned", _build_features()
    )
    return (
        activity_df.select(PASSENGER_KEY, "at_cut.*")
        .where(was_active)
        .select(PASSENGER_KEY, "days_idle", "returned", score.alias("score"))
    )


def _aggregate_activity(as_of_day: int, history_days: int, horizon_days: int) -> Column:
    """Aggregate a passenger's active days into metrics and a label as of the start of a day."""
    days_ago = as_of_day - col("day")
    history_days_ago = when(days_ago.between(1, history_days), days_ago)
    return struct(
        F.min(history_days_ago).alias("days_idle"),
        F.max(history_days_ago).alias("days_known"),
        count(history_days_ago).alias("active_days"),
        count_if(days_ago.between(1, horizon_days)).alias("recent_days"),
        (count_if(days_ago.between(1 - horizon_days, 0)) > 0).alias("returned"),
    )


def _build_features() -> list[Column]:
    """Build features for recency, frequency and expected bookings missed while inactive."""
    booking_rate = col("active_days") / (col("days_known") - col("days_idle") + 14)
    return [
        log("days_idle"),
        log("days_known"),
        log("active_days"),
        log1p("recent_days"),
        *piecewise_linear_features(log1p(col("days_idle") * booking_rate), (0, 1.5, 5)),
    ]
