"""Cluster passengers by their session start times."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, weekday

from daybook.functions.times import utc_date, utc_hour
from daybook.rides.bookings import PASSENGER_KEY
from daybook.rides.sessions import build_session_intervals
from daybook.sources.scratch import materialize

log = logging.getLogger(__name__)

RUSH_HOURS = (7, 8, 17, 18)
NIGHT_HOURS = (22, 23, 0, 1, 2, 3)

_SHARE_COLUMNS = ("rush_share", "night_share", "weekend_share")
_SATURDAY = 5
_SEEDS = range(1, 11)


def compute_booking_profiles(
    bookings_df: DataFrame, min_sessions: int = 5
) -> DataFrame:
    """Compute each regular passenger's share of rush-hour, night and weekend session starts."""

    def session_share(condition: Column) -> Column:
        return count_if(condition) / count("*")

    start = col("start")
    return (
        build_session_intervals(bookings_df)
        .groupBy(PASSENGER_KEY)
        .agg(
            session_share(utc_hour(start).isin(*RUSH_HOURS)).alias("rush_share"),
            session_share(utc_hour(start).isin(*NIGHT_HOURS)).alias("night_share"),
            session_share(weekday(utc_date(start)) >= _SATURDAY).alias("weekend_share"),
            count("*").alias("sessions"),
        )
        .where(col("sessions") >= min_sessions)
        .drop("sessions")
    )


def segment_passengers(
    bookings_df: DataFrame, num_segments: int = 3, min_sessions: int = 5
) -> DataFrame:
    """Return `compute_booking_profiles` with a `segment` ID from k-means on the three shares."""
    profiles_df = materialize(compute_booking_profiles(bookings_df, min_sessions))
    features = array_to_vector(array(*_SHARE_COLUMNS))
    # Shares are ratios of small counts, so many passengers collapse into the same weighted point.
    points_df = materialize(profiles_df.groupBy(*_SHARE_COLUMNS).count()).withColumn(
        "features", features
    )
    num_segments = min(num_segments, points_df.count())
    if num_segments < 2:
        return profiles_df.withColumn("segment", lit(0))
    model = _fit_kmeans(points_df, num_segments)
    return model.transform(profiles_df.withColumn("features", features)).drop(
        "features"
    )


def _fit_kmeans(points_df: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case of an empty cluster."""
    for seed in _SEEDS:
        estimator = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            maxIter=100,
            seed=seed,
        )
        model = estimator.fit(points_df)
        if all(model.summary.clusterSizes):
            break
    if model.summary.numIter == estimator.getMaxIter():
        log.warning(
            "the segments have not settled after %d steps", model.summary.numIter
        )
    return model
