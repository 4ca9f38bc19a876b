"""Estimate the gap between bookings that separates retries from new sessions.

Log-transformed gaps are modelled as a two-component Gaussian mixture. Spark aggregates the gaps
into a fine-grained histogram in a single pass, so fitting does not rescan the bookings.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from daybook.operators.ordering import Ordered
from daybook.operators.sessions import SESSION_GAP
from daybook.rides.bookings import PASSENGER_KEY, get_passenger_events
from daybook.sources.literals import create_literal_df

log = logging.getLogger(__name__)

# With four-digit years, log(gap) never exceeds 27, so there are fewer than 14,000 bins.
_BINS_PER_UNIT = 500
_MIN_GAP_LENGTHS = 100
_MIN_VARIANCE = 1e-6
_MAX_ITERATIONS = 5_000
_TOLERANCE = 1e-8

_SCHEMA = (
    "gap_count bigint, short_weight double, short_mean double, short_sd double, long_mean double,"
    " long_sd double, cut_seconds double"
)


@dataclass(frozen=True)
class GaussianMixture:
    """A two-component Gaussian mixture. Each array has one entry per component."""

    weight: np.ndarray
    mean: np.ndarray
    sd: np.ndarray

    def log_densities(self, points: np.ndarray) -> np.ndarray:
        """Return weighted log densities, up to an additive constant, with one row per component."""
        z_scores = (points - self.mean[:, None]) / self.sd[:, None]
        return np.log(self.weight / self.sd)[:, None] - z_scores**2 / 2

    def crossing(self) -> float | None:
        """Return the point between the means where the weighted densities are equal, if any."""

        def first_dominates(point: float) -> bool:
            first, second = self.log_densities(np.array([point]))[:, 0]
            return first > second

        first_bound, second_bound = self.mean
        if not first_dominates(first_bound) or first_dominates(second_bound):
            return None
        while abs(second_bound - first_bound) > 1e-12:
            mid = (first_bound + second_bound) / 2
            first_bound, second_bound = (
                (mid, second_bound) if first_dominates(mid) else (first_bound, mid)
            )
        return float(first_bound)


def fit_gap_mixture(
    bookings_df: DataFrame, initial_threshold: int = SESSION_GAP
) -> DataFrame:
    """Return one row with the fitted short and long components and their threshold, `cut_seconds`.

    If there are too few distinct gap lengths to fit the mixture, only `gap_count` is populated.
    """
    bins = (
        _build_gap_histogram(bookings_df, initial_threshold)
        .toPandas()
        .sort_values("mean")
    )
    estimates = [None] * 6
    if bins["lengths"].sum() >= _MIN_GAP_LENGTHS:
        mixture = _fit_em(
            *(bins[name].to_numpy() for name in ("gaps", "mean", "square", "is_short"))
        )
        short_index, long_index = np.argsort(mixture.mean)
        log_threshold = mixture.crossing()
        estimates = [
            mixture.weight[short_index],
            mixture.mean[short_index],
            mixture.sd[short_index],
            mixture.mean[long_index],
            mixture.sd[long_index],
            None if log_threshold is None else math.exp(log_threshold),
        ]
    return create_literal_df(
        bookings_df.sparkSession, [(int(bins["gaps"].sum()), *estimates)], _SCHEMA
    )


def _build_gap_histogram(bookings_df: DataFrame, initial_threshold: int) -> DataFrame:
    """Compute each bin's gap count, distinct length count and first two moments of log(gap)."""
    events_df = get_passenger_events(bookings_df).select(PASSENGER_KEY, "second")
    log_gap, count = F.log("length"), col("count")
    return (
        Ordered.by(events_df, PASSENGER_KEY, ["second"])
        .lag(col("second"), "previous")
        .rows()
        .groupBy((col("second") - col("previous")).alias("length"))
        .count()
        .where(col("length") > 0)
        .groupBy(
            floor(log_gap * _BINS_PER_UNIT).alias("bin"),
            (col("length") <= initial_threshold).alias("is_short"),
        )
        .agg(
            F.count("*").alias("lengths"),
            F.sum(count).alias("gaps"),
            (F.sum(count * log_gap) / F.sum(count)).alias("mean"),
            (F.sum(count * log_gap * log_gap) / F.sum(count)).alias("square"),
        )
    )


def _fit_em(
    counts: np.ndarray,
    bin_means: np.ndarray,
    mean_squares: np.ndarray,
    is_short: np.ndarray,
) -> GaussianMixture:
    """Run expectation-maximisation over the bins, starting from a hard short/long assignment."""
    if is_short.all() or not is_short.any():
        is_short = bin_means < np.average(bin_means, weights=counts)
    posteriors = np.array([is_short, ~is_short], dtype=float)
    for _ in range(_MAX_ITERATIONS):
        # Add an epsilon so that no component has zero total weight.
        weights = (posteriors + 1e-300) * counts
        totals = weights.sum(axis=1)
        means = weights @ bin_means / totals
        variances = np.maximum(
            weights @ mean_squares / totals - means**2, _MIN_VARIANCE
        )
        mixture = GaussianMixture(totals / totals.sum(), means, np.sqrt(variances))

        log_densities = mixture.log_densities(bin_means)
        previous = posteriors
        posteriors = np.exp(log_densities - np.logaddexp(*log_densities))
        if np.abs(posteriors - previous).max() < _TOLERANCE:
            break
    else:
        log.warning("the gap mixture has not settled after %d steps", _MAX_ITERATIONS)
    return mixture
