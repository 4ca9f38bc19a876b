"""Standard models. The predictive ones are trained on earlier data and applied to later data."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from daybook.models.rebooking import score_rebookings
from daybook.models.returning import score_returns
from daybook.models.segments import segment_passengers
from daybook.models.session_gap import fit_gap_mixture
from daybook.models.volume import forecast_volume
from daybook.plans.dates import DateRange
from daybook.queries.standing import COUNTRIES, FIRST_LOAD_DAY, RUN_DATE, STAGING_TABLE
from daybook.sources.datasets import read_dataset


def learn_session_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the inactivity threshold that separates booking retries from new sessions."""
    return fit_gap_mixture(read_dataset(spark, data_dir, "bookings"))


def learn_volume_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast row-count bounds for this month's slices from the previous three months."""
    month_start = RUN_DATE.replace(day=1)
    training_range = DateRange.half_open(FIRST_LOAD_DAY, month_start)
    forecast_range = DateRange.half_open(month_start, RUN_DATE)
    return forecast_volume(
        read_dataset(spark, data_dir, STAGING_TABLE),
        COUNTRIES,
        training_range,
        forecast_range,
    )


def predict_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a rebooking within five minutes for each booking since June 1."""
    cutoff = datetime(2021, 6, 1, tzinfo=timezone.utc)
    return score_rebookings(read_dataset(spark, data_dir, "bookings"), cutoff)


def predict_passenger_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a passenger active before mid-June books in the next 30 days."""
    return score_returns(
        read_dataset(spark, data_dir, "bookings"), cut=date(2021, 6, 15)
    )


def passenger_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular passengers into three segments by booking hour and day."""
    return segment_passengers(read_dataset(spark, data_dir, "bookings"))
