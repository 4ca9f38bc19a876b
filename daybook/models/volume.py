"""Forecast row counts per slice to provide bounds for row-count checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, greatest, lit, sqrt, weekday, when

from daybook.operators.coverage import count_rows_by_slice
from daybook.plans.dates import DateRange
from daybook.plans.slices import DEFAULT_SLICE_COLUMNS, SliceColumns

# One slope and seven day-of-week intercepts.
_NUM_PARAMETERS = 8
_EPSILON = 1e-6


def forecast_volume(
    df: DataFrame,
    countries: Sequence[str],
    train_range: DateRange,
    forecast_range: DateRange,
    num_stddevs: float = 3.0,
    slice_cols: SliceColumns = DEFAULT_SLICE_COLUMNS,
) -> DataFrame:
    """Forecast each country's daily row counts from a linear trend and day-of-week intercepts.

    The least-squares fit has a closed form: the slope comes from regressing counts on days after
    subtracting their day-of-week means. This allows fitting all countries in one query plan.
    """
    if len(train_range) <= _NUM_PARAMETERS:
        raise ValueError(f"training needs more than {_NUM_PARAMETERS} days")
    full_range = DateRange(
        min(train_range.start, forecast_range.start),
        max(train_range.end, forecast_range.end),
    )
    country_window = Window.partitionBy(slice_cols.country)
    weekday_window = Window.partitionBy(slice_cols.country, weekday(slice_cols.day))

    def train_only(value: Column) -> Column:
        return when(train_range.covers(slice_cols.day), value)

    count = col("row_count")
    day_index = datediff(slice_cols.day, lit(train_range.start))
    x = col("x")
    level = col("level")
    expected = col("expected")
    slope = F.sum(train_only(x * (count - level))).over(country_window) / F.sum(
        train_only(x * x)
    ).over(country_window)
    sum_squared_errors = F.sum(train_only((count - expected) ** 2)).over(country_window)
    return (
        count_rows_by_slice(df, full_range, countries, slice_cols)
        .repartition(slice_cols.country)
        .withColumn("x", day_index - avg(train_only(day_index)).over(weekday_window))
        .withColumn("level", avg(train_only(count)).over(weekday_window))
        .withColumn("expected", level + slope * x)
        .withColumn(
            "margin",
            num_stddevs
            * sqrt(sum_squared_errors / (len(train_range) - _NUM_PARAMETERS)),
        )
        .where(forecast_range.covers(slice_cols.day))
        .select(
            slice_cols.country,
            slice_cols.day,
            count.alias("observed"),
            _zero_if_negligible(expected).alias("expected"),
            _zero_if_negligible(greatest(expected - col("margin"), lit(0.0))).alias(
                "lower_bound"
            ),
            _zero_if_negligible(expected + col("margin")).alias("upper_bound"),
        )
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)
