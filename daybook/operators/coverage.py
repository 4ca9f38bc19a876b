"""Count a table's rows by day and slice, reporting zero where there is no data.

The table is aggregated first, so later steps process only one row per requested day or slice.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    explode_outer,
    least,
    lit,
    percentile,
    size,
    to_date,
    weekday,
    when,
)

from daybook.functions.predicates import any_of
from daybook.plans.dates import DateRange
from daybook.plans.slices import (
    DEFAULT_SLICE_COLUMNS,
    SliceColumns,
    Slices,
    distinct_countries,
)
from daybook.sources.literals import create_literal_df


def build_date_spine(
    spark: SparkSession, date_range: DateRange, output_col: str
) -> DataFrame:
    """Return one row per day in the date range."""
    day = date_add(lit(date_range.start), col("id").cast("int"))
    return spark.range(0, len(date_range), numPartitions=1).select(
        day.alias(output_col)
    )


def build_expected_slices(
    spark: SparkSession,
    date_range: DateRange,
    countries: Sequence[str],
    slice_cols: SliceColumns = DEFAULT_SLICE_COLUMNS,
) -> DataFrame:
    """Return one row per day and country for the given date range and countries."""
    country_array = lit(list(distinct_countries(countries))).cast("array<string>")
    return build_date_spine(spark, date_range, slice_cols.day).withColumn(
        slice_cols.country, explode(country_array)
    )


def count_rows_by_day(
    df: DataFrame, date_range: DateRange, day: str = DEFAULT_SLICE_COLUMNS.day
) -> DataFrame:
    """Return the `row_count` for each day in the date range."""
    actual_df = df.where(date_range.covers(day)).select(to_date(day).alias(day))
    return _count_with_zero_fill(
        actual_df, build_date_spine(df.sparkSession, date_range, day)
    )


def count_rows_by_slice(
    df: DataFrame,
    date_range: DateRange,
    countries: Sequence[str],
    slice_cols: SliceColumns = DEFAULT_SLICE_COLUMNS,
) -> DataFrame:
    """Return the `row_count` per day and country for the given date range and countries."""
    actual_df = df.where(
        Slices.of(date_range, countries, slice_cols).contain_row()
    ).select(to_date(slice_cols.day).alias(slice_cols.day), slice_cols.country)
    return _count_with_zero_fill(
        actual_df,
        build_expected_slices(df.sparkSession, date_range, countries, slice_cols),
    )


def count_rows_by_chunk(
    df: DataFrame,
    date_range: DateRange,
    chunk_days: int,
    day: str = DEFAULT_SLICE_COLUMNS.day,
) -> DataFrame:
    """Return the `row_count` for each chunk of `chunk_days` days. The last chunk may be shorter."""
    if chunk_days < 1:
        raise ValueError("a chunk must have at least one day")
    start = date_range.chunk_start(day, chunk_days)
    end = least(date_add(start, chunk_days - 1), lit(date_range.end))
    return (
        count_rows_by_day(df, date_range, day)
        .groupBy(start.alias("chunk_start"), end.alias("chunk_end"))
        .agg(F.sum("row_count").alias("row_count"))
    )


def balanced_chunks(
    df: DataFrame,
    date_range: DateRange,
    parts: int,
    day: str = DEFAULT_SLICE_COLUMNS.day,
) -> DataFrame:
    """Split a date range into numbered chunks of similar volume, based on daily row counts."""
    rows_per_day = dict(count_rows_by_day(df, date_range, day).collect())
    chunks = [
        (chunk_no, chunk.start, chunk.end, sum(rows_per_day[date] for date in chunk))
        for chunk_no, chunk in enumerate(
            date_range.balanced_chunks(rows_per_day, parts), start=1
        )
    ]
    schema = "chunk_no int, chunk_start date, chunk_end date, row_count bigint"
    return create_literal_df(df.sparkSession, chunks, schema)


def find_missing_ranges(
    source: DataFrame,
    target: DataFrame,
    date_range: DateRange,
    countries: Sequence[str],
    slice_cols: SliceColumns = DEFAULT_SLICE_COLUMNS,
) -> DataFrame:
    """Return each country's date ranges that have no target rows, with their source row counts."""
    empty_slices = count_rows_by_slice(target, date_range, countries, slice_cols).where(
        col("row_count") == 0
    )
    row_number = F.row_number().over(
        Window.partitionBy(slice_cols.country).orderBy(slice_cols.day)
    )
    return (
        count_rows_by_slice(source, date_range, countries, slice_cols)
        .join(empty_slices, list(slice_cols), "left_semi")
        .withColumn("_run", date_sub(slice_cols.day, row_number))
        .groupBy(slice_cols.country, "_run")
        .agg(
            F.min(slice_cols.day).alias("range_start"),
            F.max(slice_cols.day).alias("range_end"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("row_count").alias("source_rows"),
        )
        .drop("_run")
    )


def detect_volume_anomalies(
    df: DataFrame,
    date_range: DateRange,
    countries: Sequence[str],
    lookback_weeks: int = 4,
    factor: float = 2.0,
    slice_cols: SliceColumns = DEFAULT_SLICE_COLUMNS,
) -> DataFrame:
    """Compare each slice's row count with the median for the same weekday in previous weeks.

    `status` is `low` if the count is below `baseline / factor`, `high` if it is above
    `baseline * factor`, and `pass` otherwise.
    """
    extended_range = DateRange(
        date_range.start - timedelta(weeks=lookback_weeks), date_range.end
    )
    weekday_window = Window.partitionBy(
        slice_cols.country, weekday(slice_cols.day)
    ).orderBy(slice_cols.day)
    count = col("row_count")
    baseline = col("baseline")
    status = when(count * factor < baseline, "low").when(
        count > baseline * factor, "high"
    )
    return (
        count_rows_by_slice(df, extended_range, countries, slice_cols)
        .withColumn(
            "baseline",
            percentile(count, 0.5).over(
                weekday_window.rowsBetween(-lookback_weeks, -1)
            ),
        )
        .where(date_range.covers(slice_cols.day))
        .withColumn("status", status.otherwise("pass"))
    )


def count_rows_by_load_window(
    load_windows: DataFrame,
    df: DataFrame,
    slice_cols: SliceColumns = DEFAULT_SLICE_COLUMNS,
) -> DataFrame:
    """Return each job's resolved window with its `country_count` and the `row_count` it would load.

    There is only one window per job. They are collected first so that only their slices are read.
    """
    requested_slices = {
        Slices.of(DateRange(start, end), countries, slice_cols)
        for start, end, countries in load_windows.select(
            "aod_start", "aod_end", "cc_list"
        ).collect()
    }
    df = df.where(any_of(slices.contain_row() for slices in requested_slices))
    slice_counts = df.groupBy(
        to_date(slice_cols.day).alias(slice_cols.day), slice_cols.country
    ).count()
    in_range = col(slice_cols.day).between(col("aod_start"), col("aod_end"))
    group_cols = [name for name in load_windows.columns if name != "cc_list"]
    return (
        load_windows.withColumn("country_count", size("cc_list"))
        .withColumn(slice_cols.country, explode_outer("cc_list"))
        .join(slice_counts, slice_cols.country, "left")
        .groupBy(*group_cols, "country_count")
        .agg(F.sum(when(in_range, col("count")).otherwise(0)).alias("row_count"))
    )


def _count_with_zero_fill(actual_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Count rows per group, unioning in a zero-count row per expected group to avoid a join."""
    return (
        actual_df.withColumn("row_count", lit(1))
        .unionByName(expected_df.withColumn("row_count", lit(0)))
        .groupBy(*expected_df.columns)
        .agg(F.sum("row_count").alias("row_count"))
    )
