"""Single-scan approximate aggregations that shuffle fixed-size sketches instead of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from daybook.functions.names import column
from daybook.operators.coverage import build_date_spine
from daybook.plans.dates import DateRange

# 2 ** 14 entries per sketch give a standard error of 0.8%.
_SKETCH_BITS = 14
# Per-partition sketches are first merged in this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 256


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact `non_null_rows` and a HyperLogLog `distinct_estimate` for each column."""
    partial_aggs, column_stats = [], []
    for index, name in enumerate(df.columns):
        partial_aggs += [
            count(column(name)).alias(f"values_{index}"),
            hll_sketch_agg(_hash_for_sketch(column(name)), _SKETCH_BITS).alias(
                f"sketch_{index}"
            ),
        ]
        non_null_count = coalesce(F.sum(f"values_{index}"), lit(0))
        estimate = hll_sketch_estimate(hll_union_agg(f"sketch_{index}"))
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                non_null_count.alias("non_null_rows"),
                least(estimate, non_null_count).alias("distinct_estimate"),
            )
        )
    merged_df = _aggregate_by_merge_group(df, *partial_aggs).agg(
        array(*column_stats).alias("columns")
    )
    return merged_df.select(inline("columns"))


def estimate_quantile_bounds(
    df: DataFrame,
    group_col: str,
    value_col: str,
    num_buckets: int = 10,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate equal-frequency bucket bounds per group. The minimum and maximum are exact."""
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    inner_bounds = percentile_approx(value_col, probabilities, int(1 / rank_error))
    bounds = concat(array(F.min(value_col)), inner_bounds, array(F.max(value_col)))
    return (
        df.where(col(value_col).isNotNull())
        .groupBy(group_col)
        .agg(count("*").alias("value_count"), bounds.alias("bounds"))
        .select(
            group_col,
            "value_count",
            posexplode("bounds").alias("bound_no", "bound_value"),
        )
        .select(group_col, "bound_no", "value_count", "bound_value")
    )


def estimate_rolling_distinct_counts(
    df: DataFrame, key: str, day: str, date_range: DateRange, lookback_days: int
) -> DataFrame:
    """Return an `estimate` of the distinct keys in the `lookback_days` ending on each `as_of` date.

    Each day is sketched once, and the sketch is replicated to every window containing that day. A
    theta sketch keeps the smallest hashes, so row order and duplicates do not affect the estimate.
    """
    first_as_of = greatest(col(day), lit(date_range.start))
    last_as_of = least(date_add(day, lookback_days - 1), lit(date_range.end))
    as_of_dates = when(
        col(day).isNotNull() & (first_as_of <= last_as_of),
        sequence(first_as_of, last_as_of),
    )
    estimates_df = (
        df.groupBy(day)
        .agg(theta_sketch_agg(_hash_for_sketch(col(key)), _SKETCH_BITS).alias("sketch"))
        .select(explode(as_of_dates).alias("as_of"), "sketch")
        .groupBy("as_of")
        .agg(
            theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS)).alias(
                "estimate"
            )
        )
    )
    return (
        build_date_spine(df.sparkSession, date_range, "as_of")
        .join(estimates_df, "as_of", "left")
        .fillna(0)
    )


def find_frequent_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Find heavy hitters: every key above `share` of `total_rows`, and none below half that.

    The error in `row_estimate` is less than `share / 4` of the total. Null counts as a key.
    """
    max_items_tracked = lit(int(20 / share))
    top_k = call_function(
        "approx_top_k", col(key), max_items_tracked, max_items_tracked
    )
    return (
        _aggregate_by_merge_group(df, top_k.alias("frequent"))
        .select(inline("frequent"))
        .groupBy(col("item").alias(key))
        .agg(F.sum("count").alias("row_estimate"))
        .withColumn("total_rows", df.agg(count("*")).scalar())
        .where(col("row_estimate") >= col("total_rows") * share * 0.75)
    )


def _aggregate_by_merge_group(df: DataFrame, *aggregates: Column) -> DataFrame:
    bucketed_df = df.withColumn("_merge_group", spark_partition_id() % _MERGE_GROUPS)
    return bucketed_df.groupBy("_merge_group").agg(*aggregates)


def _hash_for_sketch(value: Column) -> Column:
    """Hash non-null values, since sketches support only a few types and ignore empty strings."""
    return when(value.isNotNull(), xxhash64(value))
