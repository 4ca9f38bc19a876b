"""Exact profiling metrics for data skew and late-arriving rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    shiftright,
    when,
)

from daybook.functions.names import column
from daybook.functions.shards import shard_of
from daybook.operators.ranking import top_n_per_key


def most_common_values(df: DataFrame, limit: int = 10) -> DataFrame:
    """Return each column's most common non-null values as strings, with their share of all rows."""
    string_df = df.select(
        *[column(name).cast("string").alias(name) for name in df.columns]
    )
    value_counts = (
        string_df.unpivot([], None, "column_name", "value_text")
        .where(col("value_text").isNotNull())
        .groupBy("column_name", "value_text")
        .agg(F.count("*").alias("row_count"))
    )
    share = col("row_count") / df.agg(F.count("*")).scalar()
    return top_n_per_key(
        value_counts, ["column_name"], [desc("row_count"), "value_text"], limit
    ).select("column_name", "place", "value_text", "row_count", share.alias("share"))


def profile_arrival_lag(
    df: DataFrame, group_col: str, day: str, arrival_col: str, allowed_lag_days: int
) -> DataFrame:
    """Count late rows and rows over the allowed lag per group, with the p95 and maximum lag.

    The percentile is exact and cheap because it is computed from a histogram of lag in days.
    """
    lag, count = col("_lag"), col("count")
    group_window = Window.partitionBy(group_col)
    cumulative_count = F.sum(count).over(group_window.orderBy(lag))
    reaches_p95 = cumulative_count * 100 >= F.sum(count).over(group_window) * 95
    return (
        df.dropna(subset=[day, arrival_col])
        .groupBy(group_col, greatest(datediff(arrival_col, day), lit(0)).alias("_lag"))
        .count()
        .withColumn("_reached", reaches_p95)
        .groupBy(group_col)
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(lag > 0, count).otherwise(0)).alias("late_rows"),
            F.sum(when(lag > allowed_lag_days, count).otherwise(0)).alias(
                "missed_rows"
            ),
            F.min(when(col("_reached"), lag)).alias("p95_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def plan_shards(
    df: DataFrame,
    group_col: str,
    id_col: str,
    target_shards: int = 100,
    max_splits: int = 10,
) -> DataFrame:
    """Bisect each group's shards by ID until none holds more than `1 / target_shards` of all rows.

    A shard is split at most `max_splits` times. Rows are counted once at the finest granularity
    and rolled up to the coarser shards, so no split requires another scan.
    """
    max_modulus = 2**max_splits
    max_shard_rows = df.selectExpr(
        f"(count(*) + {target_shards - 1}) DIV {target_shards}"
    ).scalar()
    modulus = col("modulus")
    moduli = lit([2**splits for splits in range(max_splits + 1)])
    parent_shard = col("remainder") % greatest(shiftright(modulus, 1), lit(1))
    return (
        df.groupBy(group_col, shard_of(id_col, max_modulus).alias("_finest"))
        .count()
        .withColumn("modulus", explode(moduli))
        .groupBy(group_col, "modulus", (col("_finest") % modulus).alias("remainder"))
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "_parent",
            F.sum("row_count").over(
                Window.partitionBy(group_col, modulus, parent_shard)
            ),
        )
        .where((modulus == 1) | (col("_parent") > max_shard_rows))
        .where((modulus == max_modulus) | (col("row_count") <= max_shard_rows))
        .drop("_parent")
    )
