"""Select the top row or top N rows per key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, spark_partition_id, struct

from daybook.settings import shuffle_partitions


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows per key, with their 1-based rank.

    For limits up to 1,000, Spark applies the limit within each task before the shuffle. With many
    tasks, a key can still have too many candidates for one task, so ranking runs in two stages:
    first per key and salt (a group of input partitions), then per key.
    """
    if not order_by:
        raise ValueError("a cap needs an order, or it would keep arbitrary rows")
    num_salts = math.isqrt(shuffle_partitions(df.sparkSession)) + 1
    df = df.withColumn("_heat", spark_partition_id() % num_salts)
    for partition_cols in ([*key_cols, "_heat"], key_cols):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        df = df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)
    return df.drop("_heat")


def min_struct(*columns: str, first_by: Column | None = None) -> Column:
    """Build an aggregate that returns the minimum struct of `columns`, ordering nulls last.

    If given, `first_by` is the leading sort key. Unlike a window function, this allows partial
    aggregation before the shuffle.
    """
    sort_fields = [] if first_by is None else [first_by.alias("_first_by")]
    for name in columns:
        sort_fields += [isnull(name).alias(f"_{name}_is_null"), col(name)]
    min_row = F.min(struct(*sort_fields))
    return struct(*[min_row[name].alias(name) for name in columns])
