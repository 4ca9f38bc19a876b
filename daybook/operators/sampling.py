"""Downsample a table for a trial load, using row limits or a reproducible random sample."""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    create_map,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from daybook.functions.names import column
from daybook.functions.shards import shard_of
from daybook.operators.ranking import top_n_per_key
from daybook.settings import shuffle_partitions

_COPIES_PER_BATCH = 100_000
_SAMPLING_RANGE = 2**32
_ROW_POSITION_COLUMNS = ("_metadata.file_name", "_metadata.row_index")


def limit_per_key(
    df: DataFrame, key: str, key_values: Sequence, order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key in `key_values`, by ascending `order_by`, nulls last."""
    sort_cols = [asc_nulls_last(name) for name in order_by]
    filtered_df = df.where(col(key).isin(*key_values))
    return top_n_per_key(filtered_df, [key], sort_cols, limit, "_place").drop("_place")


def limit_per_shard(
    df: DataFrame, id_col: str, num_shards: int, order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per ID shard, by ascending `order_by`, nulls last."""
    sort_cols = [asc_nulls_last(name) for name in order_by]
    sharded_df = df.withColumn("_shard", shard_of(id_col, num_shards))
    return top_n_per_key(sharded_df, ["_shard"], sort_cols, limit, "_place").drop(
        "_shard", "_place"
    )


def sample_per_key(
    df: DataFrame, key: str, rates: Mapping[str, float], seed: int
) -> DataFrame:
    """Return a stratified sample using each key's rate. Keys without a rate are excluded.

    Unlike `sampleBy`, the result does not depend on cluster size. Rows read directly from Parquet
    are sampled by hashing the seed with their file position, which needs no shuffle. Other rows
    are sampled by a content hash, which requires numbering duplicate rows first.
    """
    if not rates or not all(0 <= rate <= 1 for rate in rates.values()):
        raise ValueError("give at least one rate, each from 0 to 1")
    data_cols = [column(name) for name in df.columns]
    rate = create_map(*[lit(item) for entry in rates.items() for item in entry])[
        col(key)
    ]

    def is_sampled(*hash_cols: Column | str) -> Column:
        return (
            pmod(xxhash64(lit(seed), *hash_cols), lit(_SAMPLING_RANGE))
            < rate * _SAMPLING_RANGE
        )

    filtered_df = df.where(col(key).isin(*rates))
    if _has_row_position_metadata(df):
        return filtered_df.where(is_sampled(*_ROW_POSITION_COLUMNS, *data_cols))
    row_counts = filtered_df.groupBy(*data_cols).agg(count("*").alias("_copies"))
    numbered_df = _replicate_rows(row_counts, col("_copies"))
    return numbered_df.where(
        is_sampled("_copy", *data_cols, *map(isnull, data_cols))
    ).select(*data_cols)


def _has_row_position_metadata(df: DataFrame) -> bool:
    try:
        return bool(df.select(*_ROW_POSITION_COLUMNS).columns)
    except AnalysisException:
        return False


def _replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row `num_copies` times with a `_copy` index, splitting high counts across tasks."""
    single_batch_df = df.where(num_copies <= _COPIES_PER_BATCH).withColumn(
        "_first", lit(1).cast("long")
    )
    multi_batch_df = (
        df.where(num_copies > _COPIES_PER_BATCH)
        .withColumn(
            "_first", explode(sequence(lit(1), num_copies, lit(_COPIES_PER_BATCH)))
        )
        .repartition(shuffle_partitions(df.sparkSession), "_first", num_copies)
    )
    batch_end = least(col("_first") + _COPIES_PER_BATCH - 1, num_copies)
    return single_batch_df.unionByName(multi_batch_df).withColumn(
        "_copy", explode(sequence("_first", batch_end))
    )
