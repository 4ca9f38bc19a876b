"""Assign documents to stratified shards that each match the source distribution of the corpus.

The rows of each source are ranked by a seeded hash. Row r of n gets the fractional rank
(r + 1/2) / n, which spreads every source evenly between 0 and 1. Sorting by fractional rank
interleaves the sources, so any contiguous range represents them proportionally.

Only DataFrame functions are used. The order is computed on keys alone, so the text is shuffled
once. Rows with duplicate ids need one extra shuffle to get unique keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, row_number, struct, xxhash64

from daybook.llm.frames import pack_with_unique_key, unpack_rows, integer_divide
from daybook.settings import shuffle_partitions
from daybook.sources.scratch import ScratchFolder

_RANGES_PER_PARTITION = 8
_HASH_BUCKETS = 2**52


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive, zero-based `slot` within it.

    Shard row counts differ by at most one; with fewer rows than shards, some shards are empty. A
    null source is treated as its own source. Duplicate rows and rows with a null id each get their
    own slot. Text passes through unchanged, even if null or long. The result depends on the seed
    but not on partitioning. Existing `shard` and `slot` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    scratch = ScratchFolder(documents.sparkSession)
    keyed = pack_with_unique_key(documents, id_column)
    hash_fraction = (
        pmod(xxhash64(lit(seed), lit("shuffle"), "key"), lit(_HASH_BUCKETS))
        / _HASH_BUCKETS
    )
    hashed_keys = scratch.store(
        keyed.select(
            "key",
            col("row")[source_column].alias("source"),
            hash_fraction.alias("fraction"),
        )
    )
    fractional_ranks = scratch.store(
        _with_group_rank(hashed_keys, within=col("source")).select(
            "key", "source", ((col("rank") + 0.5) / col("total")).alias("fraction")
        )
    )
    shard = integer_divide(col("rank") * num_shards, col("total"))
    first_rank = integer_divide(shard * col("total") + num_shards - 1, num_shards)
    assignments = _with_group_rank(fractional_ranks, within=lit(0)).select(
        "key",
        shard.cast("int").alias("shard"),
        (col("rank") - first_rank).alias("slot"),
    )
    return unpack_rows(
        keyed.join(assignments, "key"), shard=col("shard"), slot=col("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with rows in slot order when files are read by name.

    A large shard is written by several tasks. The path must not already exist.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _with_group_rank(df: DataFrame, within: Column) -> DataFrame:
    """Add each row's zero-based `rank` by `fraction` within its group, and the group's `total`.

    Fractions are uniform, so equal-width ranges split even the largest group without skew. Each
    range is ranked independently, then offset by the row count of the preceding ranges.
    """
    num_ranges = _RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    range_index = floor(col("fraction") * num_ranges)
    df = df.withColumn(
        "range", struct(within.alias("group"), range_index.alias("number"))
    )
    group_window = Window.partitionBy("range.group")
    offsets = (
        df.groupBy("range")
        .count()
        .select(
            "range",
            (
                F.sum("count").over(group_window.orderBy("range.number")) - col("count")
            ).alias("before"),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    local_rank = row_number().over(
        Window.partitionBy("range").orderBy("fraction", "source", "key")
    )
    return df.join(offsets, "range").withColumn("rank", col("before") + local_rank - 1)
