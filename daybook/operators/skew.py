"""Hot key detection and salted joins for skewed data."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from daybook.functions.names import column
from daybook.functions.predicates import all_of
from daybook.settings import hot_key_rows, shuffle_partitions, task_rows
from daybook.sources.scratch import ScratchFolder, get_checkpoint_dir

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLE_HITS = 50
# A key is hot once it fills a quarter of an average shuffle partition.
_HOT_KEYS_PER_PARTITION = 4
# Salt buckets are hash-partitioned, so many small ones are needed to balance the partitions.
_SALTS_PER_PARTITION = 32


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's most frequent keys, with their row fractions. Null counts as a key.

    These only select the execution path for a row. Every path is exact, so neither a key missed by
    sampling nor a hash collision can change a result. `table_rows` is the table's estimated row
    count, or 0 if the table is too small to have a hot key.
    """

    shares: Mapping[int, float] = field(default_factory=dict)
    table_rows: float = 0

    def __bool__(self) -> bool:
        return bool(self.shares)

    def include(self, *key: Column | str) -> Column:
        """Return a predicate matching rows with a hot key."""
        return xxhash64(*key).isin(*self.shares)

    def lanes(self, total_salts: int, *key: Column | str) -> Column:
        """Return a key's share of `total_salts`, raised to the next power of two; 1 if not hot."""
        hashes_by_salt_count = defaultdict(list)
        for key_hash, share in self.shares.items():
            hashes_by_salt_count[2 ** int(share * total_salts).bit_length()].append(
                key_hash
            )
        cases = [
            when(xxhash64(*key).isin(hashes), n)
            for n, hashes in hashes_by_salt_count.items()
        ]
        return coalesce(*cases, lit(1))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], most_rows: float = math.inf
) -> HotKeys:
    """Detect keys that would skew a shuffle by sampling the key columns in one Spark job.

    To be hot, a key needs a fixed fraction of all rows or more than `most_rows`. The most frequent
    keys take priority, with at most four per shuffle partition regardless of table size.
    """
    fraction = min(1.0, _SAMPLE_HITS / hot_key_rows(df.sparkSession))
    return _collect_hot_keys(
        df.sample(fraction, seed=0), keys, lit(1 / fraction), most_rows
    )


def materialize_with_hot_keys(
    counts_df: DataFrame, keys: Sequence[str], count_col: str, scratch: ScratchFolder
) -> tuple[DataFrame, HotKeys]:
    """Materialize a table of per-key counts and return it with its hot keys, without sampling."""
    materialized_df, max_count = scratch.store_and_measure(counts_df, F.max(count_col))
    if (max_count or 0) < hot_key_rows(counts_df.sparkSession):
        return materialized_df, HotKeys()
    return materialized_df, _collect_hot_keys(materialized_df, keys, col(count_col))


def split_hot_rows(
    df: DataFrame, key: str, hot: HotKeys | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split into non-hot and hot rows. The second result is None if there are no hot keys.

    Processing hot keys requires the shared checkpoint directory. It is always checked, so a job
    without one fails on its first run rather than when a key first becomes hot.
    """
    get_checkpoint_dir(df.sparkSession)
    if hot is None:
        hot = find_hot_keys(df, [key])
    if not hot:
        return df, None
    return df.where(~hot.include(key)), df.where(hot.include(key))


def repartition_by_key(df: DataFrame, key: str, row_count: float) -> DataFrame:
    """Repartition an estimated `row_count` rows by key so tasks average at most `task_rows` rows.

    Spark's shuffle partition count does not scale with the input, so per-task sorts and hash tables
    grow instead. Downstream windows and aggregations on the key reuse this partitioning without
    another shuffle.
    """
    num_partitions = math.ceil(row_count / task_rows(df.sparkSession))
    if num_partitions <= 1:
        return df
    # Below Spark's shuffle partition count, a join on the key would trigger another shuffle.
    return df.repartition(max(num_partitions, shuffle_partitions(df.sparkSession)), key)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one or a few rows per key.

    Rows with a hot key are salted, and their lookup rows are replicated for each salt. Adaptive
    query execution is not enough: it does not split a skewed join whose other side comes directly
    from an aggregation. Spark decides whether the lookup is small enough to broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    if hot is None:
        hot = find_hot_keys(df, keys)

    key_aliases = {key: f"_lookup_{key}" for key in keys}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    equals = Column.eqNullSafe if nulls_match else Column.__eq__
    conditions = [equals(col(key), col(alias)) for key, alias in key_aliases.items()]
    if hot:
        total_salts = _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
        cast_keys = [
            col(alias).try_cast(df.schema[key].dataType)
            for key, alias in key_aliases.items()
        ]
        salts = sequence(lit(0), hot.lanes(total_salts, *cast_keys) - 1)
        lookup_df = lookup_df.withColumn("_lookup_lane", explode(salts))
        df = df.withColumn(
            "_lane", pmod(_deterministic_salt(df), hot.lanes(total_salts, *keys))
        )
        conditions.append(col("_lane") == col("_lookup_lane"))
    return df.join(lookup_df, all_of(conditions), how).drop(
        "_lane", "_lookup_lane", *key_aliases.values()
    )


def _collect_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: Column, most_rows: float = math.inf
) -> HotKeys:
    max_keys = _HOT_KEYS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    top_keys_df = (
        df.withColumn("_key", xxhash64(*keys))
        .rollup("_key")
        .agg(F.sum(weight).alias("rows"))
        .where(col("rows") >= hot_key_rows(df.sparkSession))
        .orderBy(desc("rows"), "_key")
        .limit(max_keys + 1)
    )
    key_counts = dict(top_keys_df.collect())
    # Hashes are never null, so the null entry is the rollup's grand total.
    total = key_counts.pop(None, 0)
    hot_counts = {
        key: n
        for key, n in key_counts.items()
        if n * max_keys >= total or n > most_rows
    }
    return HotKeys({key: n / total for key, n in hot_counts.items()}, total)


def _deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that is stable across task retries.

    Distinct rows are spread by their values, and duplicates by their source partition.
    """
    atomic_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return F.hash(spark_partition_id(), *map(column, atomic_columns))
