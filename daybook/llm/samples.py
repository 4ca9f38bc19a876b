"""Sample labelled rows for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_BUCKETS = 2**40


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, independent of partitioning.

    The input is prefiltered to about twice that many rows, so the load on the single task that
    applies the final limit does not grow with the table.
    """
    if max_rows < 1:
        raise ValueError("a sample needs room for at least one row")
    hash_bucket = pmod(xxhash64(lit(seed), *df.columns), lit(_HASH_BUCKETS))
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(hash_bucket < fraction * _HASH_BUCKETS)
        .orderBy(hash_bucket, *df.columns)
        .limit(max_rows)
    )
