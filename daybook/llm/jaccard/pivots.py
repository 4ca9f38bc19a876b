"""Pivot selection for the initial regions, based on prefix filtering.

Nearly all documents are at distance 1 from each other, so random pivots would be equidistant from
everything and each document would fall in every region's window. Instead, each rare shingle gets
one of the sets containing it as its pivot, and a set is assigned to the pivots of its rarest
shingles. Linked sets always share one (Chaudhuri, Ganti and Kaushik 2006), so they share a region.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    length,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from daybook.llm.frames import integer_divide
from daybook.llm.jaccard.shingles import JaccardSimilarity
from daybook.operators.skew import salted_lookup_join, materialize_with_hot_keys
from daybook.sources.scratch import ScratchFolder

# A larger fraction prunes more sets early, at the cost of a larger shuffle.
_EXTRA_PREFIX_FRACTION = Fraction(1, 10)


def drop_isolated_sets(
    sets_df: DataFrame, texts_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Drop the sets, given by `digest` and `size`, that cannot be linked to any other set.

    A set's prefix is its smallest hashes: the fraction a linked set may lack, plus
    `_EXTRA_PREFIX_FRACTION`. Prefixes of linked sets overlap by at least that extra fraction, so a
    set is isolated if too many of its prefix hashes are unique to it. This avoids shuffling the
    full sets for most of a corpus.
    """
    prefix_fraction = min(1 - similarity.ratio + _EXTRA_PREFIX_FRACTION, Fraction(1))
    text = col("text")
    unique_counts_df = (
        texts_df.select(
            xxhash64(similarity.fingerprint(text)["digest"]).alias("owner"),
            similarity.shingles(text, prefix_fraction).alias("shingles"),
        )
        .select("owner", explode_outer("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .where(col("owner") == col("last_owner"))
        .groupBy("owner")
        .agg(count("shingle").alias("alone"))
    )
    size = col("size")
    shared_count = _ceil_multiply(size, prefix_fraction) - coalesce("alone", lit(0))
    is_candidate = shared_count >= _ceil_multiply(
        size, prefix_fraction + similarity.ratio - 1
    )
    has_hash_collision = count("*").over(Window.partitionBy("owner")) > 1
    return (
        sets_df.withColumn("owner", xxhash64("digest"))
        .join(unique_counts_df, "owner", "left")
        .withColumn("stays", is_candidate | has_hash_collision)
        .where("stays")
        .select(*sets_df.columns)
    )


def select_pivots(
    sets_df: DataFrame, similarity: JaccardSimilarity, scratch: ScratchFolder
) -> DataFrame:
    """Return (`set_no`, `pivot`) pairs such that any two linked sets share a pivot."""
    size = col("size")
    postings_df = sets_df.select(
        "set_no", F.size("shingles").cast("bigint").alias("size"), explode("shingles")
    ).withColumnRenamed("col", "shingle")
    shared_postings_df = _filter_shared_keys(postings_df, "shingle", scratch)

    # Linked sets share at least `min_overlap` shingles, so skip the `min_overlap - 1` most common.
    min_overlap = _ceil_multiply(size, similarity.ratio)
    frequency_window = Window.partitionBy("set_no").orderBy(desc("holders"), "shingle")
    ranked_df = shared_postings_df.withColumn(
        "place", row_number().over(frequency_window)
    )

    # Sets of very different sizes cannot be linked, so pivots are selected per size class.
    max_linked_size = _ceil_multiply(size, 1 / similarity.ratio)
    size_classes = sequence(length(F.bin(size)), length(F.bin(max_linked_size)))
    candidates_df = scratch.store(
        ranked_df.where(col("place") >= min_overlap)
        .select("set_no", "shingle", explode(size_classes).alias("size_class"))
        .select("set_no", xxhash64("shingle", "size_class").alias("election"))
    )
    assignments_df = _filter_shared_keys(
        candidates_df, "election", scratch, F.min("set_no").alias("pivot")
    )
    return scratch.store(assignments_df.select("set_no", "pivot").distinct())


def _filter_shared_keys(
    df: DataFrame, key: str, scratch: ScratchFolder, *extra_aggs: Column
) -> DataFrame:
    """Keep rows whose key occurs more than once, adding its count (`holders`) and `extra_aggs`."""
    key_counts_df = df.groupBy(key).agg(count("*").alias("holders"), *extra_aggs)
    shared_keys_df, hot_keys = materialize_with_hot_keys(
        key_counts_df.where("holders > 1"), [key], "holders", scratch
    )
    return salted_lookup_join(df, shared_keys_df, [key], "inner", hot=hot_keys)


def _ceil_multiply(size: Column, factor: Fraction) -> Column:
    return integer_divide(
        size * factor.numerator + factor.denominator - 1, factor.denominator
    )
