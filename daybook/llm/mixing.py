"""Upsampling and downsampling of documents so that each source gets its share of a word budget.

A source's target determines the expected number of copies of each of its documents. Fractional
copies are rounded by the size-weighted pivotal method (Deville and Tillé 1998): expected words are
randomly transferred between two documents until one is fully included or excluded. Each transfer
preserves both expectations and their sum. Rounding a group leaves at most one fractional document,
which is passed up a tree and rounded with those of other groups. No tree node holds much more than
`node_rows` rows, regardless of source size.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from daybook.llm.frames import Lookup, pack_with_unique_key, unpack_rows, integer_divide
from daybook.llm.words import WORD_PATTERN
from daybook.sources.literals import create_literal_df
from daybook.sources.scratch import ScratchFolder


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling settings for a data mixture.

    `weights` maps sources to non-negative numbers, or is a DataFrame of `source` and `weight` in
    which duplicate sources are summed. Null is a valid source, and sources without a weight are
    dropped. `budget` is the total word count and defaults to that of the input. Each source's
    target is capped at `max_copies` times its size, and the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | DataFrame
    budget: float | None = None
    max_copies: int = 3
    seed: int = 0
    node_rows: int = 2048

    def __post_init__(self) -> None:
        if self.max_copies < 1 or self.node_rows < 2 or (self.budget or 0) < 0:
            raise ValueError("needs max_copies >= 1, node_rows >= 2 and budget >= 0")


def plan_mix(
    documents: DataFrame,
    mixture: MixtureConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each input row's id, `source`, `size` in words, `source_size`, `target` and `copies`.

    `copies` is `target / source_size`, rounded up or down. A source's word count differs from its
    target by at most half of one of its documents. Null or empty text has size 0 and is rounded
    down. Duplicate rows and rows with a null id are treated as separate documents. The plan depends
    on the seed but not on partitioning. Other columns are ignored, and empty input yields no rows.
    """
    plan_df = _build_sampling_plan(
        pack_with_unique_key(documents, id_column), mixture, text_column, source_column
    )
    return plan_df.select(
        col("key.id").alias(id_column),
        col("source.name").alias("source"),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    documents: DataFrame,
    mixture: MixtureConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Repeat or drop each row according to `plan_mix`, returning exactly the input columns."""
    keyed_df = pack_with_unique_key(documents, id_column)
    plan_df = _build_sampling_plan(keyed_df, mixture, text_column, source_column)
    sampled_df = plan_df.where(col("copies") > 0).select("key", "copies")
    copy_index = explode(sequence(lit(1), "copies"))
    return unpack_rows(keyed_df.join(sampled_df, "key").select("row", copy_index))


def apply_dependent_rounding(
    mass: np.ndarray, size: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly transfer mass pairwise until at most one item is strictly between 0 and its size."""
    mass = mass.astype(float)
    fractional = np.flatnonzero((mass > 0) & (mass < size))
    while len(fractional) > 1:
        left, right = fractional[:-1:2], fractional[1::2]
        total = mass[left] + mass[right]
        left_max = np.minimum(size[left], total)
        right_max = np.minimum(size[right], total)
        gain = left_max - mass[left]
        loss = right_max - mass[right]
        increase_left = rng.random(len(left)) * (gain + loss) < loss
        mass[left] = np.where(increase_left, left_max, total - right_max)
        mass[right] = np.where(increase_left, total - left_max, right_max)
        fractional = fractional[
            (mass[fractional] > 0) & (mass[fractional] < size[fractional])
        ]
    return mass


def _build_sampling_plan(
    keyed_df: DataFrame, mixture: MixtureConfig, text_column: str, source_column: str
) -> DataFrame:
    scratch = ScratchFolder(keyed_df.sparkSession)
    word_count = regexp_count(col("row")[text_column], lit(WORD_PATTERN))
    sizes_df = scratch.store(
        keyed_df.select(
            "key",
            struct(col("row")[source_column].cast("string").alias("name")).alias(
                "source"
            ),
            coalesce(word_count, lit(0)).cast("bigint").alias("size"),
        )
    )
    source_targets, max_source_rows = _compute_source_targets(
        sizes_df, mixture, scratch
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    sample_hash = xxhash64(lit(mixture.seed), "key")
    leaves_df = source_targets.join(sizes_df, "source").select(
        *sizes_df.columns,
        "source_size",
        "target",
        floor(sampling_rate).alias("copies"),
        ((sampling_rate - floor(sampling_rate)) * col("size")).alias("mass"),
        sample_hash.alias("draw"),
        pmod(sample_hash, ceil(col("source_rows") / mixture.node_rows)).alias("node"),
    )
    rounded_df = _round_hierarchically(
        leaves_df, max_source_rows, mixture.node_rows, scratch
    )
    # At most one document per source is still fractional. Round it to the nearer of 0 and its size.
    extra_copy = (2 * col("mass") > col("size")).cast("int")
    return rounded_df.withColumn("copies", col("copies") + extra_copy)


def _compute_source_targets(
    sizes_df: DataFrame, mixture: MixtureConfig, scratch: ScratchFolder
) -> tuple[Lookup, int]:
    """Return a lookup of target word counts by source, and the row count of the largest source."""
    weights = mixture.weights
    if not isinstance(weights, DataFrame):
        weights = create_literal_df(
            sizes_df.sparkSession, weights.items(), "source string, weight double"
        )
    source_key = struct(col("source").cast("string").alias("name")).alias("source")
    sources_df, (total_words, max_source_rows, min_weight) = scratch.store_and_measure(
        sizes_df.groupBy("source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("source_rows"))
        .join(
            weights.groupBy(source_key).agg(F.sum("weight").alias("weight")),
            "source",
            "left",
        )
        .withColumn("weight", coalesce(col("weight").cast("double"), lit(0.0))),
        struct(F.sum("source_size"), F.max("source_rows"), F.min("weight")),
    )
    if (min_weight or 0) < 0:
        raise ValueError("weights must not be negative")

    budget = (total_words or 0) if mixture.budget is None else mixture.budget
    word_cap = (col("source_size") * mixture.max_copies).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= word_cap
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(when(is_capped, word_cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0
        )
        if next_words_per_weight <= words_per_weight * (1 + 1e-12):
            break
        words_per_weight = next_words_per_weight
    targets_df = sources_df.withColumn(
        "target", least(col("weight") * words_per_weight, word_cap)
    )
    return Lookup.store(targets_df, scratch), max_source_rows or 0


def _round_hierarchically(
    df: DataFrame, max_source_rows: int, node_rows: int, scratch: ScratchFolder
) -> DataFrame:
    """Round within each `node` of a source, then round the residuals at each level to the root."""
    is_fractional = (col("mass") > 0) & (col("mass") < col("size"))
    rounded_dfs, subtree_capacity = [], node_rows
    while True:
        df = scratch.store(
            df.groupBy("source", "node").applyInArrow(_round_node, df.schema)
        )
        if subtree_capacity >= max_source_rows:
            return reduce(DataFrame.unionByName, rounded_dfs, df)
        rounded_dfs.append(df.where(~is_fractional))
        parent_columns = {
            "node": integer_divide(col("node"), node_rows),
            "draw": xxhash64("draw"),
        }
        df = df.where(is_fractional).withColumns(parent_columns)
        subtree_capacity *= node_rows


def _round_node(node: pa.Table) -> pa.Table:
    # Pair documents of similar size first, which also preserves the length distribution.
    node = node.sort_by([("size", "descending"), ("draw", "ascending")])
    rng = np.random.default_rng(node["draw"][0].as_py() % 2**64)
    mass = apply_dependent_rounding(
        node["mass"].to_numpy(), node["size"].to_numpy(), rng
    )
    return node.set_column(node.column_names.index("mass"), "mass", pa.array(mass))
