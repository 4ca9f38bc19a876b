"""Distributed recursive partitioning of regions until each fits in one task.

Each row represents one set in one `region`. Sets are replicated, so a pair can occur in several
regions. To deduplicate pairs, each row carries `marks`, and a region skips any pair whose rows
share a mark. Marks are assigned so that exactly one region owns each candidate pair.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    array_position,
    array_union,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from daybook.llm.frames import Lookup
from daybook.llm.jaccard import local
from daybook.llm.jaccard.pivots import select_pivots
from daybook.llm.jaccard.shingles import EPSILON, JaccardSimilarity
from daybook.operators.skew import salted_lookup_join
from daybook.sources.scratch import ScratchFolder

_COLUMNS = ("region", "key", "set_no", "copies", "shingles", "core", "marks")


@dataclass(frozen=True)
class TaskCapacity:
    """Approximate per-task size limits. They affect the execution plan, never the result."""

    sets: int = 512
    shingles: int = 2**20


def find_links(
    sets_df: DataFrame,
    similarity: JaccardSimilarity,
    capacity: TaskCapacity,
    scratch: ScratchFolder,
) -> DataFrame:
    """Run a similarity self-join on distinct shingle sets.

    `sets_df` has the columns `key`, `set_no`, `shingles` and `copies` (documents per set).

    Individual pairs are not returned. Each output row connects the set identified by `key` to the
    set numbered `leader`. `links` is a partial count of its links to documents with other sets;
    sum it by `key` to get the total.
    """
    regions_df = scratch.store(_build_initial_regions(sets_df, similarity, scratch))
    core_links_df = _count_core_links(regions_df, scratch)
    small_region_dfs = []
    while (
        oversized := Lookup.store(
            _find_oversized_regions(regions_df, capacity), scratch
        )
    ).count:
        small_region_dfs.append(oversized.join(regions_df, "region", "left_anti"))
        assigned_df = _assign_cells(
            oversized.join(regions_df, "region", "left_semi"), similarity, scratch
        )
        splittable = Lookup.store(_find_splittable_regions(assigned_df), scratch)
        if splittable.count < oversized.count:
            small_region_dfs.append(
                _split_into_block_pairs(
                    splittable.join(assigned_df, "region", "left_anti"),
                    capacity,
                    scratch,
                )
            )
        if not splittable.count:
            break
        regions_df = scratch.store(
            _split_into_cells(splittable.join(assigned_df, "region", "left_semi"))
        )
    else:
        small_region_dfs.append(regions_df)

    def join_region(region):
        return local.join_region(region, similarity)

    final_regions_df = reduce(
        DataFrame.union, [df.select(*_COLUMNS) for df in small_region_dfs]
    )
    return core_links_df.union(
        final_regions_df.groupBy("region").applyInArrow(
            join_region, core_links_df.schema
        )
    )


def _build_initial_regions(
    sets_df: DataFrame, similarity: JaccardSimilarity, scratch: ScratchFolder
) -> DataFrame:
    """Replicate each set to the region of each of its pivots, marked with its earlier pivots.

    A set within half the radius of its nearest pivot belongs to that pivot's `core`.
    """
    pivots_df = sets_df.select(
        col("set_no").alias("pivot"), col("shingles").alias("centre")
    )
    df = salted_lookup_join(
        select_pivots(sets_df, similarity, scratch), pivots_df, ["pivot"], "inner"
    )
    distance = _jaccard_distance(col("shingles"), col("centre"))
    df = df.join(sets_df, "set_no").withColumn("distance", distance).drop("centre")

    set_window = Window.partitionBy("set_no")
    nearest = F.min(struct("distance", "pivot")).over(set_window)
    preceding_window = set_window.orderBy("pivot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    df = df.withColumns(
        {
            "region": col("pivot").cast("string"),
            "core": when(
                nearest["distance"] <= similarity.radius / 2 - EPSILON, nearest["pivot"]
            ),
            "marks": collect_list(_mark("pivot", col("pivot"))).over(preceding_window),
        }
    )
    in_core = col("core").isNotNull()
    return _add_mark(df, in_core, _mark("core", col("core"))).select(*_COLUMNS)


def _count_core_links(df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Count the links within each core, whose sets are all linked by the triangle inequality."""
    core_df = df.where(col("core").cast("string") == col("region"))
    core_df = core_df.select("key", col("core").alias("leader"), "copies")
    core_totals = Lookup.store(
        core_df.groupBy("leader").agg(F.sum("copies").alias("total")), scratch
    )
    link_count = col("total") - col("copies")
    return core_totals.join(core_df, "leader").select(
        "key", "leader", link_count.alias("links")
    )


def _find_oversized_regions(df: DataFrame, capacity: TaskCapacity) -> DataFrame:
    load = F.sum(_row_load(capacity)).alias("load")
    loads_df = df.groupBy("region").agg(load, count("*").alias("n"))
    return loads_df.where((col("load") > 1) & (col("n") > 2)).select("region")


def _assign_cells(
    df: DataFrame, similarity: JaccardSimilarity, scratch: ScratchFolder
) -> DataFrame:
    """Sample new pivots in each region and assign each row a `home` cell and target `cells`.

    The home cell is that of the nearest pivot. If two linked sets have different home cells, each
    is at most twice the radius farther from the other's pivot than from its own. Only one of them
    needs to be replicated: the one with the lower home index.
    """
    sample_hash = xxhash64("region", "set_no")
    pivots_df = (
        df.groupBy("region", pmod(sample_hash, lit(local.NUM_PIVOTS)))
        .agg(min_by("shingles", sample_hash).alias("centre"))
        .groupBy("region")
        .agg(collect_list("centre").alias("centres"))
    )
    distances = transform(
        "centres", lambda pivot: _jaccard_distance(col("shingles"), pivot)
    )
    df = (
        Lookup.store(pivots_df, scratch)
        .join(df, "region")
        .withColumn("distances", distances)
    )
    min_distance = array_min("distances")
    home_cell = array_position("distances", min_distance).cast("int")
    cells = F.filter(
        sequence(home_cell, size("distances")),
        lambda cell: element_at("distances", cell)
        <= min_distance + 2 * similarity.radius + EPSILON,
    )
    return scratch.store(
        df.select(*_COLUMNS, home_cell.alias("home"), cells.alias("cells"))
    )


def _find_splittable_regions(assigned_df: DataFrame) -> DataFrame:
    """Return the regions where a split prunes enough pairs. This bounds the recursion depth."""
    return (
        assigned_df.select("region", "home", explode("cells").alias("cell"))
        .groupBy("region", "cell")
        .agg(
            count("*").alias("n"), count_if(col("cell") == col("home")).alias("at_home")
        )
        .groupBy("region")
        .agg((F.sum(F.pow("n", 2)) / F.pow(F.sum("at_home"), 2)).alias("pairs_left"))
        .where(col("pairs_left") <= local.MAX_REMAINING_PAIR_RATIO)
        .select("region")
    )


def _split_into_cells(assigned_df: DataFrame) -> DataFrame:
    """Turn each cell into a region, marking replicas so that replica-replica pairs are skipped."""
    df = assigned_df.withColumn("cell", explode("cells"))
    df = df.withColumn("region", concat_ws("/", "region", "cell"))
    is_replica = col("cell") != col("home")
    return _add_mark(df, is_replica, _mark("guest", col("region"))).select(*_COLUMNS)


def _split_into_block_pairs(
    df: DataFrame, capacity: TaskCapacity, scratch: ScratchFolder
) -> DataFrame:
    """Block-partition regions that pivots cannot split because their sets lie within the windows.

    Sets are hashed into blocks, and each pair of blocks becomes a region. A large core gets
    dedicated blocks, which do not need to be compared with each other.
    """
    load_in_blocks = F.sum(2 * _row_load(capacity))
    df = df.withColumn("part", struct("region", "core"))
    large_cores_df = (
        df.groupBy("part").agg((load_in_blocks >= 1).alias("apart")).where("apart")
    )
    df = Lookup.store(large_cores_df, scratch).join(df, "part", "left")
    large_core = when(col("apart"), col("core"))
    df = df.withColumn("part", struct("region", large_core.alias("core")))

    region_window = Window.partitionBy("part.region")
    block_ranges_df = (
        df.groupBy("part")
        .agg(least(ceil(load_in_blocks), count("*")).alias("blocks"))
        .withColumn(
            "first",
            F.sum("blocks").over(region_window.orderBy("part.core")) - col("blocks"),
        )
        .withColumn("all_blocks", F.sum("blocks").over(region_window))
    )
    df = Lookup.store(block_ranges_df, scratch).join(df, "part")
    block = col("first") + pmod(xxhash64("set_no"), "blocks")
    other_block = col("other")
    same_core = large_core.isNotNull() & (other_block - col("first")).between(
        0, col("blocks") - 1
    )
    df = df.withColumn("other", explode(sequence(lit(0), col("all_blocks") - 1)))
    block_pair_id = concat_ws(
        "#", "region", least(block, other_block), greatest(block, other_block)
    )
    df = df.where(~same_core).withColumn("region", block_pair_id)
    return _add_mark(df, block != other_block, _mark("block", block))


def _row_load(capacity: TaskCapacity) -> Column:
    """Return the fraction of a task's capacity that a row uses."""
    return greatest(size("shingles") / capacity.shingles, lit(1 / capacity.sets))


def _jaccard_distance(left: Column, right: Column) -> Column:
    """Compute the Jaccard distance using a single set operation."""
    return 2 - (size(left) + size(right)) / size(array_union(left, right))


def _mark(kind: str, value: Column) -> Column:
    return xxhash64(lit(kind), value)


def _add_mark(df: DataFrame, condition: Column, mark: Column) -> DataFrame:
    marks = when(condition, array_append("marks", mark)).otherwise(col("marks"))
    return df.withColumn("marks", marks)
