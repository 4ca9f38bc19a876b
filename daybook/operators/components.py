"""Group records that are transitively linked by shared values (connected components).

Uses Boruvka-style graph contraction. In each iteration, every node selects one of its edges using
a new pseudo-random ordering, and the resulting trees are contracted into their roots. A path
shrinks to about a third of its length and a star to a single node, so only a few iterations are
needed and each is cheaper than the last.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from daybook.operators.skew import (
    HotKeys,
    salted_lookup_join,
    materialize_with_hot_keys,
)
from daybook.settings import hot_key_rows
from daybook.sources.scratch import ScratchFolder

_TREE_DEPTH = 3


def find_linked_groups(df: DataFrame, record_col: str, link_col: str) -> DataFrame:
    """Return one row per non-null record ID, with its group's minimum ID and size.

    Two records are linked if they share a non-null `link_col` value. Each record is connected only
    to the minimum ID for that value, so even a widely shared value yields at most one edge per row.
    """
    scratch = ScratchFolder(df.sparkSession)
    df = df.where(col(record_col).isNotNull()).select(
        col(record_col).alias("node"), link_col
    )
    linked_df = df.where(col(link_col).isNotNull())
    shared_links = (
        linked_df.groupBy(link_col)
        .agg(F.min("node").alias("neighbour"), F.max("node").alias("greatest"))
        .where(col("neighbour") < col("greatest"))
        .drop("greatest")
    )
    components = _find_connected_components(
        salted_lookup_join(linked_df, shared_links, [link_col], "inner"), scratch
    )
    group_stats = components.groupBy("leader").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return (
        df.select("node")
        .distinct()
        .join(salted_lookup_join(components, group_stats, ["leader"]), "node", "left")
        .select(
            col("node").alias(record_col),
            coalesce("group_id", "node").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _find_connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return each `node` that has an edge, with its component's representative as `leader`."""
    iterations = []
    while True:
        edges, edge_count = scratch.store_and_measure(
            _normalize_edges(edges), count("*")
        )
        if not edge_count:
            break
        selected_parents = _select_parents(edges, seed=len(iterations))
        parents, hot_nodes = materialize_with_hot_keys(
            selected_parents, ["node"], "degree", scratch
        )
        # Few trees exceed this depth. They are only partially contracted, which is still correct.
        labels = parents
        for _ in range(_TREE_DEPTH - 1):
            labels = _relabel_nodes(parents, "leader", labels, hot_nodes)
        labels = scratch.store(labels.drop("degree"))
        iterations.append((labels, edge_count))
        for endpoint_col in ("node", "neighbour"):
            edges = _relabel_nodes(edges, endpoint_col, labels, hot_nodes)

    components = edges.withColumnRenamed("neighbour", "leader")
    for labels, edge_count in reversed(iterations):
        is_small = edge_count < hot_key_rows(edges.sparkSession)
        components = _relabel_nodes(
            labels, "leader", components, HotKeys() if is_small else None
        )
    return scratch.store(components)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    endpoint_cols = ("node", "neighbour")
    return (
        edges.where(col("node") != col("neighbour"))
        .select(
            least(*endpoint_cols).alias("node"),
            greatest(*endpoint_cols).alias("neighbour"),
        )
        .distinct()
    )


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with its `degree` and, as `leader`, the neighbour on its lowest-hash edge.

    If two nodes select each other, the smaller one becomes the root and the `leader` of both.
    """
    edge_hash = xxhash64(lit(seed), "node", "neighbour")
    parents = (
        edges.select(
            edge_hash.alias("rank"), expr("stack(2, node, neighbour, neighbour, node)")
        )
        .toDF("rank", "node", "leader")
        .groupBy("node")
        .agg(min_by("leader", "rank").alias("leader"), count("*").alias("degree"))
    )
    min_node = least("node", "leader")
    max_node = greatest("node", "leader")
    is_mutual = count("*").over(Window.partitionBy(min_node, max_node)) == 2
    return parents.withColumn(
        "leader", when(is_mutual, min_node).otherwise(col("leader"))
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, labels: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    """Replace each node in `node_col` with its `leader`, leaving unmatched nodes unchanged."""
    lookup = labels.select(col("node").alias(node_col), col("leader").alias("_leader"))
    return (
        salted_lookup_join(df, lookup, [node_col], hot=hot_keys)
        .withColumn(node_col, coalesce("_leader", node_col))
        .drop("_leader")
    )
