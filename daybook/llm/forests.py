"""A random forest trained with Spark ML and evaluated as a SQL expression."""

import json
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    from_json,
    lit,
    transform,
    when,
)

from daybook.sources.scratch import ScratchFolder

_NODE_SCHEMA = (
    "struct<feature: int, threshold: double, low: int, high: int, probability: double>"
)


@dataclass(frozen=True)
class Forest:
    """A JSON-serializable random forest. Each tree is a list of nodes, with the root first.

    A node routes a row to `low` if its `feature` is at most `threshold`, and to `high` otherwise.
    Leaves point to themselves so that every traversal takes the same number of steps.
    """

    trees: list[list[dict]]
    depth: int

    @classmethod
    def fit(
        cls, examples: DataFrame, num_trees: int, max_depth: int, seed: int
    ) -> "Forest":
        """Train a binary classifier on a `features` array column and a 0/1 `label` column."""
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=seed
        )
        model = classifier.fit(
            examples.withColumn("features", array_to_vector(col("features")))
        )
        with ScratchFolder(examples.sparkSession) as scratch:
            model.save(f"{scratch.path}/model")
            node_rows = examples.sparkSession.read.parquet(
                f"{scratch.path}/model/data"
            ).collect()
        trees = [[] for _ in range(num_trees)]
        for tree_id, node in sorted(node_rows, key=lambda row: row.nodeData.id):
            trees[tree_id].append(_parse_node(node))
        return cls(trees, max_depth)

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1, averaged over the leaf reached in each tree."""
        trees = from_json(lit(json.dumps(self.trees)), f"array<array<{_NODE_SCHEMA}>>")
        steps = array_repeat(lit(0), self.depth)

        def predict_tree(tree: Column, values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_low = values[node["feature"]] <= node["threshold"]
                return tree[when(is_low, node["low"]).otherwise(node["high"])]

            return aggregate(steps, tree[0], descend)["probability"]

        def sum_predictions(values: Column) -> Column:
            return aggregate(
                trees, lit(0.0), lambda acc, tree: acc + predict_tree(tree, values)
            )

        # Bind the features to a lambda variable so they are evaluated once per row, not per node.
        return transform(array(features), sum_predictions)[0] / len(self.trees)


def _parse_node(node: Row) -> dict:
    is_leaf = node.leftChild < 0
    return {
        "feature": 0 if is_leaf else node.split.featureIndex,
        "threshold": 0.0 if is_leaf else node.split.leftCategoriesOrThreshold[0],
        "low": node.id if is_leaf else node.leftChild,
        "high": node.id if is_leaf else node.rightChild,
        "probability": node.impurityStats[1] / (sum(node.impurityStats) or 1),
    }
