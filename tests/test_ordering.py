"""Check that skew-aware operators match native Spark and distribute hot keys across partitions."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
)

from daybook.operators.ordering import Ordered, add_global_row_number, sort_globally
from daybook.operators.ranking import top_n_per_key
from daybook.operators.skew import find_hot_keys, salted_lookup_join
from tests.helpers import to_multiset, get_physical_plan, collect_multiset

KEYS = st.sampled_from(["hot", "hot", "hot", None, None, "a", "b"])
VALUES = st.none() | st.integers(-3, 3)


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def mostly_copies(spark):
    """Return a skewed DataFrame in which 75% of the rows are identical."""
    key = when(col("id") % 4 > 0, -1).otherwise(col("id"))
    return spark.range(0, 40_000, numPartitions=64).select(
        key.alias("key"), key.alias("time")
    )


def test_find_hot_keys_detects_only_heavily_skewed_keys(spark):
    key = (
        when(col("id") % 3 == 0, None).when(col("id") % 3 == 1, 7).otherwise(col("id"))
    )
    df = spark.range(2_000_000).select(key.alias("key"))
    hot_keys = find_hot_keys(df, ["key"])
    assert collect_multiset(
        df.where(hot_keys.include("key")).distinct()
    ) == to_multiset([(None,), (7,)])
    assert not find_hot_keys(spark.range(100_000).select(key.alias("key")), ["key"])
    assert not find_hot_keys(spark.range(2_000_000), ["id"])
    assert not find_hot_keys(spark.range(0), ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_native_join(frame, as_at_scale, how, nulls_match):
    keys = [1] * 40 + [None] * 30 + [9] * 20 + [2, 3, 3]
    df = frame(
        "key int, place int", [(key, index % 7) for index, key in enumerate(keys)]
    )
    lookup_df = frame(
        "key bigint, label string", [(1, "one"), (None, "none"), (3, "three"), (4, "x")]
    )
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    join_condition = expr("key <=> other" if nulls_match else "key = other")
    expected = df.join(renamed_df, join_condition, how).drop("other")
    assert collect_multiset(
        salted_lookup_join(df, lookup_df, ["key"], how, nulls_match)
    ) == collect_multiset(expected)


def test_salted_join_reduces_skew_from_duplicate_rows(mostly_copies, as_at_scale):
    counts_df = mostly_copies.groupBy("key").agg(count("*").alias("rows"))
    assert max_partition_fraction(mostly_copies.join(counts_df, "key")) > 0.75
    assert (
        max_partition_fraction(
            salted_lookup_join(mostly_copies, counts_df, ["key"], "inner")
        )
        < 0.4
    )


@given(st.lists(st.tuples(KEYS, VALUES), min_size=40, max_size=80))
def test_window_functions_match_native_spark(frame, as_at_scale, pairs):
    df = frame(
        "key string, value int, time int", [(*pair, -n) for n, pair in enumerate(pairs)]
    )
    value = col("value")
    window = Window.partitionBy("key").orderBy("time")
    expected = (
        df.withColumn("before", lag(value).over(window))
        .where(~value.eqNullSafe(0))
        .withColumn("after", lead(value).over(window))
        .withColumn("rises", count_if(value > col("before")).over(window))
        .withColumn("peak", F.max(value).over(window))
    )
    actual = (
        Ordered.by(df, "key", ["time"])
        .lag(value, "before")
        .where(~value.eqNullSafe(0))
        .lead(value, "after")
        .running_count(value > col("before"), "rises")
        .running_max(value, "peak")
    )
    assert collect_multiset(actual.rows()) == collect_multiset(expected)


def test_windows_and_sorts_reduce_skew_from_duplicate_rows(mostly_copies, as_at_scale):
    lagged_df = (
        Ordered.by(mostly_copies, "key", ["time"]).lag(col("time"), "before").rows()
    )
    assert lagged_df.where("key = -1 AND before IS NULL").count() == 1
    assert (
        max_partition_fraction(lagged_df.where("before IS NULL OR before = time"))
        < 0.45
    )
    assert (
        max_partition_fraction(sort_globally(mostly_copies, ["key"]).checkpoint())
        < 0.25
    )


def test_chained_windows_do_not_add_file_scans(mostly_copies, as_at_scale):
    ordered = Ordered.by(mostly_copies, "key", ["time"])
    scan_counts = []
    for step in range(4):
        ordered = ordered.lag(col(ordered.ordinary.columns[-1]), f"lag_{step}")
        scan_counts.append(get_physical_plan(ordered.rows()).count("FileScan"))
    assert scan_counts == [2] * 4


def test_results_are_deterministic_after_shuffle_output_loss(
    spark, mostly_copies, as_at_scale
):
    counts_df = mostly_copies.groupBy("key").agg(count("*").alias("rows"))
    numbered_df = (
        Ordered.by(mostly_copies, "key", ["time"])
        .running_count(lit(True), "place")
        .rows()
    )
    result_df = salted_lookup_join(numbered_df, counts_df, ["key"])
    baseline = collect_multiset(result_df)
    assert len(baseline) == 40_000

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_multiset(result_df) == baseline


def test_global_row_numbers_are_consecutive_and_ordered(frame, as_at_scale):
    names = [f"n{n % 37:02d}" for n in range(300)] + ["same"] * 200
    numbered_df = add_global_row_number(
        frame("name string", zip(names)), ["name"], "number", first=11
    )
    assert collect_multiset(numbered_df, "number", "name") == to_multiset(
        enumerate(sorted(names), start=11)
    )


def test_top_n_per_key_assigns_distinct_ranks_to_duplicates(frame):
    df = frame(
        "key string, value int", [("a", 2), ("a", 1), ("a", 1), ("a", 3), (None, 5)] * 2
    )
    top_df = top_n_per_key(df, ["key"], [desc("value")], 3)
    assert collect_multiset(top_df) == to_multiset(
        [("a", 3, 1), ("a", 3, 2), ("a", 2, 3), (None, 5, 1), (None, 5, 2)]
    )
    with pytest.raises(ValueError, match="needs an order"):
        top_n_per_key(df, ["key"], [], 3)
