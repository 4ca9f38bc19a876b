import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from daybook.llm import queries
from daybook.llm.mixing import (
    MixtureConfig,
    mix_sources,
    plan_mix,
    apply_dependent_rounding,
)
from tests.helpers import to_multiset, collect_multiset
from tests.llm.helpers import read_parquet_rows, words_of

SCHEMA = "doc_id bigint, text string, source string"


def assert_near_targets(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        sampling_rate = rows[0].target / (rows[0].source_size or 1)
        assert {row.copies for row in rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        deviation = sum(row.copies * row.size for row in rows) - rows[0].target
        assert abs(deviation) <= max(row.size for row in rows) / 2 + 1e-6


def test_dependent_rounding_preserves_sum_and_expected_values():
    sizes = np.array([50, 20, 20, 7, 3, 1, 0])
    mass, rng = 0.3 * sizes, np.random.default_rng(0)
    outcomes = np.array(
        [apply_dependent_rounding(mass, sizes, rng) for _ in range(4000)]
    )
    assert np.allclose(outcomes.sum(axis=1), mass.sum())
    assert (((outcomes > 0) & (outcomes < sizes)).sum(axis=1) <= 1).all()
    assert np.allclose(outcomes.mean(axis=0)[:-1] / sizes[:-1], 0.3, atol=0.03)


def test_redistributes_excess_budget_from_capped_sources(frame):
    sizes = {
        "tiny": 10,
        "small": 70,
        "large": 900,
        None: 10,
        "unlisted": 10,
        "blank": 0,
    }
    documents_df = frame(
        SCHEMA, [(n, "w " * sizes[source], source) for n, source in enumerate(sizes)]
    )
    weights = {"tiny": 5, "small": 2, "large": 1, None: 0.01, "blank": 5, "absent": 9}
    targets = dict(
        plan_mix(documents_df, MixtureConfig(weights))
        .select("source", "target")
        .collect()
    )
    budget_per_weight = (1000 - 30 - 210) / 1.01
    expected = {
        "tiny": 30,
        "small": 210,
        "large": budget_per_weight,
        None: budget_per_weight / 100,
    }
    assert targets == pytest.approx(expected | {"unlisted": 0, "blank": 0})


def test_deep_rounding_tree_meets_targets_regardless_of_partitioning(
    frame, without_broadcasts
):
    rows = [(n, "w " * (1 + n % 17), "ab"[n % 5 == 0]) for n in range(300)]
    rows += [(None, "w w", None)] * 40 + [
        (1, None, "a"),
        (2, "", "b"),
        (3, "w " * 300_000, "c"),
    ]
    config = MixtureConfig(
        {"a": 3, "b": 2, "c": 0, None: 0.2}, budget=3000, node_rows=7
    )
    single_partition, multi_partition = (
        plan_mix(frame(SCHEMA, rows).repartition(n), config).collect() for n in (1, 6)
    )
    assert len(single_partition) == len(rows) and to_multiset(
        single_partition
    ) == to_multiset(multi_partition)
    assert_near_targets(single_partition)


def test_mix_preserves_rows_despite_column_name_collisions(frame):
    rare_row = (1, "a b", "rare", "x", "y")
    common_row = (2, "a b", "common", None, None)
    documents_df = frame(
        f"{SCHEMA}, copies string, key string", [rare_row] * 2 + [common_row] * 8
    )
    mixed_df = mix_sources(documents_df, MixtureConfig({"rare": 1, "common": 1}))
    assert mixed_df.columns == documents_df.columns
    assert collect_multiset(mixed_df) == {rare_row: 5, common_row: 5}


def test_handles_empty_input_and_rejects_negative_weights(frame):
    assert mix_sources(frame(SCHEMA, []), MixtureConfig({})).collect() == []
    with pytest.raises(ValueError, match="negative"):
        plan_mix(frame(SCHEMA, [(1, "a", "s")]), MixtureConfig({"s": -1}))


def test_standard_weights_follow_code_point_order_with_nulls_last(frame):
    sources_df = frame(
        "source string", [("b",), (None,), ("é",), ("Z",), ("b",), ("",)]
    )
    weights = dict(queries.build_standard_mixture(sources_df).weights.collect())
    assert weights == {"": 5, "Z": 2, "b": 1, "é": 5, None: 2}


def test_source_mix_query_allocates_full_word_budget(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    documents = read_parquet_rows(sample_dir, "documents")
    word_counts = Counter(
        {row["doc_id"]: len(words_of(row["text"])) for row in documents}
    )
    assert {row.doc_id: row.size for row in plan} == word_counts
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        word_counts.total()
    )
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in plan)
    assert_near_targets(plan)
