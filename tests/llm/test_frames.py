import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from daybook.llm import frames, words
from daybook.llm.frames import (
    BROADCAST_BYTES_CONF,
    Lookup,
    pack_with_unique_key,
    unpack_rows,
)
from daybook.llm.samples import bounded_sample
from daybook.settings import session_setting
from daybook.sources.scratch import ScratchFolder
from tests.helpers import get_physical_plan, collect_multiset
from tests.llm.helpers import words_of


@settings(max_examples=200)
@given(
    st.lists(
        st.none() | st.text("ab\0é \n\x0b\x1c", max_size=40), min_size=1, max_size=5
    )
)
def test_ngram_hashes_are_equal_iff_words_are_equal(texts):
    encoded = words.encode_utf8_lines(pa.array(texts, pa.string()))
    word_hashes = words.hash_spans(
        encoded, *words.find_nonblank_spans(words.is_whitespace(encoded.values))
    )
    bigram_hashes = words.hash_ngrams(word_hashes, 2)
    expected = [list(zip(tokens, tokens[1:])) for tokens in map(words_of, texts)]
    assert list(bigram_hashes.sizes) == [len(bigrams) for bigrams in expected]
    bigram_hash_pairs = set(zip(sum(expected, []), bigram_hashes.values))
    assert (
        len(bigram_hash_pairs)
        == len(set(bigram_hashes.values))
        == len({bigram for bigram, _ in bigram_hash_pairs})
    )


def test_keys_are_unique_and_do_not_depend_on_partitioning(frame, without_broadcasts):
    rows = (
        [(7, "same")] * 60
        + [(None, str(n % 9)) for n in range(40)]
        + [(1, None), (7, "other")]
    )
    df = frame("id bigint, key string", rows)
    single_partition, multi_partition = (
        collect_multiset(pack_with_unique_key(df.repartition(n), "id")) for n in (1, 5)
    )
    assert single_partition == multi_partition
    assert len({key for key, _ in single_partition}) == len(rows)


def test_keys_do_not_depend_on_broadcasting_duplicate_ids(spark, frame):
    df = frame(
        "id bigint, text string", [(n % 20 or None, str(n % 3)) for n in range(30)]
    )
    expected = collect_multiset(pack_with_unique_key(df, "id"))
    with session_setting(spark, BROADCAST_BYTES_CONF, "-1"):
        assert collect_multiset(pack_with_unique_key(df, "id")) == expected


def test_added_columns_overwrite_only_columns_with_same_name(frame):
    df = frame("id bigint, ROW string, `a.b` int, Shard string", [(1, "r", 2, "old")])
    result_df = unpack_rows(pack_with_unique_key(df, "id"), shard=lit(5), slot=lit(6))
    assert [name.lower() for name in result_df.columns] == [
        "id",
        "row",
        "a.b",
        "shard",
        "slot",
    ]
    assert result_df.collect() == [(1, "r", 2, 5, 6)]


def test_lookup_is_broadcast_only_within_size_threshold(
    spark, frame, without_broadcasts
):
    lookup = Lookup.store(
        frame("id bigint, text string", [(1, "x" * 5000)]), ScratchFolder(spark)
    )
    for threshold, should_broadcast in (("5000", False), ("6000", True)):
        spark.conf.set(BROADCAST_BYTES_CONF, threshold)
        assert (
            "Broadcast" in get_physical_plan(lookup.join(spark.range(3), "id"))
        ) == should_broadcast


def count_shuffled_text_rows(df):
    """Count rows written by shuffles that include a `text` column. Collect `df` before calling."""

    def count_in_subtree(node):
        children = map(node.children().apply, range(node.children().size()))
        shuffles_text = (
            node.nodeName() == "Exchange" and "text" in node.schema().fieldNames()
        )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_text
            else 0
        )
        return rows_written + sum(map(count_in_subtree, children))

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("most_pages, most_shuffled", [(1000, 1100), (1, 5000)])
def test_only_documents_that_pass_the_key_filter_are_shuffled(
    spark, without_broadcasts, monkeypatch, most_pages, most_shuffled
):
    monkeypatch.setattr(frames, "_MOST_PAGES", most_pages)
    documents_df = spark.range(20_000).select(
        struct("id").alias("key"), F.hex("id").alias("text")
    )
    lookup = Lookup.store(
        documents_df.where("key.id % 20 = 0").select("key"), ScratchFolder(spark)
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        for apply_filter, keeps_matches in (
            (lookup.pick_from, True),
            (lookup.remove_from, False),
        ):
            result_df = apply_filter(documents_df)
            expected = [n for n in range(20_000) if (n % 20 == 0) == keeps_matches]
            assert sorted(row.key.id for row in result_df.collect()) == expected
            assert 1000 <= count_shuffled_text_rows(result_df) <= most_shuffled


def test_empty_key_filter_matches_no_rows(spark, without_broadcasts):
    documents_df = spark.range(5).select(struct("id").alias("key"))
    empty_lookup = Lookup.store(documents_df.limit(0), ScratchFolder(spark))
    assert (
        empty_lookup.pick_from(documents_df).count(),
        empty_lookup.remove_from(documents_df).count(),
    ) == (0, 5)


def test_sample_is_bounded_and_deterministic(spark):
    first_df, second_df = (
        bounded_sample(spark.range(0, 5000, 1, n), 30, seed=1) for n in (1, 7)
    )
    assert first_df.count() == 30 and collect_multiset(first_df) == collect_multiset(
        second_df
    )
