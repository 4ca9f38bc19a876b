import os

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from daybook.llm import token_trees
from daybook.llm.token_trees import (
    TokenTree,
    apply_edits,
    attach_edits,
    count_tokens,
    edit_text,
)
from daybook.llm.tokenizer import Tokenizer
from tests.helpers import to_multiset, get_physical_plan, collect_multiset
from tests.llm.helpers import generate_text, read_parquet_rows

EDITS_SCHEMA = "doc_id bigint, edit_no int, start int, end int, replacement string"
TEXT_FRAGMENTS = ["the", "ing", " ", "  ", "\n", "'", "s", "'ll", ",", ".", "12"]
TEXT_FRAGMENTS += ["é", "世", "。", " ", "\x1f"]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain_count():
    """Return a full-text token counter that uses the same vocabulary in a reference library."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@settings(max_examples=400)
@given(
    TEXTS,
    st.lists(st.tuples(st.integers(0, 200), st.integers(0, 30), TEXTS), max_size=8),
)
def test_token_count_is_exact_after_arbitrary_edits(
    tokenizer, plain_count, monkeypatch, text, edits
):
    monkeypatch.setattr(token_trees, "LEAF_CHARS", 3)
    tree = TokenTree.over(tokenizer.segments(text, 3))
    for offset, length, replacement in edits:
        start = offset % (len(text) + 1)
        end = min(start + length, len(text))
        text, _ = edit_text(text, tree, start, end, replacement, tokenizer)
        assert (tree.chars[1], tree.tokens[1]) == (len(text), plain_count(text))


def test_counts_tokens_in_sample_and_edge_case_texts(
    frame, tokenizer, plain_count, sample_dir
):
    texts = [row["text"] for row in read_parquet_rows(sample_dir, "documents")[:200]]
    texts += [None, "", "", "<|endoftext|>", "ab" * 100_000]
    counts_df = count_tokens(
        frame("text string, n_tokens string", [(t, "x") for t in texts]), tokenizer
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert collect_multiset(counts_df, "text", "n_tokens") == to_multiset(
        (text, plain_count(text)) for text in texts
    )
    assert tokenizer.count(" " * 1_100_000 + "x") == 1_100_000


def test_edits_update_stored_trees_incrementally(
    spark, frame, tokenizer, plain_count, tmp_path
):
    long_text = generate_text(1, 50_000)
    rows = [
        (1, long_text),
        (2, None),
        (3, None),
        (None, "kept"),
        (4, "abc"),
        (4, "abc"),
    ]
    docs_df = frame("doc_id bigint, text string", rows)
    count_tokens(docs_df, tokenizer).write.parquet(f"{tmp_path}/t")
    edits = [(1, 2, 0, 0, "Title\n"), (1, 1, 70_000, 70_020, None), (2, 1, 0, 0, "new")]
    edits += [(4, 1, 1, 2, " and "), (4, 1, 1, 2, " and "), (4, 2, 5, 99, "x")]
    edits += [(4, 3, None, 1, "x"), (None, 1, 0, 1, "x"), (9, 1, 0, 0, "x")]
    docs_with_edits_df = attach_edits(
        spark.read.parquet(f"{tmp_path}/t"), frame(EDITS_SCHEMA, edits)
    )
    result = apply_edits(docs_with_edits_df, tokenizer).collect()

    expected = [
        (1, f"Title\n{long_text[:70_000]}{long_text[70_020:]}", 0),
        (2, "new", 0),
        (3, None, 0),
    ]
    expected += [(None, "kept", 0), (4, "a and c", 2), (4, "a and c", 2)]
    assert to_multiset(
        (row.doc_id, row.text, row.skipped_edits) for row in result
    ) == to_multiset(expected)
    assert all(row.n_tokens == plain_count(row.text) for row in result)
    assert max(row.encoded_chars for row in result) < 2000
    assert apply_edits(docs_with_edits_df.limit(0), tokenizer).collect() == []


def test_tree_is_reused_only_when_text_and_vocabulary_match(
    spark, frame, tokenizer, plain_count
):
    text = "Привет, world"
    schema = (
        "text string, edits array<struct<start: int, end: int, replacement: string>>"
    )
    docs_df = frame(schema, [(text, None)])
    counts_df = count_tokens(docs_df, tokenizer)

    def recount_tokens(df):
        return apply_edits(df, tokenizer).collect()[0].n_tokens

    doubled_counts = transform("token_tree.tokens", lambda count: 2 * count)
    tampered_df = counts_df.withColumn(
        "token_tree", col("token_tree").withField("tokens", doubled_counts)
    )
    assert recount_tokens(tampered_df) == 2 * plain_count(text)

    same_length_text = "understanding"
    assert recount_tokens(
        counts_df.withColumn("text", lit(same_length_text))
    ) == plain_count(same_length_text)
    other_vocab_df = count_tokens(
        docs_df, Tokenizer(spark, "byte_bpe_multi_50k.tiktoken")
    )
    assert recount_tokens(other_vocab_df) == plain_count(text)
    assert recount_tokens(docs_df.withColumn("token_tree", lit("oak"))) == plain_count(
        text
    )
