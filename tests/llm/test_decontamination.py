import re
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import queries
from daybook.llm.alignment import WordTokenizer, align, compute_score_bounds
from daybook.llm.decontamination import LeakRule, decontaminate, find_leaks
from tests.helpers import to_multiset, collect_multiset
from tests.llm.helpers import generate_text, generate_words, read_parquet_rows

DOCUMENTS = "doc_id bigint, text string"
ITEMS = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(5, 8), min_size=1, max_size=14)


def reference_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[j + 1] - 1, row[-1] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


@settings(max_examples=200)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=6))
def test_batched_alignment_matches_reference_implementation(pairs):
    items, passages = ([np.array(pair[side]) for pair in pairs] for side in (0, 1))
    for (item, passage), (score, start, end) in zip(pairs, align(items, passages)):
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[start:end])
        )


@settings(max_examples=200)
@given(SEQUENCES, SEQUENCES)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    assert compute_score_bounds(np.array([item]), np.array(passage))[
        0
    ] >= reference_score(item, passage)


def test_combining_marks_and_invisible_characters_do_not_split_words():
    # The obfuscated spellings are synthetic.
    base_words = ["résumé", "naïve", "café"]
    spellings = [
        base_words,
        [unicodedata.normalize("NFD", word) for word in base_words],
    ]
    spellings += [["re\u00adsume", "na\u200bi\u200dve", "ca\ufefffe"]]
    texts = ["\ufeff😀 " + ", ".join(spelling) for spelling in spellings]
    tokens = WordTokenizer().read(pa.array([*texts, "\u200b", None]))
    assert list(tokens.hashes.sizes) == [3, 3, 3, 0, 0]
    for n, (text, spelling) in enumerate(zip(texts, spellings)):
        assert list(tokens.hashes[n]) == list(tokens.hashes[0])
        assert [
            text[start:end] for start, end in zip(tokens.starts[n], tokens.ends[n])
        ] == spelling


def test_detects_near_duplicates_without_flagging_clean_texts(frame):
    # The benchmark items and their perturbed copies are synthetic.
    item = generate_words("item", 40)
    variants = [
        " ".join(item),
        " | ".join(item).upper(),
        " ".join("changed" if i % 5 == 2 else word for i, word in enumerate(item)),
        " ".join(word for i, word in enumerate(item) if i % 6 != 1),
        " ".join(
            f"{word} indeed" if i % 4 == 1 else word for i, word in enumerate(item)
        ),
    ]
    clean_texts = [" ".join(item[:9]), " ".join(sorted(item)), "", None]
    texts = [
        f"😀 {generate_text(n, 30_000 * n)} {variant} and on"
        for n, variant in enumerate(variants)
    ]
    rows = [
        *enumerate(texts + clean_texts),
        (None, "Où est le CAFÉ?"),
        (20, "前文今天天气很好后文"),
    ]
    items = [(1, " ".join(item))] * 2 + [(2, "ou est le cafe"), (None, "今天天气很好")]
    items += [(3, None), (4, "and on")]
    leaks = find_leaks(frame(DOCUMENTS, rows), frame(ITEMS, items)).collect()
    expected = [(n, 1) for n in range(len(variants))] + [(None, 2), (20, None)]
    assert to_multiset(leak[:2] for leak in leaks) == to_multiset(expected)
    for leak in leaks:
        if leak.item_id == 1:
            assert texts[leak.doc_id][leak.start : leak.end] == variants[leak.doc_id]
            assert (leak.similarity == 1) == (leak.doc_id < 2)


def test_decontaminates_when_one_item_leaks_into_many_documents(
    frame, without_broadcasts
):
    template = "which of the following statements is"
    items = [(n, f"{template} {generate_text(f'item {n}', 20)}") for n in range(30)]
    words = items[0][1].split()
    reworded = " ".join([*words[:12], "quite", "otherwise", *words[14:]])
    contaminated_rows = [
        (n, f"{generate_text(n, 50 + n)} {reworded}", "k", 1) for n in range(40)
    ]
    clean_rows = [
        (n % 70, f"{template} {generate_text(n, 50)}", "k", None)
        for n in range(40, 120)
    ]
    clean_rows += [(None, None, None, None)] * 2
    documents_df = frame(
        f"{DOCUMENTS}, key string, score int", contaminated_rows * 2 + clean_rows
    )
    assert collect_multiset(
        decontaminate(documents_df, frame(ITEMS, items))
    ) == to_multiset(clean_rows)


def test_empty_tables(frame):
    row = (1, "one two three four")
    assert decontaminate(frame(DOCUMENTS, [row]), frame(ITEMS, [])).collect() == [row]
    assert find_leaks(frame(DOCUMENTS, []), frame(ITEMS, [row])).collect() == []


def test_benchmark_leaks_query_matches_brute_force_search(spark, sample_dir):
    def read_normalized_texts(table_name, id_column):
        rows = read_parquet_rows(sample_dir, table_name)
        return {
            row[id_column]: " ".join(re.findall(r"\w+", row["text"].lower()))
            for row in rows
        }

    documents = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    expected = {(d, i) for d in documents for i in items if items[i] in documents[d]}
    leaks = queries.benchmark_leaks(spark, sample_dir).collect()
    assert expected and {leak[:2] for leak in leaks if leak.similarity == 1} == expected
    for leak in leaks:
        assert leak.score == reference_score(
            items[leak.item_id].split(), documents[leak.doc_id].split()
        )


@pytest.mark.parametrize("count", [20, 21, 300])
def test_detects_shared_passage_regardless_of_item_count(frame, count):
    passage = generate_text("passage", 60)
    items_df = frame(
        ITEMS, [(n, f"{passage} {generate_text(n, 10)}") for n in range(count)]
    )
    clean_row = (2, " ".join(passage.split()[:19]))
    documents_df = frame(DOCUMENTS, [(1, f"see {passage} and on"), clean_row])
    leaks = collect_multiset(
        find_leaks(documents_df, items_df), "doc_id", "item_id", "score", "start", "end"
    )
    assert leaks == to_multiset((1, n, 120, 4, 4 + len(passage)) for n in range(count))
    assert decontaminate(documents_df, items_df).collect() == [clean_row]


def test_unseen_variant_matches_all_benchmark_variants(frame):
    def make_variant(number):
        return f"{generate_text('before', 20)} {number} {generate_text('after', 19)}"

    items_df = frame(ITEMS, [(n, make_variant(n)) for n in range(21)])
    leaks_df = find_leaks(
        frame(DOCUMENTS, [(1, make_variant(99)), (2, make_variant(0))]), items_df
    )
    expected = [
        (d, n, 80 if (d, n) == (2, 0) else 77) for d in (1, 2) for n in range(21)
    ]
    assert collect_multiset(leaks_df, "doc_id", "item_id", "score") == to_multiset(
        expected
    )


def test_item_grouping_does_not_change_results(frame, without_broadcasts):
    # The items and their perturbed copies are synthetic. Only the template's seed n-grams stay
    # intact, and the template alone scores below the threshold.
    template = generate_words("template", 12)
    items = [template + generate_words(n, 18 + n % 3) for n in range(30)]
    texts = [
        template + [word if i % 3 else "changed" for i, word in enumerate(item[12:])]
        for item in items[:12]
    ]
    items += [generate_words("alone", 20)]
    texts += [template, items[-1]]
    texts = [generate_words(f"text {n}", 37 * n) + text for n, text in enumerate(texts)]
    documents_df = frame(DOCUMENTS, list(enumerate(map(" ".join, texts))))
    benchmark_df = frame(ITEMS, list(enumerate(map(" ".join, items))))
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_score(item, text)) >= len(item)
    ]
    leaks_df = find_leaks(documents_df, benchmark_df)
    assert len(expected) == 13 and collect_multiset(
        leaks_df, "doc_id", "item_id", "score"
    ) == to_multiset(expected)
    ungrouped_rule = LeakRule(template_items=len(items))
    assert collect_multiset(leaks_df) == collect_multiset(
        find_leaks(documents_df, benchmark_df, ungrouped_rule)
    )
