"""Filter low-quality documents with two base rules and a learned decision list.

Training collects statistics for a bounded sample of labelled documents. Evaluation is a single scan
with no shuffle: an Arrow UDF computes the statistics, and the rules are a `CASE` expression.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    when,
    xxhash64,
)

from daybook.functions.names import column
from daybook.llm.decision_lists import DecisionList, learn_decision_list
from daybook.llm.frames import unpack_rows, row_struct
from daybook.llm.samples import bounded_sample
from daybook.llm.text_statistics import STATISTICS, text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Features available to the rules, as (numerator, denominator) pairs of statistics.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DecisionList:
    """Learn rejection rules from at most `max_examples` documents labelled 0 (poor) or 1 (good).

    Examples are sampled by a seeded hash. Null or conflicting labels and labels without an id or
    matching document are excluded, as are documents that the base rules already reject. Labels and
    documents are deduplicated. Returns an empty decision list if there are no examples.
    """
    is_good = column(label_column).cast("boolean")
    consistent_labels = (
        labels.groupBy(column(id_column).alias("id"))
        .agg(bool_and(is_good).alias("always_good"), bool_or(is_good).alias("good"))
        .where(col("id").isNotNull() & (col("always_good") == col("good")))
        .select("id", "good")
    )
    sampled_labels = broadcast(bounded_sample(consistent_labels, max_examples, seed))
    texts = documents.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    statistics = col("statistics")
    examples = (
        texts.join(sampled_labels, "id")
        .select("id", "good", text_statistics(col("text")).alias("statistics"))
        .distinct()
        .orderBy(xxhash64(lit(seed), "id", statistics))
        .limit(max_examples)
        .where(_base_rejection_reason(statistics).isNull())
        .select(
            "good",
            *[value.alias(name) for name, value in _build_features(statistics).items()],
        )
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in _RATIOS}
    return learn_decision_list(features, ~examples["good"].to_numpy(), seed=seed)


def evaluate_quality(
    documents: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Add the `text_statistics` fields, `base_failed`, `kept` and `rejected_by` to every row.

    A document fails the base rules if it has fewer than 50 words (including null and empty text) or
    if over half of its words are in repeated n-grams. `rejected_by` describes the first matching
    rule. Duplicate rows get the same result. Existing columns with the same names are overwritten.
    """
    with_statistics = _pack_with_statistics(documents, text_column)
    statistics = col("statistics")
    rejected_by = _rejection_reason(statistics, rules)
    return unpack_rows(
        with_statistics,
        **{name: statistics[name] for name in STATISTICS},
        base_failed=_base_rejection_reason(statistics).isNotNull(),
        kept=rejected_by.isNull(),
        rejected_by=rejected_by,
    )


def drop_low_quality_documents(
    documents: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with only the input columns."""
    is_accepted = _rejection_reason(col("statistics"), rules).isNull()
    return unpack_rows(_pack_with_statistics(documents, text_column).where(is_accepted))


def _pack_with_statistics(documents: DataFrame, text_column: str) -> DataFrame:
    return documents.select(
        row_struct(), text_statistics(column(text_column)).alias("statistics")
    )


def _rejection_reason(statistics: Column, rules: DecisionList) -> Column:
    return coalesce(
        _base_rejection_reason(statistics),
        rules.first_match(_build_features(statistics)),
    )


def _base_rejection_reason(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    is_repetitive = 100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    return when(n_words < MIN_WORDS, f"n_words < {MIN_WORDS}").when(
        is_repetitive, f"repeat_share > {MAX_REPEAT_PERCENT / 100}"
    )


def _build_features(statistics: Column) -> dict[str, Column]:
    return {
        name: statistics[numerator] / greatest(statistics[denominator], lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
