"""Detect secrets in text: regexes find candidates, and a random forest filters false positives.

The scan uses only DataFrame functions. It reads the text once and shuffles only the candidates.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    least,
    left,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from daybook.llm.forests import Forest
from daybook.llm.frames import Lookup, pack_with_unique_key, unpack_rows, row_struct
from daybook.llm.samples import bounded_sample
from daybook.llm.secret_candidates import (
    DICTIONARY,
    build_candidate_features,
    find_candidates,
    replace_candidates,
)
from daybook.sources.scratch import ScratchFolder


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the dictionary used to build its features."""

    forest: Forest
    dictionary: Sequence[str] = tuple(DICTIONARY)
    min_probability: float = 0.5

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Add `probability` and `is_secret` to rows of `candidate`, `path`, `before`, `after`."""
        df = candidates.select(row_struct(), _build_features(self.dictionary))
        df = df.select(
            "row", self.forest.probability(col("features")).alias("probability")
        )
        probability = col("probability")
        is_secret = probability >= self.min_probability
        return unpack_rows(df, probability=probability, is_secret=is_secret)


def train_secret_filter(
    findings: DataFrame,
    max_examples: int = 20_000,
    trees: int = 40,
    depth: int = 10,
    seed: int = 0,
    dictionary: Sequence[str] = tuple(DICTIONARY),
) -> SecretFilter:
    """Train a random forest on at most `max_examples` labelled findings, sampled by a seeded hash.

    `findings` needs the columns `candidate`, `path`, `before`, `after` and `is_secret`. Unlabelled
    and duplicate rows are dropped, and other nulls are treated as empty strings. Raises ValueError
    unless the sample contains both positive and negative examples.
    """
    label = col("is_secret").cast("boolean").cast("double").alias("label")
    labelled = findings.select("candidate", "path", "before", "after", label).dropna(
        subset="label"
    )
    with ScratchFolder(findings.sparkSession) as scratch:
        sampled = bounded_sample(scratch.store(labelled.distinct()), max_examples, seed)
        examples, labels = scratch.store_and_measure(
            sampled.select("label", _build_features(dictionary)), collect_set("label")
        )
        if len(labels) < 2:
            raise ValueError("training needs both true and false findings")
        return SecretFilter(Forest.fit(examples, trees, depth, seed), dictionary)


def scan_secrets(
    documents: DataFrame,
    secret_filter: SecretFilter,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str = "path",
) -> DataFrame:
    """Return one row per candidate: id, `start`, `end`, `preview`, `probability` and `is_secret`.

    `start` (inclusive) and `end` (exclusive) are zero-based code point offsets. To avoid leaking
    secrets in the report, the preview shows only the first quarter of a candidate, up to four
    characters. Text is scanned in full regardless of length, null text has no candidates, and a
    null path is treated as empty. Duplicate rows are reported separately, other columns are
    ignored, and empty input returns no rows.
    """
    classified = _classify_candidates(
        pack_with_unique_key(documents, id_column),
        secret_filter,
        text_column,
        path_column,
    )
    preview_length = least(floor(length("candidate") / 4), lit(4)).cast("int")
    return classified.select(
        col("key.id").alias(id_column),
        "start",
        "end",
        concat(left("candidate", preview_length), lit("...")).alias("preview"),
        "probability",
        "is_secret",
    )


def redact_secrets(
    documents: DataFrame,
    secret_filter: SecretFilter,
    replacement: str = "[REDACTED]",
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str = "path",
) -> DataFrame:
    """Replace each secret that `scan_secrets` detects, preserving all rows and columns."""
    keyed = pack_with_unique_key(documents, id_column)
    secret_masks = (
        _classify_candidates(keyed, secret_filter, text_column, path_column)
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "is_secret"))).alias("found"))
        .select("key", col("found.is_secret").alias("are_secret"))
        .where(array_contains("are_secret", True))
    )
    keyed = Lookup.store(secret_masks, ScratchFolder(documents.sparkSession)).join(
        keyed, "key", "left"
    )
    text = col("row")[text_column]
    mask = col("are_secret")
    redacted = replace_candidates(text, mask, replacement)
    return unpack_rows(
        keyed, **{text_column: when(mask.isNull(), text).otherwise(redacted)}
    )


def _classify_candidates(
    keyed: DataFrame, secret_filter: SecretFilter, text_column: str, path_column: str
) -> DataFrame:
    texts = keyed.select(
        "key",
        col("row")[path_column].alias("path"),
        col("row")[text_column].alias("text"),
    )
    return secret_filter.judge(find_candidates(texts))


def _build_features(dictionary: Sequence[str]) -> Column:
    return array(*build_candidate_features(dictionary).values()).alias("features")
