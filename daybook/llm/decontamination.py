"""Detect benchmark items in training documents, including edited or partly paraphrased copies.

1. Use every n-gram of an item as a seed, and find seed occurrences in one scan of the corpus. A
   Bloom filter of bounded size keeps other n-grams out of the shuffle.
2. Count the occurrences across the corpus and join them to the items. Items that share wording
   with many others are joined as groups, to avoid duplicating each occurrence per item.
3. Select passages with one rare seed or several seeds as candidates. The second case is needed
   because a widely leaked item has no rare seeds. A group's candidate is expanded to each member
   whose seeds it matches, unless they share too few words to reach the minimum score.
4. Align each candidate with its item, and keep those that reach the minimum score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from daybook.functions.names import column
from daybook.llm import words
from daybook.llm.alignment import MATCH, WordTokenizer, align, compute_score_bounds
from daybook.llm.frames import Lookup, pack_with_unique_key, unpack_rows, integer_divide
from daybook.llm.words import Ragged
from daybook.sources.scratch import ScratchFolder

_FILTER_BITS_PER_SEED = 1024
_MAX_FILTER_BYTES = 2**24
# Approximate number of words per group when bucketing items that share wording.
_GROUP_WORDS = 2**14
_PASSAGE_FIELDS = ("item_no", "first", "last")
_ALIGNMENT_FIELDS = ("item_no", "item_words", "score", "start", "end")


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a passage as a copy of a benchmark item.

    A matching word scores 2, and a substitution, insertion or deletion scores -1. The minimum score
    is that of an exact match on `min_share` of the item's words, clamped to between `least_words`
    and `enough_words` words. Items shorter than `least_words` must match in full. Items shorter
    than `seed_words` never match, because they cannot be distinguished from chance overlap.

    A seed is rare if it occurs at most `rare_rate` times per corpus document, or at most
    `rare_count` times in total. A passage with `several_seeds` seeds is a candidate regardless of
    their frequency. Wording shared by more than `template_items` items is looked up once per item
    group, an optimization that does not affect results.
    """

    seed_words: int = 3
    min_share: float = 0.5
    least_words: int = 8
    enough_words: int = 20
    rare_rate: float = 0.001
    rare_count: int = 10
    several_seeds: int = 3
    template_items: int = 20

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.least_words <= self.enough_words:
            raise ValueError("needs 1 <= seed_words <= least_words <= enough_words")

    def least_score(self, item_words: Column) -> Column:
        required_words = greatest(item_words * self.min_share, lit(self.least_words))
        return MATCH * least(required_words, lit(self.enough_words), item_words)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """Return the best alignment for each matching pair of document and benchmark item.

    The output has both ids, `score`, `similarity` (1 for an exact match of the whole item), and
    the matched span [`start`, `end`) in code points. Ties go to the earliest match. Clean
    documents produce no rows, and null or empty texts never match. Duplicate documents and those
    with null ids are reported individually; duplicate items count once. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    rows = pack_with_unique_key(documents, id_column)
    leaks = _detect_leaks(rows, benchmark, rule, text_column, item_column)
    return leaks.select(
        col("key.id").alias(id_column),
        col("item_id").alias(item_column),
        "score",
        (col("score") / (MATCH * col("item_words"))).alias("similarity"),
        "start",
        "end",
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving the input columns."""
    rows = pack_with_unique_key(documents, id_column)
    contaminated_keys = (
        _detect_leaks(rows, benchmark, rule, text_column, item_column)
        .select("key")
        .distinct()
    )
    contaminated_keys = Lookup.store(
        contaminated_keys, ScratchFolder(documents.sparkSession)
    )
    return unpack_rows(contaminated_keys.remove_from(rows))


def _detect_leaks(
    rows: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule,
    text_column: str,
    item_column: str,
) -> DataFrame:
    texts = rows.select("key", col("row")[text_column].alias("text"))
    tokenizer = WordTokenizer()
    with ScratchFolder(rows.sparkSession) as scratch:
        benchmark = benchmark.select(column(item_column), column(text_column))
        items = _prepare_benchmark_items(
            benchmark.toDF("item_id", "text"), tokenizer, rule, scratch
        )
        groups = _group_similar_items(items, rule, scratch)
        seeds = Lookup.store(_build_seed_index(items, groups), scratch)
        hits = scratch.store(_find_seed_occurrences(texts, seeds, tokenizer, rule))
        sequences = Lookup.store(items.select("item_no", "words"), scratch)
        candidates = scratch.store(
            _find_candidate_passages(hits, seeds, texts.count(), rule, scratch)
        )
        passages = candidates.where(isnull("group_no")).select("key", *_PASSAGE_FIELDS)
        if groups:
            group_candidates = _with_passage_words(
                candidates.where(isnotnull("group_no")), texts, tokenizer, scratch
            )
            members = Lookup.store(
                _aggregate_group_members(items, groups, rule), scratch
            )
            passages = passages.unionByName(
                scratch.store(_expand_group_candidates(group_candidates, members, rule))
            )
        passage = struct("item_no", "words", "first", "last")
        passages_by_doc = (
            sequences.join(passages, "item_no")
            .groupBy("key")
            .agg(collect_list(passage).alias("passages"))
        )
        candidate_docs = Lookup.store(passages.select("key").distinct(), scratch)
        candidate_docs = candidate_docs.pick_from(texts).join(passages_by_doc, "key")
        best_alignments = (
            _align_passages(candidate_docs, tokenizer)
            .where(col("score") >= rule.least_score(col("item_words")))
            .groupBy("key", "item_no", "item_words")
            .agg(F.min(struct(-col("score"), "start", "end", "score")).alias("best"))
            .select(
                "key", "item_no", "item_words", "best.score", "best.start", "best.end"
            )
        )
        item_ids = Lookup.store(items.select("item_no", "item_id"), scratch)
        return ScratchFolder(rows.sparkSession).store(
            item_ids.join(scratch.store(best_alignments), "item_no")
        )


def _prepare_benchmark_items(
    benchmark: DataFrame,
    tokenizer: WordTokenizer,
    rule: LeakRule,
    scratch: ScratchFolder,
) -> DataFrame:
    """Deduplicate the items, assign each an `item_no`, and hash its `words` and `seeds`."""

    def hash_items(texts: pa.Array) -> pa.Array:
        hashes = tokenizer.read(texts).hashes
        arrays = [
            hashes.to_arrow(),
            words.hash_ngrams(hashes, rule.seed_words).to_arrow(),
        ]
        return pa.StructArray.from_arrays(arrays, ["words", "seeds"])

    item = words.map_text_batches(
        hash_items, "words array<bigint>, seeds array<bigint>", col("text")
    )
    return scratch.store(
        benchmark.distinct()
        .select("item_id", item.alias("item"))
        .select(monotonically_increasing_id().alias("item_no"), "item_id", "item.*")
    )


def _group_similar_items(
    items: DataFrame, rule: LeakRule, scratch: ScratchFolder
) -> Lookup | None:
    """Map each `item_no` with widely shared wording to a `group_no`; return None if there are none.

    Items in a group have the same word count and the same most frequent seed.
    """
    seeds = _build_seed_index(items)
    template_seeds = (
        seeds.groupBy("seed").count().where(col("count") > rule.template_items)
    )
    template_seeds = Lookup.store(template_seeds, scratch)
    if not template_seeds.count:
        return None
    grouping_keys = scratch.store(
        template_seeds.join(seeds, "seed")
        .groupBy("item_no")
        .agg(F.max(struct("count", "seed", "item_words")).alias("kind"))
    )
    num_buckets = ceil(count("*") * col("kind.item_words") / _GROUP_WORDS).alias(
        "parts"
    )
    group_window = Window.partitionBy("kind", pmod(xxhash64("item_no"), col("parts")))
    item_groups = (
        Lookup.store(grouping_keys.groupBy("kind").agg(num_buckets), scratch)
        .join(grouping_keys, "kind")
        .select("item_no", F.min("item_no").over(group_window).alias("group_no"))
    )
    return Lookup.store(item_groups, scratch)


def _build_seed_index(items: DataFrame, groups: Lookup | None = None) -> DataFrame:
    """Return the distinct seeds of each `group_no` and each ungrouped `item_no`."""
    distinct_seeds = array_distinct("seeds")
    seeds = items.select(
        "item_no",
        size("words").alias("item_words"),
        size(distinct_seeds).alias("item_seeds"),
        distinct_seeds.alias("seed"),
    ).withColumn("seed", explode("seed"))
    if not groups:
        return seeds.withColumn("group_no", lit(None).cast("bigint"))
    return (
        groups.join(seeds, "item_no", "left")
        .withColumn("item_no", when(isnull("group_no"), col("item_no")))
        .groupBy("item_no", "group_no", "item_words", "seed")
        .agg(F.min("item_seeds").alias("item_seeds"))
    )


def _aggregate_group_members(
    items: DataFrame, groups: Lookup, rule: LeakRule
) -> DataFrame:
    """Collect the `members` of each `group_no`, with their minimum match score (`least_score`)."""
    return (
        groups.join(items, "item_no")
        .groupBy("group_no", rule.least_score(size("words")).alias("least_score"))
        .agg(collect_list(struct("item_no", "words")).alias("members"))
    )


def _find_seed_occurrences(
    texts: DataFrame, seeds: Lookup, tokenizer: WordTokenizer, rule: LeakRule
) -> DataFrame:
    """Return the `key`, word `position` and hash (`seed`) of each n-gram that may be a seed.

    The Bloom filter's size is capped, so very large seed sets produce more false positives. The
    downstream join discards them.
    """
    target_bytes = min(seeds.count * _FILTER_BITS_PER_SEED // 8, _MAX_FILTER_BYTES)
    num_cells = 2 ** (max(target_bytes // 8, 1) - 1).bit_length()
    bit_mask = expr("shiftleft(1L, seed >>> 58) | shiftleft(1L, (seed >>> 52) & 63)")
    populated_cells = (
        seeds.rows.groupBy(col("seed").bitwiseAND(num_cells - 1).alias("cell"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_cells, np.uint64)
    bitset[populated_cells["cell"].to_numpy()] = (
        populated_cells["bits"].to_numpy().view(np.uint64)
    )
    bloom_filter = texts.sparkSession.sparkContext.broadcast(bitset)

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            ngrams = words.hash_ngrams(
                tokenizer.read(batch["text"]).hashes, rule.seed_words
            )
            hashes = ngrams.values
            bits = bloom_filter.value[hashes.view(np.int64) & (num_cells - 1)]
            hits = np.flatnonzero(
                (bits >> (hashes >> 58)) & (bits >> ((hashes >> 52) & 63)) & 1
            )
            doc_indices = np.searchsorted(ngrams.offsets, hits, "right") - 1
            positions = hits - ngrams.offsets[doc_indices]
            hit_hashes = hashes[hits].view(np.int64)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(doc_indices),
                    "position": positions,
                    "seed": hit_hashes,
                }
            )

    return texts.mapInArrow(
        probe_filter, _build_keyed_schema(texts, "position", "seed")
    )


def _find_candidate_passages(
    hits: DataFrame,
    seeds: Lookup,
    documents: int,
    rule: LeakRule,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return the passages to align: a `key`, an item or group, and a word range [`first`, `last`).

    Each document is split into sliding windows (`stretch`) of twice the item length with 50%
    overlap, so that one window contains a full copy. A passage is a window padded by the item
    length on both sides. Each row includes the window's `seeds` and their `rare` subset.
    """
    max_rare_count = max(rule.rare_count, rule.rare_rate * documents)
    common_seeds = hits.groupBy("seed").count().where(col("count") > max_rare_count)
    hits = Lookup.store(common_seeds, scratch).join(
        seeds.join(hits, "seed"), "seed", "left"
    )
    item_length = col("item_words")
    window_index = col("stretch")
    last_window = integer_divide(col("position"), item_length)
    rare_seed = when(isnull("count"), col("seed"))
    min_seeds = least(F.min("item_seeds"), lit(rule.several_seeds))
    return (
        hits.withColumn("stretch", explode(array(last_window - 1, last_window)))
        .groupBy("key", "item_no", "group_no", "item_words", "stretch")
        .agg(
            collect_set("seed").alias("seeds"),
            collect_set(rare_seed).alias("rare"),
            min_seeds.alias("several"),
        )
        .where((size("rare") > 0) | (size("seeds") >= col("several")))
        .select(
            "key",
            "item_no",
            "group_no",
            greatest((window_index - 1) * item_length, lit(0)).alias("first"),
            ((window_index + 3) * item_length).alias("last"),
            "seeds",
            "rare",
        )
    )


def _with_passage_words(
    candidates: DataFrame,
    texts: DataFrame,
    tokenizer: WordTokenizer,
    scratch: ScratchFolder,
) -> DataFrame:
    """Add a `words` column with the word hashes of each group candidate's passage."""
    fields = ["group_no", "first", "last", "seeds", "rare"]

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            hashes = tokenizer.read(batch["text"]).hashes
            doc_indices = batch["passages"].value_parent_indices().to_numpy()
            passages = batch["passages"].flatten()
            starts, ends = (
                passages.field(name).to_numpy() for name in ("first", "last")
            )
            sizes = np.minimum(ends, hashes.sizes[doc_indices]) - starts
            offsets = hashes.offsets[doc_indices] + starts
            for chunk in words.batch_by_size(sizes):
                word_indices = np.repeat(
                    offsets[chunk], sizes[chunk]
                ) + words.positions_within_segments(sizes[chunk])
                passage_words = Ragged(
                    hashes.values[word_indices], words.sizes_to_offsets(sizes[chunk])
                ).to_arrow()
                columns = [
                    batch["key"].take(doc_indices[chunk]),
                    *passages[chunk].flatten(),
                    passage_words,
                ]
                yield pa.record_batch(columns, ["key", *fields, "words"])

    passages_by_doc = candidates.groupBy("key").agg(
        collect_list(struct(fields)).alias("passages")
    )
    candidate_keys = Lookup.store(candidates.select("key").distinct(), scratch)
    schema = candidates.select("key", *fields, col("seeds").alias("words")).schema
    return (
        candidate_keys.pick_from(texts)
        .join(passages_by_doc, "key")
        .mapInArrow(extract_passages, schema)
    )


def _expand_group_candidates(
    candidates: DataFrame, members: Lookup, rule: LeakRule
) -> DataFrame:
    """Expand group candidates to per-item passages, pruning any that cannot score high enough."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = Ragged.from_arrow(batch["words"])
            seeds, rare_seeds = (
                Ragged.from_arrow(batch[name]) for name in ("seeds", "rare")
            )
            row_indices, item_numbers = [], []
            for row, min_score in enumerate(batch["least_score"].to_numpy()):
                group = batch["members"][row].values
                items = (
                    group.field("words").flatten().to_numpy().reshape(len(group), -1)
                )
                eligible = np.flatnonzero(
                    compute_score_bounds(items, passages[row]) >= min_score
                )
                if len(eligible):
                    eligible = eligible[
                        _has_enough_seeds(
                            items[eligible], seeds[row], rare_seeds[row], rule
                        )
                    ]
                    row_indices.append(np.full(len(eligible), row))
                    item_numbers.append(group.field("item_no").take(eligible))
            if row_indices:
                expanded = batch.select(["key", "first", "last"]).take(
                    np.concatenate(row_indices)
                )
                yield expanded.add_column(1, "item_no", pa.concat_arrays(item_numbers))

    schema = _build_keyed_schema(candidates, *_PASSAGE_FIELDS)
    return members.join(candidates, "group_no").mapInArrow(expand_batches, schema)


def _has_enough_seeds(
    items: np.ndarray, seeds: np.ndarray, rare_seeds: np.ndarray, rule: LeakRule
) -> np.ndarray:
    """Return a mask of `items` containing any of a window's rare seeds, or enough of its seeds."""
    hashes = Ragged(
        items.ravel().view(np.uint64), np.arange(len(items) + 1) * items.shape[1]
    )
    item_seeds = (
        words.hash_ngrams(hashes, rule.seed_words)
        .values.view(np.int64)
        .reshape(len(items), -1)
    )
    item_seeds = np.sort(item_seeds, axis=1)
    is_distinct = np.insert(item_seeds[:, 1:] != item_seeds[:, :-1], 0, True, axis=1)
    match_counts = (is_distinct & np.isin(item_seeds, seeds)).sum(axis=1)
    min_seeds = np.minimum(is_distinct.sum(axis=1), rule.several_seeds)
    return np.isin(item_seeds, rare_seeds).any(axis=1) | (match_counts >= min_seeds)


def _align_passages(candidate_docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Align each document's candidate `passages` with their benchmark items."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            tokens = tokenizer.read(batch["text"])
            doc_indices = batch["passages"].value_parent_indices().to_numpy()
            passages = batch["passages"].flatten()
            items = Ragged.from_arrow(passages.field("words"))
            passage_starts, passage_ends = (
                passages.field(name).to_numpy() for name in ("first", "last")
            )
            passage_bounds = zip(doc_indices, passage_starts, passage_ends)
            scores, starts, ends = align(
                [items[index] for index in range(len(items))],
                [
                    tokens.hashes[doc_index][start:end]
                    for doc_index, start, end in passage_bounds
                ],
            ).T
            offsets = tokens.hashes.offsets[doc_indices] + passage_starts
            span = (
                tokens.starts.values[offsets + starts],
                tokens.ends.values[offsets + ends - 1],
            )
            columns = [
                batch["key"].take(doc_indices),
                passages.field("item_no"),
                items.sizes,
                scores,
            ]
            yield pa.record_batch([*columns, *span], ["key", *_ALIGNMENT_FIELDS])

    return candidate_docs.mapInArrow(
        align_batches, _build_keyed_schema(candidate_docs, *_ALIGNMENT_FIELDS)
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk] for batch in batches for chunk in words.batch_texts(batch["text"])
    )


def _build_keyed_schema(df: DataFrame, *field_names: str) -> StructType:
    return StructType(
        [df.schema["key"], *(StructField(name, LongType()) for name in field_names)]
    )
