"""Standard queries that run the text operators on corpus tables with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
)

from daybook.llm.decontamination import find_leaks
from daybook.llm.jaccard.join import jaccard_join
from daybook.llm.jaccard.shingles import JaccardSimilarity
from daybook.llm.mixing import MixtureConfig, plan_mix
from daybook.llm.quality import evaluate_quality, learn_quality_rules
from daybook.llm.sharding import assign_shards
from daybook.llm.tables import read_corpus_table
from daybook.operators.ordering import add_global_row_number

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)


def build_standard_mixture(documents: DataFrame) -> MixtureConfig:
    """Assign the weights 5, 2, 1 round-robin to the sources in code point order, nulls last."""
    sources = documents.select("source").distinct()
    numbered = add_global_row_number(
        sources, [asc_nulls_last("source")], "place", first=0
    )
    weight = lit(list(SOURCE_WEIGHTS))[col("place") % len(SOURCE_WEIGHTS)]
    return MixtureConfig(
        numbered.select("source", weight.alias("weight")), max_copies=3
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mixture the size of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_mix(documents, build_standard_mixture(documents)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


BASE_QUALITY_SQL = r"""
WITH split AS (
  SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
         [line FOR line IN string_split(coalesce(text, ''), chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents),
numbered AS (
  SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
  SELECT *, lead(word, 1) OVER onward AS second_word, lead(word, 2) OVER onward AS third_word
  FROM numbered WINDOW onward AS (PARTITION BY row_no ORDER BY place)),
repeated AS (
  SELECT row_no, place FROM windows WHERE third_word IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY row_no, word, second_word, third_word) > 1),
covered AS (
  SELECT row_no, count(DISTINCT place + shift) AS n
  FROM repeated, range(3) AS shifts(shift) GROUP BY row_no)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and return each document's statistics and result."""
    documents = read_corpus_table(spark, data_dir, "documents")
    rules = learn_quality_rules(documents, read_corpus_table(spark, data_dir, "labels"))
    return evaluate_quality(documents, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 0.85 Jaccard similarity of 4-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join(documents, JaccardSimilarity(shingle_words=4, threshold=0.85))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in 40 shards balanced by row count.

    The size includes 16 bytes of framing overhead. Adding a shard reassigns all shards when they
    are split by row count, so `grown_shard` is null.
    """
    content = coalesce("text", lit("")).cast("binary")
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (octet_length(content).cast("bigint") + 16).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(documents, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its position."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_leaks(documents, read_corpus_table(spark, data_dir, "benchmark"))
