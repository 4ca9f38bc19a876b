"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT

Each stage reads the previous stage's output and is checkpointed as Parquet in the shared folder
before the next one starts, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.decontamination import decontaminate
from daybook.llm.jaccard.join import drop_near_duplicates
from daybook.llm.jaccard.shingles import JaccardSimilarity
from daybook.llm.mixing import mix_sources
from daybook.llm.quality import drop_low_quality_documents, learn_quality_rules
from daybook.llm.queries import SHARDS, build_standard_mixture
from daybook.llm.sharding import assign_shards, write_shards
from daybook.llm.tables import read_corpus_table
from daybook.settings import get_session
from daybook.sources.scratch import ScratchFolder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or those learned from the labels table."""
    rules = learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality_documents(docs, rules)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, JaccardSimilarity(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source weights, using each document at most three times."""
    return mix_sources(docs, build_standard_mixture(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `slot` so that every shard reflects the full mixture."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, deleting each checkpoint once the next is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = ScratchFolder(spark)
        docs = folder.store(stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(get_session("corpus pipeline"), args.data), args.output)


if __name__ == "__main__":
    main()
