"""Prepare LLM training data. Each command reads Parquet or WARC files and writes a new folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql.functions import col

from daybook.cli import run_command
from daybook.cli.commands import CommandRegistry, argument, number, flag_argument
from daybook.llm import decontamination, licenses, quality, secret_scan, token_trees
from daybook.llm.chat import format_conversations
from daybook.llm.jaccard.join import drop_near_duplicates, jaccard_join
from daybook.llm.jaccard.shingles import JaccardSimilarity
from daybook.llm.mixing import MixtureConfig, mix_sources, plan_mix
from daybook.llm.sharding import assign_shards, write_shards
from daybook.llm.tokenizer import Tokenizer
from daybook.llm.warc.derivatives import derive_records
from daybook.llm.warc.files import read_warc, write_warc

commands = CommandRegistry()

DOCUMENTS = argument(
    "documents", "Parquet with doc_id, text and, to mix or shard, source"
)
FILES = argument("files", "Parquet with doc_id, path and text")
OUTPUT = argument("output", "folder to write, which must not exist yet")
REPORT = flag_argument(
    "--report", "write what was decided instead of the documents that stay"
)
SEED = number("--seed", "seed of the random choices", 0)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 on failure."""
    parser = argparse.ArgumentParser(prog="daybook.llm", description=__doc__)
    return run_command(parser, [commands], argv)


def source_weight(text: str) -> tuple[str, float]:
    """Parse a `source=weight` argument, such as `web=5`."""
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


@commands.add(
    DOCUMENTS, argument("labels", "Parquet with doc_id and quality"), OUTPUT, REPORT
)
def filter_quality(spark, options):
    """Learn quality rules from labels, print them as JSON, and drop low-quality documents."""
    documents = spark.read.parquet(options.documents)
    rules = quality.learn_quality_rules(documents, spark.read.parquet(options.labels))
    print(rules.to_json())
    if options.report:
        result = quality.evaluate_quality(documents, rules).drop("text")
    else:
        result = quality.drop_low_quality_documents(documents, rules)
    result.write.parquet(options.output)


@commands.add(
    DOCUMENTS,
    OUTPUT,
    number("--shingle-words", "words in a shingle", JaccardSimilarity.shingle_words),
    argument(
        "--threshold",
        "(default %(default)s)",
        type=float,
        default=JaccardSimilarity.threshold,
    ),
    REPORT,
)
def deduplicate(spark, options):
    """Drop near-duplicates by Jaccard similarity, keeping the first document of each cluster."""
    operator = jaccard_join if options.report else drop_near_duplicates
    similarity = JaccardSimilarity(options.shingle_words, options.threshold)
    operator(spark.read.parquet(options.documents), similarity).write.parquet(
        options.output
    )


@commands.add(
    DOCUMENTS, argument("benchmark", "Parquet with item_id and text"), OUTPUT, REPORT
)
def decontaminate(spark, options):
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    operator = (
        decontamination.find_leaks if options.report else decontamination.decontaminate
    )
    documents, benchmark = map(
        spark.read.parquet, (options.documents, options.benchmark)
    )
    operator(documents, benchmark).write.parquet(options.output)


@commands.add(
    DOCUMENTS,
    OUTPUT,
    argument(
        "weights",
        "unlisted sources get none",
        nargs="+",
        type=source_weight,
        metavar="S=W",
    ),
    argument("--budget", "words in all (default those of the input)", type=float),
    number(
        "--max-copies", "how often a document may be taken", MixtureConfig.max_copies
    ),
    SEED,
    REPORT,
)
def mix(spark, options):
    """Upsample or downsample each source to its target share of the word count."""
    operator = plan_mix if options.report else mix_sources
    mixture = MixtureConfig(
        dict(options.weights), options.budget, options.max_copies, options.seed
    )
    operator(spark.read.parquet(options.documents), mixture).write.parquet(
        options.output
    )


@commands.add(
    DOCUMENTS, OUTPUT, argument("shards", "how many to write", type=int), SEED
)
def shard(spark, options):
    """Write shuffled shards, stratified by source."""
    documents = spark.read.parquet(options.documents)
    write_shards(assign_shards(documents, options.shards, options.seed), options.output)


@commands.add(argument("turns", "Parquet with conv_id, turn, role and text"), OUTPUT)
def format_chats(spark, options):
    """Write each conversation as training text with a loss mask."""
    format_conversations(spark.read.parquet(options.turns)).write.parquet(
        options.output
    )


@commands.add(
    DOCUMENTS,
    argument("vocabulary", "a .tiktoken file on this machine"),
    OUTPUT,
    argument("--edits", "Parquet with doc_id, edit_no, start, end and replacement"),
)
def count_tokens(spark, options):
    """Add token counts, or apply edits and update the counts from a previous run."""
    documents = spark.read.parquet(options.documents)
    tokenizer = Tokenizer(spark, options.vocabulary)
    if options.edits:
        documents = token_trees.attach_edits(
            documents, spark.read.parquet(options.edits)
        )
        result = token_trees.apply_edits(documents, tokenizer).drop("edits")
    else:
        result = token_trees.count_tokens(documents, tokenizer)
    result.write.parquet(options.output)


@commands.add(FILES, OUTPUT, argument("--templates", "Parquet with license and text"))
def scan_licenses(spark, options):
    """Detect each file's license from its own notice or the nearest license file."""
    templates = spark.read.parquet(options.templates) if options.templates else None
    result = licenses.scan_licenses(spark.read.parquet(options.files), templates)
    result.write.parquet(options.output)


@commands.add(
    FILES,
    argument("findings", "Parquet with candidate, path, before, after and is_secret"),
    OUTPUT,
    flag_argument(
        "--redact", "write the files with their secrets replaced instead of a list"
    ),
)
def scan_secrets(spark, options):
    """Scan files for credentials using a filter trained on labelled findings."""
    files = spark.read.parquet(options.files)
    secret_filter = secret_scan.train_secret_filter(
        spark.read.parquet(options.findings)
    )
    if options.redact:
        result = secret_scan.redact_secrets(files, secret_filter)
    else:
        result = secret_scan.scan_secrets(files, secret_filter).where("is_secret")
    result.write.parquet(options.output)


@commands.add(
    argument("archives", "WARC files, plain or gzipped"),
    OUTPUT,
    argument("--only", "write one type of record", choices=["metadata", "conversion"]),
)
def derive_warc(spark, options):
    """Write linked metadata and plain-text records for each archived response."""
    derived = derive_records(read_warc(spark, options.archives))
    if options.only:
        derived = derived.where(col("warc_type") == options.only)
    write_warc(derived, options.output)
