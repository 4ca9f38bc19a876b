"""Commands that merge changes into warehouse tables or remove rows from them."""

from pyspark.sql.functions import expr

from daybook.cli.commands import (
    RUN_DATE,
    SOURCE,
    TARGET,
    CommandRegistry,
    argument,
    read_json,
    load_target_and_source,
)
from daybook.jobs import cleanup, merges
from daybook.jobs.nightly import NightlyConfig, run_nightly_pipeline
from daybook.sources.tables import Target, read_table

commands = CommandRegistry()


@commands.add(
    SOURCE, TARGET, argument("unusable", "folder for the changes that are set aside")
)
def merge_changes(spark, options):
    """Merge a change feed of upserts and deletes, applying the latest change per id."""
    merges.merge_change_feed(*load_target_and_source(spark, options), options.unusable)


@commands.add(
    SOURCE,
    TARGET,
    argument("screening", "folder for the accepted and the quarantined changes"),
    argument("--key", "column to match on (default id)", default="id"),
    argument("--parents", "table in which each change needs a row"),
    argument(
        "--parent-key",
        "columns to match, as NAME or OWN=PARENTS",
        nargs="+",
        default=[],
    ),
)
def upsert(spark, options):
    """Upsert rows by key, rejecting duplicate keys."""
    target, changes = load_target_and_source(spark, options)
    parent_keys = None
    if options.parents or options.parent_key:
        key_mapping = {
            pair.split("=")[0]: pair.split("=")[-1] for pair in options.parent_key
        }
        parent_keys = merges.select_parent_keys(
            read_table(spark, options.parents), key_mapping
        )
    counts = merges.upsert(target, changes, options.screening, options.key, parent_keys)
    print(f"updated {counts.updated} rows and inserted {counts.inserted}")


@commands.add(
    argument("config", "JSON file with the night's tables and settings"), RUN_DATE
)
def nightly(spark, options):
    """Reload recent days, apply pending upserts, validate the target and refresh its statistics."""
    counts, report = run_nightly_pipeline(
        spark, NightlyConfig(**read_json(options.config)), options.run_date
    )
    print(f"updated {counts.updated} rows and inserted {counts.inserted}")
    report.show(truncate=False)


@commands.add(
    SOURCE, TARGET, argument("tokenless", "folder for rows without a token"), RUN_DATE
)
def merge_logins(spark, options):
    """Merge login sessions into the target, keeping one row per token."""
    target, source = load_target_and_source(spark, options)
    merges.merge_login_sessions(target, source, options.tokenless, options.run_date)


@commands.add(TARGET, argument("condition", "SQL condition on the rows to delete"))
def delete_rows(spark, options):
    """Delete the rows that match a condition."""
    count = cleanup.delete_where(Target(spark, options.target), expr(options.condition))
    print(f"deleted {count} rows")


@commands.add(TARGET)
def deduplicate(spark, options):
    """Remove exact duplicate rows, keeping one copy of each."""
    print(f"removed {cleanup.deduplicate_rows(Target(spark, options.target))} rows")
