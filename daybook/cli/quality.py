"""Commands for data quality checks and table statistics."""

from pyspark.sql import SparkSession

from daybook.cli.commands import (
    CONNECTIONS,
    SLICE_COLUMN_ARGS,
    CommandRegistry,
    argument,
    day,
    number,
    read_json,
    get_slice_columns,
    flag_argument,
)
from daybook.operators.quality import enforce, run_checks
from daybook.plans.checks import (
    Check,
    checks_from_config,
    checks_from_table,
    slice_check,
)
from daybook.sources.connections import Connections
from daybook.sources.statistics import read_statistics, refresh_statistics
from daybook.sources.tables import read_table

commands = CommandRegistry()

TABLE = argument("table", "table or schema.table")


@commands.add(argument("config", "JSON file of check definitions"), CONNECTIONS)
def check(spark, options):
    """Run the checks defined in a file; fail if a critical check does not pass."""
    connections = Connections.from_config(spark, options.connections)
    _report_and_enforce(
        spark, checks_from_config(read_json(options.config), connections)
    )


@commands.add(argument("definitions", "table of check definitions"))
def check_suite(spark, options):
    """Run the checks defined in a table; fail if a critical check does not pass."""
    _report_and_enforce(
        spark, checks_from_table(read_table(spark, options.definitions))
    )


@commands.add(
    TABLE,
    day("--date", "the slice's day", required=True),
    argument("--country", "the slice's country", required=True),
    number("--min-rows", "fewest rows", 0),
    number("--max-rows", "most rows", 0),
    argument(
        "--key", "columns that must not repeat (default id)", nargs="+", default=["id"]
    ),
    flag_argument("--tolerate-duplicates", "only warn of repeated keys"),
    *SLICE_COLUMN_ARGS,
)
def check_slice(spark, options):
    """Run row count and duplicate key checks for one day and country."""
    slice_args = options.table, options.date, options.country
    slice_columns = get_slice_columns(options)
    checks = [
        slice_check(
            1,
            *slice_args,
            lower=options.min_rows,
            upper=options.max_rows,
            by=slice_columns,
        ),
        slice_check(
            2,
            *slice_args,
            options.key,
            critical=not options.tolerate_duplicates,
            by=slice_columns,
        ),
    ]
    _report_and_enforce(spark, checks)


@commands.add(TABLE)
def analyze(spark, options):
    """Refresh a table's statistics and show them."""
    refresh_statistics(spark, options.table)
    statistics = read_statistics(spark, options.table)
    statistics.show(statistics.count(), truncate=False)


def _report_and_enforce(spark: SparkSession, checks: list[Check]) -> None:
    report = run_checks(spark, checks)
    report.show(len(checks), truncate=False)
    noncritical_failures = enforce(report)
    print(f"{len(checks) - len(noncritical_failures)} of {len(checks)} checks passed")
