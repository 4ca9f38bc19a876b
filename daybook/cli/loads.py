"""Commands that load rows into warehouse tables."""

from datetime import date, datetime
from pathlib import Path

from daybook.cli.commands import (
    CONNECTIONS,
    COUNTRIES,
    JOURNAL,
    RUN_DATE,
    SLICE_COLUMN_ARGS,
    SOURCE,
    TARGET,
    CommandRegistry,
    argument,
    day,
    number,
    read_json,
    get_slice_columns,
    flag_argument,
    load_target_and_source,
)
from daybook.jobs import loads, reloads
from daybook.jobs.configured import run_configured_load
from daybook.jobs.ingest import extract_table
from daybook.jobs.journal import Journal
from daybook.jobs.serial import insert_with_serial
from daybook.plans.windows import LoadWindow, overrides_from_config, resolve_window
from daybook.sources.jdbc import Database
from daybook.sources.tables import Target

commands = CommandRegistry()


@commands.add(
    argument(
        "config", "JSON file with one step, a list of them, or a whole load", type=Path
    ),
    RUN_DATE,
    argument(
        "--journal",
        "shared folder that lets a stopped load resume on the same run date",
    ),
    argument(
        "--checks", "JSON file of checks whose gate must be open for the load to start"
    ),
    CONNECTIONS,
)
def load(spark, options):
    """Run the configured load steps, appending rows from tables or queries to their targets."""
    config = read_json(options.config)
    if isinstance(config, list) or "steps" not in config:
        config = {"steps": config if isinstance(config, list) else [config]}
    config["connections"] = options.connections | config.get("connections", {})
    if options.checks:
        if "gate" in config:
            raise ValueError(
                "give the checks either as the load's gate or with --checks"
            )
        config["gate"] = read_json(options.checks)
    journal = Journal(spark, options.journal) if options.journal else None
    run_configured_load(
        spark, config, options.run_date, options.config.parent, journal, print
    )


@commands.add(
    SOURCE,
    TARGET,
    COUNTRIES,
    day("--as-of", "the day that the offsets count back from"),
    number("--start-offset", "days back to the first day", 1),
    number("--end-offset", "days back to the last day", 1),
    flag_argument(
        "--replace", "replace the slices instead of appending; implied by an override"
    ),
    argument("--overrides", "JSON file of override requests"),
    argument("--job", "this job's name in the override requests (default: the target)"),
    *SLICE_COLUMN_ARGS,
)
def daily_load(spark, options):
    """Load the daily window, or the override window if one is requested for today."""
    window = LoadWindow.daily(
        options.as_of, options.countries, options.start_offset, options.end_offset
    )
    if options.overrides:
        overrides = overrides_from_config(spark, read_json(options.overrides))
        window = resolve_window(
            overrides, options.job or options.target, window, date.today()
        )
    if options.replace or window.load_type == "historical":
        reloads.reload_window(
            *load_target_and_source(spark, options), window, get_slice_columns(options)
        )
        print(f"{window.load_type} load replaced {window.days}")
    else:
        count = loads.append_window(
            *load_target_and_source(spark, options), window, get_slice_columns(options)
        )
        print(f"{window.load_type} load appended {count} rows of {window.days}")


@commands.add(
    SOURCE,
    TARGET,
    JOURNAL,
    argument(
        "--cut-off", "latest arrival time", type=datetime.fromisoformat, required=True
    ),
)
def load_arrivals(spark, options):
    """Append the rows that have arrived since the last run's cut-off."""
    target, source = load_target_and_source(spark, options)
    journal = Journal(spark, options.journal)
    print(
        f"appended {loads.append_new_arrivals(target, source, options.cut_off, journal)} rows"
    )


@commands.add(
    SOURCE,
    TARGET,
    COUNTRIES,
    argument("--hot-country", "the country to load in shards", required=True),
    argument(
        "--order-by",
        "columns that decide which rows are first",
        nargs="+",
        required=True,
    ),
    number("--shards", "shards of the hot country", 6),
    number("--shard-cap", "rows per shard", 1_000),
    number("--country-cap", "rows per other country", 100),
)
def capped_load(spark, options):
    """Append the first N rows per country, or per shard for the hot country."""
    count = loads.append_capped(
        *load_target_and_source(spark, options),
        options.countries,
        options.hot_country,
        options.order_by,
        options.shards,
        options.shard_cap,
        options.country_cap,
    )
    print(f"appended {count} rows")


@commands.add(
    SOURCE,
    TARGET,
    argument("rates", "JSON file with the share of rows to take from each country"),
    number("--seed", "chooses the sample", 1),
)
def sampled_load(spark, options):
    """Append a reproducible random sample."""
    target, source = load_target_and_source(spark, options)
    count = loads.append_sample(target, source, read_json(options.rates), options.seed)
    print(f"appended {count} rows")


@commands.add(SOURCE, TARGET, RUN_DATE)
def copy_logins(spark, options):
    """Append all login sessions in descending token order, using the run date as the load date."""
    count = loads.copy_login_sessions(
        *load_target_and_source(spark, options), options.run_date
    )
    print(f"appended {count} rows")


@commands.add(
    SOURCE,
    TARGET,
    argument(
        "--create", "column definitions with which to create the target if it is absent"
    ),
    argument("--key", "the serial column (default id)", default="id"),
    argument("--required", "columns that cannot be null", nargs="+", default=[]),
)
def insert(spark, options):
    """Insert rows with auto-increment keys, filling missing columns with defaults."""
    if options.create:
        Target.create(spark, options.target, options.create)
    count = insert_with_serial(
        *load_target_and_source(spark, options), options.key, options.required
    )
    print(f"inserted {count} rows")


@commands.add(
    argument("url", "JDBC address of the database"),
    argument("table", "table in the database"),
    argument("output", "folder to write as Parquet; earlier output is replaced"),
    argument(
        "--properties", "JSON file of connection properties, such as user and password"
    ),
    argument("--id-column", "integer column to shard by (default id)", default="id"),
    number("--shards", "parallel connections", 6),
)
def extract(spark, options):
    """Copy a database table to Parquet in parallel shards."""
    database = Database(
        options.url, read_json(options.properties) if options.properties else {}
    )
    extract_table(
        spark,
        database,
        options.table,
        options.output,
        options.id_column,
        options.shards,
    )
