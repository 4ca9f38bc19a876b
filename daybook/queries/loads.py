"""Standard append loads. Each writes to a sandbox target table and returns its contents."""

from datetime import datetime, time
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.jobs import loads
from daybook.jobs.journal import Journal
from daybook.jobs.serial import insert_with_serial
from daybook.plans.dates import DateRange
from daybook.plans.loads import Load
from daybook.plans.windows import LoadWindow
from daybook.queries import sql_parts as sql
from daybook.queries.sandbox import Sandbox
from daybook.queries.standing import (
    COUNTRIES,
    HOT_COUNTRY,
    RUN_DATE,
    STAGING_TABLE,
    TARGET_TABLE,
)
from daybook.sources.datasets import SCHEMAS

DAILY_RUN_TIME = time(16)
SETTLED_AFTER_DAYS = 2


def full_table_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all staging rows to a target that has fewer columns, in a different order."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(TARGET_TABLE)
    loads.run_load(spark, Load(target.name, source=sandbox.view(STAGING_TABLE)))
    return target.read()


FULL_TABLE_LOAD_SQL = sql.appended("true")


def free_filter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the `HOT_COUNTRY` rows that have a negative amount or a null payload."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(TARGET_TABLE)
    load = Load(
        target.name,
        source=sandbox.view(STAGING_TABLE),
        condition="amount < 0 OR payload IS NULL",
        matching={"country": HOT_COUNTRY},
    )
    loads.run_load(spark, load)
    return target.read()


FREE_FILTER_LOAD_SQL = sql.appended(
    "(amount < 0 OR payload IS NULL) AND country = 'IN'"
)


def query_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a SQL file's results for `HOT_COUNTRY` on the latest date considered complete."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(TARGET_TABLE)
    config = {
        "target": target.name,
        "query_file": "rows_of_country.sql",
        "parameters": {"table": sandbox.view(STAGING_TABLE), "country": HOT_COUNTRY},
        "days_back": SETTLED_AFTER_DAYS,
    }
    loads.run_load(
        spark, Load.from_config(config, resources.files(__package__)), RUN_DATE
    )
    return target.read()


QUERY_LOAD_SQL = sql.appended("country = 'IN' AND created_at = DATE '2025-03-08'")


def capped_day_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial load of the first ten rows of the latest date considered complete."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.create(TARGET_TABLE, SCHEMAS[TARGET_TABLE])
    load = Load(
        target.name,
        source=sandbox.view(STAGING_TABLE),
        days_back=SETTLED_AFTER_DAYS,
        limit=10,
        order_by=["id", "country", "amount", "payload"],
    )
    loads.run_load(spark, load, RUN_DATE)
    return target.read()


CAPPED_DAY_LOAD_SQL = f"""
    SELECT {sql.COLUMNS} FROM {sql.STAGING_ROWS} WHERE created_at = DATE '2025-03-08'
    ORDER BY id NULLS LAST, country NULLS LAST, amount NULLS LAST, payload NULLS LAST LIMIT 10"""


def step_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two subsets of staging into an intermediate table, then append it to the target."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(TARGET_TABLE)
    intermediate = sandbox.create("holding", SCHEMAS[TARGET_TABLE])
    staging_view = sandbox.view(STAGING_TABLE)
    steps = [
        Load(intermediate.name, source=staging_view, matching={"country": "SG"}),
        Load(intermediate.name, source=staging_view, days_back=SETTLED_AFTER_DAYS),
        Load(target.name, source=intermediate.name),
    ]
    loads.run_steps(spark, steps, RUN_DATE)
    return target.read()


STEP_LOAD_SQL = f"""{sql.appended("country = 'SG'")}
    UNION ALL SELECT {sql.COLUMNS} FROM huge_table WHERE created_at = DATE '2025-03-08'"""


def sharded_country_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial-load up to 1,000 rows from each of six `HOT_COUNTRY` shards, 100 per other country."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.create(TARGET_TABLE, SCHEMAS[TARGET_TABLE])
    order_by = ["id", "created_at", "amount", "payload"]
    loads.append_capped(
        target, sandbox.read(STAGING_TABLE), COUNTRIES, HOT_COUNTRY, order_by
    )
    return target.read()


SHARDED_COUNTRY_LOAD_SQL = f"""
    SELECT {sql.COLUMNS} FROM {sql.STAGING_ROWS} WHERE country IN ({sql.COUNTRY_LIST})
    QUALIFY row_number() OVER (
        PARTITION BY country, if(country = 'IN', (coalesce(id, 0) % 6 + 6) % 6, 0)
        ORDER BY id NULLS LAST, created_at NULLS LAST, amount NULLS LAST, payload NULLS LAST
    ) <= if(country = 'IN', 1000, 100)"""


def sampled_country_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial load of a stratified sample: 2% of `HOT_COUNTRY` and 10% of other countries."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.create(TARGET_TABLE, SCHEMAS[TARGET_TABLE])
    fractions = {
        country: 0.02 if country == HOT_COUNTRY else 0.1 for country in COUNTRIES
    }
    loads.append_sample(target, sandbox.read(STAGING_TABLE), fractions, seed=1)
    return target.read()


def daily_window_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append yesterday's rows for the configured countries."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(TARGET_TABLE)
    loads.append_window(
        target, sandbox.read(STAGING_TABLE), LoadWindow.daily(RUN_DATE, COUNTRIES)
    )
    return target.read()


DAILY_WINDOW_LOAD_SQL = sql.appended(
    f"created_at = DATE '2025-03-09' AND country IN ({sql.COUNTRY_LIST})"
)


def high_water_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the last three daily incremental loads, using arrival time as the high-water mark."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.create(TARGET_TABLE, f"{SCHEMAS[TARGET_TABLE]}, run_no int")
    for run_date in DateRange.days_back(RUN_DATE, 2, 0):
        journal = Journal(spark, sandbox.path("journal"))
        cutoff = datetime.combine(run_date, DAILY_RUN_TIME)
        loads.append_new_arrivals(target, sandbox.read(STAGING_TABLE), cutoff, journal)
    return target.read()


HIGH_WATER_LOAD_SQL = f"""
    SELECT {sql.COLUMNS}, CASE
        WHEN arrived_at IS NULL OR arrived_at <= TIMESTAMP '2025-03-08 16:00:00' THEN 1
        WHEN arrived_at <= TIMESTAMP '2025-03-09 16:00:00' THEN 2
        WHEN arrived_at <= TIMESTAMP '2025-03-10 16:00:00' THEN 3 END AS run_no
    FROM {sql.STAGING_ROWS} WHERE run_no IS NOT NULL"""


def session_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all login sessions in descending token order, with the run date as the insert date."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy("session_tgt")
    loads.copy_login_sessions(target, sandbox.read("session_src"), RUN_DATE)
    return target.read()


SESSION_COPY_SQL = (
    "FROM session_tgt UNION ALL SELECT *, DATE '2025-03-10' FROM session_src"
)


def serial_insert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert non-null session `data` values as names, with auto-increment IDs and the run time."""
    sandbox = Sandbox(spark, data_dir)
    run_time = datetime.combine(RUN_DATE, DAILY_RUN_TIME)
    target = sandbox.copy(
        "example_table",
        f"id bigint, name string, created_at timestamp_ntz DEFAULT TIMESTAMP_NTZ '{run_time}'",
    )
    names_df = sandbox.read("session_src").select(col("data").alias("name")).dropna()
    insert_with_serial(target, names_df, required=["name"])
    return target.read()


SERIAL_INSERT_SQL = """
    FROM example_table
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM example_table) + row_number() OVER (ORDER BY data),
        data, TIMESTAMP '2025-03-10 16:00:00'
    FROM session_src WHERE data IS NOT NULL"""
