"""Standard reloads and backfills, each run on a sandbox target, usually partitioned by date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs import backfills, reloads
from daybook.operators.coverage import count_rows_by_slice
from daybook.plans.backfills import requests_from_config
from daybook.plans.dates import DateRange, build_date_ranges
from daybook.plans.slices import DEFAULT_SLICE_COLUMNS, Slices
from daybook.plans.windows import LoadWindow, resolve_window
from daybook.queries import sql_parts as sql
from daybook.queries.sandbox import Sandbox
from daybook.queries.standing import (
    DATE_PARTITION_COLUMNS,
    COUNTRIES,
    FIRST_LOAD_DAY,
    RUN_DATE,
    STAGING_TABLE,
    TARGET_TABLE,
    TARGET_COLUMNS,
)
from daybook.sources.datasets import SCHEMAS


def rolling_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the last nine days for the configured countries."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(TARGET_TABLE, partition_by=DATE_PARTITION_COLUMNS)
    reloads.reload_recent_days(target, sandbox.read(STAGING_TABLE), RUN_DATE, COUNTRIES)
    return target.read().select(TARGET_COLUMNS)


ROLLING_RELOAD_SQL = sql.target_after_reload(
    f"created_at BETWEEN '2025-03-02' AND '2025-03-10' AND country IN ({sql.COUNTRY_LIST})"
)


def historical_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the window in the run date's `country_load` override, defaulting to the past week."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(
        TARGET_TABLE,
        f"{SCHEMAS[TARGET_TABLE]}, load_type string",
        DATE_PARTITION_COLUMNS,
    )
    default_window = LoadWindow.daily(RUN_DATE, COUNTRIES, start_offset=7)
    window = resolve_window(
        sandbox.read("load_overrides"), "country_load", default_window, RUN_DATE
    )
    reloads.reload_window(target, sandbox.read(STAGING_TABLE), window)
    return target.read().select(*TARGET_COLUMNS, "load_type")


HISTORICAL_RELOAD_SQL = f"""
    WITH request AS (
        FROM load_overrides WHERE job_name = 'country_load' AND execution_time = DATE '2025-03-10'
        ORDER BY entry_id DESC LIMIT 1
    ), marked AS (
        SELECT *, created_at >= coalesce((SELECT aod_start FROM request), DATE '2025-03-03')
            AND created_at <= coalesce((SELECT aod_end FROM request), DATE '2025-03-09')
            AND list_contains(
                coalesce((SELECT cc_list FROM request), [{sql.COUNTRY_LIST}]), country)
            AS chosen
        FROM (
            SELECT {sql.COLUMNS}, false AS staged FROM huge_table_parallel
            UNION ALL SELECT {sql.COLUMNS}, true FROM huge_table)
    )
    SELECT {sql.COLUMNS},
        CASE WHEN staged THEN if(EXISTS (FROM request), 'historical', 'daily') END AS load_type
    FROM marked WHERE staged = coalesce(chosen, false)"""


def date_set_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload selected January dates, specified as a list and a range."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(TARGET_TABLE, partition_by=DATE_PARTITION_COLUMNS)
    explicit_dates = [date(2025, 1, day) for day in (10, 11, 12, 20)]
    date_ranges = build_date_ranges(
        explicit_dates, start=date(2025, 1, 8), end=date(2025, 1, 10)
    )
    reloads.replace_slices(target, sandbox.read(STAGING_TABLE), Slices.of(date_ranges))
    return target.read().select(TARGET_COLUMNS)


DATE_SET_BACKFILL_SQL = sql.target_after_reload(
    "created_at BETWEEN '2025-01-08' AND '2025-01-12' OR created_at = '2025-01-20'"
)


def date_range_purge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the partitions from the first load date through one week before the run date."""
    target = Sandbox(spark, data_dir).copy(
        TARGET_TABLE, partition_by=DATE_PARTITION_COLUMNS
    )
    reloads.delete_slices(
        target, Slices.of(DateRange(FIRST_LOAD_DAY, date(2025, 3, 3)))
    )
    return target.read().select(TARGET_COLUMNS)


DATE_RANGE_PURGE_SQL = """
    FROM huge_table_parallel WHERE (created_at BETWEEN '2024-12-01' AND '2025-03-03') IS NOT TRUE"""


def catch_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload early February slices unless their latest run succeeded or is running or queued."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(TARGET_TABLE, partition_by=DATE_PARTITION_COLUMNS)
    date_range = DateRange.half_open(date(2025, 2, 1), date(2025, 2, 5))
    backfills.reload_unsettled_slices(
        target,
        sandbox.read(STAGING_TABLE),
        sandbox.copy("load_runs"),
        date_range,
        COUNTRIES,
    )
    return target.read().select(TARGET_COLUMNS)


CATCH_UP_SQL = sql.target_after_reload(f"""
    created_at BETWEEN '2025-02-01' AND '2025-02-04' AND country IN ({sql.COUNTRY_LIST})
    AND created_at IN (SELECT slice_date FROM load_runs)
    AND coalesce((
        SELECT run_state FROM load_runs
        WHERE slice_date = loaded.created_at AND load_runs.country = loaded.country
        ORDER BY run_id DESC LIMIT 1
    ), '') NOT IN ('running', 'queued', 'success')""")


def new_country_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill France for the dates from March 1 to 3 that have a load run."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(TARGET_TABLE, partition_by=DATE_PARTITION_COLUMNS)
    date_range = DateRange(date(2025, 3, 1), date(2025, 3, 3))
    backfills.backfill_country(
        target, sandbox.read(STAGING_TABLE), sandbox.read("load_runs"), date_range, "FR"
    )
    return target.read().select(TARGET_COLUMNS)


NEW_COUNTRY_BACKFILL_SQL = sql.target_after_reload("""
    created_at BETWEEN '2025-03-01' AND '2025-03-03' AND country = 'FR'
    AND created_at IN (SELECT slice_date FROM load_runs)""")


def backfill_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete a January date range, reload part of it, then backfill later missing slices."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(TARGET_TABLE, partition_by=DATE_PARTITION_COLUMNS)
    table_config = {"target": target.name, "source": sandbox.view(STAGING_TABLE)}
    requests = [
        {"action": "delete", "start": "2025-01-05", "end": "2025-01-15"},
        {"action": "reload", "start": "2025-01-10", "end": "2025-01-12"},
        {
            "action": "only_new",
            "start": "2025-01-12",
            "end": "2025-02-05",
            "countries": COUNTRIES,
        },
    ]
    backfills.apply_requests(
        spark, requests_from_config([table_config | request for request in requests])
    )
    return target.read().select(TARGET_COLUMNS)


BACKFILL_REQUESTS_SQL = f"""
    WITH reloaded AS (
        FROM huge_table_parallel
        WHERE (created_at BETWEEN '2025-01-05' AND '2025-01-15') IS NOT TRUE
        UNION ALL
        SELECT {sql.COLUMNS} FROM huge_table WHERE created_at BETWEEN '2025-01-10' AND '2025-01-12'
    )
    FROM reloaded
    UNION ALL
    SELECT {sql.COLUMNS} FROM huge_table ANTI JOIN reloaded USING (created_at, country)
    WHERE created_at BETWEEN '2025-01-12' AND '2025-02-05' AND country IN ({sql.COUNTRY_LIST})"""


def missing_slices_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every slice through yesterday that has no rows in the target."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(TARGET_TABLE)
    date_range = DateRange.half_open(FIRST_LOAD_DAY, RUN_DATE)
    reloads.load_missing_slices(
        target, sandbox.read(STAGING_TABLE), Slices.of(date_range)
    )
    return target.read()


MISSING_SLICES_LOAD_SQL = sql.appended("""
    created_at BETWEEN '2024-12-01' AND '2025-03-09' AND NOT EXISTS (
        FROM huge_table_parallel AS loaded
        WHERE loaded.created_at = huge_table.created_at
            AND loaded.country IS NOT DISTINCT FROM huge_table.country)""")


def differing_slices_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the last 30 days against staging and reload only the slices that differ."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(TARGET_TABLE, partition_by=DATE_PARTITION_COLUMNS)
    window = LoadWindow.daily(RUN_DATE, COUNTRIES, start_offset=30)
    reloads.reload_differing_slices(target, sandbox.read(STAGING_TABLE), window)
    return target.read().select(TARGET_COLUMNS)


DIFFERING_SLICES_RELOAD_SQL = sql.target_after_reload(
    f"created_at BETWEEN '2025-02-08' AND '2025-03-09' AND country IN ({sql.COUNTRY_LIST})"
)


def gated_slice_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the past week's slices that pass validation, and return each slice's status."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(TARGET_TABLE, partition_by=DATE_PARTITION_COLUMNS)
    window = LoadWindow.daily(RUN_DATE, COUNTRIES, start_offset=7)
    status_df = reloads.publish_validated_slices(
        target, sandbox.read(STAGING_TABLE), window
    )
    target_counts_df = count_rows_by_slice(target.read(), window.days, window.countries)
    target_counts_df = target_counts_df.withColumnRenamed("row_count", "target_rows")
    return status_df.join(target_counts_df, list(DEFAULT_SLICE_COLUMNS))


GATED_SLICE_PUBLISH_SQL = f"""
    SELECT created_at, country, staged.row_count AS source_rows,
        coalesce(repeated, 0) AS duplicate_keys,
        if(source_rows > 0 AND duplicate_keys = 0, 'published', 'held') AS status,
        if(status = 'published', source_rows, loaded.row_count) AS target_rows
    FROM {sql.slice_counts("huge_table", "2025-03-03", "2025-03-09")} AS staged
    JOIN {sql.slice_counts("huge_table_parallel", "2025-03-03", "2025-03-09")} AS loaded
        USING (created_at, country)
    LEFT JOIN (
        SELECT created_at, country, count(*) AS repeated
        FROM (SELECT created_at, country, id FROM huge_table GROUP BY ALL HAVING count(*) > 1)
        GROUP BY ALL
    ) USING (created_at, country)"""
