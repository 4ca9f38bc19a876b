"""Coverage checks, staging-to-target reconciliation and backfill chunk planning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import coverage
from daybook.operators.reconcile import find_mismatched_keys, reconcile_groups
from daybook.operators.run_log import find_mismatched_successful_loads
from daybook.plans.dates import DateRange
from daybook.plans.slices import DEFAULT_SLICE_COLUMNS
from daybook.plans.windows import LoadWindow, resolve_windows
from daybook.queries import sql_parts as sql
from daybook.queries.standing import (
    COUNTRIES,
    FIRST_LOAD_DAY,
    RUN_DATE,
    STAGING_TABLE,
    TARGET_TABLE,
)
from daybook.sources.datasets import read_dataset

LOAD_DAYS = DateRange(FIRST_LOAD_DAY, RUN_DATE)


def daily_counts_gap_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging rows per calendar day since February 2024, including days with no rows."""
    date_range = DateRange(date(2024, 2, 1), RUN_DATE)
    return coverage.count_rows_by_day(
        read_dataset(spark, data_dir, STAGING_TABLE), date_range
    )


DAILY_COUNTS_SQL = f"""
    SELECT calendar.created_at, count(huge_table.created_at) AS row_count
    FROM {sql.days("2024-02-01", "2025-03-10")} AS calendar LEFT JOIN huge_table USING (created_at)
    GROUP BY 1"""


def slice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count target rows for each slice that should be loaded by now, including empty slices."""
    date_range = DateRange.half_open(FIRST_LOAD_DAY, RUN_DATE)
    return coverage.count_rows_by_slice(
        read_dataset(spark, data_dir, TARGET_TABLE), date_range, COUNTRIES
    )


SLICE_COVERAGE_SQL = f"""
    SELECT * FROM {sql.slice_counts("huge_table_parallel", "2024-12-01", "2025-03-09")}"""


def missing_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges missing from the target per country, for use in backfill requests."""
    source_df, target_df = (
        read_dataset(spark, data_dir, name) for name in (STAGING_TABLE, TARGET_TABLE)
    )
    return coverage.find_missing_ranges(source_df, target_df, LOAD_DAYS, COUNTRIES)


MISSING_DATE_RANGES_SQL = f"""
    SELECT country, min(created_at) AS range_start, max(created_at) AS range_end,
        CAST(count(*) AS INTEGER) AS day_count, CAST(sum(available) AS BIGINT) AS source_rows
    FROM (
        SELECT created_at, country, staged.row_count AS available, loaded.row_count AS present,
            count(*) FILTER (loaded.row_count > 0) OVER (PARTITION BY country ORDER BY created_at)
                AS days_loaded
        FROM {sql.slice_counts("huge_table", "2024-12-01", "2025-03-10")} AS staged
        JOIN {sql.slice_counts("huge_table_parallel", "2024-12-01", "2025-03-10")} AS loaded
            USING (created_at, country))
    WHERE present = 0 GROUP BY country, days_loaded"""


def slice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the target's missing and surplus rows per slice, relative to staging."""
    source_df, target_df = (
        read_dataset(spark, data_dir, name) for name in (STAGING_TABLE, TARGET_TABLE)
    )
    return reconcile_groups(
        source_df, target_df, DEFAULT_SLICE_COLUMNS, ["id", "amount", "payload"]
    )


SLICE_RECONCILIATION_SQL = f"""
    WITH staged AS (SELECT {sql.COLUMNS} FROM huge_table), loaded AS (FROM huge_table_parallel)
    SELECT created_at, country, count(*) FILTER (side = 'source') AS source_rows,
        count(*) FILTER (side = 'target') AS target_rows,
        count(*) FILTER (side = 'missing') AS missing_rows,
        count(*) FILTER (side = 'surplus') AS surplus_rows,
        missing_rows = 0 AND surplus_rows = 0 AS in_sync
    FROM (
        SELECT 'source' AS side, * FROM staged
        UNION ALL SELECT 'target', * FROM loaded
        UNION ALL SELECT 'missing', * FROM (FROM staged EXCEPT ALL FROM loaded)
        UNION ALL SELECT 'surplus', * FROM (FROM loaded EXCEPT ALL FROM staged))
    GROUP BY 1, 2"""


def source_target_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record IDs that differ between staging and target, with the mismatch type."""
    source_df, target_df = (
        read_dataset(spark, data_dir, name) for name in (STAGING_TABLE, TARGET_TABLE)
    )
    return find_mismatched_keys(
        source_df, target_df, "id", ["created_at", "country", "amount", "payload"]
    )


SOURCE_TARGET_DIFF_SQL = f"""
    WITH staged AS (SELECT {sql.COLUMNS} FROM huge_table WHERE id IS NOT NULL),
    loaded AS (FROM huge_table_parallel WHERE id IS NOT NULL),
    changed AS ((FROM staged EXCEPT FROM loaded) UNION (FROM loaded EXCEPT FROM staged)),
    uneven AS ((FROM staged EXCEPT ALL FROM loaded) UNION (FROM loaded EXCEPT ALL FROM staged))
    SELECT id, CASE WHEN in_target IS NULL THEN 'missing' WHEN in_source IS NULL THEN 'orphan'
            WHEN id IN (SELECT id FROM changed) THEN 'changed' ELSE 'copies' END AS difference,
        coalesce(in_source, 0) AS source_rows, coalesce(in_target, 0) AS target_rows
    FROM (SELECT id, count(*) AS in_source FROM staged GROUP BY id)
    FULL JOIN (SELECT id, count(*) AS in_target FROM loaded GROUP BY id) USING (id)
    WHERE id IN (SELECT id FROM uneven)"""


def load_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slices whose latest run logged success but whose source and target row counts differ."""
    return find_mismatched_successful_loads(
        *(
            read_dataset(spark, data_dir, name)
            for name in ("load_runs", STAGING_TABLE, TARGET_TABLE)
        )
    )


LOAD_RUN_AUDIT_SQL = """
    WITH succeeded AS (
        FROM load_runs
        QUALIFY run_id = max(run_id) OVER (PARTITION BY slice_date, country)
            AND run_state = 'success'
    ), counted AS (
        SELECT slice_date, country,
            (SELECT count(*) FROM huge_table
                WHERE created_at = slice_date AND country = succeeded.country) AS source_rows,
            (SELECT count(*) FROM huge_table_parallel
                WHERE created_at = slice_date AND country = succeeded.country) AS target_rows
        FROM succeeded
    )
    SELECT *, CASE WHEN target_rows = 0 THEN 'empty' WHEN target_rows < source_rows THEN 'short'
        ELSE 'surplus' END AS finding
    FROM counted WHERE source_rows <> target_rows"""


def volume_anomaly_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each 2025 staging slice's row count with the same weekday in the prior four weeks."""
    date_range = DateRange.half_open(date(2025, 1, 1), RUN_DATE)
    return coverage.detect_volume_anomalies(
        read_dataset(spark, data_dir, STAGING_TABLE), date_range, COUNTRIES
    )


VOLUME_ANOMALY_SQL = f"""
    WITH counted AS (FROM {sql.slice_counts("huge_table", "2024-12-01", "2025-03-09")})
    SELECT marked.*, CAST(median(earlier.row_count) AS DOUBLE) AS baseline,
        CASE WHEN marked.row_count < baseline / 2 THEN 'low'
            WHEN marked.row_count > baseline * 2 THEN 'high' ELSE 'pass' END AS status
    FROM counted AS marked JOIN counted AS earlier
        ON marked.country = earlier.country
        AND marked.created_at - earlier.created_at IN (7, 14, 21, 28)
    WHERE marked.created_at >= DATE '2025-01-01'
    GROUP BY marked.created_at, marked.country, marked.row_count"""


def load_window_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's load window for each job and the number of rows it would load."""
    overrides_df = read_dataset(spark, data_dir, "load_overrides")
    windows_df = resolve_windows(
        overrides_df, LoadWindow.daily(RUN_DATE, COUNTRIES), today=RUN_DATE
    )
    return coverage.count_rows_by_load_window(
        windows_df, read_dataset(spark, data_dir, STAGING_TABLE)
    )


LOAD_WINDOW_PLAN_SQL = f"""
    WITH live AS (
        FROM load_overrides WHERE execution_time = DATE '2025-03-10'
        QUALIFY entry_id = max(entry_id) OVER (PARTITION BY job_name)
    ), resolved AS (
        SELECT job_name, if(entry_id IS NULL, 'daily', 'historical') AS load_type,
            coalesce(aod, DATE '2025-03-10') AS aod,
            coalesce(aod_start, DATE '2025-03-09') AS aod_start,
            coalesce(aod_end, DATE '2025-03-09') AS aod_end,
            list_distinct(coalesce(cc_list, [{sql.COUNTRY_LIST}])) AS listed
        FROM (SELECT DISTINCT job_name FROM load_overrides) LEFT JOIN live USING (job_name)
    )
    SELECT * EXCLUDE (listed), CAST(len(listed) AS INTEGER) AS country_count, (
        SELECT count(*) FROM huge_table
        WHERE created_at BETWEEN aod_start AND aod_end AND list_contains(listed, country)
    ) AS row_count
    FROM resolved"""


def equal_date_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging rows in each 30-day chunk of a full backfill."""
    return coverage.count_rows_by_chunk(
        read_dataset(spark, data_dir, STAGING_TABLE), LOAD_DAYS, chunk_days=30
    )


EQUAL_DATE_CHUNKS_SQL = """
    SELECT chunk_start, chunk_end, count(created_at) AS row_count
    FROM (
        SELECT DATE '2024-12-01' + CAST(skipped AS INTEGER) AS chunk_start,
            least(chunk_start + 29, DATE '2025-03-10') AS chunk_end
        FROM range(0, 100, 30) AS chunk(skipped))
    LEFT JOIN huge_table ON created_at BETWEEN chunk_start AND chunk_end GROUP BY ALL"""


def balanced_date_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a full backfill into date chunks, each targeting at most a twelfth of its rows."""
    return coverage.balanced_chunks(
        read_dataset(spark, data_dir, STAGING_TABLE), LOAD_DAYS, parts=12
    )


BALANCED_DATE_CHUNKS_SQL = f"""
    WITH RECURSIVE counted AS (
        SELECT calendar.created_at, count(huge_table.created_at) AS volume,
            ceil(sum(count(huge_table.created_at)) OVER () / 12) AS budget
        FROM {sql.days("2024-12-01", "2025-03-10")} AS calendar
        LEFT JOIN huge_table USING (created_at) GROUP BY 1
    ), walked AS (
        SELECT created_at, 1 AS chunk_no, volume AS filled
        FROM counted WHERE created_at = DATE '2024-12-01'
        UNION ALL
        SELECT counted.created_at, chunk_no + if(filled + volume > budget, 1, 0),
            volume + if(filled + volume > budget, 0, filled)
        FROM walked JOIN counted ON counted.created_at = walked.created_at + 1
    )
    SELECT chunk_no, min(created_at) AS chunk_start, max(created_at) AS chunk_end,
        max(filled) AS row_count
    FROM walked GROUP BY chunk_no"""
