"""Standard merge and cleanup jobs, each run on a sandbox copy, and change feed history queries."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybook.functions.predicates import build_predicate
from daybook.jobs import cleanup, merges
from daybook.jobs.nightly import NightlyConfig, run_nightly_pipeline
from daybook.operators.changes import UPSERT, ChangeFeed
from daybook.operators.quality import QualityGateClosed
from daybook.queries import sql_parts as sql
from daybook.queries.sandbox import Sandbox
from daybook.queries.standing import (
    DATE_PARTITION_COLUMNS,
    COUNTRIES,
    RUN_DATE,
    STAGING_TABLE,
    TARGET_TABLE,
    TARGET_COLUMNS,
)
from daybook.sources.datasets import read_dataset

CHANGES_TABLE = "huge_table_changes"
VALUE_COLUMNS = ["country", "created_at", "amount", "payload"]
INSERT_DATE_PARTITION_COLUMNS = ["inserted_dt"]


def keyed_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the unambiguous upserts whose date has a load run, and return the target."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(TARGET_TABLE, partition_by=DATE_PARTITION_COLUMNS)
    upserts_df = sandbox.read(CHANGES_TABLE).where(col("change_type") == UPSERT)
    load_dates_df = sandbox.read("load_runs").select(
        col("slice_date").alias("created_at")
    )
    merges.upsert(target, upserts_df, sandbox.path("changes"), parents=load_dates_df)
    return target.read().select(TARGET_COLUMNS)


KEYED_UPSERT_SQL = sql.target_after_upsert("FROM huge_table_parallel")


def nightly_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the last nine days, apply upserts, run quality checks and refresh statistics.

    Returns the target even if the quality checks fail.
    """
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(TARGET_TABLE, partition_by=DATE_PARTITION_COLUMNS)
    config = NightlyConfig(
        source=sandbox.view(STAGING_TABLE),
        target=target.name,
        changes=sandbox.view(CHANGES_TABLE),
        screening_folder=sandbox.path("changes"),
        countries=COUNTRIES,
        parent_table=sandbox.view("load_runs"),
        parent_key={"created_at": "slice_date"},
    )
    with suppress(QualityGateClosed):
        run_nightly_pipeline(spark, config, RUN_DATE)
    return target.read().select(TARGET_COLUMNS)


NIGHTLY_WAREHOUSE_SQL = sql.target_after_upsert(
    sql.target_after_reload(
        f"created_at BETWEEN '2025-03-02' AND '2025-03-10' AND country IN ({sql.COUNTRY_LIST})"
    )
)


def change_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each record's latest upsert or delete, and return the target."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(TARGET_TABLE, partition_by=DATE_PARTITION_COLUMNS)
    merges.merge_change_feed(
        target, sandbox.read(CHANGES_TABLE), sandbox.path("unusable")
    )
    return target.read().select(TARGET_COLUMNS)


CHANGE_FEED_MERGE_SQL = f"""
    FROM huge_table_parallel ANTI JOIN {sql.LATEST_CHANGES} USING (id)
    UNION ALL SELECT {sql.COLUMNS} FROM {sql.LATEST_CHANGES} WHERE change_type = 'upsert'"""


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each record with its validity period (SCD Type 2)."""
    changes_df = read_dataset(spark, data_dir, CHANGES_TABLE)
    return ChangeFeed().history(changes_df, VALUE_COLUMNS)


CHANGE_HISTORY_SQL = f"""
    WITH effective AS (
        SELECT *, struct_pack(change_type, country, created_at, amount, payload) AS content
        FROM {sql.VALID_CHANGES}
        QUALIFY change_id = max(change_id) OVER (PARTITION BY id, changed_at)
    ), turns AS (
        FROM effective QUALIFY change_type = 'delete'
            OR content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY changed_at)
    )
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY changed_at)::INTEGER AS version_no,
        changed_at AS valid_from, valid_to, country, created_at, amount, payload
    FROM (
        SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS valid_to
        FROM turns)
    WHERE change_type = 'upsert'"""


def records_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed records as of the start of 2025-03-06, for a point-in-time reload."""
    as_of = lit("2025-03-06").cast("timestamp_ntz")
    changes_df = read_dataset(spark, data_dir, CHANGES_TABLE)
    snapshot_df = ChangeFeed().versions_at(changes_df, VALUE_COLUMNS, as_of)
    return snapshot_df.select(*TARGET_COLUMNS, "version_no")


RECORDS_AS_OF_SQL = f"""
    SELECT {sql.COLUMNS}, version_no FROM ({CHANGE_HISTORY_SQL})
    WHERE valid_from <= '2025-03-06' AND (valid_to IS NULL OR valid_to > '2025-03-06')"""


def session_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge login sessions into the target, keyed by session token, and return the target."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy("session_tgt", partition_by=INSERT_DATE_PARTITION_COLUMNS)
    source_df = sandbox.read("session_src")
    merges.merge_login_sessions(target, source_df, sandbox.path("tokenless"), RUN_DATE)
    return target.read()


SESSION_MERGE_SQL = """
    SELECT id, data, expiry, session_id,
        if(bool_and(staged) OVER token, DATE '2025-03-10', min(inserted_dt) OVER token)
            AS inserted_dt
    FROM (
        SELECT *, false AS staged FROM session_tgt UNION ALL SELECT *, NULL, true FROM session_src)
    WHERE session_id IS NOT NULL
    WINDOW token AS (PARTITION BY session_id)
    QUALIFY row_number() OVER (
        token ORDER BY staged DESC, expiry DESC NULLS LAST, id DESC NULLS LAST, data DESC NULLS LAST
    ) = 1"""


def expired_sessions_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the target's login sessions that expired before the run date, and return the rest."""
    target = Sandbox(spark, data_dir).copy(
        "session_tgt", partition_by=INSERT_DATE_PARTITION_COLUMNS
    )
    cleanup.delete_where(
        target, build_predicate(target.schema, {"expiry": {"lt": RUN_DATE.isoformat()}})
    )
    return target.read()


EXPIRED_SESSIONS_PURGE_SQL = (
    "FROM session_tgt WHERE expiry IS NULL OR expiry >= '2025-03-10'"
)


def target_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates left by repeated appends, and return the target."""
    target = Sandbox(spark, data_dir).copy(
        TARGET_TABLE, partition_by=DATE_PARTITION_COLUMNS
    )
    cleanup.deduplicate_rows(target)
    return target.read().select(TARGET_COLUMNS)


TARGET_DEDUPLICATION_SQL = "SELECT DISTINCT * FROM huge_table_parallel"
