"""Recovery tests that inject a failure into a sandboxed job, resume it and report the outcome."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from daybook.jobs.backfills import reload_in_chunks
from daybook.jobs.journal import Journal
from daybook.jobs.loads import StepFailed, StepOutcome, run_steps
from daybook.plans.dates import DateRange
from daybook.plans.loads import Load
from daybook.queries.reloads import DATE_PARTITION_COLUMNS
from daybook.queries.sandbox import Sandbox
from daybook.queries.standing import FIRST_LOAD_DAY, STAGING_TABLE, TARGET_TABLE
from daybook.sources.literals import create_literal_df


class _SimulatedFailure(Exception):
    """Raised to interrupt a job during a recovery test."""


def step_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a three-step load that fails on an invalid source name, then retry with a valid one."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(TARGET_TABLE)
    staging_view = sandbox.view(STAGING_TABLE)
    report_rows = []

    def run_attempt(second_source: str) -> None:
        journal = Journal(spark, sandbox.path("journal"))
        steps = [
            Load(target.name, source=staging_view, matching={"country": "SG"}),
            Load(target.name, source=second_source, matching={"country": "IN"}),
            Load(target.name, source=staging_view, matching={"country": "HK"}),
        ]

        def record_step(step: StepOutcome) -> None:
            target_count = target.read().count()
            report_rows.append(
                (
                    journal.attempt,
                    step.step_no,
                    step.status,
                    step.rows_written,
                    target_count,
                )
            )

        run_steps(spark, steps, journal=journal, on_step=record_step)

    with suppress(StepFailed):
        run_attempt(sandbox.table_name("misspelt_source"))
    run_attempt(staging_view)
    schema = "attempt int, step_no int, status string, rows_written bigint, target_rows bigint"
    return create_literal_df(spark, report_rows, schema)


STEP_LOAD_RESTART_SQL = """
    SELECT attempt, step_no, status, count(country) AS rows_written,
        CAST((SELECT count(*) FROM huge_table_parallel)
            + sum(count(country)) OVER (ORDER BY attempt, step_no) AS BIGINT) AS target_rows
    FROM (
        VALUES (1, 1, 'done', 'SG'), (1, 2, 'failed', NULL), (1, 3, 'not_run', NULL),
            (2, 1, 'skipped', NULL), (2, 2, 'done', 'IN'), (2, 3, 'done', 'HK')
    ) AS steps(attempt, step_no, status, loaded)
    LEFT JOIN huge_table ON country = loaded GROUP BY attempt, step_no, status"""


def chunked_backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill in 30-day chunks, fail between writing and checkpointing the second, then resume."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy(TARGET_TABLE, partition_by=DATE_PARTITION_COLUMNS)
    source_df = sandbox.read(STAGING_TABLE)
    date_range = DateRange(FIRST_LOAD_DAY, date(2025, 3, 3))
    chunk_days = 30
    chunks = date_range.chunks(chunk_days)
    journal_path = sandbox.path("journal")

    def fail_on_second_chunk(chunk: DateRange) -> None:
        if chunk == chunks[1]:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        reload_in_chunks(
            target,
            source_df,
            chunks,
            Journal(spark, journal_path),
            fail_on_second_chunk,
        )
    attempt_by_chunk = reload_in_chunks(
        target, source_df, chunks, Journal(spark, journal_path)
    )

    completed_chunks_df = create_literal_df(
        spark,
        [
            (chunk.start, chunk.end, attempt)
            for chunk, attempt in attempt_by_chunk.items()
        ],
        "chunk_start date, chunk_end date, attempt int",
    )
    chunk_totals_df = (
        target.read()
        .where(date_range.covers("created_at"))
        .groupBy(date_range.chunk_start("created_at", chunk_days).alias("chunk_start"))
        .agg(count("*").alias("row_count"), F.sum("amount").alias("amount_total"))
    )
    return completed_chunks_df.join(chunk_totals_df, "chunk_start", "left").fillna(0)


CHUNKED_BACKFILL_RESTART_SQL = """
    SELECT chunk_start, chunk_end, attempt, count(created_at) AS row_count,
        CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount_total
    FROM (
        SELECT DATE '2024-12-01' + CAST(skipped AS INTEGER) AS chunk_start,
            least(chunk_start + 29, DATE '2025-03-03') AS chunk_end,
            if(skipped = 0, 1, 2) AS attempt
        FROM range(0, 93, 30) AS chunk(skipped))
    LEFT JOIN huge_table ON created_at BETWEEN chunk_start AND chunk_end GROUP BY ALL"""
