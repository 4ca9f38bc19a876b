"""Query a run log and validate it against the source and target tables.

A run log has one row per attempt to load a slice, with the columns `run_id` (increasing over
time), `slice_date`, `country` and `run_state`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, to_date, when

from daybook.operators.reconcile import count_source_and_target_rows
from daybook.plans.slices import DEFAULT_SLICE_COLUMNS, SliceColumns

SUCCESS = "success"
# Slices in these states do not need to be rerun.
SKIP_RERUN_STATES = ("running", "queued", SUCCESS)


def get_latest_run_states(runs: DataFrame) -> DataFrame:
    """Return the `run_state` of each logged slice's latest attempt. The state may be null."""
    latest_state = max_by("run_state", "run_id").alias("run_state")
    return runs.groupBy("slice_date", "country").agg(latest_state)


def find_mismatched_successful_loads(
    runs: DataFrame,
    source: DataFrame,
    target: DataFrame,
    slice_cols: SliceColumns = DEFAULT_SLICE_COLUMNS,
) -> DataFrame:
    """Return slices logged as successful whose source and target row counts differ.

    Catch-up runs rely on the log, so they would never repair these slices. `finding` indicates
    whether the target slice has no rows (`empty`), too few (`short`) or too many (`surplus`).
    """
    slice_dfs = (
        df.select(
            to_date(slice_cols.day).alias("slice_date"),
            col(slice_cols.country).alias("country"),
        )
        for df in (source, target)
    )
    slice_key = ["slice_date", "country"]
    source_count = col("source_rows")
    target_count = col("target_rows")
    finding = (
        when(target_count == 0, "empty")
        .when(target_count < source_count, "short")
        .otherwise("surplus")
    )
    return (
        count_source_and_target_rows(*slice_dfs, slice_key)
        .where(source_count != target_count)
        .join(
            get_latest_run_states(runs).where(col("run_state") == SUCCESS),
            slice_key,
            "left_semi",
        )
        .withColumn("finding", finding)
    )
