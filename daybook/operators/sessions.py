"""Sessionize events per key, starting a new session when inactivity exceeds a gap.

Times are integer epoch seconds. Events exactly one gap apart belong to the same session.

Hot keys are handled with time buckets slightly wider than the gap. All events in a bucket belong
to the same session, so each bucket can be aggregated to one row before the shuffle. The number of
rows sorted per key is then bounded by the time range (288 per day for a five-minute gap),
regardless of the key's event count. Non-hot keys are repartitioned across a number of tasks that
scales with event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    unix_seconds,
    when,
)

from daybook.functions.times import time_bucket
from daybook.operators.ordering import Ordered
from daybook.operators.shaping import union_all
from daybook.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_lookup_join,
    repartition_by_key,
    split_hot_rows,
    materialize_with_hot_keys,
)
from daybook.settings import task_rows
from daybook.sources.scratch import ScratchFolder

SESSION_GAP = 300


def find_hot_session_keys(events: DataFrame, key: str) -> HotKeys:
    """Sample the events to find keys that are skewed or have too many rows for one task."""
    return find_hot_keys(events, [key], most_rows=task_rows(events.sparkSession))


def sessionize(
    events: DataFrame,
    key: str,
    epoch_col: str,
    gap: int = SESSION_GAP,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add `session_no`, starting at 0 for each key. It is null for events with a null time."""
    return union_all(_sessionize_splits(events, key, epoch_col, gap, hot_keys))


def get_latest_session_labels(
    sessionized_df: DataFrame, key: str, epoch_col: str
) -> DataFrame:
    """Return the time and `session_no` of each key's latest sessionized event."""
    return (
        sessionized_df.where(col("session_no").isNotNull())
        .groupBy(key)
        .agg(F.max(epoch_col).alias(epoch_col), F.max("session_no").alias("session_no"))
    )


def sessionize_incrementally(
    events: DataFrame,
    latest_labels: DataFrame,
    key: str,
    epoch_col: str,
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Like `sessionize`, but continue numbering from the output of `get_latest_session_labels`.

    Each key's latest previous event is sessionized again with the new events. It falls in session
    0, so its original session number is the offset to add to the new session numbers.
    """
    previous_events = latest_labels.withColumnRenamed("session_no", "_last_no")
    non_hot_df, hot_df = _split_hot_key_events(
        events.unionByName(previous_events, allowMissingColumns=True), key
    )
    offset = F.max("_last_no").over(Window.partitionBy(key))
    splits = [
        _sessionize_by_window(non_hot_df, key, epoch_col, gap).withColumn(
            "_shift", offset
        )
    ]
    if hot_df is not None:
        # Safe to broadcast: there is only one offset per hot key.
        offsets = hot_df.dropna(subset="_last_no").select(
            key, col("_last_no").alias("_shift")
        )
        sessionized_df = _sessionize_by_time_bucket(hot_df, key, epoch_col, gap)
        splits.append(
            salted_lookup_join(
                sessionized_df,
                broadcast(offsets),
                [key],
                nulls_match=True,
                hot=HotKeys(),
            )
        )
    session_no = col("session_no") + coalesce("_shift", lit(0))
    new_events = union_all(splits).where(isnull("_last_no"))
    return new_events.select(*events.columns, session_no.alias("session_no"))


def aggregate_sessions(
    events: DataFrame,
    key: str,
    epoch_col: str,
    agg_exprs: Sequence[Column],
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Aggregate events to one row per session.

    The result contains the key, `session_no`, `start` and `end` in epoch seconds, the `agg_exprs`
    columns, and `idle`, the number of seconds since the previous session ended.
    """
    idle_seconds = col("start") - lag("end").over(
        Window.partitionBy(key).orderBy("session_no")
    )
    return union_all(
        split_df.where(col("session_no").isNotNull())
        .groupBy(key, "session_no")
        .agg(F.min(epoch_col).alias("start"), F.max(epoch_col).alias("end"), *agg_exprs)
        .withColumn("idle", idle_seconds)
        for split_df in _sessionize_splits(events, key, epoch_col, gap)
    )


def sessionize_with_tie_reset(
    events: DataFrame,
    key: str,
    timestamp_col: str,
    tie_breaker: str,
    gap: int = SESSION_GAP,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the legacy `session_no`, which resets to 0 when two events occur in the same second.

    Session numbers can therefore repeat within a key. Events in the same second are ordered by
    the fractional seconds of `timestamp_col`, then by `tie_breaker`.
    """
    idle_seconds = unix_seconds(timestamp_col) - col("_previous")
    session_no = col("_breaks") - coalesce("_breaks_at_reset", lit(0))
    return (
        Ordered.by(events, key, [timestamp_col, tie_breaker], hot_keys)
        .lag(unix_seconds(timestamp_col), "_previous")
        .running_count(idle_seconds > gap, "_breaks")
        .running_max(when(idle_seconds == 0, col("_breaks")), "_breaks_at_reset")
        .rows()
        .select(
            *events.columns,
            when(col(timestamp_col).isNotNull(), session_no).alias("session_no"),
        )
    )


def events_to_intervals(
    events: DataFrame, key: str, start_col: str, end_expr: Column | None = None
) -> DataFrame:
    """Convert events to intervals with the key, `start`, `end` and a `row_count` of 1."""
    return events.select(
        key,
        col(start_col).alias("start"),
        (col(start_col) if end_expr is None else end_expr).alias("end"),
        lit(1).cast("long").alias("row_count"),
    )


def merge_intervals(
    intervals: DataFrame, key: str, gap: int = SESSION_GAP
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `gap` apart, summing `row_count`.

    The result is also an interval table, so stored sessions can be merged with new events.
    Intervals with a null start are dropped. Triggers a Spark job to sample the keys.
    """
    return (
        _assign_bucket_session_numbers(
            _partition_time_buckets_by_key(intervals, key, gap), key, gap
        )
        .where(col("session_no").isNotNull())
        .groupBy(key, "session_no")
        .agg(*_interval_merge_aggregates())
        .drop("session_no")
    )


def compare_session_gaps(
    events: DataFrame, key: str, epoch_col: str, gaps: Sequence[int]
) -> DataFrame:
    """Return the session count, single-event session count and largest session size for each gap.

    All gaps reuse the time buckets of the smallest gap, so extra gaps add no shuffles.
    """
    key_window = Window.partitionBy(key).orderBy("start")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    buckets = _partition_time_buckets_by_key(
        events_to_intervals(events, key, epoch_col), key, min(gaps)
    ).where(isnotnull("start"))
    buckets = buckets.withColumns(
        {
            "pause_before": col("start") - lag("end").over(key_window),
            "pause_after": lead("start").over(key_window) - col("end"),
            "rows_so_far": F.sum("row_count").over(cumulative_window),
        }
    )

    size_cols, gap_metrics = {}, []
    for gap in gaps:
        size_col = f"size_{gap}"
        rows_before_session = when(
            col("pause_before") > gap, col("rows_so_far") - col("row_count")
        )
        session_size = col("rows_so_far") - F.max(
            rows_before_session.otherwise(0)
        ).over(cumulative_window)
        size_cols[size_col] = when(
            isnull("pause_after") | (col("pause_after") > gap), session_size
        )
        gap_metrics.append(
            struct(
                lit(gap).alias("gap_seconds"),
                count(size_col).alias("session_count"),
                count_if(col(size_col) == 1).alias("single_row_sessions"),
                coalesce(F.max(size_col), lit(0)).alias("max_rows"),
            )
        )
    return (
        buckets.withColumns(size_cols)
        .agg(array(*gap_metrics).alias("gaps"))
        .select(inline("gaps"))
    )


def _split_hot_key_events(
    events: DataFrame, key: str, hot_keys: HotKeys | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split events into non-hot rows, in task-sized partitions, and hot-key rows, if any."""
    if hot_keys is None:
        hot_keys = find_hot_session_keys(events, key)
    non_hot_df, hot_df = split_hot_rows(events, key, hot_keys)
    return repartition_by_key(non_hot_df, key, hot_keys.table_rows), hot_df


def _sessionize_splits(
    events: DataFrame,
    key: str,
    epoch_col: str,
    gap: int,
    hot_keys: HotKeys | None = None,
) -> list[DataFrame]:
    """Sessionize non-hot and hot keys separately. The non-hot result stays partitioned by key."""
    non_hot_df, hot_df = _split_hot_key_events(events, key, hot_keys)
    splits = [_sessionize_by_window(non_hot_df, key, epoch_col, gap)]
    if hot_df is not None:
        splits.append(_sessionize_by_time_bucket(hot_df, key, epoch_col, gap))
    return splits


def _sessionize_by_window(
    events: DataFrame, key: str, epoch_col: str, gap: int
) -> DataFrame:
    key_window = Window.partitionBy(key).orderBy(epoch_col)
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    session_no = count_if(col(epoch_col) - lag(epoch_col).over(key_window) > gap).over(
        cumulative_window
    )
    return events.withColumn("session_no", when(col(epoch_col).isNotNull(), session_no))


def _sessionize_by_time_bucket(
    events: DataFrame, key: str, epoch_col: str, gap: int
) -> DataFrame:
    """Assign session numbers to time buckets and join them back to the events.

    Materializing the buckets lets Spark see their size. If they are small enough to broadcast,
    the events are not shuffled.
    """
    bucket_key = [key, "_cell"]
    sessionized_buckets = _assign_bucket_session_numbers(
        _aggregate_time_buckets(events_to_intervals(events, key, epoch_col), key, gap),
        key,
        gap,
    )
    buckets, hot_buckets = materialize_with_hot_keys(
        sessionized_buckets.drop("start", "end"),
        bucket_key,
        "row_count",
        ScratchFolder(events.sparkSession),
    )
    bucketed_events = events.withColumn("_cell", _cell(epoch_col, gap))
    session_lookup = buckets.drop("row_count")
    return salted_lookup_join(
        bucketed_events, session_lookup, bucket_key, nulls_match=True, hot=hot_buckets
    ).drop("_cell")


def _cell(epoch_col: str, gap: int) -> Column:
    if gap < 0:
        raise ValueError("the gap cannot be negative")
    return time_bucket(col(epoch_col), gap + 1)


def _interval_merge_aggregates() -> list[Column]:
    return [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("row_count").alias("row_count"),
    ]


def _aggregate_time_buckets(intervals: DataFrame, key: str, gap: int) -> DataFrame:
    """Aggregate to one interval per key and time bucket.

    Intervals with a null start go into a null bucket, which sorts first. Callers drop it
    afterwards, because filtering first would make Spark parse every timestamp twice.
    """
    end_expr = when(col("start").isNotNull(), col("end"))
    bucketed_intervals = intervals.withColumns(
        {"_cell": _cell("start", gap), "end": end_expr}
    )
    return bucketed_intervals.groupBy(key, "_cell").agg(*_interval_merge_aggregates())


def _partition_time_buckets_by_key(
    intervals: DataFrame, key: str, gap: int
) -> DataFrame:
    """Like `_aggregate_time_buckets`, but repartition by key into task-sized partitions.

    Hot keys are pre-aggregated before the shuffle. This is safe because an aggregated bucket is
    itself an interval and the aggregation is idempotent.
    """
    hot_keys = find_hot_session_keys(intervals, key)
    if hot_keys:
        preaggregated_df = _aggregate_time_buckets(
            intervals.where(hot_keys.include(key)), key, gap
        ).drop("_cell")
        intervals = (
            intervals.where(~hot_keys.include(key))
            .select(preaggregated_df.columns)
            .unionByName(preaggregated_df)
        )
    return _aggregate_time_buckets(
        repartition_by_key(intervals, key, hot_keys.table_rows), key, gap
    )


def _assign_bucket_session_numbers(buckets: DataFrame, key: str, gap: int) -> DataFrame:
    key_window = Window.partitionBy(key).orderBy("start")
    previous_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    session_no = count_if(col("start") - previous_max_end > gap).over(cumulative_window)
    return buckets.withColumn("session_no", when(isnotnull("start"), session_no))
