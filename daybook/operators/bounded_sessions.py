"""Sessionization with an inactivity gap and a maximum session duration.

Each split depends on the previous one, so a naive approach scans a key's events in a single task.
This module uses pointer jumping instead: each event second in an oversized session points to where
the next session would start if one started at that second. Repeatedly doubling the pointers finds
`n` splits in `log2(n)` distributed joins.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    count,
    desc,
    explode,
    isnull,
    sequence,
)

from daybook.functions.times import time_bucket
from daybook.operators.sessions import SESSION_GAP, events_to_intervals, merge_intervals
from daybook.operators.skew import salted_lookup_join
from daybook.sources.scratch import ScratchFolder


def build_bounded_sessions(
    events_df: DataFrame,
    key: str,
    time_col: str,
    max_duration: int,
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Return one row per session: the key, `session_no`, `start` and `end` seconds and `row_count`.

    Events with a null key or time are dropped.
    """
    if max_duration < 0:
        raise ValueError("the greatest length cannot be negative")
    scratch = ScratchFolder(events_df.sparkSession)
    events_df = events_df.where(col(key).isNotNull()).select(
        key, col(time_col).alias("second")
    )
    duration = col("end") - col("start")
    unbounded_df = merge_intervals(
        events_to_intervals(events_df, key, "second"), key, gap
    )
    sessions_df, longest_duration = scratch.store_and_measure(
        unbounded_df, F.max(duration)
    )

    if max_splits := (longest_duration or 0) // (max_duration + 1):
        oversized_df = sessions_df.where(duration > max_duration)
        counts_df = _count_events_per_second(events_df, oversized_df, key, gap, scratch)
        starts_df = oversized_df.select(key, col("start").alias("second"))
        pointers_df = _build_jump_pointers(counts_df, key, max_duration, gap)
        for _ in range(max_splits.bit_length() - 1):
            pointers_df = scratch.store(pointers_df)
            starts_df = _expand_session_starts(starts_df, pointers_df, key)
            pointers_df = _double_jump_pointers(pointers_df, key)
        starts_df = _expand_session_starts(starts_df, pointers_df, key)
        split_sessions_df = (
            _asof_join(
                counts_df.drop("end"), "second", starts_df, key, -max_duration, "start"
            )
            .groupBy(key, "start")
            .agg(F.max("second").alias("end"), F.sum("row_count").alias("row_count"))
        )
        sessions_df = sessions_df.where(duration <= max_duration).unionByName(
            split_sessions_df
        )

    row_number = F.row_number().over(Window.partitionBy(key).orderBy("start"))
    return sessions_df.withColumn("session_no", (row_number - 1).cast("long"))


def _count_events_per_second(
    events_df: DataFrame,
    sessions_df: DataFrame,
    key: str,
    gap: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Count events per key and second within the given sessions, keeping each session's `end`."""
    bucket_width = gap + 1
    buckets = sequence(
        time_bucket(col("start"), bucket_width), time_bucket(col("end"), bucket_width)
    )
    bucketed_events_df = events_df.withColumn(
        "cell", time_bucket(col("second"), bucket_width)
    )
    # Materialize the exploded buckets, or Spark estimates their row count from the session count.
    session_buckets_df = scratch.store(
        sessions_df.select(key, "end", explode(buckets).alias("cell"))
    )
    return scratch.store(
        salted_lookup_join(
            bucketed_events_df, session_buckets_df, [key, "cell"], "inner"
        )
        .groupBy(key, "second", "end")
        .agg(count("*").alias("row_count"))
    )


def _build_jump_pointers(
    seconds_df: DataFrame, key: str, max_duration: int, gap: int
) -> DataFrame:
    """Map each event second to the first one in its session more than `max_duration` later."""
    probes_df = seconds_df.select(
        key, "second", "end", (col("second") + max_duration + 1).alias("due")
    )
    probes_df = probes_df.where(col("due") <= col("end"))
    return _asof_join(probes_df, "due", seconds_df, key, gap, "landing").select(
        key, "second", "landing"
    )


def _double_jump_pointers(pointers_df: DataFrame, key: str) -> DataFrame:
    """Self-join the pointers so that each new pointer covers two hops."""
    first_hop_df = pointers_df.withColumnRenamed("landing", "stop")
    second_hop_df = pointers_df.withColumnRenamed("second", "stop")
    return first_hop_df.join(second_hop_df, [key, "stop"]).drop("stop")


def _expand_session_starts(
    starts_df: DataFrame, pointers_df: DataFrame, key: str
) -> DataFrame:
    """Return the given session starts plus those reachable in one hop."""
    expanded_starts = explode(array_compact(array("second", "landing")))
    return starts_df.join(pointers_df, [key, "second"], "left").select(
        key, expanded_starts.alias("second")
    )


def _asof_join(
    left_df: DataFrame,
    time_col: str,
    right_df: DataFrame,
    key: str,
    tolerance: int,
    output_col: str,
) -> DataFrame:
    """As-of join the nearest `second` in `right_df` onto `left_df` as `output_col`.

    A positive `tolerance` searches at or after `time_col`; otherwise the search is at or before it.
    A match must exist within the tolerance. This limits the search to one time bucket of that
    width, into which the right-side rows of the adjacent bucket are replicated.
    """
    bucket_width = abs(tolerance) + 1
    is_forward = tolerance > 0
    bucket = time_bucket(col("second"), bucket_width)
    right_df = right_df.select(
        key,
        col("second").alias(time_col),
        col("second").alias("_mark"),
        explode(array(bucket, bucket - 1 if is_forward else bucket + 1)).alias(
            "_period"
        ),
    )
    window = Window.partitionBy(key, "_period").orderBy(
        desc(time_col) if is_forward else asc(time_col)
    )
    return (
        left_df.withColumn("_period", time_bucket(col(time_col), bucket_width))
        .unionByName(right_df, allowMissingColumns=True)
        .withColumn(
            output_col, (F.min("_mark") if is_forward else F.max("_mark")).over(window)
        )
        .where(isnull("_mark"))
        .drop("_mark", "_period")
    )
