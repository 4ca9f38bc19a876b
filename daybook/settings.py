"""Spark session and configuration helpers."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
HOT_KEY_ROWS = "spark.daybook.hotKeyRows"
TASK_ROWS = "spark.daybook.taskRows"

_SETTING_LOCK = threading.RLock()


def get_session(name: str = "daybook") -> SparkSession:
    """Return the active session, or create one with the `spark-submit` master and resources."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(name).getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring the AQE initial count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a key may be split as a hot key."""
    return int(spark.conf.get(HOT_KEY_ROWS, "250000"))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for sorting and grouping."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value within a `with` block.

    The block holds a lock because session config is shared across threads, which could otherwise
    revert each other's overrides.
    """
    with _SETTING_LOCK:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)
