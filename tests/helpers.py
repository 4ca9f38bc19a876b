from collections import Counter
from contextlib import contextmanager
from datetime import timezone
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import pytest

from daybook.sources.datasets import SCHEMAS


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at(owner, method):
    """Simulate a crash on the first call to `method` of `owner` and assert that the block raises."""
    with patch.object(
        owner, method, side_effect=SimulatedCrash("stopped for the test")
    ):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def stopping_after_moves(count: int):
    """Crash after moving `count` staged files into a table and assert that the block raises."""

    def move_then_crash(spark, source, target, leave):
        source, target = (Path(urlparse(path).path) for path in (source, target))
        for staged_file in sorted(source.rglob("*.parquet"))[:count]:
            destination = target / staged_file.relative_to(source)
            destination.parent.mkdir(parents=True, exist_ok=True)
            staged_file.rename(destination)
        raise SimulatedCrash("stopped for the test")

    with patch("daybook.sources.tables.move_contents", move_then_crash):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, ignoring order but preserving duplicate counts."""
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def collect_multiset(df, *columns) -> Counter:
    """Collect a DataFrame as a multiset, converting timestamps to naive UTC datetimes."""
    df = df.select(*columns) if columns else df
    timestamp_mask = [dtype == "timestamp" for _, dtype in df.dtypes]
    return to_multiset(
        [
            (
                value.astimezone(timezone.utc).replace(tzinfo=None)
                if value and is_timestamp
                else value
            )
            for value, is_timestamp in zip(row, timestamp_mask)
        ]
        for row in df.collect()
    )


def connect_duckdb(data_dir: str):
    """Return a DuckDB connection with each table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(result_df, query: str, data_dir: str) -> None:
    connection = connect_duckdb(data_dir)
    expected = connection.sql(query)
    assert result_df.columns == list(expected.columns)
    actual_rows = collect_multiset(result_df)
    expected_rows = to_multiset(expected.fetchall())
    unexpected = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert (
        not unexpected and not missing
    ), f"surplus rows {unexpected}, lacking rows {missing}"


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
