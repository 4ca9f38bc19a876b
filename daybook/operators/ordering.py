"""Skew-safe sorting, row numbering and window functions.

Rows are sorted into consecutive blocks of similar size, so no single task processes a whole table
or hot key. Each block is processed independently, and any state it needs from other blocks comes
from a summary with one row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from daybook.operators.skew import HotKeys, split_hot_rows
from daybook.sources.literals import create_literal_df
from daybook.sources.scratch import materialize

_BLOCK = "_block"
_POSITION = "_position"
_SUMMARY = "_summary"
_CARRY = "_carry"


def sort_globally(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort like `orderBy`, but spread large groups of tied rows across consecutive partitions."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given order, without a single-partition window."""
    return add_row_number_by_block(
        sort_globally(df, order_by), spark_partition_id(), output_col, first
    )


def add_row_number_by_block(
    df: DataFrame, block_expr: Column, output_col: str, first: int = 1
) -> DataFrame:
    """Number rows in their existing order, by block. A block is a partition or an unsplit file."""
    blocks = _materialize_blocks(df, block_expr)
    block_stats = blocks.groupBy(_BLOCK).agg(
        F.min(_POSITION).alias(_CARRY), count("*").alias("size")
    )
    offsets, next_row_number = [], first
    for block_id, start_position, size in sorted(block_stats.collect()):
        offsets.append((block_id, next_row_number - start_position))
        next_row_number += size
    offsets = create_literal_df(
        df.sparkSession, offsets, block_stats.drop("size").schema
    )
    # Safe to broadcast: there is only one offset per block.
    return (
        blocks.join(broadcast(offsets), _BLOCK)
        .withColumn(output_col, col(_POSITION) + col(_CARRY))
        .drop(_BLOCK, _POSITION, _CARRY)
    )


@dataclass(frozen=True)
class Ordered:
    """Rows ordered within each key, with window functions that split hot keys across tasks.

    Non-hot keys use a regular window: one shuffle and one sort, however many calls are chained.
    Each call reads the hot-key blocks twice, so they are materialized between calls. Null is
    treated as a regular key value.

        Ordered.by(events, "user", ["time"]).lag(F.col("time"), "previous").rows()
    """

    key: str
    order_by: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None
    is_stored: bool = True

    @classmethod
    def by(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        hot_keys: HotKeys | None = None,
    ) -> "Ordered":
        """Detect hot keys unless provided, and sort their rows into blocks. Triggers Spark jobs."""
        non_hot_df, hot_df = split_hot_rows(df, key, hot_keys)
        if hot_df is not None:
            hot_df = _materialize_blocks(
                sort_globally(hot_df, [key, *order_by]), spark_partition_id()
            )
        return cls(key, order_by, non_hot_df, hot_df)

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far, in no particular order."""
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop(_BLOCK, _POSITION))

    def where(self, condition: Column) -> "Ordered":
        """Filter rows so that subsequent window functions see only those that match."""
        hot_df = None if self.hot is None else self.hot.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), hot=hot_df)

    def lag(self, value: Column, output_col: str) -> "Ordered":
        """Add the previous row's value, or null for a key's first row."""
        return self._neighbour(value, output_col, shift=F.lag, edge=max_by)

    def lead(self, value: Column, output_col: str) -> "Ordered":
        """Add the next row's value, or null for a key's last row."""
        return self._neighbour(value, output_col, shift=F.lead, edge=min_by)

    def running_count(self, condition: Column, output_col: str) -> "Ordered":
        """Add the count of rows matching `condition`, up to and including the current row."""
        return self._add(
            output_col,
            local=lambda window: count_if(condition).over(_cumulative_window(window)),
            summary=count_if(condition),
            carry=lambda window: F.sum(_SUMMARY).over(_cumulative_window(window))
            - col(_SUMMARY),
            combine=lambda local, window: local + col(_CARRY),
        )

    def running_max(self, value: Column, output_col: str) -> "Ordered":
        """Add the maximum non-null value up to and including the current row."""
        return self._add(
            output_col,
            local=lambda window: F.max(value).over(_cumulative_window(window)),
            summary=F.max(value),
            carry=lambda window: F.max(_SUMMARY).over(
                _cumulative_window(window, last=-1)
            ),
            combine=lambda local, window: greatest(local, col(_CARRY)),
        )

    def _neighbour(
        self, value: Column, output_col: str, shift: Callable, edge: Callable
    ) -> "Ordered":
        def combine(local: Column, window: WindowSpec) -> Column:
            is_block_boundary = shift(_POSITION).over(window).isNull()
            return when(is_block_boundary, col(_CARRY)).otherwise(local)

        return self._add(
            output_col,
            local=lambda window: shift(value).over(window),
            summary=edge(value, _POSITION),
            carry=lambda window: shift(_SUMMARY).over(window),
            combine=combine,
        )

    def _add(
        self,
        output_col: str,
        local: Callable[[WindowSpec], Column],
        summary: Column,
        carry: Callable[[WindowSpec], Column],
        combine: Callable[[Column, WindowSpec], Column],
    ) -> "Ordered":
        """Add a column equivalent to evaluating `local` over a window partitioned by key.

        For hot keys, each block is aggregated with `summary`. `carry` uses a window over those
        summaries to compute the value carried into each block, and `combine` merges that value
        with the block's local result.
        """
        key_window = Window.partitionBy(self.key).orderBy(*self.order_by)
        non_hot_df = self.ordinary.withColumn(output_col, local(key_window))
        if self.hot is None:
            return replace(self, ordinary=non_hot_df)

        blocks = self.hot if self.is_stored else materialize(self.hot)
        carry_df = (
            blocks.groupBy(self.key, _BLOCK)
            .agg(summary.alias(_SUMMARY))
            .select(
                col(self.key).alias("_carry_key"),
                col(_BLOCK).alias("_carry_block"),
                carry(Window.partitionBy(self.key).orderBy(_BLOCK)).alias(_CARRY),
            )
        )
        join_condition = [
            col(self.key).eqNullSafe(col("_carry_key")),
            col(_BLOCK) == col("_carry_block"),
        ]
        block_window = Window.partitionBy(self.key, _BLOCK).orderBy(_POSITION)
        # Safe to broadcast: at most one carry row per shuffle partition plus one per hot key.
        hot_df = (
            blocks.join(broadcast(carry_df), join_condition, "left")
            .withColumn(output_col, combine(local(block_window), block_window))
            .drop(*carry_df.columns)
        )
        return replace(self, ordinary=non_hot_df, hot=hot_df, is_stored=False)


def _cumulative_window(window: WindowSpec, last: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, last)


def _materialize_blocks(df: DataFrame, block_expr: Column) -> DataFrame:
    """Materialize rows with a block ID and a consecutive position within each block.

    Spark resamples a sort's partition boundaries in every job, so materializing keeps them stable.
    """
    block_cols = {_BLOCK: block_expr, _POSITION: monotonically_increasing_id()}
    return materialize(df.withColumns(block_cols))
