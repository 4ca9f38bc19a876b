"""Streaming loads that sync warehouse tables with staging files and CDC feeds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from daybook.jobs.journal import Journal
from daybook.jobs.merges import merge_latest_changes
from daybook.operators.changes import ChangeFeed
from daybook.operators.run_log import SUCCESS
from daybook.operators.shaping import align_to_schema
from daybook.plans.dates import build_date_ranges
from daybook.plans.slices import (
    DEFAULT_SLICE_COLUMNS,
    SliceColumns,
    Slices,
    distinct_countries,
)
from daybook.sources.scratch import ScratchFolder
from daybook.sources.tables import Target
from daybook.streaming.base import StreamJob
from daybook.streaming.outputs import BatchOutput


class FileLoader(StreamJob):
    """Appends rows from incoming files exactly once, optionally filtered by country.

    Spark's built-in file sink would hide the target's existing rows, so each batch is written as a
    journalled append instead.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        target: Target,
        countries: Sequence[str] | None = None,
    ):
        if countries is not None:
            stream = stream.where(col(DEFAULT_SLICE_COLUMNS.country).isin(*countries))
        super().__init__(stream, folder)
        self._target = target
        self._journal = Journal(self.spark, f"{folder}/checkpoints/journal")

    def result(self) -> DataFrame:
        return self._target.read()

    def _updates(self) -> DataFrame:
        return align_to_schema(self.stream, self._target.schema)

    def _process(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder
    ) -> None:
        self._journal.append_once(f"batch {batch_id}", self._target, batch_df)


class DependentLoader(StreamJob):
    """Streams a run log and loads each day once, after every country has a successful run.

    Each batch writes a snapshot of the successful slices, with at most one row per day and country.
    """

    def __init__(
        self,
        run_log: DataFrame,
        folder: str,
        target: Target,
        source: DataFrame,
        countries: Sequence[str],
        by: SliceColumns = DEFAULT_SLICE_COLUMNS,
    ):
        self._countries = distinct_countries(countries)
        success_filter = (col("run_state") == SUCCESS) & col("country").isin(
            *self._countries
        )
        super().__init__(
            run_log.where(success_filter).select("slice_date", "country"), folder
        )
        self._target = target
        self._source = source
        self._by = by
        self._journal = Journal(self.spark, f"{folder}/checkpoints/journal")
        self._succeeded = BatchOutput(
            self.spark, f"{folder}/succeeded", "slice_date date, country string"
        )

    def result(self) -> DataFrame:
        return self._target.read()

    def _process(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder
    ) -> None:
        previous_df = self._succeeded.latest(before=batch_id)
        current_df = self._succeeded.write(
            previous_df.union(batch_df).distinct(), batch_id
        )
        if new_days := self._ready_days(current_df) - self._ready_days(previous_df):
            is_ready = Slices.of(
                build_date_ranges(new_days), self._countries, self._by
            ).contain_row()
            self._journal.append_once(
                f"batch {batch_id}", self._target, self._source.where(is_ready)
            )

    def _ready_days(self, succeeded_df: DataFrame) -> set[date]:
        daily_counts = succeeded_df.dropna().groupBy("slice_date").count().collect()
        return {
            day
            for day, country_count in daily_counts
            if country_count == len(self._countries)
        }


class ChangeApplier(StreamJob):
    """Applies CDC events, which may arrive out of order, to a current-state table.

    The state store keeps the latest change per key, including deletes, so a late-arriving older
    change cannot overwrite a newer one or restore a deleted record.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        target: Target,
        feed: ChangeFeed = ChangeFeed(),
    ):
        super().__init__(stream, folder)
        self._target = target
        self._feed = feed
        self._unusable_path = f"{folder}/unusable"

    def result(self) -> DataFrame:
        return self._target.read()

    def unusable(self) -> DataFrame:
        """Return the rejected changes with their rejection `reason`."""
        schema = self._feed.unusable(self.stream).schema
        return self.spark.read.schema(schema).parquet(self._unusable_path)

    def _updates(self) -> DataFrame:
        return self._feed.latest(self.stream)

    def _process(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder
    ) -> None:
        merge_latest_changes(self._target, batch_df, self._feed)

    def _writers(self) -> dict[str, DataStreamWriter]:
        reject_writer = self._feed.unusable(self.stream).writeStream.format("parquet")
        return {
            **super()._writers(),
            "unusable": reject_writer.option("path", self._unusable_path),
        }
