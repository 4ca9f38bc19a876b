"""Incremental data quality checks that avoid rescanning the full table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from daybook.plans.slices import DEFAULT_SLICE_COLUMNS
from daybook.rides.bookings import with_epoch_second
from daybook.sources.datasets import SCHEMAS
from daybook.sources.scratch import ScratchFolder
from daybook.streaming.base import StreamJob
from daybook.streaming.outputs import BatchOutput


class SliceAggregator(StreamJob):
    """Maintains running totals of staging rows per day and country. Late rows are never dropped."""

    _output_mode = "complete"

    def __init__(self, stream: DataFrame, folder: str):
        super().__init__(stream, folder)
        schema = self._updates().schema.toNullable().toDDL()
        self._totals = BatchOutput(self.spark, f"{folder}/totals", schema)

    def result(self) -> DataFrame:
        return self._totals.latest()

    def _updates(self) -> DataFrame:
        return self.stream.groupBy(*DEFAULT_SLICE_COLUMNS).agg(
            count("*").alias("row_count"),
            coalesce(F.sum("amount"), lit(0)).alias("amount_total"),
            F.max("arrived_at").alias("last_arrived_at"),
        )

    def _process(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder
    ) -> None:
        self._totals.write(batch_df, batch_id)


class DuplicateKeyMonitor(StreamJob):
    """Reports duplicate keys with the dates of their first and second occurrences.

    Rows with a null date are ignored, and dates may arrive out of order. The state store tracks
    every key, but each batch writes only the duplicate keys it updated.
    """

    def __init__(self, stream: DataFrame, folder: str, key: str, day: str):
        super().__init__(
            stream.select(key, col(day).alias("day")).dropna(subset="day"), folder
        )
        self._key = key
        schema = (
            f"{stream.select(key).schema.toNullable().toDDL()},"
            " first_seen date, duplicated_on date, duplicate_count bigint"
        )
        self._repeats = BatchOutput(self.spark, f"{folder}/repeats", schema)

    def result(self) -> DataFrame:
        # A key's dates only decrease and its count only increases, so min/max give current values.
        return (
            self._repeats.all()
            .groupBy(self._key)
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.min("duplicated_on").alias("duplicated_on"),
                F.max("duplicate_count").alias("duplicate_count"),
            )
        )

    def _updates(self) -> DataFrame:
        # Tag each row with a UUID. The earliest date has one row if its min and max tags match.
        min_tag = F.min(struct("day", "_tag"))["_tag"]
        max_tag = F.max(struct(-unix_date("day"), "_tag"))["_tag"]
        second_day = get(sort_array(collect_set("day")), 1)
        duplicated_on = when(min_tag == max_tag, second_day).otherwise(F.min("day"))
        return (
            self.stream.withColumns(
                {"day": col("day").cast("date"), "_tag": expr("uuid()")}
            )
            .groupBy(self._key)
            .agg(
                F.min("day").alias("first_seen"),
                duplicated_on.alias("duplicated_on"),
                count("*").alias("duplicate_count"),
            )
            .where(col("duplicate_count") > 1)
        )

    def _process(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder
    ) -> None:
        self._repeats.write(batch_df, batch_id)


class DeliveryQualityGate(StreamJob):
    """Publishes or quarantines each daily booking delivery as a whole.

    A delivery fails if the ratio of unparseable timestamps or of duplicate ids to its row count
    exceeds `tolerance`. Each day must arrive in a single batch.
    """

    def __init__(self, stream: DataFrame, folder: str, tolerance: float = 0.1):
        super().__init__(stream, folder)
        self._tolerance = tolerance
        self._bookings = BatchOutput(
            self.spark,
            f"{folder}/bookings",
            f"{SCHEMAS['bookings']}, status string",
            ["status"],
        )
        self._verdicts = BatchOutput(
            self.spark,
            f"{folder}/verdicts",
            "file_date date, row_count bigint, unreadable_rows bigint, duplicate_keys bigint,"
            " status string",
        )

    def result(self) -> DataFrame:
        """Return the quality metrics, status and published row count for each day."""
        counts_df = (
            self.published()
            .groupBy("file_date")
            .agg(count("*").alias("published_rows"))
        )
        return self._verdicts.all().join(counts_df, "file_date", "left").fillna(0)

    def published(self) -> DataFrame:
        return self._bookings.all().where(col("status") == "published").drop("status")

    def quarantined(self) -> DataFrame:
        return self._bookings.all().where(col("status") == "quarantined").drop("status")

    def _process(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder
    ) -> None:
        error_rate = greatest("unreadable_rows", "duplicate_keys") / col("row_count")
        status = when(error_rate > self._tolerance, "quarantined").otherwise(
            "published"
        )
        results_df = self._verdicts.write(
            with_epoch_second(batch_df)
            .groupBy("file_date", "id")
            .agg(count("*").alias("rows"), count("second").alias("readable"))
            .groupBy("file_date")
            .agg(
                F.sum("rows").alias("row_count"),
                F.sum(col("rows") - col("readable")).alias("unreadable_rows"),
                count_if(col("rows") > 1).alias("duplicate_keys"),
            )
            .withColumn("status", status),
            batch_id,
        )
        # Safe to collect: there is only one result row per day in the batch.
        failed_days = [
            row.file_date for row in results_df.collect() if row.status == "quarantined"
        ]
        row_status = when(col("file_date").isin(failed_days), "quarantined").otherwise(
            "published"
        )
        self._bookings.write(batch_df.withColumn("status", row_status), batch_id)
