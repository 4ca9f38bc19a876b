"""Shared streaming utilities: file sources, checkpointing and `availableNow` runs."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff
from pyspark.sql.streaming import DataStreamWriter

from daybook.functions.times import utc_date
from daybook.settings import session_setting
from daybook.sources.csv import CSV_OPTIONS
from daybook.sources.files import list_subfolders_with_marker
from daybook.sources.scratch import ScratchFolder

MAX_DAYS_LATE = 8

# Use RocksDB because per-id state outgrows the executor heap used by the default state store.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_file_stream(
    spark: SparkSession,
    input_path: str,
    schema: str,
    file_format: str = "parquet",
    multiline: bool = False,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read the files under `input_path` recursively as a stream. Files must appear atomically.

    By default a micro-batch includes all new files, so a delivery moved in as one directory is
    never split across batches. Jobs that need complete days rely on this; others can set
    `batch_bytes` to split a backlog into several batches. `multiline` allows line breaks in CSV
    values but limits parallelism to one task per file.
    """
    # By default, Spark silently skips files more than a week older than the newest one.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS, multiLine=multiline, mode="FAILFAST")
    return reader.format(file_format).load(input_path)


def is_on_time(max_days_late: int) -> Column:
    """Return whether `file_date` is at most `max_days_late` days after the UTC date of `second`.

    A watermark would make lateness depend on batch boundaries, and a single erroneous future
    timestamp would mark all subsequent rows as late.
    """
    return datediff("file_date", utc_date(col("second"))) <= max_days_late


class StreamJob(ABC):
    """Base class for streaming jobs that store checkpoints and output in one shared `folder`.

    Processing is exactly-once: an interrupted run resumes without losing or duplicating rows.
    """

    # In "complete" mode, each batch contains the full aggregate instead of only the updated rows.
    _output_mode = "update"

    def __init__(self, stream: DataFrame, folder: str):
        # Legacy bucketed batches contain only changed keys and would be misread as full snapshots.
        if list_subfolders_with_marker(
            stream.sparkSession, f"{folder}/*", "key_buckets=*"
        ):
            raise ValueError(
                f"{folder} has the former bucketed layout; start in a new folder"
            )
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder

    def run(self) -> None:
        """Process all files that have arrived since the last run, then stop."""
        provider = (
            self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) or _ROCKSDB_PROVIDER
        )
        for name, writer in self._writers().items():
            with session_setting(self.spark, _STATE_STORE_PROVIDER_KEY, provider):
                query = (
                    writer.option(
                        "checkpointLocation", f"{self.folder}/checkpoints/{name}"
                    )
                    .trigger(availableNow=True)
                    .start()
                )
            try:
                query.awaitTermination()
            finally:
                query.stop()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the persisted output of all runs so far."""

    @abstractmethod
    def _process(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder
    ) -> None:
        """Process one micro-batch. Must be idempotent, as a restart may replay the last batch."""

    def _updates(self) -> DataFrame:
        """Return the stream passed to `_process`: input rows or updated aggregates."""
        return self.stream

    def _writers(self) -> dict[str, DataStreamWriter]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with ScratchFolder(self.spark) as scratch:
                self._process(batch_df, batch_id, scratch)

        writer = self._updates().writeStream.outputMode(self._output_mode)
        return {"main": writer.foreachBatch(process_batch)}
