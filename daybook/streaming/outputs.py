"""Parquet outputs with one subdirectory per micro-batch.

Each batch depends only on the output of earlier batches and writes only to its own directory.
Replaying it after a restart is therefore idempotent, which makes the streaming jobs exactly-once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.operators.shaping import align_to_schema
from daybook.sources.files import list_subfolders_with_marker, touch
from daybook.sources.literals import create_literal_df

_BATCH = "batch_id"
_COMPLETE = "_COMPLETE"


class BatchOutput:
    """A Parquet dataset partitioned by batch id. Partially written batches are ignored."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = list(partition_by)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write and commit one batch, and return a DataFrame backed by the written files."""
        batch_path = self._folder(batch_id)
        writer = align_to_schema(df, StructType.fromDDL(self._schema)).write
        writer.option("partitionOverwriteMode", "static").parquet(
            batch_path, mode="overwrite", partitionBy=self._partition_by
        )
        touch(self._spark, f"{batch_path}/{_COMPLETE}")
        return self.read_batches([batch_id]).drop(_BATCH)

    def all(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, optionally limited to ids below `before`."""
        return self.read_batches(self.batch_ids(before)).drop(_BATCH)

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed batch, optionally limited to ids below `before`."""
        return self.read_batches(self.batch_ids(before)[-1:]).drop(_BATCH)

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the sorted ids of committed batches, optionally only those below `before`."""
        dir_names = list_subfolders_with_marker(self._spark, self._path, _COMPLETE)
        ids = sorted(int(name.removeprefix(f"{_BATCH}=")) for name in dir_names)
        return [batch_id for batch_id in ids if before is None or batch_id < before]

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch_id` column."""
        schema = f"{self._schema}, {_BATCH} bigint"
        if not batch_ids:
            return create_literal_df(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(*map(self._folder, batch_ids))

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/{_BATCH}={batch_id}"
