"""Materialize intermediate results in shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from daybook.settings import CHECKPOINT_DIR
from daybook.sources.files import locate


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and store it in the checkpoint directory until the application exits."""
    return ScratchFolder(df.sparkSession).store(df)


def write_with_observation(
    df: DataFrame, aggregate: Column, write_fn: Callable[[DataFrame], None]
) -> Any:
    """Write a DataFrame and return an aggregate metric observed during the write."""
    observation = Observation()
    write_fn(df.observe(observation, aggregate.alias("figure")))
    return observation.get["figure"]


class ScratchFolder:
    """A uniquely named scratch directory under `parent` (by default, the checkpoint directory).

    It is deleted when its `with` block exits or, unless `lasting` is set, on application exit.
    """

    def __init__(
        self, spark: SparkSession, lasting: bool = False, parent: str | None = None
    ):
        self._spark = spark
        self._path = f"{(parent or get_checkpoint_dir(spark)).rstrip('/')}/daybook-{uuid.uuid4().hex}"
        self._file_system, self._location = locate(spark, self._path)
        self._tables = 0
        if not lasting:
            self._file_system.mkdirs(self._location)
            self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *error) -> None:
        self.discard()

    @property
    def path(self) -> str:
        return self._path

    def store(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame as Parquet and read it back.

        Parquet is several times faster to read than a checkpoint and gives Spark an accurate size
        for join planning, whereas a checkpoint inherits an estimate that multiplies with each join.
        """
        path = self._new_path()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def store_and_measure(
        self, df: DataFrame, aggregate: Column
    ) -> tuple[DataFrame, Any]:
        """Like `store`, but also return an aggregate metric observed during the write."""
        path = self._new_path()
        metric = write_with_observation(
            df, aggregate, lambda observed_df: observed_df.write.parquet(path)
        )
        return self._spark.read.schema(df.schema).parquet(path), metric

    def discard(self) -> None:
        """Delete the scratch directory and its contents."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def _new_path(self) -> str:
        self._tables += 1
        return f"{self._path}/{self._tables}"
