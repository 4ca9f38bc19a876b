"""An isolated schema and directory where jobs can write without modifying the data directory."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.names import string_literal
from daybook.sources.datasets import SCHEMAS, read_dataset
from daybook.sources.scratch import ScratchFolder
from daybook.sources.tables import Target


class Sandbox:
    """An isolated workspace on shared cluster storage, retained so results can be read later."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._folder = ScratchFolder(spark, lasting=True).path
        self.schema = f"sandbox_{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        """Return a path under the sandbox directory."""
        return f"{self._folder}/{name}"

    def table_name(self, name: str) -> str:
        """Return a schema-qualified table name, creating the sandbox schema if needed."""
        location = string_literal(self.path("tables"))
        self._spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION {location}"
        )
        return f"{self.schema}.{name}"

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset from the data directory."""
        return read_dataset(self._spark, self._data_dir, dataset)

    def view(self, dataset: str) -> str:
        """Register a dataset as a temporary view and return the view name."""
        view_name = f"{self.schema}_{dataset}"
        self.read(dataset).createOrReplaceTempView(view_name)
        return view_name

    def create(
        self, name: str, schema_ddl: str, partition_by: Sequence[str] = ()
    ) -> Target:
        """Create an empty table in the sandbox."""
        return Target.create(
            self._spark, self.table_name(name), schema_ddl, partition_by
        )

    def copy(
        self,
        dataset: str,
        schema_ddl: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> Target:
        """Create a writable copy of a dataset, using its schema unless `schema_ddl` is given."""
        target = self.create(dataset, schema_ddl or SCHEMAS[dataset], partition_by)
        target.append(target.with_defaults(self.read(dataset)))
        return target
