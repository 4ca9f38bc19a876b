"""Read from and write to catalog tables.

Plain Parquet tables have no transactions, so each target must have one writer at a time. Overwrites
are written to a staging directory next to the table and then moved into place. Existing data stays
intact until the new data is fully written, and each row is written only once.
"""

import json
import logging
import posixpath
import uuid
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    collect_set,
    count,
    expr,
    lit,
    nullif,
    raise_error,
    replace,
    split,
    struct,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructType

from daybook.functions.names import column, quoted, table_identifier, string_literal
from daybook.functions.predicates import all_of
from daybook.operators.shaping import align_to_schema
from daybook.sources.files import move_contents, read_text, write_text
from daybook.sources.scratch import ScratchFolder, write_with_observation

log = logging.getLogger(__name__)

# Partition values as strings, in partition column order.
Partition = tuple[str | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PENDING_REWRITE = "daybook.pendingRewrite"
_MANIFEST = "_manifest.json"
_NON_DATA_ENTRIES = (_MANIFEST, "_SUCCESS", "_temporary")


class IncompleteRewriteError(ValueError):
    """Raised when reading a table whose rewrite is in progress or was interrupted."""


class StagedWrite(NamedTuple):
    """Metadata for a staged, unpublished write, including the partitions it would replace."""

    path: str
    rows: int
    partitions: list[Partition]
    outdated: list[Partition]


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A table or view named `table` or `schema.table`. One in mid-rewrite is refused."""
    df = spark.table(table_identifier(name))
    if _get_pending_rewrite(spark, table_identifier(name)):
        raise IncompleteRewriteError(
            f"{name} is being rewritten; if that job has stopped, run it again"
        )
    return df


def read_query(
    spark: SparkSession, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a parameterized query, using `:name` for values and `IDENTIFIER(:name)` for tables.

    Parameters are bound, not interpolated. The SQL runs as a subquery, so it cannot be a command.
    """
    subquery = query.strip().rstrip(";")
    return spark.sql(f"SELECT * FROM (\n{subquery}\n)", args=dict(parameters or {}))


class Target:
    """An existing table that this application writes to.

    Every method that reads or writes the table first completes any interrupted rewrite.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self._identifier = table_identifier(name)
        self._own_folders: dict[str, ScratchFolder] = {}
        self.schema = spark.table(self._identifier).schema
        self.partition_columns, self._details = self._describe()
        self._finish_pending_rewrite()

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
    ) -> "Target":
        """Open a table, creating it as Parquet from a DDL string or StructType if it is missing."""
        ddl = schema if isinstance(schema, str) else schema.toDDL()
        statement = (
            f"CREATE TABLE IF NOT EXISTS {table_identifier(name)} ({ddl}) USING parquet"
        )
        if partition_by:
            statement += f" PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        spark.sql(statement)
        return cls(spark, name)

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the table's current rows, optionally applying a partition filter."""
        self._finish_pending_rewrite()
        df = self.spark.table(self._identifier)
        return df if partition_filter is None else df.where(partition_filter)

    def refresh(self) -> None:
        """Invalidate the cached file listing, e.g. after another session writes to the table."""
        self.spark.catalog.refreshTable(self._identifier)

    def require_files(self, operation: str) -> None:
        """Raise ValueError if the table is not file-based, e.g. a JDBC table."""
        if "Location" not in self._details:
            raise ValueError(
                f"{operation} needs a table of files, which {self.name} is not"
            )

    def with_defaults(
        self, df: DataFrame, defaults: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Add missing columns from `defaults`, falling back to the table default and then null."""
        input_columns = set(df.columns)
        missing_columns = {}
        if unknown := sorted(
            input_columns.union(defaults or ()) - set(self.schema.names)
        ):
            raise ValueError(f"{self.name} has no columns {unknown}")
        for field in self.schema:
            if field.name in input_columns:
                continue
            if defaults and field.name in defaults:
                missing_columns[field.name] = lit(defaults[field.name])
            else:
                missing_columns[field.name] = expr(
                    field.metadata.get("CURRENT_DEFAULT", "NULL")
                )
        return df.withColumns(missing_columns)

    def append(self, df: DataFrame) -> int:
        """Append rows, matching columns by name, and return the row count.

        Unpartitioned tables preserve input order. As with all writes to a target, an empty string
        in a partition column fails the write because it would be read back as null.
        """
        self._finish_pending_rewrite()
        row_count = self._insert(df, count("*"), self._identifier)
        self.refresh()
        log.info("appended %d rows to %s", row_count, self.name)
        return row_count

    def rewrite(self, df: DataFrame, partition_filter: Column | None = None) -> int:
        """Overwrite the matching partitions, or the whole table, and return the row count.

        All rows in `df` must belong to those partitions and may come from the table itself.
        Matching partitions that receive no rows are dropped. A failed staging write leaves the
        table unchanged. The file swap is tracked in a table property so it can be resumed.
        """
        staged = self.stage(df, outdated=self.partitions(partition_filter))
        self._note_rewrite(staged, is_cleared=False)
        self._exchange(staged, is_cleared=False)
        self.release(staged)
        log.info("rewrote %d rows of %s", staged.rows, self.name)
        return staged.rows

    def stage(self, df: DataFrame, outdated: Sequence[Partition] = ()) -> StagedWrite:
        """Write to a new staging directory next to the table, in the same format and layout."""
        self.require_files("a rewrite or journalled append")
        parent = posixpath.dirname(self._details["Location"])
        staging_dir = ScratchFolder(self.spark, lasting=True, parent=parent)
        staging_table = table_identifier(f"{self.name}_staged_{uuid.uuid4().hex[:8]}")
        location = string_literal(staging_dir.path)
        self.spark.sql(
            f"CREATE TABLE {staging_table} LIKE {self._identifier} LOCATION {location}"
        )
        try:
            row_count, partitions = self._insert(
                df, self._rows_and_partitions(), staging_table
            )
        except Exception:
            staging_dir.discard()
            raise
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")
        partitions = list(map(tuple, partitions))
        staged = StagedWrite(
            staging_dir.path, row_count, partitions, list({*outdated, *partitions})
        )
        write_text(self.spark, f"{staging_dir.path}/{_MANIFEST}", json.dumps(staged))
        self._own_folders[staging_dir.path] = staging_dir
        return staged

    def staged_at(self, path: str) -> StagedWrite:
        """Load a `StagedWrite` from the manifest that `stage` wrote under `path`."""
        return StagedWrite(*json.loads(read_text(self.spark, f"{path}/{_MANIFEST}")))

    def publish(self, staged: StagedWrite) -> None:
        """Move staged files into the table. Idempotent: a retry moves only the remaining files."""
        self._finish_pending_rewrite()
        self._move_in(staged)

    def release(self, staged: StagedWrite) -> None:
        """Delete the staging directory of a published write, if this instance created it."""
        if staging_dir := self._own_folders.pop(staged.path, None):
            staging_dir.discard()

    def partitions(self, partition_filter: Column | None = None) -> list[Partition]:
        """List the catalog partitions matching an optional filter, without scanning data."""
        self._finish_pending_rewrite()
        if not self.partition_columns:
            if partition_filter is not None:
                raise ValueError(f"{self.name} has no partitions to choose from")
            return []
        segments = split("partition", "/")
        values = []
        for index, name in enumerate(self.partition_columns):
            escaped = substring_index(segments[index], "=", -1)
            decoded = url_decode(replace(escaped, lit("+"), lit("%2B")))
            value = nullif(decoded, lit(_NULL_PARTITION)).cast(
                self.schema[name].dataType
            )
            values.append(value.alias(name))
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self._identifier}").select(
            *values
        )
        if partition_filter is not None:
            partitions_df = partitions_df.where(partition_filter)
        return [
            tuple(part)
            for (part,) in partitions_df.select(self._partition_of_row()).collect()
        ]

    def partitions_holding(self, df: DataFrame) -> Column | None:
        """A condition that covers the partitions of some rows; none if there are no partitions."""
        if not self.partition_columns:
            return None
        partitions = [
            part for (part,) in df.select(self._partition_of_row()).distinct().collect()
        ]
        conditions = []
        for index, name in enumerate(self.partition_columns):
            values = {partition[index] for partition in partitions}
            literals = [
                lit(value).cast(self.schema[name].dataType) for value in values - {None}
            ]
            in_values = column(name).isin(*literals)
            conditions.append(
                in_values | column(name).isNull() if None in values else in_values
            )
        return all_of(conditions)

    def drop_partitions(self, partitions: Sequence[Partition]) -> None:
        """Drop the given partitions and delete their data."""
        self._finish_pending_rewrite()
        self._drop(partitions)

    def _drop(self, partitions: Sequence[Partition]) -> None:
        specs = [self._partition_spec(partition) for partition in partitions]
        if not specs:
            return
        if self._details.get("Type") != "MANAGED":
            # External tables keep a dropped partition's files, which reappear on a later append.
            for spec in specs:
                self._empty(spec)
        self._alter(f"DROP IF EXISTS {', '.join(specs)}")

    def _empty(self, spec: str = "") -> None:
        nulls = [
            "NULL" for name in self.schema.names if name not in self.partition_columns
        ]
        empty_query = f"SELECT {', '.join(nulls)} WHERE false"
        self.spark.sql(f"INSERT OVERWRITE {self._identifier} {spec} {empty_query}")

    def _insert(self, df: DataFrame, metric: Column, table: str) -> Any:
        """Insert into the target or a staging table and return the observed aggregate `metric`."""
        df = align_to_schema(df, self.schema)
        for name in self.partition_columns:
            if self.schema[name].dataType == StringType():
                error = raise_error(
                    f"the partition column {name} cannot hold empty text"
                )
                validation = when(column(name).isin("", _NULL_PARTITION), error)
                df = df.withColumn(name, validation.otherwise(column(name)))
        if self.partition_columns:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *map(column, self.partition_columns))
        return write_with_observation(df, metric, lambda df: df.write.insertInto(table))

    def _rows_and_partitions(self) -> Column:
        """Build an aggregate struct of the row count (`rows`) and the distinct `partitions`."""
        partitions = (
            collect_set(self._partition_of_row()) if self.partition_columns else array()
        )
        return struct(count("*").alias("rows"), partitions.alias("partitions"))

    def _finish_pending_rewrite(self) -> None:
        if pending := _get_pending_rewrite(self.spark, self._identifier):
            log.warning("completing an interrupted rewrite of %s", self.name)
            staged = self.staged_at(pending["path"])
            self._exchange(staged, pending["is_cleared"])
            self.release(staged)

    def _exchange(self, staged: StagedWrite, is_cleared: bool) -> None:
        """Delete old data and move staged files in. Retries skip the delete once moving starts."""
        if not is_cleared:
            if self.partition_columns:
                self._drop(staged.outdated)
            else:
                self._empty()
            self._note_rewrite(staged, is_cleared=True)
        self._move_in(staged)
        self._alter(f"UNSET TBLPROPERTIES ('{_PENDING_REWRITE}')")

    def _note_rewrite(self, staged: StagedWrite, is_cleared: bool) -> None:
        rewrite_state = string_literal(
            json.dumps({"path": staged.path, "is_cleared": is_cleared})
        )
        self._alter(f"SET TBLPROPERTIES ('{_PENDING_REWRITE}' = {rewrite_state})")

    def _move_in(self, staged: StagedWrite) -> None:
        move_contents(
            self.spark, staged.path, self._details["Location"], leave=_NON_DATA_ENTRIES
        )
        # Both commands also clear stale table statistics.
        if specs := " ".join(map(self._partition_spec, staged.partitions)):
            self._alter(f"ADD IF NOT EXISTS {specs}")
        elif "Statistics" in self._details:
            self.spark.sql(
                f"ANALYZE TABLE {self._identifier} COMPUTE STATISTICS NOSCAN"
            )
        self.refresh()

    def _describe(self) -> tuple[list[str], dict[str, str]]:
        """Return the partition columns and table metadata such as `Type` and `Location`."""
        section, partition_columns, details = None, [], {}
        for name, value, _ in self.spark.sql(
            f"DESCRIBE EXTENDED {self._identifier}"
        ).collect():
            if name.startswith("# ") and name != "# col_name":
                section = name
            elif section == "# Partition Information" and name in self.schema.names:
                partition_columns.append(name)
            elif section == "# Detailed Table Information":
                details[name] = value
        return partition_columns, details

    def _partition_of_row(self) -> Column:
        return array(*[column(name).cast("string") for name in self.partition_columns])

    def _partition_spec(self, partition: Partition) -> str:
        assignments = [
            f"{quoted(name)} = {'NULL' if value is None else string_literal(value)}"
            for name, value in zip(self.partition_columns, partition, strict=True)
        ]
        return f"PARTITION ({', '.join(assignments)})"

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._identifier} {clause}")


def _get_pending_rewrite(spark: SparkSession, identifier: str) -> dict[str, Any] | None:
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {identifier}").collect())
    return json.loads(properties.get(_PENDING_REWRITE, "null"))
