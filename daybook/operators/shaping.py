"""Row filtering, schema alignment and column preparation for shuffles."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, sha2, when
from pyspark.sql.types import StringType, StructType

from daybook.functions.names import column
from daybook.functions.predicates import build_predicate

_DIGEST_LENGTH = 64


def filter_rows(
    df: DataFrame,
    filters: Mapping[str, Any] | None = None,
    condition: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Return rows matching both a filter mapping and a SQL condition. Either may be empty.

    The condition is evaluated separately, so an `OR` in it cannot bypass the filters. Its `:name`
    parameters are bound rather than interpolated.
    """
    if condition and condition.strip():
        escaped_condition = condition.replace("{", "{{").replace("}", "}}")
        query = f"SELECT * FROM {{rows}} WHERE (\n{escaped_condition}\n)"
        df = df.sparkSession.sql(query, args=dict(parameters or {}), rows=df)
    return df.where(build_predicate(df.schema, filters)) if filters else df


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ValueError if any of the given columns is missing."""
    actual_columns = df.columns
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise ValueError(f"missing columns {missing_columns}; found {actual_columns}")


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns by name to match a schema, dropping any extra columns."""
    require_columns(df, schema.names)
    return df.select(
        *[column(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )


def hash_long_strings(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace long strings in comparison-only columns with their SHA-256 to reduce shuffle size.

    Unhashed values are shorter than a digest, so they cannot collide with one.
    """
    string_cols = {
        name: column(name)
        for name in columns
        if df.schema[name].dataType == StringType()
    }
    return df.withColumns(
        {
            name: when(octet_length(col) < _DIGEST_LENGTH, col).otherwise(
                sha2(col, 256)
            )
            for name, col in string_cols.items()
        }
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
