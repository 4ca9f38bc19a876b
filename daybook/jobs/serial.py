"""Inserts with an auto-increment key and NOT NULL constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from daybook.functions.predicates import any_of
from daybook.operators.duplicates import duplicate_keys
from daybook.operators.ordering import add_global_row_number
from daybook.sources.tables import Target


class ConstraintViolation(ValueError):
    """Raised when an insert would violate a constraint. No rows are written."""


def insert_with_serial(
    target: Target,
    df: DataFrame,
    key: str = "id",
    required: Sequence[str] = (),
    defaults: Mapping[str, Any] | None = None,
) -> int:
    """Insert rows, filling omitted columns with defaults, and return the number inserted.

    If the key column is absent, rows are sorted by all columns and assigned sequential keys after
    the current maximum. Explicit keys must be unique and not already exist in the target.
    """
    has_key_column = key in df.columns
    required = (
        [*required, key]
        if has_key_column
        else [name for name in required if name != key]
    )
    if (
        not target.with_defaults(df, defaults)
        .where(any_of(map(isnull, required)))
        .isEmpty()
    ):
        raise ConstraintViolation(
            f"{', '.join(required)} of {target.name} cannot be null"
        )

    existing_keys_df = target.read().select(key)
    if not has_key_column:
        max_key = existing_keys_df.agg(F.max(key)).first()[0]
        df = add_global_row_number(df, df.columns, key, first=(max_key or 0) + 1)
    elif duplicate := duplicate_keys(
        existing_keys_df.union(df.select(key)), [key]
    ).first():
        raise ConstraintViolation(f"{key} {duplicate[key]} of {target.name} is taken")
    return target.append(target.with_defaults(df, defaults))
