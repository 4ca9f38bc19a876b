"""Strict parsing of individual CSV lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'


def split_line(line: Column, field_count: int) -> Column:
    """Split a CSV line into an array of exactly `field_count` well-formed fields, or return null.

    A field must either contain no commas or quotes, or be fully quoted with inner quotes doubled.
    `from_csv` is unsuitable because it silently repairs unescaped quotes.
    """
    is_well_formed = line.rlike(
        r"\A" + ",".join([_FIELD_PATTERN] * field_count) + r"\z"
    )
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"{_FIELD_PATTERN},"))
    fields = when(line.contains('"'), transform(raw_fields, _unquote))
    return when(is_well_formed, fields.otherwise(split(line, ",")))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
