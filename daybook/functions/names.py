"""SQL quoting for identifiers and string literals taken from a schema or configuration."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name; dots do not access struct fields."""
    return col(quoted(name))


def table_identifier(name: str) -> str:
    """`table` or `schema.table` as SQL text, perhaps after `catalog:`. Other forms are refused."""
    *catalog, table_name = name.split(":", 1) if isinstance(name, str) else [""]
    parts = table_name.split(".")
    if len(parts) > 2 or not all([*catalog, *parts]):
        raise ValueError(f"expected 'table' or 'schema.table', got {name!r}")
    return ".".join(quoted(part) for part in [*catalog, *parts])


def string_literal(text: str) -> str:
    """Escape text as a SQL string literal, for table commands that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
