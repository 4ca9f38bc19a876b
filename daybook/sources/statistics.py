"""Table and column statistics stored in the catalog for Spark's optimizer."""

import re

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.names import quoted, table_identifier
from daybook.sources.literals import create_literal_df
from daybook.sources.tables import read_table

_SCHEMA = (
    "column_name string, row_count bigint, null_count bigint, min_value string, max_value string,"
    " max_length bigint"
)


def refresh_statistics(spark: SparkSession, table: str) -> None:
    """Recompute statistics for all columns in one scan. Raise if the table does not exist."""
    spark.sql(
        f"ANALYZE TABLE {table_identifier(table)} COMPUTE STATISTICS FOR ALL COLUMNS"
    )


def read_statistics(spark: SparkSession, table: str) -> DataFrame:
    """Return catalog statistics, one row per column. Strings have a max length, not min/max."""

    def describe(column_name: str = "") -> dict[str, str]:
        rows = spark.sql(
            f"DESCRIBE EXTENDED {table_identifier(table)} {column_name}"
        ).collect()
        return {row[0]: row[1] for row in rows if row[1] != "NULL"}

    row_count_match = re.search(r"(\d+) rows", describe().get("Statistics", ""))
    if not row_count_match:
        raise ValueError(f"{table} has no statistics; refresh them first")
    row_count = int(row_count_match[1])

    stats_rows = []
    for field in read_table(spark, table).schema:
        column_stats = describe(quoted(field.name))
        null_count = int(column_stats["num_nulls"])
        has_string_values = (
            field.dataType.typeName() == "string" and null_count < row_count
        )
        max_length = int(column_stats["max_col_len"]) if has_string_values else None
        stats_rows.append(
            (
                field.name,
                row_count,
                null_count,
                column_stats.get("min"),
                column_stats.get("max"),
                max_length,
            )
        )
    return create_literal_df(spark, stats_rows, _SCHEMA)
