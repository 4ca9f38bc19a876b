"""Read and write CSV files with headers, preserving values exactly on a round trip."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, regexp_count, when

from daybook.functions.names import column
from daybook.operators.ordering import add_row_number_by_block, sort_globally
from daybook.operators.shaping import require_columns
from daybook.settings import shuffle_partitions
from daybook.sources.files import require_no_path_overlap

# Validate the header of every file. Quotes within a value are escaped by doubling.
CSV_OPTIONS = {"header": True, "enforceSchema": False, "escape": '"'}

# Spark pads part file numbers to five digits; beyond that, file names no longer sort in row order.
_MAX_SORTED_FILES = 100_000

# A valid line may start or end inside a multiline quoted value.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}(?:"|\z)|[^",]*+)'
_VALID_LINE_PATTERN = rf'\A(?:{_FIELD_PATTERN}|{_QUOTED_CONTENT_PATTERN}(?:"|\z))(?:,{_FIELD_PATTERN})*+\z'


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str] = (), multiline: bool = False
) -> DataFrame:
    """Read all columns, or only `columns`, as strings. Empty fields become null.

    Missing input, missing columns and mismatched headers across files raise errors.

    By default, each non-blank line is one record, so a stray quote cannot corrupt other lines and
    large files are splittable. With `multiline`, quoted values may contain line breaks and each
    file is read by a single task. Files with a stray or unclosed quote are then rejected, because
    subsequent records would be parsed as part of the quoted value.
    """
    df = spark.read.options(**CSV_OPTIONS).csv(path, multiLine=multiline)
    require_columns(df, columns)
    if multiline:
        _require_matching_quotes(spark, path)
    return df.select(*map(column, columns)) if columns else df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files recursively as `file_name` and `raw_line` rows. Both CR and LF end a line."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.select("_metadata.file_path", "value").toDF("file_name", "raw_line")


def read_csv_with_row_numbers(
    spark: SparkSession, path: str, output_column: str = "row_no"
) -> DataFrame:
    """Read `write_csv` output and add 1-based row numbers, ordering files by name."""
    df = spark.read.options(**CSV_OPTIONS).csv(path, multiLine=True)
    return add_row_number_by_block(df, col("_metadata.file_path"), output_column)


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    single_file: bool = False,
    columns: Sequence[str] = (),
) -> None:
    """Write a directory of CSV files, overwriting existing output.

    With `order_by`, rows are globally sorted when the files are read in name order, even if the
    sort keys are not among the output `columns`. `single_file` writes the result through a single
    task, so use it only for small results.
    """
    require_no_path_overlap(df, path)
    if single_file:
        df = df.repartition(1)
        if order_by:
            df = df.sortWithinPartitions(*order_by)
    elif order_by:
        df = sort_globally(df, order_by)
        if shuffle_partitions(df.sparkSession) > _MAX_SORTED_FILES:
            df = df.coalesce(_MAX_SORTED_FILES)
    if columns:
        df = df.select(*map(column, columns))
    df.write.options(**CSV_OPTIONS, timeZone="UTC").csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )


def _require_matching_quotes(spark: SparkSession, path: str) -> None:
    line = col("value")
    has_unclosed_quote = F.sum(regexp_count(line, lit('"'))) % 2 == 1
    malformed_file_df = (
        spark.read.text(path)
        .where(line.contains('"'))
        .groupBy("_metadata.file_path")
        .agg(
            (has_unclosed_quote | ~bool_and(line.rlike(_VALID_LINE_PATTERN))).alias(
                "is_faulty"
            )
        )
        .agg(F.min(when(col("is_faulty"), col("file_path"))))
    )
    if file_path := malformed_file_df.first()[0]:
        raise ValueError(f"{file_path} has a stray or unclosed quote")
