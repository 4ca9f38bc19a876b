"""Parse, validate and deduplicate raw bookings, whose fields all arrive as strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    trim,
    when,
)

from daybook.functions.csv_fields import split_line
from daybook.functions.times import parse_instant, parse_second
from daybook.operators.skew import salted_lookup_join

BOOKING_FIELDS = ("id", "id_passenger", "date_created", "date_close")
PASSENGER_KEY = "id_passenger"


def parse_booking_timestamps(bookings: DataFrame) -> DataFrame:
    """Add creation and close timestamps (null if unparseable), keeping the string columns."""
    return bookings.withColumns(
        {
            "ts_date_created": parse_instant("date_created"),
            "ts_date_close": parse_instant("date_close"),
        }
    )


def with_epoch_second(bookings: DataFrame) -> DataFrame:
    """Add `second`, the creation time in whole epoch seconds (null if unparseable)."""
    return bookings.withColumn("second", parse_second("date_created"))


def get_passenger_events(bookings: DataFrame) -> DataFrame:
    """Filter to bookings with a non-null passenger ID and add the `second` column."""
    return with_epoch_second(bookings.where(col(PASSENGER_KEY).isNotNull()))


def parse_booking_lines(lines: DataFrame) -> DataFrame:
    """Split each `raw_line` into the booking fields, dropping blank lines and headers.

    `status` is `ok` or `malformed`. Only malformed lines keep their raw text.
    """
    line = col("raw_line")
    is_valid = col("_fields").isNotNull()
    fields = [
        nullif(get("_fields", index), lit("")).alias(name)
        for index, name in enumerate(BOOKING_FIELDS)
    ]
    return (
        lines.where((trim(line) != "") & (line != ",".join(BOOKING_FIELDS)))
        .withColumn("_fields", split_line(line, len(BOOKING_FIELDS)))
        .select(
            *lines.drop("raw_line").columns,
            when(is_valid, "ok").otherwise("malformed").alias("status"),
            *fields,
            when(~is_valid, line).alias("raw_line"),
        )
    )


def validate_bookings(bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """Add `verdict`: the first failed validation rule, or `valid`. A null close time is allowed."""
    passenger_lookup = passengers.select(
        col("id").alias(PASSENGER_KEY), lit(True).alias("_known")
    ).distinct()
    validation_status = (
        when(coalesce("id", lit("")) == "", "missing_id")
        .when(coalesce(PASSENGER_KEY, lit("")) == "", "missing_passenger")
        .when(isnull("_known"), "unknown_passenger")
        .when(isnull("ts_date_created"), "bad_created")
        .when(isnotnull("date_close") & isnull("ts_date_close"), "bad_close")
        .when(col("ts_date_close") < col("ts_date_created"), "closed_before_created")
        .otherwise("valid")
    )
    joined_df = parse_booking_timestamps(
        salted_lookup_join(bookings, passenger_lookup, [PASSENGER_KEY])
    )
    return joined_df.select(*bookings.columns, validation_status.alias("verdict"))


def get_latest_bookings(bookings: DataFrame) -> DataFrame:
    """Deduplicate bookings by ID, keeping the latest version and adding `delivery_count`.

    Ties on `file_date` use the greatest string values, so a non-null close time is preferred.
    """
    latest_record = F.max(
        struct("file_date", "date_close", "date_created", PASSENGER_KEY)
    )
    fields = [PASSENGER_KEY, "date_created", "date_close", "file_date"]
    return (
        bookings.where(col("id").isNotNull())
        .groupBy("id")
        .agg(
            *[latest_record[name].alias(name) for name in fields],
            count("*").alias("delivery_count"),
        )
    )
