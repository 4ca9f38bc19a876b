"""Passenger cohort reports: registration counts, activity and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.functions.times import utc_date
from daybook.operators.sketches import estimate_rolling_distinct_counts
from daybook.queries import sql_parts as sql
from daybook.queries.standing import RIDE_DAYS, RIDES_AS_OF
from daybook.rides import cohorts
from daybook.rides.bookings import PASSENGER_KEY, get_passenger_events
from daybook.sources.datasets import read_dataset


def new_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations in the last 90 days by country."""
    return cohorts.count_new_passengers(
        read_dataset(spark, data_dir, "passengers"), RIDES_AS_OF
    )


NEW_PASSENGER_COUNTS_SQL = f"""
    SELECT coalesce(country_code, 'OTHER') AS country_code, count(*) AS "Total_newBooking"
    FROM passengers WHERE {sql.IS_NEW_PASSENGER} GROUP BY 1"""


def new_passengers_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the new-passenger report with point-in-time counts for each past day."""
    passengers_df = read_dataset(spark, data_dir, "passengers")
    return cohorts.count_new_passengers_daily(passengers_df, RIDE_DAYS)


NEW_PASSENGERS_BACKFILL_SQL = f"""
    SELECT as_of, coalesce(country_code, 'OTHER') AS country_code, count(*) AS "Total_newBooking"
    FROM {sql.days("2021-01-01", "2021-07-15", "as_of")}
    JOIN (SELECT *, {sql.parse_date_prefix("date_registered")} AS registered FROM passengers)
        ON file_date <= as_of AND as_of - registered < 90
    GROUP BY 1, 2"""


def new_passenger_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bookings made by new passengers, grouped by home country."""
    passengers_df = read_dataset(spark, data_dir, "passengers")
    bookings_df = read_dataset(spark, data_dir, "bookings")
    return cohorts.new_passenger_activity(passengers_df, bookings_df, RIDES_AS_OF)


NEW_PASSENGER_BOOKINGS_SQL = f"""
    SELECT coalesce(country_code, 'OTHER') AS country_code, count(*) AS new_passengers,
        count(*) FILTER (booked > 0) AS booking_passengers,
        CAST(coalesce(sum(booked), 0) AS BIGINT) AS total_bookings
    FROM {sql.CURRENT_PASSENGERS}
    LEFT JOIN (SELECT id_passenger, count(DISTINCT id) AS booked FROM bookings GROUP BY 1)
        USING (id_passenger)
    WHERE {sql.IS_NEW_PASSENGER} GROUP BY 1"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each monthly registration cohort that books in each month."""
    return cohorts.monthly_retention(
        read_dataset(spark, data_dir, "passengers"),
        read_dataset(spark, data_dir, "bookings"),
    )


COHORT_RETENTION_SQL = f"""
    WITH members AS (
        SELECT id AS id_passenger,
            CAST(date_trunc('month', min({sql.parse_date_prefix("date_registered")})) AS DATE)
                AS cohort_month
        FROM passengers WHERE id IS NOT NULL GROUP BY 1
    )
    SELECT cohort_month, CAST(date_diff('month', cohort_month, made) AS INTEGER) AS months_since,
        cohort_size, count(DISTINCT id_passenger) AS active_passengers,
        active_passengers / cohort_size AS retention
    FROM (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM members)
    JOIN {sql.VALID_BOOKINGS} USING (id_passenger)
    WHERE made >= cohort_month GROUP BY 1, 2, 3"""


def approx_active_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct passengers who booked in the 90-day window ending on each day."""
    events_df = get_passenger_events(read_dataset(spark, data_dir, "bookings"))
    activity_df = events_df.select(PASSENGER_KEY, utc_date(col("second")).alias("day"))
    estimates_df = estimate_rolling_distinct_counts(
        activity_df, PASSENGER_KEY, "day", RIDE_DAYS, lookback_days=90
    )
    return estimates_df.withColumnRenamed("estimate", "active_estimate")
