"""Table profiling queries: column statistics, data skew and arrival lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daybook.jobs.reloads import ROLLING_DAYS
from daybook.operators import profiles, sketches
from daybook.operators.shaping import union_all
from daybook.queries.sandbox import Sandbox
from daybook.queries.standing import STAGING_TABLE, TARGET_TABLE, TARGET_COLUMNS
from daybook.rides.bookings import PASSENGER_KEY
from daybook.sources.datasets import read_dataset
from daybook.sources.statistics import read_statistics, refresh_statistics


def table_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the target's catalog statistics and return the stored values."""
    target = Sandbox(spark, data_dir).copy(TARGET_TABLE)
    refresh_statistics(spark, target.name)
    return read_statistics(spark, target.name)


TABLE_STATISTICS_SQL = """
    SELECT 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count,
        min(id)::VARCHAR AS min_value, max(id)::VARCHAR AS max_value, NULL::BIGINT AS max_length
    FROM huge_table_parallel
    UNION ALL SELECT 'amount', count(*), count(*) - count(amount),
        min(amount)::VARCHAR, max(amount)::VARCHAR, NULL FROM huge_table_parallel
    UNION ALL SELECT 'created_at', count(*), count(*) - count(created_at),
        min(created_at)::VARCHAR, max(created_at)::VARCHAR, NULL FROM huge_table_parallel
    UNION ALL SELECT 'payload', count(*), count(*) - count(payload),
        NULL, NULL, max(length(payload)) FROM huge_table_parallel
    UNION ALL SELECT 'country', count(*), count(*) - count(country),
        NULL, NULL, max(length(country)) FROM huge_table_parallel"""


def common_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common values of each target column."""
    return profiles.most_common_values(
        read_dataset(spark, data_dir, TARGET_TABLE), limit=10
    )


COMMON_VALUES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
        CAST(row_number() OVER (ORDER BY count(*) DESC, value_text) AS INTEGER) AS place,
        value_text, count(*) AS row_count,
        count(*) / (SELECT count(*) FROM huge_table_parallel) AS share
    FROM (SELECT {name}::VARCHAR AS value_text FROM huge_table_parallel WHERE {name} IS NOT NULL)
    GROUP BY value_text QUALIFY place <= 10""" for name in TARGET_COLUMNS)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile staging arrival lag per country and count the rows the rolling reload misses."""
    staging_df = read_dataset(spark, data_dir, STAGING_TABLE)
    return profiles.profile_arrival_lag(
        staging_df, "country", "created_at", "arrived_at", ROLLING_DAYS - 1
    )


LATE_ARRIVAL_PROFILE_SQL = """
    SELECT country, count(*) AS row_count, count(*) FILTER (delay >= 1) AS late_rows,
        count(*) FILTER (delay > 8) AS missed_rows,
        list_sort(list(delay))[(count(*) * 95 + 99) // 100] AS p95_lag_days,
        max(delay) AS max_lag_days
    FROM (
        SELECT country, CAST(greatest(arrived_at::DATE - created_at, 0) AS INTEGER) AS delay
        FROM huge_table WHERE created_at IS NOT NULL AND arrived_at IS NOT NULL)
    GROUP BY country"""


def adaptive_shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan shards per country, splitting those that hold more than 1% of the staging rows."""
    return profiles.plan_shards(
        read_dataset(spark, data_dir, STAGING_TABLE), "country", "id"
    )


ADAPTIVE_SHARD_PLAN_SQL = """
    WITH RECURSIVE budget AS (SELECT ceil(count(*) / 100) FROM huge_table), shards AS (
        SELECT country, 1 AS modulus, 0 AS remainder, count(*) AS row_count
        FROM huge_table GROUP BY country
        UNION ALL
        SELECT shards.country, 2 * modulus,
            CAST(coalesce(id, 0) & (2 * modulus - 1) AS INTEGER), count(*)
        FROM shards JOIN huge_table ON shards.country IS NOT DISTINCT FROM huge_table.country
        WHERE row_count > (FROM budget) AND modulus < 1024
            AND coalesce(id, 0) & (modulus - 1) = remainder
        GROUP BY ALL
    )
    FROM shards WHERE row_count <= (FROM budget) OR modulus = 1024"""


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each column in the two target tables."""
    return union_all(
        sketches.estimate_distinct_counts(
            read_dataset(spark, data_dir, table_name)
        ).select(lit(table_name).alias("table_name"), "*")
        for table_name in (TARGET_TABLE, "session_tgt")
    )


def approx_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate deciles of `amount` for each country."""
    return sketches.estimate_quantile_bounds(
        read_dataset(spark, data_dir, TARGET_TABLE), "country", "amount"
    )


def approx_hot_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passengers who each account for more than 0.2% of all bookings."""
    return sketches.find_frequent_keys(
        read_dataset(spark, data_dir, "bookings"), PASSENGER_KEY, share=0.002
    )
