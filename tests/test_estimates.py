"""Check that sketches and samples match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, date_add, lit, when

from daybook.operators import sketches
from daybook.operators.sampling import sample_per_key
from daybook.plans.dates import DateRange
from daybook.queries import cohorts, loads, profiles
from daybook.queries import sql_parts as sql
from tests.helpers import to_multiset, connect_duckdb, collect_multiset


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(data_dir):
    connection = connect_duckdb(data_dir)
    return lambda query: connection.sql(query).fetchall()


def assert_estimate_close(estimate, expected):
    assert abs(estimate - expected) <= max(0.05 * expected, 2)
    assert (estimate == 0) == (expected == 0)


def test_estimates_distinct_counts_per_column(spark, data_dir, exact):
    estimates = profiles.approx_column_distincts(spark, data_dir).collect()
    assert len(estimates) == 10
    for table, column, non_null_rows, estimate in estimates:
        [(value_count, distinct_count)] = exact(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        assert estimate <= non_null_rows == value_count
        assert_estimate_close(estimate, distinct_count)


def test_estimates_amount_deciles(spark, data_dir, exact):
    query = "SELECT country, list(amount ORDER BY amount) FROM huge_table_parallel"
    amounts_by_country = dict(exact(f"{query} WHERE amount IS NOT NULL GROUP BY 1"))
    bounds_by_country = defaultdict(list)
    for row in (
        profiles.approx_amount_histogram(spark, data_dir).orderBy("bound_no").collect()
    ):
        assert row.value_count == len(amounts_by_country[row.country])
        bounds_by_country[row.country].append(row.bound_value)
    assert bounds_by_country.keys() == amounts_by_country.keys()
    for country, bounds in bounds_by_country.items():
        amounts = amounts_by_country[country]
        assert (
            len(bounds) == 11
            and bounds == sorted(bounds)
            and set(bounds) <= set(amounts)
        )
        assert (bounds[0], bounds[-1]) == (amounts[0], amounts[-1])
        tolerance = 0.005 * len(amounts) + 1
        for decile, bound in enumerate(bounds):
            min_rank = bisect_left(amounts, bound) + 1
            max_rank = bisect_right(amounts, bound)
            assert (
                min_rank - tolerance
                <= decile * len(amounts) / 10
                <= max_rank + tolerance
            )


def test_estimates_active_passengers(spark, data_dir, exact):
    expected = exact(f"""
        SELECT as_of, count(DISTINCT id_passenger)
        FROM {sql.days("2021-01-01", "2021-07-15", "as_of")}
        LEFT JOIN (SELECT DISTINCT id_passenger, made::DATE AS day FROM {sql.VALID_BOOKINGS})
            ON day BETWEEN as_of - 89 AND as_of
        GROUP BY 1""")
    estimates = dict(cohorts.approx_active_passengers(spark, data_dir).collect())
    assert len(estimates) == len(expected) == 196
    for day, active_count in expected:
        assert_estimate_close(estimates[day], active_count)


def test_finds_hot_passenger_keys(spark, data_dir, exact):
    exact_counts = dict(exact("SELECT id_passenger, count(*) FROM bookings GROUP BY 1"))
    assert_frequent_keys(
        profiles.approx_hot_passengers(spark, data_dir).collect(), exact_counts
    )


def assert_frequent_keys(estimates, exact_counts):
    total = sum(exact_counts.values())
    heavy_hitters = {
        key for key, count in exact_counts.items() if count > 0.002 * total
    }
    assert heavy_hitters <= {key for key, _, _ in estimates}
    for key, estimate, total_rows in estimates:
        assert total_rows == total and exact_counts[key] >= 0.001 * total
        assert abs(estimate - exact_counts[key]) <= 0.0005 * total


def test_sketches_stay_accurate_when_input_exceeds_capacity(spark):
    row_id = col("id")
    key = (
        when(row_id % 3 == 0, None)
        .when(row_id % 3 == 1, -(row_id % 150))
        .otherwise(row_id)
    )
    day = date_add(lit(date(2021, 1, 1)), (row_id % 5).cast("int"))
    df = spark.range(0, 600_000, numPartitions=3).select(
        key.alias("key"), day.alias("day")
    )
    exact_counts = dict(df.groupBy("key").count().collect())

    assert_frequent_keys(
        sketches.find_frequent_keys(df, "key", 0.002).collect(), exact_counts
    )
    assert_estimate_close(
        sketches.estimate_distinct_counts(df).first().distinct_estimate,
        len(exact_counts),
    )

    def estimate_rolling_count(df):
        date_range = DateRange(date(2021, 1, 5), date(2021, 1, 5))
        return (
            sketches.estimate_rolling_distinct_counts(df, "key", "day", date_range, 5)
            .first()
            .estimate
        )

    assert_estimate_close(estimate_rolling_count(df), len(exact_counts))
    assert estimate_rolling_count(
        df.union(df).repartition(7)
    ) == estimate_rolling_count(df)


def test_sampled_load_is_representative_subset(spark, data_dir, exact):
    query = (
        f"SELECT {sql.COLUMNS} FROM huge_table WHERE country IN ({sql.COUNTRY_LIST})"
    )
    source = to_multiset(exact(query))
    sample = collect_multiset(loads.sampled_country_load(spark, data_dir))
    assert sample <= source

    def count_by_stratum(rows):
        country_months = [(row[3], str(row[1])[:7]) for row in rows.elements()]
        return Counter(country_months) + Counter(
            (country, "all") for country, _ in country_months
        )

    sample_counts = count_by_stratum(sample)
    for stratum, size in count_by_stratum(source).items():
        expected = size * (0.02 if stratum[0] == "IN" else 0.1)
        assert abs(sample_counts[stratum] - expected) <= 3 + 5 * expected**0.5


def test_sampling_treats_duplicates_independently_and_ignores_partitioning(spark):
    value = when(col("id") < 250_000, -1).otherwise(col("id"))
    df = spark.range(260_000).select(lit("IN").alias("country"), value.alias("value"))

    def collect_sample(df, seed):
        return collect_multiset(sample_per_key(df, "country", {"IN": 0.02}, seed))

    baseline = collect_sample(df, seed=1)
    assert abs(baseline["IN", -1] - 5_000) < 350
    assert (
        collect_sample(df.repartition(5), seed=1)
        == baseline
        != collect_sample(df, seed=2)
    )
