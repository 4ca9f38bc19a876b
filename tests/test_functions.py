from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array_join, col, expr, lit

from daybook.functions.csv_fields import split_line
from daybook.functions.names import table_identifier, string_literal
from daybook.functions.predicates import any_of
from daybook.functions.times import (
    parse_instant,
    parse_second,
    parse_written_date,
    utc_date,
)
from daybook.operators.shaping import filter_rows
from tests.helpers import to_multiset, collect_multiset


def assert_column_outputs(frame, input_type, column_fn, expected):
    input_df = frame(f"given {input_type}", [(value,) for value in expected])
    assert collect_multiset(
        input_df.select("given", column_fn(col("given")))
    ) == to_multiset(expected.items())


def test_timestamps_parse_as_utc_unless_offset_is_given(frame):
    expected = {
        "2021-07-01 10:00:00": datetime(2021, 7, 1, 10),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        " 2021-07-01T10:00:00Z ": datetime(2021, 7, 1, 10),
        "2021-07-01T01:00:00+02:00": datetime(2021, 6, 30, 23),
        "2021-07-01 10:00:00.1234567": datetime(2021, 7, 1, 10, 0, 0, 123456),
        "2020-02-29": datetime(2020, 2, 29),
    }
    assert_column_outputs(frame, "string", parse_instant, expected)


def test_malformed_timestamps_parse_as_null(frame):
    # These inputs are intentionally malformed.
    malformed = [
        None,
        "",
        "n/a",
        "12345",
        "10:00:00",
        "now",
        "01.07.2021 10:00:00",
        "2021-02-29",
    ]
    malformed += ["2021-07-01 24:00:00", "2021-07-01 10:00:60", "2021-07-01 10:00:0x"]
    malformed += ["0000-01-01 00:00:00", "2021-07-01_10:00:00", "2021-07-01 10:00:00\n"]
    for parse in (parse_instant, parse_second):
        assert_column_outputs(frame, "string", parse, dict.fromkeys(malformed))


def test_epoch_second_conversions_round_down(frame):
    expected = {
        "1970-01-01 00:00:01.9": 1,
        "1969-12-31 23:59:59.5": -1,
        "1969-12-31 23:59:59": -1,
    }
    assert_column_outputs(
        frame, "string", parse_second, expected | {"9999-12-31 23:59:59": 253402300799}
    )
    assert_column_outputs(
        frame, "bigint", utc_date, {-1: date(1969, 12, 31), 86_399: date(1970, 1, 1)}
    )


def test_parse_written_date_ignores_time_and_offset(frame):
    expected = {
        "2021-04-17T00:40:00+02:00": date(2021, 4, 17),
        "2021-04-17 25:00:00": date(2021, 4, 17),
        "2021-04-170": None,
        "2021-02-30": None,
    }
    assert_column_outputs(frame, "string", parse_written_date, expected)


def test_split_line_enforces_csv_quoting_and_field_count(frame):
    expected = {
        "a, b": "a| b",
        '"a,b","c""d"': 'a,b|c"d',
        '"",\\': "|\\",
        "a": None,
        "a,b,c": None,
        'a"b,c': None,
        '"a" ,b': None,
        '"a,b': None,
    }
    assert_column_outputs(
        frame, "string", lambda line: array_join(split_line(line, 2), "|"), expected
    )


@pytest.mark.parametrize("name", ["a.b.c", "", "a.", None])
def test_table_identifier_requires_one_or_two_parts(name):
    with pytest.raises(ValueError, match="schema.table"):
        table_identifier(name)


def test_string_literal_round_trips_through_sql(spark):
    text = "it's a \\' \"path\" \\n"
    assert spark.sql(f"SELECT {string_literal(text)}").first()[0] == text


def test_any_of_handles_thousands_of_predicates(spark):
    assert (
        spark.range(10).where(any_of(lit(n == 1_999) for n in range(2_000))).count()
        == 10
    )


@pytest.fixture
def records(frame):
    rows = [(1, "HK", date(2025, 1, 1)), (2, "IN", date(2025, 1, 31)), (3, None, None)]
    return frame(
        "id int, country string, day date",
        rows + [(4, "x' OR '1'='1", date(2025, 2, 1))],
    )


@pytest.mark.parametrize(
    "matching, ids",
    [
        ({}, {1, 2, 3, 4}),
        ({"country": "IN"}, {2}),
        ({"country": None}, set()),
        ({"country": "x' OR '1'='1"}, {4}),
        ({"day": {"gte": "2025-01-01", "lt": "2025-02-01"}}, {1, 2}),
        ({"day": {"gt": date(2025, 1, 1)}, "id": {"lte": "2"}}, {2}),
        ({"id": {"gt": 2.5}}, {3, 4}),
    ],
)
def test_filter_rows_applies_dict_filters(records, matching, ids):
    assert {row.id for row in filter_rows(records, matching).collect()} == ids


def test_filter_rows_accepts_column_expression_values(records):
    filters = {"day": expr("date_sub(DATE '2025-02-02', 2)")}
    assert collect_multiset(filter_rows(records, filters), "id") == to_multiset([(2,)])


def test_or_condition_does_not_bypass_filters(records):
    assert collect_multiset(
        filter_rows(records, {"country": "IN"}, "id = 1 OR id = 2"), "id"
    ) == to_multiset([(2,)])
    assert filter_rows(records, condition="  ").count() == 4


def test_filter_rows_rejects_invalid_filters(records):
    with pytest.raises(ValueError, match="unknown operator"):
        filter_rows(records, {"country": {"like": "I%"}})
    with pytest.raises(ValueError, match="unknown column"):
        filter_rows(records, {"Country": "IN"})
    with pytest.raises(PySparkException, match="cannot compare day"):
        filter_rows(records, {"day": "last week"}).collect()
