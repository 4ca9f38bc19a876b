from datetime import date

import duckdb
import pytest
from daybook.queries.quality import CHECKED_TABLES, quality_suite_job
from tests.helpers import to_multiset, connect_duckdb, collect_multiset

JANUARY_FILTER = {"inserted_dt": {"gte": "2025-01-01", "lt": "2025-02-01"}}


@pytest.fixture
def logins(frame):
    return frame(
        "id int, data string, session_id string, inserted_dt date",
        [
            (1, "data1", "s1", date(2025, 1, 1)),
            (2, "data1", "s1", date(2025, 1, 15)),
            (3, "data1", "s2", date(2025, 1, 31)),
            (4, "data1", "s3", date(2025, 2, 1)),
            (5, "data2", "s4", date(2025, 1, 10)),
            (6, None, "s5", date(2025, 1, 11)),
            (7, None, "s6", date(2025, 1, 12)),
            (8, "data2", None, None),
        ],
    )


def rows(**settings):
    return {"metric_name": "RCountCheck", "table_name": "logins", **settings}


def make_duplicate_check(*key, **settings):
    return rows(metric_name="DuplicateCheck", key_cols=list(key), **settings)


def collect_check_results(report_df):
    return [(row.observed, row.status) for row in report_df.collect()]


def run_reference_check(connection, metric, table, filters, key_cols):
    """Run one check in DuckDB and return its count, or "invalid" or "error" if it cannot run."""
    operators = {"eq": "=", "gt": ">", "gte": ">=", "lt": "<", "lte": "<="}
    filters, key_cols = filters or [], (
        (key_cols or []) if metric == "DuplicateCheck" else []
    )
    is_valid_metric = metric in ("RCountCheck", "RcountCheck") or key_cols
    if not (
        is_valid_metric
        and table
        and all(spec and spec["op"] in operators for spec in filters)
    ):
        return "invalid"
    if table not in CHECKED_TABLES:
        return "error"
    column_types = {
        row[0]: row[1] for row in connection.sql(f"DESCRIBE {table}").fetchall()
    }
    if not {*key_cols, *(spec["column_name"] for spec in filters)} <= set(column_types):
        return "error"
    predicates = [
        f"{spec['column_name']} {operators[spec['op']]} CAST(? AS {column_types[spec['column_name']]})"
        for spec in filters
    ]
    statement = f"SELECT 1 FROM {table} WHERE {' AND '.join(['true', *predicates])}"
    statement += (
        f" GROUP BY {', '.join(key_cols)} HAVING count(*) > 1" if key_cols else ""
    )
    try:
        return len(
            connection.execute(
                statement, [spec["operand"] for spec in filters]
            ).fetchall()
        )
    except duckdb.ConversionException:
        return "error"


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_quality_suite_matches_individual_reference_checks(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    connection = connect_duckdb(data_dir)
    expected = []
    for check_id, *check_args, bounds, critical in connection.sql(
        "FROM check_specs"
    ).fetchall():
        lower, upper = bounds.values() if bounds else (None, None)
        lower = lower or 0.0
        critical = critical is not False
        observed = run_reference_check(connection, *check_args)
        if isinstance(observed, str):
            observed, status = None, observed
        elif observed < lower or (upper is not None and observed > upper):
            status = "fail" if critical else "warn"
        else:
            status = "pass"
        expected.append(
            (check_id, *check_args[:2], observed, lower, upper, critical, status)
        )
    assert collect_multiset(quality_suite_job(spark, data_dir)) == to_multiset(expected)
