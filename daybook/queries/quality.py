"""Standard data quality checks and the duplicate detection queries that support them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, when

from daybook.functions.predicates import build_predicate
from daybook.operators import duplicates
from daybook.operators.components import find_linked_groups
from daybook.operators.quality import run_checks
from daybook.operators.shaping import filter_rows
from daybook.plans.checks import checks_from_config, checks_from_table, slice_check
from daybook.queries.standing import HOT_COUNTRY, STAGING_TABLE, TARGET_TABLE
from daybook.sources.datasets import read_dataset

CHECKED_TABLES = (
    "session_src",
    "session_tgt",
    STAGING_TABLE,
    TARGET_TABLE,
    "example_table",
)
JANUARY_INSERT_FILTER = {"inserted_dt": {"gte": "2025-01-01", "lt": "2025-02-01"}}

LOGIN_SESSION_CHECKS = [
    {
        "metric_name": "RCountCheck",
        "table_name": "session_tgt",
        "key_by_val": {**JANUARY_INSERT_FILTER, "data": "data1"},
        "threshold": {"lower": 1},
    },
    {
        "metric_name": "DuplicateCheck",
        "table_name": "session_tgt",
        "key_by_val": JANUARY_INSERT_FILTER,
        "key_cols": ["data"],
        "threshold": {"upper": 0},
    },
]

LOGIN_SESSION_FILTERS = {
    "january_data1": {**JANUARY_INSERT_FILTER, "data": "data1"},
    "after_february": {"inserted_dt": {"gt": "2025-02-28"}},
    "expired_2024": {"expiry": {"lte": "2025-01-01 00:00:00"}},
    "quoted": {"data": "vel'oq"},
    "null_value": {"data": None},
    "everything": {},
}

_JANUARY_FILTER_SQL = (
    "inserted_dt >= DATE '2025-01-01' AND inserted_dt < DATE '2025-02-01'"
)


def _tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    return {name: read_dataset(spark, data_dir, name) for name in table_names}


def session_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run row-count and duplicate checks on the login sessions inserted in January."""
    checks = checks_from_config(LOGIN_SESSION_CHECKS)
    return run_checks(spark, checks, _tables(spark, data_dir, "session_tgt"))


SESSION_QUALITY_SQL = f"""
    SELECT 1::BIGINT AS check_id, 'RCountCheck' AS metric, 'session_tgt' AS table_name,
        count(*) AS observed, 1::DOUBLE AS lower_bound, NULL::DOUBLE AS upper_bound,
        true AS critical, if(observed >= 1, 'pass', 'fail') AS status
    FROM session_tgt WHERE {_JANUARY_FILTER_SQL} AND data = 'data1'
    UNION ALL
    SELECT 2, 'DuplicateCheck', 'session_tgt', count(*), 0, 0, true,
        if(count(*) = 0, 'pass', 'fail')
    FROM (SELECT data FROM session_tgt WHERE {_JANUARY_FILTER_SQL} GROUP BY data HAVING count(*) > 1)"""


def slice_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run strict checks on one loaded slice: row count within bounds and no duplicate IDs."""
    slice_date = date(2025, 3, 7)
    checks = [
        slice_check(1, TARGET_TABLE, slice_date, HOT_COUNTRY, lower=1, upper=1_000_000),
        slice_check(
            2, TARGET_TABLE, slice_date, HOT_COUNTRY, key_columns=["id"], critical=False
        ),
    ]
    return run_checks(spark, checks, _tables(spark, data_dir, TARGET_TABLE))


SLICE_QUALITY_SQL = """
    WITH checked AS (
        FROM huge_table_parallel WHERE created_at = DATE '2025-03-07' AND country = 'IN'
    )
    SELECT 1::BIGINT AS check_id, 'RcountCheck' AS metric, 'huge_table_parallel' AS table_name,
        count(*) AS observed, 1::DOUBLE AS lower_bound, 1000000::DOUBLE AS upper_bound,
        true AS critical, if(observed BETWEEN 1 AND 1000000, 'pass', 'fail') AS status
    FROM checked
    UNION ALL
    SELECT 2, 'DuplicateCheck', 'huge_table_parallel', count(*), 0, 0, false,
        if(count(*) = 0, 'pass', 'warn')
    FROM (SELECT id FROM checked GROUP BY id HAVING count(*) > 1)"""


def quality_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks in `check_specs` and return a result for each, including invalid checks."""
    checks = checks_from_table(read_dataset(spark, data_dir, "check_specs"))
    return run_checks(spark, checks, _tables(spark, data_dir, *CHECKED_TABLES))


def declarative_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the login sessions that match each named filter, using a single scan."""
    sessions_df = read_dataset(spark, data_dir, "session_tgt")
    filter_labels = [
        when(build_predicate(sessions_df.schema, spec), name)
        for name, spec in LOGIN_SESSION_FILTERS.items()
    ]
    return sessions_df.select(
        explode(array(*filter_labels)).alias("filter_name"), "*"
    ).dropna(subset="filter_name")


DECLARATIVE_FILTER_SQL = f"""
    SELECT 'everything' AS filter_name, * FROM session_tgt
    UNION ALL SELECT 'january_data1', * FROM session_tgt WHERE {_JANUARY_FILTER_SQL} AND data = 'data1'
    UNION ALL SELECT 'after_february', * FROM session_tgt WHERE inserted_dt > DATE '2025-02-28'
    UNION ALL SELECT 'expired_2024', * FROM session_tgt WHERE expiry <= TIMESTAMP '2025-01-01'
    UNION ALL SELECT 'quoted', * FROM session_tgt WHERE data = 'vel''oq'"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail January's duplicate check, with their row counts."""
    january_df = filter_rows(
        read_dataset(spark, data_dir, "session_tgt"), JANUARY_INSERT_FILTER
    )
    return duplicates.duplicate_keys(january_df, ["data"])


DUPLICATE_KEYS_SQL = f"""
    SELECT data, count(*) AS duplicate_count FROM session_tgt WHERE {_JANUARY_FILTER_SQL}
    GROUP BY data HAVING count(*) > 1"""


def composite_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target's duplicate composite keys with their row and distinct version counts."""
    target_df = read_dataset(spark, data_dir, TARGET_TABLE)
    key_columns = ["id", "country", "created_at"]
    return duplicates.count_duplicate_versions(
        target_df, key_columns, ["amount", "payload"]
    )


COMPOSITE_DUPLICATE_KEYS_SQL = """
    SELECT id, country, created_at, count(*) AS duplicate_count,
        count(DISTINCT struct_pack(amount, payload)) AS version_count
    FROM huge_table_parallel GROUP BY ALL HAVING count(*) > 1"""


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile combinations of `session_tgt` columns as candidate keys."""
    sessions_df = read_dataset(spark, data_dir, "session_tgt")
    return duplicates.profile_candidate_keys(
        sessions_df, ["id", "data", "session_id", "inserted_dt"]
    )


CANDIDATE_KEYS_SQL = """
    WITH subsets AS (
        SELECT bits & 8 > 0 AS by_id, bits & 4 > 0 AS by_data, bits & 2 > 0 AS by_token,
            bits & 1 > 0 AS by_day
        FROM range(1, 16) AS subset(bits)
    ), counted AS (
        SELECT concat_ws(',', if(by_id, 'id', NULL), if(by_data, 'data', NULL),
                if(by_token, 'session_id', NULL), if(by_day, 'inserted_dt', NULL)) AS key_cols,
            by_id AND id IS NULL OR by_data AND data IS NULL OR by_token AND session_id IS NULL
                OR by_day AND inserted_dt IS NULL AS has_null,
            if(by_id, id, NULL), if(by_data, data, NULL), if(by_token, session_id, NULL),
            if(by_day, inserted_dt, NULL), count(present) AS copies
        FROM subsets LEFT JOIN (SELECT *, 1 AS present FROM session_tgt) ON true GROUP BY ALL
    )
    SELECT key_cols, count(*) FILTER (copies > 0) AS distinct_keys,
        count(*) FILTER (copies > 1) AS duplicate_keys,
        CAST(sum(copies) - distinct_keys AS BIGINT) AS surplus_rows,
        CAST(sum(if(has_null, copies, 0)) AS BIGINT) AS null_rows
    FROM counted GROUP BY key_cols"""


def linked_session_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group login records linked by renewals and token rotations into connected components."""
    source_df, target_df = _tables(
        spark, data_dir, "session_src", "session_tgt"
    ).values()
    return find_linked_groups(
        source_df.unionByName(target_df.drop("inserted_dt")), "id", "session_id"
    )


LINKED_SESSION_GROUPS_SQL = """
    WITH RECURSIVE records AS (
        FROM (SELECT id, session_id FROM session_src UNION SELECT id, session_id FROM session_tgt)
        WHERE id IS NOT NULL
    ), ties AS (
        SELECT id, min(id) OVER (PARTITION BY session_id) AS other
        FROM records WHERE session_id IS NOT NULL
    ), links AS (
        SELECT id, other FROM ties UNION SELECT other, id FROM ties
    ), reached AS (
        SELECT id, id AS origin FROM records
        UNION
        SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
    )
    SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY id"""
