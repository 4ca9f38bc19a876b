"""DuckDB SQL fragments shared by multiple queries."""

from daybook.queries.standing import COUNTRIES, TARGET_COLUMNS

COUNTRY_LIST = ", ".join(f"'{country}'" for country in COUNTRIES)
COLUMNS = ", ".join(TARGET_COLUMNS)

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"[+-]\d{2}:\d{2}"


def parse_utc_timestamp(expr: str) -> str:
    """Build an expression that parses a string column as a UTC timestamp."""
    expr = f"trim({expr}, ' ')"
    return f"""CASE WHEN regexp_full_match({expr}, '{_DATE_PATTERN}({_TIME_PATTERN}(Z|{_UTC_OFFSET_PATTERN})?)?')
        AND {expr} NOT LIKE '0000%'
        THEN try_cast(regexp_replace({expr}, '{_UTC_OFFSET_PATTERN}$', '') AS TIMESTAMP) - coalesce(
            try_cast(ltrim(regexp_extract({expr}, '{_UTC_OFFSET_PATTERN}$'), '+') || ':00' AS INTERVAL),
            INTERVAL 0 HOUR) END"""


def second(expr: str) -> str:
    """Build a `parse_utc_timestamp` expression truncated to whole seconds."""
    return f"date_trunc('second', {parse_utc_timestamp(expr)})"


def parse_date_prefix(expr: str) -> str:
    """Build an expression that parses the date prefix of a timestamp string column."""
    return f"""CASE WHEN regexp_matches(trim({expr}, ' '), '^{_DATE_PATTERN}([ T]|$)')
        AND trim({expr}, ' ') NOT LIKE '0000%'
        THEN try_cast(left(trim({expr}, ' '), 10) AS DATE) END"""


def days(start_date: str, end_date: str, alias: str = "created_at") -> str:
    """Build a subquery with one row per day in an inclusive date range."""
    series = f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)"
    return f"(SELECT CAST(unnest({series}) AS DATE) AS {alias})"


def slice_counts(table: str, start_date: str, end_date: str) -> str:
    """Build a subquery with a table's `row_count` per day in the range and configured country."""
    return f"""(
        SELECT created_at, country, count(present) AS row_count
        FROM (SELECT created_at, unnest([{COUNTRY_LIST}]) AS country FROM {days(start_date, end_date)})
        LEFT JOIN (SELECT *, 1 AS present FROM {table}) USING (created_at, country)
        GROUP BY ALL)"""


def with_session_number(events: str, gap: int = 300) -> str:
    """Build a subquery adding `session_no` to rows with `id_passenger` and whole-second `made`."""
    return f"""(
        SELECT *, CASE WHEN made IS NOT NULL THEN
            count(*) FILTER (pause > {gap}) OVER (PARTITION BY id_passenger ORDER BY made)
        END AS session_no
        FROM (
            SELECT *, epoch(made) - lag(epoch(made)) OVER (PARTITION BY id_passenger ORDER BY made)
                AS pause
            FROM {events}))"""


def sessions(events: str, gap: int = 300) -> str:
    """Build a subquery that aggregates `with_session_number` output to one row per session."""
    return f"""(
        SELECT id_passenger, session_no, min(made) AS session_start, max(made) AS session_end,
            count(*) AS row_count, count(DISTINCT id) AS booking_count
        FROM {with_session_number(events, gap)} GROUP BY ALL)"""


def appended(condition: str) -> str:
    """Build a query for the target table after appending staging rows that match `condition`."""
    return f"""
        SELECT {COLUMNS} FROM huge_table_parallel
        UNION ALL SELECT {COLUMNS} FROM huge_table WHERE {condition}"""


def target_after_reload(condition: str) -> str:
    """Build a query for the target table after reloading rows matching `condition` from staging."""
    return f"""
        SELECT {COLUMNS} FROM huge_table_parallel AS loaded WHERE ({condition}) IS NOT TRUE
        UNION ALL SELECT {COLUMNS} FROM huge_table AS loaded WHERE {condition}"""


def target_after_upsert(target: str) -> str:
    """Build a query applying upserts to `target`, skipping duplicate IDs and dates with no run."""
    return f"""
        WITH standing AS ({target}), accepted AS (
            SELECT {COLUMNS} FROM (
                FROM huge_table_changes WHERE change_type = 'upsert' AND id IS NOT NULL
                QUALIFY count(*) OVER (PARTITION BY id) = 1)
            WHERE created_at IN (SELECT slice_date FROM load_runs)
        )
        FROM standing ANTI JOIN accepted USING (id)
        UNION ALL SELECT accepted.* FROM accepted LEFT JOIN standing USING (id)"""


SESSION_ID = (
    "CASE WHEN session_no IS NOT NULL THEN concat_ws('_', id_passenger, session_no) END"
)
STAGING_ROWS = "(SELECT * REPLACE (CAST(amount AS BIGINT) AS amount) FROM huge_table)"
TIMESTAMPED_BOOKINGS = f"(SELECT *, {second('date_created')} AS made FROM bookings)"
VALID_BOOKINGS = (
    f"(FROM {TIMESTAMPED_BOOKINGS} WHERE id_passenger IS NOT NULL AND made IS NOT NULL)"
)
IS_NEW_PASSENGER = f"DATE '2021-07-15' - {parse_date_prefix('date_registered')} < 90"
CURRENT_PASSENGERS = """(
    SELECT id AS id_passenger, date_registered, country_code FROM passengers WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY file_date DESC, country_code NULLS LAST, date_registered NULLS LAST
    ) = 1)"""
VALID_CHANGES = """(
    FROM huge_table_changes
    WHERE id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete'))"""
LATEST_CHANGES = f"""(
    FROM {VALID_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)"""
