from datetime import date

import pytest
from pyspark.sql.functions import isnotnull
from daybook.jobs.serial import ConstraintViolation, insert_with_serial
from tests.helpers import to_multiset, collect_multiset

RUN_DATE = date(2025, 3, 10)


@pytest.fixture
def source(table):
    rows = [
        ("IN", date(2025, 3, 8), 1),
        ("IN", date(2025, 3, 9), 2),
        ("HK", date(2025, 3, 8), 3),
    ]
    return table("country string, created_at date, id int", [*rows, rows[0]])


@pytest.fixture
def target(table):
    return table("id bigint, country string", [(0, "old")])


def collect_sorted_ids(target):
    return sorted(row.id for row in target.read().collect())


def test_insert_fills_serial_keys_and_defaults_and_enforces_constraints(frame, table):
    target = table(
        "id bigint, name string, created_at timestamp DEFAULT current_timestamp()"
    )
    insert_with_serial(
        target, frame("name string", [("b",), ("a",)]), required=["name"]
    )
    insert_with_serial(
        target, frame("id bigint, name string", [(10, "own")]), required=["name"]
    )
    insert_with_serial(target, frame("name string", [("",)]), required=["name"])
    expected = to_multiset([(1, "a"), (2, "b"), (10, "own"), (11, "")])
    assert (
        collect_multiset(target.read().where(isnotnull("created_at")), "id", "name")
        == expected
    )

    for schema, rows in [
        ("name string", [("fine",), (None,)]),
        ("id bigint", [(20,)]),
        ("id bigint, name string", [(20, "fine"), (2, "taken")]),
        ("id bigint, name string", [(20, "twice"), (20, "twice")]),
        ("id bigint, name string", [(None, "no key")]),
    ]:
        with pytest.raises(ConstraintViolation):
            insert_with_serial(target, frame(schema, rows), required=["name"])
    with pytest.raises(ValueError, match="has no columns"):
        insert_with_serial(
            target, frame("name string, created string", [("a", "misspelt")])
        )
    assert collect_multiset(target.read(), "id", "name") == expected
