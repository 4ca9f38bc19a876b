"""Predicates built from filter specs. Values are passed as literals to prevent SQL injection."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, raise_error, when
from pyspark.sql.types import StructType

from daybook.functions.names import column

COMPARISON_OPERATORS = {
    "eq": operator.eq,
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
}


@dataclass(frozen=True)
class FilterTerm:
    """A comparison between a column and a value. A null on either side never matches."""

    column: str
    op: str
    value: Any

    def operand(self, schema: StructType) -> Column:
        """Return the value as a literal, casting strings to the column's type (null on failure)."""
        literal = lit(self.value)
        if isinstance(self.value, str):
            return literal.try_cast(schema[self.column].dataType)
        return literal

    def is_readable(self, schema: StructType) -> Column:
        """Check that a string value can be cast to the column's type. Other values always pass."""
        return (
            self.operand(schema).isNotNull()
            if isinstance(self.value, str)
            else lit(True)
        )

    def condition(self, schema: StructType) -> Column:
        """Build the comparison without casting the column, to allow predicate pushdown."""
        if self.op not in COMPARISON_OPERATORS:
            raise ValueError(
                f"unknown operator {self.op!r}; use one of {', '.join(COMPARISON_OPERATORS)}"
            )
        if self.column not in schema.names:
            raise ValueError(f"unknown column {self.column!r}")
        return COMPARISON_OPERATORS[self.op](column(self.column), self.operand(schema))


def parse_filter_terms(spec: Mapping[str, Any]) -> tuple[FilterTerm, ...]:
    """Parse a filter spec such as `{"country": "IN", "day": {"gte": "2025-01-01"}}` into terms."""
    return tuple(
        FilterTerm(name, op, value)
        for name, criteria in spec.items()
        for op, value in (
            criteria if isinstance(criteria, Mapping) else {"eq": criteria}
        ).items()
    )


def build_predicate(schema: StructType, spec: Mapping[str, Any]) -> Column:
    """Build a predicate that requires every filter term to match. An empty spec matches all rows.

    An unknown column or operator raises `ValueError` immediately. A value that cannot be cast to
    its column's type fails the query instead of silently matching nothing.
    """
    conditions = []
    for term in parse_filter_terms(spec):
        condition = term.condition(schema)
        cast_error = raise_error(
            lit(f"cannot compare {term.column} with {term.value!r}")
        )
        conditions.append(
            when(term.is_readable(schema), condition).otherwise(cast_error)
        )
    return all_of(conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return _combine_balanced(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return _combine_balanced(operator.or_, list(conditions) or [lit(False)])


def is_not_true(condition: Column) -> Column:
    """Return true where the condition is false or null, i.e. for the rows a DELETE must keep."""
    return ~condition.eqNullSafe(True)


def _combine_balanced(
    op: Callable[[Column, Column], Column], conditions: Sequence[Column]
) -> Column:
    """Combine conditions as a balanced tree; chaining thousands overflows the analyzer's stack."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return op(
        _combine_balanced(op, conditions[:middle]),
        _combine_balanced(op, conditions[middle:]),
    )
