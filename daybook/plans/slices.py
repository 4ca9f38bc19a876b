"""Slices, the unit of loading and reloading. A slice holds the rows for one day and country."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, to_date

from daybook.functions.predicates import any_of
from daybook.plans.dates import DateRange, build_date_ranges

# Above this many ranges, a set lookup on the date is cheaper than checking each range.
_MAX_RANGES_TO_COMPARE = 4


class SliceColumns(NamedTuple):
    """The names of the date and country columns that identify a slice."""

    day: str
    country: str


DEFAULT_SLICE_COLUMNS = SliceColumns("created_at", "country")


@dataclass(frozen=True)
class Slices:
    """A set of slices, stored as (date range, countries) pairs.

    A countries value of `None` matches every country, including null.
    """

    parts: tuple[tuple[DateRange, tuple[str, ...] | None], ...]
    by: SliceColumns = DEFAULT_SLICE_COLUMNS

    @classmethod
    def of(
        cls,
        date_ranges: DateRange | Sequence[DateRange],
        countries: Iterable[str | None] | None = None,
        by: SliceColumns = DEFAULT_SLICE_COLUMNS,
    ) -> "Slices":
        """Create slices for the same countries across all the given date ranges."""
        ranges = [date_ranges] if isinstance(date_ranges, DateRange) else date_ranges
        country_codes = None if countries is None else distinct_countries(countries)
        return cls(
            tuple(
                (days, country_codes) for days in ranges if days and country_codes != ()
            ),
            by,
        )

    @classmethod
    def listed(
        cls,
        slices: Iterable[tuple[date, str]],
        by: SliceColumns = DEFAULT_SLICE_COLUMNS,
    ) -> "Slices":
        """Create slices for exactly the given (day, country) pairs."""
        dates_by_country = defaultdict(list)
        for day, country in slices:
            dates_by_country[country].append(day)
        parts = [
            (days, (country,))
            for country, dates in dates_by_country.items()
            for days in build_date_ranges(dates)
        ]
        return cls(tuple(parts), by)

    def __bool__(self) -> bool:
        return bool(self.parts)

    @property
    def are_whole_days(self) -> bool:
        return all(countries is None for _, countries in self.parts)

    def on_their_days(self) -> Column:
        """Return a predicate matching rows on any slice's date, regardless of country."""
        return self._on_days({days for days, _ in self.parts})

    def contain_row(self) -> Column:
        """Return a predicate matching rows in any of the slices."""
        ranges_by_countries = defaultdict(set)
        for days, countries in self.parts:
            ranges_by_countries[countries].add(days)
        return any_of(
            self._on_days(ranges)
            & (
                lit(True)
                if countries is None
                else col(self.by.country).isin(*countries)
            )
            for countries, ranges in ranges_by_countries.items()
        )

    def _on_days(self, ranges: set[DateRange]) -> Column:
        if len(ranges) <= _MAX_RANGES_TO_COMPARE:
            return any_of(days.covers(self.by.day) for days in sorted(ranges))
        dates = sorted({day for days in ranges for day in days})
        bounding_range = DateRange(dates[0], dates[-1])
        return bounding_range.covers(self.by.day) & to_date(self.by.day).isin(dates)


def distinct_countries(countries: Iterable[str | None]) -> tuple[str, ...]:
    """Deduplicate a user-supplied country list and drop nulls, preserving order."""
    if isinstance(countries, str):
        raise ValueError(f"expected a list of countries, got {countries!r}")
    return tuple(dict.fromkeys(country for country in countries if country is not None))
