"""Ranges and sets of calendar days."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, date_sub, datediff, lit


def as_date(value: date | str | None) -> date | None:
    """Parse an ISO date string, as used in config files. Dates and None pass through unchanged."""
    return date.fromisoformat(value) if isinstance(value, str) else value


@dataclass(frozen=True, order=True)
class DateRange:
    """An inclusive range of dates, empty if `start` is after `end`."""

    start: date
    end: date

    @classmethod
    def half_open(cls, start: date, stop: date) -> "DateRange":
        """Create a range from `start` (inclusive) to `stop` (exclusive)."""
        return cls(start, stop - timedelta(days=1))

    @classmethod
    def days_back(cls, as_of: date, start_offset: int, end_offset: int) -> "DateRange":
        """Create a range from `start_offset` days before `as_of` to `end_offset` days before it."""
        return cls(
            as_of - timedelta(days=start_offset), as_of - timedelta(days=end_offset)
        )

    def __len__(self) -> int:
        return max((self.end - self.start).days + 1, 0)

    def __iter__(self) -> Iterator[date]:
        return (self.start + timedelta(days=offset) for offset in range(len(self)))

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    def covers(self, day: Column | str) -> Column:
        """Return a pushdown-friendly predicate matching dates or timestamps in this range."""
        day = col(day) if isinstance(day, str) else day
        return (day >= lit(self.start)) & (day < date_add(lit(self.end), 1))

    def chunks(self, chunk_days: int) -> list["DateRange"]:
        """Split into consecutive ranges of `chunk_days` days. The last may be shorter."""
        if chunk_days < 1:
            raise ValueError("a chunk must have at least one day")
        dates = list(self)
        groups = (
            dates[offset : offset + chunk_days]
            for offset in range(0, len(dates), chunk_days)
        )
        return [DateRange(group[0], group[-1]) for group in groups]

    def chunk_start(self, day: Column | str, chunk_days: int) -> Column:
        """Return the start date of the chunk in `chunks(chunk_days)` that contains `day`."""
        return date_sub(day, datediff(day, lit(self.start)) % chunk_days)

    def balanced_chunks(
        self, rows_per_day: Mapping[date, int], parts: int
    ) -> list["DateRange"]:
        """Split into consecutive ranges, each holding up to `1 / parts` of the total rows.

        Days are never split, so a single-day range can exceed that limit.
        """
        if parts < 1:
            raise ValueError("there must be at least one part")
        max_chunk_rows = -(-sum(rows_per_day.get(day, 0) for day in self) // parts)
        chunks, chunk_rows = [], 0
        for day in self:
            day_rows = rows_per_day.get(day, 0)
            if chunks and chunk_rows + day_rows <= max_chunk_rows:
                chunks[-1] = DateRange(chunks[-1].start, day)
                chunk_rows += day_rows
            else:
                chunks.append(DateRange(day, day))
                chunk_rows = day_rows
        return chunks


def build_date_ranges(
    dates: Iterable[date] = (), start: date | None = None, end: date | None = None
) -> list[DateRange]:
    """Merge individual dates and an optional range into the fewest contiguous ranges.

    The range is ignored unless both `start` and `end` are given.
    """
    all_dates = set(dates)
    if start and end:
        all_dates.update(DateRange(start, end))
    ranges = []
    for day in sorted(all_dates):
        if ranges and (day - ranges[-1].end).days == 1:
            ranges[-1] = DateRange(ranges[-1].start, day)
        else:
            ranges.append(DateRange(day, day))
    return ranges
