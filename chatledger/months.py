"""Filters that select the months a job processes."""

from __future__ import annotations

import fnmatch
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatledger.functions.times import to_period

# Globs that start with "20" are matched against these months to derive a time range.
_THIS_CENTURY = [
    f"{year}-{month:02d}" for year in range(2000, 2100) for month in range(1, 13)
]


@dataclass(frozen=True)
class Months:
    """The UTC months from ``first`` to ``last`` (yyyy-MM, inclusive) that match a glob."""

    pattern: str = "*"
    first: str | None = None
    last: str | None = None

    @classmethod
    def recent(
        cls, as_of: date, months_back: int = -1, skip_unfinished: bool = False
    ) -> Months:
        """Select the month of ``as_of`` and the previous ``months_back`` months, or all history if negative."""
        current = f"{as_of:%Y-%m}"
        return cls(
            first=shift_period(current, -months_back) if months_back >= 0 else None,
            last=shift_period(current, -1) if skip_unfinished else current,
        )

    def __contains__(self, period: str) -> bool:
        in_range = (self.first or period) <= period <= (self.last or period)
        return in_range and fnmatch.fnmatchcase(period, self.pattern)

    def has_period(self, period: Column) -> Column:
        """Build a filter on a month column, allowing partition pruning on tables partitioned by month."""
        predicate = self._matches(period)
        if self.first:
            predicate &= period >= self.first
        if self.last:
            predicate &= period <= self.last
        return predicate

    def has_instant(self, timestamp: Column) -> Column:
        """Build a filter on a timestamp column. Its range predicate is pushed down to the scan."""
        return self._matches(to_period(timestamp)) & self._spans(timestamp, F.lit)

    def spans_document(self, document_id: Column) -> Column:
        """Build an ID range filter for documents stored from the first to the last selected month."""
        return self._spans(
            document_id, lambda boundary: f"{int(boundary.timestamp()):08x}"
        )

    def _spans(self, column: Column, to_bound: Callable[[datetime], object]) -> Column:
        ranges = [(self.first, self.last)]
        in_range = F.lit(True)
        if self.pattern.startswith("20"):
            matching = fnmatch.filter(_THIS_CENTURY, self.pattern)
            ranges += [(matching[0], matching[-1])] if matching else []
        for first, last in ranges:
            if first:
                in_range &= column >= to_bound(_period_start(first))
            if last:
                in_range &= column < to_bound(_period_start(shift_period(last, 1)))
        return in_range

    def _matches(self, period: Column) -> Column:
        return (
            F.lit(True)
            if self.pattern == "*"
            else period.rlike("^" + fnmatch.translate(self.pattern))
        )


ALL_MONTHS = Months()


def shift_period(period: str, months: int) -> str:
    """Add ``months`` to a yyyy-MM ``period``."""
    year, month = map(int, period.split("-"))
    year, month_index = divmod(year * 12 + month - 1 + months, 12)
    return f"{year:04d}-{month_index + 1:02d}"


def _period_start(period: str) -> datetime:
    return datetime.strptime(period, "%Y-%m").replace(tzinfo=UTC)
