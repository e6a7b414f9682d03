"""Calendar month utilities. A month is always represented by its first day."""

from __future__ import annotations

import calendar
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, expr, lit, to_date, trunc

_EPOCH = date(1970, 1, 1)


def shift_months(day: date, months: int) -> date:
    """Shift ``day`` by whole months, clamping to the last day of a shorter month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def truncate_to_month(date_col: str | Column) -> Column:
    """Truncate a date or local timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def to_month_index(date_col: str | Column) -> Column:
    """Convert a date to months since January 1970, allowing integer arithmetic on months."""
    return F.year(date_col) * 12 + F.month(date_col) - (_EPOCH.year * 12 + _EPOCH.month)


def from_month_index(month_index: str | Column) -> Column:
    """Convert an index from :func:`to_month_index` back to its month."""
    return add_months(lit(_EPOCH), month_index)


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of consecutive months. Empty if ``last`` precedes ``first``."""

    first: date
    last: date

    @classmethod
    def between(cls, start: date, end: date) -> MonthRange:
        """Return the months whose first day falls between ``start`` and ``end``, inclusive."""
        first = start if start.day == 1 else shift_months(start.replace(day=1), 1)
        return cls(first, end.replace(day=1))

    @classmethod
    def around(cls, earliest: date | None, latest: date | None) -> MonthRange:
        """Return the smallest range containing both dates; empty if either is ``None``."""
        if earliest is None or latest is None:
            return cls(_EPOCH, shift_months(_EPOCH, -1))
        return cls(earliest.replace(day=1), latest.replace(day=1))

    @classmethod
    def of(cls, df: DataFrame, column: str = "date") -> MonthRange:
        """Return the range from a date column's minimum to its maximum. Runs one aggregation."""
        return cls.around(*df.agg(F.min(column), F.max(column)).first())

    def __len__(self) -> int:
        years = self.last.year - self.first.year
        return max(0, years * 12 + self.last.month - self.first.month + 1)

    def __iter__(self) -> Iterator[date]:
        return (shift_months(self.first, offset) for offset in range(len(self)))

    def __contains__(self, month: date) -> bool:
        return self.first <= month <= self.last

    def __and__(self, other: MonthRange) -> MonthRange:
        return MonthRange(max(self.first, other.first), min(self.last, other.last))

    def __or__(self, other: MonthRange) -> MonthRange:
        """Return the smallest range containing both ranges."""
        if not (self and other):
            return self or other
        return MonthRange(min(self.first, other.first), max(self.last, other.last))

    def part(self, start: int, stop: int) -> MonthRange:
        """Return the months from position ``start`` (inclusive) to ``stop`` (exclusive)."""
        return MonthRange(
            shift_months(self.first, start), shift_months(self.first, stop - 1)
        )

    def padded(self, before: int = 0, after: int = 0) -> MonthRange:
        """Return this range extended by months on either side; negative values shrink it."""
        if not self:
            return self
        return MonthRange(
            shift_months(self.first, -before), shift_months(self.last, after)
        )

    def covers(self, column: str = "date") -> Column:
        """Return a filter matching any date in these months. Supports predicate pushdown."""
        return expr(
            f"{column} >= DATE'{self.first}' AND {column} < DATE'{shift_months(self.last, 1)}'"
        )

    def as_array(self) -> Column:
        """Return these months as an array column of dates."""
        if not self:
            return array().cast("array<date>")
        return expr(
            f"sequence(DATE'{self.first}', DATE'{self.last}', INTERVAL 1 MONTH)"
        )
