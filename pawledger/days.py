"""Date parsing and date ranges for loads and reports."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


def parse_day(text: str) -> date:
    """Parse a YYYY-MM-DD date. Other formats are rejected because dates such as 1/2 are ambiguous."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"{text!r} is not a day of the form YYYY-MM-DD")
    return date.fromisoformat(text)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. It is empty if ``last`` is before ``first``."""

    first: date
    last: date

    @classmethod
    def parse(cls, text: str) -> DayRange:
        """Parse ``FIRST..LAST`` or a single date."""
        first, separator, last = text.partition("..")
        return cls(parse_day(first), parse_day(last if separator else first))

    @classmethod
    def on(cls, day: date) -> DayRange:
        return cls(day, day)

    @classmethod
    def ending(cls, last: date, length: int) -> DayRange:
        """Return the range of ``length`` days up to and including ``last``."""
        return cls(last - timedelta(days=length - 1), last)

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    @property
    def length(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def previous(self) -> DayRange:
        """Return the range of the same length that ends the day before this one starts."""
        return DayRange.ending(self.first - timedelta(days=1), self.length)

    def chunks(self, length: int) -> list[DayRange]:
        """Split this range into consecutive chunks of ``length`` days. The last chunk may be shorter."""
        starts = (
            self.first + timedelta(days=offset)
            for offset in range(0, self.length, length)
        )
        return [
            DayRange(start, min(start + timedelta(days=length - 1), self.last))
            for start in starts
        ]

    def covers(self, column: str) -> Column:
        """Return a predicate for dates or timestamps in this range. Spark pushes it down to Parquet."""
        return expr(
            f"date({column}) >= DATE '{self.first}' AND date({column}) <= DATE '{self.last}'"
        )
