"""The date range that a report covers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar dates from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"A period cannot start on {self.start} and end on {self.end}"
            )

    @classmethod
    def parse(cls, text: str) -> Period:
        """Read a period written like ``2024-12-01:2024-12-31``."""
        start, _, end = text.partition(":")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @classmethod
    def month_to_date(cls, end: date) -> Period:
        """Return the period from the first day of ``end``'s month through ``end``."""
        return cls(end.replace(day=1), end)

    @property
    def days(self) -> int:
        """The number of days covered."""
        return (self.end - self.start).days + 1

    def contains(self, column: str) -> Column:
        """Check whether a date column falls within the period. Supports predicate pushdown."""
        return F.col(column).between(self.start, self.end)

    def month_ends(self) -> list[date]:
        """Return the month-end dates within the period, in ascending order."""
        days = (self.start + timedelta(days=offset) for offset in range(self.days))
        return [day for day in days if (day + ONE_DAY).day == 1]


def resolve_run_date(run_date: date | None = None) -> date:
    """Return the job's run date, defaulting to today."""
    return run_date or date.today()
