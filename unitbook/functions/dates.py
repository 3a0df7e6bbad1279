"""Date arithmetic and formatting that follow the reports' conventions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECONDS_PER_HOUR = 3_600_000_000


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def year_diff(start: Column | str, end: Column | str) -> Column:
    """Count the year boundaries crossed: 31 December to 1 January is 1. May be negative."""
    return F.year(end) - F.year(start)


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries crossed: 31 January to 1 February is 1. May be negative."""
    return year_diff(start, end) * 12 + F.month(end) - F.month(start)


def add_years(day: Column | str, years: Column | int) -> Column:
    """Add years to a date. 29 February becomes 28 February in a non-leap year."""
    return F.add_months(day, years * 12)


def age_years(birth_date: Column | str, on: Column) -> Column:
    """Return the age in completed years as of ``on``, or null if the birth date is null."""
    years = year_diff(birth_date, on)
    return years - (add_years(birth_date, years) > on).cast("int")


def months_spanned(start: Column | str, end: Column | str) -> Column:
    """Return an array of the first day of each month from ``start`` to ``end``, inclusive."""
    offsets = F.sequence(F.lit(0), month_diff(start, end))
    return F.transform(offsets, lambda offset: F.add_months(month_start(start), offset))


def utc_hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, even in a session time zone with a half-hour offset."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROSECONDS_PER_HOUR)))


def format_iso_date(day: Column | str) -> Column:
    """Format a date as ``2024-12-31``."""
    return F.date_format(day, "yyyy-MM-dd")


def format_report_date(day: Column | str) -> Column:
    """Format a date as ``31-12-2024`` for report labels."""
    return F.date_format(day, "dd-MM-yyyy")
