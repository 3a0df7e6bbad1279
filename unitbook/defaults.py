"""Default dates and periods for the built-in queries, based on year-end 2024."""

from datetime import date

from unitbook.period import Period

RUN_DATE = date(2025, 1, 1)
YEAR_END = date(2024, 12, 31)
YEAR = Period(date(2024, 1, 1), YEAR_END)
MONTH = Period(date(2024, 12, 1), YEAR_END)
NEXT_QUARTER = Period(RUN_DATE, date(2025, 3, 31))
EXIT_WEEK = Period(date(2025, 2, 16), date(2025, 2, 22))
CONTACT_PERIOD = Period(date(2024, 12, 1), date(2025, 2, 18))
RECENT_RUNS = Period(date(2025, 4, 1), date(2025, 4, 30))
HISTORY = Period(date(2022, 1, 1), date(2025, 3, 31))
