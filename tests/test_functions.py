from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import day
from tests.compare import collect_rows
from unitbook import Period
from unitbook.functions import codes, dates, numbers, text
from unitbook.period import resolve_run_date


@pytest.fixture
def evaluate(spark):
    def evaluate_on_literals(function, *args):
        return collect_rows(spark.range(1).select(function(*map(F.lit, args))))[0][0]

    return evaluate_on_literals


@pytest.mark.parametrize(
    ("start", "end", "months", "years"),
    [
        ("2024-01-31", "2024-02-01", 1, 0),
        ("2024-01-01", "2024-01-31", 0, 0),
        ("2024-12-31", "2025-01-01", 1, 1),
        ("2025-03-01", "2024-12-31", -3, -1),
    ],
)
def test_date_diffs_count_calendar_boundaries_crossed(
    evaluate, start, end, months, years
):
    assert evaluate(dates.month_diff, day(start), day(end)) == months
    assert evaluate(dates.year_diff, day(start), day(end)) == years


@pytest.mark.parametrize(
    ("on", "age"),
    [("2025-02-27", 44), ("2025-02-28", 45), ("2024-02-28", 43), ("2024-02-29", 44)],
)
def test_leap_day_birthday_falls_on_feb_28_in_non_leap_years(evaluate, on, age):
    assert evaluate(dates.age_years, day("1980-02-29"), day(on)) == age


def test_formatted_dates_are_zero_padded(evaluate):
    assert evaluate(dates.format_iso_date, day("2025-03-04")) == "2025-03-04"
    assert evaluate(dates.format_report_date, day("2025-03-04")) == "04-03-2025"


def test_hour_truncation_uses_utc(evaluate, configure):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    timestamp = datetime(1969, 12, 31, 23, 10, tzinfo=UTC)
    assert evaluate(dates.utc_hour_start, timestamp) == timestamp.replace(minute=0)


@pytest.mark.parametrize(
    ("number", "shown"),
    [
        ("0.00", "0"),
        ("0.50", "0.5"),
        ("-0.0004", "0"),
        ("100", "100"),
        ("999.9996", "1,000"),
        ("100000", "1,00,000"),
        ("1234.5678", "1,234.568"),
        ("-1234567.50", "-12,34,567.5"),
        ("12345678901234567890.01", "1,23,45,67,89,01,23,45,67,890.01"),
    ],
)
def test_amounts_are_grouped_in_lakhs_and_crores(evaluate, number, shown):
    assert evaluate(numbers.format_indian, Decimal(number)) == shown


@pytest.mark.parametrize(
    ("number", "whole"), [("2.5", 3), ("-2.5", -2), ("-2.51", -3), ("0.49", 0)]
)
def test_ties_round_towards_positive_infinity(evaluate, number, whole):
    assert evaluate(numbers.round_half_ceiling, Decimal(number)) == whole


def test_market_value_keeps_eight_decimal_places_for_max_precision_units(evaluate):
    def compute_market_value(units, price):
        return numbers.market_value(
            units.cast("decimal(38,4)"), price.cast("decimal(12,4)")
        )

    assert evaluate(
        compute_market_value, Decimal("1.0001"), Decimal("1.0001")
    ) == Decimal("1.00020001")


@pytest.mark.parametrize(
    ("value", "shown"), [(None, "N/A"), ("", "N/A"), (" ", " "), ("x", "x")]
)
def test_fill_na_text_replaces_only_null_and_empty_strings(evaluate, value, shown):
    assert evaluate(text.fill_na_text, value) == shown


@pytest.mark.parametrize(
    ("flag", "normal"), [("SeLL  ", "sell"), (" sell", " sell"), ("H\t", "h\t")]
)
def test_normalise_flag_only_lowercases_and_trims_trailing_spaces(
    evaluate, flag, normal
):
    assert evaluate(codes.normalise_flag, flag) == normal


def test_period_bounds_are_inclusive():
    period = Period(day("2024-01-31"), day("2024-03-30"))
    assert period.days == 60
    assert period.month_ends() == [day("2024-01-31"), day("2024-02-29")]
    with pytest.raises(ValueError, match="cannot start"):
        Period(period.end, period.start)


def test_run_date_defaults_to_today():
    assert date.today() <= resolve_run_date() <= date.today()
    assert resolve_run_date(day("2025-01-01")) == day("2025-01-01")
