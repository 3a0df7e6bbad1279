"""Forecast each fund's monthly purchase count."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitbook.functions.codes import is_purchase
from unitbook.functions.dates import month_diff, month_start
from unitbook.plans.flows import with_account
from unitbook.sources.registry import Registry

_TREND_MONTHS = 12
_LEVEL_MONTHS = 3


def fund_sales_forecast(
    registry: Registry, cutoff: date, months_ahead: int = 3
) -> DataFrame:
    """Forecast monthly purchase counts after ``cutoff`` (a month end), with actuals and a baseline.

    Most purchases are recurring instalments, so the level is the mean of recent months. It is
    extrapolated along the trailing year's least-squares trend. The baseline is that year's mean.
    Orders dated and accounts opened after the cutoff are excluded from the forecast.
    """
    month = F.col("month")
    known_count = F.col("known_count")
    cutoff_month = month_start(F.lit(cutoff))
    start_date = F.add_months(cutoff_month, 1 - _TREND_MONTHS)
    end_date = F.last_day(F.add_months(cutoff_month, months_ahead))
    was_open = F.col("opened_on").isNull() | (F.col("opened_on") <= cutoff)
    in_range = F.col("business_date").between(start_date, end_date)
    counts = (
        with_account(
            registry.unit_orders.filter(is_purchase() & in_range), registry.accounts
        )
        .groupBy("fund_id", month_diff(cutoff_month, "business_date").alias("month"))
        .agg(
            F.count("*").alias("actual_count"),
            F.count_if(was_open & (F.col("business_date") <= cutoff)).alias(
                "known_count"
            ),
        )
    )
    # Offsets are relative to the cutoff month, which is 0.
    month_offsets = F.explode(F.sequence(F.lit(1 - _TREND_MONTHS), F.lit(months_ahead)))
    series = (
        registry.funds.select("fund_id", month_offsets.alias("month"))
        .join(counts, ["fund_id", "month"], "left")
        .fillna({"actual_count": 0, "known_count": 0})
    )
    fund_window = Window.partitionBy("fund_id")
    is_past = month <= 0
    is_recent = month.between(1 - _LEVEL_MONTHS, 0)
    level = F.avg(F.when(is_recent, known_count)).over(fund_window)
    trend = F.regr_slope(F.when(is_past, known_count), month).over(fund_window)
    months_from_level_midpoint = month + (_LEVEL_MONTHS - 1) / 2
    forecasts = series.select(
        "fund_id",
        F.add_months(cutoff_month, month).alias("month_start"),
        "actual_count",
        F.avg(F.when(is_past, F.col("actual_count")))
        .over(fund_window)
        .alias("baseline"),
        F.greatest(level + trend * months_from_level_midpoint, F.lit(0.0)).alias(
            "forecast"
        ),
    )
    return forecasts.filter(F.col("month_start") > cutoff)
