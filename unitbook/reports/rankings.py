"""Rank relationship managers by sales on the savings plans they opened.

A *conversion* is an approved sell order, regardless of date or settlement, so a plan with three
paid instalments counts three times. The manager is the investor's agent.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitbook.functions.codes import SELL, is_approved, is_kind, is_sip
from unitbook.functions.dates import month_start
from unitbook.functions.numbers import MONEY_TOTAL, format_indian
from unitbook.operators.picks import with_serial_number
from unitbook.period import Period
from unitbook.plans.holdings import with_investor
from unitbook.sources.registry import Registry


def compute_manager_sip_sales(registry: Registry, period: Period) -> DataFrame:
    """Aggregate conversions and sales amounts by manager for plans opened in the period.

    Rows are grouped by the investor's employee code as well as the manager's name. The code is then
    dropped, so a name can appear more than once. Investors without a known manager get a null name.
    """
    managers = registry.managers.select(
        F.col("user_id").alias("agent_id"), F.col("user_name").alias("name")
    )
    return (
        _aggregate_sales_by_plan(registry, period.contains("opened_on"))
        .join(managers, "agent_id", "left")
        .groupBy("employee_code", "name")
        .agg(*_build_sales_aggregates())
        .drop("employee_code")
    )


def sip_ranking(registry: Registry, period: Period) -> DataFrame:
    """Number the rows of :func:`compute_manager_sip_sales` in rank order.

    The order is conversions descending, amount descending, then name ascending, with nulls last.
    """
    sort_keys = [
        -F.col("conversion"),
        F.col("total_amount").isNull(),
        -F.col("total_amount"),
        F.col("name").isNull(),
        F.col("name"),
    ]
    ranked = with_serial_number(
        compute_manager_sip_sales(registry, period), sort_keys, "serial_no"
    )
    return ranked.withColumns(
        {
            "serial_no": F.col("serial_no").cast("int"),
            "amount": format_indian(F.col("total_amount")),
        }
    )


def build_manager_monthly_ranking(registry: Registry) -> DataFrame:
    """Rank managers for each month in which plans were opened, with their previous month's rank.

    Ties share a rank and leave a gap after it.
    """
    # Both windows operate on at most one row per manager and month.
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("conversion"), F.desc_nulls_last("total_amount")
    )
    manager_window = Window.partitionBy("user_id").orderBy("month_start")
    ranked_last_month = F.lag("month_start").over(manager_window) == F.add_months(
        "month_start", -1
    )
    return (
        _aggregate_sales_by_plan(registry, F.col("opened_on").isNotNull())
        .groupBy(
            month_start("opened_on").alias("month_start"),
            F.col("agent_id").alias("user_id"),
        )
        .agg(*_build_sales_aggregates())
        .join(registry.managers, "user_id")
        .select("month_start", "user_id", "user_name", "conversion", "total_amount")
        .withColumn("month_rank", F.rank().over(rank_window))
        .withColumn(
            "previous_rank",
            F.when(ranked_last_month, F.lag("month_rank").over(manager_window)),
        )
    )


def _aggregate_sales_by_plan(registry: Registry, opened_filter: Column) -> DataFrame:
    """Pre-aggregate sales to one row per savings plan so high-volume accounts do not skew joins."""
    sales = (
        registry.unit_orders.filter(is_approved() & is_kind(SELL))
        .groupBy("account_id")
        .agg(F.count("*").alias("conversion"), F.sum("amount").alias("total_amount"))
    )
    plans = registry.accounts.filter(is_sip() & opened_filter)
    investors = registry.investors.select("investor_id", "agent_id", "employee_code")
    return with_investor(registry, plans.join(sales, "account_id"), investors)


def _build_sales_aggregates() -> list[Column]:
    return [
        F.sum("conversion").alias("conversion"),
        F.sum("total_amount").cast(MONEY_TOTAL).alias("total_amount"),
    ]
