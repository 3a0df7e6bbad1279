"""Investor demographics and contact list reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitbook.functions.codes import strict_plan_label
from unitbook.functions.dates import age_years, month_diff
from unitbook.functions.text import client_name, fill_na_text
from unitbook.operators.groups import with_totals
from unitbook.operators.picks import latest_by_id
from unitbook.period import Period, resolve_run_date
from unitbook.plans.balances import filter_orders_with_account, activity_aggregates
from unitbook.plans.holdings import (
    active_holders,
    active_investors,
    stock_entries,
    with_investor,
)
from unitbook.plans.prices import get_latest_navs, join_stock_to_orders
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import UNIT_ORDERS, UNIT_STOCK
from unitbook.storage.scratch import materialise

# Stock entry columns used to value a holding.
_VALUATION_COLUMNS = ("stock_date", "stock_fund_id", "free_units", "is_latest")


def build_investor_demographics(
    registry: Registry, cutoff: date, run_date: date | None = None
) -> DataFrame:
    """Return the profile, total investment and current value for each named investor's accounts.

    Holdings are selected as of the cutoff, but valuation ignores it and uses the free units after
    the snapshot's order at the fund's latest published price. As a result, an account that has
    traded since that order has a null value, and tied prices or stock rows produce one row each.
    ``months_of_investment`` is also measured from the snapshot's order.
    """
    run_date_col = F.lit(resolve_run_date(run_date))
    entries = materialise(_get_relevant_stock_entries(registry, cutoff))
    as_of_entries = entries.filter(F.col("stock_date") <= cutoff).drop(
        *_VALUATION_COLUMNS
    )
    holdings = latest_by_id(as_of_entries, "account_id", "stock_id").filter(
        F.col("remaining_units") > 0
    )
    investors = active_investors(registry, cutoff).filter(
        F.col("investor_name").isNotNull()
    )
    investors = investors.drop("institution_name", "mobile", "email", "employee_code")
    accounts = registry.accounts.join(holdings.drop("stock_id"), "account_id")
    current_value = F.col("free_units") * F.col("sell_price")
    return (
        _with_free_units(
            registry, with_investor(registry, accounts, investors), entries
        )
        .join(
            get_latest_navs(registry).select("fund_id", "sell_price"), "fund_id", "left"
        )
        .join(registry.funds, "fund_id", "left")
        .join(registry.occupations, "occupation_id", "left")
        .select(
            "investor_name",
            "client_code",
            "occupation",
            "reg_no",
            "fund_name",
            age_years("birth_date", run_date_col).alias("age"),
            "gender",
            "mailing_address",
            "total_investment",
            current_value.alias("current_investment"),
            month_diff("order_date", run_date_col).alias("months_of_investment"),
            strict_plan_label().alias("fund_type"),
            "surr_frequency",
        )
        .distinct()
    )


def investor_contacts(registry: Registry, period: Period) -> DataFrame:
    """Return contacts for investors who registered in the period and hold units booked in it.

    Missing values are filled with ``N/A`` after deduplication, so duplicate rows are possible.
    """
    contacts = (
        active_holders(registry, period.end, period.start)
        .select(client_name().alias("client_name"), "client_code", "mobile", "email")
        .distinct()
    )
    return contacts.withColumns(
        {name: fill_na_text(F.col(name)) for name in contacts.columns}
    )


def _get_relevant_stock_entries(registry: Registry, cutoff: date) -> DataFrame:
    """Reduce orders and stock to the few entries per account that the report needs, in one pass.

    Keeps all entries for the account's latest orders, plus the last of its other entries on or
    before the cutoff. Each row includes the account's lifetime totals.
    """
    aggregates = activity_aggregates()
    orders = filter_orders_with_account(registry.unit_orders).drop(
        "units", "status", "settlement"
    )
    orders = with_totals(
        orders, ["account_id"], registry.statistics(UNIT_ORDERS), **aggregates
    )
    orders = orders.withColumn(
        "is_latest", F.col("business_date") == F.col("last_order_date")
    )
    order_columns = ["is_latest", "total_investment", "surr_frequency"]
    entries = (
        stock_entries(
            registry.unit_stock, orders, registry.statistics(UNIT_STOCK), order_columns
        )
        .filter(F.col("is_latest") | (F.col("stock_date") <= cutoff))
        .withColumn("kept_id", F.when(F.col("is_latest"), F.col("stock_id")))
        .withColumnRenamed("fund_id", "stock_fund_id")
    )
    return latest_by_id(entries, ["account_id", "kept_id"], "stock_id").drop("kept_id")


def _with_free_units(
    registry: Registry, holdings: DataFrame, entries: DataFrame
) -> DataFrame:
    """Add ``free_units`` to each holding from its order's latest entries (null if none qualify)."""
    day = F.col("stock_date")
    is_same_fund = F.col("stock_fund_id") == F.col("fund_id")
    has_free_units = F.col("is_latest") & is_same_fund & (F.col("free_units") > 0)
    stock = entries.select("stock_id", "order_id", *_VALUATION_COLUMNS)
    date_aggregates = {
        "last_date": F.max(day),
        "last_free_date": F.max(F.when(has_free_units, day)),
    }
    return (
        join_stock_to_orders(registry, stock, holdings, **date_aggregates)
        .filter(
            (day == F.col("last_date"))
            & (has_free_units | ~day.eqNullSafe(F.col("last_free_date")))
        )
        .withColumn("free_units", F.when(has_free_units, F.col("free_units")))
    )
