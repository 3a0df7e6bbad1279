"""The daily report's eight month-to-date KPIs and its summary grid.

The count KPIs measure different entities, although their names all contain "investor":

``total_investor``
    Approved investors who are registered and hold units as of the period end.
``total_sip_investor``
    Those investors' savings plans that hold units.
``new_added_investor``
    Client codes of first-time investors who opened an account that has an approved order.
``new_added_sip_investor``
    Savings plans whose first cash transaction falls in the period.
``no_of_full_surrender_investor``
    Client codes whose accounts with a stock entry in the period have no net units left.
``no_of_full_surrender_sip_investor``
    Fully redeemed savings plans. This counts plans because it is netted against new plans.
``total_sell_amount`` and ``total_surrender_amount``
    Purchase and redemption amounts in the period, including those on unknown accounts.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitbook.functions.codes import is_approved, is_sip
from unitbook.functions.numbers import MONEY_TOTAL, count_total, money_total
from unitbook.operators.joins import join_parent, union_by_name
from unitbook.period import Period
from unitbook.plans.account_facts import account_facts, closes_sip, starts_sip
from unitbook.plans.balances import unit_balance
from unitbook.plans.calendar import reporting_period
from unitbook.plans.flows import (
    filter_purchases_and_redemptions,
    net_change,
    total_purchased,
    total_redeemed,
)
from unitbook.plans.holdings import with_investor
from unitbook.plans.movements import investors_with_newcomer_flag
from unitbook.sources.registry import Registry
from unitbook.storage.scratch import materialise

COUNT_KPIS = (
    "total_investor",
    "total_sip_investor",
    "new_added_investor",
    "new_added_sip_investor",
    "no_of_full_surrender_investor",
    "no_of_full_surrender_sip_investor",
)
AMOUNT_KPIS = ("total_sell_amount", "total_surrender_amount")
PLAN_KPIS = (
    "total_sip_investor",
    "new_added_sip_investor",
    "no_of_full_surrender_sip_investor",
)

SALE_ITEM = "Sale"


def compute_daily_kpis(registry: Registry, run_date: date | None = None) -> DataFrame:
    """Compute the eight KPIs as one row, month to date before ``run_date`` (default: today)."""
    return compute_period_kpis(registry, reporting_period(registry, run_date))


def compute_period_kpis(registry: Registry, period: Period) -> DataFrame:
    """Compute the eight KPIs as one row for the given period.

    Accounts are rolled up to investors and then to client codes. Each step is an aggregation, so
    the three distinct counts need neither row expansion nor a second pass.
    """
    clients = (
        _flag_investors(registry, account_facts(registry, period), period)
        .groupBy("client_code")
        .agg(
            F.count_if("is_holding").alias("total_investor"),
            *(
                F.bool_or(flag).alias(flag)
                for flag in ("is_new", "is_emptied", "is_staying")
            ),
            *(F.sum(name).alias(name) for name in PLAN_KPIS),
        )
    )
    has_exited = F.col("is_emptied") & ~F.col("is_staying")
    counts = clients.withColumns(
        {
            "new_added_investor": F.col("is_new").cast("bigint"),
            "no_of_full_surrender_investor": has_exited.cast("bigint"),
        }
    )
    return union_by_name(
        counts, compute_period_amounts(registry.unit_orders, period)
    ).agg(*build_kpi_aggregates())


def compute_period_amounts(
    unit_orders: DataFrame, period: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Sum the period's purchase and redemption amounts, optionally grouped by ``by``."""
    orders = filter_purchases_and_redemptions(unit_orders).filter(
        period.contains("business_date")
    )
    return orders.groupBy(*by).agg(
        total_purchased().alias("total_sell_amount"),
        total_redeemed().alias("total_surrender_amount"),
    )


def build_kpi_aggregates() -> list[Column]:
    """Return aggregate expressions that sum partial KPIs, defaulting to 0 if there is no input."""
    return [
        *(count_total(name).alias(name) for name in COUNT_KPIS),
        *(money_total(name).alias(name) for name in AMOUNT_KPIS),
    ]


def build_summary_grid(kpis: DataFrame) -> DataFrame:
    """Unpivot the KPIs into the daily report's three rows: clients, savings plans and sales."""

    def build_row(item: str, total: str, added: str | None, surrendered: str) -> Column:
        return F.struct(
            F.lit(item).alias("item"),
            F.col(total).cast(MONEY_TOTAL).alias("number_or_sale"),
            (F.col(added) if added else F.lit(None)).cast(MONEY_TOTAL).alias("added"),
            F.col(surrendered).cast(MONEY_TOTAL).alias("surrendered"),
            net_change(added or total, surrendered).alias("net"),
        )

    holders, plans, new_clients, new_plans, exited_clients, closed_plans = COUNT_KPIS
    sold, surrendered = AMOUNT_KPIS
    rows = F.array(
        build_row("Total Client", holders, new_clients, exited_clients),
        build_row("Total SIP", plans, new_plans, closed_plans),
        build_row(SALE_ITEM, sold, None, surrendered),
    )
    return kpis.select(F.inline(rows))


def kpis_by_fund_and_manager(registry: Registry, period: Period) -> DataFrame:
    """Compute the eight KPIs by fund and manager, by fund, by manager and as a grand total.

    ``level`` identifies the grouping set, and the grand total matches :func:`compute_period_kpis`.
    The fund comes from the account and the manager is the investor's agent; nulls form their own
    group. An investor in two funds is counted under each, but only once in the total. Exits are
    evaluated across all funds, so fully redeeming one fund while buying another is not an exit.
    Groups whose KPIs are all 0 are omitted, except for the grand total.
    """
    facts = account_facts(registry, period)
    investors = materialise(_flag_investors(registry, facts, period, by=["fund_id"]))
    retained_clients = (
        investors.filter("is_staying").select("client_code", "is_staying").distinct()
    )
    investors = investors.drop("is_staying")
    flagged = join_parent(
        investors, retained_clients, "client_code", "left", row_id="investor_id"
    )
    amounts = compute_period_amounts(registry.unit_orders, period, by=["account_id"])
    amounts = amounts.join(registry.accounts, "account_id", "left")
    agents = registry.investors.select("investor_id", "agent_id")
    amounts = with_investor(registry, amounts, agents, "left")
    amounts = amounts.select("fund_id", "agent_id", *AMOUNT_KPIS)

    def count_distinct_if(condition: Column, column: str) -> Column:
        return F.count_distinct(F.when(condition, F.col(column)))

    has_exited = F.col("is_emptied") & F.col("is_staying").isNull()
    levels = F.lit(["fund_and_manager", "fund", "manager", "total"])
    # A placeholder row ensures the cube emits a grand total even when the input is empty.
    placeholder = registry.spark.range(1, numPartitions=1).drop("id")
    has_nonzero_kpi = F.greatest(*map(F.abs, COUNT_KPIS + AMOUNT_KPIS)) > 0
    kpi_cube = (
        union_by_name(flagged, amounts, placeholder)
        .cube("fund_id", "agent_id")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            count_distinct_if(F.col("is_holding"), "investor_id").alias(
                "total_investor"
            ),
            count_distinct_if(F.col("is_new"), "client_code").alias(
                "new_added_investor"
            ),
            count_distinct_if(has_exited, "client_code").alias(
                "no_of_full_surrender_investor"
            ),
            *(count_total(name).alias(name) for name in PLAN_KPIS),
            *(money_total(name).alias(name) for name in AMOUNT_KPIS),
        )
        .filter(has_nonzero_kpi | (F.col("level") == "total"))
    )
    managers = registry.managers.select(
        F.col("user_id").alias("agent_id"), F.col("user_name").alias("rm_name")
    )
    enriched = kpi_cube.join(registry.funds, "fund_id", "left").join(
        managers, "agent_id", "left"
    )
    return enriched.select(
        "level",
        "fund_id",
        "fund_name",
        "agent_id",
        "rm_name",
        *COUNT_KPIS,
        *AMOUNT_KPIS,
    )


def build_account_flags(period: Period) -> dict[str, Column]:
    """Return each flag's predicate, to be evaluated on accounts joined with their facts.

    The plan KPIs count flagged accounts, and ``total_investor`` counts investors with an
    ``is_holding`` account. The client KPIs combine the other flags across a client code's accounts.
    """
    has_units = F.col("snapshot_units") > 0
    has_activity = F.col("has_stock_in_period")
    net_units = unit_balance(F.col("net_change"), F.col("net_sides"))
    return {
        "is_holding": has_units,
        "is_new": period.contains("opened_on") & F.col("has_approved_order"),
        "is_emptied": has_activity & (net_units == 0),
        "is_staying": has_activity & (net_units > 0),
        "total_sip_investor": has_units & is_sip(),
        "new_added_sip_investor": starts_sip(period),
        "no_of_full_surrender_sip_investor": closes_sip(),
    }


def build_investor_flags(period: Period) -> dict[str, Column]:
    """Return the investor eligibility predicate for each flag in :func:`build_account_flags`."""
    has_code = F.col("client_code").isNotNull()
    is_active = is_approved() & (F.col("registered_on") <= period.end)
    return {
        "is_holding": is_active,
        "is_new": has_code & F.col("is_newcomer"),
        "is_emptied": has_code & is_approved(),
        "is_staying": has_code & is_approved(),
        "total_sip_investor": is_active,
        "new_added_sip_investor": F.lit(True),
        "no_of_full_surrender_sip_investor": F.lit(True),
    }


def _flag_investors(
    registry: Registry, facts: DataFrame, period: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Return known investors with their KPI flags and savings plan counts.

    ``by`` lists account columns to group by in addition to ``investor_id``.
    """
    account_counts = (
        registry.accounts.join(facts, "account_id")
        .groupBy("investor_id", *by)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in build_account_flags(period).items()
            )
        )
    )
    eligible_counts = {
        name: F.when(is_eligible, F.col(name)).otherwise(0)
        for name, is_eligible in build_investor_flags(period).items()
    }
    return (
        account_counts.join(
            investors_with_newcomer_flag(registry, period), "investor_id"
        )
        .withColumns(
            {
                name: n if name in PLAN_KPIS else n > 0
                for name, n in eligible_counts.items()
            }
        )
        .select("investor_id", "client_code", "agent_id", *by, *eligible_counts)
    )
