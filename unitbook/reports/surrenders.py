"""Outflow reports: savings-plan (SIP) surrenders and full client exits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitbook.functions.codes import SURRENDER, is_kind, is_sip, plan_label
from unitbook.functions.dates import month_diff
from unitbook.functions.numbers import money_total
from unitbook.operators.joins import join_parent
from unitbook.operators.key_filter import prefilter_by_keys
from unitbook.period import Period
from unitbook.plans.balances import first_and_last_txns
from unitbook.plans.flows import net_change, with_account
from unitbook.plans.holdings import with_investor
from unitbook.plans.movements import get_full_exits
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import UNIT_STOCK
from unitbook.storage.scratch import materialise


def build_sip_surrenders(registry: Registry, period: Period) -> DataFrame:
    """List the period's SIP surrenders with investment duration, remaining units and manager.

    Orders of any status are included. The result has one row per stock row of the order and manager
    matching the investor's employee code; duplicates are kept. Duration is measured from account
    opening to the start of the period. Stock rows for other orders are filtered out during the
    scan.
    """
    orders = registry.unit_orders.filter(
        period.contains("business_date") & is_kind(SURRENDER)
    )
    investors = registry.investors.select(
        "investor_id", "investor_name", "employee_code"
    )
    sip_accounts = with_investor(
        registry, registry.accounts.filter(is_sip()), investors
    )
    stock = registry.unit_stock.select("stock_id", "order_id", "remaining_units")
    stock = prefilter_by_keys(stock, orders, "order_id")
    key_statistics = registry.statistics(UNIT_STOCK)
    surrenders = with_account(orders, sip_accounts)
    return (
        join_parent(
            stock, surrenders, "order_id", row_id="stock_id", keys_of=key_statistics
        )
        .join(registry.funds, "fund_id")
        .join(registry.managers, "employee_code")
        .select(
            "reg_no",
            "investor_name",
            "fund_name",
            F.col("opened_on").alias("first_date_of_investment"),
            month_diff("opened_on", F.lit(period.start)).alias("duration_in_months"),
            F.col("amount").alias("surrender_amount"),
            F.col("remaining_units").alias("unit_held"),
            F.col("user_name").alias("rm_name"),
        )
    )


def build_full_surrender_details(registry: Registry, period: Period) -> DataFrame:
    """List clients who fully exited in the period, with contact, manager, fund and last payment.

    An exit is included only if it matches a manager (on agent id), a fund and a cash transaction.
    ``surrender_amount`` is the last transaction entered. ``total_return`` is the amount paid out
    minus the amount paid in, summed over accounts whose other output columns are identical.
    Cash transactions for other accounts are filtered out during the scan.
    """
    exits = materialise(get_full_exits(registry, period))
    exit_details = (
        exits.join(
            registry.managers.withColumnRenamed("user_id", "agent_id"), "agent_id"
        )
        .join(registry.funds, "fund_id")
        .join(
            first_and_last_txns(
                prefilter_by_keys(registry.cash_txns, exits, "account_id")
            ),
            "account_id",
        )
    )
    return exit_details.groupBy(
        "investor_name",
        "client_code",
        F.col("user_name").alias("rm_name"),
        "mobile",
        "email",
        "fund_name",
        plan_label().alias("investment_type"),
        F.col("first_date").alias("first_date_of_investment"),
        F.col("last_amount").alias("surrender_amount"),
    ).agg(money_total(net_change("paid_out", "paid_in")).alias("total_return"))
