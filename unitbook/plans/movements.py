"""New investors, SIP starts and closures, and exits in a period: the daily report's detail rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitbook.functions.codes import is_approved, is_redemption, is_sip
from unitbook.functions.numbers import ratio, zero_if_null
from unitbook.operators.joins import join_parent
from unitbook.operators.key_filter import might_contain, prefilter_by_keys
from unitbook.period import Period
from unitbook.plans.account_facts import account_facts, closes_sip, starts_sip
from unitbook.plans.balances import filter_orders_with_account, net_units
from unitbook.plans.flows import net_change, total_purchased, total_redeemed
from unitbook.plans.holdings import (
    get_registry_stock_entries,
    get_latest_snapshots,
    with_investor,
)
from unitbook.sources.registry import Registry
from unitbook.storage.scratch import materialise


def get_existing_investors(registry: Registry, period: Period) -> DataFrame:
    """Return the distinct ids of investors who opened an account before the period."""
    prior_accounts = registry.accounts.filter(F.col("opened_on") < period.start)
    return prior_accounts.select("investor_id").distinct()


def client_codes(registry: Registry) -> DataFrame:
    """Return each investor's id and client code."""
    return registry.investors.select("investor_id", "client_code")


def investors_with_newcomer_flag(registry: Registry, period: Period) -> DataFrame:
    """Return investors with ``is_newcomer``, true if they opened no account before the period."""
    existing_investors = get_existing_investors(registry, period).withColumn(
        "is_newcomer", F.lit(False)
    )
    return registry.investors.join(existing_investors, "investor_id", "left").fillna(
        {"is_newcomer": True}
    )


def new_investor_accounts(registry: Registry, period: Period) -> DataFrame:
    """Return accounts opened in the period by investors who had opened none before it.

    Matching is on ``investor_id``, so a client who registers again counts as new.
    """
    approved_order_accounts = (
        registry.unit_orders.filter(is_approved()).select("account_id").distinct()
    )
    opened_accounts = (
        registry.accounts.filter(period.contains("opened_on"))
        .join(
            approved_order_accounts.withColumn("has_approved_order", F.lit(True)),
            "account_id",
            "left",
        )
        .fillna({"has_approved_order": False})
    )
    new_accounts = with_investor(
        registry, opened_accounts, get_existing_investors(registry, period), "left_anti"
    )
    new_accounts = with_investor(registry, new_accounts, client_codes(registry), "left")
    return new_accounts.select(
        "account_id", "investor_id", "client_code", "opened_on", "has_approved_order"
    )


def sip_movement_dates(registry: Registry, period: Period) -> DataFrame:
    """Return each SIP account's ``started`` and ``closed`` dates, null if not in the period."""
    sip_accounts = registry.accounts.filter(is_sip()).join(
        account_facts(registry, period), "account_id"
    )
    return with_investor(
        registry, sip_accounts, registry.investors.select("investor_id")
    ).select(
        "account_id",
        F.when(starts_sip(period), F.col("first_txn_date")).alias("started"),
        F.when(closes_sip(), F.col("last_posted_order_date")).alias("closed"),
    )


def sip_movements(registry: Registry, period: Period) -> DataFrame:
    """Return one row per SIP start or closure in the period. An account may have both."""
    movement_dates = sip_movement_dates(registry, period)
    return movement_dates.unpivot(
        "account_id", ["started", "closed"], "movement", "movement_date"
    ).dropna()


def get_full_exits(registry: Registry, period: Period) -> DataFrame:
    """Return the accounts of clients who fully exited in the period, with their contact details.

    Only approved investors' accounts with a stock entry in the period are candidates. A candidate
    is an exit if its net units are 0 and no candidate with the same client code has positive net
    units. Units in inactive accounts do not prevent an exit, and null client codes never match.
    Each row includes the account's lifetime ``paid_in`` and ``paid_out``. Orders of inactive
    accounts are filtered out at scan time, so shuffle size scales with the period's activity.
    """
    entries = get_registry_stock_entries(registry, period.end, period.start)
    active_account_ids = materialise(entries.select("account_id").distinct())
    investors = registry.investors.filter(is_approved()).select(
        "investor_id", "investor_name", "client_code", "mobile", "email", "agent_id"
    )
    account_prefilter = might_contain(active_account_ids, "account_id")
    accounts = (
        registry.accounts.filter(account_prefilter)
        .join(active_account_ids, "account_id", "left_semi")
        .join(
            _aggregate_lifetime_totals(registry.unit_orders.filter(account_prefilter)),
            "account_id",
        )
        .filter(F.col("net_units") >= 0)
    )
    candidates = materialise(with_investor(registry, accounts, investors))
    codes_with_units = (
        candidates.filter(F.col("net_units") > 0).select("client_code").distinct()
    )
    zero_balance_accounts = candidates.filter(F.col("net_units") == 0)
    return join_parent(
        zero_balance_accounts,
        codes_with_units,
        "client_code",
        "left_anti",
        row_id="account_id",
    )


def flag_exits_with_holdings(registry: Registry, exits: DataFrame) -> DataFrame:
    """Add ``holds_elsewhere``, true if an exit's client code has positive net units in any account.

    Only orders of accounts with those client codes are aggregated.
    """
    exits = materialise(exits)
    matching_investors = prefilter_by_keys(client_codes(registry), exits, "client_code")
    accounts = registry.accounts.select("account_id", "investor_id")
    accounts = prefilter_by_keys(accounts, matching_investors, "investor_id")
    accounts = materialise(with_investor(registry, accounts, matching_investors))
    totals = _aggregate_lifetime_totals(
        prefilter_by_keys(registry.unit_orders, accounts, "account_id")
    )
    codes_with_units = (
        accounts.join(totals.filter(F.col("net_units") > 0), "account_id", "left_semi")
        .select("client_code", F.lit(True).alias("holds_elsewhere"))
        .distinct()
    )
    flagged_exits = join_parent(
        exits, codes_with_units, "client_code", "left", row_id="account_id"
    )
    return flagged_exits.fillna({"holds_elsewhere": False})


def compute_realized_returns(registry: Registry) -> DataFrame:
    """Compute the cash gain or loss of accounts with a redemption and a zero or null balance."""
    zero_balance_snapshots = get_latest_snapshots(registry).filter(
        zero_if_null("remaining_units") == 0
    )
    totals = _aggregate_lifetime_totals(registry.unit_orders).filter(
        F.col("redemption_count") > 0
    )
    gain = net_change("paid_out", "paid_in")
    paid_in = F.col("paid_in")
    return (
        registry.accounts.join(zero_balance_snapshots, "account_id", "left_semi")
        .join(totals, "account_id")
        .select(
            "account_id",
            "investor_id",
            "paid_in",
            "paid_out",
            gain.alias("total_return"),
            F.when(paid_in > 0, ratio(gain, paid_in)).alias("return_ratio"),
        )
    )


def _aggregate_lifetime_totals(unit_orders: DataFrame) -> DataFrame:
    return (
        filter_orders_with_account(unit_orders)
        .groupBy("account_id")
        .agg(
            net_units().alias("net_units"),
            total_purchased().alias("paid_in"),
            total_redeemed().alias("paid_out"),
            F.count_if(is_redemption()).alias("redemption_count"),
        )
    )
