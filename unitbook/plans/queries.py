"""Predefined queries over a registry directory that return the reports' detail rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.defaults import MONTH, YEAR_END
from unitbook.operators.joins import join_as_of, mark_not_in
from unitbook.period import Period
from unitbook.plans import balances, calendar, holdings, movements, prices
from unitbook.sources.registry import Registry

_SNAPSHOT_COLUMNS = ("stock_id", "order_id", "stock_date", "remaining_units")


def reporting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month-to-date reporting period for each run date."""
    return calendar.reporting_periods(Registry.from_parquet(spark, data_dir))


def previous_business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last business day before each order, i.e. the latest close available at order time."""
    registry = Registry.from_parquet(spark, data_dir)
    orders = registry.unit_orders.select("order_id", "business_date")
    business_days = registry.business_days.toDF("previous_business_date")
    return join_as_of(
        orders,
        business_days,
        [],
        F.date_sub("business_date", 1),
        "previous_business_date",
    )


def account_snapshots(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Each account's latest stock row as of the cutoff, regardless of balance."""
    snapshots = holdings.get_latest_snapshots(
        Registry.from_parquet(spark, data_dir), cutoff
    )
    return snapshots.select("account_id", *_SNAPSHOT_COLUMNS)


def active_holdings(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_END
) -> DataFrame:
    """The register of holders: approved investors' accounts with units at the cutoff."""
    accounts = holdings.active_holdings(Registry.from_parquet(spark, data_dir), cutoff)
    return accounts.select(
        "account_id", "investor_id", "fund_id", "plan_type_id", *_SNAPSHOT_COLUMNS
    )


def account_unit_balances(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Each account's net units and its units held at the cutoff, both derived from orders."""
    return balances.unit_balances(Registry.from_parquet(spark, data_dir), cutoff)


def net_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's sell minus surrender units over all time."""
    return account_unit_balances(spark, data_dir).drop("units_held")


def units_held(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Each account's sell and dividend minus surrender units at the cutoff."""
    return account_unit_balances(spark, data_dir, cutoff).drop("net_units")


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's lifetime order count, total investment and surrender count."""
    return balances.account_activity(Registry.from_parquet(spark, data_dir).unit_orders)


def account_first_last_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's first cash transaction by date and its last by id."""
    return balances.first_and_last_txns(
        Registry.from_parquet(spark, data_dir).cash_txns
    )


def latest_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last published prices of each account's fund, with a row for each tied price."""
    registry = Registry.from_parquet(spark, data_dir)
    navs = prices.get_latest_navs(registry)
    return registry.accounts.join(navs, "fund_id").select("account_id", *navs.columns)


def current_free_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's current unpledged units, valued at its fund's last published price."""
    return prices.get_current_free_units(Registry.from_parquet(spark, data_dir))


def new_investor_accounts(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """The accounts that first-time investors opened in the period."""
    return movements.new_investor_accounts(
        Registry.from_parquet(spark, data_dir), period
    )


def new_client_check(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Whether each account opened in the period has a client code that no earlier account has.

    ``is_new`` follows SQL ``NOT IN`` semantics and is null when a null code makes the result
    unknown. ``unmatched`` treats those unknown results as true.
    """
    registry = Registry.from_parquet(spark, data_dir)
    client_codes = movements.client_codes(registry)
    accounts = registry.accounts.filter(period.contains("opened_on"))
    opened_accounts = holdings.with_investor(registry, accounts, client_codes, "left")
    opened_accounts = opened_accounts.select("account_id", "client_code")
    existing_investors = movements.get_existing_investors(registry, period).join(
        client_codes, "investor_id", "left"
    )
    return mark_not_in(
        opened_accounts, existing_investors, "client_code"
    ).withColumnRenamed("not_in", "is_new")


def sip_starts_and_closures(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """The savings plans (SIPs) that started or closed in the period."""
    return movements.sip_movements(Registry.from_parquet(spark, data_dir), period)


def full_exits(spark: SparkSession, data_dir: str, period: Period = MONTH) -> DataFrame:
    """The accounts counted as full exits, flagging clients who hold units in other accounts."""
    registry = Registry.from_parquet(spark, data_dir)
    exits = movements.flag_exits_with_holdings(
        registry, movements.get_full_exits(registry, period)
    )
    return exits.select("account_id", "investor_id", "client_code", "holds_elsewhere")


def realized_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """The realized cash gain or loss of each fully redeemed account."""
    return movements.compute_realized_returns(Registry.from_parquet(spark, data_dir))
