"""Entry points for analytics queries over a registry data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from unitbook.analytics import (
    assets,
    clients,
    dealing,
    flows,
    holders,
    returns,
    savings_plans,
    statements,
)
from unitbook.defaults import HISTORY, RUN_DATE, YEAR, YEAR_END
from unitbook.period import Period
from unitbook.sources.registry import Registry
from unitbook.storage.scratch import resolve_output_path


def fund_assets_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units outstanding and assets per fund and business day."""
    return assets.fund_assets_daily(Registry.from_parquet(spark, data_dir))


def month_end_holdings(
    spark: SparkSession,
    data_dir: str,
    months: Period = HISTORY,
    output_dir: str | None = None,
) -> DataFrame:
    """Store and return every account's balance at each month end."""
    path = resolve_output_path(spark, output_dir, "month_end_holdings")
    return assets.store_month_end_holdings(
        Registry.from_parquet(spark, data_dir), path, months
    )


def investor_portfolio_value(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Return each investor's portfolio value as of the cutoff."""
    return assets.investor_portfolio_value(
        Registry.from_parquet(spark, data_dir), cutoff
    )


def manager_average_book(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Return each manager's average daily assets under management."""
    return assets.manager_average_book(Registry.from_parquet(spark, data_dir), period)


def fund_unit_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's monthly unit roll-forward from opening to closing balance."""
    return assets.fund_unit_rollforward(Registry.from_parquet(spark, data_dir))


def top_holders_per_fund(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Return the ten largest holders of each fund."""
    return holders.top_holders_per_fund(Registry.from_parquet(spark, data_dir), cutoff)


def holder_concentration(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Compute each fund's holder concentration as a measure of redemption risk."""
    return holders.holder_concentration(Registry.from_parquet(spark, data_dir), cutoff)


def fund_holder_overlap(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Count the common holders of each pair of funds."""
    return holders.fund_holder_overlap(Registry.from_parquet(spark, data_dir), cutoff)


def demographic_breakdown(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = YEAR_END,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Count holders by age band, gender and occupation."""
    return holders.demographic_breakdown(
        Registry.from_parquet(spark, data_dir), cutoff, run_date
    )


def dormant_holdings(
    spark: SparkSession, data_dir: str, quiet: Period = YEAR
) -> DataFrame:
    """Return accounts that hold units but whose investor placed no orders in the period."""
    return holders.dormant_holdings(Registry.from_parquet(spark, data_dir), quiet)


def investor_movement_monthly(
    spark: SparkSession, data_dir: str, months: Period = HISTORY
) -> DataFrame:
    """Count total, first-time, returning and departed holders at each month end."""
    return holders.investor_movement_monthly(
        Registry.from_parquet(spark, data_dir), months
    )


def flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, redemptions and investor counts by fund, plan and month, with totals."""
    return flows.flow_rollup(Registry.from_parquet(spark, data_dir))


def month_to_date_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report's month-to-date flows per fund and business day."""
    return flows.month_to_date_flows(Registry.from_parquet(spark, data_dir))


def rounded_account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly purchases and redemptions, rounded and formatted."""
    return flows.rounded_account_flows(Registry.from_parquet(spark, data_dir))


def settlement_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each fund's monthly purchase orders by settlement outcome."""
    return flows.settlement_outcomes(Registry.from_parquet(spark, data_dir))


def fund_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redemptions whose investor bought another fund within a week."""
    return flows.fund_switches(Registry.from_parquet(spark, data_dir))


def sip_cohort_retention(
    spark: SparkSession, data_dir: str, through: date = HISTORY.end
) -> DataFrame:
    """Compute monthly savings plan retention by first-payment cohort."""
    return savings_plans.sip_cohort_retention(
        Registry.from_parquet(spark, data_dir), through
    )


def sip_payment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each savings plan's streaks of consecutive monthly payments."""
    return savings_plans.sip_payment_streaks(Registry.from_parquet(spark, data_dir))


def sip_arrears(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Return savings plans in arrears that still hold units, for manager follow-up."""
    return savings_plans.sip_arrears(Registry.from_parquet(spark, data_dir), cutoff)


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement lines for every account, with running units and net investment."""
    return statements.account_statement(Registry.from_parquet(spark, data_dir))


def fifo_redemption_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match redeemed units to their acquisition lots in FIFO order."""
    return statements.fifo_redemption_lots(Registry.from_parquet(spark, data_dir))


def realized_gains_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute short- and long-term realized gains per investor and year."""
    return statements.realized_gains_by_year(Registry.from_parquet(spark, data_dir))


def average_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving-average cost basis of each account's remaining units."""
    return statements.average_cost_basis(Registry.from_parquet(spark, data_dir))


def money_weighted_return(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Compute each account's annualised money-weighted return up to the cutoff."""
    return returns.money_weighted_return(Registry.from_parquet(spark, data_dir), cutoff)


def approx_active_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fund's distinct active investors per month and trailing year."""
    return dealing.active_investors(Registry.from_parquet(spark, data_dir))


def approx_order_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of order amounts by fund and kind."""
    return dealing.order_size_quantiles(Registry.from_parquet(spark, data_dir))


def common_ticket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent purchase amounts."""
    return dealing.common_ticket_sizes(Registry.from_parquet(spark, data_dir))


def client_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per client code, with the latest non-blank contact details."""
    return clients.client_master(Registry.from_parquet(spark, data_dir))


def linked_investor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group investors transitively linked by a shared client code, mobile number or email."""
    return clients.linked_investor_groups(Registry.from_parquet(spark, data_dir))
