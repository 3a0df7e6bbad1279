"""Predefined queries over a registry folder."""

from pyspark.sql import DataFrame, SparkSession

from unitbook.defaults import MONTH
from unitbook.period import Period
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import ACCOUNTS, FUNDS, UNIT_ORDERS, Table
from unitbook.sources.statements import run_statement

NET_REDEEMERS_STATEMENT = """
WITH dealt AS (
    SELECT account_id, kind, amount
    FROM unit_orders
    WHERE business_date BETWEEN :start AND :end
      AND status = 'approved'
      AND (kind = 'surr' OR (kind = 'sell' AND settlement = 'h'))
)
SELECT account_id, fund_name, purchased, redeemed
FROM (
    SELECT account_id,
           coalesce(sum(amount) FILTER (WHERE kind = 'sell'), 0) AS purchased,
           coalesce(sum(amount) FILTER (WHERE kind = 'surr'), 0) AS redeemed
    FROM dealt
    GROUP BY account_id
) AS totals
JOIN accounts USING (account_id)
LEFT JOIN funds USING (fund_id)
WHERE redeemed > purchased
"""


def scan_table(
    spark: SparkSession, data_dir: str, table: Table = UNIT_ORDERS
) -> DataFrame:
    """Read one table, validating its schema and normalising its flags."""
    return Registry.from_parquet(spark, data_dir).normalised(table)


def net_redeemers(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return accounts whose redemptions exceeded their purchases in the period, using SQL."""
    return run_statement(
        Registry.from_parquet(spark, data_dir),
        NET_REDEEMERS_STATEMENT,
        {"start": period.start, "end": period.end},
        tables=(UNIT_ORDERS, ACCOUNTS, FUNDS),
    )
