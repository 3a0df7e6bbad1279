"""Investor portfolios and fund co-occurrence counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_portfolios(accounts: DataFrame) -> DataFrame:
    """Collect each investor's distinct ``funds`` into a sorted array, bounded by the fund count."""
    funds = F.sort_array(F.collect_set("fund_id"))
    return accounts.groupBy("investor_id").agg(funds.alias("funds"))


def count_portfolios(investor_portfolios: DataFrame) -> DataFrame:
    """Count the ``investors`` for each distinct set of ``funds``."""
    return investor_portfolios.groupBy("funds").agg(F.count("*").alias("investors"))


def count_common_holders(portfolio_counts: DataFrame) -> DataFrame:
    """Count the investors in both funds of each ordered pair (``fund_a``, ``fund_b``).

    A fund paired with itself gives its own investor count. Pairs are generated per distinct fund
    set, so this step scales with the number of distinct portfolios rather than investors.
    """
    return (
        portfolio_counts.withColumn("fund_a", F.explode("funds"))
        .withColumn("fund_b", F.explode("funds"))
        .groupBy("fund_a", "fund_b")
        .agg(F.sum("investors").alias("common_holders"))
    )
