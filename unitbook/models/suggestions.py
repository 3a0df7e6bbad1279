"""Recommend funds to each investor based on fund co-occurrence across portfolios."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitbook.operators.joins import join_summary
from unitbook.plans.portfolios import (
    count_common_holders,
    count_portfolios,
    build_portfolios,
)
from unitbook.sources.registry import Registry
from unitbook.storage.scratch import materialise

# Smoothing prior: each fund gets this many pseudo-investors with average preferences, so scores
# shrink towards overall popularity when data is sparse.
_PRIOR_INVESTORS = 10


def next_fund_suggestions(registry: Registry, cutoff: date, top: int = 3) -> DataFrame:
    """Recommend the ``top`` funds in which each investor had no account as of the cutoff.

    A candidate's score is the smoothed share of a held fund's investors who also hold the
    candidate, averaged over the investor's funds. Scores depend only on that set of funds, so each
    distinct portfolio is scored once.
    """
    accounts = registry.accounts.filter(F.col("opened_on") <= cutoff)
    investors = materialise(
        build_portfolios(accounts.join(registry.funds, "fund_id", "left_semi"))
    )
    distinct_portfolios = count_portfolios(investors)
    pairs = materialise(count_common_holders(distinct_portfolios))
    holder_counts = pairs.filter(F.col("fund_a") == F.col("fund_b")).select(
        "fund_a", "common_holders"
    )

    all_funds = registry.funds.select(F.collect_list("fund_id")).scalar()
    popularity = F.col("holders_b") / investors.select(F.count("*")).scalar()
    smoothed_share = (F.col("common_holders") + _PRIOR_INVESTORS * popularity) / (
        F.col("holders_a") + _PRIOR_INVESTORS
    )
    rank_window = Window.partitionBy("funds").orderBy(F.desc("score"), "fund_id")
    suggestions = (
        distinct_portfolios.withColumn("missing", F.array_except(all_funds, "funds"))
        .withColumn("fund_b", F.explode("missing"))
        .withColumn("fund_a", F.explode("funds"))
        .join(holder_counts.toDF("fund_a", "holders_a"), "fund_a")
        .join(holder_counts.toDF("fund_b", "holders_b"), "fund_b", "left")
        .join(pairs, ["fund_a", "fund_b"], "left")
        .fillna({"holders_b": 0, "common_holders": 0})
        .withColumn("share", smoothed_share)
        .groupBy("funds", F.col("fund_b").alias("fund_id"))
        .agg(F.round(F.avg("share"), 12).alias("score"))
        .withColumn("suggestion_rank", F.row_number().over(rank_window))
        .filter(F.col("suggestion_rank") <= top)
    )
    return join_summary(investors, suggestions, "funds").select(
        "investor_id", "suggestion_rank", "fund_id", "score"
    )
