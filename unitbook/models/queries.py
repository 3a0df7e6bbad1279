"""Model entry points for a registry directory. Each call retrains its model and then applies it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from unitbook.defaults import NEXT_QUARTER, YEAR_END
from unitbook.models import forecast, segments, suggestions, surrender_risk
from unitbook.period import Period
from unitbook.sources.registry import Registry


def surrender_risk_scores(
    spark: SparkSession, data_dir: str, quarter: Period = NEXT_QUARTER
) -> DataFrame:
    """Score each account with holdings by its likelihood of redeeming in ``quarter``."""
    return surrender_risk.surrender_risk_scores(
        Registry.from_parquet(spark, data_dir), quarter
    )


def investor_segments(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Cluster investors into five segments by transaction behaviour."""
    return segments.investor_segments(Registry.from_parquet(spark, data_dir), cutoff)


def fund_sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Forecast each fund's purchase counts for the three months after the cutoff."""
    return forecast.fund_sales_forecast(Registry.from_parquet(spark, data_dir), cutoff)


def next_fund_suggestions(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Return the top three fund recommendations for each investor."""
    return suggestions.next_fund_suggestions(
        Registry.from_parquet(spark, data_dir), cutoff
    )
