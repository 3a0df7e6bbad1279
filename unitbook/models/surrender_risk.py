"""Estimate the probability that an account holding units redeems in the next quarter.

A logistic regression is trained on account features from one quarter before the cutoff, labelled
by whether each account then redeemed. Training uses only the registry as of the cutoff.
"""

from datetime import date, timedelta
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitbook.functions.codes import DISHONOURED, is_purchase, is_redemption, is_sip
from unitbook.functions.dates import age_years
from unitbook.functions.numbers import zero_if_null
from unitbook.operators.joins import join_summary
from unitbook.period import Period
from unitbook.plans.flows import total_purchased
from unitbook.plans.holdings import holding_accounts
from unitbook.sources import schemas
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import Table
from unitbook.storage.scratch import materialise

_REGULARISATION = 0.005
_RECENT_DAYS = 180
_YOUNG_AGE_THRESHOLD = 35
# Training sums floats in task completion order. Rounding keeps the scores reproducible.
_COEFFICIENT_DIGITS = 5

_DATE_COLUMN_BY_TABLE = {
    schemas.ACCOUNTS.name: "opened_on",
    schemas.UNIT_ORDERS.name: "business_date",
    schemas.UNIT_STOCK.name: "business_date",
}


def surrender_risk_scores(registry: Registry, quarter: Period) -> DataFrame:
    """Score each account that holds units on the day before ``quarter`` starts.

    ``risk`` is the estimated probability of a redemption in the quarter. ``surrendered`` is the
    outcome observed so far, included for model evaluation.
    """
    cutoff = quarter.start - timedelta(days=1)
    snapshot = _registry_as_of(registry, cutoff)
    training_period = Period(quarter.start - timedelta(days=quarter.days), cutoff)
    log_odds = _fit(materialise(_build_examples(snapshot, snapshot, training_period)))
    risk = (1 / (1 + F.exp(-log_odds))).alias("risk")
    return _build_examples(registry, snapshot, quarter).select(
        "account_id", "surrendered", risk
    )


def _registry_as_of(registry: Registry, cutoff: date) -> Registry:
    """Return a registry that excludes accounts, orders and stock rows dated after ``cutoff``."""

    def read_table(table: Table) -> DataFrame:
        if table.name not in _DATE_COLUMN_BY_TABLE:
            return registry.raw(table)
        row_date = F.col(_DATE_COLUMN_BY_TABLE[table.name])
        return registry.raw(table).filter(row_date.isNull() | (row_date <= cutoff))

    return Registry(registry.spark, read_table)


def _build_examples(
    registry: Registry, snapshot: Registry, quarter: Period
) -> DataFrame:
    """Label accounts holding units the day before ``quarter``, with features from ``snapshot``."""
    as_of = quarter.start - timedelta(days=1)
    redeemed_accounts = (
        registry.unit_orders.filter(is_redemption() & quarter.contains("business_date"))
        .select("account_id", F.lit(True).alias("surrendered"))
        .distinct()
    )
    return (
        holding_accounts(registry, as_of)
        .select("account_id")
        .join(redeemed_accounts, "account_id", "left")
        .join(_build_features(snapshot, as_of), "account_id", "left")
        .fillna({"surrendered": False})
        .fillna(0.0)
    )


def _build_features(registry: Registry, as_of: date) -> DataFrame:
    """Build account and investor features as of a date. Missing attributes default to 0."""
    days_ago = F.datediff(F.lit(as_of), "business_date")
    order_stats = (
        registry.unit_orders.filter(F.col("business_date") <= as_of)
        .groupBy("account_id")
        .agg(
            F.count_if(is_purchase()).alias("purchases"),
            F.greatest(total_purchased(), F.lit(0)).alias("paid_in"),
            F.count_if(is_redemption()).alias("redemptions"),
            F.count_if(is_redemption() & (days_ago < _RECENT_DAYS)).alias(
                "recent_redemptions"
            ),
            F.count_if(F.col("settlement") == DISHONOURED).alias("failed_payments"),
            F.max(days_ago).alias("days_open"),
            F.min(F.when(is_purchase(), days_ago)).alias("days_idle"),
        )
    )
    account_details = registry.accounts.select(
        "account_id", "investor_id", "plan_type_id"
    )
    accounts = materialise(account_details.join(order_stats, "account_id"))
    investors = accounts.groupBy("investor_id").agg(
        F.sum("redemptions").alias("owner_redemptions"),
        F.sum("failed_payments").alias("owner_failed_payments"),
        F.sum("days_open").alias("owner_days_open"),
    )
    numeric_columns = (
        order_stats.drop("account_id").columns + investors.drop("investor_id").columns
    )
    investors = investors.join(registry.investors, "investor_id", "left")
    flags = {
        "is_sip": is_sip(),
        "is_young": age_years("birth_date", F.lit(as_of)) < _YOUNG_AGE_THRESHOLD,
    }
    return join_summary(accounts, investors, "investor_id").select(
        "account_id",
        *(F.log1p(name).alias(name) for name in numeric_columns),
        *(
            zero_if_null(flag.cast("double")).alias(name)
            for name, flag in flags.items()
        ),
    )


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return its log odds as an expression over the feature columns."""
    label = F.col("surrendered")
    num_positive, num_negative = examples.agg(
        F.count_if(label), F.count_if(~label)
    ).first()
    if not num_positive or not num_negative:
        return F.lit(log((num_positive + 1) / (num_negative + 1)))
    feature_columns = examples.drop("account_id", "surrendered").columns
    labelled = examples.withColumn("label", label.cast("double"))
    assembled = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(labelled)
    model = LogisticRegression(regParam=_REGULARISATION).fit(assembled)
    weights = model.coefficients.toArray().round(_COEFFICIENT_DIGITS).tolist()
    terms = (F.col(name) * weight for name, weight in zip(feature_columns, weights))
    return sum(terms, start=F.lit(round(model.intercept, _COEFFICIENT_DIGITS)))
