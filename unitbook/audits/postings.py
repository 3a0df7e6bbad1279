"""Timeliness checks for unit postings: backdated entries and posting delay."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitbook.functions.codes import is_booked
from unitbook.functions.dates import month_start
from unitbook.functions.numbers import count_total, ratio
from unitbook.operators.groups import with_measures
from unitbook.operators.measures import running_max
from unitbook.plans.calendar import with_business_day_number
from unitbook.plans.flows import order_month
from unitbook.plans.holdings import get_registry_stock_entries
from unitbook.sources.registry import Registry
from unitbook.storage.scratch import materialise


def backdated_stock_entries(registry: Registry) -> DataFrame:
    """Return stock rows dated before a previously posted entry for the same account.

    Backdated rows can change historical reports.
    """
    dated = get_registry_stock_entries(registry).dropna(subset="stock_date")
    entries = dated.select(
        "stock_id", "account_id", F.col("stock_date").alias("business_date")
    )
    entry_date = F.col("business_date")
    latest_date = F.col("latest_prior_date")
    # The running maximum includes the current row, which has no effect if that row is backdated.
    with_latest_date = with_measures(
        materialise(entries),
        ["account_id"],
        ["stock_id"],
        latest_prior_date=running_max(entry_date),
    )
    return with_latest_date.filter(entry_date < latest_date).withColumns(
        {
            "days_back": F.datediff(latest_date, entry_date),
            "crosses_month": month_start(entry_date) != month_start(latest_date),
        }
    )


def posting_delay(registry: Registry) -> DataFrame:
    """Summarise the business days from a booked order to its first stock row, by month and kind.

    Orders are pre-aggregated by order date and posting date, so the calendar lookups and the exact
    95th percentile run on that histogram rather than on individual orders.
    """
    posted_on = F.min("business_date").alias("posted_on")
    postings = registry.unit_stock.groupBy("order_id").agg(posted_on)
    histogram = (
        registry.unit_orders.filter(is_booked() & F.col("business_date").isNotNull())
        .join(postings, "order_id", "left")
        .groupBy("kind", "business_date", "posted_on")
        .agg(F.count("*").alias("orders"))
    )
    histogram = with_business_day_number(
        registry, histogram, "business_date", "order_day"
    )
    histogram = with_business_day_number(
        registry, histogram, "posted_on", "posting_day"
    )

    is_posted = F.col("posted_on").isNotNull()
    delay = F.col("delay")
    elapsed = F.greatest(F.col("posting_day") - F.col("order_day"), F.lit(0))
    posted = F.when(is_posted, F.col("orders"))
    window = Window.partitionBy("month_start", "kind")
    reaches_p95 = (
        F.sum(posted).over(window.orderBy(delay)) * 100
        >= F.sum(posted).over(window) * 95
    )
    return (
        histogram.withColumns(
            {"month_start": order_month(), "delay": F.when(is_posted, elapsed)}
        )
        .withColumn("covers_95", reaches_p95)
        .groupBy("month_start", "kind")
        .agg(
            F.sum("orders").alias("order_count"),
            count_total(F.when(~is_posted, F.col("orders"))).alias("unposted"),
            ratio(F.sum(delay * posted), F.sum(posted)).alias("mean_delay"),
            F.min(F.when(F.col("covers_95"), delay)).alias("p95_delay"),
            F.max(delay).alias("max_delay"),
        )
    )
