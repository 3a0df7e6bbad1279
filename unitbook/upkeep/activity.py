"""Lifetime activity per account, updated incrementally from new orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.functions.numbers import MONEY_TOTAL
from unitbook.plans.balances import account_activity
from unitbook.sources.schemas import UNIT_ORDERS
from unitbook.storage.keyed_table import KeyedTable


class ActivityTable:
    """An incrementally updated table of :func:`~unitbook.plans.balances.account_activity`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, ["account_id"])

    def add(self, new_orders: DataFrame, batch_name: str) -> bool:
        """Apply a named batch of orders, rewriting only the affected accounts.

        The batch name is committed atomically with the rows. If the batch was already applied,
        skip it and return False.
        """
        activity = account_activity(UNIT_ORDERS.normalise(new_orders))
        return self._table.accumulate(activity, _merge_activity, batch_name)

    def increments(self) -> list[str]:
        """Return the sorted names of the batches applied so far."""
        return self._table.applied_batches()

    def read(self) -> DataFrame:
        """Return one row per account, equivalent to a full recomputation over all batches."""
        return self._table.read()


def _merge_activity(activity: DataFrame) -> DataFrame:
    return activity.groupBy("account_id").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("total_investment").cast(MONEY_TOTAL).alias("total_investment"),
        F.sum("surr_frequency").alias("surr_frequency"),
        F.max("last_order_date").alias("last_order_date"),
    )
