"""Build the current order table and each order's version history from the change feed.

For each order, the change with the highest id takes precedence, regardless of its timestamp or
arrival order. Changes may be delivered more than once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.functions.codes import DELETE, INSERT
from unitbook.operators.groups import Groups, apply_over_groups
from unitbook.operators.measures import next_value, previous_value, running_count
from unitbook.operators.picks import latest_by_id
from unitbook.sources.schemas import UNIT_ORDERS
from unitbook.storage.keyed_table import KeyedTable

_TRACKED_COLUMNS = ("status", "settlement", "amount")


class OrderTable:
    """A stored copy of the orders, updated by merging batches of changes.

    Each row records the id of its latest change, and deleted orders are kept as tombstones. An
    older change that arrives late therefore cannot overwrite a newer one or undo a delete.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, ["order_id"])

    def load(self, unit_orders: DataFrame) -> None:
        """Load the initial order snapshot, unless it was already loaded."""
        change_metadata = {
            "change_id": F.lit(None).cast("bigint"),
            "change_type": F.lit(INSERT),
        }
        self._table.upsert(unit_orders.withColumns(change_metadata), "initial")

    def merge(self, changes: DataFrame, batch_name: str) -> bool:
        """Apply a named batch of changes atomically. Return False if it was already applied."""
        latest = latest_by_id(changes.drop("changed_at"), "order_id", "change_id")
        stored = self._table.lookup(latest).select(
            "order_id", F.col("change_id").alias("set_by")
        )
        is_newer = F.col("set_by").isNull() | (F.col("change_id") > F.col("set_by"))
        updates = (
            latest.join(stored, "order_id", "left").filter(is_newer).drop("set_by")
        )
        return self._table.upsert(updates, batch_name)

    def read(self) -> DataFrame:
        """Return the current orders, excluding tombstones."""
        return (
            self._table.read()
            .filter(F.col("change_type") != DELETE)
            .select(*UNIT_ORDERS.columns)
        )


def build_order_versions(order_changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each order's status, settlement and amount.

    A change that leaves the tracked state unchanged creates no version. Validity intervals use the
    timestamps even when their order differs from the ids, so a duration may be zero or negative.
    """
    is_deleted = F.col("change_type") == DELETE
    tracked_cols = (
        F.when(~is_deleted, F.col(name)).alias(name) for name in _TRACKED_COLUMNS
    )
    state = F.struct(is_deleted.alias("deleted"), *tracked_cols).alias("state")
    changes = order_changes.select(
        "order_id", "change_id", "changed_at", state
    ).distinct()

    def build_versions(order_groups: Groups) -> DataFrame:
        return (
            order_groups.with_measures(before=previous_value(F.col("state")))
            .transform(
                lambda df: df.filter(~F.col("state").eqNullSafe(F.col("before")))
            )
            .with_measures(
                version_no=running_count(), valid_to=next_value(F.col("changed_at"))
            )
            .rows
        )

    return apply_over_groups(
        changes, ["order_id"], ["change_id"], build_versions
    ).select(
        "order_id",
        F.col("version_no").cast("int"),
        "state.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )
