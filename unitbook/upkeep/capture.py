"""Snapshot-based change data capture (CDC) of orders, for databases exposing only current rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitbook.functions.codes import DELETE, INSERT, UPDATE, normalise_flag
from unitbook.sources.schemas import UNIT_ORDERS
from unitbook.storage.snapshots import replace_table

_VALUE_COLUMNS = [name for name in UNIT_ORDERS.columns if name != UNIT_ORDERS.key]


def diff_orders(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two full snapshots of the orders.

    Comparisons are null-safe and exact, except that flags ignore case and trailing spaces. Each row
    holds the raw new values, which are null for a delete, and an update lists its
    ``changed_columns``. The only join is on the primary key, so it cannot be skewed, and snapshots
    loaded with the same number of buckets need no shuffle.
    """
    for snapshot in (old_snapshot, new_snapshot):
        UNIT_ORDERS.check_schema(snapshot)
    before = old_snapshot.select(
        F.struct(*UNIT_ORDERS.columns).alias("before"), "order_id"
    )
    after = new_snapshot.select(*UNIT_ORDERS.columns, F.lit(True).alias("remains"))
    changed_names = F.concat_ws(
        ",", *(F.when(_column_changed(name), name) for name in _VALUE_COLUMNS)
    )
    change_type = (
        F.when(F.col("before").isNull(), INSERT)
        .when(F.col("remains").isNull(), DELETE)
        .when(changed_names != "", UPDATE)
    )
    changes = before.join(after, "order_id", "full").withColumn(
        "change_type", change_type
    )
    changed_columns = F.when(F.col("change_type") == UPDATE, changed_names).alias(
        "changed_columns"
    )
    return changes.dropna(subset="change_type").select(
        "order_id", "change_type", changed_columns, *_VALUE_COLUMNS
    )


def capture_order_changes(
    old_snapshot: DataFrame, new_snapshot: DataFrame, path: str
) -> DataFrame:
    """Overwrite the table at ``path`` with the diff of two snapshots, and return it."""
    return replace_table(diff_orders(old_snapshot, new_snapshot), path)


def _column_changed(name: str) -> Column:
    to_comparable = normalise_flag if name in UNIT_ORDERS.flags else F.col
    return ~to_comparable(f"before.{name}").eqNullSafe(to_comparable(name))
