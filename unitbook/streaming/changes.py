"""Jobs that ingest and merge the order change feed and track approval times."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitbook.functions.codes import INSERT, PENDING, UPDATE, is_approved
from unitbook.functions.dates import utc_hour_start
from unitbook.functions.numbers import money_total
from unitbook.operators.groups import Groups, apply_over_groups, with_measures
from unitbook.operators.measures import running_count, running_min
from unitbook.sources.schemas import ORDER_CHANGES
from unitbook.streaming.destination import StreamDestination, LiveTable
from unitbook.upkeep.orders import OrderTable

APPROVAL_DEADLINE = timedelta(hours=72)


def land_changes(changes_df: DataFrame, destination: StreamDestination) -> LiveTable:
    """Ingest changes with all their columns, dropping duplicates however late they arrive.

    The stored ids are the only deduplication state. Each batch reads back just its own id range,
    so Parquet statistics limit the scan to recent files unless an old change is redelivered.
    """
    landing_table = destination.table("order_changes", ["change_id"])

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        new_df = batch_df.distinct()
        if landing_table.exists():
            min_id, max_id = batch_df.agg(
                F.min("change_id"), F.max("change_id")
            ).first()
            existing_df = landing_table.read_inserts().filter(
                F.col("change_id").between(min_id, max_id)
            )
            new_df = new_df.join(existing_df, "change_id", "left_anti")
        landing_table.upsert(new_df, batch_name)

    return LiveTable(
        destination.on_rows(changes_df, process_batch), landing_table.read_inserts
    )


def compute_hourly_volume(changes_df: DataFrame) -> DataFrame:
    """Count changes and distinct orders, and sum amounts, per UTC hour and change type."""
    return changes_df.groupBy(
        utc_hour_start("changed_at").alias("hour_start"), "change_type"
    ).agg(
        F.count("*").alias("change_count"),
        F.count_distinct("order_id").alias("order_count"),
        money_total("amount").alias("total_amount"),
    )


def current_orders(
    changes_df: DataFrame, unit_orders_df: DataFrame, destination: StreamDestination
) -> LiveTable:
    """Load ``unit_orders_df`` into a table and merge each micro-batch of changes into it."""
    orders_table = OrderTable(destination.spark, f"{destination.folder}/orders")
    orders_table.load(unit_orders_df)
    return LiveTable(
        destination.on_rows(changes_df, orders_table.merge), orders_table.read
    )


def order_approvals(
    changes_df: DataFrame,
    destination: StreamDestination,
    deadline: timedelta = APPROVAL_DEADLINE,
) -> LiveTable:
    """Maintain each pending order entry's approval time, or null if not approved by the deadline.

    Entries and approvals are stored as they arrive, and each batch rematches only the affected
    orders. The two events can therefore arrive in either order and arbitrarily far apart.
    """
    is_entry = (F.col("change_type") == INSERT) & (F.col("status") == PENDING)
    is_approval = (F.col("change_type") == UPDATE) & is_approved()
    events_df = (
        ORDER_CHANGES.normalise(changes_df)
        .filter(is_entry | is_approval)
        .select("order_id", "change_id", "changed_at", is_approval.alias("is_approval"))
    )
    events_table = destination.table("entries_and_approvals", ["order_id", "change_id"])
    approvals_table = destination.table("order_approvals", ["change_id"])

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        events_table.upsert(batch_df.distinct(), batch_name)
        with destination.staged(
            events_table.lookup(batch_df, by=["order_id"])
        ) as affected_df:
            approvals_table.upsert(match_approvals(affected_df, deadline), batch_name)

    return LiveTable(
        destination.on_rows(events_df, process_batch), approvals_table.read
    )


def match_approvals(
    events_df: DataFrame, deadline: timedelta = APPROVAL_DEADLINE
) -> DataFrame:
    """Match each entry to its order's earliest approval with a higher id and an equal or later time.

    Id order and timestamp order may differ, so a single sort is not enough, and joining every entry
    to every approval would be quadratic. Instead, each order's events are recursively bisected by
    id. In each split, all upper-half approvals have higher ids than all lower-half entries, so only
    timestamps need comparing. Exactly one split separates an entry from any higher-id approval.
    """

    def add_count_and_position(orders: Groups) -> DataFrame:
        return (
            orders.with_totals(events=F.count("*"))
            .with_measures(place=running_count())
            .rows
        )

    index = F.col("place") - 1
    in_upper_half = F.getbit(index, F.col("level")) == 1
    bisected_df = (
        apply_over_groups(
            events_df, ["order_id"], ["change_id"], add_count_and_position
        )
        .withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.length(F.bin("events")) - 1))
        )
        .filter(in_upper_half == F.col("is_approval"))
        .withColumn("halving", F.call_function("shiftright", index, F.col("level") + 1))
    )
    approval_time = F.when(F.col("is_approval"), F.col("changed_at"))
    candidates_df = with_measures(
        bisected_df,
        ["order_id", "level", "halving"],
        ["changed_at", "change_id"],
        next_approval=running_min(approval_time, backwards=True),
    )
    latency_micros = F.unix_micros("next_approval") - F.unix_micros("changed_at")
    on_time_approval = F.when(
        latency_micros <= deadline // timedelta(microseconds=1), F.col("next_approval")
    )
    return (
        candidates_df.filter(~F.col("is_approval"))
        .groupBy("change_id", "order_id", F.col("changed_at").alias("entered_at"))
        .agg(F.min(on_time_approval).alias("approved_at"))
    )
