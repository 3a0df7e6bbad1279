"""Streaming views of account holdings, emptied accounts and new savings plans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitbook.functions.codes import SURRENDER, is_kind, is_sip
from unitbook.functions.dates import month_start
from unitbook.functions.numbers import money_total
from unitbook.operators.joins import union_by_name
from unitbook.operators.picks import first_by_date, latest_by_id
from unitbook.plans.balances import filter_orders_with_account, net_units
from unitbook.plans.holdings import stock_entries, with_investor
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import UNIT_ORDERS
from unitbook.streaming.destination import StreamDestination, LiveTable


def current_holdings(
    stock_df: DataFrame, registry: Registry, destination: StreamDestination
) -> LiveTable:
    """Maintain the stock row with the highest id per account, regardless of arrival order.

    The output table is the only state. Stock is joined to orders within each micro-batch, where
    Spark can split a skewed order across several tasks.
    """
    holdings_table = destination.table("holdings", ["account_id"])
    orders_df = registry.unit_orders.select("order_id", "account_id", "business_date")
    orders_table = destination.fixed_table(
        "orders", "order_id", [orders_df], lambda: orders_df
    )

    def get_latest_entries(entries_df: DataFrame) -> DataFrame:
        return latest_by_id(entries_df, "account_id", "stock_id")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        entries_df = stock_entries(batch_df, orders_table.lookup(batch_df)).select(
            "account_id",
            "stock_id",
            F.col("stock_date").alias("business_date"),
            "remaining_units",
            "free_units",
        )
        holdings_table.accumulate(
            get_latest_entries(entries_df), get_latest_entries, batch_name
        )

    return LiveTable(destination.on_rows(stock_df, process_batch), holdings_table.read)


def emptied_accounts(orders_df: DataFrame, destination: StreamDestination) -> LiveTable:
    """Maintain a table of accounts with at least one surrender and zero net units.

    An account is removed if a later order makes its balance non-zero.
    """
    surrender_date = F.when(is_kind(SURRENDER), F.col("business_date"))
    balances_df = (
        filter_orders_with_account(UNIT_ORDERS.normalise(orders_df))
        .groupBy("account_id")
        .agg(
            net_units().alias("net_units"),
            F.count_if(is_kind(SURRENDER)).alias("surr_frequency"),
            F.max(surrender_date).alias("last_surrender_date"),
        )
    )
    emptied_table = destination.table("emptied_accounts", ["account_id"])

    def process_batch(updates_df: DataFrame, batch_name: str) -> None:
        emptied_table.upsert(
            updates_df, batch_name, delete_when=~F.col("net_units").eqNullSafe(0)
        )

    query = destination.on_updates(
        balances_df.filter(F.col("surr_frequency") > 0), process_batch
    )
    return LiveTable(query, lambda: emptied_table.read().drop("net_units"))


def new_sip_accounts(
    cash_df: DataFrame, registry: Registry, destination: StreamDestination
) -> LiveTable:
    """Maintain the monthly count of new savings plans and the total of their first payments.

    A plan starts with its earliest cash transaction. A backdated transaction can therefore move
    the plan to an earlier month, and one with a null date excludes the plan entirely.
    """

    def get_eligible_plans() -> DataFrame:
        order_accounts_df = registry.unit_orders.select("account_id").distinct()
        accounts_df = registry.accounts.filter(is_sip()).join(
            order_accounts_df, "account_id", "left_semi"
        )
        investors_df = registry.investors.select("investor_id")
        return with_investor(registry, accounts_df, investors_df).select("account_id")

    sources = [registry.unit_orders, registry.accounts, registry.investors]
    plans_table = destination.fixed_table(
        "plans", "account_id", sources, get_eligible_plans
    )
    monthly_table = destination.small_table("new_sip_accounts", ["month_start"])
    first_payments_table = destination.table("first_payments", ["account_id"])

    def build_deltas(payments_df: DataFrame, sign: int) -> DataFrame:
        return payments_df.dropna(subset="business_date").select(
            month_start("business_date").alias("month_start"),
            F.lit(sign).alias("new_sip_accounts"),
            (F.col("amount") * sign).alias("first_amount"),
        )

    def sum_by_month(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("month_start").agg(
            F.sum("new_sip_accounts").alias("new_sip_accounts"),
            money_total("first_amount").alias("first_amount"),
        )

    def process_batch(updates_df: DataFrame, batch_name: str) -> None:
        payments_df = updates_df.join(
            plans_table.lookup(updates_df), "account_id", "left_semi"
        )
        deltas_df = build_deltas(payments_df, 1)
        if first_payments_table.exists():
            deltas_df = union_by_name(
                deltas_df, build_deltas(first_payments_table.lookup(payments_df), -1)
            )
        # Commit the counts first: a retried batch must still see the old first payments to retract.
        monthly_table.accumulate(
            sum_by_month(deltas_df),
            sum_by_month,
            batch_name,
            delete_when=F.col("new_sip_accounts") == 0,
        )
        first_payments_table.upsert(payments_df, batch_name)

    first_payments_df = first_by_date(cash_df, "account_id", "business_date", "txn_id")
    return LiveTable(
        destination.on_updates(first_payments_df, process_batch), monthly_table.read
    )
