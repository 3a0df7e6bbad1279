"""The daily report's eight KPIs, updated incrementally from three streams."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitbook.functions.numbers import count_total
from unitbook.operators.joins import join_parent, union_by_name
from unitbook.period import Period
from unitbook.plans.account_facts import (
    cash_facts,
    combine_facts,
    order_facts,
    stock_facts,
)
from unitbook.plans.holdings import with_investor
from unitbook.plans.movements import investors_with_newcomer_flag
from unitbook.reports.kpis import (
    AMOUNT_KPIS,
    COUNT_KPIS,
    PLAN_KPIS,
    build_account_flags,
    build_kpi_aggregates,
    build_investor_flags,
    compute_period_amounts,
)
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import UNIT_ORDERS
from unitbook.storage.scratch import materialise, scratch_scope
from unitbook.streaming.destination import StreamDestination, LiveTable

_CLIENT_FLAGS = ("is_new", "is_emptied", "is_staying")
_HOLDER_FLAGS = ("is_holding", *_CLIENT_FLAGS)


def start_kpi_stream(
    orders: DataFrame,
    stock: DataFrame,
    cash: DataFrame,
    registry: Registry,
    period: Period,
    destination: StreamDestination,
) -> LiveTable:
    """Maintain a period's KPIs as orders, stock entries and cash transactions arrive in any order.

    New rows are merged into one stored fact row per account. When an account's flags change, the
    delta is applied to the counts for its investor and client code, and changes to those counts
    propagate to the KPIs. Each batch reads and writes only the affected keys.

    The facts are period-specific, so each period has its own subfolder.
    """
    destination = replace(
        destination, folder=f"{destination.folder}/{period.start}_{period.end}"
    )
    feeds = {"orders": UNIT_ORDERS.normalise(orders), "stock": stock, "cash": cash}
    events = union_by_name(
        *(df.withColumn("feed", F.lit(name)) for name, df in feeds.items())
    )
    state = _KpiState(registry, period, destination)
    query = destination.on_rows(
        events.drop("txn_id", "fund_id", "free_units"), state.apply
    )
    return LiveTable(query, lambda: state.figures.read().drop("period_end"))


class _KpiState:
    """Manages the KPI stream's state tables and the order in which each batch updates them.

    A table derived from another table's previous state is written before that table changes, so
    a batch retried after a failure sees the same inputs for its remaining writes.

    ``tallies`` and ``counts`` depend on one version of the accounts and investors, which prefixes
    their batch names. If the version has changed at startup, they are rebuilt from the facts.
    """

    def __init__(
        self, registry: Registry, period: Period, destination: StreamDestination
    ) -> None:
        self.period = period
        self.destination = destination
        self.order_owners = destination.table("order_owners", ["order_id"])
        self.waiting_stock = destination.table(
            "waiting_stock", ["order_id", "stock_id"]
        )
        self.facts = destination.table("account_facts", ["account_id"])
        self.tallies = destination.table("holder_tallies", ["holder"])
        self.counts = destination.small_table("counts", ["period_end"])
        self.figures = destination.small_table("kpis", ["period_end"])
        sources = [registry.accounts, registry.investors]
        self.accounts = destination.fixed_table(
            "accounts",
            "account_id",
            sources,
            lambda: _get_accounts_with_investor_flags(registry, period),
        )
        self.edition = self.accounts.last_batch()
        if self.facts.exists() and not self.tallies.last_batch().startswith(
            self.edition
        ):
            with scratch_scope():
                facts = self.facts.read().withColumn("sign", F.lit(1))
                self._add_marks(facts, self.edition, afresh=True)

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        with self.destination.staged(batch_df) as staged_df:
            orders, stock, cash = (
                staged_df.filter(F.col("feed") == name)
                for name in ("orders", "stock", "cash")
            )
            order_date = F.col("business_date").alias("order_date")
            self.order_owners.upsert(
                orders.select("order_id", "account_id", order_date), batch_name
            )
            if not self.waiting_stock.has_applied(batch_name):
                self._fold_into_facts(orders, stock, cash, batch_name)
            amounts = compute_period_amounts(orders, self.period)
            if self.figures.exists():
                amounts = union_by_name(
                    amounts, self.figures.read().select(*AMOUNT_KPIS)
                )
            kpis = union_by_name(self.counts.read(), amounts).agg(
                *build_kpi_aggregates()
            )
            self.figures.replace(
                kpis.withColumn("period_end", F.lit(self.period.end)), batch_name
            )

    def _fold_into_facts(
        self, orders: DataFrame, stock: DataFrame, cash: DataFrame, batch_name: str
    ) -> None:
        """Update the account facts, buffering unmatched stock rows until their orders arrive."""
        stock_date = F.col("business_date").alias("stock_date")
        new_stock = stock.select("order_id", "stock_id", stock_date, "remaining_units")
        pending = new_stock.dropna(subset="order_id").withColumn("is_new", F.lit(True))
        if self.waiting_stock.exists():
            buffered = self.waiting_stock.lookup(orders, ["order_id"]).select(
                *new_stock.columns
            )
            pending = union_by_name(pending, materialise(buffered))
        order_accounts = self.order_owners.lookup_for_join(pending).withColumn(
            "has_order", F.lit(True)
        )
        entries = materialise(
            join_parent(pending, order_accounts, "order_id", "left", row_id="stock_id")
        )

        if not self.facts.has_applied(batch_name):
            feed_facts = (
                order_facts(orders, self.period),
                stock_facts(entries, self.period),
                cash_facts(cash),
            )
            # Pre-aggregate each feed to one row per account before the join widens the rows.
            summaries = (
                combine_facts(df.dropna(subset="account_id")) for df in feed_facts
            )
            batch_facts = reduce(
                lambda left, right: left.join(right, "account_id", "full"), summaries
            )
            self._add_facts(materialise(batch_facts), batch_name)
        changed_entries = entries.filter(
            F.col("has_order").isNull() | F.col("is_new").isNull()
        )
        buffer_updates = changed_entries.select(*new_stock.columns, "has_order")
        self.waiting_stock.upsert(
            buffer_updates, batch_name, delete_when=F.col("has_order")
        )

    def _add_facts(self, batch_facts: DataFrame, batch_name: str) -> None:
        """Merge a batch's materialised facts, one row per account, into the stored facts."""
        before = batch_facts.limit(0)
        after = batch_facts
        is_initial_load = not self.facts.exists()
        if not is_initial_load:
            before = materialise(self.facts.lookup(batch_facts))
            after = materialise(combine_facts(union_by_name(before, batch_facts)))
        self._add_marks(
            _build_signed_deltas(after, before),
            f"{self.edition}-{batch_name}",
            afresh=is_initial_load,
        )
        self.facts.upsert(after, batch_name)

    def _add_marks(
        self, signed_facts: DataFrame, batch_name: str, *, afresh: bool
    ) -> None:
        """Add (``sign`` 1) or retract (-1) facts in the counts, from zero if ``afresh`` is set."""
        signed_flags = {
            name: F.when(condition & F.col(f"allows_{name}"), F.col("sign"))
            for name, condition in build_account_flags(self.period).items()
        }
        accounts = signed_facts.join(
            self.accounts.lookup_for_join(signed_facts), "account_id"
        )
        deltas = accounts.groupBy("investor_id", "client_code").agg(
            *(count_total(flag).alias(name) for name, flag in signed_flags.items())
        )
        deltas = materialise(deltas.filter(F.greatest(*map(F.abs, signed_flags)) > 0))

        def select_holder_deltas(
            prefix: str, key_col: str, *flag_cols: str
        ) -> DataFrame:
            return deltas.select(
                F.concat(F.lit(prefix), key_col).alias("holder"), *flag_cols
            ).dropna()

        holder_deltas = union_by_name(
            select_holder_deltas("investor ", "investor_id", "is_holding"),
            select_holder_deltas("client ", "client_code", *_CLIENT_FLAGS),
        )
        before = (
            holder_deltas.limit(0) if afresh else self.tallies.lookup(holder_deltas)
        )
        totals = (count_total(name).alias(name) for name in _HOLDER_FLAGS)
        after = union_by_name(before, holder_deltas).groupBy("holder").agg(*totals)
        kpi_deltas = [
            deltas.select(*PLAN_KPIS),
            _compute_holder_contributions(_build_signed_deltas(after, before)),
        ]
        counts = union_by_name(
            *kpi_deltas, *([] if afresh else [self.counts.read()])
        ).agg(*(count_total(name).alias(name) for name in COUNT_KPIS))
        self.counts.replace(
            counts.withColumn("period_end", F.lit(self.period.end)), batch_name
        )
        (self.tallies.replace if afresh else self.tallies.upsert)(after, batch_name)


def _get_accounts_with_investor_flags(registry: Registry, period: Period) -> DataFrame:
    """Return the accounts of known investors, with each investor's KPI eligibility flags."""
    eligibility_flags = (
        condition.alias(f"allows_{name}")
        for name, condition in build_investor_flags(period).items()
    )
    investors = investors_with_newcomer_flag(registry, period).select(
        "investor_id", "client_code", *eligibility_flags
    )
    return with_investor(
        registry, registry.accounts.drop("fund_id", "reg_no"), investors
    )


def _build_signed_deltas(after: DataFrame, before: DataFrame) -> DataFrame:
    return union_by_name(
        after.withColumn("sign", F.lit(1)), before.withColumn("sign", F.lit(-1))
    )


def _compute_holder_contributions(signed_counts: DataFrame) -> DataFrame:
    """Convert flagged account counts per investor and client code to signed KPI contributions."""
    is_fully_redeemed = (F.col("is_emptied") > 0) & (F.col("is_staying") == 0)
    kpi_conditions = {
        "total_investor": F.col("is_holding") > 0,
        "new_added_investor": F.col("is_new") > 0,
        "no_of_full_surrender_investor": is_fully_redeemed,
    }
    return signed_counts.select(
        *(
            F.when(condition, F.col("sign")).alias(name)
            for name, condition in kpi_conditions.items()
        )
    )
