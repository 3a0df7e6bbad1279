"""Named streaming jobs, each wired to its input feeds."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from unitbook.period import Period
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import (
    CASH_TXNS,
    ORDER_CHANGES,
    UNIT_ORDERS,
    UNIT_STOCK,
    Table,
)
from unitbook.streaming import accounts, changes, flows, kpis
from unitbook.streaming.destination import StreamDestination, LiveTable


@dataclass(frozen=True)
class StreamJobs:
    """Starts one job. ``feed`` opens a table as a stream; ``registry`` provides static tables."""

    feed: Callable[[Table], DataFrame]
    registry: Registry
    destination: StreamDestination

    def monthly_flows(self) -> LiveTable:
        """Maintain monthly sales, redemptions and net flow."""
        return flows.monthly_flows(self.feed(UNIT_ORDERS), self.destination)

    def revised_flows(self) -> LiveTable:
        """Maintain monthly totals and restated amounts as orders are corrected."""
        return flows.revised_flows(
            self.feed(ORDER_CHANGES), self.registry, self.destination
        )

    def redemption_windows(self) -> LiveTable:
        """Maintain each fund's redemptions over a sliding seven-day window."""
        return flows.redemption_windows(
            self.feed(UNIT_ORDERS), self.registry, self.destination
        )

    def current_holdings(self) -> LiveTable:
        """Maintain each account's current balance."""
        return accounts.current_holdings(
            self.feed(UNIT_STOCK), self.registry, self.destination
        )

    def emptied_accounts(self) -> LiveTable:
        """Track accounts with no net units left."""
        return accounts.emptied_accounts(self.feed(UNIT_ORDERS), self.destination)

    def new_sip_accounts(self) -> LiveTable:
        """Track the savings plans started in each month."""
        return accounts.new_sip_accounts(
            self.feed(CASH_TXNS), self.registry, self.destination
        )

    def landed_changes(self) -> LiveTable:
        """Ingest and deduplicate the change feed."""
        return changes.land_changes(self.feed(ORDER_CHANGES), self.destination)

    def current_orders(self) -> LiveTable:
        """Merge the change feed into the order table."""
        orders = self.registry.raw(UNIT_ORDERS)
        return changes.current_orders(
            self.feed(ORDER_CHANGES), orders, self.destination
        )

    def order_approvals(self) -> LiveTable:
        """Join each newly entered pending order to its approval."""
        return changes.order_approvals(self.feed(ORDER_CHANGES), self.destination)

    def kpis(self, period: Period) -> LiveTable:
        """Maintain the daily report's eight KPIs for one period."""
        feeds = map(self.feed, (UNIT_ORDERS, UNIT_STOCK, CASH_TXNS))
        return kpis.start_kpi_stream(*feeds, self.registry, period, self.destination)


JOB_NAMES = tuple(name for name in vars(StreamJobs) if not name.startswith("_"))
