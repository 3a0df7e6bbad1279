"""Tests that streaming jobs produce the expected results regardless of arrival order or restarts."""

from collections.abc import Callable
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import RegistryBuilder, day, build_messy_registry, write_parquet
from tests.compare import assert_rows_equal, collect_rows
from tests.event_log import logged_tasks
from unitbook import Registry
from unitbook.defaults import MONTH
from unitbook.plans.queries import account_activity
from unitbook.sources.feeds import read_feed
from unitbook.sources.schemas import CASH_TXNS, ORDER_CHANGES, UNIT_ORDERS, UNIT_STOCK
from unitbook.storage.keyed_table import KeyedTable
from unitbook.streaming import queries
from unitbook.streaming.destination import StreamDestination, LiveTable
from unitbook.streaming.jobs import StreamJobs

STREAMED_TABLES = (UNIT_ORDERS, UNIT_STOCK, CASH_TXNS, ORDER_CHANGES)
# Maximum number of table writes by any job during startup plus one micro-batch.
MAX_WRITES = 10

JOBS = {
    queries.monthly_flows_stream: StreamJobs.monthly_flows,
    queries.revised_flows_stream: StreamJobs.revised_flows,
    queries.redemption_window_stream: StreamJobs.redemption_windows,
    queries.holdings_stream: StreamJobs.current_holdings,
    queries.emptied_accounts_stream: StreamJobs.emptied_accounts,
    queries.new_sip_stream: StreamJobs.new_sip_accounts,
    queries.daily_kpis_stream: lambda jobs: jobs.kpis(MONTH),
    queries.order_approval_stream: StreamJobs.order_approvals,
    queries.order_changes_merge: StreamJobs.current_orders,
}


class StreamHarness:
    """Writes a builder's rows to feed files incrementally and restarts a streaming job on demand."""

    def __init__(
        self,
        spark,
        book: RegistryBuilder,
        folder: Path,
        job: Callable[[StreamJobs], LiveTable],
    ):
        self.spark = spark
        self.book = book
        self.folder = folder
        self.job = job
        self.delivered = {table.name: 0 for table in STREAMED_TABLES}
        self.file_numbers = count()

    def deliver(self, fraction: float = 1.0) -> None:
        """Write a new static registry and the undelivered rows, up to ``fraction`` of each table."""
        self.fixed = self.book.write(self.folder / f"fixed-{next(self.file_numbers)}")
        for table in STREAMED_TABLES:
            rows = self.book.rows[table.name]
            end = int(len(rows) * fraction)
            file = Path(
                table.path_in(f"{self.folder}/feeds"),
                f"{next(self.file_numbers)}.parquet",
            )
            write_parquet(table, rows[self.delivered[table.name] : end], file)
            self.delivered[table.name] = end

    def start(self, interval: str | None = None) -> LiveTable:
        jobs = StreamJobs(
            lambda table: read_feed(
                self.spark, table.path_in(f"{self.folder}/feeds"), table
            ),
            Registry.from_parquet(self.spark, self.fixed),
            StreamDestination(self.spark, f"{self.folder}/out", interval),
        )
        return self.job(jobs)

    def catch_up(self, fraction: float = 1.0):
        self.deliver(fraction)
        return self.start().result()


@pytest.mark.parametrize(
    "query",
    [
        queries.daily_kpis_stream,
        queries.holdings_stream,
        queries.revised_flows_stream,
        queries.order_changes_merge,
        queries.order_approval_stream,
    ],
)
def test_single_row_batch_avoids_full_scan(spark, large_sample_dir, tmp_path, query):
    jobs = StreamJobs(
        lambda table: read_feed(spark, f"{tmp_path}/{table.name}", table),
        Registry.from_parquet(spark, large_sample_dir),
        StreamDestination(spark, f"{tmp_path}/out"),
    )
    rows_read = []
    for name, row_slice in {
        "history": slice(None, -1),
        "one_row": slice(-1, None),
    }.items():
        for table in STREAMED_TABLES:
            (tmp_path / table.name).mkdir(exist_ok=True)
            rows = pq.read_table(table.path_in(large_sample_dir))[row_slice]
            pq.write_table(rows, tmp_path / table.name / f"{name}.parquet")
        with logged_tasks(spark, tmp_path) as tasks:
            JOBS[query](jobs).query.awaitTermination()
        rows_read.append(sum(task.rows_from_files for task in tasks))
    assert rows_read[0] > 100_000 and 0 < rows_read[1] < 10_000


def test_deduplicates_changes_redelivered_after_restart(spark, messy_dir, tmp_path):
    harness = StreamHarness(
        spark, build_messy_registry(seed=1), tmp_path, StreamJobs.landed_changes
    )
    harness.catch_up(0.5)
    changes_df = Registry.from_parquet(spark, messy_dir).raw(ORDER_CHANGES)
    assert_rows_equal(harness.catch_up(), set(collect_rows(changes_df)))


def test_running_stream_removes_reinvested_account_from_emptied_accounts(
    spark, book, tmp_path
):
    harness = StreamHarness(spark, book, tmp_path, StreamJobs.emptied_accounts)
    book.order(1, "sell")
    book.order(1, "surr")
    harness.deliver()
    live_table = harness.start(interval="200 milliseconds")
    try:
        live_table.query.processAllAvailable()
        assert_rows_equal(live_table.read(), [(1, 1, day("2024-12-10"))])
        book.order(1, "sell")
        harness.deliver()
        live_table.query.processAllAvailable()
        assert_rows_equal(live_table.read(), [])
    finally:
        live_table.query.stop()


def test_backdated_payment_moves_sip_start_and_removes_empty_month(
    spark, book, tmp_path
):
    harness = StreamHarness(spark, book, tmp_path, StreamJobs.new_sip_accounts)
    account = book.account()
    book.order(account)
    book.cash(account, "2024-12-05", 100)
    assert_rows_equal(harness.catch_up(), [(day("2024-12-01"), 1, 100)])
    book.cash(account, "2024-11-30", 70)
    assert_rows_equal(harness.catch_up(), [(day("2024-11-01"), 1, 70)])


def test_stock_row_is_buffered_until_its_order_arrives(spark, book, tmp_path):
    harness = StreamHarness(spark, book, tmp_path, JOBS[queries.daily_kpis_stream])
    account = book.account()
    book.stock(order_id=5, balance=10)
    assert harness.catch_up().first().total_investor == 0
    book.order(account, order_id=5)
    assert harness.catch_up().first().total_investor == 1


def test_restart_picks_up_account_added_to_registry(spark, book, tmp_path):
    harness = StreamHarness(spark, book, tmp_path, JOBS[queries.daily_kpis_stream])
    book.deal(book.account())
    book.deal(account_id=5)
    assert harness.catch_up().first().total_investor == 1
    book.account(account_id=5)
    assert harness.catch_up().first().total_investor == 2


def test_stale_update_does_not_restore_deleted_order(spark, book, tmp_path):
    harness = StreamHarness(spark, book, tmp_path, StreamJobs.current_orders)
    order = book.order(1)
    book.change(order, "delete", change_id=2)
    assert_rows_equal(harness.catch_up(), [])
    book.change(order, "update", change_id=1, hours=5, amount=1)
    assert_rows_equal(harness.catch_up(), [])


def test_revised_flows_drops_new_month_when_moved_order_is_deleted(
    spark, book, tmp_path
):
    harness = StreamHarness(spark, book, tmp_path, StreamJobs.revised_flows)
    order = book.order(1, "surr", amount=40)
    book.change(
        order, business_date="2025-04-02", kind="surr", status="approved", amount=45
    )
    december_row = (day("2024-12-01"), 0, 0, 0, -40)
    assert_rows_equal(
        harness.catch_up(), [december_row, (day("2025-04-01"), 0, 45, 0, 45)]
    )
    book.change(order, "delete")
    assert_rows_equal(harness.catch_up(), [december_row])


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, book, tmp_path
):
    harness = StreamHarness(spark, book, tmp_path, StreamJobs.monthly_flows)
    original_conf = spark.conf.getAll
    book.order(1)
    harness.deliver()
    live_table = harness.start()
    live_table.result()
    [state_operator] = live_table.query.lastProgress.stateOperators
    assert (
        state_operator.numShufflePartitions == 1
        and "rocksdbGetCount" in state_operator.customMetrics
    )
    assert spark.conf.getAll == original_conf


def test_rejects_existing_output_table_without_checkpoint(spark, book, tmp_path):
    harness = StreamHarness(spark, book, tmp_path, StreamJobs.monthly_flows)
    harness.deliver()
    KeyedTable(spark, f"{tmp_path}/out/monthly_flows", ["id"]).upsert(
        spark.range(1), "batch-0"
    )
    with pytest.raises(FileExistsError, match="not its checkpoint"):
        harness.start()
