"""Queries that replay a registry folder's history through a streaming job in several batches.

Files are streamed in place; a table is repartitioned first only if it has too few files. Each
replay returns the job's output table, stored in the shared scratch folder. To persist the table
or consume live feeds, use :class:`~unitbook.streaming.jobs.StreamJobs`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from unitbook.defaults import MONTH
from unitbook.period import Period
from unitbook.sources.feeds import replay_table
from unitbook.sources.registry import Registry
from unitbook.storage.scratch import create_scratch_folder
from unitbook.streaming.changes import compute_hourly_volume
from unitbook.streaming.destination import StreamDestination
from unitbook.streaming.jobs import StreamJobs


def monthly_flows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay orders and return monthly sales, redemptions and net flow."""
    return _create_replay_jobs(spark, data_dir).monthly_flows().result()


def revised_flows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay order changes and return monthly sales, redemptions and restated amounts."""
    return _create_replay_jobs(spark, data_dir).revised_flows().result()


def redemption_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sliding seven-day redemptions per fund, for early detection of a run on a fund."""
    return _create_replay_jobs(spark, data_dir).redemption_windows().result()


def holdings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stock entries and return each account's current balance."""
    return _create_replay_jobs(spark, data_dir).current_holdings().result()


def emptied_accounts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay orders and return the accounts with no net units left."""
    return _create_replay_jobs(spark, data_dir).emptied_accounts().result()


def new_sip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay cash transactions and return the savings plans started in each month."""
    return _create_replay_jobs(spark, data_dir).new_sip_accounts().result()


def daily_kpis_stream(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Replay orders, stock entries and cash transactions and return the period's eight KPIs."""
    return _create_replay_jobs(spark, data_dir).kpis(period).result()


def order_approval_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each newly entered pending order, with its approval if given within three days."""
    return _create_replay_jobs(spark, data_dir).order_approvals().result()


def change_feed_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each change exactly once and return the change feed's hourly volume."""
    return compute_hourly_volume(
        _create_replay_jobs(spark, data_dir).landed_changes().result()
    )


def order_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored order table batch by batch, and return the table."""
    return _create_replay_jobs(spark, data_dir).current_orders().result()


def _create_replay_jobs(spark: SparkSession, data_dir: str) -> StreamJobs:
    registry = Registry.from_parquet(spark, data_dir)
    # Spark never coalesces state partitions, so scale their number with the cluster and the data.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, len(registry.accounts.inputFiles())
    )
    destination = StreamDestination(
        spark, create_scratch_folder(spark), state_partitions=num_partitions
    )
    return StreamJobs(
        partial(replay_table, spark, data_dir, recut=True), registry, destination
    )
