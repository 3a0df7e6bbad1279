"""Output tables, checkpointing and query startup for a stream."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from unitbook.storage.files import Folder, fingerprint_tables
from unitbook.storage.keyed_table import KeyedTable
from unitbook.storage.scratch import scratch_scope, staged

# State grows with accounts and orders, so keep it off-heap and checkpoint it incrementally.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = Lock()

BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamDestination:
    """A stream's output folder. Restarting on the same folder resumes from its checkpoint.

    With a trigger ``interval`` such as ``"1 minute"`` the stream keeps running. Without one it
    processes the available data and stops. ``state_partitions`` is fixed when the stream first
    starts, and defaults to the session's number of shuffle partitions.

    Spark retries the last micro-batch after a failure. To keep writes idempotent, handlers pass
    the batch name they receive to their tables, which skip batches that were already applied.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return a keyed table in the stream's folder."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", keys)

    def small_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return a table for small aggregates, cheaper to rewrite than to update incrementally."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", keys, compact_after=0)

    def fixed_table(
        self,
        name: str,
        key: str,
        sources: Sequence[DataFrame],
        build: Callable[[], DataFrame],
    ) -> KeyedTable:
        """Persist a static lookup table from the registry, so each batch reads only its own keys.

        The table is built on the first start, and rebuilt on restart if ``sources`` have changed.
        """
        table = KeyedTable(self.spark, f"{self.folder}/{name}", [key], keep_batches=1)
        fingerprint = fingerprint_tables(sources)
        if not (table.last_batch() or "").startswith(fingerprint):
            with scratch_scope():
                table.replace(build(), f"{fingerprint}-{uuid4().hex[:8]}")
        return table

    def staged(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Stage a DataFrame that a batch reuses, for the duration of a ``with`` block."""
        return staged(df, Folder(self.spark, self.folder))

    def on_rows(self, stream: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start a stateless query that calls ``handler`` with each micro-batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, _format_batch_name(batch_id))

        return self._writer(stream).foreachBatch(process_batch).start()

    def on_updates(self, stream: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start a streaming aggregation that calls ``handler`` with each batch's updated rows.

        The rows are staged first. This commits the state exactly once however often they are read,
        and lets the handler use adaptive query execution, which stateful streams disable.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(), self.staged(batch_df) as updates:
                handler(updates, _format_batch_name(batch_id))

        with _STREAM_START_LOCK, self._state_settings():
            return (
                self._writer(stream)
                .outputMode("update")
                .foreachBatch(process_batch)
                .start()
            )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        self._check_progress_is_intact()
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger)

    def _check_progress_is_intact(self) -> None:
        """Fail if output exists without a checkpoint, as new rows would reuse old batch names."""
        names = Folder(self.spark, self.folder).names()
        if "checkpoint" in names:
            return
        if any(
            self.table(name, []).has_applied(_format_batch_name(0)) for name in names
        ):
            raise FileExistsError(
                f"{self.folder} has a stream's tables but not its checkpoint"
            )

    @contextmanager
    def _state_settings(self) -> Iterator[None]:
        """Temporarily apply the state store settings, which a query copies at startup."""
        conf = self.spark.conf
        overrides = {
            name: conf.get(name, default) for name, default in _STATE_SETTINGS.items()
        }
        if self.state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        original_conf = {name: conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)


def _format_batch_name(batch_id: int) -> str:
    return f"batch-{batch_id}"
