"""A Parquet table that supports upserts in named batches, each applied exactly once.

Each batch is committed by a single rename to a ``<number>-<kind>-<batch>`` directory. A ``part``
commit holds only that batch's changes, a ``merged`` commit holds all changes since the last
snapshot, and a ``full`` commit is a snapshot of the whole table. Files are sorted by key, and
multi-file commits record per-file key bounds, so lookups can prune both files and pages. The cost
of a batch therefore scales with the data it touches rather than with the table size.

Commits are immutable and are retained for several batches after becoming obsolete, so readers keep
a consistent view while later batches arrive. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unitbook.operators.skew import is_broadcastable
from unitbook.storage.files import StagingFolder, Folder
from unitbook.storage.key_ranges import (
    FileBounds,
    compute_file_bounds,
    build_key_pruning_filter,
    find_candidate_files,
)
from unitbook.storage.scratch import staged

_FULL, _MERGED, _PART = "full", "merged", "part"
_BATCH_NUMBER_COLUMN = "_batch_number"
_DELETED_COLUMN = "_deleted"
_EXPIRED = "_expired"
_BOUNDS = "_bounds"
_BATCH_NAME_PATTERN = r"[A-Za-z0-9][\w.-]*"
_FOLDER_NAME_PATTERN = re.compile(
    rf"(\d+)-({_FULL}|{_MERGED}|{_PART})-({_BATCH_NAME_PATTERN})"
)
# Minimum size of the deltas, relative to the full snapshot, that justifies rewriting it.
_COMPACTION_RATIO = 0.25
_PAGE_ROW_LIMIT = 1000


class _Commit(NamedTuple):
    path: str
    number: int
    kind: str
    batch: str


class KeyedTable:
    """A persisted table with one row per key. Null is a valid key.

    After ``compact_after`` delta commits, the deltas are merged, or compacted into a full snapshot
    if they are large relative to the last one. Set it to 0 to write a snapshot for every batch,
    which suits small tables. A commit expires ``keep_batches`` batches after becoming obsolete: it
    is deleted if this instance wrote it, and otherwise archived in ``.superseded``. Its batch name
    is recorded permanently. ``file_rows`` is the maximum number of rows per file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        compact_after: int = 25,
        keep_batches: int = 25,
        file_rows: int = 1_000_000,
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self._folder = Folder(spark, path)
        self._compact_after = compact_after
        self._keep_batches = keep_batches
        self._file_rows = file_rows
        self._bounds: dict[str, list[FileBounds]] = {}
        self._schema: StructType | None = None
        self._written: dict[int, StagingFolder] = {}

    def exists(self) -> bool:
        """Return whether any batch has been committed. Until then the table cannot be read."""
        return bool(self._commits())

    def has_applied(self, batch_name: str) -> bool:
        """Return whether the named batch has already been applied."""
        if not re.fullmatch(_BATCH_NAME_PATTERN, batch_name):
            raise ValueError(
                f"Name a batch with letters, digits, '.', '_' or '-', not {batch_name!r}"
            )
        is_retained = any(commit.batch == batch_name for commit in self._commits())
        return is_retained or (self._folder / f"{_EXPIRED}/{batch_name}").exists()

    def applied_batches(self) -> list[str]:
        """Return the sorted names of all applied batches."""
        expired_batches = (self._folder / _EXPIRED).names()
        return sorted({*expired_batches, *(commit.batch for commit in self._commits())})

    def last_batch(self) -> str | None:
        """Return the name of the latest batch, if any."""
        return next((commit.batch for commit in reversed(self._commits())), None)

    def read(self) -> DataFrame:
        """Return the current rows. An anti join on changed keys avoids regrouping the snapshot."""
        snapshot, *deltas = self._live_commits()
        rows = self._scan([snapshot])
        if deltas:
            changes_df = self._scan(deltas)
            unchanged_df = _filter_by_keys(rows, changes_df, self.keys, "left_anti")
            rows = unchanged_df.unionByName(self._newest(changes_df))
        return _drop_tombstones(rows)

    def read_inserts(self) -> DataFrame:
        """Scan the table without deduplicating. Valid only if no key is ever written twice."""
        return self._scan(self._live_commits()).drop(
            _BATCH_NUMBER_COLUMN, _DELETED_COLUMN
        )

    def lookup(self, lookup_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return current rows matching ``lookup_df`` on the full key or the key prefix ``by``."""
        return self._fetch(lookup_df.select(*(by or self.keys)), exactly=True)

    def lookup_for_join(self, lookup_df: DataFrame) -> DataFrame:
        """Like :meth:`lookup`, but may also return rows for other keys, which may be stale.

        This saves a shuffle, since a subsequent join to ``lookup_df`` drops those rows anyway.
        """
        keys = lookup_df.select(*self.keys)
        return self._fetch(keys, exactly=is_broadcastable(keys))

    def upsert(
        self, rows: DataFrame, batch_name: str, *, delete_when: Column | None = None
    ) -> bool:
        """Insert or replace one row per key, and delete keys whose rows match ``delete_when``.

        Returns False without changing the table if the batch was already applied.
        """
        if self.has_applied(batch_name):
            return False
        commit_df = _mark_deleted(rows, delete_when)
        kind = self._next_kind()
        if kind != _PART and self.exists():
            unchanged_df = _filter_by_keys(
                self._carried_into(kind), rows, self.keys, "left_anti"
            )
            commit_df = commit_df.unionByName(unchanged_df)
        self._commit(commit_df, kind, batch_name)
        return True

    def accumulate(
        self,
        aggregates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_name: str,
        *,
        delete_when: Column | None = None,
    ) -> bool:
        """Merge a batch's per-key aggregates into the stored aggregates.

        ``combine`` must reduce its input to one row per key and preserve the schema.
        """
        if self.has_applied(batch_name):
            return False
        if self._next_kind() == _FULL:
            merged_df = (
                combine(self.read().unionByName(aggregates_df))
                if self.exists()
                else aggregates_df
            )
            self._commit(_mark_deleted(merged_df, delete_when), _FULL, batch_name)
            return True
        with staged(aggregates_df, self._folder) as staged_df:
            updates_df = combine(self.lookup(staged_df).unionByName(staged_df))
            return self.upsert(updates_df, batch_name, delete_when=delete_when)

    def replace(self, rows: DataFrame, batch_name: str) -> bool:
        """Overwrite the table with ``rows``, unless the batch was already applied."""
        if self.has_applied(batch_name):
            return False
        self._commit(_mark_deleted(rows, None), _FULL, batch_name)
        return True

    def _next_kind(self) -> str:
        if self._compact_after == 0 or not self.exists():
            return _FULL
        snapshot, *deltas = self._live_commits()
        if len(deltas) < self._compact_after:
            return _PART
        snapshot_size, *delta_sizes = (
            Folder(self.spark, c.path).size() for c in (snapshot, *deltas)
        )
        return (
            _FULL if sum(delta_sizes) >= _COMPACTION_RATIO * snapshot_size else _MERGED
        )

    def _carried_into(self, kind: str) -> DataFrame:
        """Return the existing rows to compact into a new commit of the given kind."""
        if kind == _FULL:
            return _mark_deleted(self.read(), None)
        return self._newest(self._scan(self._live_commits()[1:])).drop(
            _BATCH_NUMBER_COLUMN
        )

    def _commit(self, df: DataFrame, kind: str, batch_name: str) -> None:
        commits = self._commits()
        version = commits[-1].number + 1 if commits else 0
        if kind == _FULL:
            df = df.filter(~F.col(_DELETED_COLUMN))
        if kind != _PART and self._compact_after:
            df = df.repartitionByRange(*self.keys)
        df = df.withColumn(_BATCH_NUMBER_COLUMN, F.lit(version)).sortWithinPartitions(
            *self.keys
        )
        with self._folder.staging_child() as staging_dir:
            writer = df.write.option("parquet.page.row.count.limit", _PAGE_ROW_LIMIT)
            writer.option("maxRecordsPerFile", self._file_rows).parquet(
                str(staging_dir)
            )
            if self._compact_after and len(staging_dir.names()) > 1:
                staged_df = self.spark.read.schema(df.schema).parquet(str(staging_dir))
                compute_file_bounds(staged_df, self.keys[0]).write.parquet(
                    f"{staging_dir}/{_BOUNDS}/files"
                )
            self._written[version] = staging_dir.kept_as(
                self._folder / f"{version:08d}-{kind}-{batch_name}"
            )
        self._schema = df.schema
        self._expire([c for c in commits if c.number <= version - self._keep_batches])

    def _expire(self, old_commits: list[_Commit]) -> None:
        for commit in sorted(set(old_commits) - set(_get_active_commits(old_commits))):
            (self._folder / f"{_EXPIRED}/{commit.batch}").touch()
            if commit.number in self._written:
                self._written.pop(commit.number).remove()
            else:
                Folder(self.spark, commit.path).supersede()

    def _commits(self) -> list[_Commit]:
        root = str(self._folder)
        matches = filter(
            None, map(_FOLDER_NAME_PATTERN.fullmatch, self._folder.names())
        )
        return [_Commit(f"{root}/{m[0]}", int(m[1]), m[2], m[3]) for m in matches]

    def _live_commits(self) -> list[_Commit]:
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"No batch has been written to {self._folder}")
        return _get_active_commits(commits)

    def _scan(
        self, commits: Sequence[_Commit], selected_paths: Sequence[str] | None = None
    ) -> DataFrame:
        paths = (
            [commit.path for commit in commits]
            if selected_paths is None
            else selected_paths
        )
        self._schema = self._schema or self.spark.read.parquet(commits[-1].path).schema
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _fetch(self, keys: DataFrame, *, exactly: bool) -> DataFrame:
        commits = self._live_commits()
        rows = self._scan(commits, self._paths_for(commits, keys))
        rows = rows.filter(build_key_pruning_filter(keys, keys.columns[0]))
        if exactly:
            rows = _filter_by_keys(rows, keys.distinct(), keys.columns, "left_semi")
        return _drop_tombstones(self._newest(rows) if len(commits) > 1 else rows)

    def _paths_for(self, commits: Sequence[_Commit], lookup_df: DataFrame) -> list[str]:
        """Return commit directories without key bounds, plus candidate files from the others."""

        def load_bounds(folder: str) -> list[FileBounds]:
            bounds_dir = Folder(self.spark, f"{folder}/{_BOUNDS}/files")
            rows = (
                self.spark.read.parquet(str(bounds_dir)).collect()
                if bounds_dir.exists()
                else []
            )
            return [FileBounds(f"{folder}/{name}", *bounds) for name, *bounds in rows]

        cache = self._bounds
        folders = [commit.path for commit in commits]
        self._bounds = {
            path: cache[path] if path in cache else load_bounds(path)
            for path in folders
        }
        files = [file for bounds in self._bounds.values() for file in bounds]
        candidates = (
            find_candidate_files(files, lookup_df, self.keys[0]) if files else []
        )
        return [
            *(folder for folder, bounds in self._bounds.items() if not bounds),
            *candidates,
        ]

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        # A key has at most one row per active commit, so the window partitions are small.
        newest_first = Window.partitionBy(*self.keys).orderBy(
            F.desc(_BATCH_NUMBER_COLUMN)
        )
        ranked_df = versions_df.withColumn("_age", F.row_number().over(newest_first))
        return ranked_df.filter(F.col("_age") == 1).drop("_age")


def _get_active_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits needed to reconstruct the table as of the last given commit."""
    active: list[_Commit] = []
    for commit in commits:
        active = [*{_FULL: [], _MERGED: active[:1], _PART: active}[commit.kind], commit]
    return active


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col(_DELETED_COLUMN)).drop(
        _BATCH_NUMBER_COLUMN, _DELETED_COLUMN
    )


def _mark_deleted(rows: DataFrame, condition: Column | None) -> DataFrame:
    is_deleted = F.lit(False) if condition is None else condition.eqNullSafe(True)
    return rows.withColumn(_DELETED_COLUMN, is_deleted)


def _filter_by_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Apply a null-safe semi or anti join on ``keys``."""
    other_keys_df = other_df.select(
        *(F.col(key).alias(f"_other_{key}") for key in keys)
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    return rows.join(other_keys_df, join_condition, how)
