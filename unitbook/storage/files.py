"""Hadoop file system utilities and atomic publishing of output directories."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Spark's readers skip names that start with a dot or an underscore.
_SUPERSEDED_SUFFIX = ".superseded"
_OUTGOING_SUFFIX = ".outgoing"
_STAGING_PREFIX = ".staging-"
_PUBLISHED_MARKER = "_PUBLISHED"


class Folder:
    """A path on a Hadoop file system, which is resolved from the URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self}/{name}")

    @property
    def parent(self) -> Folder:
        """The parent directory."""
        return Folder(self.spark, self._path.getParent().toString())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the entries visible to Spark's readers."""
        if not self.exists():
            return []
        # Fetch as one "{path,path}" string: a JVM call per entry is slow after many batches.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(self._fs.listStatus(self._path))
        listing = (
            apache.commons.lang3.ArrayUtils.toString(paths)
            .removeprefix("{")
            .removesuffix("}")
        )
        _, *names = f",{listing}".split(f",{self}/")
        return sorted(name for name in names if not name.startswith((".", "_")))

    def is_empty(self) -> bool:
        """Return whether this path is missing or has no entries, including hidden ones."""
        return not self.exists() or not self._fs.listStatus(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def edition(self) -> str:
        """Return a version tag built from file count and total size. Renames do not affect it."""
        summary = self._fs.getContentSummary(self._path)
        return f"{summary.getFileCount()}-files-{summary.getLength()}-bytes"

    def modified(self) -> int:
        """Return the modification time of this path in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def touch(self) -> None:
        """Create an empty file at this path."""
        self._fs.createNewFile(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, which must not already exist."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(content)

    def read_bytes(self) -> bytes:
        """Read the small file at this path into memory."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def move_to(self, target: Folder) -> None:
        """Move this directory with a single rename. The target must not exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def supersede(self, beside: Folder | None = None) -> None:
        """Archive this directory under ``.superseded``, where it is hidden from readers."""
        if self.exists():
            archive_name = f"{self._path.getName()}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
            self.move_to(
                (beside or self).parent / f"{_SUPERSEDED_SUFFIX}/{archive_name}"
            )

    def replace_with(self, staging_dir: Folder) -> None:
        """Replace this directory with ``staging_dir`` and archive the previous version.

        The previous version stays at a fixed path until the new one is in place, so
        :meth:`recovered` can recover from an interruption at any step.
        """
        try:
            if self.recovered().exists():
                self.move_to(self._outgoing())
            staging_dir.move_to(self)
        finally:
            self.recovered()

    def recovered(self) -> Folder:
        """Complete or roll back any interrupted replacement, then return this directory."""
        backup_dir = self._outgoing()
        if backup_dir.exists() and not self.exists():
            backup_dir.move_to(self)
        backup_dir.supersede(beside=self)
        return self

    def recover_children(self) -> None:
        """Complete or roll back every interrupted replacement in this directory."""
        for name in (self / _OUTGOING_SUFFIX).names():
            (self / name).recovered()

    def _outgoing(self) -> Folder:
        return self.parent / f"{_OUTGOING_SUFFIX}/{self._path.getName()}"

    def temporary_child(self, prefix: str) -> Folder:
        """Create a subdirectory that is deleted when the Spark application exits."""
        child = self / f"{prefix}{uuid4().hex}"
        self._fs.mkdirs(child._path)
        self._fs.deleteOnExit(child._path)
        return child

    @contextmanager
    def staging_child(self) -> Iterator[StagingFolder]:
        """Yield a new hidden staging path in this directory and delete it when the block exits."""
        child = StagingFolder(self.spark, f"{self}/{_STAGING_PREFIX}{uuid4().hex}")
        try:
            yield child
        finally:
            child.remove()


class StagingFolder(Folder):
    """A directory created by the current run. Only these directories can be deleted."""

    def kept_as(self, target: Folder) -> StagingFolder:
        """Move this directory to ``target`` and return its new location."""
        self.move_to(target)
        return StagingFolder(self.spark, str(target))

    def remove(self) -> None:
        """Delete this directory recursively."""
        self._fs.delete(self._path, True)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and publish its contents to ``path`` if the block succeeds.

    The output appears atomically, and a failure leaves the previous version in place.
    If the process crashes mid-swap, the next publish to this path restores that version first.
    Replaced versions are archived in a sibling ``.superseded`` directory as an audit trail.
    Raises ``FileExistsError`` if ``path`` is non-empty and was not published by this library.
    """
    target = Folder(spark, path).recovered()
    if not (target.is_empty() or (target / _PUBLISHED_MARKER).exists()):
        raise FileExistsError(
            f"{target} holds files that were not published by this library"
        )
    with target.parent.staging_child() as staging_dir:
        yield str(staging_dir)
        (staging_dir / _PUBLISHED_MARKER).touch()
        target.replace_with(staging_dir)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, derived from file sizes without reading any data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fingerprint_tables(tables: Iterable[DataFrame]) -> str:
    """Hash the tables' input file metadata. The hash is random if any table has no files."""
    digest = hashlib.sha256()
    for table in tables:
        files = sorted(table.inputFiles())
        version = (
            Folder(table.sparkSession, unquote(files[-1])).modified()
            if files
            else uuid4()
        )
        digest.update(repr((files, version, estimate_size_bytes(table))).encode())
    return digest.hexdigest()[:32]
