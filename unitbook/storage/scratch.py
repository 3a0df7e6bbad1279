"""Scratch storage for intermediate results, with automatic cleanup. Data survives executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from unitbook.storage.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"
_RELEASE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Arguments = ParamSpec("Arguments")

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory under ``spark.checkpoint.dir`` that is deleted on application exit."""
    return str(_shared_root(spark).temporary_child("unitbook-"))


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, or in a new scratch directory if unset."""
    return f"{output_dir or create_scratch_folder(spark)}/{name}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage.

    The table is deleted when the innermost :func:`scratch_scope` exits, or on application exit if
    no scope is active.
    """
    return _write_and_read(
        rows, _create_table_folder(rows.sparkSession, _scratch_scope.get())
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialised inside the block when it exits."""
    with ExitStack() as stack:
        stack.callback(_scratch_scope.reset, _scratch_scope.set(stack))
        yield


def materialised(job: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Decorate a job to materialise its result and then delete its intermediate tables."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_scope = _scratch_scope.get()
        with scratch_scope():
            rows = job(*args, **kwargs)
            return _write_and_read(
                rows, _create_table_folder(rows.sparkSession, outer_scope)
            )

    return wrapper


@contextmanager
def staged(rows: DataFrame, folder: Folder) -> Iterator[DataFrame]:
    """Like :func:`materialise`, but use a hidden path in ``folder``, deleted on block exit."""
    with folder.staging_child() as staging_dir:
        yield _write_and_read(rows, str(staging_dir), folder.spark)


def _create_table_folder(spark: SparkSession, scope: ExitStack | None) -> str:
    if scope is None:
        return create_scratch_folder(spark)
    return str(scope.enter_context(_shared_root(spark).staging_child()))


def _write_and_read(
    rows: DataFrame, folder: str, read_session: SparkSession | None = None
) -> DataFrame:
    path = f"{folder}/rows"
    with _shuffle_file_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return (read_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup, unless it is explicitly configured.

    Shuffle files are never read again once the table is written.
    """
    with ExitStack() as stack:
        if spark.conf.get(_RELEASE_SHUFFLE_FILES, None) is None:
            spark.conf.set(_RELEASE_SHUFFLE_FILES, "true")
            stack.callback(spark.conf.unset, _RELEASE_SHUFFLE_FILES)
        yield


def _shared_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return Folder(spark, root or Path(tempfile.gettempdir()).as_uri())
