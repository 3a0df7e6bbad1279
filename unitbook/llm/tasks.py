"""Helpers for running NumPy and Arrow code in Spark tasks on chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import unitbook
from unitbook.llm import arrays
from unitbook.storage.files import Folder
from unitbook.storage.scratch import create_scratch_folder

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]

# Vectorised code uses tens of bytes of memory per byte of text.
CHUNK_BYTES = 1 << 20
# Fixed overhead added to each row's text size, which caps the number of rows per chunk.
_ROW_BYTES = 256


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield the ``schema`` columns by name."""
    spark_schema = _prepare(df.sparkSession, schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(run, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    bulk: str = "text",
) -> DataFrame:
    """Apply ``func`` to each chunk of rows, sizing chunks by the bytes in column ``bulk``."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, chunk_bytes, bulk)), schema
    )


def make_text_udf(
    spark: SparkSession, func: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Create a struct-valued UDF that applies ``func`` to chunks of text and any extra columns."""
    spark_schema = _prepare(spark, schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def run(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), ["text", *map(str, range(1, len(columns)))]
        )
        results = [
            _to_record_batch(func(*chunk.columns), arrow_schema)
            for chunk in iter_chunks([batch])
        ]
        return pa.concat_batches(results).to_struct_array()

    # Stop Spark from evaluating the UDF once for a filter on its result and again for the output.
    return run.asNondeterministic()


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    bulk: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows whose ``bulk`` column exceeds ``chunk_bytes`` by under one row."""
    for batch in batches:
        offsets = arrays.counts_to_offsets(
            pc.binary_length(batch[bulk]).to_numpy() + _ROW_BYTES
        )[:-1]
        for start, end in pairwise(
            [*arrays.run_starts(offsets // chunk_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def iter_chunks_by_key(
    batches: Iterable[pa.RecordBatch], key: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Like :func:`iter_chunks` for rows sorted by an integer ``key``, but never splits a group."""
    pending: list[pa.RecordBatch] = []
    for chunk in iter_chunks(batches, chunk_bytes):
        keys = chunk[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, chunk.slice(0, last_group_start)])
            pending = []
        pending.append(chunk.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def select_columns(
    batch: pa.RecordBatch, names: Sequence[str], indices: np.ndarray | None = None
) -> dict:
    """Return the named columns of ``batch``, optionally taking only the rows at ``indices``."""
    return {
        name: batch[name] if indices is None else batch[name].take(indices)
        for name in names
    }


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def convert(field: pa.Field) -> pa.Array:
        values = columns[field.name]
        if isinstance(values, pa.Array):
            return values.cast(field.type)
        return pa.array(values, field.type)

    return pa.RecordBatch.from_arrays(
        [convert(field) for field in schema], schema=schema
    )


def _prepare(spark: SparkSession, schema: str) -> StructType:
    _ship_library(spark)
    return StructType.fromDDL(schema)


@cache
def _ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    package_dir = Path(unitbook.__file__).parent
    if not package_dir.is_dir():
        return  # Running from an archive that spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = create_scratch_folder(spark)
    zip_path = Folder(spark, f"{folder}/{Path(folder).name}.zip")
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(str(zip_path))
