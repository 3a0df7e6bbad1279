"""Store a tokenized corpus as seekable Zstandard shards with random access to documents.

A store is a directory of shard files (see :mod:`unitbook.llm.seekable`) and a Parquet ``manifest``
that lists them in order. Each task attempt writes a unique file. The manifest is written last and
lists only files from the attempts that Spark accepted, so a lost executor can leave an orphaned
file but cannot corrupt the store.
"""

from collections.abc import Collection, Iterator, Sequence
from itertools import chain, pairwise
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.llm import arrays
from unitbook.llm.documents import (
    NULL_ID,
    document_id,
    key_columns,
    shuffle_partitions,
    text_or_empty,
)
from unitbook.llm.seekable import DOCUMENT_DTYPE, ShardReader, write_shard
from unitbook.llm.tasks import Columns, iter_chunks, map_batches
from unitbook.llm.tokenizing import TextEncoder
from unitbook.operators.groups import with_measures
from unitbook.operators.measures import running_sum
from unitbook.storage.files import Folder
from unitbook.storage.scratch import materialise, scratch_scope

FRAME_TOKENS = 32_768

_MANIFEST = "manifest"
_SHARD_SCHEMA = "shard int, file string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"
# Each distinct word is looked up once per chunk, so larger chunks need fewer lookups overall.
_ENCODE_BYTES = 4 << 20
_TOKEN_BATCH_SIZE = 1 << 20


def write_token_shards(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    *,
    order: Sequence[Column] = (),
    shards: int | None = None,
    frame_tokens: int = FRAME_TOKENS,
    level: int = 3,
) -> DataFrame:
    """Tokenize documents into a new store at ``path``, sorted by ``order``; return the manifest.

    ``path`` must be empty and on a file system that Arrow can access from the executors, such as
    HDFS, S3 or a shared mount. ``order`` defaults to document id order, and ``shards`` to the
    session's shuffle partition count.

    Null or empty text is encoded as just the end-of-document token, and long text spans multiple
    frames. Duplicate rows are preserved, and rows with the same id are ordered by a hash of their
    text. Null ids sort last and are read back as null. Other columns are ignored. Empty input
    produces a store with no shards.
    """
    spark = docs.sparkSession
    store = Folder(spark, path)
    if not store.is_empty():
        raise FileExistsError(f"{store} is not empty")
    store_uri = str(store)
    encoder_bc = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        parts = (
            _encode(chunk, encoder_bc.value)
            for chunk in iter_chunks(batches, _ENCODE_BYTES)
        )
        if (first_part := next(parts, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid4().hex}.zst"
        id_bytes = encoder_bc.value.id_type.itemsize
        fs, store_dir = _resolve_file_system(store_uri)
        fs.create_dir(store_dir)
        with fs.open_output_stream(f"{store_dir}/{name}", compression=None) as file:
            doc_index = write_shard(
                file, chain([first_part], parts), id_bytes, frame_tokens, level
            )
        yield {
            "shard": [shard],
            "file": [name],
            "first_id": [doc_index["doc_id"].min()],
            "last_id": [doc_index["doc_id"].max()],
            "n_documents": [len(doc_index)],
            "n_tokens": [doc_index["n_tokens"].sum(dtype=np.int64)],
        }

    sort_keys = {
        f"place_{i}": column for i, column in enumerate(order or key_columns())
    }
    texts = docs.select(
        document_id(), text_or_empty(), *(sort_keys[k].alias(k) for k in sort_keys)
    )
    sharded = texts.repartitionByRange(shards or shuffle_partitions(spark), *sort_keys)
    with scratch_scope():
        stats = map_batches(
            sharded.sortWithinPartitions(*sort_keys), write_partition, _SHARD_SCHEMA
        )
        entries = materialise(stats.withColumn("all", F.lit(0)))
        entries = with_measures(
            entries, ["all"], ["shard"], end=running_sum(F.col("n_tokens"))
        )
        manifest = entries.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
            "all", "end"
        )
        manifest.write.parquet(f"{store_uri}/{_MANIFEST}")
    return spark.read.parquet(f"{store_uri}/{_MANIFEST}")


def read_token_shards(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents in a store, or only the shards and frames that contain ``doc_ids``.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and the token
    ``ids`` as little-endian unsigned 32-bit integers. Unknown document ids are ignored, and a
    corrupt frame fails the read.
    """
    store_uri = str(Folder(spark, path))
    target_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            first_id = shard["first_id"]
            last_id = shard["last_id"]
            if target_ids is None or np.any(
                (first_id <= target_ids) & (target_ids <= last_id)
            ):
                fs, store_dir = _resolve_file_system(store_uri)
                with fs.open_input_file(f"{store_dir}/{shard['file']}") as file:
                    yield from _read(
                        ShardReader(file, file.size()), shard["start"], target_ids
                    )

    manifest = spark.read.parquet(f"{store_uri}/{_MANIFEST}")
    partitioned_manifest = manifest.repartitionById(max(manifest.count(), 1), "shard")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(partitioned_manifest, read_partition, schema)


def _encode(
    chunk: pa.RecordBatch, encoder: TextEncoder
) -> tuple[np.ndarray, np.ndarray]:
    doc_index = np.zeros(len(chunk), DOCUMENT_DTYPE)
    token_ids, doc_index["n_tokens"] = encoder.encode(chunk["text"])
    doc_index["doc_id"] = chunk["doc_id"].fill_null(NULL_ID).to_numpy()
    doc_index["has_id"] = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    return doc_index, token_ids


def _read(
    reader: ShardReader, start: int, target_ids: np.ndarray | None
) -> Iterator[Columns]:
    doc_index = reader.documents
    positions = np.arange(len(doc_index))
    if target_ids is not None:
        positions = positions[
            doc_index["has_id"] & np.isin(doc_index["doc_id"], target_ids)
        ]
    offsets = arrays.counts_to_offsets(doc_index["n_tokens"][positions])[:-1]
    for first, end in pairwise(
        [*arrays.run_starts(offsets // _TOKEN_BATCH_SIZE), len(positions)]
    ):
        batch = positions[first:end]
        yield {
            "doc_id": pa.array(
                doc_index["doc_id"][batch], mask=~doc_index["has_id"][batch]
            ),
            "start": start + reader.starts[batch],
            "n_tokens": doc_index["n_tokens"][batch],
            "ids": [reader.ids(position).astype("<u4").tobytes() for position in batch],
        }


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, mapping ``s3a`` to ``s3``."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
