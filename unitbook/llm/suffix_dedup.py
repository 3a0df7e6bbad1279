"""Byte-level exact substring deduplication using suffix arrays over shards of the corpus.

A suffix array of the whole corpus is too large for one task, so the corpus is sharded such that
all occurrences of a substring are co-located:

1. Every window of the target length has an *anchor*, the minimum hash of its n-grams, which depends
   only on its content. Consecutive windows with the same anchor form a *candidate span*.
2. A span whose anchor occurs only once in the corpus has no duplicates and is pruned.
3. The remaining spans are sharded by anchor. Within a shard, a window is a duplicate if its suffix
   has a long enough common prefix with a neighbour in the suffix array.
4. Skewed anchors are salted across several shards. Each of those shards emits one representative
   per distinct window, and these are compared across shards by SHA-256 digest.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitbook.llm import arrays
from unitbook.llm.documents import DOCUMENT_KEY, DOCUMENT_KEY_SCHEMA, keyed_texts
from unitbook.llm.suffix_arrays import (
    build_plcp_array,
    build_suffix_array,
    concat_with_sentinels,
)
from unitbook.llm.tasks import (
    Columns,
    select_columns,
    map_batches,
    map_chunks,
    make_text_udf,
    iter_chunks_by_key,
)
from unitbook.operators.joins import join_parent
from unitbook.storage.scratch import materialise, materialised

REPEAT_BYTES = 200
# Sorting a shard uses up to 100 bytes of memory per input byte.
SHARD_BYTES = 2 << 20

# Longer runs of windows with the same anchor, as in periodic text, are split into several spans.
_MAX_SPAN_WINDOWS = 256
# Hashing makes many passes over its arrays, so it is fastest when they fit in the CPU cache.
_HASH_BYTES = 1 << 15
_RESULT_SCHEMA = "n_bytes bigint, n_removed bigint, spans array<struct<start: int, end: int>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, length: int = REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every run of ``length`` UTF-8 bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones and those within a single text. Matches
    are found in the original input and never cross text boundaries. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as half-open byte ranges, and the
    ``kept`` bytes, which may split a multi-byte character. ``shard_bytes`` controls how work is
    distributed and does not affect the result.

    Null texts are treated as empty, and long texts are searched in full. Ids do not affect
    matching, so they may be null or non-unique, and duplicate rows match each other. Other columns
    are ignored, and empty input returns no rows.
    """
    if min(length, shard_bytes) < 1:
        raise ValueError("length and shard_bytes must be positive")
    texts = keyed_texts(docs)
    with_ranges = texts.join(
        _find_repeated_ranges(texts.drop("doc_id"), length, shard_bytes),
        DOCUMENT_KEY,
        "left",
    )
    remove_ranges = make_text_udf(
        docs.sparkSession, _remove_byte_ranges, _RESULT_SCHEMA
    )
    return with_ranges.select(
        "doc_id", remove_ranges("text", "repeats").alias("cut")
    ).select("doc_id", "cut.*")


@materialised
def _find_repeated_ranges(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return the duplicate byte ranges, which may overlap, for each document that has any."""
    spans = map_chunks(
        texts.join(_find_shared_spans(texts, length, shard_bytes), DOCUMENT_KEY),
        partial(_extract_spans, length=length),
        f"{DOCUMENT_KEY_SCHEMA}, group bigint, is_split boolean, first int, text binary",
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in iter_chunks_by_key(batches, "group", shard_bytes):
            yield from _search_shard(shard, length)

    partitioned = spans.repartition("group").sortWithinPartitions("group")
    schema = (
        f"{DOCUMENT_KEY_SCHEMA}, start int, end int, is_repeat boolean, digest binary"
    )
    shard_results = materialise(map_batches(partitioned, search_partition, schema))
    digests = shard_results.filter(F.col("digest").isNotNull())
    shared_digests = materialise(
        digests.groupBy("digest").count().filter(F.col("count") > 1).drop("count")
    )
    cross_shard = join_parent(
        digests.filter(~F.col("is_repeat")), shared_digests, "digest", row_id="_id"
    )
    duplicates = shard_results.filter(F.col("digest").isNull()).unionByName(cross_shard)
    return duplicates.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("repeats")
    )


@materialised
def _find_shared_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return each document's spans whose anchor occurs more than once, with their shuffle keys."""
    schema = (
        f"{DOCUMENT_KEY_SCHEMA}, anchor bigint, first int, windows int, occurrences int"
    )
    spans = materialise(
        map_chunks(texts, partial(_find_anchor_spans, length=length), schema)
    )
    anchor_stats = spans.groupBy("anchor").agg(
        (F.sum("occurrences") > 1).alias("is_shared"),
        F.ceil(F.sum(F.col("windows") + length - 1) / shard_bytes).alias("parts"),
    )
    shared_anchors = materialise(anchor_stats.filter("is_shared").drop("is_shared"))
    span = F.struct(
        F.xxhash64(
            "anchor", F.pmod(F.xxhash64(*DOCUMENT_KEY, "first"), F.col("parts"))
        ).alias("group"),
        (F.col("parts") > 1).alias("is_split"),
        "first",
        "windows",
    )
    candidates = join_parent(spans, shared_anchors, "anchor", row_id="_id")
    return candidates.groupBy(*DOCUMENT_KEY).agg(F.collect_set(span).alias("stretches"))


def _find_anchor_spans(chunk: pa.RecordBatch, length: int) -> Columns:
    """Return each candidate span with the number of distinct positions that anchor its windows."""
    data, offsets = arrays.to_byte_buffers(chunk["text"])
    anchors, is_at_start = _compute_anchors(data, length)
    # Windows starting at or after a text's cutoff cross into the next text and are dropped below.
    cutoffs = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([arrays.run_starts(anchors), offsets, cutoffs]))
    span_counts = -(-np.diff(boundaries) // _MAX_SPAN_WINDOWS)
    starts = np.repeat(
        boundaries[:-1], span_counts
    ) + _MAX_SPAN_WINDOWS * arrays.concat_ranges(0, span_counts)
    ends, row_ids = (
        np.append(starts, len(data))[1:],
        np.searchsorted(offsets, starts, "right") - 1,
    )
    starts, ends, row_ids = (
        column[starts < cutoffs[row_ids]] for column in (starts, ends, row_ids)
    )
    # If a window is anchored at its first n-gram, the span's next window uses another occurrence.
    anchor_moves = np.flatnonzero(is_at_start)
    return {
        **select_columns(chunk, DOCUMENT_KEY, row_ids),
        "anchor": anchors[starts].view(np.int64),
        "first": starts - offsets[row_ids],
        "windows": ends - starts,
        "occurrences": 1
        + anchor_moves.searchsorted(ends - 1)
        - anchor_moves.searchsorted(starts),
    }


def _compute_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether it is the hash of the window's first n-gram."""
    ngram_size = max(length // 4, 1)
    num_windows = max(len(data) - length + 1, 0)
    anchors = np.empty(num_windows, np.uint64)
    is_at_start = np.empty(num_windows, bool)
    shifts = _doubling_shifts(ngram_size)
    multipliers = arrays.mix64(np.arange(len(shifts))) | np.uint64(1)
    for start in range(0, num_windows, _HASH_BYTES):
        hashes = data[start : start + _HASH_BYTES + length - 1].astype(np.uint64)
        for shift, multiplier in zip(shifts, multipliers):
            hashes = hashes[:-shift] * multiplier + hashes[shift:]
        min_hashes = hashes = arrays.mix64(hashes)
        for shift in _doubling_shifts(length - ngram_size + 1):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        anchors[start : start + _HASH_BYTES] = min_hashes
        is_at_start[start : start + _HASH_BYTES] = (
            min_hashes == hashes[: len(min_hashes)]
        )
    return anchors, is_at_start


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that combine an array with itself into a rolling aggregate of ``width``."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def _extract_spans(chunk: pa.RecordBatch, length: int) -> Columns:
    (data, offsets), spans = arrays.to_byte_buffers(chunk["text"]), chunk["stretches"]
    row_ids = arrays.counts_to_group_ids(spans.value_lengths().to_numpy())
    group, is_split, first_byte, window_counts = spans.flatten().flatten()
    starts = offsets[row_ids] + first_byte.to_numpy()
    content = data.tobytes()
    byte_ranges = zip(
        starts.tolist(), (starts + window_counts.to_numpy() + length - 1).tolist()
    )
    return {
        **select_columns(chunk, DOCUMENT_KEY, row_ids),
        "group": group,
        "is_split": is_split,
        "first": first_byte,
        "text": [content[start:end] for start, end in byte_ranges],
    }


def _search_shard(shard: pa.RecordBatch, length: int) -> Iterator[Columns]:
    """Yield runs of duplicate windows, plus a ``digest`` per window to check across shards.

    Identical spans are indexed once, and their suffixes are weighted by the number of copies.
    """
    encoded = pc.dictionary_encode(shard["text"])
    span_ids, (data, offsets) = encoded.indices.to_numpy(), arrays.to_byte_buffers(
        encoded.dictionary
    )
    text = concat_with_sentinels(data, offsets)
    text_offsets = offsets + np.arange(len(offsets))
    suffix_array = build_suffix_array(text)
    group_starts = np.flatnonzero(
        (build_plcp_array(text, suffix_array) < length)[suffix_array]
    )
    weights = np.repeat(
        np.minimum(np.bincount(span_ids), 2).astype(np.int8), np.diff(text_offsets)
    )
    group_bounds = np.append(group_starts, len(text))
    is_repeat = np.empty(len(text), bool)
    is_repeat[suffix_array] = np.repeat(
        arrays.group_sums(weights[suffix_array], group_bounds) > 1,
        np.diff(group_bounds),
    )
    window_counts = np.diff(offsets) - length + 1
    is_window = _alternating_mask(
        np.column_stack([window_counts, np.full_like(window_counts, length)])
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_repeat & is_window, prepend=False)).reshape(-1, 2).T
    )

    def to_doc_ranges(
        rows: np.ndarray, first_pos: np.ndarray, last_pos: np.ndarray
    ) -> Columns:
        shift = shard["first"].to_numpy()[rows] - text_offsets[span_ids[rows]]
        ranges = {"start": first_pos + shift, "end": last_pos + length + shift}
        return {
            **select_columns(shard, DOCUMENT_KEY, rows),
            **ranges,
            "is_repeat": is_repeat[first_pos],
        }

    run_offsets = np.searchsorted(starts, text_offsets)
    run_counts = np.diff(run_offsets)[span_ids]
    runs = arrays.concat_ranges(run_offsets[span_ids], run_counts)
    duplicates = to_doc_ranges(
        arrays.counts_to_group_ids(run_counts), starts[runs], ends[runs] - 1
    )
    yield {**duplicates, "digest": pa.nulls(len(runs))}

    salted_rows = np.flatnonzero(shard["is_split"].to_numpy(zero_copy_only=False))
    if len(salted_rows):
        span_rows = np.full(len(window_counts), -1)
        span_rows[span_ids[salted_rows]] = salted_rows
        rep_starts = suffix_array[group_starts][is_window[suffix_array[group_starts]]]
        rep_spans = np.searchsorted(text_offsets, rep_starts, "right") - 1
        rep_starts = rep_starts[span_rows[rep_spans] >= 0]
        rep_spans = rep_spans[span_rows[rep_spans] >= 0]
        content = data.tobytes()
        positions = (rep_starts - rep_spans).tolist()
        digests = [
            hashlib.sha256(content[pos : pos + length]).digest() for pos in positions
        ]
        yield {
            **to_doc_ranges(span_rows[rep_spans], rep_starts, rep_starts),
            "digest": digests,
        }


def _remove_byte_ranges(texts: pa.Array, repeats: pa.Array) -> Columns:
    data, offsets = arrays.to_byte_buffers(texts)
    row_ids = arrays.counts_to_group_ids(
        repeats.value_lengths().fill_null(0).to_numpy()
    )
    # Sorting starts and ends independently covers the same bytes and eliminates nested ranges.
    endpoints = repeats.flatten().flatten()
    starts, ends = (
        np.sort(offsets[row_ids] + endpoint.to_numpy()) for endpoint in endpoints
    )
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = (starts[1:] > ends[:-1]) | (row_ids[1:] != row_ids[:-1])
    row_ids, starts, ends = (
        row_ids[is_new_range],
        starts[is_new_range],
        ends[np.roll(is_new_range, -1)],
    )
    n_removed = np.bincount(row_ids, ends - starts, len(texts)).astype(np.int64)
    boundaries = np.column_stack([starts, ends]).reshape(-1)
    kept_bytes = data[
        _alternating_mask(np.diff(boundaries, prepend=0, append=len(data)))
    ]
    spans = pa.StructArray.from_arrays(
        [starts, ends] - offsets[row_ids], ["start", "end"]
    )
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": n_removed,
        "spans": arrays.lists_from_group_ids(spans, row_ids, len(texts)),
        "kept": arrays.binaries_from_buffers(
            kept_bytes, offsets - arrays.counts_to_offsets(n_removed)
        ),
    }


def _alternating_mask(lengths: np.ndarray) -> np.ndarray:
    """Build a boolean mask from alternating run lengths, starting with true."""
    return np.repeat(np.arange(lengths.size) % 2 == 0, lengths.reshape(-1))
