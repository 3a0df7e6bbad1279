"""Detect and remove benchmark contamination in a training corpus.

A hash index of the benchmark items' word windows (n-grams) is broadcast, and every window of every
document is looked up in it. Hash matches are verified by comparing the words. The corpus is not
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.llm import arrays
from unitbook.llm.documents import document_id, text_or_empty
from unitbook.llm.passages import SPANS_TYPE, find_marked_spans, make_span_remover
from unitbook.llm.tasks import Columns, make_text_udf
from unitbook.llm.words import ASCII_NON_ALPHANUMERIC, Words
from unitbook.operators.groups import with_measures
from unitbook.operators.measures import running_sum
from unitbook.storage.scratch import materialise

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast. The index takes about ten times as much memory.
PART_BYTES = 16 << 20

_ITEM_BYTES = 16
_FILTER_CELLS_PER_WINDOW = 16


@dataclass(frozen=True)
class WindowSet:
    """An index of the distinct word windows in a set of benchmark items, sorted by hash.

    Window ``i`` is ``data[starts[i]:ends[i]]``, and ``items[i]`` lists the items containing it as
    indices into ``item_ids``. ``may_hold`` is a Bloom-style filter on the low bits of the hash that
    avoids most binary searches.
    """

    lengths: tuple[int, ...]
    may_hold: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: pa.Array
    item_ids: pa.Array

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, window: int) -> WindowSet:
        """Build the index. An item with 1 to ``window`` words forms a single window."""
        words = _split_words(texts)
        item_indices, first_words, ends = words.shingles(window)
        lengths, hashes = ends - first_words, np.zeros(len(first_words), np.uint64)
        for length in set(lengths.tolist()):
            mask = lengths == length
            hashes[mask] = arrays.hash_windows(words.hashes, length)[first_words[mask]]
        starts, ends = words.bounds[first_words], words.bounds[ends]
        window_ids = arrays.name_spans(words.data, starts, ends)
        _, unique_indices = np.unique(window_ids, return_index=True)
        pair_windows, pair_items, _ = arrays.count_pairs(window_ids, item_indices)
        order = np.argsort(hashes[unique_indices])
        items = arrays.lists_from_group_ids(
            pa.array(pair_items, pa.int32()), pair_windows, len(order)
        ).take(order)
        hashes, starts, ends = (
            column[unique_indices[order]] for column in (hashes, starts, ends)
        )

        hash_filter = np.zeros(
            1 << (_FILTER_CELLS_PER_WINDOW * len(hashes)).bit_length(), bool
        )
        hash_filter[hashes.view(np.int64) & (len(hash_filter) - 1)] = True
        distinct_lengths = tuple(sorted(set(lengths.tolist())))
        return cls(
            distinct_lengths,
            hash_filter,
            hashes,
            words.data,
            starts,
            ends,
            items,
            item_ids,
        )

    def scan(self, texts: pa.Array) -> Columns:
        """Return each text's word count, matched word spans and matching benchmark item ids."""
        words = _split_words(texts)
        matches = [
            np.zeros((3, 0), np.int64),
            *(self._hits(words, length) for length in self.lengths),
        ]
        starts, ends, windows = np.concatenate(matches, axis=1)
        doc_indices, windows, _ = arrays.count_pairs(words.owners[starts], windows)
        posting_lists = self.items.take(windows)
        doc_indices = np.repeat(doc_indices, posting_lists.value_lengths().to_numpy())
        doc_indices, item_indices, _ = arrays.count_pairs(
            doc_indices, posting_lists.flatten().to_numpy()
        )
        return {
            "n_words": words.counts,
            "spans": find_marked_spans(
                words, arrays.coverage_mask(starts, ends, len(words))
            ),
            "item_ids": arrays.lists_from_group_ids(
                self.item_ids.take(item_indices), doc_indices, len(texts)
            ),
        }

    def _hits(self, words: Words, length: int) -> np.ndarray:
        """Return the word start, end and window index of each verified ``length``-word match."""
        hashes = arrays.hash_windows(words.hashes, length)
        starts = np.flatnonzero(
            self.may_hold[hashes.view(np.int64) & (len(self.may_hold) - 1)]
        )
        starts = starts[words.owners[starts] == words.owners[starts + length - 1]]
        low, high = (
            self.hashes.searchsorted(hashes[starts], side) for side in ("left", "right")
        )
        starts, windows = np.repeat(starts, high - low), arrays.concat_ranges(
            low, high - low
        )

        doc_passages = pa.array(words.passages(starts, starts + length), pa.binary())
        spans = zip(self.starts[windows].tolist(), self.ends[windows].tolist())
        benchmark_passages = pa.array(
            [self.data[start:end].tobytes() for start, end in spans], pa.binary()
        )
        is_equal = pc.equal(doc_passages, benchmark_passages).to_numpy(
            zero_copy_only=False
        )
        return np.stack([starts, starts + length, windows])[:, is_equal]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Report the word spans in each document that match a window of a ``benchmark`` item.

    ``benchmark`` has columns ``item_id`` and ``text``. Words are split on non-alphanumeric ASCII
    characters, and A-Z are lowercased. Returns ``doc_id``, ``n_words``, ``n_hit``, the matched
    words as half-open ``spans``, and the distinct ``item_ids`` as sorted strings. A benchmark
    larger than ``part_bytes`` is broadcast in parts, with one pass over the corpus per part.

    In both inputs, null and empty texts have no words, and long texts are not truncated. An item
    with a null id still matches but is not listed. Duplicate rows and null document ids are
    reported as is, and extra columns are ignored. An empty benchmark matches nothing, and an empty
    corpus produces an empty result.
    """
    scanned = _with_contamination_matches(
        docs.select(document_id(), "text"), benchmark, window, part_bytes
    )
    zero = F.lit(0).cast("bigint")
    n_hit = F.aggregate(
        "found.spans", zero, lambda acc, span: acc + span.end - span.start
    )
    item_ids = F.array_sort(F.array_distinct(F.array_compact("found.item_ids")))
    return scanned.select(
        "document.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        "found.spans",
        item_ids.alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match. Others are unchanged."""
    scanned = _with_contamination_matches(docs, benchmark, window, part_bytes)
    return scanned.filter(F.size("found.spans") == 0).select("document.*")


def cut_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows."""
    scanned = _with_contamination_matches(docs, benchmark, window, part_bytes)
    remove_spans = make_span_remover(docs.sparkSession, ASCII_NON_ALPHANUMERIC)
    cleaned_text = remove_spans(
        F.coalesce("document.text", F.lit("")), F.col("found.spans")
    ).text
    document = F.col("document").withField(
        "text", F.when(F.isnotnull("document.text"), cleaned_text)
    )
    return scanned.select(document.alias("document")).select("document.*")


def _with_contamination_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    """Return each row as a ``document`` struct, with all its benchmark matches in ``found``."""
    if window < 1:
        raise ValueError("window must be at least one word")
    scans = (
        _scan(docs.sparkSession, WindowSet.of(item_ids, texts, window))
        for item_ids, texts in _parts(benchmark, part_bytes)
    )
    scanned = docs.select(F.struct("*").alias("document")).withColumn(
        "found", next(scans)
    )
    for scan in scans:
        merged = F.struct(
            "found.n_words",
            _merge_spans(F.concat("found.spans", "more.spans")).alias("spans"),
            F.concat("found.item_ids", "more.item_ids").alias("item_ids"),
        )
        # Materialise between passes so that a task holds only one benchmark part at a time.
        scanned = (
            materialise(scanned)
            .withColumn("more", scan)
            .select("document", merged.alias("found"))
        )
    return scanned


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator[list[pa.Array]]:
    """Yield item ids and texts in one or more parts of at most ``part_bytes`` plus one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty()
    ).distinct()
    item_size = F.octet_length(F.concat_ws("", "item_id", "text")) + _ITEM_BYTES
    items = items.withColumns({"all": F.lit(0), "draw": F.xxhash64("item_id", "text")})
    with_offsets = with_measures(
        materialise(items), ["all"], ["draw"], end=running_sum(item_size)
    )
    with_offsets = materialise(
        with_offsets.withColumn(
            "part", F.floor((F.col("end") - item_size) / part_bytes)
        )
    )
    total_bytes = with_offsets.agg(F.max("end")).first()[0] or 1
    for part in range(math.ceil(total_bytes / part_bytes)):
        table = (
            with_offsets.filter(F.col("part") == part)
            .select("item_id", "text")
            .toArrow()
        )
        yield [column.combine_chunks() for column in table.columns]


def _scan(spark: SparkSession, windows: WindowSet) -> Column:
    broadcast_windows = spark.sparkContext.broadcast(windows)
    schema = f"n_words bigint, spans {SPANS_TYPE}, item_ids array<string>"
    scan_udf = make_text_udf(
        spark, lambda texts: broadcast_windows.value.scan(texts), schema
    )
    return scan_udf(F.coalesce("document.text", F.lit("")))


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that are adjacent or overlapping."""

    def add_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last.end, span.end))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(last.end >= span.start, merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS_TYPE), add_span)


def _split_words(texts: pa.Array) -> Words:
    return Words.split(texts, ASCII_NON_ALPHANUMERIC, lower=True)
