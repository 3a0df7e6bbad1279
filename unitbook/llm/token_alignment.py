"""Align two tokenizers over a corpus to map the tokens of one to those of the other.

Token boundaries common to both tokenizers split a text into *groups*. A *link* is a pair of tokens
whose byte ranges overlap. Rows are deduplicated by their full text, so each distinct text is
tokenized and aligned once, and its links are weighted by the number of copies.

The full table of id pair counts stays distributed. Only a bounded set of the most frequent pairs
(the *head*) is broadcast, and the remaining links are looked up with a join.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitbook.llm import arrays
from unitbook.llm.aligner import SCHEMA, Aligner
from unitbook.llm.documents import document_id, text_digest, text_or_empty
from unitbook.llm.heads import find_frequent_items
from unitbook.llm.tasks import Columns, select_columns, map_chunks
from unitbook.operators.joins import join_parent
from unitbook.storage.scratch import materialise, materialised

# Each broadcast pair takes 17 bytes.
HEAD_PAIRS = 1_000_000

# Segments and pairs are deduplicated per chunk, so larger chunks avoid more repeated work.
_TEXT_BYTES = 2 << 20
_LINK_BYTES = 8 << 20


@dataclass(frozen=True)
class Alignment:
    """An aligned corpus, stored as three materialised tables.

    * ``documents``: each input row's ``doc_id`` and text ``digest``.
    * ``texts``: one row per digest, with ``copies``, token counts ``n_a`` and ``n_b``,
      ``n_groups``, ``n_links``, the ordered ``links`` as ``link_type`` integers, and ``groups``.
    * ``pairs``: one row per ``link``, with ``a_id``, ``b_id``, the ``count`` of rows containing
      it, and ``is_best``, which is true if no link with that ``a_id`` has a higher count.
    """

    documents: DataFrame
    texts: DataFrame
    pairs: DataFrame
    link_type: np.dtype

    def vocabulary_map(self) -> DataFrame:
        """Map each ``a_id`` to its most frequently linked ``b_id``, breaking ties by lowest id."""
        best_pairs = self.pairs.filter("is_best").groupBy("a_id")
        return best_pairs.agg(
            F.min("b_id").alias("b_id"), F.max("count").alias("count")
        )

    @materialised
    def report(self, head_pairs: int = HEAD_PAIRS) -> DataFrame:
        """Return each row's ``doc_id``, alignment counts, link frequency metrics and ``groups``.

        ``n_best`` counts the row's links marked ``is_best``, and ``count_sum`` totals the corpus
        counts of all its links. ``head_pairs`` caps the broadcast and does not affect the result.
        """
        text_metrics = self.texts.drop("copies", "links").join(
            self._agreement(head_pairs), "digest"
        )
        doc_metrics = join_parent(
            self.documents, text_metrics, "digest", row_id="doc_id"
        )
        metric_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
        return doc_metrics.select("doc_id", *metric_cols, "groups")

    def _agreement(self, head_pairs: int) -> DataFrame:
        pairs = self.pairs.select("link", "count", "is_best")
        link_type = self.link_type
        head = find_frequent_items(pairs, head_pairs).rows.toArrow().sort_by("link")
        head_bc = pairs.sparkSession.sparkContext.broadcast(
            [col.to_numpy() for col in head.columns]
        )
        head_scores = materialise(
            map_chunks(
                self.texts.select("digest", "links"),
                lambda chunk: _score_head(chunk, link_type, *head_bc.value),
                "digest binary, n_best bigint, count_sum bigint, rare array<bigint>",
                _LINK_BYTES,
                bulk="links",
            )
        )
        head_bc.unpersist()
        rare_links = head_scores.select("digest", F.explode("rare").alias("link"))
        rare_scores = join_parent(rare_links, pairs, "link", row_id="digest").select(
            "digest", F.col("is_best").cast("bigint"), "count"
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("n_best", "count_sum"))
        return (
            head_scores.drop("rare")
            .union(rare_scores)
            .groupBy("digest")
            .agg(*sum_exprs)
        )


def align_corpus(
    docs: DataFrame,
    aligner: Aligner,
    keep_groups: Callable[[Column], Column] | None = None,
) -> Alignment:
    """Run both tokenizers on each text, prefixed with a space, and count the linked id pairs.

    Groups are serialised as ``a1,a2|b1;a3|b2,b3``, which is about four times the size of the text.
    Pass ``keep_groups`` to reduce that column before it is stored.

    A text has no tokens if it is null or empty, or if either tokenizer's tokens do not add up to
    its bytes. Long texts are aligned in full. Every row is counted, including duplicate rows and
    those with null or non-unique ids. Links tied for the highest count are all marked ``is_best``.
    Other columns are ignored, and empty input returns empty tables.
    """
    aligner_bc = docs.sparkSession.sparkContext.broadcast(aligner)
    link_type = aligner.link_type

    def align_chunk(chunk: pa.RecordBatch) -> Columns:
        return {
            **select_columns(chunk, ["digest", "copies"]),
            **aligner_bc.value.align(chunk["text"]),
        }

    distinct_texts = docs.groupBy(text_or_empty()).agg(F.count("*").alias("copies"))
    schema = f"digest binary, copies bigint, {SCHEMA}"
    texts = map_chunks(
        distinct_texts.select("*", text_digest()), align_chunk, schema, _TEXT_BYTES
    )
    if keep_groups:
        texts = texts.withColumn("groups", keep_groups(F.col("groups")))
    texts = materialise(texts)
    aligner_bc.unpersist()

    count_links = partial(_count_links, link_type=link_type)
    links = texts.select("copies", "links")
    partial_counts = map_chunks(
        links, count_links, "link bigint, count bigint", _LINK_BYTES, bulk="links"
    )
    counts = partial_counts.groupBy("link").agg(F.sum("count").alias("count"))
    id_bits = 4 * link_type.itemsize
    # Window partitions are bounded: each has at most one row per id in the other vocabulary.
    max_count = F.max("count").over(Window.partitionBy("a_id"))
    pairs = (
        counts.withColumn("a_id", F.shiftright("link", id_bits))
        .withColumn("b_id", F.col("link") % 2**id_bits)
        .withColumn("is_best", F.col("count") == max_count)
    )
    documents = materialise(docs.select(document_id(), text_digest()))
    return Alignment(documents, texts, materialise(pairs), link_type)


def _extract_links(
    chunk: pa.RecordBatch, link_type: np.dtype
) -> tuple[np.ndarray, ...]:
    """Dictionary-encode the links, returning distinct values, indices and per-text offsets."""
    data, byte_offsets = arrays.to_byte_buffers(chunk["links"])
    encoded = pc.dictionary_encode(pa.array(data.view(link_type)))
    distinct_links = encoded.dictionary.to_numpy().astype(np.int64)
    return (
        distinct_links,
        encoded.indices.to_numpy(),
        byte_offsets // link_type.itemsize,
    )


def _count_links(chunk: pa.RecordBatch, link_type: np.dtype) -> Columns:
    distinct_links, indices, offsets = _extract_links(chunk, link_type)
    row_ids, indices, _ = arrays.count_pairs(
        arrays.counts_to_group_ids(np.diff(offsets)), indices
    )
    counts = np.zeros(len(distinct_links), np.int64)
    np.add.at(counts, indices, chunk["copies"].to_numpy()[row_ids])
    return {"link": distinct_links, "count": counts}


def _score_head(
    chunk: pa.RecordBatch,
    link_type: np.dtype,
    head_links: np.ndarray,
    counts: np.ndarray,
    is_best: np.ndarray,
) -> Columns:
    """Sum each text's scores for links in the sorted ``head_links``, and list its other links."""
    distinct_links, indices, offsets = _extract_links(chunk, link_type)
    head_idx = np.searchsorted(head_links, distinct_links)
    in_head = np.searchsorted(head_links, distinct_links, "right") > head_idx

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        link_values = np.zeros(len(distinct_links), values.dtype)
        link_values[in_head] = values[head_idx[in_head]]
        return arrays.group_sums(link_values[indices], offsets)

    rare_idx = np.flatnonzero(~in_head[indices])
    row_ids = np.searchsorted(offsets, rare_idx, "right") - 1
    return {
        "digest": chunk["digest"],
        "n_best": sum_per_text(is_best),
        "count_sum": sum_per_text(counts),
        "rare": arrays.lists_from_group_ids(
            pa.array(distinct_links[indices[rare_idx]]), row_ids, len(chunk)
        ),
    }
