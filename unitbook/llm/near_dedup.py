"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical words are first collapsed into one *node*. Nodes whose sketches match in
an LSH band share a *bucket*. Only the connected components matter, so buckets are not expanded into
all pairs:

1. Compare each member with the bucket's pivot (smallest node). This connects almost every cluster.
2. Skip buckets whose non-pivot members are now all in one component.
3. Regroup the nodes of the remaining buckets by their rarest shingles, using the exact prefix
   filter of Xiao, Wang, Lin and Yu (WWW 2008). This separates texts that only share a template.
4. Where a group still spans several components, compare nodes outside the largest with all members.

Every edge is verified on the full shingle sets, and no match within a bucket is missed.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitbook.llm import arrays
from unitbook.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    keyed_texts,
    take_documents,
)
from unitbook.llm.sketches import Banding
from unitbook.llm.tasks import Columns, select_columns, map_chunks
from unitbook.llm.tiles import map_tiles, with_grid_shape
from unitbook.llm.words import Words
from unitbook.operators.components import connected_components
from unitbook.operators.joins import join_parent
from unitbook.storage.scratch import materialise, materialised

# Per-document overhead, in shingles, which bounds the number of rows in a tile.
_BASE_WEIGHT = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and candidate search settings for near-duplicate detection.

    With the default ``banding``, the false negative rate is about one in a million for a pair
    exactly at the ``threshold``, and far lower for more similar pairs. ``tile_shingles`` bounds
    task memory and does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    banding: Banding | None = None
    tile_shingles: int = 50_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie between 0 and 1, and a shingle must have words"
            )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Report ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer words than a shingle
    forms one shingle. ``component_id`` is the smallest id in the connected component, and a row is
    ``kept`` if that is its own id. A pair exactly at the threshold is a match.

    A null, empty or blank text has no shingles and matches nothing. Long texts are not truncated.
    Duplicate rows get the same result, and ``component_id`` is null only if the component has no
    other id. Other columns are ignored, and empty input gives no rows.
    """
    return _with_representatives(docs, similarity).select(
        "doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("keeper._id") == F.col("_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component, one with the smallest id, preserving all columns."""
    representatives = (
        _with_representatives(docs, similarity)
        .select("keeper.*")
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return take_documents(docs, representatives.withColumn("copies", F.lit(1)))


@materialised
def _with_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, ``n_shingles`` and component representative (``keeper``)."""
    texts = keyed_texts(docs)
    document = F.struct(*DOCUMENT_KEY, "doc_id")
    schema = f"doc_id bigint, {DOCUMENT_KEY_SCHEMA}, n_shingles bigint, digest binary, bands array<bigint>"
    sketches = materialise(
        map_chunks(texts, partial(_compute_sketches, similarity=similarity), schema)
    )
    non_empty_docs = sketches.filter(F.col("n_shingles") > 0)
    nodes = materialise(
        non_empty_docs.groupBy("digest")
        .agg(
            F.min(F.struct(*DOCUMENT_KEY, "doc_id", "n_shingles", "bands")).alias(
                "first"
            )
        )
        .select("digest", "first.*", F.monotonically_increasing_id().alias("node"))
    )
    labelled_nodes = materialise(
        _with_component_labels(
            nodes.drop("bands"), _find_components(nodes, texts, similarity)
        )
    )
    representatives = materialise(
        labelled_nodes.groupBy("component").agg(F.min(document).alias("keeper"))
    )
    by_digest = join_parent(
        labelled_nodes, representatives, "component", row_id="node"
    ).select("digest", "keeper")
    clustered_docs = join_parent(non_empty_docs, by_digest, "digest", row_id="_id")
    empty_docs = sketches.filter(F.col("n_shingles") == 0).withColumn(
        "keeper", document
    )
    return clustered_docs.unionByName(empty_docs).drop("digest", "bands")


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge."""
    entries = nodes.select(F.explode("bands").alias("bucket"), "node", "n_shingles")
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    shared_buckets = materialise(buckets.filter(F.col("n") > 1).drop("n"))
    members = materialise(join_parent(entries, shared_buckets, "bucket", row_id="node"))
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        *DOCUMENT_KEY, "node"
    )
    texts = materialise(
        texts.join(candidates, DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
        .select("node", "text")
    )

    pivot_groups = members.select(
        F.col("pivot").alias("group"),
        "node",
        "n_shingles",
        F.col("node").alias("component"),
        (F.col("node") == F.col("pivot")).alias("is_target"),
    )
    labels = connected_components(
        _find_similarity_edges(materialise(pivot_groups.distinct()), texts, similarity)
    )

    unresolved = _find_unresolved_nodes(
        _with_component_labels(members.filter(F.col("node") != F.col("pivot")), labels)
    )
    if unresolved.isEmpty():
        return labels
    candidate_groups = _find_candidate_groups(
        _build_prefix_index(unresolved, texts, similarity)
    )
    edges = materialise(_find_similarity_edges(candidate_groups, texts, similarity))
    return labels if edges.isEmpty() else connected_components(edges.union(labels))


def _with_component_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    joined = nodes.join(labels, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


@materialised
def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with another component."""
    members = materialise(members.drop("pivot"))
    unresolved_buckets = _find_cross_component_keys(members, "bucket")
    nodes = join_parent(members, unresolved_buckets, "bucket", row_id="node")
    return nodes.select("node", "component", "n_shingles").distinct()


@materialised
def _build_prefix_index(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index each node by every shingle (``group``) that could be the rarest it shares with a match.

    A matching pair overlaps only in that shingle and more frequent ones. The overlap must cover the
    threshold fraction of the larger node and a higher fraction of the smaller (``is_indexed``).
    """
    shingles = materialise(
        map_chunks(
            nodes.join(texts, "node"),
            partial(_hash_shingles, length=similarity.shingle_words),
            "node bigint, component bigint, n_shingles bigint, group bigint",
        )
    )

    def can_reach_overlap(fraction: float) -> Column:
        # The tolerance keeps borderline candidates that floating-point error might exclude.
        return F.col("most_shared") >= F.col("n_shingles") * (fraction - 1e-9)

    threshold = similarity.threshold
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "group")
    return (
        join_parent(
            shingles,
            _find_cross_component_keys(shingles, "group"),
            "group",
            row_id="node",
        )
        .withColumn("most_shared", F.row_number().over(frequency_window))
        .filter(can_reach_overlap(threshold))
        .withColumn("is_indexed", can_reach_overlap(2 * threshold / (1 + threshold)))
        .drop("holders", "most_shared")
    )


@materialised
def _find_candidate_groups(members: DataFrame) -> DataFrame:
    """Return members of groups that need comparing. Targets are outside the largest component.

    Groups with the same smallest node, usually one cluster under several shingles, are merged.
    """
    groups = (
        members.groupBy("group", "component")
        .agg(
            F.count("*").alias("size"),
            F.min("node").alias("first"),
            F.bool_or("is_indexed").alias("is_indexed"),
        )
        .groupBy("group")
        .agg(
            F.max(F.struct("size", "component", "is_indexed")).alias("largest"),
            F.min("first").alias("first"),
            ((F.count("*") > 1) & F.bool_or("is_indexed")).alias("is_open"),
        )
    )
    is_outside_largest = F.col("component") != F.col("largest.component")
    is_target = is_outside_largest & (F.col("is_indexed") | F.col("largest.is_indexed"))
    joined = join_parent(
        members, materialise(groups.filter("is_open")), "group", row_id="node"
    )
    merged = joined.groupBy(
        F.col("first").alias("group"), "node", "n_shingles", "component"
    )
    return merged.agg(F.bool_or(is_target).alias("is_target"))


def _find_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values found in multiple components, with row counts (``holders``)."""
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    key_counts = df.groupBy(key).agg(F.count("*").alias("holders"), is_shared)
    return materialise(key_counts.filter("is_shared").drop("is_shared"))


def _find_similarity_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` between the components of matching targets and members."""
    weight = F.col("n_shingles") + _BASE_WEIGHT
    weighted = members.withColumns({"member": F.col("node"), "weight": weight})
    tile_input = with_grid_shape(weighted, similarity.tile_shingles).join(texts, "node")
    return map_tiles(
        tile_input,
        partial(_find_tile_edges, similarity=similarity),
        "a bigint, b bigint",
    )


def _find_tile_edges(
    tile: list[dict], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges by exact Jaccard similarity, skipping pairs that are already connected."""
    numerator, denominator = Fraction(str(similarity.threshold)).as_integer_ratio()
    words = Words.split(pa.array([row["text"] for row in tile]), lower=True)
    doc_indices, starts, ends = words.shingles(similarity.shingle_words)
    shingles = words.passages(starts, ends)
    bounds = doc_indices.searchsorted(range(len(tile) + 1))
    shingle_sets = [set(shingles[start:end]) for start, end in zip(bounds, bounds[1:])]
    components = [row["component"] for row in tile]
    targets = [index for index, row in enumerate(tile) if row["is_target"]]
    for probe in (index for index, row in enumerate(tile) if row["is_visitor"]):
        for target in targets:
            a, b = components[probe], components[target]
            if a == b:
                continue
            overlap = len(shingle_sets[probe] & shingle_sets[target])
            if denominator * overlap >= numerator * (
                len(shingle_sets[probe]) + len(shingle_sets[target]) - overlap
            ):
                components = [
                    b if component == a else component for component in components
                ]
                yield a, b


def _compute_sketches(chunk: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    words = Words.split(chunk["text"], lower=True)
    doc_indices, hashes = _distinct_shingles(words, similarity.shingle_words)
    banding = similarity.banding or Banding.for_threshold(similarity.threshold)
    bands = pa.array(banding.keys(hashes, doc_indices, len(chunk)).reshape(-1))
    normalised_texts = words.passages(words.offsets[:-1], words.offsets[1:])
    return {
        **select_columns(chunk, ["doc_id", *DOCUMENT_KEY]),
        "n_shingles": np.bincount(doc_indices, minlength=len(chunk)),
        "digest": [hashlib.sha256(text).digest() for text in normalised_texts],
        "bands": pa.FixedSizeListArray.from_arrays(bands, banding.bands),
    }


def _hash_shingles(chunk: pa.RecordBatch, length: int) -> Columns:
    doc_indices, hashes = _distinct_shingles(
        Words.split(chunk["text"], lower=True), length
    )
    nodes = select_columns(chunk, ["node", "component", "n_shingles"], doc_indices)
    return {**nodes, "group": hashes.view(np.int64)}


def _distinct_shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of each shingle, deduplicated per document."""
    doc_indices, word_starts, ends = words.shingles(length)
    starts = words.bounds[word_starts]
    ends = words.bounds[ends]
    shingle_ids = arrays.name_spans(words.data, starts, ends)
    span_by_id = np.zeros(len(word_starts), np.int64)
    span_by_id[shingle_ids] = np.arange(len(shingle_ids))
    doc_indices, shingle_ids, _ = arrays.count_pairs(doc_indices, shingle_ids)
    return doc_indices, arrays.hash_spans(
        words.data, starts[span_by_id[shingle_ids]], ends[span_by_id[shingle_ids]]
    )
