"""Exact and near-duplicate line removal based on edit distance.

Uses the partition-based similarity join of Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011). Each
line is split into ``max_edits + 1`` segments, so a near-duplicate must contain one of them
unchanged, close to its original offset. Segments are indexed by number and width. Each line probes
the index with the few substrings that could be a segment of a line up to ``max_edits`` shorter.
Candidates that share a join key are verified within the task by banded bit-parallel edit distance.

Exact duplicates are reduced to their first occurrence before the join, so a frequent line costs no
more than a rare one. Distinct lines that share a hot key, such as templated lines, are re-split
into short segments and indexed by the rarest ones, which cover the part that varies. If that part
is so short that even those segments are common, :mod:`~unitbook.llm.crowds` splits it further.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitbook.llm import arrays
from unitbook.llm.crowds import MAX_GROUP_TARGETS, split_oversized_groups
from unitbook.llm.documents import DOCUMENT_KEY, DOCUMENT_KEY_SCHEMA, keyed_texts
from unitbook.llm.edit_distance import within_edit_distance
from unitbook.llm.segments import Substrings, coarse_substrings, fine_substrings
from unitbook.llm.tasks import Columns, select_columns, map_chunks, make_text_udf
from unitbook.llm.tiles import map_tiles, with_grid_shape
from unitbook.operators.joins import join_parent
from unitbook.storage.scratch import materialise, materialised

MAX_EDITS = 2
# Approximate number of characters a task compares on each side of the join (index and probe).
TILE_CHARACTERS = 1_000_000

# The band of the edit distance matrix must fit in a 64-bit word.
_MOST_EDITS = 31
# Per-line overhead in characters, added to the line's length to bound the row count of a tile.
_BASE_WEIGHT = 200
_DIGEST_BYTES = 16
_LINE_KEY = [*DOCUMENT_KEY, "line"]


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    tile_characters: int = TILE_CHARACTERS,
    crowd_lines: int = MAX_GROUP_TARGETS,
) -> DataFrame:
    """Drop each line that is within ``max_edits`` edits of an earlier line in the corpus.

    Texts are split on line feeds, and edit distance is measured in code points. Lines are ordered
    by ``doc_id`` and then line number, and an earlier line can match even if it is itself removed.
    Blank lines are always kept and never match. Returns ``doc_id``, ``n_lines``, ``n_removed`` and
    the remaining ``text``. Note that all lines of up to ``max_edits`` characters match each other,
    so only the first in the corpus is kept. ``tile_characters`` bounds task memory, and
    ``crowd_lines`` is the target size when splitting oversized groups; neither affects the result.

    A null or empty text has no lines and is returned empty; long lines are compared in full.
    Duplicate rows get identical results. Different texts with the same id are ordered by hash, and
    null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= max_edits <= _MOST_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {_MOST_EDITS}")
    texts = keyed_texts(docs)
    novel_lines = _find_novel_lines(
        texts.drop("doc_id"), max_edits, tile_characters, crowd_lines
    )
    annotated_texts = texts.join(novel_lines, DOCUMENT_KEY, "left")
    schema = "n_lines bigint, n_removed bigint, text string"
    result_col = make_text_udf(docs.sparkSession, _filter_lines, schema)(
        "text", "novel"
    )
    return annotated_texts.select("doc_id", result_col.alias("rebuilt")).select(
        "doc_id", "rebuilt.*"
    )


@materialised
def _find_novel_lines(
    texts: DataFrame, max_edits: int, tile_characters: int, crowd_lines: int
) -> DataFrame:
    """Return, per document, the numbers of the lines that do not match any earlier line."""
    feature_schema = "length int, parity bigint, keys array<bigint>"
    schema = f"{DOCUMENT_KEY_SCHEMA}, line int, {feature_schema}, digest binary"
    lines = map_chunks(
        texts, partial(_extract_line_features, max_edits=max_edits), schema
    )
    distinct_lines = materialise(
        lines.groupBy("digest")
        .agg(F.min(F.struct(*lines.drop("digest").columns)).alias("first"))
        .select("first.*", F.monotonically_increasing_id().alias("member"))
    )

    entries = distinct_lines.select(
        "member", "length", F.posexplode("keys").alias("place", "group")
    )
    entries = entries.withColumn("is_target", F.col("place") <= max_edits)
    group_members = _assign_group_grids(entries, tile_characters).join(
        distinct_lines.drop("keys"), "member"
    )
    candidate_list = F.collect_list(
        F.struct(*group_members.drop(*DOCUMENT_KEY).columns)
    ).alias("wanted")
    candidates_by_doc = materialise(
        group_members.groupBy(*DOCUMENT_KEY).agg(candidate_list)
    )
    candidates = (
        texts.join(candidates_by_doc, DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
        .withColumn("text", F.split("text", "\n"))
        .select(*DOCUMENT_KEY, "text", F.inline("wanted"))
        .withColumn("text", F.col("text")[F.col("line")])
    )
    if not candidates_by_doc.filter(F.array_max("wanted.rows") > 1).isEmpty():
        materialised_candidates = materialise(candidates)
        candidates = _regroup_oversized_groups(
            materialised_candidates, max_edits, tile_characters, crowd_lines
        )
    find_duplicates = partial(_find_duplicates_in_tile, max_edits=max_edits)
    near_duplicates = map_tiles(
        candidates, find_duplicates, f"{DOCUMENT_KEY_SCHEMA}, line int"
    )

    flagged_lines = distinct_lines.select(
        *_LINE_KEY, F.lit(True).alias("is_first")
    ).union(near_duplicates.withColumn("is_first", F.lit(False)))
    distinct_line, duplicate_line = (
        F.when(F.col("is_first") == flag, F.col("line")) for flag in (True, False)
    )
    novel_lines = F.array_except(
        F.collect_list(distinct_line), F.collect_set(duplicate_line)
    )
    return flagged_lines.groupBy(*DOCUMENT_KEY).agg(novel_lines.alias("novel"))


def _assign_group_grids(entries: DataFrame, tile_characters: int) -> DataFrame:
    weight = (F.col("length") + _BASE_WEIGHT).alias("weight")
    return with_grid_shape(
        entries.select("group", "member", "is_target", weight), tile_characters
    )


def _regroup_oversized_groups(
    candidates: DataFrame, max_edits: int, tile_characters: int, crowd_lines: int
) -> DataFrame:
    """Split groups whose indexed lines exceed one tile, using finer-grained join keys."""
    is_oversized = F.col("rows") > 1
    lines = candidates.filter(is_oversized).drop(
        "group", "is_target", "rows", "columns"
    )
    lines = materialise(lines.dropDuplicates(["member"]))
    schema = "member bigint, length int, group bigint, is_target boolean"
    entries = materialise(
        map_chunks(lines, partial(_build_refined_entries, max_edits=max_edits), schema)
    )

    segments = entries.filter("is_target")
    probes = entries.filter(~F.col("is_target"))
    frequencies = materialise(segments.groupBy("group").count())
    frequency_window = Window.partitionBy("member").orderBy("count", "group")
    ranked_segments = join_parent(
        segments, frequencies, "group", row_id="member"
    ).withColumn("is_target", F.row_number().over(frequency_window) <= max_edits + 1)
    entries = materialise(ranked_segments.drop("count")).unionByName(probes)
    entries = split_oversized_groups(entries, lines, max_edits, crowd_lines)
    regrouped = _assign_group_grids(entries, tile_characters).join(lines, "member")
    return candidates.filter(~is_oversized).unionByName(regrouped)


def _extract_line_features(chunk: pa.RecordBatch, max_edits: int) -> Columns:
    """Extract features for each non-blank line. ``keys`` lists segment keys, then other probe keys.

    ``parity`` has one bit per character bucket, set if the bucket occurs an odd number of times.
    """
    lines, line_counts, is_blank = _split_lines(chunk["text"])
    lines = lines.filter(~is_blank)
    substrings, keys = _hash_substrings(
        lines, partial(coarse_substrings, max_edits=max_edits)
    )
    data, offsets = arrays.to_byte_buffers(lines)
    is_char_end = np.roll(data, -1) & 0xC0 != 0x80
    char_bits = is_char_end.astype(np.uint64) << (data & 63)
    encoded_lines = lines.cast(pa.large_binary()).to_pylist()
    return {
        **select_columns(
            chunk, DOCUMENT_KEY, arrays.counts_to_group_ids(line_counts)[~is_blank]
        ),
        "line": arrays.concat_ranges(0, line_counts)[~is_blank],
        "length": pc.utf8_length(lines),
        "parity": np.bitwise_xor.reduceat(char_bits, offsets[:-1]).view(np.int64),
        "keys": arrays.lists_from_group_ids(
            pa.array(keys), substrings.lines, len(lines)
        ),
        "digest": [
            hashlib.sha256(line).digest()[:_DIGEST_BYTES] for line in encoded_lines
        ],
    }


def _build_refined_entries(chunk: pa.RecordBatch, max_edits: int) -> Columns:
    substrings, keys = _hash_substrings(
        chunk["text"], partial(fine_substrings, max_edits=max_edits)
    )
    line_cols = select_columns(chunk, ["member", "length"], substrings.lines)
    return {**line_cols, "group": keys, "is_target": substrings.is_segment}


def _hash_substrings(
    lines: pa.Array, select_substrings: Callable[[np.ndarray], Substrings]
) -> tuple[Substrings, np.ndarray]:
    """Select substrings based on line length, and hash each together with its segment number."""
    data, byte_offsets = arrays.to_byte_buffers(lines)
    char_to_byte = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    char_offsets = np.searchsorted(char_to_byte, byte_offsets)
    substrings = select_substrings(np.diff(char_offsets))
    starts = char_offsets[substrings.lines] + substrings.starts
    hashes = arrays.hash_spans(
        data, char_to_byte[starts], char_to_byte[starts + substrings.widths]
    )
    return substrings, arrays.mix64(hashes + substrings.numbers.astype(np.uint64)).view(
        np.int64
    )


def _find_duplicates_in_tile(tile: list[dict], max_edits: int) -> Iterator[tuple]:
    """Yield the key of each line that is a near-duplicate of an earlier candidate in this tile.

    Candidates are pruned by length and parity, since one edit changes the length by at most one
    and flips at most two parity bits. The search for each line stops at its first match.
    """
    get_line_key = itemgetter(*_LINE_KEY)
    tile.sort(key=get_line_key)
    member_ids, lengths, parities, is_target, is_probe = (
        np.array([row[name] for row in tile])
        for name in ("member", "length", "parity", "is_target", "is_visitor")
    )
    for row_idx, row in enumerate(tile[1:], 1):
        hamming_distances = np.bitwise_count(
            (parities[:row_idx] ^ row["parity"]).view(np.uint64)
        )
        candidate_indices = np.flatnonzero(hamming_distances <= 2 * max_edits)
        if any(
            member_ids[other_idx] != row["member"]
            and abs(lengths[other_idx] - row["length"]) <= max_edits
            and (
                is_target[other_idx]
                and row["is_visitor"]
                or is_probe[other_idx]
                and row["is_target"]
            )
            and within_edit_distance(tile[other_idx]["text"], row["text"], max_edits)
            for other_idx in candidate_indices
        ):
            yield get_line_key(row)


def _filter_lines(texts: pa.Array, novel: pa.Array) -> Columns:
    lines, line_counts, keep_mask = _split_lines(texts)
    doc_offsets = np.repeat(
        arrays.counts_to_offsets(line_counts)[:-1], novel.value_lengths().fill_null(0)
    )
    keep_mask[doc_offsets + novel.flatten().to_numpy()] = True
    kept_lines = arrays.lists_from_group_ids(
        lines.filter(keep_mask),
        arrays.counts_to_group_ids(line_counts)[keep_mask],
        len(texts),
    )
    return {
        "n_lines": np.where(pc.binary_length(texts).to_numpy() > 0, line_counts, 0),
        "n_removed": line_counts - kept_lines.value_lengths().to_numpy(),
        "text": pc.binary_join(kept_lines, pa.scalar("\n", lines.type)),
    }


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return flattened lines, line counts per text, and a mask of blank (ASCII whitespace) lines."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_blank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() == 0
    return lines, lines_by_text.value_lengths().to_numpy(), is_blank
