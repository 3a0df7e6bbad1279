"""Run recompression rounds as Spark jobs that assign corpus-wide ids to runs and pairs.

In each round, tasks replace runs and pairs with new symbols. Symbols found in at least two
documents are dictionary-encoded, and their ids are joined back as ``names``. A symbol without an id
prunes the windows around it, so each round processes less text than the previous one.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitbook.llm import arrays
from unitbook.llm.documents import DOCUMENT_KEY, DOCUMENT_KEY_SCHEMA
from unitbook.llm.recompression import PARSE_SCHEMA, Parse
from unitbook.llm.tasks import Columns, select_columns, map_chunks
from unitbook.llm.words import Words
from unitbook.operators.joins import join_parent
from unitbook.storage.scratch import materialise, materialised

# Parsing makes many passes over its arrays, so it is fastest when they fit in the CPU cache.
_PARSE_BYTES = 1 << 18
_DEFINITIONS_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, definitions array<bigint>"


def find_candidate_spans(texts: DataFrame, window: int, rounds: int) -> DataFrame:
    """Find runs of windows whose new interior symbols occur in another document in every round.

    ``texts`` has ``DOCUMENT_KEY`` and ``text``. Returns ``DOCUMENT_KEY``, the run's ``first`` word,
    its number of ``windows`` and their ``anchor``. Every window shared by two documents falls in
    such a run and has the same anchor at every occurrence.
    """
    return _run_round(texts, window, rounds, is_last=True).select(
        *DOCUMENT_KEY, F.inline("stretches")
    )


@materialised
def _run_round(
    texts: DataFrame, window: int, number: int, is_last: bool = False
) -> DataFrame:
    """Return the parses after round ``number``, with the next round's symbols not yet given ids.

    The initial parse is several times the size of the text, so it is recomputed, not materialised.
    """
    if number == 1:
        parses = texts
        symbol_ids = _find_initial_shared_symbols(texts, window)
        payload_column = "text"
    else:
        previous = _run_round(texts, window, number - 1)
        parses = previous.drop("definitions", "row")
        symbol_ids = _find_shared_symbols(previous)
        payload_column = "symbols"
    advance = partial(_advance_parse, window=window, number=number, is_last=is_last)
    schema = f"{_DEFINITIONS_SCHEMA}, {PARSE_SCHEMA}"
    advanced = map_chunks(
        parses.join(symbol_ids, DOCUMENT_KEY, "left"),
        advance,
        schema,
        _PARSE_BYTES,
        payload_column,
    )
    candidates = advanced.filter(F.size("stretches") > 0)
    return (
        candidates.select(*DOCUMENT_KEY, "stretches")
        if is_last
        else _with_row_id(candidates)
    )


@materialised
def _find_initial_shared_symbols(texts: DataFrame, window: int) -> DataFrame:
    def extract_definitions(chunk: pa.RecordBatch) -> Columns:
        return {
            **select_columns(chunk, DOCUMENT_KEY),
            "definitions": _build_initial_parse(chunk, window).definitions(),
        }

    return _find_shared_symbols(
        materialise(
            _with_row_id(
                map_chunks(
                    texts, extract_definitions, _DEFINITIONS_SCHEMA, _PARSE_BYTES
                )
            )
        )
    )


def _with_row_id(parses: DataFrame) -> DataFrame:
    """Add a ``row`` id that, once materialised, replaces the much wider key in symbol shuffles."""
    return parses.withColumn("row", F.monotonically_increasing_id())


def _find_shared_symbols(parses: DataFrame) -> DataFrame:
    """Return each key's ids (``names``) for materialised ``definitions`` shared with other rows."""
    occurrences = parses.select(
        "row", F.posexplode("definitions").alias("place", "definition")
    )
    symbols = occurrences.groupBy("definition").agg(
        (F.min("row") < F.max("row")).alias("is_shared")
    )
    symbol_id = F.monotonically_increasing_id().alias("entry")
    dictionary = materialise(
        symbols.filter("is_shared").select("definition", symbol_id)
    )
    # A row's symbols are spread across all tasks, so map-side aggregation would not help.
    encoded = join_parent(
        occurrences, dictionary, "definition", row_id="row"
    ).repartition("row")
    ids_by_row = encoded.groupBy("row").agg(
        F.collect_list(F.struct("place", "entry")).alias("names")
    )
    return (
        parses.groupBy(*DOCUMENT_KEY)
        .agg(F.min("row").alias("row"))
        .join(ids_by_row, "row")
        .drop("row")
    )


def _build_initial_parse(chunk: pa.RecordBatch, window: int) -> Parse:
    words = Words.split(chunk["text"])
    return Parse.of_words(words.hashes, words.counts, window).merged(1)


def _advance_parse(
    chunk: pa.RecordBatch, window: int, number: int, is_last: bool
) -> Columns:
    parse = (
        _build_initial_parse(chunk, window)
        if number == 1
        else Parse.of_columns(chunk, window)
    )
    doc_indices = arrays.counts_to_group_ids(
        chunk["names"].value_lengths().fill_null(0).to_numpy()
    )
    positions, symbol_ids = (
        field.to_numpy() for field in chunk["names"].flatten().flatten()
    )
    parse = parse.named(number, doc_indices, positions, symbol_ids)
    if not is_last:
        parse = parse.merged(number + 1)
    return {
        **select_columns(chunk, DOCUMENT_KEY),
        **parse.columns(),
        "definitions": parse.definitions(),
    }
