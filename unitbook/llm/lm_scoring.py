"""Score documents with a log-bilinear language model trained on the corpus.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-document token.
All training tokens are counted in a distributed table. The network predicts *symbols*: the most
frequent words have dedicated symbols, while the rest are grouped into frequency classes whose
probability is divided in proportion to word counts. All out-of-vocabulary words are treated as a
single rare word with a count of one, so the probabilities sum to one.

Only the head of the count table, a bounded set of the most frequent words, is broadcast. The
remaining words are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, product
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitbook.llm import arrays
from unitbook.llm.documents import document_id, shuffle_partitions, text_or_empty
from unitbook.llm.heads import find_frequent_items
from unitbook.llm.log_bilinear import Network
from unitbook.llm.tasks import Columns, iter_chunks, map_batches, map_chunks
from unitbook.llm.words import Words
from unitbook.operators.joins import join_parent
from unitbook.storage.scratch import materialise, materialised

# Reserved symbols: end of document (also used as start padding), and any word outside the
# broadcast vocabulary.
_END, _RARE = 0, 1
# Each distinct word is processed once per chunk, so larger chunks avoid repeated work.
_COUNT_BYTES = 8 << 20
_CHUNK_BYTES = 2 << 20
# Longer words are always looked up with the join, which bounds the broadcast size.
_HEAD_WORD_BYTES = 64


@dataclass(frozen=True)
class ModelShape:
    """Model hyperparameters. None of them limits how much data is counted or trained on.

    At most ``head_words`` words are broadcast, ``own_symbols`` of them have a dedicated output
    vector, and ``contexts`` symbols have a context vector.

    Each of the ``epochs`` hash-partitions all rows into ``syncs`` rounds, and each round into shards
    (lanes) of about ``lane_tokens`` tokens. A round's shards train in parallel, and the next round
    starts from their averaged parameters. The model is therefore independent of input partitioning.
    """

    head_words: int = 262_144
    own_symbols: int = 8192
    contexts: int = 2048
    dimensions: int = 16
    epochs: int = 1
    syncs: int = 4
    lane_tokens: int = 500_000
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words in the count table.

    ``counts`` and ``symbols`` have two extra entries: all rare words, and the end token.
    """

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray

    @property
    def masses(self) -> np.ndarray:
        """The total token count per symbol, with a minimum of one."""
        return np.maximum(np.bincount(self.symbols, self.counts), 1)

    def tokenize(self, texts: pa.Array) -> Tokens:
        """Split texts into tokens and look them up in the vocabulary."""
        words = Words.split(texts, lower=True)
        distinct_words, word_ids = words.vocabulary()
        rare_id = len(self.words)
        end_id = len(self.words) + 1
        token_ids = (
            pc.index_in(distinct_words, self.words)
            .fill_null(rare_id)
            .to_numpy()
            .take(word_ids)
        )
        is_rare = token_ids == rare_id
        rare_words = arrays.lists_from_group_ids(
            distinct_words.take(word_ids[is_rare]), words.owners[is_rare], len(texts)
        )
        token_ids = np.insert(token_ids, words.offsets[1:], end_id)
        starts = words.offsets[:-1] + np.arange(len(texts))
        examples = np.full((len(token_ids), 3), _END)
        examples[:, 2] = self.symbols.take(token_ids)
        examples[1:, 1], examples[2:, 0] = examples[:-1, 2], examples[:-2, 2]
        examples[starts, 0] = _END
        return Tokens(token_ids, examples, starts, rare_words)


@dataclass(frozen=True)
class Tokens:
    """The flattened tokens of a batch of texts, with each text's offset in ``starts``.

    ``entries`` holds vocabulary indices, ``examples`` holds each token's two context symbols and
    target symbol, and ``rare`` lists each text's words outside the broadcast vocabulary.
    """

    entries: np.ndarray
    examples: np.ndarray
    starts: np.ndarray
    rare: pa.Array


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` is the materialised ``count`` of each training ``word``."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    network: Network


def train_language_model(
    docs: DataFrame, shape: ModelShape = ModelShape()
) -> LanguageModel:
    """Count and train on every token of every row. A null text contributes only an end token."""
    texts = docs.select(document_id(), text_or_empty())
    partial_counts = map_chunks(
        texts, _count_words, "word string, count bigint", _COUNT_BYTES
    )
    word_counts = materialise(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )

    # Words seen only once are excluded so that the network learns the out-of-vocabulary rate.
    top_words, n_distinct, n_words = find_frequent_items(word_counts, shape.head_words)
    top_words = top_words.filter(F.octet_length("word") <= _HEAD_WORD_BYTES)
    top_words = top_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )

    n_docs = texts.count()
    vocabulary = _vocabulary(top_words, n_words, n_docs, shape.own_symbols)
    network = _train_network(texts, vocabulary, shape, n_words + n_docs)
    return LanguageModel(
        word_counts, n_words + n_docs, n_distinct + bool(n_docs), vocabulary, network
    )


@materialised
def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the log10 probability of each row's text as ``score``.

    Also returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``,
    a baseline from a unigram model with add-one smoothing.

    A null or empty text is a single end token, and long texts are not truncated. Duplicate rows and
    null ids are preserved, and other columns are ignored. A model trained on empty input treats
    every token as unknown. Empty input returns no rows.
    """
    # Accessing the normalisers here caches them, so they are broadcast with the network.
    if not np.isfinite(model.network.log_normalisers).all():
        raise ValueError("The network's weights have diverged")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.network)
    )
    sums_schema = "n_known bigint, log_counts double, score double"
    partial_scores = map_chunks(
        docs.select(document_id(), text_or_empty()),
        lambda chunk: _score_head(chunk, *broadcast_model.value),
        f"doc_id bigint, n_tokens bigint, {sums_schema}, rare array<string>",
        _CHUNK_BYTES,
    )
    partial_scores = materialise(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    rare_words = partial_scores.select("row", F.explode("rare").alias("word"))
    matches_by_row = join_parent(
        rare_words, model.counts, "word", row_id="row"
    ).groupBy("row")
    rare_scores = matches_by_row.agg(
        F.count("*").alias("more_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("more_log_counts"),
        F.sum(F.log10("count")).alias("more_score"),
    )
    log_total = float(np.log10(model.train_tokens + model.distinct_tokens + 1))
    log_counts = F.col("log_counts") + F.zeroifnull("more_log_counts")
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("more_known")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("score") + F.zeroifnull("more_score")).alias("score"),
    )


def _count_words(chunk: pa.RecordBatch) -> Columns:
    distinct_words, word_ids = Words.split(chunk["text"], lower=True).vocabulary()
    return {"word": distinct_words, "count": np.bincount(word_ids)}


def _vocabulary(
    top_words: pa.Table, n_words: int, n_docs: int, n_dedicated: int
) -> Vocabulary:
    """Build the vocabulary, bucketing words without a dedicated symbol by log2 of their rank."""
    counts = top_words["count"].to_numpy()
    ranks = np.arange(len(counts))
    classes = np.frexp(ranks // n_dedicated)[1]
    dedicated_offset = _RARE + 1 + classes.max(initial=0)
    symbols = np.where(classes > 0, _RARE + classes, dedicated_offset + ranks)
    return Vocabulary(
        top_words["word"].combine_chunks().cast(pa.large_string()),
        np.append(counts, [n_words - counts.sum() + 1, n_docs]),
        np.append(symbols, [_RARE, _END]),
    )


def _train_network(
    texts: DataFrame, vocabulary: Vocabulary, shape: ModelShape, n_tokens: int
) -> Network:
    prior = vocabulary.masses / vocabulary.masses.sum()
    network = Network.initial(prior, shape.contexts, shape.dimensions, shape.seed)
    squared_grads = np.ones_like(network.weights)
    n_shards = ceil(n_tokens / shape.syncs / shape.lane_tokens)
    for epoch, round_idx in product(
        range(shape.epochs if n_tokens else 0), range(shape.syncs)
    ):
        row_hash = F.xxhash64(F.lit(shape.seed), F.lit(epoch), "doc_id", "text")
        sharded_texts = (
            texts.filter(F.pmod(row_hash, shape.syncs) == round_idx)
            .select("text", row_hash.alias("draw"))
            .withColumn("lane", F.pmod(F.xxhash64("draw"), n_shards).cast("int"))
            .repartitionById(
                min(n_shards, shuffle_partitions(texts.sparkSession)), "lane"
            )
            .sortWithinPartitions("lane", "draw")
        )
        network, squared_grads = _train_round(
            sharded_texts,
            vocabulary,
            network,
            squared_grads,
            (shape.seed, epoch, round_idx),
        )
    return network


def _train_round(
    sharded_texts: DataFrame,
    vocabulary: Vocabulary,
    network: Network,
    squared_grads: np.ndarray,
    seed: tuple,
) -> tuple[Network, np.ndarray]:
    """Train each shard from the same state, then average the weights and Adagrad accumulators."""
    broadcast_state = sharded_texts.sparkSession.sparkContext.broadcast(
        (vocabulary, network, squared_grads)
    )

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_vocabulary, initial_network, initial_squared_grads = broadcast_state.value
        weighted_sums = np.zeros((2, len(initial_squared_grads)))
        n_examples = 0
        rows = (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())
        for shard_id, shard_rows in groupby(rows, itemgetter("lane")):
            state = np.stack([initial_network.weights, initial_squared_grads])
            n_prior_examples = n_examples
            shard_network = replace(initial_network, weights=state[0])
            rng = np.random.default_rng([*seed, shard_id])
            for texts in _deterministic_chunks(map(itemgetter("text"), shard_rows)):
                examples = local_vocabulary.tokenize(texts).examples
                shard_network.learn(examples, state[1], rng)
                n_examples += len(examples)
            weighted_sums += state.astype(float) * (n_examples - n_prior_examples)
        if n_examples:
            indices = np.arange(len(initial_squared_grads))
            counts = np.full(len(initial_squared_grads), n_examples)
            yield {
                "place": indices,
                "weight": weighted_sums[0],
                "square": weighted_sums[1],
                "seen": counts,
            }

    schema = "place int, weight double, square double, seen bigint"
    partial_sums = map_batches(
        sharded_texts.select("lane", F.col("text").cast("binary")), train_shards, schema
    )
    mean_cols = (
        (F.sum(name) / F.sum("seen")).cast("float").alias(name)
        for name in ("weight", "square")
    )
    averaged = partial_sums.groupBy("place").agg(*mean_cols).toArrow().sort_by("place")
    broadcast_state.unpersist()
    if not len(averaged):
        return network, squared_grads
    return (
        replace(network, weights=averaged["weight"].to_numpy()),
        averaged["square"].to_numpy(),
    )


def _deterministic_chunks(texts: Iterable[bytes]) -> Iterator[pa.Array]:
    """Yield chunks whose boundaries depend only on the texts, not on how the input was batched."""
    buffer, buffered_bytes = [], 0
    for text in texts:
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.array(buffer, pa.large_binary())
            buffer, buffered_bytes = [], 0
        buffer.append(text)
        buffered_bytes += len(text) + 1
    yield pa.array(buffer, pa.large_binary())


def _score_head(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, network: Network
) -> Columns:
    """Compute partial scores per text, treating rare words as unseen until the lookup join."""
    tokens = vocabulary.tokenize(chunk["text"])
    counts = vocabulary.counts.take(tokens.entries) * (tokens.examples[:, 2] != _RARE)
    within_class_probs = np.maximum(counts, 1) / vocabulary.masses.take(
        tokens.examples[:, 2]
    )
    log_probs = network.log_probabilities(tokens.examples) + np.log(within_class_probs)
    return {
        "doc_id": chunk["doc_id"],
        "n_tokens": np.diff(tokens.starts, append=len(counts)),
        "n_known": np.add.reduceat(counts > 0, tokens.starts),
        "log_counts": np.add.reduceat(np.log(counts + 1), tokens.starts) / np.log(10),
        "score": np.add.reduceat(log_probs, tokens.starts) / np.log(10),
        "rare": tokens.rare,
    }
