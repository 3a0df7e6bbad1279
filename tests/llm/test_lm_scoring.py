import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    edge_case_rows,
    generate_text,
    split_words,
)
from unitbook.llm.lm_scoring import ModelShape, score_documents, train_language_model
from unitbook.llm.log_bilinear import Network

# Small enough to cover words with dedicated symbols, words grouped into classes and tail words.
MODEL_SHAPE = ModelShape(head_words=60, own_symbols=30, contexts=32, epochs=2)


def generate_markov_text(rng: random.Random, length: int) -> str:
    """Generate text from a first-order Markov chain, with occasional rare words."""
    state, words = rng.randrange(20), []
    for _ in range(length):
        state = (state + rng.choice([1, 7])) % 20
        words.append(f"W{state}" if rng.random() < 0.98 else generate_text(rng, 1))
    return " ".join(words)


def tokenize_text(text):
    return [*split_words(ascii_lower(text)), None]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return [(doc_id, generate_markov_text(rng, 300)) for doc_id in range(400)] + [
        (None, None)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_model(documents(spark, training), MODEL_SHAPE)


def test_token_counts_and_unigram_score_are_exact(spark, training, model):
    counts = Counter(token for _, text in training for token in tokenize_text(text))
    total = counts.total() + len(counts) + 1
    rows = training[:50] + edge_case_rows()
    expected = []
    for doc_id, text in rows:
        frequencies = [counts[token] for token in tokenize_text(text)]
        unigram_score = math.fsum(
            math.log10((count + 1) / total) for count in frequencies
        )
        expected.append(
            (doc_id, len(frequencies), sum(map(bool, frequencies)), unigram_score)
        )
    scored = score_documents(documents(spark, rows), model)
    assert model.train_tokens == counts.total() and len(
        model.vocabulary.words
    ) <= 60 < len(counts)
    assert_rows_equal(scored.drop("score"), expected)
    assert all(-math.inf < row.score < 0 for row in scored.collect())


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    rng = random.Random(1)
    words = generate_markov_text(rng, 2000).split()
    rows = [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    original, shuffled = sorted(
        score_documents(documents(spark, rows), model).collect()
    )
    assert original.score > 0.6 * original.base_score
    assert shuffled.score < shuffled.base_score == pytest.approx(original.base_score)


def test_vocabulary_oov_and_eos_probabilities_sum_to_one(spark, training, model):
    # With zero weights the EOS probability is independent of context, so it can be divided out.
    zeroed_network = replace(
        model.network, weights=np.zeros_like(model.network.weights)
    )
    words = {word for _, text in training for word in split_words(ascii_lower(text))}
    docs = documents(spark, enumerate(["", "unseen", *words]))
    eos_row, *word_rows = sorted(
        score_documents(docs, replace(model, network=zeroed_network)).collect()
    )
    total = 10**eos_row.score + sum(
        10 ** (row.score - eos_row.score) for row in word_rows
    )
    assert total == pytest.approx(1, abs=1e-4)


def test_network_is_normalised_in_every_context():
    rng = np.random.default_rng(0)
    network = Network.initial(
        rng.dirichlet(np.ones(1500)), contexts=9, dimensions=8, seed=0
    )
    network.weights[:] = rng.normal(0, 0.5, len(network.weights))
    for context in rng.integers(12, size=(20, 2)):
        examples = np.column_stack([np.tile(context, (1500, 1)), np.arange(1500)])
        assert np.exp(network.log_probabilities(examples)).sum() == pytest.approx(
            1, abs=1e-4
        )


def test_training_is_independent_of_partitioning(spark, training, configure):
    shape = replace(MODEL_SHAPE, epochs=1, syncs=2, lane_tokens=15_000)
    coalesced_model = train_language_model(
        documents(spark, training).coalesce(1), shape
    )
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    repartitioned_model = train_language_model(
        documents(spark, training[::-1]).repartition(7), shape
    )
    assert np.allclose(
        repartitioned_model.network.weights,
        coalesced_model.network.weights,
        rtol=0,
        atol=1e-6,
    )


def reference_scores(
    network: Network, weights: np.ndarray, history: list[int]
) -> np.ndarray:
    """Return each symbol's logit, excluding its prior, given the two preceding symbols."""
    embeddings, matrices, outputs, biases = network._parts(weights.astype(float))
    context = np.concatenate(
        [embeddings[min(symbol, network.contexts - 1)] for symbol in history]
    )
    return outputs @ (context @ matrices) + biases


def test_score_matches_sum_of_per_token_log_softmax(spark, training, model):
    counts = Counter(token for _, text in training for token in tokenize_text(text))
    *head_symbols, rare_symbol, eos_symbol = model.vocabulary.symbols.tolist()
    symbols = dict(zip(model.vocabulary.words.to_pylist(), head_symbols)) | {
        None: eos_symbol
    }
    symbol_counts = Counter({rare_symbol: 1})
    for token, count in counts.items():
        symbol_counts[symbols.get(token, rare_symbol)] += count
    rows = [*training[:3], (500, "w1 unseen W2"), (501, None)]
    expected = Counter()
    for doc_id, text in rows:
        history = [eos_symbol, eos_symbol]
        for token in tokenize_text(text):
            symbol = symbols.get(token, rare_symbol)
            network = model.network
            odds = network.prior * np.exp(
                reference_scores(network, network.weights, history)
            )
            in_class_prob = max(counts[token], 1) / symbol_counts[symbol]
            expected[doc_id] += math.log10(odds[symbol] / odds.sum() * in_class_prob)
            history = [history[1], symbol]
    scores = score_documents(documents(spark, rows), model).select("doc_id", "score")
    assert dict(collect_rows(scores)) == pytest.approx(expected, rel=1e-4)


def test_noise_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network.initial(np.full(7, 1 / 7), contexts=4, dimensions=3, seed=0)
    network.weights[:] = rng.normal(0, 0.5, len(network.weights))
    examples = rng.integers(7, size=(64, 3))
    noise = rng.integers(7, size=(1, 16))

    def log_likelihood(weights: np.ndarray) -> float:
        odds = np.exp(
            [reference_scores(network, weights, history) for *history, _ in examples]
        )
        real_prob = odds / (odds + noise.size)
        return (
            np.log(real_prob[range(64), examples[:, 2]]).sum()
            + np.log1p(-real_prob[:, noise]).sum()
        )

    steps = 1e-5 * np.eye(len(network.weights))
    numerical_gradient = [
        (
            log_likelihood(network.weights + step)
            - log_likelihood(network.weights - step)
        )
        / 2e-5
        for step in steps
    ]
    assert network._gradient(examples, noise) == pytest.approx(
        numerical_gradient, abs=1e-3
    )


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    model = train_language_model(documents(spark, []))
    scored = score_documents(documents(spark, [(1, "a b")]), model)
    assert_rows_equal(scored.drop("score"), [(1, 3, 0, 0.0)])
    assert_rows_equal(score_documents(documents(spark, []), model), [])
