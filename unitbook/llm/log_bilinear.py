"""A log-bilinear language model that predicts a token from the previous two.

The two context embeddings are projected by position-specific matrices and summed into a predicted
embedding. A token's score is the dot product of that with its output embedding, plus a bias (Mnih
and Hinton, 2007). Training uses noise-contrastive estimation (NCE; Mnih and Teh, 2012), which
classifies observed tokens against unigram noise samples and needs no normaliser.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_NOISE_SAMPLES = 16
# Examples in a group share their noise samples, so scoring the noise is a matrix product.
_NOISE_GROUP_SIZE = 64
_MINIBATCH_SIZE = 4096
_LEARNING_RATE = 0.15
_INIT_SCALE = 0.1
_OUTPUT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Network:
    """A log-bilinear model whose weights are one flat array, for easy averaging across tasks.

    ``prior`` is the unigram distribution, used as both the noise distribution and the fixed part
    of the bias. Token ids of ``contexts - 1`` and above share one context embedding.
    """

    prior: np.ndarray
    contexts: int
    dimensions: int
    weights: np.ndarray

    @classmethod
    def initial(
        cls, prior: np.ndarray, contexts: int, dimensions: int, seed: int
    ) -> Network:
        """Initialise a network with zero output embeddings, so that it predicts the prior."""
        contexts = min(contexts, len(prior))
        n_weights = (contexts + 2 * dimensions + len(prior)) * dimensions + len(prior)
        network = cls(prior, contexts, dimensions, np.zeros(n_weights, np.float32))
        rng = np.random.default_rng(seed)
        embeddings, projections, _, _ = network._parts(network.weights)
        embeddings[:] = rng.normal(0, _INIT_SCALE, embeddings.shape)
        projections[:] = rng.normal(0, dimensions**-0.5, projections.shape)
        return network

    def learn(
        self, trigrams: np.ndarray, grad_sq_sum: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one Adagrad pass over the trigrams, updating weights and ``grad_sq_sum`` in place."""
        padded_size = -(-len(trigrams) // _NOISE_GROUP_SIZE) * _NOISE_GROUP_SIZE
        shuffled = trigrams.take(
            np.resize(rng.permutation(len(trigrams)), padded_size), axis=0
        )
        noise = rng.choice(
            len(self.prior),
            (padded_size // _NOISE_GROUP_SIZE, _NOISE_SAMPLES),
            p=self.prior,
        )
        for start in range(0, padded_size, _MINIBATCH_SIZE):
            end = start + _MINIBATCH_SIZE
            step = self._gradient(
                shuffled[start:end],
                noise[start // _NOISE_GROUP_SIZE : end // _NOISE_GROUP_SIZE],
            )
            grad_sq_sum += step * step
            step *= _LEARNING_RATE
            self.weights[:] += step / np.sqrt(grad_sq_sum)

    def log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the normalised natural log probability of the last token of each trigram."""
        _, _, output_embeddings, biases = self._parts(self.weights)
        context = self._context(trigrams)
        targets = trigrams[:, 2]
        scores = np.einsum(
            "nd,nd->n",
            self._predict(context)[1],
            output_embeddings.take(targets, axis=0),
        )
        scores = scores + (np.log(self.prior) + biases).take(targets)
        return scores - self.log_normalisers[context[:, 0], context[:, 1]]

    @cached_property
    def log_normalisers(self) -> np.ndarray:
        """The exact log-sum-exp of the scores for every pair of context tokens.

        An exponentiated score has one factor per context token, so the sums for all pairs are a
        matrix product. The cost of scoring a token is then independent of the vocabulary size.
        """
        embeddings, projections, output_embeddings, biases = self._parts(self.weights)
        far = embeddings @ projections[: self.dimensions]
        near = embeddings @ projections[self.dimensions :]
        bias_factors = (self.prior * np.exp(biases)).astype(np.float32)
        sums = np.zeros((self.contexts, self.contexts), np.float32)
        for start in range(0, len(bias_factors), _OUTPUT_BATCH_SIZE):
            batch = slice(start, start + _OUTPUT_BATCH_SIZE)
            sums += (
                np.exp(far @ output_embeddings[batch].T) * bias_factors[batch]
            ) @ np.exp(output_embeddings[batch] @ near.T)
        return np.log(sums)

    def _gradient(self, trigrams: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood for a minibatch."""
        _, projections, output_embeddings, biases = self._parts(self.weights)
        context = self._context(trigrams)
        targets = trigrams[:, 2]
        inputs, predicted = self._predict(context)
        grouped = predicted.reshape(len(noise), _NOISE_GROUP_SIZE, -1)
        target_embeddings = output_embeddings.take(targets, axis=0)
        noise_embeddings = output_embeddings.take(noise, axis=0)
        # The prior appears in both the score and the noise distribution, so it cancels in the odds.
        odds = np.exp(
            np.einsum("nd,nd->n", predicted, target_embeddings) + biases.take(targets)
        )
        grad_target = (_NOISE_SAMPLES / (odds + _NOISE_SAMPLES))[:, None]
        odds = np.exp(
            grouped @ noise_embeddings.transpose(0, 2, 1)
            + biases.take(noise)[:, None, :]
        )
        grad_noise = _NOISE_SAMPLES / (odds + _NOISE_SAMPLES) - 1
        grad_predicted = grad_target * target_embeddings + (
            grad_noise @ noise_embeddings
        ).reshape(predicted.shape)

        gradient = np.zeros_like(self.weights)
        grad_embeddings, grad_projections, grad_outputs, grad_biases = self._parts(
            gradient
        )
        _scatter_add(grad_embeddings, context, grad_predicted @ projections.T)
        grad_projections[:] = inputs.T @ grad_predicted
        _scatter_add(grad_outputs, targets, grad_target * predicted)
        _scatter_add(grad_outputs, noise, grad_noise.transpose(0, 2, 1) @ grouped)
        _scatter_add(grad_biases[:, None], targets, grad_target)
        _scatter_add(grad_biases[:, None], noise, grad_noise.sum(axis=1))
        return gradient

    def _context(self, trigrams: np.ndarray) -> np.ndarray:
        return np.minimum(trigrams[:, :2], self.contexts - 1)

    def _predict(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the predicted embedding."""
        embeddings, projections, _, _ = self._parts(self.weights)
        inputs = embeddings.take(context, axis=0).reshape(
            len(context), 2 * self.dimensions
        )
        return inputs, inputs @ projections

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return views of the context embeddings, projections, output embeddings and biases."""
        vocab_size = len(self.prior)
        rows = flat[:-vocab_size].reshape(-1, self.dimensions)
        biases = flat[-vocab_size:]
        return [
            rows[: self.contexts],
            rows[self.contexts : -vocab_size],
            rows[-vocab_size:],
            biases,
        ]


def _scatter_add(table: np.ndarray, indices: np.ndarray, updates: np.ndarray) -> None:
    width = table.shape[1]
    flat_indices = indices.reshape(-1, 1) * width + np.arange(width)
    # An unpickled array has a copy of its dtype, which triggers a much slower numpy code path.
    flat_table, flat_updates = (
        array.reshape(-1).view(np.float32) for array in (table, updates)
    )
    np.add.at(flat_table, flat_indices.reshape(-1), flat_updates)
