"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated and processed as a batch, so each time step of a recurrence is one
vectorised operation over all sequences still active at that step.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from unitbook.llm import arrays

_ITERATIONS = 60
_LEARNING_RATE = 1.0
_PENALTY = 0.1


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with an emission weight per feature and tag, and a transition weight per tag pair.

    ``features`` holds feature ids, with one row per feature template and one column per token.
    Every sequence starts with an implicit transition from tag 0.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        lengths: np.ndarray,
        shape: tuple[int, int],
    ) -> LinearChainCrf:
        """Maximise the L2-regularised log-likelihood with Adagrad.

        ``shape`` is ``(n_features, n_tags)``.
        """
        order, steps = _pack_sequences(lengths)
        features, (n_features, n_tags) = features[:, order], shape
        prev_tags = np.roll(tags, 1)
        prev_tags[order[steps[0]]] = 0
        observed_transitions = np.zeros((n_tags, n_tags))
        np.add.at(observed_transitions, (prev_tags, tags), 1)
        observed = np.eye(n_tags)[tags[order]]

        params = np.zeros((n_features + n_tags, n_tags))
        crf = cls(params[:n_features], params[n_features:])
        squared_grad_sum = np.ones_like(params)
        for _ in range(_ITERATIONS):
            expected, expected_transitions = crf._expectations(features, steps)
            errors = np.tile((observed - expected).T, len(features))
            feature_grads = [
                np.bincount(features.reshape(-1), error, n_features) for error in errors
            ]
            gradient = np.vstack(
                [
                    np.transpose(feature_grads),
                    observed_transitions - expected_transitions,
                ]
            )
            gradient -= _PENALTY * params
            squared_grad_sum += gradient**2
            params += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return cls(crf.weights.astype(np.float32), crf.transitions.astype(np.float32))

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely tags by Viterbi decoding. Ties go to the lower tag."""
        order, steps = _pack_sequences(lengths)
        best_scores = np.ascontiguousarray(self._scores(features).take(order, axis=0).T)
        best_scores[:, steps[0]] += self.transitions[0][:, None]
        for prev_step, step in pairwise(steps):
            path_scores = (
                best_scores[:, None, _continuing_slice(prev_step, step)]
                + self.transitions[:, :, None]
            )
            best_scores[:, step] += path_scores.max(axis=0)
        # Backtrack: for each token, pick the best predecessor of the next token's chosen tag.
        packed_tags = np.zeros(len(order), np.int64)
        for step, next_step in reversed(list(pairwise([*steps, slice(0, 0)]))):
            best_scores[:, _continuing_slice(step, next_step)] += self.transitions.take(
                packed_tags[next_step], axis=1
            )
            packed_tags[step] = best_scores[:, step].argmax(axis=0)
        tags = np.empty_like(packed_tags)
        tags[order] = packed_tags
        return tags

    def _scores(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros(
            (features.shape[1], len(self.transitions)), self.weights.dtype
        )
        for row in features:
            scores += self.weights.take(row, axis=0)
        return scores

    def _expectations(
        self, features: np.ndarray, steps: list[slice]
    ) -> tuple[np.ndarray, ...]:
        """Compute tag marginals and expected transition counts with scaled forward-backward."""
        scores = self._scores(features)
        transition_potentials = np.exp(self.transitions)
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        prev_forward = np.zeros_like(emissions)
        forward = np.zeros_like(emissions)
        prev_forward[steps[0], 0] = 1
        for step, next_step in pairwise([*steps, slice(0, 0)]):
            forward[step] = (prev_forward[step] @ transition_potentials) * emissions[
                step
            ]
            scale = forward[step].sum(axis=1, keepdims=True)
            forward[step] /= scale
            emissions[step] /= scale
            prev_forward[next_step] = forward[_continuing_slice(step, next_step)]
        backward = np.ones_like(emissions)
        for step, next_step in reversed(list(pairwise(steps))):
            backward[_continuing_slice(step, next_step)] = (
                emissions[next_step] * backward[next_step]
            ) @ transition_potentials.T
        return forward * backward, transition_potentials * (
            prev_forward.T @ (emissions * backward)
        )


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the token indices in time-major order, and the slice for each time step.

    Within a step, sequences are sorted longest first, so those that continue always form a prefix.
    """
    starts = arrays.counts_to_offsets(lengths)[:-1][np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
    order = starts[arrays.concat_ranges(0, batch_sizes)] + arrays.counts_to_group_ids(
        batch_sizes
    )
    return order, [
        slice(*bounds)
        for bounds in pairwise(arrays.counts_to_offsets(batch_sizes).tolist())
    ]


def _continuing_slice(step: slice, next_step: slice) -> slice:
    """Return the slice of tokens in ``step`` whose sequences continue into ``next_step``."""
    return slice(step.start, step.start + next_step.stop - next_step.start)
