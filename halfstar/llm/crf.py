"""Linear-chain conditional random field (Lafferty et al. 2001), vectorized across sequences."""

from dataclasses import dataclass

import numpy as np

from halfstar.llm import arrays

EPOCHS = 30
LEARNING_RATE = 0.3
PENALTY = 1.0


@dataclass(frozen=True)
class SparseFeatures:
    """Sparse binary features for ``n_words`` distinct words, in coordinate (COO) format.

    Feature ``rows[i]`` is active for word ``owners[i]``.
    """

    rows: np.ndarray
    owners: np.ndarray
    n_words: int


class PackedSequences:
    """Sequences packed in time-major order, longest first, so each step is one matrix product."""

    def __init__(self, sizes: np.ndarray):
        time_steps = arrays.concat_ranges(0, sizes)
        length_ranks = np.argsort(np.argsort(-sizes, kind="stable"))
        step_offsets = arrays.sizes_to_offsets(np.bincount(time_steps))
        self._place = step_offsets[time_steps] + np.repeat(length_ranks, sizes)
        self._edges = step_offsets.tolist()

    def posteriors(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return per-word label marginals and expected transition counts.

        ``emissions`` and ``transitions`` are the exponentiated emission and transition scores.
        """
        scores = np.empty_like(emissions)
        scores[self._place] = emissions
        ones = np.ones_like(transitions)
        steps = list(zip(self._edges, self._edges[1:], self._edges[2:]))

        forward = scores / (scores @ ones)
        predicted = np.ones_like(scores)
        for prev_start, start, end in steps:
            np.matmul(
                forward[prev_start : prev_start + end - start],
                transitions,
                out=predicted[start:end],
            )
            unnormalized = predicted[start:end] * scores[start:end]
            np.divide(unnormalized, unnormalized @ ones, out=forward[start:end])

        # Backward pass: convert each step's forward probabilities to posteriors in place.
        pair_weights = np.zeros_like(transitions)
        for prev_start, start, end in reversed(steps):
            posterior_ratio = forward[start:end] / predicted[start:end]
            prev_forward = forward[prev_start : prev_start + end - start]
            pair_weights += prev_forward.T @ posterior_ratio
            prev_forward *= posterior_ratio @ transitions.T
        return forward.take(self._place, axis=0), pair_weights * transitions


@dataclass(frozen=True)
class Crf:
    """CRF parameters: label-by-feature emission weights and label-to-label transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    def posteriors(
        self, features: SparseFeatures, word_ids: np.ndarray, sequences: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return label marginals and expected transition counts (``PackedSequences.posteriors``).

        ``word_ids`` holds the index of the distinct word at each position.
        """
        feature_indices = features.rows
        word_indices = features.owners
        n_words = features.n_words
        scores = np.stack(
            [
                np.bincount(word_indices, w[feature_indices], n_words)
                for w in self.weights
            ]
        )
        emissions = np.exp(scores - scores.max(axis=0)).T.astype(np.float32, order="C")
        return sequences.posteriors(
            emissions.take(word_ids, axis=0), np.exp(self.transitions)
        )


def fit_crf(
    features: SparseFeatures,
    word_ids: np.ndarray,
    labels: np.ndarray,
    sizes: np.ndarray,
    shape: tuple,
) -> Crf:
    """Train a CRF on labeled sequences by maximizing L2-regularized log-likelihood with AdaGrad.

    ``sizes`` holds the sequence lengths, and ``shape`` is ``(n_labels, n_features)``.
    """
    n_labels, n_features = shape
    model = Crf(np.zeros(shape, np.float32), np.zeros((n_labels, n_labels), np.float32))
    squared_grad_sums = [np.ones_like(model.weights), np.ones_like(model.transitions)]
    sequences = PackedSequences(sizes)

    non_start_indices = np.flatnonzero(arrays.concat_ranges(0, sizes))
    observed_counts = np.zeros_like(model.transitions)
    np.add.at(
        observed_counts, (labels[non_start_indices - 1], labels[non_start_indices]), 1
    )

    for _ in range(EPOCHS):
        errors, expected_counts = model.posteriors(features, word_ids, sequences)
        errors[np.arange(len(labels)), labels] -= 1
        word_grads = (
            np.bincount(word_ids, label_errors, features.n_words)
            for label_errors in errors.T
        )
        feature_grads = [
            np.bincount(features.rows, grad[features.owners], n_features)
            for grad in word_grads
        ]
        gradients = np.stack(feature_grads), expected_counts - observed_counts
        for params, gradient, squared_sum in zip(
            (model.weights, model.transitions), gradients, squared_grad_sums
        ):
            gradient = gradient + PENALTY * params
            squared_sum += gradient**2
            params -= LEARNING_RATE * gradient / np.sqrt(squared_sum)
    return model
