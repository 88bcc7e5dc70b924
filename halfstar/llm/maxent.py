"""A maximum-entropy next-symbol model with hashed features and a class-factored softmax.

A symbol's probability is P(class) * P(subclass | class) * P(symbol | subclass), so each token needs
a few small softmaxes instead of one over the whole vocabulary. At each level of the hierarchy,
each context feature hashes to one row of the weight matrix.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftrightunsigned, xxhash64

from halfstar.llm import arrays
from halfstar.llm.batches import map_groups, iter_text_slices, to_utf8_bytes
from halfstar.llm.texts import Texts

# Bounds the logits so that exp() stays within float32 range.
MAX_LOGIT = 40.0
# Added to each row's update count so that rare features take small steps.
DAMPING = 100
# Maximum change to a weight from a single batch.
MAX_STEP_SIZE = 2.0
# Weight deltas are quantized to multiples of this value so that their sum is order-independent.
UPDATE_QUANTUM = 2.0**-10
# Depth of the softmax hierarchy: class, subclass and index within the subclass.
LEVELS = 3


class TokenHistory(NamedTuple):
    """The concatenated tokens of a text batch, as ``symbols`` and full-word hashes (``words``)."""

    symbols: np.ndarray
    words: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class MaxentSettings:
    """Model and training hyperparameters.

    ``width`` is the maximum branching factor at each level of the softmax hierarchy.

    A template lists the distances to the preceding tokens that form one feature. The defaults are
    the bigram, a skip-bigram and the trigram of full words. Each deeper level drops the last
    remaining template, for which its data would be too sparse. ``class_templates`` use only the
    tokens' subclasses, so they generalize to words unseen in training. Each task trains on about
    ``shard_tokens`` tokens at a time.
    """

    width: int = 32
    templates: tuple[tuple[int, ...], ...] = ((1,), (2,), (1, 2))
    class_templates: tuple[tuple[int, ...], ...] = ((1,),)
    hash_bits: int = 17
    iterations: int = 3
    shard_tokens: int = 3_000_000
    batch_size: int = 2048
    learning_rate: float = 1.0


@dataclass(frozen=True)
class MaxentModel:
    """The parameters of a maximum-entropy model.

    ``priors`` has one row of log probabilities for the root, then one per class and per subclass.
    ``seen`` holds the training update count for each row of ``weights``.
    """

    settings: MaxentSettings
    priors: np.ndarray
    weights: np.ndarray
    seen: np.ndarray

    @classmethod
    def unigram(cls, masses: np.ndarray, settings: MaxentSettings) -> "MaxentModel":
        """Create an untrained model with symbol probabilities proportional to ``masses``."""
        width = settings.width
        levels = (
            masses.reshape(width**level, width, -1).sum(axis=2)
            for level in range(LEVELS)
        )
        node_masses = np.maximum(np.vstack(list(levels)), math.exp(-4 * MAX_LOGIT))
        priors = np.log(node_masses / node_masses.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        weights = np.zeros((1 << settings.hash_bits, width), np.float32)
        return cls(settings, priors, weights, np.zeros(len(weights), np.int64))

    def log_probabilities(self, history: TokenHistory) -> np.ndarray:
        """Return each symbol's natural log probability given the preceding tokens in its text."""
        result = np.zeros(len(history.symbols))
        for batch, prior_rows, rows, target in self._choices(history):
            logits = self._logits(prior_rows, rows)
            target_logits = logits[np.arange(len(target)), target]
            result[batch] += target_logits - np.log(
                np.einsum("ij->i", np.exp(logits, out=logits))
            )
        return result

    def learn(self, history: TokenHistory, rng: np.random.Generator) -> None:
        """Run SGD in place, decaying each row's step size with its update count.

        The gradient is the one-hot target minus the predicted distribution. Sampling from the model
        gives an unbiased estimate of the latter, so each step updates only two weights per feature.
        """
        width = self.settings.width
        weights = self.weights.ravel()
        cumsum_matrix = np.tri(width, dtype=np.float32)
        for _, prior_rows, rows, target in self._choices(history):
            cdf = cumsum_matrix @ np.exp(self._logits(prior_rows, rows)).T
            sampled = (cdf[:-1] < cdf[-1] * rng.random(len(target), np.float32)).sum(
                axis=0
            )

            old_counts = self.seen[rows]
            np.add.at(self.seen, rows.ravel(), 1)
            counts = self.seen[rows]
            steps = self.settings.learning_rate / np.sqrt(DAMPING + counts)
            steps = (
                np.minimum(steps, MAX_STEP_SIZE / (counts - old_counts))
                .astype(np.float32)
                .ravel()
            )
            np.add.at(weights, (rows * width + target).ravel(), steps)
            np.subtract.at(weights, (rows * width + sampled).ravel(), steps)

    def copy(self) -> "MaxentModel":
        """Return a trainable copy with built-in dtypes, as unpickled ones slow down ``add.at``."""
        return replace(
            self, weights=self.weights.astype(np.float32), seen=self.seen.astype(int)
        )

    def features(self, history: TokenHistory) -> np.ndarray:
        """Return the feature hash for each template and token."""
        settings = self.settings
        positions = arrays.concat_ranges(0, history.counts)
        subclasses = arrays.mix64(
            (history.symbols // settings.width + 1).astype(np.uint64)
        )
        templates = [(subclasses, template) for template in settings.class_templates]
        templates += [(history.words, template) for template in settings.templates]
        features = np.empty((len(templates), len(positions)), np.uint64)
        for i, (values, distances) in enumerate(templates):
            features[i] = i + 1
            for distance in distances:
                features[i] *= arrays.GOLDEN_RATIO
                features[i] += np.roll(values, distance) * (positions >= distance)
        return features

    def _choices(self, history: TokenHistory) -> Iterator[tuple]:
        """Yield (batch slice, prior rows, weight rows, targets) per batch and softmax level."""
        settings = self.settings
        features = self.features(history)
        for start in range(0, len(history.symbols), settings.batch_size):
            batch = slice(start, start + settings.batch_size)
            rows = (arrays.mix64(features[:, batch]) >> (64 - settings.hash_bits)).view(
                np.int64
            )
            prior_rows = np.zeros_like(rows[0])
            for target in np.unravel_index(
                history.symbols[batch], [settings.width] * LEVELS
            ):
                yield batch, prior_rows, (rows + prior_rows) & (
                    len(self.weights) - 1
                ), target
                prior_rows = prior_rows * settings.width + target + 1
                rows = rows[:-1]

    def _logits(self, prior_rows: np.ndarray, rows: np.ndarray) -> np.ndarray:
        logits = self.priors.take(prior_rows, axis=0)
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0)
        return logits


def train(
    model: MaxentModel,
    docs: DataFrame,
    read: Callable[[Texts], TokenHistory],
    n_tokens: int,
) -> MaxentModel:
    """Train for one epoch on ``docs`` using iterative parameter mixing (Mann et al. 2009).

    Each iteration processes a disjoint subset of the documents, sharded based on their total token
    count ``n_tokens``. Each task runs SGD on one shard starting from the current weights, and Spark
    averages each row's deltas, weighted by the shards' update counts. Only those averages, at most
    the size of one weight matrix, are collected to the driver. Shard assignment and ordering are
    derived from document hashes, so the weights do not depend on the input partitioning.
    """
    settings = model.settings
    n_shards = max(1, math.ceil(n_tokens / settings.iterations / settings.shard_tokens))
    delta_cols = [f"change_{column}" for column in range(settings.width)]
    schema = "row int, times bigint, " + ", ".join(f"{name} int" for name in delta_cols)
    means = [
        (F.sum(col(c) * col("times")) / F.sum("times")).cast("float")
        for c in delta_cols
    ]

    doc_hash = xxhash64(*(name for name in ("doc_id", "text") if name in docs.columns))
    sharded = docs.select(
        to_utf8_bytes().alias("text"), shiftrightunsigned(doc_hash, 1).alias("ticket")
    )
    sharded = sharded.withColumn(
        "shard", expr(f"ticket div {settings.iterations} % {n_shards}")
    )
    for iteration in range(settings.iterations):
        subset = sharded.filter(col("ticket") % settings.iterations == iteration)
        updates = map_groups(subset, "shard", _make_descent_fn(model, read), schema)
        # Each shard emits a row only once, so map-side aggregation would only widen shuffled rows.
        averaged = updates.repartition("row").groupBy("row").agg(F.sum("times"), *means)
        rows, counts, *deltas = (
            column.to_numpy() for column in averaged.toArrow().columns
        )
        model = model.copy()
        new_weights = model.weights[rows] + np.column_stack(deltas) * UPDATE_QUANTUM
        max_weight = MAX_LOGIT / (
            len(settings.templates) + len(settings.class_templates)
        )
        model.weights[rows] = np.clip(new_weights, -max_weight, max_weight)
        model.seen[rows] += counts
    return model


def _make_descent_fn(
    model: MaxentModel, read: Callable[[Texts], TokenHistory]
) -> Callable:
    def train_shard(shard: pa.Table) -> dict:
        local_model = model.copy()
        rng = np.random.default_rng(0)
        sorted_shard = shard.sort_by("ticket").select(["text"]).combine_chunks()
        for (texts,) in iter_text_slices(sorted_shard.to_batches()):
            local_model.learn(read(texts), rng)
        counts = local_model.seen - model.seen
        rows = np.flatnonzero(counts)
        deltas = np.rint(
            (local_model.weights[rows] - model.weights[rows]) / UPDATE_QUANTUM
        ).astype(np.int32)
        delta_cols = {
            f"change_{column}": delta for column, delta in enumerate(deltas.T)
        }
        return {"row": rows, "times": counts[rows], **delta_cols}

    return train_shard
