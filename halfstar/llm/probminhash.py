"""Weighted shingles, their probability Jaccard similarity, and ProbMinHash signatures (Ertl 2020).

The probability Jaccard similarity (Moulton and Jiang 2018) of two weight vectors x and y is the sum
over their common shingles i of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. When no shingle repeats,
it equals the standard Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np

from halfstar.llm import arrays
from halfstar.llm.texts import Texts

# The remaining bits of the 64-bit sort key hold the text's index within the batch.
SHINGLE_BITS = 48
ARRIVALS_PER_STEP = 1 << 14
MATMUL_BLOCK_COLUMNS = 4096


@dataclass(frozen=True)
class Shingles:
    """The sorted, distinct shingle hashes of each text, with weights that sum to one."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, size: int) -> "Shingles":
        """Build shingles of ``size`` consecutive case-folded words, weighted by frequency.

        A text with fewer words yields a single shingle containing all of them.
        """
        words = texts.folded().words()
        counts = np.maximum(words.counts - size + 1, 1)
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        sizes = np.repeat(np.minimum(words.counts, size), counts)
        keys = arrays.RollingHash(words.hashes()).of(starts, sizes) >> (
            64 - SHINGLE_BITS
        )
        keys |= arrays.sizes_to_segment_ids(counts).view(np.uint64) << SHINGLE_BITS
        keys.sort()
        first_indices, frequencies = arrays.find_equal_runs(keys)
        keys = keys[first_indices]
        text_ids = (keys >> SHINGLE_BITS).view(np.int64)
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return cls(
            keys & (1 << SHINGLE_BITS) - 1, frequencies / counts[text_ids], offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[text], self.offsets[text + 1])
        return self.hashes[span], self.weights[span]

    def signatures(self, n_registers: int) -> np.ndarray:
        """Return one ProbMinHash signature row per text.

        Two texts match in a register with probability equal to their similarity.

        Each shingle generates arrivals at random registers, as a Poisson process whose rate is its
        weight, and each register keeps the shingle that arrives first. A shingle stops early once
        its arrival time exceeds that of every register of its text, since it cannot update any.
        """
        min_times = np.full((len(self), n_registers), np.inf)
        registers = np.zeros(min_times.shape, np.uint64)
        hashes, weights = self.hashes, self.weights
        text_ids = arrays.sizes_to_segment_ids(np.diff(self.offsets))
        last_times = np.zeros(len(hashes))
        n_drawn = 0
        while len(hashes):
            n_draws = min(max(ARRIVALS_PER_STEP // len(hashes), 1), n_registers)
            counters = np.arange(n_drawn + 1, n_drawn + n_draws + 1, dtype=np.uint64)
            draws = arrays.mix64(hashes + counters[:, None] * arrays.GOLDEN_RATIO)
            times = -np.log(((draws >> 24).view(np.int64) + 0.5) / (1 << 40)) / weights
            times[0] += last_times
            for i in range(1, n_draws):
                times[i] += times[i - 1]

            slots = text_ids * n_registers + (
                (draws & 0xFFFFFF).view(np.int64) * n_registers >> 24
            )
            np.minimum.at(min_times.ravel(), slots.ravel(), times.ravel())
            min_indices = np.flatnonzero(min_times.take(slots) == times)
            registers.ravel()[slots.take(min_indices)] = hashes.take(
                min_indices, mode="wrap"
            )

            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_ids])
            hashes = hashes[active]
            weights = weights[active]
            text_ids = text_ids[active]
            last_times = times[-1][active]
            n_drawn = n_drawn + n_draws
        return registers

    def similarity_ceilings(self) -> np.ndarray:
        """Return pairwise similarity upper bounds for a small batch, exact for unweighted sets.

        If common shingles make up fractions a and b of two texts' weights, the bound is
        ``1 / (1/a + 1/b - 1)``.
        """
        order = np.argsort(self.hashes)
        _, doc_freqs = arrays.find_equal_runs(self.hashes[order])
        order = order[np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]
        text_ids = arrays.sizes_to_segment_ids(np.diff(self.offsets))[order]
        weights = self.weights[order]
        columns = arrays.sizes_to_segment_ids(doc_freqs)
        column_offsets = arrays.sizes_to_offsets(doc_freqs)

        overlap = np.full((len(self), len(self)), 1e-12)
        for start in range(0, len(doc_freqs), MATMUL_BLOCK_COLUMNS):
            end = min(start + MATMUL_BLOCK_COLUMNS, len(doc_freqs))
            span = slice(column_offsets[start], column_offsets[end])
            block = np.zeros((len(self), end - start), np.float32)
            block[text_ids[span], columns[span] - start] = weights[span]
            overlap += block @ np.sign(block).T
        return 1 / (1 / overlap + 1 / overlap.T - 1)


def probability_jaccard(left: tuple, right: tuple) -> float:
    """Return the exact similarity of two ``(hashes, weights)`` items from ``Shingles``."""
    _, left_idx, right_idx = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    x, y = left[1][left_idx], right[1][right_idx]
    # Sorted by y / x, the max is the x term up to each shingle and the y term after it.
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    return float(np.sum(1 / ((1 - x.sum() + x.cumsum()) / x + (1 - y.cumsum()) / y)))
