"""Build word n-gram (shingle) sets for a batch of texts and count their pairwise overlaps."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from halfstar.llm import arrays
from halfstar.llm.batches import build_list_array
from halfstar.llm.texts import Texts

# Extra fragments per allowed difference, so the sparsest ones need not be used as signatures.
SPARE_FRAGMENTS = 0.25
# Enumerate pairs for shingles in at most this many sets; use matrix multiplication for the rest.
RARE_SHINGLE_THRESHOLD = 48
MATMUL_BLOCK_COLUMNS = 2048


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit hashes of each text's shingles."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_size: int) -> "ShingleSets":
        """Build sets of ASCII-lowercased word n-grams. A shorter non-empty text is one shingle."""
        words = texts.lowered().words()
        counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        sizes = np.repeat(np.minimum(words.counts, shingle_size), counts)
        hashes = arrays.RollingHash(words.hashes()).of(starts, sizes)
        offsets = arrays.sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(
            hashes[is_first], arrays.sizes_to_offsets(arrays.sums(is_first, offsets))
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 16-byte digest of each set, or null for an empty set."""
        sets = (
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        )
        return pa.array(
            [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()
        )

    def marks(self, min_percent: int) -> pa.Array:
        """Return signatures per set, such that sets at least ``min_percent`` similar share one.

        Similar sets differ in a bounded number of shingles. By the pigeonhole principle, if the
        hash space is partitioned into more fragments than that, the sets are identical in at least
        one, even among only the largest fragments of each. A signature is the hash of a fragment's
        contents. Each set is partitioned at every depth that a smaller matching set could use.
        """

        def max_differences(sizes: np.ndarray) -> np.ndarray:
            return sizes * (100 - min_percent) // min_percent

        def partition_depth(sizes: np.ndarray) -> np.ndarray:
            return np.ceil(
                np.log2((1 + SPARE_FRAGMENTS) * max_differences(sizes) + 1)
            ).astype(np.int64)

        min_depth = partition_depth(-(-self.sizes * min_percent // 100))
        n_depths = (partition_depth(self.sizes) - min_depth + 1) * (self.sizes > 0)
        set_ids = arrays.sizes_to_segment_ids(n_depths)
        n_fragments = 1 << arrays.concat_ranges(min_depth, n_depths)
        sizes = self.sizes[set_ids]
        fragment_offsets = arrays.sizes_to_offsets(n_fragments)

        hashes = self.hashes[arrays.concat_ranges(self.offsets[set_ids], sizes)]
        fragment_ids = (hashes >> 33).view(np.int64) * np.repeat(
            n_fragments, sizes
        ) >> 31
        fragment_ids += np.repeat(fragment_offsets[:-1], sizes)
        fragment_hashes = arrays.mix64(
            arrays.concat_ranges(n_fragments, n_fragments).view(np.uint64)
        )
        np.add.at(fragment_hashes, fragment_ids, hashes)

        sparsity = 255 - np.minimum(
            np.bincount(fragment_ids, minlength=len(fragment_hashes)), 255
        )
        order = np.sort(
            arrays.sizes_to_segment_ids(n_fragments) << 40
            | sparsity << 32
            | np.arange(len(sparsity))
        )
        n_signatures = np.minimum(max_differences(sizes) + 1, n_fragments)
        signatures = fragment_hashes[
            order[arrays.concat_ranges(fragment_offsets[:-1], n_signatures)]
            & 0xFFFFFFFF
        ]
        return build_list_array(
            arrays.sizes_to_offsets(n_signatures)[arrays.sizes_to_offsets(n_depths)],
            signatures.view(np.int64),
        )


def accumulate_overlaps(
    overlaps: np.ndarray, set_ids: np.ndarray, shingles: np.ndarray
) -> None:
    """Add pairwise intersection sizes to ``overlaps``. Only entries with ``i < j`` are valid."""
    order = np.lexsort((set_ids, shingles))
    _, frequencies = arrays.find_equal_runs(shingles[order])
    set_ids = set_ids[order]
    is_rare = np.repeat(frequencies <= RARE_SHINGLE_THRESHOLD, frequencies)

    n_remaining = np.repeat(frequencies, frequencies) - arrays.concat_ranges(
        1, frequencies
    )
    indices, step = np.flatnonzero(is_rare), 1
    while len(indices := indices[n_remaining[indices] >= step]):
        np.add.at(
            overlaps.ravel(),
            set_ids[indices] * len(overlaps) + set_ids[indices + step],
            1,
        )
        step += 1

    set_ids = set_ids[~is_rare]
    frequencies = frequencies[frequencies > RARE_SHINGLE_THRESHOLD]
    columns = arrays.sizes_to_segment_ids(frequencies)
    offsets = arrays.sizes_to_offsets(frequencies)
    for start in range(0, len(frequencies), MATMUL_BLOCK_COLUMNS):
        end = min(start + MATMUL_BLOCK_COLUMNS, len(frequencies))
        block_slice = slice(offsets[start], offsets[end])
        block = np.zeros((len(overlaps), end - start), np.float32)
        block[set_ids[block_slice], columns[block_slice] - start] = 1
        overlaps += (block @ block.T).astype(np.int32)
