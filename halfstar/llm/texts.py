"""Flat-array representations of text batches and their tokens, for vectorized processing."""

import unicodedata
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from halfstar.llm import arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Tokens:
    """Tokens as ordered byte ranges. Text ``i`` has the tokens ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def distinct(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the tokens, returning the indices and the distinct binary values."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        tokens_and_gaps = Texts(self.data, boundaries).to_arrow()
        encoded = tokens_and_gaps.take(
            np.arange(0, 2 * len(self), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed over all of its bytes."""
        sizes = self.ends - self.starts
        uint64_view = arrays.sliding_uint64(self.data)
        hashes = arrays.mask_leading_bytes(uint64_view[self.starts], sizes)
        hashes = arrays.mix64(hashes + sizes.view(np.uint64) * arrays.GOLDEN_RATIO)

        long_idx = np.flatnonzero(sizes > 8)
        n_chunks = (sizes[long_idx] - 1) >> 3
        token_idx = np.repeat(long_idx, n_chunks)
        byte_offsets = 8 * arrays.concat_ranges(1, n_chunks)
        chunks = arrays.mask_leading_bytes(
            uint64_view[self.starts[token_idx] + byte_offsets],
            sizes[token_idx] - byte_offsets,
        )
        np.add.at(
            hashes,
            token_idx,
            arrays.mix64(chunks - byte_offsets.view(np.uint64) * arrays.GOLDEN_RATIO),
        )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``size``-token sliding window, and the count per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return arrays.concat_ranges(self.offsets[:-1], counts), counts

    def repeated_windows(self, size: int) -> np.ndarray:
        """Return the start index of each ``size``-token window that repeats within its text."""
        starts, counts = self.windows(size)
        keys = arrays.RollingHash(self.hashes()).of(starts, size)
        keys += arrays.sizes_to_segment_ids(counts).view(np.uint64)
        order = np.argsort(keys)
        _, run_lengths = arrays.find_equal_runs(keys[order])
        return starts[order[np.repeat(run_lengths > 1, run_lengths)]]


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one UTF-8 buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray | list) -> "Texts":
        """Build from string or binary values, zero-copy where Arrow allows. Nulls become empty."""
        if isinstance(values, list):
            values = pa.array(values, pa.large_binary())
        values = values.cast(pa.large_binary())
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if values.null_count:
            values = values.fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def folded(self) -> "Texts":
        """Return the texts NFKC-normalized and case-folded."""
        view = self.data.data
        strings = (
            str(view[start:end], "utf-8")
            for start, end in pairwise(self.offsets.tolist())
        )
        return Texts.of(
            [unicodedata.normalize("NFKC", s).casefold().encode() for s in strings]
        )

    def runs(self, mask: np.ndarray, cuts: np.ndarray | None = None) -> Tokens:
        """Return the maximal runs of bytes in ``mask``, split at text boundaries and ``cuts``."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        if cuts is not None:
            continues_run[cuts] = False
        starts = np.flatnonzero(mask > continues_run[:-1])
        ends = np.flatnonzero(mask > continues_run[1:]) + 1
        return Tokens(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Tokens:
        """Split the texts on ASCII whitespace, equivalent to matching ``WORD_PATTERN``."""
        return self.runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def bytes_of(self, words: Tokens, word_mask: np.ndarray) -> np.ndarray:
        """Return a byte mask covering the words in ``word_mask`` and their trailing whitespace."""
        runs = Texts(word_mask, words.offsets).runs(word_mask)
        next_starts = np.append(words.starts, len(self.data))[runs.ends]
        ends = np.minimum(next_starts, np.repeat(self.offsets[1:], runs.counts))
        return arrays.span_mask(len(self.data), words.starts[runs.starts], ends)

    def without(
        self, words: Tokens, removed_mask: np.ndarray, keep_layout: bool
    ) -> "Texts":
        """Return the texts without the words in ``removed_mask``.

        The remaining words keep their trailing whitespace if ``keep_layout`` is set; otherwise
        they are joined by single spaces.
        """
        data = self.data
        if keep_layout:
            keep_mask = ~self.bytes_of(words, removed_mask)
        else:
            starts = words.starts[~removed_mask]
            ends = words.ends[~removed_mask]
            n_kept = arrays.sums(~removed_mask, words.offsets)
            needs_space = arrays.concat_ranges(1, n_kept) < np.repeat(n_kept, n_kept)
            data = data.copy()
            data[ends[needs_space]] = ord(" ")
            keep_mask = arrays.span_mask(len(data), starts, ends + needs_space)
        return Texts(
            data[keep_mask],
            arrays.sizes_to_offsets(arrays.sums(keep_mask, self.offsets)),
        )


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80
