"""Rules that define a repeat for the suffix sort: a fixed-length window of bytes or of words.

Each rule measures length in its own *units*, either bytes or words. It extracts excerpts from the
texts (see ``anchors``), encodes them as byte-comparable sort keys, and maps the matches found by
the sort back to byte positions in the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from halfstar.llm import arrays
from halfstar.llm.anchors import (
    WindowConfig,
    choose_anchors,
    span_list_mask,
    collapse_periodic_runs,
    iter_byte_ranges,
)
from halfstar.llm.texts import WORD_PATTERN, Texts

MIN_BYTES = 16


@dataclass(frozen=True)
class ByteRepeatRule:
    """Matches any ``window``-byte substring that also occurs elsewhere, in this text or another.

    With ``keep_first``, matches only substrings that also occur in a row with a smaller ``doc_id``.
    """

    window: int = 400
    keep_first: bool = False

    def __post_init__(self) -> None:
        if self.window < MIN_BYTES:
            raise ValueError(f"the window must have at least {MIN_BYTES} bytes")

    @property
    def windows(self) -> WindowConfig:
        """The equivalent configuration for matching individual windows."""
        return WindowConfig(
            self.window, _iter_byte_windows, "length(excerpt)", self.keep_first
        )

    def excerpts(self, texts: Texts) -> dict[str, np.ndarray]:
        """Return each excerpt's position and a hash of the ``prefix`` of its anchored suffix."""
        byte_grams = arrays.sliding_uint64(texts.data)
        max_lead = self.window // 2
        anchors = choose_anchors(
            lambda start, end: byte_grams[start:end] * arrays.GOLDEN_RATIO,
            texts.offsets,
            self.window,
            max_lead,
        )
        _, starts, anchor_positions, ends = anchors
        prefixes = iter_byte_ranges(
            texts.data.tobytes(),
            anchor_positions,
            anchor_positions + self.window - max_lead,
        )
        prefixes = np.fromiter(map(xxhash.xxh3_64_intdigest, prefixes), np.uint64)
        return _build_excerpts(
            texts, texts.offsets, anchors, (starts, ends), prefixes, self.window
        )

    def spell(self, excerpt: bytes, lead: int) -> tuple[bytes, bytes, bytes]:
        """Return sort keys: the prefix shared by equal windows, full suffix and reversed lead."""
        suffix = excerpt[lead:]
        return suffix[: self.window - self.window // 2], suffix, excerpt[:lead][::-1]

    def units_in(self, sort_key: bytes, n_bytes: int) -> int:
        """Count the complete units in the first ``n_bytes`` of a sort key from ``spell``."""
        return n_bytes

    def bytes_in(self, texts: Texts, spans: pa.Array) -> np.ndarray:
        """Return a mask of the bytes covered by each text's list of spans."""
        return span_list_mask(spans, texts.offsets)


@dataclass(frozen=True)
class PassageRepeatRule:
    """Matches any ``window``-word passage that also occurs in a row with a smaller ``doc_id``.

    Without ``keep_first``, matches passages that occur anywhere else. Matching ignores spacing, and
    a matched word includes its trailing whitespace. See ``ByteRepeatRule`` for the method docs.
    """

    window: int = 50
    keep_first: bool = True

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("the window must have at least one word")

    @property
    def windows(self) -> WindowConfig:
        word_count_sql = f"regexp_count(string(excerpt), r'{WORD_PATTERN}')"
        return WindowConfig(
            self.window, _iter_word_windows, word_count_sql, self.keep_first
        )

    def excerpts(self, texts: Texts) -> dict[str, np.ndarray]:
        words, max_lead = texts.words(), self.window // 2
        prefix_len = self.window - max_lead
        hashes = arrays.RollingHash(words.hashes()).of(
            np.arange(len(words) - prefix_len + 1), prefix_len
        )
        anchors = choose_anchors(
            lambda start, end: hashes[start:end], words.offsets, self.window, max_lead
        )
        _, starts, anchor_positions, ends = anchors
        byte_ranges = words.starts[starts], words.ends[ends - 1]
        return _build_excerpts(
            texts,
            words.offsets,
            anchors,
            byte_ranges,
            hashes[anchor_positions],
            self.window,
        )

    def spell(self, excerpt: bytes, lead: int) -> tuple[bytes, bytes, bytes]:
        words = excerpt.split()
        prefix = words[lead : lead + self.window - self.window // 2]
        # End each word with a space, so counting spaces in a common prefix counts complete words.
        return tuple(
            b" ".join([*part, b""])
            for part in (prefix, words[lead:], words[:lead][::-1])
        )

    def units_in(self, sort_key: bytes, n_bytes: int) -> int:
        return sort_key.count(b" ", 0, n_bytes)

    def bytes_in(self, texts: Texts, spans: pa.Array) -> np.ndarray:
        if spans.null_count == len(spans):
            return np.zeros(len(texts.data), bool)
        words = texts.words()
        return texts.bytes_of(words, span_list_mask(spans, words.offsets))


RepeatRule = ByteRepeatRule | PassageRepeatRule


def _build_excerpts(
    texts: Texts,
    offsets: np.ndarray,
    anchors: tuple[np.ndarray, ...],
    byte_ranges: tuple[np.ndarray, np.ndarray],
    prefix_hashes: np.ndarray,
    window: int,
) -> dict[str, np.ndarray]:
    """Build the excerpt columns: ``start``/``lead``/``trail`` in units, ``at``/``size`` in bytes."""
    text_ids, starts, anchor_positions, _ = anchors
    retained, trails = collapse_periodic_runs(
        text_ids, starts, iter_byte_ranges(texts.data.tobytes(), *byte_ranges), window
    )
    columns = {
        "text": text_ids,
        "start": starts - offsets[text_ids],
        "lead": anchor_positions - starts,
        "at": byte_ranges[0] - texts.offsets[text_ids],
        "size": byte_ranges[1] - byte_ranges[0],
        "prefix": prefix_hashes.view(np.int64),
    }
    return {name: values[retained] for name, values in columns.items()} | {
        "trail": trails
    }


def _iter_byte_windows(excerpt: bytes, size: int) -> Iterator[bytes]:
    return (excerpt[start : start + size] for start in range(len(excerpt) - size + 1))


def _iter_word_windows(excerpt: bytes, size: int) -> Iterator[bytes]:
    words = excerpt.split()
    return (
        b" ".join(words[start : start + size]) for start in range(len(words) - size + 1)
    )
