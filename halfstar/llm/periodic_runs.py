"""Detect and collapse periodic runs, in which a word sequence repeats consecutively.

A run of period q and length L starts at i if and only if the suffixes at i and i + q have a longest
common prefix (LCP) of L - q words and their preceding words differ. Such pairs are found as in
Kruskal's algorithm: adjacent suffix array entries are merged in descending LCP order, and each
component keeps its positions sorted. The two suffixes become adjacent in their component exactly
when the LCP drops to L - q. By the Fine-Wilf theorem, this never happens for a multiple of a period.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, expr, sha2

from halfstar.llm import arrays
from halfstar.llm.batches import build_list_array, make_text_udf
from halfstar.llm.tables import pack_row, unpack_row_with_fields
from halfstar.llm.texts import Texts, Tokens

RUN_FIELDS = ("start", "length", "period")
RUN = "struct<start: bigint, length: bigint, period: bigint>"
# Maximum size of the sorted blocks that store a component's positions. Keeps insertion cheap.
BLOCK_POSITIONS = 2048


@dataclass(frozen=True)
class PeriodicityConfig:
    """Run thresholds: at least ``min_words`` words and ``min_repeats`` times the minimal period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2 or self.min_words < 2:
            raise ValueError("a run must have its period at least twice")

    def shortest(self, period: int) -> int:
        """Return the minimum length of a run with the given period."""
        return max(self.min_words, self.min_repeats * period)

    @property
    def min_shared(self) -> int:
        """The minimum LCP of the suffixes starting at a run's first two periods."""
        return min(
            self.shortest(period) - period for period in range(1, self.min_words + 1)
        )

    def runs(self, words: Tokens) -> np.ndarray:
        """Return each run's start, length and period, sorted. Word indices span the whole batch."""
        symbols, word_indices = _find_repeated_regions(words, self.min_shared)
        suffix_array, lcp = _build_suffix_array(symbols)
        preceding = np.append(-1, symbols[:-1])

        # Skip components whose suffixes all follow the same word, since no run can start there.
        is_linked = lcp >= self.min_shared
        component_ids = np.cumsum(~is_linked)
        is_left_diverse = np.zeros(len(suffix_array) + 1, bool)
        is_left_diverse[
            component_ids[
                is_linked
                & (preceding[suffix_array] != np.roll(preceding[suffix_array], 1))
            ]
        ] = True
        edges = np.flatnonzero(is_linked & is_left_diverse[component_ids])
        edges = edges[np.argsort(-lcp[edges], kind="stable")]

        union_find, runs = SuffixUnionFind(), []
        for *endpoints, prefix_len in zip(
            *map(memoryview, (suffix_array[edges - 1], suffix_array[edges], lcp[edges]))
        ):
            for start, next_start in union_find.unite(*endpoints):
                period = next_start - start
                if (
                    period + prefix_len >= self.shortest(period)
                    and preceding[start] != preceding[next_start]
                ):
                    runs.append((word_indices[start], period + prefix_len, period))
        return np.array(sorted(runs, key=itemgetter(0, 2)), np.int64).reshape(-1, 3)


class SuffixUnionFind:
    """A union-find over suffix positions that keeps each component's positions sorted."""

    def __init__(self) -> None:
        self._root: dict[int, int] = {}
        self._size: dict[int, int] = {}
        self._blocks: dict[int, list[list[int]]] = {}

    def unite(self, first: int, second: int) -> Iterator[tuple[int, int]]:
        """Merge the smaller component into the larger and yield newly adjacent position pairs."""
        roots = (self._root.get(position, position) for position in (first, second))
        small, large = sorted(roots, key=lambda root: self._size.get(root, 1))
        self._size[large] = self._size.get(large, 1) + self._size.pop(small, 1)
        blocks = self._blocks.setdefault(large, [[large]])
        to_insert = list(chain.from_iterable(self._blocks.pop(small, [[small]])))
        for prev_pos, position, next_pos in zip(
            [None, *to_insert], to_insert, [*to_insert[1:], None]
        ):
            self._root[position] = large
            predecessor, successor = _insert_sorted(blocks, position)
            if predecessor is not None and predecessor != prev_pos:
                yield predecessor, position
            if successor is not None and (next_pos is None or successor < next_pos):
                yield position, successor


def collapse_periodic_runs(
    docs: DataFrame,
    periodicity: PeriodicityConfig = PeriodicityConfig(),
    keep_layout: bool = True,
) -> DataFrame:
    """Collapse every run in ``text`` to its first period, in a single pass without a shuffle.

    A run is a maximal span of words: no adjacent word extends it with the same minimal period.
    Runs may overlap and nest, and a word is dropped if it falls after the first period of any run.
    The remaining words keep their whitespace, or are joined by single spaces if ``keep_layout`` is
    false. The following columns are added, overwriting any with the same name:

    - ``n_words`` and ``n_dropped``.
    - ``runs``: each run's ``start`` (a zero-based word index), ``length`` and ``period``, sorted by
      start and then by period.
    - ``strongest``: the run with the most repetitions (the first on a tie), or null if none exists.

    A null or empty text has no words and becomes an empty string. Texts are never truncated. Each
    result depends only on the row's text, so duplicate rows get identical results. Empty input
    returns no rows.
    """

    def collapse_batch(texts: Texts) -> dict:
        words = texts.words()
        starts, lengths, periods = periodicity.runs(words).T
        drop_mask = arrays.span_mask(len(words), starts + periods, starts + lengths)
        offsets = np.searchsorted(starts, words.offsets)
        starts = starts - np.repeat(words.offsets[:-1], np.diff(offsets))
        runs = build_list_array(
            offsets, dict(zip(RUN_FIELDS, (starts, lengths.copy(), periods.copy())))
        )
        exponents = list(map(Fraction, lengths.tolist(), periods.tolist()))
        strongest_indices = [
            max(range(start, end), key=exponents.__getitem__, default=None)
            for start, end in pairwise(offsets.tolist())
        ]
        return {
            "text": texts.without(words, drop_mask, keep_layout).to_arrow(),
            "n_words": words.counts,
            "n_dropped": arrays.sums(drop_mask, words.offsets),
            "runs": runs,
            "strongest": runs.values.take(pa.array(strongest_indices, pa.int64())),
        }

    schema = f"text string, n_words bigint, n_dropped bigint, runs array<{RUN}>, strongest {RUN}"
    return unpack_row_with_fields(
        docs.select(pack_row()), make_text_udf(collapse_batch, schema)("row.text")
    )


def summarize_runs(
    docs: DataFrame, periodicity: PeriodicityConfig = PeriodicityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its run count, most repeated run and result checksums.

    ``exponent_milli`` is that run's repetition count in thousandths. ``runs_sha256`` hashes one
    ``start,length,period`` line per run, and ``collapsed_sha256`` hashes the remaining words.
    """
    lines = expr(
        r"transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))"
    )
    return collapse_periodic_runs(
        docs.select("doc_id", "text"), periodicity, False
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("text", 256).alias("collapsed_sha256"),
    )


def _find_repeated_regions(words: Tokens, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols and indices of words in ``size``-grams that repeat within their text.

    All runs lie within these regions. Symbols are never shared between texts, and each region ends
    with a unique sentinel symbol.
    """
    ngram_starts = words.repeated_windows(size)
    indices = np.flatnonzero(
        arrays.span_mask(len(words), ngram_starts, ngram_starts + size)
    )
    text_ids = np.searchsorted(words.offsets, indices, "right")
    offsets = np.searchsorted(indices, words.offsets)
    word_ids, _ = Tokens(
        words.data, words.starts[indices], words.ends[indices], offsets
    ).distinct()
    ends = np.flatnonzero(np.diff(indices + text_ids, append=-1) != 1) + 1
    return np.insert(text_ids << 32 | word_ids, ends, ends), np.insert(
        indices, ends, -1
    )


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP of each suffix with its predecessor.

    Suffixes are sorted by prefix doubling, and LCPs are computed as in Kasai et al. (2001). The
    last symbol must be unique.
    """
    distinct, ranks = np.unique(symbols, return_inverse=True)
    prefix_len = 1
    while len(distinct) < len(symbols):
        distinct, ranks = np.unique(
            ranks << 32 | np.roll(ranks, -prefix_len), return_inverse=True
        )
        prefix_len *= 2
    suffix_array = np.argsort(ranks)
    lcp = np.zeros(len(ranks), np.int64)

    sequence = memoryview(symbols)
    predecessors = suffix_array[ranks - 1]
    lcp_view = memoryview(lcp)
    match_len = 0
    for position, (rank, predecessor) in enumerate(
        zip(memoryview(ranks), memoryview(predecessors))
    ):
        match_len = match_len - 1 if match_len and rank else 0
        while (
            rank and sequence[position + match_len] == sequence[predecessor + match_len]
        ):
            match_len += 1
        lcp_view[rank] = match_len
    return suffix_array, lcp


def _insert_sorted(
    blocks: list[list[int]], position: int
) -> tuple[int | None, int | None]:
    """Insert a position into sorted blocks and return its predecessor and successor."""
    block_idx = max(bisect_right(blocks, position, key=itemgetter(0)) - 1, 0)
    block = blocks[block_idx]
    idx = bisect_left(block, position)
    successors = block[idx : idx + 1] or [
        b[0] for b in blocks[block_idx + 1 : block_idx + 2]
    ]
    block.insert(idx, position)
    if len(block) > BLOCK_POSITIONS:
        blocks[block_idx : block_idx + 1] = (
            block[: len(block) // 2],
            block[len(block) // 2 :],
        )
    return block[idx - 1] if idx else None, successors[0] if successors else None
