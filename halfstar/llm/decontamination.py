"""Detect documents that contain a benchmark item, using approximate word-level matching.

An item that allows k edits is split into k + 1 pieces. Each edit affects at most one piece, so any
match contains at least one piece exactly. Pieces are looked up by rolling hash, and only the words
around a hit are compared with the item, using the bit-parallel edit distance of Myers (1999).

Words are case-folded runs of letters and digits, so matching ignores whitespace and punctuation.

A small benchmark is shipped to the executors as an in-memory index. For a larger one, only a Bloom
filter of its pieces is shipped. Word windows that pass the filter are joined to the pieces, and
each document is then verified against its candidate items only.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    collect_list,
    collect_set,
    exists,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from halfstar.llm import arrays
from halfstar.llm.batches import map_texts, make_text_udf, to_utf8_bytes
from halfstar.llm.characters import CharacterClasses, characters
from halfstar.llm.tables import (
    document_key,
    stage,
    pack_row,
    unpack_row_with_fields,
    join_document_results,
)
from halfstar.llm.texts import Texts, Tokens
from halfstar.operators.bloom import BloomFilter, bloom_inner_join
from halfstar.operators.lookup import attach
from halfstar.storage.scratch import discard
from halfstar.storage.sized import Sized, compute_stats

BLOCK_BYTES = 16 << 20
FILTER_BITS_PER_PIECE = 32
HITS_PER_STEP = 1 << 17
MATCHES = "array<struct<item_id: bigint, edits: int, item_words: int>>"


def substring_edit_distance(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    Bit i of ``v_pos`` or ``v_neg`` is set if the vertical delta at row i of the current column of
    the distance matrix is +1 or -1, respectively. Python's arbitrary-precision integers support
    patterns of any length.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    all_rows = (1 << len(pattern)) - 1
    last_row = all_rows ^ (all_rows >> 1)
    v_pos, v_neg = all_rows, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        if h_pos & last_row:
            distance += 1
        elif h_neg & last_row:
            distance -= 1
            min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & all_rows
        v_neg = h_pos << 1 & diag_zero & all_rows
    return min_distance


@dataclass(frozen=True)
class PieceSplitter:
    """Tokenizes texts and splits each benchmark item that allows k edits into k + 1 pieces."""

    characters: CharacterClasses
    max_edit_percent: int

    def words(self, texts: Texts) -> Tokens:
        """Tokenize texts into case-folded runs of letters and digits."""
        return self.characters.words(texts.folded(), numbers=True)

    def budgets(self, words: Tokens) -> np.ndarray:
        """Return the maximum number of edits allowed for each item."""
        return words.counts * self.max_edit_percent // 100

    def pieces(self, words: Tokens) -> tuple[np.ndarray, ...]:
        """Return each piece's hash, item index, word offset within the item and word count."""
        n_pieces = np.where(words.counts > 0, self.budgets(words) + 1, 0)
        item_idx = arrays.sizes_to_segment_ids(n_pieces)
        piece_idx = arrays.concat_ranges(0, n_pieces)
        starts, ends = (
            n * words.counts[item_idx] // n_pieces[item_idx]
            for n in (piece_idx, piece_idx + 1)
        )
        hashes = arrays.RollingHash(words.hashes()).of(
            words.offsets[item_idx] + starts, ends - starts
        )
        return hashes, item_idx, starts, ends - starts


@dataclass(frozen=True)
class PieceBloomFilter:
    """Blocked Bloom filter over piece hashes, probed with word windows of the given ``sizes``.

    The high bits of a hash select one of the ``masks``, and the low bits select two bits within it.
    """

    masks: np.ndarray
    sizes: Sequence[int]

    @staticmethod
    def places(hashes: np.ndarray, n_masks: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the mask index of each hash and the bits to set or test in that mask."""
        bits = np.uint64(1) << (hashes & 63) | np.uint64(1) << (hashes >> 6 & 63)
        return ((hashes >> 32) * n_masks >> 32).view(np.int64), bits

    def passing(
        self, words: Tokens, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of each word window that passes the filter."""
        rolling_hash = arrays.RollingHash(hashes)
        candidates = [(np.empty(0, np.int64), hashes[:0])]
        for size in self.sizes:
            positions, _ = words.windows(size)
            window_hashes = rolling_hash.of(positions, size)
            slots, bits = self.places(window_hashes, len(self.masks))
            is_candidate = self.masks[slots] & bits == bits
            candidates.append((positions[is_candidate], window_hashes[is_candidate]))
        return tuple(map(np.concatenate, zip(*candidates)))


class PieceIndex:
    """In-memory index of the pieces of a bounded block of benchmark items, sorted by hash."""

    def __init__(self, items: pa.Table, splitter: PieceSplitter):
        words = splitter.words(Texts.of(items["text"]))
        self._cutter = splitter
        self._item_ids = items["item_id"].to_pylist()
        self._words = words.hashes()
        self._offsets = words.offsets
        self._budgets = splitter.budgets(words)

        hashes, item_idx, starts, sizes = splitter.pieces(words)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = item_idx[order]
        self._starts = starts[order]
        self._sieve = PieceBloomFilter(
            np.zeros(len(hashes) + 1, np.uint64), np.unique(sizes).tolist()
        )
        np.bitwise_or.at(
            self._sieve.masks, *PieceBloomFilter.places(hashes, len(hashes) + 1)
        )

    def matches(self, texts: Texts) -> pa.Array:
        """Return the matching items for each text, each with its minimum edit distance."""
        words = self._cutter.words(texts)
        hashes = words.hashes()
        best_matches = [{} for _ in range(len(texts))]
        regions = (self._regions(words, *hits) for hits in self._hits(words, hashes))
        for item_idx, text_idx, start, end in chain.from_iterable(regions):
            pattern = self._words[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ].tolist()
            edits = substring_edit_distance(pattern, hashes[start:end].tolist())
            previous = best_matches[text_idx].get(item_idx)
            if edits <= (self._budgets[item_idx] if previous is None else previous[1]):
                best_matches[text_idx][item_idx] = (
                    self._item_ids[item_idx],
                    edits,
                    len(pattern),
                )
        fields = {"item_id": pa.int64(), "edits": pa.int32(), "item_words": pa.int32()}
        return pa.array(
            [list(by_item.values()) for by_item in best_matches],
            pa.list_(pa.struct(fields)),
        )

    def _hits(
        self, words: Tokens, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word positions and piece indices of exact hits in batches of about ``HITS_PER_STEP``.

        Benchmark items often share a template, so a single position can hit many pieces.
        """
        positions, window_hashes = self._sieve.passing(words, hashes)
        first_piece = np.searchsorted(self._hashes, window_hashes, "left")
        n_hits = np.searchsorted(self._hashes, window_hashes, "right") - first_piece
        hit_ranges = np.stack([positions, first_piece, n_hits])[:, n_hits > 0]
        hit_ranges = hit_ranges[:, np.argsort(hit_ranges[0])]
        for start, count in zip(
            *arrays.find_equal_runs(np.cumsum(hit_ranges[2]) // HITS_PER_STEP)
        ):
            positions, first_piece, n_hits = hit_ranges[:, start : start + count]
            yield np.repeat(positions, n_hits), arrays.concat_ranges(
                first_piece, n_hits
            )

    def _regions(
        self, words: Tokens, at: np.ndarray, piece: np.ndarray
    ) -> list[list[int]]:
        """Return the candidate regions around hits as [item index, text index, start, end] rows."""
        item_idx = self._items[piece]
        text_idx = np.searchsorted(words.offsets, at, "right") - 1
        item_start = at - self._starts[piece]
        max_edits = self._budgets[item_idx]
        starts = np.maximum(item_start - max_edits, words.offsets[text_idx])
        ends = np.minimum(
            item_start + np.diff(self._offsets)[item_idx] + max_edits,
            words.offsets[text_idx + 1],
        )
        # Offset each item into a disjoint range so that only regions of the same item are merged.
        stride = len(words) + 1
        starts, ends = arrays.merge_spans(
            item_idx * stride + starts, item_idx * stride + ends
        )
        item_idx, starts = np.divmod(starts, stride)
        text_idx = np.searchsorted(words.offsets, starts, "right") - 1
        return np.column_stack([item_idx, text_idx, starts, ends % stride]).tolist()


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_percent: int = 20,
    min_words: int = 1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``matches``, the sorted benchmark items found in each text.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A passage matches an item if their
    word-level edit distance is at most ``max_edit_percent`` of the item's word count, so short items
    must match exactly. Every match is listed with its ``item_words``, but only items with at least
    ``min_words`` words set the flag. Increase it for benchmarks with trivial items such as "Yes".

    Items without words never match. Duplicate items are listed once, and a null ``item_id`` is
    preserved. Null or empty documents are not flagged, long documents are not truncated, and
    duplicate documents get identical results. Empty input produces empty output. Existing columns
    with the same name as an output column are overwritten.

    A benchmark that fits in ``block_bytes`` requires a single pass with no shuffle. A larger one
    requires a small, fixed number of passes, and only documents with hits are shuffled.
    """
    if not 0 <= max_edit_percent < 100:
        raise ValueError("every piece of an item needs at least one word")
    items = compute_stats(
        benchmark.select("item_id", to_utf8_bytes().alias("text")).distinct()
    )
    splitter = PieceSplitter(characters(), max_edit_percent)
    if items.n_bytes <= block_bytes:
        match_udf = make_text_udf(
            PieceIndex(items.rows.toArrow(), splitter).matches, MATCHES
        )
        result_df = docs.select(pack_row(), match_udf("text").alias("matches"))
    else:
        result_df = join_document_results(
            docs, _find_matches_by_join(docs, items, splitter, block_bytes)
        )

    matches = sort_array(array_distinct(coalesce("matches", array())))
    is_contaminated = exists(matches, lambda match: match.item_words >= min_words)
    return unpack_row_with_fields(
        result_df,
        struct(is_contaminated.alias("contaminated"), matches.alias("matches")),
    )


def _find_matches_by_join(
    docs: DataFrame, items: Sized, splitter: PieceSplitter, block_bytes: int
) -> Sized:
    """Return ``matches`` for each ``doc`` that has any, verifying candidate items block by block."""
    block_id = pmod(xxhash64("item"), lit(math.ceil(items.n_bytes / block_bytes)))
    # Materialize the generated IDs before use so that a task retry can't change them.
    items = stage(items.rows.withColumn("item", monotonically_increasing_id()))
    pieces, piece_filter = _build_pieces_and_filter(
        items.rows, splitter, n_masks=math.ceil(block_bytes / 8)
    )

    def probe_filter(texts: Texts, doc_keys: pa.Array) -> dict:
        words = splitter.words(texts)
        positions, hashes = piece_filter.passing(words, words.hashes())
        text_idx = np.searchsorted(words.offsets, positions, "right") - 1
        return {"doc": doc_keys.take(text_idx), "piece": hashes.view(np.int64)}

    def verify_candidates(texts: Texts, candidates: pa.Array) -> pa.Array:
        item_table = pa.Table.from_struct_array(candidates.flatten())
        return PieceIndex(
            item_table.group_by(item_table.column_names).aggregate([]), splitter
        ).matches(texts)

    keyed_df = docs.select(document_key().alias("doc"), "text")
    hits = stage(
        map_texts(keyed_df, probe_filter, "doc binary, piece bigint", "doc").distinct()
    )
    candidate_pairs = bloom_inner_join(
        hits.rows, "piece", pieces.select("piece", "item")
    )
    candidate_pairs = stage(candidate_pairs.select("doc", "item").distinct())
    candidate_items = attach(candidate_pairs.rows, {"item": items}).groupBy(
        "doc", block_id.alias("block")
    )
    candidate_items = candidate_items.agg(
        collect_list(struct("item_id", "text")).alias("offered")
    )
    candidate_docs = BloomFilter.of(
        candidate_pairs.rows.select("doc"), candidate_pairs.n_rows
    ).possible(keyed_df, "doc")
    match = explode(make_text_udf(verify_candidates, MATCHES)("text", "offered")).alias(
        "match"
    )
    doc_matches = candidate_docs.join(candidate_items, "doc").select("doc", match)
    doc_matches = stage(
        doc_matches.groupBy("doc").agg(collect_set("match").alias("matches"))
    )
    for table in (items, pieces, hits, candidate_pairs):
        discard(table)
    return doc_matches


def _build_pieces_and_filter(
    items: DataFrame, splitter: PieceSplitter, n_masks: int
) -> tuple[Sized, PieceBloomFilter]:
    """Build a table of (``item``, ``piece``) rows and a fixed-size Bloom filter over all pieces."""

    def split_items(texts: Texts, item_keys: pa.Array) -> dict:
        hashes, item_idx, _, sizes = splitter.pieces(splitter.words(texts))
        slots, bits = PieceBloomFilter.places(hashes, n_masks)
        piece = hashes.view(np.int64)
        mask = bits.view(np.int64)
        return {
            "item": item_keys.take(item_idx),
            "piece": piece,
            "n": sizes,
            "slot": slots,
            "mask": mask,
        }

    schema = "item bigint, piece bigint, n bigint, slot bigint, mask bigint"
    pieces = stage(
        map_texts(items, split_items, schema, "item"), sizes=collect_set("n")
    )
    slots, bits = pieces.rows.groupBy("slot").agg(bit_or("mask")).toArrow().columns
    masks = np.zeros(n_masks, np.uint64)
    masks[slots.to_numpy()] = bits.to_numpy().view(np.uint64)
    return pieces, PieceBloomFilter(masks, list(pieces.totals["sizes"]))
