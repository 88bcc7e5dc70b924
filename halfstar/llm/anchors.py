"""Detect duplicate sliding windows across a corpus while shuffling only a few anchors (minimizers).

Each window selects one of its leading positions as its anchor, based only on its content. Equal
windows therefore have anchors at the same offset, and adjacent windows usually share an anchor.
An *excerpt* is the text covered by all windows that share an anchor, and its *lead* is the length
of the part before the anchor. A window is a duplicate if another excerpt matches its excerpt far
enough on both sides of the anchor.

Periodic text produces a run of identical excerpts. The first one represents the run, and its
*trail* is the distance from its start to the start of the last one.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    md5,
    struct,
    unhex,
    when,
)

from halfstar.llm import arrays
from halfstar.llm.batches import map_groups, iter_text_slices
from halfstar.llm.tables import stage
from halfstar.llm.texts import Texts
from halfstar.operators.lookup import attach
from halfstar.session import get_shuffle_partitions
from halfstar.storage.scratch import discard
from halfstar.storage.sized import Sized

SPANS = "doc binary, start int, end int"
WINDOWS_PER_STEP = 1 << 15
# Bounds on the occurrence threshold at which an anchor is treated as a hot key.
MIN_CROWD, MAX_CROWD = 256, 50_000
GROUPS_PER_PARTITION = 4
WINDOWS_PER_BUCKET = 1_000_000
WINDOW = np.dtype(
    [
        ("digest", "V16"),
        ("variant", "V16"),
        ("seniority", "i8"),
        ("offset", "i4"),
        ("repeats", "?"),
    ]
)


def choose_anchors(
    priority_fn: Callable[[int, int], np.ndarray],
    offsets: np.ndarray,
    window_size: int,
    reach: int,
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, anchor and end of each excerpt in the texts at ``offsets``.

    A window's anchor is the leftmost minimum-priority position within ``reach`` of its start.
    ``priority_fn(start, end)`` returns a range's priorities in the high 32 bits of 64-bit integers.
    """
    n_windows = offsets[-1] - window_size + 1
    change_points = [np.empty((2, 0), np.int64)]
    for start in range(0, n_windows, WINDOWS_PER_STEP):
        end = min(start + WINDOWS_PER_STEP, n_windows) + reach
        minima = priority_fn(start, end) >> 32 << 32 | np.arange(
            start, end, dtype=np.uint64
        )
        width = 1
        while width <= reach:
            step = min(width, reach + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        run_starts, _ = arrays.find_equal_runs(minima)
        change_points.append(
            np.stack(
                [start + run_starts, (minima[run_starts] & 0xFFFFFFFF).view(np.int64)]
            )
        )

    change_points = np.hstack(change_points)
    run_starts, anchors = change_points[:, arrays.find_equal_runs(change_points[1])[0]]
    text_idx = np.searchsorted(offsets, anchors, "right") - 1
    last_windows = run_starts + np.diff(run_starts, append=n_windows) - 1
    starts = np.maximum(run_starts, offsets[text_idx])
    ends = np.minimum(last_windows + window_size, offsets[text_idx + 1])
    has_full_window = ends - starts >= window_size
    return (
        text_idx[has_full_window],
        starts[has_full_window],
        anchors[has_full_window],
        ends[has_full_window],
    )


def iter_byte_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Lazily yield ``data[start:end]`` for each range."""
    return (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))


def collapse_periodic_runs(
    text: np.ndarray, starts: np.ndarray, excerpts: Iterable[bytes], window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse runs of identical excerpts, returning the indices to keep and their trails.

    The last excerpt of each run is kept as well, so that the first still has a duplicate.
    """
    continues_run = np.zeros(len(starts), bool)
    continues_run[1:] = [
        previous == current for previous, current in pairwise(excerpts)
    ]
    continues_run[1:] &= (text[1:] == text[:-1]) & (np.diff(starts) <= window_size)
    run_starts, run_lengths = arrays.find_equal_runs(np.cumsum(~continues_run))
    trails = np.zeros(len(starts), np.int64)
    trails[run_starts] = starts[run_starts + run_lengths - 1] - starts[run_starts]
    keep_idx = np.union1d(run_starts, run_starts + run_lengths - 1)
    return keep_idx, trails[keep_idx]


def extend_matches(
    forward_lcp: np.ndarray,
    backward_lcp: np.ndarray,
    backward_order: np.ndarray,
    window_size: int,
    ranks: np.ndarray | None = None,
) -> tuple[np.ndarray, ...]:
    """Return the excerpts with a duplicate window and their match extents left and right of the anchor.

    Excerpts must be sorted by their text from the anchor onwards, and ``forward_lcp`` holds each
    one's longest common prefix (LCP) length with its predecessor. ``backward_lcp`` is the same for
    the reversed leads, sorted by ``backward_order``. All matches are extended at once, avoiding
    pairwise comparison. With ``ranks``, a window is only a duplicate of windows in excerpts with
    a smaller rank.
    """
    left, right = np.zeros((2, len(forward_lcp)), np.int64)
    for lookback in range(backward_lcp.max(initial=0) + 1):
        group_ids = np.cumsum(forward_lcp < window_size - lookback) << 32
        group_ids[backward_order] += np.cumsum(backward_lcp < lookback)
        duplicate_idx, _ = _find_repeated_windows(group_ids, ranks)
        left[duplicate_idx] = lookback
        right[duplicate_idx] = np.maximum(right[duplicate_idx], window_size - lookback)
    matched_idx = np.flatnonzero(right)
    return matched_idx, left[matched_idx], right[matched_idx]


def _find_repeated_windows(
    group_ids: np.ndarray, ranks: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate windows within each group, and of each group's first window."""
    order = np.argsort(group_ids, kind="stable")
    group_starts, sizes = arrays.find_equal_runs(group_ids[order])
    if ranks is None:
        return order[np.repeat(sizes > 1, sizes)], order[group_starts]
    ordered_ranks = ranks[order]
    return (
        order[
            ordered_ranks
            > np.repeat(np.minimum.reduceat(ordered_ranks, group_starts), sizes)
        ],
        order[group_starts],
    )


def choose_group_count(rows: DataFrame, min_groups: int) -> int:
    """Return enough groups to balance tasks, and at least the ``min_groups`` needed to fit in memory."""
    return max(
        GROUPS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession), min_groups
    )


def hot_anchor_threshold(docs: DataFrame, n_docs: int) -> int:
    """Return the occurrence count at which an anchor is too frequent for a single task."""
    return min(
        max(n_docs // get_shuffle_partitions(docs.sparkSession), MIN_CROWD), MAX_CROWD
    )


@dataclass(frozen=True)
class WindowConfig:
    """Configuration for window-level duplicate detection in excerpts.

    ``cut`` splits an excerpt into windows, and ``length`` is a SQL expression for the excerpt's
    length in the same units. With ``keep_first``, a window is only a duplicate of windows with a
    smaller ``doc_id``.
    """

    size: int
    cut: Callable[[bytes, int], Iterable[bytes]]
    length: str
    keep_first: bool

    def send(
        self, batches: Iterator[pa.RecordBatch], n_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Hash windows, detect duplicates locally and pack the results into shuffle buckets.

        Emits the windows that other tasks must compare against, plus the first and last known
        duplicate of each variant.
        """
        for excerpts, variants, ranks in iter_text_slices(batches):
            digests = [
                b"".join(map(xxhash.xxh3_128_digest, self.cut(excerpt, self.size)))
                for excerpt in excerpts.to_arrow().to_pylist()
            ]
            window_counts = np.array(
                [len(excerpt_digests) // 16 for excerpt_digests in digests]
            )
            windows = np.zeros(window_counts.sum(), WINDOW)
            windows["digest"] = np.frombuffer(b"".join(digests), "V16")
            windows["variant"] = np.repeat(
                Texts.of(variants).data.view("V16"), window_counts
            )
            windows["seniority"] = np.repeat(ranks.to_numpy(), window_counts)
            windows["offset"] = arrays.concat_ranges(0, window_counts)

            duplicate_idx, first_idx = self._repeats_in(windows)
            windows["repeats"][duplicate_idx] = True
            duplicates = windows[windows["repeats"]]
            starts, sizes = arrays.find_equal_runs(duplicates["variant"])
            duplicates = duplicates[np.union1d(starts, starts + sizes - 1)]
            representatives = windows[
                np.union1d(first_idx, np.flatnonzero(~windows["repeats"]))
            ]

            partition_keys = np.concatenate(
                [representatives["digest"], duplicates["variant"]]
            )
            buckets = partition_keys.view(np.int64)[::2] % n_buckets
            order = np.argsort(buckets)
            starts, sizes = arrays.find_equal_runs(buckets[order])
            data = np.concatenate([representatives, duplicates])[order].view(np.uint8)
            payloads = Texts(
                data, WINDOW.itemsize * arrays.sizes_to_offsets(sizes)
            ).to_arrow()
            columns = {
                "bucket": buckets[order[starts]],
                "windows": payloads.cast(pa.binary()),
            }
            yield pa.record_batch(columns)

    def compare(self, bucket: pa.Table) -> dict:
        """Return the ``variant`` and ``offset`` of each duplicate window in a bucket."""
        windows = Texts.of(bucket["windows"]).data.view(WINDOW)
        duplicate_idx, _ = self._repeats_in(windows)
        duplicates = windows[
            np.union1d(duplicate_idx, np.flatnonzero(windows["repeats"]))
        ]
        variants = pa.array(duplicates["variant"].tolist(), pa.binary())
        return {"variant": variants, "offset": duplicates["offset"].copy()}

    def _repeats_in(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        group_ids = np.unique(windows["digest"], return_inverse=True)[1]
        return _find_repeated_windows(
            group_ids, windows["seniority"] if self.keep_first else None
        )


def find_hot_anchor_spans(excerpts_df: DataFrame, windows: WindowConfig) -> DataFrame:
    """Return the duplicate ``SPANS`` in excerpts whose anchors are too skewed to group by.

    Identical excerpts are full duplicates of each other and collapse into one *variant*. Variants
    are compared by the 128-bit digests of their windows: first map-side, which resolves frequent
    windows and emits one representative of each, and then in buckets partitioned by digest.
    """
    excerpts_df = excerpts_df.withColumn("variant", unhex(md5("excerpt")))
    rank = col("doc_id") if windows.keep_first else lit(0)
    variant_aggs = F.min(rank).alias("seniority"), count("*").alias("copies")
    variants = stage(excerpts_df.groupBy("excerpt", "variant").agg(*variant_aggs))

    n_buckets = choose_group_count(
        excerpts_df, variants.n_rows * windows.size // WINDOWS_PER_BUCKET
    )
    bucketed_df = variants.rows.drop("copies").mapInArrow(
        lambda batches: windows.send(batches, n_buckets),
        "bucket bigint, windows binary",
    )
    duplicates_df = map_groups(
        bucketed_df, "bucket", windows.compare, "variant binary, offset int"
    )
    extent_aggs = F.min("offset").alias("first"), (
        F.max("offset") + windows.size
    ).alias("last")
    variant_stats_df = variants.rows.withColumn("length", expr(windows.length)).drop(
        "excerpt"
    )
    variant_extents = stage(
        variant_stats_df.join(
            duplicates_df.groupBy("variant").agg(*extent_aggs), "variant", "left"
        )
    )
    discard(variants)

    is_full_duplicate = (
        rank > col("seniority") if windows.keep_first else col("copies") > 1
    )
    start_offset = when(is_full_duplicate, 0).otherwise(col("first"))
    end_offset = when(is_full_duplicate, col("length")).otherwise(col("last")) + col(
        "trail"
    )
    span_cols = (col("start") + start_offset).alias("start"), (
        col("start") + end_offset
    ).alias("end")
    return (
        attach(excerpts_df.drop("excerpt"), {"variant": variant_extents})
        .select("doc", *span_cols)
        .dropna()
    )


def collect_spans_by_document(spans: DataFrame) -> Sized:
    """Materialize each document's distinct ``SPANS`` as one list, bounded by the document length."""
    return stage(
        spans.groupBy("doc").agg(collect_set(struct("start", "end")).alias("spans"))
    )


def span_list_mask(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by each text's Arrow span list, given text ``offsets``."""
    text_starts = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        text_starts + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    return arrays.span_mask(offsets[-1], starts, ends)
