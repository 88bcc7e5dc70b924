"""Remove passages that already occur in an earlier document, using a fixed-size block index.

Each document is split into blocks of half a window, so every window contains at least one full
block. These blocks form the index, which is probed with the rolling block at every word position
of every document. Index entries and probes are shuffled to hash buckets as packed four-byte tags,
so neither side is broadcast. With many buckets, the shuffle runs in multiple stages with a fan-out
of ``FAN_OUT`` to keep the tags densely packed.

The excerpts around each block's hits are then grouped and compared. This extends each hit to its
maximal exact match and drops false positives caused by tag collisions. Hot blocks, which have too
many hits for one task, are handled by ``anchors.find_hot_anchor_spans`` with the same result.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    spark_partition_id,
    when,
    xxhash64,
)

from halfstar.llm import arrays
from halfstar.llm.anchors import (
    SPANS,
    choose_anchors,
    span_list_mask,
    hot_anchor_threshold,
    find_hot_anchor_spans,
    extend_matches,
    collapse_periodic_runs,
    choose_group_count,
    iter_byte_ranges,
    collect_spans_by_document,
)
from halfstar.llm.batches import (
    WIDE_SLICE_BYTES,
    build_list_array,
    map_groups,
    map_texts,
    make_text_udf,
)
from halfstar.llm.repeat_rules import PassageRepeatRule
from halfstar.llm.tables import (
    document_key,
    stage,
    unpack_row_with_fields,
    join_document_results,
)
from halfstar.llm.texts import Texts, Tokens
from halfstar.storage.scratch import discard
from halfstar.storage.sized import Sized, compute_stats

TAG_BITS = 31
TEXT_BYTES_PER_BUCKET = 8 << 20
FAN_OUT = 1024
TEXT_BYTES_PER_RELAY = 16 << 20
EXCERPTS_PER_GROUP = 10_000
# Expected count, in the skew detection sample, of a block that is right at the hot threshold.
SIGHTINGS = 16
MAX_COMMON_BLOCKS = 2_000_000
NO_HIT = np.iinfo(np.uint64).max
PROBES = "route struct<first: bigint, share: bigint>, tags binary, buckets binary, handles binary"
EXCERPTS = (
    "doc binary, doc_id bigint, start int, lead int, trail int, excerpt binary, "
    "mark bigint, crowded boolean"
)


@dataclass(frozen=True)
class BlockHasher:
    """Hashes and matches blocks. A fingerprint (``mark``) is a bucket id plus a ``TAG_BITS`` tag.

    ``common`` holds fingerprints so frequent that they are treated as hits without being shuffled.
    """

    window: int
    n_buckets: int
    text_bytes: int
    crowd: int
    common: np.ndarray

    @property
    def size(self) -> int:
        """The number of words per block."""
        return (self.window + 1) // 2

    def shares(self, width: int) -> int:
        """Return the number of shards to use for the probes of a range of ``width`` buckets."""
        return (
            self.text_bytes * (width - 1) // self.n_buckets // TEXT_BYTES_PER_RELAY + 1
        )

    def marks(self, words: Tokens) -> tuple[np.ndarray, ...]:
        """Return each rolling block's fingerprint and start index, and the block count per text."""
        starts, counts = words.windows(self.size)
        hashes = arrays.RollingHash(words.hashes()).of(starts, self.size)
        fingerprints = ((hashes >> 32) * self.n_buckets >> 32) << TAG_BITS | hashes & (
            1 << TAG_BITS
        ) - 1
        return fingerprints.view(np.int64), starts, counts

    def pack_probes(
        self, texts: Texts, handles: pa.Array, tasks: pa.Array, width: int
    ) -> dict:
        """Build ``PROBES`` rows from texts. The lowest bit of a tag flags an indexed block."""
        fingerprints, _, counts = self.marks(texts.words())
        tags = (
            fingerprints << 1 | (arrays.concat_ranges(0, counts) % self.size == 0)
        ).astype(np.uint32)
        rare_idx = np.flatnonzero(~_is_in(fingerprints, self.common))
        probes = (
            tags[rare_idx],
            fingerprints[rare_idx] >> TAG_BITS,
            np.repeat(handles.to_numpy(), counts)[rare_idx],
        )
        return _pack_probes(*probes, width, share=tasks[0].as_py() % self.shares(width))

    def relay(self, probes: pa.Table, width: int) -> dict:
        """Repack the ``PROBES`` rows of one route into narrower routes of ``width`` buckets."""
        tags = Texts.of(probes["tags"]).data.view(np.uint32)
        route = probes["route"][0].as_py()
        buckets = _decode_deltas(probes["buckets"])
        handles = _decode_deltas(probes["handles"])
        return _pack_probes(
            tags, buckets, handles, width, route["share"] % self.shares(width)
        )

    def probe(self, bucket: pa.Table) -> dict:
        """Return the hits on a bucket's indexed blocks, skipping blocks in only one document."""
        packed_tags = Texts.of(bucket["tags"]).data.view(np.uint32)
        handles = _decode_deltas(bucket["handles"])
        tags = packed_tags >> 1

        is_hit = _is_in(tags, tags[packed_tags & 1 == 1])
        order = np.lexsort((handles[is_hit], tags[is_hit]))
        tags = tags[is_hit][order]
        handles = handles[is_hit][order]
        run_starts, run_lengths = arrays.find_equal_runs(tags)
        is_hot = np.repeat(run_lengths >= self.crowd, run_lengths)
        keep_mask = np.repeat(
            handles[run_starts] != handles[run_starts + run_lengths - 1], run_lengths
        )
        keep_mask[1:] &= (tags[1:] != tags[:-1]) | (handles[1:] != handles[:-1])
        fingerprints = bucket["route"][0]["first"].as_py() << TAG_BITS | tags[
            keep_mask
        ].astype(np.int64)
        return {
            "handle": handles[keep_mask],
            "mark": fingerprints,
            "crowded": is_hot[keep_mask],
        }

    def excerpts(self, texts: Texts, doc_keys, doc_ids, hits, hot_hits) -> dict:
        """Extract the text around hits, choosing a single hit in each window as its anchor."""
        words = texts.words()
        fingerprints, positions, _ = self.marks(words)
        hot_fingerprints = np.concatenate([self.common, hot_hits.flatten().to_numpy()])
        is_hit = _is_in(
            fingerprints, np.concatenate([self.common, hits.flatten().to_numpy()])
        )
        fingerprints = fingerprints[is_hit]
        positions = positions[is_hit]

        priorities = np.full(len(words), NO_HIT)
        priorities[positions] = arrays.mix64(fingerprints.view(np.uint64)) >> 1
        candidates = choose_anchors(
            lambda start, end: priorities[start:end],
            words.offsets,
            self.window,
            reach=self.window - self.size,
        )
        text_idx, starts, anchors, ends = (
            values[priorities[candidates[2]] != NO_HIT] for values in candidates
        )
        data = texts.data.tobytes()
        byte_ranges = np.stack([words.starts[starts], words.ends[ends - 1]])
        selected, trails = collapse_periodic_runs(
            text_idx, starts, iter_byte_ranges(data, *byte_ranges), self.window
        )
        text_idx = text_idx[selected]
        starts = starts[selected]
        anchors = anchors[selected]
        fingerprints = fingerprints[np.searchsorted(positions, anchors)]
        return {
            "doc": doc_keys.take(text_idx),
            "doc_id": doc_ids.take(text_idx),
            "start": starts - words.offsets[text_idx],
            "lead": anchors - starts,
            "trail": trails,
            "excerpt": pa.array(
                iter_byte_ranges(data, *byte_ranges[:, selected]), pa.binary()
            ),
            "mark": fingerprints,
            "crowded": _is_in(fingerprints, hot_fingerprints),
        }

    def extend(self, excerpts: pa.Table) -> dict:
        """Extend hits word by word in both directions and return the repeats as ``SPANS`` rows."""
        words = Texts.of(excerpts["excerpt"]).words()
        word_ids = words.distinct()[0] + 1
        leads = excerpts["lead"].to_numpy()
        anchors = words.offsets[:-1] + leads
        steps = np.arange(self.window)

        def read_context(
            starts: np.ndarray, direction: int, lengths: np.ndarray
        ) -> np.ndarray:
            context = word_ids.take(starts[:, None] + direction * steps, mode="clip")
            return np.where(steps < lengths[:, None], context, 0)

        order, forward_lcp = _sort_rows(read_context(anchors, 1, words.counts - leads))
        backward_order, backward_lcp = _sort_rows(
            read_context(anchors[order] - 1, -1, leads[order])
        )
        doc_ids = excerpts["doc_id"].to_numpy()[order]
        matched, left, right = extend_matches(
            forward_lcp, backward_lcp, backward_order, self.window, doc_ids
        )
        rows = order[matched]
        positions = (excerpts["start"].to_numpy() + leads)[rows]
        ends = positions + right + excerpts["trail"].to_numpy()[rows]
        return {
            "doc": excerpts["doc"].take(rows),
            "start": positions - left,
            "end": ends,
        }


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, keep_layout: bool = True
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    ``text`` is replaced by the remaining words. Each keeps its trailing whitespace if
    ``keep_layout`` is set; otherwise they are joined by single spaces. Adds ``n_words`` (the count
    before removal), ``n_removed`` and ``spans`` (the maximal removed word ranges).

    Windows are matched against the original input. Repeats within a document are kept, and rows
    with the same id don't affect each other. Rows with a null id are excluded from matching. Null
    text becomes empty, long text is never truncated, and empty input returns no rows. Existing
    columns with the same name as an output column are replaced.
    """
    if window < 1:
        raise ValueError("the window must have at least one word")
    keyed_docs = docs.filter(col("doc_id").isNotNull()).select(
        document_key().alias("doc"), col("doc_id").cast("long"), "text"
    )
    hasher = _plan_blocks(keyed_docs, window)
    excerpts = _extract_hit_excerpts(keyed_docs, hasher)

    n_groups = choose_group_count(docs, excerpts.n_rows // EXCERPTS_PER_GROUP)
    grouped = excerpts.rows.filter("NOT crowded").withColumn(
        "group", col("mark") % n_groups
    )
    spans = map_groups(grouped.drop("mark", "crowded"), "group", hasher.extend, SPANS)
    if excerpts.totals["n_crowded"]:
        hot_excerpts = excerpts.rows.filter("crowded")
        spans = spans.union(
            find_hot_anchor_spans(hot_excerpts, PassageRepeatRule(window).windows)
        )
    spans = collect_spans_by_document(spans)
    discard(excerpts)

    remove_spans_udf = make_text_udf(
        partial(_remove_word_spans, keep_layout=keep_layout),
        "text string, n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>",
    )
    return unpack_row_with_fields(
        join_document_results(docs, spans), remove_spans_udf("row.text", "spans")
    )


def _plan_blocks(docs: DataFrame, window: int) -> BlockHasher:
    """Choose the bucket count and sample for frequent blocks that would skew their buckets.

    Sampling only affects how a block is processed. Any set of common blocks gives the same result.
    """
    corpus_stats = compute_stats(docs.select("text"))
    n_buckets = choose_group_count(
        docs, corpus_stats.variable_bytes // TEXT_BYTES_PER_BUCKET
    )
    hot_threshold = hot_anchor_threshold(docs, corpus_stats.n_rows)
    hasher = BlockHasher(
        window,
        n_buckets,
        corpus_stats.variable_bytes,
        hot_threshold,
        np.empty(0, np.int64),
    )

    def compute_fingerprints(texts: Texts) -> dict:
        return {"mark": hasher.marks(texts.words())[0]}

    sample = map_texts(
        docs.sample(SIGHTINGS / hasher.crowd, seed=0),
        compute_fingerprints,
        "mark bigint",
    )
    counts = stage(
        sample.groupBy("mark").count().filter(f"count >= {SIGHTINGS}"), n=F.sum("count")
    )
    min_count = (
        counts.totals["n"] / MAX_COMMON_BLOCKS
        if counts.n_rows > MAX_COMMON_BLOCKS
        else 0
    )
    common = (
        counts.rows.filter(col("count") >= min_count)
        .select("mark")
        .toArrow()["mark"]
        .to_numpy()
    )
    discard(counts)
    return replace(hasher, common=common)


def _extract_hit_excerpts(docs: DataFrame, hasher: BlockHasher) -> Sized:
    """Find block hits, join them back to their documents and extract the surrounding excerpts.

    The join key ``handle`` is ``doc_id``, which compresses best, or a hash if ids are not unique.
    """
    ids_are_unique = docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    docs = docs.withColumn(
        "handle", col("doc_id") if ids_are_unique else xxhash64("doc")
    )
    probes = _partition_probes_by_bucket(docs, hasher)
    hits = map_groups(
        probes, "route", hasher.probe, "handle bigint, mark bigint, crowded boolean"
    )
    hits = stage(
        hits.groupBy("handle").agg(
            collect_set("mark").alias("hits"),
            collect_set(when(col("crowded"), col("mark"))).alias("crowded_hits"),
        )
    )
    docs_with_hits = docs.join(
        hits.rows, "handle", "left" if len(hasher.common) else "inner"
    )
    extra_cols = "doc", "doc_id", "hits", "crowded_hits"
    excerpts = map_texts(docs_with_hits, hasher.excerpts, EXCERPTS, *extra_cols)
    excerpts = stage(excerpts, n_crowded=count_if("crowded"))
    discard(hits)
    return excerpts


def _partition_probes_by_bucket(docs: DataFrame, hasher: BlockHasher) -> DataFrame:
    """Return ``PROBES`` rows in which each ``route`` identifies a single bucket.

    In intermediate stages, a route covers ``width`` buckets starting at ``first``. It is split
    into shards (``share``) of bounded size, based on the task that read the text.
    """
    width = 1 << ((hasher.n_buckets - 1) // FAN_OUT).bit_length()
    tasks = docs.withColumn("task", spark_partition_id())
    pack = partial(hasher.pack_probes, width=width)
    probes = map_texts(
        tasks, pack, PROBES, "handle", "task", slice_bytes=WIDE_SLICE_BYTES
    )
    while width > 1:
        width = max(width // FAN_OUT, 1)
        probes = map_groups(probes, "route", partial(hasher.relay, width=width), PROBES)
    return probes


def _pack_probes(
    tags: np.ndarray, buckets: np.ndarray, handles: np.ndarray, width: int, share: int
) -> dict:
    """Pack one row per ``width`` buckets. Buckets and handles are delta-encoded and compressed."""
    sort_keys = np.sort(buckets // width << 32 | np.arange(len(tags)))
    order = sort_keys & 0xFFFFFFFF
    compress = zstandard.ZstdCompressor(level=1).compress
    route_starts, _ = arrays.find_equal_runs(sort_keys >> 32)

    def encode_deltas(values: np.ndarray) -> pa.Array:
        deltas = np.diff(values, prepend=0)
        deltas[route_starts] = values[route_starts]
        return pa.array(map(compress, np.split(deltas, route_starts)[1:]), pa.binary())

    return {
        "route": {
            "first": (sort_keys[route_starts] >> 32) * width,
            "share": np.full(len(route_starts), share),
        },
        "tags": Texts(
            tags[order].view(np.uint8), 4 * np.append(route_starts, len(tags))
        ).to_arrow(),
        "buckets": (
            encode_deltas(buckets[order])
            if width > 1
            else pa.nulls(len(route_starts), pa.binary())
        ),
        "handles": encode_deltas(handles[order]),
    }


def _decode_deltas(encoded: pa.ChunkedArray) -> np.ndarray:
    chunks = map(zstandard.ZstdDecompressor().decompress, encoded.to_pylist())
    return np.concatenate([np.frombuffer(chunk, np.int64).cumsum() for chunk in chunks])


def _is_in(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(members)).to_numpy(zero_copy_only=False)


def _sort_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of zero-padded rows and their longest common prefix (LCP) array."""
    order = np.argsort(rows.view(f"V{rows.strides[0]}").ravel())
    rows = rows[order]
    prefix_mask = np.logical_and.accumulate(
        (rows[1:] == rows[:-1]) & (rows[1:] != 0), axis=1
    )
    return order, np.append(0, prefix_mask.sum(axis=1))


def _remove_word_spans(texts: Texts, spans: pa.Array, keep_layout: bool) -> dict:
    words = texts.words()
    removed_mask = span_list_mask(spans, words.offsets)
    runs = Texts(removed_mask, words.offsets).runs(removed_mask)
    base_offsets = np.repeat(words.offsets[:-1], runs.counts)
    return {
        "text": texts.without(words, removed_mask, keep_layout).to_arrow(),
        "n_words": words.counts,
        "n_removed": arrays.sums(runs.ends - runs.starts, runs.offsets),
        "spans": build_list_array(
            runs.offsets,
            {"start": runs.starts - base_offsets, "end": runs.ends - base_offsets},
        ),
    }
