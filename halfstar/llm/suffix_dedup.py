"""Remove long repeated substrings and passages using a distributed suffix sort.

1. Only suffixes that start at anchors are needed (see ``anchors``), about four per window.
2. A suffix whose first half window is unique can't be part of a repeat. These suffixes are found
   by counting prefix fingerprints and are never shuffled.
3. Tasks sort the remaining suffixes into runs, range-partition the runs on shared splitters and
   shuffle them front-coded. Each suffix is truncated to the extent of its anchor's windows.
4. The runs of each range are merged with a loser tree. This yields one partition of the sparse
   suffix array and its longest common prefix (LCP) array, from which the repeats are derived.

Multiple rules (see ``repeat_rules``) share the same text scans. Suffixes with the same first half
window must land in the same range. Hot prefixes, which have too many suffixes for one task, are
handled by ``anchors.find_hot_anchor_spans`` instead, with the same result.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from halfstar.llm import arrays
from halfstar.llm.anchors import (
    SPANS,
    hot_anchor_threshold,
    find_hot_anchor_spans,
    extend_matches,
    collect_spans_by_document,
)
from halfstar.llm.batches import (
    gather,
    build_list_array,
    map_groups,
    map_texts,
    make_text_udf,
    to_utf8_bytes,
)
from halfstar.llm.repeat_rules import RepeatRule, ByteRepeatRule
from halfstar.llm.string_merge import (
    common_prefix_lengths,
    front_code,
    front_decode,
    merge_runs,
)
from halfstar.llm.tables import (
    document_key,
    stage,
    unpack_row_with_fields,
    join_document_results,
)
from halfstar.llm.texts import Texts, is_utf8_start_byte
from halfstar.operators.bloom import BloomFilter, bloom_inner_join
from halfstar.session import get_shuffle_partitions
from halfstar.storage.scratch import discard
from halfstar.storage.sized import Sized

# Excerpts are extracted from text chunks of this size, to bound the row size for long documents.
STRETCH_BYTES = 1 << 16
RUN_BYTES = 12 << 20
MIN_RANGE_SUFFIXES = 500
MAX_RANGE_SUFFIXES = 25_000
RANGES_PER_PARTITION = 4
# Caps the number of segments per run, so that each stays long enough to compress well.
MAX_SPLITTERS = 256
SAMPLES_PER_SPLITTER = 16
SAMPLED_BYTES = 2048
ORIGIN = np.dtype(
    [
        ("doc", "V16"),
        ("doc_id", "<i8"),
        ("anchor", "<i4"),
        ("lead_bytes", "<i4"),
        ("trail", "<i4"),
    ]
)
ANCHORS = "rule int, doc binary, start int, lead int, at int, size int, prefix bigint, trail int"
RUNS = "range bigint, suffixes binary, leads binary, origins binary"


@dataclass(frozen=True)
class SuffixRangePartitioner:
    """Range-partitions suffixes by the prefix that matching windows of a rule have in common.

    If ``MAX_SPLITTERS`` would make the ranges too large, suffixes are first hash-partitioned by
    that prefix into multiple ``lanes``, which are sorted independently.
    """

    rule: RepeatRule
    splitters: list[bytes]
    lanes: int

    def of(self, lane: int, prefix: bytes) -> int:
        """Return the range id for a suffix with the given lane and prefix."""
        return bisect_right(self.splitters, prefix) * self.lanes + lane

    def runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort the output of ``in_lanes`` into runs and split them by range into ``RUNS`` rows."""
        return map(partial(_build_sorted_run, ranges=self), gather(batches, RUN_BYTES))

    def in_lanes(self, excerpts: DataFrame) -> DataFrame:
        """Add a ``lane`` column and co-locate enough excerpts of each lane to fill a run."""
        excerpts = excerpts.withColumn("lane", pmod("prefix", lit(self.lanes))).drop(
            "prefix"
        )
        if self.lanes == 1:
            return excerpts
        salt = pmod(xxhash64("doc", "start"), lit(len(self.splitters) + 1))
        return excerpts.repartition("lane", salt).sortWithinPartitions("lane")


def remove_repeated_bytes(
    docs: DataFrame, window: int = 400, whole_characters: bool = False
) -> DataFrame:
    """Apply ``remove_repeats`` to all repeated substrings of ``window`` bytes, regardless of id."""
    return remove_repeats(docs, [ByteRepeatRule(window)], whole_characters)


def remove_repeats(
    docs: DataFrame,
    rules: Sequence[RepeatRule],
    whole_characters: bool = False,
    **measures: RepeatRule,
) -> DataFrame:
    """Remove every byte that any of the ``rules`` marks as repeated in the original input.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed byte ranges) and ``kept`` (the
    remaining bytes). With ``whole_characters``, a character is removed if any of its bytes is, so
    ``kept`` is valid UTF-8. Each entry in ``measures`` adds a column of that name with the number
    of bytes its rule would remove. Existing columns with these names are replaced.

    Repeats may overlap but never cross document boundaries. Duplicate rows count as repeats of
    each other unless a rule keeps the first occurrence. In that case, rows with the same id don't
    affect each other and rows with a null id are excluded from matching. Text shorter than a window
    is unchanged, null text yields no bytes, and long text is never truncated. Empty input returns
    no rows.
    """
    spans = _find_repeated_spans(docs, [*rules, *measures.values()])
    remove_spans_udf = make_text_udf(
        partial(
            _remove_spans,
            rules=rules,
            measures=measures,
            whole_characters=whole_characters,
        ),
        "n_bytes bigint, n_removed bigint, spans array<struct<start: int, end: int>>, kept binary"
        + "".join(f", {name} bigint" for name in measures),
    )
    return unpack_row_with_fields(
        join_document_results(docs, spans),
        remove_spans_udf("row.text", *spans.rows.columns[1:]),
    )


def _find_repeated_spans(docs: DataFrame, rules: Sequence[RepeatRule]) -> Sized:
    """Return each ``doc`` that has repeats, with one span list per rule in that rule's units."""
    keyed_docs = docs.select(
        document_key().alias("doc"), col("doc_id").cast("long"), "text"
    )
    excerpts = _find_shared_excerpts(keyed_docs, rules)
    # Process rules sequentially, so one rule's runs are cleaned up before the next are written.
    spans_by_rule = [
        _find_spans_for_rule(
            rule, excerpts.rows.filter(col("rule") == i), *excerpts.totals[f"counts{i}"]
        )
        for i, rule in enumerate(rules)
    ]
    discard(excerpts)
    if len(spans_by_rule) == 1:
        return spans_by_rule[0]
    span_dfs = (
        rule_spans.rows.withColumnRenamed("spans", f"spans{i}")
        for i, rule_spans in enumerate(spans_by_rule)
    )
    spans = stage(reduce(lambda left, right: left.join(right, "doc", "full"), span_dfs))
    for rule_spans in spans_by_rule:
        discard(rule_spans)
    return spans


def _find_spans_for_rule(
    rule: RepeatRule, excerpts: DataFrame, n_sortable: int, n_crowded: int
) -> Sized:
    sortable = excerpts.filter("NOT crowded").drop("rule", "crowded")
    partitioner = _build_range_partitioner(sortable, n_sortable, rule)
    runs = partitioner.in_lanes(sortable).mapInArrow(partitioner.runs, RUNS)
    spans = map_groups(runs, "range", partial(_merge_range, rule=rule), SPANS)
    if n_crowded:
        spans = spans.union(
            find_hot_anchor_spans(excerpts.filter("crowded"), rule.windows)
        )
    return collect_spans_by_document(spans)


def _find_shared_excerpts(docs: DataFrame, rules: Sequence[RepeatRule]) -> Sized:
    """Return excerpts whose suffix has a non-unique prefix. ``crowded`` flags hot prefixes."""
    anchors = stage(
        map_texts(docs, partial(_find_anchors, rules=rules), ANCHORS, "doc", "doc_id")
    )
    is_hot = col("count") >= hot_anchor_threshold(docs, docs.count())
    prefixes = anchors.rows.groupBy("prefix").count().filter(col("count") > 1)
    prefixes = stage(prefixes.select("prefix", is_hot.alias("crowded")))
    anchor = struct("at", "size", "rule", "start", "lead", "trail", "prefix", "crowded")
    candidates = stage(
        bloom_inner_join(anchors.rows, "prefix", prefixes)
        .groupBy("doc", expr(f"at div {STRETCH_BYTES}").alias("stretch"))
        .agg(collect_set(anchor).alias("wanted"))
    )
    discard(anchors)
    discard(prefixes)

    def add_excerpt(anchor: Column) -> Column:
        return anchor.withField(
            "excerpt", substring("bytes", anchor["at"] + 1, anchor["size"])
        )

    candidate_docs = BloomFilter.of(
        candidates.rows.select("doc"), candidates.n_rows
    ).possible(docs, "doc")
    texts = candidate_docs.select("doc", "doc_id", to_utf8_bytes().alias("bytes")).join(
        candidates.rows, "doc"
    )
    excerpt_cols = inline(transform(sort_array("wanted"), add_excerpt))
    counts_template = (
        "array(count_if(rule = {0} AND NOT crowded), count_if(rule = {0} AND crowded))"
    )
    counts = {f"counts{i}": expr(counts_template.format(i)) for i in range(len(rules))}
    excerpts = stage(
        texts.select("doc", "doc_id", excerpt_cols).drop("at", "size"), **counts
    )
    discard(candidates)
    return excerpts


def _find_anchors(
    texts: Texts, keys: pa.Array, doc_ids: pa.Array, rules: Sequence[RepeatRule]
) -> dict:
    tables = []
    for rule_idx, rule in enumerate(rules):
        excerpts = rule.excerpts(texts)
        text_idx = excerpts.pop("text")
        table = pa.table(
            {
                "rule": np.full(len(text_idx), rule_idx),
                "doc": keys.take(text_idx),
                **excerpts,
            }
        )
        tables.append(
            table.filter(doc_ids.take(text_idx).is_valid())
            if rule.keep_first
            else table
        )
    anchors = pa.concat_tables(tables)
    return dict(zip(anchors.column_names, anchors.columns))


def _build_range_partitioner(
    excerpts: DataFrame, n_suffixes: int, rule: RepeatRule
) -> SuffixRangePartitioner:
    """Choose splitters from a bounded sample. Sampling affects partitioning but not the result."""
    target_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(excerpts.sparkSession)
    n_ranges = min(target_ranges, n_suffixes // MIN_RANGE_SUFFIXES)
    n_ranges = max(n_ranges, n_suffixes // MAX_RANGE_SUFFIXES, 1)
    n_splitters = min(n_ranges, MAX_SPLITTERS)
    fraction = min(1.0, n_splitters * SAMPLES_PER_SPLITTER / max(n_suffixes, 1))
    sample = excerpts.sample(fraction, seed=0)
    sample = sample.select(substring("excerpt", 1, SAMPLED_BYTES), "lead").collect()
    prefixes = sorted(rule.spell(bytes(excerpt), lead)[0] for excerpt, lead in sample)
    splitters = prefixes[SAMPLES_PER_SPLITTER::SAMPLES_PER_SPLITTER]
    return SuffixRangePartitioner(
        rule, splitters, lanes=math.ceil(n_ranges / n_splitters)
    )


def _build_sorted_run(
    table: pa.Table, ranges: SuffixRangePartitioner
) -> pa.RecordBatch:
    entries = []
    for batch in table.select(["lane", "lead", "excerpt"]).to_batches():
        for lane, lead, excerpt in zip(*(column.to_pylist() for column in batch)):
            prefix, suffix, reversed_lead = ranges.rule.spell(excerpt, lead)
            entries.append(
                (ranges.of(lane, prefix), suffix, reversed_lead, len(entries))
            )

    origins = np.empty(len(table), ORIGIN)
    origins["doc"] = Texts.of(table["doc"]).data.view("V16")
    origins["doc_id"] = table["doc_id"].fill_null(0).to_numpy() * ranges.rule.keep_first
    origins["anchor"] = table["start"].to_numpy() + table["lead"].to_numpy()
    origins["lead_bytes"] = [len(entry[2]) for entry in entries]
    origins["trail"] = table["trail"].to_numpy()

    entries.sort()
    segments = []
    compress = zstandard.ZstdCompressor(level=1).compress
    for range_id, range_entries in groupby(entries, itemgetter(0)):
        _, suffixes, leads, row_indices = zip(*range_entries)
        segments.append(
            {
                "range": range_id,
                "suffixes": compress(front_code(suffixes)),
                "leads": compress(b"".join(leads)),
                "origins": origins[list(row_indices)].tobytes(),
            }
        )
    return pa.RecordBatch.from_pylist(segments)


def _merge_range(runs: pa.Table, rule: RepeatRule) -> dict:
    decompress = zstandard.ZstdDecompressor().decompress
    packed_origins = Texts.of(runs["origins"])
    origins = packed_origins.data.view(ORIGIN)
    row_offsets = packed_origins.offsets // ORIGIN.itemsize
    readers = [
        front_decode(decompress(encoded), count(row_offset))
        for encoded, row_offset in zip(
            runs["suffixes"].to_pylist(), row_offsets.tolist()
        )
    ]
    merged = [
        (rule.units_in(suffix, lcp), row) for suffix, lcp, row in merge_runs(readers)
    ]
    forward_lcp, suffix_array = np.array(merged).T.copy()

    lead_bytes = np.frombuffer(
        b"".join(map(decompress, runs["leads"].to_pylist())), np.uint8
    )
    leads = Texts(lead_bytes, arrays.sizes_to_offsets(origins["lead_bytes"])).to_arrow()
    leads, origins = leads.take(suffix_array).to_pylist(), origins[suffix_array]
    backward_order = sorted(range(len(leads)), key=leads.__getitem__)
    leads = [leads[row] for row in backward_order]
    backward_lcp = np.fromiter(
        map(rule.units_in, leads, common_prefix_lengths(leads)), np.int64
    )

    doc_ids = origins["doc_id"] if rule.keep_first else None
    matched, left, right = extend_matches(
        forward_lcp, backward_lcp, np.array(backward_order), rule.window, doc_ids
    )
    hits = origins[matched]
    return {
        "doc": pa.array(hits["doc"].tolist(), pa.binary()),
        "start": hits["anchor"] - left,
        "end": hits["anchor"] + right + hits["trail"],
    }


def _remove_spans(
    texts: Texts,
    *spans: pa.Array,
    rules: Sequence[RepeatRule],
    measures: dict[str, RepeatRule],
    whole_characters: bool,
) -> dict:
    rule_masks = [
        rule.bytes_in(texts, rule_spans)
        for rule, rule_spans in zip([*rules, *measures.values()], spans)
    ]
    removed_mask = reduce(
        np.logical_or, rule_masks[: len(rules)], np.zeros(len(texts.data), bool)
    )
    if whole_characters:
        continuation_idx = np.flatnonzero(~is_utf8_start_byte(texts.data))
        while len(
            split_idx := continuation_idx[
                removed_mask[continuation_idx] != removed_mask[continuation_idx - 1]
            ]
        ):
            removed_mask[split_idx] = removed_mask[split_idx - 1] = True

    runs = texts.runs(removed_mask)
    base_offsets = np.repeat(texts.offsets[:-1], runs.counts)
    n_removed = arrays.sums(runs.ends - runs.starts, runs.offsets)
    remaining_texts = Texts(
        texts.data[~removed_mask], texts.offsets - arrays.sizes_to_offsets(n_removed)
    )
    measure_counts = (
        arrays.sums(mask, texts.offsets) for mask in rule_masks[len(rules) :]
    )
    return {
        "n_bytes": np.diff(texts.offsets),
        "n_removed": n_removed,
        "spans": build_list_array(
            runs.offsets,
            {"start": runs.starts - base_offsets, "end": runs.ends - base_offsets},
        ),
        "kept": remaining_texts.to_arrow(),
        **dict(zip(measures, measure_counts)),
    }
