"""Test byte- and passage-level deduplication against brute-force sliding-window references."""

import hashlib
import random
import re
from collections import Counter
from itertools import groupby, repeat
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import anchors, queries, string_merge, substring_dedup, suffix_dedup
from halfstar.llm.repeat_rules import PassageRepeatRule, ByteRepeatRule
from halfstar.llm.string_merge import front_code, front_decode, merge_runs
from halfstar.llm.substring_dedup import remove_repeated_passages
from halfstar.llm.suffix_dedup import remove_repeated_bytes, remove_repeats
from halfstar.llm.texts import WORD_PATTERN
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    documents,
    replace_words,
    make_edge_case_documents,
    make_random_text,
    read_stored_rows,
)


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    )
    return [(run[0], run[-1] + 1) for run in runs]


def build_removal_mask(sequence, window: int, is_repeat) -> list[bool]:
    mask = [False] * len(sequence)
    for start in range(len(sequence) - window + 1):
        if is_repeat(sequence[start : start + window]):
            mask[start : start + window] = [True] * window
    return mask


def reference_remove_repeated_bytes(rows: list[tuple], window: int):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(t[i : i + window]) for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = build_removal_mask(text, window, lambda ngram: counts[hash(ngram)] > 1)
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        yield doc_id, len(text), sum(mask), mask_to_spans(mask), retained_bytes


def reference_remove_repeated_passages(rows: list[tuple], window: int):
    docs = [
        (doc_id, tuple(re.findall(WORD_PATTERN, text or ""))) for doc_id, text in rows
    ]
    first_doc_ids = {}
    for doc_id, words in sorted(doc for doc in docs if doc[0] is not None):
        for i in range(len(words) - window + 1):
            first_doc_ids.setdefault(words[i : i + window], doc_id)
    for doc_id, words in docs:
        mask = build_removal_mask(
            words,
            window,
            lambda ngram, current_id=doc_id: current_id is not None
            and first_doc_ids[ngram] < current_id,
        )
        retained_text = " ".join(
            word for word, is_removed in zip(words, mask) if not is_removed
        )
        yield doc_id, len(words), sum(mask), mask_to_spans(mask), retained_text


def expected_duplicate_bytes(rows: list[tuple], window: int):
    """Yield the number of bytes ``reference_remove_repeated_passages`` removes per row, including trailing whitespace."""
    for (_, text), (*_, spans, _) in zip(
        rows, reference_remove_repeated_passages(rows, window)
    ):
        words = re.findall(rb"\S+\s*", (text or "").encode())
        yield sum(len(word) for start, end in spans for word in words[start:end])


def plain(df) -> list[tuple]:
    return [(*row[:3], list(map(tuple, row[3])), row[4]) for row in df.collect()]


def assert_bytes_match(spark, rows: list[tuple], window: int) -> None:
    result = remove_repeated_bytes(documents(spark, rows), window).drop("text")
    assert_same_rows(plain(result), reference_remove_repeated_bytes(rows, window))


def assert_passages_match(spark, rows: list[tuple], window: int) -> None:
    result = remove_repeated_passages(documents(spark, rows), window, keep_layout=False)
    result = result.select("doc_id", "n_words", "n_removed", "spans", "text")
    assert_same_rows(plain(result), reference_remove_repeated_passages(rows, window))


def assert_sorted_passages_match(spark, rows: list[tuple], window: int) -> None:
    result = remove_repeats(
        documents(spark, rows), [PassageRepeatRule(window)]
    ).collect()
    actual = [
        (row.doc_id, row.n_removed, b" ".join(row.kept.split()).decode())
        for row in result
    ]
    expected = zip(
        reference_remove_repeated_passages(rows, window),
        expected_duplicate_bytes(rows, window),
    )
    assert_same_rows(actual, [(row[0], n_bytes, row[-1]) for row, n_bytes in expected])


def make_overlapping_documents(n_docs: int, max_slice_length: int) -> list[tuple]:
    """Build documents from random slices of one source, so repeats of every length overlap."""
    rng = random.Random(0)
    source = rng.choices(["a", "b", "c", "é"], k=n_docs * max_slice_length // 2)

    def sample_slice() -> list[str]:
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(1, max_slice_length)]

    return [
        (n, " ".join(sample_slice() + sample_slice() + sample_slice()))
        for n in rng.sample(range(9999), n_docs)
    ]


def crowd() -> list[tuple]:
    """Build a skewed corpus of duplicates, near duplicates and excerpts, some just below the minimum repeat length."""
    passage = make_random_text(0, 90)
    words = passage.split(" ")
    texts = (
        [passage] * 40
        + [replace_words(passage, n) for n in range(0, 90, 3)]
        + ["ha " * 400]
    )
    texts += [
        f"{make_random_text(n, 40)} {' '.join(words[n % 9 : 45 + n % 31])} {n}"
        for n in range(1, 60)
    ]
    return list(enumerate(reversed(texts)))


@given(
    st.lists(
        st.lists(st.text("ab\x00", max_size=6).map(str.encode)).map(sorted), max_size=7
    )
)
@settings(max_examples=300, deadline=None)
def test_merge_runs_returns_sorted_strings_with_common_prefix_lengths(runs):
    merged = list(merge_runs([front_decode(front_code(run), run) for run in runs]))
    strings = sorted(string for run in runs for string in run)
    prefix_lengths = [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]
    assert merged == list(zip(strings, prefix_lengths, strings))


def test_common_prefix_is_encoded_and_compared_once_per_run(monkeypatch):
    runs = [
        [b"p" * 1000 + b"%03d" % n for n in range(start, 400, 4)] for start in range(4)
    ]
    encoded_runs = list(map(front_code, runs))
    real_common_prefix = string_merge.common_prefix
    compared_sizes = []

    def spy_common_prefix(first: bytes, second: bytes, known_length: int) -> int:
        compared_sizes.append(len(first) - known_length)
        return real_common_prefix(first, second, known_length)

    monkeypatch.setattr(string_merge, "common_prefix", spy_common_prefix)
    assert (
        len(list(merge_runs([front_decode(run, repeat(None)) for run in encoded_runs])))
        == 400
    )
    assert max(map(len, encoded_runs)) < 2000
    assert sum(size > 3 for size in compared_sizes) == len(runs) - 1


def test_repeated_bytes_match_reference_on_edge_cases(spark):
    assert_bytes_match(spark, make_edge_case_documents(), 400)


def test_repeated_passages_match_reference_on_edge_cases(spark):
    assert_passages_match(spark, make_edge_case_documents(), 50)


def test_overlapping_byte_repeats_across_many_range_partitions(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(suffix_dedup, "MAX_RANGE_SUFFIXES", 40)
    monkeypatch.setattr(suffix_dedup, "MAX_SPLITTERS", 8)
    assert_bytes_match(spark, make_overlapping_documents(300, 40), 41)


@pytest.mark.parametrize("window", [1, 9, 50])
def test_overlapping_passages(spark, window):
    assert_passages_match(spark, make_overlapping_documents(300, 2 * window), window)


@pytest.mark.parametrize("window", [1, 9, 50])
def test_suffix_sort_finds_overlapping_passages(spark, window):
    assert_sorted_passages_match(
        spark, make_overlapping_documents(300, 2 * window), window
    )


def test_suffix_sort_finds_passages_in_edge_case_and_skewed_rows(spark, monkeypatch):
    monkeypatch.setattr(anchors, "MIN_CROWD", 20)
    periodic = [(900, "tock tick " * 25), (901, f"so {'tick  tock ' * 3000}on")]
    assert_sorted_passages_match(
        spark, make_edge_case_documents() + crowd() + periodic, 50
    )


def test_partial_word_match_does_not_extend_passage(spark):
    rows = [
        (1, "a bb c dd"),
        (2, "xa bb c dd"),
        (3, "a bb c ddd"),
        (4, "a\tbb\n\nc dd ."),
    ]
    result = remove_repeats(documents(spark, rows), [PassageRepeatRule(4)]).select(
        "doc_id", "n_removed"
    )
    assert_same_rows(result, [(1, 0), (2, 0), (3, 0), (4, 11)])


def test_multiple_rules_combine_and_keep_first_occurrence(spark):
    unspaced = make_random_text(1, 90).replace(" ", "")
    short_words = " ".join(map(str, range(50)))
    rows = [
        (1, f"{unspaced}, {short_words}"),
        (2, f"{short_words} <{unspaced}>"),
        (None, unspaced),
    ]
    rules = [ByteRepeatRule(keep_first=True), PassageRepeatRule()]
    result = remove_repeats(documents(spark, rows), rules).selectExpr(
        "doc_id", "string(kept)"
    )
    assert_same_rows(result, [rows[0], (2, "<>"), rows[2]])


def test_sorted_runs_are_not_fragmented_by_many_range_partitions(spark):
    excerpts = spark.range(60_000).selectExpr(
        "unhex(md5(string(id))) AS doc",
        "id AS doc_id",
        *(f"0 AS {name}" for name in ("rule", "start", "lead", "trail")),
        "xxhash64(id) AS prefix",
        "binary(sha2(string(id), 256)) AS excerpt",
    )
    partitioner = suffix_dedup.SuffixRangePartitioner(
        ByteRepeatRule(64), [b"4", b"8", b"c"], lanes=250
    )
    runs = partitioner.in_lanes(excerpts.repartition(64)).mapInArrow(
        partitioner.runs, suffix_dedup.RUNS
    )
    # Splitting the 64 runs directly into the 1,000 ranges would produce about 39,000 segments.
    assert runs.count() <= 4 * 1000


def test_multi_stage_probe_shuffle_finds_same_passages(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "FAN_OUT", 4)
    assert_passages_match(spark, make_overlapping_documents(300, 18), 9)


def test_probes_stay_batched_when_shuffled_to_100k_buckets(spark):
    text_expr = "array_join(transform(sequence(1, 1000), n -> id * 1000 + n), ' ')"
    docs = spark.range(0, 2000, 1, 16).selectExpr(
        "id AS handle", f"{text_expr} AS text"
    )
    hasher = substring_dedup.BlockHasher(
        50, 100_000, 15 << 20, crowd=256, common=np.empty(0, np.int64)
    )
    # Shuffling the two million probes directly to their buckets would take over a million rows.
    assert substring_dedup._partition_probes_by_bucket(docs, hasher).count() <= 100_000


@pytest.fixture
def tiny_batches(configure):
    """Shrink Arrow batches so most repeats between hot-key excerpts must be found across tasks."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "5")


@pytest.mark.usefixtures("tiny_batches")
def test_hot_byte_anchors_do_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(anchors, "MIN_CROWD", 20)
    assert_bytes_match(spark, crowd(), 400)


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize("most_common", [1, 1000])
def test_hot_blocks_do_not_change_result(spark, monkeypatch, most_common):
    monkeypatch.setattr(anchors, "MIN_CROWD", 60)
    monkeypatch.setattr(substring_dedup, "MAX_COMMON_BLOCKS", most_common)
    assert_passages_match(spark, crowd(), 50)


def test_overlapping_byte_repeats_when_nearly_every_anchor_is_hot(spark, monkeypatch):
    monkeypatch.setattr(anchors, "MAX_CROWD", 3)
    assert_bytes_match(spark, make_overlapping_documents(300, 40), 41)


def test_detects_repeats_within_long_periodic_text(spark):
    assert_bytes_match(spark, [(1, f"start {'ab' * 70_000} end"), (2, "c" * 400)], 400)


def test_periodic_passage_matches_shorter_earlier_passage(spark):
    later_text = f"start {'tick tock ' * 30_000}{make_random_text(1, 60)} {'tick tock ' * 30}end {'la ' * 99}"
    assert_passages_match(
        spark, [(1, "tock tick " * 25), (2, later_text), (3, "la " * 49)], 50
    )


def test_removed_spans_can_expand_to_character_boundaries(spark):
    # In UTF-8, the leading letters share their last byte and the trailing letters their first.
    docs = documents(spark, [(1, "1é0123456789abcdefé1"), (2, "2ĩ0123456789abcdefè2")])
    result = remove_repeated_bytes(docs, 16, whole_characters=True).select(
        "doc_id", "kept"
    )
    assert_same_rows(result, [(1, b"11"), (2, b"22")])


def test_preserves_whitespace_of_remaining_words(spark):
    docs = documents(spark, [(1, " a b c\n"), (2, "x\ty\na  b\nc z\n\na b c ")])
    result = remove_repeated_passages(docs, 3).select("doc_id", "text")
    assert_same_rows(result, [(1, " a b c\n"), (2, "x\ty\nz\n\n")])


def test_repeated_bytes_match_reference_on_sample_corpus(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = zip(
        reference_remove_repeated_bytes(rows, 400), expected_duplicate_bytes(rows, 50)
    )
    digests = [
        (*r[:3], len(r[3]), hashlib.sha256(r[4]).hexdigest(), n) for r, n in expected
    ]
    assert any(0 < row[2] < row[1] for row in digests) and any(
        row[5] for row in digests
    )
    assert_same_rows(queries.repeated_bytes(spark, sample_dir), digests)


def test_repeated_passages_match_reference_on_sample_corpus(spark, larger_dir):
    expected = reference_remove_repeated_passages(
        read_stored_rows(larger_dir, "documents", "doc_id", "text"), 50
    )
    digests = [
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest()) for row in expected
    ]
    assert any(0 < row[2] < row[1] for row in digests)
    assert_same_rows(queries.repeated_passages(spark, larger_dir), digests)
