"""Test the Jaccard join's components and link counts against an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import jaccard_join, prefix_filter, queries
from halfstar.llm.jaccard_join import JaccardConfig, jaccard_components
from halfstar.llm.shingle_sets import ShingleSets, accumulate_overlaps
from halfstar.llm.texts import WORD_PATTERN, Texts
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    make_random_text,
    read_stored_rows,
    make_templated_text,
)

pytestmark = pytest.mark.usefixtures("scalable_plans")


def shingle_set(text: str | None, size: int) -> set[tuple]:
    words = re.findall(WORD_PATTERN.encode(), (text or "").encode().lower())
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def expected_components(
    rows: list[tuple], config: JaccardConfig = JaccardConfig()
) -> list[tuple]:
    sets = [shingle_set(text, config.shingle_words) for _, text in rows]
    members = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        smaller, larger = sorted((len(sets[a]), len(sets[b])))
        if (
            b not in members[a]
            and smaller
            and 100 * smaller >= config.min_percent * larger
        ):
            if 100 * len(sets[a] & sets[b]) >= config.min_percent * len(
                sets[a] | sets[b]
            ):
                for n in (merged := members[a] | members[b]):
                    members[n] = merged
    return [
        (
            doc_id,
            len(shingles),
            min({rows[n][0] for n in component} - {None}, default=None),
            len(component),
        )
        for (doc_id, _), shingles, component in zip(rows, sets, members)
    ]


def expected_components_with_counts(
    rows: list[tuple], config: JaccardConfig = JaccardConfig()
) -> list[tuple]:
    sets = [shingle_set(text, config.shingle_words) for _, text in rows]
    link_counts = [0] * len(rows)
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        if left and 100 * len(left & right) >= config.min_percent * len(left | right):
            link_counts[a] += 1
            link_counts[b] += 1
    return [
        (*row, count)
        for row, count in zip(expected_components(rows, config), link_counts)
    ]


@given(st.integers(1, 400), st.integers(0, 60), st.integers(0, 60), st.integers(0, 99))
@settings(max_examples=500, deadline=None)
def test_sets_at_threshold_share_a_blocking_key(
    n_common, n_left_only, n_right_only, seed
):
    def make_text(*parts: tuple[str, int]) -> bytes:
        return " ".join(
            f"{prefix}{seed}-{n}" for prefix, size in parts for n in range(size)
        ).encode()

    texts = [
        make_text(("c", n_common), ("a", n_left_only)),
        b"",
        make_text(("c", n_common), ("b", n_right_only)),
    ]
    if percent := 100 * n_common // (n_common + n_left_only + n_right_only):
        left_keys, empty_keys, right_keys = (
            ShingleSets.of(Texts.of(texts), 1).marks(percent).to_pylist()
        )
        assert set(left_keys) & set(right_keys) and not empty_keys


def test_counts_overlaps_for_rare_and_common_shingles():
    rng = np.random.default_rng(0)
    incidence = rng.random((90, 5000)) < rng.random(5000)
    overlaps = np.zeros((90, 90), np.int64)
    accumulate_overlaps(overlaps, *incidence.nonzero())
    assert (
        np.triu(overlaps, 1) == np.triu(incidence.astype(int) @ incidence.T, 1)
    ).all()


def test_handles_edge_cases_and_exact_threshold(spark):
    words = make_random_text(20, 102).split()
    rows = make_edge_case_documents() + [
        (10, f"{make_random_text(7, 180_000)} more"),
        (11, "X"),
        (12, "É"),
        (13, "é"),
    ]
    rows += [
        (20, " ".join(words)),
        (21, " ".join(words[:92])),
        (22, " ".join(words[11:])),
    ]
    expected = expected_components(rows)
    assert [row[2] for row in expected[-7:]] == [9, 4, 12, 13, 20, 20, 22]
    assert_same_rows(jaccard_components(documents(spark, rows)), expected)


def test_clusters_near_threshold_documents_across_many_tiles(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(prefix_filter, "CHUNK_SETS", 20)
    rng = random.Random(0)
    config = JaccardConfig(shingle_words=2, min_percent=80)
    chain_words = make_random_text(1, 400).split()
    texts = [make_templated_text(60, rng.choice([2, 2, 3, 4]), n) for n in range(200)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    rows = list(enumerate(texts + texts[:3] * 20))
    expected = expected_components(rows, config)
    assert 20 < len({row[2] for row in expected}) < 180
    assert_same_rows(jaccard_components(documents(spark, rows), config), expected)


@pytest.mark.parametrize("chunk_sets", [20, 1024])
def test_links_are_counted_once_across_tiles(spark, monkeypatch, chunk_sets):
    monkeypatch.setattr(prefix_filter, "CHUNK_SETS", chunk_sets)
    rng = random.Random(1)
    config = JaccardConfig(shingle_words=1, min_percent=75)
    # Dense subsets of a small vocabulary share several candidate groups each,
    # and most pairs are near the threshold.
    words = [f"w{n}" for n in range(24)]
    texts = [" ".join(rng.sample(words, rng.randint(16, 23))) for _ in range(200)]
    texts += [
        " ".join(f"c{n}" for n in range(start, start + 70))
        for start in range(0, 150, 5)
    ]
    rows = list(enumerate(texts + texts[:3] * 20))
    expected = expected_components_with_counts(rows, config)
    assert len({row[-1] for row in expected}) > 50
    actual_df = jaccard_components(documents(spark, rows), config, count_links=True)
    assert_same_rows(actual_df, expected)


def test_link_counts_for_edge_cases(spark, no_broadcast):
    words = make_random_text(20, 102).split()
    rows = make_edge_case_documents() + [
        (20, " ".join(words)),
        (21, " ".join(words[:92])),
    ]
    rows += [(22, " ".join(words[10:])), (23, " ".join(words[11:]))]
    expected = expected_components_with_counts(rows)
    assert [row[-1] for row in expected[-4:]] == [2, 1, 2, 1]
    assert_same_rows(
        jaccard_components(documents(spark, rows), count_links=True), expected
    )


def test_empty_input_returns_empty_link_counts(spark):
    actual_df = jaccard_components(documents(spark, []), count_links=True)
    assert actual_df.columns[-1] == "n_links" and actual_df.isEmpty()


@pytest.mark.parametrize(("n_changes", "n_components"), [(1, 1), (8, 3000)])
def test_templated_documents_avoid_all_pairs_comparison(
    spark, monkeypatch, n_changes, n_components
):
    row_counts = []

    def record_row_count(step):
        def wrapper(*args):
            row_counts.append((table := step(*args)).n_rows)
            return table

        return wrapper

    for name in ("circles_of", "tiles_of"):
        monkeypatch.setattr(
            jaccard_join, name, record_row_count(getattr(prefix_filter, name))
        )
    docs_df = documents(
        spark, [(n, make_templated_text(200, n_changes, n)) for n in range(3000)]
    )
    assert (
        jaccard_components(docs_df).select("component_id").distinct().count()
        == n_components
    )
    assert sum(row_counts) <= 5 * 3000


def test_sample_corpus_components_match_brute_force(spark, larger_dir):
    expected = expected_components(
        read_stored_rows(larger_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.overlap_components(spark, larger_dir), expected)
