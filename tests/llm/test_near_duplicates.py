"""Test signatures against exact similarity, and clusters against an all-pairs comparison."""

import random
import re
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import components, near_duplicates, prefix_filter, queries
from halfstar.llm.components import LINKS, connected_components
from halfstar.llm.near_duplicates import (
    SimilarityConfig,
    classify_near_duplicates,
    drop_near_duplicates,
)
from halfstar.llm.probminhash import Shingles, probability_jaccard
from halfstar.llm.texts import WORD_PATTERN, Texts
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    documents,
    replace_words,
    make_edge_case_documents,
    make_random_text,
    read_stored_rows,
    make_templated_text,
)


def shingle_counts(text: str | None, size: int = 5) -> Counter:
    words = re.findall(
        WORD_PATTERN, unicodedata.normalize("NFKC", text or "").casefold()
    )
    return Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )


def reference_similarity(x: Counter, y: Counter) -> float:
    if x.keys().isdisjoint(y.keys()):
        return 0.0
    weights = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        n / sum(m * max(xj / xi, yj / yi) for (xj, yj), m in weights.items())
        for (xi, yi), n in weights.items()
        if xi and yi
    )


def find_connected_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    counts = [shingle_counts(text) for _, text in rows]
    pairs = combinations(enumerate(counts), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if reference_similarity(x, y) >= 0.8 - 1e-9
    ]
    clusters = [
        [rows[n][0] for n in component]
        for component in find_connected_components(range(len(rows)), edges).values()
    ]
    return [
        (
            row[0],
            min((doc_id for doc_id in cluster if doc_id is not None), default=None),
            len(cluster),
        )
        for row, cluster in zip(rows, clusters)
    ]


@given(st.lists(st.text("abc", max_size=30).map(" ".join), min_size=2, max_size=2))
@settings(deadline=None)
def test_similarity_matches_reference_and_respects_upper_bound(texts):
    shingles = Shingles.of(Texts.of(texts), 2)
    expected = reference_similarity(*(shingle_counts(text, 2) for text in texts))
    assert probability_jaccard(shingles[0], shingles[1]) == pytest.approx(expected)
    assert shingles.similarity_ceilings()[0, 1] >= expected - 1e-6


def test_signatures_estimate_weighted_rather_than_set_similarity():
    shingles = Shingles.of(Texts.of(["a " * 30 + "b c d e", "a b c d " + "e " * 10]), 1)
    first, second = shingles.signatures(4000)
    exact = probability_jaccard(shingles[0], shingles[1])
    assert exact < 0.3
    assert np.mean(first == second) == pytest.approx(exact, abs=0.025)


def test_signatures_are_independent_of_batching():
    texts = [
        make_random_text(1, 3),
        make_random_text(2, 60),
        make_random_text(3, 40_000),
    ]
    batch_signatures = Shingles.of(Texts.of(texts), 5).signatures(192)
    for text, signature in zip(texts, batch_signatures):
        assert (Shingles.of(Texts.of([text]), 5).signatures(192) == signature).all()


def test_connected_components_merge_chains_split_across_tasks(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    monkeypatch.setattr(components, "LINK_BYTES_PER_TASK", 1)
    nodes = random.Random(0).sample(range(1000), 60)
    edges = [pair for n, pair in enumerate(zip(nodes, nodes[1:])) if n != 20] + [
        (1000, 1000)
    ]
    component_by_node = find_connected_components([*nodes, 1000], edges)
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]
    assert_same_rows(
        connected_components(documents(spark, edges, LINKS)).rows, expected
    )


def test_clusters_edge_case_documents(spark):
    # The first pair shares 40 of 45 shingles each, for a similarity of exactly 0.8.
    # The second pair is one word shorter, which puts it below the threshold.
    at_threshold = make_random_text(20, 49)
    below_threshold = make_random_text(21, 48)
    pairs = [
        at_threshold,
        replace_words(at_threshold, 20).upper(),
        below_threshold,
        replace_words(below_threshold, 20),
    ]
    rows = make_edge_case_documents() + list(enumerate(pairs, 100))
    expected = brute_force_clusters(rows)
    assert expected[-4:] == [(100, 100, 2), (101, 100, 2), (102, 102, 1), (103, 103, 1)]
    assert_same_rows(
        classify_near_duplicates(documents(spark, rows)).drop("text"), expected
    )


def test_tile_comparison_finds_links_missed_by_pivots(spark, monkeypatch):
    monkeypatch.setattr(prefix_filter, "CHUNK_BYTES", 20_000)
    rng = random.Random(0)
    base_text = make_random_text(0, 130)
    boilerplate = make_random_text(1, 100)
    texts = [
        replace_words(base_text, *rng.sample(range(130), rng.randint(1, 4)))
        for _ in range(150)
    ]
    texts += [f"{boilerplate} {make_random_text(n, 15 + n % 30)}" for n in range(2, 60)]
    rows = list(enumerate(texts + [replace_words(text, 0) for text in texts[::7]]))
    actual_df = classify_near_duplicates(
        documents(spark, rows), SimilarityConfig(n_bands=10, band_size=1)
    )
    assert_same_rows(actual_df.drop("text"), brute_force_clusters(rows))


def test_templated_documents_have_bounded_tile_fan_out(spark, monkeypatch):
    row_counts = []

    def tiles_spy(*args):
        row_counts.append((tiles := prefix_filter.tiles_of(*args)).n_rows)
        return tiles

    monkeypatch.setattr(near_duplicates, "tiles_of", tiles_spy)
    docs_df = documents(
        spark, [(n, make_templated_text(200, 5, n)) for n in range(8000)]
    )
    assert classify_near_duplicates(docs_df).filter("class_size = 1").count() > 7900
    assert 0 < sum(row_counts) < 8 * 8000


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = make_random_text(0, 100)
    rows = [
        (5, text),
        (3, replace_words(text, 50)),
        (3, replace_words(text, 50)),
        (None, text),
        (None, "own"),
    ]
    rows += [(8, None), (9, " ")]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert_same_rows(
        deduplicated_df, [(3, replace_words(text, 50)), (None, "own"), (8, None)]
    )


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.near_duplicate_classes(spark, sample_dir), expected)
