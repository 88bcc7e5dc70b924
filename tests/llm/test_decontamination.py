"""Test benchmark matching against a reference dynamic-programming edit distance."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import decontamination, queries
from halfstar.llm.characters import characters
from halfstar.llm.decontamination import (
    PieceSplitter,
    PieceIndex,
    substring_edit_distance,
    flag_contaminated,
)
from halfstar.llm.tables import SCHEMAS
from halfstar.llm.texts import Texts
from tests.compare import assert_same_rows, explain_plan
from tests.llm.made_up import (
    documents,
    replace_words,
    make_edge_case_documents,
    make_random_text,
    read_stored_rows,
)


def reference_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def collect_matches(
    spark, rows: list[tuple], items: list[tuple], **options
) -> list[tuple]:
    benchmark_df = documents(spark, items, SCHEMAS["benchmark"])
    flagged_rows = flag_contaminated(
        documents(spark, rows), benchmark_df, **options
    ).collect()
    assert all(row.contaminated == bool(row.matches) for row in flagged_rows)
    return [(row.doc_id, list(map(tuple, row.matches))) for row in flagged_rows]


@given(st.text("abc", max_size=80), st.text("abc", max_size=100))
@settings(max_examples=300, deadline=None)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("block_bytes", [500, 1 << 20])
def test_finds_all_matches_within_edit_budget(spark, block_bytes):
    rng = random.Random(0)
    items = [rng.choices("abcd", k=rng.randint(5, 16)) for _ in range(25)]
    texts = [rng.choices("abcd", k=rng.randint(0, 80)) for _ in range(80)]

    def expected_matches(text: list[str]) -> list[tuple]:
        candidates = (
            (n, reference_edit_distance(item, text), len(item))
            for n, item in enumerate(items)
        )
        return [match for match in candidates if match[1] <= match[2] // 5]

    tables = (list(enumerate(map(" ".join, table))) for table in (texts, items))
    actual = collect_matches(spark, *tables, block_bytes=block_bytes)
    assert_same_rows(actual, enumerate(map(expected_matches, texts)))


@pytest.mark.parametrize("hits_per_step", [1, 100, 1 << 17])
def test_distinguishes_items_with_shared_template(monkeypatch, hits_per_step):
    monkeypatch.setattr(decontamination, "HITS_PER_STEP", hits_per_step)
    template = "which of the following is true"
    items = [f"{template} {make_random_text(n, 14)}" for n in range(60)]
    index = PieceIndex(
        pa.table({"item_id": range(60), "text": items}), PieceSplitter(characters(), 20)
    )
    quiz = " ".join(f"{template} {make_random_text(n, 30)}" for n in range(100, 110))
    matches = index.matches(
        Texts.of([quiz, f"{quiz} {replace_words(items[7], 6, 10, 14, 18)} {items[9]}"])
    )
    summary = [
        [(match["item_id"], match["edits"]) for match in doc_matches]
        for doc_matches in matches.to_pylist()
    ]
    assert list(map(sorted, summary)) == [[], [(7, 4), (9, 0)]]


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_handles_edge_cases_and_obfuscated_leaks(spark, block_bytes):
    item = make_random_text(50, 20)
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "x")]
    leaks = {
        100: ("!!\n".join(item.upper().split()), 0),
        101: (
            f"{make_random_text(51, 170_000)} {replace_words(item, 1, 6, 11, 16)}",
            4,
        ),
    }
    clean_rows = [
        *make_edge_case_documents(),
        (102, replace_words(item, 1, 5, 9, 13, 14)),
    ]
    rows = clean_rows + [(doc_id, text) for doc_id, (text, _) in leaks.items()]
    expected = [
        (doc_id, [(None, edits, 20), (1, edits, 20)])
        for doc_id, (_, edits) in leaks.items()
    ]
    expected += [
        (doc_id, [(4, 0, 1)] if doc_id in (4, 5) else []) for doc_id, _ in clean_rows
    ]
    assert_same_rows(
        collect_matches(spark, rows, items, block_bytes=block_bytes), expected
    )


def test_match_below_min_words_is_reported_but_not_flagged(spark):
    docs_df = documents(spark, [(1, "So: what is a quark?"), (2, "What was a quark?")])
    benchmark_df = documents(spark, [(7, "What is a quark")], SCHEMAS["benchmark"])
    for min_words in (4, 5):
        flagged_df = flag_contaminated(docs_df, benchmark_df, min_words=min_words)
        actual_df = flagged_df.select("doc_id", "contaminated", "matches.item_id")
        assert_same_rows(actual_df, [(1, min_words == 4, [7]), (2, False, [])])


def test_empty_benchmark_flags_nothing(spark):
    assert collect_matches(spark, [(1, make_random_text(1, 30))], []) == [(1, [])]


def test_finds_sample_corpus_leaks_without_shuffle(spark, larger_dir):
    items = [
        text.casefold() for (text,) in read_stored_rows(larger_dir, "benchmark", "text")
    ]
    docs = read_stored_rows(larger_dir, "documents", "doc_id", "text")
    verbatim_ids = {
        doc_id
        for doc_id, text in docs
        if any(item in text.casefold() for item in items)
    }
    leaks_df = queries.benchmark_leaks(spark, larger_dir)
    flagged_ids = {row.doc_id for row in leaks_df.collect() if row.contaminated}
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids) <= 1.2 * len(verbatim_ids)
    assert "Exchange" not in explain_plan(leaks_df)
