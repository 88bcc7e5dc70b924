"""Test periodic run detection against a brute-force search over all periods and positions."""

import hashlib
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import periodic_runs
from halfstar.llm.periodic_runs import (
    PeriodicityConfig,
    collapse_periodic_runs,
    summarize_runs,
)
from halfstar.llm.texts import WORD_PATTERN, Texts
from tests.compare import assert_same_rows, explain_plan
from tests.llm.made_up import documents, make_edge_case_documents, make_random_text

PHRASE_STRATEGY = st.lists(st.sampled_from(["a", "b", "é"]), min_size=1, max_size=4)
REPEAT_COUNT_STRATEGY = st.integers(1, 5)
NESTED_REPEAT_STRATEGY = st.recursive(
    PHRASE_STRATEGY,
    lambda children: st.builds(
        lambda phrases, n: sum(phrases, []) * n,
        st.lists(children, max_size=3),
        REPEAT_COUNT_STRATEGY,
    ),
    max_leaves=5,
).filter(lambda words: len(words) < 600)


def expected_runs(
    words: list[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = np.concatenate([[0], word_ids[period:] == word_ids[:-period], [0]])
        bounds = np.flatnonzero(np.diff(match_mask)).reshape(-1, 2) + [0, period]
        for start, end in bounds[
            np.diff(bounds)[:, 0] >= max(min_words, min_repeats * period)
        ]:
            period_by_span.setdefault((int(start), int(end - start)), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda r: r[::2],
    )


def expected_summary(doc_id: int | None, words: list[str]) -> tuple:
    runs = expected_runs(words)
    dropped_positions = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    top_run = min(
        runs, key=lambda run: (-Fraction(*run[1:]), run[0], run[2]), default=None
    )
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(
        word for n, word in enumerate(words) if n not in dropped_positions
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed_text)
    )
    return doc_id, len(runs), *top_run_fields, *digests


@given(
    st.lists(NESTED_REPEAT_STRATEGY, max_size=4),
    st.sampled_from([(6, 4), (2, 2), (9, 2), (4, 3)]),
)
@settings(max_examples=400, deadline=None)
def test_finds_all_runs_without_crossing_document_boundaries(texts, thresholds):
    words = Texts.of([" ".join(text).encode() for text in texts]).words()
    expected = [
        [offset + start, length, period]
        for offset, text in zip(words.offsets, texts)
        for start, length, period in expected_runs(text, *thresholds)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "BLOCK_POSITIONS", 3)
        assert PeriodicityConfig(*thresholds).runs(words).tolist() == expected


def test_summary_handles_edge_cases_and_ties(spark):
    rows = [*make_edge_case_documents()[:-1], (20, "a " * 5)]
    rows += [(21, "a " * 6), (22, "x y " * 6 + "z " * 6), (23, ("o " * 7 + "k\n") * 4)]
    expected = [
        expected_summary(doc_id, re.findall(WORD_PATTERN, text or ""))
        for doc_id, text in rows
    ]
    assert [row[1:6] for row in expected[-3:]] == [
        (1, 0, 6, 1, 6000),
        (2, 0, 12, 2, 6000),
        (5, 0, 7, 1, 7000),
    ]
    assert_same_rows(summarize_runs(documents(spark, rows)), expected)


def test_collapses_very_long_runs_without_shuffle(spark):
    text = f"{make_random_text(1, 50_000)} {'ha ' * 100_000}so\n{'ha ' * 100_000}{f'{make_random_text(2, 900)} ' * 5}end"
    collapsed_df = collapse_periodic_runs(documents(spark, [(1, text)]).coalesce(1))
    row = collapsed_df.first()
    assert row.runs == [
        (50_000, 100_000, 1),
        (150_001, 100_000, 1),
        (250_001, 4500, 900),
    ]
    assert (
        row.text
        == f"{make_random_text(1, 50_000)} ha so\nha {make_random_text(2, 900)} end"
    )
    assert "hashpartitioning" not in explain_plan(collapsed_df)
