"""Test forward-backward against brute-force enumeration, and language ID on held-out data."""

from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest

from halfstar.llm import queries
from halfstar.llm.arrays import GOLDEN_RATIO
from halfstar.llm.crf import PackedSequences, Crf
from halfstar.llm.language_id import (
    FEATURE_BITS,
    LanguageModel,
    fit_language_model,
    filter_identified,
)
from halfstar.llm.tables import read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    read_stored_rows,
)

FIRST_UNSEEN_INDEX = 500
LABELLED_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string"


@pytest.fixture(scope="module")
def model(spark, larger_dir):
    docs_df = read_corpus_table(spark, larger_dir, "documents")
    return fit_language_model(docs_df.filter(f"doc_id < {FIRST_UNSEEN_INDEX}"))


@pytest.fixture(scope="module")
def passages(larger_dir) -> dict[str, list[str]]:
    """Return a 40-word passage per language, taken from long lines of held-out documents."""
    words_by_lang = {}
    for doc_id, text, lang in read_stored_rows(
        larger_dir, "documents", "doc_id", "text", "lang"
    ):
        words = [
            word for word in max(text.split("\n"), key=len).split() if word.isalpha()
        ][:40]
        if doc_id >= FIRST_UNSEEN_INDEX and len(set(words)) > 30 and len(words) == 40:
            words_by_lang.setdefault(lang, words)
    return words_by_lang


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    emissions = rng.random((lengths.sum(), 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        weights = {
            path: emissions[positions, list(path)].prod()
            * np.prod([transitions[t] for t in pairwise(path)])
            for path in product(range(3), repeat=len(positions))
        }
        for path, weight in weights.items():
            marginals[positions, list(path)] += weight / sum(weights.values())
            for transition in pairwise(path):
                transition_counts[transition] += weight / sum(weights.values())

    actual = PackedSequences(lengths).posteriors(emissions, transitions)
    np.testing.assert_allclose(actual[0], marginals)
    np.testing.assert_allclose(actual[1], transition_counts)


def brute_force_prediction(model: LanguageModel, text: str) -> tuple[str, float]:
    lexicon = dict(
        zip(model.lexicon.words.to_pylist(), model.lexicon.listings.tolist())
    )

    def emission_scores(word: bytes) -> np.ndarray:
        feature_groups = [
            [affix] for n in range(1, 5) for affix in (word[:n], word[-n:])
        ]
        feature_groups += [
            [word[i : i + n] for i in range(len(word) - n + 1)] for n in (2, 3)
        ]
        keys = [
            int.from_bytes(f, "little") << 8 | n
            for n, group in enumerate(feature_groups, 1)
            for f in group
        ]
        keys.append(lexicon.get(word, 0) << 8)
        buckets = [key * int(GOLDEN_RATIO) % 2**64 >> 64 - FEATURE_BITS for key in keys]
        return model.crf.weights[:, buckets].sum(axis=1, dtype=float)

    expected_counts = np.zeros(len(model.languages))
    for line in text.encode().split(b"\n"):
        scores = list(map(emission_scores, line.split()))
        paths = list(product(range(len(expected_counts)), repeat=len(scores)))
        transition_scores = [
            sum(model.crf.transitions[t] for t in pairwise(path)) for path in paths
        ]
        path_weights = np.exp(
            np.add(
                transition_scores, [sum(map(np.take, scores, path)) for path in paths]
            )
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            np.add.at(expected_counts, list(path), probability)
    return model.languages[expected_counts.argmax()], expected_counts.max() / len(
        text.split()
    )


def test_prediction_matches_brute_force(spark, model, passages):
    first, second, *_ = (
        [word.casefold() for word in words] for words in passages.values()
    )
    lines = [
        " ".join(words) for words in (first[:2] + second[:2], second[2:5], first[2:3])
    ]
    texts = [*lines, "\n".join(lines)]
    actual_df = model.identify(documents(spark, enumerate(texts)))[
        "text", "lang_pred", "score"
    ]
    assert_same_rows(
        actual_df, [(t, *brute_force_prediction(model, t)) for t in texts], 1e-4
    )


def test_tie_resolves_to_first_language(spark, model):
    uniform_model = replace(
        model, crf=Crf(0 * model.crf.weights, 0 * model.crf.transitions)
    )
    row = uniform_model.identify(documents(spark, [(1, "any words")])).first()
    assert (row.lang_pred, row.score) == (
        min(model.languages),
        1 / len(model.languages),
    )


def test_accuracy_on_held_out_documents(spark, larger_dir):
    true_labels = dict(read_stored_rows(larger_dir, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, larger_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert len(is_correct) > len(rows) / 4 and np.mean(is_correct) > 0.97


def test_labels_each_word_of_code_switched_line(spark, model, passages):
    true_labels = [lang for lang, words in passages.items() for _ in words]
    docs_df = documents(
        spark, [(1, " ".join(word for words in passages.values() for word in words))]
    )
    labelled = docs_df.select(model.label_words("text")).first()[0]
    assert (
        np.mean(
            [
                word.lang == lang
                for word, lang in zip(labelled, true_labels, strict=True)
            ]
        )
        > 0.93
    )
    assert model.identify(docs_df).first().n_switches >= len(passages) - 1
    assert filter_identified(model.identify(docs_df)).isEmpty()


def test_keeps_text_with_long_foreign_quotation(spark, model, passages):
    (language, main_words), (_, quoted_words) = list(passages.items())[:2]
    docs_df = documents(spark, [(1, " ".join(main_words + quoted_words[:32]))])
    assert_same_rows(
        filter_identified(model.identify(docs_df)).select("lang_pred"), [(language,)]
    )


def test_learned_transitions_favour_same_language(model):
    assert (
        model.crf.transitions.argmax(axis=1) == np.arange(len(model.languages))
    ).all()


def test_long_text_is_not_truncated(spark, model, passages):
    (_, opening_words), (language, main_words) = list(passages.items())[:2]
    text = "\n".join([" ".join(opening_words)] * 2000 + [" ".join(main_words)] * 4000)
    row = model.identify(documents(spark, [(1, text)])).first()
    assert (row.lang_pred, round(row.score, 1)) == (language, 0.7)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_documents(), (20, "12 + 3 = 15!"), (21, "™ ́ Ⅻ")]
    for row in model.identify(documents(spark, rows)).collect():
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (
            row.lang_pred in model.languages if has_letter else row[2:4] == ("und", 0.0)
        )


def test_fit_ignores_row_order_duplicates_and_unlabelled_rows(spark, passages):
    rows = [(1, " ".join(words), lang) for lang, words in passages.items()]
    noisy_rows = [*reversed(rows), *rows, (2, "no label", None), (3, None, rows[0][2])]
    clean_model, noisy_model = (
        fit_language_model(documents(spark, data, LABELLED_SCHEMA))
        for data in (rows, noisy_rows)
    )
    assert clean_model.languages == noisy_model.languages
    assert (clean_model.crf.weights == noisy_model.crf.weights).all()


def test_model_fit_without_labels_predicts_undetermined(spark):
    docs_df = documents(spark, [(1, "some words", None)], LABELLED_SCHEMA)
    identified_df = fit_language_model(docs_df).identify(docs_df)
    assert_same_rows(identified_df.select("lang_pred", "score"), [("und", 0.0)])
