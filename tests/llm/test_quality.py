"""Test line rules on examples, and quality metrics and verdicts against a Python reference."""

import re
import textwrap
from collections import Counter

import regex

from halfstar.llm import quality, queries
from halfstar.llm.quality import LINE_RULES, clean_lines
from halfstar.llm.texts import WORD_PATTERN
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    make_random_text,
    read_stored_rows,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
# Synthetic web page lines, each mapped to the rule it should fail (None if it passes).
LINE_CASES = {
    "The river rose overnight, and the ferry stayed in port.": None,
    'She said: "It costs 5% more than last year!"': None,
    "A first sentence. Then one that breaks off": None,
    "雨が降っています。": None,
    "Слово search означает поиск.": None,
    "The company changed its privacy policy after the court ruling.": None,
    " \t": None,
    "": None,
    "Home | News | Sport | Weather.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "Read more...": "navigation",
    "ten best garden tools": "punctuation",
    "ten of the very best garden tools that money can buy": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today%%%.": "punctuation",
}


def expected_base_counts(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def expected_filter_results(rows: list[tuple]):
    def normalize_line(line: str) -> str | None:
        if len(line) <= 300 and regex.search(r"\p{L}", line):
            return regex.sub(r"[^\p{L}0]", "", regex.sub(r"\p{N}+", "0", line)).lower()

    texts = {text or "" for _, text in rows}
    doc_freq = Counter(
        key
        for text in texts
        for key in set(map(normalize_line, text.split("\n")))
        if key
    )
    menu_label_pattern = regex.compile(
        rf"(?i)[^\p{{L}}\p{{N}}]*({'|'.join(quality.MENU_LABELS)})\W*"
    )

    def is_content_line(line: str) -> bool:
        return not (
            30 * len(re.findall(quality.MENU_SEPARATOR_PATTERN, line, re.ASCII))
            >= len(line)
            or menu_label_pattern.fullmatch(line)
            or doc_freq[normalize_line(line)] >= 10
            or 100 * len(re.findall(quality.NOISE_PATTERN, line)) > 8 * len(line)
        )

    def should_keep_first_line(lines: list[str]) -> bool:
        for i, line in enumerate(lines[:21]):
            if not re.search(WORD_PATTERN, line):
                return i == 0
            if is_content_line(line) and re.search(
                quality.SENTENCE_END_PATTERN, line, re.ASCII
            ):
                return True
            if not is_content_line(line) or len(line) < 40:
                break
        return False

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for i, line in enumerate(lines) if should_keep_first_line(lines[i:])
        ]
        meets_min_retention = 100 * sum(map(len, retained_lines)) >= 60 * sum(
            map(len, lines)
        )
        yield doc_id, "\n".join(
            retained_lines
        ), meets_min_retention and not expected_base_counts(doc_id, text)[-1]


def test_each_line_fails_expected_rule(spark):
    cleaned = (
        clean_lines(documents(spark, enumerate(LINE_CASES))).orderBy("doc_id").collect()
    )
    failed_rules = [
        next((rule for rule in LINE_RULES if row[f"{rule}_lines"]), None)
        for row in cleaned
    ]
    assert dict(zip(LINE_CASES, failed_rules)) == LINE_CASES


def test_removes_boilerplate_shared_by_many_distinct_texts(spark):
    def make_page_lines(n: int) -> list[str]:
        german = "Alle Rechte vorbehalten." if n % 2 else "ALLE RECHTE VORBEHALTEN!"
        return [
            german,
            f"{make_random_text(n, 20)}.",
            "Nine have this." * (n < 9),
            f"© {n} Droits réservés.",
        ]

    rows = [(n, "\n".join(make_page_lines(n))) for n in range(10)] + [
        (n, "Only copied.") for n in range(20)
    ]
    expected = [(n, "\n".join(make_page_lines(n)[1:3]), 2) for n in range(10)] + [
        (*r, 0) for r in rows[10:]
    ]
    cleaned = clean_lines(documents(spark, rows))
    assert_same_rows(cleaned.select("doc_id", "text", "boilerplate_lines"), expected)


def test_verdicts_match_reference_and_are_robust_to_line_wrapping(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    wrapped = [
        (~n, "\n".join(textwrap.fill(p, 72) for p in text.split("\n")))
        for n, text in rows
    ]
    expected = list(expected_filter_results(rows + wrapped))
    cleaned = clean_lines(documents(spark, rows + wrapped))
    assert_same_rows(cleaned.select("doc_id", "text", "kept"), expected)
    retained_ids = {doc_id for doc_id, _, is_retained in expected if is_retained}
    assert sum(~n in retained_ids for n in retained_ids if n >= 0) > 0.97 * sum(
        n >= 0 for n in retained_ids
    )


def test_removes_failing_lines_and_rejects_documents_below_min_retention(spark):
    sentence = "one two three four five six seven eight nine ten eleven end."
    menu = "ab | cd | ef"
    rows = [
        (1, f"{menu}\n{sentence}\n\n{'x' * 28}"),
        (2, f"{menu}\n{sentence}\n\n{'x' * 29}"),
    ]
    columns = (
        "doc_id",
        "text",
        "lost_chars",
        "navigation_lines",
        "punctuation_lines",
        "kept",
    )
    assert_same_rows(
        clean_lines(documents(spark, rows)).select(*columns),
        [(1, f"{sentence}\n", 40, 1, 1, True), (2, f"{sentence}\n", 41, 1, 1, False)],
    )


def test_base_counts_match_reference_on_edge_cases(spark):
    phrase = "la la la di da"
    texts = [
        "a\n\n \n \na\na\r\nb",
        f"{phrase} {make_random_text(1, 40)} {phrase}",
        f"{phrase} x\n{phrase}",
    ]
    rows = make_edge_case_documents() + list(enumerate(texts, 100))
    cleaned = clean_lines(documents(spark, rows))
    assert_same_rows(
        cleaned.select(*BASE_COLUMNS), [expected_base_counts(*row) for row in rows]
    )
    assert cleaned.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_verdicts_agree_with_sample_corpus_labels(spark, larger_dir):
    verdicts = queries.quality_verdicts(spark, larger_dir)
    rows = read_stored_rows(larger_dir, "documents", "doc_id", "text")
    assert_same_rows(
        verdicts.select(*BASE_COLUMNS), [expected_base_counts(*row) for row in rows]
    )

    labels = dict(read_stored_rows(larger_dir, "labels", "doc_id", "quality"))
    labeled_rows = [
        row
        for row in verdicts.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    for label in (0, 1):
        matches = [
            row.kept == label for row in labeled_rows if labels[row.doc_id] == label
        ]
        assert sum(matches) > 0.9 * len(matches)
