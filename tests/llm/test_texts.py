"""Test vectorized text operations against plain Python and the tokenizer libraries."""

import re
from itertools import pairwise

import numpy as np
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import arrays
from halfstar.llm.characters import (
    LETTER,
    NUMBER,
    PRE_TOKEN_PATTERN,
    SPACE,
    SYLLABLE,
    characters,
)
from halfstar.llm.texts import WORD_PATTERN, Texts, Tokens

TEXT_FRAGMENTS = [*"ab Z'stlrevmd1.\n\t\r\x00\x1c\x85 　é́日😀٣", "  ", "'ll", "<end>"]
batches = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=4
)


def decode_tokens(tokens: Tokens) -> list[list[str]]:
    ids, vocabulary = tokens.distinct()
    strings = [raw.decode() for raw in vocabulary.take(ids).to_pylist()]
    return [strings[start:end] for start, end in pairwise(tokens.offsets)]


@given(batches)
@settings(deadline=None)
def test_words_match_regex_reference(texts):
    assert decode_tokens(Texts.of(texts).words()) == [
        re.findall(WORD_PATTERN, text) for text in texts
    ]


@given(batches)
@settings(max_examples=500, deadline=None)
def test_pre_tokens_match_regex_reference(texts):
    def reference_pre_tokenize(text: str) -> list[str]:
        parts = re.split("(<end>)", text)
        return [
            t
            for p in parts
            for t in ([p] if p == "<end>" else regex.findall(PRE_TOKEN_PATTERN, p))
        ]

    actual = characters().pre_tokens(Texts.of(texts), whole=["<end>"])
    assert decode_tokens(actual) == list(map(reference_pre_tokenize, texts))


def test_character_classes_match_tiktoken_for_all_code_points():
    code_points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    all_chars = "".join(map(chr, code_points))
    table = characters()
    classes = table.classes[np.searchsorted(table.firsts, code_points, "right") - 1]
    ranks = {bytes([byte]): byte for byte in range(256)}
    for pattern, pattern_classes in {
        r"\p{L}": [LETTER, SYLLABLE],
        r"\p{N}": NUMBER,
        r"\s": SPACE,
    }.items():
        encoding = tiktoken.Encoding(
            "only", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        matched = encoding.decode(encoding.encode_ordinary(all_chars))
        assert code_points[np.isin(classes, pattern_classes)].tolist() == list(
            map(ord, matched)
        )


def test_alphabetic_words_are_case_folded_and_unspaced_scripts_are_split():
    texts = Texts.of(["STRASSE, Straße; café 42 日本語"]).folded()
    assert decode_tokens(characters().words(texts, numbers=False)) == [
        ["strasse", "strasse", "café", "日", "本", "語"]
    ]


@given(st.lists(st.text("ab\x00", min_size=1, max_size=30), max_size=30))
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(words):
    hashes = Texts.of([" ".join(words)]).words().hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 10))))
@settings(deadline=None)
def test_span_mask_marks_union_of_spans(spans):
    starts, sizes = np.array(spans, int).reshape(-1, 2).T
    expected = {i for start, size in spans for i in range(start, start + size)}
    assert set(np.flatnonzero(arrays.span_mask(40, starts, starts + sizes))) == expected
