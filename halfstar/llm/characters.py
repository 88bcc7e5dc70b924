"""Unicode character classification, word splitting and pre-tokenization over UTF-8 buffers."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from tokenizers import Regex, pre_tokenizers

from halfstar.llm import arrays
from halfstar.llm.texts import Texts, Tokens, is_utf8_start_byte

OTHER, SPACE, MARK, NUMBER, LETTER, SYLLABLE = range(6)
CLASS_PATTERNS = {
    SPACE: r"\s+",
    MARK: r"\p{M}+",
    NUMBER: r"\p{N}+",
    LETTER: r"\p{L}+",
    # Letters from scripts written without spaces between words.
    SYLLABLE: r"(?:(?=\p{L})[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])+",
}
# Unicode has no letters, numbers or whitespace at or above this code point.
END_OF_SCRIPTS = 0x40000
# Pre-tokenization regex used by byte-level BPE tokenizers.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


@dataclass(frozen=True)
class CharacterClasses:
    """Lookup table from code point to character class, stored as ranges starting at ``firsts``."""

    firsts: np.ndarray
    classes: np.ndarray

    def words(self, texts: Texts, numbers: bool) -> Tokens:
        """Split texts into runs of letters and combining marks, plus digits if ``numbers`` is set.

        In scripts written without spaces, each letter starts a new word.
        """
        classes = self._by_byte(texts.data, self.classes)
        in_word = (
            classes >= MARK if numbers else (classes >= MARK) & (classes != NUMBER)
        )
        syllables = np.flatnonzero(classes == SYLLABLE)
        return texts.runs(
            in_word, cuts=syllables[is_utf8_start_byte(texts.data[syllables])]
        )

    def pre_tokens(self, texts: Texts, whole: Sequence[str] = ()) -> Tokens:
        """Split texts into matches of ``PRE_TOKEN_PATTERN``.

        Strings in ``whole`` are matched first, and each occurrence is kept as a single token.
        """
        data, size = texts.data, len(texts.data)
        whole_starts, whole_ends = _find_occurrences(texts, whole)
        hard_boundaries = np.zeros(size + 1, bool)
        hard_boundaries[np.concatenate([texts.offsets, whole_starts, whole_ends])] = (
            True
        )

        to_pattern_class = np.array(
            [OTHER, SPACE, OTHER, NUMBER, LETTER, LETTER], np.uint8
        )
        classes = self._by_byte(data, to_pattern_class[self.classes])
        boundaries = hard_boundaries.copy()
        boundaries[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a token. An ASCII space joins that token.
        is_space = classes == SPACE
        after_space = (
            np.flatnonzero((is_space[:-1] > is_space[1:]) > hard_boundaries[1:-1]) + 1
        )
        last_space = after_space - 1
        boundaries[after_space[data[last_space] == 0x20]] = False
        while (is_continuation := ~is_utf8_start_byte(data[last_space])).any():
            last_space -= is_continuation
        boundaries[last_space] = True

        for match in CONTRACTION_PATTERN.finditer(data.data):
            start, end = match.span()
            if boundaries[start] and not hard_boundaries[start + 1 : end].any():
                boundaries[start + 1], boundaries[end] = False, True

        boundaries[
            arrays.concat_ranges(whole_starts + 1, whole_ends - whole_starts - 1)
        ] = False
        offsets = np.flatnonzero(boundaries)
        return Tokens(
            data, offsets[:-1], offsets[1:], np.searchsorted(offsets, texts.offsets)
        )

    def _by_byte(self, data: np.ndarray, classes: np.ndarray) -> np.ndarray:
        def classify(code_points: np.ndarray) -> np.ndarray:
            return classes[np.searchsorted(self.firsts, code_points, "right") - 1]

        byte_classes = np.frombuffer(
            bytearray(data).translate(classify(np.arange(256)).tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        byte_classes[non_ascii] = np.repeat(
            classify(code_points), 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
        return byte_classes


@cache
def characters() -> CharacterClasses:
    """Build the class table from the Unicode data in ``tokenizers``, which differs from Python's."""
    code_points = np.arange(END_OF_SCRIPTS, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(END_OF_SCRIPTS + 1, OTHER, np.uint8)
    for char_class, pattern in CLASS_PATTERNS.items():
        splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in splitter.pre_tokenize_str(all_chars):
            classes[start:end] = char_class
    range_starts, _ = arrays.find_equal_runs(classes)
    return CharacterClasses(range_starts, classes[range_starts])


def _find_occurrences(texts: Texts, strings: Sequence[str]) -> np.ndarray:
    spans = []
    if strings:
        longest_first = sorted(map(str.encode, strings), key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        view = texts.data.data
        for start, end in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
            spans += (match.span() for match in pattern.finditer(view, start, end))
    return np.array(spans, np.int64).reshape(-1, 2).T
