"""Identify the language of each word, and label each document with its dominant language.

Each line is one sequence in a linear-chain conditional random field (CRF). A word's features are
its affixes, byte n-grams and lexicon membership; the learned transitions resolve ambiguous words
from context. Labels are only available per document, so training sequences are built by
concatenating passages from different documents, which creates language switches at known positions.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from halfstar.llm import arrays
from halfstar.llm.batches import (
    WIDE_SLICE_BYTES,
    build_list_array,
    make_text_udf,
    to_utf8_bytes,
)
from halfstar.llm.characters import CharacterClasses, characters
from halfstar.llm.crf import PackedSequences, Crf, SparseFeatures, fit_crf
from halfstar.llm.tables import (
    read_arrays,
    pack_row,
    unpack_row_with_fields,
    write_arrays,
)
from halfstar.llm.texts import Texts, Tokens
from halfstar.session import create_small_dataframe
from halfstar.storage.published import get_current_version, new_version

UNDETERMINED_LANGUAGE = "und"
FEATURE_BITS = 17
AFFIX_BYTES = (1, 2, 3, 4)
NGRAM_BYTES = (2, 3)
LEXICON_WORDS = 200
MEAN_PASSAGE_WORDS = 30
MEAN_CHAIN_WORDS = 60
# Oversample to twice the quota plus this many texts, so the quota is met with high probability.
SPARE_TEXTS = 16
# Reduce the slice size once there are this many labels, to bound the memory used by posteriors.
LABELS_PER_WIDE_SLICE = 8


def has_letter(text: Column) -> Column:
    """Return whether the text contains a Unicode letter, which language identification requires."""
    return text.rlike(r"\p{L}")


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words per language, each with a hash of the languages that include it."""

    words: pa.Array
    listings: np.ndarray

    def features(self, words: pa.Array) -> SparseFeatures:
        """Extract hashed lexicon, affix and n-gram features for an array of distinct words."""
        encoded = Texts.of(words)
        byte_windows = arrays.sliding_uint64(encoded.data)
        sizes = np.diff(encoded.offsets)
        starts = encoded.offsets[:-1]
        ends = encoded.offsets[1:]
        word_ids = np.arange(len(words))

        lexicon_idx = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        feature_groups = [
            (np.append(self.listings, np.uint64(0))[lexicon_idx], word_ids)
        ]
        for size in AFFIX_BYTES:
            affix_sizes = np.minimum(sizes, size)
            for affix_starts in (starts, ends - affix_sizes):
                feature_groups.append(
                    (
                        arrays.mask_leading_bytes(
                            byte_windows[affix_starts], affix_sizes
                        ),
                        word_ids,
                    )
                )
        for size in NGRAM_BYTES:
            counts = np.maximum(sizes - size + 1, 0)
            ngrams = arrays.mask_leading_bytes(
                byte_windows[arrays.concat_ranges(starts, counts)], size
            )
            feature_groups.append((ngrams, arrays.sizes_to_segment_ids(counts)))

        keys = np.concatenate(
            [
                values << 8 | group_id
                for group_id, (values, _) in enumerate(feature_groups)
            ]
        )
        keys *= arrays.GOLDEN_RATIO
        keys >>= 64 - FEATURE_BITS
        feature_word_ids = np.concatenate([ids for _, ids in feature_groups])
        return SparseFeatures(keys.view(np.int64), feature_word_ids, len(words))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted word-level language tagger. Its size depends on language count, not corpus size."""

    languages: tuple[str, ...]
    characters: CharacterClasses
    lexicon: Lexicon
    crf: Crf

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``n_switches``, computed only from the full ``text``.

        The score is the expected fraction of words in the predicted language, with ties broken by
        language sort order. ``n_switches`` counts adjacent word pairs with different labels. Texts
        that are null or have no letters get ``und`` and 0, as do all texts if the training set was
        empty. Duplicate rows get identical results, and empty input produces empty output. Existing
        columns with the same name as an output column are overwritten.
        """
        classify_udf = self._per_text(
            self._classify, "lang_pred string, score double, n_switches int"
        )
        text = col("row.text")
        return unpack_row_with_fields(
            docs.select(pack_row()), classify_udf(when(has_letter(text), text))
        )

    def label_words(self, text: Column | str) -> Column:
        """Return each case-folded word with its most likely language and that label's probability."""
        fields = "word: string, lang: string, probability: float"
        return self._per_text(self._label, f"array<struct<{fields}>>")(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``. Readers see the previous version until the write completes."""
        lexicon_arrays = vars(Texts.of(self.lexicon.words)) | {
            "listings": self.lexicon.listings
        }
        with new_version(spark, path) as version_dir:
            write_arrays(
                spark,
                version_dir,
                languages=self.languages,
                **lexicon_arrays,
                **vars(self.crf),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the current version of the model from ``path``."""
        model_arrays = read_arrays(spark, get_current_version(spark, path))
        lexicon = Lexicon(
            Texts(model_arrays["data"], model_arrays["offsets"]).to_arrow(),
            model_arrays["listings"],
        )
        crf = Crf(model_arrays["weights"], model_arrays["transitions"])
        return cls(
            tuple(model_arrays["languages"].tolist()), characters(), lexicon, crf
        )

    def _per_text(self, func, result_type: str):
        slice_divisor = 1 + len(self.languages) // LABELS_PER_WIDE_SLICE
        return make_text_udf(func, result_type, WIDE_SLICE_BYTES // slice_divisor)

    def _posteriors(self, texts: Texts) -> tuple[Tokens, np.ndarray]:
        folded = texts.folded()
        words = self.characters.words(folded, numbers=False)
        word_ids, vocabulary = words.distinct()
        line_starts = np.union1d(
            folded.offsets, np.flatnonzero(folded.data == ord("\n"))
        )
        lines = PackedSequences(np.diff(np.searchsorted(words.starts, line_starts)))
        return (
            words,
            self.crf.posteriors(self.lexicon.features(vocabulary), word_ids, lines)[0],
        )

    def _label(self, texts: Texts) -> pa.Array:
        words, posteriors = self._posteriors(texts)
        word_ids, vocabulary = words.distinct()
        predictions = {
            "word": vocabulary.take(word_ids),
            "lang": pa.array(self.languages).take(posteriors.argmax(axis=1)),
            "probability": posteriors.max(axis=1),
        }
        return build_list_array(words.offsets, predictions)

    def _classify(self, texts: Texts) -> dict:
        words, posteriors = self._posteriors(texts)
        expected_counts = np.column_stack(
            [arrays.sums(lang_probs, words.offsets) for lang_probs in posteriors.T]
        )
        best_idx = np.where(words.counts > 0, expected_counts.argmax(axis=1), -1)
        predicted_langs = np.array([*self.languages, UNDETERMINED_LANGUAGE], object)[
            best_idx
        ]
        scores = expected_counts.max(axis=1) / np.maximum(words.counts, 1)
        labels = posteriors.argmax(axis=1)
        is_switch = (labels != np.roll(labels, 1)) & (
            arrays.concat_ranges(0, words.counts) > 0
        )
        return {
            "lang_pred": pa.array(predicted_langs, pa.string()),
            "score": np.where(
                predicted_langs == UNDETERMINED_LANGUAGE, 0.0, np.minimum(scores, 1.0)
            ),
            "n_switches": arrays.sums(is_switch, words.offsets),
        }


def fit_language_model(
    docs: DataFrame,
    passages_per_language: int = 500,
    passage_chars: int = 500,
    max_passages: int = 10_000,
) -> LanguageModel:
    """Fit a model on a bounded, deterministic sample of rows with a ``lang`` and at least one letter.

    For each language, the sample takes one passage of up to ``passage_chars`` characters from each
    of ``passages_per_language`` distinct texts. This quota is reduced if the total would exceed
    ``max_passages``.
    """
    sample = _sample_passages(docs, passages_per_language, passage_chars, max_passages)
    sample_langs = sample["lang"].to_pylist()
    languages = tuple(sorted(set(sample_langs))) or (UNDETERMINED_LANGUAGE,)
    words = characters().words(Texts.of(sample["passage"]).folded(), numbers=False)
    labels = np.repeat(
        np.array([languages.index(lang) for lang in sample_langs], int), words.counts
    )
    word_ids, vocabulary = words.distinct()

    lexicon = _build_lexicon(vocabulary, word_ids, labels)
    order, sequence_lengths = _shuffle_passages(words.offsets)
    shape = len(languages), 1 << FEATURE_BITS
    crf = fit_crf(
        lexicon.features(vocabulary),
        word_ids[order],
        labels[order],
        sequence_lengths,
        shape,
    )
    return LanguageModel(languages, characters(), lexicon, crf)


def filter_identified(identified_df: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Filter ``LanguageModel.identify`` output to rows with a known language and a high enough score.

    The default requires only half of the words, so texts with long foreign quotations are kept.
    """
    return identified_df.filter(
        (col("lang_pred") != UNDETERMINED_LANGUAGE) & (col("score") >= min_score)
    )


def _sample_passages(
    docs: DataFrame, per_language: int, passage_chars: int, max_passages: int
) -> pa.Table:
    """Sample passages deterministically from the texts with the smallest hashes in each language."""
    valid_df = docs.filter(col("lang").isNotNull() & has_letter(col("text")))
    hashed_df = valid_df.select("lang", "text", xxhash64("text").alias("ticket"))
    lang_counts = (
        hashed_df.groupBy("lang")
        .agg(approx_count_distinct("ticket"))
        .take(max_passages + 1)
    )
    if len(lang_counts) > max_passages:
        raise ValueError(f"{max_passages} passages can't cover all the languages")
    quota = min(per_language, max_passages // max(len(lang_counts), 1))
    fractions = [
        (lang, (2 * quota + SPARE_TEXTS) / max(n_texts, 1))
        for lang, n_texts in lang_counts
    ]
    fractions = broadcast(
        create_small_dataframe(
            docs.sparkSession, fractions, "lang string, share double"
        )
    )

    start = (
        pmod("ticket", greatest(length("text") - passage_chars + 1, lit(1))).cast("int")
        + 1
    )
    sample = (
        hashed_df.join(fractions, "lang")
        .filter(col("ticket") / 2.0**64 + 0.5 <= col("share"))
        .select(
            "lang",
            "ticket",
            to_utf8_bytes(substring("text", start, passage_chars)).alias("passage"),
        )
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    _, n_sampled = arrays.find_equal_runs(sample["lang"].to_numpy())
    return sample.filter(arrays.concat_ranges(0, n_sampled) < quota)


def _build_lexicon(
    vocabulary: pa.Array, word_ids: np.ndarray, labels: np.ndarray
) -> Lexicon:
    labels_by_word = defaultdict(list)
    for label in np.unique(labels).tolist():
        for word_id, _ in Counter(word_ids[labels == label].tolist()).most_common(
            LEXICON_WORDS
        ):
            labels_by_word[word_id].append(label)
    label_hashes = np.array(
        [hash(tuple(word_labels)) for word_labels in labels_by_word.values()], np.int64
    )
    return Lexicon(
        vocabulary.take(np.array(list(labels_by_word), int)),
        label_hashes.view(np.uint64),
    )


def _shuffle_passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a word permutation that shuffles short passages, and the training sequence lengths."""
    rng = np.random.default_rng(0)
    n_words = offsets[-1]

    def sample_boundaries(fixed_boundaries: np.ndarray, mean_words: int) -> np.ndarray:
        return np.union1d(
            fixed_boundaries, np.flatnonzero(rng.random(n_words) * mean_words < 1)
        )

    boundaries = sample_boundaries(offsets, MEAN_PASSAGE_WORDS)
    passage_order = rng.permutation(len(boundaries) - 1)
    word_order = arrays.concat_ranges(
        boundaries[passage_order], np.diff(boundaries)[passage_order]
    )
    return word_order, np.diff(sample_boundaries(offsets[[0, -1]], MEAN_CHAIN_WORDS))
