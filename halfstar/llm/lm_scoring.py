"""Score documents with a language model trained on the same corpus or a different one.

Each text is tokenized into ASCII-lowercased words followed by an end token. The maximum-entropy
model uses the exact preceding words as context features, and predicts the next word through classes
that are alphabetical ranges. Each frequent token has a dedicated symbol, while the rare words that
sort between two frequent tokens share one symbol and its weights. A shared symbol's probability is
divided among its words in proportion to count + 0.5 (additive smoothing). A further 0.5 is reserved
for out-of-vocabulary words, so the probabilities sum to one.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit, log10, struct

from halfstar.llm import arrays
from halfstar.llm.batches import make_text_udf
from halfstar.llm.maxent import LEVELS, TokenHistory, MaxentModel, MaxentSettings, train
from halfstar.llm.tables import read_arrays, shuffle_cleanup, stage, write_arrays
from halfstar.llm.terms import count_terms, sum_over_terms
from halfstar.llm.texts import Texts, Tokens
from halfstar.models.store import read_model_artifacts, write_parts
from halfstar.storage.published import get_current_version, new_version
from halfstar.storage.sized import Sized

SMOOTHING = 0.5
END_TOKEN = b""


@dataclass(frozen=True)
class Alphabet:
    """Maps tokens to symbol IDs.

    Odd IDs are the sorted frequent tokens in ``own``. Even IDs are buckets for the rare words that
    sort before, between or after them.
    """

    own: pa.Array

    @property
    def size(self) -> int:
        """The number of symbols."""
        return 2 * len(self.own) + 1

    def symbols_of(self, terms: pa.Array) -> np.ndarray:
        """Return the symbol ID of each term. Rare terms are bucketed by their first eight bytes."""
        frequent_idx = (
            pc.index_in(terms.cast(self.own.type), self.own).fill_null(-1).to_numpy()
        )
        bucket_idx = np.searchsorted(_sort_keys(self.own), _sort_keys(terms), "right")
        return np.where(frequent_idx >= 0, 2 * frequent_idx + 1, 2 * bucket_idx)

    def read(self, texts: Texts) -> TokenHistory:
        """Tokenize and encode the texts as model input."""
        tokens = tokens_of(texts)
        term_ids, terms = tokens.distinct()
        encoded = Texts.of(terms)
        words = Tokens(
            encoded.data, encoded.offsets[:-1], encoded.offsets[1:], encoded.offsets[:1]
        )
        return TokenHistory(
            self.symbols_of(terms)[term_ids],
            words.hashes()[term_ids] | 1,
            tokens.counts,
        )


def tokens_of(texts: Texts) -> Tokens:
    """Tokenize each text into lowercased words followed by ``END_TOKEN``."""
    lowered = texts.lowered()
    words = lowered.words()
    text_ends = texts.offsets[1:]
    token_bounds = (
        np.insert(bounds, words.offsets[1:], text_ends)
        for bounds in (words.starts, words.ends)
    )
    return Tokens(
        lowered.data, *token_bounds, words.offsets + np.arange(len(texts) + 1)
    )


@dataclass(frozen=True)
class Scorer:
    """A fitted model. Its ``vocabulary`` grows with the training corpus, so it is stored as a table."""

    vocabulary: Sized
    alphabet: Alphabet
    masses: np.ndarray
    model: MaxentModel

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Score the ``text`` of each row, whether or not it was in the training set.

        Returns the columns in ``keep``, followed by ``n_tokens``, ``n_known`` (in-vocabulary tokens),
        ``train_tokens``, ``base_score`` (log10 probability under the smoothed unigram model),
        ``score`` (log10 probability under the full model) and ``perplexity``. A null or empty text
        is scored as just the end token, and long texts are not truncated. Duplicate rows are
        preserved, and empty input produces empty output.
        """
        train_tokens = self.vocabulary.totals["tokens"] or 0
        total_mass = train_tokens + SMOOTHING * (self.vocabulary.n_rows + 1)
        context_log_probs = partial(
            _mass_normalized_log_probs, self.alphabet, self.masses, self.model
        )
        context_score = make_text_udf(context_log_probs, "double")("text").alias(
            "context"
        )
        extra_cols = struct(*keep).alias("kept"), context_score
        log_masses = col("lift") + col("n_terms") * math.log10(SMOOTHING)
        score = log_masses + col("context")
        return sum_over_terms(
            docs, tokens_of, self.vocabulary, ["n_known", "lift"], extra_cols
        ).select(
            "kept.*",
            col("n_terms").alias("n_tokens"),
            "n_known",
            lit(train_tokens).cast("long").alias("train_tokens"),
            (log_masses - col("n_terms") * math.log10(total_mass)).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_terms")).alias("perplexity"),
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``. Readers see the previous version until the write completes."""
        spark = self.vocabulary.rows.sparkSession
        model = self.model
        metadata = {
            "tokens": self.vocabulary.totals["tokens"],
            "settings": asdict(model.settings),
        }
        model_arrays = {
            "priors": model.priors,
            "weights": model.weights,
            "seen": model.seen,
        }
        frequent_tokens = Texts.of(self.alphabet.own)
        with new_version(spark, path) as version_dir:
            write_parts(spark, version_dir, metadata, {"vocabulary": self.vocabulary})
            write_arrays(
                spark,
                version_dir,
                masses=self.masses,
                **vars(frequent_tokens),
                **model_arrays
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorer":
        """Load the current version of the model from ``path``. The training data is not required."""
        version_dir = get_current_version(spark, path)
        (metadata, tables), model_arrays = read_model_artifacts(
            spark, version_dir
        ), read_arrays(spark, version_dir)
        alphabet = Alphabet(
            Texts(model_arrays.pop("data"), model_arrays.pop("offsets")).to_arrow()
        )
        masses = model_arrays.pop("masses")
        settings = MaxentSettings(**metadata["settings"])
        vocabulary = replace(tables["vocabulary"], totals=metadata)
        return cls(vocabulary, alphabet, masses, MaxentModel(settings, **model_arrays))


def fit_scorer(
    train_df: DataFrame, settings: MaxentSettings = MaxentSettings()
) -> Scorer:
    """Fit a scorer on the full ``text`` of every row, including duplicates.

    The number of classes per level grows with the vocabulary, up to ``settings.width``. With no
    training data, all symbols are equally likely. The model is independent of how ``train_df`` is
    partitioned.
    """
    # Both columns would be zero for an out-of-vocabulary token, so it needs no row.
    term_cols = {
        "n_known": lit(1).cast("long"),
        "lift": log10(col("n") / SMOOTHING + 1),
    }
    vocabulary = stage(
        count_terms(train_df, tokens_of).withColumns(term_cols), tokens=F.sum("n")
    )
    alphabet = _fit_alphabet(vocabulary.rows, settings.width**LEVELS)
    settings = replace(
        settings, width=next(n for n in count(2) if n**LEVELS >= alphabet.size)
    )
    masses = _smoothed_symbol_counts(vocabulary.rows, alphabet, settings.width**LEVELS)
    with shuffle_cleanup(train_df.sparkSession):
        initial_model = MaxentModel.unigram(masses, settings)
        n_tokens = vocabulary.totals["tokens"]
        model = train(initial_model, train_df, alphabet.read, n_tokens or 0)
    return Scorer(vocabulary, alphabet, masses, model)


def score_documents(
    docs: DataFrame, held_out: Column, settings: MaxentSettings = MaxentSettings()
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score all rows.

    The result contains only ``doc_id``, ``held_out`` and the output columns of ``Scorer.score``.
    """
    docs = docs.select("doc_id", held_out.eqNullSafe(True).alias("held_out"), "text")
    return fit_scorer(docs.filter("NOT held_out"), settings).score(
        docs, ("doc_id", "held_out")
    )


def _mass_normalized_log_probs(
    alphabet: Alphabet, masses: np.ndarray, model: MaxentModel, texts: Texts
) -> np.ndarray:
    """Return the sum of log10(symbol probability / symbol mass) over the tokens of each text."""
    history = alphabet.read(texts)
    log_ratios = model.log_probabilities(history) - np.log(masses[history.symbols])
    return arrays.sums(log_ratios, arrays.sizes_to_offsets(history.counts)) / math.log(
        10
    )


def _fit_alphabet(vocabulary: DataFrame, max_symbols: int) -> Alphabet:
    ranked_df = vocabulary.filter(col("term") != lit(END_TOKEN)).orderBy(
        desc("n"), "term"
    )
    frequent_terms = (
        bytes(row.term) for row in ranked_df.select("term").take((max_symbols - 3) // 2)
    )
    return Alphabet(pa.array([END_TOKEN, *sorted(frequent_terms)], pa.large_binary()))


def _smoothed_symbol_counts(
    vocabulary: DataFrame, alphabet: Alphabet, n_symbols: int
) -> np.ndarray:
    """Return the smoothed count of each symbol, or zero for symbol IDs outside the alphabet."""

    @arrow_udf("bigint")
    def to_symbol(terms: pa.Array) -> pa.Array:
        return pa.array(alphabet.symbols_of(terms))

    masses = np.zeros(n_symbols)
    masses[: alphabet.size : 2] = SMOOTHING
    symbol_counts = (
        vocabulary.groupBy(to_symbol("term")).agg(F.sum(col("n") + SMOOTHING)).toArrow()
    )
    masses[symbol_counts[0].to_numpy()] += symbol_counts[1].to_numpy()
    masses[: alphabet.size] = np.maximum(masses[: alphabet.size], SMOOTHING)
    return masses


def _sort_keys(terms: pa.Array) -> np.ndarray:
    encoded = Texts.of(terms)
    prefixes = arrays.sliding_uint64(encoded.data)[encoded.offsets[:-1]]
    return arrays.mask_leading_bytes(prefixes, np.diff(encoded.offsets)).byteswap()
