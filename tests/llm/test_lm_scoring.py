"""Test unigram scores against pure Python, and the model's normalization and held-out fit."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, lit

from halfstar.llm import arrays, queries
from halfstar.llm.lm_scoring import Scorer, fit_scorer, score_documents
from halfstar.llm.maxent import TokenHistory, MaxentModel, MaxentSettings
from halfstar.llm.tables import in_fold
from halfstar.llm.texts import WORD_PATTERN, Texts
from tests.compare import assert_same_rows
from tests.llm.made_up import documents, make_edge_case_documents, read_stored_rows


def expected_unigram_scores(rows: list[tuple]):
    docs = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1,
            [*re.findall(WORD_PATTERN.encode(), (text or "").encode().lower()), None],
        )
        for doc_id, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, held_out, tokens in docs:
        score = math.fsum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        yield doc_id, held_out, len(tokens), sum(
            t in counts for t in tokens
        ), counts.total(), score


def make_history(symbols: np.ndarray, counts: list[int]) -> TokenHistory:
    return TokenHistory(
        symbols, arrays.mix64(symbols.astype(np.uint64) + 1), np.array(counts)
    )


def reference_score(scorer: Scorer, counts: Counter, text: str) -> float:
    """Score a text by summing weights and normalizing per token, using smoothed corpus counts."""
    frequent_words = scorer.alphabet.own.to_pylist()
    width = scorer.model.settings.width

    def encode_word(word: bytes) -> int:
        if word in frequent_words:
            return 2 * frequent_words.index(word) + 1
        return 2 * sum(frequent[:8] <= word[:8] for frequent in frequent_words)

    symbol_counts = Counter(
        dict.fromkeys(range(0, 2 * len(frequent_words) + 1, 2), 0.5)
    )
    for word, n in counts.items():
        symbol_counts[encode_word(word)] += n + 0.5

    weights, log_prob = scorer.model.weights, 0.0
    features = scorer.model.features(scorer.alphabet.read(Texts.of([text])))
    for word, hashes in zip(
        [*text.encode().split(), b""], arrays.mix64(features).T.tolist()
    ):
        symbol, node = encode_word(word), 0
        for size in (width**2, width, 1):
            buckets = [((h * len(weights) >> 64) + node) % len(weights) for h in hashes]
            first_symbol, branch = (
                symbol - symbol % (size * width),
                symbol // size % width,
            )
            branch_weights = [
                sum(symbol_counts[first_symbol + b * size + n] for n in range(size))
                * math.exp(logit)
                for b, logit in enumerate(weights[buckets].sum(axis=0))
            ]
            log_prob += math.log10(branch_weights[branch] / sum(branch_weights))
            node, hashes = node * width + branch + 1, hashes[:-1]
        log_prob += math.log10((counts[word] + 0.5) / symbol_counts[symbol])
    return log_prob


def test_next_symbol_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    model = MaxentModel.unigram(rng.random(27), MaxentSettings(width=3, batch_size=64))
    model.learn(make_history(rng.integers(0, 9, 2000), [2000]), rng)
    continuations = np.array([[3, 1, 4, symbol] for symbol in range(27)])
    log_probs = model.log_probabilities(
        make_history(continuations.ravel(), [4] * 27)
    ).reshape(27, 4)
    assert model.weights.any()
    assert math.isclose(np.exp(log_probs[:, -1]).sum(), 1, rel_tol=1e-5)
    assert (log_probs[:, :-1] == log_probs[0, :-1]).all()


def test_saved_model_matches_reference_and_distinguishes_rare_words(spark, output_dir):
    rng = random.Random(0)
    texts = [" ".join(f"w{rng.randrange(40)}" for _ in range(300)) for _ in range(60)]
    texts += ["longprefixa w1 longprefixb w7"] * 200
    fit_scorer(documents(spark, enumerate(texts)), MaxentSettings(width=4)).save(
        output_dir
    )
    scorer = Scorer.load(spark, output_dir)

    counts = Counter(word for text in texts for word in [*text.encode().split(), b""])
    eval_texts = ["longprefixa w1", "longprefixb w1", "", f"unknown {texts[0]}"]
    scores = dict(
        scorer.score(documents(spark, enumerate(eval_texts)))[
            "doc_id", "score"
        ].collect()
    )
    expected = [reference_score(scorer, counts, text) for text in eval_texts]
    assert_same_rows(scores.items(), enumerate(expected), 1e-5)
    assert scores[0] > scores[1] + 1


def test_scores_are_independent_of_partitioning(spark, sample_dir):
    docs_df = documents(
        spark, read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    settings = MaxentSettings(shard_tokens=8000, hash_bits=12)
    single_partition_df, multi_partition_df = (
        score_documents(docs_df.repartition(n), in_fold(1, 5), settings)
        for n in (1, 16)
    )
    assert_same_rows(single_partition_df, multi_partition_df.collect(), 1e-9)


def test_skip_gram_features_learn_dependency_two_words_apart(spark):
    rng = random.Random(0)

    def make_text(shift: int) -> str:
        pair_ids = rng.choices(range(8), k=60)
        return " ".join(
            f"open{n} any{rng.randrange(200)} close{(n + shift) % 8}" for n in pair_ids
        )

    docs_df = documents(
        spark,
        [
            (-1, make_text(0)),
            (-2, make_text(1)),
            *((n, make_text(0)) for n in range(900)),
        ],
    )
    scored_df = score_documents(docs_df, col("doc_id") < 0).filter("held_out")
    mismatched, matched = scored_df.orderBy("doc_id").collect()
    assert abs(matched.base_score - mismatched.base_score) < 3
    assert matched.score > mismatched.score + 30
    # Without skip-gram features, each of the 60 triples has probability 1 / (8 * 200 * 8) at best.
    assert matched.score > -60 * math.log10(8 * 200 * 8)


def test_scores_edge_case_documents(spark):
    rows = make_edge_case_documents()
    scored_rows = score_documents(documents(spark, rows), in_fold(1, 5)).collect()
    assert_same_rows([row[:6] for row in scored_rows], expected_unigram_scores(rows))
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_empty_training_set_gives_uniform_distribution(spark):
    scored_df = score_documents(documents(spark, [(1, "two words")]), lit(True))
    assert_same_rows(
        scored_df, [(1, True, 3, 0, 0, 0.0, -3 * math.log10(3), 3.0)], 1e-5
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, larger_dir):
    scored_rows = queries.language_model_scores(spark, larger_dir).collect()
    rows = read_stored_rows(larger_dir, "documents", "doc_id", "text")
    assert_same_rows([row[:6] for row in scored_rows], expected_unigram_scores(rows))
    held_out = [row for row in scored_rows if row.held_out]
    gain_per_token = sum(row.score - row.base_score for row in held_out) / sum(
        r.n_tokens for r in held_out
    )
    assert gain_per_token > 0.25
