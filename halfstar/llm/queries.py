"""Predefined corpus queries. Each takes a SparkSession and a directory of input tables.

Queries that rewrite text return a digest of the result; use the operators to get the text itself.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_min, col, sha2, size

from halfstar.llm.bpe import load_bpe, pack_ids
from halfstar.llm.decontamination import flag_contaminated
from halfstar.llm.jaccard_join import jaccard_components
from halfstar.llm.language_id import fit_language_model
from halfstar.llm.lm_scoring import score_documents
from halfstar.llm.near_duplicates import classify_near_duplicates
from halfstar.llm.quality import clean_lines
from halfstar.llm.repeat_rules import PassageRepeatRule, ByteRepeatRule
from halfstar.llm.substring_dedup import remove_repeated_passages
from halfstar.llm.suffix_dedup import remove_repeats
from halfstar.llm.tables import in_fold, read_corpus_table
from halfstar.llm.token_counts import count_tokens

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 1024


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path under ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once.

    Fifty words are often shorter than 400 bytes, so ``n_copied_bytes`` also reports how many bytes
    fall in passages of 50 or more words that appear in an earlier document.
    """
    return remove_repeats(
        _read_texts(spark, data_dir),
        [ByteRepeatRule()],
        n_copied_bytes=PassageRepeatRule(),
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_copied_bytes",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    counts_df = count_tokens(
        _read_texts(spark, data_dir),
        resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 80% of the corpus."""
    return score_documents(_read_texts(spark, data_dir), held_out=in_fold(1, 5))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, removed line counts and ``kept`` flag."""
    return clean_lines(_read_texts(spark, data_dir)).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and list the matching items."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_texts(spark, data_dir), benchmark_df).select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_matches"),
        array_min("matches.edits").alias("fewest_edits"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_language_model(docs.filter(~held_out))
    return model.identify(
        docs.select("doc_id", held_out.alias("held_out"), "text")
    ).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in an earlier document."""
    return remove_repeated_passages(
        _read_texts(spark, data_dir), keep_layout=False
    ).select("doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token IDs and of the bytes they decode to."""
    bpe = load_bpe(resolve_vocabulary_path(RANK_FILE, tokenizer_dir))
    encoded_df = _read_texts(spark, data_dir).select(
        "doc_id", bpe.encode("text").alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(pack_ids("ids"), 256).alias("ids_sha256"),
        sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the cluster size."""
    return classify_near_duplicates(_read_texts(spark, data_dir)).drop("text")


def overlap_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    return jaccard_components(_read_texts(spark, data_dir))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
