"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Every stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, regardless of name. Texts are never
truncated, and an empty input produces an empty output.

Usage: ``spark-submit corpus_pipeline.py TABLES --output FOLDER``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from halfstar.llm.bpe import load_bpe
from halfstar.llm.decontamination import flag_contaminated
from halfstar.llm.language_id import (
    UNDETERMINED_LANGUAGE,
    fit_language_model,
    has_letter,
    filter_identified,
)
from halfstar.llm.near_duplicates import drop_near_duplicates
from halfstar.llm.queries import RANK_FILE, resolve_vocabulary_path
from halfstar.llm.repeat_rules import PassageRepeatRule, ByteRepeatRule
from halfstar.llm.suffix_dedup import remove_repeats
from halfstar.llm.tables import read_corpus_table, stage
from halfstar.llm.texts import WORD_PATTERN
from halfstar.session import create_cli_session, create_small_dataframe
from halfstar.sources.tables import get_table_fingerprint
from halfstar.storage.progress import run_stages
from halfstar.storage.published import publish, read_published
from halfstar.storage.scratch import discard, scratch_scope

INPUT_TABLES = ("documents", "benchmark")
REPORT_TABLE = "report"


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or no dominant language.

    The language model is trained on the ``lang`` column. If no row is labeled, every document
    containing a letter is kept. Null and empty texts are dropped, duplicate rows are treated
    identically, and other columns pass through unchanged.
    """
    model = fit_language_model(docs)
    if model.languages == (UNDETERMINED_LANGUAGE,):
        return docs.filter(has_letter(col("text")))
    return _restore_columns(
        filter_identified(model.identify(_pack_passthrough_columns(docs))), docs.columns
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows count as duplicates, as do all null and blank texts. Null ids sort last. Other
    columns pass through unchanged.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings that also occur in a document with a smaller id, and drop emptied documents.

    A match is any 50-word passage or, for scripts without spaces, any 400-byte string. The first
    occurrence is kept. Null texts, short texts and rows with a null id are unchanged. Rows with
    the same id don't affect each other. ``n_chars``, if present, is updated for modified texts.
    """
    rules = [PassageRepeatRule(keep_first=True), ByteRepeatRule(keep_first=True)]
    deduped_df = remove_repeats(
        _pack_passthrough_columns(docs), rules, whole_characters=True
    )
    is_unchanged = col("n_removed") == 0
    remaining_text = col("kept").cast("string")
    updates = {"text": when(is_unchanged, col("text")).otherwise(remaining_text)}
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("rest.n_chars")).otherwise(
            length(remaining_text)
        )
        updates["rest"] = col("rest").withField("n_chars", n_chars)
    return _restore_columns(
        deduped_df.filter(
            is_unchanged | remaining_text.rlike(WORD_PATTERN)
        ).withColumns(updates),
        docs.columns,
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept, duplicate rows are treated identically, and other columns pass
    through unchanged.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = flag_contaminated(_pack_passthrough_columns(docs), benchmark_df)
    return _restore_columns(flagged_df.filter("NOT contaminated"), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with BPE and return ``doc_id``, token ``ids`` and ``n_tokens``.

    Null and empty texts produce no tokens. Duplicate rows are kept, and other columns are dropped.
    """
    token_ids = load_bpe(resolve_vocabulary_path(RANK_FILE)).encode("text").alias("ids")
    return docs.select("doc_id", token_ids).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", drop_copies),
    ("suffix_dedup", cut_repeats),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    staged = None
    for _, transform in STAGES:
        previous = staged
        staged = stage(transform(spark, docs, sf_dir))
        docs = staged.rows
        if previous is not None:
            discard(previous)
    return docs


def run_pipeline(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Publish each stage's output under its name, then a report of input and output row counts.

    A rerun on the same input files resumes after the last completed stage.
    """
    stage_names = [name for name, _ in STAGES]

    def read_documents_after(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_corpus_table(spark, data_dir, "documents")
        return read_published(spark, f"{output_dir}/{stage_names[n_stages - 1]}")

    @scratch_scope()
    def run_stage(index: int) -> None:
        name, transform = STAGES[index]
        publish(
            transform(spark, read_documents_after(index), data_dir),
            f"{output_dir}/{name}",
        )

    jobs = {name: partial(run_stage, index) for index, name in enumerate(stage_names)}
    fingerprints = [
        get_table_fingerprint(spark, data_dir, table) for table in INPUT_TABLES
    ]
    run_stages(spark, jobs, output_dir, (fingerprints, stage_names))

    counts = [
        read_documents_after(n_stages).count()
        for n_stages in range(len(stage_names) + 1)
    ]
    schema = "step int, stage string, n_in bigint, n_out bigint"
    report_df = create_small_dataframe(
        spark, zip(range(1, len(counts)), stage_names, counts, counts[1:]), schema
    )
    return publish(report_df, f"{output_dir}/{REPORT_TABLE}").orderBy("step")


def main() -> None:
    """Run or resume the pipeline from the command line, and show its report."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    options = parser.parse_args()
    run_pipeline(create_cli_session(), options.data_dir, options.output).show()


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, nesting non-text columns in ``rest`` to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))


def _restore_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(
        *(c if c == "text" else col("rest")[c].alias(c) for c in columns)
    )


if __name__ == "__main__":
    main()
