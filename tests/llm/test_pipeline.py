"""End-to-end tests of the pipeline stages, and invariants that hold for every operator."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from halfstar.llm.bpe import load_bpe
from halfstar.llm.decontamination import flag_contaminated
from halfstar.llm.jaccard_join import jaccard_components
from halfstar.llm.language_id import fit_language_model
from halfstar.llm.lm_scoring import score_documents
from halfstar.llm.near_duplicates import classify_near_duplicates
from halfstar.llm.periodic_runs import collapse_periodic_runs
from halfstar.llm.quality import clean_lines
from halfstar.llm.queries import RANK_FILE, TOKENIZER_FILE, resolve_vocabulary_path
from halfstar.llm.substring_dedup import remove_repeated_passages
from halfstar.llm.suffix_dedup import remove_repeated_bytes
from halfstar.llm.tables import SCHEMAS, stage
from halfstar.llm.token_counts import count_tokens
from halfstar.storage.published import read_published
from tests.compare import assert_same_rows
from tests.llm.made_up import documents, replace_words, make_random_text

pytestmark = pytest.mark.usefixtures("scalable_plans")

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "row rest result doc spans KEPT score digest id node n_tokens n_removed contaminated a.b"
OPERATORS = {
    "repeated_bytes": remove_repeated_bytes,
    "repeated_passages": remove_repeated_passages,
    "near_duplicates": classify_near_duplicates,
    "overlaps": jaccard_components,
    "periodic_runs": collapse_periodic_runs,
    "encoding": lambda docs: corpus_pipeline.encode(docs.sparkSession, docs, ""),
    "quality": clean_lines,
    "language": lambda docs: fit_language_model(docs).identify(docs),
    "leaks": lambda docs: flag_contaminated(
        docs, docs.selectExpr("1L AS item_id", "text")
    ),
    "token_counts": lambda docs: count_tokens(
        docs, resolve_vocabulary_path(TOKENIZER_FILE)
    ),
    "scores": lambda docs: score_documents(docs, lit(False)),
}
ITEM = make_random_text(1, 30)
PASSAGE = make_random_text(2, 100)
ORIGINAL = make_random_text(3, 200)
TEXTS = [
    (1, make_random_text(4, 80)),
    (1, make_random_text(4, 80)),
    (2, None),
    (3, "12345 !!"),
    (4, ORIGINAL),
    (5, replace_words(ORIGINAL, 100)),
    (6, f"before:{PASSAGE}."),
    (7, f"{make_random_text(5, 100)};{PASSAGE}"),
    (8, f"{make_random_text(6, 40)} {replace_words(ITEM, 9)}"),
    (9, make_random_text(3, 60)),
    (None, make_random_text(7, 120_000)),
]
EXPECTED_RETAINED_ROWS = [
    TEXTS[0],
    (4, ORIGINAL),
    TEXTS[6],
    (7, f"{make_random_text(5, 100)};"),
    TEXTS[-1],
]


def corpus(spark, texts: list[tuple]):
    rows = [
        (doc_id, text, "xx" if doc_id != 4 else None, None, text and len(text))
        for doc_id, text in texts
    ]
    return documents(spark, rows, SCHEMAS["documents"])


def add_conflicting_columns(docs):
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS.split())
    )


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark = documents(spark, [(1, ITEM)], SCHEMAS["benchmark"])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_other_columns(spark, data_dir):
    docs = add_conflicting_columns(corpus(spark, TEXTS))
    input_dtypes, dropped_ids = docs.dtypes, {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        previous_docs = docs
        docs = stage(transform(spark, docs, data_dir)).rows
        dropped_df = previous_docs.select("doc_id").exceptAll(docs.select("doc_id"))
        dropped_ids[name] = sorted(row.doc_id for row in dropped_df.collect())
        assert docs.dtypes == input_dtypes
    assert list(dropped_ids.values()) == [[2, 3], [1, 5], [9], [8]]
    assert_same_rows(
        docs, add_conflicting_columns(corpus(spark, EXPECTED_RETAINED_ROWS)).collect()
    )


@pytest.mark.parametrize(
    ("n_words", "n_copies_left"), [(49, 3), (51, 1), (60, 1), (100, 1)]
)
def test_keeps_one_copy_of_long_repeated_passage(
    spark, data_dir, n_words, n_copies_left
):
    passage = " ".join(f"w{n}" for n in range(n_words))
    texts = [
        (n, f"{make_random_text(n, 70)}\n{passage} {make_random_text(10 + n, 70)}")
        for n in (1, 2, 3)
    ]
    trimmed_texts = [
        (n, text.replace(f"{passage} ", "")) for n, text in texts[n_copies_left:]
    ]
    result = corpus_pipeline.cut_repeats(spark, corpus(spark, texts), data_dir)
    assert_same_rows(
        result, corpus(spark, texts[:n_copies_left] + trimmed_texts).collect()
    )


def test_unlabeled_corpus_rejects_only_texts_without_letters(spark, data_dir):
    docs = corpus(spark, TEXTS[1:5]).withColumn("lang", lit(None).cast("string"))
    result = corpus_pipeline.filter_languages(spark, docs, data_dir)
    assert_same_rows(result.select("doc_id"), [(1,), (4,)])


@pytest.mark.parametrize(
    ("texts", "expected"), [(TEXTS, EXPECTED_RETAINED_ROWS), ([], [])]
)
def test_output_token_ids_decode_to_retained_texts(spark, data_dir, texts, expected):
    corpus(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    decoded = load_bpe(resolve_vocabulary_path(RANK_FILE)).decode("ids").cast("string")
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", decoded), expected
    )


def test_interrupted_job_resumes_after_last_completed_stage(
    spark, data_dir, output_dir, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    corpus(spark, TEXTS).write.parquet(f"{data_dir}/documents.parquet")
    real_stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in real_stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", real_stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_pipeline(spark, data_dir, output_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + real_stages[2:])
    report = corpus_pipeline.run_pipeline(spark, data_dir, output_dir).collect()
    assert [(row.n_in, row.n_out) for row in report] == [
        (11, 9),
        (9, 7),
        (7, 6),
        (6, 5),
        (5, 5),
    ]
    decontaminated_df = read_published(spark, f"{output_dir}/decontamination")
    assert_same_rows(decontaminated_df.select("doc_id", "text"), EXPECTED_RETAINED_ROWS)

    corpus(spark, TEXTS[:1]).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_pipeline(spark, data_dir, output_dir)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](corpus(spark, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_columns_are_replaced_or_preserved(spark, name):
    result = OPERATORS[name](add_conflicting_columns(corpus(spark, TEXTS)))
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    passthrough_cols = [
        c
        for c, dtype in result.dtypes
        if c in CONFLICTING_COLUMNS.split() and dtype == "string"
    ]
    assert [[row[c] for c in passthrough_cols] for row in result.collect()] == [
        passthrough_cols
    ] * len(TEXTS)
