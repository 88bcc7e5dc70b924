"""End-to-end tests of each CLI command, from synthetic input files to published output."""

import pytest

from halfstar.llm import cli
from halfstar.llm.queries import RANK_FILE, TOKENIZER_FILE, resolve_vocabulary_path
from halfstar.llm.tables import SCHEMAS
from halfstar.storage.published import read_published
from tests.llm.made_up import DOCUMENTS_SCHEMA, documents, make_random_text

PASSAGE = f"{make_random_text(1, 100)}."
ROWS = [(1, PASSAGE, "xx"), (2, PASSAGE, "xx"), (3, "Home\nHello world.", None)]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> dict[str, str]:
    folder = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS, f"{DOCUMENTS_SCHEMA}, lang string").write.parquet(
        f"{folder}/docs"
    )
    documents(
        spark, [(1, make_random_text(1, 20))], SCHEMAS["benchmark"]
    ).write.parquet(f"{folder}/items")
    vocabulary_paths = {
        name: resolve_vocabulary_path(name) for name in (RANK_FILE, TOKENIZER_FILE)
    }
    return {"docs": f"{folder}/docs", "items": f"{folder}/items"} | vocabulary_paths


@pytest.fixture
def column_after(spark, inputs, output_dir):
    def run_and_collect(command: str, column: str) -> list:
        cli.main(
            [*(inputs.get(arg, arg) for arg in command.split()), "--output", output_dir]
        )
        result_df = read_published(spark, output_dir).orderBy("doc_id")
        return [row[column] for row in result_df.collect()]

    return run_and_collect


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("languages docs docs", "lang_pred", ["xx"] * 3),
        ("clean docs", "text", [PASSAGE, PASSAGE, "Hello world."]),
        ("near-duplicates docs --drop", "doc_id", [1, 3]),
        ("repeated-bytes docs", "text", ["", "", ROWS[2][1]]),
        ("repeated-passages docs", "n_removed", [0, 100, 0]),
        ("overlaps docs --min-percent 80", "component_id", [1, 1, 3]),
        ("overlaps docs --count-links", "n_links", [1, 1, 0]),
        ("loops docs", "n_dropped", [0, 0, 0]),
        ("leaks docs items", "contaminated", [True, True, False]),
        ("score docs items", "train_tokens", [21] * 3),
    ],
)
def test_command_publishes_operator_result(column_after, command, column, expected):
    assert column_after(command, column) == expected


def test_languages_reuses_saved_classifier(column_after, inputs, tmp_path):
    cli.main(["fit-languages", inputs["docs"], "--output", f"{tmp_path}/model"])
    assert column_after(f"languages docs {tmp_path}/model", "lang_pred") == ["xx"] * 3


def test_token_counts_match_encoded_lengths(column_after):
    encoded_lengths = list(map(len, column_after(f"encode docs {RANK_FILE}", "ids")))
    assert (
        column_after(f"count-tokens docs {TOKENIZER_FILE}", "n_tokens")
        == encoded_lengths
    )


def test_repair_adds_missing_assistant_turn(spark, tmp_path, output_dir):
    turns_df = documents(spark, [(5, 3, "user", "Anyone?")], SCHEMAS["conversations"])
    turns_df.write.parquet(f"{tmp_path}/turns")
    cli.main(["repair", f"{tmp_path}/turns", "--output", output_dir])
    repaired_rows = read_published(spark, output_dir).orderBy("turn").collect()
    assert repaired_rows == [(5, 0, "user", "Anyone?"), (5, 1, "assistant", "")]


def test_resolves_revisit_across_warc_files(spark, tmp_path, output_dir):
    (crawl_dir := tmp_path / "crawl").mkdir()
    for day, record_type, status, body in (
        (1, "response", 200, "body"),
        (2, "revisit", 304, ""),
    ):
        http_response = f"HTTP/1.1 {status}\r\nETag: 1\r\n\r\n{body}"
        record = (
            f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Target-URI: http://example.org/\r\n"
            f"WARC-Date: 2024-01-0{day}T00:00:00Z\r\nContent-Length: {len(http_response)}\r\n\r\n{http_response}"
        )
        (crawl_dir / f"{day}.warc").write_bytes(record.encode())
    cli.main(["revisits", str(crawl_dir), "--output", output_dir])
    (row,) = read_published(spark, output_dir).collect()
    assert (row.outcome, row.payload) == ("resolved", b"body")
