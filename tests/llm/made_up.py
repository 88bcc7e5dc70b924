"""Synthetic texts and document tables for tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from halfstar.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random words from a vocabulary large enough that no two seeds share a passage."""
    rng = random.Random(seed)
    alphabet = "abcdeéghiklmnoprstuß"
    words = (rng.choices(alphabet, k=rng.randint(2, 9)) for _ in range(n_words))
    return " ".join(map("".join, words))


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at the given positions replaced."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}"
    return " ".join(words)


def make_templated_text(n_words: int, n_changes: int, seed: int) -> str:
    """Return a fixed template with ``n_changes`` random words replaced by seed-specific ones."""
    words = make_random_text(n_words, n_words).split(" ")
    for position in random.Random(seed).sample(range(n_words), n_changes):
        words[position] = f"own{seed}-{position}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls, empty and long texts, unusual characters, duplicate rows and IDs."""
    duplicate_text = make_random_text(1, 120)
    shared_passage = make_random_text(2, 90)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "x"),
        (5, "It's <|endoftext|> they'll  say so,\n\n 12٣ 𝒳 😀 日本語\x00 é  "),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, f"{make_random_text(3, 30)} {shared_passage}"),
        (7, f"{shared_passage} {make_random_text(4, 30)}"),
        (None, f"{make_random_text(5, 9)}\n{shared_passage}"),
        (None, None),
        (-(2**63), f"{make_random_text(6, 20)} {duplicate_text}"),
        (2**63 - 1, f"{shared_passage}\t{duplicate_text}"),
        (8, "w" * 5000),
        (9, make_random_text(7, 180_000)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(3)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))
