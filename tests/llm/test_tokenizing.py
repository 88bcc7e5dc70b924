"""Test token counts and BPE ids against the reference tokenizer libraries."""

import base64
import hashlib
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size, when
from tokenizers import Tokenizer

from halfstar.llm import queries
from halfstar.llm.bpe import ByteBpe, load_bpe
from halfstar.llm.characters import PRE_TOKEN_PATTERN, characters
from halfstar.llm.queries import RANK_FILE, TOKENIZER_FILE, resolve_vocabulary_path
from halfstar.llm.texts import Texts
from halfstar.llm.token_counts import count_tokens
from tests.compare import assert_same_rows
from tests.llm.made_up import documents, make_edge_case_documents, read_stored_rows

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_vocabulary_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def expected_token_counts(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(TOKENIZER_FILE))
    texts = [text or "" for _, text in rows]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, encoded)
    ]


@pytest.fixture(scope="module", params=[RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def codecs(request):
    return load_bpe(resolve_vocabulary_path(request.param)), build_tiktoken_encoding(
        request.param
    )


@pytest.mark.parametrize("frequent_bytes", [0, 20_000, 1 << 24])
def test_token_counts_are_independent_of_broadcast_vocabulary_size(
    spark, frequent_bytes
):
    rows = make_edge_case_documents()
    counts = count_tokens(
        documents(spark, rows), resolve_vocabulary_path(TOKENIZER_FILE), frequent_bytes
    )
    assert_same_rows(counts, expected_token_counts(rows))


def test_token_counts_match_reference_on_sample_corpus(spark, sample_dir):
    expected = expected_token_counts(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.token_counts(spark, sample_dir), [(*r, r[2] > 1024) for r in expected]
    )


def test_rejects_tokenizer_with_normalizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), resolve_vocabulary_path("word_bpe_49k.json"))


@given(texts=st.lists(st.text() | st.text("aab |▁Ā<unk>'s\n"), max_size=4))
@settings(max_examples=150, deadline=None)
def test_encoding_matches_tiktoken_and_round_trips(codecs, texts):
    bpe, reference = codecs
    ids = bpe.encode_texts(Texts.of(texts))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert bpe.decode_lists(ids).to_pylist() == [text.encode() for text in texts]


def test_pre_token_in_vocabulary_skips_merges():
    bpe = ByteBpe([*SINGLE_BYTES, b"aa", b"xyz"], characters())
    ids = bpe.encode_texts(Texts.of(["xyz", "xyzz", "aaa"])).to_pylist()
    assert ids == [[257], list(b"xyzz"), [256, ord("a")]]


def test_rejects_vocabulary_with_missing_byte():
    with pytest.raises(ValueError, match="each byte"):
        ByteBpe(SINGLE_BYTES[1:], characters())


def test_bpe_round_trip_on_edge_cases(spark):
    rows = make_edge_case_documents()
    bpe = load_bpe(resolve_vocabulary_path(RANK_FILE))
    reference = build_tiktoken_encoding(RANK_FILE)
    encoded = documents(spark, rows).select("doc_id", bpe.encode("text").alias("ids"))
    expected = [
        (n, reference.encode_ordinary(text or ""), (text or "").encode())
        for n, text in rows
    ]
    ids_or_null = when(size("ids") > 0, col("ids"))
    assert_same_rows(encoded.withColumn("decoded", bpe.decode(ids_or_null)), expected)


def test_bpe_round_trip_on_sample_corpus(spark, sample_dir):
    reference = build_tiktoken_encoding(RANK_FILE)
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        ids = reference.encode_ordinary(text)
        contents = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)
