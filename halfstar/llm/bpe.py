"""Rank-based byte-level BPE tokenization backed by SentencePiece.

SentencePiece operates on characters and always merges the adjacent pair with the highest score.
Mapping each byte to a character and using the negated rank as the score makes this equivalent to
merging by rank, so the model is built directly from the vocabulary without training.
"""

import base64
import codecs
import struct
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from halfstar.llm import arrays
from halfstar.llm.batches import WIDE_SLICE_BYTES, build_list_array, make_text_udf
from halfstar.llm.characters import CharacterClasses, characters
from halfstar.llm.texts import Texts

# Byte-to-character mapping. None of these characters has a special meaning in SentencePiece.
BYTE_CHARACTERS = "".join(chr(0x100 + byte) for byte in range(256))
# Out of vocabulary, so it encodes as the unknown token and prevents merges across pre-tokens.
SEPARATOR = "|"
PRE_TOKENS_PER_CALL = 32
TEXTS_PER_DECODE = 256

# Field numbers and enum values of SentencePiece's ModelProto message.
MODEL_PIECES = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT = 1
PIECE_SCORE = 2
PIECE_TYPE = 3
TYPE_UNKNOWN = 2
TRAINER_MODEL_TYPE, MODEL_TYPE_BPE = 3, 2
NORMALIZER_NAME = 1
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5


class ByteBpe:
    """Byte-level BPE tokenizer for columns. A token's ID is its rank (its index in ``tokens``)."""

    def __init__(self, tokens: Sequence[bytes], char_classes: CharacterClasses):
        if not {bytes([byte]) for byte in range(256)} <= set(tokens):
            raise ValueError("a byte-level vocabulary must have a token for each byte")
        self._characters = char_classes
        self._engine = SentencePieceProcessor(
            model_proto=build_sentencepiece_model(tokens)
        )
        char_to_byte = str.maketrans(
            BYTE_CHARACTERS, bytes(range(256)).decode("latin-1")
        )
        pieces = self._engine.id_to_piece(list(range(len(tokens))))
        token_bytes = [
            piece.translate(char_to_byte).encode("latin-1") for piece in pieces
        ]
        self._tokens = pa.array(token_bytes, pa.large_binary())

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as token IDs, without truncation or special-token handling.

        Null or empty text produces no IDs. Each text is encoded independently of other rows and
        columns, so duplicate texts get identical IDs.
        """
        return make_text_udf(self.encode_texts, "array<int>", WIDE_SLICE_BYTES)(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to bytes. Nulls produce no bytes; an unknown ID raises an error."""

        @arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            starts = range(0, len(id_lists) + 1, TEXTS_PER_DECODE)
            chunks = (
                self.decode_lists(id_lists.slice(start, TEXTS_PER_DECODE))
                for start in starts
            )
            return pa.concat_arrays([chunk.cast(pa.binary()) for chunk in chunks])

        return decode_ids(ids)

    def encode_texts(self, texts: Texts) -> pa.Array:
        """Return a list of token IDs per text, encoding each distinct pre-token only once."""
        pre_tokens = self._characters.pre_tokens(texts)
        inverse, distinct = pre_tokens.distinct()

        # A pre-token found in the vocabulary maps directly to its ID, even if no merges produce it.
        vocab_ids = pc.index_in(distinct, self._tokens).fill_null(-1).to_numpy()
        oov_indices = np.flatnonzero(vocab_ids < 0)
        merged_ids = self._merge(distinct.take(oov_indices).to_pylist())
        separator_indices = np.flatnonzero(merged_ids == len(self._tokens))

        sizes = np.ones(len(distinct), np.int64)
        starts = np.arange(len(distinct))
        sizes[oov_indices] = np.diff(separator_indices, prepend=-1) - 1
        starts[oov_indices] = len(vocab_ids) + separator_indices - sizes[oov_indices]
        sizes = sizes[inverse]
        ids = np.concatenate([vocab_ids, merged_ids])[
            arrays.concat_ranges(starts[inverse], sizes)
        ]
        return build_list_array(arrays.sizes_to_offsets(sizes)[pre_tokens.offsets], ids)

    def decode_lists(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        pieces = Texts.of(self._tokens.take(ids.flatten()))
        offsets = arrays.sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return Texts(pieces.data, pieces.offsets[offsets]).to_arrow()

    def _merge(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Apply BPE merges and return flattened IDs, with the unknown ID after each pre-token."""
        mapped = [
            codecs.charmap_decode(raw, None, BYTE_CHARACTERS)[0] for raw in pre_tokens
        ]
        encoded_batches = (
            self._engine.encode(
                SEPARATOR.join(mapped[i : i + PRE_TOKENS_PER_CALL]) + SEPARATOR
            )
            for i in range(0, len(mapped), PRE_TOKENS_PER_CALL)
        )
        return np.fromiter(chain.from_iterable(encoded_batches), np.int32)


def load_bpe(rank_file: str) -> ByteBpe:
    """Load a tokenizer from a file with one base64-encoded token and its rank per line.

    The file is read on the driver, so executors do not need a copy.
    """
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    by_rank = {
        int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
    }
    if by_rank.keys() != set(range(len(by_rank))):
        raise ValueError(f"the ranks in {rank_file} don't count up from 0")
    return ByteBpe([by_rank[rank] for rank in range(len(by_rank))], characters())


def pack_ids(ids: Column | str) -> Column:
    """Pack token IDs as little-endian uint32 values, the format used by training shards."""

    @arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        data = id_lists.flatten().to_numpy().astype("<u4").view(np.uint8)
        offsets = 4 * arrays.sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return Texts(data, offsets).to_arrow().cast(pa.binary())

    return pack(ids)


def build_sentencepiece_model(tokens: Sequence[bytes]) -> bytes:
    """Serialize a BPE model with the tokens in rank order, then ``<unk>``, and no normalization."""
    pieces = [
        _encode_protobuf_field(
            PIECE_TEXT, codecs.charmap_decode(token, None, BYTE_CHARACTERS)[0].encode()
        )
        + _encode_protobuf_field(PIECE_SCORE, float(-rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_protobuf_field(PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(PIECE_TYPE, TYPE_UNKNOWN)
    )
    disabled_flags = (ADD_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACES, ESCAPE_WHITESPACES)
    normalizer = _encode_protobuf_field(NORMALIZER_NAME, b"identity") + b"".join(
        _encode_protobuf_field(flag, 0) for flag in disabled_flags
    )
    return (
        b"".join(_encode_protobuf_field(MODEL_PIECES, piece) for piece in pieces)
        + _encode_protobuf_field(
            MODEL_TRAINER, _encode_protobuf_field(TRAINER_MODEL_TYPE, MODEL_TYPE_BPE)
        )
        + _encode_protobuf_field(MODEL_NORMALIZER, normalizer)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
