"""Count tokens per document without encoding the full documents.

BPE never merges across pre-tokens, so a text's token count is the sum of its pre-tokens' token
counts. Each distinct pre-token in the corpus is therefore encoded only once, and no per-document
list of token ids is built.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer, pre_tokenizers

from halfstar.llm.batches import to_utf8_bytes
from halfstar.llm.characters import characters
from halfstar.llm.tables import stage
from halfstar.llm.terms import FREQUENT_TERMS_MAX_BYTES, count_terms, sum_over_terms


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    max_lookup_bytes: int = FREQUENT_TERMS_MAX_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, even for null or duplicate ids.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the JSON format of the tokenizers library,
    and is only needed on the driver. No special tokens, padding or truncation are applied. A
    special token that appears literally in a text counts as one token. Null or empty text has zero
    tokens, and long text is processed in full. Other columns are dropped, and empty input returns
    no rows.
    """
    tokenizer = _load_byte_level_tokenizer(tokenizer_file)
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    pre_tokenize = partial(characters().pre_tokens, whole=special_tokens)

    @arrow_udf("bigint")
    def count_bpe_tokens(pre_tokens: pa.Array) -> pa.Array:
        strings = pre_tokens.cast(pa.large_string()).to_pylist()
        counts = [
            len(tokenizer.encode(string, add_special_tokens=False))
            for string in strings
        ]
        return pa.array(counts, pa.int64())

    vocabulary = stage(
        count_terms(docs, pre_tokenize).withColumn("n_tokens", count_bpe_tokens("term"))
    )
    passthrough_cols = "doc_id", octet_length(to_utf8_bytes()).cast("long").alias(
        "n_bytes"
    )
    counts = sum_over_terms(
        docs, pre_tokenize, vocabulary, ["n_tokens"], passthrough_cols, max_lookup_bytes
    )
    return counts.drop("n_terms")


def _load_byte_level_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
