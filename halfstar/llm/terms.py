"""Count term frequencies in a corpus and sum per-term values by document.

The vocabulary grows with the corpus, so it can't be broadcast. A plain join would shuffle one row
per document and term, and be skewed by hot keys such as "the". The join is therefore split in two:
the most frequent terms, up to a fixed byte budget, are shipped to every task for a map-side lookup,
and only the remaining rare terms are shuffled.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from halfstar.llm import arrays
from halfstar.llm.batches import (
    WIDE_SLICE_BYTES,
    build_list_array,
    map_texts,
    make_text_udf,
)
from halfstar.llm.tables import stage
from halfstar.llm.texts import Texts, Tokens
from halfstar.storage.sized import BYTES_PER_VALUE, Sized

FREQUENT_TERMS_MAX_BYTES = 16 << 20
LEVELS_PER_DOUBLING = 4

Splitter = Callable[[Texts], Tokens]


def count_terms(docs: DataFrame, tokenize: Splitter) -> DataFrame:
    """Return each distinct ``term`` in the corpus, as binary, with its occurrence count ``n``."""

    def count_batch(texts: Texts) -> dict:
        term_ids, terms = tokenize(texts).distinct()
        return {"term": terms, "n": np.bincount(term_ids, minlength=len(terms))}

    partial_counts = map_texts(
        docs, count_batch, "term binary, n bigint", slice_bytes=WIDE_SLICE_BYTES
    )
    return partial_counts.groupBy("term").agg(F.sum("n").alias("n"))


def sum_over_terms(
    docs: DataFrame,
    tokenize: Splitter,
    vocabulary: Sized,
    value_cols: Sequence[str],
    passthrough_cols: Sequence[Column | str],
    max_lookup_bytes: int = FREQUENT_TERMS_MAX_BYTES,
) -> DataFrame:
    """Sum each of ``value_cols`` over the terms of each document.

    Returns ``passthrough_cols``, ``n_terms`` and the sums. ``vocabulary`` must have the columns of
    ``count_terms`` plus ``value_cols``. Out-of-vocabulary terms contribute nothing to the sums.
    """
    min_count = _frequent_term_threshold(
        vocabulary.rows, len(value_cols), max_lookup_bytes
    )
    frequent_terms = vocabulary.rows.filter(col("n") >= min_count).select(
        "term", *value_cols
    )
    rare_terms = vocabulary.rows.filter(col("n") < min_count).select(
        "term", *value_cols
    )
    lookup = frequent_terms.toArrow().combine_chunks()

    value_schema = "".join(
        f"{name} {dtype}, " for name, dtype in frequent_terms.dtypes[1:]
    )
    aggregate_udf = make_text_udf(
        lambda texts: _aggregate_terms(tokenize(texts), lookup),
        f"n_terms bigint, {value_schema}rest array<struct<term: binary, times: int>>",
        WIDE_SLICE_BYTES,
    )
    partial_sums = docs.select(*passthrough_cols, aggregate_udf("text").alias("tally"))
    passthrough_names = partial_sums.columns[:-1]
    # Row ids are materialized before use, so a task retry can't change them.
    row_id = monotonically_increasing_id().alias("row_number")
    partial_sums = stage(
        partial_sums.select(*passthrough_names, "tally.*", row_id)
    ).rows

    rare_sums = (
        partial_sums.select("row_number", inline("rest"))
        .join(rare_terms, "term")
        .groupBy("row_number")
        .agg(
            struct(*(F.sum(col("times") * col(c)).alias(c) for c in value_cols)).alias(
                "rare"
            )
        )
    )
    totals = ((col(c) + coalesce(col("rare")[c], lit(0))).alias(c) for c in value_cols)
    return partial_sums.join(rare_sums, "row_number", "left").select(
        *passthrough_names, "n_terms", *totals
    )


def _frequent_term_threshold(
    vocabulary: DataFrame, n_value_cols: int, budget_bytes: int
) -> int:
    """Return a count threshold such that all terms at or above it fit in ``budget_bytes``."""
    entry_bytes = octet_length("term") + BYTES_PER_VALUE * (1 + n_value_cols)
    histogram = vocabulary.groupBy(floor(log2("n") * LEVELS_PER_DOUBLING)).agg(
        F.max("n").alias("most"), F.sum(entry_bytes).alias("n_bytes")
    )
    for bucket in sorted(histogram.collect(), key=lambda bucket: -bucket.most):
        budget_bytes -= bucket.n_bytes
        if budget_bytes < 0:
            return bucket.most + 1
    return 0


def _aggregate_terms(tokens: Tokens, lookup: pa.Table) -> dict:
    term_ids, terms = tokens.distinct()
    # Use the lookup table as the probe side to avoid rebuilding its hash table for every slice.
    positions = (
        pc.index_in(lookup["term"].cast(terms.type), terms).fill_null(-1).to_numpy()
    )
    matched = np.flatnonzero(positions >= 0)

    result = {"n_terms": tokens.counts}
    for name in lookup.column_names[1:]:
        column = lookup[name].to_numpy()
        term_values = np.zeros(len(terms), column.dtype)
        term_values[positions[matched]] = column[matched]
        result[name] = arrays.sums(term_values[term_ids], tokens.offsets)

    is_rare = np.ones(len(terms), bool)
    is_rare[positions[matched]] = False
    rare_idx = np.flatnonzero(is_rare[term_ids])
    text_idx = np.searchsorted(tokens.offsets, rare_idx, "right") - 1
    pairs, counts = np.unique(text_idx << 32 | term_ids[rare_idx], return_counts=True)
    offsets = np.searchsorted(pairs >> 32, np.arange(len(tokens.offsets)))
    result["rest"] = build_list_array(
        offsets, {"term": terms.take(pairs & 0xFFFFFFFF), "times": counts}
    )
    return result
