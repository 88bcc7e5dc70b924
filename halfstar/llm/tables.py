"""Corpus table schemas and DataFrame helpers shared across operators."""

import io
from contextlib import AbstractContextManager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, crc32, lit, md5, struct, unhex

from halfstar.llm.batches import to_utf8_bytes
from halfstar.operators.bloom import BloomFilter
from halfstar.session import setting
from halfstar.storage.files import read_bytes, write_bytes
from halfstar.storage.scratch import materialize
from halfstar.storage.sized import Sized

ARRAYS_FILE = "arrays.npz"
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which shuffle files are deleted after each action, not at a later GC."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def stage(rows: DataFrame, **totals: Column) -> Sized:
    """Materialize a DataFrame to shared scratch storage and clean up its shuffle files."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows, **totals)


def write_arrays(
    spark: SparkSession, model_dir: str, **named_arrays: np.ndarray
) -> None:
    """Save a model's bounded-size NumPy arrays to its directory."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **named_arrays)
    write_bytes(spark, f"{model_dir}/{ARRAYS_FILE}", buffer.getvalue())


def read_arrays(spark: SparkSession, model_dir: str) -> dict[str, np.ndarray]:
    """Load the arrays saved by ``write_arrays``."""
    return dict(np.load(io.BytesIO(read_bytes(spark, f"{model_dir}/{ARRAYS_FILE}"))))


def text_key() -> Column:
    """Return the 16-byte MD5 hash of ``text``."""
    return unhex(md5(to_utf8_bytes()))


def document_key() -> Column:
    """Return a 16-byte MD5 key that identifies a document by both ``doc_id`` and ``text``."""
    doc_id = concat_ws("", col("doc_id").cast("string"), lit(":")).cast("binary")
    return unhex(md5(concat(doc_id, to_utf8_bytes())))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % n_folds`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def join_document_results(docs: DataFrame, results: Sized) -> DataFrame:
    """Left-join documents, packed as ``row``, to ``results`` on the ``document_key`` in ``doc``.

    Unmatched documents get nulls, and a Bloom filter keeps almost all of them out of the shuffle.
    """
    keyed_docs = docs.select(pack_row(), document_key().alias("doc"))
    bloom_filter = BloomFilter.of(results.rows.select("doc"), results.n_rows)
    # Force a sort-merge join: Spark estimates broadcast size from file size, which greatly
    # understates the in-memory size of nested lists.
    joined = bloom_filter.possible(keyed_docs, "doc").join(
        results.rows.hint("merge"), "doc", "left"
    )
    return joined.unionByName(
        bloom_filter.ruled_out(keyed_docs, "doc"), allowMissingColumns=True
    )


def unpack_row_with_fields(packed_df: DataFrame, result: Column) -> DataFrame:
    """Unpack the ``pack_row`` struct and append ``result``'s fields, replacing same-named columns."""
    structs_df = packed_df.select("row", result.alias("result"))
    row_fields, result_fields = (field.dataType.names for field in structs_df.schema)
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in row_fields
        if name.lower() not in result_fields
    )
    return structs_df.select(*passthrough_cols, "result.*")
