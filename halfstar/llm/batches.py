"""Apply vectorized functions to DataFrame texts in size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from halfstar.llm import arrays
from halfstar.llm.texts import Texts

SLICE_BYTES = 1 << 20
# Larger slices amortize work that runs once per distinct token in a slice.
WIDE_SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 15
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    return coalesce(make_valid_utf8(text), lit("")).cast("binary")


def build_list_array(
    offsets: np.ndarray, items: np.ndarray | pa.Array | Mapping
) -> pa.Array:
    """Build an Arrow list array from offsets and flat items. A column mapping gives struct items."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), _to_arrow_array(items)
    )


def make_text_udf(
    func: Callable, return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap ``func(texts, *extra_arrow_arrays)`` in an Arrow UDF.

    ``func`` returns one value per text: an array, or a mapping of arrays for a struct.
    """
    _set_default_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(
                Texts.of(columns[0][row_slice]),
                *(column[row_slice] for column in columns[1:]),
            )
            for row_slice in _plan_slices(columns, slice_bytes)
        )
        return pa.concat_arrays(
            [_to_arrow_array(result).cast(arrow_type) for result in results]
        )

    # Mark as nondeterministic so that filter pushdown doesn't evaluate the UDF a second time.
    udf = arrow_udf(process_batch, spark_type).asNondeterministic()
    return lambda text, *extra_cols: udf(to_utf8_bytes(text), *extra_cols)


def map_texts(
    docs: DataFrame,
    func: Callable,
    schema: str,
    *extra_cols: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func(texts, *extra_cols)`` to each slice. It returns columns with any number of rows."""
    _set_default_batch_size(docs.sparkSession)
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in iter_text_slices(batches, slice_bytes):
            yield pa.RecordBatch.from_struct_array(
                _to_arrow_array(func(*columns)).cast(row_type)
            )

    return docs.select(to_utf8_bytes().alias("text"), *extra_cols).mapInArrow(
        process_partition, schema
    )


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[tuple]:
    """Yield batch columns in slices of about ``n_bytes``, wrapping the first column in ``Texts``."""
    for batch in batches:
        for row_slice in _plan_slices(batch.columns, n_bytes):
            text, *extra_cols = batch[row_slice].columns
            yield Texts.of(text), *extra_cols


def map_groups(df: DataFrame, key: str, func: Callable, schema: str) -> DataFrame:
    """Apply ``func(table)`` to each group and return its columns. Groups must fit in memory."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_struct_array(_to_arrow_array(func(group)).cast(row_type))

    return df.groupBy(key).applyInArrow(process_group, schema)


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable,
    schema: str,
) -> DataFrame:
    """Stream each group's sorted rows to ``func`` as dicts, adding ``keys`` to each dict it yields.

    Rows are read one batch at a time, so small groups incur no per-group batch overhead.
    """
    _set_default_batch_size(df.sparkSession)
    output_schema = StructType(
        [*df.select(*keys).schema.toNullable(), *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, bytes_read = [], 0

        def iter_records() -> Iterator[dict]:
            nonlocal bytes_read
            for batch in batches:
                yield from batch.to_pylist()
                bytes_read += batch.nbytes

        for key, group in groupby(
            iter_records(), lambda record: {name: record[name] for name in keys}
        ):
            results.extend(key | result for result in func(group))
            if bytes_read >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, bytes_read = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, output_schema)
    )


def gather(batches: Iterator[pa.RecordBatch], n_bytes: int) -> Iterator[pa.Table]:
    """Coalesce consecutive batches into tables of about ``n_bytes``."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= n_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``WIDE_SLICE_BYTES`` unless the session already sets a limit.

    Spark's default is 64 MB, and several copies of a batch are held between the JVM and the worker.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, WIDE_SLICE_BYTES)


def _plan_slices(columns: tuple[pa.Array, ...], slice_bytes: int) -> list[slice]:
    binary_columns = (
        column for column in columns if column.type in (pa.binary(), pa.large_binary())
    )
    row_sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64)
        for column in binary_columns
    )
    row_offsets = arrays.sizes_to_offsets(
        np.maximum(row_sizes, slice_bytes // SLICE_ROWS)
    )[:-1]
    starts, counts = arrays.find_equal_runs(row_offsets // slice_bytes)
    return [slice(start, start + count) for start, count in zip(starts, counts)] or [
        slice(0, 0)
    ]


def _to_arrow_array(
    values: np.ndarray | pa.Array | pa.ChunkedArray | list | Mapping,
) -> pa.Array:
    if isinstance(values, Mapping):
        return pa.StructArray.from_arrays(
            list(map(_to_arrow_array, values.values())), list(values)
        )
    if isinstance(values, pa.ChunkedArray):
        return values.combine_chunks()
    return values if isinstance(values, pa.Array) else pa.array(values)
