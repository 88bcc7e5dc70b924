"""File-based streaming sources and event deduplication."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from halfstar.session import get_total_cores
from halfstar.sources.delimited import scan_lines
from halfstar.sources.schemas import TABLE_SCHEMAS

BATCH_BYTES_PER_CORE = 128 << 20


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream the Parquet files of an input table as they arrive."""
    # The file source treats a plain path as a directory; a glob can also match a single file.
    return (
        _create_stream_reader(spark)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(f"{data_dir}/{{{table_name}.parquet}}")
    )


def read_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of text files as they arrive in ``folder``."""
    return scan_lines(_create_stream_reader(spark), folder)


def deduplicate_events(feed: DataFrame, *columns: str) -> DataFrame:
    """Select ``event_id`` and ``columns``, and deduplicate by ``event_id``.

    Events may arrive arbitrarily late, so there is no watermark and state retains every event ID.
    """
    return deduplicate_within_batches(feed.select("event_id", *columns)).dropDuplicates(
        ["event_id"]
    )


def deduplicate_within_batches(events: DataFrame) -> DataFrame:
    """Drop duplicate events within each Arrow batch, without state or a shuffle.

    Streaming deduplication has no map-side step, so every copy of a heavily duplicated event would
    otherwise be shuffled to a single task.
    """
    return events.mapInArrow(_deduplicate_arrow_batches, events.schema)


def _deduplicate_arrow_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["event_id"].to_numpy(), return_index=True)[1])


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that splits a backlog into micro-batches sized to the cluster."""
    return spark.readStream.option(
        "maxBytesPerTrigger", BATCH_BYTES_PER_CORE * get_total_cores(spark)
    )
