"""Streaming sink tables. Each micro-batch is committed atomically and exactly once."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import StreamingQuery

from halfstar.session import setting
from halfstar.storage import files
from halfstar.storage.published import (
    INCREMENTAL_MARKER,
    find_current_version,
    publish,
    read_published,
)
from halfstar.storage.scratch import materialize, scratch_scope

# State grows with the number of events, so keep it off-heap and use changelog checkpointing.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
BATCHES_PER_COMPACTION = 100
# Retain the snapshot from before the last compaction, since readers may still be using it.
COMPACTIONS_TO_RETAIN = 2

_stream_start_lock = Lock()


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table with one partition per batch."""

    name: str

    def write(self, df: DataFrame, batch_id: int, output_dir: str) -> None:
        """Append a batch idempotently. Readers ignore it until its staging folder is renamed."""
        spark = df.sparkSession
        path = f"{output_dir}/{self.name}"
        staging_path = f"{path}/_{uuid4().hex}"
        final_path = f"{path}/batch_id={batch_id}"
        if not files.exists(spark, final_path):
            df.write.parquet(staging_path)
            files.rename(spark, staging_path, final_path)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read all committed rows."""
        return spark.read.parquet(f"{output_dir}/{self.name}").drop("batch_id")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each batch publishes only the keys it changes, as an incremental version. Columns in ``totals``
    are merged across batches with their aggregate function; all others take their latest value.
    The batches are periodically compacted into a single version.
    """

    name: str
    keys: Sequence[str]
    totals: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    batches_per_compaction: int = BATCHES_PER_COMPACTION

    def write(self, df: DataFrame, batch_id: int, output_dir: str) -> None:
        """Upsert a batch, skipping it if it has already been committed."""
        spark = df.sparkSession
        path = f"{output_dir}/{self.name}"
        batch_marker = f"_batch-{batch_id}"
        folder = find_current_version(spark, path)
        if folder is not None and files.exists(spark, f"{folder}/{batch_marker}"):
            return
        batch_id_column = lit(batch_id).cast("long").alias("batch_id")
        if folder is None or batch_id % self.batches_per_compaction:
            publish(
                df.select("*", batch_id_column),
                path,
                marks=[batch_marker, INCREMENTAL_MARKER],
            )
        else:
            changelog = read_published(spark, path).unionByName(
                df.select("*", batch_id_column)
            )
            publish(
                self._combine(changelog).select("*", batch_id_column),
                path,
                [batch_marker],
                keep=COMPACTIONS_TO_RETAIN,
            )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Return the current row for each key."""
        return self._combine(read_published(spark, f"{output_dir}/{self.name}"))

    def _combine(self, changelog: DataFrame) -> DataFrame:
        def get_latest_value(name: str) -> Column:
            return max_by(name, "batch_id")

        value_columns = [
            name for name in changelog.columns if name not in (*self.keys, "batch_id")
        ]
        aggregates = (
            self.totals.get(name, get_latest_value)(name).alias(name)
            for name in value_columns
        )
        return changelog.groupBy(*self.keys).agg(*aggregates)


def start_stream(
    stream_df: DataFrame,
    outputs: Sequence[
        tuple[AppendTable | KeyedTable, Callable[[DataFrame], DataFrame]]
    ],
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that writes each batch of new or updated rows to the tables in ``outputs``.

    Each output is a ``(table, transform)`` pair. The batch is materialized first, so transforms can
    read it repeatedly and use any batch operator.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            materialized_df = materialize(batch_df).rows
            for table, transform in outputs:
                table.write(transform(materialized_df), batch_id, output_dir)

    checkpoint_path = f"{output_dir}/checkpoints/{outputs[0][0].name}"
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config when it starts, so the defaults are only set during startup.
    with _stream_start_lock, ExitStack() as config_overrides:
        for key, value in STATE_STORE_DEFAULTS.items():
            if stream_df.sparkSession.conf.get(key, None) is None:
                config_overrides.enter_context(
                    setting(stream_df.sparkSession, key, value)
                )
        return writer.option("checkpointLocation", checkpoint_path).start()
