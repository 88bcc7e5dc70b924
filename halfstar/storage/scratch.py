"""Intermediate tables stored in the cluster's shared folder, so they survive executor loss.

Each scratch folder gets a unique random name, and this module only ever deletes those folders.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from halfstar.session import is_local, get_shuffle_partitions
from halfstar.storage.bucketed import MAX_BUCKETS, Bucketed, Buckets, write_bucketed
from halfstar.storage.files import resolve_hadoop_path
from halfstar.storage.sized import Sized, write_with_stats

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_scratch_tables: ContextVar[list | None] = ContextVar(
    "made_in_scope", default=None
)
_scratch_folder_by_df: WeakKeyDictionary[DataFrame, tuple] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured, except in local mode."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark_context.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-"))
    return spark_context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new path in the shared folder. It isn't cleaned up."""
    return output_dir or _generate_folder_path(spark, "output")


def _generate_folder_path(spark: SparkSession, label: str) -> str:
    return f"{get_shared_folder(spark)}/halfstar-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **totals: Column) -> Sized:
    """Compute ``rows`` once, write them to a scratch table and read them back to truncate lineage.

    Size statistics and the ``totals`` aggregates are collected during the write, with no extra
    pass. The table is deleted when the enclosing ``scratch_scope`` exits, or at application exit.
    """
    return _write_scratch_table(
        rows.sparkSession, lambda folder: write_with_stats(rows, folder, **totals)
    )


def materialize_bucketed(rows: DataFrame, buckets: Buckets) -> Bucketed:
    """Materialize ``rows`` as a bucketed scratch table using ``write_bucketed``."""
    return _write_scratch_table(
        rows.sparkSession, lambda folder: write_bucketed(rows, folder, buckets)
    )


def materialize_groups(grouped_df: DataFrame, key: str) -> Sized:
    """Materialize a ``groupBy(key)`` result, preserving its partitions as buckets if possible."""
    n_partitions = get_shuffle_partitions(grouped_df.sparkSession)
    if n_partitions > MAX_BUCKETS or dict(grouped_df.dtypes)[key] != "bigint":
        return materialize(grouped_df)
    return materialize_bucketed(grouped_df, Buckets(key, n_partitions))


def _write_scratch_table(spark: SparkSession, write: Callable[[str], Sized]) -> Sized:
    folder = _generate_folder_path(spark, "scratch")
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if (scoped_folders := _scoped_scratch_tables.get()) is not None:
        scoped_folders.append((file_system, hadoop_path))
    table = write(folder)
    file_system.deleteOnExit(hadoop_path)
    _scratch_folder_by_df[table.rows] = file_system, hadoop_path
    return table


def discard(table: Sized) -> None:
    """Delete a table created by ``materialize`` early. It must not be read afterwards."""
    _delete_folder(*_scratch_folder_by_df.pop(table.rows))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Publish any results before then."""
    scoped_folders = []
    token = _scoped_scratch_tables.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_tables.reset(token)
        for folder in scoped_folders:
            _delete_folder(*folder)


def _delete_folder(file_system, hadoop_path) -> None:
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)
