"""Versioned job outputs that are published atomically.

Each write goes to a new numbered folder under the output path and is committed by a marker file.
Nothing is overwritten, so an interrupted job leaves the previous version current and a job can
safely read the table it is replacing. An incremental version appends to the previous version.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.session import run_concurrently
from halfstar.storage import files

COMPLETE_MARKER = "_COMPLETE"
INCREMENTAL_MARKER = "_ADDS"
SCHEMA_FILE = "_schema.json"
VERSION_NAME_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")

log = logging.getLogger(__name__)
_versions_written_this_run: set[str] = set()


def _list_versions(spark: SparkSession, path: str) -> list[re.Match]:
    return [
        match
        for match in map(VERSION_NAME_PATTERN.fullmatch, files.list_names(spark, path))
        if match
    ]


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version folder and commit it as the current version if the block succeeds."""
    version_number = (
        max((int(version[1]) for version in _list_versions(spark, path)), default=0) + 1
    )
    folder = f"{path}/v{version_number:08d}-{uuid.uuid4().hex[:8]}"
    yield folder
    files.write_text(spark, f"{folder}/{COMPLETE_MARKER}")
    _versions_written_this_run.add(folder)


def _iter_complete_versions(spark: SparkSession, path: str) -> Iterator[str]:
    folders = (
        f"{path}/{version[0]}" for version in reversed(_list_versions(spark, path))
    )
    return (
        folder
        for folder in folders
        if files.exists(spark, f"{folder}/{COMPLETE_MARKER}")
    )


def _resolve_layers(
    spark: SparkSession, versions_newest_first: Iterator[str]
) -> list[str]:
    layers = []
    for folder in versions_newest_first:
        layers.append(folder)
        if not files.exists(spark, f"{folder}/{INCREMENTAL_MARKER}"):
            break
    return layers


def get_current_layers(spark: SparkSession, path: str) -> list[str]:
    """Return the folders of the latest complete version and those it appends to, newest first."""
    return _resolve_layers(spark, _iter_complete_versions(spark, path))


def find_current_version(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the latest complete version, or None if there is none."""
    return next(_iter_complete_versions(spark, path), None)


def get_current_version(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest complete version, or raise ``FileNotFoundError``."""
    folder = find_current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return folder


def publish(
    rows: DataFrame, path: str, marks: Sequence[str] = (), keep: int | None = None
) -> DataFrame:
    """Publish ``rows`` as the current version of the table at ``path`` and read them back.

    ``marks`` names empty marker files to write with the version. If it has ``INCREMENTAL_MARKER``,
    the rows are appended to the table instead of replacing it. ``keep`` is the number of snapshots
    to retain, each including its incremental versions. Older versions are deleted only if this run
    wrote them; versions from earlier runs are never deleted.
    """
    spark = rows.sparkSession
    if keep is not None and keep < 1:
        raise ValueError("the current version must be kept")
    with new_version(spark, path) as folder:
        rows.write.parquet(folder)
        files.write_text(spark, f"{folder}/{SCHEMA_FILE}", rows.schema.json())
        for marker in marks:
            files.write_text(spark, f"{folder}/{marker}")
    if keep is not None:
        _expire_old_versions(spark, path, keep)
    return spark.read.schema(rows.schema).parquet(folder)


def _expire_old_versions(spark: SparkSession, path: str, keep: int) -> None:
    versions = _iter_complete_versions(spark, path)
    for _ in range(keep):
        _resolve_layers(spark, versions)
    expired = set(versions)
    if from_earlier_runs := expired - _versions_written_this_run:
        log.info(
            "%d outdated versions of earlier runs stay, up to %s",
            len(from_earlier_runs),
            max(from_earlier_runs),
        )
    for folder in expired - from_earlier_runs:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)
        _versions_written_this_run.remove(folder)


def publish_partitions(
    partitions: Mapping[str, DataFrame], partition_column: str, path: str
) -> DataFrame:
    """Publish a table partitioned by ``partition_column``, given a DataFrame per partition value.

    Each partition is written separately, which avoids the sort of a partitioned write.
    """
    first_df = next(iter(partitions.values()))
    spark = first_df.sparkSession
    schema = StructType([*first_df.schema]).add(partition_column, "string")

    def write_partition(value: str, folder: str) -> None:
        partitions[value].write.parquet(f"{folder}/{partition_column}={value}")

    with new_version(spark, path) as folder:
        run_concurrently(
            spark, *(partial(write_partition, value, folder) for value in partitions)
        )
        files.write_text(spark, f"{folder}/{SCHEMA_FILE}", schema.json())
    return spark.read.schema(schema).parquet(folder)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a table written by ``publish``."""
    layers = get_current_layers(spark, path)
    if not layers:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return read_layers(spark, layers)


def read_layers(spark: SparkSession, layers: Sequence[str]) -> DataFrame:
    """Read some or all of the layers returned by ``get_current_layers``."""
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, f"{layers[0]}/{SCHEMA_FILE}"))
    )
    return spark.read.schema(schema).parquet(*layers)


def publish_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Publish several tables concurrently, each under its name in ``folder``."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        partial(publish, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *write_tasks), strict=True))
