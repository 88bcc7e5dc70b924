"""Parquet tables bucketed by an id column, so that joins don't need to shuffle them.

Spark only gets bucketing metadata from its catalog. Each table is therefore registered as an
external table under a random name, only while it is being written or opened. Dropping the entry
leaves the files intact. The catalog is given absolute paths because it would resolve relative ones
against the warehouse directory.
"""

import math
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from halfstar.session import get_shuffle_partitions
from halfstar.storage.files import qualify_path
from halfstar.storage.sized import Sized, observe_stats

TARGET_BUCKET_BYTES = 64 << 20
MIN_BUCKET_ROWS = 1000
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000
BUCKET_ID_EXPR = r"int(regexp_extract(_metadata.file_name, r'_(\d+)\.c\d+'))"


@dataclass(frozen=True)
class Buckets:
    """A bucket spec that assigns each row to one of ``count`` buckets by Spark's hash of ``key``."""

    key: str
    count: int

    @classmethod
    def to_hold(cls, table: Sized, key: str) -> "Buckets":
        """Choose a bucket count that bounds bucket size and gives joins enough parallelism."""
        n_tasks = min(
            get_shuffle_partitions(table.rows.sparkSession),
            table.n_rows // MIN_BUCKET_ROWS,
        )
        return cls(
            key,
            min(
                max(math.ceil(table.n_bytes / TARGET_BUCKET_BYTES), n_tasks, 1),
                MAX_BUCKETS,
            ),
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by the bucket key so that each bucket is written as a single file."""
        return rows.repartition(self.count, self.key)

    def occupied_by(self, rows: DataFrame) -> list[int]:
        """Return the distinct bucket ids of the non-null keys in ``rows``."""
        bucket_id = pmod(F.hash(col(self.key).cast("long")), lit(self.count))
        return [
            row[0]
            for row in rows.dropna(subset=self.key)
            .select(bucket_id)
            .distinct()
            .collect()
        ]


@dataclass(frozen=True, kw_only=True)
class Bucketed(Sized):
    """A stored bucketed table. ``read`` scans only the buckets with the given ids."""

    buckets: Buckets
    read: Callable[[Collection[int]], DataFrame]

    def derive(self, rows: DataFrame) -> Sized:
        """Wrap arbitrarily derived rows, keeping the size bounds but not the bucketing."""
        return Sized(rows, self.n_rows, self.variable_bytes, self.totals)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Bucketed":
        """Apply a transformation, preserving the bucketing. It must not modify the bucket key."""
        return replace(
            self,
            rows=transform(self.rows),
            read=lambda bucket_ids: transform(self.read(bucket_ids)),
        )

    def pruned_to(self, facts: DataFrame) -> "Bucketed":
        """Prune the table to the buckets that the keys in ``facts`` hash to."""
        return replace(self, rows=self.read(self.buckets.occupied_by(facts)))


def write_bucketed(rows: DataFrame, folder: str, buckets: Buckets) -> Bucketed:
    """Like ``write_with_stats``, but bucketed. Each task writes one file per non-empty bucket."""
    spark = rows.sparkSession
    if dict(rows.dtypes)[buckets.key] != "bigint":
        rows = rows.withColumn(buckets.key, col(buckets.key).cast("long"))
    with _temporary_catalog_table(spark) as table_name:

        def write(observed_df: DataFrame) -> None:
            writer = observed_df.write.bucketBy(buckets.count, buckets.key).sortBy(
                buckets.key
            )
            writer.saveAsTable(
                table_name, format="parquet", path=qualify_path(spark, folder)
            )

        stats = observe_stats(rows, write)
        return _build_bucketed_table(spark.table(table_name), buckets, **stats.bounds)


def read_bucketed(
    spark: SparkSession, folder: str, schema: str, buckets: Buckets, **bounds: int
) -> Bucketed:
    """Read a table written by ``write_bucketed``, given its schema and size bounds."""
    bucket_clause = f"CLUSTERED BY ({buckets.key}) INTO {buckets.count} BUCKETS"
    escaped_path = qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
        )
        return _build_bucketed_table(spark.table(table_name), buckets, **bounds)


def _build_bucketed_table(rows: DataFrame, buckets: Buckets, **bounds: int) -> Bucketed:
    def read_buckets(bucket_ids: Collection[int]) -> DataFrame:
        return rows.filter(
            f"{BUCKET_ID_EXPR} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
        )

    return Bucketed(rows, **bounds, buckets=buckets, read=read_buckets)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"halfstar_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
