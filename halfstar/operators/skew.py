"""Detect skewed keys and salt them to spread their rows across tasks.

A task retried after an executor failure must send each row to the same partition as its first
attempt, or rows would be lost or duplicated. Partitioning therefore never depends on a random
number or on a floating-point column, whose last digits can vary with summation order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    DataType,
    FractionalType,
    StructType,
    VariantType,
)

from halfstar.session import (
    get_total_cores,
    get_shuffle_partitions,
    create_small_dataframe,
)
from halfstar.storage.sized import Sized

SKEW_SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
# A key is hot if it has at least 1 / KEYS_PER_TASK of an average task's rows.
KEYS_PER_TASK = 4
# Salts are hash-partitioned, so each task needs many of them to balance the load.
SALTS_PER_TASK = 32
ROWS_PER_TASK = 1_000_000
MAX_TASKS = 200_000
COPIES_PER_CHUNK = 100_000
SALT, ROUTE = "_salt", "_route"


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns, and whether many of their rows have the same hash.

    ``table`` maps each hot key's hash to a salt count proportional to its share of the rows. It has
    at most ``KEYS_PER_TASK`` rows per task, so it is safe to broadcast.
    ``bucket_hashes`` holds the hash that Spark would use to bucket each hot key.
    """

    keys: StructType
    table: Sized
    has_copies: bool
    bucket_hashes: tuple[int, ...]

    def salt_rows(self, rows: DataFrame) -> DataFrame:
        """Add the ``SALT`` column: one of the key's salts for hot keys, and zero otherwise."""
        return self._scatter(rows).withColumn(SALT, coalesce(SALT, lit(0)))

    def route(self, rows: DataFrame) -> DataFrame:
        """Add the ``ROUTE`` column: the single key column's value, or a salted hash if it's hot."""
        (key,) = self.keys.names
        partition_key = when(isnull(SALT), col(key)).otherwise(xxhash64(key, SALT))
        return self._scatter(rows).withColumn(ROUTE, partition_key).drop(SALT)

    def pick(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        return self._with_salt_counts(rows).filter(isnotnull("_salts")).drop("_salts")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row on the other side of a salted join once per salt of its key."""
        salts = sequence(lit(0), coalesce("_salts", lit(1)) - 1)
        return (
            self._with_salt_counts(df).withColumn(SALT, explode(salts)).drop("_salts")
        )

    def _scatter(self, rows: DataFrame) -> DataFrame:
        exact_columns = _get_exact_type_columns(rows)
        is_hot = col("_salts").isNotNull()
        annotated_df = self._with_salt_counts(rows)
        salt_source = when(is_hot, xxhash64(*exact_columns))
        if self.has_copies:
            # Duplicate rows differ only by position, which is deterministic only after sorting.
            tiebreakers = [
                when(is_hot, col(name))
                for name in rows.columns
                if name not in exact_columns
            ]
            annotated_df = annotated_df.sortWithinPartitions(salt_source, *tiebreakers)
            salt_source = monotonically_increasing_id()
        return annotated_df.withColumn(SALT, pmod(salt_source, col("_salts"))).drop(
            "_salts"
        )

    def _with_salt_counts(self, rows: DataFrame) -> DataFrame:
        # Cast first, because equal numbers of different types hash differently.
        cast_keys = (col(key.name).try_cast(key.dataType) for key in self.keys)
        join_condition = xxhash64(*cast_keys) == col("_key_hash")
        return rows.join(broadcast(self.table.rows), join_condition, "left").drop(
            "_key_hash"
        )


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    sample_source: DataFrame | None = None,
    tasks: int | None = None,
) -> HotKeys | None:
    """Return the keys with at least a quarter of an average task's rows, or None if none exist.

    Detection uses a sample, which affects only partitioning and never a job's results.
    ``sample_source`` is a table with the same key distribution to sample instead, such as one that
    is cheaper to read or already sampled. ``tasks`` defaults to the session's shuffle partitions.
    """
    source_df = rows if sample_source is None else sample_source
    columns = tuple(
        name for name in _get_exact_type_columns(source_df) if name in rows.columns
    )
    return _profile_key_skew(
        source_df,
        tuple(keys),
        columns,
        tasks or get_shuffle_partitions(rows.sparkSession),
    )


@lru_cache(maxsize=16)
def _profile_key_skew(
    rows: DataFrame, keys: tuple[str, ...], columns: tuple[str, ...], tasks: int
) -> HotKeys | None:
    group_counts = (
        rows.select(*columns)
        .sample(SKEW_SAMPLE_FRACTION, seed=0)
        .select(xxhash64(*keys), xxhash64(*columns), F.hash(*keys))
        .toDF("key", "row", "bucket_hash")
        .rollup("key", "row")
        .agg(count("*").alias("n"), F.max("bucket_hash").alias("bucket_hash"))
        .filter(col("n") >= MIN_SAMPLED_ROWS)
    )
    task_load = col("n") * tasks / group_counts.select(F.max("n")).scalar()
    large_groups = group_counts.withColumn("filled", task_load).filter(
        col("filled") * KEYS_PER_TASK >= 1
    )
    hot_groups = [group for group in large_groups.collect() if group.key is not None]
    if not hot_groups:
        return None
    salt_counts = [
        (g.key, math.ceil(g.filled * SALTS_PER_TASK))
        for g in hot_groups
        if g.row is None
    ]
    salt_counts_df = create_small_dataframe(
        rows.sparkSession, salt_counts, "_key_hash bigint, _salts bigint"
    )
    key_schema = rows.select(*keys).schema
    bucket_hashes = tuple({group.bucket_hash for group in hot_groups})
    return HotKeys(
        key_schema,
        Sized(salt_counts_df, len(salt_counts)),
        len(salt_counts) < len(hot_groups),
        bucket_hashes,
    )


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses every core and keeps each partition within memory."""
    return max(get_total_cores(spark), min(n_rows // ROWS_PER_TASK, MAX_TASKS))


def cluster_by(
    rows: DataFrame, key: str, n_rows: int, sample_source: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key``, salting hot keys to spread them over several partitions.

    The shuffle pays off before an aggregation whose partial results are much wider than its input
    rows. ``n_rows`` is that aggregation's input row count, used to size partitions to fit memory.
    """
    tasks = estimate_task_count(rows.sparkSession, n_rows)
    hot_keys = find_hot_keys(rows, [key], sample_source, tasks)
    if hot_keys is None:
        return rows.repartition(tasks, key)
    return hot_keys.salt_rows(rows).repartition(tasks, key, SALT).drop(SALT)


def repeat_rows(rows: DataFrame, times: Column, index_column: str) -> DataFrame:
    """Repeat each row ``times`` times, numbering its copies from 1 in ``index_column``.

    Large repeat counts are first split into chunks so that different tasks can explode them.
    """
    chunk_starts = sequence(lit(1).cast("long"), times, lit(COPIES_PER_CHUNK))
    chunk_end = least(col("_start") + (COPIES_PER_CHUNK - 1), times)
    return (
        rows.filter(times > 0)
        .withColumn("_start", explode(chunk_starts))
        .repartition(
            get_shuffle_partitions(rows.sparkSession),
            *_get_exact_type_columns(rows),
            "_start",
        )
        .withColumn(index_column, explode(sequence("_start", chunk_end)))
        .drop("_start")
    )


def _get_exact_type_columns(rows: DataFrame) -> list[str]:
    return [field.name for field in rows.schema if _is_exact_type(field.dataType)]


def _is_exact_type(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_exact_type(field.dataType) for field in data_type)
    return isinstance(data_type, AtomicType) and not isinstance(
        data_type, FractionalType | VariantType
    )
