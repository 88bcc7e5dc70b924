"""Join a large, skewed fact table to lookup tables."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, pmod, struct, when, xxhash64

from halfstar.operators.skew import (
    ROUTE,
    SALT,
    HotKeys,
    cluster_by,
    find_hot_keys,
    estimate_task_count,
)
from halfstar.session import get_shuffle_partitions
from halfstar.storage.bucketed import Bucketed
from halfstar.storage.scratch import materialize
from halfstar.storage.sized import Sized

DEFAULT_BROADCAST_BYTES = 32 << 20
KEY_SLOTS = 1 << 23
BYTE_UNIT_SHIFTS = {"": 0, "k": 10, "m": 20, "g": 30, "t": 40, "p": 50}


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, using the session's setting if there is one."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if threshold is None:
        return DEFAULT_BROADCAST_BYTES
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)i?b?", threshold.strip().lower()
    ).groups()
    return int(amount) << BYTE_UNIT_SHIFTS[unit]


def can_broadcast(table: Sized) -> bool:
    """Return whether the table's size is known to be within ``broadcast_limit``."""
    return table.n_bytes <= broadcast_limit(table.rows.sparkSession)


def attach(
    facts: DataFrame,
    tables: Mapping[str | tuple[str, ...], Sized],
    *,
    null_is_key: bool = False,
    like: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Left-join ``facts`` to each lookup table in ``tables``, which maps join keys to tables.

    Tables whose measured size is within ``broadcast_limit`` are broadcast. Larger tables use a
    shuffle join with the hot keys of ``facts`` salted; see ``find_hot_keys`` for ``like``. If a
    table is bucketed by the join key, only ``facts`` is shuffled.

    Given ``n_rows``, the approximate row count of ``facts``, a join without ``null_is_key`` uses
    enough partitions for each to fit in memory, even if the session has fewer shuffle partitions.
    """
    spark = facts.sparkSession
    sample_source_df = facts if like is None else like
    n_partitions = (
        None
        if n_rows is None
        else max(estimate_task_count(spark, n_rows), get_shuffle_partitions(spark))
    )
    for key, table in tables.items():
        join_keys = [key] if isinstance(key, str) else list(key)
        if can_broadcast(table):
            facts = _left_join(facts, broadcast(table.rows), join_keys, null_is_key)
            continue
        hot_keys = find_hot_keys(facts, join_keys, sample_source_df, n_partitions)
        if not null_is_key and _can_use_bucketed_join(facts, key, table):
            facts = join_bucketed_table(
                hot_keys.route(facts) if hot_keys else facts, table, hot_keys
            )
        elif hot_keys is None:
            facts = _left_join(facts, table.rows, join_keys, null_is_key, n_partitions)
        else:
            salted_dfs = hot_keys.salt_rows(facts), hot_keys.replicate(table.rows)
            facts = _left_join(
                *salted_dfs, [*join_keys, SALT], null_is_key, n_partitions
            ).drop(SALT)
    return facts


def join_bucketed_table(
    routed_df: DataFrame, table: Bucketed, hot_keys: HotKeys | None
) -> DataFrame:
    """Left-join the output of ``hot_keys.route`` to a bucketed table without shuffling the table.

    The table must have one row per key. A hot key would skew its bucket, so its fact rows are
    spread across all buckets and its lookup row is broadcast.
    """
    key = table.buckets.key
    if hot_keys is None:
        return _left_join(routed_df, table.rows, [key], null_is_key=False)
    value_struct = struct(*(name for name in table.rows.columns if name != key))
    hot_df = hot_keys.pick(
        table.read(
            {key_hash % table.buckets.count for key_hash in hot_keys.bucket_hashes}
        )
    )
    lookups = {
        ROUTE: table.rows.select(col(key).alias(ROUTE), value_struct.alias("_at_home")),
        key: broadcast(hot_df.select(key, value_struct.alias("_sent"))),
    }
    for join_key, lookup_df in lookups.items():
        routed_df = _left_join(routed_df, lookup_df, [join_key], null_is_key=False)
    matched_row = when(col(ROUTE) == col(key), col("_at_home")).otherwise(col("_sent"))
    joined_df = routed_df.withColumn("_found_row", matched_row).select(
        "*", "_found_row.*"
    )
    return joined_df.drop(ROUTE, "_at_home", "_sent", "_found_row")


def narrowed_to(facts: DataFrame, tables: Mapping[str, Sized]) -> dict[str, Sized]:
    """Prune tables that are too large to broadcast to approximately the keys in ``facts``.

    Keys are hashed to a fixed number of slots, and only the occupied slots are broadcast. For a
    small batch of facts, a large table is therefore scanned but not shuffled. If the table is
    bucketed by the join key, only the matching buckets are scanned.
    """

    def prune_table(key: str, table: Sized) -> Sized:
        if _can_use_bucketed_join(facts, key, table):
            return table.pruned_to(facts)
        slot = pmod(xxhash64(col(key).cast(table.rows.schema[key].dataType)), KEY_SLOTS)
        occupied_slots_df = broadcast(facts.select(slot.alias("_slot")).distinct())
        return materialize(
            table.rows.join(occupied_slots_df, slot == col("_slot"), "left_semi")
        )

    return {
        key: t if can_broadcast(t) else prune_table(key, t) for key, t in tables.items()
    }


def lookup_and_cluster(
    facts: DataFrame,
    tables: Mapping[str, Sized],
    key: str,
    n_rows: int,
    like: DataFrame,
    n_expanded_rows: int | None = None,
) -> DataFrame:
    """Apply ``attach`` and ``cluster_by`` in the order that shuffles the narrower rows.

    ``n_expanded_rows`` is the resulting row count if the ``n_rows`` facts are replicated later.
    """
    n_clustered = n_expanded_rows or n_rows
    if all(map(can_broadcast, tables.values())):
        return attach(cluster_by(facts, key, n_clustered, like), tables)
    return cluster_by(
        attach(facts, tables, like=like, n_rows=n_rows), key, n_clustered, like
    )


def _can_use_bucketed_join(
    facts: DataFrame, key: str | tuple[str, ...], table: Sized
) -> bool:
    is_bucketed_by_key = isinstance(table, Bucketed) and key == table.buckets.key
    return is_bucketed_by_key and dict(facts.dtypes)[key] == "bigint"


def _left_join(
    facts: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    null_is_key: bool,
    n_partitions: int | None = None,
) -> DataFrame:
    if n_partitions and not null_is_key:
        facts = facts.repartition(n_partitions, *join_keys)
        table = table.repartition(n_partitions, *join_keys)
    key_aliases = {key: f"_matched_{key}" for key in join_keys}
    equality_op = "<=>" if null_is_key else "="
    join_condition = expr(
        " AND ".join(
            f"{left_key} {equality_op} {right_key}"
            for left_key, right_key in key_aliases.items()
        )
    )
    return facts.join(
        table.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())
