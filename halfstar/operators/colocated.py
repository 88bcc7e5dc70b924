"""Shuffle a fact table by key once, then aggregate and join on that key without reshuffling."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from halfstar.operators.lookup import attach, can_broadcast, join_bucketed_table
from halfstar.operators.skew import ROUTE, HotKeys, find_hot_keys, estimate_task_count
from halfstar.storage.bucketed import MAX_BUCKETS, Bucketed, Buckets
from halfstar.storage.scratch import materialize_bucketed


@dataclass(frozen=True)
class Colocated:
    """A materialized fact table bucketed by key, with ``hot`` keys spread across many buckets."""

    rows: DataFrame
    buckets: Buckets
    hot: HotKeys | None

    @classmethod
    def of(
        cls, facts: DataFrame, key: str, n_rows: int, like: DataFrame
    ) -> "Colocated":
        """Bucket and materialize about ``n_rows`` fact rows. See ``find_hot_keys`` for ``like``."""
        n_buckets = min(estimate_task_count(facts.sparkSession, n_rows), MAX_BUCKETS)
        if dict(facts.dtypes)[key] != "bigint":
            facts = like = facts.withColumn(key, col(key).cast("long"))
        hot_keys = find_hot_keys(facts, [key], like, n_buckets)
        bucket_spec = Buckets(key if hot_keys is None else ROUTE, n_buckets)
        materialized = materialize_bucketed(
            bucket_spec.gather(hot_keys.route(facts) if hot_keys else facts),
            bucket_spec,
        )
        return cls(materialized.rows, Buckets(key, n_buckets), hot_keys)

    def having(self, df: DataFrame) -> "Colocated":
        """Return a copy backed by ``df``, a row-wise transformation that preserves the keys."""
        return replace(self, rows=df)

    def aggregate(self, *aggregates: Column) -> Bucketed:
        """Materialize one row per key with the same bucketing.

        Only the partial aggregates of hot keys are shuffled.
        """
        key = self.buckets.key
        if self.hot is None:
            return materialize_bucketed(
                self.rows.groupBy(key).agg(*aggregates), self.buckets
            )
        is_routed_by_key = col(ROUTE).eqNullSafe(col(key))
        regular_df = (
            self.rows.filter(is_routed_by_key)
            .groupBy(col(ROUTE).alias(key))
            .agg(*aggregates)
        )
        hot_df = self.rows.filter(~is_routed_by_key).groupBy(key).agg(*aggregates)
        return materialize_bucketed(regular_df.union(hot_df), self.buckets)

    def attach(self, table: Bucketed) -> DataFrame:
        """Left-join a result of ``aggregate`` without shuffling either side."""
        if can_broadcast(table):
            return attach(self.rows.drop(ROUTE), {self.buckets.key: table})
        return join_bucketed_table(self.rows, table, self.hot)
