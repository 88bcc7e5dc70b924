"""Block-partitioned ratings for iterative fits that alternate between user and movie updates.

The ratings are shuffled once into materialized blocks, partitioned by user. Movies are
hash-partitioned into parts. In each pass, a movie's features are sent once to every block that has
ratings of it, the block's users are solved locally, and only the movie's partial sums are shuffled
back. A hot movie therefore costs one row per block. A user with too many ratings for one block is
salted across several, and their sums are aggregated beforehand.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from halfstar.functions.aggregates import sql_array
from halfstar.models.block_sums import (
    PARTIAL_RESULT_COLUMNS,
    RatingBlock,
    SumSpec,
    UserStep,
    merge_partial_sums,
    pack_block,
    send_movies,
)
from halfstar.operators.enrich import filter_valid_ratings
from halfstar.operators.skew import SALT, HotKeys, find_hot_keys
from halfstar.session import get_total_cores
from halfstar.storage.bucketed import MAX_BUCKETS, Bucketed, Buckets
from halfstar.storage.scratch import discard, materialize_bucketed

# Fewer blocks shuffle less data, but each must fit in a task. Tiny blocks aren't worth the overhead.
RATINGS_PER_BLOCK = 15_000_000
MIN_RATINGS_PER_BLOCK = 20_000
# A user's features are sent to each part with one of their rare movies, so use few, large parts.
BLOCKS_PER_PART = 2
# Candidate labels per bucket, enough for at least one to hash to every bucket.
LABELS_TRIED = 64


@dataclass(frozen=True)
class RatingBlocks:
    """Ratings partitioned into ``blocks``, with ``links`` routing each movie part to its blocks."""

    blocks: Bucketed
    links: Bucketed
    part_of_movie: Column
    hot_users: HotKeys | None
    types: dict[str, str]

    @classmethod
    def prepare(
        cls, ratings: DataFrame, n: int, min_blocks: int = 1, mark: str | None = None
    ) -> "RatingBlocks":
        """Partition and materialize the valid ratings, about ``n`` rows, for reuse across passes.

        ``mark`` names a column of small numbers that ``RatingBlock.marked`` can filter on.
        """
        spark = ratings.sparkSession
        value_cols = ["rating", mark] if mark else ["rating"]
        parallelism = min(get_total_cores(spark), n // MIN_RATINGS_PER_BLOCK + 1)
        count = min(
            max(parallelism, min_blocks, math.ceil(n / RATINGS_PER_BLOCK)), MAX_BUCKETS
        )
        block_labels = _build_bucket_labels(spark, count)
        part_buckets = Buckets(
            "part", min(max(parallelism, math.ceil(count / BLOCKS_PER_PART)), count)
        )
        part_labels = (
            block_labels
            if part_buckets.count == count
            else _build_bucket_labels(spark, part_buckets.count)
        )
        movie_part = part_labels[
            pmod(xxhash64("movie_id"), lit(part_buckets.count)).cast("int")
        ]
        rows = filter_valid_ratings(ratings).select("user_id", "movie_id", *value_cols)
        rows = rows.withColumn("rating", col("rating").cast("double"))
        types = dict(rows.dtypes)
        hot_users = (
            find_hot_keys(rows, ["user_id"], ratings, count) if count > 1 else None
        )
        if hot_users is None:
            rows = rows.repartition(count, "user_id")
        else:
            rows = (
                hot_users.salt_rows(rows).repartition(count, "user_id", SALT).drop(SALT)
            )

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if non_empty_batches := [batch for batch in batches if batch.num_rows]:
                yield from pack_block(
                    pa.Table.from_batches(non_empty_batches), value_cols
                )

        partition_cols = {
            "block": block_labels[spark_partition_id()].cast("int"),
            "part": movie_part.cast("int"),
        }
        packed_df = rows.withColumns(partition_cols).mapInArrow(
            pack_partition,
            f"block long, part long, movie_ids array<{types['movie_id']}>, "
            f"user_ids array<{types['user_id']}>, counts binary, users binary, ratings binary",
        )
        blocks = materialize_bucketed(packed_df, Buckets("block", count))
        links_df = part_buckets.gather(
            blocks.rows.select("part", "block", "movie_ids", "counts")
        )
        return cls(
            blocks,
            materialize_bucketed(links_df, part_buckets),
            movie_part,
            hot_users,
            types,
        )

    def per_user(self, movies: DataFrame, step: UserStep) -> DataFrame:
        """Compute the output columns of ``step`` for each user.

        ``movies`` must contain ``movie_id`` and the features that the step expects, in order.
        """
        hot_user_sums = self._spread_sums(movies, step.sums)
        users_df = self.in_blocks(
            movies,
            lambda block: block.user_table(
                step.columns, block.users(step, hot_user_sums)
            ),
            f"{self._schema('user_id', step.columns)}, block long",
        )
        if hot_user_sums is not None:
            first_blocks_df = movies.sparkSession.createDataFrame(
                hot_user_sums.select(["user_id", "block"])
            )
            is_duplicate = expr("user_id <=> spread_id AND block != first_block")
            users_df = users_df.join(
                broadcast(first_blocks_df.toDF("spread_id", "first_block")),
                is_duplicate,
                "anti",
            )
        return users_df.drop("block")

    def per_movie(
        self, movies: DataFrame, step: UserStep, sum_spec: SumSpec
    ) -> DataFrame:
        """Aggregate ``sum_spec`` by movie over the ratings and their ``per_user`` columns."""
        hot_user_sums = self._spread_sums(movies, step.sums)
        partials_df = self.in_blocks(
            movies,
            lambda block: block.reply(block.users(step, hot_user_sums), sum_spec),
            ", ".join(
                [
                    "block long, part long",
                    *(f"{name} binary" for name in PARTIAL_RESULT_COLUMNS),
                ]
            ),
        )
        schema = self._schema("movie_id", sum_spec.products)
        return _cogroup_with_stored(
            self.links,
            partials_df,
            lambda links, partials: merge_partial_sums(links, partials, sum_spec),
            schema,
        )

    def user_sums(self, movies: DataFrame, sum_spec: SumSpec) -> DataFrame:
        """Aggregate ``sum_spec`` by user over the ratings and their movies' features."""
        return _merge_partial_sums(self._partial_sums(movies, sum_spec), sum_spec).drop(
            "block"
        )

    def in_blocks(
        self, movies: DataFrame, func: Callable[[RatingBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block, given ``movie_id`` and the features in ``movies``."""
        movies = movies.withColumn(
            "movie_id", col("movie_id").try_cast(self.types["movie_id"])
        )
        keyed_df = movies.withColumn("part", self.part_of_movie)
        routed_df = _cogroup_with_stored(
            self.links, keyed_df, send_movies, "block long, part long, numbers binary"
        )
        return _cogroup_with_stored(
            self.blocks,
            routed_df,
            lambda packed, numbers: func(RatingBlock(packed, numbers)),
            schema,
        )

    def discard(self) -> None:
        """Delete the materialized ratings. Call only when no derived result will be recomputed."""
        discard(self.blocks)
        discard(self.links)

    def _spread_sums(self, movies: DataFrame, sum_spec: SumSpec) -> pa.Table | None:
        """Collect the total sums and first ``block`` of the hot users (at most a few per block)."""
        if self.hot_users is None:
            return None
        return _merge_partial_sums(
            self.hot_users.pick(self._partial_sums(movies, sum_spec)), sum_spec
        ).toArrow()

    def _partial_sums(self, movies: DataFrame, sum_spec: SumSpec) -> DataFrame:
        return self.in_blocks(
            movies,
            lambda block: block.user_table(
                list(sum_spec.products), block.user_sums(sum_spec)
            ),
            f"{self._schema('user_id', sum_spec.products)}, block long",
        )

    def _schema(self, key: str, numbers: Iterable[str]) -> str:
        return ", ".join(
            [f"{key} {self.types[key]}", *(f"{name} double" for name in numbers)]
        )


def make_regularized_user_step(residual: Callable, penalty: float) -> UserStep:
    """Build a step that computes each user's rating count ``n_user`` and bias ``b_user``.

    The bias is the regularized mean of ``residual(rating, *numbers)``.
    """
    sum_spec = SumSpec(lambda *numbers: [residual(*numbers)], {"n": (), "total": (0,)})
    return UserStep(
        sum_spec, lambda n, total: (n, total / (n + penalty)), ("n_user", "b_user")
    )


def _merge_partial_sums(partials_df: DataFrame, sum_spec: SumSpec) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in sum_spec.products)
    return partials_df.groupBy("user_id").agg(F.min("block").alias("block"), *totals)


def _cogroup_with_stored(
    stored: Bucketed, rows: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Cogroup ``rows`` with a bucketed table and apply ``func``, shuffling only ``rows``."""
    key = stored.buckets.key
    # Re-alias the stored columns to avoid an ambiguous self-join, as rows may derive from them.
    stored_df = stored.rows.toDF(*stored.rows.columns)
    repartitioned_df = stored.buckets.gather(rows)
    return (
        stored_df.groupBy(key)
        .cogroup(repartitioned_df.groupBy(key))
        .applyInArrow(func, schema)
    )


def _build_bucket_labels(spark: SparkSession, count: int) -> Column:
    """Return an array whose i-th label hashes to bucket i. Hashing so few indices would be skewed."""
    bucket = pmod(F.hash("id"), lit(count))
    labels = (
        spark.range(0, count * LABELS_TRIED, 1, 1)
        .groupBy(bucket)
        .agg(F.min("id"))
        .collect()
    )
    return sql_array(f"{label}L" for _, label in sorted(labels))
