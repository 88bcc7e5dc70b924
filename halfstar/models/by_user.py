"""Partition the splits into blocks by user, with one shuffle shared by tuning and refitting.

A user's effects over a penalty grid are much larger than their ratings. They are therefore computed
and joined to the training and test rows locally in the user's block, one penalty at a time. A block
receives only the movie totals. It emits only sums per (year, genres) cell during tuning, plus the
final user effects during refitting. Within a block, NaN represents null.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, isnull, lit, shiftright, xxhash64

from halfstar.models.block_sums import RatingBlock
from halfstar.models.rating_blocks import RatingBlocks
from halfstar.operators.enrich import select_model_columns
from halfstar.operators.splits import Splits
from halfstar.session import get_total_cores, union_all
from halfstar.storage.scratch import materialize
from halfstar.storage.sized import Sized

TRAIN, TEST, OTHER = range(3)
# A whole block is unpacked at once, so these are smaller than the blocks of the iterative fits.
RATINGS_PER_BLOCK = 7_000_000


def year_genres_cell_id() -> Column:
    """Hash a movie's release year and genres into a cell ID. Null is a valid key for both."""
    return xxhash64("release_year", isnull("genres"), "genres")


class ByUser:
    """Training, test and other ratings, partitioned by user only once a sweep requires it."""

    def __init__(
        self, train: DataFrame, test: DataFrame, other: DataFrame | None = None
    ):
        self._sets = {TRAIN: train, TEST: test} | (
            {} if other is None else {OTHER: other}
        )
        self._blocks: RatingBlocks | None = None

    @classmethod
    def of(cls, splits: Splits) -> "ByUser":
        """Create an instance from the three splits that make up ``development``."""
        return cls(splits.train, splits.test, splits.dropped)

    @property
    def is_gathered(self) -> bool:
        """Whether the ratings have been partitioned into blocks."""
        return self._blocks is not None

    def gather(self, n_ratings: int) -> None:
        """Shuffle and materialize the roughly ``n_ratings`` valid ratings, unless already done."""
        if self.is_gathered:
            return
        ratings_df = union_all(
            select_model_columns(split_df).withColumn("role", lit(role).cast("byte"))
            for role, split_df in self._sets.items()
        )
        n_cores = get_total_cores(ratings_df.sparkSession)
        n_blocks = n_cores * (n_ratings // (n_cores * RATINGS_PER_BLOCK) + 1)
        self._blocks = RatingBlocks.prepare(
            ratings_df, n_ratings, n_blocks, mark="role"
        )

    def sweep(
        self,
        movies_df: DataFrame,
        mean: float | None,
        penalties: Sequence[float],
        n_full: int,
    ) -> Sized:
        """Fit users on the training rows and aggregate test residuals after movie and user effects.

        Each block emits a row of ``n_test`` and ``squares``: for each penalty, the squared errors
        with zero, one and two effects, and with two effects after subtracting the cell's mean
        error. For the first ``n_full`` penalties, it also emits two kinds of rows per ``cell``: one
        with ``user_total`` (the user effects summed over its training rows), and one with
        ``n_test`` and ``mean_error``.
        """
        array_fields = (
            f"{name} array<double>" for name in ("user_total", "mean_error", "squares")
        )
        schema = ", ".join(["cell long, n_test long", *array_fields])
        return self._pass(
            movies_df, mean, penalties, [TRAIN], lambda fit: fit.errors(n_full), schema
        )

    def refit(
        self,
        movies_df: DataFrame,
        mean: float | None,
        penalties: Sequence[float | None],
    ) -> Sized:
        """Fit on all splits, returning per-user effect rows and per-cell ``user_total`` rows."""
        schema = f"user_id {self._blocks.types['user_id']}, n_user long, b_user array<double>, "
        schema += "cell long, user_total array<double>"
        return self._pass(
            movies_df, mean, penalties, list(self._sets), _Fit.users, schema
        )

    def _pass(
        self,
        movies_df: DataFrame,
        mean: float | None,
        penalties: Sequence[float | None],
        roles: Sequence[int],
        build_output: Callable[["_Fit"], pa.Table],
        schema: str,
    ) -> Sized:
        cell_id = (
            year_genres_cell_id()
            if "genres" in movies_df.columns
            else lit(0).cast("long")
        )
        # Features are sent as doubles, so split the 64-bit cell ID in two to avoid precision loss.
        id_halves = shiftright(cell_id, 32).alias("high"), cell_id.bitwiseAND(
            2**32 - 1
        ).alias("low")
        features_df = movies_df.select(
            "movie_id", "n_movie", "movie_excess", *id_halves
        )
        mean, penalties = math.nan if mean is None else mean, np.array(penalties, float)

        def fit_block(
            block: RatingBlock, hot_user_sums: pa.Table | None = None
        ) -> _Fit:
            return _Fit(block, mean, penalties, roles, hot_user_sums)

        hot_user_sums = self._spread_sums(features_df, fit_block, len(penalties))
        return materialize(
            self._blocks.in_blocks(
                features_df, lambda b: build_output(fit_block(b, hot_user_sums)), schema
            )
        )

    def _spread_sums(
        self, features_df: DataFrame, fit_block: Callable, n_penalties: int
    ) -> pa.Table | None:
        """Collect each hot user's global sums and first ``block`` (at most a few users a block)."""
        blocks = self._blocks
        sum_columns = [
            "n",
            *(f"total{penalty_idx}" for penalty_idx in range(n_penalties)),
        ]
        if blocks.hot_users is None:
            return None
        users_df = blocks.blocks.rows.select(explode("user_ids").alias("user_id"))
        hot_user_ids = blocks.hot_users.pick(users_df).toArrow()["user_id"].unique()
        schema = f"block long, user_id {blocks.types['user_id']}, "
        schema += ", ".join(f"{name} double" for name in sum_columns)
        partial_sums_df = blocks.in_blocks(
            features_df,
            lambda block: fit_block(block).sums_of(hot_user_ids, sum_columns),
            schema,
        )
        agg_exprs = (F.sum(name).alias(name) for name in sum_columns)
        return (
            partial_sums_df.groupBy("user_id")
            .agg(F.min("block").alias("block"), *agg_exprs)
            .toArrow()
        )


class _Fit:
    """User effects fitted on one block's ratings with the given ``roles``.

    ``hot_user_sums`` holds the global sums of users whose ratings span multiple blocks.
    """

    def __init__(
        self,
        block: RatingBlock,
        mean: float,
        penalties: np.ndarray,
        roles: Sequence[int],
        hot_user_sums: pa.Table | None,
    ):
        self._block = block
        self._mean = mean
        self._penalties = penalties
        self._spread = hot_user_sums
        self._n_movie, self._excess, *id_halves = block.movie_numbers()
        high, low = np.nan_to_num(id_halves).astype(np.int64)
        self._cells, self._cell = np.unique(high << 32 | low, return_inverse=True)
        self._has_id = block.user_ids.is_valid().to_numpy(zero_copy_only=False)

        movie_idx, user_idx, rating = block.marked(roles)
        has_movie = ~np.isnan(self._n_movie)[movie_idx]
        self._movie = movie_idx[has_movie]
        self._user = user_idx[has_movie]
        self._centred = rating[has_movie] - mean
        self._n_user = np.bincount(user_idx, minlength=len(self._has_id))
        self._has_sum = np.bincount(self._user, minlength=len(self._has_id)) > 0
        if hot_user_sums is not None:
            hot_idx = pc.index_in(hot_user_sums["user_id"], block.user_ids)
            self._spread = hot_user_sums.filter(hot_idx.is_valid())
            self._spread_at = hot_idx.drop_null().to_numpy()
            self._n_user[self._spread_at] = self._spread["n"].to_numpy()

    def sums_of(self, user_ids: pa.Array, names: Sequence[str]) -> pa.Table:
        """Return the given users' rating counts and per-penalty residual sums in this block."""
        user_idx = pc.index_in(user_ids, self._block.user_ids).drop_null().to_numpy()
        sums = [
            self._n_user[user_idx].astype(float),
            *(total[user_idx] for _, total in self._totals()),
        ]
        columns = (pa.array(column, mask=np.isnan(column)) for column in sums)
        key_columns = pa.repeat(
            self._block.rows["block"][0], len(user_idx)
        ), self._block.user_ids.take(user_idx)
        return pa.table([*key_columns, *columns], ["block", "user_id", *names])

    def users(self) -> pa.Table:
        """Build the rows for ``ByUser.refit``. Only a hot user's first block emits that user."""
        effects = [b_user for _, b_user in self._effects()]
        emit_mask = np.ones(len(self._n_user), bool)
        if self._spread is not None:
            block_id = self._block.rows["block"][0].as_py()
            emit_mask[self._spread_at] = self._spread["block"].to_numpy() == block_id
        user_columns = {
            "user_id": self._block.user_ids.filter(emit_mask),
            "n_user": self._n_user[emit_mask],
            "b_user": _to_list_array(effects).filter(emit_mask),
        }
        cell_totals = [self._cell_totals(b_user) for b_user in effects]
        return _union_tables(
            user_columns,
            {"cell": self._cells, "user_total": _to_list_array(cell_totals)},
        )

    def errors(self, n_full: int) -> pa.Table:
        """Build the rows for ``ByUser.sweep``."""
        movie_idx, user_idx, rating = self._block.marked([TEST])
        test_cells, cell_idx, n_test = np.unique(
            self._cell[movie_idx], return_inverse=True, return_counts=True
        )
        cell_totals = np.empty((n_full, len(self._cells)))
        mean_errors = np.empty((n_full, len(test_cells)))
        centred, squared_errors = rating - self._mean, []
        for penalty_idx, (b_movie, b_user) in enumerate(self._effects()):
            movie_residual = centred - b_movie[movie_idx]
            error, cell_residual = (
                movie_residual - np.where(self._has_id, b_user, np.nan)[user_idx],
                np.nan,
            )
            if penalty_idx < n_full:
                cell_totals[penalty_idx], mean_errors[penalty_idx] = (
                    self._cell_totals(b_user),
                    np.bincount(cell_idx, error) / n_test,
                )
                cell_residual = error - mean_errors[penalty_idx][cell_idx]
            squared_errors += [
                np.square(residual).sum()
                for residual in (centred, movie_residual, error, cell_residual)
            ]
        return _union_tables(
            {"cell": self._cells, "user_total": _to_list_array(cell_totals)},
            {
                "cell": self._cells[test_cells],
                "n_test": n_test,
                "mean_error": _to_list_array(mean_errors),
            },
            {"n_test": [len(rating)], "squares": [squared_errors]},
        )

    def _totals(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for penalty in self._penalties:
            b_movie = self._excess / (self._n_movie + penalty)
            residual_sum = np.bincount(
                self._user, self._centred - b_movie[self._movie], len(self._n_user)
            )
            yield b_movie, np.where(self._has_sum, residual_sum, np.nan)

    def _effects(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for penalty_idx, (b_movie, residual_sum) in enumerate(self._totals()):
            if self._spread is not None:
                residual_sum[self._spread_at] = self._spread[
                    f"total{penalty_idx}"
                ].to_numpy()
            yield b_movie, residual_sum / (self._n_user + self._penalties[penalty_idx])

    def _cell_totals(self, b_user: np.ndarray) -> np.ndarray:
        filled_effects = np.where(self._has_id & ~np.isnan(b_user), b_user, 0.0)
        movie_totals = np.bincount(
            self._movie, filled_effects[self._user], len(self._cell)
        )
        return np.bincount(self._cell, movie_totals)


def _to_list_array(values_by_penalty: Sequence[np.ndarray]) -> pa.ListArray:
    rows = np.asarray(values_by_penalty, float).T
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def _union_tables(*tables: dict) -> pa.Table:
    """Union tables with different schemas by column name, filling missing columns with nulls."""
    return pa.concat_tables(
        map(pa.table, tables), promote_options="default"
    ).combine_chunks()
