"""Tune the regularization penalty of the additive model on a holdout set."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain, product
from typing import TypeVar

import numpy as np
from numpy.polynomial import Chebyshev
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    isnull,
    lit,
    posexplode,
)

from halfstar.functions.aggregates import per_penalty_array, rmse
from halfstar.models.by_user import ByUser
from halfstar.models.fitting import (
    EffectsGrid,
    MovieTotals,
    compute_cell_residuals,
    fit_categories,
    fit_cells,
    fit_users,
    compute_movie_totals,
    user_effects,
)
from halfstar.operators.colocated import Colocated
from halfstar.operators.enrich import select_model_columns
from halfstar.operators.lookup import attach, broadcast_limit, can_broadcast
from halfstar.session import run_concurrently, create_small_dataframe
from halfstar.storage.sized import BYTES_PER_ROW, BYTES_PER_VALUE

# Errors are rounded to this many decimals, so that floating-point noise can't break a tie.
ERROR_DECIMALS = 10
INTERPOLATION_NODES = 16
SEARCH_POINTS = 20_001
# An approximate user count is enough, since it affects only the execution plan, not the results.
USER_COUNT_ERROR = 0.1
BYTES_PER_USER = BYTES_PER_ROW + 3 * BYTES_PER_VALUE

Choice = TypeVar("Choice")


@dataclass(frozen=True)
class Curve:
    """The RMSE of each penalty on ``n`` holdout ratings, or None if any could not be scored."""

    n: int
    errors: Mapping[float, float | None]

    @property
    def best(self) -> float | None:
        """The penalty with the lowest error, or None if all errors are missing."""
        return argmin_error(self.errors)

    def only(self, penalties: Sequence[float]) -> "Curve":
        """Return the curve restricted to the given penalties."""
        return Curve(self.n, {penalty: self.errors[penalty] for penalty in penalties})

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per penalty, with columns ``lam``, ``n``, ``rmse`` and ``is_best``."""
        best = self.best
        rows = [(lam, self.n, error, lam == best) for lam, error in self.errors.items()]
        return create_small_dataframe(
            spark, rows, "lam double, n long, rmse double, is_best boolean"
        )


def argmin_error(errors: Mapping[Choice, float | None]) -> Choice | None:
    """Return the key with the lowest error, ignoring missing errors. Ties go to the smallest key."""
    scored = [
        (round(e, ERROR_DECIMALS), choice)
        for choice, e in errors.items()
        if e is not None
    ]
    return min(scored)[1] if scored else None


def explode_penalties(
    penalties: Sequence[float | None], index_col: str, penalty_col: str
) -> Column:
    """Explode to one row per penalty. If an aggregation follows, the copies are never shuffled."""
    return posexplode(per_penalty_array("{lam}", penalties)).alias(
        index_col, penalty_col
    )


def compute_error_curves(
    grid: EffectsGrid, holdout: DataFrame, *model_sizes: int
) -> list[Curve]:
    """Compute the grid's error curve for each number of effects in ``model_sizes``, in one scan."""
    return _aggregate_error_curves(
        grid, grid.look_up(select_model_columns(holdout)), model_sizes
    )


def _aggregate_error_curves(
    grid: EffectsGrid, joined_df: DataFrame, model_sizes: Sequence[int]
) -> list[Curve]:
    rmse_cols = [
        rmse(col("rating") - grid.prediction(col("slot"), k)) for k in model_sizes
    ]
    metrics = (
        joined_df.select("*", explode_penalties(grid.penalties, "slot", "lam"))
        .groupBy("slot")
        .agg(count("*").alias("n"), array(*rmse_cols).alias("errors"))
        .collect()
    )
    n = metrics[0].n if metrics else 0
    default_errors = dict.fromkeys(grid.penalties)
    return [
        Curve(
            n,
            default_errors
            | {grid.penalties[row.slot]: row.errors[i] for row in metrics},
        )
        for i in range(len(model_sizes))
    ]


@dataclass(frozen=True)
class TuningSet:
    """Training and test data for fitting and evaluating penalty grids."""

    movies: MovieTotals
    train: DataFrame
    test: DataFrame

    @staticmethod
    def of(
        train: DataFrame,
        test: DataFrame,
        catalogue: DataFrame | None,
        n_penalties: int,
        by_user: ByUser | None = None,
    ) -> "TuningSet":
        """Build a tuning set, partitioned by user unless the grid's user effects can be broadcast.

        The four-effect model requires a catalogue. See ``sweep`` for ``by_user``.
        """
        movie_totals, [n_users] = run_concurrently(
            train.sparkSession,
            lambda: compute_movie_totals(train, catalogue),
            train.agg(approx_count_distinct("user_id", USER_COUNT_ERROR)).first,
        )
        estimated_bytes = n_users * (BYTES_PER_USER + n_penalties * BYTES_PER_VALUE)
        if estimated_bytes <= broadcast_limit(train.sparkSession):
            return TuningSet(movie_totals, train, test)
        return UserBlockedDataset(
            movie_totals, train, test, by_user or ByUser(train, test)
        )

    def curves(self, grids: Mapping[int, Sequence[float]]) -> dict[int, Curve]:
        """Compute an error curve per model size (0, 1, 2 or 4 effects), fitting the users once."""
        # The four-effect penalties come first, so that they have the same indices in every table.
        full_penalties = list(dict.fromkeys(grids.get(4, ())))
        penalties = list(dict.fromkeys(chain(full_penalties, *grids.values())))
        curves = zip(
            grids, self._score(penalties, len(full_penalties), list(grids)), strict=True
        )
        return {size: curve.only(grids[size]) for size, curve in curves}

    def for_look_ups(self) -> "TuningSet":
        """Return the same data, partitioned as needed for ``fit_users`` and ``look_up``."""
        return self

    def fit_users(self, penalties: Sequence[float]) -> EffectsGrid:
        """Fit the two-effect model for every penalty."""
        return fit_users(self.train, self.movies, penalties)

    def look_up(self, grid: EffectsGrid) -> DataFrame:
        """Join the test rows with the columns required by ``grid.prediction``."""
        return grid.look_up(select_model_columns(self.test))

    def _score(
        self, penalties: list[float], n_full: int, model_sizes: list[int]
    ) -> list[Curve]:
        grid = self.fit_users(penalties)
        if n_full:
            full_model_grid = (
                grid if n_full == len(penalties) else grid.only(penalties[:n_full])
            )
            grid = replace(
                grid,
                tables=fit_categories(self.train, full_model_grid).tables | grid.tables,
            )
        return _aggregate_error_curves(grid, self.look_up(grid), model_sizes)


@dataclass(frozen=True)
class UserBlockedDataset(TuningSet):
    """A tuning set that aggregates errors within user blocks, without materializing user effects."""

    by_user: ByUser

    def for_look_ups(self) -> TuningSet:
        return GatheredSet.gather(self.movies, self.train, self.test)

    def _score(
        self, penalties: list[float], n_full: int, model_sizes: list[int]
    ) -> list[Curve]:
        self.by_user.gather(self.movies.n)
        sums_df = self.by_user.sweep(
            self.movies.table.rows, self.movies.mean, penalties, n_full
        ).rows
        block_stats = (
            sums_df.filter(isnull("cell")).select("n_test", "squares").collect()
        )
        if not (n := sum(block.n_test for block in block_stats)):
            return [Curve(0, dict.fromkeys(penalties))] * len(model_sizes)
        totals = np.sum([block.squares for block in block_stats], axis=0).reshape(
            len(penalties), -1
        )
        sse_by_size = dict(zip((0, 1, 2, 4), totals.T, strict=True))
        if n_full:
            sse_by_size[4][:n_full] += self._between_cells(sums_df, penalties[:n_full])

        def build_curve(size: int) -> Curve:
            errors = (
                None if np.isnan(e) else float(e)
                for e in np.sqrt(sse_by_size[size] / n)
            )
            return Curve(n, dict(zip(penalties, errors, strict=True)))

        return list(map(build_curve, model_sizes))

    def _between_cells(self, sums_df: DataFrame, penalties: list[float]) -> np.ndarray:
        """Compute the between-cell sum of squared errors for each penalty.

        Year and genre effects are constant within a cell, so they affect only its mean error.
        """
        grid = EffectsGrid(tuple(penalties), self.movies, {})
        cells = compute_cell_residuals(grid, sums_df)
        offset = per_penalty_array("b_year[{i}] + b_genres[{i}]", penalties).alias(
            "shift"
        )
        offsets_df = (
            fit_cells(grid, cells)
            .stored()
            .with_categories(cells.rows)
            .select("cell", offset)
        )
        test_cells_df = sums_df.dropna(subset="mean_error").join(offsets_df, "cell")
        sse = per_penalty_array(
            "sum(n_test * pow(mean_error[{i}] - shift[{i}], 2))", penalties
        )
        return np.array(test_cells_df.agg(sse).first()[0], float)


@dataclass(frozen=True)
class GatheredSet(TuningSet):
    """Training and test rows with their movie totals, co-partitioned by user in one shuffle.

    A user's effects for a whole grid are much wider than their ratings, so they are computed and
    joined to the test rows within the user's bucket.
    """

    train: Colocated
    test: Colocated

    @classmethod
    def gather(
        cls, movie_totals: MovieTotals, train: DataFrame, test: DataFrame
    ) -> "GatheredSet":
        """Shuffle and materialize the valid ratings. ``movie_totals`` must come from ``train``."""
        tables = (
            movie_totals.table.select("movie_id", "n_movie", "movie_excess"),
            movie_totals.table,
        )

        def join_movie_totals(*splits: DataFrame) -> list[DataFrame]:
            return [
                attach(df, {"movie_id": t}, like=train) for df, t in zip(splits, tables)
            ]

        # Joining after the shuffle keeps rows narrow, but only a broadcast join preserves bucketing.
        join_after_shuffle = all(map(can_broadcast, tables))
        splits = select_model_columns(train), select_model_columns(test).withColumn(
            "held", lit(True)
        )
        train_df, test_df = splits if join_after_shuffle else join_movie_totals(*splits)
        colocated = Colocated.of(
            train_df.unionByName(test_df, True), "user_id", movie_totals.n, like=train
        )
        splits = colocated.rows.filter("held IS NULL"), colocated.rows.filter("held")
        train_df, test_df = join_movie_totals(*splits) if join_after_shuffle else splits
        return cls(
            movie_totals,
            colocated.having(movie_totals.centre(train_df)),
            colocated.having(test_df),
        )

    def fit_users(self, penalties: Sequence[float]) -> EffectsGrid:
        users = self.train.aggregate(*user_effects(penalties))
        return EffectsGrid(tuple(penalties), self.movies, {"user": users})

    def look_up(self, grid: EffectsGrid) -> DataFrame:
        return grid.with_categories(self.test.attach(grid.tables["user"]))


def sweep(
    train: DataFrame,
    test: DataFrame,
    catalogue: DataFrame | None,
    penalties: Sequence[float],
    by_user: ByUser | None = None,
) -> Curve:
    """Compute the test errors of the two-effect model, or the four-effect model given a catalogue.

    Pass a ``by_user`` built from the same training and test rows to reuse the shuffle in a refit.
    """
    model_size = 2 if catalogue is None else 4
    tuning_set = TuningSet.of(train, test, catalogue, len(penalties), by_user)
    return tuning_set.curves({model_size: penalties})[model_size]


def sweep_penalty_pairs(
    train: DataFrame, test: DataFrame, penalties: Sequence[float]
) -> DataFrame:
    """Compute the two-effect model's test error for every pair of movie and user penalties.

    The user penalty only rescales a user's effect, so one fit per movie penalty is enough.
    """
    tuning_set = TuningSet.of(train, test, None, len(penalties)).for_look_ups()
    grid = tuning_set.fit_users(penalties)
    penalty_index = col("slot")
    n_user = col("n_user")
    b_user = (
        col("b_user")[penalty_index]
        * (n_user + col("lam_movie"))
        / (n_user + col("lam_user"))
    )
    metrics_df = (
        tuning_set.look_up(grid)
        .select("*", explode_penalties(penalties, "slot", "lam_movie"))
        .select("*", explode_penalties(penalties, "user_slot", "lam_user"))
        .groupBy("slot", "user_slot")
        .agg(rmse(col("rating") - grid.prediction(penalty_index, 1) - b_user))
    )
    errors = dict.fromkeys(product(penalties, repeat=2))
    errors |= {
        (penalties[i], penalties[j]): error for i, j, error in metrics_df.collect()
    }
    best = argmin_error(errors)
    return create_small_dataframe(
        train.sparkSession,
        [(*pair, error, pair == best) for pair, error in errors.items()],
        "lam_movie double, lam_user double, rmse double, is_best boolean",
    )


def refine_penalty(
    train: DataFrame, test: DataFrame, low: float, high: float
) -> tuple[float | None, float | None]:
    """Return the two-effect model's best penalty in ``[low, high]`` and its test error.

    The squared error is smooth enough in ``log(1 + penalty)`` that polynomial interpolation at a
    few Chebyshev nodes matches it to about ten digits. One grid fit therefore finds the global
    minimum, and a second fit measures the error there.
    """
    tuning_set = TuningSet.of(train, test, None, INTERPOLATION_NODES)

    def evaluate_penalties(penalties: Sequence[float]) -> list[float | None]:
        curve = tuning_set.curves({2: penalties})[2]
        return [curve.errors[penalty] for penalty in penalties]

    domain = np.log1p([low, high])
    nodes = np.interp(
        np.polynomial.chebyshev.chebpts2(INTERPOLATION_NODES), [-1, 1], domain
    )
    errors = evaluate_penalties(np.expm1(nodes).tolist())
    if None in errors:
        return None, None
    polynomial = Chebyshev.fit(nodes, np.square(errors), INTERPOLATION_NODES - 1)
    log_penalties, squared_errors = polynomial.linspace(SEARCH_POINTS)
    best = float(np.clip(np.expm1(log_penalties[squared_errors.argmin()]), low, high))
    return best, evaluate_penalties([best])[0]
