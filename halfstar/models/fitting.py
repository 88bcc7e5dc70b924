"""Fit the additive model in one pass per term, for a single penalty or a grid of penalties.

Each effect is the regularized mean of the residuals from the preceding terms (Koren 2010). A grid
is fitted all at once: every key holds an array with one effect per penalty, so the ratings are
scanned twice for two terms and three times for four, regardless of the grid size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from operator import methodcaller

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, when, zeroifnull

from halfstar.functions.aggregates import per_penalty_array, regularized_means
from halfstar.functions.numbers import double
from halfstar.models.by_user import ByUser, year_genres_cell_id
from halfstar.models.effects import CATEGORY_TERMS, TERM_KEYS, EffectsModel
from halfstar.operators.enrich import filter_valid_ratings, select_model_columns
from halfstar.operators.lookup import attach, lookup_and_cluster, can_broadcast
from halfstar.settings import DEFAULT_PENALTY
from halfstar.storage.scratch import materialize, materialize_groups
from halfstar.storage.sized import BYTES_PER_VALUE, Sized

# Residual after subtracting the global mean and the movie effect at penalty {lam}.
MOVIE_RESIDUAL_TEMPLATE = "centred - movie_excess / (n_movie + {lam})"
# Above this many penalties, a user's partial aggregates are larger than their input rows.
SMALL_GRID_SIZE = 4


@dataclass(frozen=True)
class MovieTotals:
    """The global mean of ``n`` ratings, plus per-movie aggregates.

    ``n_movie`` is the rating count and ``movie_excess`` is the sum of deviations from the mean.
    """

    mean: float | None
    n: int
    table: Sized

    @classmethod
    def of(
        cls, movie_sums: DataFrame, catalogue: DataFrame | None = None
    ) -> "MovieTotals":
        """Materialize ``aggregate_by_movie``-style rows, computing the mean in the same pass.

        If a catalogue is given, also join each movie's ``release_year`` and ``genres``.
        """
        if catalogue is not None:
            movie_sums = movie_sums.join(
                catalogue["movie_id", "release_year", "genres"], "movie_id", "left"
            )
        materialized = materialize(
            movie_sums, n=zeroifnull(F.sum("n_movie")), total=F.sum("total")
        )
        n = materialized.totals["n"]
        mean = materialized.totals["total"] / n if n else None
        excess = col("total") - col("n_movie") * double(mean)
        df = materialized.rows.withColumn("movie_excess", excess).drop("total")
        return cls(mean, n, materialized.derive(df))

    def centre(self, ratings: DataFrame) -> DataFrame:
        """Add a ``centred`` column holding the rating minus the global mean."""
        return ratings.withColumn("centred", col("rating") - double(self.mean))

    def effects(self, penalty: float | None) -> Sized:
        """Return the movie table with ``movie_excess`` replaced by the effect ``b_movie``."""
        df = self.table.rows.withColumn("b_movie", movie_effect(double(penalty)))
        return self.table.derive(df.drop("movie_excess"))


@dataclass(frozen=True)
class EffectsGrid:
    """Models for a penalty grid. Each ``b_<term>`` in ``tables`` is a per-penalty array."""

    penalties: tuple[float | None, ...]
    movies: MovieTotals
    tables: dict[str, Sized]

    def at(self, penalty: float | None) -> EffectsModel:
        """Return the model for a single penalty."""
        index = self.penalties.index(penalty)
        tables = {"movie": self.movies.effects(penalty)} | self._with_effects(
            lambda b: b[index]
        )
        return EffectsModel(self.movies.mean, self.movies.n, penalty, tables)

    def only(self, penalties: Sequence[float]) -> "EffectsGrid":
        """Return the grid restricted to the given penalties."""
        indices = [self.penalties.index(penalty) for penalty in penalties]
        tables = self._with_effects(lambda b: array(*(b[index] for index in indices)))
        return EffectsGrid(tuple(penalties), self.movies, tables)

    def stored(self) -> "EffectsGrid":
        """Materialize the year and genres effects of a four-term grid for reuse."""
        years, genres = (self.tables[term].rows for term in CATEGORY_TERMS)
        combined = materialize(years.unionByName(genres, allowMissingColumns=True))
        categories = {
            term: combined.derive(
                combined.rows.dropna(subset=f"n_{term}").select(df.columns)
            )
            for term, df in zip(CATEGORY_TERMS, (years, genres), strict=True)
        }
        return replace(self, tables=self.tables | categories)

    def look_up(self, pairs: DataFrame) -> DataFrame:
        """Join the columns required by ``prediction`` onto (``user_id``, ``movie_id``) pairs."""
        df = attach(
            pairs, {"movie_id": self.movies.table, "user_id": self.tables["user"]}
        )
        return self.with_categories(df)

    def with_categories(self, df: DataFrame) -> DataFrame:
        """Join year and genres effects onto rows that already have movie and user columns."""
        categories = {
            TERM_KEYS[t]: self.tables[t] for t in CATEGORY_TERMS if t in self.tables
        }
        return attach(df, categories, null_is_key=True)

    def prediction(self, penalty_index: Column | int, n_effects: int) -> Column:
        """Return the mean plus the first ``n_effects`` effects at ``penalty_index``.

        The result is null if any of those effects was only fitted for earlier penalties.
        """
        effects = [movie_effect(penalty_at(self.penalties, penalty_index))]
        effects += [get(f"b_{term}", penalty_index) for term in self.tables]
        return sum(effects[:n_effects], double(self.movies.mean))

    def _with_effects(self, selector) -> dict[str, Sized]:
        return {
            term: table.map(
                methodcaller("withColumn", f"b_{term}", selector(col(f"b_{term}")))
            )
            for term, table in self.tables.items()
        }


def movie_effect(penalty: Column) -> Column:
    """Return the regularized movie effect from ``MovieTotals`` columns, or null if unrated."""
    return when(col("n_movie") > 0, col("movie_excess") / (col("n_movie") + penalty))


def penalty_at(penalties: Sequence[float | None], index: Column | int) -> Column:
    """Return the penalty at ``index`` as a column."""
    return per_penalty_array("{lam}", penalties)[index]


def fit_effects(
    ratings: DataFrame,
    catalogue: DataFrame | None = None,
    penalty: float | None = DEFAULT_PENALTY,
    by_user: ByUser | None = None,
) -> EffectsModel:
    """Fit movie and user effects on valid ratings, plus year and genres if given a catalogue.

    ``by_user`` must contain the same ratings. If a penalty sweep has already grouped them by
    user, they are not shuffled again.
    """
    return fit_grid(ratings, catalogue, [penalty], by_user).at(penalty)


def fit_grid(
    ratings: DataFrame,
    catalogue: DataFrame | None,
    penalties: Sequence[float | None],
    by_user: ByUser | None = None,
) -> EffectsGrid:
    """Fit the same effects as ``fit_effects`` for multiple penalties at once."""
    movie_totals = compute_movie_totals(ratings, catalogue)
    if by_user is None or not by_user.is_gathered:
        grid = fit_users(ratings, movie_totals, penalties)
        return grid if catalogue is None else fit_categories(ratings, grid)
    sums = by_user.refit(movie_totals.table.rows, movie_totals.mean, penalties)
    users = sums.rows.dropna(subset="n_user").select("user_id", "n_user", "b_user")
    grid = EffectsGrid(tuple(penalties), movie_totals, {"user": sums.derive(users)})
    return (
        grid
        if catalogue is None
        else fit_cells(grid, compute_cell_residuals(grid, sums.rows))
    )


def aggregate_by_movie(ratings: DataFrame) -> DataFrame:
    """Return the count (``n_movie``) and sum (``total``) of valid ratings per movie."""
    aggregates = count("*").alias("n_movie"), F.sum("rating").alias("total")
    return filter_valid_ratings(ratings).groupBy("movie_id").agg(*aggregates)


def compute_movie_totals(
    ratings: DataFrame, catalogue: DataFrame | None = None
) -> MovieTotals:
    """Compute the global mean and per-movie aggregates (first scan)."""
    return MovieTotals.of(aggregate_by_movie(ratings), catalogue)


def fit_users(
    ratings: DataFrame, movie_totals: MovieTotals, penalties: Sequence[float | None]
) -> EffectsGrid:
    """Fit the user effects (second scan).

    Only two values per movie are joined onto the ratings, rather than one effect per penalty.
    """
    df = select_model_columns(ratings)
    lookups = {
        "movie_id": movie_totals.table.select("movie_id", "n_movie", "movie_excess")
    }
    if is_large_grid := len(penalties) > SMALL_GRID_SIZE:
        df = lookup_and_cluster(df, lookups, "user_id", movie_totals.n, like=ratings)
    else:
        df = attach(df, lookups, like=ratings)
    users = movie_totals.centre(df).groupBy("user_id").agg(*user_effects(penalties))
    size_upper_bound = Sized(
        users, movie_totals.n, movie_totals.n * len(penalties) * BYTES_PER_VALUE
    )
    if is_large_grid or can_broadcast(size_upper_bound):
        return EffectsGrid(tuple(penalties), movie_totals, {"user": materialize(users)})
    return EffectsGrid(
        tuple(penalties), movie_totals, {"user": materialize_groups(users, "user_id")}
    )


def user_effects(penalties: Sequence[float | None]) -> list[Column]:
    """Build the ``n_user`` and ``b_user`` aggregates over ``centred`` ratings and movie totals."""
    return [
        count("*").alias("n_user"),
        regularized_means(MOVIE_RESIDUAL_TEMPLATE, penalties).alias("b_user"),
    ]


def fit_categories(ratings: DataFrame, grid: EffectsGrid) -> EffectsGrid:
    """Add year and genres effects to a grid fitted with a catalogue (third scan).

    Both are derived from the residual sums per (year, genres) cell, which avoids joining string
    columns onto the ratings.
    """
    pairs = filter_valid_ratings(ratings).select("user_id", "movie_id")
    penalties = grid.penalties
    with_users = attach(pairs, {"user_id": grid.tables["user"]}, like=ratings)
    user_totals = with_users.groupBy("movie_id").agg(
        per_penalty_array("sum(b_user[{i}])", penalties).alias("user_total")
    )
    residual_template = (
        "sum(movie_excess * {lam} / (n_movie + {lam}) - zeroifnull(user_total[{i}]))"
    )
    cells = materialize(
        grid.movies.table.rows.join(user_totals, "movie_id", "left")
        .groupBy("release_year", "genres")
        .agg(
            F.sum("n_movie").alias("n"),
            per_penalty_array(residual_template, penalties).alias("residual"),
        )
    )
    return fit_cells(grid, cells)


def compute_cell_residuals(grid: EffectsGrid, sums: DataFrame) -> Sized:
    """Build the input to ``fit_cells``, including ``cell`` IDs, from a ``ByUser`` pass."""

    def per_penalty_column(template: str, name: str) -> Column:
        return per_penalty_array(template, grid.penalties).alias(name)

    per_cell = sums.dropna(subset="user_total").groupBy("cell")
    movie_residual = per_penalty_column(
        "sum(movie_excess * {lam} / (n_movie + {lam}))", "after_movie"
    )
    residual = per_penalty_column(
        "after_movie[{i}] - zeroifnull(user_total[{i}])", "residual"
    )
    return materialize(
        grid.movies.table.rows.groupBy("release_year", "genres")
        .agg(F.sum("n_movie").alias("n"), movie_residual)
        .withColumn("cell", year_genres_cell_id())
        .join(
            per_cell.agg(per_penalty_column("sum(user_total[{i}])", "user_total")),
            "cell",
            "left",
        )
        .select("cell", "release_year", "genres", "n", residual)
    )


def fit_cells(grid: EffectsGrid, cells: Sized) -> EffectsGrid:
    """Fit year and genres effects from each cell's ``residual`` sums and rating count ``n``."""
    penalties = grid.penalties

    def fit_term(df: DataFrame, term: str, residual_template: str) -> Sized:
        effects = regularized_means(residual_template, penalties, rows="sum(n)").alias(
            f"b_{term}"
        )
        n = F.sum("n").alias(f"n_{term}")
        return cells.derive(df.groupBy(TERM_KEYS[term]).agg(n, effects))

    years = fit_term(cells.rows, "year", "residual[{i}]")
    with_years = attach(cells.rows, {"release_year": years}, null_is_key=True)
    genres = fit_term(with_years, "genres", "residual[{i}] - n * b_year[{i}]")
    return replace(grid, tables=grid.tables | {"year": years, "genres": genres})
