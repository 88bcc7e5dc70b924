"""Additive rating model: a global mean plus movie, user, release year and genres effects."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when, zeroifnull

from halfstar.functions.numbers import double, snap_to_zero
from halfstar.models.store import prune_model_tables, read_model_artifacts, write_parts
from halfstar.operators.lookup import attach, can_broadcast, narrowed_to
from halfstar.operators.novelty import novelty
from halfstar.session import create_small_dataframe, union_all
from halfstar.storage.bucketed import Bucketed, Buckets
from halfstar.storage.published import (
    get_current_version,
    find_current_version,
    new_version,
)
from halfstar.storage.scratch import materialize_bucketed
from halfstar.storage.sized import Sized, compute_stats

# The join key of each term, in fitting order.
TERM_KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "year": "release_year",
    "genres": "genres",
}
CATEGORY_TERMS = ("year", "genres")


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model with up to four terms. Predictions are never clamped to a rating scale.

    Each term's table has its join key, the rating count ``n_<term>`` and the effect ``b_<term>``.
    With four terms, the movie table also has ``release_year`` and ``genres``; null is a valid
    join key for both.
    """

    mean: float | None
    n: int
    penalty: float | None
    tables: dict[str, Sized]

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the tables belong to."""
        return self.tables["movie"].rows.sparkSession

    def movie_terms(self, keep: Sequence[str] = ()) -> Sized:
        """Denormalize all movie-level effects into one table, so ratings need only a single join.

        ``keep`` lists additional columns of the movie table to include.
        """
        movies = self.tables["movie"]
        terms = [term for term in CATEGORY_TERMS if term in self.tables]
        categories = {TERM_KEYS[term]: self.tables[term] for term in terms}
        columns = [
            "movie_id",
            "n_movie",
            "b_movie",
            *(f"b_{term}" for term in terms),
            *keep,
        ]
        return movies.map(
            lambda df: attach(df, categories, null_is_key=True).select(columns)
        )

    def in_buckets(self) -> "EffectsModel":
        """Return a model optimized for repeated batch scoring, like one returned by ``load``.

        The user and movie tables are bucketed if they are too large to broadcast.
        """

        def bucket_if_needed(term: str, table: Sized) -> Sized:
            if (
                term in CATEGORY_TERMS
                or can_broadcast(table)
                or isinstance(table, Bucketed)
            ):
                return table
            buckets = Buckets.to_hold(table, TERM_KEYS[term])
            return materialize_bucketed(buckets.gather(table.rows), buckets)

        return replace(
            self,
            tables={term: bucket_if_needed(term, t) for term, t in self.tables.items()},
        )

    def look_up(self, pairs_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Join the effects on ``user_id`` and ``movie_id``. Unseen IDs get nulls."""
        joined_df = attach(pairs_df, self._by_key("user"))
        if "movie" not in self.tables:
            return joined_df
        categories = self._by_key(*CATEGORY_TERMS)
        if all(map(can_broadcast, categories.values())):
            return attach(
                joined_df, {"movie_id": self.movie_terms(keep)}, like=pairs_df
            )
        # Joining the categories to the movie table would shuffle it and lose its bucketing.
        joined_df = attach(
            attach(joined_df, self._by_key("movie"), like=pairs_df),
            categories,
            null_is_key=True,
        )
        masked_effects = {
            f"b_{t}": when(isnotnull("n_movie"), col(f"b_{t}")) for t in CATEGORY_TERMS
        }
        return joined_df.withColumns(masked_effects)

    def prediction(self, n_effects: int | None = None) -> Column:
        """Sum the mean and the first ``n_effects`` effects (default all) on ``look_up`` output."""
        terms = list(self.tables)[:n_effects]
        return sum((col(f"b_{term}") for term in terms), double(self.mean))

    def predict(self, pairs_df: DataFrame) -> DataFrame:
        """Add ``pred``, which is null unless both the user and the movie were seen in training."""
        return self.look_up(pairs_df).select(
            *pairs_df.columns, self.prediction().alias("pred")
        )

    def narrowed_to(self, pairs_df: DataFrame) -> "EffectsModel":
        """Return the model with most of the users and movies absent from ``pairs_df`` pruned."""
        return replace(self, tables=prune_model_tables(self.tables, pairs_df))

    def predict_with_fallback(
        self, pairs_df: DataFrame, catalogue: DataFrame
    ) -> DataFrame:
        """Add ``pred`` and its ``basis`` to every row, defaulting unknown effects to zero.

        Year and genres come from the catalogue, so they also apply to movies without ratings. A
        movie missing from the catalogue gets the effects of the null year and null genres. If the
        model has no penalty, all predictions are null.
        """
        joined_df = attach(pairs_df, self._by_key("user"))
        movies = self.tables["movie"].select("movie_id", "n_movie", "b_movie")
        joined_df = attach(joined_df, {"movie_id": movies}, like=pairs_df)
        if categories := self._by_key(*CATEGORY_TERMS):
            catalogue_lookup = {
                "movie_id": compute_stats(catalogue.select("movie_id", *categories))
            }
            joined_df = attach(
                joined_df, narrowed_to(pairs_df, catalogue_lookup), like=pairs_df
            )
            joined_df = attach(joined_df, categories, null_is_key=True)
        mean = double(None if self.penalty is None else self.mean)
        pred = sum((zeroifnull(f"b_{term}") for term in self.tables), mean)
        basis = novelty(isnotnull("n_user"), isnotnull("n_movie"))
        return joined_df.select(
            *pairs_df.columns, basis.alias("basis"), pred.alias("pred")
        )

    def as_table(self) -> DataFrame:
        """Return the model as rows of ``term``, ``term_key``, ``n``, ``lam`` and ``effect``."""
        schema = "term string, term_key string, n long, effect double"
        term_dfs = [
            create_small_dataframe(
                self.spark, [("mean", None, self.n, self.mean)], schema
            )
        ]
        for term, table in self.tables.items():
            key = col(TERM_KEYS[term]).cast("string")
            term_df = table.rows.select(lit(term), key, f"n_{term}", f"b_{term}")
            term_dfs.append(term_df.toDF(*term_dfs[0].columns))
        penalty = double(self.penalty)
        effect = snap_to_zero(col("effect"))
        return union_all(term_dfs).select(
            "term", "term_key", "n", penalty.alias("lam"), effect.alias("effect")
        )

    def save(self, path: str) -> None:
        """Replace the model at ``path``. Readers see the old version until the write completes."""
        if None in (self.mean, self.penalty) and find_current_version(self.spark, path):
            raise ValueError(
                f"too few ratings to fit and tune a model; keeping the one at {path}"
            )
        with new_version(self.spark, path) as version_dir:
            metadata = {"mean": self.mean, "n": self.n, "penalty": self.penalty}
            write_parts(self.spark, version_dir, metadata, self.tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EffectsModel":
        """Load the current model at ``path``. Neither the ratings nor the catalogue is required."""
        metadata, tables = read_model_artifacts(spark, get_current_version(spark, path))
        return cls(**metadata, tables=tables)

    def _by_key(self, *terms: str) -> dict[str, Sized]:
        return {
            TERM_KEYS[term]: self.tables[term] for term in terms if term in self.tables
        }


def effect_report(effects_df: DataFrame, term: str) -> DataFrame:
    """Select a term's key, ``n`` and effect for reporting, snapping near-zero effects to zero."""
    effect = snap_to_zero(col(f"b_{term}")).alias(f"b_{term}")
    return effects_df.select(TERM_KEYS[term], col(f"n_{term}").alias("n"), effect)
