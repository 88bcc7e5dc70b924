"""Incrementally update the stored ratings, movie catalogue and model.

Each step publishes a new version, so an interrupted run leaves the previous version active. Merges
are idempotent, and the resulting data does not depend on how changes are ordered or batched.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from halfstar.models.fitting import (
    MovieTotals,
    fit_categories,
    fit_users,
    aggregate_by_movie,
)
from halfstar.operators.enrich import select_model_columns
from halfstar.operators.upsert import (
    upsert_into_merged,
    upsert_movies,
    upsert_ratings,
    with_retractions,
)
from halfstar.plans.ingest import MOVIES_TABLE, RATINGS_TABLE
from halfstar.plans.training import MODEL_FOLDER
from halfstar.session import run_concurrently
from halfstar.settings import DEFAULT_PENALTY
from halfstar.storage.published import (
    INCREMENTAL_MARKER,
    get_current_layers,
    get_current_version,
    find_current_version,
    publish,
    read_layers,
    read_published,
)
from halfstar.storage.scratch import discard, materialize, scratch_scope

# Stored inside the ratings version directory, so each new version starts with no pending changes.
PENDING_CHANGES = "_changes"
# Compact the ratings once pending changes reach this fraction of the base rows or this many layers.
COMPACTION_SHARE = 0.2
COMPACTION_LAYERS = 100
MOVIE_SUMS = "_movie_sums"
# Up to this retracted amount per rating, rounding error in a movie's mean is at most about 1e-12.
MAX_CHURN_PER_RATING = 1e4


def merge_ratings(
    feed: DataFrame,
    output_dir: str,
    initial: DataFrame | None = None,
    keep: int | None = None,
) -> DataFrame:
    """Upsert feed events into the stored ratings, starting from ``initial`` if none are stored.

    The first merge writes the full table. Later merges write only the feed's latest ratings as
    incremental layers until compaction is due, so read the table with ``read_merged_ratings``. The
    ``status`` column reports what this merge did to each row. ``keep`` is passed to ``publish``.
    """
    spark = feed.sparkSession
    path = f"{output_dir}/{RATINGS_TABLE}"
    base = _read_stored_or_initial(spark, path, initial)
    if "event_id" not in base.columns or base is initial:
        return publish(upsert_ratings(base, feed), path, keep=keep)

    changes_path = f"{get_current_version(spark, path)}/{PENDING_CHANGES}"
    empty_df = base.limit(0)
    prior_changes = _read_stored_or_initial(spark, changes_path, empty_df)
    latest = materialize(upsert_ratings(empty_df, feed))
    changes = with_retractions(latest, base.union(prior_changes.select(base.columns)))
    changes = publish(changes, changes_path, marks=[INCREMENTAL_MARKER])
    discard(latest)
    merged = upsert_into_merged(base, prior_changes, changes)
    should_compact = (
        len(get_current_layers(spark, changes_path)) >= COMPACTION_LAYERS
        or prior_changes.count() + latest.n_rows >= COMPACTION_SHARE * base.count()
    )
    return publish(merged, path, keep=keep) if should_compact else merged


def read_merged_ratings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored ratings with all pending changes applied."""
    path = f"{output_dir}/{RATINGS_TABLE}"
    changes_path = f"{get_current_version(spark, path)}/{PENDING_CHANGES}"
    base = read_published(spark, path)
    if find_current_version(spark, changes_path) is not None:
        base = upsert_into_merged(
            base, read_published(spark, changes_path), base.limit(0)
        )
    return base.drop("status")


def get_current_movie_sums(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return ``aggregate_by_movie`` of the merged ratings, updating stored sums incrementally.

    Sums are stored inside the latest ratings version or layer they include, so each change is
    applied exactly once. The full ratings are scanned only after a rewrite, or when a movie's
    retractions are large enough to cause noticeable rounding error.
    """
    version = get_current_version(spark, f"{output_dir}/{RATINGS_TABLE}")
    layer_paths = [*get_current_layers(spark, f"{version}/{PENDING_CHANGES}"), version]
    sums_paths = [f"{layer_path}/{MOVIE_SUMS}" for layer_path in layer_paths]
    n_new_layers = next(
        (i for i, path in enumerate(sums_paths) if find_current_version(spark, path)),
        None,
    )
    if n_new_layers == 0:
        return read_published(spark, sums_paths[0])
    if n_new_layers:
        changes = read_layers(spark, layer_paths[:n_new_layers])
        sums = _apply_changes_to_sums(
            read_published(spark, sums_paths[n_new_layers]), changes
        )
        sums = materialize(sums, drift=F.max(col("churn") / col("n_movie")))
        if (sums.totals["drift"] or 0) <= MAX_CHURN_PER_RATING:
            return publish(sums.rows, sums_paths[0])
    sums = aggregate_by_movie(read_merged_ratings(spark, output_dir))
    return publish(sums.withColumn("churn", lit(0.0)), sums_paths[0])


def merge_movies(
    updates: DataFrame,
    output_dir: str,
    initial: DataFrame | None = None,
    keep: int | None = None,
) -> DataFrame:
    """Upsert updates into the stored catalogue, starting from ``initial`` if none is stored."""
    path = f"{output_dir}/{MOVIES_TABLE}"
    stored = _read_stored_or_initial(updates.sparkSession, path, initial)
    return publish(upsert_movies(stored, updates), path, keep=keep)


@scratch_scope()
def refresh_model(
    feed: DataFrame,
    updates: DataFrame,
    output_dir: str,
    *,
    initial_ratings: DataFrame | None = None,
    initial_movies: DataFrame | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> None:
    """Merge the rating feed and movie updates, then refit and replace the stored model.

    The result matches a fit from scratch. The global mean and movie effects come from
    ``get_current_movie_sums``. The remaining effects need a full scan of the ratings, because a
    movie's effect influences the effect of every user who rated it.
    """
    spark = feed.sparkSession
    ratings, catalogue = run_concurrently(
        spark,
        lambda: merge_ratings(feed, output_dir, initial_ratings),
        lambda: merge_movies(updates, output_dir, initial_movies),
    )
    training_df, movie_totals = run_concurrently(
        spark,
        lambda: materialize(select_model_columns(ratings)).rows,
        lambda: MovieTotals.of(
            get_current_movie_sums(spark, output_dir).drop("churn"), catalogue
        ),
    )
    grid = fit_categories(training_df, fit_users(training_df, movie_totals, [penalty]))
    grid.at(penalty).save(f"{output_dir}/{MODEL_FOLDER}")


def _apply_changes_to_sums(sums: DataFrame, changes: DataFrame) -> DataFrame:
    """Update per-movie sums. ``churn`` totals absolute retractions to bound the rounding error."""
    deltas = changes.filter("added IS NOT NULL").selectExpr(
        "movie_id",
        "bigint(retracted IS NULL) AS n_movie",
        "added - zeroifnull(retracted) AS total",
        "abs(zeroifnull(retracted)) AS churn",
    )
    agg_exprs = (F.sum(name).alias(name) for name in deltas.columns[1:])
    return sums.unionByName(deltas).groupBy("movie_id").agg(*agg_exprs)


def _read_stored_or_initial(
    spark: SparkSession, path: str, initial: DataFrame | None
) -> DataFrame:
    if initial is not None and find_current_version(spark, path) is None:
        return initial
    return read_published(spark, path)
