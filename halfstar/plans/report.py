"""Build and publish the tables of the exploratory data analysis report."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from halfstar.operators import explore
from halfstar.session import run_concurrently, union_all
from halfstar.storage.published import publish
from halfstar.storage.scratch import scratch_scope

EXPLORE_FOLDER = "explore"
# Maps each section to the SQL expressions for the overview's label, x and y columns.
OVERVIEW_SECTIONS = {
    "size": ("label", "NULL", "n"),
    "rating_distribution": ("NULL", "rating", "n"),
    "top_title_days": ("title", "unix_date(rating_date)", "n"),
    "top_genres": ("genres", "NULL", "n"),
    "mean_rating_by_year": ("NULL", "release_year", "mean_rating"),
    "year_trend": ("NULL", "point", "fit"),
    "movie_popularity_histogram": ("NULL", "bin", "n_movies"),
    "user_activity_histogram": ("NULL", "bin", "n_users"),
}


@scratch_scope()
def explore_report(
    ratings: DataFrame, catalogue: DataFrame, output_dir: str
) -> DataFrame:
    """Publish each section and return their union as ``section``, ``label``, ``x`` and ``y``.

    Pass only the development ratings: exploring the validation set would bias model selection.
    The ``columns`` and ``preview`` tables describe the input rows.
    """
    published = {}

    def publish_table(name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        published[name] = publish(build_df(), f"{output_dir}/{EXPLORE_FOLDER}/{name}")
        return published[name]

    build_yearly_means = partial(
        explore.mean_rating_by, ratings, catalogue, "release_year"
    )
    build_histogram = partial(explore.activity_histogram, ratings)
    builders = {
        "columns": lambda: explore.summarize_rating_columns(ratings, catalogue),
        "preview": lambda: explore.preview(ratings, catalogue),
        "size": lambda: _size(ratings),
        "rating_distribution": lambda: explore.rating_distribution(ratings),
        "top_title_days": lambda: explore.top_title_days(ratings, catalogue),
        "top_genres": lambda: explore.top_genres(ratings, catalogue),
        "year_trend": lambda: explore.year_trend(
            publish_table("mean_rating_by_year", build_yearly_means)
        ),
        "movie_popularity_histogram": lambda: build_histogram("movie_id", "n_movies"),
        "user_activity_histogram": lambda: build_histogram("user_id", "n_users"),
    }
    run_concurrently(
        ratings.sparkSession,
        *(partial(publish_table, *item) for item in builders.items()),
    )
    return union_all(
        published[section].select(
            lit(section).alias("section"),
            expr(label).cast("string").alias("label"),
            expr(x).cast("double").alias("x"),
            expr(y).cast("double").alias("y"),
        )
        for section, (label, x, y) in OVERVIEW_SECTIONS.items()
    )


def _size(ratings: DataFrame) -> DataFrame:
    labels = ["rows", "users", "movies"]
    return (
        explore.compute_distinct_counts(ratings)
        .toDF(*labels)
        .unpivot([], labels, "label", "n")
    )
