"""Command-line interface. See ``python -m halfstar --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.selection import compare_settings
from halfstar.operators.enrich import with_release_year
from halfstar.operators.splits import split_ratings
from halfstar.plans import (
    analysis,
    census,
    ingest,
    prepare,
    refresh,
    release,
    scoring,
    training,
)
from halfstar.plans.growing_splits import add_to_splits, read_growing_splits
from halfstar.queries import (
    effects,
    explore,
    recommenders,
    splits,
    streams,
    tuning,
    updates,
)
from halfstar.queries import ingest as ingest_queries
from halfstar.session import create_cli_session
from halfstar.settings import DEFAULT_SETTINGS, Settings, build_penalty_grid
from halfstar.sources.archives import read_archives
from halfstar.sources.delimited import read_lines
from halfstar.sources.schemas import MOVIES, TABLE_SCHEMAS
from halfstar.sources.tables import read_ratings_and_catalogue, read_table
from halfstar.storage.progress import file_stamp
from halfstar.storage.published import publish

QUERY_MODULES = (
    ingest_queries,
    splits,
    explore,
    effects,
    tuning,
    recommenders,
    updates,
    streams,
)
RESULTS_FOLDER = "results"
DISPLAY_WIDTH = 40


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``halfstar.queries``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.run is None:
        for name, function in sorted(get_query_registry().items()):
            print(f"{name}: {inspect.getdoc(function)}")
        return
    options.run(create_cli_session(), options).show(truncate=DISPLAY_WIDTH)


def _analyze(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run or resume the full analysis on a folder of zip files."""
    settings = _build_settings(options)
    members = tuple(options.members)
    return analysis.analyze_folder(
        spark, options.zip_folder, options.output, settings, members
    )


def _ingest_archives(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest a folder of zip files into one table of ratings with titles and genres."""
    archives_df = read_archives(spark, options.zip_folder)
    return ingest.ingest_archives(archives_df, options.output, tuple(options.members))


def _scan_member(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract one member from every zip file in a folder and write its numbered lines."""
    archives_df = read_archives(spark, options.zip_folder)
    lines_df = ingest.scan_member(archives_df, options.member, options.output)
    return publish(lines_df, f"{options.output}/{RESULTS_FOLDER}/member_lines")


def _ingest_ratings(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a folder of rating text files."""
    return ingest.ingest_ratings(
        read_lines(spark, options.rating_folder), options.output
    )


def _ingest_movies(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a folder of catalogue text files."""
    return ingest.ingest_movies(read_lines(spark, options.movie_folder), options.output)


def _split(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest folders of text files and write train, test and validation sets."""
    line_dfs = [
        read_lines(spark, folder)
        for folder in (options.rating_folder, options.movie_folder)
    ]
    return prepare.ingest_and_split(*line_dfs, options.output, _build_settings(options))


def _add_to_splits(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add a Parquet table of ratings to existing splits without rewriting finalized rows."""
    ratings_df = spark.read.schema(TABLE_SCHEMAS["ratings"]).parquet(options.ratings)
    batch_id = str(file_stamp(spark, options.ratings))
    add_to_splits(ratings_df, batch_id, options.output, _build_settings(options))
    return read_growing_splits(spark, options.output).groupBy("split").count()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a folder of Parquet tables and write its result."""
    query = get_query_registry()[options.name]
    needs_output_dir = "output_dir" in inspect.signature(query).parameters
    result_df = query(
        spark, options.data_dir, *([options.output] if needs_output_dir else [])
    )
    return publish(result_df, f"{options.output}/{RESULTS_FOLDER}/{options.name}")


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score a Parquet table of (user_id, movie_id) pairs with a saved model, without refitting."""
    pairs_df = spark.read.parquet(options.pairs)
    if options.catalogue is None:
        return scoring.score_pairs(options.model, pairs_df, options.output)
    catalogue_df = with_release_year(
        spark.read.schema(MOVIES).parquet(options.catalogue)
    )
    return scoring.score_requests(options.model, pairs_df, catalogue_df, options.output)


def _retrain(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Retune on updated tables and replace the output folder's model if the new one is better."""
    tables = (
        read_table(spark, options.data_dir, name) for name in release.INPUT_TABLES
    )
    return release.retrain_and_release(
        *tables, options.output, _build_settings(options)
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge a feed and catalogue updates into the output folder's tables, and refit its model."""
    feed_df = spark.read.schema(TABLE_SCHEMAS["rating_feed"]).parquet(options.feed)
    updates_df = spark.read.schema(TABLE_SCHEMAS["movie_updates"]).parquet(
        options.updates
    )
    penalty = training.read_model(spark, options.output).penalty
    refresh.refresh_model(feed_df, updates_df, options.output, penalty=penalty)
    return training.read_model(spark, options.output).as_table()


def _fold_in(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fold new users and movies from a Parquet feed into a saved factor model."""
    feed_df = spark.read.schema(TABLE_SCHEMAS["rating_feed"]).parquet(options.feed)
    return scoring.add_newcomers(options.model, feed_df, options.output)


def _census(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally count ratings, users and movies in a Parquet folder, reading only new files."""
    return census.update_census(spark, options.rating_folder, options.output)


def _compare_settings(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Tune hyperparameters of the factor, neighbour and content models on the test set."""
    ratings_df, catalogue_df = read_ratings_and_catalogue(spark, options.data_dir)
    rating_splits = split_ratings(ratings_df, options.seed, options.holdout_share)
    trials_df = compare_settings(rating_splits.train, rating_splits.test, catalogue_df)
    return publish(trials_df, f"{options.output}/{RESULTS_FOLDER}/settings").filter(
        "is_best"
    )


def _build_settings(options: argparse.Namespace) -> Settings:
    field_names = {field.name for field in fields(Settings)}
    return Settings(
        **{name: value for name, value in vars(options).items() if name in field_names}
    )


class _Grid(argparse.Action):
    """Argparse action that expands start, stop and step values into a penalty grid."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        try:
            setattr(namespace, self.dest, build_penalty_grid(*values))
        except ValueError as error:
            raise argparse.ArgumentError(self, str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        subparser.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
        return subparser

    analyze_cmd = add_command("analyze", _analyze, "zip_folder")
    archives_cmd = add_command("ingest-archives", _ingest_archives, "zip_folder")
    add_command("scan-member", _scan_member, "zip_folder", "member")
    add_command("ingest-ratings", _ingest_ratings, "rating_folder")
    add_command("ingest-movies", _ingest_movies, "movie_folder")
    split_cmd = add_command("split", _split, "rating_folder", "movie_folder")
    add_to_splits_cmd = add_command("add-to-splits", _add_to_splits, "ratings")
    score_cmd = add_command("score", _score, "model", "pairs")
    score_cmd.add_argument(
        "--catalogue", help="Parquet table of movies, to answer for new ids too"
    )
    retrain_cmd = add_command("retrain", _retrain, "data_dir")
    add_command("refresh", _refresh, "feed", "updates")
    add_command("fold-in", _fold_in, "model", "feed")
    add_command("census", _census, "rating_folder")
    compare_cmd = add_command("compare-settings", _compare_settings, "data_dir")
    query_cmd = add_command("query", _query)
    query_cmd.add_argument("name", choices=sorted(get_query_registry()), metavar="name")
    query_cmd.add_argument("data_dir")
    for subparser in (analyze_cmd, archives_cmd):
        subparser.add_argument(
            "--members", nargs=2, default=ingest.MEMBERS, metavar=("RATINGS", "MOVIES")
        )
    for subparser in (
        analyze_cmd,
        split_cmd,
        add_to_splits_cmd,
        compare_cmd,
        retrain_cmd,
    ):
        subparser.add_argument("--seed", type=int, default=DEFAULT_SETTINGS.seed)
        subparser.add_argument(
            "--holdout-share", type=float, default=DEFAULT_SETTINGS.holdout_share
        )
    analyze_cmd.add_argument(
        "--target-rmse", type=float, default=DEFAULT_SETTINGS.target_rmse
    )
    for subparser, model_size in product((analyze_cmd, retrain_cmd), ("two", "four")):
        subparser.add_argument(
            f"--{model_size}-effect-grid",
            action=_Grid,
            nargs=3,
            type=float,
            default=argparse.SUPPRESS,
            dest=f"{model_size}_effect_penalties",
            metavar=("START", "STOP", "STEP"),
            help=f"the penalties to try for the {model_size}-effect model",
        )
    return parser
