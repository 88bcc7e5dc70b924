"""End-to-end analysis as one resumable job, from zip archives to a model and leaderboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from halfstar.plans import ingest, training
from halfstar.plans.prepare import prepare_splits, read_splits
from halfstar.plans.report import explore_report
from halfstar.settings import DEFAULT_SETTINGS, Settings
from halfstar.sources.archives import ZIP_GLOB, read_archives
from halfstar.storage.progress import file_stamp, run_stages
from halfstar.storage.published import read_published


def analyze_folder(
    spark: SparkSession,
    zip_folder: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    members: tuple[str, str] = ingest.MEMBERS,
) -> DataFrame:
    """Run ``analyze`` on the zip files in a folder. Only the ingest stage opens them."""
    stamp = file_stamp(spark, zip_folder, ZIP_GLOB)
    return analyze(
        read_archives(spark, zip_folder), output_dir, settings, members, stamp
    )


def analyze(
    archives: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    members: tuple[str, str] = ingest.MEMBERS,
    stamp: tuple | None = None,
) -> DataFrame:
    """Ingest, split, explore, tune and validate, and return both leaderboards.

    Stages exchange data only through published tables. A rerun with the same archives and settings
    skips completed stages; any other run starts from the beginning. The archives are identified by
    ``stamp``, the ``file_stamp`` of their source, or otherwise by hashing their content.
    """
    spark = archives.sparkSession

    def read_table(name: str) -> DataFrame:
        return read_published(spark, f"{output_dir}/{name}")

    def split() -> None:
        ratings = read_table(ingest.RATINGS_TABLE)
        catalogue = read_table(ingest.MOVIES_TABLE)
        prepare_splits(ratings, catalogue, output_dir, settings)

    def explore() -> None:
        development = read_splits(spark, output_dir).development
        explore_report(development, read_table(ingest.MOVIES_TABLE), output_dir)

    def tune() -> None:
        splits = read_splits(spark, output_dir)
        training.tune_models(
            splits, read_table(ingest.MOVIES_TABLE), output_dir, settings
        )

    def validate() -> None:
        splits = read_splits(spark, output_dir)
        catalogue = read_table(ingest.MOVIES_TABLE)
        penalties = training.read_chosen_penalties(spark, output_dir)
        training.validate_models(splits, catalogue, penalties, output_dir, settings)

    stages = {
        "ingest": lambda: ingest.ingest_archive_tables(archives, output_dir, members),
        "split": split,
        "explore": explore,
        "tune": tune,
        "validate": validate,
    }
    run_stages(
        spark,
        stages,
        output_dir,
        (stamp or _compute_content_fingerprint(archives), settings, members),
    )

    tuning_leaderboard = read_table(training.TUNING_LEADERBOARD_TABLE).select(
        lit("tuning").alias("stage"), "*"
    )
    final_leaderboard = read_table(training.FINAL_LEADERBOARD_TABLE).withColumns(
        {"stage": lit("final"), "fit_on": lit("development")}
    )
    leaderboards = tuning_leaderboard.unionByName(
        final_leaderboard.select(tuning_leaderboard.columns)
    )
    return leaderboards.withColumn("meets_target", col("rmse") < settings.target_rmse)


def _compute_content_fingerprint(archives: DataFrame) -> tuple:
    content_hash = bit_xor(xxhash64("archive_id", "zip_bytes"))
    return tuple(archives.agg(count("*"), content_hash).first())
