"""Incrementally update stored splits to match a full recompute, without rewriting most rows.

New ratings shift each sampling threshold only slightly. They can make an id warm, but an id never
turns cold again once it has a row that is guaranteed to stay in ``train``. A row is therefore
*finalized* if its sampling keys are outside the margin around the thresholds and, for a holdout
row, both its user and its movie have such training rows. Finalized rows are written once and never
read by incremental updates, which use their rating counts and id bitmaps instead. Only the
remaining *open* rows are resampled, together with the new ones.
"""

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from halfstar.models.store import read_model_artifacts, write_parts
from halfstar.operators.bitmaps import build_id_bitmaps, with_membership_flag
from halfstar.operators.draw import HoldoutSpec, MarginExceededError
from halfstar.operators.splits import (
    INNER,
    OUTER,
    FinalizedSplitStats,
    Splits,
    split_ratings,
)
from halfstar.session import union_all
from halfstar.settings import DEFAULT_SETTINGS, Settings
from halfstar.sources.schemas import RATINGS
from halfstar.storage.files import write_text
from halfstar.storage.published import (
    INCREMENTAL_MARKER,
    get_current_layers,
    find_current_version,
    new_version,
)
from halfstar.storage.scratch import materialize, scratch_scope
from halfstar.storage.sized import Sized

GROWING_SPLITS_FOLDER = "growing_splits"
FINALIZED_SPLITS = ("train", "test", "validation")

log = logging.getLogger(__name__)


@scratch_scope()
def add_to_splits(
    ratings: DataFrame,
    batch: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Add the valid ratings to the stored splits, unless the named ``batch`` was already added.

    Falls back to a full recompute if the seed or holdout fraction has changed, if there are too
    many distinct rating values to count, or in the rare case that a threshold reaches the finalized
    rows. An interrupted run leaves the previous splits in place.
    """
    spark = ratings.sparkSession
    path = f"{output_dir}/{GROWING_SPLITS_FOLDER}"
    batch_df = ratings.to(RATINGS.toNullable())
    sampling_params = [settings.seed, settings.holdout_share]
    if (version_dir := find_current_version(spark, path)) is None:
        _write_split_layer(
            batch_df, FinalizedSplitStats(), path, sampling_params, [batch]
        )
        return

    metadata, tables = read_model_artifacts(spark, version_dir)
    is_new_batch = batch not in metadata["batches"]
    batches = sorted({*metadata["batches"], batch})
    try:
        if metadata["draw"] != sampling_params:
            raise MarginExceededError("the seed or the share has changed")
        if is_new_batch:
            rating_counts = {
                name: Counter(dict(metadata["counts"][name]))
                for name in FINALIZED_SPLITS
            }
            finalized_stats = FinalizedSplitStats(
                **rating_counts, margin=metadata["margin"], ids=tables["ids"]
            )
            _write_split_layer(
                batch_df.union(tables["open"].rows.drop("split")),
                finalized_stats,
                path,
                sampling_params,
                batches,
            )
    except MarginExceededError as error:
        log.info("splitting all ratings anew, since %s", error)
        existing_df = read_growing_splits(spark, output_dir).drop("split")
        _write_split_layer(
            existing_df.union(batch_df) if is_new_batch else existing_df,
            FinalizedSplitStats(),
            path,
            sampling_params,
            batches,
        )


def read_growing_splits(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all stored ratings with their ``split``. Filtering on it prunes other splits' files."""
    layers = get_current_layers(spark, f"{output_dir}/{GROWING_SPLITS_FOLDER}")
    if not layers:
        raise FileNotFoundError(f"no ratings have been added at {output_dir}")

    def read_finalized_split(name: str) -> DataFrame:
        df = spark.read.schema(RATINGS).parquet(
            *(f"{layer}/{name}" for layer in layers)
        )
        return df.withColumn("split", lit(name))

    return union_all(
        [
            *map(read_finalized_split, FINALIZED_SPLITS),
            read_model_artifacts(spark, layers[0])[1]["open"].rows,
        ]
    )


def _write_split_layer(
    df: DataFrame,
    finalized_stats: FinalizedSplitStats,
    path: str,
    sampling_params: list,
    batches: list[str],
) -> None:
    """Split ``df``, accounting for the finalized rows, and write it as a layer on top of them."""
    spark = df.sparkSession
    splits = split_ratings(df, *sampling_params, finalized_stats, keep_tickets=True)
    flagged_df, warm_ids = _finalize_splits(splits, finalized_stats, sampling_params)
    rating_counts, n_rows = {
        name: Counter(getattr(finalized_stats, name)) for name in FINALIZED_SPLITS
    }, 0
    finalized_df = flagged_df.filter("settles")
    finalized_rating = when(col("settles"), col("rating"))
    for name, rating, n in (
        flagged_df.groupBy("split", finalized_rating).count().collect()
    ):
        n_rows += n
        if rating is not None:
            rating_counts[name][rating] += n

    metadata = {
        "draw": sampling_params,
        "batches": batches,
        "margin": min(finalized_stats.margin, splits.margin),
        "counts": {
            name: list(counts.items()) for name, counts in rating_counts.items()
        },
    }
    split_dfs = {
        name: finalized_df.filter(col("split") == name).drop("split")
        for name in FINALIZED_SPLITS
    }
    split_dfs["open"] = flagged_df.filter("NOT settles")
    tables = {
        name: Sized(split_df.drop("settles"), n_rows)
        for name, split_df in split_dfs.items()
    }
    with new_version(spark, path) as version_dir:
        write_parts(spark, version_dir, metadata, tables | {"ids": warm_ids})
        if finalized_stats.ids is not None:
            write_text(spark, f"{version_dir}/{INCREMENTAL_MARKER}")


def _finalize_splits(
    splits: Splits, previous_stats: FinalizedSplitStats, sampling_params: list
) -> tuple[DataFrame, Sized]:
    """Return the rows with ``split`` and ``settles`` columns, and the ids guaranteed to stay warm.

    ``settles`` is true for finalized rows. For training rows it depends only on their stored
    sampling keys, so they don't need to be materialized again.
    """
    split, margin = col("split"), splits.margin
    outer_key, inner_key = (
        col(HoldoutSpec(name, *sampling_params).ticket) for name in (OUTER, INNER)
    )
    is_outside_margin = when(split == "validation", outer_key < -margin)
    is_outside_margin = is_outside_margin.otherwise(
        (outer_key > margin) & (F.abs(inner_key) > margin)
    )
    labelled_df = splits.labelled().select(
        *RATINGS.names, "split", is_outside_margin.alias("is_clear")
    )

    previous_bitmaps = [] if previous_stats.ids is None else [previous_stats.ids.rows]
    warm_ids = materialize(
        build_id_bitmaps(
            labelled_df.filter("is_clear AND split = 'train'"), *previous_bitmaps
        )
    )
    holdout_df = labelled_df.filter(split != "train")
    for entity, is_user in (("user", True), ("movie", False)):
        holdout_df = with_membership_flag(
            holdout_df, warm_ids, lit(is_user), f"{entity}_id", f"{entity}_stays"
        )
    train_df = labelled_df.filter(split == "train").withColumnRenamed(
        "is_clear", "settles"
    )
    holdout_df = holdout_df.withColumn(
        "settles", expr("is_clear AND user_stays AND movie_stays")
    )
    return (
        train_df.union(materialize(holdout_df.select(train_df.columns)).rows),
        warm_ids,
    )
