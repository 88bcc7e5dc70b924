"""Tests for jobs that update stored results incrementally. All ratings are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from halfstar import cli
from halfstar.models.fitting import fit_effects, aggregate_by_movie
from halfstar.models.store import read_model_artifacts
from halfstar.operators.bitmaps import count_ids, build_id_bitmaps
from halfstar.operators.splits import split_ratings
from halfstar.plans import census, refresh
from halfstar.plans.growing_splits import (
    GROWING_SPLITS_FOLDER,
    add_to_splits,
    read_growing_splits,
)
from halfstar.plans.ingest import MOVIES_TABLE
from halfstar.plans.training import MODEL_FOLDER, read_model
from halfstar.queries.splits_sql import PREPARE_SPLITS
from halfstar.sources.tables import read_ratings
from halfstar.storage import files
from halfstar.storage.published import get_current_layers, publish
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import LARGEST_ID, SMALLEST_ID
from tests.test_jobs import SimulatedJobFailure, stop


@pytest.fixture
def merge(spark, output_dir):
    """Return a helper that upserts (user, movie, rating, time) events into 100 ratings of 3 stars at time 50."""
    ratings = made_up.table(
        spark, "ratings", [(user, 1, 3.0, 50) for user in range(100)]
    )

    def merge_events(first_event_id: int, *events: tuple) -> None:
        rows = [
            (event_id, *event, made_up.START)
            for event_id, event in enumerate(events, first_event_id)
        ]
        refresh.merge_ratings(
            made_up.table(spark, "rating_feed", rows), output_dir, ratings
        )

    merge_events(0)
    return merge_events


@pytest.fixture
def sums(spark, output_dir):
    return (
        lambda: refresh.get_current_movie_sums(spark, output_dir)
        .drop("churn")
        .collect()
    )


def test_movie_sums_update_incrementally_without_full_scan(
    spark, output_dir, merge, sums, monkeypatch
):
    assert_same_rows(sums(), [(1, 100, 300.0)])
    # An update, a stale event, a new user-movie pair and a new movie.
    changes = (0, 1, 5.0, 60), (1, 1, 0.5, 40), (200, 1, 4.0, 60), (0, 2, 2.0, 60)
    merge(1, *changes)
    merge(9, (0, 1, 1.0, 70), (0, 2, None, 70))
    merge(1, *changes)
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "read_merged_ratings", stop)
        with patch.context() as write_patch, pytest.raises(SimulatedJobFailure):
            write_patch.setattr(files, "write_text", stop)
            sums()
        for _ in range(2):
            assert_same_rows(sums(), [(1, 101, 302.0), (2, 1, 2.0)])
        merge(20, (0, 2, 4.5, 80))
        assert_same_rows(sums(), [(1, 101, 302.0), (2, 1, 4.5)])
    assert_same_rows(
        aggregate_by_movie(refresh.read_merged_ratings(spark, output_dir)), sums()
    )


def test_movie_sums_stay_accurate_after_outlier_retraction_and_table_rewrite(
    merge, sums
):
    merge(1, (0, 1, 1e30, 60))
    assert_same_rows(sums(), [(1, 100, 1e30)])
    merge(2, (0, 1, 4.0, 70))
    assert_same_rows(sums(), [(1, 100, 301.0)])
    merge(3, *((user, 2, 1.0, 70) for user in range(30)))
    assert_same_rows(sums(), [(1, 100, 301.0), (2, 30, 30.0)])


def test_cli_refresh_reuses_saved_model_penalty(spark, tmp_path, output_dir, merge):
    ratings = refresh.read_merged_ratings(spark, output_dir)
    fit_effects(ratings, penalty=1.0).save(f"{output_dir}/{MODEL_FOLDER}")
    publish(made_up.table(spark, "movies", []), f"{output_dir}/{MOVIES_TABLE}")
    data_dir = made_up.write_tables(
        tmp_path, rating_feed=[(1, 0, 2, 104.0, 60, made_up.START)]
    )
    change_paths = (
        f"{data_dir}/{name}.parquet" for name in ("rating_feed", "movie_updates")
    )
    cli.main(["refresh", *change_paths, "--output", output_dir])
    # The global mean rises to 4, so residuals sum to -100 for movie 1 and +100 for movie 2.
    movie_effects = (
        read_model(spark, output_dir).tables["movie"].rows.select("movie_id", "b_movie")
    )
    assert_same_rows(movie_effects, [(1, -100 / 101), (2, 50.0)])


def test_incremental_splits_do_not_reprocess_finalized_rows(
    spark, configure, larger_dir, output_dir, plans
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    ratings = read_ratings(spark, larger_dir)
    for batch_filter in ("> 1", "= 1", "= 0", "= 1"):
        add_to_splits(
            ratings.filter(f"pmod(hash(rated_secs), 20) {batch_filter}"),
            batch_filter,
            output_dir,
        )
    assert not any(re.search(r"/(train|test|validation)\b", plan) for plan in plans)

    latest_layer, *older_layers = get_current_layers(
        spark, f"{output_dir}/{GROWING_SPLITS_FOLDER}"
    )
    row_counts = {
        name: table.n_rows
        for name, table in read_model_artifacts(spark, latest_layer)[1].items()
    }
    assert (
        len(older_layers) == 2
        and sum(row_counts.values()) - row_counts["ids"] < 0.15 * ratings.count()
    )
    expected = f"SELECT user_id, movie_id, rating, split FROM ({PREPARE_SPLITS})"
    actual = read_growing_splits(spark, output_dir).drop("rated_secs")
    assert_matches_sql(actual, expected, larger_dir)


def test_incremental_splits_hash_each_rating_once(spark, larger_dir, output_dir, plans):
    add_to_splits(read_ratings(spark, larger_dir), "all", output_dir)
    assert sum("conv(" in plan for plan in plans) == 1


@pytest.mark.parametrize(
    ("later", "seed"),
    [([(1, 1, 3.0, 0)] * 3000, 1), ([(n, 1, n / 7, 0) for n in range(40)], 1), ([], 2)],
    ids=["a moved cut-off", "no scale", "another seed"],
)
def test_splits_are_fully_recomputed_when_assignments_are_invalidated(
    spark, tmp_path, output_dir, later, seed
):
    initial_rows = [(n % 50, n % 7, 3.0, n) for n in range(3000)]
    add_to_splits(made_up.table(spark, "ratings", initial_rows), "first", output_dir)
    path = f"{made_up.write_tables(tmp_path, ratings=later)}/ratings.parquet"
    cli.main(["add-to-splits", path, "--seed", str(seed), "--output", output_dir])
    assert len(get_current_layers(spark, f"{output_dir}/{GROWING_SPLITS_FOLDER}")) == 1
    expected = split_ratings(
        made_up.table(spark, "ratings", initial_rows + later), seed
    ).labelled()
    assert_same_rows(read_growing_splits(spark, output_dir), expected.collect())


def test_bitmaps_are_exact_for_any_id_and_compact_for_dense_ids(spark):
    ids = [SMALLEST_ID, -65, -64, -1, 0, 63, 64, 2**32, LARGEST_ID - 1, LARGEST_ID]
    edge_case_df = made_up.table(
        spark, "ratings", [(n, n // 2, 1.0, 0) for n in ids * 2]
    )
    dense_df = spark.range(6400).selectExpr("id AS user_id", "0 AS movie_id")
    assert count_ids(build_id_bitmaps(edge_case_df)).first() == (20, 10, 9)
    assert count_ids(
        build_id_bitmaps(dense_df, build_id_bitmaps(edge_case_df))
    ).first() == (6420, 6407, 9)
    assert build_id_bitmaps(dense_df).count() == 101


def test_census_reads_only_new_files_unless_existing_file_changed(
    spark, tmp_path, output_dir, monkeypatch
):
    (folder := tmp_path / "ratings").mkdir()
    read_files, file_counts = census.read_files, []

    def spy_read_files(listing, schema):
        file_counts.append(listing.n_rows)
        return read_files(listing, schema)

    def write_and_update(file_name: str, *pairs: tuple) -> tuple:
        pq.write_table(
            made_up.make_arrow_table("ratings", [(*p, 1.0, 0) for p in pairs]),
            folder / file_name,
        )
        return tuple(census.update_census(spark, str(folder), output_dir).first())

    monkeypatch.setattr(census, "read_files", spy_read_files)
    assert census.update_census(spark, str(folder), output_dir).first() == (0, 0, 0)
    assert write_and_update("a.parquet", (1, 1), (2, 1)) == (2, 2, 1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(files, "write_text", stop)
        write_and_update("b [1] %é.parquet", (2, 7), (3, 1))
    assert write_and_update("c.parquet", (3, 8)) == (5, 3, 3)
    cli.main(["census", str(folder), "--output", output_dir])
    assert write_and_update("a.parquet", (3, 1)) == (4, 2, 3)
    assert file_counts == [0, 1, 1, 2, 3]
