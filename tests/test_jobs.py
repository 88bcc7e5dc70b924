"""Tests for batch job outputs, failure recovery and idempotency."""

import io
import re
import zipfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from halfstar import cli
from halfstar.models import effects as effects_module
from halfstar.models.fitting import fit_effects
from halfstar.plans import analysis, ingest, prepare, refresh, training
from halfstar.queries import (
    effects_sql,
    ingest_sql,
    splits,
    tuning,
    tuning_sql,
    updates,
    updates_sql,
)
from halfstar.queries import ingest as ingest_queries
from halfstar.settings import TARGET_RMSE, Settings
from halfstar.sources.tables import read_ratings_and_catalogue, read_table
from halfstar.storage import files
from halfstar.storage.published import read_published
from tests import made_up
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    explain_plan,
)

LINES_PER_ARCHIVE = 10**9


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*arguments):
    raise SimulatedJobFailure


def member_lines(data_dir: str, member: str) -> list[tuple]:
    """Return a ZIP member's lines as rows whose IDs encode the archive ID and line number."""
    rows = []
    for archive in pq.read_table(f"{data_dir}/rating_archives.parquet").to_pylist():
        try:
            content = zipfile.ZipFile(io.BytesIO(archive["zip_bytes"])).read(member)
        except (zipfile.BadZipFile, KeyError):
            continue
        first_id = archive["archive_id"] * LINES_PER_ARCHIVE + 1
        lines = (line.decode(errors="replace") for line in content.splitlines())
        rows += [
            (i, archive["file_name"], line) for i, line in enumerate(lines, first_id)
        ]
    return rows


def write_extracted_tables(data_dir: str, folder: Path) -> str:
    rating_lines, movie_lines = (
        member_lines(data_dir, member) for member in ingest.MEMBERS
    )
    return made_up.write_tables(
        folder, rating_lines=rating_lines, movie_lines=movie_lines
    )


@pytest.fixture
def stored(spark, output_dir):
    return lambda name: read_published(spark, f"{output_dir}/{name}")


def test_ingest_is_idempotent_and_accounts_for_every_line(
    spark, odd_dir, output_dir, stored
):
    first_run_rows = ingest_queries.ingest_ratings(spark, odd_dir, output_dir).collect()
    ingest_queries.ingest_ratings(spark, odd_dir, output_dir)
    assert_same_rows(stored(ingest.RATINGS_TABLE), first_run_rows)
    rejected_rows = stored(ingest.BAD_RATING_LINES).collect()
    assert all(row.file_name and row.reason for row in rejected_rows)
    line_ids = read_table(spark, odd_dir, "rating_lines").select("line_id")
    assert_same_rows(
        line_ids, [(row.line_id,) for row in first_run_rows + rejected_rows]
    )


def test_duplicate_movie_lines_are_quarantined(spark, odd_dir, output_dir, stored):
    catalogue = ingest.ingest_catalogue(
        read_table(spark, odd_dir, "movie_lines"), output_dir
    )
    assert_same_rows(
        catalogue.filter("movie_id = 2"), [(2, "First (1995)", "Comedy", 1995)]
    )
    duplicates = stored(ingest.BAD_MOVIE_LINES).filter("reason = 'repeated movie_id'")
    assert_same_rows(
        duplicates.select("line_id", "raw_line"), [(2, made_up.MOVIE_LINES[1])]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_ingesting_archives_matches_ingesting_extracted_lines(
    spark, request, folder, tmp_path, output_dir, stored
):
    data_dir = request.getfixturevalue(folder)
    lines = member_lines(data_dir, ingest.RATINGS_MEMBER)
    assert_same_rows(
        ingest_queries.scan_archive_member(spark, data_dir),
        [(*divmod(line_id, LINES_PER_ARCHIVE), line) for line_id, _, line in lines],
    )
    expected = f"""
        SELECT r.line_id // {LINES_PER_ARCHIVE} AS archive_id, r.* EXCLUDE (line_id), title, genres
        FROM ({ingest_sql.INGEST_RATINGS}) r LEFT JOIN ({ingest_sql.INGEST_MOVIES}) USING (movie_id)
    """
    result = ingest_queries.ingest_archives(spark, data_dir, output_dir)
    assert_matches_sql(result, expected, write_extracted_tables(data_dir, tmp_path))
    with connect_duckdb(str(tmp_path)) as conn:
        n_accepted = len(conn.sql(ingest_sql.INGEST_RATINGS))
    assert stored(ingest.BAD_RATING_LINES).count() == len(lines) - n_accepted


def test_output_is_partitioned_by_split_and_unrated_rows_are_reported(
    spark, sample_dir, output_dir, stored
):
    n_valid = splits.prepare_splits(spark, sample_dir, output_dir).count()
    n_rows = read_table(spark, sample_dir, "ratings").count()
    assert_same_rows(stored(prepare.SPLIT_REPORT_TABLE), [(n_rows, n_rows - n_valid)])
    plan = explain_plan(prepare.read_splits(spark, output_dir).test)
    assert (
        re.search(r"PartitionFilters: .*split#\d+ = test", plan) and "title" not in plan
    )


def test_analysis_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, output_dir, stored, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(training, "tune_models", stop)
        tuning.archives_to_leaderboard(spark, sample_dir, output_dir)
    monkeypatch.setattr(ingest, "ingest_archive_tables", stop)
    monkeypatch.setattr(analysis, "prepare_splits", stop)
    result = tuning.archives_to_leaderboard(spark, sample_dir, output_dir)

    expected = f"""
        WITH ratings AS (SELECT * EXCLUDE (line_id) FROM ({ingest_sql.INGEST_RATINGS})),
        movies AS (SELECT movie_id, title, genres FROM ({ingest_sql.FIRST_MOVIE_LINES}))
        SELECT *, rmse < {TARGET_RMSE} AS meets_target FROM (
            SELECT 'tuning' AS stage, * FROM ({tuning_sql.TUNING_LEADERBOARD})
            UNION ALL
            SELECT 'final', method, 'development', lam, rmse FROM ({tuning_sql.FINAL_LEADERBOARD})
        )
    """
    assert_matches_sql(result, expected, write_extracted_tables(sample_dir, tmp_path))
    expected_counts = {
        "explore/preview": 5,
        "explore/columns": 7,
        "explore/year_trend": 80,
        "tuning/two_effect_curve": 41,
        "tuning/four_effect_curve": 21,
        "tuning/movie_effect_histogram": 10,
    }
    assert {name: stored(name).count() for name in expected_counts} == expected_counts
    model = training.read_model(spark, output_dir)
    assert list(model.tables) == ["movie", "user", "year", "genres"]

    archives = read_table(spark, sample_dir, "rating_archives")
    for changed_args in (
        (archives, output_dir, Settings(seed=2)),
        (archives.limit(2), output_dir),
    ):
        with pytest.raises(SimulatedJobFailure):
            analysis.analyze(*changed_args)


@pytest.mark.parametrize(
    ("merge", "name"),
    [
        (updates.upsert_ratings, ingest.RATINGS_TABLE),
        (updates.upsert_movies, ingest.MOVIES_TABLE),
    ],
)
def test_upsert_is_atomic_and_idempotent(
    spark, odd_dir, output_dir, stored, monkeypatch, merge, name
):
    first_run_rows = merge(spark, odd_dir, output_dir).drop("status").collect()
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(files, "write_text", stop)
        merge(spark, odd_dir, output_dir)
    assert_same_rows(stored(name).select(*first_run_rows[0].asDict()), first_run_rows)
    rerun_df = merge(spark, odd_dir, output_dir)
    assert_same_rows(rerun_df.drop("status"), first_run_rows)
    assert rerun_df.filter("status = 'inserted'").isEmpty()


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_merge_ratings_handles_out_of_order_and_replayed_batches(
    spark, configure, odd_dir, output_dir, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    feed, ratings = (
        read_table(spark, odd_dir, name) for name in ("rating_feed", "ratings")
    )
    for batch_id in (2, 0, 1, 2):
        merged = refresh.merge_ratings(
            feed.filter(f"event_id % 3 = {batch_id}"), output_dir, ratings
        )
    expected = f"SELECT * EXCLUDE (status) FROM ({updates_sql.UPSERT_RATINGS})"
    for df in (merged, refresh.read_merged_ratings(spark, output_dir)):
        assert_matches_sql(df.drop("event_id", "status"), expected, odd_dir)


def test_small_feeds_are_stored_as_deltas_and_ties_keep_highest_event_id(
    spark, output_dir
):
    ratings = made_up.table(
        spark, "ratings", [(user, 1, 3.0, 50) for user in range(18)]
    )

    def merge_event(event_id: int, rating: float) -> tuple:
        feed = made_up.table(
            spark, "rating_feed", [(event_id, 0, 1, rating, 50, made_up.START)]
        )
        row = (
            refresh.merge_ratings(feed, output_dir, ratings)
            .filter("user_id = 0")
            .first()
        )
        return (
            row.rating,
            row.status,
            len([*Path(output_dir, ingest.RATINGS_TABLE).iterdir()]),
        )

    assert merge_event(5, 1.0) == (1.0, "updated", 1)
    assert merge_event(4, 5.0) == (1.0, "kept", 1)
    assert merge_event(7, 2.0) == (2.0, "updated", 1)
    assert merge_event(6, 5.0) == (2.0, "kept", 1)
    assert merge_event(5, 1.0) == (2.0, "kept", 2)
    assert refresh.read_merged_ratings(spark, output_dir).count() == 18


def test_merge_movies_handles_out_of_order_and_replayed_batches(
    spark, larger_dir, output_dir
):
    changes, movies = (
        read_table(spark, larger_dir, name) for name in ("movie_updates", "movies")
    )
    for batch_id in (2, 0, 1, 2):
        merged = refresh.merge_movies(
            changes.filter(f"update_id % 3 = {batch_id}"), output_dir, movies
        )
    expected = f"SELECT * EXCLUDE (status) FROM ({updates_sql.UPSERT_MOVIES})"
    assert_matches_sql(
        merged.drop("changed_at", "update_id", "status"), expected, larger_dir
    )


def test_late_arriving_stale_update_is_ignored(spark, output_dir):
    movies = made_up.table(spark, "movies", [(1, "Stored (1990)", "A")])
    for update_id, title, month in (
        (1, "February (1992)", 2),
        (2, "January (1991)", 1),
    ):
        update_row = (update_id, 1, title, None, made_up.START.replace(month=month))
        updates_df = made_up.table(spark, "movie_updates", [update_row])
        merged = refresh.merge_movies(updates_df, output_dir, movies)
    assert_same_rows(
        merged.drop("changed_at"), [(1, "February (1992)", None, 1992, 1, "kept")]
    )


def test_refresh_replaces_model_only_on_success(
    spark, sample_dir, odd_dir, output_dir, monkeypatch
):
    first_run_rows = updates.refresh_model(spark, sample_dir, output_dir).collect()
    assert_same_rows(
        updates.refresh_model(spark, sample_dir, output_dir), first_run_rows
    )

    write_parts = effects_module.write_parts
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(
            effects_module, "write_parts", lambda *args: stop(write_parts(*args))
        )
        updates.refresh_model(spark, odd_dir, output_dir)
    assert_same_rows(
        training.read_model(spark, output_dir).as_table().drop("lam"), first_run_rows
    )
    assert updates.refresh_model(spark, odd_dir, output_dir).count() > len(
        first_run_rows
    )


def test_cli_splits_directories_of_text_files(spark, tmp_path, output_dir, stored):
    file_contents = {
        "ratings": "".join(f"{i % 9}::{i % 4}::{i % 5}::{i}\r\n" for i in range(200))
        + "header\n",
        "movies": "1::One (2001)::Drama\n1::Repeat (2002)::Drama\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.dat").write_text(text)
    cli.main(
        ["split", f"{tmp_path}/ratings", f"{tmp_path}/movies", "--output", output_dir]
    )
    title_counts = stored(prepare.SPLITS_TABLE).groupBy("title").count()
    assert_same_rows(title_counts, [("One (2001)", 50), (None, 150)])
    assert (
        stored(ingest.BAD_RATING_LINES).first().file_name.endswith("ratings/part.dat")
    )


def test_cli_analyzes_directory_of_zip_files(spark, tmp_path, output_dir, stored):
    (tmp_path / "zips").mkdir()
    for _, name, content in made_up.make_edge_case_tables()["rating_archives"]:
        (tmp_path / "zips" / name).write_bytes(content or b"")
    options = (
        "--target-rmse 9 --two-effect-grid 1 2 0.5 --four-effect-grid 7 7 1".split()
    )
    cli.main(["analyze", f"{tmp_path}/zips", "--output", output_dir, *options])
    assert_same_rows(
        stored("tuning/two_effect_curve").select("lam"), [(1.0,), (1.5,), (2.0,)]
    )
    assert training.read_model(spark, output_dir).penalty == 7
    assert stored(training.FINAL_LEADERBOARD_TABLE).filter("meets_target").count() == 3
    assert stored(ingest.BAD_ARCHIVES).filter("reason LIKE 'unreadable%'").count() == 3
    backup_member = f"backup/{ingest.RATINGS_MEMBER}"
    cli.main(["scan-member", f"{tmp_path}/zips", backup_member, "--output", output_dir])
    assert_same_rows(stored("results/member_lines").drop("raw_line"), [(5, 1)])


def test_cli_scores_pairs_with_saved_model(
    spark, odd_dir, tmp_path, output_dir, stored
):
    fit_effects(*read_ratings_and_catalogue(spark, odd_dir)).save(f"{tmp_path}/model")
    command = ["score", f"{tmp_path}/model", f"{odd_dir}/score_requests.parquet"]
    cli.main([*command, "--output", output_dir])
    expected = (
        f"SELECT request_id, pred_four AS pred FROM ({effects_sql.PREDICT_RATINGS})"
    )
    assert_matches_sql(
        stored("results/scores").select("request_id", "pred"), expected, odd_dir
    )

    cli.main(
        [*command, "--output", output_dir, "--catalogue", f"{odd_dir}/movies.parquet"]
    )
    predictions = stored("results/scores").selectExpr(
        "request_id", "basis", "pred_fallback AS pred"
    )
    assert_matches_sql(predictions, effects_sql.COLD_START_PREDICTIONS, odd_dir)


def test_cli_lists_and_runs_queries(spark, sample_dir, output_dir, stored, capsys):
    cli.main(["list"])
    assert "top_genres: Find the five" in capsys.readouterr().out
    cli.main(["query", "top_genres", sample_dir, "--output", output_dir])
    assert stored("results/top_genres").count() == 5
