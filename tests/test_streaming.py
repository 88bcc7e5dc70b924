"""Tests for streaming jobs across multiple micro-batches, restarts and batch replays."""

import random
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from halfstar.queries import streams, streams_sql
from halfstar.session import create_small_dataframe
from halfstar.sources.tables import read_catalogue
from halfstar.storage import files
from halfstar.storage.published import read_published
from halfstar.streaming import ingest
from halfstar.streaming.sinks import STATE_STORE_DEFAULTS, AppendTable, KeyedTable
from halfstar.streaming.sources import read_text_stream
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows

STREAMED_TABLES = ("rating_feed", "rating_lines")
JOBS = [name for name in vars(streams) if name.startswith("stream_")]


def delete_last_commits(output_dir: str) -> None:
    """Delete batch 0's checkpoint commits to simulate a crash between writing output and committing."""
    commit_files = [*Path(output_dir, "checkpoints").rglob("commits/0")]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
        commit_file.with_name(".0.crc").unlink(missing_ok=True)


def process_files_and_stop(query, landing_dir: Path, *file_contents: str) -> None:
    """Write each string to a file in the landing directory, wait for it to be processed, then stop the query."""
    try:
        for index, content in enumerate(file_contents):
            (staged_file := landing_dir.parent / f"{index}.dat").write_text(content)
            staged_file.rename(landing_dir / staged_file.name)
            query.processAllAvailable()
    finally:
        query.stop()


@pytest.mark.parametrize("name", JOBS)
def test_results_are_independent_of_row_order_batching_and_restarts(
    spark, tmp_path, output_dir, name
):
    second_batch_rows = {}
    for table, rows in made_up.make_edge_case_tables().items():
        (tmp_path / f"{table}.parquet").mkdir()
        if table in STREAMED_TABLES:
            random.Random(3).shuffle(rows)
            rows, second_batch_rows[table] = rows[::2], rows[1::2]
        pq.write_table(
            made_up.make_arrow_table(table, rows),
            tmp_path / f"{table}.parquet/1.parquet",
        )
    job = getattr(streams, name)
    sql = getattr(streams_sql, name.upper())
    assert_matches_sql(job(spark, str(tmp_path), output_dir), sql, str(tmp_path))

    delete_last_commits(output_dir)
    for table, rows in second_batch_rows.items():
        pq.write_table(
            made_up.make_arrow_table(table, rows),
            tmp_path / f"{table}.parquet/2.parquet",
        )
    assert_matches_sql(job(spark, str(tmp_path), output_dir), sql, str(tmp_path))
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_text_files_are_ingested_on_arrival(spark, odd_dir, tmp_path, output_dir):
    (landing_dir := tmp_path / "landing").mkdir()
    lines_df = read_text_stream(spark, str(landing_dir))
    catalogue_df = read_catalogue(spark, odd_dir)
    query = ingest.ingest_landed_ratings(
        lines_df, catalogue_df, output_dir, every="100 milliseconds"
    )
    process_files_and_stop(query, landing_dir, "1::6::4::5\nbad\n", "1::777::NA::\n")
    ingested_df = ingest.LANDED_RATINGS.read(spark, output_dir).select(
        "movie_id", "rating", "title"
    )
    assert_same_rows(ingested_df, [(6, 4.0, "Twin (1999)"), (777, None, None)])
    rejected_df = ingest.BAD_LANDED_LINES.read(spark, output_dir).select(
        "raw_line", "reason"
    )
    assert_same_rows(rejected_df, [("bad", "not 4 fields")])


@pytest.mark.usefixtures("no_broadcast")
def test_stream_started_on_empty_folder_handles_skew_and_prunes_lookup_per_batch(
    spark, tmp_path, output_dir, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(ingest, "attach", attach_spy := Mock(wraps=ingest.attach))
    (landing_dir := tmp_path / "landing").mkdir()
    catalogue_df = spark.range(100_000).selectExpr(
        "id AS movie_id", "string(id) AS title"
    )
    lines_df = read_text_stream(spark, str(landing_dir))
    query = ingest.ingest_landed_ratings(
        lines_df, catalogue_df, output_dir, every="100 milliseconds"
    )
    process_files_and_stop(
        query,
        landing_dir,
        "".join(f"{i}::{i % 100 * (i % 2)}::3::0\n" for i in range(40_000)),
    )

    ingested_df = ingest.LANDED_RATINGS.read(spark, output_dir).filter(
        "title = string(movie_id)"
    )
    rows_per_task = [
        row["count"]
        for row in ingested_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == 40_000 and max(rows_per_task) < 12_000
    assert attach_spy.call_args.args[1]["movie_id"].n_rows < 60


def test_compaction_keeps_latest_rows_and_batch_replay_is_idempotent(spark, output_dir):
    table = KeyedTable("counts", ["key"], {"n": F.sum}, batches_per_compaction=2)
    batches = [
        [("a", 1, 1), (None, 1, 1)],
        [("a", 2, 1), ("b", 1, 1)],
        [(None, None, 1)],
    ]
    for batch_id in (0, 1, 1, 2, 2):
        updates_df = create_small_dataframe(
            spark, batches[batch_id], "key string, last int, n long"
        )
        table.write(updates_df, batch_id, output_dir)
    assert_same_rows(
        table.read(spark, output_dir), [("a", 2, 2), ("b", 1, 1), (None, None, 2)]
    )
    assert read_published(spark, f"{output_dir}/counts").count() == 3


@pytest.mark.parametrize("table", [KeyedTable("rows", ["id"]), AppendTable("rows")])
def test_batch_is_not_visible_until_committed(spark, output_dir, monkeypatch, table):
    first_batch_df, second_batch_df = (
        spark.range(n, n + 9).withColumn("value", lit(n)) for n in (0, 10)
    )
    table.write(first_batch_df, 0, output_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        for commit_func_name in ("write_text", "rename"):
            patch.setattr(files, commit_func_name, Mock(side_effect=InterruptedError))
        table.write(second_batch_df, 1, output_dir)
    assert table.read(spark, output_dir).count() == 9
    table.write(second_batch_df, 1, output_dir)
    assert table.read(spark, output_dir).count() == 18
