"""Tests for published tables, scratch tables and job progress tracking."""

import os
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from halfstar.session import run_concurrently
from halfstar.storage.progress import file_stamp, run_stages
from halfstar.storage.published import (
    INCREMENTAL_MARKER,
    COMPLETE_MARKER,
    publish,
    publish_partitions,
    read_published,
)
from halfstar.storage.scratch import (
    discard,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from halfstar.storage.sized import compute_stats


def get_storage_folder(df: DataFrame) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_only_superseded_versions_from_current_run_expire(spark, output_dir):
    (previous_run_dir := Path(output_dir, "v00000001-0123abcd")).mkdir(parents=True)
    (previous_run_dir / COMPLETE_MARKER).touch()
    for markers in ([], [INCREMENTAL_MARKER], [], [INCREMENTAL_MARKER]):
        publish(spark.range(2), output_dir, markers)
    assert read_published(spark, output_dir).count() == 4
    publish(spark.range(1), output_dir, keep=2)
    assert sorted(int(folder.name[1:9]) for folder in Path(output_dir).iterdir()) == [
        1,
        4,
        5,
        6,
    ]


def test_failed_write_keeps_previous_version_readable(spark, output_dir):
    publish(spark.range(3), output_dir)
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 90, "stopped").isNull()
    )
    with pytest.raises(PySparkException, match="stopped"):
        publish(failing_df, output_dir)
    assert read_published(spark, output_dir).count() == 3
    publish(spark.range(5), output_dir)
    assert read_published(spark, output_dir).count() == 5


def test_publish_can_overwrite_its_source_table(spark, output_dir):
    original_df = publish(spark.range(3), output_dir)
    publish(original_df.union(original_df), output_dir)
    assert (original_df.count(), read_published(spark, output_dir).count()) == (3, 6)


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    publish(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_publish_partitions_writes_single_partitioned_table(spark, output_dir):
    publish_partitions(
        {"1": spark.range(2), "none": spark.range(0)}, "part", output_dir
    )
    assert sorted(read_published(spark, output_dir).collect()) == [(0, "1"), (1, "1")]


def test_reading_unpublished_table_raises(spark, output_dir):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        read_published(spark, output_dir)


def test_size_stats_include_string_and_array_columns(spark):
    df = spark.range(10).selectExpr(
        "id", "repeat('é', 500) AS text", "array(id, id) AS ids"
    )
    for stats in (compute_stats(df, top=F.max("id")), materialize(df, top=F.max("id"))):
        assert (stats.n_rows, stats.variable_bytes, stats.totals["top"]) == (
            10,
            10_160,
            9,
        )
        assert stats.select("id").n_bytes < 1000 < 10_160 < stats.n_bytes


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_dir = get_storage_folder(materialize(spark.range(1)).rows)
    with scratch_scope():
        [scoped_table] = run_concurrently(spark, lambda: materialize(spark.range(1)))
        scoped_dir = get_storage_folder(scoped_table.rows)
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_only_scratch_tables_can_be_discarded(spark, output_dir):
    scratch = materialize(spark.range(1))
    published = compute_stats(publish(spark.range(1), output_dir))
    scratch_dir = get_storage_folder(scratch.rows)
    discard(scratch)
    with pytest.raises(KeyError):
        discard(published)
    assert get_storage_folder(published.rows).exists() and not scratch_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_file_stamp_changes_only_when_matching_files_change(spark, tmp_path):
    get_fingerprint = partial(file_stamp, spark, str(tmp_path), "*.zip")
    (source_file := tmp_path / "a.zip").write_text("first")
    fingerprints = [get_fingerprint()]
    (tmp_path / "notes.txt").write_text("beside")
    assert get_fingerprint() == fingerprints[0]
    for apply_change in (
        partial(source_file.write_text, "longer now"),
        partial(os.utime, source_file, (1, 1)),
        (tmp_path / "empty.zip").touch,
    ):
        apply_change()
        fingerprints.append(get_fingerprint())
    assert len(set(fingerprints)) == 4


def test_stages_are_skipped_only_when_inputs_match_previous_run(spark, output_dir):
    processed_inputs = []
    for inputs in ("a", "a", "b", "a"):
        run_stages(
            spark,
            {"only": partial(processed_inputs.append, inputs)},
            output_dir,
            (inputs,),
        )
    assert processed_inputs == ["a", "b", "a"]
