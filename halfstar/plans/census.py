"""Incrementally maintain exact rating, user and movie counts for a folder of Parquet files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.store import read_model_artifacts, write_parts
from halfstar.operators.bitmaps import count_ids, build_id_bitmaps
from halfstar.sources.arrivals import list_files, find_new_files, read_files
from halfstar.sources.schemas import RATINGS
from halfstar.storage.published import (
    get_current_version,
    find_current_version,
    new_version,
)
from halfstar.storage.scratch import materialize, scratch_scope

CENSUS_FOLDER = "census"

log = logging.getLogger(__name__)


@scratch_scope()
def update_census(spark: SparkSession, ratings_path: str, output_dir: str) -> DataFrame:
    """Return the counts of ``compute_distinct_counts``, reading only files new since the last run.

    The ids seen so far are stored as bitmaps in the same version as the list of processed files,
    so an interrupted run never causes a file to be counted twice. Ids can't be removed from a
    bitmap, so all files are reprocessed if any was deleted or rewritten.
    """
    path = f"{output_dir}/{CENSUS_FOLDER}"
    files = list_files(spark, ratings_path)
    version_dir = find_current_version(spark, path)
    stored_tables = read_model_artifacts(spark, version_dir)[1] if version_dir else {}
    new_files = find_new_files(files, stored_tables["files"]) if stored_tables else None
    files_to_read, previous_bitmaps = (
        (files, [])
        if new_files is None
        else (new_files, [stored_tables["bitmaps"].rows])
    )

    log.info("counting %d of %d files", files_to_read.n_rows, files.n_rows)
    if files_to_read.n_rows or not previous_bitmaps:
        bitmaps = materialize(
            build_id_bitmaps(read_files(files_to_read, RATINGS), *previous_bitmaps)
        )
        with new_version(spark, path) as version_dir:
            write_parts(spark, version_dir, {}, {"files": files, "bitmaps": bitmaps})
    return count_ids(
        read_model_artifacts(spark, get_current_version(spark, path))[1]["bitmaps"].rows
    )
