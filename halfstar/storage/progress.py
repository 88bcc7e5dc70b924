"""Multi-stage jobs that resume after the last completed stage."""

import hashlib
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from halfstar.storage import files
from halfstar.storage.published import find_current_version, new_version

PROGRESS_FOLDER = "progress"

log = logging.getLogger(__name__)


def file_stamp(spark: SparkSession, path: str, pattern: str = "*") -> tuple:
    """Return a fingerprint of the files under ``path`` that match ``pattern``.

    It changes when a matching file is added, removed or rewritten. Only paths, sizes and
    modification times are used, so no file is opened.
    """
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    metadata_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
    # The scan skips zero-byte files, but inputFiles() includes them.
    return len(files_df.inputFiles()), files_df.agg(metadata_hash).first()[0]


def run_stages(
    spark: SparkSession,
    stages: Mapping[str, Callable[[], object]],
    output_dir: str,
    inputs: tuple,
) -> None:
    """Run the stages in order, skipping those completed by the latest run in ``output_dir``.

    ``inputs`` identifies the input data and settings. If its ``repr`` differs from the latest
    run's, the job restarts from the first stage.
    """
    progress_folder = _resolve_progress_folder(spark, output_dir, inputs)
    for name, run_stage in stages.items():
        if files.exists(spark, f"{progress_folder}/{name}"):
            log.info("stage %s has already finished", name)
            continue
        log.info("running stage %s", name)
        run_stage()
        files.write_text(spark, f"{progress_folder}/{name}")


def _resolve_progress_folder(
    spark: SparkSession, output_dir: str, inputs: tuple
) -> str:
    """Return the latest run's stage marker folder if its inputs match, or create a new one."""
    path = f"{output_dir}/{PROGRESS_FOLDER}"
    marker = f"input-{hashlib.sha256(repr(inputs).encode()).hexdigest()}"
    folder = find_current_version(spark, path)
    if folder is None or not files.exists(spark, f"{folder}/{marker}"):
        with new_version(spark, path) as folder:
            files.write_text(spark, f"{folder}/{marker}")
    return folder
