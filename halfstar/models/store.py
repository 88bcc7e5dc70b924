"""Model persistence: metadata in ``model.json`` and one Parquet folder per table.

The user and movie tables are bucketed by id. Regardless of their size, scoring a batch does not
shuffle them and reads only the buckets it needs.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.lookup import narrowed_to
from halfstar.session import run_concurrently
from halfstar.storage.bucketed import Buckets, read_bucketed, write_bucketed
from halfstar.storage.files import read_text, write_text
from halfstar.storage.sized import Sized, write_with_stats

METADATA_FILE = "model.json"
BUCKET_KEYS = {"user": "user_id", "movie": "movie_id"}


def write_parts(
    spark: SparkSession,
    folder: str,
    figures: Mapping[str, Any],
    tables: Mapping[str, Sized],
) -> None:
    """Write a model's tables and metadata to a new folder."""

    def write_table(name: str) -> tuple[str, dict]:
        table = tables[name]
        path = f"{folder}/{name}"
        layout = {}
        if name in BUCKET_KEYS:
            buckets = Buckets.to_hold(table, BUCKET_KEYS[name])
            stored = write_bucketed(buckets.gather(table.rows), path, buckets)
            layout = {"buckets": asdict(buckets)}
        else:
            stored = write_with_stats(table.rows, path)
        return name, {
            "schema": stored.rows.schema.toDDL(),
            "size": stored.bounds,
            **layout,
        }

    table_specs = dict(
        run_concurrently(spark, *(partial(write_table, name) for name in tables))
    )
    write_model_metadata(spark, folder, {**figures, "tables": table_specs})


def read_model_artifacts(
    spark: SparkSession, folder: str
) -> tuple[dict[str, Any], dict[str, Sized]]:
    """Return the metadata and tables of a saved model, without scanning any table."""

    def read_table(
        path: str, schema: str, size: dict, buckets: dict | None = None
    ) -> Sized:
        if buckets is None:
            return Sized(spark.read.schema(schema).parquet(path), **size)
        return read_bucketed(spark, path, schema, Buckets(**buckets), **size)

    metadata = read_model_metadata(spark, folder)
    tables = {
        name: read_table(f"{folder}/{name}", **spec)
        for name, spec in metadata.pop("tables").items()
    }
    return metadata, tables


def prune_model_tables(
    tables: Mapping[str, Sized], pairs: DataFrame
) -> dict[str, Sized]:
    """Return a model's tables, with the user and movie tables pruned for a batch of pairs."""
    tables_by_key = {
        key: tables[name] for name, key in BUCKET_KEYS.items() if name in tables
    }
    pruned = narrowed_to(pairs, tables_by_key)
    return {
        name: pruned.get(BUCKET_KEYS.get(name), table) for name, table in tables.items()
    }


def write_model_metadata(
    spark: SparkSession, folder: str, figures: Mapping[str, Any]
) -> None:
    """Write a model's metadata as JSON."""
    write_text(spark, f"{folder}/{METADATA_FILE}", json.dumps(figures))


def read_model_metadata(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the metadata of a saved model."""
    return json.loads(read_text(spark, f"{folder}/{METADATA_FILE}"))
