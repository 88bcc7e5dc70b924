"""Ingest rating files as they arrive in a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.lookup import attach, narrowed_to
from halfstar.sources.delimited import parse_ratings
from halfstar.storage.scratch import materialize
from halfstar.streaming.sinks import AppendTable, start_stream

LANDED_RATINGS = AppendTable("landed_ratings")
BAD_LANDED_LINES = AppendTable("quarantine/landed_lines")


def ingest_landed_ratings(
    lines: DataFrame, catalogue: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append parsed ratings, enriched with movie details, and quarantine malformed lines."""
    movie_lookup = {"movie_id": materialize(catalogue)}

    def parse_and_enrich(batch_df: DataFrame) -> DataFrame:
        ratings = materialize(parse_ratings(batch_df).accepted.drop("file_name")).rows
        return attach(ratings, narrowed_to(ratings, movie_lookup))

    def get_rejected_lines(batch_df: DataFrame) -> DataFrame:
        return parse_ratings(batch_df).rejected

    outputs = (LANDED_RATINGS, parse_and_enrich), (BAD_LANDED_LINES, get_rejected_lines)
    return start_stream(lines, outputs, output_dir, every)
