"""Parse raw text and zip files into typed tables, and quarantine invalid input.

``lines`` is a DataFrame of lines, or the result of ``read_lines`` on a folder of text files.
Likewise, ``archives`` is a DataFrame of zip contents, or the result of ``read_archives`` on a
folder of zip files.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct

from halfstar.operators.lookup import attach
from halfstar.operators.upsert import deduplicate_movies
from halfstar.sources.archives import extract_archives
from halfstar.sources.delimited import (
    DELIMITER,
    ParseResult,
    parse_movies,
    parse_ratings,
)
from halfstar.sources.schemas import MOVIES, RATINGS
from halfstar.storage.published import publish, publish_all
from halfstar.storage.scratch import materialize, scratch_scope

RATINGS_MEMBER = "export/ratings.dat"
MOVIES_MEMBER = "export/movies.dat"
MEMBERS = (RATINGS_MEMBER, MOVIES_MEMBER)

RATINGS_TABLE = "ratings"
MOVIES_TABLE = "movies"
MOVIE_ENTRIES_TABLE = "movie_entries"
RATED_MOVIES_TABLE = "rated_movies"
BAD_RATING_LINES = "quarantine/rating_lines"
BAD_MOVIE_LINES = "quarantine/movie_lines"
BAD_ARCHIVES = "quarantine/archives"


def ingest_ratings(lines: DataFrame, output_dir: str) -> DataFrame:
    """Publish well-formed rating lines as typed rows, and quarantine the rest with a reason."""
    parsed = parse_ratings(lines)
    tables = {
        RATINGS_TABLE: parsed.accepted.drop("file_name"),
        BAD_RATING_LINES: parsed.rejected,
    }
    return publish_all(tables, output_dir)[RATINGS_TABLE]


def ingest_movies(lines: DataFrame, output_dir: str) -> DataFrame:
    """Publish every catalogue line that has a valid id, including duplicate ids."""
    parsed = parse_movies(lines)
    tables = {
        MOVIE_ENTRIES_TABLE: parsed.accepted.drop("file_name"),
        BAD_MOVIE_LINES: parsed.rejected,
    }
    return publish_all(tables, output_dir)[MOVIE_ENTRIES_TABLE]


@scratch_scope()
def ingest_catalogue(lines: DataFrame, output_dir: str) -> DataFrame:
    """Publish the first entry for each movie, and quarantine later lines with the same id."""
    parsed = _reject_duplicate_movies(parse_movies(lines), "line_id")
    tables = {MOVIES_TABLE: parsed.accepted, BAD_MOVIE_LINES: parsed.rejected}
    return publish_all(tables, output_dir)[MOVIES_TABLE]


def scan_member(archives: DataFrame, member: str, output_dir: str) -> DataFrame:
    """Return one member's numbered lines, quarantining archives that are unreadable or lack it."""
    extracted = extract_archives(archives, [member])
    publish(extracted.problems(), f"{output_dir}/{BAD_ARCHIVES}")
    return extracted.lines(member).select("archive_id", "line_no", "raw_line")


@scratch_scope()
def ingest_archives(
    archives: DataFrame, output_dir: str, members: tuple[str, str] = MEMBERS
) -> DataFrame:
    """Publish the ratings from all archives, each joined to every catalogue entry for its movie."""
    ratings, movies, archive_errors = _parse_archives(archives, members)
    entries = materialize(movies.accepted.select(MOVIES.names))
    rated_movies = attach(
        ratings.accepted.select("archive_id", *RATINGS.names), {"movie_id": entries}
    )
    tables = {RATED_MOVIES_TABLE: rated_movies} | _build_quarantine_tables(
        ratings, movies, archive_errors
    )
    return publish_all(tables, output_dir)[RATED_MOVIES_TABLE]


@scratch_scope()
def ingest_archive_tables(
    archives: DataFrame, output_dir: str, members: tuple[str, str] = MEMBERS
) -> None:
    """Publish the ratings from all archives, and a catalogue of each movie's first entry."""
    ratings, entries, archive_errors = _parse_archives(archives, members)
    movies = _reject_duplicate_movies(entries, "archive_id", "line_no")
    tables = {
        RATINGS_TABLE: ratings.accepted.select(RATINGS.names),
        MOVIES_TABLE: movies.accepted,
    }
    publish_all(
        tables | _build_quarantine_tables(ratings, movies, archive_errors), output_dir
    )


def _parse_archives(
    archives: DataFrame, members: tuple[str, str]
) -> tuple[ParseResult, ParseResult, DataFrame]:
    extracted = extract_archives(archives, members)
    rating_lines, movie_lines = map(extracted.lines, members)
    return parse_ratings(rating_lines), parse_movies(movie_lines), extracted.problems()


def _build_quarantine_tables(
    ratings: ParseResult, movies: ParseResult, archive_errors: DataFrame
) -> dict[str, DataFrame]:
    return {
        BAD_RATING_LINES: ratings.rejected,
        BAD_MOVIE_LINES: movies.rejected,
        BAD_ARCHIVES: archive_errors,
    }


def _reject_duplicate_movies(entries: ParseResult, *order: str) -> ParseResult:
    first_entries = materialize(deduplicate_movies(entries.accepted, *order))
    sort_key = struct(*order)
    duplicates = (
        attach(
            entries.accepted,
            {"movie_id": first_entries.select("movie_id", sort_key.alias("first"))},
        )
        .filter(sort_key != col("first"))
        .withColumn("raw_line", concat_ws(DELIMITER, *MOVIES.names))
        .withColumn("reason", lit("repeated movie_id"))
    )
    return ParseResult(
        accepted=first_entries.rows.select(*MOVIES.names, "release_year"),
        rejected=entries.rejected.unionByName(
            duplicates.select(entries.rejected.columns)
        ),
    )
