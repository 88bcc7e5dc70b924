"""Synthetic input tables for the tests. Malformed and corrupt data is intentional."""

import io
import math
import random
import warnings
import zipfile
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.plans.ingest import MOVIES_MEMBER, RATINGS_MEMBER
from halfstar.sources.schemas import TABLE_SCHEMAS

LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)
HOT_MOVIE, HOT_USER = 1, 1
START = datetime(2025, 1, 1, 22, tzinfo=UTC)

EDGE_CASE_RATINGS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0, 2.2, 10.0)
EDGE_CASE_TIMESTAMPS = (
    None,
    0,
    -1,
    -62135596800,
    -62135596801,
    253402300799,
    253402300800,
    LARGEST_ID,
)
EDGE_CASE_TITLES = (
    None,
    "",
    "7",
    "2012",
    "Twin (1999)",
    "Twin (1999)",
    "Padded (1999) ",
    "Square [1987]",
    "Half (12.5)",
    "Signed (-123)",
    "Spaced ( 42 )",
    "Tabbed (\t199)",
    "Broken (199\n)",
    "Wide (１９９９)",
    '"Quoted 🎬 (2001🎬',
)
GENRES = (
    "Drama",
    "Drama",
    "Drama",
    "Comedy|Heist",
    "Heist|Comedy",
    "drama",
    " Drama",
    "",
    None,
)

RATING_LINES = (
    "1::2::3.5::4",
    "1::2::3.5::4",
    " 007 :: +2 :: -1 :: -5 \r",
    "1::3::NA::",
    "1::4:: :: NA",
    f"{LARGEST_ID}::{SMALLEST_ID}::5::0",
    f"{'0' * 40}9::2::1::1",
    f"{LARGEST_ID + 1}::2::3::4",
    "1::2::3::4\r\r",
    "1::2::3::4\n",
    "1::2::3::4::",
    "1::2::3",
    "1:::2::3::4",
    "1,2,3,4",
    "1::2::3,5::4",
    "1::2::NaN::4",
    "1::2::1e1::4",
    "1::2::.5::4",
    "1::2::5.::4",
    "1::2::na::4",
    "1::2.0::3::4",
    "\t1::2::3::4",
    "１::2::3::4",
    "NA::2::3::4",
    "::2::3::4",
    "user::movie::rating::time",
    "",
    None,
)
MOVIE_LINES = (
    "2::First (1995)::Comedy\r",
    "2::Second (1996)::Drama",
    ' +03 ::"Open (2001):: padded ',
    "4::X::Y::Z",
    "5::Short",
    "6",
    "7:::Colon (2000):::",
    "x::Bad (2000)::Drama",
    f"{LARGEST_ID + 1}::Huge (2000)::Drama",
    "",
    None,
)


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(directory: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), directory / f"{name}.parquet"
        )
    return str(directory)


def make_line_rows(lines: Sequence[str | None]) -> list[tuple]:
    return [(i, f"part-{i // 100}.dat", line) for i, line in enumerate(lines, 1)]


def make_zip_bytes(
    *members: tuple[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with edge-case rows and skew from a hot user, a hot movie and a heavily duplicated row."""
    rng = random.Random(7)
    users = [*range(2, 400), LARGEST_ID, SMALLEST_ID, 2**32 + 2]
    movies = [*range(2, 90), LARGEST_ID, -5, 2**32 + 2]

    def make_rating_row(user: int, movie: int) -> tuple:
        rating = (
            min(max(round(6 + user % 3 + movie % 4 - 2 + rng.gauss(0, 1.6)), 1), 10) / 2
        )
        timestamp = rng.randrange(1_400_000_000, 1_500_000_000, 400_000)
        return (
            user,
            movie,
            rng.choice(EDGE_CASE_RATINGS) if rng.random() < 0.03 else rating,
            rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.03 else timestamp,
        )

    def make_movie_row(movie: int) -> tuple:
        return movie, f"Film {movie} ({rng.randrange(1950, 2020)})", rng.choice(GENRES)

    active_users = users[:120] + users[-3:]
    ratings = [
        make_rating_row(rng.choice(active_users), rng.choice(movies))
        for _ in range(3000)
    ]
    ratings += [make_rating_row(rng.choice(users), HOT_MOVIE) for _ in range(3000)]
    ratings += [make_rating_row(HOT_USER, rng.choice(movies[:85])) for _ in range(3000)]
    ratings += [
        make_rating_row(1000 + i, rng.choice([HOT_MOVIE, 1000 + i])) for i in range(150)
    ]
    ratings += [(HOT_USER, HOT_MOVIE, 4.0, 1_450_000_000)] * 3000 + [
        (9000, 9000, None, 5)
    ]
    rng.shuffle(ratings)

    movie_rows = [
        (i, title, rng.choice(GENRES)) for i, title in enumerate(EDGE_CASE_TITLES, 2)
    ]
    movie_rows += map(make_movie_row, [HOT_MOVIE, *range(20, 95), LARGEST_ID, 9000])
    user_pool = [*users, *range(8990, 9010)]
    movie_pool = [*movies, *range(90, 100), 9000]

    events = [
        make_rating_row(rng.choice(user_pool), rng.choice(movie_pool))
        for _ in range(500)
    ]
    events += [
        (user, movie, 1.0, timestamp) for user, movie, _, timestamp in ratings[:90]
    ]
    feed = [
        (i, *event, START + timedelta(minutes=9 * i)) for i, event in enumerate(events)
    ]
    feed += rng.sample(feed, 40) + [feed[3]] * 3000

    null_fields_row = (30, None, None)
    updates = [
        (
            i,
            *rng.choice(
                [
                    make_movie_row(rng.choice(movie_pool)),
                    rng.choice(movie_rows),
                    null_fields_row,
                ]
            ),
            updated_at,
        )
        for i, updated_at in enumerate(
            START + timedelta(days=rng.randrange(3)) for _ in range(80)
        )
    ]
    requested_movies = [None, HOT_MOVIE, *movie_pool[-30:]]
    requests = [
        (i, rng.choice([None, *rng.sample(user_pool, 2)]), rng.choice(requested_movies))
        for i in range(600)
    ]
    rating_lines = [
        "::".join("" if value is None else str(value) for value in row)
        for row in ratings[:900]
    ]
    movie_lines = [
        f"{movie}::{title}::{genres}" for movie, title, genres in movie_rows[15:]
    ]
    return {
        "ratings": ratings,
        "movies": movie_rows,
        "rating_feed": feed,
        "movie_updates": updates,
        "score_requests": requests,
        "rating_lines": make_line_rows([*RATING_LINES, *rating_lines]),
        "movie_lines": make_line_rows([*MOVIE_LINES, *movie_lines]),
        "rating_archives": _make_archive_rows(rating_lines, movie_lines),
    }


def _make_archive_rows(rating_lines: list[str], movie_lines: list[str]) -> list[tuple]:
    duplicate_archive = make_zip_bytes(
        (RATINGS_MEMBER, "\r\n".join(rating_lines[:300])),
        (MOVIES_MEMBER, "\n".join(movie_lines)),
    )
    invalid_utf8 = (
        "\n".join(filter(None, MOVIE_LINES)).encode() + b"\n1::\xff (1990)::A"
    )
    contents = [
        make_zip_bytes((MOVIES_MEMBER, invalid_utf8)),
        duplicate_archive,
        duplicate_archive,
        make_zip_bytes(
            (
                RATINGS_MEMBER,
                "\n".join([*rating_lines[300:], *filter(None, RATING_LINES), ""]),
            )
        ),
        make_zip_bytes((f"backup/{RATINGS_MEMBER}", rating_lines[0])),
        duplicate_archive[:-30],
        b"not a zip file",
        None,
    ]
    return [(i, f"export-{i}.zip", content) for i, content in enumerate(contents, 1)]
