"""SQL definitions of the queries in ``ingest``."""

from halfstar.queries.shared_sql import release_year


def _build_integer_check_sql(field: str) -> str:
    return f"regexp_full_match({field}, '[+-]?[0-9]+') AND try_cast({field} AS BIGINT) IS NOT NULL"


INGEST_RATINGS = rf"""
SELECT line_id, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
    try_cast(f[3] AS DOUBLE) AS rating, try_cast(f[4] AS BIGINT) AS rated_secs
FROM (
    SELECT line_id,
        [trim(field, ' ') FOR field IN string_split(regexp_replace(raw_line, '\r$', ''), '::')] AS f
    FROM rating_lines
)
WHERE len(f) = 4 AND {_build_integer_check_sql("f[1]")} AND {_build_integer_check_sql("f[2]")}
    AND (f[3] IN ('', 'NA') OR regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?'))
    AND (f[4] IN ('', 'NA') OR {_build_integer_check_sql("f[4]")})
"""

INGEST_MOVIES = rf"""
SELECT line_id, try_cast(id AS BIGINT) AS movie_id, title, genres,
    {release_year("title")} AS release_year
FROM (
    SELECT line_id, string_split(regexp_replace(raw_line, '\r$', ''), '::') AS f,
        trim(f[1], ' ') AS id, coalesce(f[2], '') AS title,
        coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM movie_lines
)
WHERE {_build_integer_check_sql("id")}
"""

FIRST_MOVIE_LINES = f"""
SELECT * EXCLUDE (line_id) FROM ({INGEST_MOVIES})
QUALIFY line_id = min(line_id) OVER (PARTITION BY movie_id)
"""
