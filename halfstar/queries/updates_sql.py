"""SQL definitions of the queries in ``updates``."""

from halfstar.queries.shared_sql import (
    DEFAULT_PENALTY_GRID,
    fit,
    build_model_rows_sql,
    release_year,
)

UPSERT_RATINGS = """
SELECT user_id, movie_id, rating, rated_secs,
    CASE WHEN bool_and(from_feed) OVER (PARTITION BY user_id, movie_id) THEN 'inserted'
        WHEN from_feed THEN 'updated' ELSE 'kept' END AS status
FROM (
    SELECT *, false AS from_feed FROM ratings
    UNION ALL BY NAME SELECT * EXCLUDE (arrived_at), true AS from_feed FROM rating_feed
)
WHERE isfinite(rating)
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rated_secs DESC NULLS LAST, from_feed DESC, event_id DESC, rating DESC
) = 1
"""

UPSERT_MOVIES = f"""
WITH latest AS (
    SELECT movie_id, title, genres FROM movie_updates
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, update_id DESC) = 1
),
merged AS (SELECT * FROM latest UNION ALL SELECT * FROM movies ANTI JOIN latest USING (movie_id))
SELECT merged.*, {release_year("merged.title")} AS release_year,
    CASE WHEN movies.movie_id IS NULL THEN 'inserted'
        WHEN merged.title IS DISTINCT FROM movies.title
            OR merged.genres IS DISTINCT FROM movies.genres THEN 'updated'
        ELSE 'kept' END AS status
FROM merged LEFT JOIN movies ON merged.movie_id = movies.movie_id
"""

REFRESH_MODEL = f"""
WITH current_rows AS (
    SELECT user_id, movie_id, rating, release_year, genres
    FROM ({UPSERT_RATINGS}) LEFT JOIN ({UPSERT_MOVIES}) USING (movie_id)
),
{fit("fresh", "current_rows", DEFAULT_PENALTY_GRID)}
SELECT * FROM {build_model_rows_sql("fresh")}
"""

REFRESH_FROM_LATEST_DAY = REFRESH_MODEL
