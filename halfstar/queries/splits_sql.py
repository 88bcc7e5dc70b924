"""SQL definitions of the queries in ``splits``."""

from halfstar.queries.ingest_sql import FIRST_MOVIE_LINES, INGEST_RATINGS
from halfstar.queries.shared_sql import BASE_CTES, SPLIT_CTES, draw

ENRICH_RATINGS = f"WITH {BASE_CTES} SELECT * FROM enriched"

STRATIFIED_SPLIT = f"""
WITH {BASE_CTES}, {draw("drawn", "usable", "1:outer")}
SELECT user_id, movie_id, rating, rated_secs, stratum, held FROM drawn
"""

APPROX_HOLDOUT_SPLIT = """
SELECT *,
    ('0x' || md5(concat_ws('|', '1:pair', user_id, movie_id))[:8])::BIGINT < 0.1 * 2**32 AS held
FROM ratings WHERE isfinite(rating)
"""

HOLDOUT_RETURN_COLD = f"""
WITH {BASE_CTES}, {draw("drawn", "usable", "1:outer")}
SELECT user_id, movie_id, rating, rated_secs,
    if(held AND warm, 'validation', 'development') AS side, held AND NOT warm AS returned
FROM drawn
"""

HOLDOUT_DROP_COLD = f"""
WITH {BASE_CTES}, {draw("drawn", "usable", "1:inner")}
SELECT user_id, movie_id, rating, rated_secs, if(held, 'test', 'train') AS side
FROM drawn WHERE warm OR NOT held
"""

PREPARE_SPLITS = f"""
WITH {SPLIT_CTES}
SELECT user_id, movie_id, rating, title, genres, release_year, split FROM splits
"""

ADD_FEED_TO_SPLITS = f"""
WITH grown AS (FROM ratings UNION ALL BY NAME SELECT DISTINCT * FROM rating_feed)
FROM (
    WITH ratings AS (FROM grown), {SPLIT_CTES}
    SELECT user_id, movie_id, rating, rated_secs, split FROM splits
)
"""

INGEST_AND_SPLIT = f"""
WITH ratings AS (SELECT * EXCLUDE (line_id) FROM ({INGEST_RATINGS})),
movies AS (SELECT movie_id, title, genres FROM ({FIRST_MOVIE_LINES})),
{SPLIT_CTES}
SELECT user_id, movie_id, rating, title, genres, release_year, split FROM splits
"""

SPLIT_AUDIT = f"""
WITH {SPLIT_CTES},
sides AS (
    SELECT true AS is_final, user_id, movie_id FROM development
    UNION SELECT false, user_id, movie_id FROM train
),
compared AS (
    SELECT s.*,
        user_id IN (SELECT user_id FROM sides WHERE is_final = (split = 'validation'))
            AND movie_id IN
                (SELECT movie_id FROM sides WHERE is_final = (split = 'validation')) AS warm,
        EXISTS (
            SELECT 1 FROM sides t
            WHERE is_final = (split = 'validation') AND t.user_id = s.user_id
                AND t.movie_id = s.movie_id
        ) AS seen
    FROM splits s
)
SELECT split, count(*) AS n, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
    count(*) FILTER (NOT warm) AS n_cold, count(*) FILTER (seen) AS n_seen_pairs
FROM compared GROUP BY split
"""

WARM_ROWS = """
SELECT event_id, user_id, movie_id, rating, rated_secs FROM rating_feed
WHERE user_id IN (SELECT user_id FROM ratings) AND movie_id IN (SELECT movie_id FROM ratings)
"""

COLD_ROWS = """
SELECT event_id, user_id, movie_id, rating, rated_secs,
    CASE WHEN NOT new_movie THEN 'new_user' WHEN NOT new_user THEN 'new_movie'
        ELSE 'new_both' END AS reason
FROM (
    SELECT *, user_id NOT IN (SELECT user_id FROM ratings) AS new_user,
        movie_id NOT IN (SELECT movie_id FROM ratings) AS new_movie
    FROM rating_feed
)
WHERE new_user OR new_movie
"""
