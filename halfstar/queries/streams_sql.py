"""SQL definitions of the final output tables of the queries in ``streams``."""

from halfstar.queries.ingest_sql import FIRST_MOVIE_LINES, INGEST_RATINGS
from halfstar.queries.shared_sql import (
    BASE_CTES,
    FULL_FIT_CTES,
    DEFAULT_PENALTY_GRID,
    join_movie_details,
    look_up,
    rating_date,
    rmse,
    snap_to_zero,
)
from halfstar.settings import DEFAULT_PENALTY, TARGET_RMSE

STREAM_INGEST_RATINGS = f"""
SELECT * FROM ({INGEST_RATINGS}) LEFT JOIN ({FIRST_MOVIE_LINES}) USING (movie_id)
"""

STREAM_TITLE_DAY_COUNTS = f"""
WITH {BASE_CTES}
SELECT {rating_date("rated_secs")} AS rating_date, title, count(*) AS n
FROM {join_movie_details("feed_events")} GROUP BY ALL
"""

STREAM_CURRENT_RATINGS = f"""
WITH {BASE_CTES}
SELECT user_id, movie_id, event_id, rating, rated_secs,
    count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
FROM new_ratings
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_secs DESC NULLS LAST, event_id DESC
) = 1
"""

STREAM_MOVIE_EFFECTS = f"""
WITH {BASE_CTES},
counted AS (
    SELECT movie_id, rating, false AS is_new FROM usable
    UNION ALL SELECT movie_id, rating, true FROM new_ratings
)
SELECT movie_id, count(*) AS n, count(*) FILTER (is_new) AS n_new,
    {snap_to_zero(f"sum(rating - mu) / (count(*) + {DEFAULT_PENALTY})")} AS b_movie
FROM counted, (SELECT avg(rating) AS mu FROM counted) GROUP BY movie_id
"""

STREAM_SCORE_RATINGS = f"""
WITH {FULL_FIT_CTES}
SELECT event_id, user_id, movie_id, rating, pred_four AS pred
FROM {look_up("full", join_movie_details("feed_events"), DEFAULT_PENALTY_GRID)}
"""

STREAM_DAILY_RMSE = f"""
WITH {FULL_FIT_CTES}
SELECT {rating_date("epoch(arrived_at)")} AS arrival_date, count(*) AS n,
    n - count(pred_two) AS n_unscored, {rmse("pred_two")} AS rmse_scored,
    rmse_scored < {TARGET_RMSE} AS meets_target
FROM {look_up("full", "new_ratings", DEFAULT_PENALTY_GRID)} GROUP BY arrival_date
"""

STREAM_NEW_USERS_AND_MOVIES = f"""
WITH {BASE_CTES}
SELECT 'user' AS kind, user_id AS new_id, count(*) AS n_events, min(event_id) AS first_event_id
FROM feed_events ANTI JOIN usable USING (user_id) GROUP BY user_id
UNION ALL
SELECT 'movie', movie_id, count(*), min(event_id)
FROM feed_events ANTI JOIN usable USING (movie_id) GROUP BY movie_id
"""
