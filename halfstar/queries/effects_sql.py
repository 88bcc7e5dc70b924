"""SQL definitions of the queries in ``effects``."""

from halfstar.models.effects import TERM_KEYS
from halfstar.queries.explore_sql import build_histogram_sql
from halfstar.queries.shared_sql import (
    BASE_CTES,
    FULL_FIT_CTES,
    DEFAULT_PENALTY_GRID,
    join_movie_details,
    fit,
    look_up,
    penalties,
    rmse,
    snap_to_zero,
)
from halfstar.settings import DEFAULT_PENALTY

_UNREGULARIZED_FIT_CTES = f"{BASE_CTES}, {fit('plain', 'usable', penalties((0,)))}"
_ZERO_AND_DEFAULT_PENALTIES = penalties((0, DEFAULT_PENALTY))
_REQUEST_PREDICTIONS = look_up(
    "full", join_movie_details("score_requests"), DEFAULT_PENALTY_GRID
)


def _build_backfit_sql(n_passes: int) -> str:
    key_by_effect = {f"b_{term}": key for term, key in TERM_KEYS.items()}
    initial_effects = ", ".join(f"0::DOUBLE AS {effect}" for effect in key_by_effect)
    residual = "centred - " + " - ".join(key_by_effect)
    ctes = [f"""step_0 AS (
    SELECT {", ".join(key_by_effect.values())}, rating - avg(rating) OVER () AS centred, {initial_effects} FROM usable
)"""]
    metric_queries = []
    for pass_no in range(1, n_passes + 1):
        for effect, key in key_by_effect.items():
            ctes.append(f"""step_{len(ctes)} AS MATERIALIZED (
    SELECT * REPLACE
        (sum({residual} + {effect}) OVER one / (count(*) OVER one + {DEFAULT_PENALTY}) AS {effect})
    FROM step_{len(ctes) - 1} WINDOW one AS (PARTITION BY {key})
)""")
        last_cte = f"step_{len(ctes) - 1}"
        l2_term = " + ".join(
            f"(SELECT sum(b * b) FROM (SELECT max({effect}) AS b FROM {last_cte} GROUP BY {key}))"
            for effect, key in key_by_effect.items()
        )
        metric_queries.append(f"""
SELECT {pass_no} AS pass_no, sqrt(avg(({residual}) ** 2)) AS rmse,
    coalesce(sum(({residual}) ** 2) + {DEFAULT_PENALTY} * ({l2_term}), 0) AS objective
FROM {last_cte}""")
    return f"WITH {BASE_CTES}, {', '.join(ctes)} {' UNION ALL '.join(metric_queries)}"


MOVIE_EFFECT = f"WITH {_UNREGULARIZED_FIT_CTES} SELECT movie_id, n, {snap_to_zero('b')} AS b_movie FROM plain_movie"

MOVIE_EFFECT_HISTOGRAM = build_histogram_sql(
    f"SELECT b_movie AS x FROM ({MOVIE_EFFECT})", 10, "n_movies"
)

REG_MOVIE_EFFECT = f"WITH {FULL_FIT_CTES} SELECT movie_id, n, {snap_to_zero('b')} AS b_movie FROM full_movie"

REG_USER_EFFECT = f"WITH {FULL_FIT_CTES} SELECT user_id, n, {snap_to_zero('b')} AS b_user FROM full_user"

REG_YEAR_EFFECT = f"WITH {FULL_FIT_CTES} SELECT release_year, n, {snap_to_zero('b')} AS b_year FROM full_year"

REG_GENRES_EFFECT = f"WITH {FULL_FIT_CTES} SELECT genres, n, {snap_to_zero('b')} AS b_genres FROM full_genres"

USER_GENRES_AFFINITY = f"""
WITH {FULL_FIT_CTES}
SELECT user_id, genres, count(*) AS n, {snap_to_zero("sum(residual) / (count(*) + lam)")} AS affinity
FROM full_after_genres GROUP BY user_id, genres, lam
"""

EFFECT_LOOKUP = f"""
WITH {FULL_FIT_CTES}
SELECT request_id, user_id, movie_id, mu, b_movie, b_user,
    if(n_movie > 0, b_year, NULL) AS b_year, if(n_movie > 0, b_genres, NULL) AS b_genres
FROM {_REQUEST_PREDICTIONS}
"""

PREDICT_RATINGS = f"""
WITH {FULL_FIT_CTES} SELECT request_id, user_id, movie_id, pred_two, pred_four FROM {_REQUEST_PREDICTIONS}
"""

COLD_START_PREDICTIONS = f"""
WITH {FULL_FIT_CTES}
SELECT request_id,
    CASE WHEN n_user IS NULL AND n_movie IS NULL THEN 'new_both' WHEN n_user IS NULL THEN 'new_user'
        WHEN n_movie IS NULL THEN 'new_movie' ELSE 'known' END AS basis,
    mu + coalesce(b_movie, 0) + coalesce(b_user, 0)
        + coalesce(b_year, 0) + coalesce(b_genres, 0) AS pred
FROM {_REQUEST_PREDICTIONS}
"""

RECOMMEND_TOP_MOVIES = f"""
WITH {FULL_FIT_CTES},
candidates AS (
    SELECT movie_id, m.b + y.b + g.b AS score
    FROM catalogue c JOIN full_movie m USING (movie_id)
    JOIN full_year y ON y.release_year IS NOT DISTINCT FROM c.release_year
    JOIN full_genres g ON g.genres IS NOT DISTINCT FROM c.genres
),
offers AS (
    SELECT user_id, movie_id, score, mu + b + score AS pred FROM full_user, candidates, full_mean
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT AS place,
    movie_id, pred
FROM offers ANTI JOIN ratings USING (user_id, movie_id) QUALIFY place <= 10
"""

EVALUATE_TOP_MOVIES = f"""
WITH {BASE_CTES},
offers AS (
    SELECT * FROM (SELECT DISTINCT user_id FROM usable)
    CROSS JOIN (SELECT movie_id, count(*) AS n FROM usable JOIN movies USING (movie_id) GROUP BY 1)
    ANTI JOIN ratings USING (user_id, movie_id)
),
lists AS MATERIALIZED (
    SELECT 'effects' AS method, user_id, place, movie_id FROM ({RECOMMEND_TOP_MOVIES})
    UNION ALL
    SELECT 'popular', user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) AS place, movie_id
    FROM offers QUALIFY place <= 10
),
likes AS (
    SELECT user_id, movie_id FROM new_ratings JOIN offers USING (user_id, movie_id)
    QUALIFY rating >= 4 AND row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_secs DESC NULLS LAST, event_id DESC
    ) = 1
),
methods AS (SELECT unnest(['effects', 'popular']) AS method),
judged AS (
    SELECT method, user_id, count(*) AS n_liked, count(place) AS hits,
        coalesce(sum(1 / log2(place + 1)), 0) AS gain,
        list_sum([1 / log2(p + 2) FOR p IN range(least(count(*), 10))]) AS best_gain
    FROM likes CROSS JOIN methods LEFT JOIN lists USING (method, user_id, movie_id)
    GROUP BY method, user_id
)
SELECT method, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
    avg(hits / 10) AS mean_precision, avg(hits / n_liked) AS mean_recall,
    avg(gain / best_gain) AS mean_ndcg,
    (SELECT count(DISTINCT movie_id) FROM lists l WHERE l.method = m.method) AS n_movies
FROM methods m LEFT JOIN judged USING (method) GROUP BY m.method
"""

EVALUATE_NEW_RATINGS = f"""
WITH {FULL_FIT_CTES},
scored AS (
    SELECT rating, [mu, mu + b_movie, pred_two, pred_two + b_year, pred_four] AS preds
    FROM {look_up("full", "new_ratings", DEFAULT_PENALTY_GRID)}
)
SELECT k::INT AS n_effects, count(rating) AS n, n - count(preds[k + 1]) AS n_unscored,
    if(n_unscored = 0, {rmse("preds[k + 1]")}, NULL) AS rmse, {rmse("preds[k + 1]")} AS rmse_scored
FROM range(5) AS sizes(k) LEFT JOIN scored ON true GROUP BY k
"""

ERROR_BY_SUPPORT = f"""
WITH {BASE_CTES}, {fit("both", "usable", _ZERO_AND_DEFAULT_PENALTIES)}
SELECT side, (10 ** (length(if(side = 'movie', n_movie, n_user)::VARCHAR) - 1))::BIGINT AS band,
    count(*) FILTER (lam = 0) AS n, {rmse("if(lam = 0, pred_two, NULL)")} AS rmse_plain,
    {rmse("if(lam > 0, pred_two, NULL)")} AS rmse_shrunk
FROM {look_up("both", "new_ratings", _ZERO_AND_DEFAULT_PENALTIES)}, (VALUES ('movie'), ('user')) AS sides(side)
WHERE pred_two IS NOT NULL GROUP BY side, band
"""

BACKFIT_FOUR_EFFECTS = _build_backfit_sql(10)
