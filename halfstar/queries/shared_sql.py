"""Common table expressions (CTEs) and helpers shared by the queries' SQL definitions.

This reference SQL favours clarity over performance, using sorts, cross joins and one fit per
penalty. It is meant for verifying results on small inputs in DuckDB, not for running on a cluster.
"""

from halfstar.models.effects import TERM_KEYS
from halfstar.settings import (
    FOUR_EFFECT_PENALTIES,
    DEFAULT_PENALTY,
    TWO_EFFECT_PENALTIES,
)


def release_year(title: str) -> str:
    """Build an expression that parses the year from up to four characters before the last one."""
    year_text = f"right(left({title}, -1), 4)"
    return f"if(regexp_full_match({year_text}, ' *[+-]?[0-9]+ *'), try_cast({year_text} AS INT), NULL)"


def rating_date(epoch_seconds: str) -> str:
    """Build an expression that converts epoch seconds to a UTC date, or NULL outside years 1-9999."""
    return f"""CASE WHEN {epoch_seconds} BETWEEN -62135596800 AND 253402300799
        THEN DATE '1970-01-01' + floor({epoch_seconds} / 86400)::INT END"""


def snap_to_zero(value: str) -> str:
    """Build an expression that replaces near-zero values with zero."""
    return f"CASE WHEN abs({value}) < 1e-9 THEN 0 ELSE {value} END"


def penalties(values: tuple[float, ...]) -> str:
    """Build a subquery with one row per penalty in the column ``lam``."""
    return f"(SELECT unnest({list(values)})::DOUBLE AS lam)"


def draw(name: str, source: str, salt: str) -> str:
    """Build the stratified holdout CTE ``name``: ``source`` plus ``stratum``, ``held``, ``warm``."""
    return f"""
{name}_breaks AS (
    SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS edge FROM {source}
),
{name}_strata AS (
    SELECT *,
        greatest((SELECT count(*) FROM {name}_breaks WHERE edge < rating) - 1, 0)::INT AS stratum
    FROM {source}
),
{name}_marked AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY stratum
        ORDER BY md5(concat_ws('|', '{salt}', user_id, movie_id, rated_secs)), rating
    ) <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS held
    FROM {name}_strata
),
{name} AS MATERIALIZED (
    SELECT *, user_id IN (SELECT user_id FROM {name}_marked WHERE NOT held)
        AND movie_id IN (SELECT movie_id FROM {name}_marked WHERE NOT held) AS warm
    FROM {name}_marked
)"""


def fit(name: str, source: str, penalty_grid: str) -> str:
    """Build CTEs that fit the additive model for each penalty in ``penalty_grid``.

    Defines ``<name>_mean``, ``<name>_movie``, ``<name>_user``, ``<name>_year`` and
    ``<name>_genres``.
    """
    ctes = [
        f"{name}_mean AS (SELECT avg(rating) AS mu, count(*) AS n FROM {source})",
        f"""{name}_after_mean AS (
    SELECT user_id, movie_id, release_year, genres, lam, rating - mu AS residual
    FROM {source}, {name}_mean, {penalty_grid}
)""",
    ]
    residuals_cte = f"{name}_after_mean"
    for term, key in TERM_KEYS.items():
        ctes.append(f"""{name}_{term} AS (
    SELECT lam, {key}, count(*) AS n, sum(residual) / (count(*) + lam) AS b
    FROM {residuals_cte} GROUP BY lam, {key}
),
{name}_after_{term} AS (
    SELECT r.* REPLACE (residual - b AS residual) FROM {residuals_cte} r
    JOIN {name}_{term} e ON e.lam IS NOT DISTINCT FROM r.lam
        AND e.{key} IS NOT DISTINCT FROM r.{key}
)""")
        residuals_cte = f"{name}_after_{term}"
    return ",\n".join(ctes)


def look_up(model: str, source: str, penalty_grid: str) -> str:
    """Build a subquery adding ``mu``, effects and predictions to ``source`` for each penalty."""
    return f"""(
    SELECT s.*, p.lam, mu, m.n AS n_movie, u.n AS n_user,
        m.b AS b_movie, u.b AS b_user, y.b AS b_year, g.b AS b_genres,
        mu + m.b + u.b AS pred_two, mu + m.b + u.b + y.b + g.b AS pred_four
    FROM {source} s CROSS JOIN {penalty_grid} p CROSS JOIN {model}_mean
    LEFT JOIN {model}_movie m ON m.lam = p.lam AND m.movie_id = s.movie_id
    LEFT JOIN {model}_user u ON u.lam = p.lam AND u.user_id = s.user_id
    LEFT JOIN {model}_year y ON y.lam = p.lam AND y.release_year IS NOT DISTINCT FROM s.release_year
    LEFT JOIN {model}_genres g ON g.lam = p.lam AND g.genres IS NOT DISTINCT FROM s.genres
)"""


def build_model_rows_sql(model: str) -> str:
    """Build a subquery listing a model as rows of ``term``, ``term_key``, ``n`` and ``effect``."""
    return f"""(
    SELECT 'mean' AS term, NULL::VARCHAR AS term_key, n, {snap_to_zero("mu")} AS effect FROM {model}_mean
    UNION ALL SELECT 'movie', movie_id::VARCHAR, n, {snap_to_zero("b")} FROM {model}_movie
    UNION ALL SELECT 'user', user_id::VARCHAR, n, {snap_to_zero("b")} FROM {model}_user
    UNION ALL SELECT 'year', release_year::VARCHAR, n, {snap_to_zero("b")} FROM {model}_year
    UNION ALL SELECT 'genres', genres, n, {snap_to_zero("b")} FROM {model}_genres
)"""


def join_movie_details(source: str) -> str:
    """Build a subquery that left joins ``source`` to the movie catalogue."""
    return f"(SELECT * FROM {source} LEFT JOIN catalogue USING (movie_id))"


def rmse(prediction: str) -> str:
    """Build a root mean squared error aggregate that ignores rows without a prediction."""
    return f"sqrt(avg((rating - ({prediction})) ** 2))"


def is_best(*tie_breakers: str) -> str:
    """Build a predicate that is true for the row with the lowest ``rmse``."""
    order_by = ", ".join(["round(rmse, 10) NULLS LAST", *tie_breakers])
    return f"rmse IS NOT NULL AND row_number() OVER (ORDER BY {order_by}) = 1"


DEFAULT_PENALTY_GRID = penalties((DEFAULT_PENALTY,))
TWO_EFFECT_GRID = penalties(TWO_EFFECT_PENALTIES)
FOUR_EFFECT_GRID = penalties(FOUR_EFFECT_PENALTIES)

BASE_CTES = f"""
catalogue AS (SELECT *, {release_year("title")} AS release_year FROM movies),
enriched AS (SELECT *, {rating_date("rated_secs")} AS rating_date FROM {join_movie_details("ratings")}),
usable AS (SELECT * FROM enriched WHERE isfinite(rating)),
feed_events AS (SELECT DISTINCT * FROM rating_feed),
new_ratings AS (SELECT * FROM {join_movie_details("feed_events")} WHERE isfinite(rating))"""

FULL_FIT_CTES = f"{BASE_CTES}, {fit('full', 'usable', DEFAULT_PENALTY_GRID)}"

SPLIT_CTES = f"""{BASE_CTES},
{draw("outer_draw", "usable", "1:outer")},
development AS (SELECT * EXCLUDE (stratum, held, warm) FROM outer_draw WHERE NOT (held AND warm)),
validation AS (SELECT * EXCLUDE (stratum, held, warm) FROM outer_draw WHERE held AND warm),
{draw("inner_draw", "development", "1:inner")},
splits AS MATERIALIZED (
    SELECT *, 'validation' AS split FROM validation
    UNION ALL
    SELECT * EXCLUDE (stratum, held, warm),
        CASE WHEN NOT held THEN 'train' WHEN warm THEN 'test' ELSE 'dropped' END
    FROM inner_draw
),
train AS (SELECT * FROM splits WHERE split = 'train'),
test AS (SELECT * FROM splits WHERE split = 'test')"""
