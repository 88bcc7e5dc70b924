"""SQL definitions of the queries in ``tuning``."""

from halfstar.models.leaderboards import (
    AVERAGE_METHOD,
    FOUR_EFFECTS_METHOD,
    MOVIE_METHOD,
    MOVIE_USER_METHOD,
    TWO_EFFECTS_METHOD,
)
from halfstar.queries.shared_sql import (
    BASE_CTES,
    FOUR_EFFECT_GRID,
    DEFAULT_PENALTY_GRID,
    SPLIT_CTES,
    TWO_EFFECT_GRID,
    join_movie_details,
    fit,
    is_best,
    look_up,
    build_model_rows_sql,
    penalties,
    rmse,
    snap_to_zero,
)
from halfstar.queries.updates_sql import UPSERT_MOVIES, UPSERT_RATINGS
from halfstar.settings import TARGET_RMSE

_INTEGER_PENALTY_GRID = penalties(tuple(range(11)))


def _build_tuning_ctes(name: str, grid: str) -> str:
    """Build ``<name>_curve`` (RMSE per ``lam``) and ``<name>_best`` (best ``lam`` and its RMSE)."""
    return f"""{fit(name, "train", grid)},
{name}_curve AS (
    SELECT *, {is_best("lam")} AS is_best FROM (
        SELECT lam, count(rating) AS n, {rmse(f"pred_{name}")} AS rmse
        FROM {grid} LEFT JOIN {look_up(name, "test", grid)} USING (lam) GROUP BY lam
    )
),
{name}_best AS (SELECT max(lam) AS lam, max(rmse) AS rmse FROM {name}_curve WHERE is_best)"""


def _build_refit_ctes(name: str, grid: str) -> str:
    """Build the refit model ``final_<name>`` and its validation rows, ``final_<name>_scored``."""
    best_lam_sql = f"(SELECT lam FROM {name}_best)"
    return f"""{_build_tuning_ctes(name, grid)},
{fit(f"final_{name}", "development", best_lam_sql)},
final_{name}_scored AS {look_up(f"final_{name}", "validation", best_lam_sql)}"""


def _build_cross_validation_ctes(train_condition: str, grid: str) -> str:
    """Build ``scored``, the out-of-fold prediction for each row of ``parts`` and each ``lam``."""
    return f"""
training AS (
    SELECT trial, lam, user_id, movie_id, rating, avg(rating) OVER (PARTITION BY trial, lam) AS mu
    FROM parts, (SELECT DISTINCT part AS trial FROM parts), {grid} WHERE {train_condition}
),
trial_movie AS (
    SELECT trial, lam, movie_id, max(mu) + sum(rating - mu) / (count(*) + lam) AS movie_level
    FROM training GROUP BY trial, lam, movie_id
),
trial_user AS (
    SELECT trial, lam, user_id, sum(rating - movie_level) / (count(*) + lam) AS b_user
    FROM training JOIN trial_movie USING (trial, lam, movie_id) GROUP BY trial, lam, user_id
),
scored AS (
    SELECT trial, lam, rating, movie_level + b_user AS pred
    FROM (SELECT part AS trial, * FROM parts, {grid})
    LEFT JOIN trial_movie USING (trial, lam, movie_id)
    LEFT JOIN trial_user USING (trial, lam, user_id)
)"""


def _score(method: str, prediction_expr: str, lam: str, scored_table: str) -> str:
    return f"""
SELECT '{method}' AS method, {lam}::DOUBLE AS lam, count(*) AS n,
    count(*) - count({prediction_expr}) AS n_unscored,
        if(n_unscored = 0, {rmse(prediction_expr)}, NULL) AS rmse
FROM {scored_table}"""


def _build_unregularized_score_sql(method: str, prediction_expr: str, lam: str) -> str:
    scored_table = look_up("plain", "test", penalties((0,)))
    model_ctes = fit("plain", "train", penalties((0,)))
    return f"WITH {SPLIT_CTES}, {model_ctes} {_score(method, prediction_expr, lam, scored_table)}"


def _build_final_score_sql(
    method: str, prediction_expr: str, lam: str, name: str, grid: str
) -> str:
    score_sql = _score(method, prediction_expr, lam, f"final_{name}_scored")
    return f"WITH {SPLIT_CTES}, {_build_refit_ctes(name, grid)} {score_sql}"


_UNREGULARIZED_USER_CTES = """
movie_means AS (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY movie_id),
plain_users AS (
    SELECT split AS fit_on, user_id, count(*) AS n, avg(rating - movie_mean) AS b
    FROM splits JOIN movie_means USING (movie_id) WHERE split IN ('train', 'test') GROUP BY ALL
)"""

MEAN_MODEL = _build_unregularized_score_sql(AVERAGE_METHOD, "mu", "NULL")

MOVIE_MODEL = _build_unregularized_score_sql(MOVIE_METHOD, "mu + b_movie", "0")

_LEAKED_EFFECTS_JOIN = """
test JOIN movie_means USING (movie_id)
JOIN (SELECT user_id, b FROM plain_users WHERE fit_on = 'test') USING (user_id)"""

MOVIE_USER_MODEL = f"""
WITH {SPLIT_CTES}, {_UNREGULARIZED_USER_CTES}, {fit("plain", "train", penalties((0,)))}
SELECT 'train' AS fit_on, *
FROM ({_score(MOVIE_USER_METHOD, "pred_two", "0", look_up("plain", "test", penalties((0,))))})
UNION ALL
SELECT 'test', * FROM ({_score(MOVIE_USER_METHOD, "movie_mean + b", "0", _LEAKED_EFFECTS_JOIN)})
"""

USER_EFFECT = f"""
WITH {SPLIT_CTES}, {_UNREGULARIZED_USER_CTES} SELECT fit_on, user_id, n, {snap_to_zero("b")} AS b_user FROM plain_users
"""

SWEEP_TWO_EFFECTS = f"WITH {SPLIT_CTES}, {_build_tuning_ctes('two', TWO_EFFECT_GRID)} SELECT * FROM two_curve"

SWEEP_FOUR_EFFECTS = f"WITH {SPLIT_CTES}, {_build_tuning_ctes('four', FOUR_EFFECT_GRID)} SELECT * FROM four_curve"

SWEEP_SEPARATE_LAMBDAS = f"""
WITH {SPLIT_CTES},
pairs AS (
    SELECT m.lam AS lam_movie, u.lam AS lam_user FROM {_INTEGER_PENALTY_GRID} m, {_INTEGER_PENALTY_GRID} u
),
levels AS (
    SELECT lam_movie, lam_user, movie_id,
        mu + sum(rating - mu) / (count(*) + lam_movie) AS movie_level
    FROM train, pairs, (SELECT avg(rating) AS mu FROM train)
    GROUP BY lam_movie, lam_user, movie_id, mu
),
user_effects AS (
    SELECT lam_movie, lam_user, user_id, sum(rating - movie_level) / (count(*) + lam_user) AS b_user
    FROM train JOIN levels USING (movie_id) GROUP BY lam_movie, lam_user, user_id
),
errors AS (
    SELECT lam_movie, lam_user, {rmse("movie_level + b_user")} AS rmse
    FROM test JOIN levels USING (movie_id) JOIN user_effects USING (lam_movie, lam_user, user_id)
    GROUP BY lam_movie, lam_user
)
SELECT *, {is_best("lam_movie", "lam_user")} AS is_best
FROM pairs LEFT JOIN errors USING (lam_movie, lam_user)
"""

KFOLD_LAMBDA_SWEEP = f"""
WITH {BASE_CTES},
parts AS (
    SELECT user_id, movie_id, rating,
        ('0x' || md5(concat_ws('|', '1:fold', user_id, movie_id))[:8])::BIGINT % 5 AS part
    FROM usable
),
{_build_cross_validation_ctes("part != trial", TWO_EFFECT_GRID)}
SELECT *, {is_best("lam")} AS is_best FROM (
    SELECT lam, count(pred) AS n_scored, count(rating) - count(pred) AS n_unscored,
        {rmse("pred")} AS rmse
    FROM {TWO_EFFECT_GRID} LEFT JOIN scored USING (lam) GROUP BY lam
)
"""

YEARLY_REFIT_BACKTEST = f"""
WITH {BASE_CTES},
parts AS (
    SELECT user_id, movie_id, rating, year(rating_date) AS part FROM usable WHERE part IS NOT NULL
),
{_build_cross_validation_ctes("part < trial", DEFAULT_PENALTY_GRID)}
SELECT trial::INT AS rating_year, (SELECT count(*) FROM parts WHERE part < trial) AS n_train,
    count(*) AS n, count(pred) AS n_scored, {rmse("pred")} AS rmse
FROM scored WHERE trial > (SELECT min(part) FROM parts) GROUP BY trial
"""

TUNING_LEADERBOARD = f"""
WITH {SPLIT_CTES}, {_UNREGULARIZED_USER_CTES}, {_build_tuning_ctes("two", TWO_EFFECT_GRID)}, {_build_tuning_ctes("four", FOUR_EFFECT_GRID)},
plain AS (SELECT * FROM test JOIN movie_means USING (movie_id) JOIN plain_users USING (user_id))
SELECT '{AVERAGE_METHOD}' AS method, 'train' AS fit_on, NULL::DOUBLE AS lam, {rmse("mu")} AS rmse
    FROM test, two_mean
UNION ALL SELECT '{MOVIE_METHOD}', 'train', 0, {rmse("movie_mean")} FROM plain WHERE fit_on = 'train'
UNION ALL SELECT '{MOVIE_USER_METHOD}', 'train', 0, {rmse("movie_mean + b")}
    FROM plain WHERE fit_on = 'train'
UNION ALL SELECT '{MOVIE_USER_METHOD}', 'test', 0, {rmse("movie_mean + b")}
    FROM plain WHERE fit_on = 'test'
UNION ALL SELECT '{TWO_EFFECTS_METHOD}', 'train', lam, rmse FROM two_best
UNION ALL SELECT '{FOUR_EFFECTS_METHOD}', 'train', lam, rmse FROM four_best
"""

BEST_LAMBDA = f"""
WITH {SPLIT_CTES}, {_build_tuning_ctes("two", TWO_EFFECT_GRID)}, {_build_tuning_ctes("four", FOUR_EFFECT_GRID)}
SELECT '{TWO_EFFECTS_METHOD}' AS method, * FROM two_best
UNION ALL SELECT '{FOUR_EFFECTS_METHOD}', * FROM four_best
"""

TRAIN_FINAL_MODEL = f"""
WITH {SPLIT_CTES}, {_build_refit_ctes("four", FOUR_EFFECT_GRID)}
SELECT term, term_key, n, lam, effect FROM {build_model_rows_sql("final_four")}, four_best
"""

SCORE_VALIDATION = f"""
WITH {SPLIT_CTES}, {_build_refit_ctes("four", FOUR_EFFECT_GRID)}
SELECT user_id, movie_id, rating, pred_four AS pred FROM final_four_scored
"""

_FALLBACK_PREDICTION_EXPRS = {
    "two": "if(lam IS NULL, NULL, mu + coalesce(b_movie, 0) + coalesce(b_user, 0))",
    "four": "if(lam IS NULL, NULL, list_sum([mu, b_movie, b_user, b_year, b_genres]))",
}

SCORE_FROM_STORED_MODEL = f"""
WITH {SPLIT_CTES}, {_build_refit_ctes("four", FOUR_EFFECT_GRID)},
answers AS (
    SELECT request_id, user_id, movie_id, {_FALLBACK_PREDICTION_EXPRS["four"]} AS pred_fallback,
        (user_id IN (SELECT user_id FROM development)) IS TRUE AS has_user,
        (movie_id IN (SELECT movie_id FROM development)) IS TRUE AS has_movie
    FROM {look_up("final_four", join_movie_details("score_requests"), "four_best")}
)
SELECT request_id, user_id, movie_id,
    ['new_both', 'new_movie', 'new_user', 'known'][1 + has_user::INT + 2 * has_movie::INT] AS basis,
    if(basis = 'known', pred_fallback, NULL) AS pred, pred_fallback
FROM answers
"""


def _build_model_comparison_sql(model_label: str, name: str, n_effects: int) -> str:
    """Build a one-row summary of the model ``final_<name>``, with its RMSE on ``unseen``."""
    return f"""
SELECT '{model_label}' AS model, if(best.lam IS NULL, NULL, {n_effects}) AS n_effects, best.lam,
    trained.n AS n_train, errors.*, best.rmse AS test_rmse
FROM {name}_best best, final_{name}_mean trained, (
    SELECT count(*) AS n, {rmse(_FALLBACK_PREDICTION_EXPRS[name])} AS rmse
    FROM {look_up(f"final_{name}", "unseen", f"{name}_best")}
) errors"""


_UPDATED_SPLIT_CTES = (
    f"ratings AS (FROM changed_ratings), movies AS (FROM changed_movies), {SPLIT_CTES}"
)

RETRAIN_AND_RELEASE = f"""
WITH changed_ratings AS MATERIALIZED ({UPSERT_RATINGS}),
changed_movies AS MATERIALIZED (SELECT movie_id, title, genres FROM ({UPSERT_MOVIES})),
unseen AS MATERIALIZED (WITH {_UPDATED_SPLIT_CTES} FROM validation WHERE status = 'inserted'),
earlier AS (WITH {SPLIT_CTES}, {_build_refit_ctes("four", FOUR_EFFECT_GRID)} {_build_model_comparison_sql("stored", "four", 4)}),
retrained AS (
    WITH {_UPDATED_SPLIT_CTES},
    {_build_refit_ctes("two", TWO_EFFECT_GRID)}, {_build_refit_ctes("four", FOUR_EFFECT_GRID)}
    FROM ({_build_model_comparison_sql("retrained", "two", 2)} UNION ALL {_build_model_comparison_sql("retrained", "four", 4)})
    ORDER BY round(test_rmse, 10), n_effects LIMIT 1
)
SELECT * EXCLUDE (test_rmse),
    row_number() OVER (ORDER BY round(rmse, 10) NULLS LAST, model DESC) = 1 AS in_use
FROM (FROM earlier UNION ALL FROM retrained)
"""

FINAL_MEAN_MODEL = _build_final_score_sql(
    AVERAGE_METHOD, "mu", "NULL", "two", DEFAULT_PENALTY_GRID
)

FINAL_TWO_EFFECTS = _build_final_score_sql(
    TWO_EFFECTS_METHOD, "pred_two", "(SELECT lam FROM two_best)", "two", TWO_EFFECT_GRID
)

FINAL_FOUR_EFFECTS = _build_final_score_sql(
    FOUR_EFFECTS_METHOD,
    "pred_four",
    "(SELECT lam FROM four_best)",
    "four",
    FOUR_EFFECT_GRID,
)

FINAL_LEADERBOARD = f"""
WITH {SPLIT_CTES}, {_build_refit_ctes("two", TWO_EFFECT_GRID)}, {_build_refit_ctes("four", FOUR_EFFECT_GRID)}
SELECT *, rmse < {TARGET_RMSE} AS meets_target FROM (
    SELECT '{AVERAGE_METHOD}' AS method, NULL::DOUBLE AS lam, count(*) AS n, {rmse("mu")} AS rmse
    FROM final_two_scored
    UNION ALL SELECT '{TWO_EFFECTS_METHOD}', (SELECT lam FROM two_best), count(*), {rmse("pred_two")}
    FROM final_two_scored
    UNION ALL SELECT '{FOUR_EFFECTS_METHOD}', (SELECT lam FROM four_best), count(*), {rmse("pred_four")}
    FROM final_four_scored
)
"""
