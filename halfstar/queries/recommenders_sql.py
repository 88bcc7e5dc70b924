"""SQL definitions of the queries in ``recommenders``."""

SIMILAR_MOVIES = """
WITH scores AS (
    SELECT user_id, movie_id, avg(rating) AS score FROM ratings WHERE isfinite(rating) GROUP BY ALL
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n_common,
        corr(a.score, b.score) AS similarity
    FROM scores a JOIN scores b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    GROUP BY a.movie_id, b.movie_id
    HAVING n_common >= 10 AND min(a.score) < max(a.score) AND min(b.score) < max(b.score)
        AND round(similarity, 9) > 0
)
SELECT movie_id,
    row_number()
        OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, other_id)::INT AS place,
    other_id, n_common, similarity
FROM pairs QUALIFY place <= 10
"""
