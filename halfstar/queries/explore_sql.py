"""SQL definitions of the queries in ``explore``."""

from halfstar.queries.shared_sql import BASE_CTES, SPLIT_CTES


def build_histogram_sql(values_sql: str, num_bins: int, count_alias: str) -> str:
    """Build a histogram query over the column ``x`` of ``values_sql``."""
    return f"""
WITH xs AS ({values_sql}),
span AS (SELECT min(x) AS low, (max(x) - min(x)) / {num_bins - 1} AS w FROM xs),
binned AS (
    SELECT CASE WHEN w = 0 THEN 0
        ELSE greatest(ceil(x / w - 0.5 - 1e-8), floor(low / w + 0.5 + 1e-8))::INT END AS bin
    FROM xs, span
),
every_bin AS (SELECT unnest(generate_series(min(bin), max(bin)))::INT AS bin FROM binned)
SELECT bin, if(w = 0, low, bin * w) AS centre,
    (SELECT count(*) FROM binned b WHERE b.bin = every_bin.bin) AS {count_alias}
FROM every_bin, span"""


def _build_activity_histogram_sql(source: str, key: str, count_alias: str) -> str:
    return build_histogram_sql(
        f"SELECT log10(count(*)) AS x FROM {source} GROUP BY {key}", 30, count_alias
    )


def _build_largest_groups_sql(source: str, keys: str, k: int) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, {keys})::INT AS place, {keys}, count(*) AS n
FROM {source} GROUP BY {keys} QUALIFY place <= {k}"""


def _build_yearly_means_sql(source: str) -> str:
    return f"""
SELECT release_year, count(*) AS n, avg(rating) AS mean_rating FROM {source} GROUP BY 1"""


def _build_loess_sql(source: str, series: str, min_points: int) -> str:
    """Build a quadratic LOESS query using polynomials orthogonal under each point's weights."""
    return f"""
WITH points AS (
    SELECT {series} AS series, release_year::DOUBLE AS x, avg(rating) AS y,
        count(*) OVER (PARTITION BY series) AS n
    FROM {source} WHERE release_year IS NOT NULL GROUP BY 1, 2 QUALIFY n >= {min_points}
),
positions AS (
    SELECT series, i::INT AS point, min(x) + (max(x) - min(x)) * (i - 1) / 79 AS at_year
    FROM points, generate_series(1, 80) AS numbers(i) GROUP BY series, i
    UNION ALL SELECT series, 0, x FROM points
),
near AS (
    SELECT points.*, point, at_year, abs(x - at_year) AS d,
        row_number() OVER (PARTITION BY points.series, point, at_year ORDER BY d) AS nearness
    FROM points JOIN positions ON points.series IS NOT DISTINCT FROM positions.series
),
weighted AS (
    SELECT *,
        max(d) FILTER (nearness = floor(0.75 * n)) OVER (PARTITION BY series, point, at_year) AS h,
        if(d < h, (1 - (d / h) ** 3) ** 3, 0) AS w
    FROM near
),
linear AS (
    SELECT *, sum(w * x) OVER one / sum(w) OVER one AS centre,
        x - centre AS p1, at_year - centre AS p1_at
    FROM weighted WINDOW one AS (PARTITION BY series, point, at_year)
),
quadratic AS (
    SELECT *, sum(w * p1 ** 3) OVER one / sum(w * p1 ** 2) OVER one AS slope,
        sum(w * p1 ** 2) OVER one / sum(w) OVER one AS level,
        p1 ** 2 - slope * p1 - level AS p2, p1_at ** 2 - slope * p1_at - level AS p2_at
    FROM linear WINDOW one AS (PARTITION BY series, point, at_year)
),
coefficients AS (
    SELECT *, CASE WHEN count(*) FILTER (w > 0) OVER one >= 3 THEN w * (1 / sum(w) OVER one
        + p1 * p1_at / sum(w * p1 ** 2) OVER one + p2 * p2_at / sum(w * p2 ** 2) OVER one) END AS l
    FROM quadratic WINDOW one AS (PARTITION BY series, point, at_year)
),
fits AS (
    SELECT series, point, at_year, sum(l * y) AS fit, sum(l * l) AS squares,
        sum(((d = 0)::INT - l) * y) AS residual, sum(((d = 0)::INT - l) ** 2) AS freedom
    FROM coefficients GROUP BY ALL
),
noise AS (
    SELECT series,
        if(count(*) >= 8 AND count(fit) = count(*), sum(residual ** 2) / sum(freedom), NULL) AS s2
    FROM fits WHERE point = 0 GROUP BY series
)
SELECT fits.series, point, at_year, fit, sqrt(s2 * squares) AS se
FROM fits JOIN noise ON fits.series IS NOT DISTINCT FROM noise.series WHERE point > 0"""


def _build_column_summary_sql(position: int, column: str, data_type: str) -> str:
    is_string = data_type == "string"
    value_expr = (
        "NULL::DOUBLE"
        if is_string
        else f"if(isfinite({column}::DOUBLE), {column}::DOUBLE, NULL)"
    )
    return f"""
SELECT '{column}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
    count(*) AS n_rows, count(*) - count({column if is_string else "x"}) AS n_missing,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
    avg(x) AS mean_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT *, {value_expr} AS x FROM enriched)"""


COLUMN_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "rated_secs": "bigint",
    "title": "string",
    "genres": "string",
    "release_year": "int",
}

INPUT_QUALITY_AUDIT = f"""
WITH {BASE_CTES}
SELECT 'no_rating' AS check_name, count(*) AS n FROM ratings WHERE isfinite(rating) IS NOT TRUE
UNION ALL SELECT 'off_scale', count(*) FROM usable WHERE rating < 0.5 OR rating > 5
UNION ALL SELECT 'no_time', count(*) FROM ratings WHERE rated_secs IS NULL
UNION ALL SELECT 'copies', (SELECT count(*) FROM ratings) - count(*)
    FROM (SELECT DISTINCT * FROM ratings)
UNION ALL SELECT 'repeated_pairs', count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
UNION ALL SELECT 'unlisted_movie', count(*) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'no_year', count(*) FROM catalogue WHERE release_year IS NULL
UNION ALL SELECT 'no_genres', count(*) FROM movies WHERE genres IS NULL OR genres = ''
UNION ALL SELECT 'shared_title', count(*) FROM movies
    WHERE title IN (SELECT title FROM movies GROUP BY title HAVING count(*) > 1)
UNION ALL SELECT 'never_rated', count(*) FROM movies ANTI JOIN ratings USING (movie_id)
"""

TABLE_SHAPE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
    count(*) AS n_rows, {len(COLUMN_TYPES)} AS n_columns
    FROM ratings LEFT JOIN movies USING (movie_id)"""
    for position, (column, data_type) in enumerate(COLUMN_TYPES.items(), 1)
)

PREVIEW = f"WITH {BASE_CTES} SELECT * EXCLUDE (rating_date) FROM enriched ORDER BY ALL LIMIT 5"

RELEASE_YEAR = f"WITH {BASE_CTES} SELECT movie_id, title, release_year FROM catalogue"

GLOBAL_MEAN = "SELECT count(*) AS n, avg(rating) AS mean_rating FROM ratings WHERE isfinite(rating)"

DISTINCT_COUNTS = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM ratings
"""

COLUMN_SUMMARY = f"WITH {BASE_CTES}" + " UNION ALL ".join(
    _build_column_summary_sql(position, *column)
    for position, column in enumerate(COLUMN_TYPES.items(), 1)
)

RATING_DISTRIBUTION = """
SELECT if(isfinite(rating), rating, NULL) AS rating, count(*) AS n FROM ratings GROUP BY 1
"""

RATINGS_PER_MOVIE = "SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id"

RATINGS_PER_USER = "SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id"

MOVIE_POPULARITY_HISTOGRAM = _build_activity_histogram_sql(
    "ratings", "movie_id", "n_movies"
)

USER_ACTIVITY_HISTOGRAM = _build_activity_histogram_sql("ratings", "user_id", "n_users")

TITLE_DAY_COUNTS = f"""
WITH {BASE_CTES} SELECT rating_date, title, count(*) AS n FROM enriched GROUP BY ALL
"""

GENRES_RANKING = f"""
WITH {BASE_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, genres) AS place, genres, count(*) AS n
FROM enriched GROUP BY genres
"""

TOP_TITLE_DAYS = f"WITH {BASE_CTES} {_build_largest_groups_sql('enriched', 'rating_date, title', 10)}"

TOP_GENRES = f"WITH {BASE_CTES} {_build_largest_groups_sql('enriched', 'genres', 5)}"

MEAN_RATING_BY_YEAR = f"WITH {BASE_CTES} {_build_yearly_means_sql('usable')}"

YEAR_TREND = f"WITH {BASE_CTES} SELECT point, at_year, fit, se FROM ({_build_loess_sql('usable', 'true', 1)})"

YEAR_TREND_BY_GENRES = f"""
WITH {BASE_CTES} SELECT series AS genres, point, at_year, fit FROM ({_build_loess_sql("usable", "genres", 10)})
"""

PEAK_DAY_PER_MOVIE = f"""
WITH {BASE_CTES}
SELECT movie_id, title, rating_date, count(*) AS n,
    sum(n) OVER (PARTITION BY movie_id)::BIGINT AS n_total
FROM enriched WHERE rating_date IS NOT NULL GROUP BY movie_id, title, rating_date
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY n DESC, rating_date) = 1
"""

RATING_HABITS_BY_MONTH = f"""
WITH {BASE_CTES},
dated AS (
    SELECT *, date_trunc('month', rating_date)::DATE AS month_start,
        min(rating_date) OVER (PARTITION BY user_id) AS first_date
    FROM usable WHERE rating_date IS NOT NULL
)
SELECT month_start, count(*) AS n, avg(rating) AS mean_rating, count(DISTINCT user_id) AS n_users,
    count(DISTINCT user_id) FILTER (rating_date = first_date) AS n_new_users
FROM dated GROUP BY month_start
"""

POPULARITY_VS_RATING = """
SELECT 1::BIGINT << length(bin(n)) - 1 AS band, count(*) AS n_movies, sum(n)::BIGINT AS n_ratings,
    avg(mean) AS mean_of_means, stddev_samp(mean) AS sd_of_means
FROM (
    SELECT count(*) AS n, avg(rating) AS mean FROM ratings WHERE isfinite(rating) GROUP BY movie_id
)
GROUP BY band
"""

EXPLORE_REPORT = f"""
WITH {SPLIT_CTES}
SELECT 'size' AS section, 'rows' AS label, NULL::DOUBLE AS x, count(*)::DOUBLE AS y FROM development
UNION ALL SELECT 'size', 'users', NULL, count(DISTINCT user_id) FROM development
UNION ALL SELECT 'size', 'movies', NULL, count(DISTINCT movie_id) FROM development
UNION ALL SELECT 'rating_distribution', NULL, rating, count(*) FROM development GROUP BY rating
UNION ALL SELECT 'top_title_days', title, rating_date - DATE '1970-01-01', n
    FROM ({_build_largest_groups_sql("development", "rating_date, title", 10)})
UNION ALL SELECT 'top_genres', genres, NULL, n FROM ({_build_largest_groups_sql("development", "genres", 5)})
UNION ALL SELECT 'mean_rating_by_year', NULL, release_year, mean_rating
    FROM ({_build_yearly_means_sql("development")})
UNION ALL SELECT 'year_trend', NULL, point, fit FROM ({_build_loess_sql("development", "true", 1)})
UNION ALL SELECT 'movie_popularity_histogram', NULL, bin, n
    FROM ({_build_activity_histogram_sql("development", "movie_id", "n")})
UNION ALL SELECT 'user_activity_histogram', NULL, bin, n
    FROM ({_build_activity_histogram_sql("development", "user_id", "n")})
"""
