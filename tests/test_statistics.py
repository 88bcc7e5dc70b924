"""Tests for quantiles, histograms, LOESS trends and sketches against NumPy and exact counts."""

import numpy as np
import pytest

from halfstar.operators import brackets, explore, sketches
from halfstar.operators.histogram import compute_histogram
from halfstar.operators.profile import QUARTILES, summarize_columns
from halfstar.operators.quantiles import compute_distributions
from halfstar.operators.smoothing import fit_loess
from halfstar.queries import explore as queries
from halfstar.queries.explore_sql import COLUMN_SUMMARY
from halfstar.queries.splits import enrich_ratings
from halfstar.session import create_small_dataframe
from halfstar.sources.tables import read_ratings_and_catalogue
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture(params=["larger_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantiles_are_exact_for_any_distribution(spark):
    rng = np.random.default_rng(0)
    series = [
        rng.normal(size=3000),
        1e9 + rng.integers(0, 50, 3000) * 1e-6,
        rng.choice([-1, 1], 3000) * 10.0 ** rng.uniform(-320, 300, 3000),
        np.r_[np.zeros(2000), rng.random(1000)],
        np.array([7.0]),
    ]
    weights = [rng.integers(1, 4, len(values)) for values in series]
    rows = [
        (i, *pair)
        for i, pairs in enumerate(map(zip, series, weights))
        for pair in pairs
    ]
    probabilities = [0, 0.1, 0.25, 0.5, 0.75, 1]
    distributions = compute_distributions(
        create_small_dataframe(spark, rows, "series int, value double, weight long")
    )
    for i, quantiles in distributions.quantiles(probabilities).items():
        expected = np.quantile(series[i].repeat(weights[i]), probabilities)
        np.testing.assert_allclose(quantiles, expected, rtol=1e-12)


def test_summary_counts_null_and_nan_as_missing_but_not_empty_strings(spark):
    rows = zip(
        [1.0, 2.0, 3.0, 4.0, np.nan], ["", None, "a", "b", ""], [None] * 5, strict=True
    )
    assert_same_rows(
        summarize_columns(
            create_small_dataframe(spark, rows, "x double, text string, unset int")
        ),
        [
            ("x", 1, "double", 5, 1, 1.0, 1.75, 2.5, 2.5, 3.25, 4.0),
            ("text", 2, "string", 5, 1, *[None] * 6),
            ("unset", 3, "int", 5, 5, *[None] * 6),
        ],
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            np.log10([1, 3, 4, 10, 1000]),
            [(0, 0.0, 2), (1, 1.0, 2), (2, 2.0, 0), (3, 3.0, 1)],
        ),
        ([0.5, 1.5, 1.6, 3.5], [(1, 1.0, 2), (2, 2.0, 1), (3, 3.0, 1)]),
        ([2.5, 2.5, None], [(0, 2.5, 2)]),
        ([], []),
    ],
    ids=["empty bin", "values on edges", "all equal", "no values"],
)
def test_histogram_bins(spark, values, expected):
    df = create_small_dataframe(spark, [(value,) for value in values], "v double")
    assert_same_rows(compute_histogram(df, df.v, bins=4), expected)


def test_loess_matches_weighted_least_squares_with_outlier_year(spark):
    rng = np.random.default_rng(1)
    x = np.r_[201, rng.choice(np.arange(1920, 2025), 30, replace=False)]
    y = 3 + rng.normal(size=len(x))

    def smoother_weights(x0: float) -> np.ndarray:
        distance = np.abs(x - x0)
        radius = np.sort(distance)[int(0.75 * len(x)) - 1]
        sqrt_weight = np.clip(1 - (distance / radius) ** 3, 0, None) ** 1.5
        design = np.vander((x - x0) / radius, 3, increasing=True) * sqrt_weight[:, None]
        return np.linalg.pinv(design)[0] * sqrt_weight

    residual_matrix = np.eye(len(x)) - np.array([smoother_weights(x0) for x0 in x])
    sigma = np.linalg.norm(residual_matrix @ y) / np.linalg.norm(residual_matrix)
    expected = [
        (
            point,
            x0,
            smoother_weights(x0) @ y,
            sigma * np.linalg.norm(smoother_weights(x0)),
        )
        for point, x0 in enumerate(np.linspace(x.min(), x.max(), 80), 1)
    ]
    points = create_small_dataframe(spark, zip(x, y, strict=True), "x int, y double")
    assert_same_rows(fit_loess(points, "x", "y", standard_error=True), expected)


def test_loess_fits_each_series_independently(spark):
    rows = [(None, x, 2.0 + x * x) for x in range(12)] + [
        ("line", x, -1.0 * x) for x in range(30)
    ]
    rows += [("few", x, 1.0) for x in range(4)] + [("fewer", 1, 1.0)]
    points = create_small_dataframe(spark, rows, "name string, x int, y double")
    fits = fit_loess(points, "x", "y", by=["name"], min_points=2).collect()
    expected_curves = {
        None: lambda x: 2 + x * x,
        "line": lambda x: -x,
        "few": lambda x: None,
    }
    assert len(fits) == 3 * 80
    assert_same_rows(
        fits, [(*row[:3], expected_curves[row.name](row.at)) for row in fits]
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows_by_period = {"all": []}
    ratings = enrich_ratings(spark, data_dir).select(
        "user_id", "movie_id", "rating_date"
    )
    for row in ratings.collect():
        for period in (
            "all",
            str(row.rating_date.year) if row.rating_date else "unknown",
        ):
            rows_by_period.setdefault(period, []).append(row)
    estimates = queries.approx_distinct_counts(spark, data_dir).collect()
    assert {row.period: row.n for row in estimates} == {
        p: len(rows) for p, rows in rows_by_period.items()
    }
    for period, _, *counts in estimates:
        for column_index, estimate in enumerate(counts):
            exact = len({row[column_index] for row in rows_by_period[period]})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    enriched = (
        enrich_ratings(spark, data_dir)
        .drop("title", "genres", "rating_date")
        .toPandas()
    )
    estimates = queries.approx_column_quartiles(spark, data_dir).collect()
    assert len(estimates) == 15
    for name, quartile, n, estimate in estimates:
        values = enriched[name].to_numpy(float)
        values = values[np.isfinite(values)]
        assert n == len(values)
        assert (values < estimate).sum() <= (quartile / 4 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (quartile / 4 - 0.001) * n - 1


def test_approx_top_title_days_match_exact_counts_within_tolerance(spark, data_dir):
    counts = explore.title_day_counts(*read_ratings_and_catalogue(spark, data_dir))
    exact = {(day, title): n for day, title, n in counts.collect()}
    tolerance = 0.0001 * sum(exact.values())
    top = sorted(queries.approx_top_title_days(spark, data_dir).collect())
    assert [row.place for row in top] == list(range(1, 11))
    true_counts = [exact.pop((row.rating_date, row.title)) for row in top]
    assert all(
        abs(row.n - n) <= tolerance for row, n in zip(top, true_counts, strict=True)
    )
    assert max(exact.values()) <= min(true_counts) + 2 * tolerance


def test_low_frequency_heavy_hitters_are_found_and_counted(spark):
    df = spark.range(2_000_000).selectExpr("if(id < 200, -1 - id % 10, id) AS key")
    top = sketches.find_heavy_hitters(df, k=10).select("key", "n")
    assert_same_rows(top, [(key, 20) for key in range(-10, 0)])


def test_saturated_sketch_returns_k_rows_with_exact_counts(spark):
    df = spark.range(50_000).selectExpr("if(id % 10 = 0, NULL, id DIV 10) AS key")
    top = sorted(sketches.find_heavy_hitters(df, k=4, count_error=0.05).collect())
    assert len({row.key for row in top}) == 4 and top[0].key is None
    assert [row.n for row in top] == [5000, 9, 9, 9]


@pytest.mark.parametrize(("deviations", "is_enough"), [(4, True), (0, False)])
def test_bracketed_quartiles_take_two_passes_and_stay_exact_if_a_bracket_misses(
    spark, monkeypatch, plans, deviations, is_enough
):
    monkeypatch.setattr(brackets, "BRACKET_DEVIATIONS", deviations)
    n = brackets.MIN_BRACKETED + 2
    values = spark.range(n).selectExpr(
        "0 AS series", "double(id * id) AS value", "1 AS weight"
    )
    quantiles = brackets.compute_bracketed_distributions(
        values, QUARTILES, n
    ).quantiles((0, *QUARTILES, 1))
    assert quantiles[0] == np.quantile(np.arange(n) ** 2, (0, *QUARTILES, 1)).tolist()
    assert (sum("Range (0" in plan for plan in plans) == 2) == is_enough


def test_bracketed_summary_of_edge_case_columns_matches_reference_sql(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(brackets, "MIN_BRACKETED", 1)
    assert_matches_sql(queries.column_summary(spark, odd_dir), COLUMN_SUMMARY, odd_dir)
