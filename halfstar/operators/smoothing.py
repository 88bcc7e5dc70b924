"""Local quadratic regression (LOESS, Cleveland and Devlin 1988) for many series at once.

Each fit is a weighted least-squares quadratic, solved in closed form from a few sums that Spark
aggregates. The input has one point per series and release year. A year has at most four
characters, which bounds the length of a series regardless of the number of ratings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from halfstar.session import get_total_cores

LOESS_SPAN = 0.75
N_EVAL_POINTS = 80
N_QUADRATIC_TERMS = 3
MIN_POINTS_FOR_STANDARD_ERROR = 8


def fit_loess(
    points: DataFrame,
    x: str,
    y: str,
    *,
    by: Sequence[str] = (),
    min_points: int = 1,
    standard_error: bool = False,
    span: float = LOESS_SPAN,
    n_eval_points: int = N_EVAL_POINTS,
) -> DataFrame:
    """Return each series' ``fit`` at evenly spaced positions ``at``, indexed from 1 by ``point``.

    Each fit applies tricube distance weights to the nearest ``span`` fraction of the points, and is
    null if fewer than three weights are positive. ``standard_error`` adds the ``se`` column.
    """
    point = struct(col(x).cast("double").alias("x"), col(y).alias("y"))
    keyed_points = points.filter(col(x).isNotNull()).select(
        struct(*by or [lit(0)]).alias("series"), point.alias("point")
    )
    if by:
        # Spark sizes partitions by bytes, which would give too few tasks for these CPU-heavy fits.
        keyed_points = keyed_points.repartition(
            get_total_cores(points.sparkSession), "series"
        )
    series_df = (
        keyed_points.groupBy("series")
        .agg(collect_list("point").alias("points"))
        .filter(array_size("points") >= min_points)
    )
    fits = _fit_local_quadratics(
        _build_weighted_neighbourhoods(
            series_df, span, n_eval_points, at_points=standard_error
        )
    )
    if standard_error:
        fits = _with_standard_error(fits)
    keys = [col("series")[name].alias(name) for name in by]
    return fits.select(*keys, "point", "at", "fit", *(["se"] if standard_error else []))


def _build_weighted_neighbourhoods(
    series_df: DataFrame, span: float, n_eval_points: int, at_points: bool
) -> DataFrame:
    """Return one row per evaluation point and weighted data point.

    With ``at_points``, the data points are also evaluation points, and have ``observed`` set.
    """
    x_values = col("points.x")
    x_min = array_min(x_values)
    x_max = array_max(x_values)

    def build_eval_point(index: Column, at: Column, observed: Column) -> Column:
        return struct(index.alias("point"), at.alias("at"), observed.alias("observed"))

    eval_points = transform(
        sequence(lit(1), lit(n_eval_points)),
        lambda i: build_eval_point(
            i, x_min + (x_max - x_min) * (i - 1) / (n_eval_points - 1), lit(None)
        ),
    )
    if at_points:
        eval_points = concat(
            eval_points,
            transform("points", lambda p: build_eval_point(lit(0), p.x, p.y)),
        )

    sorted_by_distance = sort_array(
        transform(
            x_values,
            lambda v: struct(F.abs(v - col("at")).alias("distance"), v.alias("x")),
        )
    )
    return (
        series_df.select("series", "points", inline(eval_points))
        .withColumn("nearest", sorted_by_distance)
        .withColumn(
            "radius",
            get("nearest", (array_size(x_values) * span).cast("int") - 1).distance,
        )
        # Centring on the nearest point keeps the sums well conditioned far from any data.
        .withColumn("origin", col("nearest")[0].x)
        .select(
            "series", "point", "at", "observed", "radius", "origin", inline("points")
        )
        .selectExpr(
            "*",
            "if(abs(x - at) < radius, pow(1 - pow(abs(x - at) / radius, 3), 3), NULL) AS w",
            "x - origin AS t",
            "at - origin AS t_at",
        )
    )


def _fit_local_quadratics(neighbours: DataFrame) -> DataFrame:
    """Solve each evaluation point's 3 x 3 normal equations using cofactors ``k`` of moments ``m``.

    Given the solution ``c``, a data point's coefficient in the fit is ``w (c0 + c1 t + c2 t^2)``.
    """
    powers = ["1", "t", "t * t", "t * t * t", "t * t * t * t"]
    moment_exprs = [
        *(f"sum(w * {power}) AS m{k}" for k, power in enumerate(powers)),
        *(f"sum(w * w * {power}) AS q{k}" for k, power in enumerate(powers)),
        *(
            f"sum(w * y * {power}) AS y{k}"
            for k, power in enumerate(powers[:N_QUADRATIC_TERMS])
        ),
    ]
    return (
        neighbours.groupBy("series", "point", "at", "t_at", "observed")
        .agg(count("w").alias("n_weighted"), *map(expr, moment_exprs))
        .selectExpr(
            "*",
            "m2 * m4 - m3 * m3 AS k00",
            "m2 * m3 - m1 * m4 AS k01",
            "m1 * m3 - m2 * m2 AS k02",
            "m0 * m4 - m2 * m2 AS k11",
            "m1 * m2 - m0 * m3 AS k12",
            "m0 * m2 - m1 * m1 AS k22",
        )
        .selectExpr(
            "*",
            f"if(n_weighted >= {N_QUADRATIC_TERMS}, m0 * k00 + m1 * k01 + m2 * k02, NULL) AS det",
        )
        .selectExpr(
            "*",
            "try_divide(k00 + (k01 + k02 * t_at) * t_at, det) AS c0",
            "try_divide(k01 + (k11 + k12 * t_at) * t_at, det) AS c1",
            "try_divide(k02 + (k12 + k22 * t_at) * t_at, det) AS c2",
        )
        .selectExpr(
            "series",
            "point",
            "at",
            "observed",
            "c0 * y0 + c1 * y1 + c2 * y2 AS fit",
            "c0 AS own_coefficient",
            "c0 * c0 * q0 + 2 * c0 * c1 * q1 + (c1 * c1 + 2 * c0 * c2) * q2"
            " + 2 * c1 * c2 * q3 + c2 * c2 * q4 AS squared_coefficients",
        )
    )


def _with_standard_error(fits: DataFrame) -> DataFrame:
    """Add ``se`` from each series' residual variance, then drop the fits at the data points."""
    series_window = Window.partitionBy("series")
    is_data_point = col("point") == 0
    squared_residual = (col("observed") - col("fit")) ** 2
    residual_dof = when(
        is_data_point, 1 - 2 * col("own_coefficient") + col("squared_coefficients")
    )
    n_points = count_if(is_data_point).over(series_window)
    variance = when(
        (n_points >= MIN_POINTS_FOR_STANDARD_ERROR)
        & (count(squared_residual).over(series_window) == n_points),
        try_divide(
            F.sum(squared_residual).over(series_window),
            F.sum(residual_dof).over(series_window),
        ),
    )
    return fits.withColumn("se", sqrt(variance * col("squared_coefficients"))).filter(
        ~is_data_point
    )
