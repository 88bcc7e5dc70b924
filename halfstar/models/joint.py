"""Fit movie and user effects that jointly minimize the ridge objective.

Given the movie effects, the optimal user effects are regularized means. Substituting them leaves a
linear system in the movie effects alone, which is solved by preconditioned conjugate gradients
(Hestenes and Stiefel 1952). Alternating updates converge slowly when a group of users and movies
is only weakly connected to the rest.

The system matrix has a non-negative inverse, so the error in any effect is bounded by the maximum
ratio of absolute residual to row sum. The stopping criterion uses this bound, not the step size.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from halfstar.models.block_sums import SumSpec
from halfstar.models.effects import EffectsModel
from halfstar.models.fitting import compute_movie_totals
from halfstar.models.rating_blocks import RatingBlocks, make_regularized_user_step
from halfstar.session import create_small_dataframe
from halfstar.settings import DEFAULT_PENALTY
from halfstar.storage.scratch import discard, materialize
from halfstar.storage.sized import Sized

TOLERANCE = 1e-4
# Only a safeguard against a fit stalled by rounding error. Reaching it raises ConvergenceError.
MAX_ITERATIONS = 5000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JointFit:
    """A model whose effects are all within ``error_bound`` of the exact minimizer."""

    model: EffectsModel
    iterations: int
    error_bound: float
    converged: bool

    def convergence(self) -> DataFrame:
        """Return the convergence statistics as a single-row DataFrame."""
        stats = (self.iterations, self.error_bound, self.converged)
        schema = "iterations int, error_bound double, converged boolean"
        return create_small_dataframe(self.model.spark, [stats], schema)


class ConvergenceError(RuntimeError):
    """Raised when the effects are not within tolerance. ``fit`` holds the partial result."""

    def __init__(self, fit: JointFit):
        super().__init__(
            f"still off by up to {fit.error_bound:.2g} after {fit.iterations} steps"
        )
        self.fit = fit


def fit_jointly(
    ratings: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> JointFit:
    """Minimize the squared error plus ``penalty`` times the squared effects, for a fixed mean."""
    if penalty <= 0:
        raise ValueError("the joint fit is unique only for a positive penalty")
    movie_totals = compute_movie_totals(ratings)
    blocks = RatingBlocks.prepare(ratings, movie_totals.n)
    mean = movie_totals.mean
    user_step = make_regularized_user_step(
        lambda rating, b_movie: rating - mean - b_movie, penalty
    )

    # Initialize with the single-pass movie effects, whose residuals come only from user effects.
    initial_effects = movie_totals.effects(penalty)
    sum_spec = SumSpec(
        lambda _, n_user, b_user: [-b_user, penalty / (n_user + penalty)],
        {"residual": (0,), "row_sum": (1,)},
    )
    equations = blocks.per_movie(
        initial_effects.rows.select("movie_id", "b_movie"), user_step, sum_spec
    )
    equations = equations.withColumn("row_sum", penalty + col("row_sum"))
    direction = (col("residual") / (col("n_movie") + penalty)).alias("direction")
    state = materialized = materialize(
        initial_effects.rows.join(equations, "movie_id").select("*", direction)
    )

    iterations = 0
    while (
        error_bound := _error_bound(state)
    ) > tolerance and iterations < max_iterations:
        previous = materialized
        materialized = _apply_matrix(blocks, state, penalty)
        discard(previous)
        state = _conjugate_gradient_step(materialized, penalty)
        iterations += 1
    log.info("joint fit: %d iterations, error at most %.2g", iterations, error_bound)
    users = blocks.per_user(state.rows.select("movie_id", "b_movie"), user_step)
    users = materialize(users.withColumn("n_user", col("n_user").cast("long")))
    blocks.discard()
    tables = {"movie": state.select("movie_id", "n_movie", "b_movie"), "user": users}
    model = EffectsModel(movie_totals.mean, movie_totals.n, penalty, tables)
    fit = JointFit(model, iterations, error_bound, converged=error_bound <= tolerance)
    if not fit.converged:
        raise ConvergenceError(fit)
    return fit


def _error_bound(state: Sized) -> float:
    return state.rows.agg(F.max(F.abs("residual") / col("row_sum"))).first()[0] or 0.0


def _apply_matrix(blocks: RatingBlocks, state: Sized, penalty: float) -> Sized:
    """Materialize the product of the system matrix and the search direction as ``image``.

    All inner products needed for the next step are computed in the same pass.
    """
    residual = col("residual")
    direction = col("direction")
    image = col("image")
    diagonal = col("n_movie") + penalty

    def preconditioned_dot(left: Column, right: Column) -> Column:
        return F.sum(left * right / diagonal)

    coupling_terms = blocks.per_movie(
        state.rows.select("movie_id", "direction"),
        make_regularized_user_step(lambda _, movie_direction: movie_direction, penalty),
        SumSpec(lambda _, n_user, user_direction: [user_direction], {"echo": (0,)}),
    )
    product = diagonal * direction - col("echo")
    return materialize(
        state.rows.join(coupling_terms, "movie_id").withColumn("image", product),
        curvature=F.sum(direction * image),
        residual_norm=preconditioned_dot(residual, residual),
        overlap=preconditioned_dot(residual, image),
        image_norm=preconditioned_dot(image, image),
    )


def _conjugate_gradient_step(state: Sized, penalty: float) -> Sized:
    """Update the movie effects and residual, and compute the next search direction."""
    residual = col("residual")
    direction = col("direction")
    image = col("image")
    diagonal = col("n_movie") + penalty
    inner_products = state.totals
    step_size = inner_products["residual_norm"] / inner_products["curvature"]
    new_norm = (
        inner_products["residual_norm"]
        - 2 * step_size * inner_products["overlap"]
        + step_size**2 * inner_products["image_norm"]
    )
    new_residual = residual - step_size * image
    return state.select(
        "movie_id",
        "n_movie",
        "row_sum",
        (col("b_movie") + step_size * direction).alias("b_movie"),
        new_residual.alias("residual"),
        (
            new_residual / diagonal
            + new_norm / inner_products["residual_norm"] * direction
        ).alias("direction"),
    )
