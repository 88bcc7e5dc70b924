"""Aggregate expressions used by the models. All support map-side partial aggregation."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, sqrt, when


def sql_array(expressions: Iterable[str]) -> Column:
    """Build an array of SQL expressions in one parser call instead of one call per node."""
    return expr(f"array({', '.join(expressions)})")


def per_penalty_array(template: str, penalties: Sequence[float | None]) -> Column:
    """Expand a SQL template into an array, with each penalty as ``{lam}`` and its index as ``{i}``."""
    literals = (
        "double(NULL)" if lam is None else f"{float(lam)!r}D" for lam in penalties
    )
    return sql_array(template.format(i=i, lam=lam) for i, lam in enumerate(literals))


def regularized_mean(residual: Column, penalty: float) -> Column:
    """Return the group mean shrunk towards zero, as if it had ``penalty`` extra zero-valued rows."""
    return F.sum(residual) / (count("*") + penalty)


def regularized_means(
    residual: str, penalties: Sequence[float | None], rows: str = "count(*)"
) -> Column:
    """Return an array with one regularized mean per penalty.

    ``residual`` is a ``per_penalty_array`` template, and ``rows`` is the SQL for the rating count.
    """
    return per_penalty_array(f"sum({residual}) / ({rows} + {{lam}})", penalties)


def rmse_of_scored(error: Column) -> Column:
    """Return the root mean squared error over the rows that have a prediction."""
    return sqrt(avg(error * error))


def rmse(error: Column) -> Column:
    """Return the RMSE, or null if any prediction is missing, so incomplete scoring is noticed."""
    return when(count(error) == count("*"), rmse_of_scored(error))
