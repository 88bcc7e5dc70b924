"""Fold new users and movies into a factor model from their first ratings, without retraining.

With the other side held fixed, a new entity's bias and vector are the solution of one ridge
regression, equivalent to an alternating least squares step. The normal equations are sums over the
entity's ratings, so exclusive prefix sums give its parameters just before each rating.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from halfstar.functions.numbers import double
from halfstar.models.factorization import (
    DEFAULT_FACTORS,
    OTHER_SIDE,
    FactorModel,
    FactorSettings,
    normal_terms,
    regress,
    solve_side,
)
from halfstar.operators.ranking import with_exclusive_prefix_sums
from halfstar.session import run_concurrently, union_all
from halfstar.storage.scratch import materialize
from halfstar.storage.sized import Sized


@dataclass(frozen=True)
class FoldInResult:
    """The extended model, and the new users' and movies' events with ``kind`` and ``pred``."""

    model: FactorModel
    predictions: DataFrame


def fold_in(
    model: FactorModel, events: DataFrame, settings: FactorSettings = DEFAULT_FACTORS
) -> FoldInResult:
    """Extend the model from deduplicated, rated ``events`` with either a new user or a new movie.

    ``kind`` indicates which side is new. An event's ``pred`` uses only the new entity's events
    with a smaller ``event_id``, while the extended model uses all of them. Existing parameters
    are unchanged, and events where both sides are new are skipped. Only the penalties in
    ``settings`` are used.
    """
    settings = replace(settings, rank=model.rank)
    # Filtering and joining a large model would otherwise evaluate the events five times.
    events = materialize(events).rows
    enriched = model.narrowed_to(events).look_up(events)
    cold_start_events = materialize(
        enriched.filter(isnull("b_user") != isnull("b_movie"))
    ).rows

    def fold_in_side(side: str) -> tuple[Sized, DataFrame]:
        target = col("rating") - double(model.mean) - col(f"b_{OTHER_SIDE[side]}")
        side_events = cold_start_events.filter(isnull(f"b_{side}")).drop(
            f"b_{side}", f"{side}_vector"
        )
        side_events = side_events.withColumn("target", target)
        prefix_sums = with_exclusive_prefix_sums(
            side_events, f"{side}_id", "event_id", normal_terms(side, model.rank)
        )
        predictions = solve_side(
            prefix_sums, side, settings, *side_events.columns
        ).select(
            "event_id",
            lit(side).alias("kind"),
            *(name for name in events.columns if name != "event_id"),
            model.prediction().alias("pred"),
        )
        return (
            model.tables[side].union(materialize(regress(side_events, side, settings))),
            predictions,
        )

    tasks = (partial(fold_in_side, side) for side in model.tables)
    tables, predictions = zip(
        *run_concurrently(events.sparkSession, *tasks), strict=True
    )
    extended_model = replace(model, tables=dict(zip(model.tables, tables, strict=True)))
    return FoldInResult(extended_model, union_all(predictions))
