"""Analysis settings and their defaults."""

from dataclasses import dataclass
from fractions import Fraction


def build_penalty_grid(start: float, stop: float, step: float) -> tuple[float, ...]:
    """Return penalties from ``start`` to ``stop`` inclusive, without floating-point drift."""
    exact_start, exact_stop, exact_step = (
        Fraction(str(value)) for value in (start, stop, step)
    )
    if exact_step <= 0 or not 0 <= exact_start <= exact_stop:
        raise ValueError("a penalty grid needs 0 <= start <= stop and a positive step")
    return tuple(
        float(exact_start + i * exact_step)
        for i in range((exact_stop - exact_start) // exact_step + 1)
    )


# Holdout seed and fraction, the regularization penalty for untuned models, the search grids for
# the two-effect and four-effect models, and the RMSE threshold a model must stay below.
SEED = 1
HOLDOUT_FRACTION = 0.1
DEFAULT_PENALTY = 5.0
TWO_EFFECT_PENALTIES = build_penalty_grid(0, 10, 0.25)
FOUR_EFFECT_PENALTIES = build_penalty_grid(0, 20, 1)
TARGET_RMSE = 0.8649


@dataclass(frozen=True)
class Settings:
    """Data split, tuning and evaluation settings for the end-to-end jobs."""

    seed: int = SEED
    holdout_share: float = HOLDOUT_FRACTION
    two_effect_penalties: tuple[float, ...] = TWO_EFFECT_PENALTIES
    four_effect_penalties: tuple[float, ...] = FOUR_EFFECT_PENALTIES
    target_rmse: float = TARGET_RMSE


DEFAULT_SETTINGS = Settings()
