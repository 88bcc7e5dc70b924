"""Tests for column expressions and settings."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from halfstar.functions.aggregates import rmse, rmse_of_scored
from halfstar.functions.dates import utc_date
from halfstar.functions.numbers import finite_or_null, floor_to_power, snap_to_zero
from halfstar.functions.text import parse_decimal, parse_integer, release_year
from halfstar.session import create_small_dataframe
from halfstar.settings import (
    FOUR_EFFECT_PENALTIES,
    TWO_EFFECT_PENALTIES,
    build_penalty_grid,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, configure):
    """Return a helper that asserts an expression maps each dictionary key to its value."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_outputs(column_fn, data_type: str, expected: dict) -> None:
        df = create_small_dataframe(
            spark, [(value,) for value in expected], f"x {data_type}"
        )
        assert [row[0] for row in df.select(column_fn(col("x"))).collect()] == [
            *expected.values()
        ]

    return assert_outputs


def test_release_year_is_extracted_by_position(check):
    valid = {
        "A (1999)": 1999,
        "A [1999]": 1999,
        "2012": 201,
        "A ( -4 )": -4,
        "🎬 1984🎬": 1984,
    }
    invalid = [
        "A (1999) ",
        "A (12.5)",
        "A (１９９９)",
        "A (199\n)",
        "No year",
        "7",
        "",
        None,
    ]
    check(release_year, "string", valid | dict.fromkeys(invalid))


def test_parse_integer_returns_null_for_invalid_input(check):
    valid = {" +007 ": 7, "-0": 0, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    invalid = [str(2**63), "1.0", "1L", "\t1", "1\n", "- 1", "+", "", None]
    check(parse_integer, "string", valid | dict.fromkeys(invalid))


def test_parse_decimal_returns_null_for_invalid_input(check):
    invalid = ["3,5", "NaN", "Infinity", "1e1", ".5", "5.", "5d", "", None]
    check(
        parse_decimal, "string", {" -03.50 ": -3.5, "4": 4.0} | dict.fromkeys(invalid)
    )


def test_utc_date_converts_epoch_seconds_and_returns_null_out_of_range(check):
    valid = {
        -1: date(1969, 12, 31),
        86_399: date(1970, 1, 1),
        -62_135_596_800: date.min,
        253_402_300_799: date.max,
    }
    invalid = [-62_135_596_801, 253_402_300_800, 2**63 - 1, None]
    check(utc_date, "long", valid | dict.fromkeys(invalid))


def test_nan_and_infinity_become_null(check):
    check(
        finite_or_null,
        "double",
        {-1.0: -1.0} | dict.fromkeys([math.nan, -math.inf, None]),
    )


def test_values_below_tolerance_snap_to_zero(check):
    check(snap_to_zero, "double", {-9e-10: 0.0, 1e-9: 1e-9, None: None})


def test_floor_to_power_is_exact_at_bin_boundaries(check):
    check(
        lambda n: floor_to_power(n, 10),
        "long",
        {1: 1, 999: 100, 1000: 1000, 10**15: 10**15},
    )
    check(lambda n: floor_to_power(n, 2), "long", {1: 1, 7: 4, 8: 8, 2**49 - 1: 2**48})


def test_strict_rmse_is_null_when_a_prediction_is_missing(spark):
    errors = create_small_dataframe(spark, [(3.0,), (-3.0,), (None,)], "e double")
    assert errors.agg(rmse(col("e")), rmse_of_scored(col("e"))).first() == (None, 3.0)


def test_penalty_grids_include_both_endpoints():
    assert (len(TWO_EFFECT_PENALTIES), len(FOUR_EFFECT_PENALTIES)) == (41, 21)
    assert build_penalty_grid(0, 0.3, 0.1) == (0.0, 0.1, 0.2, 0.3)
    with pytest.raises(ValueError, match="positive step"):
        build_penalty_grid(0, 1, 0)
