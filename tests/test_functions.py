"""Tests for load formulas and numeric helpers."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_equal
from pyspark.sql import functions as F

from tests.support import INF, NAN, evaluate_column, to_pandas
from wattloom.functions.loads import (
    SLOPE_SETS,
    Thresholds,
    amplify_peak,
    hinges,
    thermal_load,
)
from wattloom.functions.numeric import array_stddev, array_mean, clip, is_finite_list


def test_hinges_activate_past_thresholds_and_are_zero_for_invalid_temperatures(spark):
    expected = {
        23: [3, 0, 0],
        20: [0, 0, 0],
        16: [0, 0, 0],
        5: [0, 11, 0],
        -1: [0, 17, 6],
    }
    expected |= dict.fromkeys([None, NAN, INF, -INF], [0, 0, 0])
    assert evaluate_column(spark, F.array(*hinges("x").values()), expected) == list(
        expected.values()
    )


def test_hinges_use_custom_thresholds(spark):
    column = F.array(*hinges("x", Thresholds(18, 14, 0)).values())
    assert evaluate_column(spark, column, [19, -1]) == [[1, 0, 0], [0, 15, 1]]


@pytest.mark.parametrize("slopes", SLOPE_SETS)
def test_thermal_load_is_piecewise_linear_and_clipped(spark, slopes):
    knots = np.array([-10, 12, 20, 35])
    knot_loads = 0.15 + np.cumsum(
        [0, *(np.diff(knots) * np.float32(slopes).astype(float))]
    )
    temperatures = np.arange(-10, 35, 0.25)
    curve_params = {"lowest": -10, "base_load": 0.15, "break_low": 12, "break_high": 20}
    load = thermal_load(
        "x",
        **{name: F.lit(value) for name, value in curve_params.items()},
        slopes=slopes
    )
    expected = [*np.interp(temperatures, knots, knot_loads).clip(0, 0.2), NAN, NAN]
    assert_allclose(
        evaluate_column(spark, load, [*temperatures, NAN, INF]),
        expected,
        rtol=0,
        atol=1e-14,
    )


def test_only_loads_above_the_average_are_amplified(spark):
    loads = [0.5, 1.0, 1.5, NAN]
    assert_equal(
        evaluate_column(spark, amplify_peak("x", F.lit(1.0), 3.0), loads),
        [0.5, 1.0, 2.5, NAN],
    )
    assert_equal(
        evaluate_column(spark, amplify_peak("x", F.lit(NAN), 3.0), loads), loads
    )


def test_clip_preserves_nan(spark):
    clipped = evaluate_column(spark, clip("x", 0.0, 0.2), [-INF, 0.1, 7, NAN, None])
    assert_equal(clipped, [0.0, 0.1, 0.2, NAN, 0.0])


def test_array_helpers(spark):
    arrays = [[1, 3], [5], [], None, [1, None], [1, NAN]]
    data_type = "ARRAY<DOUBLE>"
    assert (
        evaluate_column(spark, is_finite_list("x", 2), arrays, data_type)
        == [True] + [False] * 5
    )
    assert evaluate_column(spark, array_mean("x"), arrays[:4], data_type) == [
        2,
        5,
        None,
        None,
    ]
    assert evaluate_column(spark, array_stddev("x"), arrays[:4], data_type) == [
        1,
        0,
        None,
        None,
    ]
