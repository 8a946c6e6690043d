"""Column expressions for temperature-dependent load and daily peak amplification."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.numeric import (
    ColumnOrName,
    as_column,
    clip,
    finite_or_null,
    floor_at_zero,
)

HINGES = ("cooling", "heating", "cold")


class Thresholds(NamedTuple):
    """Temperature thresholds (Celsius) for cooling, heating and extra cold-weather heating."""

    cool_above: float = 20.0
    heat_below: float = 16.0
    cold_below: float = 5.0


class Slopes(NamedTuple):
    """Slopes in kWh per degree below, between and above a home's two temperature breakpoints."""

    low: float
    mid: float
    high: float


# The four built-in thermal responses. Generation uses the first by default.
SLOPE_SETS = (
    Slopes(-0.0059, 0.0155, 0.2233),
    Slopes(-0.0136, -0.0049, 0.0315),
    Slopes(-0.0079, 0.0112, 0.1365),
    Slopes(-0.0146, 0.0034, 0.0774),
)

# A home's lower breakpoint is 10 to 15 degrees; its upper breakpoint is 4 to 12 degrees higher.
LOW_BREAKS = range(10, 16)
BREAK_GAPS = range(4, 13)

# Default thermal response, used when none is sampled or specified in a plan.
STANDARD_HOME = {"base_load": 0.15, "break_low": 12, "break_high": 20}

# Maximum hourly weather-dependent load of a synthetic home, in kWh.
MAX_THERMAL_LOAD = 0.2


def hinges(
    temperature: ColumnOrName, thresholds: Thresholds = Thresholds()
) -> dict[str, Column]:
    """Return degrees beyond each threshold by hinge name; all 0 for null or non-finite input."""
    finite_temp = finite_or_null(temperature)
    return {
        "cooling": floor_at_zero(finite_temp - thresholds.cool_above),
        "heating": floor_at_zero(thresholds.heat_below - finite_temp),
        "cold": floor_at_zero(thresholds.cold_below - finite_temp),
    }


def thermal_load(
    temperature: ColumnOrName,
    *,
    lowest: ColumnOrName,
    base_load: ColumnOrName,
    break_low: ColumnOrName,
    break_high: ColumnOrName,
    slopes: Slopes | Sequence[Column] = SLOPE_SETS[0],
) -> Column:
    """Compute load as a continuous piecewise linear function of temperature with two breakpoints.

    The first segment passes through ``base_load`` at the temperature ``lowest``. Literal slopes
    are rounded to single precision. The result is clipped to ``0..MAX_THERMAL_LOAD``, and a null
    or non-finite temperature yields NaN.
    """
    finite_temp = finite_or_null(temperature)
    low_slope, mid_slope, high_slope = (
        (
            slope
            if isinstance(slope, Column)
            else F.lit(slope).cast("float").cast("double")
        )
        for slope in slopes
    )
    response = (
        as_column(base_load)
        + low_slope * (finite_temp - as_column(lowest))
        + (mid_slope - low_slope) * floor_at_zero(finite_temp - as_column(break_low))
        + (high_slope - mid_slope) * floor_at_zero(finite_temp - as_column(break_high))
    )
    return clip(F.coalesce(response, F.lit(float("nan"))), 0.0, MAX_THERMAL_LOAD)


def amplify_peak(
    load: ColumnOrName, daily_mean: ColumnOrName, ratio: Column | float
) -> Column:
    """Scale the excess over the daily mean by ``ratio``, leaving other loads unchanged.

    Spark orders NaN above every number, so loads are unchanged when the daily mean is NaN.
    """
    load = as_column(load)
    daily_mean = as_column(daily_mean)
    return F.when(
        load > daily_mean, daily_mean + ratio * (load - daily_mean)
    ).otherwise(load)
