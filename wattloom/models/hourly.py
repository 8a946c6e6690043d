"""The hourly load model: one regression per meter and hour of day.

    reading = b0 + b1 lag1 + b2 lag2 + b3 lag3 + b4 cooling + b5 heating + b6 cold

The lags are the group's three previous readings, by row position rather than calendar date. The
last three terms are the *weather effect*; the reading minus that effect is the home's *activity*.
"""

from collections.abc import Callable
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.loads import HINGES, Thresholds, hinges
from wattloom.functions.numeric import finite_or_null, is_finite
from wattloom.operators.least_squares import (
    RELATIVE_NOISE_TOLERANCE,
    Moments,
    sum_moments,
)
from wattloom.operators.ordering import (
    join_group_results,
    lag_names,
    with_lags,
    with_lags_in_blocks,
)
from wattloom.operators.refinement import SplitMoments, solve_with_refinement
from wattloom.readings.feed import METER_HOUR_KEY, SLOT_KEY, get_current_readings

N_LAGS = 3
LAGS = lag_names(N_LAGS)
REGRESSORS = (*LAGS, *HINGES)
COEFFICIENT_BY_REGRESSOR = {name: f"b{i}" for i, name in enumerate(REGRESSORS, 1)}
COEFFICIENTS = ("b0", *COEFFICIENT_BY_REGRESSOR.values())
MODEL_COLUMNS = (*METER_HOUR_KEY, "n_rows", *COEFFICIENTS, "fit_status")
STORED_MODEL_COLUMNS = (*MODEL_COLUMNS, "mean_activity", "std_activity")

# Activity is a weighted sum of these columns. Weights are SQL expressions over model coefficients.
ACTIVITY_TERMS = {"reading": "1D"} | {
    name: f"-{COEFFICIENT_BY_REGRESSOR[name]}" for name in HINGES
}

# Warm-up rows that only supply lags, plus one training row per coefficient.
MIN_ROWS = N_LAGS + len(COEFFICIENTS)

IS_FITTED_ROW = f"row_no > {N_LAGS}"

# An outlier must exceed both this many standard deviations and this absolute minimum in kWh.
OUTLIER_DEVIATIONS = 3
OUTLIER_MIN_KWH = 1e-6

_FITTED_MOMENTS = SplitMoments("fitted", (*REGRESSORS, "reading"), "is_fitted_row")
_ALL_MOMENTS = Moments("all", (*HINGES, "reading"), "is_used")


def build_history(
    readings: DataFrame,
    thresholds: Thresholds = Thresholds(),
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add ``row_no`` and the regressors to every reading, without deduplicating slots.

    Ties on date are broken by reading and then temperature, so arrival order does not matter.
    Passing a ``probe`` of the readings avoids the scan that detects skewed groups.
    """
    df = readings.select(
        *SLOT_KEY, "reading", finite_or_null("temperature").alias("temperature")
    )
    order_by = ["read_date", "reading", F.asc_nulls_last("temperature")]
    lagged = with_lags_in_blocks(df, METER_HOUR_KEY, order_by, "reading", N_LAGS, probe)
    return lagged.withColumns(hinges("temperature", thresholds))


def build_current_history(
    feed: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Build a history of a feed's current readings, deduplicating and lagging in one shuffle."""
    return build_slot_history(
        get_current_readings(feed, cluster_by=METER_HOUR_KEY), thresholds
    )


def build_slot_history(
    readings: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Build a history from readings that are unique per slot and so need no skew handling."""
    df = readings.select(*SLOT_KEY, "reading", "temperature")
    lagged = with_lags(df, METER_HOUR_KEY, ["read_date"], "reading", N_LAGS)
    return lagged.withColumns(hinges("temperature", thresholds))


def center_on_anchor(history: DataFrame) -> DataFrame:
    """Subtract each group's ``anchor`` from its readings and lags.

    This leaves the slopes unchanged, avoids precision loss on large readings, and makes a stuck
    meter's values exactly zero.
    """
    return history.withColumns(
        {name: F.expr(f"{name} - anchor") for name in (*LAGS, "reading")}
    )


def fit_models(
    history: DataFrame, *, using: Column | bool = True, with_variances: bool = False
) -> DataFrame:
    """Fit one model per meter and hour on the rows that match the ``using`` predicate.

    Returns ``n_rows``, ``b0`` to ``b6``, ``mean_activity``, ``std_activity`` (population, over all
    rows), the fit's ``sse`` and ``sst``, optionally the slopes' unit variances, and ``fit_status``:

    - ``too_few``: fewer than ``MIN_ROWS`` rows; the coefficients are 0;
    - ``nan_input``: a reading is not finite; the coefficients are NaN;
    - ``singular``: the regressors are linearly dependent; the coefficients are 0;
    - ``ok``.

    Activity is linear in the reading and hinges, so its mean and standard deviation are computed
    in the same pass as the fit, without a second scan.
    """
    is_used = F.lit(using)
    flags = {
        "is_used": is_used,
        "is_fitted_row": is_used & F.expr(IS_FITTED_ROW),
        "finite": ~is_used | is_finite("reading"),
    }
    extra_aggs = [
        F.max("row_no").alias("last_row_no"),
        F.max("anchor").alias("anchor"),
        F.every("finite").alias("finite"),
    ]
    moment_sums = sum_moments(
        center_on_anchor(history.withColumns(flags)),
        METER_HOUR_KEY,
        _FITTED_MOMENTS,
        _ALL_MOMENTS,
        also=extra_aggs,
    )
    solutions = solve_with_refinement(
        moment_sums, _FITTED_MOMENTS, with_variances=with_variances
    )
    status = (
        F.when(F.col(_ALL_MOMENTS.count) < MIN_ROWS, "too_few")
        .when(~F.col("finite"), "nan_input")
        .when(~F.col("full_rank"), "singular")
        .otherwise("ok")
    )
    variance_cols = [f"unit_variance_{name}" for name in REGRESSORS if with_variances]
    return (
        solutions.withColumn("fit_status", status)
        .selectExpr("*", *_coefficient_exprs())
        .selectExpr(
            *METER_HOUR_KEY,
            f"{_ALL_MOMENTS.count} AS n_rows",
            *COEFFICIENTS,
            "fit_status",
            *_activity_stats_exprs(),
            "sse",
            "sst",
            "last_row_no",
            *variance_cols,
        )
    )


def _coefficient_exprs() -> list[str]:
    """Build SQL for ``b0`` to ``b6`` on the original scale, with fallbacks for failed fits."""
    means = {name: _FITTED_MOMENTS.mean(name) for name in HINGES}
    means |= {
        name: f"(anchor + {_FITTED_MOMENTS.mean(name)})" for name in (*LAGS, "reading")
    }
    contribution_sql = " + ".join(
        f"slope_{name} * {means[name]}" for name in REGRESSORS
    )
    fitted_exprs = [
        f"{means['reading']} - ({contribution_sql})",
        *(f"slope_{name}" for name in REGRESSORS),
    ]
    return [
        f"CASE fit_status WHEN 'ok' THEN {sql} WHEN 'nan_input' THEN double('NaN') ELSE 0D END"
        f" AS {name}"
        for name, sql in zip(COEFFICIENTS, fitted_exprs)
    ]


def _activity_stats_exprs() -> list[str]:
    mean = activity_mean_sql(_ALL_MOMENTS.mean)
    stddev = activity_stddev_sql(
        lambda a, b: f"try_divide({_ALL_MOMENTS.scatter(a, b)}, {_ALL_MOMENTS.count})"
    )
    return [
        f"if(finite, anchor + {mean}, double('NaN')) AS mean_activity",
        f"if(finite, {stddev}, double('NaN')) AS std_activity",
    ]


def activity_mean_sql(mean: Callable[[str], str]) -> str:
    """Build SQL for mean activity, given SQL for the mean of each activity term."""
    return f"({' + '.join(f'{weight} * {mean(name)}' for name, weight in ACTIVITY_TERMS.items())})"


def activity_stddev_sql(covariance: Callable[[str, str], str]) -> str:
    """Build SQL for the standard deviation of activity, given SQL for the terms' covariances."""
    variance = " + ".join(
        f"{1 if a == b else 2} * {ACTIVITY_TERMS[a]} * {ACTIVITY_TERMS[b]} * {covariance(a, b)}"
        for a, b in combinations_with_replacement(ACTIVITY_TERMS, 2)
    )
    return f"sqrt(greatest({variance} - {RELATIVE_NOISE_TOLERANCE}D * {covariance('reading', 'reading')}, 0D))"


def is_fitted() -> Column:
    """Return whether a model's coefficients come from a successful fit rather than a fallback."""
    return F.col("fit_status") == "ok"


def join_models(df: DataFrame, models: DataFrame | None = None) -> DataFrame:
    """Join each row to its hourly model, fitting the models on ``df`` if none are given."""
    return join_group_results(
        df, fit_models(df) if models is None else models, METER_HOUR_KEY
    )


def regressor_contribution(*regressors: str) -> Column:
    """Return the sum of the given regressors, each multiplied by its model coefficient."""
    return reduce(
        add,
        (F.col(COEFFICIENT_BY_REGRESSOR[name]) * F.col(name) for name in regressors),
    )


def activity_load() -> Column:
    """Return the reading minus the weather effect. The result may be negative."""
    return F.col("reading") - regressor_contribution(*HINGES)


def predicted_reading() -> Column:
    """Return the model's prediction for a row, using the intercept and all regressors."""
    return F.col("b0") + regressor_contribution(*REGRESSORS)


def is_outlier(residual: Column, stddev: Column) -> Column:
    """Return whether the absolute residual exceeds the outlier threshold."""
    threshold = F.greatest(OUTLIER_DEVIATIONS * stddev, F.lit(OUTLIER_MIN_KWH))
    return F.abs(residual) > threshold
