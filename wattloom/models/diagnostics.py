"""Diagnostics for the hourly models. Every function takes a history (see ``build_history``)."""

import datetime
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.loads import HINGES, Thresholds, hinges
from wattloom.functions.numeric import is_finite
from wattloom.models.hourly import (
    COEFFICIENTS,
    IS_FITTED_ROW,
    LAGS,
    MIN_ROWS,
    N_LAGS,
    REGRESSORS,
    center_on_anchor,
    predicted_reading,
    fit_models,
    is_fitted,
    is_outlier,
    join_models,
)
from wattloom.operators.least_squares import Moments, solve_least_squares, sum_moments
from wattloom.readings.feed import METER_HOUR_KEY, SLOT_KEY


def filter_training_rows(history: DataFrame) -> DataFrame:
    """Return the rows used for training, which are those with a full set of lags."""
    return history.filter(IS_FITTED_ROW).select(
        *METER_HOUR_KEY, "row_no", "read_date", "reading", *REGRESSORS
    )


def count_fallback_reasons(history: DataFrame) -> DataFrame:
    """Count groups by hour of day and fallback reason (``none`` if no simple reason applies)."""
    is_training = F.expr(IS_FITTED_ROW)
    reason = (
        F.when(F.count("*") < MIN_ROWS, "too_few")
        .when(~F.every(is_finite("reading")), "nan_input")
        .when(F.min("reading") == F.max("reading"), "stuck")
        .when(~F.some(is_training & F.isnotnull("temperature")), "no_temperature")
        .when(~F.some(is_training & (F.col("cooling") > 0)), "never_warm")
        .when(~F.some(is_training & (F.col("cold") > 0)), "never_cold")
        .otherwise("none")
    )
    reason_counts = (
        history.groupBy(*METER_HOUR_KEY)
        .agg(reason.alias("cause"), F.count("*").alias("n_rows"))
        .groupBy("read_hour", "cause")
        .agg(F.count("*").alias("n_groups"), F.sum("n_rows").alias("n_rows"))
    )
    total_groups = F.sum("n_groups").over(Window.partitionBy("read_hour"))
    return reason_counts.withColumn("group_share", F.col("n_groups") / total_groups)


def compute_fit_metrics(history: DataFrame) -> DataFrame:
    """Compute R-squared, residual standard deviation and the weather coefficients' standard errors.

    Only fitted models with more training rows than coefficients are included.
    """
    n_fit = F.col("n_rows") - N_LAGS
    residual_var = F.col("sse") / (n_fit - len(COEFFICIENTS))
    std_errors = [
        F.sqrt(residual_var * F.col(f"unit_variance_{h}")).alias(f"se_{h}")
        for h in HINGES
    ]
    return (
        fit_models(history, with_variances=True)
        .filter(is_fitted() & (F.col("n_rows") > MIN_ROWS))
        .select(
            *METER_HOUR_KEY,
            n_fit.alias("n_fit"),
            (1 - F.try_divide("sse", "sst")).alias("r_squared"),
            F.sqrt(residual_var).alias("residual_sd"),
            *std_errors,
        )
    )


def find_anomalies(history: DataFrame) -> DataFrame:
    """Return training rows with outlier residuals; ``score`` is the residual divided by the RMSE."""
    rmse = F.sqrt(F.try_divide("sse", F.col("n_rows") - N_LAGS))
    residual = F.col("reading") - F.col("expected")
    return (
        join_models(history, fit_models(history).filter(is_fitted()))
        .withColumn("expected", predicted_reading())
        .filter(F.expr(IS_FITTED_ROW) & is_outlier(residual, rmse))
        .select(
            *SLOT_KEY,
            "reading",
            "expected",
            F.try_divide(residual, rmse).alias("score"),
        )
    )


def backtest(history: DataFrame, test_from: datetime.date) -> DataFrame:
    """Train on rows before ``test_from`` and return each meter's mean absolute error on the rest.

    Predictions use the actual lagged readings. ``naive_mae`` is the error of a persistence
    baseline, which predicts the previous reading.
    """
    is_training = F.col("read_date") < test_from
    models = fit_models(history, using=is_training).filter(is_fitted())
    return (
        join_models(history.filter(~is_training), models)
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("n_tested"),
            F.avg(F.abs(F.col("reading") - predicted_reading())).alias("model_mae"),
            F.avg(F.abs(F.col("reading") - F.col("lag1"))).alias("naive_mae"),
        )
    )


def compare_thresholds(
    history: DataFrame,
    cool_above: Sequence[int] = (18, 20, 22),
    heat_below: Sequence[int] = (14, 16, 18),
) -> DataFrame:
    """Return each threshold pair's fitted group count and its RMSE on groups that all pairs fit."""
    grid_results = _evaluate_threshold_grid(history, cool_above, heat_below).withColumn(
        "common", F.min("fitted").over(Window.partitionBy(*METER_HOUR_KEY))
    )

    def sum_common_groups(name: str) -> Column:
        return F.sum(F.when(F.col("common"), F.col(name)))

    # Report every pair, even if the history is empty.
    threshold_pairs = history.sparkSession.range(1).select(
        F.explode(F.lit(list(cool_above))).alias("cool_above"),
        F.explode(F.lit(list(heat_below))).alias("heat_below"),
    )
    return (
        grid_results.unionByName(threshold_pairs, allowMissingColumns=True)
        .groupBy("cool_above", "heat_below")
        .agg(
            F.count_if("fitted").alias("n_fitted"),
            F.count_if("common").alias("n_common"),
            F.sqrt(sum_common_groups("sse") / sum_common_groups("n_fit")).alias("rmse"),
        )
    )


def _evaluate_threshold_grid(
    history: DataFrame, cool_above: Sequence[int], heat_below: Sequence[int]
) -> DataFrame:
    """Return ``fitted``, ``sse`` and ``n_fit`` for each group and threshold pair.

    Moments are aggregated once, with one hinge column per threshold. Each pair is then solved
    from its own submatrix of the scatter matrix.
    """
    param_grid = {
        "cooling": ("cool_above", cool_above),
        "heating": ("heat_below", heat_below),
    }
    hinge_cols = {
        f"{hinge}{i}": hinges("temperature", Thresholds(**{param: value}))[hinge]
        for hinge, (param, values) in param_grid.items()
        for i, value in enumerate(values)
    }
    moments = Moments("fitted", (*LAGS, *hinge_cols, "cold", "reading"), IS_FITTED_ROW)
    trials = sum_moments(
        center_on_anchor(history).withColumns(hinge_cols), METER_HOUR_KEY, moments
    )
    for hinge, (param, values) in param_grid.items():
        trials = trials.select(
            "*", F.posexplode(F.lit(list(values))).alias(f"{hinge}_no", param)
        )

    def get_column_cases(variable: str) -> list[tuple[str, str]]:
        if variable not in param_grid:
            return [("true", variable)]
        indices = range(len(param_grid[variable][1]))
        return [(f"{variable}_no = {i}", f"{variable}{i}") for i in indices]

    def build_scatter_sql(left: str, right: str) -> str:
        cases = (
            f"WHEN {left_cond} AND {right_cond} THEN {moments.scatter(a, b)}"
            for (left_cond, a), (right_cond, b) in product(
                get_column_cases(left), get_column_cases(right)
            )
        )
        return f"CASE {' '.join(cases)} END"

    return solve_least_squares(
        trials, build_scatter_sql, REGRESSORS, "reading"
    ).selectExpr(
        *METER_HOUR_KEY,
        "cool_above",
        "heat_below",
        f"full_rank AND {moments.count} + {N_LAGS} >= {MIN_ROWS} AS fitted",
        "sse",
        f"{moments.count} AS n_fit",
    )
