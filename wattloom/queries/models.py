"""Queries for the hourly load models: training data, coefficients, diagnostics and predictions."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.models import diagnostics, forecasts, hourly, weather_effects
from wattloom.readings.feed import (
    METER_HOUR_KEY,
    filter_reported_readings,
    filter_usable_readings,
)
from wattloom.sources.datasets import read_table
from wattloom.sources.scratch import new_scratch_path
from wattloom.sources.tables import Table
from wattloom.synthesis.traces import file_traces, has_complete_trace, trace_steps

# The backtest and day-ahead models are trained on data before this date.
HOLDOUT_START = datetime.date(2024, 6, 17)


def _load_reported_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.build_history(
        filter_reported_readings(read_table(spark, data_dir, "meter_readings"))
    )


def _load_usable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.build_history(
        filter_usable_readings(read_table(spark, data_dir, "meter_readings"))
    )


def _load_current_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.build_current_history(read_table(spark, data_dir, "meter_readings"))


def regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training data: each reading with its lag and temperature hinge features."""
    return diagnostics.filter_training_rows(_load_reported_history(spark, data_dir))


def hourly_load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven coefficients per meter and hour, flagged as fitted or fallback."""
    return hourly.fit_models(_load_reported_history(spark, data_dir)).select(
        *hourly.MODEL_COLUMNS
    )


def fit_fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fallback reasons by hour of day. A fallback leaves weather effects in the profile."""
    return diagnostics.count_fallback_reasons(_load_reported_history(spark, data_dir))


def activity_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite reading and its activity load, which excludes the weather effect."""
    return hourly.join_models(_load_usable_history(spark, data_dir)).select(
        *METER_HOUR_KEY,
        "row_no",
        "read_date",
        "reading",
        hourly.activity_load().alias("activity")
    )


def model_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's goodness of fit and the uncertainty of its weather coefficients."""
    return diagnostics.compute_fit_metrics(_load_usable_history(spark, data_dir))


def residual_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current readings that are not explained by lagged readings or weather."""
    return diagnostics.find_anomalies(_load_current_history(spark, data_dir))


def backtest_load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's holdout error with a persistence (previous reading) baseline."""
    return diagnostics.backtest(_load_current_history(spark, data_dir), HOLDOUT_START)


def tune_hinge_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fleet-wide error across nine pairs of cooling and heating thresholds."""
    return diagnostics.compare_thresholds(_load_current_history(spark, data_dir))


def load_disaggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate each meter's monthly energy into cooling, heating and activity."""
    return weather_effects.disaggregate_months(_load_current_history(spark, data_dir))


def estimate_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing readings from activity and station weather."""
    return weather_effects.impute_missing_readings(
        _load_current_history(spark, data_dir),
        read_table(spark, data_dir, "meters"),
        read_table(spark, data_dir, "weather_obs"),
    )


def weather_normalized_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's daily use under each weather trace, so that homes are comparable."""
    traces = file_traces(read_table(spark, data_dir, "trace_lines")).filter(
        has_complete_trace()
    )
    models = hourly.fit_models(_load_usable_history(spark, data_dir))
    return weather_effects.estimate_daily_use_by_trace(models, trace_steps(traces))


def forecast_week_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven days ahead with each model trained on at least a month of readings."""
    return forecasts.predict_week_ahead(_load_current_history(spark, data_dir))


def forecast_day_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast all holdout readings with one saved fleet-wide model that applies to any meter."""
    feed = read_table(spark, data_dir, "meter_readings")
    model_table = Table(spark, new_scratch_path(spark, "day_ahead_model"))
    model_table.replace(
        forecasts.train_day_ahead(feed.filter(F.col("read_date") < HOLDOUT_START))
    )
    return forecasts.predict_day_ahead(feed, model_table.read(), HOLDOUT_START)
