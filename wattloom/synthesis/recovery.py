"""Evaluate how well a source profile can be recovered from a generated series."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import HOURS_PER_DAY
from wattloom.functions.numeric import array_mean, array_literal, squared_distance
from wattloom.models.hourly import fit_models, is_fitted, build_slot_history
from wattloom.operators.neighbours import find_nearest_neighbours
from wattloom.operators.ordering import NumberedRows
from wattloom.sources.layouts import SERIES_COLUMNS, series_as_readings
from wattloom.sources.scratch import materialize
from wattloom.synthesis.drawn import SeriesRequest, expand_series

FOUR_WEEK_REQUEST = SeriesRequest(datetime.date(2025, 1, 1), n_days=28)

# Temperatures for consecutive days. Unlike a real month, they activate every hinge at every hour.
DAILY_TEST_TEMPERATURES = (-4.0, 10.0, 28.0, 18.0, 1.0, 24.0, 13.0)


def evaluate_profile_recovery(
    pool: NumberedRows, request: SeriesRequest = FOUR_WEEK_REQUEST
) -> DataFrame:
    """Generate one series per profile, refit a profile to it and compare that with the source.

    Fidelity: ``n_fitted`` counts the hours whose weather effect could be removed, ``bias`` is the
    mean offset introduced by generation, and ``shape_rmse`` is the error after removing that bias.

    Re-identification risk: ``rival_rmse`` is the same error against the closest other profile found
    by nearest-neighbour search. A source is ``identifiable`` if it is the better match of the two.

    The request's series count is ignored. Hourly rows are generated and fitted in the same task.
    """
    comparison = materialize(
        _generate_and_refit(pool, request)
        .join(pool.rows.select("meter_id", "hourly_mean"), "meter_id")
        .select(
            "meter_id",
            "n_fitted",
            (array_mean("recovered") - array_mean("hourly_mean")).alias("bias"),
            _to_shape_vector("recovered").alias("found"),
            _to_shape_vector("hourly_mean").alias("source"),
        )
    )
    vector_dfs = (
        comparison.select("meter_id", name).toDF("id", "vector")
        for name in ("found", "source")
    )
    nearest_other = (
        find_nearest_neighbours(*vector_dfs, k=2)
        .filter("query_id != candidate_id")
        .groupBy(F.col("query_id").alias("meter_id"))
        .agg(F.min("distance").alias("rival_rmse"))
    )
    shape_rmse = F.sqrt(squared_distance("found", "source")).alias("shape_rmse")
    return (
        comparison.join(nearest_other, "meter_id", "left")
        .select("meter_id", "n_fitted", "bias", shape_rmse, "rival_rmse")
        .withColumn(
            "identifiable",
            F.expr("(rival_rmse <= shape_rmse * (1 + 1e-9)) IS NOT TRUE"),
        )
    )


def _generate_and_refit(pool: NumberedRows, request: SeriesRequest) -> DataFrame:
    temperatures = array_literal(
        temp for temp in DAILY_TEST_TEMPERATURES for _ in range(HOURS_PER_DAY)
    )
    trace = pool.rows.sparkSession.range(1).select(temperatures.alias("trace"))
    homes = pool.rows.withColumn("series_id", F.col("meter_id"))
    hourly_rows = expand_series(homes, pool.size, trace, request).select(
        *SERIES_COLUMNS
    )
    sorted_means = F.sort_array(F.collect_list(F.struct("read_hour", "mean_activity")))
    return (
        fit_models(build_slot_history(series_as_readings(hourly_rows)))
        .groupBy("meter_id")
        .agg(
            F.count_if(is_fitted()).alias("n_fitted"),
            sorted_means["mean_activity"].alias("recovered"),
        )
    )


def _to_shape_vector(means_col: str) -> Column:
    """Centre the hourly means and scale them so that Euclidean distance equals RMSE."""
    daily_mean = F.array_repeat(array_mean(means_col), HOURS_PER_DAY)
    return F.zip_with(
        means_col, daily_mean, lambda x, mean: (x - mean) / HOURS_PER_DAY**0.5
    )
