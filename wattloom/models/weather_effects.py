"""Load disaggregation, imputation and weather normalisation using the models' weather effect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import HOURS_PER_DAY
from wattloom.functions.loads import HINGES, hinges
from wattloom.models.hourly import (
    ACTIVITY_TERMS,
    activity_load,
    regressor_contribution,
    fit_models,
    join_models,
)
from wattloom.operators.skew import broadcast_or_salted_join
from wattloom.readings.feed import METER_HOUR_KEY, SLOT_KEY
from wattloom.readings.weather import (
    compute_hourly_temperatures,
    with_station_temperature,
)


def disaggregate_months(history: DataFrame) -> DataFrame:
    """Split each meter's monthly energy use into cooling, heating and activity components.

    The components are linear in the reading and hinges, so those columns are pre-aggregated
    before the join with the models.
    """
    monthly_totals = history.groupBy(
        *METER_HOUR_KEY, F.trunc("read_date", "month").alias("month_start")
    ).agg(*(F.sum(name).alias(name) for name in ACTIVITY_TERMS))
    return (
        join_models(monthly_totals, fit_models(history))
        .groupBy("meter_id", "month_start")
        .agg(
            F.sum("reading").alias("total_kwh"),
            F.sum(regressor_contribution("cooling")).alias("cooling_kwh"),
            F.sum(regressor_contribution("heating", "cold")).alias("heating_kwh"),
            F.sum(activity_load()).alias("activity_kwh"),
        )
    )


def impute_missing_readings(
    history: DataFrame, meters: DataFrame, observations: DataFrame
) -> DataFrame:
    """Estimate readings for each group's date gaps, given a history with one reading per slot.

    The estimate is the group's mean activity plus the weather effect at the temperature reported
    by the meter's station for that hour, if available.
    """
    date_window = Window.partitionBy(*METER_HOUR_KEY).orderBy("read_date")
    missing_dates = F.sequence(F.date_add("read_date", 1), F.date_sub("next_date", 1))
    gaps = (
        history.withColumn("next_date", F.lead("read_date").over(date_window))
        .filter(F.date_diff("next_date", "read_date") > 1)
        .select(*METER_HOUR_KEY, F.explode(missing_dates).alias("read_date"))
    )
    gaps_with_models = join_models(gaps, fit_models(history))
    estimate = F.col("mean_activity") + regressor_contribution(*HINGES)
    return (
        with_station_temperature(
            gaps_with_models, meters, compute_hourly_temperatures(observations)
        )
        .withColumns(hinges("temperature"))
        .select(*SLOT_KEY, "temperature", estimate.alias("estimate"))
    )


def estimate_daily_use_by_trace(models: DataFrame, trace_steps: DataFrame) -> DataFrame:
    """Estimate mean daily energy use under each weather trace for meters with all 24 models.

    The models are linear in the hinges, so a trace of any length is pre-aggregated to 24 rows,
    holding each hour's share of the trace and its mean hinge values.
    """
    mean_hinges = [
        F.avg(hinge).alias(name) for name, hinge in hinges("temperature").items()
    ]
    hourly_weather = trace_steps.groupBy(
        "file_name", (F.col("step") % HOURS_PER_DAY).alias("read_hour")
    ).agg((F.count("*") / F.max("trace_length")).alias("share"), *mean_hinges)
    n_hours = F.count("*").over(Window.partitionBy("meter_id"))
    complete_models = models.withColumn("n_hours", n_hours).filter(
        F.col("n_hours") == HOURS_PER_DAY
    )
    load = F.col("mean_activity") + regressor_contribution(*HINGES)
    return (
        broadcast_or_salted_join(
            complete_models, hourly_weather, ["read_hour"], spread_by="meter_id"
        )
        .groupBy("meter_id", "file_name")
        .agg((HOURS_PER_DAY * F.sum(F.col("share") * load)).alias("daily_kwh"))
    )
