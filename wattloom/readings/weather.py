"""Resample irregular weather station observations to hourly temperatures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import (
    HOURS_PER_DAY,
    epoch_hour,
    timestamp_to_epoch_hour,
    epoch_hour_to_timestamp,
)
from wattloom.functions.numeric import finite_or_null, is_finite
from wattloom.operators.skew import join_lookup
from wattloom.readings.feed import SLOT_KEY, has_slot

_STATION_HOUR_KEY = ("station_id", "hour_no")


def _get_valid_observations(observations: DataFrame) -> DataFrame:
    temperatures = observations.select("station_id", "observed_at", "temperature")
    return temperatures.filter(is_finite("temperature"))


def compute_hourly_temperatures(observations: DataFrame) -> DataFrame:
    """Average the deduplicated observations by station and hour (``hour_no``)."""
    return (
        _get_valid_observations(observations)
        .distinct()
        .groupBy("station_id", timestamp_to_epoch_hour("observed_at").alias("hour_no"))
        .agg(F.avg("temperature").alias("temperature"))
    )


def get_latest_temperatures(observations: DataFrame, max_age_hours: int) -> DataFrame:
    """Return each station's latest temperature as of the start of each hour (``hour_no``).

    Observations older than ``max_age_hours`` are ignored. Each observation is exploded to the few
    hours it is valid for, which turns the as-of join into an equi-join.
    """
    observed_hour = timestamp_to_epoch_hour("observed_at")
    return (
        _get_valid_observations(observations)
        .withColumn(
            "hour_no",
            F.explode(F.sequence(observed_hour, observed_hour + max_age_hours)),
        )
        .filter(F.col("observed_at") <= epoch_hour_to_timestamp("hour_no"))
        .groupBy(*_STATION_HOUR_KEY)
        .agg(
            F.max(F.struct("observed_at", "temperature"))["temperature"].alias(
                "temperature"
            )
        )
    )


def with_station_temperature(
    slots: DataFrame, meters: DataFrame, hourly_temperatures: DataFrame
) -> DataFrame:
    """Replace ``temperature`` with the hourly value at the meter's station, or null if missing."""
    with_hour = slots.drop("temperature").withColumn(
        "hour_no", epoch_hour("read_date", "read_hour")
    )
    with_station = join_lookup(
        with_hour, meters.select("meter_id", "station_id"), ["meter_id"], "left"
    )
    return join_lookup(
        with_station, hourly_temperatures, _STATION_HOUR_KEY, "left"
    ).drop(*_STATION_HOUR_KEY)


def fill_temperatures(
    feed: DataFrame, meters: DataFrame, observations: DataFrame, max_age_hours: int = 3
) -> DataFrame:
    """Return rows with a valid slot, filling missing temperatures from the meter's station.

    ``origin`` is ``meter``, ``station`` or ``none``. Only rows missing a temperature are joined.
    """
    readings = feed.filter(has_slot()).select(
        *SLOT_KEY, "reading", finite_or_null("temperature").alias("temperature")
    )
    has_temperature = F.isnotnull("temperature")
    station_temperatures = get_latest_temperatures(observations, max_age_hours)
    measured = readings.filter(has_temperature).withColumn("origin", F.lit("meter"))
    filled = with_station_temperature(
        readings.filter(~has_temperature), meters, station_temperatures
    )
    return measured.unionByName(
        filled.withColumn(
            "origin", F.when(has_temperature, "station").otherwise("none")
        )
    )


def compute_thermometer_offsets(
    feed: DataFrame, meters: DataFrame, observations: DataFrame
) -> DataFrame:
    """Summarize each meter's temperature offset (meter minus station) over matching hours.

    A large ``mean_offset`` suggests a biased thermometer, which shifts the meter's hinge points. A
    large ``std_offset`` suggests that ``meters`` maps the meter to the wrong station.
    """
    readings = feed.filter(has_slot() & is_finite("temperature"))
    meter_temperatures = readings.select(
        *SLOT_KEY, F.col("temperature").alias("own_temperature")
    )
    offset = F.col("own_temperature") - F.col("temperature")
    return (
        with_station_temperature(
            meter_temperatures, meters, compute_hourly_temperatures(observations)
        )
        .filter(F.isnotnull("temperature"))
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("n_compared"),
            F.avg(offset).alias("mean_offset"),
            F.stddev_pop(offset).alias("std_offset"),
        )
    )


def interpolate_temperatures(observations: DataFrame) -> DataFrame:
    """Build a complete hourly series over each station's observed date range, indexed by ``step``.

    Hours without observations are linearly interpolated and flagged as ``filled``. Leading and
    trailing gaps take the value of the nearest observed hour.
    """
    station_window = Window.partitionBy("station_id").orderBy("hour_no")
    hour = F.col("hour_no")
    temperature = F.col("temperature")
    day_start = hour - F.pmod(hour, HOURS_PER_DAY)
    intervals = compute_hourly_temperatures(observations).withColumns(
        {
            "origin": F.first(day_start).over(station_window),
            "begin": F.when(
                F.row_number().over(station_window) == 1, day_start
            ).otherwise(hour),
            "end": F.coalesce(
                F.lead(hour).over(station_window), day_start + HOURS_PER_DAY
            ),
            "rise": F.zeroifnull(
                F.lead(temperature).over(station_window) - temperature
            ),
        }
    )
    target_hour = F.col("at")
    fraction = F.greatest(target_hour - hour, F.lit(0)) / (F.col("end") - hour)
    return intervals.withColumn(
        "at", F.explode(F.sequence("begin", F.col("end") - 1))
    ).select(
        "station_id",
        (target_hour - F.col("origin")).cast("int").alias("step"),
        epoch_hour_to_timestamp(target_hour).alias("ts"),
        (temperature + fraction * F.col("rise")).alias("temperature"),
        (target_hour != hour).alias("filled"),
    )
