"""Queries over measured readings: corrections, data quality, weather and consumption."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.plans.exports import export_station_traces
from wattloom.plans.fleet_tables import CorrectedFleet
from wattloom.readings import quality, summaries, weather
from wattloom.sources.datasets import read_table
from wattloom.sources.scratch import new_scratch_path


def merge_reading_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one stored reading per slot after merging late-arriving upserts and deletes."""
    fleet = CorrectedFleet(spark, new_scratch_path(spark, "fleet"))
    fleet.store_readings(read_table(spark, data_dir, "meter_readings"))
    fleet.merge_corrections(read_table(spark, data_dir, "reading_corrections"))
    return fleet.readings()


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive missing hours, which the models' lag features silently skip."""
    return quality.find_gaps(read_table(spark, data_dir, "meter_readings"))


def screen_source_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage, conflicts and stuck values per meter, to select meters for training."""
    return quality.compute_meter_quality(read_table(spark, data_dir, "meter_readings"))


def fill_station_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing temperatures in the readings from station observations up to 3 hours old."""
    return weather.fill_temperatures(
        read_table(spark, data_dir, "meter_readings"),
        read_table(spark, data_dir, "meters"),
        read_table(spark, data_dir, "weather_obs"),
    )


def check_meter_thermometers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare meter and station temperatures to find thermometers that would bias a model fit."""
    return weather.compute_thermometer_offsets(
        read_table(spark, data_dir, "meter_readings"),
        read_table(spark, data_dir, "meters"),
        read_table(spark, data_dir, "weather_obs"),
    )


def build_station_traces(
    spark: SparkSession, data_dir: str, side_output: str | None = None
) -> DataFrame:
    """Interpolate hourly temperatures per station and write the trace files to ``side_output``."""
    hourly_temperatures = weather.interpolate_temperatures(
        read_table(spark, data_dir, "weather_obs")
    )
    export_station_traces(
        hourly_temperatures, side_output or new_scratch_path(spark, "traces")
    )
    return hourly_temperatures


def daily_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy and average, base and peak load per meter and day."""
    return summaries.summarize_days(read_table(spark, data_dir, "meter_readings"))


def peak_ratio_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the fleet's daily energy and peak load at five household peak ratios."""
    return summaries.sweep_peak_ratios(read_table(spark, data_dir, "meter_readings"))


def approx_load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's load duration curve as 99 approximate percentiles of its readings."""
    return summaries.compute_load_duration_curves(
        read_table(spark, data_dir, "meter_readings")
    )


def approx_temperature_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's raw thermal response as a low, middle and high load per degree."""
    return summaries.compute_temperature_bands(
        read_table(spark, data_dir, "meter_readings")
    )


def approx_reporting_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distinct count of reporting meters per day and over the trailing week."""
    return summaries.count_reporting_meters(
        read_table(spark, data_dir, "meter_readings")
    )
