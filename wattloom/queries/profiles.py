"""Queries that prepare, store, refresh and summarize daily load profiles."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.models.hourly import build_current_history, fit_models
from wattloom.models.profiles import (
    activity_by_day_type,
    summarize_activity_by_dwelling,
    fit_and_summarize,
    pivot_hourly_means,
    monthly_drift,
    explode_profile_hours,
    summarize_profiles,
)
from wattloom.plans import synthesize
from wattloom.plans.fleet_tables import CorrectedFleet, FleetModels
from wattloom.readings.feed import filter_usable_readings
from wattloom.sources.datasets import read_table
from wattloom.sources.layouts import parse_profiles
from wattloom.sources.scratch import new_scratch_path
from wattloom.sources.text_files import read_records, unpack_lines


def _prepare_profiles(spark: SparkSession, lines: DataFrame, layout: str) -> DataFrame:
    output_path = new_scratch_path(spark, "profiles")
    synthesize.prepare_profiles(spark, unpack_lines(lines), output_path, layout=layout)
    return explode_profile_hours(read_records(spark, output_path, parse_profiles))


def prepare_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on the reading files and return the activity profiles by hour."""
    return _prepare_profiles(
        spark, read_table(spark, data_dir, "reading_lines"), "readings"
    )


def reprofile_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit activity profiles to the synthetic series files to show what they retain of each home."""
    hourly_profiles = _prepare_profiles(
        spark, read_table(spark, data_dir, "series_lines"), "series"
    )
    return hourly_profiles.withColumnRenamed("meter_id", "series_id")


def build_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile and model tables from the full feed and return the profiles by hour."""
    fleet = FleetModels(spark, new_scratch_path(spark, "fleet"))
    fleet.rebuild(read_table(spark, data_dir, "meter_readings"))
    return explode_profile_hours(fleet.profiles.read())


def refresh_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored profiles after applying corrections, refitting only affected meters."""
    fleet = CorrectedFleet(spark, new_scratch_path(spark, "fleet"))
    feed = read_table(spark, data_dir, "meter_readings")
    fleet.catch_up(feed, read_table(spark, data_dir, "reading_corrections"))
    return explode_profile_hours(fleet.profiles.read()).drop("n_rows")


def day_type_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's weekday and weekend activity profiles."""
    return fit_and_summarize(
        read_table(spark, data_dir, "meter_readings"), activity_by_day_type
    )


def monthly_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift from each meter's profile to show where one profile is insufficient."""
    return fit_and_summarize(
        read_table(spark, data_dir, "meter_readings"), monthly_drift
    )


def dwelling_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dwelling type's typical activity profile, a fallback for homes with no data."""
    models = fit_models(
        build_current_history(read_table(spark, data_dir, "meter_readings"))
    )
    return summarize_activity_by_dwelling(models, read_table(spark, data_dir, "meters"))


def raw_profile_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean hourly readings into one row per meter, without removing weather effects."""
    return pivot_hourly_means(
        filter_usable_readings(read_table(spark, data_dir, "meter_readings"))
    )


def stored_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stored profile's level, spread, peak and usability for generation."""
    return summarize_profiles(read_table(spark, data_dir, "stored_profiles"))
