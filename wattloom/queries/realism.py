"""Queries that validate delivered synthetic series and compare them with measured data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattloom.plans.exports import export_series
from wattloom.plans.replay import FleetReplay
from wattloom.readings.feed import (
    METER_KEY,
    METER_DAY_KEY,
    METER_HOUR_KEY,
    get_current_loads,
)
from wattloom.sources.datasets import read_table
from wattloom.sources.layouts import (
    parse_series,
    series_as_readings,
    filter_well_formed,
)
from wattloom.sources.scratch import materialize, new_scratch_path
from wattloom.synthesis import delivered, realism


def _load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_well_formed(parse_series(read_table(spark, data_dir, "series_lines")))


def _load_synthetic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_as_readings(
        delivered.get_latest_known_loads(_load_series(spark, data_dir))
    )


def _load_measured_and_synthetic(
    spark: SparkSession, data_dir: str, cluster_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    measured = get_current_loads(
        read_table(spark, data_dir, "meter_readings"), cluster_by
    )
    return measured, _load_synthetic_readings(spark, data_dir)


def audit_series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate, conflicting and invalid hours for each delivered series."""
    return delivered.audit_series(_load_series(spark, data_dir))


def series_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, mean and standard deviation of load and temperature per delivered series."""
    return delivered.describe_series(
        delivered.get_latest_known_loads(_load_series(spark, data_dir))
    )


def amplify_series_peaks(
    spark: SparkSession, data_dir: str, side_output: str | None = None
) -> DataFrame:
    """Amplify the delivered series with a peak ratio of 1.5 and export them to ``side_output``."""
    series = delivered.deduplicate_series(_load_series(spark, data_dir))
    amplified = materialize(delivered.amplify_series(series, peak_ratio=1.5))
    export_series(amplified, side_output or new_scratch_path(spark, "series"))
    return amplified


def compare_hourly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily load curves of the measured and synthetic fleets."""
    return realism.summarize_by_origin(
        realism.load_curve,
        *_load_measured_and_synthetic(spark, data_dir, METER_HOUR_KEY)
    )


def compare_load_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances between the fleets' load distributions, by hour of day and overall (-1)."""
    return realism.compute_distribution_distances(
        *_load_measured_and_synthetic(spark, data_dir, METER_HOUR_KEY)
    )


def compare_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly, daily and weekly autocorrelation for each measured and synthetic home."""
    return realism.summarize_by_origin(
        realism.autocorrelations,
        *_load_measured_and_synthetic(spark, data_dir, METER_KEY)
    )


def compare_ramp_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly ramp rates a grid must follow for measured and synthetic homes."""
    return realism.summarize_by_origin(
        realism.ramp_rates, *_load_measured_and_synthetic(spark, data_dir, METER_KEY)
    )


def consumption_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a load histogram with 0.25 kWh bins for each measured and synthetic home."""
    return realism.summarize_by_origin(
        realism.histograms, *_load_measured_and_synthetic(spark, data_dir, METER_KEY)
    )


def calibrate_peak_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak ratio each synthetic series needs to match the measured fleet."""
    return realism.calibrate_peak_ratios(
        *_load_measured_and_synthetic(spark, data_dir, METER_DAY_KEY)
    )


def size_home_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the battery size needed for peak shaving in each measured and synthetic home."""
    return realism.summarize_by_origin(
        realism.battery_sizes, *_load_measured_and_synthetic(spark, data_dir, METER_KEY)
    )


def replay_measured_fleet(
    spark: SparkSession, data_dir: str, side_output: str | None = None
) -> DataFrame:
    """Compare measured and profile-generated daily energy and peak load for each station.

    The hourly ``loads`` and ``unpaired`` meters tables are written to ``side_output``.
    """
    replay = FleetReplay(spark, side_output or new_scratch_path(spark, "replay"))
    table_names = ("meter_readings", "meters", "weather_obs")
    replay.run(*(read_table(spark, data_dir, name) for name in table_names))
    return replay.by_station_and_day()


def nearest_stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest real profiles for each series, to assess realism and privacy risk."""
    profiles = read_table(spark, data_dir, "stored_profiles")
    return realism.find_nearest_profiles(
        _load_synthetic_readings(spark, data_dir), profiles
    )


def detect_synthetic_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day with a synthetic-data classifier; lower accuracy means more realistic data."""
    return realism.score_days(
        *_load_measured_and_synthetic(spark, data_dir, METER_DAY_KEY)
    )
