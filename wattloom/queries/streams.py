"""Queries that run streaming jobs until all available input in a data directory is processed."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.models.hourly import is_fitted
from wattloom.queries.generation import read_plan_context
from wattloom.queries.models import HOLDOUT_START
from wattloom.readings.feed import METER_HOUR_KEY, SLOT_KEY
from wattloom.sources.datasets import read_table, stream_table
from wattloom.sources.scratch import new_scratch_path
from wattloom.sources.text_files import stream_lines, unpack_lines
from wattloom.streaming.loads import PeakAmplification, SeriesOnDemand, StationLoad
from wattloom.streaming.profiles import ActivityProfiles, HourlyStats, ProfileAlerts
from wattloom.streaming.readings import LatestReadings, LineIngest
from wattloom.synthesis.planned import summarize_series_days


def stream_ingest_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest reading files as they arrive and return the deduplicated records."""
    job = LineIngest(spark, new_scratch_path(spark, "line_ingest"))
    job.run(
        stream_lines(spark, unpack_lines(read_table(spark, data_dir, "reading_lines")))
    )
    return job.records.read()


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each slot's current reading and version count from the streaming feed."""
    job = LatestReadings(spark, new_scratch_path(spark, "latest_readings"))
    job.run(stream_table(spark, data_dir, "meter_readings"))
    return job.slots.read().select(
        *SLOT_KEY, "reading", "temperature", "received_at", "n_versions"
    )


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each meter's raw profile from the streaming feed."""
    job = HourlyStats(spark, new_scratch_path(spark, "hourly_stats"))
    job.run(stream_table(spark, data_dir, "meter_readings"))
    return job.stats.read()


def stream_activity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each meter's activity profile, refitting the models whose readings change."""
    job = ActivityProfiles(spark, new_scratch_path(spark, "activity_profiles"))
    job.run(stream_table(spark, data_dir, "meter_readings"))
    fitted = is_fitted().alias("fitted")
    return job.models.read().select(
        *METER_HOUR_KEY, "n_rows", fitted, "mean_activity", "std_activity"
    )


def stream_profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in streamed holdout readings using profiles trained on earlier data."""
    job = ProfileAlerts(
        spark, new_scratch_path(spark, "profile_alerts"), live_from=HOLDOUT_START
    )
    job.learn(read_table(spark, data_dir, "meter_readings"))
    job.run(stream_table(spark, data_dir, "meter_readings"))
    return job.alerts.read()


def stream_station_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into hourly load per weather station, excluding late readings."""
    meters = read_table(spark, data_dir, "meters")
    job = StationLoad(spark, new_scratch_path(spark, "station_load"), meters)
    job.run(stream_table(spark, data_dir, "meter_readings"))
    return job.totals.read()


def stream_peak_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amplify the streaming feed with a peak ratio of 2, emitting each meter-day once complete."""
    job = PeakAmplification(
        spark, new_scratch_path(spark, "peak_amplification"), peak_ratio=2.0
    )
    job.run(stream_table(spark, data_dir, "meter_readings"))
    return job.released.read()


def stream_planned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate series from a stream of plans and return their daily totals."""
    context = read_plan_context(spark, data_dir)
    job = SeriesOnDemand(spark, new_scratch_path(spark, "series_on_demand"), context)
    job.run(stream_table(spark, data_dir, "series_plans"))
    return summarize_series_days(job.series.read())
