"""Schemas and readers for input tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"

SCHEMAS = {
    "meter_readings": (
        "meter_id BIGINT, read_date DATE, read_hour INT, reading DOUBLE, temperature DOUBLE,"
        " received_at TIMESTAMP_NTZ"
    ),
    "reading_corrections": (
        "change_id BIGINT, meter_id BIGINT, read_date DATE, read_hour INT, change_kind STRING,"
        " reading DOUBLE, temperature DOUBLE, issued_at TIMESTAMP_NTZ"
    ),
    "meters": "meter_id BIGINT, station_id BIGINT, dwelling STRING, electric_heat BOOLEAN",
    "weather_obs": "station_id BIGINT, observed_at TIMESTAMP_NTZ, temperature DOUBLE",
    "stored_profiles": "meter_id BIGINT, hourly_mean ARRAY<DOUBLE>, hourly_std ARRAY<DOUBLE>",
    "scenarios": (
        "scenario_id BIGINT, trace_file STRING, start_date DATE, n_days INT, peak_ratio DOUBLE"
    ),
    "series_plans": (
        "series_id BIGINT, scenario_id BIGINT, meter_id BIGINT, base_load DOUBLE, break_low INT,"
        " break_high INT"
    ),
    "reading_lines": _LINES_SCHEMA,
    "profile_lines": _LINES_SCHEMA,
    "trace_lines": _LINES_SCHEMA,
    "series_lines": _LINES_SCHEMA,
}

# Approximate micro-batch size limit when a stream processes a backlog.
MAX_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # The streaming file source only accepts a single file if the path is a glob, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
