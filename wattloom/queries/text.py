"""Queries that parse, validate, convert and export text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.models.profiles import explode_profile_hours
from wattloom.plans import exports, ingest
from wattloom.readings.feed import METER_KEY, SLOT_KEY, get_current_readings
from wattloom.readings.quality import check_reading_files
from wattloom.sources import layouts
from wattloom.sources.datasets import read_table
from wattloom.sources.scratch import new_scratch_path
from wattloom.sources.tables import KeyedTable, Table
from wattloom.sources.text_files import read_lines, read_records, unpack_lines
from wattloom.synthesis.traces import trace_steps


def ingest_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest reading lines and return each line's parsed fields or reject reason."""
    ingested = ingest.IngestedLines(spark, new_scratch_path(spark, "readings"))
    ingested.add(read_table(spark, data_dir, "reading_lines"))
    return ingested.table.read().select(
        "line_id", "reject_reason", *SLOT_KEY, "reading", "temperature"
    )


def validate_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report in advance which reading files would fail a strict run, and at which line."""
    return check_reading_files(read_table(spark, data_dir, "reading_lines"))


def load_profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each meter's latest delivered profile, one row per hour, with its source line."""
    quarantine = Table(spark, new_scratch_path(spark, "quarantine"))
    lines = read_table(spark, data_dir, "profile_lines")
    return explode_profile_hours(ingest.load_profiles(lines, quarantine))


def load_temperature_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the values from each temperature file whose first line is a valid trace."""
    quarantine = Table(spark, new_scratch_path(spark, "quarantine"))
    return trace_steps(
        ingest.load_traces(read_table(spark, data_dir, "trace_lines"), quarantine)
    )


def upsert_stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered profiles into a copy of the stored ones and return each with its outcome."""
    profiles = KeyedTable(spark, new_scratch_path(spark, "profiles"), METER_KEY)
    profiles.replace(read_table(spark, data_dir, "stored_profiles"))
    quarantine = Table(spark, new_scratch_path(spark, "quarantine"))
    lines = read_table(spark, data_dir, "profile_lines")
    return explode_profile_hours(ingest.upsert_profiles(lines, profiles, quarantine))


def convert_series_to_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the delivered series to reading files so they can be used as input."""
    output_path = new_scratch_path(spark, "readings")
    input_path = unpack_lines(read_table(spark, data_dir, "series_lines"))
    exports.convert_series_files(spark, input_path, output_path)
    return read_records(spark, output_path, layouts.parse_readings)


def export_profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored profiles in the text format read by series generation."""
    output_path = new_scratch_path(spark, "profiles")
    exports.export_profiles(read_table(spark, data_dir, "stored_profiles"), output_path)
    exported = layouts.parse_profiles(
        read_lines(spark, output_path).withColumn("text", F.col("line"))
    )
    return exported.select("meter_id", F.col("text").alias("line"))


def export_series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export current readings as series lines, for consumers of both real and synthetic data."""
    output_path = new_scratch_path(spark, "series")
    readings = get_current_readings(read_table(spark, data_dir, "meter_readings"))
    exports.export_series(layouts.readings_as_series(readings), output_path)
    exported = layouts.parse_series(
        read_lines(spark, output_path).withColumn("text", F.col("line"))
    )
    return exported.select(
        F.col("series_id").alias("meter_id"), "ts", F.col("text").alias("line")
    )
