"""Data quality checks to run on measured data before model training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import epoch_hour, epoch_hour_to_timestamp
from wattloom.operators.skew import join_lookup, deduplicate_by_rank, reduce_clustered
from wattloom.readings.feed import METER_KEY, SLOT_KEY, is_usable
from wattloom.sources.layouts import (
    has_extra_reading_fields,
    parse_readings,
    filter_well_formed,
)
from wattloom.sources.scratch import materialize


def _usable_with_hour_number(feed: DataFrame) -> DataFrame:
    return feed.filter(is_usable()).withColumn(
        "hour_no", epoch_hour("read_date", "read_hour")
    )


def find_gaps(feed: DataFrame) -> DataFrame:
    """Find runs of missing hours between consecutive readings of each meter.

    ``reading_before`` and ``reading_after`` are the maximum readings of the two adjacent hours.
    """
    meter_window = Window.partitionBy("meter_id").orderBy("hour_no")
    hour = F.col("hour_no")
    next_hour = F.col("next_hour_no")
    return (
        deduplicate_by_rank(
            _usable_with_hour_number(feed), METER_KEY, ["hour_no"], ["reading"]
        )
        .withColumn("next_hour_no", F.lead(hour).over(meter_window))
        .withColumn("reading_after", F.lead("reading").over(meter_window))
        .filter(next_hour > hour + 1)
        .select(
            "meter_id",
            epoch_hour_to_timestamp(hour + 1).alias("gap_start"),
            epoch_hour_to_timestamp(next_hour - 1).alias("gap_end"),
            (next_hour - hour - 1).alias("n_hours"),
            F.col("reading").alias("reading_before"),
            "reading_after",
        )
    )


def compute_meter_quality(feed: DataFrame) -> DataFrame:
    """Compute completeness, conflict and flatline metrics for each meter's current readings.

    ``coverage`` is the fraction of hours present between the meter's first and last reading,
    ``n_conflicts`` counts slots received with conflicting readings, and ``longest_flat`` is the
    longest run of consecutive hours with an identical reading.
    """

    def aggregate_by_slot(df: DataFrame) -> DataFrame:
        return df.groupBy("meter_id", "hour_no").agg(
            F.max("newest").alias("newest"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )

    versions = _usable_with_hour_number(feed).select(
        "meter_id",
        "hour_no",
        F.struct("received_at", "reading").alias("newest"),
        F.col("reading").alias("lowest"),
        F.col("reading").alias("highest"),
    )
    meter_window = Window.partitionBy("meter_id").orderBy("hour_no")
    cumulative_window = meter_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hour = F.col("hour_no")
    reading = F.col("newest.reading")
    is_consecutive = F.lag(hour).over(meter_window) == hour - 1
    is_unchanged = F.lag(reading).over(meter_window) == reading
    return (
        reduce_clustered(versions, aggregate_by_slot, METER_KEY)
        .withColumn(
            "run_start", F.when(is_consecutive & is_unchanged, None).otherwise(hour)
        )
        .withColumn("run_length", hour - F.max("run_start").over(cumulative_window) + 1)
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("n_slots"),
            (F.count("*") / (F.max(hour) - F.min(hour) + 1)).alias("coverage"),
            F.count_if(F.col("lowest") != F.col("highest")).alias("n_conflicts"),
            F.count_if(reading < 0).alias("n_negative"),
            F.max("run_length").alias("longest_flat"),
        )
    )


def check_reading_files(lines: DataFrame) -> DataFrame:
    """Report, per reading file, the errors that fail a strict run and the issues it tolerates.

    A line is a duplicate if an earlier line in any file has the same slot. Duplicates are counted
    as well-formed lines minus first occurrences, which avoids collecting and sorting lines by slot.
    """
    parsed = materialize(
        parse_readings(lines.withColumn("extra", has_extra_reading_fields()))
    )
    is_malformed = F.isnotnull("reject_reason")
    file_stats = parsed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(is_malformed).alias("n_malformed"),
        F.count_if(~is_malformed & F.col("extra")).alias("n_extra"),
        F.count_if(F.isnan("reading") | F.isnan("temperature")).alias("n_nan"),
    )
    first_occurrence_counts = (
        filter_well_formed(parsed)
        .groupBy(*SLOT_KEY)
        .agg(F.min_by("file_name", "line_id").alias("file_name"))
        .groupBy("file_name")
        .agg(F.count("*").alias("n_first"))
    )
    first_error_ids = (
        parsed.filter(is_malformed)
        .groupBy("file_name")
        .agg(F.min("line_id").alias("first_bad_id"))
    )
    first_error_positions = (
        join_lookup(parsed, first_error_ids, ["file_name"])
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("line_id") <= F.col("first_bad_id")).alias(
                "first_bad_line"
            )
        )
    )
    n_well_formed = F.col("n_lines") - F.col("n_malformed")
    return (
        file_stats.join(first_occurrence_counts, "file_name", "left")
        .join(first_error_positions, "file_name", "left")
        .select(
            "file_name",
            "n_lines",
            "n_malformed",
            "first_bad_line",
            "n_extra",
            "n_nan",
            (n_well_formed - F.zeroifnull("n_first")).alias("n_repeated"),
            (F.col("n_malformed") == 0).alias("accepted"),
        )
    )
