"""Filter and deduplicate the collector's feed, which has duplicate, revised and malformed rows.

A *slot* is one meter, date and hour. Its *current* reading is the latest finite reading received.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import HOURS_PER_DAY
from wattloom.functions.numeric import finite_or_null, is_finite
from wattloom.operators.skew import deduplicate_by_rank

METER_KEY = ("meter_id",)
METER_DAY_KEY = ("meter_id", "read_date")
METER_HOUR_KEY = ("meter_id", "read_hour")
SLOT_KEY = ("meter_id", "read_date", "read_hour")

# Deduplication keeps each slot's highest version by these columns; null temperatures rank lowest.
VERSION_COLUMNS = ("received_at", "reading", "temperature")

_PLAUSIBLE_TEMPERATURE_RANGE = (-100, 100)


def has_slot() -> Column:
    """Check whether a row has a date and an hour from 0 to 23."""
    return F.isnotnull("read_date") & F.col("read_hour").between(0, HOURS_PER_DAY - 1)


def slot_reject_reason() -> Column:
    """Return the invalid slot field (``date`` or ``hour``), or null if the slot is valid."""
    return (
        F.when(has_slot(), None).when(F.isnull("read_date"), "date").otherwise("hour")
    )


def is_usable() -> Column:
    """Check whether a row has a valid slot and a finite reading."""
    return has_slot() & is_finite("reading")


def has_plausible_temperature() -> Column:
    """Check whether the temperature is in a plausible range, to exclude sensor error codes."""
    return F.col("temperature").between(*_PLAUSIBLE_TEMPERATURE_RANGE)


def filter_reported_readings(feed: DataFrame) -> DataFrame:
    """Keep rows with a valid slot and a non-null reading, including duplicates and NaN."""
    return feed.filter(has_slot() & F.isnotnull("reading"))


def reading_reject_reason() -> Column:
    """Return the first invalid field, or null if ``filter_reported_readings`` keeps the row."""
    return F.coalesce(slot_reject_reason(), F.when(F.isnull("reading"), "reading"))


def filter_usable_readings(feed: DataFrame) -> DataFrame:
    """Keep rows with a valid slot and a finite reading, and set non-finite temperatures to null."""
    return feed.filter(is_usable()).withColumn(
        "temperature", finite_or_null("temperature")
    )


def get_current_readings(
    feed: DataFrame, cluster_by: Sequence[str] = METER_DAY_KEY, tasks: int | None = None
) -> DataFrame:
    """Return the current ``reading``, ``temperature`` and ``received_at`` for each slot.

    The result is partitioned by ``cluster_by``, a subset of the slot key, so grouping by those
    columns needs no extra shuffle. The groups stay small even if the feed is skewed, since a
    meter has at most one slot per hour. ``tasks`` sets the number of partitions.
    """
    usable = filter_usable_readings(feed)
    return deduplicate_by_rank(
        usable, cluster_by, _remaining_slot_columns(cluster_by), VERSION_COLUMNS, tasks
    )


def get_current_loads(
    feed: DataFrame, cluster_by: Sequence[str] = METER_DAY_KEY
) -> DataFrame:
    """Deduplicate like ``get_current_readings``, without reading or shuffling temperatures."""
    usable = feed.filter(is_usable())
    return deduplicate_by_rank(
        usable, cluster_by, _remaining_slot_columns(cluster_by), VERSION_COLUMNS[:-1]
    )


def _remaining_slot_columns(cluster_by: Sequence[str]) -> list[str]:
    return [name for name in SLOT_KEY if name not in cluster_by]
