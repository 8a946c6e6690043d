"""Timezone-naive time helpers. Every day has 24 hours, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.numeric import ColumnOrName, as_column

HOURS_PER_DAY = 24


def hours_of_day() -> Column:
    """Return the array 0, 1, ..., 23."""
    return F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))


def hour_start(date: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return the timestamp ``hour`` hours after the start of ``date``."""
    return F.timestamp_add("HOUR", hour, as_column(date).cast("timestamp_ntz"))


def epoch_hour(date: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return hours since the Unix epoch, so adjacent hours differ by one even across midnight."""
    return F.unix_date(date).cast("long") * HOURS_PER_DAY + as_column(hour)


def timestamp_to_epoch_hour(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its ``epoch_hour``, truncating to the hour."""
    return epoch_hour(F.to_date(timestamp), F.hour(timestamp))


def epoch_hour_to_timestamp(hours_since_epoch: ColumnOrName) -> Column:
    """Convert an ``epoch_hour`` to the timestamp at the start of that hour."""
    return hour_start(F.date_from_unix_date(F.lit(0)), hours_since_epoch)


def is_weekend(date: ColumnOrName) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(date) >= 5
