"""Strict parsing and exact formatting of values in text files.

Spark's casts are lenient (``1d``, ``0x1p3`` and ``2024-1-5`` all pass), so parsing takes two
steps: a regex rejects such formats, then a cast validates the rest. Neither step raises an error.
"""

import math
import re
import sys
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.clock import HOURS_PER_DAY

_MILLION = 1_000_000


class FieldFormat(NamedTuple):
    """Regex and converter for a field type. ``convert`` returns null for invalid values."""

    pattern: str
    convert: Callable[[Column], Column]

    def matches(self, text: Column) -> Column:
        """Check whether the entire text matches the pattern."""
        return text.rlike(rf"\A{self.pattern}\z")

    def parse(self, text: Column) -> Column:
        """Parse the text, returning null if it is invalid."""
        return self.convert(F.when(self.matches(text), text))


def _parse_hour(text: Column) -> Column:
    hour = text.try_cast("int")
    return F.when(hour.between(0, HOURS_PER_DAY - 1), hour)


def _parse_number(text: Column) -> Column:
    return F.nullif(
        F.nullif(text.try_cast("double"), F.lit(math.inf)), F.lit(-math.inf)
    )


# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
INTEGER = FieldFormat(r"[+-]?+[0-9]++", lambda text: text.try_cast("long"))
HOUR = FieldFormat(INTEGER.pattern, _parse_hour)
NUMBER = FieldFormat(r" *+(?:[-+.0-9eE]++|NaN) *+", _parse_number)
DATE = FieldFormat(
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", lambda text: text.try_cast("date")
)
TIME = FieldFormat(
    rf"{DATE.pattern} (?:[01]?[0-9]|2[0-3]):00:00",
    lambda text: text.try_cast("timestamp_ntz"),
)


def number_list(separator: str, count: int | None = None) -> FieldFormat:
    """Build a format for delimited ``NUMBER`` values: exactly ``count``, or at least one."""
    separator = re.escape(separator)
    quantifier = "*+" if count is None else f"{{{count - 1}}}+"

    def convert(text: Column) -> Column:
        # Wrap the list in an outer array to validate it without parsing it twice.
        numbers = F.array(F.split(text, separator).try_cast("array<double>"))
        return F.get(F.filter(numbers, is_writable_list), 0)

    return FieldFormat(
        f"{NUMBER.pattern}(?:{separator}{NUMBER.pattern}){quantifier}", convert
    )


def is_writable_list(numbers: Column) -> Column:
    """Check that each element is a ``NUMBER`` (NaN or finite); null for a null array or element."""
    return F.forall(numbers, lambda number: F.abs(number) != math.inf)


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd H:00:00``, without zero-padding the hour."""
    # Avoid ``date_format``: it uses the session time zone, which skips an hour when DST starts.
    return F.concat(
        F.to_date(timestamp), F.lit(" "), F.hour(timestamp), F.lit(":00:00")
    )


def format_six_decimals(value: Column) -> Column:
    """Format a value with six decimal places like ``%f``, rounding half away from zero.

    Integer arithmetic is twice as fast as ``format_string``, which is the fallback for values
    that the fast path could get wrong: zeros, near ties, very large values and NaN.
    """
    scaled = F.abs(value) * _MILLION
    millionths = F.rint(scaled).cast("long")
    use_fast_path = (
        (scaled > 0) & (scaled < 1e12) & (F.abs(scaled - F.rint(scaled)) < 0.499)
    )
    formatted = F.concat(
        F.when(value < 0, "-").otherwise(""),
        F.floor(millionths / _MILLION),
        F.lit("."),
        F.lpad((millionths % _MILLION).cast("string"), 6, "0"),
    )
    return F.when(use_fast_path, formatted).otherwise(F.format_string("%f", value))


def format_shortest(value: Column) -> Column:
    """Format a double as its shortest round-trip string, e.g. ``0.25``, ``4.0E-4``, ``1.25E7``.

    A cast normally does this, but Java before version 19 emits extra digits for some powers of
    two, very large values and subnormals. For those, each precision is tried in turn.
    """
    text = value.cast("string")
    abs_value = F.abs(value)
    may_have_extra_digits = (
        (abs_value > 0) & (abs_value < 1e-7) | (abs_value >= 2.0**53)
    ) & (
        ~abs_value.between(sys.float_info.min, 2.0**53)
        | (F.pow(2.0, F.rint(F.log2(abs_value))) == abs_value)
    )

    def format_candidates(precision: Column) -> Column:
        rounded = F.printf(F.concat(F.lit("%."), precision, F.lit("E")), value)
        truncate_pattern = F.concat(F.lit(r"(\.\d{"), precision, F.lit(r"})\d*"))
        return F.array(rounded, F.regexp_replace(text, truncate_pattern, "$1"))

    candidates = F.flatten(
        F.transform(F.sequence(F.lit(1), F.lit(16)), format_candidates)
    )
    exact_matches = F.filter(
        candidates, lambda candidate: candidate.try_cast("double") == value
    )
    shortest = F.regexp_replace(F.get(exact_matches, 0), r"E\+?(-?)0*", "E$1")
    return F.coalesce(
        F.when(may_have_extra_digits & (abs_value < math.inf), shortest), text
    )
