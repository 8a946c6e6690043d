"""Parsers and formatters for the four text layouts (no header or quoting; extra fields ignored).

=========  ====================================================
readings   ``meter,yyyy-MM-dd,hour,reading,temperature``
series     ``series|yyyy-MM-dd H:00:00|load|temperature``
profiles   ``meter|24 means|24 deviations``, comma-separated lists
traces     hourly temperatures separated by ``|``
=========  ====================================================

Each parser takes a DataFrame with a ``line`` column and passes other columns through. Well-formed
lines are parsed into typed columns. Malformed rows keep their ``line`` and get a ``reject_reason``:
``fields`` if there are too few fields, otherwise the first field that fails to parse. Parsers also
support streaming DataFrames.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions import text
from wattloom.functions.clock import HOURS_PER_DAY, hour_start
from wattloom.functions.numeric import finite_or_null
from wattloom.operators.fences import prevent_filter_pushdown


class _Field(NamedTuple):
    column: str
    reject_reason: str
    spelling: text.FieldFormat


def _hourly_array_format() -> text.FieldFormat:
    """Return the format for a list of 24 numbers, ignoring any extra entries."""
    day_format = text.number_list(",", HOURS_PER_DAY)
    return text.FieldFormat(
        f"{day_format.pattern}(?:,[^|]*+)?+",
        lambda field: day_format.convert(F.substring_index(field, ",", HOURS_PER_DAY)),
    )


_READING_FIELDS = (
    _Field("meter_id", "meter_id", text.INTEGER),
    _Field("read_date", "date", text.DATE),
    _Field("read_hour", "hour", text.HOUR),
    _Field("reading", "reading", text.NUMBER),
    _Field("temperature", "temperature", text.NUMBER),
)
_SERIES_FIELDS = (
    _Field("series_id", "series_id", text.INTEGER),
    _Field("ts", "time", text.TIME),
    _Field("load", "load", text.NUMBER),
    _Field("temperature", "temperature", text.NUMBER),
)
_PROFILE_FIELDS = (
    _Field("meter_id", "meter_id", text.INTEGER),
    _Field("hourly_mean", "means", _hourly_array_format()),
    _Field("hourly_std", "deviations", _hourly_array_format()),
)

SERIES_COLUMNS = tuple(field.column for field in _SERIES_FIELDS)


def _with_reject_reason(
    typed_df: DataFrame, reason: Column, columns: list[str]
) -> DataFrame:
    validated_df = prevent_filter_pushdown(
        typed_df.withColumn("reject_reason", reason), ["reject_reason", *columns]
    )
    is_valid = F.col("reject_reason").isNull()
    values = {name: F.when(is_valid, F.col(name)) for name in columns}
    return validated_df.withColumns(
        {"line": F.when(~is_valid, F.col("line")), **values}
    )


def _parse_fields(
    lines: DataFrame, separator: str, fields: tuple[_Field, ...]
) -> DataFrame:
    separator = re.escape(separator)
    column_names = [field.column for field in fields]
    line_pattern = separator.join(field.spelling.pattern for field in fields)
    temp_columns = {
        "_fields": F.split("line", separator, len(fields) + 1),
        "_all_spelled": F.col("line").rlike(rf"\A{line_pattern}(?:{separator}|\z)"),
    }

    def extract_if_valid(index: int, field: _Field) -> Column:
        # Valid lines need only one regex match. Fall back to per-field matching for the rest.
        raw_value = F.get("_fields", index)
        return F.when(
            F.col("_all_spelled") | field.spelling.matches(raw_value), raw_value
        )

    typed_df = (
        lines.withColumns(temp_columns)
        .withColumns(
            {
                field.column: extract_if_valid(index, field)
                for index, field in enumerate(fields)
            }
        )
        .withColumns(
            {
                name: field_format.convert(F.col(name))
                for name, _, field_format in fields
            }
        )
    )
    reason = F.when(F.size("_fields") < len(fields), "fields")
    for field in fields:
        reason = reason.when(F.isnull(field.column), field.reject_reason)
    return _with_reject_reason(typed_df, reason, column_names).drop(*temp_columns)


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parse ``meter_id``, ``read_date``, ``read_hour``, ``reading`` and ``temperature``."""
    return _parse_fields(lines, ",", _READING_FIELDS)


def parse_series(lines: DataFrame) -> DataFrame:
    """Parse ``series_id``, ``ts``, ``load`` and ``temperature``."""
    return _parse_fields(lines, "|", _SERIES_FIELDS)


def parse_profiles(lines: DataFrame) -> DataFrame:
    """Parse ``meter_id``, ``hourly_mean`` and ``hourly_std``, truncating lists to 24 entries."""
    return _parse_fields(lines, "|", _PROFILE_FIELDS)


def parse_traces(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``trace`` array of temperatures, ignoring trailing empty fields."""
    trimmed = F.expr("trim(TRAILING '|' FROM line)")
    typed_df = lines.withColumn("trace", text.number_list("|").parse(trimmed))
    return _with_reject_reason(
        typed_df, F.when(F.isnull("trace"), "temperature"), ["trace"]
    )


def series_as_readings(series_df: DataFrame) -> DataFrame:
    """Convert series rows to the readings schema, treating each series as a meter."""
    return (
        series_df.withColumnsRenamed({"series_id": "meter_id", "load": "reading"})
        .withColumns({"read_date": F.to_date("ts"), "read_hour": F.hour("ts")})
        .drop("ts")
    )


def readings_as_series(readings_df: DataFrame) -> DataFrame:
    """Convert readings to the series schema, treating each meter as a series."""
    return (
        readings_df.withColumnsRenamed({"meter_id": "series_id", "reading": "load"})
        .withColumn("ts", hour_start("read_date", "read_hour"))
        .drop("read_date", "read_hour")
    )


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that parsed successfully."""
    return parsed_df.filter(F.isnull("reject_reason")).drop("line", "reject_reason")


def filter_malformed(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their source location, raw line and reject reason."""
    source_columns = [
        name for name in ("line_id", "file_name") if name in parsed_df.columns
    ]
    return parsed_df.filter(F.isnotnull("reject_reason")).select(
        *source_columns, "line", "reject_reason"
    )


def has_extra_reading_fields() -> Column:
    """Check whether ``line`` has more fields than the reading layout, counting empty fields."""
    return F.substring_index("line", ",", len(_READING_FIELDS)) != F.col("line")


def _format_array_lossless(column: str, separator: str) -> Column:
    return F.array_join(F.transform(column, text.format_shortest), separator)


def _finite_or_nan(column: str) -> Column:
    return F.coalesce(finite_or_null(column), F.lit(float("nan")))


def format_reading_line() -> Column:
    """Format a reading ``line``, writing finite numbers losslessly and others as NaN."""
    numbers = [
        text.format_shortest(_finite_or_nan(name))
        for name in ("reading", "temperature")
    ]
    return F.concat_ws(",", "meter_id", "read_date", "read_hour", *numbers).alias(
        "line"
    )


def format_series_line() -> Column:
    """Format a series ``line``, writing finite numbers with six decimals and others as NaN."""
    numbers = [
        text.format_six_decimals(_finite_or_nan(name))
        for name in ("load", "temperature")
    ]
    return F.concat_ws("|", "series_id", text.format_time(F.col("ts")), *numbers).alias(
        "line"
    )


def format_profile_line() -> Column:
    """Format a profile ``line``, writing numbers losslessly."""
    formatted_arrays = [
        _format_array_lossless(name, ",") for name in ("hourly_mean", "hourly_std")
    ]
    return F.concat_ws("|", "meter_id", *formatted_arrays).alias("line")


def format_trace_line() -> Column:
    """Format a trace ``line``, writing numbers losslessly."""
    return _format_array_lossless("trace", "|").alias("line")
