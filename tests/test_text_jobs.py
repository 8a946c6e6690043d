"""Tests for jobs that read and write text files. Input lines are synthetic test data."""

import datetime
import re
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tests.odd_fleet import date_at, timestamp_at
from tests.support import run_sql
from wattloom.queries.catalog import get_reference_sql
from wattloom.queries.text import export_profile_lines, export_series_lines
from wattloom.readings.weather import interpolate_temperatures

READINGS = ["17,2024-01-05,0,0.25,18", "17,2024-01-06,2,0.0004,18,surplus"]
PROFILE = f"17|0.25,0.0,4.0E-4{',0.0' * 21}|0.0{',0.0' * 23}"


def flat_profile_line(meter: int, level: object) -> str:
    return f"{meter}|{level}{f',{level}' * 23}|0{',0' * 23}"


def test_exported_profile_lines_match_stored_values(spark, odd_dir):
    profiles = spark.read.parquet(f"{odd_dir}/stored_profiles.parquet")
    rows = export_profile_lines(spark, odd_dir).join(profiles, "meter_id").collect()
    assert sorted(row.meter_id for row in rows) == [*range(100, 113), 114, 115, 121]
    for row in rows:
        values = [float(field) for field in re.split("[|,]", row.line)]
        np.testing.assert_equal(
            values, [row.meter_id, *row.hourly_mean, *row.hourly_std]
        )


def test_exported_series_lines_match_latest_reading_per_slot(spark, odd_dir):
    rows = export_series_lines(spark, odd_dir).toArrow().to_pylist()
    lines = {(row["meter_id"], row["ts"]): row["line"] for row in rows}
    latest_readings = run_sql(
        get_reference_sql()["stream_latest_readings"], odd_dir
    ).to_pylist()
    assert len(rows) == len(latest_readings)
    for expected in latest_readings:
        ts = datetime.datetime.combine(
            expected["read_date"], datetime.time(expected["read_hour"])
        )
        reading, temperature = lines[expected["meter_id"], ts].split("|")[2:]
        assert reading == f"{expected['reading']:f}"
        assert temperature == (
            "NaN" if expected["temperature"] is None else f"{expected['temperature']:f}"
        )
    assert lines[3, timestamp_at(6, 1)] == f"3|{date_at(6)} 1:00:00|0.700000|10.000000"
    assert lines[2, timestamp_at(5, 8)] == f"2|{date_at(5)} 8:00:00|-0.250000|NaN"
