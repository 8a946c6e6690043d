"""Tests for parsing and formatting values and lines. Malformed inputs are synthetic test data."""

import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    evaluate_column,
    create_df,
    create_lines_df,
    collect_sorted,
)
from wattloom.functions import text
from wattloom.sources import layouts

HOURLY_VALUES = ",".join(["0.5"] * 24)

FIELD_FORMAT_CASES = {
    text.INTEGER: (
        {"7": 7, "+7": 7, "007": 7, "-9223372036854775808": -(2**63)},
        [
            "",
            " 7",
            "7 ",
            "7.0",
            "1e3",
            "9223372036854775808",
            "\N{ARABIC-INDIC DIGIT SEVEN}",
        ],
    ),
    text.HOUR: ({"0": 0, "+023": 23}, ["-1", "24", "4294967297", "noon"]),
    text.NUMBER: (
        {
            "-3.5": -3.5,
            ".5": 0.5,
            "5.": 5.0,
            "4.1E-4": 4.1e-4,
            "  +2 ": 2.0,
            " NaN ": NAN,
        },
        [
            "",
            ".",
            "1d",
            "1f",
            "0x1p3",
            "1e",
            "1e999",
            "Infinity",
            "nan",
            "-NaN",
            "1,5",
            "\t1",
        ]
        + ["-", "e5", "--1", "1-", "1.2.3", "1e1.5", "1 2"],
    ),
    text.DATE: (
        {"2024-02-29": datetime.date(2024, 2, 29)},
        [
            "2023-02-29",
            "2024-1-5",
            "2024",
            "0000-01-01",
            "2024-01-05 ",
            "2024-01-05T00",
        ],
    ),
    text.TIME: (
        {
            "2025-03-09 2:00:00": datetime.datetime(2025, 3, 9, 2),
            "2025-03-09 02:00:00": datetime.datetime(2025, 3, 9, 2),
            "2025-12-31 23:00:00": datetime.datetime(2025, 12, 31, 23),
        },
        [
            "2025-03-09 24:00:00",
            "2025-03-09 2:30:00",
            "2025-02-30 2:00:00",
            "2025-03-09  2:00:00",
        ],
    ),
}

REJECT_REASONS = {
    layouts.parse_readings: {
        "1,2024-01-05,0,0.4,-3.5": None,
        "1,2024-01-05,0,0.4,-3.5," + "x," * 5000: None,
        "": "fields",
        "x,y,z,w": "fields",
        ",,,,": "meter_id",
        "1,x,24,x,x": "date",
        "1,2024-01-05,24,x,x": "hour",
        "1,2024-01-05,0,x,x": "reading",
        "1,2024-01-05,0,0.4,": "temperature",
    },
    layouts.parse_series: {
        "1|2024-01-05 7:00:00|0.4|NaN|": None,
        "1|2024-01-05 7:00:00|0.4": "fields",
        "1|2024-01-05|0.4|1": "time",
        "1|2024-01-05 7:00:00|0,4|1": "load",
    },
    layouts.parse_profiles: {
        f"1|{HOURLY_VALUES},junk|{HOURLY_VALUES},|more": None,
        f"1|{HOURLY_VALUES}": "fields",
        f"1|{HOURLY_VALUES[4:]}|{HOURLY_VALUES}": "means",
        f"1|{HOURLY_VALUES}|1e999,{HOURLY_VALUES}": "deviations",
    },
    layouts.parse_traces: {
        "1| 2 |NaN||": None,
        "|".join(["-12.5"] * 100_000): None,
        "": "temperature",
        "|": "temperature",
        "1||2": "temperature",
    },
}


@pytest.mark.parametrize("spelling", FIELD_FORMAT_CASES)
def test_field_parsers_accept_only_valid_formats(strained, spelling):
    valid_cases, invalid_inputs = FIELD_FORMAT_CASES[spelling]
    parsed = evaluate_column(
        strained, spelling.parse(F.col("x")), [*valid_cases, *invalid_inputs], "STRING"
    )
    np.testing.assert_equal(
        parsed, [*valid_cases.values(), *[None] * len(invalid_inputs)]
    )


@pytest.mark.parametrize("parse", REJECT_REASONS)
def test_malformed_lines_are_retained_with_first_reject_reason(spark, parse):
    reasons = REJECT_REASONS[parse]
    parsed = parse(create_lines_df(spark, reasons))
    assert dict(
        layouts.filter_malformed(parsed).select("line", "reject_reason").collect()
    ) == {line: reason for line, reason in reasons.items() if reason}
    assert layouts.filter_well_formed(parsed).count() == list(reasons.values()).count(
        None
    )


def test_format_six_decimals_rounds_half_away_from_zero(spark):
    rng = np.random.default_rng(0)
    values = [
        0.0,
        -0.0,
        5e-7,
        -5e-7,
        -4e-7,
        0.9999995,
        1.0000005,
        123456.7890125,
        1e15,
        -1e30,
    ]
    values += (rng.normal(size=3000) * 10.0 ** rng.integers(-7, 9, 3000)).tolist()
    values += [float(f"{value:.6f}5") for value in rng.normal(size=1000)]
    decimal_context = Context(prec=60, rounding=ROUND_HALF_UP)
    expected = [
        f"{decimal_context.quantize(Decimal(repr(value)), Decimal('1e-6')):f}"
        for value in values
    ]
    assert (
        evaluate_column(spark, text.format_six_decimals(F.col("x")), values) == expected
    )


def test_format_shortest_uses_scientific_notation_for_extreme_magnitudes(spark):
    expected = [
        "0.0",
        "-0.25",
        "0.001",
        "4.0E-4",
        "9999999.0",
        "1.25E7",
        "2.0E23",
        "NaN",
    ]
    assert (
        evaluate_column(spark, text.format_shortest(F.col("x")), map(float, expected))
        == expected
    )


def test_format_shortest_round_trips_with_fewest_digits(spark):
    rng = np.random.default_rng(0)
    values = (rng.normal(size=3000) * 10.0 ** rng.integers(-30, 30, 3000)).tolist()
    values += [float(f"{value:.2e}") for value in values] + [2.0**-30, 2.0**70]
    for value, formatted in zip(
        values, evaluate_column(spark, text.format_shortest(F.col("x")), values)
    ):
        digits = (
            Decimal(s).normalize().as_tuple().digits for s in (formatted, repr(value))
        )
        assert float(formatted) == value
        assert len(set(map(len, digits))) == 1, formatted


def test_series_lines_have_unpadded_hours_in_any_time_zone(strained):
    rows = [
        (7, datetime.datetime(2025, 3, 9, 2), 0.7312044, -4.5),
        (8, datetime.datetime(2025, 3, 9, 23), 1234.5, None),
        (9, datetime.datetime(2025, 3, 9, 0), 0.0, INF),
    ]
    schema = "series_id BIGINT, ts TIMESTAMP_NTZ, load DOUBLE, temperature DOUBLE"
    assert collect_sorted(
        create_df(strained, rows, schema).select(layouts.format_series_line())
    ) == [
        ("7|2025-03-09 2:00:00|0.731204|-4.500000",),
        ("8|2025-03-09 23:00:00|1234.500000|NaN",),
        ("9|2025-03-09 0:00:00|0.000000|NaN",),
    ]


def test_profile_text_round_trip_is_lossless(spark):
    means = [NAN, 0.0, -1e-300, 1e300, *np.random.default_rng(0).normal(size=20)]
    profiles = create_df(spark, [(-(2**40), means, means[::-1])], "stored_profiles")
    round_tripped = layouts.filter_well_formed(
        layouts.parse_profiles(profiles.select(layouts.format_profile_line()))
    )
    assert_same_rows(
        *(
            df.selectExpr(
                "meter_id", "inline(arrays_zip(hourly_mean, hourly_std))"
            ).toArrow()
            for df in (round_tripped, profiles)
        ),
        tolerance=0,
    )
