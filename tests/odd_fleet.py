"""A small synthetic fleet covering the data quality issues the library must handle.

All homes, readings and corrupted lines here are made up for the tests.
"""

import datetime
from functools import cache

import numpy as np

from tests.support import INF, NAN

FIRST_DAY = datetime.date(2024, 5, 12)
N_DAYS = 44

METER_IDS = (-7, 1, 2, 3, 4, 2**40)
SHARED_ID = 0
STUCK = 20
NO_THERMOMETER = 21
NEVER_WARM = 22
NEVER_COLD = 23
NEWCOMER = 24

# Daylight saving time starts in New York on this day, skipping 2:00 to 3:00.
SPRING_FORWARD = datetime.date(2025, 3, 9)


@cache
def odd_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = np.random.default_rng(7)
    readings = _make_readings(rng)
    return {
        "meter_readings": readings,
        "reading_corrections": _make_corrections(),
        "meters": _make_meters(),
        "weather_obs": _make_weather(rng),
        "stored_profiles": _make_stored_profiles(rng),
        "scenarios": _make_scenarios(),
        "series_plans": _make_plans(),
        "reading_lines": _make_archive(_make_reading_files(readings)),
        "profile_lines": _make_archive(_make_profile_files(rng)),
        "trace_lines": _make_archive(_make_trace_files(rng)),
        "series_lines": _make_archive(_make_series_files(rng)),
    }


def date_at(day_offset: int) -> datetime.date:
    return FIRST_DAY + datetime.timedelta(days=day_offset)


def timestamp_at(day_offset: int, hours: float = 0) -> datetime.datetime:
    return datetime.datetime.combine(
        date_at(day_offset), datetime.time()
    ) + datetime.timedelta(hours=hours)


def _generate_load(
    rng: np.random.Generator, meter_id: int, hour: int, temperature: float
) -> float:
    activity_load = 0.5 + 0.3 * np.sin(hour / 4 + meter_id % 5)
    thermal_load = 0.02 * max(0, temperature - 20) + 0.04 * (meter_id % 2) * max(
        0, 14 - temperature
    )
    return round(float(activity_load * rng.lognormal(0, 0.2) + thermal_load), 3)


def _make_readings(rng: np.random.Generator) -> list[tuple]:
    def generate_readings(
        meter_id: int, days: range, hours: range, min_temp: int = -8, max_temp: int = 32
    ) -> list:
        rows = []
        for day_offset in days:
            for hour in hours:
                temperature = round(rng.uniform(min_temp, max_temp), 1)
                received_at = timestamp_at(
                    day_offset + int(rng.choice([1, 1, 1, 4])), 3
                )
                load = _generate_load(rng, meter_id, hour, temperature) + 9 * (
                    rng.random() < 0.004
                )
                rows.append(
                    (
                        meter_id,
                        date_at(day_offset),
                        hour,
                        load,
                        temperature,
                        received_at,
                    )
                )
        return rows

    days = range(N_DAYS)
    hours = range(24)
    two_hours = range(2)
    rows = [
        row
        for meter_id in METER_IDS
        for row in generate_readings(meter_id, days, hours)
        if rng.random() > 0.01
    ]
    rows += [
        (STUCK, *row[1:3], 0.1, *row[4:])
        for row in generate_readings(STUCK, days, hours)
    ]
    rows += [
        (*row[:4], None, row[5])
        for row in generate_readings(NO_THERMOMETER, days, two_hours)
    ]
    rows += generate_readings(NEVER_WARM, days, two_hours, max_temp=19)
    rows += generate_readings(NEVER_COLD, days, two_hours, min_temp=6)
    rows += generate_readings(NEWCOMER, range(N_DAYS - 3, N_DAYS), two_hours)

    # Add key skew: one ID has a third of all rows, and one of its rows has hundreds of duplicates.
    for _ in range(3):
        rows += generate_readings(SHARED_ID, days, hours)
    rows += [rows[-500]] * 700
    rows += rows[::97]

    late_ts = timestamp_at(N_DAYS + 9)
    rows += [
        (1, None, 3, 0.5, 10.0, late_ts),
        (1, date_at(5), None, 0.5, 10.0, late_ts),
        (1, date_at(5), -1, 0.5, 10.0, late_ts),
        (1, date_at(5), 24, 0.5, 10.0, late_ts),
        (1, date_at(5), 5, None, 10.0, late_ts),
        (1, date_at(5), 6, NAN, 10.0, late_ts),
        (1, date_at(0), 7, -INF, 10.0, late_ts),
        (1, date_at(3), 8, INF, 10.0, late_ts),
        (2, date_at(5), 5, 0.5, NAN, late_ts),
        (2, date_at(5), 6, 0.5, INF, late_ts),
        (2, date_at(5), 7, 0.5, -INF, late_ts),
        (2, date_at(5), 8, -0.25, None, late_ts),
        (2, date_at(5), 9, 0.0, 150.0, late_ts),
        (3, date_at(6), 1, 0.5, 11.0, late_ts),
        (3, date_at(6), 1, 0.7, 9.0, late_ts),
        (3, date_at(6), 1, 0.7, 10.0, late_ts),
        (3, date_at(6), 1, 0.7, NAN, late_ts),
        (4, date_at(6), 0, 0.5, 10.0, timestamp_at(6, 48)),
        (97, datetime.date(1, 1, 1), 0, 1.0, 1.0, late_ts),
        (98, datetime.date(1969, 12, 30), 23, 1.0, 1.0, late_ts),
        (98, datetime.date(1970, 1, 2), 23, 1.0, 1.0, late_ts),
        (99, date_at(1), 1, NAN, NAN, late_ts),
    ]
    return [rows[index] for index in rng.permutation(len(rows))]


def _make_corrections() -> list[tuple]:
    early_ts = timestamp_at(50)
    late_ts = timestamp_at(51)
    changes = [
        (1, date_at(2), 2, "upsert", 2.5, 12.0, late_ts),
        (1, date_at(2), 2, "delete", None, None, early_ts),
        (1, date_at(3), 2, "upsert", 2.5, NAN, late_ts),
        (1, date_at(4), 2, "upsert", 2.5, 12.0, late_ts),
        (1, date_at(4), 2, "delete", 1.0, 1.0, late_ts),
        (500, date_at(4), 2, "upsert", 0.5, None, late_ts),
        (501, date_at(4), 2, "delete", None, None, late_ts),
        (2, date_at(-9), 2, "delete", None, None, late_ts),
        (3, date_at(2), 2, "UPSERT", 2.5, 12.0, late_ts),
        (3, date_at(2), 2, None, 2.5, 12.0, late_ts),
        (3, date_at(2), 2, "upsert", NAN, 12.0, late_ts),
        (3, date_at(2), 2, "upsert", None, 12.0, late_ts),
        (3, None, 2, "delete", None, None, late_ts),
        (3, date_at(2), 24, "delete", None, None, late_ts),
        (3, date_at(2), None, "delete", None, None, late_ts),
    ]
    changes += [
        (NEWCOMER, date_at(day_offset), hour, "delete", None, None, late_ts)
        for day_offset in range(N_DAYS - 3, N_DAYS)
        for hour in range(2)
    ]
    corrections = [
        (correction_id, *change) for correction_id, change in enumerate(changes)
    ]
    return corrections + corrections[::4]


def _make_meters() -> list[tuple]:
    return [
        (SHARED_ID, 1, None, None),
        (-7, 1, "Flat", True),
        (1, 1, "flat ", True),
        (2, 1, "château", False),
        (3, 2, " ", True),
        (4, None, "detached", False),
        (STUCK, 77, "detached", False),
        (NO_THERMOMETER, 1, "flat", None),
        (888, 1, "farm", True),
    ]


def _make_weather(rng: np.random.Generator) -> list[tuple]:
    rows = [
        (
            station_id,
            timestamp_at(0, hour + float(rng.choice([0, 0.25, 0.9]))),
            rng.normal(12, 8),
        )
        for station_id in (1, 2)
        for hour in range(5, 24 * 20 - 7)
        if hour % 50 > 6
    ]
    rows += [(*row[:2], row[2] + 1) for row in rows[::31]] + rows[::17]
    rows += [
        (1, timestamp_at(0), NAN),
        (1, timestamp_at(2), None),
        (1, timestamp_at(3), INF),
        (3, timestamp_at(1), 4.0),
    ]
    return rows


def _random_hourly_values(rng: np.random.Generator) -> list[float]:
    return rng.uniform(0.05, 1.5, 24).round(4).tolist()


def _make_stored_profiles(rng: np.random.Generator) -> list[tuple]:
    means = _random_hourly_values(rng)
    stddevs = [0.05] * 24
    profiles = [(_random_hourly_values(rng), stddevs) for _ in range(12)] + [
        (means, stddevs),
        (means, None),
        ([0.0] * 24, [0.0] * 24),
        ([-0.2, 0.0, 4e-4, *means[3:]], [-0.1] * 24),
        (None, stddevs),
        ([], []),
        (means[:23], stddevs),
        (means * 4, stddevs * 4),
        ([None, *means[1:]], stddevs),
        ([NAN, *means[1:]], stddevs),
        ([INF, *means[1:]], stddevs),
    ]
    return [(meter_id, *profile) for meter_id, profile in enumerate(profiles, 100)]


def _make_scenarios() -> list[tuple]:
    day_before_dst = SPRING_FORWARD - datetime.timedelta(days=1)
    return [
        (1, "spring.txt", day_before_dst, 3, 1.5),
        (2, "one_value.txt", datetime.date(2024, 2, 28), 2, 0.8),
        (3, "spring.txt", day_before_dst, 1, 1.0),
        (4, "Spring.txt", day_before_dst, 2, 1.0),
        (5, "headed.txt", day_before_dst, 2, 1.0),
        (6, "gappy.txt", day_before_dst, 2, 1.0),
        (7, "spring.txt", day_before_dst, 0, 1.0),
        (8, "spring.txt", day_before_dst, -2, 1.0),
        (9, "spring.txt", None, 2, 1.0),
        (10, "spring.txt", day_before_dst, None, 1.0),
        (11, "spring.txt", day_before_dst, 2, NAN),
        (12, None, day_before_dst, 2, 1.0),
        (20, "spring.txt", day_before_dst, 2**31 - 1, 1.0),
    ]


def _make_plans() -> list[tuple]:
    plans = [(1, profile_id, 0.15, 12, 20) for profile_id in range(99, 123)]
    plans += [(scenario_id, 101, 0.3, 11, 15) for scenario_id in range(14)]
    plans += [(3, 100, 0.1, 10, 18)] * 110
    plans += [
        (1, 102, 0.1, 14, 14),
        (1, 102, 0.1, 15, 14),
        (None, 102, 0.1, 12, 20),
        (1, None, 0.1, 12, 20),
        (1, 102, NAN, 12, 20),
        (1, 102, None, 12, 20),
        (1, 102, 0.1, None, 20),
    ]
    return [(series_id, *plan) for series_id, plan in enumerate(plans)]


def _make_archive(files: dict[str, list[str]]) -> list[tuple]:
    lines = [(name, line) for name, content in files.items() for line in content]
    return [(3 * index, *entry) for index, entry in enumerate(lines)][::-1]


def _join_values(values: list[float], separator: str = ",") -> str:
    return separator.join(str(value).replace("nan", "NaN") for value in values)


def _make_reading_files(readings: list[tuple]) -> dict[str, list[str]]:
    return {
        "marked.txt": [
            "\N{BYTE ORDER MARK}5,2024-05-12,0,1.0,1.0",
            "5,2024-05-12,1,1.0,1.0",
        ],
        "clean.txt": [
            _join_values(row[:5]) for row in readings if row[0] in (4, STUCK, NEWCOMER)
        ],
        "mixed.txt": [
            _join_values(row[:5]) for row in readings if row[0] in (SHARED_ID, 1, 2)
        ],
        "Mixed.txt": [
            "+5,2024-05-12,01, 1. ,1E0,surplus,",
            "5,2024-05-13,1,-.5,NaN,",
            "meter,date,hour,reading,temperature",
            "",
            "5,2024-05-13,1,0.5",
            "5;2024-05-13;1;0.5;3",
            "5,2024-5-13,1,0.5,3",
            "5,2023-02-29,1,0.5,3",
            "5,2024-05-13,1,1e999,3",
            "5,2024-05-13,1,0.5,\N{MINUS SIGN}3",
            '"5",2024-05-13,1,0.5,3',
            "9223372036854775808,2024-05-13,1,0.5,3",
        ],
    }


def _make_profile_files(rng: np.random.Generator) -> dict[str, list[str]]:
    def format_line(meter_id: object, means: list[float]) -> str:
        return f"{meter_id}|{_join_values(means)}|{_join_values([0.2] * 24)}"

    means = _random_hourly_values(rng)
    return {
        "z_first.txt": [
            format_line(meter_id, _random_hourly_values(rng))
            for meter_id in (100, 116, *range(200, 210))
        ],
        "a_second.txt": [
            format_line("+0200", means),
            format_line(201, means[:23]),
            format_line(202, [NAN, *means[1:]]),
            format_line(203, [*means, "junk"]) + "|surplus",
            format_line(300, [INF, *means[1:]]),
            f"301|{_join_values(means)}",
            "",
        ],
    }


def _make_trace_files(rng: np.random.Generator) -> dict[str, list[str]]:
    return {
        "headed.txt": ["degrees|hourly", "1|x"],
        "gappy.txt": ["4|NaN|6"],
        "spring.txt": [
            _join_values([*rng.uniform(-3, 30, 36).round(1), -9], "|") + "||",
            "1|2",
        ],
        "one_value.txt": [" 26.5 "],
        "holed.txt": ["1||2"],
        "blank.txt": ["|", "3"],
    }


def _make_series_files(rng: np.random.Generator) -> dict[str, list[str]]:
    def generate_lines(series_id: int, n_days: int) -> list[str]:
        lines = []
        for hour_offset in range(24 * n_days):
            date = SPRING_FORWARD + datetime.timedelta(days=hour_offset // 24 - 1)
            hour = hour_offset % 24
            temperature = rng.uniform(-8, 32)
            load = _generate_load(rng, series_id, hour, temperature)
            lines.append(f"{series_id}|{date} {hour}:00:00|{load:f}|{temperature:f}")
        return lines

    complete_lines = generate_lines(1, 25)
    gapped_lines = generate_lines(2, 25)
    constant_lines = [f"4|2025-03-08 {hour:02d}:00:00|0.5|NaN" for hour in range(24)]
    return {
        "first.txt": complete_lines
        + gapped_lines[3:200]
        + gapped_lines[230:]
        + generate_lines(3, 2)
        + constant_lines,
        "again.txt": generate_lines(3, 1) + gapped_lines[50:51] * 150,
        "odd.txt": [
            "3|2025-03-09 5:00:00|NaN|1.0",
            "5|2025-03-09 2:00:00|-0.5|1.0|surplus",
            "6|2025-03-09 2:00:00|NaN|NaN",
            "3|2025-03-09 24:00:00|1.0|1.0",
            "3|2025-03-09 5:30:00|1.0|1.0",
            "3|2025-03-09 5:00:00|1,5|1.0",
            "3|2025-03-09 5:00:00|1.0",
            "",
        ],
    }
