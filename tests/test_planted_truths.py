"""Reports detect patterns injected into synthetic readings and are robust to noise and outliers."""

import datetime

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests.support import create_df, to_pandas, collect_sorted
from wattloom.models.hourly import fit_models, build_history
from wattloom.models.profiles import summarize_activity_by_dwelling, monthly_drift
from wattloom.plans.replay import FleetReplay
from wattloom.readings.weather import compute_thermometer_offsets
from wattloom.synthesis.realism import battery_sizes, ramp_rates

START = datetime.datetime(2024, 1, 1)


def timestamp_at(hours: int) -> datetime.datetime:
    return START + datetime.timedelta(hours=hours)


def create_readings_df(spark, rows):
    """Create a readings DataFrame from (meter, hours since START, reading, temperature) tuples."""
    records = [
        (meter, timestamp_at(h).date(), h % 24, *values, START)
        for meter, h, *values in rows
    ]
    return create_df(spark, records, "meter_readings")


def test_dwelling_summary_is_robust_to_outlier_fit(spark):
    activities = [0.4, 0.45, 0.5, 0.5, 0.5, 0.55, 0.6, 0.65, -900.0]
    rows = [(meter, 20, activity) for meter, activity in enumerate(activities)]
    models = create_df(
        spark, rows, "meter_id BIGINT, read_hour INT, mean_activity DOUBLE"
    )
    meters = create_df(
        spark, [(n, 1, [" Flat", "FLAT"][n % 2], None) for n in range(9)], "meters"
    )
    assert collect_sorted(summarize_activity_by_dwelling(models, meters)) == [
        ("flat", 20, 9, 0.5, 0.45, 0.55)
    ]


def test_drift_ranks_level_shift_above_unstable_fit(spark):
    rng = np.random.default_rng(0)
    rows = [
        (
            meter,
            24 * day,
            1 + 0.3 * (meter == 3 and 31 <= day < 60) + noise,
            rng.uniform(-5, 30),
        )
        for meter in range(6)
        for day, noise in enumerate(rng.normal(0, 0.1, 120))
    ]
    # Ten days on which the heating and cold features are nearly collinear.
    temperatures = [-20.0, 10.0, 12.0, 4.999, 21.0, 9.0, 25.0, 8.0, 13.0, 18.0]
    rows += [
        (9, 24 * (28 + day), rng.uniform(0.5, 1.5), t)
        for day, t in enumerate(temperatures)
    ]
    readings = create_readings_df(spark, rows)
    models = fit_models(build_history(readings))
    assert models.where("meter_id = 9").first().std_activity > 100

    drift = to_pandas(monthly_drift(readings, models)).sort_values("drift_score")
    top = drift.iloc[-1]
    assert (top.meter_id, top.month_start.month) == (3, 2)
    assert top.level_shift == pytest.approx(0.3 * 91 / 120, abs=0.05)
    assert drift[drift.meter_id != 3].drift_score.max() < 3 < top.drift_score
    assert drift.drift.max() < 1 and set(
        drift[drift.n_unstable_hours > 0].meter_id
    ) == {9}


def test_thermometer_offsets_detect_sensor_bias_and_wrong_station(spark):
    weather = np.random.default_rng(0).normal(10, 5, (2, 200))
    observations = [
        (station, timestamp_at(h), t) for (station, h), t in np.ndenumerate(weather)
    ]
    sensors = {1: weather[0], 2: weather[0] + 2.5, 3: weather[1]}
    rows = [
        (meter, h, 1.0, t) for meter in sensors for h, t in enumerate(sensors[meter])
    ]
    meters = create_df(spark, [(meter, 0, None, None) for meter in sensors], "meters")
    offsets = compute_thermometer_offsets(
        create_readings_df(spark, rows),
        meters,
        create_df(spark, observations, "weather_obs"),
    )
    accurate, biased, wrong_station = collect_sorted(offsets)
    assert_allclose([accurate, biased], [(1, 200, 0, 0), (2, 200, 2.5, 0)], atol=1e-9)
    assert abs(wrong_station[2]) < 1.5 and wrong_station[3] > 5


def test_ramp_rates_span_midnight_but_not_gaps_or_meters(spark):
    loads = [
        (1, 22, 1.0),
        (1, 23, 3.0),
        (1, 24, 2.5),
        (1, 26, 9.0),
        (2, 22, 5.0),
        (2, 23, 1.0),
    ]
    ramps = ramp_rates(
        create_readings_df(spark, [(*row, None) for row in [*loads, (3, 27, 7.0)]])
    )
    assert collect_sorted(ramps) == [(0, 1, -0.5, 0.5, 0.0), (23, 2, -1.0, 3.0, 3.0)]


def test_battery_recharge_is_capped_at_capacity(spark):
    loads = [0.0] * 7 + [5.0, 0.0, 4.0, 0.0, 0.0, 0.0, 5.0]
    sizes = battery_sizes(
        create_readings_df(
            spark, [(1, 5 * h, load, None) for h, load in enumerate(loads)]
        )
    )
    assert collect_sorted(sizes) == [(1, 14, 2.0, 3.0, 3.0, 8.0)]


def test_replay_pairs_loads_with_readings_and_reports_unmatched(spark, tmp_path):
    rows = [(1, 0, 1.0, None), (1, 24, 3.0, None), (2, 0, 1.0, None), (3, 0, 1.0, None)]
    meters = create_df(spark, [(1, 7, None, None), (2, None, None, None)], "meters")
    replay = FleetReplay(spark, str(tmp_path))
    replay.run(
        create_readings_df(spark, rows),
        meters,
        create_df(spark, [(7, timestamp_at(5), 3.0)], "weather_obs"),
    )
    paired = (
        replay.loads.read()
        .where("reason IS NULL")
        .select("meter_id", "reading", "generated")
    )
    assert collect_sorted(paired) == [(1, 1.0, 2.15)]
    reasons = [(1, "no_weather", 1), (2, "no_station", 1), (3, "unregistered", 1)]
    assert collect_sorted(replay.unpaired.read()) == reasons
