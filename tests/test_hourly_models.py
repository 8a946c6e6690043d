"""Tests for hourly model fitting on groups with known solutions."""

from fractions import Fraction

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_equal

from tests.odd_fleet import date_at
from tests.support import INF, NAN, data_dir, create_df, hinge_matrix, to_pandas
from wattloom.models.hourly import (
    COEFFICIENTS,
    build_current_history,
    fit_models,
    build_history,
)
from wattloom.models.profiles import assemble_profiles
from wattloom.sources.datasets import read_table
from wattloom.sources.layouts import parse_readings, filter_well_formed

SCHEMA = (
    "meter_id BIGINT, read_date DATE, read_hour INT, reading DOUBLE, temperature DOUBLE"
)


def generate_temperatures(n_days: int) -> np.ndarray:
    return np.resize([25.0, 10.0, -3.0], n_days) + np.random.default_rng(0).uniform(
        -4, 4, n_days
    )


def loads(n_days: int) -> np.ndarray:
    return np.random.default_rng(1).uniform(0.1, 2, n_days)


def fit_group_models(spark, groups):
    rows = [
        (meter_id, date_at(day_offset), 7, *observation)
        for meter_id, group in enumerate(groups)
        for day_offset, observation in enumerate(zip(*group, strict=True))
    ]
    return fit_models(build_history(create_df(spark, rows[::-1], SCHEMA))).orderBy(
        "meter_id"
    )


def coefficients(model) -> list[float]:
    return [model[name] for name in COEFFICIENTS]


def test_noise_free_coefficients_are_recovered(either_session):
    true_coefficients = np.array([0.3, 0.4, -0.2, 0.1, 0.05, 0.02, 0.07])
    temperatures = generate_temperatures(350)
    readings = [0.5, 0.9, 0.7]
    for hinge_row in hinge_matrix(temperatures[3:]):
        readings.append(true_coefficients @ [1, *readings[:-4:-1], *hinge_row])
    activity = readings - hinge_matrix(temperatures) @ true_coefficients[4:]

    (model,) = fit_group_models(either_session, [(readings, temperatures)]).collect()
    assert_allclose(coefficients(model), true_coefficients, rtol=1e-10)
    assert_allclose(
        [model.mean_activity, model.std_activity], [activity.mean(), activity.std()]
    )
    assert (model.n_rows, model.fit_status, model.sse) == (
        350,
        "ok",
        pytest.approx(0, abs=1e-12),
    )


def test_large_reading_offset_preserves_slope_precision(spark):
    baseline, shifted = fit_group_models(
        spark, [(loads(60) + offset, generate_temperatures(60)) for offset in (0, 1e6)]
    ).collect()
    assert_allclose(
        coefficients(shifted)[1:], coefficients(baseline)[1:], rtol=0, atol=1e-9
    )
    assert shifted.std_activity == pytest.approx(baseline.std_activity, abs=1e-9)


def exact_activity(readings, temperatures) -> np.ndarray:
    """Compute activity loads from a least-squares fit in exact rational arithmetic."""
    exact_loads, hinge_features = map(
        np.vectorize(Fraction), (readings, hinge_matrix(temperatures))
    )
    lags = [exact_loads[3 - lag : -lag] for lag in (1, 2, 3)]
    augmented_design = np.column_stack(
        [exact_loads[3:] ** 0, *lags, hinge_features[3:], exact_loads[3:]]
    )
    normal_equations = (augmented_design.T @ augmented_design)[:-1]
    for pivot in range(7):
        pivot_row = normal_equations[pivot] / normal_equations[pivot, pivot]
        normal_equations -= np.outer(normal_equations[:, pivot], pivot_row)
        normal_equations[pivot] = pivot_row
    return (exact_loads - hinge_features @ normal_equations[4:, -1]).astype(float)


@pytest.mark.parametrize("n_days", [12, 60, 900])
def test_fit_is_accurate_with_nearly_collinear_regressors(spark, n_days):
    temperatures = generate_temperatures(n_days)
    # Make the lag-1 reading nearly collinear with the heating feature.
    readings = np.append(hinge_matrix(temperatures)[1:, 1], 1.0) + loads(n_days) / 1000
    (model,) = fit_group_models(spark, [(readings, temperatures)]).collect()
    expected = exact_activity(readings, temperatures)
    assert model.fit_status == "ok"
    assert_allclose(
        [model.mean_activity, model.std_activity],
        [expected.mean(), expected.std()],
        3e-11,
    )


@pytest.mark.parametrize("table", ["reading_lines", "meter_readings"])
def test_highest_variance_fits_match_rational_arithmetic(spark, table):
    source_df = read_table(spark, data_dir("sf0.1"), table)
    is_feed = table == "meter_readings"
    history = (
        build_current_history(source_df)
        if is_feed
        else build_history(filter_well_formed(parse_readings(source_df)))
    )
    models_df = fit_models(history).where("fit_status = 'ok'")
    high_variance_models = models_df.orderBy(models_df.std_activity.desc()).take(25)
    history = to_pandas(
        history.where(
            history.meter_id.isin([model.meter_id for model in high_variance_models])
        )
    )
    groups = history.sort_values("row_no").groupby(["meter_id", "read_hour"])
    for model in high_variance_models:
        group = groups.get_group((model.meter_id, model.read_hour))
        expected = exact_activity(group.reading, group.temperature)
        actual = [model.mean_activity, model.std_activity]
        assert_allclose(actual, [expected.mean(), expected.std()], rtol=0, atol=1e-10)


def test_unfittable_groups_fall_back_to_raw_reading_statistics(spark):
    cases = [
        ("too_few", loads(1), generate_temperatures(1)),
        ("too_few", loads(3), generate_temperatures(3)),
        ("too_few", loads(9), generate_temperatures(9)),
        ("singular", np.full(40, 0.1), generate_temperatures(40)),
        ("singular", [9.0, 8.0, *[0.1] * 37, 5.0], generate_temperatures(40)),
        ("singular", loads(40), generate_temperatures(40).clip(max=20)),
        ("singular", loads(40), generate_temperatures(40).clip(min=5)),
        ("singular", loads(40), [30.0, *generate_temperatures(39).clip(max=20)]),
        ("singular", loads(40), [None] * 40),
    ]
    models = fit_group_models(spark, [case[1:] for case in cases]).collect()
    for (status, readings, _), model in zip(cases, models, strict=True):
        assert (model.fit_status, coefficients(model)) == (status, [0.0] * 7)
        assert model.mean_activity == pytest.approx(np.mean(readings))
        assert model.std_activity == pytest.approx(np.std(readings))


def test_fit_succeeds_with_ten_rows(spark):
    assert (
        fit_group_models(spark, [(loads(10), generate_temperatures(10))])
        .first()
        .fit_status
        == "ok"
    )


def test_non_finite_reading_propagates_nan_to_its_group(spark):
    groups = [
        ([non_finite, *loads(n - 1)], generate_temperatures(n))
        for non_finite, n in [(NAN, 20), (INF, 20), (NAN, 5)]
    ]
    models = fit_group_models(spark, groups).collect()
    assert [model.fit_status for model in models] == [
        "nan_input",
        "nan_input",
        "too_few",
    ]
    assert_equal(
        [coefficients(model) for model in models], [[NAN] * 7, [NAN] * 7, [0.0] * 7]
    )
    assert np.isnan(
        [[model.mean_activity, model.std_activity] for model in models]
    ).all()


def test_missing_hours_are_zero_filled(spark):
    profile = assemble_profiles(
        fit_group_models(spark, [([1.0, 4.0], [18.0, 18.0])])
    ).first()
    for name, value in {
        "hourly_rows": 2,
        "hourly_mean": 2.5,
        "hourly_std": 1.5,
    }.items():
        assert_allclose(profile[name], [0] * 7 + [value] + [0] * 16)
