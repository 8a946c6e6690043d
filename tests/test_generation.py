"""Tests that generated series match their model equations and sampling distributions."""

import datetime
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from tests.support import (
    assert_mean_near,
    assert_same_rows,
    data_dir,
    to_pandas,
    collect_sorted,
)
from wattloom.queries import generation
from wattloom.sources.layouts import parse_series

TRACE = np.linspace(-5, 28, 37)
MEANS = {10: np.linspace(1, 3, 24), 20: np.full(24, 2.0), 30: np.zeros(24)}
PROFILE_STDDEV = 0.25


def test_sampling_is_uniform_over_valid_profiles_and_fills_complete_blocks(
    spark, odd_dir
):
    sampled_pdf = to_pandas(generation.pick_series_profiles(spark, odd_dir))
    assert sorted(sampled_pdf.series_id) == list(range(800))
    assert set(sampled_pdf.meter_id) == set(range(100, 116))
    assert (
        (sampled_pdf.meter_id.value_counts() - 50) ** 2 / 50
    ).sum() < 15 + 5 * math.sqrt(30)


def test_adds_temperature_noise_to_each_planned_series(spark, odd_dir):
    pdf = to_pandas(generation.generate_noisy_temperatures(spark, odd_dir))
    # 31 plans run for three days, two for two days, 111 for one, and one has a trace with NaN.
    assert pdf.groupby("series_id").size().value_counts().to_dict() == {
        72: 31,
        48: 3,
        24: 111,
    }
    assert pdf.temperature.isna().equals(pdf.trace_temperature.isna())
    assert pdf.temperature.isna().sum() == 16
    assert_mean_near((pdf.temperature - pdf.trace_temperature).dropna() ** 2, 4)


def test_samples_activity_with_fixed_and_per_profile_noise(spark, odd_dir):
    pdf = to_pandas(generation.generate_noisy_activity_loads(spark, odd_dir))
    assert pdf.groupby("meter_id").ts.nunique().to_dict() == dict.fromkeys(
        [*range(100, 113), 114], 14 * 24
    )
    assert (pdf.own_noise_load[pdf.profile_std == 0] == 0).all()
    high_load = pdf[pdf.profile_mean > 0.6]
    fixed_noise, profile_noise = (
        high_load[name] - high_load.profile_mean
        for name in ("fixed_noise_load", "own_noise_load")
    )
    assert_mean_near(fixed_noise**2, 0.1**2)
    assert_mean_near(profile_noise**2, 0.05**2)
    assert_mean_near(fixed_noise * profile_noise, 0)


def test_written_series_match_components_to_six_decimals(spark, odd_dir):
    written_df = generation.generate_series(spark, odd_dir)
    components_df = generation.generate_series_components(spark, odd_dir)
    assert_same_rows(
        written_df.toArrow(), components_df.select(written_df.columns).toArrow(), 5e-7
    )
    assert collect_sorted(
        written_df.selectExpr("count(*)", "max(series_id)", "min(ts)")
    ) == [(3 * 12 * 168, 3 * 12 - 1, datetime.datetime(2025, 1, 1))]


def test_synthesized_loads_follow_their_source_profile(spark, odd_dir):
    pdf = to_pandas(generation.synthesize_from_readings(spark, odd_dir))
    assert len(pdf) == 10 * pdf.meter_id.nunique() * 14 * 24
    assert pdf.load.min() >= 0
    daily_minima = pdf[
        pdf.load <= pdf.groupby([pdf.series_id, pdf.ts.dt.date]).load.transform("min")
    ]
    assert (daily_minima.load - daily_minima.profile_mean).between(-0.55, 0.75).all()
    assert pdf.load.corr(pdf.profile_mean) > 0.8
