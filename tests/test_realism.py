"""Tests for realism metrics and calibrated synthetic series generation."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tests.odd_fleet import NEWCOMER, SHARED_ID, STUCK
from tests.support import (
    NAN,
    area_under_roc,
    assert_same_rows,
    data_dir,
    run_sql,
    to_pandas,
    collect_sorted,
    read_valid_readings,
)
from wattloom.queries import realism as queries
from wattloom.queries.catalog import get_reference_sql
from wattloom.queries.generation import NEW_YEAR, generate_calibrated_series
from wattloom.readings.feed import get_current_loads
from wattloom.settings import GROUPED_ROWS_PER_TASK
from wattloom.sources.datasets import read_table
from wattloom.sources.layouts import (
    parse_series,
    series_as_readings,
    filter_well_formed,
)
from wattloom.sources.scratch import materialize
from wattloom.synthesis import calibrated, realism
from wattloom.synthesis.delivered import get_latest_known_loads
from wattloom.synthesis.traits import extract_home_features


def load_measured_and_synthetic(spark, input_dir):
    series = get_latest_known_loads(
        filter_well_formed(parse_series(read_table(spark, input_dir, "series_lines")))
    )
    return get_current_loads(
        read_table(spark, input_dir, "meter_readings")
    ), series_as_readings(series)


def pivot_hourly_means(loads, *keys: str) -> pd.DataFrame:
    """Pivot to one row of 24 hourly mean loads per key, dropping keys with missing hours."""
    return to_pandas(loads).pivot_table("reading", list(keys), "read_hour").dropna()


def peakiness(days: pd.DataFrame, ratio: float = 1.0) -> float:
    loads = days[(days.min(axis=1) >= 0) & (days.max(axis=1) > 0)].to_numpy()
    loads = loads + (ratio - 1) * (loads - loads.mean(axis=1, keepdims=True)).clip(
        min=0
    )
    return np.mean(loads.max(axis=1) / loads.mean(axis=1))


def test_calibrated_peak_ratio_reproduces_fleet_peakiness(spark, odd_dir):
    datasets = load_measured_and_synthetic(spark, odd_dir)
    measured, synthetic = (
        pivot_hourly_means(df, "meter_id", "read_date") for df in datasets
    )
    *non_flat, flat = (
        queries.calibrate_peak_ratio(spark, odd_dir).orderBy("series_id").collect()
    )
    assert [row.series_id for row in non_flat] == [1, 2, 3]
    for row in non_flat:
        days = synthetic.loc[row.series_id]
        assert row[1:4] == pytest.approx(
            (len(days), peakiness(measured), peakiness(days))
        )
        assert peakiness(days, row.peak_ratio) == pytest.approx(row.target, abs=1e-12)
    assert (flat.peakiness, flat.peak_ratio) == (1, 8)

    clamped_df = realism.calibrate_peak_ratios(*datasets, lowest=5.0).where(
        "series_id = 1"
    )
    assert clamped_df.first().peak_ratio == 5


def test_nearest_profiles_match_brute_force_search(spark, odd_dir):
    curves = pivot_hourly_means(
        load_measured_and_synthetic(spark, odd_dir)[1], "meter_id"
    )
    profiles = run_sql("FROM stored_profiles WHERE meter_id < 116", odd_dir).to_pylist()
    expected = []
    for series_id, curve in curves.iterrows():
        ranked = sorted(
            (np.linalg.norm(curve - p["hourly_mean"]), p["meter_id"]) for p in profiles
        )
        expected += [
            (series_id, rank, meter, distance)
            for rank, (distance, meter) in enumerate(ranked[:3], 1)
        ]
    assert_allclose(
        collect_sorted(queries.nearest_stored_profiles(spark, odd_dir)),
        expected,
        rtol=1e-12,
    )


def test_detector_scores_every_complete_day(spark, odd_dir):
    scored = to_pandas(queries.detect_synthetic_days(spark, odd_dir))
    datasets = zip(
        ("measured", "synthetic"), load_measured_and_synthetic(spark, odd_dir)
    )
    assert sorted(zip(scored.origin, scored.home_id, scored.load_date)) == [
        (origin, *key)
        for origin, df in datasets
        for key in pivot_hourly_means(df, "meter_id", "read_date").index
    ]
    assert scored.score.between(0, 1).all()
    assert (scored.fold == scored.home_id % 5).all()


def test_detector_distinguishes_delivered_from_measured_days(spark):
    scored = to_pandas(queries.detect_synthetic_days(spark, data_dir("sf0.01")))
    assert area_under_roc(scored.score, scored.origin == "synthetic") >= 0.75


@pytest.fixture(scope="module")
def fleets(spark):
    """Return a held-out half of the measured homes and a synthetic fleet trained on the rest.

    The synthetic fleet uses the weather of the most common station among the measured homes.
    """
    input_dir = data_dir("sf0.1")
    feed = read_table(spark, input_dir, "meter_readings")
    station = run_sql("SELECT mode(station_id) FROM meters", input_dir)[0][0].as_py()
    hourly_weather = (
        run_sql(get_reference_sql()["build_station_traces"], input_dir)
        .sort_by("step")
        .to_pandas()
    )
    temperatures = hourly_weather.temperature[
        hourly_weather.station_id == station
    ].tolist()
    trace = spark.createDataFrame([(temperatures,)], "trace ARRAY<DOUBLE>")
    homes = materialize(extract_home_features(feed.where("meter_id % 2 = 0")))
    archetypes = calibrated.learn_archetypes(homes)
    series = calibrated.draw_calibrated_series(
        archetypes, trace, NEW_YEAR, len(temperatures) // 24, 1
    )
    held_out = get_current_loads(feed.where("meter_id % 2 = 1"))
    return materialize(held_out), materialize(series_as_readings(series))


def test_calibrated_load_distribution_matches_held_out_homes(fleets):
    rows = realism.compute_distribution_distances(*fleets).collect()
    distances = {row.read_hour: row.ks_distance for row in rows}
    assert distances[realism.ALL_HOURS] < 0.1
    assert max(distances.values()) < 0.15


def test_calibrated_autocorrelation_matches_held_out_homes(fleets):
    measured, synthetic = (
        to_pandas(realism.autocorrelations(df, (24, 72, 168)))
        .groupby("lag_hours")
        .correlation
        for df in fleets
    )
    assert_allclose(synthetic.mean(), measured.mean(), atol=0.1)


def test_calibrated_days_are_harder_to_detect_than_delivered_days(fleets):
    scored = to_pandas(realism.score_days(*fleets))
    assert area_under_roc(scored.score, scored.origin == "synthetic") < 0.7


def test_calibrated_fleet_matches_measured_mean_std_and_extremes(spark, tmp_path):
    input_dir = data_dir("sf0.1")
    series = to_pandas(
        generate_calibrated_series(spark, input_dir, f"{tmp_path}/aside")
    )
    measured = to_pandas(
        get_current_loads(read_table(spark, input_dir, "meter_readings"))
    )
    synthetic_loads = series.load
    measured_loads = measured.reading
    assert synthetic_loads.mean() == pytest.approx(measured_loads.mean(), rel=0.2)
    assert synthetic_loads.std() == pytest.approx(measured_loads.std(), rel=0.25)
    assert synthetic_loads.quantile(0.999) == pytest.approx(
        measured_loads.quantile(0.999), rel=0.3
    )
    assert measured_loads.max() / 3 < synthetic_loads.max() < 1.5 * measured_loads.max()
    assert (synthetic_loads < 0).mean() == pytest.approx(
        (measured_loads < 0).mean(), rel=0.4
    )
    n_excluded = spark.read.parquet(f"{tmp_path}/aside").count()
    assert series.series_id.nunique() == 2 * (measured.meter_id.nunique() - n_excluded)


def test_home_features_allow_missing_temperatures_and_report_exclusion_reasons(
    spark, odd_dir
):
    feed = read_table(spark, odd_dir, "meter_readings").withColumn(
        "temperature", F.lit(NAN)
    )
    duplicates = feed.where(f"meter_id = {SHARED_ID}")
    homes = extract_home_features(
        feed.union(duplicates).union(duplicates).union(duplicates)
    )
    reasons = dict(homes.select("meter_id", "reason").collect())
    assert reasons.keys() == set(read_valid_readings(odd_dir).meter_id)
    actual = [reasons[meter] for meter in (1, SHARED_ID, STUCK, NEWCOMER)]
    assert actual == [None, "shared_id", "stuck", "too_few_days"]


def test_home_feature_partitions_are_sized_by_reading_count(spark):
    session = spark.newSession()
    session.conf.set(GROUPED_ROWS_PER_TASK.key, 100 * 48)
    feed = session.range(2000 * 48).selectExpr(
        "id DIV 48 AS meter_id",
        "date_add(DATE '2024-01-01', int(id % 48 DIV 24)) AS read_date",
        "int(id % 24) AS read_hour",
        "1D + id % 7 AS reading",
        "double(id % 30) AS temperature",
        "TIMESTAMP_NTZ '2024-01-03 00:00:00' AS received_at",
    )
    homes = collect_sorted(
        extract_home_features(feed).select(
            "meter_id", "shape", F.spark_partition_id().alias("n")
        )
    )
    assert (
        len(homes) == 2000
        and np.bincount([partition_id for *_, partition_id in homes]).max() < 1.5 * 100
    )
    session.conf.unset(GROUPED_ROWS_PER_TASK.key)
    assert collect_sorted(extract_home_features(feed).select("meter_id", "shape")) == [
        home[:2] for home in homes
    ]


def test_calibrated_homes_do_not_copy_measured_homes(spark, strained, odd_dir):
    series = generate_calibrated_series(spark, odd_dir)
    assert_same_rows(
        series.toArrow(), generate_calibrated_series(strained, odd_dir).toArrow()
    )
    synthetic = pivot_hourly_means(series_as_readings(series), "meter_id").to_numpy()
    measured = pivot_hourly_means(
        load_measured_and_synthetic(spark, odd_dir)[0], "meter_id"
    ).to_numpy()
    assert synthetic.min() >= 0
    assert np.linalg.norm(synthetic[:, None] - measured, axis=2).min() > 0.1


def test_calibration_rejects_fleet_too_small_to_anonymize(spark, odd_dir):
    feed = read_table(spark, odd_dir, "meter_readings").where(
        f"meter_id IN (1, 2, {STUCK})"
    )
    with pytest.raises(ValueError, match="needs 3 homes"):
        calibrated.learn_archetypes(materialize(extract_home_features(feed)))
