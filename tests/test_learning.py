"""Tests for models trained on readings, using brute-force references or holdout data."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests.odd_fleet import NEWCOMER, date_at, odd_tables
from tests.support import (
    assert_same_rows,
    data_dir,
    run_sql,
    to_pandas,
    write_tables,
)
from wattloom.queries.catalog import get_reference_sql
from wattloom.queries.models import HOLDOUT_START, forecast_day_ahead
from wattloom.readings.feed import METER_HOUR_KEY, SLOT_KEY


def reference_three_line_fit(t: np.ndarray, readings: np.ndarray) -> tuple | None:
    fits = []
    for break_low, gap in product(range(10, 16), range(4, 13)):
        break_high = break_low + gap
        if (
            np.bincount(
                np.digitize(np.unique(t), [break_low, break_high]), minlength=3
            ).min()
            >= 2
        ):
            design = np.column_stack(
                [
                    t.clip(max=break_low),
                    t.clip(break_low, break_high),
                    t.clip(min=break_high),
                    t**0,
                ]
            )
            coefficients = np.linalg.lstsq(design, readings)[0]
            fitted = design @ coefficients
            rmse = np.sqrt(np.mean((readings - fitted) ** 2))
            fits.append(
                (break_low, break_high, *coefficients[:3], fitted[t.argmin()], rmse)
            )
    return min(fits, key=lambda fit: fit[-1]) if fits and np.ptp(readings) else None


def best_kmeans_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia from 20 randomly initialized k-means runs."""
    inertias = []
    for seed in range(20):
        centroids = np.random.default_rng(seed).choice(points, k, replace=False)
        for _ in range(100):
            squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(squared_distances.min(axis=1).sum())
    return min(inertias)


def validate_and_get_centroids(
    points: np.ndarray, labels: pd.Series, k: int
) -> np.ndarray:
    """Assert that the clustering converged with low inertia, then return each point's centroid."""
    assert set(labels) == set(range(k))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(k)])
    nearest_labels = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.99
    assert np.square(points - centroids[labels]).sum() <= 1.1 * best_kmeans_inertia(
        points, k
    )
    return centroids[labels]


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir(request.param)


def test_fleet_model_outperforms_persistence_baseline(spark):
    folder = data_dir("sf0.01")
    readings_pdf = (
        run_sql(get_reference_sql()["stream_latest_readings"], folder)
        .sort_by("read_date")
        .to_pandas()
    )
    readings_pdf["previous"] = readings_pdf.groupby(list(METER_HOUR_KEY)).reading.shift(
        fill_value=0
    )
    forecasts_pdf = to_pandas(forecast_day_ahead(spark, folder))
    joined_pdf = forecasts_pdf.merge(readings_pdf, on=[*SLOT_KEY, "reading"])
    assert (
        len(joined_pdf)
        == len(forecasts_pdf)
        == (readings_pdf.read_date >= HOLDOUT_START).sum()
    )
    mae = (
        joined_pdf[["forecast", "previous"]]
        .sub(joined_pdf.reading, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast < 0.9 * mae.previous


def test_forecast_has_no_leakage_from_current_or_future_readings(
    spark, odd_dir, tmp_path
):
    cutoff_date = date_at(41)
    perturbed_rows = [
        (
            meter_id,
            date,
            hour,
            reading + 5 if reading and date and date >= cutoff_date else reading,
            *rest,
        )
        for meter_id, date, hour, reading, *rest in odd_tables()["meter_readings"]
    ]
    before, after = (
        forecast_day_ahead(spark, folder)
        .where(f"read_date <= '{cutoff_date}'")
        .drop("reading")
        .toArrow()
        for folder in (
            odd_dir,
            write_tables(tmp_path, {"meter_readings": perturbed_rows}),
        )
    )
    assert_same_rows(before, after)
    assert NEWCOMER in before["meter_id"].to_pylist()
    assert np.isfinite(before["forecast"]).all()
