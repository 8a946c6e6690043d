"""Tests that approximate aggregations stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.support import data_dir, to_pandas, collect_sorted, read_valid_readings
from wattloom.queries import readings
from wattloom.readings.summaries import count_reporting_meters


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir(request.param)


def assert_percentiles(
    actual: np.ndarray,
    probabilities: np.ndarray,
    values: pd.Series,
    relative_error: float,
):
    sorted_values = np.sort(values)
    rank_tolerance = relative_error * len(values) + 1
    assert np.isin(actual, sorted_values).all()
    assert (np.diff(actual) >= 0).all()
    assert (
        np.searchsorted(sorted_values, actual, "left")
        <= probabilities * len(values) + rank_tolerance
    ).all()
    assert (
        np.searchsorted(sorted_values, actual, "right")
        >= probabilities * len(values) - rank_tolerance
    ).all()


def test_load_duration_curves(spark, folder):
    curves = to_pandas(readings.approx_load_duration_curve(spark, folder)).sort_values(
        "pct"
    )
    readings_pdf = read_valid_readings(folder)
    readings_by_month = readings_pdf.groupby(
        [date.replace(day=1) for date in readings_pdf.read_date]
    ).reading
    assert len(curves) == 99 * len(readings_by_month)
    for month, values in readings_by_month:
        curve = curves[curves.month_start == month]
        assert list(zip(curve.pct, curve.n_rows)) == [
            (pct, len(values)) for pct in range(1, 100)
        ]
        assert_percentiles(
            curve.load.to_numpy(), curve.pct.to_numpy() / 100, values, 0.001
        )


def test_temperature_bands(spark, folder):
    bands = {
        row[:2]: row[2:]
        for row in readings.approx_temperature_bands(spark, folder).collect()
    }
    readings_pdf = read_valid_readings(folder).query("-100 <= temperature <= 100")
    groups = readings_pdf.groupby(["meter_id", readings_pdf.temperature // 1]).reading
    assert len(bands) == len(groups)
    for key, values in groups:
        n_rows, *percentiles = bands[key]
        assert n_rows == len(values)
        assert_percentiles(
            np.array(percentiles), np.array([0.1, 0.5, 0.9]), values, 0.01
        )


def test_reporting_meters(spark, folder):
    daily_counts = readings.approx_reporting_meters(spark, folder).collect()
    meters_by_date = read_valid_readings(folder).groupby("read_date").meter_id.agg(list)
    assert sorted(row.read_date for row in daily_counts) == list(meters_by_date.index)
    for date, n_rows, day_meters, week_meters in daily_counts:
        week_meter_ids = set().union(
            *(ids for day, ids in meters_by_date.items() if 0 <= (date - day).days < 7)
        )
        assert n_rows == len(meters_by_date[date])
        assert day_meters == pytest.approx(len(set(meters_by_date[date])), rel=0.03)
        assert week_meters == pytest.approx(len(week_meter_ids), rel=0.03)


def test_large_distinct_count_estimates_ignore_duplicates_and_row_order(spark):
    readings_df = spark.range(400_000).selectExpr(
        "id AS meter_id",
        "date_add(DATE '2024-03-01', int(id % 2)) AS read_date",
        "0 AS read_hour",
        "1D AS reading",
    )
    baseline, with_duplicates = (
        collect_sorted(count_reporting_meters(df).drop("n_rows"))
        for df in (
            readings_df.coalesce(1),
            readings_df.union(readings_df).repartition(3),
        )
    )
    assert baseline == with_duplicates
    assert baseline[1][1:] == pytest.approx((200_000, 400_000), rel=0.03)
