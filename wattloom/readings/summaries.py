"""Consumption aggregates for the measured fleet by day, percentile and temperature."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import HOURS_PER_DAY
from wattloom.functions.numeric import array_literal, floor_at_zero
from wattloom.readings.feed import (
    METER_DAY_KEY,
    get_current_loads,
    has_plausible_temperature,
    is_usable,
)

# The peak-to-average ratio is only computed when the daily average exceeds this many kWh.
_MIN_DAY_AVERAGE = 1e-6

# The relative rank error of percentile_approx is bounded by 1 / accuracy.
_CURVE_PERCENTILE_ACCURACY = 5_000
_BAND_PERCENTILE_ACCURACY = 500

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_HLL_PRECISION = 15


def summarize_days(feed: DataFrame) -> DataFrame:
    """Compute total energy and average, base and peak load per meter-day from current readings.

    ``day_average`` divides the energy by 24 even if hours are missing; ``mean_load`` averages over
    the hours present. ``peak_hour`` is the earliest hour with the highest reading.
    """
    daily_stats = (
        get_current_loads(feed, cluster_by=METER_DAY_KEY)
        .groupBy(*METER_DAY_KEY)
        .agg(
            F.count("*").cast("int").alias("n_hours"),
            F.sum("reading").alias("total_kwh"),
            (F.sum("reading") / HOURS_PER_DAY).alias("day_average"),
            F.avg("reading").alias("mean_load"),
            F.min("reading").alias("min_load"),
            F.max("reading").alias("peak_load"),
            F.max_by("read_hour", F.struct("reading", -F.col("read_hour"))).alias(
                "peak_hour"
            ),
        )
    )
    average = F.col("day_average")
    peak_to_average = F.when(average > _MIN_DAY_AVERAGE, F.col("peak_load") / average)
    return daily_stats.withColumn("peak_to_average", peak_to_average)


def sweep_peak_ratios(
    feed: DataFrame, ratio_percents: Sequence[int] = (100, 125, 150, 200, 300)
) -> DataFrame:
    """Compute the fleet's daily energy and peaks for each peak ratio, using complete meter-days.

    Amplification adds a multiple of each load's excess over its daily mean. Loads and excesses are
    pre-aggregated by date and hour, so only the aggregates are exploded for each ratio.
    """
    day_window = Window.partitionBy(*METER_DAY_KEY)
    loads = get_current_loads(feed, cluster_by=METER_DAY_KEY).withColumns(
        {
            "n_hours": F.count("*").over(day_window),
            "mean": F.avg("reading").over(day_window),
            "peak": F.max("reading").over(day_window),
        }
    )
    hourly_totals = (
        loads.filter(F.col("n_hours") == HOURS_PER_DAY)
        .groupBy("read_date", "read_hour")
        .agg(
            F.count("*").alias("n_meters"),
            F.sum("reading").alias("load"),
            F.sum(floor_at_zero(F.col("reading") - F.col("mean"))).alias("load_excess"),
            F.sum("peak").alias("peaks"),
            F.sum(floor_at_zero(F.col("peak") - F.col("mean"))).alias("peaks_excess"),
        )
    )

    def amplify(total_col: str) -> Column:
        return F.col(total_col) + (F.col("ratio_percent") / 100 - 1) * F.col(
            f"{total_col}_excess"
        )

    # The meter count and summed peaks are constant within a date, so max() just picks that value.
    return (
        hourly_totals.withColumn(
            "ratio_percent", F.explode(F.lit(list(ratio_percents)))
        )
        .groupBy("read_date", "ratio_percent")
        .agg(
            F.max("n_meters").alias("n_meters"),
            F.sum(amplify("load")).alias("total_kwh"),
            F.max(amplify("load")).alias("system_peak"),
            F.max(amplify("peaks")).alias("sum_of_peaks"),
        )
    )


def compute_load_duration_curves(feed: DataFrame) -> DataFrame:
    """Compute the approximate 1st to 99th percentiles of each month's readings."""
    quantiles = array_literal(pct / 100 for pct in range(1, 100))
    return (
        feed.filter(is_usable())
        .groupBy(F.trunc("read_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("reading", quantiles, _CURVE_PERCENTILE_ACCURACY).alias(
                "loads"
            ),
        )
        .select("month_start", "n_rows", F.posexplode("loads").alias("place", "load"))
        .select("month_start", (F.col("place") + 1).alias("pct"), "n_rows", "load")
    )


def compute_temperature_bands(
    feed: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute approximate reading percentiles per meter and one-degree temperature band."""
    quantiles = array_literal(pct / 100 for pct in percentiles)
    bands = (
        feed.filter(is_usable() & has_plausible_temperature())
        .groupBy("meter_id", F.floor("temperature").cast("int").alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("reading", quantiles, _BAND_PERCENTILE_ACCURACY).alias(
                "loads"
            ),
        )
    )
    percentile_columns = {
        f"p{pct}": F.col("loads")[index] for index, pct in enumerate(percentiles)
    }
    return bands.withColumns(percentile_columns).drop("loads")


def count_reporting_meters(feed: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct meter counts for each date and its trailing ``window_days`` window.

    One HyperLogLog sketch is built per date; rolling counts come from unions of these sketches.
    """
    daily_sketches = (
        feed.filter(is_usable())
        .groupBy("read_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("meter_id", _HLL_PRECISION).alias("seen"),
        )
    )

    def estimate_distinct(sketches: Column) -> Column:
        # Union the sketch with itself so the estimate does not depend on insertion order.
        merged = F.hll_union_agg(sketches)
        return F.hll_sketch_estimate(F.hll_union(merged, merged))

    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("read_date", "days_later").alias("read_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("n_rows"))).alias("n_rows"),
            estimate_distinct(F.when(is_same_day, F.col("seen"))).alias("day_meters"),
            estimate_distinct(F.col("seen")).alias("week_meters"),
        )
        .filter(F.isnotnull("n_rows"))
    )
