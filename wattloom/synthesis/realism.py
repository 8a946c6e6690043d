"""Metrics for how closely synthetic series resemble measured ones.

Both inputs are readings with one row per slot; a series is treated as a meter. The date range thus
bounds the size of every per-home window and collected list, regardless of duplicate deliveries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import HOURS_PER_DAY, epoch_hour
from wattloom.functions.numeric import array_mean, clip, floor_at_zero
from wattloom.models.profiles import has_usable_means
from wattloom.operators.discriminant import assign_fold, score_out_of_fold
from wattloom.operators.distributions import compute_ks_distances
from wattloom.operators.neighbours import find_nearest_neighbours
from wattloom.readings.feed import METER_KEY, METER_DAY_KEY, METER_HOUR_KEY

ALL_HOURS = -1

# Enough iterations to narrow the peak ratio interval to the limit of double precision.
_BISECTION_ITERATIONS = 56


def summarize_by_origin(
    summarize: Callable[[DataFrame], DataFrame],
    measured: DataFrame,
    synthetic: DataFrame,
) -> DataFrame:
    """Apply ``summarize`` to both inputs and union the results, tagged with ``origin``.

    ``meter_id`` is renamed to ``home_id``.
    """

    def summarize_and_tag(origin: str, loads: DataFrame) -> DataFrame:
        return summarize(loads).select(F.lit(origin).alias("origin"), "*")

    combined = summarize_and_tag("measured", measured).unionByName(
        summarize_and_tag("synthetic", synthetic)
    )
    return combined.withColumnRenamed("meter_id", "home_id")


def load_curve(loads: DataFrame) -> DataFrame:
    """Compute the load mean and stddev, and the stddev of per-home means, by hour of day."""
    date_window = Window.partitionBy(*METER_HOUR_KEY).orderBy("read_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mean_on_first_row = F.when(
        F.row_number().over(date_window) == 1, F.avg("reading").over(full_window)
    )
    return (
        loads.withColumn("home_mean", mean_on_first_row)
        .groupBy("read_hour")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("home_mean").alias("n_homes"),
            F.avg("reading").alias("mean_load"),
            F.stddev_pop("reading").alias("std_load"),
            F.stddev_pop("home_mean").alias("between_std"),
        )
    )


def histograms(loads: DataFrame, bin_kwh: float = 0.25, top_bin: int = 40) -> DataFrame:
    """Bin each home's loads; bin -1 holds negative loads and ``top_bin`` is the overflow bin."""
    bin_no = F.floor(clip(F.col("reading") / bin_kwh, -1.0, float(top_bin))).cast("int")
    bins = loads.groupBy("meter_id", bin_no.alias("bin_no")).agg(
        F.count("*").alias("n_rows")
    )
    total = F.sum("n_rows").over(Window.partitionBy("meter_id"))
    return bins.withColumn("row_share", F.col("n_rows") / total)


def autocorrelations(
    loads: DataFrame, lag_hours: Sequence[int] = (1, 24, 48, 72, 168)
) -> DataFrame:
    """Compute each home's load autocorrelation at ``lag_hours``, in clock hours rather than rows.

    The result is null with fewer than three pairs, or if either side has zero variance.
    """
    time_window = Window.partitionBy("meter_id").orderBy("hour_no")
    lag_columns = {
        f"before{lag}": F.max("reading").over(time_window.rangeBetween(-lag, -lag))
        for lag in lag_hours
    }

    def correlate_at_lag(lag: int) -> Column:
        pair = f"(reading, before{lag})"
        pearson = (
            f"try_divide(regr_sxy{pair}, sqrt(regr_sxx{pair}) * sqrt(regr_syy{pair}))"
        )
        return F.struct(
            F.lit(lag).alias("lag_hours"),
            F.expr(f"regr_count{pair} AS n_pairs"),
            F.expr(f"if(regr_count{pair} >= 3, {pearson}, NULL) AS correlation"),
        )

    return (
        loads.withColumn("hour_no", epoch_hour("read_date", "read_hour"))
        .withColumns(lag_columns)
        .groupBy("meter_id")
        .agg(F.array(*map(correlate_at_lag, lag_hours)).alias("lags"))
        .select("meter_id", F.inline("lags"))
    )


def ramp_rates(loads: DataFrame) -> DataFrame:
    """Summarize hour-over-hour load changes by hour of day, excluding changes across gaps."""
    time_window = Window.partitionBy("meter_id").orderBy("read_date", "read_hour")
    hour = epoch_hour("read_date", "read_hour")
    is_consecutive = F.lag(hour).over(time_window) == hour - 1
    change = F.col("reading") - F.lag("reading").over(time_window)
    return (
        loads.withColumn("ramp", F.when(is_consecutive, change))
        .filter(F.isnotnull("ramp"))
        .groupBy("read_hour")
        .agg(
            F.count("*").alias("n_ramps"),
            F.avg("ramp").alias("mean_ramp"),
            F.avg(F.abs("ramp")).alias("mean_size"),
            F.stddev_pop("ramp").alias("std_ramp"),
        )
    )


def battery_sizes(loads: DataFrame, limit_ratio: float = 2.0) -> DataFrame:
    """Size a lossless battery that caps each home's grid draw at ``limit_ratio`` times its mean.

    The battery starts full, supplies all load above ``grid_limit`` and recharges below it. Its
    deficit equals the cumulative excess minus its running minimum, so window functions can
    compute it without an hour-by-hour recurrence.
    """
    time_window = Window.partitionBy("meter_id").orderBy("read_date", "read_hour")
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        loads.withColumn(
            "grid_limit",
            floor_at_zero(limit_ratio * F.avg("reading").over(full_window)),
        )
        .withColumn("excess", F.col("reading") - F.col("grid_limit"))
        .withColumn("drawn", F.sum("excess").over(running_window))
        .withColumn(
            "deficit",
            F.col("drawn") - F.least(F.min("drawn").over(running_window), F.lit(0.0)),
        )
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.max("grid_limit").alias("grid_limit"),
            F.max("deficit").alias("capacity_kwh"),
            F.max(floor_at_zero("excess")).alias("power_kw"),
            F.sum(floor_at_zero("excess")).alias("shifted_kwh"),
        )
    )


def compute_distribution_distances(
    measured: DataFrame, synthetic: DataFrame
) -> DataFrame:
    """Compute the inputs' Kolmogorov-Smirnov distance by hour of day and for ``ALL_HOURS``."""
    count_columns = ("n_measured", "n_synthetic")
    hourly_counts = (
        summarize_by_origin(
            lambda loads: loads.select("read_hour", "reading"), measured, synthetic
        )
        .groupBy("read_hour", "reading")
        .agg(
            F.count_if(F.col("origin") == "measured").alias("n_measured"),
            F.count_if(F.col("origin") == "synthetic").alias("n_synthetic"),
        )
    )
    counts = (
        hourly_counts.withColumn(
            "read_hour", F.explode(F.array("read_hour", F.lit(ALL_HOURS)))
        )
        .groupBy("read_hour", "reading")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    return compute_ks_distances(counts, "read_hour", "reading", *count_columns)


def _collect_hourly_loads(loads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect an hour-ordered ``loads`` array for each key that has all 24 hours."""
    sorted_rows = F.sort_array(F.collect_list(F.struct("read_hour", "reading")))
    load_arrays = loads.groupBy(*keys).agg(
        F.count("*").alias("n"), sorted_rows["reading"].alias("loads")
    )
    return load_arrays.filter(F.col("n") == HOURS_PER_DAY).drop("n")


def _compute_daily_peaks(loads: DataFrame) -> DataFrame:
    """Compute each day's ``peak`` and mean ``excess``, normalized by the daily mean.

    Only complete days with no negative readings and a non-zero mean are included.
    """
    mean = F.col("mean")
    excess = floor_at_zero(F.col("reading") - mean)
    return (
        loads.withColumn(
            "mean", F.avg("reading").over(Window.partitionBy(*METER_DAY_KEY))
        )
        .groupBy(*METER_DAY_KEY)
        .agg(
            ((F.count("*") == HOURS_PER_DAY) & (F.min("reading") >= 0)).alias("counts"),
            F.try_divide(F.max("reading"), F.max(mean)).alias("peak"),
            F.try_divide(F.avg(excess), F.max(mean)).alias("excess"),
        )
        .filter(F.col("counts") & F.isnotnull("peak"))
    )


def calibrate_peak_ratios(
    measured: DataFrame,
    synthetic: DataFrame,
    lowest: float = 0.25,
    highest: float = 8.0,
) -> DataFrame:
    """Find the smallest ``peak_ratio`` at which each series reaches the mean measured peakiness.

    Peakiness is the daily peak-to-mean ratio. Amplification raises both the peak and the mean.
    The resulting peakiness depends only on each day's ``peak`` and ``excess`` and is non-decreasing
    in the ratio, so bisection applies. A series that cannot reach ``target`` gets ``highest``.
    """
    target = _compute_daily_peaks(measured).select(F.avg("peak")).first()[0]
    series = (
        _compute_daily_peaks(synthetic)
        .groupBy(F.col("meter_id").alias("series_id"))
        .agg(
            F.count("*").alias("n_days"),
            F.lit(target).cast("double").alias("target"),
            F.avg("peak").alias("peakiness"),
            F.collect_list(F.struct("peak", "excess")).alias("days"),
        )
    )

    def reaches_target(ratio: Column) -> Column:
        amplified = F.transform(
            "days",
            lambda day: (1 + ratio * (day.peak - 1)) / (1 + (ratio - 1) * day.excess),
        )
        return array_mean(amplified) >= F.col("target")

    def bisect(bounds: Column, _: Column) -> Column:
        midpoint = (bounds[0] + bounds[1]) / 2
        lower_half = F.array(bounds[0], midpoint)
        upper_half = F.array(midpoint, bounds[1])
        return F.when(reaches_target(midpoint), lower_half).otherwise(upper_half)

    bounds = F.aggregate(
        F.array_repeat(F.lit(0), _BISECTION_ITERATIONS),
        F.lit([lowest, highest]),
        bisect,
    )
    ratio = F.when(reaches_target(F.lit(lowest)), lowest).otherwise(bounds[1])
    return (
        series.filter(F.isnotnull("target"))
        .withColumn("peak_ratio", ratio)
        .drop("days")
    )


def find_nearest_profiles(
    synthetic: DataFrame, profiles: DataFrame, k: int = 3
) -> DataFrame:
    """Find the ``k`` nearest usable profiles for each series with a complete mean daily curve."""
    hourly_means = synthetic.groupBy(*METER_HOUR_KEY).agg(
        F.avg("reading").alias("reading")
    )
    curves = _collect_hourly_loads(hourly_means, METER_KEY).toDF("id", "vector")
    usable_profiles = profiles.filter(has_usable_means()).select(
        "meter_id", "hourly_mean"
    )
    matches = find_nearest_neighbours(curves, usable_profiles.toDF("id", "vector"), k)
    return matches.toDF("series_id", "match_no", "meter_id", "distance")


def _day_feature_exprs() -> dict[str, str]:
    """Build SQL for the daily classifier features: load and ramp quantiles, and roughness."""
    log_load = "ln(abs({}) + 0.02D)".format
    features = {
        f"load{rank}": log_load(f"ranked_loads[{rank}]")
        for rank in (0, 2, 6, 12, 18, 23)
    }
    features |= {
        f"step{rank}": f"ln(ranked_steps[{rank}] + 0.005D)" for rank in (2, 6, 11, 22)
    }
    for name, hours in {
        "night": range(1, 6),
        "daytime": range(6, HOURS_PER_DAY),
    }.items():
        diffs = (
            f"abs({log_load(f'loads[{h}]')} - {log_load(f'loads[{h - 1}]')})"
            for h in hours
        )
        features[f"{name}_roughness"] = f"({' + '.join(diffs)}) / {len(hours)}"
    return features


def score_days(measured: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Use a classifier to score how likely each complete day in either input is to be synthetic.

    To prevent leakage, loads are rounded to a real meter's three decimals, and each day is scored
    out of fold by a model that was not trained on any day from the same home.
    """

    def collect_complete_days(loads: DataFrame) -> DataFrame:
        return _collect_hourly_loads(
            loads.withColumn("reading", F.round("reading", 3)), METER_DAY_KEY
        )

    diffs = ", ".join(
        f"abs(loads[{h}] - loads[{h - 1}])" for h in range(1, HOURS_PER_DAY)
    )
    features = _day_feature_exprs()
    days = (
        summarize_by_origin(collect_complete_days, measured, synthetic)
        .withColumn("ranked_loads", F.sort_array("loads"))
        .withColumn("ranked_steps", F.expr(f"sort_array(array({diffs}))"))
        .select(
            "origin",
            "home_id",
            F.col("read_date").alias("load_date"),
            assign_fold("home_id").alias("fold"),
            (F.col("origin") == "synthetic").alias("is_synthetic"),
            *(F.expr(sql).alias(name) for name, sql in features.items()),
        )
    )
    scored = score_out_of_fold(days, list(features), "is_synthetic")
    return scored.select("origin", "home_id", "load_date", "fold", "score")
