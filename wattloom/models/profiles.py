"""Daily load profiles: each meter's mean and standard deviation for every hour of the day.

A profile is one row with the array columns ``hourly_mean`` and ``hourly_std``.
"""

from collections.abc import Callable
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattloom.functions.clock import HOURS_PER_DAY, hours_of_day, is_weekend
from wattloom.functions.loads import hinges
from wattloom.functions.numeric import array_stddev, array_mean, is_finite_list
from wattloom.models.hourly import (
    ACTIVITY_TERMS,
    activity_stddev_sql,
    activity_mean_sql,
    fit_models,
    build_history,
)
from wattloom.operators.skew import find_heavy_keys, estimate_num_partitions
from wattloom.readings.feed import (
    METER_KEY,
    METER_HOUR_KEY,
    SLOT_KEY,
    filter_usable_readings,
)

# Maps each array column of a profile to the column name of its elements.
_ELEMENT_COLUMN_BY_ARRAY = {
    "hourly_rows": "n_rows",
    "hourly_mean": "mean_activity",
    "hourly_std": "std_activity",
}

# A fit is unstable if the standard deviation of activity exceeds the readings' by this factor.
_UNSTABLE_RATIO = 1.5

# Minimum standard deviation assumed per hour, in kWh, so a stuck meter gets a finite drift score.
_MIN_SPREAD = 0.01


def assemble_profiles(models: DataFrame) -> DataFrame:
    """Build one profile per meter from its hourly models, filling missing hours with 0.

    A third array, ``hourly_rows``, holds the number of readings for each hour.
    """
    entry = F.struct("read_hour", F.struct(*_ELEMENT_COLUMN_BY_ARRAY.values()))
    stats_by_meter = models.groupBy("meter_id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("at")
    )

    def build_hourly_array(name: str) -> Column:
        return F.transform(
            hours_of_day(),
            lambda hour: F.coalesce(F.try_element_at("at", hour)[name], F.lit(0)),
        )

    return stats_by_meter.select(
        "meter_id",
        *(
            build_hourly_array(field).alias(name)
            for name, field in _ELEMENT_COLUMN_BY_ARRAY.items()
        ),
    )


def explode_profile_hours(profiles: DataFrame) -> DataFrame:
    """Explode each profile into 24 hourly rows, with null for missing array elements."""
    columns = [
        (
            F.get(name, F.col("read_hour")).alias(_ELEMENT_COLUMN_BY_ARRAY[name])
            if name in _ELEMENT_COLUMN_BY_ARRAY
            else name
        )
        for name in profiles.columns
        if name != "meter_id"
    ]
    exploded = profiles.withColumn("read_hour", F.explode(hours_of_day()))
    return exploded.select("meter_id", "read_hour", *columns)


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return each meter's latest profile by ``line_id``, with its version count."""
    latest = profiles.groupBy("meter_id").agg(
        F.max_by(F.struct("hourly_mean", "hourly_std", "line_id"), "line_id").alias(
            "last"
        ),
        F.count("*").alias("n_versions"),
    )
    return latest.select("meter_id", "last.*", "n_versions")


def has_usable_means() -> Column:
    """Return whether a profile has the 24 finite means required for data generation."""
    return is_finite_list("hourly_mean", HOURS_PER_DAY)


def has_usable_stddevs() -> Column:
    """Return whether a profile has 24 finite, non-negative standard deviations."""
    return is_finite_list("hourly_std", HOURS_PER_DAY) & (
        F.array_min("hourly_std") >= 0
    )


def summarize_profiles(profiles: DataFrame) -> DataFrame:
    """Flag ``usable`` profiles and compute summary statistics of their hourly means."""
    validated = profiles.withColumn("usable", has_usable_means())
    validated = validated.withColumn(
        "means", F.when(F.col("usable"), F.col("hourly_mean"))
    )
    return validated.select(
        "meter_id",
        "usable",
        array_mean("means").alias("mean_load"),
        array_stddev("means").alias("std_load"),
        F.array_min("means").alias("min_load"),
        F.array_max("means").alias("peak_load"),
        (F.array_position("means", F.array_max("means")) - 1)
        .cast("int")
        .alias("peak_hour"),
        F.array_size(F.filter("means", lambda mean: mean == 0)).alias("n_zero"),
        F.array_size(F.filter("means", lambda mean: mean < 0)).alias("n_negative"),
    )


def pivot_hourly_means(readings: DataFrame) -> DataFrame:
    """Pivot each meter's mean readings into columns ``h00`` to ``h23``, with 0 for missing hours."""
    mean_exprs = [
        f"coalesce(avg(reading) FILTER (WHERE read_hour = {hour}), 0D) AS h{hour:02d}"
        for hour in range(HOURS_PER_DAY)
    ]
    return readings.groupBy("meter_id").agg(
        F.count("*").alias("n_rows"),
        F.expr("bit_count(bit_or(shiftleft(1, read_hour)))").alias("n_hours"),
        *map(F.expr, mean_exprs),
    )


def fit_and_summarize(
    feed: DataFrame, summarize: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Fit hourly models on a feed's usable readings and pass both to a per-meter ``summarize``.

    The fit and the summary share one shuffle of the readings. An input split typically has so few
    readings per meter and hour that partial aggregates would be larger than the raw rows, so only
    skewed meters use map-side aggregation.
    """
    readings = filter_usable_readings(feed).select(*SLOT_KEY, "reading", "temperature")
    heavy_keys = find_heavy_keys(readings, METER_KEY)
    unskewed = (heavy_keys.light(readings) if heavy_keys else readings).repartition(
        estimate_num_partitions(feed), *METER_HOUR_KEY
    )
    # An unskewed meter has no skewed hours, so an empty probe is enough.
    summary = summarize(
        unskewed, fit_models(build_history(unskewed, probe=unskewed.limit(0)))
    )
    if not heavy_keys:
        return summary
    skewed = heavy_keys.heavy(readings)
    return summary.unionByName(summarize(skewed, fit_models(build_history(skewed))))


def _aggregate_activity_by_period(
    period: Column, readings: DataFrame, models: DataFrame
) -> DataFrame:
    """Aggregate activity by meter, hour and ``period``; ``usual_activity`` is the all-period mean.

    Readings are pre-aggregated to means and covariances before the join with the models.
    """
    term_pairs = combinations_with_replacement(ACTIVITY_TERMS, 2)
    period_stats = (
        readings.withColumns(hinges("temperature"))
        .groupBy(*METER_HOUR_KEY, period.alias("period"))
        .agg(
            F.count("*").alias("n_rows"),
            *(F.avg(term).alias(f"mean_{term}") for term in ACTIVITY_TERMS),
            *(F.covar_pop(a, b).alias(f"covariance_{a}_{b}") for a, b in term_pairs),
        )
    )
    return period_stats.join(models.drop("n_rows"), list(METER_HOUR_KEY)).selectExpr(
        "meter_id",
        "period",
        "read_hour",
        "n_rows",
        "mean_reading",
        "covariance_reading_reading AS reading_variance",
        "mean_activity AS usual_activity",
        "std_activity AS usual_std",
        f"{activity_mean_sql('mean_{}'.format)} AS mean_activity",
        f"{activity_stddev_sql('covariance_{}_{}'.format)} AS std_activity",
    )


def activity_by_day_type(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of activity by meter, hour and weekday/weekend."""
    day_type = F.when(is_weekend("read_date"), "weekend").otherwise("weekday")
    return _aggregate_activity_by_period(day_type, readings, models).selectExpr(
        "meter_id",
        "period AS day_type",
        "read_hour",
        "n_rows",
        "mean_activity",
        "std_activity",
    )


def monthly_drift(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Measure monthly activity drift from each meter's profile, weighting hours by row count.

    ``level_shift`` is the mean of the hourly differences, and ``drift`` is their root mean square.
    ``drift_score`` is the drift in standard errors. It is about 1 under random variation and is
    the metric to rank by. Hours with an unstable fit, where removing the weather effect only adds
    variance, are compared on raw readings and counted in ``n_unstable_hours``.
    """

    def weighted_mean(value: Column, window: WindowSpec | None = None) -> Column:
        total = F.sum(F.col("n_rows") * value)
        weight = F.sum("n_rows")
        return total.over(window) / weight.over(window) if window else total / weight

    group_window = Window.partitionBy(*METER_HOUR_KEY)
    is_unstable = F.col("unstable")
    raw_shift = F.col("mean_reading") - weighted_mean(
        F.col("mean_reading"), group_window
    )
    raw_std = F.sqrt(
        weighted_mean(F.col("reading_variance") + F.col("raw_shift") ** 2, group_window)
    )
    shift = F.when(is_unstable, F.col("raw_shift")).otherwise(
        F.expr("mean_activity - usual_activity")
    )
    stddev = F.when(is_unstable, F.col("raw_std")).otherwise(F.col("usual_std"))
    squared_score = F.col("n_rows") * shift**2 / (stddev**2 + _MIN_SPREAD**2)
    return (
        _aggregate_activity_by_period(F.trunc("read_date", "month"), readings, models)
        .withColumn("raw_shift", raw_shift)
        .withColumn("raw_std", raw_std)
        .withColumn(
            "unstable", F.col("usual_std") > _UNSTABLE_RATIO * F.col("raw_std") + 1e-6
        )
        .groupBy("meter_id", F.col("period").alias("month_start"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_if(is_unstable).alias("n_unstable_hours"),
            weighted_mean(shift).alias("level_shift"),
            F.sqrt(weighted_mean(shift**2)).alias("drift"),
            F.sqrt(F.avg(squared_score)).alias("drift_score"),
        )
    )


def summarize_activity_by_dwelling(models: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute the median and quartiles of the homes' mean activity by dwelling type and hour.

    Quantiles are robust to a few outlier fits. They are approximate, with a rank error of at most
    1 in 10,000. Dwelling types are trimmed and lowercased; missing types become ``unknown``.
    """
    dwelling = F.coalesce(
        F.nullif(F.lower(F.trim("dwelling")), F.lit("")), F.lit("unknown")
    )
    quantile_levels = {
        "median_activity": 0.5,
        "lower_quartile": 0.25,
        "upper_quartile": 0.75,
    }
    quantiles = F.percentile_approx("mean_activity", list(quantile_levels.values()))
    quantile_cols = (quantiles[i].alias(name) for i, name in enumerate(quantile_levels))
    grouped = models.join(meters, "meter_id", "left").groupBy(
        dwelling.alias("dwelling"), "read_hour"
    )
    return grouped.agg(F.count("*").alias("n_meters"), *quantile_cols)
