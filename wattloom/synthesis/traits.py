"""Extract per-home features from measured readings for the calibrated generator.

Each hour is idle or has an imported or exported load. The load is modelled as the home's daily
curve plus a linear heating and cooling response, multiplied by a level that drifts from day to day
and by autocorrelated hourly noise. Rare spikes are added to the result.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import HOURS_PER_DAY
from wattloom.functions.loads import hinges
from wattloom.functions.numeric import array_mean, floor_at_zero
from wattloom.operators.skew import estimate_num_partitions
from wattloom.readings.feed import (
    METER_KEY,
    METER_DAY_KEY,
    METER_HOUR_KEY,
    get_current_readings,
    has_plausible_temperature,
    is_usable,
)

# The ``traits`` array holds 24 values per hourly feature, followed by one per scalar feature.
# The curve is log-transformed and the weather slopes are square-rooted to stabilize their variance.
HOURLY_FEATURES = ("curve", "noise_sd")
SCALAR_FEATURES = ("root_cooling", "root_heating", "wander_sd")
N_FEATURES = HOURS_PER_DAY * len(HOURLY_FEATURES) + len(SCALAR_FEATURES)

# These cannot be estimated reliably from one home, so a generated home uses its archetype's mean.
SHARED_FEATURES = (
    "day_persistence",
    "hour_persistence",
    "idle_rate",
    "spike_rate",
    "spike_kwh_per_hour",
)

# To be used for training, a home needs this many days of non-zero load for every hour of day.
MIN_DAYS = 7

# A meter ID that averages more rows per slot than this is treated as shared by several devices.
MAX_ROWS_PER_SLOT = 3

# Added to loads (in kWh) before the log transform so that near-zero loads do not become outliers.
LOAD_OFFSET = 0.02

# A load above this multiple of the expected value for its home, hour, weather and day is a spike.
_SPIKE_FACTOR = 2.5

# Shrinks the weather slopes towards 0 for homes with little hot or cold data. In squared degrees.
_RIDGE_PENALTY = 100.0

# Lower bound on a home's mild-weather load, as a fraction of its mean load for that hour.
_MIN_MILD_WEATHER_FRACTION = 0.1

# Converts mean absolute deviation, which is robust to spikes, to a normal standard deviation.
_MEAN_ABS_DEV_TO_SD = math.sqrt(math.pi / 2)

# A meter is considered stuck if its noise is below this threshold at every hour.
_MIN_NOISE = 1e-6


def extract_home_features(feed: DataFrame) -> DataFrame:
    """Return ``n_rows``, features and any exclusion reason for each meter with usable readings.

    ``reason`` is ``shared_id``, ``too_few_days``, ``stuck`` or null. Where it is null, the meter
    has ``traits``, a daily ``shape``, hourly ``export_rates`` and ``export_kwh``, and its estimates
    of the shared features, computed from all its current readings. Readings without a plausible
    temperature are treated as mild-weather readings.
    """

    def estimate_persistence(prefix: str) -> Column:
        """Estimate lag-1 autocorrelation from the size of the first differences."""
        return floor_at_zero(
            1 - F.try_divide(F.avg(f"{prefix}_step"), F.avg(f"{prefix}_sd")) ** 2 / 2
        )

    avg_columns = ("wander_sd", "idle_rate", "spike_rate", "spike_kwh_per_hour")
    hourly_struct = F.struct("read_hour", *HOURLY_FEATURES, "export_rate", "export_kwh")
    homes = (
        _compute_hourly_stats(feed)
        .groupBy("meter_id")
        .agg(
            F.sort_array(F.collect_list(hourly_struct)).alias("by_hour"),
            F.sqrt(F.avg("per_cooling")).alias("root_cooling"),
            F.sqrt(F.avg("per_heating")).alias("root_heating"),
            estimate_persistence("wander").alias("day_persistence"),
            estimate_persistence("noise").alias("hour_persistence"),
            *(F.avg(name).alias(name) for name in avg_columns),
            F.sum("n_slots").alias("n_slots"),
            F.count_if(F.col("n_days") >= MIN_DAYS).alias("n_known_hours"),
        )
        # Shapes are sampled by hash, so the mean must be bit-identical regardless of partitioning.
        .withColumn("level", array_mean(F.array_compact("by_hour.curve")))
    )
    row_counts = (
        feed.filter(is_usable()).groupBy("meter_id").agg(F.count("*").alias("n_rows"))
    )
    by_hour = F.col("by_hour")
    reason = (
        F.when(F.col("n_rows") > MAX_ROWS_PER_SLOT * F.col("n_slots"), "shared_id")
        .when(F.col("n_known_hours") < HOURS_PER_DAY, "too_few_days")
        .when(F.array_max(by_hour["noise_sd"]) < _MIN_NOISE, "stuck")
    )
    relative_curve = F.transform(by_hour, lambda hour: hour.curve - F.col("level"))
    return homes.join(row_counts, "meter_id").select(
        "meter_id",
        "n_rows",
        reason.alias("reason"),
        F.concat(relative_curve, by_hour["export_rate"]).alias("shape"),
        F.concat(
            *(by_hour[n] for n in HOURLY_FEATURES), F.array(*SCALAR_FEATURES)
        ).alias("traits"),
        by_hour["export_rate"].alias("export_rates"),
        by_hour["export_kwh"].alias("export_kwh"),
        *SHARED_FEATURES,
    )


def set_aside(homes: DataFrame) -> DataFrame:
    """Return the row count and reason for each meter excluded by ``extract_home_features``."""
    return homes.filter(F.isnotnull("reason")).select("meter_id", "n_rows", "reason")


def _compute_hourly_stats(feed: DataFrame) -> DataFrame:
    """Compute the curve, event rates, and drift and noise statistics per home and hour of day."""
    hour_window = Window.partitionBy(*METER_DAY_KEY).orderBy("read_hour")
    full_day_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    date_window = Window.partitionBy(*METER_HOUR_KEY).orderBy("read_date")
    is_consecutive_hour = F.lag("read_hour").over(hour_window) == F.col("read_hour") - 1
    is_consecutive_day = F.lag("read_date").over(date_window) == F.date_sub(
        "read_date", 1
    )
    is_spike = (F.col("noise") > math.log(_SPIKE_FACTOR)) & (F.col("reading") > 0)
    excess_load = F.col("size") * (1 - F.exp(-F.col("noise")))

    def compute_rate(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    def estimate_sd(value: Column) -> Column:
        return F.zeroifnull(F.avg(F.abs(value))) * _MEAN_ABS_DEV_TO_SD

    inlier_noise = F.when(F.abs("noise") <= math.log(_SPIKE_FACTOR), F.col("noise"))
    return (
        _compute_log_residuals(feed)
        .withColumn("day", F.avg("rest").over(full_day_window))
        .withColumn("noise", F.col("rest") - F.col("day"))
        .withColumn(
            "noise_before",
            F.when(is_consecutive_hour, F.lag(inlier_noise).over(hour_window)),
        )
        .withColumn(
            "day_before", F.when(is_consecutive_day, F.lag("day").over(date_window))
        )
        .groupBy(*METER_HOUR_KEY)
        .agg(
            F.avg("curve").alias("curve"),
            compute_rate(F.col("reading") == 0).alias("idle_rate"),
            compute_rate(F.col("reading") < 0).alias("export_rate"),
            compute_rate(is_spike).alias("spike_rate"),
            F.avg(F.when(is_spike, excess_load).otherwise(0.0)).alias(
                "spike_kwh_per_hour"
            ),
            F.avg(floor_at_zero(-F.col("reading"))).alias("export_kwh"),
            estimate_sd(inlier_noise).alias("noise_sd"),
            estimate_sd(inlier_noise - F.col("noise_before")).alias("noise_step"),
            estimate_sd(F.col("day")).alias("wander_sd"),
            estimate_sd(F.col("day") - F.col("day_before")).alias("wander_step"),
            F.avg("per_cooling").alias("per_cooling"),
            F.avg("per_heating").alias("per_heating"),
            F.count("size").alias("n_days"),
            F.count("*").alias("n_slots"),
        )
    )


def _compute_log_residuals(feed: DataFrame) -> DataFrame:
    """Return hourly rows with each home's fitted ``curve``, weather slopes and log residuals."""
    meter_window = Window.partitionBy(*METER_KEY)
    meter_hour_window = Window.partitionBy(*METER_HOUR_KEY)
    variables = hinges(F.when(has_plausible_temperature(), F.col("temperature")))
    variables["size"] = F.abs("reading") + LOAD_OFFSET
    # Each task buffers its rows in several sorts at once, so partition size must stay bounded.
    readings = get_current_readings(
        feed, cluster_by=METER_KEY, tasks=estimate_num_partitions(feed)
    ).withColumns(
        {
            name: F.when(F.col("reading") != 0, value)
            for name, value in variables.items()
        }
    )
    aliases = {"y": "size", "c": "cooling", "h": "heating"}
    centred = {
        alias: F.col(name) - F.avg(name).over(meter_hour_window)
        for alias, name in aliases.items()
    }
    cross_products = {
        a
        + b: F.sum(F.col(a) * F.col(b)).over(meter_window)
        + (_RIDGE_PENALTY if a == b else 0.0)
        for a, b in ("cc", "ch", "hh", "cy", "hy")
    }
    slopes = {
        "per_cooling": F.expr("greatest((cy * hh - hy * ch) / (cc * hh - ch * ch), 0)"),
        "per_heating": F.expr("greatest((hy * cc - cy * ch) / (cc * hh - ch * ch), 0)"),
    }
    baseline_load = F.expr(
        "size - y - per_cooling * (cooling - c) - per_heating * (heating - h)"
    )
    log_ratio = F.expr(
        "ln(size / (mild + per_cooling * cooling + per_heating * heating))"
    )
    # The slopes are fitted to means, which spikes inflate. The mean log ratio corrects this bias.
    mean_log_ratio = F.col("usual_ratio")
    return (
        readings.withColumns(centred)
        .withColumns(cross_products)
        .withColumns(slopes)
        .withColumn(
            "mild",
            F.greatest(baseline_load, _MIN_MILD_WEATHER_FRACTION * F.expr("size - y")),
        )
        .withColumn("usual_ratio", F.avg(log_ratio).over(meter_hour_window))
        .withColumns(
            {
                "rest": log_ratio - mean_log_ratio,
                "curve": F.log("mild") + mean_log_ratio,
            }
        )
        .withColumns({name: F.col(name) * F.exp(mean_log_ratio) for name in slopes})
    )
