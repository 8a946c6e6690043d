"""Generate a synthetic fleet with all parameters fitted to the measured fleet.

Homes with similar daily load shapes are clustered into an *archetype*, and each synthetic home's
features are sampled from one archetype's joint distribution. That distribution is logit-normal over
each feature's observed range within the archetype, which keeps samples within realistic bounds.
The features of individual homes are never passed to the generator.
"""

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions import draws
from wattloom.functions.clock import HOURS_PER_DAY
from wattloom.functions.draws import DEFAULT_SEED
from wattloom.functions.loads import hinges
from wattloom.functions.numeric import array_sum, aggregate_elementwise, floor_at_zero
from wattloom.operators.fences import prevent_filter_pushdown
from wattloom.operators.kmeans import cluster
from wattloom.synthesis.drawn import noisy_temperature
from wattloom.synthesis.expansion import (
    at_hour,
    calendar,
    expand_days,
    expand_under_trace,
    spread,
)
from wattloom.synthesis.traits import (
    HOURLY_FEATURES,
    LOAD_OFFSET,
    MIN_DAYS,
    N_FEATURES,
    SHARED_FEATURES,
    SCALAR_FEATURES,
)

# Minimum number of homes per archetype.
MIN_HOMES = 3

# Pad each feature's observed range by this fraction, and ensure it never has zero width.
_RANGE_MARGIN = 0.05
_MIN_RANGE = 1e-6

# Add independent variance to each feature (a fraction of its variance plus a minimum), so that
# a synthetic home is never just a linear combination of a few real ones.
_SHRINKAGE = 0.01
_MIN_VARIANCE = 1e-9


def learn_archetypes(
    homes_df: DataFrame, k: int = 6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit up to ``k`` archetypes, each with ``n_homes``, to stored ``extract_home_features`` rows.

    Features are min-max scaled using ``trait_floors`` and ``trait_ranges``. ``trait_means`` holds
    the mean logits of the scaled values, and ``trait_mixing`` is the Cholesky factor of the logits'
    covariance matrix. Clusters too small to anonymize a home are merged into the largest cluster.
    """
    clustering = cluster(homes_df.where(F.isnull("reason")), "shape", k, seed)
    sizes = dict(clustering.clusters.select("cluster", "size").collect())
    if sum(sizes.values()) < MIN_HOMES:
        raise ValueError(
            f"calibration needs {MIN_HOMES} homes with {MIN_DAYS} days of readings"
        )
    is_too_small = F.col("cluster").isin(
        [cluster_id for cluster_id in sizes if sizes[cluster_id] < MIN_HOMES]
    )
    archetype = F.when(is_too_small, max(sizes, key=sizes.get)).otherwise(
        F.col("cluster")
    )
    members_df = clustering.points.withColumn("archetype", archetype)

    spark = homes_df.sparkSession
    bounds_df = _compute_trait_bounds(members_df)
    bounds_df = spark.createDataFrame(bounds_df.toArrow(), bounds_df.schema)
    features_df = members_df.select("archetype", "traits").join(
        F.broadcast(bounds_df), "archetype"
    )
    return bounds_df.join(_fit_logit_distributions(features_df), "archetype")


def _compute_trait_bounds(members_df: DataFrame) -> DataFrame:
    mins, maxes = (
        aggregate_elementwise(agg_name, "traits", N_FEATURES)
        for agg_name in ("min", "max")
    )
    spans = F.zip_with(mins, maxes, lambda low, high: high - low + _MIN_RANGE)
    return members_df.groupBy("archetype").agg(
        F.count("*").alias("n_homes"),
        F.zip_with(mins, spans, lambda low, span: low - _RANGE_MARGIN * span).alias(
            "trait_floors"
        ),
        F.transform(spans, lambda span: span * (1 + 2 * _RANGE_MARGIN)).alias(
            "trait_ranges"
        ),
        *(
            aggregate_elementwise("avg", n, HOURS_PER_DAY).alias(n)
            for n in ("export_rates", "export_kwh")
        ),
        *(F.avg(name).alias(name) for name in SHARED_FEATURES),
    )


def _fit_logit_distributions(features_df: DataFrame) -> DataFrame:
    def to_logit(feature: Column, index: Column) -> Column:
        scaled = (feature - F.get("trait_floors", index)) / F.get("trait_ranges", index)
        return F.log(scaled / (1 - scaled))

    # Only one row per archetype and feature is collected to the driver.
    moments_df = (
        features_df.select("archetype", F.transform("traits", to_logit).alias("logits"))
        .select("*", F.posexplode("logits").alias("place", "logit"))
        .withColumn("products", F.transform("logits", lambda x: x * F.col("logit")))
        .groupBy("archetype", "place")
        .agg(
            F.avg("logit").alias("mean"),
            aggregate_elementwise("avg", "products", N_FEATURES).alias("joint"),
        )
    )
    by_archetype = (
        moments_df.toArrow().to_pandas().sort_values("place").groupby("archetype")
    )
    return features_df.sparkSession.createDataFrame(
        [
            (int(archetype_id), *_compute_means_and_cholesky(pdf))
            for archetype_id, pdf in by_archetype
        ],
        "archetype INT, trait_means ARRAY<DOUBLE>, trait_mixing ARRAY<ARRAY<DOUBLE>>",
    )


def _compute_means_and_cholesky(moments_pdf: pd.DataFrame) -> tuple[list, list]:
    means = moments_pdf["mean"].to_numpy()
    covariances = np.stack(moments_pdf["joint"]) - np.outer(means, means)
    covariances += np.diag(_SHRINKAGE * np.diag(covariances) + _MIN_VARIANCE)
    return means.tolist(), np.linalg.cholesky(covariances).tolist()


def _sample_home_traits(series_df: DataFrame, seed: int) -> DataFrame:
    """Add one column per feature, sampled from the distribution of each series' archetype."""

    def compute_feature(weights: Column, index: Column) -> Column:
        correlated_noise = array_sum(
            F.zip_with(weights, "deviations", lambda weight, z: weight * z)
        )
        scaled = 1 / (1 + F.exp(-F.get("trait_means", index) - correlated_noise))
        return F.get("trait_floors", index) + scaled * F.get("trait_ranges", index)

    hourly_columns = {
        name: F.slice("traits", 1 + index * HOURS_PER_DAY, HOURS_PER_DAY)
        for index, name in enumerate(HOURLY_FEATURES)
    }
    scalar_columns = {
        name: F.col("traits")[index]
        for index, name in enumerate(
            SCALAR_FEATURES, HOURS_PER_DAY * len(hourly_columns)
        )
    }
    indices = F.sequence(F.lit(0), F.lit(N_FEATURES - 1))
    normal_samples = F.transform(
        indices, lambda index: draws.normal(seed, "traits", "series_id", index)
    )
    return (
        prevent_filter_pushdown(
            series_df.withColumn("deviations", normal_samples), ["deviations"]
        )
        .withColumn("traits", F.transform("trait_mixing", compute_feature))
        .withColumns(hourly_columns | scalar_columns)
    )


def _sample_spike(seed: int) -> Column:
    """Sample an hour's load spike in kWh: usually 0, otherwise exponentially distributed."""
    uniform_sample = draws.uniform(seed, "spike", "series_id", "step")
    rate = F.col("spike_rate")
    spike_kwh = F.col("spike_kwh_per_hour") / rate * F.log(rate / uniform_sample)
    return F.when(uniform_sample < rate, spike_kwh).otherwise(0.0)


def draw_calibrated_series(
    archetypes_df: DataFrame,
    trace_df: DataFrame,
    start_date: datetime.date,
    n_days: int,
    series_per_home: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate hourly ``load`` and ``temperature``, sampling archetypes by observed frequency.

    Load is negative when a home exports energy; a home's export hours cluster on sunny days.
    """
    home_counts = dict(sorted(archetypes_df.select("archetype", "n_homes").collect()))
    n_series = sum(home_counts.values()) * series_per_home
    series_ids_df = archetypes_df.sparkSession.range(n_series).toDF("series_id")
    series_df = (
        spread(series_ids_df, n_series * n_days * HOURS_PER_DAY)
        .withColumn(
            "archetype",
            draws.choice(seed, "archetype", "series_id", weights=home_counts),
        )
        .join(F.broadcast(archetypes_df), "archetype")
        .withColumns(calendar(start_date, n_days))
    )

    def sample_autocorrelated_noise(
        unit: str, step_column: str, n_steps: int
    ) -> Column:
        persistence = F.col(f"{unit}_persistence")
        lookback = draws.memory_of(persistence, n_steps)
        return draws.persistent_normal(
            seed, unit, "series_id", step_column, persistence, lookback
        )

    daily_df = expand_days(_sample_home_traits(series_df, seed)).withColumns(
        {
            "level": F.col("wander_sd")
            * sample_autocorrelated_noise("day", "day_no", n_days),
            "cloud": draws.uniform(seed, "cloud", "series_id", "day_no"),
        }
    )
    hourly_df = (
        expand_under_trace(daily_df, trace_df, n_days)
        .withColumn("temperature", noisy_temperature(seed))
        .withColumns(hinges("temperature"))
    )
    thermal_load = F.expr(
        "pow(root_cooling, 2) * cooling + pow(root_heating, 2) * heating"
    )
    noise = at_hour("noise_sd") * sample_autocorrelated_noise(
        "hour", "step", n_days * HOURS_PER_DAY
    )
    baseline = F.exp(at_hour("curve")) + thermal_load
    consumption = floor_at_zero(baseline * F.exp(F.col("level") + noise) - LOAD_OFFSET)
    export_rate = at_hour("export_rates")
    export = (
        2 * at_hour("export_kwh") / export_rate * (1 - F.col("cloud") / export_rate)
    )
    load = (
        F.when(
            draws.uniform(seed, "idle", "series_id", "step") < F.col("idle_rate"), 0.0
        )
        .when(F.col("cloud") < export_rate, -export)
        .otherwise(consumption + _sample_spike(seed))
    )
    return hourly_df.select(
        "series_id", "ts", "archetype", load.alias("load"), "temperature"
    )
