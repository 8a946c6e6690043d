"""Week-ahead forecasts from per-group models and day-ahead forecasts from a fleet-wide model."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.loads import HINGES, hinges
from wattloom.functions.numeric import clip
from wattloom.models.hourly import COEFFICIENT_BY_REGRESSOR, LAGS, fit_models, is_fitted
from wattloom.operators.least_squares import Moments, solve_least_squares, sum_moments
from wattloom.readings.feed import METER_HOUR_KEY, SLOT_KEY, get_current_readings

DAYS_PER_WEEK = 7

_FLEET_FEATURES = (
    "latest",
    "week_ago",
    "week_mean",
    "more_cooling",
    "more_heating",
    "is_new",
)

# Changes are normalised by the home's median load plus this offset, in kWh.
_MIN_SCALE = 0.1

# L2 penalty added to each feature's sum of squares, so a constant feature gets a weight of 0.
_RIDGE_PENALTY = 1.0


def predict_week_ahead(history: DataFrame, min_rows: int = 30) -> DataFrame:
    """Forecast the seven days after each group's last date.

    ``history`` must have one reading per slot. Only fitted models with at least ``min_rows`` rows
    are used. The weather of the group's last seven rows is reused, and each forecast is fed back
    as a lag for the next day.
    """
    date_window = Window.partitionBy(*METER_HOUR_KEY).orderBy("read_date")
    day_struct = F.struct("read_date", "reading", *HINGES)
    last_weeks = (
        history.withColumn(
            "week_later", F.lead("read_date", DAYS_PER_WEEK).over(date_window)
        )
        .filter(F.isnull("week_later"))
        .groupBy(*METER_HOUR_KEY)
        .agg(
            F.sort_array(F.collect_list(day_struct)).alias("week"),
            F.max("read_date").alias("last_date"),
        )
    )
    models = fit_models(history).filter(is_fitted() & (F.col("n_rows") >= min_rows))

    def append_forecast(acc: Column, weather: Column) -> Column:
        features = {
            lag: F.element_at(acc, -offset) for offset, lag in enumerate(LAGS, 1)
        }
        features |= {hinge: weather[hinge] for hinge in HINGES}
        terms = (
            F.col(COEFFICIENT_BY_REGRESSOR[name]) * value
            for name, value in features.items()
        )
        return F.array_append(acc, sum(terms, F.col("b0")))

    forecasts = F.slice(
        F.aggregate("week", F.col("week.reading"), append_forecast),
        DAYS_PER_WEEK + 1,
        DAYS_PER_WEEK,
    )
    days_ahead = F.col("place") + 1
    return (
        last_weeks.join(models, list(METER_HOUR_KEY))
        .select(
            *METER_HOUR_KEY,
            "last_date",
            F.posexplode(forecasts).alias("place", "forecast"),
        )
        .select(
            *METER_HOUR_KEY,
            days_ahead.alias("days_ahead"),
            F.date_add("last_date", days_ahead).alias("forecast_date"),
            "forecast",
        )
    )


def train_day_ahead(feed: DataFrame) -> DataFrame:
    """Fit the fleet-wide ridge regression; return one row with ``intercept`` and feature weights."""
    moments = Moments("fleet", (*_FLEET_FEATURES, "change"))

    def build_scatter_sql(left: str, right: str) -> str:
        return moments.scatter(left, right) + (
            f" + {_RIDGE_PENALTY}D" if left == right else ""
        )

    moment_sums = sum_moments(_build_day_ahead_features(feed), [], moments)
    contribution_sql = " + ".join(
        f"slope_{name} * {moments.mean(name)}" for name in _FLEET_FEATURES
    )
    return solve_least_squares(
        moment_sums, build_scatter_sql, _FLEET_FEATURES, "change"
    ).selectExpr(
        f"zeroifnull({moments.mean('change')} - ({contribution_sql})) AS intercept",
        *(f"zeroifnull(slope_{name}) AS {name}" for name in _FLEET_FEATURES),
    )


def predict_day_ahead(
    feed: DataFrame, model: DataFrame, start_date: datetime.date
) -> DataFrame:
    """Return each current ``reading`` from ``start_date`` on with the fleet model's ``forecast``.

    Only one week of data before ``start_date`` is read.
    """
    recent_feed = feed.filter(
        F.col("read_date") >= start_date - datetime.timedelta(days=DAYS_PER_WEEK)
    )
    features = _build_day_ahead_features(recent_feed).filter(
        F.col("read_date") >= start_date
    )
    weights = model.first()
    predicted_change = weights.intercept + sum(
        weights[name] * F.col(name) for name in _FLEET_FEATURES
    )
    forecast = F.col("usual") + F.col("scale") * predicted_change
    return features.select(*SLOT_KEY, "reading", forecast.alias("forecast"))


def _build_day_ahead_features(feed: DataFrame) -> DataFrame:
    """Build each slot's features from its temperature and the same hour over the previous week.

    ``usual`` is that week's median reading. The load features and target are differences from it,
    scaled by the home's load so that one model fits large and small homes, and clipped to limit
    the influence of spikes.
    """
    date_window = Window.partitionBy(*METER_HOUR_KEY).orderBy("day_no")
    prior_week_window = date_window.rangeBetween(-DAYS_PER_WEEK, -1)
    n_recent = F.col("n_recent")

    def center_hinge(hinge: str) -> Column:
        hinge_value = F.when(F.isnotnull("temperature"), hinges("temperature")[hinge])
        return F.zeroifnull(hinge_value - F.avg(hinge_value).over(prior_week_window))

    def normalize(value: Column) -> Column:
        return clip(F.zeroifnull((value - F.col("usual")) / F.col("scale")), -1.0, 1.0)

    lags = F.array(
        *(
            F.lag("reading", lag).over(date_window)
            for lag in range(1, DAYS_PER_WEEK + 1)
        )
    )
    middle_values = [
        F.get("ranked", ((n_recent - offset) / 2).cast("int")) for offset in (0, 1)
    ]
    return (
        get_current_readings(feed, cluster_by=METER_HOUR_KEY)
        .withColumn("day_no", F.unix_date("read_date"))
        .select(
            *SLOT_KEY,
            "reading",
            lags.alias("lags"),
            F.count("reading").over(prior_week_window).cast("int").alias("n_recent"),
            F.avg("reading").over(prior_week_window).alias("week_mean"),
            center_hinge("cooling").alias("more_cooling"),
            center_hinge("heating").alias("more_heating"),
        )
        .withColumn("week", F.slice("lags", 1, n_recent))
        .withColumn("ranked", F.sort_array("week"))
        .withColumn("usual", F.zeroifnull(sum(middle_values) / 2))
        .withColumn(
            "scale", F.when(n_recent == 0, 1.0).otherwise(F.abs("usual") + _MIN_SCALE)
        )
        .withColumns(
            {
                "change": normalize(F.col("reading")),
                "latest": normalize(F.get("week", 0)),
                "week_ago": normalize(F.get("week", DAYS_PER_WEEK - 1)),
                "week_mean": normalize(F.col("week_mean")),
                "is_new": (n_recent == 0).cast("double"),
            }
        )
    )
