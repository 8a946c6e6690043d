"""End-to-end validation that regenerates each measured home's load from its observed weather."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import hour_start
from wattloom.functions.loads import STANDARD_HOME, thermal_load
from wattloom.functions.numeric import floor_at_zero
from wattloom.models.hourly import build_current_history, join_models
from wattloom.operators.skew import join_lookup
from wattloom.readings.feed import METER_KEY, SLOT_KEY
from wattloom.readings.weather import interpolate_temperatures
from wattloom.sources.scratch import materialize
from wattloom.sources.tables import Table

_STATION_DAY_KEY = ["station_id", "read_date"]


class FleetReplay:
    """Builds hourly generated and measured ``loads``, listing unmatched meters in ``unpaired``."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.loads = Table(spark, f"{base_path}/loads")
        self.unpaired = Table(spark, f"{base_path}/unpaired")

    def run(self, feed: DataFrame, meters: DataFrame, observations: DataFrame) -> None:
        """Run the replay and overwrite both tables.

        The ``generated`` load is the hour's mean activity plus a standard home's thermal load at
        the station temperature, without noise. Readings with no matching weather still contribute
        to the profile, but get a ``reason`` instead of a load: ``unregistered``, ``no_station`` or
        ``no_weather``.
        """
        min_temperature = (
            F.min("temperature").over(Window.partitionBy("station_id")).alias("lowest")
        )
        traces = interpolate_temperatures(observations)
        weather = materialize(
            traces.select("station_id", "ts", "temperature", min_temperature)
        )
        meter_lookup = meters.select(
            "meter_id", "station_id", F.lit(True).alias("registered")
        )
        ts = hour_start("read_date", "read_hour").alias("ts")
        readings = join_models(build_current_history(feed)).select(
            *SLOT_KEY, ts, "reading", "mean_activity"
        )
        station_readings = join_lookup(readings, meter_lookup, METER_KEY, "left")

        home_params = {name: F.lit(value) for name, value in STANDARD_HOME.items()}
        load = floor_at_zero("mean_activity") + thermal_load(
            "temperature", lowest="lowest", **home_params
        )
        reason = (
            F.when(F.isnull("registered"), "unregistered")
            .when(F.isnull("station_id"), "no_station")
            .when(F.isnull("temperature"), "no_weather")
        )
        loads = join_lookup(
            station_readings, weather, ["station_id", "ts"], "left"
        ).withColumns({"generated": F.when(reason.isNull(), load), "reason": reason})
        self.loads.replace(
            loads.select(*SLOT_KEY, "station_id", "reading", "generated", "reason")
        )
        unmatched_groups = (
            self.loads.read()
            .filter(F.isnotnull("reason"))
            .groupBy("meter_id", "reason")
        )
        self.unpaired.replace(unmatched_groups.agg(F.count("*").alias("n_rows")))

    def by_station_and_day(self) -> DataFrame:
        """Compare matched measured and generated loads on energy, coincident peak and RMSE."""
        matched = self.loads.read().filter(F.isnull("reason"))
        hourly_totals = matched.groupBy(*_STATION_DAY_KEY, "read_hour").agg(
            F.count("*").alias("n_rows"),
            F.sum("reading").alias("measured"),
            F.sum("generated").alias("generated"),
            F.sum((F.col("generated") - F.col("reading")) ** 2).alias("squared_error"),
        )
        load_cols = ("measured", "generated")
        daily_metrics = hourly_totals.groupBy(*_STATION_DAY_KEY).agg(
            F.sum("n_rows").alias("n_rows"),
            *(F.sum(name).alias(f"{name}_kwh") for name in load_cols),
            *(F.max(name).alias(f"{name}_peak") for name in load_cols),
            F.sqrt(F.sum("squared_error") / F.sum("n_rows")).alias("rmse"),
        )
        meter_counts = matched.groupBy(*_STATION_DAY_KEY).agg(
            F.count_distinct("meter_id").alias("n_meters")
        )
        metric_cols = daily_metrics.drop(*_STATION_DAY_KEY, "n_rows").columns
        return daily_metrics.join(meter_counts, _STATION_DAY_KEY).select(
            *_STATION_DAY_KEY, "n_rows", "n_meters", *metric_cols
        )
