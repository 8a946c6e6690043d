"""Deterministic load series from plans that specify each home's scenario, profile and response."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.clock import HOURS_PER_DAY
from wattloom.functions.numeric import floor_at_zero, is_finite
from wattloom.models.profiles import has_usable_means
from wattloom.operators.skew import join_lookup
from wattloom.sources.scratch import materialize
from wattloom.synthesis.expansion import (
    at_hour,
    compose_loads,
    expand_days,
    expand_under_weather,
    spread,
)
from wattloom.synthesis.traces import daily_weather, file_traces, has_complete_trace

PLANNED_COLUMNS = ("series_id", "ts", "scenario_id", "load", "temperature")


def is_valid_plan() -> Column:
    """Return a predicate that is true for plans that passed validation."""
    return F.col("status") == "ok"


def _reject_unless(condition: Column, error_code: str) -> Column:
    return F.when(condition, None).otherwise(error_code)


@dataclass(frozen=True)
class PlanContext:
    """Reference data for plans: scenarios with their temperature traces, and stored profiles."""

    scenarios: DataFrame
    profiles: DataFrame

    @classmethod
    def of(
        cls, scenarios: DataFrame, trace_lines: DataFrame, profiles: DataFrame
    ) -> "PlanContext":
        """Parse the traces, join them to the scenarios and materialize the result for reuse."""
        traces = file_traces(trace_lines).select(
            F.col("file_name").alias("trace_file"),
            "trace",
            F.lit(True).alias("trace_found"),
        )
        stored_profiles = profiles.selectExpr(
            "meter_id", "hourly_mean", "bigint(NULL) AS profile_line"
        )
        return cls(
            materialize(scenarios.join(traces, "trace_file", "left")), stored_profiles
        )

    def renewed(self, profile_updates: DataFrame) -> "PlanContext":
        """Return a new context with ``profile_updates`` upserted by ``meter_id``.

        The updates must have one row per meter, each with a ``line_id``.
        """
        updated = profile_updates.selectExpr(
            "meter_id", "hourly_mean", "line_id AS profile_line"
        )
        unchanged = self.profiles.join(updated, "meter_id", "left_anti")
        return PlanContext(self.scenarios, unchanged.unionByName(updated))

    def check(self, plans: DataFrame) -> DataFrame:
        """Validate plans; add scenario settings, ``hourly_mean``, ``status`` and ``expected_rows``.

        The status is the first validation error, or ``ok``. Checks run in this order: the plan,
        its scenario, the scenario's trace and the plan's profile.
        """
        has_valid_scenario_fields = (
            F.isnotnull("trace_file")
            & F.isnotnull("start_date")
            & (F.col("n_days") >= 1)
            & is_finite("peak_ratio")
        )
        scenario_error = F.coalesce(
            _reject_unless(has_valid_scenario_fields, "bad_scenario"),
            _reject_unless(F.col("trace_found"), "no_trace"),
            _reject_unless(has_complete_trace(), "bad_trace"),
        )
        scenarios = self.scenarios.select(
            "scenario_id",
            "start_date",
            "n_days",
            "peak_ratio",
            F.xxhash64("trace").alias("trace_digest"),
            F.lit(True).alias("scenario_found"),
            scenario_error.alias("scenario_fault"),
        )
        profiles = self.profiles.select(
            "meter_id",
            "profile_line",
            F.lit(True).alias("profile_found"),
            F.when(has_usable_means(), F.col("hourly_mean")).alias("hourly_mean"),
        )
        has_valid_plan_fields = (
            F.isnotnull("scenario_id")
            & F.isnotnull("meter_id")
            & is_finite("base_load")
            & (F.col("break_low") <= F.col("break_high"))
        )
        status = F.coalesce(
            _reject_unless(has_valid_plan_fields, "bad_plan"),
            _reject_unless(F.col("scenario_found"), "no_scenario"),
            "scenario_fault",
            _reject_unless(F.col("profile_found"), "no_profile"),
            _reject_unless(F.isnotnull("hourly_mean"), "bad_profile"),
            F.lit("ok"),
        )
        with_scenario = join_lookup(plans, scenarios, ["scenario_id"], "left")
        return (
            join_lookup(with_scenario, profiles, ["meter_id"], "left")
            .withColumn("status", status)
            .withColumn(
                "expected_rows", F.when(is_valid_plan(), _n_hours()).otherwise(0)
            )
            .drop("scenario_found", "scenario_fault", "profile_found")
        )

    def expand(self, checked_plans: DataFrame) -> DataFrame:
        """Expand the valid plans into hourly rows with all load components."""
        hourly_rows = self._hours(checked_plans.filter(is_valid_plan())).withColumns(
            {
                "temperature": F.col("trace_temperature"),
                "activity_load": floor_at_zero(at_hour("hourly_mean")),
            }
        )
        return compose_loads(
            hourly_rows, "lowest_trace_temperature", F.col("peak_ratio")
        )

    def expand_weather(self, plans: DataFrame) -> DataFrame:
        """Expand plans with a calendar and a trace into hourly rows with ``trace_temperature``."""
        scenarios = self.scenarios.filter(
            F.isnotnull("start_date") & F.isnotnull("trace")
        )
        calendars = scenarios.select("scenario_id", "start_date", "n_days")
        return self._hours(join_lookup(plans, calendars, ["scenario_id"]))

    def fleet_load(self, checked_plans: DataFrame) -> DataFrame:
        """Aggregate load by scenario and hour, deduplicating identical plans before expansion."""
        grouped = checked_plans.groupBy(
            *(name for name in checked_plans.columns if name != "series_id")
        )
        distinct_plans = grouped.agg(
            F.min("series_id").alias("series_id"), F.count("*").alias("homes")
        )
        n_homes = F.col("homes")
        return (
            self.expand(materialize(distinct_plans))
            .groupBy("scenario_id", "ts")
            .agg(
                F.sum(n_homes).alias("n_series"),
                F.sum(n_homes * F.col("load")).alias("total_load"),
                F.max("load").alias("max_load"),
                F.sum(n_homes * F.col("thermal_load")).alias("thermal_load"),
                F.sum(n_homes * (F.col("load") - F.col("raw_load"))).alias(
                    "added_load"
                ),
            )
        )

    def _hours(self, series: DataFrame) -> DataFrame:
        """Expand ``series`` into hourly rows, building weather only for referenced scenarios."""
        used_scenarios = (
            series.groupBy("scenario_id", "n_days").count().filter(F.col("n_days") > 0)
        )
        n_rows, n_days = used_scenarios.select(
            F.sum(F.col("count") * _n_hours()), F.sum("n_days")
        ).first()
        traces = self.scenarios.select("scenario_id", "trace")
        weather = daily_weather(
            used_scenarios.drop("count").join(traces, "scenario_id")
        )
        days = expand_days(spread(series, n_rows or 0))
        return expand_under_weather(days, weather, ["scenario_id"], size=n_days)


def summarize_series_days(series: DataFrame) -> DataFrame:
    """Compute total energy, peak load and mean temperature per planned series and day."""
    return series.groupBy(
        "series_id", F.to_date("ts").alias("load_date"), "scenario_id"
    ).agg(
        F.count("*").alias("n_rows"),
        F.sum("load").alias("total_kwh"),
        F.max("load").alias("peak_load"),
        F.avg("temperature").alias("mean_temperature"),
    )


def _n_hours() -> Column:
    return F.greatest("n_days", F.lit(0)).cast("long") * HOURS_PER_DAY
