"""Queries that generate sampled, planned or calibrated series, or run a single sampling step."""

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.models.profiles import has_usable_stddevs, has_usable_means
from wattloom.operators.ordering import NumberedRows
from wattloom.plans import synthesize
from wattloom.plans.exports import export_table
from wattloom.plans.ingest import load_profiles
from wattloom.plans.planned_run import PlannedRun
from wattloom.queries.learning import learn_slope_sets
from wattloom.sources.datasets import read_table
from wattloom.sources.files import publishing
from wattloom.sources.layouts import parse_profiles, parse_series, parse_traces
from wattloom.sources.scratch import materialize, new_scratch_path
from wattloom.sources.tables import Table
from wattloom.sources.text_files import read_records, unpack_lines
from wattloom.synthesis import calibrated, drawn, traits
from wattloom.synthesis.planned import PLANNED_COLUMNS, PlanContext
from wattloom.synthesis.recovery import evaluate_profile_recovery
from wattloom.synthesis.traces import first_complete_trace

NEW_YEAR = datetime.date(2025, 1, 1)

WEEK_3X_REQUEST = drawn.SeriesRequest(
    NEW_YEAR, n_days=7, series_per_profile=3, peak_ratio=1.5
)
TWO_WEEK_10X_REQUEST = drawn.SeriesRequest(
    datetime.date(2025, 3, 1), n_days=14, series_per_profile=10, peak_ratio=2.0
)


def read_plan_context(spark: SparkSession, data_dir: str) -> PlanContext:
    """Read the scenarios, traces and profiles from a data directory."""
    return PlanContext.of(
        read_table(spark, data_dir, "scenarios"),
        read_table(spark, data_dir, "trace_lines"),
        read_table(spark, data_dir, "stored_profiles"),
    )


def _load_first_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_complete_trace(
        parse_traces(read_table(spark, data_dir, "trace_lines"))
    )


def _load_delivered_pool(spark: SparkSession, data_dir: str) -> NumberedRows:
    return synthesize.delivered_pool(
        parse_profiles(read_table(spark, data_dir, "profile_lines"))
    )


def generate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the generation job on the profile files, producing three one-week series per profile."""
    output_path = new_scratch_path(spark, "series")
    profiles = unpack_lines(
        read_table(spark, data_dir, "profile_lines"), keep_order=True
    )
    traces = unpack_lines(read_table(spark, data_dir, "trace_lines"), keep_order=True)
    synthesize.generate_series(spark, profiles, traces, output_path, WEEK_3X_REQUEST)
    return read_records(spark, output_path, parse_series)


def generate_series_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded ``generate_series`` rows with all random draws and components, for audit."""
    pool = _load_delivered_pool(spark, data_dir)
    trace = _load_first_trace(spark, data_dir)
    return drawn.draw_series(pool, trace, WEEK_3X_REQUEST)


def generate_from_learned_slopes(
    spark: SparkSession, data_dir: str, side_output: str | None = None
) -> DataFrame:
    """Like ``generate_series_components``, but sample slopes from sets learned from the fleet.

    Writes the ``slope_sets`` table and the ``series`` text directory to ``side_output``.
    """
    profiles = unpack_lines(
        read_table(spark, data_dir, "profile_lines"), keep_order=True
    )
    traces = unpack_lines(read_table(spark, data_dir, "trace_lines"), keep_order=True)
    with publishing(
        spark, side_output or new_scratch_path(spark, "learned")
    ) as staging_path:
        learn_slope_sets(spark, data_dir, f"{staging_path}/slope_sets")
        slope_sets = drawn.learned_sets(
            spark.read.parquet(f"{staging_path}/slope_sets")
        )
        request = replace(WEEK_3X_REQUEST, learned_sets=slope_sets)
        return synthesize.generate_series(
            spark, profiles, traces, f"{staging_path}/series", request
        )


def profile_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well each profile can be recovered and identified from four generated weeks."""
    return evaluate_profile_recovery(_load_delivered_pool(spark, data_dir))


def synthesize_from_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the reading files 10x via preparation and generation, with per-row profile lineage."""
    output_path = new_scratch_path(spark, "synthesis")
    request = TWO_WEEK_10X_REQUEST
    readings = unpack_lines(read_table(spark, data_dir, "reading_lines"))
    traces = unpack_lines(read_table(spark, data_dir, "trace_lines"), keep_order=True)
    synthesize.synthesize(
        spark, readings, traces, output_path, request, output_format="traced"
    )
    return synthesize.read_traced(spark, f"{output_path}/{synthesize.SERIES_STAGE}")


def pick_series_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random stored profile to each series of a request split into 8 equal blocks."""
    profiles = read_table(spark, data_dir, "stored_profiles").filter(has_usable_means())
    pool = drawn.profile_pool(profiles.select("meter_id"))
    return drawn.pick_profiles(pool, drawn.whole_blocks(50 * pool.size + 5, blocks=8))


def sample_thermal_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a base load and a pair of temperature breakpoints for each planned home."""
    plans = read_table(spark, data_dir, "series_plans")
    return plans.select("series_id").withColumns(drawn.thermal_parameters())


def generate_noisy_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add independent noise to the scenario temperatures of each planned home."""
    plans = read_table(spark, data_dir, "series_plans")
    hourly_weather = read_plan_context(spark, data_dir).expand_weather(plans)
    temperature = drawn.noisy_temperature().alias("temperature")
    return hourly_weather.select("series_id", "ts", "trace_temperature", temperature)


def generate_noisy_activity_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate two weeks of activity per stored profile, with fixed and profile-specific noise."""
    profiles = read_table(spark, data_dir, "stored_profiles")
    usable_profiles = profiles.filter(has_usable_means() & has_usable_stddevs())
    return drawn.draw_activity(usable_profiles, NEW_YEAR, n_days=14)


def validate_series_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's status (valid, or its first failed check) and expected row count."""
    validated_plans = read_plan_context(spark, data_dir).check(
        read_table(spark, data_dir, "series_plans")
    )
    return validated_plans.select("series_id", "status", "expected_rows")


def generate_planned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the plans into a table of noise-free hourly series."""
    run = PlannedRun(spark, new_scratch_path(spark, "planned"))
    run.generate(
        read_table(spark, data_dir, "series_plans"), read_plan_context(spark, data_dir)
    )
    return run.series.read().select(*PLANNED_COLUMNS)


def refresh_planned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned series after a profile update, regenerating only the affected series."""
    plans = read_table(spark, data_dir, "series_plans")
    context = read_plan_context(spark, data_dir)
    run = PlannedRun(spark, new_scratch_path(spark, "planned"))
    run.generate(plans, context)
    quarantine = Table(spark, new_scratch_path(spark, "quarantine"))
    incoming_profiles = load_profiles(
        read_table(spark, data_dir, "profile_lines"), quarantine
    )
    run.generate(plans, context.renewed(materialize(incoming_profiles)))
    outcome = F.expr("if(run = 0, 'kept', if(had_rows, 'regenerated', 'added'))")
    return run.series.read().select(*PLANNED_COLUMNS, outcome.alias("outcome"))


def scenario_fleet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total hourly grid load of the planned homes in each scenario."""
    context = read_plan_context(spark, data_dir)
    return context.fleet_load(
        context.check(read_table(spark, data_dir, "series_plans"))
    )


def generate_calibrated_series(
    spark: SparkSession, data_dir: str, side_output: str | None = None
) -> DataFrame:
    """Generate four weeks of series calibrated to the measured fleet, with twice as many homes.

    Meters excluded from training are written to ``side_output`` with the reason.
    """
    home_features = materialize(
        traits.extract_home_features(read_table(spark, data_dir, "meter_readings"))
    )
    export_table(
        traits.set_aside(home_features),
        side_output or new_scratch_path(spark, "set_aside"),
    )
    archetypes = calibrated.learn_archetypes(home_features)
    trace = _load_first_trace(spark, data_dir)
    return calibrated.draw_calibrated_series(
        archetypes, trace, NEW_YEAR, 28, series_per_home=2
    )
