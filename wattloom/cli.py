"""Command-line interface: ``python -m wattloom <command> ...``."""

import argparse
import datetime
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from wattloom.functions.draws import DEFAULT_SEED
from wattloom.functions.loads import SLOPE_SETS, Slopes, Thresholds
from wattloom.plans import exports, synthesize
from wattloom.plans.fleet_tables import CorrectedFleet, FleetModels
from wattloom.plans.planned_run import ROWS_PER_PART, PlannedRun
from wattloom.queries.catalog import get_queries
from wattloom.queries.generation import read_plan_context
from wattloom.readings.weather import interpolate_temperatures
from wattloom.session import build_session
from wattloom.sources.datasets import read_table, stream_table
from wattloom.sources.files import publishing
from wattloom.sources.tables import KeyedTable
from wattloom.sources.text_files import stream_lines
from wattloom.streaming.job import StreamJob
from wattloom.streaming.loads import PeakAmplification, SeriesOnDemand, StationLoad
from wattloom.streaming.profiles import ActivityProfiles, HourlyStats, ProfileAlerts
from wattloom.streaming.readings import LatestReadings, LineIngest
from wattloom.synthesis.drawn import (
    ACTIVITY_SD,
    TEMPERATURE_SD,
    SeriesRequest,
    learned_sets,
)

_LOG = logging.getLogger("wattloom")

# Factories for the jobs that consume the readings feed. Each takes the session and parsed args.
_FEED_JOBS: dict[str, Callable[[SparkSession, Namespace], StreamJob]] = {
    "latest-readings": lambda spark, given: LatestReadings(spark, given.output),
    "hourly-stats": lambda spark, given: HourlyStats(spark, given.output),
    "activity-profiles": lambda spark, given: ActivityProfiles(spark, given.output),
    "peaks": lambda spark, given: PeakAmplification(
        spark, given.output, given.peak_ratio
    ),
    "station-load": lambda spark, given: StationLoad(
        spark, given.output, read_table(spark, given.data_dir, "meters")
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 0 for success, 1 for a failed job and 2 for bad usage."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(f"wattloom {args.command}"), args)
    except (FileExistsError, ValueError) as error:
        _LOG.error("%s failed: %s", args.command, error)
        return 1
    except Exception:
        _LOG.exception("%s failed", args.command)
        return 1
    return 0


def _prepare(spark: SparkSession, given: Namespace) -> None:
    """Build profile files from meter reading files."""
    synthesize.prepare_profiles(
        spark, given.readings, given.output, **_get_prepare_options(given)
    )


def _generate(spark: SparkSession, given: Namespace) -> None:
    """Generate synthetic series from profile files and a temperature trace."""
    paths = given.profiles, given.traces, given.output
    options = {"output_format": given.format, "strict": given.strict}
    synthesize.generate_series(
        spark, *paths, _build_series_request(spark, given), **options
    )


def _synthesize(spark: SparkSession, given: Namespace) -> None:
    """Run the prepare and generate steps; rerun to resume."""
    paths = given.readings, given.traces, given.output
    options = {"output_format": given.format, **_get_prepare_options(given)}
    synthesize.synthesize(spark, *paths, _build_series_request(spark, given), **options)


def _build_models(spark: SparkSession, given: Namespace) -> None:
    """Rebuild the model and profile tables from the full readings feed."""
    FleetModels(spark, given.output).rebuild(
        read_table(spark, given.data_dir, "meter_readings")
    )


def _apply_corrections(spark: SparkSession, given: Namespace) -> None:
    """Merge corrections into the stored readings and refit the affected meters."""
    CorrectedFleet(spark, given.output).catch_up(
        read_table(spark, given.data_dir, "meter_readings"),
        read_table(spark, given.data_dir, "reading_corrections"),
    )


def _export_profiles(spark: SparkSession, given: Namespace) -> None:
    """Export a profile table as profile files for series generation."""
    exports.export_profiles(
        KeyedTable(spark, given.table, ["meter_id"]).read(), given.output
    )


def _export_traces(spark: SparkSession, given: Namespace) -> None:
    """Export each weather station's observations as a gap-filled trace file."""
    hourly_df = interpolate_temperatures(
        read_table(spark, given.data_dir, "weather_obs")
    )
    exports.export_station_traces(hourly_df, given.output)


def _convert_series(spark: SparkSession, given: Namespace) -> None:
    """Convert series files to meter reading files."""
    exports.convert_series_files(spark, given.series, given.output)


def _run_plans(spark: SparkSession, given: Namespace) -> None:
    """Generate all planned series into a table; rerun to resume or pick up changes."""
    plans_df = read_table(spark, given.data_dir, "series_plans")
    context = read_plan_context(spark, given.data_dir)
    PlannedRun(spark, given.output).generate(plans_df, context, given.rows_per_part)


def _stream_feed(spark: SparkSession, given: Namespace) -> None:
    """Incrementally update tables from the streaming readings feed."""
    feed_df = stream_table(spark, given.data_dir, "meter_readings")
    _FEED_JOBS[given.job](spark, given).run(feed_df, given.interval)


def _stream_alerts(spark: SparkSession, given: Namespace) -> None:
    """Flag readings that deviate from profiles fitted on data before a cutoff date."""
    job = ProfileAlerts(spark, given.output, given.live_from)
    if not job.models.exists():
        job.learn(read_table(spark, given.data_dir, "meter_readings"))
    job.run(stream_table(spark, given.data_dir, "meter_readings"), given.interval)


def _stream_files(spark: SparkSession, given: Namespace) -> None:
    """Ingest meter reading files as they arrive in a folder."""
    LineIngest(spark, given.output).run(
        stream_lines(spark, given.inbox), given.interval
    )


def _stream_plans(spark: SparkSession, given: Namespace) -> None:
    """Generate series as their plans arrive."""
    job = SeriesOnDemand(spark, given.output, read_plan_context(spark, given.data_dir))
    job.run(stream_table(spark, given.data_dir, "series_plans"), given.interval)


def _run_query(spark: SparkSession, given: Namespace) -> None:
    """Run a built-in query and save its result as Parquet."""
    query, options = get_queries()[given.name], {}
    if "side_output" in inspect.signature(query).parameters:
        options["side_output"] = given.side_output or f"{given.output.rstrip('/')}-side"
    with publishing(spark, given.output) as staging_path:
        query(spark, given.data_dir, **options).write.parquet(staging_path)


def _get_prepare_options(given: Namespace) -> dict[str, object]:
    thresholds = Thresholds(*given.thresholds)
    return {"layout": given.layout, "thresholds": thresholds, "strict": given.strict}


def _build_series_request(spark: SparkSession, given: Namespace) -> SeriesRequest:
    slope_sets = (
        learned_sets(spark.read.parquet(given.slope_table))
        if given.slope_table
        else None
    )
    return SeriesRequest(
        start_date=given.start_date,
        n_days=given.days,
        n_series=given.series or 0,
        series_per_profile=given.series_per_profile or 0,
        peak_ratio=given.peak_ratio,
        seed=given.seed,
        slopes=Slopes(*given.slopes) if given.slopes else SLOPE_SETS[given.slope_set],
        learned_sets=slope_sets,
        temperature_sd=given.temperature_sd,
        activity_sd=None if given.profile_noise else given.activity_sd,
        blocks=given.blocks,
        tasks=given.tasks,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wattloom")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, *argument_groups) in {
        "prepare": (_prepare, _add_readings_args, _add_strict_arg),
        "generate": (
            _generate,
            _add_profiles_arg,
            _add_generation_args,
            _add_strict_arg,
        ),
        "synthesize": (
            _synthesize,
            _add_readings_args,
            _add_generation_args,
            _add_strict_arg,
        ),
        "build-models": (_build_models, _add_data_dir_arg),
        "correct": (_apply_corrections, _add_data_dir_arg),
        "export-profiles": (_export_profiles, _add_profile_table_arg),
        "export-traces": (_export_traces, _add_data_dir_arg),
        "convert": (_convert_series, _add_series_arg),
        "run-plans": (_run_plans, _add_data_dir_arg, _add_part_size_arg),
        "follow-feed": (
            _stream_feed,
            _add_feed_job_args,
            _add_data_dir_arg,
            _add_interval_arg,
        ),
        "follow-alerts": (
            _stream_alerts,
            _add_data_dir_arg,
            _add_live_from_arg,
            _add_interval_arg,
        ),
        "follow-files": (_stream_files, _add_inbox_arg, _add_interval_arg),
        "follow-plans": (_stream_plans, _add_data_dir_arg, _add_interval_arg),
        "query": (_run_query, _add_query_args, _add_data_dir_arg),
    }.items():
        command = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for add_arguments in argument_groups:
            add_arguments(command)
        command.add_argument("output", help="folder to write")
        command.set_defaults(run=handler)
    return parser


def _add_readings_args(command: ArgumentParser) -> None:
    add = command.add_argument
    add("readings", help="file, folder or glob of hourly readings")
    add(
        "--layout",
        choices=synthesize.INPUT_LAYOUTS,
        default="readings",
        help="their layout",
    )
    add(
        "--thresholds",
        type=float,
        nargs=len(Thresholds._fields),
        metavar=tuple(map(str.upper, Thresholds._fields)),
        default=Thresholds(),
        help="degrees at which cooling, heating and extra heating set in",
    )


def _add_profiles_arg(command: ArgumentParser) -> None:
    command.add_argument("profiles", help="file, folder or glob of profile lines")


def _add_profile_table_arg(command: ArgumentParser) -> None:
    command.add_argument(
        "table", help="the folder 'profiles' that build-models or correct wrote"
    )


def _add_series_arg(command: ArgumentParser) -> None:
    command.add_argument("series", help="file, folder or glob of series lines")


def _add_generation_args(command: ArgumentParser) -> None:
    add = command.add_argument
    add("traces", help="file, folder or glob of temperature traces")
    add(
        "--start-date",
        type=datetime.date.fromisoformat,
        required=True,
        metavar="YYYY-MM-DD",
    )
    add("--days", type=int, required=True)
    group = command.add_mutually_exclusive_group(required=True)
    group.add_argument("--series", type=int, help="number of series")
    group.add_argument(
        "--series-per-profile", type=int, help="number of series for each profile"
    )
    add(
        "--peak-ratio",
        type=float,
        default=1.0,
        help="stretch of loads above their day's mean",
    )
    add("--seed", type=int, default=DEFAULT_SEED, help="decides every draw")
    add(
        "--slope-set",
        type=int,
        choices=range(len(SLOPE_SETS)),
        default=0,
        help="built-in slopes",
    )
    add(
        "--slopes",
        type=float,
        nargs=3,
        metavar=("LOW", "MID", "HIGH"),
        help="slopes of your own",
    )
    add(
        "--slope-table",
        help="draw slopes from the sets that the query learn_slope_sets wrote",
    )
    add("--temperature-sd", type=float, default=TEMPERATURE_SD, help="noise in degrees")
    add("--activity-sd", type=float, default=ACTIVITY_SD, help="noise in kWh")
    add(
        "--profile-noise",
        action="store_true",
        help="take that noise from each profile instead",
    )
    add(
        "--blocks",
        type=int,
        default=1,
        help="cut the series down to a multiple of this",
    )
    add(
        "--tasks",
        type=int,
        help="number of tasks and output files, in place of one by size",
    )
    add(
        "--format",
        choices=synthesize.OUTPUT_FORMATS,
        default="text",
        help="of the series",
    )


def _add_strict_arg(command: ArgumentParser) -> None:
    command.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )


def _add_data_dir_arg(command: ArgumentParser) -> None:
    command.add_argument("data_dir", help="folder that holds the Parquet tables")


def _add_part_size_arg(command: ArgumentParser) -> None:
    command.add_argument(
        "--rows-per-part",
        type=int,
        default=ROWS_PER_PART,
        help="the most that a stop can lose",
    )


def _add_inbox_arg(command: ArgumentParser) -> None:
    command.add_argument("inbox", help="folder in which reading files arrive")


def _add_feed_job_args(command: ArgumentParser) -> None:
    command.add_argument("job", choices=_FEED_JOBS)
    command.add_argument(
        "--peak-ratio", type=float, default=2.0, help="for the job 'peaks'"
    )


def _add_live_from_arg(command: ArgumentParser) -> None:
    command.add_argument(
        "--live-from",
        type=datetime.date.fromisoformat,
        required=True,
        metavar="YYYY-MM-DD",
    )


def _add_interval_arg(command: ArgumentParser) -> None:
    command.add_argument(
        "--interval", help="such as '10 minutes'; without it, catch up and stop"
    )


def _add_query_args(command: ArgumentParser) -> None:
    names = sorted(get_queries())
    command.add_argument("name", choices=names, metavar="name", help=", ".join(names))
    command.add_argument(
        "--side-output", help="for what else it writes, in place of OUTPUT-side"
    )
