"""Jobs that maintain tables are idempotent and can resume from a failure after any write."""

from collections.abc import Callable
from contextlib import suppress

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.odd_fleet import NEWCOMER
from tests.support import (
    SimulatedFailure,
    assert_same_rows,
    run_sql,
    stopping_after_a_write,
    collect_sorted,
)
from wattloom.models.profiles import explode_profile_hours
from wattloom.plans import ingest
from wattloom.plans.fleet_tables import CorrectedFleet, FleetModels
from wattloom.plans.planned_run import PlannedRun
from wattloom.queries.catalog import get_reference_sql
from wattloom.queries.generation import read_plan_context
from wattloom.sources.datasets import read_table
from wattloom.sources.tables import Table
from wattloom.synthesis.planned import PLANNED_COLUMNS, PlanContext, is_valid_plan


@pytest.fixture
def table(spark, odd_dir) -> Callable[[str], DataFrame]:
    return lambda name: read_table(spark, odd_dir, name)


def test_ingestion_retries_do_not_duplicate_lines(spark, table, tmp_path):
    lines = table("reading_lines")
    ingested = ingest.IngestedLines(spark, str(tmp_path))
    with pytest.raises(SimulatedFailure), stopping_after_a_write():
        ingested.add(lines.filter("line_id < 9000"))
    for _ in range(2):
        ingested.add(lines)
    accepted = ingested.accepted().select("line_id")
    rejected = ingested.quarantine().select("line_id")
    assert collect_sorted(accepted.union(rejected)) == collect_sorted(
        lines.select("line_id")
    )
    assert ingested.quarantine().drop("reject_reason").exceptAll(lines).isEmpty()


def test_files_without_valid_trace_are_quarantined(spark, table, tmp_path):
    quarantine = Table(spark, str(tmp_path))
    ingest.load_traces(table("trace_lines"), quarantine)
    quarantined_files = collect_sorted(quarantine.read().select("file_name"))
    assert quarantined_files == [("blank.txt",), ("headed.txt",), ("holed.txt",)]


def test_rebuild_replaces_models_profiles_and_quarantine(spark, table, tmp_path):
    fleet = FleetModels(spark, str(tmp_path))
    for meter in (2, 1):
        fleet.rebuild(table("meter_readings").filter(F.col("meter_id") == meter))
    assert collect_sorted(fleet.models.read().groupBy("meter_id").count()) == [(1, 24)]
    assert collect_sorted(
        fleet.profiles.read().select("meter_id", F.size("hourly_std"))
    ) == [(1, 24)]
    reasons = fleet.quarantine.read().groupBy("reject_reason").count()
    assert collect_sorted(reasons) == [("date", 1), ("hour", 3), ("reading", 1)]


def test_corrections_tolerate_reordering_duplicates_and_restarts(
    spark, table, odd_dir, tmp_path
):
    fleet = CorrectedFleet(spark, str(tmp_path))
    feed = table("meter_readings")
    corrections = table("reading_corrections")
    is_superseded = F.col("change_id").isin(1, 3)
    for _ in range(3):
        with pytest.raises(SimulatedFailure), stopping_after_a_write():
            fleet.catch_up(feed, corrections)
    # Simulate a failure between the merge and the refit.
    fleet.merge_corrections(corrections.filter(~is_superseded))
    for batch in (
        corrections.filter(~is_superseded),
        corrections.filter(is_superseded),
    ):
        fleet.catch_up(feed, batch)

    profiles = explode_profile_hours(fleet.profiles.read()).drop("n_rows")
    results = {
        "merge_reading_corrections": fleet.readings(),
        "refresh_profiles": profiles,
    }
    for name, df in results.items():
        assert_same_rows(df.toArrow(), run_sql(get_reference_sql()[name], odd_dir))
    assert profiles.filter(F.col("meter_id") == NEWCOMER).isEmpty()
    assert {row.change_id for row in fleet.quarantine.read().collect()} == set(
        range(8, 15)
    )


def test_planned_run_resumes_after_each_part(spark, table, odd_dir, tmp_path):
    run = PlannedRun(spark, str(tmp_path))
    context = read_plan_context(spark, odd_dir)
    for n_failures in range(10):
        with suppress(SimulatedFailure), stopping_after_a_write():
            run.generate(table("series_plans"), context, rows_per_part=1500)
            break
    # One failure per write: the validated plans, the rejected plans, and three output parts.
    assert n_failures == 5
    expected = run_sql(get_reference_sql()["generate_planned_series"], odd_dir)
    assert_same_rows(run.series.read().select(*PLANNED_COLUMNS).toArrow(), expected)
    n_generated = run.series.read().select("series_id").distinct().count()
    assert run.set_aside.read().count() == table("series_plans").count() - n_generated


def test_earlier_corrections_apply_to_newly_ingested_readings(
    spark, table, odd_dir, tmp_path
):
    fleet = CorrectedFleet(spark, str(tmp_path))
    feed = table("meter_readings")
    corrections = table("reading_corrections")
    fleet.catch_up(feed.filter("meter_id != 2 AND read_hour < 20"), corrections)
    fleet.catch_up(feed, corrections.limit(0))
    expected = run_sql(get_reference_sql()["merge_reading_corrections"], odd_dir)
    assert_same_rows(fleet.readings().toArrow(), expected)
    profiles = explode_profile_hours(fleet.profiles.read()).drop("n_rows", "refreshed")
    expected = run_sql(get_reference_sql()["refresh_profiles"], odd_dir).drop_columns(
        "refreshed"
    )
    assert_same_rows(profiles.toArrow(), expected)


def test_planned_run_handles_added_updated_and_deleted_plans(
    spark, table, odd_dir, tmp_path
):
    run = PlannedRun(spark, str(tmp_path))
    context = read_plan_context(spark, odd_dir)
    plans = table("series_plans")
    valid_ids = sorted(
        row.series_id for row in context.check(plans).filter(is_valid_plan()).collect()
    )
    is_deleted, is_updated, is_invalid, is_added = (
        F.col("series_id") == series_id for series_id in valid_ids[:4]
    )

    def generate_and_verify(plans: DataFrame, context: PlanContext) -> dict[int, int]:
        run.generate(plans, context, rows_per_part=2500)
        recomputed = context.expand(context.check(plans)).select(*PLANNED_COLUMNS)
        assert_same_rows(
            run.series.read().select(*PLANNED_COLUMNS).toArrow(), recomputed.toArrow()
        )
        run_by_series = dict(
            run.series.read().select("series_id", "run").distinct().collect()
        )
        assert run.set_aside.read().count() == plans.count() - len(run_by_series)
        return run_by_series

    generate_and_verify(plans.filter(~is_added), context)
    base_load = F.when(is_updated, 0.123).when(~is_invalid, F.col("base_load"))
    revised = plans.filter(~is_deleted).withColumn("base_load", base_load)
    expected = dict.fromkeys(valid_ids[4:], 0) | {valid_ids[1]: 1, valid_ids[3]: 1}
    assert (
        generate_and_verify(revised, context)
        == generate_and_verify(revised, context)
        == expected
    )

    # Simulate a refresh with different weather that fails after its first part and never resumes.
    warmer_scenarios = context.scenarios.withColumn(
        "trace", F.transform("trace", lambda t: t + 5)
    )
    for _ in range(3):
        with pytest.raises(SimulatedFailure), stopping_after_a_write():
            run.generate(plans, PlanContext(warmer_scenarios, context.profiles))
    assert generate_and_verify(revised, context).keys() == expected.keys()
