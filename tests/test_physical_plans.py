"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from wattloom.operators.skew import fits_broadcast
from wattloom.queries.catalog import get_queries
from wattloom.readings.feed import METER_HOUR_KEY, get_current_readings
from wattloom.sources.datasets import read_table
from wattloom.sources.layouts import parse_readings, filter_well_formed

QUERIES = get_queries()


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df: DataFrame) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


def steps(plan: str, node_name: str) -> list[str]:
    return re.findall(rf"[+:]- (?:\*\(\d+\) )?({node_name}\b.*)", plan)


@pytest.mark.parametrize(
    "name",
    ["hourly_load_models", "regression_rows", "daily_load_summary", "reading_gaps"],
)
def test_readings_are_shuffled_and_sorted_once(spark, odd_dir, final_plan, name):
    plan = final_plan(QUERIES[name](spark, odd_dir))
    assert [
        len(steps(plan, node_name)) for node_name in ("FileScan", "Exchange", "Sort")
    ] == [1, 1, 1]
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["activity_readings", "residual_anomalies"])
def test_model_join_reuses_readings_exchange(strained, odd_dir, final_plan, name):
    plan = final_plan(QUERIES[name](strained, odd_dir))
    reused_exchanges = steps(plan, "ReusedExchange")
    assert any(
        "read_date" in node and "hashpartitioning" in node for node in reused_exchanges
    )


@pytest.mark.parametrize("name", ["day_type_profiles", "monthly_profile_drift"])
def test_period_aggregation_shares_shuffle_with_model_fit(
    spark, odd_dir, final_plan, name
):
    plan = final_plan(QUERIES[name](spark, odd_dir))
    assert len(steps(plan, "FileScan")) == 1
    assert len([node for node in steps(plan, "Exchange") if "read_hour" in node]) == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, final_plan):
    (scan,) = steps(
        final_plan(QUERIES["daily_load_summary"](spark, odd_dir)), "FileScan"
    )
    assert "temperature" not in scan
    assert "PushedFilters: [IsNotNull(" in scan


def test_skewed_groups_are_partially_aggregated_before_shuffle(
    strained, odd_dir, final_plan
):
    plan = final_plan(
        get_current_readings(
            read_table(strained, odd_dir, "meter_readings"), METER_HOUR_KEY
        )
    )
    assert "partial_max" in plan


def test_exploded_hourly_rows_are_not_shuffled(spark, odd_dir, final_plan):
    plan = final_plan(QUERIES["generate_series_components"](spark, odd_dir))
    post_explode_plan = plan[: plan.index("Generate explode")]
    assert not steps(post_explode_plan, "Exchange")
    assert len(steps(post_explode_plan, "Sort")) == 1


@pytest.mark.parametrize(
    "name",
    ["synthesize_from_readings", "merge_reading_corrections", "refresh_planned_series"],
)
def test_stored_hourly_rows_are_read_without_shuffle_or_join(
    strained, odd_dir, final_plan, name
):
    assert not re.search("Exchange|Join", final_plan(QUERIES[name](strained, odd_dir)))


def test_filtering_parsed_lines_does_not_repeat_parsing(spark, odd_dir, final_plan):
    parsed_df = parse_readings(read_table(spark, odd_dir, "reading_lines"))
    assert (
        final_plan(filter_well_formed(parsed_df).filter("reading > 0")).count("split(")
        == 1
    )


def test_large_lookup_table_is_not_broadcast(strained, odd_dir, final_plan):
    plan = final_plan(QUERIES["pick_series_profiles"](strained, odd_dir))
    assert "SortMergeJoin [position" in plan


def test_broadcast_eligibility_depends_on_size_in_bytes(spark):
    assert fits_broadcast(spark.range(1_000_000).selectExpr("id", "id / 2 AS half"))
    for wide_expr in ("repeat('x', 100000)", "array_repeat(id, 20000)"):
        assert not fits_broadcast(
            spark.range(1000).selectExpr("id", f"{wide_expr} AS wide")
        )
