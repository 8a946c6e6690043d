"""Compare the built-in queries with their reference SQL on typical, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.odd_fleet import odd_tables
from tests.support import assert_same_rows, data_dir, run_sql, write_tables
from wattloom.queries.catalog import get_queries, get_reference_sql

QUERIES = get_queries()
SQL = get_reference_sql()


class QueryRun(NamedTuple):
    folder: str
    results: dict[str, Future[pa.Table]]


def run_selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, input_dir: str
) -> Iterator[QueryRun]:
    """Submit the queries whose tests use the calling fixture. Concurrency helps on small tables."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, input_dir).toArrow()

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield QueryRun(input_dir, {name: pool.submit(run_query, name) for name in names})
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def ordinary_run(request, spark):
    yield from run_selected_queries(request, spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def odd_run(request, strained, odd_dir):
    yield from run_selected_queries(request, strained, odd_dir)


@pytest.fixture(scope="module")
def empty_run(request, spark, tmp_path_factory):
    only_traces = {"trace_lines": odd_tables()["trace_lines"]}
    input_dir = write_tables(tmp_path_factory.mktemp("empty"), only_traces)
    yield from run_selected_queries(request, spark, input_dir)


def get_validated_result(run: QueryRun, name: str) -> pa.Table:
    result = run.results[name].result()
    if name in SQL:
        assert_same_rows(result, run_sql(SQL[name], run.folder))
    return result


def test_every_reference_sql_has_matching_query():
    assert set(SQL) <= set(QUERIES)


def test_every_query_is_documented():
    guide = (Path(__file__).parent.parent / "docs" / "queries.md").read_text("utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in guide] == []


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_typical_tables(ordinary_run, name):
    assert get_validated_result(ordinary_run, name).num_rows > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_edge_case_and_skewed_tables(odd_run, name):
    assert get_validated_result(odd_run, name).num_rows > 0


# Calibration rejects fleets too small to anonymize individual homes; that is tested separately.
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name != "generate_calibrated_series"]
)
def test_query_on_empty_tables(empty_run, name):
    assert get_validated_result(empty_run, name).num_rows == 0 or name in SQL
