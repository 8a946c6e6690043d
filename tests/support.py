"""Helpers for building small inputs and comparing results."""

import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.sources.datasets import SCHEMAS
from wattloom.sources.files import publishing

NAN = float("nan")
INF = float("inf")


class SimulatedFailure(Exception):
    """Raised to simulate a job failing partway through."""


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def create_lines_df(
    spark: SparkSession, lines: Iterable[str], file_name: str = "a.txt"
) -> DataFrame:
    return create_df(
        spark,
        [(n, file_name, line) for n, line in enumerate(lines, 1)],
        "reading_lines",
    )


def evaluate_column(
    spark: SparkSession, column: Column, values: Iterable, data_type: str = "DOUBLE"
) -> list:
    """Evaluate ``column`` for each value of ``x``, in input order. The shuffle forces codegen."""
    df = create_df(spark, enumerate(values), f"n INT, x {data_type}").repartition(1)
    return [result for _, result in sorted(df.select("n", column).collect())]


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted by every column from left to right."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def write_tables(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, **files: Iterable[str]) -> str:
    """Write each keyword argument's lines to ``<name>.txt`` and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / f"{name}.txt").write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    return str(folder)


def read_output_lines(folder: Path) -> list[str]:
    part_files = sorted(folder.glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text("utf-8").splitlines()
    ]


@contextmanager
def stopping_after_a_write() -> Iterator[None]:
    """Patch table writes to raise ``SimulatedFailure`` after they commit."""

    @contextmanager
    def publish_then_fail(spark: SparkSession, path: str) -> Iterator[str]:
        with publishing(spark, path) as staging_path:
            yield staging_path
        raise SimulatedFailure

    with mock.patch("wattloom.sources.tables.publishing", publish_then_fail):
        yield


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def read_valid_readings(folder: str) -> pd.DataFrame:
    """Load finite readings with a valid date and hour, independently of the library."""
    valid_filter = (
        "read_date IS NOT NULL AND read_hour BETWEEN 0 AND 23 AND isfinite(reading)"
    )
    return run_sql(f"FROM meter_readings WHERE {valid_filter}", folder).to_pandas()


def hinge_matrix(temperatures: Iterable[float]) -> np.ndarray:
    """Return the cooling, heating and cold hinge features, all 0 for non-finite temperatures."""
    t = np.array(list(temperatures), dtype=float)
    t[~np.isfinite(t)] = 18
    return np.maximum(np.column_stack([t - 20, 16 - t, 5 - t]), 0)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def assert_mean_near(samples: Iterable[float], expected: float) -> None:
    """Assert that the mean of independent samples is within five standard errors of ``expected``."""
    values = np.asarray(samples, dtype=float)
    assert abs(values.mean() - expected) <= 5 * values.std() / np.sqrt(values.size)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Null and NaN are distinct. Floating-point columns are compared with a tolerance.
    """
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance / 100,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    float_cols = (name for name in table.column_names if name not in exact_keys)
    rounded_keys = {name: pc.round(pc.asinh(table[name]), 7) for name in float_cols}
    sort_keys = pa.table(exact_keys | rounded_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
