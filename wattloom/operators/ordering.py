"""Row numbering and lags without moving a whole table or a heavy (skewed) group into one task."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.numeric import ColumnOrName
from wattloom.operators.skew import find_heavy_keys
from wattloom.settings import HEAVY_KEY_ROWS
from wattloom.sources.scratch import materialize

# A row's block index within its group. Present only if heavy groups were split into blocks.
BLOCK_COLUMN = "_block"


class NumberedRows(NamedTuple):
    """Rows with a ``position`` from 0 to ``size - 1``."""

    rows: DataFrame
    size: int


def number_rows(df: DataFrame, order: Sequence[ColumnOrName]) -> NumberedRows:
    """Assign global row numbers by ``order``, breaking ties arbitrarily.

    Rows are range-partitioned, sorted, numbered within each partition and materialized. Only one
    summary row per shuffle partition is collected and broadcast.
    """
    # Break ties by input partition id so that a long run of equal rows can span partitions. Unlike
    # a random number or a counter, it is stable across task retries.
    partitioned_df = materialize(
        df.withColumn("_tie", F.spark_partition_id())
        .repartitionByRange(*order, "_tie")
        .drop("_tie")
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_id").alias("first")
    )
    partition_stats = partition_stats.toArrow().sort_by("_range")
    sizes = partition_stats["size"].to_numpy()
    offsets = np.cumsum(sizes) - sizes - partition_stats["first"].to_numpy()
    offset_table = pa.table({"_range": partition_stats["_range"], "_shift": offsets})
    numbered_df = partitioned_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offset_table)), "_range"
    ).select(*df.columns, (F.col("_id") + F.col("_shift")).alias("position"))
    return NumberedRows(numbered_df, int(sizes.sum()))


def lag_names(n_lags: int) -> tuple[str, ...]:
    """Return the names of the lag columns added by ``with_lags``."""
    return tuple(f"lag{offset}" for offset in range(1, n_lags + 1))


def with_lags(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value_col: str,
    n_lags: int,
) -> DataFrame:
    """Add row numbers and lag columns within each group. Use only for groups known to be small.

    ``row_no`` is 1-based, and ``lag1`` to ``lag<n_lags>`` hold the lagged values of ``value_col``.
    ``anchor`` is the value in the group's first row with all its lags, falling back to its very
    first row. Centring on this value preserves precision when summing products.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lags = {
        name: F.lag(value_col, offset).over(window)
        for offset, name in enumerate(lag_names(n_lags), 1)
    }
    anchor = F.coalesce(
        *(F.nth_value(value_col, n).over(full_window) for n in (n_lags + 1, 1))
    )
    row_no = F.row_number().over(window).cast("long")
    return df.withColumns({"row_no": row_no, **lags, "anchor": anchor})


def with_lags_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value_col: str,
    n_lags: int,
    probe_df: DataFrame | None = None,
) -> DataFrame:
    """Apply ``with_lags`` to groups of any size. ``probe_df`` is passed to ``find_heavy_keys``.

    Heavy groups are numbered with ``number_rows`` and split into blocks. Each block after the first
    gets overlap rows: copies of the group's first rows (for the anchor) and of the rows just before
    the block (for the lags). Blocks are then processed like small groups, in the same shuffle, and
    the overlap rows are dropped.
    """
    heavy_keys = find_heavy_keys(df, keys, probe_df)
    if not heavy_keys:
        return with_lags(df, keys, order, value_col, n_lags)

    block_size = _get_block_size(df)
    n_overlap = 2 * n_lags + 1
    if block_size < n_overlap:
        raise ValueError(f"{HEAVY_KEY_ROWS.key} must be at least {n_overlap}")
    numbered_df = number_rows(heavy_keys.heavy(df), [*keys, *order]).rows
    # Small enough to broadcast: one row per heavy key.
    group_stats_df = numbered_df.groupBy(*keys).agg(
        F.min("position").alias("_start"), F.count("*").alias("_size")
    )
    row_idx = F.col("position") - F.col("_start")
    last_dependent_idx = F.when(row_idx <= n_lags, F.col("_size") - 1).otherwise(
        row_idx + n_lags
    )
    block_ids = F.sequence(
        F.floor(row_idx / block_size), F.floor(last_dependent_idx / block_size)
    )
    heavy_df = numbered_df.join(F.broadcast(group_stats_df), list(keys)).select(
        *df.columns, F.explode(block_ids).alias(BLOCK_COLUMN)
    )

    combined_df = (
        heavy_keys.light(df).withColumn(BLOCK_COLUMN, F.lit(0)).unionByName(heavy_df)
    )
    block_row_no = F.col("row_no") - F.when(
        F.col(BLOCK_COLUMN) > 0, n_overlap
    ).otherwise(0)
    return (
        with_lags(combined_df, [*keys, BLOCK_COLUMN], order, value_col, n_lags)
        .filter(block_row_no > 0)
        .withColumn("row_no", block_row_no + F.col(BLOCK_COLUMN) * block_size)
    )


def join_group_results(
    lagged_df: DataFrame, results_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join per-group results onto lagged rows without reshuffling those rows.

    ``results_df`` has one row per group, including the group's ``last_row_no``. If groups were
    split, each result is replicated to every block of its group.
    """
    if BLOCK_COLUMN not in lagged_df.columns:
        return lagged_df.join(results_df, list(keys))
    last_block = F.floor((F.col("last_row_no") - 1) / _get_block_size(lagged_df))
    replicated_df = results_df.withColumn(
        BLOCK_COLUMN, F.explode(F.sequence(F.lit(0), last_block))
    )
    return lagged_df.join(replicated_df, [*keys, BLOCK_COLUMN])


def _get_block_size(df: DataFrame) -> int:
    return HEAVY_KEY_ROWS.value(df.sparkSession)
