"""Exact two-sample Kolmogorov-Smirnov distance for samples of any size."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattloom.operators.skew import join_lookup
from wattloom.sources.scratch import materialize


def compute_ks_distances(
    counts_df: DataFrame, group_col: str, value_col: str, left_col: str, right_col: str
) -> DataFrame:
    """Return the sample sizes and ``ks_distance`` for each group with two non-empty samples.

    ``counts_df`` has one row per group and distinct value, with its frequency in each sample in
    ``left_col`` and ``right_col``. The CDF difference is accumulated within range partitions. Each
    partition is reduced to its min, max and total, and only these summaries are combined.
    """
    counts_df = materialize(counts_df)
    sizes_df = counts_df.groupBy(group_col).agg(
        F.sum(left_col).alias("_left"), F.sum(right_col).alias("_right")
    )
    partitioned_df = (
        join_lookup(counts_df, sizes_df.filter("_left > 0 AND _right > 0"), [group_col])
        .repartitionByRange(group_col, value_col)
        .withColumn("_range", F.spark_partition_id())
    )

    def cumulative_window(*partition_cols: str, order_col: str) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def cdf_difference(n_left: Column, n_right: Column) -> Column:
        return n_left / F.col("_left") - n_right / F.col("_right")

    range_window = cumulative_window(group_col, "_range", order_col=value_col)
    running_diff = cdf_difference(
        F.sum(left_col).over(range_window), F.sum(right_col).over(range_window)
    )
    partition_stats_df = (
        partitioned_df.withColumn("_gap", running_diff)
        .groupBy(group_col, "_range", "_left", "_right")
        .agg(
            F.min("_gap").alias("_lowest"),
            F.max("_gap").alias("_highest"),
            cdf_difference(F.sum(left_col), F.sum(right_col)).alias("_total"),
        )
    )
    offset = F.col("_start")
    return (
        partition_stats_df.withColumn(
            "_start",
            F.sum("_total").over(cumulative_window(group_col, order_col="_range"))
            - F.col("_total"),
        )
        .groupBy(
            group_col, F.col("_left").alias(left_col), F.col("_right").alias(right_col)
        )
        .agg(
            F.max(
                F.greatest(
                    F.abs(offset + F.col("_lowest")), F.abs(offset + F.col("_highest"))
                )
            ).alias("ks_distance")
        )
    )
