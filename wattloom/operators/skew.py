"""Skew-aware aggregations and joins for data where a few keys account for most rows.

Heavy keys are detected from a small sample, and only their rows get special handling. The sample
affects only the query plan: every row is processed and the result is the same regardless of which
keys are detected. Sampling runs eagerly, when these functions are called.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from wattloom.settings import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    GROUPED_ROWS_PER_TASK,
    HEAVY_KEY_ROWS,
)

# Caps the size of heavy-key broadcasts. A key outside the top N accounts for less than 1/N of the
# rows, which is too few to cause skew.
MAX_HEAVY_KEYS = 100_000

# Expected number of sampled rows for a key exactly at the heavy-key threshold.
_SAMPLES_PER_HEAVY_KEY = 100

_N_SALTS = 256

_FIELD_BYTES = 8
_ASSUMED_BYTES = 256

_Reduction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HeavyKeys:
    """A materialized set of up to ``MAX_HEAVY_KEYS`` keys, used to split off skewed rows."""

    keys: DataFrame

    def heavy(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a heavy key."""
        return self._divide(df, "left_semi")

    def light(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not match a heavy key."""
        return self._divide(df, "left_anti")

    def _divide(self, df: DataFrame, how: str) -> DataFrame:
        key_cols = self.keys.columns
        keys_df = self.keys.toDF(*(f"_heavy_{name}" for name in key_cols))
        conditions = [
            F.col(name).eqNullSafe(F.col(f"_heavy_{name}")) for name in key_cols
        ]
        return df.join(F.broadcast(keys_df), conditions, how)


def _get_sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLES_PER_HEAVY_KEY / HEAVY_KEY_ROWS.value(spark))


def in_skew_sample(spark: SparkSession) -> Column:
    """Return a predicate that selects the random sample used to detect heavy keys."""
    return F.rand(seed=0) < _get_sample_fraction(spark)


def find_heavy_keys(
    df: DataFrame, keys: Sequence[str], sample_df: DataFrame | None = None
) -> HeavyKeys | None:
    """Return the keys estimated to exceed ``HEAVY_KEY_ROWS`` rows, or None if there are none.

    To avoid an extra scan, a job that already scans the data can pass the rows matching
    ``in_skew_sample`` as ``sample_df``.
    """
    spark = df.sparkSession
    counts = (
        (sample_df or df.select(*keys).sample(_get_sample_fraction(spark), seed=0))
        .groupBy(*keys)
        .count()
    )
    heavy_counts = counts.filter(
        F.col("count") > HEAVY_KEY_ROWS.value(spark) * _get_sample_fraction(spark)
    )
    top_keys = heavy_counts.orderBy(F.desc("count")).limit(MAX_HEAVY_KEYS).select(*keys)
    arrow_table = top_keys.toArrow()
    if arrow_table.num_rows == 0:
        return None
    return HeavyKeys(df.sparkSession.createDataFrame(arrow_table, top_keys.schema))


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the partition count for at most about ``GROUPED_ROWS_PER_TASK`` rows per task.

    The count is a multiple of the number of cores. Spark sizes partitions by compressed shuffle
    bytes and never exceeds its configured partition count, so it cannot bound a stage whose
    in-memory size is many times larger.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return cores * max(
        math.ceil(df.count() / (cores * GROUPED_ROWS_PER_TASK.value(spark))), 1
    )


def _preaggregate_heavy_keys(
    df: DataFrame, keys: Sequence[str], reduce_fn: _Reduction
) -> DataFrame:
    """Pre-aggregate the rows of heavy keys so that a shuffle on ``keys`` is not skewed.

    The aggregation combines rows map-side. Other rows skip it, since it would add cost while
    barely reducing their number.
    """
    heavy_keys = find_heavy_keys(df, keys)
    return (
        heavy_keys.light(df).unionByName(reduce_fn(heavy_keys.heavy(df)))
        if heavy_keys
        else df
    )


def reduce_clustered(
    df: DataFrame, reduce_fn: _Reduction, cluster_by: Sequence[str]
) -> DataFrame:
    """Apply a grouped reduction, partitioning the result by a subset of its grouping keys.

    Downstream windows and aggregations over ``cluster_by`` need no further shuffle. Heavy keys
    are pre-aggregated, so ``reduce_fn`` must return the same result when part of its input has
    already been reduced.
    """
    return reduce_fn(
        _preaggregate_heavy_keys(df, cluster_by, reduce_fn).repartition(*cluster_by)
    )


def deduplicate_by_rank(
    df: DataFrame,
    cluster_by: Sequence[str],
    secondary_keys: Sequence[str],
    rank_by: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Keep the highest ``rank_by`` values per non-null (``cluster_by``, ``secondary_keys``) key.

    Nulls rank lowest. The result is partitioned by ``cluster_by`` and sorted by the full key, so
    downstream windows and aggregations over ``cluster_by`` need no further shuffle or sort. Spark
    chooses the partition count unless ``num_partitions`` is set.
    """
    keys = [*cluster_by, *secondary_keys]

    def keep_top_ranked(versions: DataFrame) -> DataFrame:
        top_ranked = versions.groupBy(*keys).agg(
            F.max(F.struct(*rank_by)).alias("greatest")
        )
        return top_ranked.select(*keys, "greatest.*")

    window = Window.partitionBy(*cluster_by).orderBy(*secondary_keys, *rank_by)
    matches_next = (
        F.lead(name).over(window) == F.col(name)
        for name in secondary_keys or cluster_by
    )
    preaggregated = _preaggregate_heavy_keys(
        df.select(*keys, *rank_by), cluster_by, keep_top_ranked
    )
    return (
        (
            preaggregated.repartition(num_partitions, *cluster_by)
            if num_partitions
            else preaggregated
        )
        .withColumn("_outranked", reduce(and_, matches_next))
        .filter("_outranked IS NOT TRUE")
        .drop("_outranked")
    )


def fits_broadcast(df: DataFrame, size: int | None = None) -> bool:
    """Check whether a DataFrame is within the ``BROADCAST_ROWS`` and ``BROADCAST_BYTES`` limits.

    The data is scanned unless ``size`` gives an upper bound on its row count. In that case, each
    variable-length value is assumed to take at most ``_ASSUMED_BYTES``.
    """
    spark, fields = df.sparkSession, df.schema.fields
    size_exprs = [
        expr
        for field in fields
        if (expr := _estimate_variable_bytes(field)) is not None
    ]
    if size is None:
        size, variable_bytes = df.select(
            F.count("*"), F.sum(sum(size_exprs, F.lit(0)))
        ).first()
    else:
        variable_bytes = size * len(size_exprs) * _ASSUMED_BYTES
    n_bytes = size * _FIELD_BYTES * (len(fields) + 1) + (variable_bytes or 0)
    return size <= BROADCAST_ROWS.value(spark) and n_bytes <= BROADCAST_BYTES.value(
        spark
    )


def _estimate_variable_bytes(field: StructField) -> Column | None:
    """Estimate a field's variable-length bytes per row, or return None for fixed-width types."""
    data_type = field.dataType
    if isinstance(data_type, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(field.name))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.zeroifnull(F.array_size(field.name)) * _FIELD_BYTES
    if isinstance(data_type, ArrayType | MapType | StructType):
        return F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return None


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    size: int | None = None,
) -> DataFrame:
    """Inner or left join a possibly skewed DataFrame to a lookup table with one row per key.

    The lookup table is broadcast if it is small enough. Otherwise only its heavy-key entries are
    broadcast, to avoid shuffling the skewed rows, and the rest use a shuffle join.
    Pass ``size``, an upper bound on the lookup table's row count, to skip counting it.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup_df, size):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    heavy_keys = find_heavy_keys(df, join_keys)
    if not heavy_keys:
        return df.join(lookup_df, join_keys, how)
    heavy_joined = heavy_keys.heavy(df).join(
        F.broadcast(heavy_keys.heavy(lookup_df)), join_keys, how
    )
    return (
        heavy_keys.light(df).join(lookup_df, join_keys, how).unionByName(heavy_joined)
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join on low-cardinality keys, where every key is heavy.

    The lookup table is broadcast if it is small enough. Otherwise it is replicated once per salt
    value, and ``df`` is salted with a hash of its ``spread_by`` column.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys))
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), _N_SALTS))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_N_SALTS - 1)))
    )
    return salted.join(replicated, [*join_keys, "_salt"]).drop("_salt")
