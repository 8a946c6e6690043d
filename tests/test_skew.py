"""Aggregations, joins and ordering return the same rows with or without key skew."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted
from wattloom.operators.ordering import (
    BLOCK_COLUMN,
    join_group_results,
    number_rows,
    with_lags,
    with_lags_in_blocks,
)
from wattloom.operators.skew import (
    find_heavy_keys,
    broadcast_or_salted_join,
    join_lookup,
    deduplicate_by_rank,
    reduce_clustered,
)
from wattloom.settings import HEAVY_KEY_ROWS

SCHEMA = "key INT, step INT, value DOUBLE"


def make_skewed_rows(rows_per_key: dict[int | None, int]) -> list[tuple]:
    rng = np.random.default_rng(0)
    keys = [key for key, size in rows_per_key.items() for _ in range(size)]
    return [(key, int(rng.integers(9)), float(rng.integers(5))) for key in keys]


def test_heavy_keys_split_rows_into_heavy_and_light(strained):
    df = create_df(
        strained, make_skewed_rows({0: 300, None: 150, 1: 100, 2: 1}), SCHEMA
    )
    heavy_keys = find_heavy_keys(df, ["key"])
    assert collect_sorted(heavy_keys.keys) == [(None,), (0,)]
    assert (heavy_keys.heavy(df).count(), heavy_keys.light(df).count()) == (450, 101)
    assert find_heavy_keys(heavy_keys.light(df), ["key"]) is None


def test_sampling_detects_heavy_key_in_large_input(spark):
    df = spark.range(3_000_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key")
    assert collect_sorted(find_heavy_keys(df, ["key"]).keys) == [(-1,)]


def test_clustered_reductions_match_plain_aggregation(either_session):
    def aggregate_max(df):
        return df.groupBy("key", "step").agg(F.max("value").alias("value"))

    null_value_rows = [(0, 1, None), (1, 1, None), (5, 1, None)]
    df = create_df(
        either_session,
        make_skewed_rows({0: 300, 1: 40, 2: 1}) + null_value_rows,
        SCHEMA,
    )
    expected = collect_sorted(aggregate_max(df))
    assert (
        collect_sorted(deduplicate_by_rank(df, ["key"], ["step"], ["value"]))
        == expected
    )
    assert (
        collect_sorted(deduplicate_by_rank(df, ["key", "step"], [], ["value"]))
        == expected
    )
    assert collect_sorted(reduce_clustered(df, aggregate_max, ["key"])) == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(either_session, how):
    df = create_df(
        either_session,
        make_skewed_rows({0: 300, None: 150, 9: 150, 1: 5, 2: 1}),
        SCHEMA,
    )
    lookup_df = create_df(
        either_session, [(0, "a"), (1, "b"), (3, "c")], "key INT, name STRING"
    )
    assert collect_sorted(join_lookup(df, lookup_df, ["key"], how)) == collect_sorted(
        df.join(lookup_df, "key", how)
    )


def test_broadcast_or_salted_join_matches_plain_join(either_session):
    df = create_df(either_session, make_skewed_rows({0: 200, 1: 200}), SCHEMA)
    lookup_df = create_df(
        either_session, [(0, "a"), (0, "b"), (1, "c")], "key INT, name STRING"
    )
    assert collect_sorted(
        broadcast_or_salted_join(df, lookup_df, ["key"], "step")
    ) == collect_sorted(df.join(lookup_df, "key"))


def test_rows_are_numbered_in_order_across_range_partitions(strained):
    values = [5] * 400 + list(range(300))
    numbered = number_rows(
        create_df(strained, [(value,) for value in values], "x INT"), ["x"]
    )
    assert numbered.size == len(values)
    assert collect_sorted(numbered.rows.select("position", "x")) == list(
        enumerate(sorted(values))
    )


def test_block_size_is_bounded_and_lags_match_unsplit_groups(strained):
    rows_per_key = dict(enumerate([1, 4, 100, 101, 197, 198, 200, 203, 204, 777]))
    df = create_df(
        strained, make_skewed_rows(rows_per_key) + [(99, 1, 1.0)] * 450, SCHEMA
    )
    lag_args = df, ["key"], ["step", "value"], "value", 3
    blocked_df = with_lags_in_blocks(*lag_args)
    assert collect_sorted(blocked_df.drop(BLOCK_COLUMN)) == collect_sorted(
        with_lags(*lag_args)
    )

    max_block_size = (
        blocked_df.groupBy("key", BLOCK_COLUMN)
        .count()
        .select(F.max("count"))
        .first()[0]
    )
    assert max_block_size == HEAVY_KEY_ROWS.value(strained)

    group_results = blocked_df.groupBy("key").agg(F.max("row_no").alias("last_row_no"))
    joined = (
        join_group_results(blocked_df, group_results, ["key"])
        .groupBy("key", "last_row_no")
        .count()
    )
    assert collect_sorted(joined) == [
        (key, size, size) for key, size in (rows_per_key | {99: 450}).items()
    ]
