"""Test target sizes, shard quotas and sampling for the source mix."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    read_input_rows,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import data_dir, to_pandas, collect_sorted
from wattloom.llm import queries
from wattloom.llm.mixing import (
    mix_usage,
    mixed_documents,
    plan_mix,
    shard_quota,
    source_targets,
)


def reference_targets(sizes):
    weights = pd.Series(np.resize([3, 1, 2], len(sizes)), sizes.index)
    is_capped = sizes < 0
    while True:
        remaining_budget = 1.5 * sizes.sum() - 2 * sizes[is_capped].sum()
        targets = (remaining_budget * weights / weights[~is_capped].sum()).where(
            ~is_capped, 2 * sizes
        )
        if (targets <= 2 * sizes).all():
            return targets
        is_capped |= targets > 2 * sizes


def test_query_meets_source_targets(spark):
    usage = to_pandas(queries.source_mix(spark, data_dir("sf0.01")))
    sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_input_rows("documents")
    }
    assert sorted(zip(usage.doc_id, usage["size"])) == sorted(sizes.items())
    by_source = usage.groupby("source")
    assert (usage.source_size == by_source["size"].transform("sum")).all()
    targets = reference_targets(by_source["size"].sum())
    assert usage.target.tolist() == pytest.approx(targets[usage.source].tolist())
    assert (
        (by_source.taken.sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()
    assert by_source.taken.sum().tolist() == pytest.approx(targets.tolist(), 0.002)
    assert set(usage.taken / usage["size"]) == {0, 1, 2}


@pytest.mark.parametrize("seed", range(3))
def test_meets_target_with_long_document_at_end_of_epoch(spark, seed):
    sizes = [3000, *range(1, 120)]
    docs = documents(spark, ["word " * size for size in sizes]).withColumn(
        "source", F.lit("s")
    )
    mix = plan_mix(docs, {"s": 1}, volume=1.5, max_epochs=2, seed=seed)
    usage = mix_usage(mix).collect()
    assert sum(row.taken for row in usage) == pytest.approx(1.5 * sum(sizes), abs=1)
    assert {row.taken / row.size for row in usage} == {1, 2}
    assert collect_sorted(mix.documents.select("rank")) == [
        (n,) for n in range(len(sizes))
    ]


def test_excess_is_redistributed_by_weight():
    sizes = {"a": 10, "b": 40, "c": 1000, "d": 950, "unweighted": 0}
    targets = source_targets(sizes, {"a": 5, "b": 1, "c": 1, "d": 2}, 0.25, 2)
    assert list(map(float, targets.values())) == pytest.approx(
        [20, 80, 400 / 3, 800 / 3, 0]
    )


@pytest.mark.parametrize("scale", [1, 10**7])
def test_shards_get_disjoint_ranges_with_hypergeometric_variance(scale):
    quotas = np.array([30_000, 0, 9_000, 1]) * scale
    n_shards = 301
    offsets, counts = np.swapaxes(
        [shard_quota(quotas, n, n_shards, 7) for n in range(n_shards)], 0, 1
    )
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert np.ptp(counts.sum(axis=1)) <= 1
    fraction = quotas[0] / quotas.sum()
    assert counts[:, 0].var() == pytest.approx(
        quotas.sum() / n_shards * fraction * (1 - fraction), 0.3
    )


def test_shards_are_shuffled_deterministically_by_seed(spark):
    docs = documents(spark, [generate_text(n, 5 + n % 20) for n in range(900)])

    def collect_blocks(df, seed):
        mix = plan_mix(df, {"s0": 3, "s1": 1}, 1.0, 3, shard_words=2000, seed=seed)
        return collect_sorted(mix.blocks.select("shard", "position", "key.doc_id"))

    blocks = collect_blocks(docs, 0)
    assert blocks == collect_blocks(docs.repartition(5), 0) != collect_blocks(docs, 1)
    sources = np.array([doc_id % 3 for _, _, doc_id in blocks])
    assert np.bincount(sources) / len(sources) == pytest.approx([0.75, 0.25], abs=0.02)
    assert np.mean(np.diff(sources) != 0) == pytest.approx(2 * 0.75 * 0.25, abs=0.06)
    assert np.ptp(list(Counter(shard for shard, _, _ in blocks).values())) <= 1


def test_edge_case_output_word_counts_match_reported_usage(either_session):
    docs = edge_case_documents(either_session)
    mix = queries.standard_mix(docs)
    usage = mix_usage(mix).collect()
    mixed_df = mixed_documents(docs, mix)
    assert len(usage) == len(edge_case_rows()) and mixed_df.columns == docs.columns
    reported_counts = Counter()
    output_counts = Counter()
    for row in usage:
        assert row.taken <= 2 * row.size
        reported_counts[row.doc_id, row.source] += row.taken
    for row in mixed_df.collect():
        output_counts[row.doc_id, row.source] += len(split_words(row.text))
    assert +reported_counts == +output_counts


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_words(spark, texts):
    usage = mix_usage(queries.standard_mix(documents(spark, texts))).collect()
    assert [(row.target, row.taken) for row in usage] == [(0, 0)] * len(texts)
