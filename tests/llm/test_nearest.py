"""Test the random-projection forest against brute-force nearest neighbour search."""

import numpy as np
import pytest

from tests.llm.corpus import read_input_rows, with_conflicting_columns
from tests.support import INF, NAN, data_dir, create_df, collect_sorted
from wattloom.llm import queries
from wattloom.llm.nearest import build_index, nearest_neighbours

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def validate_and_compute_recall(neighbours_df, matrix, query_stride):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows, hits = collect_sorted(neighbours_df), []
    for query_id in range(0, len(unit_vectors), query_stride):
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -2
        _, ranks, ids, scores = zip(*(row for row in rows if row[0] == query_id))
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(cosines[list(ids)], abs=1e-12)
        hits += [n in ids for n in np.argsort(-cosines.round(12), kind="stable")[:5]]
    return np.mean(hits)


def test_query_recall(spark):
    rows = sorted(read_input_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    assert (
        validate_and_compute_recall(
            queries.nearest_embeddings(spark, data_dir("sf0.1")), matrix, 50
        )
        >= 0.9
    )


def test_sampled_forest_recall_with_multiple_tiles_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 24))[rng.integers(40, size=6000)]
    matrix += 0.3 * rng.normal(size=matrix.shape)
    matrix[::3] = matrix[0]
    vectors_df = create_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors_df, sample_rows=2500)
    assert index.rows.count() == 6000 and index.probes < index.forest.n_leaves / 50
    neighbours_df = nearest_neighbours(
        index, vectors_df.filter("vec_id % 20 = 0"), tile_rows=1500
    )
    assert validate_and_compute_recall(neighbours_df, matrix, 20) >= 0.9
    assert [row[2] for row in collect_sorted(neighbours_df.filter("query_id = 0"))] == [
        3,
        6,
        9,
        12,
        15,
    ]


def test_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [-INF, 1.0]]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1e-300]),
        (1, [-3.0, 4.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(create_df(spark, rows, VECTORS_SCHEMA))
    neighbours_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id NOT IN (1, 2, 3)")
    )
    assert collect_sorted(neighbours_df) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, -0.6),
    ]


@pytest.mark.parametrize("stored, asked", [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_when_no_neighbours_exist(spark, stored, asked):
    vectors_df, queries_df = (
        create_df(spark, [(0, [1.0, 2.0])] * n, VECTORS_SCHEMA) for n in (stored, asked)
    )
    assert nearest_neighbours(build_index(vectors_df), queries_df).collect() == []
