"""Approximate nearest neighbour search by cosine similarity, using random-projection trees.

The hyperplanes are fitted on a bounded sample, and every vector is assigned to one leaf per tree.
Each query traverses the forest once and is routed only to the leaves it probes, whose vectors are
scored exactly. Adjacent small leaves are shuffled together as one cell. Oversized cells are split
into tiles by a hash of the id, so each task handles a bounded number of queries and vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from wattloom.llm.forest import Forest, build_forest, probes_for_recall
from wattloom.llm.sharing import broadcast_with_code
from wattloom.llm.texts import to_list_array
from wattloom.sources.scratch import materialize

NEIGHBOURS = 5
TREES = 8
SAMPLE_ROWS = 17_000
TARGET_RECALL = 0.98
TILE_ROWS = 16_000

_LEAF_SIZE = 32
_VALIDATION_QUERIES = 256

# A tile holds this many times fewer queries than vectors, to allow for their leaf lists and pairs.
_QUERY_WEIGHT = 8

# Rounding in matrix products varies by row, so near ties are kept until the final scoring.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorIndex:
    """A forest, the indexed ``rows`` with their ``leaves``, and the probe count for top ``k``."""

    forest: Forest
    rows: DataFrame
    k: int
    probes: int


def build_index(
    vectors: DataFrame,
    k: int = NEIGHBOURS,
    num_trees: int = TREES,
    sample_rows: int = SAMPLE_ROWS,
    target_recall: float = TARGET_RECALL,
    seed: int = 0,
) -> VectorIndex:
    """Index rows of ``vec_id`` and ``embedding`` for ``k``-nearest-neighbour search.

    The forest is fitted on at most ``sample_rows`` vectors. Some are held out as validation queries
    and checked against brute-force search to find the probe count that reaches ``target_recall``.

    Rows are dropped if the id is null, or the vector is null, all zeros or contains a null or
    non-finite value. Duplicate ids keep the greatest vector. Short vectors are zero-padded.
    """
    valid_df = materialize(_clean_vectors(vectors))
    num_rows, dimension = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    bucket = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(max(num_rows, 1)))
    sample_df = (
        valid_df.where(bucket < 2 * sample_rows)
        .orderBy(bucket, "vec_id")
        .limit(sample_rows)
    )
    sample = _to_unit_vectors(sample_df.toArrow()["embedding"], dimension or 1)
    sample = np.random.default_rng(seed).permutation(
        np.unique(sample.round(9) + 0.0, axis=0)
    )
    validation, train = np.split(sample, [min(_VALIDATION_QUERIES, len(sample) // 4)])
    forest = build_forest(train, num_trees, max(_LEAF_SIZE, k + 1), seed)
    probes = probes_for_recall(forest, train, validation, k, target_recall)
    forest_bc = broadcast_with_code(vectors.sparkSession, forest)

    @F.arrow_udf("array<int>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        leaves = forest_bc.value.leaves_of(_to_unit_vectors(embeddings, dimension))
        return to_list_array(leaves.ravel(), [num_trees] * len(leaves))

    indexed = materialize(valid_df.withColumn("leaves", assign_leaves("embedding")))
    return VectorIndex(forest, indexed, k, probes)


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``k`` rows per query of ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``score`` is the cosine similarity. Queries have the same schema and filtering as the indexed
    vectors. A query never matches its own id, and ties go to the smaller id.
    """
    forest_bc = broadcast_with_code(queries.sparkSession, index.forest)
    k, probes, (_, width, dimension) = index.k, index.probes, index.forest.normals.shape
    leaves_per_cell = max(width >> (index.rows.count() // tile_rows).bit_length(), 1)

    @F.arrow_udf("array<array<int>>")
    def route_queries(embeddings: pa.Array) -> pa.Array:
        def get_leaves_by_cell(unit_vector: np.ndarray) -> list[list[int]]:
            leaves = sorted(
                islice(forest_bc.value.search(unit_vector[:dimension]), probes)
            )
            return [
                list(group)
                for _, group in groupby(leaves, lambda leaf: leaf // leaves_per_cell)
            ]

        routes = map(get_leaves_by_cell, _to_unit_vectors(embeddings, dimension))
        return pa.array(routes, pa.list_(pa.list_(pa.int32())), size=len(embeddings))

    def rerank(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _rerank(query_table, vector_table, k)

    cell = F.floor(F.col("leaves")[0] / leaves_per_cell)
    routed = materialize(
        _clean_vectors(queries).withColumn("leaves", route_queries("embedding"))
    )
    query_df = routed.withColumn("leaves", F.explode("leaves")).withColumn("cell", cell)
    exploded_leaves = F.explode(F.transform("leaves", lambda leaf: F.array(leaf)))
    vector_df = index.rows.withColumn("leaves", exploded_leaves).withColumn(
        "cell", cell
    )
    tiles = _cogroup_tiles(query_df, vector_df, tile_rows)
    candidates = tiles.applyInArrow(rerank, "query_id long, vec_id long, score double")
    pairs = candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _cogroup_tiles(
    query_df: DataFrame, vector_df: DataFrame, tile_rows: int
) -> PandasCogroupedOps:
    """Cogroup every query partition with every vector partition within each cell."""

    def count_parts(df: DataFrame, weight: int, col_name: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") * weight / tile_rows).alias(col_name)
        )

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        tile_cols = {
            salt_col: F.pmod(F.xxhash64("vec_id"), salt_col),
            replica_col: F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1)),
        }
        return (
            df.join(F.broadcast(grid), "cell")
            .withColumns(tile_cols)
            .groupBy(*grid.columns)
        )

    # Safe to broadcast: at most one row per leaf of the forest.
    grid = count_parts(query_df, _QUERY_WEIGHT, "query_part").join(
        count_parts(vector_df, 1, "vector_part"), "cell"
    )
    query_groups = group_by_tile(query_df, "query_part", "vector_part")
    return query_groups.cogroup(group_by_tile(vector_df, "vector_part", "query_part"))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = vectors.where(
        is_finite & F.exists("embedding", lambda x: x != 0)
    ).dropna(subset="vec_id")
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    return valid_df.groupBy(vec_id).agg(F.max("embedding").alias("embedding"))


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Zero-pad to at least ``dimension`` columns; scale rows by powers of two to avoid overflow."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    matrix = _to_scaled_matrix(embeddings, dimension)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_leaf(table: pa.Table) -> dict[int, np.ndarray]:
    leaves = pc.list_flatten(table["leaves"]).to_numpy()
    row_indices = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["leaves"]).to_numpy()
    )
    order = np.argsort(leaves)
    leaf_ids, starts = np.unique(leaves[order], return_index=True)
    return dict(zip(leaf_ids.tolist(), np.split(row_indices[order], starts[1:])))


def _positions_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each entry's 0-based position within its group. ``groups`` must be sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _drop_excess_duplicates(table: pa.Table, k: int) -> pa.Table:
    """Keep the ``k + 1`` smallest ids among duplicate vectors; no others can be in a top ``k``."""
    group_ids = np.unique(
        _to_scaled_matrix(table["embedding"], 1), axis=0, return_inverse=True
    )[1].ravel()
    order = np.lexsort((table["vec_id"].to_numpy(), group_ids))
    return table.take(order[_positions_within_groups(group_ids[order]) <= k])


def _candidate_pairs(
    query_table: pa.Table, vector_table: pa.Table, dimension: int, k: int
) -> Iterator[np.ndarray]:
    """Yield candidate pairs per leaf, pruning those outscored by ``k + 1`` vectors of one leaf.

    Only the leaves processed so far count towards pruning.
    """
    queries = _to_unit_vectors(query_table["embedding"], dimension)
    vectors = _to_unit_vectors(vector_table["embedding"], dimension)
    vectors_by_leaf = _group_by_leaf(vector_table)
    thresholds = np.full(len(query_table), -np.inf)
    for leaf, query_rows in _group_by_leaf(query_table).items():
        if (vector_rows := vectors_by_leaf.get(leaf)) is not None:
            scores = queries[query_rows] @ vectors[vector_rows].T
            if len(vector_rows) > k:
                thresholds[query_rows] = np.maximum(
                    thresholds[query_rows], np.sort(scores)[:, -k - 1] - _TOLERANCE
                )
            query_idx, vector_idx = np.nonzero(scores >= thresholds[query_rows, None])
            yield query_rows[query_idx] * len(vector_table) + vector_rows[vector_idx]


def _rerank(query_table: pa.Table, vector_table: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` vectors from its probed leaves within one tile."""
    vector_table = _drop_excess_duplicates(vector_table, k)
    sizes = (
        pc.list_value_length(table["embedding"]).to_numpy()
        for table in (query_table, vector_table)
    )
    dimension = max(size.max(initial=1) for size in sizes)
    pairs = np.concatenate(
        [np.empty(0, int), *_candidate_pairs(query_table, vector_table, dimension, k)]
    )
    query_idx, vector_idx = np.divmod(pairs, max(len(vector_table), 1))
    query_ids = query_table["vec_id"].to_numpy()[query_idx]
    vec_ids = vector_table["vec_id"].to_numpy()[vector_idx]

    queries = _to_scaled_matrix(query_table["embedding"], dimension)
    vectors = _to_scaled_matrix(vector_table["embedding"], dimension)
    dot_products = sum(
        a[query_idx] * b[vector_idx] for a, b in zip(queries.T.copy(), vectors.T.copy())
    )
    norms = (
        np.linalg.norm(queries, axis=1)[query_idx]
        * np.linalg.norm(vectors, axis=1)[vector_idx]
    )
    scores = dot_products / norms
    order = np.lexsort((vec_ids, -scores, query_idx))
    order = order[query_ids[order] != vec_ids[order]]
    top_k = order[_positions_within_groups(query_idx[order]) < k]
    return pa.table(
        {"query_id": query_ids[top_k], "vec_id": vec_ids[top_k], "score": scores[top_k]}
    )
