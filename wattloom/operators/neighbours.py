"""Approximate nearest-neighbour search with an adaptive number of probes.

Candidates are clustered into regions with k-means, and each region into smaller cells. A query is
compared with the candidates in the cells with the nearest centroids. The number of cells to probe
is tuned by measuring recall against a brute-force search on a sample of queries.
Large cells are split into tiles to bound the number of queries and candidates per task.
"""

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.operators.kmeans import fit_sample, sample_points, squared_distances
from wattloom.sources.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of regions, and of cells per region. Only their centroids are collected or
# broadcast.
_MAX_SPLIT = 512

# Up to this limit, Spark applies a per-group top-N filter before the shuffle.
_MAX_REGION_SAMPLE = 1000

_SAMPLES_PER_CENTROID = 8
_KMEANS_ITERATIONS = 3

# Coordinates are clipped to this magnitude during cell assignment so squared distances stay finite.
_MAX_COORDINATE = 1e150

# Query sample size and target recall for tuning, chosen so unsampled queries reach 90% recall.
_RECALL_SAMPLE_SIZE = 256
_TARGET_RECALL = 0.97

DEFAULT_PROBES = 16
DEFAULT_CELL_ROWS = 32


class _Centroids(NamedTuple):
    """Region centroids and the cell centroids within each region."""

    regions: np.ndarray
    cells: list[np.ndarray]


def find_nearest_neighbours(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    probes: int = DEFAULT_PROBES,
    cell_rows: int = DEFAULT_CELL_ROWS,
    tile_rows: int = 2048,
) -> DataFrame:
    """Find each query's ``k`` nearest candidates, searching at least its ``probes`` nearest cells.

    Both inputs need a long ``id`` and a ``vector`` of finite doubles. The result has ``query_id``,
    a 1-based ``rank``, ``candidate_id`` and the exact Euclidean ``distance``. Ties are broken by
    lowest id.
    """
    distinct_df = materialize(_deduplicate_vectors(candidates_df, k))
    if distinct_df.isEmpty():
        schema = "query_id BIGINT, rank INT, candidate_id BIGINT, distance DOUBLE"
        return queries_df.sparkSession.createDataFrame([], schema)
    return _search_cells(
        *assign_to_cells(queries_df, distinct_df, max(probes, k), cell_rows, k),
        k,
        tile_rows
    )


def assign_to_cells(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    probes: int = DEFAULT_PROBES,
    cell_rows: int = DEFAULT_CELL_ROWS,
    k: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Return one row per query and probed ``cell``, and each distinct candidate with its cell."""
    regions = _fit_regions(
        candidates_df, min(_MAX_SPLIT, math.isqrt(candidates_df.count()))
    )
    centroids = _split_regions(candidates_df, regions, cell_rows)
    assigned_df = materialize(_with_nearest_cells(candidates_df, centroids, 1))
    index_df = assigned_df.withColumn("cell", F.col("cells")[0]).drop("cells")
    queries_df = materialize(queries_df)
    probes_df = _with_nearest_cells(
        queries_df, centroids, _tune_probes(queries_df, index_df, centroids, probes, k)
    )
    return (
        materialize(probes_df).select("id", "vector", F.explode("cells").alias("cell")),
        index_df,
    )


def _tune_probes(
    queries_df: DataFrame,
    index_df: DataFrame,
    centroids: _Centroids,
    probes: int,
    k: int,
) -> int:
    """Increase ``probes`` until a sample of queries reaches the target recall."""
    query_sample = (
        queries_df.orderBy(F.xxhash64("id"), "id").limit(_RECALL_SAMPLE_SIZE).toArrow()
    )
    if not query_sample.num_rows:
        return probes

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_tile(query_sample, pa.table(batch), k).to_batches()

    distance_window = Window.partitionBy("query_id").orderBy("distance", "ids")
    ground_truth = (
        index_df.select("vector", F.col("cell").alias("ids"))
        .mapInArrow(search_batches, "query_id BIGINT, ids INT, distance DOUBLE")
        .withColumn("rank", F.row_number().over(distance_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "ids")
        .collect()
    )
    query_ids = query_sample["id"].to_pylist()
    matrix = _clip_coordinates(_to_matrix(query_sample["vector"]))
    while probes < sum(map(len, centroids.cells)):
        probed = dict(zip(query_ids, _find_nearest_cells(matrix, *centroids, probes)))
        if (
            np.mean([cell in probed[query_id] for query_id, cell in ground_truth])
            >= _TARGET_RECALL
        ):
            break
        probes = math.ceil(1.5 * probes)
    return probes


def _deduplicate_vectors(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return each distinct vector with its ``k`` lowest ``ids``; no other id can be in the top k.

    Spark also applies this limit before the shuffle, so heavily duplicated vectors cause no skew.
    """
    id_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    top_k_df = candidates_df.withColumn("place", id_rank).filter(F.col("place") <= k)
    return top_k_df.groupBy("vector").agg(
        F.min("id").alias("id"), F.collect_list("id").alias("ids")
    )


def _fit_regions(points_df: DataFrame, n_regions: int) -> _Centroids:
    sample, _ = sample_points(
        points_df, "vector", n_regions * _SAMPLES_PER_CENTROID, seed=0
    )
    regions = _fit_centroids(sample, n_regions)
    return _Centroids(regions, list(regions[:, None]))


def _split_regions(
    points_df: DataFrame, centroids: _Centroids, cell_rows: int
) -> _Centroids:
    """Split each region into cells in proportion to its size, fitting a sample on an executor."""

    def fit_cells(sample: pa.Table) -> pa.Table:
        n_cells = min(_MAX_SPLIT, math.ceil(sample["count"][0].as_py() / cell_rows))
        cell_centroids = _fit_centroids(
            _to_matrix(sample.sort_by("id")["vector"]), n_cells
        )
        return pa.table(
            {"region": sample["region"][:1], "cells": [cell_centroids.ravel()]}
        )

    region = F.floor(F.col("cells")[0] / _MAX_SPLIT)
    assigned_df = materialize(
        _with_nearest_cells(points_df, centroids, 1).withColumn("region", region)
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.xxhash64("id"))
    )
    splits = (
        assigned_df.withColumn("draw", sample_rank)
        .filter(F.col("draw") <= _MAX_REGION_SAMPLE)
        .join(F.broadcast(assigned_df.groupBy("region").count()), "region")
        .groupBy("region")
        .applyInArrow(fit_cells, "region BIGINT, cells ARRAY<DOUBLE>")
        .toArrow()
    )
    cell_centroids = list(centroids.cells)
    for region_id, values in zip(
        splits["region"].to_pylist(), splits["cells"].to_numpy()
    ):
        cell_centroids[region_id] = values.reshape(-1, centroids.regions.shape[1])
    return centroids._replace(cells=cell_centroids)


def _fit_centroids(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    weights = np.ones(len(sample))
    rng = np.random.default_rng(0)
    return fit_sample(
        _clip_coordinates(sample), weights, n_centroids, rng, _KMEANS_ITERATIONS
    )


def _search_cells(
    probes_df: DataFrame, index_df: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return each query's ``k`` nearest candidates in its probed cells, ranked by distance."""

    def count_splits(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_rows).alias(output_col)
        )

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return df.join(F.broadcast(grid_df), "cell").withColumns(
            {
                salt_col: F.pmod(F.xxhash64("id"), salt_col),
                replica_col: F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1)),
            }
        )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k)

    # Small enough to broadcast: one row per cell, so at most ``_MAX_SPLIT`` squared.
    grid_df = count_splits(probes_df, "query_part").join(
        count_splits(index_df, "candidate_part"), "cell"
    )
    tile_keys = ["cell", "query_part", "candidate_part"]
    matches_df = (
        assign_tiles(probes_df, "query_part", "candidate_part")
        .groupBy(*tile_keys)
        .cogroup(
            assign_tiles(index_df, "candidate_part", "query_part").groupBy(*tile_keys)
        )
        .applyInArrow(
            search_tile, "query_id BIGINT, ids ARRAY<BIGINT>, distance DOUBLE"
        )
    )
    distance_window = Window.partitionBy("query_id").orderBy("distance", "candidate_id")
    return (
        matches_df.withColumn("candidate_id", F.explode("ids"))
        .withColumn("rank", F.row_number().over(distance_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "candidate_id", "distance")
    )


def _search_tile(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    k = min(k, candidate_table.num_rows)
    query_idx = np.repeat(np.arange(query_table.num_rows), k)
    match_idx, distances = query_idx, np.empty(0)
    if len(query_idx):
        queries = _to_matrix(query_table["vector"])
        candidates = _to_matrix(candidate_table["vector"])
        sq_distances = squared_distances(
            _clip_coordinates(queries), _clip_coordinates(candidates)
        )
        match_idx = np.argpartition(sq_distances, k - 1, axis=1)[:, :k].ravel()
        distances = np.hypot.reduce(
            queries[query_idx] - candidates[match_idx], axis=1, initial=0
        )
    return pa.table(
        {
            "query_id": query_table["id"].take(query_idx),
            "ids": candidate_table["ids"].take(match_idx),
            "distance": distances,
        }
    )


def _with_nearest_cells(
    points_df: DataFrame, centroids: _Centroids, n_cells: int
) -> DataFrame:
    """Add ``cells``: each point's ``n_cells`` nearest cells in its ``n_cells`` nearest regions."""
    centroids_bc = points_df.sparkSession.sparkContext.broadcast(tuple(centroids))

    @F.arrow_udf("array<int>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        nearest = _find_nearest_cells(
            _clip_coordinates(_to_matrix(vectors)), *centroids_bc.value, n_cells
        )
        return pa.array(
            [cell_ids[cell_ids >= 0] for cell_ids in nearest], pa.list_(pa.int32())
        )

    return points_df.withColumn("cells", nearest_cells("vector"))


def _find_nearest_cells(
    points: np.ndarray,
    region_centroids: np.ndarray,
    cell_centroids: list[np.ndarray],
    n_cells: int,
) -> np.ndarray:
    """Return one row of cell ids per point, sorted nearest first and padded with -1."""
    nearest_regions = np.argsort(
        squared_distances(points, region_centroids), stable=True
    )[:, :n_cells]
    best_ids = np.full((len(points), n_cells), -1)
    best_distances = np.full((len(points), n_cells), np.inf)
    for region in np.unique(nearest_regions):
        rows = np.flatnonzero((nearest_regions == region).any(axis=1))
        cell_ids = np.tile(
            region * _MAX_SPLIT + np.arange(len(cell_centroids[region])), (len(rows), 1)
        )
        distances = np.hstack(
            [
                best_distances[rows],
                squared_distances(points[rows], cell_centroids[region]),
            ]
        )
        order = np.argsort(distances, stable=True)[:, :n_cells]
        best_distances[rows] = np.take_along_axis(distances, order, axis=1)
        best_ids[rows] = np.take_along_axis(
            np.hstack([best_ids[rows], cell_ids]), order, axis=1
        )
    return best_ids


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _clip_coordinates(matrix: np.ndarray) -> np.ndarray:
    return matrix.clip(-_MAX_COORDINATE, _MAX_COORDINATE)
