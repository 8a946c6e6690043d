"""Per-group Huber regression: squared loss for small residuals, absolute loss for large ones.

Fitting makes repeated passes over a group's rows until it converges. Small groups are fitted in
batches inside a task. A heavy (skewed) group is never loaded into one task; instead, each pass runs
as a Spark aggregation. Both paths use the same damped Newton solver.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.least_squares import RELATIVE_NOISE_TOLERANCE, RANK_TOLERANCE
from wattloom.operators.skew import HeavyKeys, find_heavy_keys
from wattloom.sources.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_PASSES = 1000
_MIN_DAMPING = 1e-9

# Groups are fitted in chunks of about this many rows to bound task memory.
_CHUNK_ROWS = 200_000

_FIT_SCHEMA = "n_rows BIGINT, coefficients ARRAY<DOUBLE>, loss DOUBLE"

# One pass over the selected groups. Takes the group indices, their coefficients and the Huber
# threshold, and returns a row of sums per group: the loss, the negative gradient, and the upper
# triangles of the Hessian terms from inliers and from reweighted outliers.
_AggregationPass = Callable[[np.ndarray, np.ndarray, float], np.ndarray]


def fit_huber(
    df: DataFrame,
    keys: Sequence[str],
    regressors: Sequence[str],
    target: str,
    threshold: float,
) -> DataFrame:
    """Fit each group, returning ``n_rows``, ``coefficients`` (intercept first) and minimum ``loss``.

    The loss for a residual ``e`` is ``e**2 / 2`` up to ``threshold`` and linear beyond it. Groups
    with linearly dependent regressors are dropped. Keys and values must be non-null. The job fails
    if any fit does not converge.
    """
    df = df.select(*keys, *regressors, target)
    heavy_keys = find_heavy_keys(df, keys)
    fits_df = _fit_in_tasks(
        heavy_keys.light(df) if heavy_keys else df, list(keys), threshold
    )
    if heavy_keys:
        values = F.array(F.lit(1.0), *regressors, target).alias("values")
        heavy_df = materialize(heavy_keys.heavy(df)).select(*keys, values)
        fits_df = fits_df.unionByName(
            _fit_by_aggregation(heavy_df, heavy_keys, len(regressors) + 1, threshold)
        )
    return fits_df


def _fit_in_tasks(df: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_group_aligned_chunks(batches, keys):
            yield from _fit_chunk(chunk, keys, threshold).to_batches()

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_df.mapInArrow(
        fit_batches, f"{df.select(*keys).schema.toDDL()}, {_FIT_SCHEMA}"
    )


def _iter_group_aligned_chunks(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    """Combine key-sorted batches into chunks that end on group boundaries."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _CHUNK_ROWS:
            table = pa.Table.from_batches(buffer)
            if last_group_start := _find_group_starts(table, keys)[-1]:
                yield table.slice(0, last_group_start)
                buffer = table.slice(last_group_start).to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _find_group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    columns = (table[key].to_numpy() for key in keys)
    key_changed = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return np.flatnonzero(np.concatenate([[True], key_changed]))


def _fit_chunk(chunk: pa.Table, keys: list[str], threshold: float) -> pa.Table:
    group_starts = _find_group_starts(chunk, keys)
    sizes = np.diff(group_starts, append=len(chunk))
    values = np.vstack([np.ones(len(chunk)), *chunk.drop_columns(keys).columns])
    pairs = list(zip(*np.triu_indices(len(values) - 1)))

    def run_pass(
        group_ids: np.ndarray, coefficients: np.ndarray, delta: float
    ) -> np.ndarray:
        selected = values.compress(
            np.repeat(np.isin(np.arange(len(sizes)), group_ids), sizes), axis=1
        )
        x, counts = selected[:-1], sizes[group_ids]
        residual = selected[-1] - (x * np.repeat(coefficients.T, counts, axis=1)).sum(
            axis=0
        )
        clipped = np.clip(residual, -delta, delta)
        is_inlier = clipped == residual
        weight = np.divide(
            clipped, residual, out=np.zeros_like(residual), where=~is_inlier
        )
        hessian_terms = (
            weighted_x[i] * x[j]
            for weighted_x in (x * is_inlier, x * weight)
            for i, j in pairs
        )
        terms = chain([clipped * (residual - clipped / 2)], x * clipped, hessian_terms)
        offsets = np.cumsum(counts) - counts
        return np.column_stack([np.add.reduceat(term, offsets) for term in terms])

    return _minimize_huber_loss(
        chunk.select(keys).take(group_starts), run_pass, len(values) - 1, threshold
    )


def _fit_by_aggregation(
    df: DataFrame, heavy_keys: HeavyKeys, n_coefs: int, threshold: float
) -> DataFrame:
    """Fit heavy groups with Spark aggregations, collecting or broadcasting only one row per key."""
    spark = df.sparkSession
    key_table = heavy_keys.keys.toArrow()
    prediction_sql = " + ".join(
        f"values[{i}] * coefficients[{i}]" for i in range(n_coefs)
    )
    products = [f"values[{i}] * values[{j}]" for i, j in zip(*np.triu_indices(n_coefs))]
    terms = [
        "pull * (error - pull / 2)",
        *(f"values[{i}] * pull" for i in range(n_coefs)),
        *(f"if(pull = error, {product}, 0D)" for product in products),
        *(f"if(pull = error, 0D, {product} * pull / error)" for product in products),
    ]
    sums = F.expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias("sums")

    def run_pass(
        group_ids: np.ndarray, coefficients: np.ndarray, delta: float
    ) -> np.ndarray:
        coef_table = key_table.take(group_ids).append_column("number", [group_ids])
        coef_table = coef_table.append_column("coefficients", [coefficients.tolist()])
        totals_df = (
            df.join(
                F.broadcast(spark.createDataFrame(coef_table)), key_table.column_names
            )
            .withColumn("error", F.expr(f"values[{n_coefs}] - ({prediction_sql})"))
            .withColumn(
                "pull", F.greatest(F.least("error", F.lit(delta)), F.lit(-delta))
            )
            .groupBy("number")
            .agg(sums)
        )
        return np.array(totals_df.toArrow().sort_by("number")["sums"].to_pylist())

    return spark.createDataFrame(
        _minimize_huber_loss(key_table, run_pass, n_coefs, threshold)
    )


def _minimize_huber_loss(
    key_table: pa.Table, run_pass: _AggregationPass, n_coefs: int, threshold: float
) -> pa.Table:
    """Run damped Newton iterations from the least-squares fit, raising damping after a failed step.

    A damping of 1 gives an iteratively reweighted least squares (IRLS) step, which always descends.
    Near 0 it gives a Newton step, which is exact once the outliers are correctly identified.
    """
    all_group_ids = np.arange(key_table.num_rows)
    zeros = np.zeros((key_table.num_rows, n_coefs))
    _, moments, gram, _ = _unpack(run_pass(all_group_ids, zeros, np.inf), n_coefs)
    group_ids = all_group_ids[_has_full_rank(gram)]
    coefficients = _solve(gram[group_ids], moments[group_ids])
    sums = np.full((len(group_ids), 1 + n_coefs + n_coefs * (n_coefs + 1)), np.inf)
    damping = np.full(len(group_ids), 0.1)
    steps = np.zeros_like(coefficients)

    active = np.arange(len(group_ids))
    for n_passes in count():
        if not len(active):
            break
        if n_passes == _MAX_PASSES:
            group = key_table.take(group_ids[active[:1]]).to_pylist()[0]
            raise ArithmeticError(
                f"the fit of {group} has not converged in {n_passes} passes"
            )
        trial_sums = run_pass(
            group_ids[active], coefficients[active] + steps[active], threshold
        )
        improved = trial_sums[:, 0] <= sums[active, 0] * (1 + RELATIVE_NOISE_TOLERANCE)
        stalled = ~improved & (damping[active] == 1)
        coefficients[active[improved]] += steps[active[improved]]
        sums[active[improved]] = trial_sums[improved]
        damping[active] = np.clip(
            damping[active] * np.where(improved, 0.1, 8), _MIN_DAMPING, 1
        )

        loss, neg_gradient, inlier_hessian, outlier_hessian = _unpack(
            sums[active], n_coefs
        )
        steps[active] = _solve(
            inlier_hessian + damping[active, None, None] * outlier_hessian, neg_gradient
        )
        expected_gain = (
            neg_gradient
            * _solve(inlier_hessian + _MIN_DAMPING * outlier_hessian, neg_gradient)
        ).sum(axis=1)
        active = active[
            ~stalled & (np.abs(expected_gain) > RELATIVE_NOISE_TOLERANCE * (1 + loss))
        ]

    return (
        key_table.take(group_ids)
        .append_column("n_rows", pa.array(gram[group_ids, 0, 0].astype(np.int64)))
        .append_column(
            "coefficients", pa.array(list(coefficients), pa.list_(pa.float64()))
        )
        .append_column("loss", pa.array(sums[:, 0]))
    )


def _unpack(sums: np.ndarray, n_coefs: int) -> tuple[np.ndarray, ...]:
    row_idx, col_idx = np.triu_indices(n_coefs)
    hessians = np.zeros((2, len(sums), n_coefs, n_coefs))
    triangles = np.split(sums[:, 1 + n_coefs :], 2, axis=1)
    hessians[:, :, row_idx, col_idx] = hessians[:, :, col_idx, row_idx] = triangles
    return sums[:, 0], sums[:, 1 : 1 + n_coefs], *hessians


def _solve(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    regularized = matrices * (1 + RELATIVE_NOISE_TOLERANCE * np.eye(matrices.shape[-1]))
    return np.linalg.solve(regularized, vectors[..., None])[..., 0]


def _has_full_rank(gram: np.ndarray) -> np.ndarray:
    """Check rank by eliminating the intercept, then each regressor, testing residual variances."""

    def eliminate_first(matrices: np.ndarray) -> np.ndarray:
        explained = matrices[:, 1:, :1] * matrices[:, :1, 1:] / matrices[:, :1, :1]
        return matrices[:, 1:, 1:] - explained

    schur_complement = eliminate_first(gram)
    sum_squares = np.diagonal(gram, 0, 1, 2)[:, 1:]
    variances = np.diagonal(schur_complement, 0, 1, 2)
    is_independent = (variances > RANK_TOLERANCE * sum_squares).all(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        for variance in variances.T:
            is_independent &= schur_complement[:, 0, 0] > RANK_TOLERANCE * variance
            schur_complement = eliminate_first(schur_complement)
    return is_independent
