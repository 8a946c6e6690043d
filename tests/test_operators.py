"""Tests for statistical operators against brute-force NumPy references."""

from unittest import mock

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import (
    area_under_roc,
    assert_same_rows,
    create_df,
    to_pandas,
    collect_sorted,
)
from wattloom.operators.discriminant import assign_fold, score_out_of_fold
from wattloom.operators.distributions import compute_ks_distances
from wattloom.operators.huber import fit_huber
from wattloom.operators.least_squares import Moments, solve_least_squares, sum_moments
from wattloom.operators.neighbours import find_nearest_neighbours, assign_to_cells

POINTS_SCHEMA = "id BIGINT, vector ARRAY<DOUBLE>"


def fit_regressions(spark, groups: list[np.ndarray]):
    rows = [(key, *row) for key, group in enumerate(groups) for row in group]
    moments = Moments("test", ("a", "b", "c", "y"))
    df = create_df(spark, rows, "key INT, a DOUBLE, b DOUBLE, c DOUBLE, y DOUBLE")
    sums_df = sum_moments(df, ["key"], moments)
    return (
        solve_least_squares(sums_df, moments.scatter, "abc", "y", with_variances=True)
        .orderBy("key")
        .collect()
    )


def test_least_squares_matches_numpy(spark):
    groups = [
        np.random.default_rng(size).normal(1, 2, (size, 4)) for size in (5, 30, 400)
    ]
    for group, fit in zip(groups, fit_regressions(spark, groups), strict=True):
        design = np.column_stack([group[:, :3], np.ones(len(group))])
        slopes, (sse,), *_ = np.linalg.lstsq(design, group[:, 3])
        variances = np.diag(np.linalg.inv(design.T @ design))
        assert_allclose([fit[f"slope_{name}"] for name in "abc"], slopes[:3], rtol=1e-9)
        assert_allclose(
            [fit[f"unit_variance_{name}"] for name in "abc"], variances[:3], rtol=1e-9
        )
        assert_allclose(
            [fit.sse, fit.sst], [sse, len(group) * group[:, 3].var()], rtol=1e-9
        )


def test_exact_fit_has_zero_sse_with_nearly_collinear_regressors(spark):
    groups = []
    for a, perturbation, c in np.random.default_rng(0).normal(size=(20, 3, 8)):
        groups.append(
            np.column_stack([a, a + perturbation / 1000, c, perturbation + c])
        )
    assert {fit.sse for fit in fit_regressions(spark, groups)} == {0}


def test_rank_deficient_fit_returns_null_slopes(spark):
    a, b, y = np.random.default_rng(0).normal(size=(3, 40))
    groups = [np.column_stack([a, b, c, y]) for c in (0 * a, a, 0.3 * a - b + 7)]
    for fit in fit_regressions(spark, [*groups, groups[0][:1]]):
        assert (fit.full_rank, fit.slope_a, fit.sse) == (False, None, None)


def test_huber_fit_is_robust_to_outliers_in_groups_spanning_batches_and_chunks(spark):
    df = spark.range(1_500_000).selectExpr("id % 101 AS key", "id", "sin(id) AS x")
    outlier_expr = "CASE id % 50 WHEN 0 THEN 900 WHEN 1 THEN -3 ELSE 0 END"
    df = df.withColumn("y", F.expr(f"key + 2 * x + {outlier_expr}"))
    fits_df = fit_huber(df, ["key"], ["x"], "y", threshold=0.2)
    assert collect_sorted(fits_df.select("key", "n_rows")) == collect_sorted(
        df.groupBy("key").count()
    )
    for fit in fits_df.collect():
        assert_allclose(fit.coefficients, [fit.key, 2], atol=0.01)


def test_huber_fit_raises_on_non_convergence(spark):
    df = spark.range(90).selectExpr("0 AS key", "sin(id) AS x", "pow(id % 10, 3) AS y")
    with mock.patch("wattloom.operators.huber._MAX_PASSES", 2):
        with pytest.raises(PythonException, match="has not converged"):
            fit_huber(df, ["key"], ["x"], "y", threshold=0.2).collect()


def test_ks_distance_is_exact_with_ties_and_across_ranges(either_session):
    rng = np.random.default_rng(0)
    counts = {0: rng.integers(0, 6, (200, 2)), 1: rng.integers(1, 6, (9, 2))}
    rows = [
        (group, value / 4, *pair)
        for group in counts
        for value, pair in enumerate(counts[group])
    ]
    single_sample_rows = [(7, 1.0, 3, 0)]
    df = create_df(
        either_session, rows + single_sample_rows, "g INT, x DOUBLE, a BIGINT, b BIGINT"
    )
    expected = [
        (group, *n.sum(0), np.abs(np.diff(n.cumsum(0) / n.sum(0))).max())
        for group, n in counts.items()
    ]
    assert_allclose(
        collect_sorted(compute_ks_distances(df, "g", "x", "a", "b")),
        expected,
        rtol=1e-12,
    )


def test_comparisons_per_query_stay_flat_with_ten_times_the_candidates(spark):
    def create_points_df(size: int, seed: int):
        vectors = np.random.default_rng(seed).normal(size=(size, 6))
        return create_df(spark, enumerate(vectors.tolist()), POINTS_SCHEMA)

    def count_comparisons_per_query(size: int) -> float:
        probes_df, cells_df = assign_to_cells(
            create_points_df(200, 0), create_points_df(size, 1)
        )
        return probes_df.join(cells_df, "cell").count() / 200

    baseline_count = count_comparisons_per_query(5_000)
    scaled_count = count_comparisons_per_query(50_000)
    assert scaled_count < 1.3 * baseline_count < 1000


@pytest.mark.parametrize("size", [5_000, 50_000])
def test_recall_holds_with_ten_times_the_candidates(spark, size):
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(600, 24))
    candidates = rng.normal(size=(size, 24))
    expected = {
        (query_id, candidate_id)
        for query_id, vector in enumerate(queries)
        for candidate_id in np.linalg.norm(candidates - vector, axis=1).argpartition(3)[
            :3
        ]
    }
    dfs = (
        create_df(spark, enumerate(vectors.tolist()), POINTS_SCHEMA)
        for vectors in (queries, candidates)
    )
    actual = collect_sorted(
        find_nearest_neighbours(*dfs, 3).select("query_id", "candidate_id")
    )
    recall = len(expected.intersection(actual)) / len(expected)
    assert recall >= 0.9


@pytest.mark.parametrize(
    "limits", [{}, {"cell_rows": 8, "tile_rows": 16}], ids=["plain", "split"]
)
def test_neighbours_are_exact_with_enough_probes(spark, limits):
    rng = np.random.default_rng(0)
    candidates = np.vstack(
        [rng.normal(size=(600, 5)), np.zeros((300, 5)), np.full((1, 5), 1e6)]
    )
    queries = np.vstack(
        [rng.normal(size=(150, 5)), np.zeros((70, 5)), np.full((1, 5), 9e5)]
    )
    distances = np.linalg.norm(queries[:, None] - candidates, axis=2)
    expected = [
        (query_id, rank, candidate_id, distances[query_id, candidate_id])
        for query_id, ranked_ids in enumerate(distances.argsort(axis=1, stable=True))
        for rank, candidate_id in enumerate(ranked_ids[:3], 1)
    ]
    dfs = (
        create_df(spark, enumerate(vectors.tolist()), POINTS_SCHEMA)
        for vectors in (queries, candidates)
    )
    assert_allclose(
        collect_sorted(find_nearest_neighbours(*dfs, 3, 40, **limits)),
        expected,
        rtol=1e-12,
    )


def test_neighbour_search_returns_all_candidates_when_fewer_than_k(spark):
    queries_df = create_df(spark, [(1, [0.0])], POINTS_SCHEMA)
    candidates_df = create_df(spark, [(8, [2.0]), (9, [-1.0])], POINTS_SCHEMA)
    assert collect_sorted(find_nearest_neighbours(queries_df, candidates_df, 3)) == [
        (1, 1, 9, 1.0),
        (1, 2, 8, 2.0),
    ]


def test_neighbour_search_handles_squared_distance_overflow(spark):
    candidates_df = create_df(
        spark, enumerate([[1e308], [-1e200], [5.0], [1.0], [9.0]]), POINTS_SCHEMA
    )
    queries_df = create_df(spark, [(7, [2.0])], POINTS_SCHEMA)
    assert collect_sorted(find_nearest_neighbours(queries_df, candidates_df, 2)) == [
        (7, 1, 3, 1.0),
        (7, 2, 2, 3.0),
    ]
    distances_df = find_nearest_neighbours(queries_df, candidates_df, 5).select(
        "distance"
    )
    assert collect_sorted(distances_df)[3:] == [(1e200,), (1e308,)]


@pytest.fixture
def labelled(spark):
    rng = np.random.default_rng(0)
    labels = rng.random(600) < 0.3
    rows = zip(range(-300, 300), labels.tolist(), rng.normal(2.0 * labels), [1.0] * 600)
    df = create_df(
        spark, rows, "id BIGINT, label BOOLEAN, telling DOUBLE, constant DOUBLE"
    )
    return df.withColumn("fold", assign_fold("id"))


def compute_out_of_fold_scores(df):
    return score_out_of_fold(df, ["telling", "constant"], "label")


def test_scores_separate_the_classes(labelled):
    scored_pdf = to_pandas(compute_out_of_fold_scores(labelled))
    assert scored_pdf.score.between(0, 1).all()
    assert area_under_roc(scored_pdf.score, scored_pdf.label) > 0.88


def test_out_of_fold_scores_have_no_label_leakage(labelled):
    flipped_df = labelled.withColumn("label", F.col("label") != (F.col("fold") == 2))
    before, after = (
        compute_out_of_fold_scores(df).where("fold = 2").drop("label")
        for df in (labelled, flipped_df)
    )
    assert_same_rows(before.toArrow(), after.toArrow())


def test_score_is_neutral_when_training_folds_have_one_class(labelled):
    scored_df = compute_out_of_fold_scores(
        labelled.withColumn("label", F.col("label") & (F.col("fold") == 2))
    )
    assert collect_sorted(scored_df.where("fold = 2").select("score").distinct()) == [
        (0.5,)
    ]
