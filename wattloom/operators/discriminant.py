"""Out-of-fold class probabilities using linear discriminant analysis (LDA).

LDA needs only each class's count, sums and cross-product sums. One aggregation computes these
sufficient statistics per fold, and each fold's model is built from those of the other folds.
Training all folds therefore takes a single pass, whereas an iterative learner needs many per fold.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattloom.functions.numeric import array_literal
from wattloom.operators.least_squares import Moments, sum_moments
from wattloom.sources.scratch import materialize

N_FOLDS = 5

# Relative and absolute regularization of the variances, to stabilize correlated features' weights.
_SHRINKAGE = 0.02
_MIN_VARIANCE = 1e-9

# Log-odds are soft-clipped to this magnitude, so extreme scores stay ordered and never hit 0 or 1.
_MAX_LOG_ODDS = 30.0


def assign_fold(key_col: str) -> Column:
    """Return the fold for an integer key. Rows with the same key get the same fold."""
    return F.pmod(key_col, N_FOLDS).cast("int")


def score_out_of_fold(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Add ``score``, the probability of a true label under a model trained on the other folds.

    ``df`` must have a ``fold`` column and finite features. Rows with a null label are scored but
    excluded from training. The score is 0.5 if the training folds lack either class.
    """
    df = materialize(df)
    moments = Moments("class", tuple(feature_cols))
    labelled_df = df.filter(F.isnotnull(label_col))
    fold_stats = sum_moments(labelled_df, ["fold", label_col], moments).collect()
    fold_stats.sort(key=lambda row: row["fold"])

    def fit_fold(fold: int) -> np.ndarray:
        train_stats = [row for row in fold_stats if row["fold"] != fold]
        by_class = [
            [row for row in train_stats if row[label_col] == label]
            for label in (True, False)
        ]
        return (
            _fit_weights(moments, *by_class)
            if all(by_class)
            else np.zeros(len(feature_cols) + 1)
        )

    weights = F.array(*(array_literal(fit_fold(fold)) for fold in range(N_FOLDS)))
    terms = (f"_weights[{i}] * {name}" for i, name in enumerate(["1D", *feature_cols]))
    log_odds = F.col("_log_odds")
    clipped_log_odds = log_odds / F.hypot(log_odds / _MAX_LOG_ODDS, F.lit(1.0))
    return (
        df.withColumn("_weights", F.get(weights, F.col("fold")))
        .withColumn("_log_odds", F.expr(" + ".join(terms)))
        .withColumn("score", 1 / (1 + F.exp(-clipped_log_odds)))
        .drop("_weights", "_log_odds")
    )


def _fit_weights(
    moments: Moments, positive_stats: list[Row], negative_stats: list[Row]
) -> np.ndarray:
    """Fit the log-odds model and return the intercept followed by the feature weights."""
    n_true, mean_true, scatter_true = _pool_moments(moments, positive_stats)
    n_false, mean_false, scatter_false = _pool_moments(moments, negative_stats)
    covariance = (scatter_true + scatter_false) / (n_true + n_false)
    covariance += np.diag(_SHRINKAGE * np.diag(covariance) + _MIN_VARIANCE)
    weights = np.linalg.solve(covariance, mean_true - mean_false)
    intercept = np.log(n_true / n_false) - weights @ (mean_true + mean_false) / 2
    return np.concatenate([[intercept], weights])


def _pool_moments(
    moments: Moments, fold_stats: list[Row]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and scatter matrix pooled across the given folds."""

    def sum_over_folds(name: str) -> float:
        return sum(row[name] for row in fold_stats)

    names = moments.columns
    count = sum_over_folds(moments.count)
    mean = np.array([sum_over_folds(moments.total(name)) for name in names]) / count
    products = np.array(
        [[sum_over_folds(moments.total(a, b)) for a in names] for b in names]
    )
    return count, mean, products - count * np.outer(mean, mean)
