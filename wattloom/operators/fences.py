"""Optimizer barriers that prevent expensive columns from being recomputed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def prevent_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the same rows, with predicate pushdown blocked for ``columns``.

    Spark pushes a filter below a projection by inlining the projected expressions, which can repeat
    parsing or blow up chained expressions. Filters on a generator's output are not pushed down.
    """
    other_cols = [f"`{name}`" for name in df.columns if name not in columns]
    return df.selectExpr(*other_cols, f"inline(array(struct({', '.join(columns)})))")
