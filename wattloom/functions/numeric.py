"""Arithmetic with explicit handling of null, NaN and infinity.

Spark orders NaN above every number, so a bare ``value > limit`` is true for NaN.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Null yields null, which filters also drop."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def is_finite_list(values: ColumnOrName, length: int) -> Column:
    """Check that an array has exactly ``length`` elements, all finite. Never returns null."""
    is_valid = (F.array_size(values) == length) & F.forall(values, is_finite)
    return F.coalesce(is_valid, F.lit(False))


def floor_at_zero(value: ColumnOrName) -> Column:
    """Replace negative values and null with 0, preserving NaN."""
    return F.greatest(value, F.lit(0.0))


def clip(value: ColumnOrName, lower: float, upper: float) -> Column:
    """Clip a value to ``lower..upper``. NaN is preserved and null becomes ``lower``."""
    # ``least`` would turn NaN into ``upper``, whereas ``greatest`` propagates it.
    return -F.greatest(-F.greatest(value, F.lit(lower)), F.lit(-upper))


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array of doubles, or null if it is empty."""
    return F.try_divide(array_sum(values), F.array_size(values))


def array_stddev(values: ColumnOrName) -> Column:
    """Return the population standard deviation of an array of doubles, or null if it is empty."""
    means = F.array_repeat(array_mean(values), F.array_size(values))
    return F.sqrt(F.try_divide(squared_distance(values, means), F.array_size(values)))


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the squared Euclidean distance between two arrays of equal length."""
    return array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def array_literal(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles with a single JVM call."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def aggregate_elementwise(func_name: str, col_name: str, length: int) -> Column:
    """Apply the named aggregate function across rows at each index of an array column."""
    return F.expr(
        f"array({', '.join(f'{func_name}({col_name}[{i}])' for i in range(length))})"
    )
