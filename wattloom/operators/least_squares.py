"""Per-group least-squares regression from sums that Spark combines map-side.

No group is ever loaded into one task: ``Moments`` reduces it to a fixed number of sums, and
``solve_least_squares`` derives the coefficients with column arithmetic. Expressions are built as
SQL strings because there are hundreds of terms and each ``Column`` operator is a call into the JVM.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.operators.fences import prevent_filter_pushdown

# A regressor is collinear if the preceding ones explain all but this fraction of its variance.
RANK_TOLERANCE = 1e-10

# A residual below this fraction of the original sum of squares is treated as rounding error.
RELATIVE_NOISE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Moments:
    """The count, sums and cross-product sums of ``columns`` over rows matching ``condition``.

    If a column's mean is large relative to its spread, centre it on a typical value first.
    """

    name: str
    columns: tuple[str, ...]
    condition: str = "true"

    def inputs(self) -> list[str]:
        """Return SQL for the aggregation inputs, with 0 for nulls and non-matching rows."""
        return [
            f"coalesce(if({self.condition}, {column}, 0D), 0D) AS {self._input(column)}"
            for column in self.columns
        ]

    def aggregates(self) -> list[str]:
        """Return SQL that aggregates ``inputs`` into the columns the other methods reference."""
        sums = (
            f"coalesce(sum({' * '.join(map(self._input, factors))}), 0D) AS {self.total(*factors)}"
            for factors in self._terms()
        )
        return [f"count_if({self.condition}) AS {self.count}", *sums]

    @property
    def count(self) -> str:
        """The name of the row count column."""
        return f"{self.name}_count"

    def total(self, *factors: str) -> str:
        """Return the column name for the sum of one column, or of the product of two."""
        return f"{self.name}_sum_{'_by_'.join(sorted(factors))}"

    def mean(self, column: str) -> str:
        """Return SQL for a column's mean, which is null if no rows match."""
        return f"try_divide({self.total(column)}, {self.count})"

    def scatter(self, left: str, right: str) -> str:
        """Return SQL for the centred cross-product sum of two columns."""
        return f"({self.total(left, right)} - {self.total(left)} * {self.mean(right)})"

    def _terms(self) -> list[tuple[str, ...]]:
        pairs = combinations_with_replacement(self.columns, 2)
        return [*((column,) for column in self.columns), *pairs]

    def _input(self, column: str) -> str:
        return f"_{self.name}_{column}"


def sum_moments(
    df: DataFrame, keys: Sequence[str], *moments: Moments, also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate all ``moments`` by key, along with any extra aggregates in ``also``."""
    inputs = (sql for spec in moments for sql in spec.inputs())
    sums = (F.expr(sql) for spec in moments for sql in spec.aggregates())
    return df.selectExpr("*", *inputs).groupBy(*keys).agg(*also, *sums)


def solve_least_squares(
    moments_df: DataFrame,
    scatter: Callable[[str, str], str],
    regressors: Sequence[str],
    target: str,
    *,
    with_variances: bool = False,
) -> DataFrame:
    """Regress ``target`` on ``regressors`` and an intercept for each row of ``moments_df``.

    ``scatter`` returns the SQL for the centred cross product of two variables. Adds:

    - ``full_rank``: false if a regressor is constant or collinear with the preceding ones;
    - ``slope_<regressor>`` and ``sse``, the sum of squared errors: all null unless ``full_rank``;
    - ``inflation``: the largest variance inflation factor of a regressor given the preceding ones;
    - ``sst``: the target's total sum of squares about its mean;
    - ``unit_variance_<regressor>``, if ``with_variances`` is set: the variance of that slope
      assuming unit residual variance.
    """
    n = len(regressors)
    sse = _cell_column_name(n, n, n)
    sst = _cell_column_name(0, n, n)
    # Cancellation between large slopes adds rounding error beyond that of the target alone.
    magnitudes = [
        sst,
        *(
            f"pow({_cell_column_name(n, i, n)}, 2) * {_cell_column_name(0, i, i)}"
            for i in range(n)
        ),
    ]
    fit_exprs = {
        "sse": f"if({sse} < ({' + '.join(magnitudes)}) * {RELATIVE_NOISE_TOLERANCE}D, 0D, {sse})"
    }
    inflation_factors = (
        f"{_cell_column_name(0, i, i)} * _inverse{i}" for i in range(n)
    )
    fit_exprs["inflation"] = f"greatest(1D, {', '.join(inflation_factors)})"
    for index, regressor in enumerate(regressors):
        fit_exprs[f"slope_{regressor}"] = _cell_column_name(n, index, n)
        if with_variances:
            fit_exprs[f"unit_variance_{regressor}"] = (
                f"-{_cell_column_name(n, index, index)}"
            )

    results_df = _sweep(
        moments_df, scatter, [*regressors, target], with_variances
    ).selectExpr(
        *moments_df.columns,
        "full_rank",
        f"{sst} AS sst",
        *(f"if(full_rank, {sql}, NULL) AS {name}" for name, sql in fit_exprs.items()),
    )
    return prevent_filter_pushdown(results_df, ["full_rank", "sst", *fit_exprs])


def _sweep(
    moments_df: DataFrame,
    scatter: Callable[[str, str], str],
    variables: list[str],
    invert: bool,
) -> DataFrame:
    """Apply the sweep operator (Goodnight, 1979) to the scatter matrix, one step per regressor.

    The last matrix column then holds the slopes followed by the SSE. With ``invert``, the other
    columns are also updated, yielding the negated inverse of the regressors' scatter matrix.
    """
    cells = list(combinations_with_replacement(range(len(variables)), 2))
    pivots = range(len(variables) - 1)
    # Non-nullable cells let the generated code skip a null check on every term.
    initial_exprs = (
        f"coalesce({scatter(variables[i], variables[j])}, 0D) AS {_cell_column_name(0, i, j)}"
        for i, j in cells
    )
    swept_df = moments_df.selectExpr("*", *initial_exprs)
    for pivot in pivots:
        residual_ss = _cell_column_name(pivot, pivot, pivot)
        total_ss = _cell_column_name(0, pivot, pivot)
        is_independent = f"{residual_ss} > greatest({total_ss} * {RANK_TOLERANCE}D, 0D)"
        inverse = f"coalesce(if({is_independent}, 1D / {residual_ss}, 0D), 0D) AS _inverse{pivot}"
        cells_to_update = [(i, j) for i, j in cells if j > pivot or invert]
        swept_df = swept_df.selectExpr("*", inverse).selectExpr(
            "*",
            *(
                f"{_swept_cell_sql(pivot, i, j)} AS {_cell_column_name(pivot + 1, i, j)}"
                for i, j in cells_to_update
            ),
        )
    full_rank = " AND ".join(f"_inverse{pivot} > 0" for pivot in pivots)
    return swept_df.selectExpr("*", f"{full_rank} AS full_rank")


def _cell_column_name(step: int, row: int, column: str) -> str:
    """Return the column name for an entry of the symmetric matrix after ``step`` sweeps."""
    return f"_sweep{step}_{min(row, column)}_{max(row, column)}"


def _swept_cell_sql(pivot: int, row: int, column: int) -> str:
    inverse = f"_inverse{pivot}"
    if row == column == pivot:
        return f"-{inverse}"
    if pivot in (row, column):
        return f"{_cell_column_name(pivot, row, column)} * {inverse}"
    explained = f"{_cell_column_name(pivot, row, pivot)} * {inverse} * {_cell_column_name(pivot, pivot, column)}"
    return f"{_cell_column_name(pivot, row, column)} - {explained}"
