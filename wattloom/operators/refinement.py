"""Least squares from aggregated sums that stays precise when regressors are nearly collinear.

Forming the normal equations squares the condition number, so in rare groups the slopes lose half
their significant digits. One step of iterative refinement recovers them, provided the products of
the residuals with each regressor are computed more precisely than the sums. Here they are derived
from sums accumulated without rounding, which avoids a second pass over the data.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.fences import prevent_filter_pushdown
from wattloom.operators.least_squares import Moments, solve_least_squares

# Fixed-point scale factors for values and weights. Scaling by a power of two is exact.
_VALUE_STEPS = 2**12
_WEIGHT_STEPS = 2**32

# Refine a fit if its variance inflation, or the size of its terms relative to the target's spread,
# exceeds these limits.
_MAX_INFLATION = 100
_MAX_CANCELLATION = 3


@dataclass(frozen=True)
class SplitMoments(Moments):
    """``Moments`` with about four extra digits of precision.

    Each value is scaled and split into an integer part and a remainder. Integer products sum
    exactly, and the remainders add only a small correction. Each part's sums have their own array.
    """

    def inputs(self) -> list[str]:
        def build_input_exprs(column: str) -> tuple[str, str]:
            scaled = (
                f"coalesce(if({self.condition}, {column}, 0D), 0D) * {_VALUE_STEPS}D"
            )
            return (
                f"{scaled} AS {self._input(column)}",
                f"rint({scaled}) AS {self._whole(column)}",
            )

        return [sql for column in self.columns for sql in build_input_exprs(column)]

    def aggregates(self) -> list[str]:
        def remainder_sql(left: str, right: str | None = None) -> str:
            remainder = f"({self._input(left)} - {self._whole(left)})"
            if right is None:
                return remainder
            return f"{remainder} * {self._input(right)} + {self._whole(left)} * {remainder_sql(right)}"

        integer_sums = (
            f"sum({' * '.join(map(self._whole, factors))})" for factors in self._terms()
        )
        remainder_sums = (
            f"sum({remainder_sql(*factors)})" for factors in self._terms()
        )
        return [
            f"count_if({self.condition}) AS {self.count}",
            f"{_array_sql(integer_sums)} AS {self.name}_whole",
            f"{_array_sql(remainder_sums)} AS {self.name}_rest",
        ]

    def with_totals(self, moments_df: DataFrame) -> DataFrame:
        """Add the unscaled sum columns that the ``Moments`` methods reference."""
        combined_sql = f"zip_with({self.name}_whole, {self.name}_rest, (whole, rest) -> whole + rest)"
        totals = (
            f"coalesce(get(_both, {i}), 0D) * {_VALUE_STEPS ** -len(factors)!r}D"
            f" AS {self.total(*factors)}"
            for i, factors in enumerate(self._terms())
        )
        # Wrap the lambda in a generator so it cannot disable codegen for the aggregation.
        combined_df = moments_df.selectExpr(
            "*", f"explode(array({combined_sql})) AS _both"
        )
        return combined_df.selectExpr(*moments_df.columns, *totals)

    def matrix(self) -> str:
        """Return SQL for the scaled Gram matrix, intercept first, as ``whole``/``rest`` structs."""
        variables = [(), *((column,) for column in self.columns)]
        indices = _array_sql(
            _array_sql(self._place(a + b) for b in variables) for a in variables
        )
        return f"""transform({indices}, line -> transform(line, place -> named_struct(
            'whole', coalesce(get({self.name}_whole, place), {self.count}),
            'rest', coalesce(get({self.name}_rest, place), 0D)
        )))"""

    def _whole(self, column: str) -> str:
        return f"{self._input(column)}_whole"

    def _place(self, factors: tuple[str, ...]) -> int:
        sorted_factors = tuple(sorted(factors, key=self.columns.index))
        return self._terms().index(sorted_factors) if factors else -1


def solve_with_refinement(
    moments_df: DataFrame, moments: SplitMoments, *, with_variances: bool = False
) -> DataFrame:
    """Run ``solve_least_squares`` with the last moments column as target, then refine the slopes."""
    *regressors, target = moments.columns
    totals_df = moments.with_totals(moments_df)
    solved_df = solve_least_squares(
        totals_df, moments.scatter, regressors, target, with_variances=with_variances
    )
    magnitude = " + ".join(
        f"pow(slope_{x}, 2) * {moments.total(x, x)}" for x in regressors
    )
    needs_refinement = (
        f"inflation > {_MAX_INFLATION} OR {magnitude} > {_MAX_CANCELLATION**2} * sst"
    )
    refined_df = solved_df.withColumn(
        "_weights",
        F.expr(f"if({needs_refinement}, {_refined_weights_sql(moments)}, NULL)"),
    )
    slopes = {
        f"slope_{name}": F.expr(f"coalesce(-get(_weights, {i}), slope_{name})")
        for i, name in enumerate(regressors, 1)
    }
    return (
        prevent_filter_pushdown(refined_df, ["_weights"])
        .withColumns(slopes)
        .drop("_weights")
    )


def _refined_weights_sql(moments: SplitMoments) -> str:
    """Return SQL for the refined weights of the intercept and regressors in the residual.

    The target has weight 1. The weights are null if values are too large to multiply exactly.
    """
    *regressors, target = moments.columns
    n_coefs = len(moments.columns)
    explained = " + ".join(
        f"slope_{name} * {moments.mean(name)}" for name in regressors
    )
    intercept_weight = f"({explained} - {moments.mean(target)}) * {_VALUE_STEPS}"
    weights = _array_sql(
        [intercept_weight, *(f"-slope_{name}" for name in regressors), "1D"]
    )

    exact_product = (
        f"{_integer_cast_sql('entry.whole')} * {_integer_cast_sql('weight')}"
    )
    gradient = f"""aggregate(
        zip_with(line, weights, (entry, weight) -> entry.rest * weight),
        double(aggregate(
            zip_with(line, weights, (entry, weight) -> {exact_product}),
            CAST(0 AS DECIMAL(38)),
            (total, term) -> total + term
        )),
        (total, term) -> total + term
    )"""
    augmented_matrix = f"""transform(
        slice({moments.matrix()}, 1, {n_coefs}),
        line -> transform(line, (entry, j) -> if(j < {n_coefs}, entry.whole + entry.rest, {gradient}))
    )"""
    reduced_matrix = f"""aggregate(sequence(0, {n_coefs - 1}), {augmented_matrix}, (lines, k) ->
        transform(lines, (line, i) -> zip_with(line, lines[k], (own, pivot) ->
            if(i = k, try_divide(pivot, line[k]), own - pivot * try_divide(line[k], lines[k][k]))
        ))
    )"""
    corrected_weight = f"(weights[i] - line[{n_coefs}]) / {_WEIGHT_STEPS}"
    # The outer single-element ``transform`` only binds the rounded weights to a lambda variable.
    return f"""transform(
        array(transform({weights}, weight -> rint(weight * {_WEIGHT_STEPS}))),
        weights -> transform({reduced_matrix}, (line, i) -> {corrected_weight})
    )[0]"""


def _integer_cast_sql(value: str) -> str:
    return f"try_cast(try_cast({value} AS BIGINT) AS DECIMAL(18))"


def _array_sql(entries: Iterable[object]) -> str:
    return f"array({', '.join(map(str, entries))})"
