"""Per-group least squares regression from cross-product sums aggregated in a single pass."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    pandas_udf,
    sort_array,
    sqrt,
)


def cross_product_sums(variables: Sequence[Column]) -> Column:
    """Aggregate the sum of products for each pair of variables. The response must come last.

    Decimal variables give exact sums, which don't depend on row order.
    """
    pairs = combinations_with_replacement(variables, 2)
    return array(*(F.sum(left * right) for left, right in pairs))


def fit_fixed_effects(
    panel_df: DataFrame,
    keys: Sequence[str],
    unit_keys: Sequence[str],
    time_col: str,
    variables: Sequence[str],
    ridge: float,
) -> DataFrame:
    """Fit a per-group ridge regression of the last variable on the others, with unit fixed effects.

    `panel_df` has a `weight` column and one row per unit and period, so a unit's row count is
    bounded by the number of periods. The result has `times`, the number of periods used in the fit,
    and per regressor `coefficients` and `variation`, its within-unit sum of squares. `covariances`
    are leave-one-period-out jackknife estimates, robust to errors correlated within a period.
    """
    unit_window = Window.partitionBy(*keys, *unit_keys)
    weight = col("weight")
    deviations = (
        (
            col(name)
            - F.sum(weight * col(name)).over(unit_window)
            / F.sum(weight).over(unit_window)
        )
        * sqrt(weight)
        for name in variables
    )
    size = len(variables)
    fields = {
        "coefficients": "double",
        "variation": "double",
        "covariances": "array<double>",
    }

    def fit_with_jackknife(sums_by_period: np.ndarray) -> list:
        period_grams = np.zeros((len(sums_by_period), size, size))
        row_idx, col_idx = np.triu_indices(size)
        period_grams[:, row_idx, col_idx] = period_grams[:, col_idx, row_idx] = (
            np.stack(sums_by_period)
        )
        total_gram = period_grams.sum(axis=0)
        systems = np.concatenate([[total_gram], total_gram - period_grams])
        fits = np.linalg.solve(
            systems[:, :-1, :-1] + ridge * np.eye(size - 1), systems[:, :-1, -1:]
        )
        deltas = fits[1:, :, 0] - fits[0, :, 0]
        return [
            fits[0, :, 0],
            total_gram.diagonal()[:-1],
            list(deltas.T @ deltas * (1 - 1 / len(period_grams))),
        ]

    @pandas_udf(
        ", ".join(
            f"{name} array<{element_type}>" for name, element_type in fields.items()
        )
    )
    def solve(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(fit_with_jackknife, groups), columns=list(fields))

    return (
        panel_df.withColumns(
            {
                **dict(zip(variables, deviations, strict=True)),
                "_rows": count("*").over(unit_window),
            }
        )
        .where(col("_rows") > 1)
        .groupBy(*keys, time_col)
        .agg(cross_product_sums(list(map(col, variables))).alias("sums"))
        .groupBy(*keys)
        .agg(sort_array(collect_list("sums")).alias("sums"))
        .select(*keys, F.size("sums").alias("times"), solve("sums").alias("fit"))
        .select(*keys, "times", "fit.*")
    )


def solve_least_squares(
    sums: Column, num_regressors: int, ridge: float = 0.0
) -> Column:
    """Solve the normal equations given by `cross_product_sums`.

    Returns a struct of arrays with one entry per regressor:

    - `coefficients`;
    - `unexplained`: the residual sum of squares of the fit on this regressor and those before it.

    Both are null if there is no unique solution. The system is small and solved with exact
    fractions, so detecting singularity needs no tolerance.
    """
    size = num_regressors + 1
    fields = ("coefficients", "unexplained")

    def solve_group(sum_strings: Sequence[str | None]) -> list:
        if any(value is None for value in sum_strings):
            return [None] * len(fields)
        matrix = np.empty((size, size), dtype=object)
        upper_idx = np.triu_indices(size)
        matrix[upper_idx] = matrix.T[upper_idx] = [
            Fraction(value) for value in sum_strings
        ]
        matrix[range(num_regressors), range(num_regressors)] += Fraction(ridge)
        # Gauss-Jordan elimination.
        residual_sums = []
        for pivot in range(num_regressors):
            if matrix[pivot, pivot] <= 0:
                return [None] * len(fields)
            pivot_row = matrix[pivot] / matrix[pivot, pivot]
            matrix -= np.outer(matrix[:, pivot], pivot_row)
            matrix[pivot] = pivot_row
            residual_sums.append(matrix[num_regressors, num_regressors])
        results = (matrix[:num_regressors, num_regressors], residual_sums)
        return [[float(value) for value in result] for result in results]

    @pandas_udf(", ".join(f"{field} array<double>" for field in fields))
    def solve(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(solve_group, groups), columns=fields)

    return solve(sums.cast("array<string>"))
