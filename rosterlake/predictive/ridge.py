"""Exact ridge regression on sparse, unscaled features.

Spark aggregates the observations into the sums of products needed by the normal equations, one for each
pair of co-occurring terms. These statistics don't grow with the row count, and are stored and solved as
a sparse linear system, so any number of terms is supported.
"""

import json
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import Expression, as_column

# Convergence tolerance relative to the initial residual. Below it, only rounding error remains.
_TOLERANCE = 1e-16


def lookup_term_value(term: Expression, values: Mapping[str, float]) -> Column:
    """Look up a term in ``values``, returning null if it is missing."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(values)), "map<string, double>"), as_column(term)
    )


def compute_term_means(observations: DataFrame) -> dict[str, float]:
    """Return the mean of each term in ``terms`` over the rows that contain it."""
    return dict(
        observations.select(F.explode("terms")).groupBy("key").avg("value").collect()
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = wanted`` by Jacobi-preconditioned conjugate gradients."""
    solution, residual = np.zeros_like(wanted), wanted
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > _TOLERANCE**2 * initial_error:
        mapped_direction = matvec(direction)
        step = error / (direction @ mapped_direction)
        solution = solution + step * direction
        residual = residual - step * mapped_direction
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution


def fit_ridge(observations: DataFrame, penalty: float) -> dict[str, float]:
    """Return the coefficients that minimise squared error plus a positive ``penalty`` times their squared L2 norm.

    Each observation has a ``target`` and a ``terms`` map, in which missing terms are treated as zero. The model
    includes an unpenalised intercept.
    """
    # Prefix the term names so they can't collide with the intercept or target keys.
    row_expr = "map_concat(transform_keys(terms, (term, x) -> '.' || term), map('intercept', 1d, 'target', target))"
    products = (
        observations.selectExpr(f"{row_expr} AS row")
        .selectExpr("row", "explode(row) AS (i, x)")
        .selectExpr("i", "x", "explode(row) AS (j, y)")
        .filter("i <= j")
        .groupBy("i", "j")
        .agg(F.expr("sum(x * y)"))
        .collect()
    )
    if not products:
        return {}
    row_terms, col_terms, sums = zip(
        *products, *((j, i, total) for i, j, total in products if i != j)
    )
    term_index = {name: index for index, name in enumerate(sorted(set(row_terms)))}
    row_indices, col_indices = (
        np.array([term_index[name] for name in names])
        for names in (row_terms, col_terms)
    )
    *terms, _intercept, _target = term_index
    moments = np.array(sums)
    penalties = np.array([penalty] * len(terms) + [0.0])

    def sum_rows(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, moments * weights)[:-1]

    solution = _solve_conjugate_gradient(
        lambda vector: sum_rows(np.append(vector, 0)[col_indices]) + penalties * vector,
        diagonal=sum_rows(row_indices == col_indices) + penalties,
        wanted=sum_rows(col_indices == term_index["target"]),
    )
    return {
        term.removeprefix("."): value for term, value in zip(terms, solution.tolist())
    }
