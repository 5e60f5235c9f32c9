"""Unpenalized Poisson regression using Newton's method, with one aggregation per iteration.

Unlike Spark ML's solver, this distinguishes collinear features, which do not affect the fit, from
features that perfectly separate zero counts, for which no finite fit exists.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-6
_ZERO_TOLERANCE = 1e-11


def fit_poisson(
    df: DataFrame, count_col: str, features: Sequence[str]
) -> list[float] | None:
    """Return a log-link model's intercept and coefficients, or None if no finite fit exists."""
    terms = ["1D", *(f"double({feature})" for feature in features)]
    # Initialize with a least-squares fit to the log counts.
    gram, observed, log_moments = _weighted_gram_matrices(
        df, terms, "1D", count_col, f"ln(greatest({count_col}, 0) + 0.5)"
    )
    if not observed[0, 0] > 0:
        return None
    basis = _orthonormal_basis(gram)
    coefficients = np.zeros(len(terms))
    best_log_likelihood = -math.inf
    step = basis.T @ log_moments[0]
    for _ in range(_MAX_ITERATIONS):
        candidate = coefficients + basis @ step
        [fitted] = _weighted_gram_matrices(
            df, terms, _fitted_mean_sql(candidate.tolist(), features)
        )
        # The optimal intercept has a closed form: it makes the fitted and observed totals equal.
        total_ratio = fitted[0, 0] / observed[0, 0]
        candidate[0] -= math.log(total_ratio) if total_ratio else math.inf
        log_likelihood = observed[0] @ candidate / observed[0, 0]
        if log_likelihood < best_log_likelihood - _ZERO_TOLERANCE:
            step /= 4
            continue
        coefficients = candidate
        best_log_likelihood = log_likelihood
        fitted = fitted / total_ratio
        fisher_information = basis.T @ fitted @ basis
        # In this basis the eigenvalues are averages of fitted means; one near 0 signals divergence.
        if np.linalg.cond(fisher_information) > 1 / _ZERO_TOLERANCE:
            return None
        step = np.linalg.solve(fisher_information, basis.T @ (observed[0] - fitted[0]))
        if np.linalg.norm(step) < _CONVERGENCE_TOLERANCE:
            return (coefficients + basis @ step).tolist()
    raise ArithmeticError(f"The Poisson fit did not settle in {_MAX_ITERATIONS} steps.")


def fitted_mean(
    coefficients: Sequence[float] | None, features: Sequence[str]
) -> Column:
    """Return the expected count for ``fit_poisson`` coefficients, or null if there is no fit."""
    return F.expr(
        "double(NULL)"
        if coefficients is None
        else _fitted_mean_sql(coefficients, features)
    )


def _fitted_mean_sql(coefficients: Sequence[float], features: Sequence[str]) -> str:
    pairs = zip(coefficients, ["1", *features], strict=True)
    return f"exp({' + '.join(f'{value!r}D * ({term})' for value, term in pairs)})"


def _weighted_gram_matrices(
    df: DataFrame, terms: Sequence[str], *weights: str
) -> np.ndarray:
    """Compute one Gram matrix (weighted sums of pairwise term products) per weight expression."""
    products = [f"{left} * {right}" for left in terms for right in terms]
    weighted = df.selectExpr(
        "*", *(f"{weight} AS _w{n}" for n, weight in enumerate(weights))
    )
    sum_exprs = [
        f"sum(_w{n} * {product})" for n in range(len(weights)) for product in products
    ]
    [totals] = weighted.selectExpr(f"array({', '.join(sum_exprs)})").collect()[0]
    return np.array(totals, float).reshape(len(weights), len(terms), len(terms))


def _orthonormal_basis(gram: np.ndarray) -> np.ndarray:
    """Return a basis for the terms, orthonormal over the data, dropping collinear directions."""
    norms = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(norms, norms))
    is_nonzero = eigenvalues > _ZERO_TOLERANCE
    return (
        eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero]) / norms[:, None]
    )
