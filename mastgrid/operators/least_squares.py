"""Linear least-squares regression in a single aggregation, for one model or one model per group."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit


class LinearFit(NamedTuple):
    """A fitted linear model and its training row count. ``r_squared`` is ``None`` for a constant target."""

    intercept: float
    slopes: dict[str, float]
    r_squared: float | None
    rows: int

    def prediction(self) -> Column:
        """Return an expression that predicts the target from the feature columns."""
        terms = (f"{slope!r}D * {name}" for name, slope in self.slopes.items())
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))


def fit_linear(
    df: DataFrame, target: str, features: Sequence[str], ridge: float = 0.0
) -> LinearFit | None:
    """Fit a linear model with an intercept, dropping rows with a null feature or target. Return ``None`` if none remain."""
    return fit_linear_by_group(df, lit(0), target, features, ridge).get(0)


def fit_linear_by_group(
    df: DataFrame,
    group_key: Column,
    target: str,
    features: Sequence[str],
    ridge: float = 0.0,
) -> dict[int, LinearFit]:
    """Fit one model per value of ``group_key``, which must have low cardinality. ``ridge`` is the L2 penalty on slopes.

    Executors sum the pairwise products of all terms, and only that small moment matrix is solved on the driver.
    """
    terms = ["1D", *features, target]
    product_sums = (
        expr(f"sum(double({a}) * {b})")
        for a, b in combinations_with_replacement(terms, 2)
    )
    moments_df = (
        df.dropna(subset=terms[1:])
        .groupBy(group_key.alias("_model"))
        .agg(*product_sums)
    )
    return {
        key: _solve_normal_equations(moments, features, ridge)
        for key, *moments in moments_df.collect()
    }


def _solve_normal_equations(
    upper_triangle: Sequence[float], features: Sequence[str], ridge: float
) -> LinearFit:
    moments = np.zeros((len(features) + 2,) * 2)
    moments[np.triu_indices_from(moments)] = upper_triangle
    moments += np.triu(moments, 1).T
    count = moments[0, 0]
    means = moments[0, 1:] / moments[0, 0]
    scatter = moments[1:, 1:] - count * np.outer(means, means)
    gram = scatter[:-1, :-1]
    xty = scatter[:-1, -1]
    ss_total = scatter[-1, -1]

    # Drop eigenvectors whose eigenvalues are within rounding error, as with constant or collinear features.
    tolerance = 1e-12 * np.trace(moments)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > tolerance
    slopes = eigenvectors[:, is_nonzero] @ (
        eigenvectors[:, is_nonzero].T @ xty / (eigenvalues[is_nonzero] + ridge)
    )
    r_squared = (
        float((2 * slopes @ xty - slopes @ gram @ slopes) / ss_total)
        if ss_total > tolerance
        else None
    )
    return LinearFit(
        float(means[-1] - slopes @ means[:-1]),
        dict(zip(features, slopes.tolist())),
        r_squared,
        int(count),
    )
