"""Linear least squares from one aggregate.

Means and covariances of all columns come from a single pass with partial aggregation and
are as many numbers as the square of the number of columns, whatever the number of rows.
Spark merges them from deviations, not from raw sums, so large values keep their precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions.names import quoted


@dataclass(frozen=True)
class LinearFit:
    """``coefficients`` are None without rows, ``r2`` also where the target never changes."""

    intercept: float | None
    coefficients: dict[str, float | None]
    n: int
    r2: float | None


def linear_fit(df: DataFrame, target: str, predictors: list[str], tolerance: float = 1e-9) -> LinearFit:
    """The intercept and coefficients with the least sum of squared differences to ``target``.

    Rows with a NULL, NaN or infinite value in any of the columns are left out.  Of several
    equally good fits, as with predictors that depend on each other, one is returned: directions
    that hold less than ``tolerance`` of the predictors' scaled variance get no weight.
    """
    names = [*predictors, target]
    values = df.select(*[F.col(quoted(c)).cast("double").alias(f"x{i}") for i, c in enumerate(names)])
    for c in values.columns:
        values = values.where(F.col(c).isNotNull() & (F.abs(c) < float("inf")))
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    row = values.agg(F.count(F.lit(1)), *[F.avg(c) for c in values.columns], *[F.covar_pop(f"x{i}", f"x{j}") for i, j in pairs]).first()
    n, means = row[0], row[1 : len(names) + 1]
    if not n:
        return LinearFit(None, dict.fromkeys(predictors), 0, None)
    cov = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, row[len(names) + 1 :]):
        cov[i, j] = cov[j, i] = value
    within, across, spread = cov[:-1, :-1], cov[:-1, -1], cov[-1, -1]
    scale = np.sqrt(np.diag(within))
    scale[scale == 0] = 1
    weights = np.linalg.pinv(within / np.outer(scale, scale), rcond=tolerance, hermitian=True) @ (across / scale) / scale
    left = spread - 2 * weights @ across + weights @ within @ weights
    r2 = float(1 - max(left, 0) / spread) if spread > 0 else None
    return LinearFit(float(means[-1] - weights @ np.array(means[:-1])), dict(zip(predictors, map(float, weights))), n, r2)
