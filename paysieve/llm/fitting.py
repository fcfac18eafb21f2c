"""Deterministic, size-limited sampling of labelled rows, and an optimiser for fitting small models to the samples."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 52


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudo-random number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, independent of partitioning. Rows are filtered before the shuffle."""
    fraction = max_rows / max(df.count(), 1)
    row_hash = hash_to_uniform(*df.columns)
    return df.filter(row_hash < fraction).distinct().orderBy(row_hash).limit(max_rows)


def minimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
