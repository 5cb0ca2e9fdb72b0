"""Sufficient statistics for batches of rows, mergeable in any order.

Sums are mean-centered and merged with the pairwise update of Chan, Golub and LeVeque (1979). This
avoids catastrophic cancellation in columns with a large mean and a small variance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (sums of centered cross-products).

    These statistics are sufficient to fit a linear model and compute its squared error. The label,
    if present, is the last column. Undefined values are NaN.

    Small batches also retain their ``deviations``, which take less storage than the scatter matrix.
    """

    n: int
    mean: np.ndarray
    scatter: np.ndarray
    deviations: np.ndarray | None = None

    @classmethod
    def empty(cls, n_columns: int) -> Moments:
        return cls.around(np.full(n_columns, np.nan), np.zeros((0, n_columns)))

    @classmethod
    def of(cls, batch: np.ndarray) -> Moments:
        """Compute the moments of finite rows. A constant column has a scatter of exactly 0."""
        if not np.isfinite(batch).all():
            raise ValueError("a feature or the label is null, NaN or infinite")
        deviations = batch - batch[0]
        offset = deviations.mean(axis=0)
        deviations -= offset
        return cls.around(batch[0] + offset, deviations)

    @classmethod
    def around(cls, mean: np.ndarray, deviations: np.ndarray) -> Moments:
        """Compute moments from column means and mean-centered rows."""
        keep_deviations = 2 * len(deviations) <= len(mean)
        return cls(
            len(deviations),
            mean,
            deviations.T @ deviations,
            deviations if keep_deviations else None,
        )

    def __add__(self, other: Moments) -> Moments:
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
        )

    def select(self, indices: Sequence[int]) -> Moments:
        """Return the moments of the columns at the given indices."""
        indices = np.asarray(indices, dtype=int)
        return Moments(
            self.n, self.mean[indices], self.scatter[np.ix_(indices, indices)]
        )

    def without_label(self) -> Moments:
        return Moments(self.n, self.mean[:-1], self.scatter[:-1, :-1])

    @property
    def stddev(self) -> np.ndarray:
        """Sample standard deviations."""
        return np.sqrt(np.diag(self.scatter) / (self.n - 1 if self.n > 1 else np.nan))

    @property
    def scale(self) -> np.ndarray:
        """Standardization factors: 1 / stddev, or 0 for a constant column."""
        return inverse_or_zero(self.stddev)

    @property
    def correlation(self) -> np.ndarray:
        """Covariance matrix of the standardized columns."""
        scale = self.scale
        return self.scatter * np.outer(scale, scale) / max(self.n - 1, 1)

    @property
    def label_covariance(self) -> np.ndarray:
        """Covariance of each standardized feature with the unscaled label."""
        return self.scatter[:-1, -1] * self.scale[:-1] / max(self.n - 1, 1)


def inverse_or_zero(values: np.ndarray) -> np.ndarray:
    """Return the reciprocal of each positive value, and 0 elsewhere."""
    return np.divide(1.0, values, out=np.zeros(values.shape), where=values > 0)


@dataclass(frozen=True)
class PairMoments:
    """Pairwise-complete moments: each column pair uses the rows in which both values are finite.

    ``mean[a, b]`` is the mean of column ``a`` over the rows where column ``b`` is also finite.
    """

    n: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, batch: np.ndarray) -> PairMoments:
        is_finite = np.isfinite(batch)
        # Center on the median: an outlier would shift the mean far from the values used by
        # column pairs that exclude its row.
        sorted_values = np.sort(np.where(is_finite, batch, np.inf), axis=0)
        median = sorted_values[is_finite.sum(axis=0) // 2, np.arange(batch.shape[1])]
        center = np.where(np.isfinite(median), median, 0.0)
        deviations = np.where(is_finite, batch - center, 0.0)
        indicators = is_finite.astype(float)
        n = indicators.T @ indicators
        offset = (deviations.T @ indicators) * inverse_or_zero(n)
        return cls(
            n,
            center[:, None] + offset,
            deviations.T @ deviations - offset * offset.T * n,
        )

    def __add__(self, other: PairMoments) -> PairMoments:
        n = self.n + other.n
        other_weight = other.n * inverse_or_zero(n)
        delta = other.mean - self.mean
        mean = np.where(self.n > 0, self.mean + delta * other_weight, other.mean)
        return PairMoments(
            n,
            mean,
            self.scatter + other.scatter + delta * delta.T * self.n * other_weight,
        )
