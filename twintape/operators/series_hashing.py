"""Locality-sensitive hashing (LSH) of daily return series, so that highly correlated series share a bucket.

Uses the spherical filters of Becker et al. (2016): a series is assigned to the buckets of the few random directions
with its largest projections. Series cover different date ranges, so each time window is hashed separately.
"""

import math
from statistics import NormalDist

import numpy as np

# The direction count scales with the square root of the number of series, balancing hashing and comparison costs.
_DIRECTIONS_PER_ROOT = 8
# In each window a series also shares a random bucket with about this many others, as fallback candidate neighbours.
_COMPANIONS = 32
_DENSITY_STEPS = 20


class SeriesHasher:
    """Hash `size` series into buckets so that two with the given `correlation` collide with probability `recall`.

    A window is half of `min_common_days`, so two gap-free series with that much overlap always share a full window.
    """

    def __init__(
        self,
        size: int,
        min_common_days: int,
        correlation: float,
        recall: float,
        seed: int,
    ) -> None:
        self._window_days = max(min_common_days // 2, 2)
        self._companies = size // _COMPANIONS + 1
        num_directions = round(_DIRECTIONS_PER_ROOT * math.sqrt(size + 1))
        self._directions = np.random.default_rng(seed).standard_normal(
            (self._window_days, num_directions), np.float32
        )
        self._directions /= np.linalg.norm(self._directions, axis=0)
        densities = np.arange(_DENSITY_STEPS, 0, -1) / _DENSITY_STEPS
        probe_counts = [
            _probes(num_directions, density, correlation, recall)
            for density in densities
        ]
        self._probes = np.maximum.accumulate(probe_counts)[::-1]

    def buckets(
        self, name_hash: int, days: np.ndarray, returns: np.ndarray
    ) -> np.ndarray:
        """Return the bucket IDs for one series. Sparser series are assigned to more buckets."""
        rng = np.random.default_rng(name_hash % 2**64)
        windows, window_idx, day_counts = np.unique(
            days // self._window_days, return_inverse=True, return_counts=True
        )
        # Pad sparse windows with noise: with only a day or two of data, half of all series would hash to one bucket.
        noise_std = (
            np.sqrt(
                np.maximum(day_counts.max() / 4 - day_counts, 0) / self._window_days
            )
            * returns.std()
        )
        vectors = (
            rng.standard_normal((len(windows), self._window_days)) * noise_std[:, None]
        ).astype(np.float32)
        vectors[window_idx, days % self._window_days] = returns - returns.mean()

        num_probes = self._probes[
            max(len(days) * _DENSITY_STEPS // (np.ptp(days) + 1) - 1, 0)
        ]
        nearest = np.argpartition(vectors @ self._directions, -num_probes)[
            :, -num_probes:
        ]
        num_directions = self._directions.shape[1]
        fallback_buckets = num_directions + rng.integers(
            self._companies, size=(len(windows), 1)
        )
        return (
            windows[:, None].astype(np.int64) * (num_directions + self._companies)
            + np.hstack([nearest, fallback_buckets])
        ).ravel()


def _probes(
    num_directions: int, density: float, correlation: float, recall: float
) -> int:
    """Return the buckets per window needed to reach `recall` when a fraction `density` of days have returns.

    Missing days are hashed as zeros, which scales the correlation by the density. However, sparser series span
    more windows to reach the minimum overlap, and each window is another chance to collide.
    """
    normal = NormalDist()
    cosine = min(correlation * density, 0.99)
    num_windows = 1.5 / density**2 - 0.5
    num_probes = 1
    while num_probes < num_directions:
        tail_prob = num_probes / num_directions
        cutoff = normal.inv_cdf(1 - tail_prob)
        projections = (
            normal.inv_cdf(1 - tail_prob * (step + 0.5) / 16) for step in range(16)
        )
        collision_prob = np.mean(
            [
                normal.cdf((cosine * x - cutoff) / math.sqrt(1 - cosine**2))
                for x in projections
            ]
        )
        if 1 - math.exp(-num_windows * num_probes * collision_prob) >= recall:
            return num_probes
        num_probes += num_probes // 8 + 1
    return num_directions
