"""NumPy kernels that run inside Spark tasks, each on an input of bounded size."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_ROWS = 512
# An extreme outlier delays convergence of the slope by roughly log(outlier) iterations.
_MOST_NEWTON_STEPS = 3_000
# This step size and node count make the midpoint rule for the normal CDF accurate to machine precision.
_NORMAL_STEP, _NORMAL_NODES = 0.7, 13
_QUANTILE_STEPS = 4


def count_ordered_pairs(
    point_counts: pd.DataFrame, strip_keys: list[str]
) -> pd.DataFrame:
    """Count concordant and discordant pairs per strip in O(n log n), given ``n`` rows at each point ``(x, y)``."""
    strip_ids = point_counts.groupby(strip_keys, dropna=False).ngroup().to_numpy()
    x, y, weight = (point_counts[name].to_numpy() for name in ("x", "y", "n"))
    # Both ranks increase from one strip to the next, so inversions can only occur within a strip.
    x_rank = _rank_by_strip(strip_ids, x)
    pair_counts = point_counts[strip_keys].assign(
        n_concordant=weight
        * _count_weighted_inversions(x_rank, _rank_by_strip(strip_ids, -y), weight),
        n_discordant=weight
        * _count_weighted_inversions(x_rank, _rank_by_strip(strip_ids, y), weight),
    )
    return pair_counts.groupby(strip_keys, dropna=False, as_index=False).sum()


def _rank_by_strip(strip_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    rank = np.unique(values, return_inverse=True)[1]
    return np.unique(strip_ids * len(values) + rank, return_inverse=True)[1]


def _count_weighted_inversions(
    x: np.ndarray, rank: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """For each point, return the total weight of the points with a lower ``x`` and a higher ``rank``.

    A pair is counted at the most significant bit in which its ranks differ. By then, stable sorting on the
    higher bits has made points with the same prefix contiguous while keeping them ordered by ``x``.
    """
    order = np.lexsort((rank, x))
    inversions = np.zeros_like(weight)
    for bit in reversed(range(int(rank.max()).bit_length())):
        prefix = rank[order] >> bit
        is_high = prefix & 1 == 1
        high_weight = weight[order] * is_high
        high_weight_before = np.cumsum(high_weight) - high_weight
        is_group_start = np.diff(prefix >> 1, prepend=-1) != 0
        high_weight_before -= np.maximum.accumulate(high_weight_before * is_group_start)
        inversions[order[~is_high]] += high_weight_before[~is_high]
        order = np.concatenate([order[~is_high], order[is_high]])
    return inversions


def pool_adjacent_violators(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge sorted blocks ``(lowest, highest, n, events)`` until their event rates are strictly increasing."""
    steps: list[tuple[float, float, int, int]] = []
    for batch in batches:
        for lowest, highest, n, events in _pool_zero_event_blocks(batch):
            while steps and steps[-1][3] * n >= events * steps[-1][2]:
                lowest, _, prev_n, prev_events = steps.pop()
                n, events = n + prev_n, events + prev_events
            steps.append((lowest, highest, n, events))
    if steps:
        yield pd.DataFrame(steps, columns=["lowest", "highest", "n", "events"])


def _pool_zero_event_blocks(
    blocks: pd.DataFrame,
) -> Iterator[tuple[float, float, int, int]]:
    """Merge each zero-event block into the preceding block. Events are rare, so few blocks remain."""
    n = blocks["n"].to_numpy()
    events = blocks["events"].to_numpy()
    start_indices = np.union1d([0], np.flatnonzero(events))
    end_indices = np.append(start_indices[1:], len(blocks)) - 1
    pooled = (
        blocks["lowest"].to_numpy()[start_indices],
        blocks["highest"].to_numpy()[end_indices],
        np.add.reduceat(n, start_indices),
        np.add.reduceat(events, start_indices),
    )
    return zip(*(column.tolist() for column in pooled))


def fit_logistic_to_histogram(
    histogram: pa.Table, fit_slope: bool
) -> tuple[float, ...] | None:
    """Fit ``logit P(y) = intercept + slope * (x - centre)`` and return ``(centre, scale, intercept, slope)``.

    ``scale`` is the curvature-weighted standard deviation of ``x``; dividing by it keeps squares from overflowing.
    Each bin is represented by its minimum, its maximum and the mean of its remaining rows. This preserves
    class overlap, so the result is None if and only if the rows have no finite maximum likelihood estimate.
    """
    y, n, x_min, x_max, x_sum = (
        histogram[name].to_numpy() for name in ("y", "n", "lowest", "highest", "x_sum")
    )
    is_pos, is_neg = y == 1, y == 0
    if not (is_pos.any() and is_neg.any()):
        return None
    if fit_slope and not (
        x_max[is_pos].max() > x_min[is_neg].min()
        and x_min[is_pos].min() < x_max[is_neg].max()
    ):
        return None
    n_interior = np.maximum(n - 2, 0)
    weight = np.concatenate([(n - n_interior) / 2, (n - n_interior) / 2, n_interior])
    with np.errstate(all="ignore"):
        interior_mean = np.clip(
            (x_sum - x_min - x_max) / np.maximum(n_interior, 1), x_min, x_max
        )
        return _newton_logistic(
            np.concatenate([x_min, x_max, interior_mean]),
            np.tile(y, 3),
            weight,
            fit_slope,
        )


def _newton_logistic(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, fit_slope: bool
) -> tuple[float, ...]:
    def log_loss(intercept: float, slope: float) -> float:
        return weight @ np.logaddexp(
            0, (1 - 2 * y) * (intercept + slope * (x - centre))
        )

    x, y, weight = x[weight > 0], y[weight > 0], weight[weight > 0] / weight.sum()
    centre, slope = float(np.sort(x)[len(x) // 2]), 0.0 if fit_slope else 1.0
    intercept = np.log((weight @ y) / (weight @ (1 - y)))
    for _ in range(_MOST_NEWTON_STEPS):
        log_odds = intercept + slope * (x - centre)
        p = np.exp(-np.logaddexp(0, -log_odds))
        q = np.exp(-np.logaddexp(0, log_odds))
        residual = weight * np.where(y == 1, q, -p)
        curvature = weight * p * q
        # Centring on the curvature-weighted mean lets the intercept and slope be updated independently.
        prev_centre, centre = centre, curvature / curvature.sum() @ x
        intercept, x_centred = intercept + slope * (centre - prev_centre), x - centre
        scale = np.hypot.reduce(np.sqrt(curvature / curvature.sum()) * x_centred) or 1.0
        intercept_step = residual.sum() / curvature.sum()
        slope_step = (
            residual @ x_centred / scale / curvature.sum() / scale if fit_slope else 0.0
        )
        max_loss = log_loss(intercept, slope) * (1 + 1e-12)
        while (
            np.isfinite(intercept_step + slope_step)
            and log_loss(intercept + intercept_step, slope + slope_step) > max_loss
        ):
            intercept_step = intercept_step / 2
            slope_step = slope_step / 2
        intercept, slope = intercept + intercept_step, slope + slope_step
        if not (
            abs(intercept_step) > 1e-10
            or abs(slope_step) > 1e-10 * (abs(slope) + 1 / np.ptp(x))
        ):
            break
    return centre, scale, intercept, slope


def resample_wins(
    batches: Iterator[pa.RecordBatch], keys: list[str], n_resamples: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Count defaults, survivors and wins per range and resample, given rows sorted by ``score`` and ``is_default``.

    The first of ``keys`` is the range ID column. Resample 0 is the original sample.
    """
    draws = _PoissonDraws(n_resamples, seed)
    for key, chunks in groupby(
        _iter_chunks_by_key(batches, keys[0]),
        lambda chunk: [chunk[name][0] for name in keys],
    ):
        defaults, survivors, wins, prev_n_below = np.zeros((4, n_resamples + 1))
        prev_score = None
        for chunk in chunks:
            score, is_default, cluster = (
                np.asarray(chunk[name]) for name in ("score", "is_default", "cluster")
            )
            cum_survivors = np.cumulative_sum(
                draws.of(cluster[~is_default]),
                axis=0,
                dtype=np.int32,
                include_initial=True,
            )
            # Also look up the last score, since its ties may continue into the next chunk.
            query_scores = np.append(score[is_default], score[-1])
            survivor_scores = score[~is_default]
            n_below, n_at_or_below = (
                survivors
                + cum_survivors[survivor_scores.searchsorted(query_scores, side)]
                for side in ("left", "right")
            )
            n_below[query_scores == prev_score] = prev_n_below
            weight = draws.of(cluster[is_default])
            wins = wins + (weight * (n_below + n_at_or_below)[:-1]).sum(axis=0) / 2
            defaults, survivors, prev_n_below, prev_score = (
                defaults + weight.sum(axis=0),
                n_at_or_below[-1],
                n_below[-1],
                score[-1],
            )
        totals = {
            "resample": np.arange(n_resamples + 1),
            "defaults": defaults,
            "survivors": survivors,
            "wins": wins,
        }
        yield pa.record_batch(
            {name: pa.repeat(value, n_resamples + 1) for name, value in zip(keys, key)}
            | totals
        )


def _iter_chunks_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that each have a single ``key`` value and fit in the CPU cache."""
    for batch in batches:
        key_boundaries = np.flatnonzero(np.diff(batch[key])) + 1
        for start, end in pairwise(
            sorted({*key_boundaries, *range(0, len(batch), _CHUNK_ROWS), len(batch)})
        ):
            yield batch[start:end]


class _PoissonDraws:
    """Poisson bootstrap weights per cluster and resample, from tabulation hashing of the cluster's 64-bit hash."""

    def __init__(self, n_resamples: int, seed: int) -> None:
        self._tables = np.random.default_rng(seed).integers(
            2**16, size=(8, 256, n_resamples + 1), dtype=np.uint16
        )
        poisson_cdf = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
        self._times = poisson_cdf.searchsorted(
            (np.arange(2**16) + 0.5) / 2**16
        ).astype(np.uint8)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        byte_hashes = (
            table[byte]
            for table, byte in zip(self._tables, hashes.view(np.uint8).reshape(-1, 8).T)
        )
        weights = self._times.take(reduce(np.bitwise_xor, byte_hashes))
        weights[:, 0] = 1
        return weights


def stressed_default_rate(
    pds: pa.Array, correlations: pa.Array, confidence: float
) -> pa.Array:
    """Return the ``confidence`` quantile of the default rate in Vasicek's one-factor model; null for null input."""
    p, correlation = (
        values.to_numpy(zero_copy_only=False) for values in (pds, correlations)
    )
    with np.errstate(all="ignore"):
        stressed_threshold = normal_quantile(p) + np.sqrt(
            correlation
        ) * normal_quantile(np.array(confidence))
        rates = np.where(
            (p == 0) | (p == 1),
            p,
            normal_cdf(stressed_threshold / np.sqrt(1 - correlation)),
        )
    return pa.array(rates, mask=np.isnan(rates + correlation))


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Compute the standard normal CDF using the midpoint rule with a pole correction (Matta and Reichel, 1971)."""
    nodes = ((np.arange(_NORMAL_NODES) + 0.5) * _NORMAL_STEP) ** 2
    x_squared = x * x
    pole = 2 * np.pi / _NORMAL_STEP
    integral = sum(np.exp(-node / 2) / (node + x_squared) for node in nodes)
    return (
        np.where(x < -pole, 0.0, 1 / (1 + np.exp(-pole * x)))
        - 2 / pole * x * np.exp(-x_squared / 2) * integral
    )


def normal_quantile(p: np.ndarray) -> np.ndarray:
    """Invert :func:`normal_cdf` using Pólya's approximation, refined by Newton steps on the log tail probability."""
    tail_prob = np.minimum(p, 1 - p)
    x = -np.sqrt(-np.pi / 2 * np.log(4 * tail_prob * (1 - tail_prob)))
    for _ in range(_QUANTILE_STEPS):
        cdf = normal_cdf(x)
        x = x - np.log(cdf / tail_prob) * cdf * np.sqrt(2 * np.pi) * np.exp(x * x / 2)
    return np.where(p > 0.5, -x, x)
