"""Brute-force reference implementations of the library's distributed computations."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from tests.compare import run_sql


def auc(scores: Sequence[float], outcomes: Sequence[int]) -> float | None:
    """Compute the AUC as the fraction of default/non-default pairs ranked correctly, counting ties as half."""
    scores = np.asarray(scores)
    is_default = np.asarray(outcomes) == 1
    pair_signs = np.sign(np.subtract.outer(scores[is_default], scores[~is_default]))
    return (1 + pair_signs.mean()) / 2 if pair_signs.size else None


def rank_group(value: float, values: Sequence[float], n_groups: int) -> int:
    twice_mean_rank = (
        2 * sum(other < value for other in values) + values.count(value) + 1
    )
    return n_groups * twice_mean_rank // (2 * len(values) + 2)


def quantile(values: Sequence[float], probability: float) -> float:
    ordered = sorted(values)
    rank = len(values) * probability
    return (
        (ordered[int(rank) - 1] + ordered[int(rank)]) / 2
        if rank.is_integer()
        else ordered[math.ceil(rank) - 1]
    )


def pds_by_scope(
    data_dir: str, condition: str = "isfinite(predicted_pd)"
) -> dict[str, np.ndarray]:
    """Return arrays of PDs and outcomes for the overall portfolio and for each segment."""
    sql = f"SELECT segment, predicted_pd, default_12m FROM raw_portfolio WHERE default_12m IN (0, 1) AND {condition}"
    points_by_scope = defaultdict(list, OVERALL=[])
    for segment, *point in run_sql(data_dir, sql)[1]:
        for scope in {segment, "OVERALL"} - {None}:
            points_by_scope[scope].append(point)
    return {
        scope: np.array(points).reshape(-1, 2).T
        for scope, points in points_by_scope.items()
    }
