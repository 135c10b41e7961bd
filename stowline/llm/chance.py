"""Calibration of randomised filters."""

from __future__ import annotations

from math import comb


def binomial_lower_bound(trials: int, success_prob: float, alpha: float) -> int:
    """Return the largest ``k`` with ``P(X < k) <= alpha``, for a binomial success count ``X``."""
    cumulative_prob = 0.0
    for k in range(trials):
        cumulative_prob += (
            comb(trials, k) * success_prob**k * (1 - success_prob) ** (trials - k)
        )
        if cumulative_prob > alpha:
            return k
    return trials
