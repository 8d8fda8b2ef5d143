"""Exact binomial tail probabilities and confidence bounds."""

from __future__ import annotations

import numpy as np

_BISECTIONS = 40


def lower_tail(events: int, trials: int, rate: float) -> float:
    """Return the binomial CDF, ``P(X <= events)``. ``rate`` must be strictly between 0 and 1."""
    counts = np.arange(1, events + 1)
    log_ratios = np.log((trials - counts + 1) / counts) + np.log(rate) - np.log1p(-rate)
    log_pmf = trials * np.log1p(-rate) + np.concatenate([[0.0], np.cumsum(log_ratios)])
    return min(float(np.exp(log_pmf).sum()), 1.0)


def upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the rate at confidence ``1 - alpha``."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if lower_tail(events, trials, mid) > alpha else (low, mid)
        )
    return high
