"""STL: seasonal-trend decomposition by LOESS (Cleveland, Cleveland, McRae and Terpenning, 1990).

A compact NumPy version of the published inner loop, with robustness weights fixed at 1 (no outer
passes). It runs inside a grouped ``applyInPandas`` on one already aggregated series (hourly
counts), never on raw events.

Inner pass, repeated ``inner`` times starting from a zero trend:

1. detrend; smooth each cycle-subseries with LOESS (span ``seasonal``), extended one period at
   each end;
2. low-pass filter the result: moving averages of length ``period``, ``period`` and 3, then LOESS
   (span ``low_pass``);
3. seasonal = smoothed cycle-subseries minus low-pass;
4. trend = LOESS (span ``trend``) of the deseasonalised series.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _loess_point(y: np.ndarray, n: int, span: int, degree: int, xs: float, left: int, right: int):
    """LOESS estimate at ``xs`` (1-based positions) from points ``left..right``; None if no weight."""
    h = max(xs - left, right - xs)
    if span > n:
        h += (span - n) // 2
    j = np.arange(left, right + 1, dtype="float64")
    r = np.abs(j - xs)
    w = np.zeros_like(j)
    near = r <= 0.999 * h
    tiny = r <= 0.001 * h
    w[near] = (1.0 - (r[near] / h) ** 3) ** 3 if h > 0 else 1.0
    w[tiny] = 1.0
    total = w.sum()
    if total <= 0:
        return None
    w /= total
    if h > 0 and degree > 0:
        a = (w * j).sum()
        c = (w * (j - a) ** 2).sum()
        if np.sqrt(c) > 0.001 * (n - 1):
            b = (xs - a) / c
            w = w * (b * (j - a) + 1.0)
    return float((w * y[left - 1:right]).sum())


def loess(y: np.ndarray, span: int, degree: int = 1) -> np.ndarray:
    """LOESS smooth of ``y`` at every position with a ``span``-point neighbourhood."""
    n = len(y)
    out = np.empty(n)
    if span >= n:
        for i in range(1, n + 1):
            v = _loess_point(y, n, span, degree, float(i), 1, n)
            out[i - 1] = y[i - 1] if v is None else v
        return out
    half = (span + 1) // 2
    left, right = 1, span
    for i in range(1, n + 1):
        if i > half and right != n:
            left += 1
            right += 1
        v = _loess_point(y, n, span, degree, float(i), left, right)
        out[i - 1] = y[i - 1] if v is None else v
    return out


def _moving_average(x: np.ndarray, length: int) -> np.ndarray:
    c = np.cumsum(np.concatenate([[0.0], x]))
    return (c[length:] - c[:-length]) / length


def _cycle_subseries(y: np.ndarray, period: int, span: int, degree: int) -> np.ndarray:
    n = len(y)
    out = np.empty(n + 2 * period)
    for j in range(period):
        sub = y[j::period]
        k = len(sub)
        smooth = loess(sub, span, degree)
        before = _loess_point(sub, k, span, degree, 0.0, 1, min(span, k))
        after = _loess_point(sub, k, span, degree, float(k + 1), max(1, k - span + 1), k)
        ext = np.concatenate([[smooth[0] if before is None else before], smooth,
                              [smooth[-1] if after is None else after]])
        out[j::period][:k + 2] = ext
    return out


def stl(y, period: int = 24, seasonal: int = 7, trend: int | None = None, low_pass: int | None = None,
        seasonal_deg: int = 1, trend_deg: int = 1, low_pass_deg: int = 1, inner: int = 5):
    """Return ``(trend, seasonal, resid)`` arrays of the additive STL decomposition of ``y``."""
    y = np.asarray(y, dtype="float64")
    n = len(y)
    if trend is None:
        trend = int(np.ceil(1.5 * period / (1 - 1.5 / seasonal)))
        trend += (trend % 2 == 0)
    if low_pass is None:
        low_pass = period + 1 if period % 2 == 0 else period
    t = np.zeros(n)
    s = np.zeros(n)
    for _ in range(inner):
        c = _cycle_subseries(y - t, period, seasonal, seasonal_deg)
        low = _moving_average(_moving_average(_moving_average(c, period), period), 3)
        low = loess(low, low_pass, low_pass_deg)
        s = c[period:period + n] - low
        t = loess(y - s, trend, trend_deg)
    return t, s, y - t - s
