"""Distribution functions for test statistics.

Spark has no t distribution, incomplete beta or inverse normal, so these are small NumPy routines
wrapped as pandas UDFs. They only ever run on aggregated rows (one row per comparison, replicate or
group), never on raw events.

* Student t tail probabilities use the regularised incomplete beta function evaluated by its
  continued fraction (modified Lentz method).
* The normal distribution uses ``erfc``; its inverse is Wichura's algorithm AS 241 (PPND16).
* Shapiro-Wilk coefficients and p-values follow Royston (1995), algorithm AS R94.
* Chi-square tail probabilities use the regularised upper incomplete gamma function: its power
  series below ``a + 1`` and its continued fraction (modified Lentz method) above.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

# Ship these helpers to Python workers by value, so executors need only NumPy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _betacf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` (possibly fractional) degrees of freedom."""
    if t is None or dof is None or not np.isfinite(t) or not np.isfinite(dof) or dof <= 0:
        return float("nan")
    return betainc(dof / 2.0, 0.5, dof / (dof + t * t))


def gammaincc(a: float, x: float) -> float:
    """Regularised upper incomplete gamma function Q(a, x)."""
    if x <= 0.0:
        return 1.0
    log_front = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(100000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1.0 - a
    c, d = 1.0 / tiny, 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(log_front) * h


def chi2_sf(x: float, dof: float) -> float:
    """P(X >= x) for a chi-square variable with ``dof`` degrees of freedom."""
    if x is None or dof is None or not np.isfinite(x) or not np.isfinite(dof) or dof <= 0:
        return float("nan")
    return gammaincc(dof / 2.0, x / 2.0)


def normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def normal_sf(x: float) -> float:
    return 0.5 * math.erfc(x / math.sqrt(2.0))


# Coefficients of Wichura (1988), algorithm AS 241, PPND16: the central region |q| <= 0.425 and
# the two tail regions r <= 5 and r > 5.
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
      1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
      3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
      5.2264952788528545610e3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]


def _poly(coefs, x):
    out = 0.0
    for c in reversed(coefs):
        out = out * x + c
    return out


def normal_ppf(p: float) -> float:
    """Inverse of the standard normal distribution function (AS 241)."""
    q = p - 0.5
    if abs(q) <= 0.425:
        r = 0.180625 - q * q
        return q * _poly(_A, r) / _poly(_B, r)
    r = p if q < 0 else 1.0 - p
    if r <= 0:
        return -math.inf if q < 0 else math.inf
    r = math.sqrt(-math.log(r))
    if r <= 5.0:
        r -= 1.6
        val = _poly(_C, r) / _poly(_D, r)
    else:
        r -= 5.0
        val = _poly(_E, r) / _poly(_F, r)
    return -val if q < 0 else val


# Royston (1995), AS R94: polynomial approximations for the two extreme coefficients and for the
# mean and standard deviation of the normalising transform of W.
SW_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
SW_C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_C6 = [-0.4803, -0.082676, 0.0030302]
SW_G = [-2.273, 0.459]


def shapiro_m(i: int, n: int) -> float:
    """Expected normal order statistic approximation m_i = Phi^-1((i - 3/8) / (n + 1/4)), 1-based."""
    return normal_ppf((i - 0.375) / (n + 0.25))


def shapiro_sum(n: int, ssq: float, total: float, x1: float, x2: float, y2: float, y1: float) -> float:
    """Royston's weighted sum of ``n`` >= 3 sorted values, of which ``x1, x2`` are the first two and ``y2, y1``
    the last two. ``ssq`` is the sum of the squared normal scores, ``total`` that of scores times values."""
    if n == 3:
        return math.sqrt(0.5) * (y1 - x1)
    u, m1, m2 = 1.0 / math.sqrt(n), shapiro_m(n, n), shapiro_m(n - 1, n)
    a1 = _poly(SW_C1, u) + m1 / math.sqrt(ssq)
    outer, scores, weights = a1 * (y1 - x1), m1 * m1, a1 * a1
    inner = total - m1 * (y1 - x1)
    if n > 5:
        a2 = _poly(SW_C2, u) + m2 / math.sqrt(ssq)
        outer, scores, weights = outer + a2 * (y2 - x2), scores + m2 * m2, weights + a2 * a2
        inner -= m2 * (y2 - x2)
    return outer + inner / math.sqrt((ssq - 2 * scores) / (1 - 2 * weights))


def shapiro_p(w: float, n: int) -> float:
    """Upper-tail p-value of the Shapiro-Wilk W for a sample of ``n`` (AS R94)."""
    if w is None or not np.isfinite(w) or n < 3:
        return float("nan")
    w = min(w, 1.0)
    if n == 3:
        return max(0.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3.0))
    w1 = math.log1p(-w) if w < 1.0 else -math.inf
    if n <= 11:
        gamma = _poly(SW_G, float(n))
        if w1 >= gamma:
            return 1e-99
        y = -math.log(gamma - w1)
        m = _poly(SW_C3, float(n))
        s = math.exp(_poly(SW_C4, float(n)))
    else:
        xx = math.log(n)
        y = w1
        m = _poly(SW_C5, xx)
        s = math.exp(_poly(SW_C6, xx))
    if not np.isfinite(y):
        return 1.0
    return normal_sf((y - m) / s)


def _nullable(values: pd.Series) -> pd.Series:
    return values.astype("float64")


@pandas_udf(T.DoubleType())
def t_two_sided_p(t: pd.Series, dof: pd.Series) -> pd.Series:
    out = [student_t_two_sided(a, b) if pd.notna(a) and pd.notna(b) else np.nan
           for a, b in zip(t, dof)]
    return _nullable(pd.Series(out))


@pandas_udf(T.DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    out = [2.0 * normal_sf(abs(v)) if pd.notna(v) and np.isfinite(v) else np.nan for v in z]
    return _nullable(pd.Series(out))


@pandas_udf(T.DoubleType())
def chi2_sf_p(x: pd.Series, dof: pd.Series) -> pd.Series:
    out = [chi2_sf(float(a), float(b)) if pd.notna(a) and pd.notna(b) else np.nan for a, b in zip(x, dof)]
    return _nullable(pd.Series(out))


def _poly_np(coefs, x):
    out = np.zeros_like(x)
    for c in reversed(coefs):
        out = out * x + c
    return out


def normal_ppf_array(p: np.ndarray) -> np.ndarray:
    """Vectorised AS 241 for an array of probabilities strictly between 0 and 1."""
    p = np.asarray(p, dtype="float64")
    q = p - 0.5
    out = np.empty_like(p)
    central = np.abs(q) <= 0.425
    r = 0.180625 - q[central] ** 2
    out[central] = q[central] * _poly_np(_A, r) / _poly_np(_B, r)
    tail = ~central
    rt = np.where(q[tail] < 0, p[tail], 1.0 - p[tail])
    rt = np.sqrt(-np.log(rt))
    near = rt <= 5.0
    val = np.where(near, _poly_np(_C, rt - 1.6) / _poly_np(_D, rt - 1.6),
                   _poly_np(_E, rt - 5.0) / _poly_np(_F, rt - 5.0))
    out[tail] = np.where(q[tail] < 0, -val, val)
    return out


@pandas_udf(T.DoubleType())
def shapiro_m_udf(i: pd.Series, n: pd.Series) -> pd.Series:
    """m_i = Phi^-1((i - 3/8) / (n + 1/4)) for 1-based rank ``i`` of ``n``."""
    return pd.Series(normal_ppf_array((i.to_numpy("float64") - 0.375) / (n.to_numpy("float64") + 0.25)))


@pandas_udf(T.DoubleType())
def shapiro_sum_udf(n: pd.Series, ssq: pd.Series, total: pd.Series, x1: pd.Series, x2: pd.Series, y2: pd.Series,
                    y1: pd.Series) -> pd.Series:
    """:func:`shapiro_sum` of groups, one row each."""
    return pd.Series([shapiro_sum(*row) if row[0] >= 3 else np.nan for row in zip(n, ssq, total, x1, x2, y2, y1)],
                     dtype="float64")


@pandas_udf(T.DoubleType())
def shapiro_p_udf(w: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([shapiro_p(float(a), int(b)) if pd.notna(a) else np.nan for a, b in zip(w, n)])


def nan_safe(c: Column) -> Column:
    """pandas UDFs return NaN for missing; turn it into NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))
