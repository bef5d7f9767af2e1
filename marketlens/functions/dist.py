"""Distribution functions as Spark Column expressions.

Spark SQL has no ``erf``; these closed forms stay inside whole-stage codegen.
The normal CDF is Hart's (1968) double-precision rational approximation in the
form given by West (2005); the quantile is Acklam's rational approximation
followed by one Halley step on that CDF, which brings it to double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Hart (1968) coefficients for the normal tail below |x| < 7.07106781186547:
# numerator and denominator polynomials, highest power first.
_HART_NUM = (
    3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
)
_HART_DEN = (
    8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
)

# Acklam's inverse normal coefficients (central region a/b, tails c/d) and the
# split point between the central and tail regions.
_ACK_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
          1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
_ACK_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
          6.680131188771972e01, -1.328068155288572e01)
_ACK_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
          -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
_ACK_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
          3.754408661907416e00)
_ACK_LOW = 0.02425

_SQRT_2PI = math.sqrt(2.0 * math.pi)


def _bind(x: Column, body) -> Column:
    """Evaluate ``body`` on ``x`` with ``x`` computed once.

    The closed forms below use their argument many times; nesting them
    (a quantile refined by a CDF, a p-value of a likelihood ratio) would
    otherwise copy the argument's expression tree at every use and grow the
    generated code exponentially. A one-element lambda binds the value once.
    """
    return F.element_at(F.transform(F.array(x), body), 1)


def _poly(x: Column, coeffs) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def _lower_tail_abs(a: Column) -> Column:
    """P(Z <= -a) for a >= 0."""
    e = F.exp(-a * a / 2.0)
    near = e * _poly(a, _HART_NUM) / _poly(a, _HART_DEN)
    frac = a + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        frac = a + F.lit(k) / frac
    far = e / frac / F.lit(2.506628274631)
    return F.when(a > 37.0, F.lit(0.0)).when(a < 7.07106781186547, near).otherwise(far)


def _norm_cdf_body(x: Column) -> Column:
    tail = _lower_tail_abs(F.abs(x))
    return F.when(x > 0, F.lit(1.0) - tail).otherwise(tail)


def norm_cdf(x) -> Column:
    """Standard normal CDF of a Column (NULL stays NULL)."""
    x = F.col(x) if isinstance(x, str) else x
    return _bind(x, _norm_cdf_body)


def norm_sf(x) -> Column:
    """Upper tail 1 - CDF, accurate far into the tail."""
    x = F.col(x) if isinstance(x, str) else x
    return norm_cdf(-x)


def norm_pdf(x, mean=0.0, sd=1.0) -> Column:
    x = F.col(x) if isinstance(x, str) else x
    mean = mean if isinstance(mean, Column) else F.lit(float(mean))
    sd = sd if isinstance(sd, Column) else F.lit(float(sd))
    u = (x - mean) / sd
    return F.exp(-u * u / 2.0) / (sd * F.lit(_SQRT_2PI))


def norm_ppf(p) -> Column:
    """Standard normal quantile of a Column of probabilities in (0, 1)."""
    p = F.col(p) if isinstance(p, str) else (p if isinstance(p, Column) else F.lit(float(p)))
    return _bind(p, _norm_ppf_body)


def _norm_ppf_body(p: Column) -> Column:
    q_lo = F.sqrt(-2.0 * F.log(p))
    lo = _poly(q_lo, _ACK_C) / (_poly(q_lo, _ACK_D) * q_lo + F.lit(1.0))
    q_hi = F.sqrt(-2.0 * F.log(F.lit(1.0) - p))
    hi = -_poly(q_hi, _ACK_C) / (_poly(q_hi, _ACK_D) * q_hi + F.lit(1.0))
    q = p - F.lit(0.5)
    r = q * q
    mid = _poly(r, _ACK_A) * q / (_poly(r, _ACK_B) * r + F.lit(1.0))
    x0 = F.when(p < _ACK_LOW, lo).when(p > 1.0 - _ACK_LOW, hi).otherwise(mid)

    def halley(x: Column) -> Column:
        # One Halley refinement against the double-precision CDF.
        e = _norm_cdf_body(x) - p
        u = e * F.lit(_SQRT_2PI) * F.exp(x * x / 2.0)
        return x - u / (F.lit(1.0) + x * u / 2.0)

    x1 = _bind(x0, halley)
    return F.when((p <= 0.0) | (p >= 1.0), F.lit(None).cast("double")).otherwise(x1)


def norm_ppf_value(p: float) -> float:
    """Standard normal quantile of a Python float (for literals in plans)."""
    from statistics import NormalDist

    return NormalDist().inv_cdf(p)


def chi2_sf(x, df: int) -> Column:
    """Upper tail of the chi-square distribution with 1 or 2 degrees of freedom."""
    x = F.col(x) if isinstance(x, str) else x
    if df == 1:
        return F.lit(2.0) * norm_cdf(-F.sqrt(F.greatest(x, F.lit(0.0))))
    if df == 2:
        return F.exp(-F.greatest(x, F.lit(0.0)) / 2.0)
    raise ValueError("chi2_sf supports 1 or 2 degrees of freedom")


def kolmogorov_pvalue(n, d, terms: int = 100) -> Column:
    """Asymptotic two-sided Kolmogorov p-value for statistic d on n points, in [0, 1]."""
    n = F.col(n) if isinstance(n, str) else n
    d = F.col(d) if isinstance(d, str) else d

    def series(t: Column) -> Column:
        s = F.lit(0.0)
        for k in range(1, terms + 1):
            s = s + F.lit(1.0 if k % 2 else -1.0) * F.exp(-F.lit(float(k * k)) * t)
        return F.least(F.greatest(F.lit(2.0) * s, F.lit(0.0)), F.lit(1.0))

    p = _bind(F.lit(2.0) * n * d * d, series)
    return F.when(d <= 0, F.lit(1.0)).otherwise(p)


def _betacf(a, b, x, iters: int = 300):
    """Continued fraction of the regularised incomplete beta (Lentz's method), vectorised."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < 1e-15):
            break
    return h


def student_t_two_sided(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Two-sided p-value P(|T| >= |t|) for Student's t, via the incomplete beta."""
    t = np.asarray(t, dtype=float)
    df = np.asarray(df, dtype=float)
    out = np.full(t.shape, np.nan)
    ok = np.isfinite(t) & np.isfinite(df) & (df > 0)
    if not ok.any():
        return out
    tt, vv = t[ok], df[ok]
    x = vv / (vv + tt * tt)
    a, b = vv / 2.0, np.full_like(vv, 0.5)
    lbeta = np.array([math.lgamma(ai) + math.lgamma(0.5) - math.lgamma(ai + 0.5) for ai in a])
    with np.errstate(divide="ignore", invalid="ignore"):
        front = np.exp(np.log(np.where(x > 0, x, 1.0)) * a + np.log1p(-x) * b - lbeta)
    use_direct = x < (a + 1.0) / (a + b + 2.0)
    direct = front * _betacf(a, b, x) / a
    # Symmetry I_x(a, b) = 1 - I_{1-x}(b, a) where the direct fraction converges slowly.
    flipped = 1.0 - front * _betacf(b, a, 1.0 - x) / b
    ibeta = np.where(use_direct, direct, flipped)
    ibeta = np.where(x <= 0, 0.0, np.where(x >= 1, 1.0, ibeta))
    out[ok] = np.clip(ibeta, 0.0, 1.0)
    return out


@pandas_udf(T.DoubleType())
def student_t_pvalue(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student t p-value; used only on aggregated test statistics."""
    return pd.Series(student_t_two_sided(t.to_numpy(dtype=float, na_value=np.nan),
                                         df.to_numpy(dtype=float, na_value=np.nan)))


def _poly_sql(x: str, coeffs) -> str:
    acc = repr(float(coeffs[0]))
    for c in coeffs[1:]:
        acc = f"({acc}) * ({x}) + {float(c)!r}"
    return acc


def norm_cdf_sql(x: str) -> str:
    """The same normal CDF as :func:`norm_cdf`, as SQL text for checking queries in another engine."""
    a = f"abs({x})"
    e = f"exp(-({a}) * ({a}) / 2.0)"
    near = f"{e} * ({_poly_sql(a, _HART_NUM)}) / ({_poly_sql(a, _HART_DEN)})"
    frac = f"({a} + 0.65)"
    for k in (4.0, 3.0, 2.0, 1.0):
        frac = f"({a} + {k} / {frac})"
    far = f"{e} / {frac} / 2.506628274631"
    tail = f"(CASE WHEN {a} > 37.0 THEN 0.0 WHEN {a} < 7.07106781186547 THEN {near} ELSE {far} END)"
    return f"(CASE WHEN ({x}) > 0 THEN 1.0 - {tail} ELSE {tail} END)"


def chi2_sf_sql(x: str, df: int) -> str:
    """SQL text of :func:`chi2_sf`."""
    if df == 1:
        return f"(2.0 * {norm_cdf_sql(f'-sqrt(greatest({x}, 0.0))')})"
    return f"exp(-greatest({x}, 0.0) / 2.0)"


def norm_ppf_start_sql(p: str) -> str:
    """SQL text of the rational starting point of :func:`norm_ppf` (refine with :func:`norm_ppf_step_sql`)."""
    q_lo = f"sqrt(-2.0 * ln({p}))"
    lo = f"({_poly_sql(q_lo, _ACK_C)}) / (({_poly_sql(q_lo, _ACK_D)}) * {q_lo} + 1.0)"
    q_hi = f"sqrt(-2.0 * ln(1.0 - {p}))"
    hi = f"-({_poly_sql(q_hi, _ACK_C)}) / (({_poly_sql(q_hi, _ACK_D)}) * {q_hi} + 1.0)"
    r = f"(({p}) - 0.5) * (({p}) - 0.5)"
    mid = f"({_poly_sql(r, _ACK_A)}) * (({p}) - 0.5) / (({_poly_sql(r, _ACK_B)}) * {r} + 1.0)"
    return (f"(CASE WHEN {p} <= 0 OR {p} >= 1 THEN NULL WHEN {p} < {_ACK_LOW!r} THEN {lo} "
            f"WHEN {p} > {1.0 - _ACK_LOW!r} THEN {hi} ELSE {mid} END)")


def norm_ppf_step_sql(x: str, p: str) -> str:
    """SQL text of the Halley refinement used by :func:`norm_ppf`."""
    u = f"(({norm_cdf_sql(x)} - {p}) * {_SQRT_2PI!r} * exp({x} * {x} / 2.0))"
    return f"({x} - {u} / (1.0 + {x} * {u} / 2.0))"
