"""Distribution tails and quantiles for test statistics.

Spark SQL has no error function or incomplete gamma/beta, so p-values are
computed with Python's ``math`` inside vectorised pandas UDFs applied to the
already reduced statistic rows (one row per variable or term).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def normal_sf(z: float) -> float:
    """Upper tail of the standard normal."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def normal_two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def polygamma(a: float) -> tuple[float, float]:
    """First and second derivative of ``lgamma`` at ``a > 0``."""
    first = second = 0.0
    while a < 12.0:
        first -= 1.0 / a
        second += 1.0 / (a * a)
        a += 1.0
    r = 1.0 / (a * a)
    first += math.log(a) - 0.5 / a - r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r / 240)))
    second += (1.0 + 0.5 / a + r * (1 / 6 - r * (1 / 30 - r * (1 / 42 - r / 30)))) / a
    return first, second


def normal_quantile(p: float) -> float:
    """Inverse standard normal CDF by bisection on ``erfc`` (to double precision)."""
    if not 0.0 < p < 1.0:
        raise ValueError("p must lie in (0, 1)")
    lo, hi = -40.0, 40.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if 0.5 * math.erfc(-mid / math.sqrt(2.0)) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chisq_sf(x: float, df: float) -> float:
    """Upper tail of the chi-square distribution with ``df`` degrees of freedom."""
    if x is None or df is None or df <= 0 or math.isnan(x):
        return float("nan")
    return _gamma_q(df / 2.0, x / 2.0)


def _beta_cf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1, a - 1
    c, d = 1.0, 1 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return h


def beta_inc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    bt = math.exp(lbt)
    if x < (a + 1) / (a + b + 2):
        return bt * _beta_cf(a, b, x) / a
    return 1 - bt * _beta_cf(b, a, 1 - x) / b


def f_sf(f: float, df1: float, df2: float) -> float:
    """Upper tail of the F distribution."""
    if f is None or math.isnan(f) or df1 <= 0 or df2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    x = df2 / (df2 + df1 * f)
    return beta_inc(df2 / 2.0, df1 / 2.0, x)


def _nan_to_none(series: pd.Series) -> pd.Series:
    return series.astype("float64")


@pandas_udf(T.DoubleType())
def _p_normal(z: pd.Series) -> pd.Series:
    return _nan_to_none(z.map(lambda v: normal_two_sided(v) if pd.notna(v) else float("nan")))


@pandas_udf(T.DoubleType())
def _p_chisq(x: pd.Series, df: pd.Series) -> pd.Series:
    vals = [chisq_sf(a, b) if pd.notna(a) and pd.notna(b) else float("nan") for a, b in zip(x, df)]
    return pd.Series(vals, dtype="float64")


@pandas_udf(T.DoubleType())
def _p_f(f: pd.Series, df1: pd.Series, df2: pd.Series) -> pd.Series:
    vals = [
        f_sf(a, b, c) if pd.notna(a) and pd.notna(b) and pd.notna(c) else float("nan")
        for a, b, c in zip(f, df1, df2)
    ]
    return pd.Series(vals, dtype="float64")


def _nan_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def p_normal(z: Column) -> Column:
    """Two-sided normal p-value column (null where ``z`` is null)."""
    return _nan_null(_p_normal(z.cast("double")))


def p_chisq(x: Column, df: Column) -> Column:
    """Chi-square upper-tail p-value column."""
    return _nan_null(_p_chisq(x.cast("double"), df.cast("double")))


def p_f(f: Column, df1: Column, df2: Column) -> Column:
    """F upper-tail p-value column."""
    return _nan_null(_p_f(f.cast("double"), df1.cast("double"), df2.cast("double")))
