"""Exact binomial and chi-square tail helpers for confusion statistics.

They run inside an Arrow-batched pandas UDF over one row per model, so only
the four confusion counts of each model pass through Python.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)
_PANELS = 48


def betainc(a: float, b: float, x: float) -> float:
    """P(X <= x) for X ~ Beta(a, b) with a, b >= 1, by integrating the density over the shorter tail."""
    if x <= 0.0 or x >= 1.0:
        return float(x >= 1.0)
    if x > a / (a + b):
        return 1.0 - betainc(b, a, 1.0 - x)
    # Left of its mean the density is negligible 40 standard deviations further out.
    sd = math.sqrt(a * b / (a + b + 1.0)) / (a + b)
    edges = np.linspace(max(0.0, x - 40.0 * sd), x, _PANELS + 1)
    half = (edges[1] - edges[0]) / 2.0
    t = (edges[:-1] + half)[:, None] + half * _NODES
    log_density = (a - 1.0) * np.log(t) + (b - 1.0) * np.log1p(-t) + (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b))
    return float((np.exp(log_density) * _WEIGHTS).sum() * half)


def beta_ppf(q: float, a: float, b: float) -> float:
    """Quantile of the Beta(a, b) distribution by bisection (monotone CDF)."""
    lo, hi = 0.0, 1.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if betainc(a, b, mid) < q:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-16:
            break
    return 0.5 * (lo + hi)


def clopper_pearson(successes: int, n: int, level: float = 0.95) -> tuple[float, float]:
    """Exact two-sided binomial confidence interval of a proportion."""
    alpha = 1.0 - level
    lower = 0.0 if successes == 0 else beta_ppf(alpha / 2, successes, n - successes + 1)
    upper = 1.0 if successes == n else beta_ppf(1 - alpha / 2, successes + 1, n - successes)
    return lower, upper


def binom_upper_tail(successes: int, n: int, p: float) -> float:
    """P(X >= successes) for X ~ Binomial(n, p)."""
    if successes <= 0:
        return 1.0
    if successes > n:
        return 0.0
    return betainc(successes, n - successes + 1, p)


def chi2_1_sf(x: float) -> float:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return math.erfc(math.sqrt(max(x, 0.0) / 2.0))


ACCURACY_TESTS = T.StructType([
    T.StructField("acc_lower", T.DoubleType()),
    T.StructField("acc_upper", T.DoubleType()),
    T.StructField("acc_p_value", T.DoubleType()),
    T.StructField("mcnemar_p_value", T.DoubleType()),
])


@F.pandas_udf(ACCURACY_TESTS)
def accuracy_tests(correct: pd.Series, n: pd.Series, nir: pd.Series, fp: pd.Series,
                   fn: pd.Series) -> pd.DataFrame:
    """Exact accuracy interval, one-sided test against the no-information rate,
    and McNemar's continuity-corrected test, per row of confusion counts."""
    rows = []
    for k, total, rate, b, c in zip(correct, n, nir, fp, fn):
        if total is None or pd.isna(total) or total == 0:
            rows.append((None, None, None, None))
            continue
        k, total, b, c = int(k), int(total), int(b), int(c)
        lower, upper = clopper_pearson(k, total)
        p_acc = binom_upper_tail(k, total, float(rate)) if not pd.isna(rate) else None
        mcnemar = chi2_1_sf((abs(b - c) - 1) ** 2 / (b + c)) if b + c > 0 else None
        rows.append((lower, upper, p_acc, mcnemar))
    return pd.DataFrame(rows, columns=["acc_lower", "acc_upper", "acc_p_value", "mcnemar_p_value"])
