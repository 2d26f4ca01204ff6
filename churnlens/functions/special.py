"""Scalar special functions for test statistics (evaluated on the driver)."""

from __future__ import annotations

import math

import numpy as np


def normal_two_sided_p(z: float) -> float:
    """Two-sided normal tail probability, erfc(|z| / sqrt(2))."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_sf_1(x: float) -> float:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return math.erfc(math.sqrt(max(x, 0.0) / 2.0))


def _gamma_series(a: float, x: float) -> float:
    term = 1.0 / a
    total = term
    ap = a
    for _ in range(10_000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_continued_fraction(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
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
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma function Q(a, x)."""
    if x <= 0.0:
        return 1.0
    if x < a + 1.0:
        return 1.0 - _gamma_series(a, x)
    return _gamma_continued_fraction(a, x)


def chi2_sf(x: float, df: int) -> float:
    """Upper tail of the chi-square distribution with ``df`` degrees of freedom."""
    if df == 1:
        return chi2_sf_1(x)
    return gamma_q(df / 2.0, max(x, 0.0) / 2.0)


def stretch_sums(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of ln m, 1/m and 1/m² over m = first, first + 1, ... (``count`` numbers, from 1 on).

    They are differences of the log-gamma, digamma and trigamma functions.  The first
    numbers are added one by one; from there on, Stirling's series gives the differences
    themselves, so that nothing cancels however far ``first`` is from zero.
    """
    steps = 16
    log, one, two = (np.zeros(len(first)) for _ in range(3))
    for k in range(steps):
        here = k < count
        m = np.where(here, first + k, 1.0)
        log += np.log(m)
        one += here / m
        two += here / m**2
    n = np.maximum(count - steps, 0)
    a, b = first + steps, first + steps + n

    def less(power: int) -> np.ndarray:
        return a**-power - b**-power

    log += n * np.log(b) + (a - 0.5) * np.log1p(n / a) - n - less(1) / 12 + less(3) / 360 - less(5) / 1260
    one += np.log1p(n / a) + less(1) / 2 + less(2) / 12 - less(4) / 120 + less(6) / 252
    two += n / (a * b) + less(2) / 2 + less(3) / 6 - less(5) / 30 + less(7) / 42
    return log, one, two
