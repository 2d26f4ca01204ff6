"""Column expressions used across the feature and alert jobs (all JVM built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_seconds(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def whole_hours(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole hours from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("HOUR", col(start), col(end))


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Calendar-date difference ``date(end) - date(start)`` in whole days."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def plus_days(ts: str | Column, days: int) -> Column:
    """``ts`` plus ``days`` elapsed days (24-hour days)."""
    return col(ts) + F.make_dt_interval(days=F.lit(int(days)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double quotient, null when the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_money_sum(c: str | Column) -> Column:
    """Sum of two-decimal prices, exact (decimal) and then as a double.

    Summing decimals makes the total independent of row order and partitioning,
    so ratios of sums are reproducible bit for bit.
    """
    return F.sum(col(c).cast("decimal(38,2)")).cast("double")


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals.

    A value within 1e-9 (in units of the last kept digit) below a midpoint is
    treated as the midpoint, so summation noise from a different row order or
    partitioning cannot flip the rounded result.
    """
    x = col(c)
    scale = float(10 ** digits)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5 + 1e-9) / scale


# Stand-in risk score: integer weights applied to three mart features scaled by
# 1,000 and rounded, so the score is an exact integer.  The weights follow the
# published ridge Cox coefficients (burnout 0.47, density 0.18, cancel 0.14).
STANDIN_WEIGHTS = {
    "first_day_burnout_ratio": 47,
    "context_switch_density_mean": 18,
    "cancel_return_rate_30d": 14,
}


def standin_score(prefix: str = "") -> Column:
    """The integer stand-in risk score of a mart row."""
    terms = [
        F.lit(w) * F.round(F.col(prefix + c) * 1000).cast("long")
        for c, w in STANDIN_WEIGHTS.items()
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def ntz_literal(value) -> Column:
    """A zone-free timestamp literal (independent of the driver's local zone)."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
