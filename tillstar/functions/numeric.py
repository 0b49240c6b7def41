"""Exact ratio and rounding expressions.

Ratios of money sums are divided as decimals and rounded half away from zero
before they become doubles, so 1.005 rounds to 1.01 as a person expects and
no binary floating-point error leaks into a displayed figure. All helpers
return Column expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any sum of DECIMAL(10,2) values while leaving at least
# 14 fractional digits for the quotient.
_NUM = "decimal(24,2)"
_DEN = "decimal(20,2)"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(num, den, scale: int = 1) -> Column:
    """``num * scale / den`` as a decimal; NULL when ``den`` is 0 or NULL."""
    n = _as_col(num).cast(_NUM)
    d = _as_col(den).cast(_DEN)
    q = F.try_divide(n, d)
    if scale != 1:
        q = q * F.lit(scale)
    return q


def round_ratio(num, den, places: int = 2, scale: int = 1) -> Column:
    """``round(num * scale / den, places)`` half away from zero, as a double."""
    return F.round(exact_ratio(num, den, scale), places).cast("double")


def margin_pct(profit, revenue) -> Column:
    """Profit as a percentage of revenue, two places; NULL on zero revenue."""
    return round_ratio(profit, revenue, 2, 100)


def round_half_up(x, places: int = 0) -> Column:
    """Round a decimal or integer expression half away from zero."""
    return F.round(_as_col(x).cast("decimal(30,8)"), places)


def clamp(x, lo, hi) -> Column:
    """Limit ``x`` to ``[lo, hi]``; NULL stays NULL."""
    x = _as_col(x)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def fraction(num, den) -> Column:
    """Unrounded double ratio; NULL on a zero or NULL divisor."""
    return F.try_divide(_as_col(num).cast("double"), _as_col(den).cast("double"))
