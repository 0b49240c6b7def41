"""Fragments for writing the reference SQL of a query in plain ANSI-style SQL.

The reference SQL beside each query states what the query returns, evaluated
by an independent SQL engine in the tests. Money is compared in whole cents and
ratios are rounded with integer arithmetic, so the reference is exact and does
not inherit the binary rounding of doubles (1.005 must round to 1.01).
"""

from __future__ import annotations


def cents(expr: str) -> str:
    """A decimal money expression as an exact integer number of cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def rdiv(num: str, den: str, places: int = 2) -> str:
    """``num / den`` for integer expressions, rounded half away from zero to
    ``places`` decimals, as a double; NULL when ``den`` is 0 or NULL."""
    p = 10 ** places
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"CAST(sign({num}) * sign({den}) * ((2 * abs({num}) * {p} + abs({den})) // (2 * abs({den}))) AS DOUBLE) / {p} END)"
    )


def rint(num: str, den: str) -> str:
    """``num / den`` for integer expressions rounded half away from zero to a whole number."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"CAST(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))) AS BIGINT) END)"
    )


def money_ratio(num: str, den: str, places: int = 2, scale: int = 1) -> str:
    """Rounded ``num * scale / den`` of two decimal money expressions."""
    return rdiv(f"{cents(num)} * {scale}", cents(den), places)


def per_count(money: str, count: str, places: int = 2) -> str:
    """Rounded ``money / count`` for a decimal money expression and a row count."""
    return rdiv(cents(money), f"CAST({count} AS HUGEINT) * 100", places)
