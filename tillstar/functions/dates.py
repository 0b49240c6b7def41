"""Date expressions shared by the marts and views."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reporting date of the delivered extract; every operator takes it as a
# parameter and uses this only as the default.
DEFAULT_AS_OF = "2025-10-31"

# An open validity range ends on this day.
OPEN_END = "9999-12-31"


def as_date(d) -> Column:
    """A date literal from ``yyyy-MM-dd`` text or a ``datetime.date``."""
    if isinstance(d, Column):
        return d
    if isinstance(d, _dt.date):
        d = d.isoformat()
    return F.to_date(F.lit(str(d)))


def month_start(c) -> Column:
    """First day of the month of a date column."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def iso_week_start(c) -> Column:
    """Monday starting the ISO week of a date column."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_sub(c, F.weekday(c))


def days_between(later, earlier) -> Column:
    """``later - earlier`` in whole days (negative when reversed)."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(later, earlier)
