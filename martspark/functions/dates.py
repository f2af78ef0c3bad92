"""Calendar arithmetic on zoneless timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Whole calendar days from the date of ``start`` to the date of ``end``.

    The time of day is ignored, so 23:59 to 00:01 the next day is one day.
    Negative spans are kept; NULL when either side is NULL.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def month_start(ts: Column | str) -> Column:
    """First instant of the month of ``ts``, as a zoneless timestamp."""
    return F.trunc(F.to_date(_col(ts)), "month").cast("timestamp_ntz")
