"""Time arithmetic on wall-clock (``timestamp_ntz``) values.

Nothing here depends on the session time zone: NTZ values are never converted
to instants, so daylight-saving days behave like every other day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed origin for counting clock ticks; early enough for any plausible data.
_ANCHOR = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ticks(ts: Column | str, unit_seconds: int = 1) -> Column:
    """Whole ``unit_seconds`` ticks from the fixed anchor to ``ts`` (a bigint)."""
    seconds = (_col(ts) - F.expr(_ANCHOR)).cast("long")
    if unit_seconds == 1:
        return seconds
    return F.floor(seconds / F.lit(unit_seconds)).cast("long")


def boundary_diff(start: Column | str, end: Column | str, unit_seconds: int = 1) -> Column:
    """Number of unit boundaries crossed from ``start`` to ``end``.

    10:00:59 -> 10:01:01 crosses one minute boundary, although less than a
    minute passed; a reversed pair gives a negative count.
    """
    return epoch_ticks(end, unit_seconds) - epoch_ticks(start, unit_seconds)


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of ``ts``, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to the hour, as a wall-clock (NTZ) value.

    Built from the value's own fields, so an hour that a time zone skips on a
    daylight-saving day (02:xx in spring) stays as it is.
    """
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
