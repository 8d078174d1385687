"""Derived trip metrics as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareframe.functions.casts import round_half_away
from fareframe.functions.time import boundary_diff


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Second boundaries crossed from ``start`` to ``end``, divided by 60 (not rounded)."""
    return boundary_diff(start, end, 1).cast("double") / F.lit(60.0)


def average_speed(distance: Column | str, start: Column | str, end: Column | str) -> Column:
    """``distance / (seconds / 3600)``; NULL when no second boundary is crossed."""
    seconds = boundary_diff(start, end, 1)
    return F.when(seconds != 0, _col(distance).cast("double") / (seconds.cast("double") / F.lit(3600.0)))


def guarded_percentage(part: Column | str, base: Column | str, digits: int = 2) -> Column:
    """``part / base * 100`` in double precision, rounded (ties away from zero); NULL unless ``base > 0``."""
    ratio = _col(part).cast("double") / _col(base).cast("double") * F.lit(100.0)
    return F.when(_col(base) > F.lit(0), round_half_away(ratio, digits)).cast("double")
