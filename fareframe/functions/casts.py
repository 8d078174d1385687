"""Numeric casts with explicit rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column | str, digits: int = 0) -> Column:
    """Round a double to ``digits`` decimals, ties away from zero.

    The value is scaled, rounded to a whole number and scaled back, so the tie
    is decided on the scaled binary value (1.005 -> 1.0, because 100.49999...).
    ``F.round`` alone would decide on the decimal text of the unscaled value.
    """
    c = F.col(x) if isinstance(x, str) else x
    scale = float(10**digits)
    return F.round(c.cast("double") * F.lit(scale), 0) / F.lit(scale)


def to_cents(x: Column | str, precision: int = 10) -> Column:
    """Cast a floating-point amount to ``decimal(precision, 2)`` at the nearest cent.

    NULL stays NULL. Overflow raises under ANSI mode instead of becoming NULL.
    """
    return round_half_away(x, 2).cast(f"decimal({precision},2)")


def whole_int(x: Column | str) -> Column:
    """Cast a code or count to int, rounding a floating value half-even first.

    A plain cast truncates 2.7 to 2; codes stored as doubles are whole values,
    and rounding keeps the nearest integer if one is not.
    """
    c = F.col(x) if isinstance(x, str) else x
    return F.bround(c, 0).cast("int")
