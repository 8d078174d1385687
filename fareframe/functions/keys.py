"""Surrogate keys built from the text of raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(cols: Sequence[str | Column], sep: str = "|") -> Column:
    """Join the text of the values with ``sep``, skipping NULLs.

    Integers print as digits, NTZ timestamps as ``YYYY-MM-DD HH:MM:SS`` and
    doubles in their shortest round-trip form with at least one decimal
    (``12.5``, ``3.0``), which is Spark's own cast to string for the value
    ranges trip data holds.
    """
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.concat_ws(sep, *parts)


def surrogate_key(cols: Sequence[str | Column], sep: str = "|") -> Column:
    """Lower-case hex MD5 of :func:`key_text`."""
    return F.md5(key_text(cols, sep))
