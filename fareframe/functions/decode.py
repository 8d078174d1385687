"""Decoding of coded values and placeholder labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: Column | str, mapping: Mapping, default=None) -> Column:
    """Map codes to labels with one ``CASE``; unmatched and NULL codes get ``default``."""
    col = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(col == F.lit(code), F.lit(label)) if expr is None else expr.when(col == F.lit(code), F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def decode_flag(c: Column | str, true_value: str = "Y", false_value: str = "N") -> Column:
    """Case-sensitive two-valued flag: ``true_value`` -> true, ``false_value`` -> false, else NULL."""
    col = _col(c)
    return F.when(col == F.lit(true_value), F.lit(True)).when(col == F.lit(false_value), F.lit(False))


def normalize_placeholders(c: Column | str, tokens: Iterable[str], label: str) -> Column:
    """Replace any exact placeholder token with ``label``; NULL stays NULL."""
    col = _col(c)
    return F.when(col.isin(list(tokens)), F.lit(label)).otherwise(col)


def flag_not_in(c: Column | str, sentinels: Iterable) -> Column:
    """True when the value is not a sentinel, false when it is, NULL for NULL."""
    return ~_col(c).isin(list(sentinels))
