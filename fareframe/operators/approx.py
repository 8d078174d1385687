"""Approximate summaries in bounded memory: distinct counts, quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct_tuples(cols: Sequence[str], rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct tuples; NULL fields count as values.

    The tuple is a struct (never NULL itself), so rows with NULL fields are
    counted like ``count(DISTINCT struct(...))`` would count them.
    """
    return F.approx_count_distinct(F.struct(*[F.col(c) for c in cols]), rsd)


def approx_quantiles(col: Column | str, probabilities: Sequence[float], accuracy: int = 10_000) -> Column:
    """Sketch-based quantiles: each result is one of the values, rank error about 1/accuracy."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, list(probabilities), accuracy)
