"""Dimension joins; Spark broadcasts a dimension by its real size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_dimension_roles(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    roles: Mapping[str, str],
    attributes: Sequence[str],
    extra: Sequence[str] = (),
) -> DataFrame:
    """Left-join ``dim`` once per role, appending ``<role>_<attribute>`` columns.

    ``roles`` maps a role prefix to the fact's foreign-key column, in output
    order. Unmatched rows keep NULL attributes; a repeated dimension key repeats
    the fact row once per match. ``extra`` dimension columns are appended
    after the attributes as ``_<role>_<column>`` helpers.
    """
    out = fact
    for role, fk in roles.items():
        side = dim.select(
            F.col(key).alias(f"_{role}_{key}"),
            *[F.col(a).alias(f"{role}_{a}") for a in attributes],
            *[F.col(e).alias(f"_{role}_{e}") for e in extra],
        )
        out = out.join(side, out[fk] == side[f"_{role}_{key}"], "left").drop(f"_{role}_{key}")
    return out


def attach_total(df: DataFrame, source: DataFrame, name: str = "total_rows") -> DataFrame:
    """Add the row count of ``source`` to every row of ``df`` as a scalar subquery."""
    total = source.agg(F.count(F.lit(1))).scalar()
    return df.withColumn(name, total)
