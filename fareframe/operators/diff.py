"""Comparing two versions of a keyed table, joining only the slices of it that differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareframe.sources.storage import store_rows

#: Slices of each part by the key's hash; only slices that differ are compared row by row.
SLICES = 256


def _sliced(version: DataFrame, key: str, part: str | None) -> DataFrame:
    return version.withColumns({"_part": F.to_date(part) if part else F.lit(None).cast("date"), "_slice": F.pmod(F.xxhash64(key), F.lit(SLICES))})


def _checksums(version: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """One row a slice: how many rows it has and the sum of their hashes, which their order does not change."""
    # The hash passes over NULLs, so each column also says whether it is one.
    row = F.xxhash64(*(x for c in columns for x in (F.col(c), F.col(c).isNull())))
    sums = version.groupBy("_part", "_slice").agg(F.count(F.lit(1)).alias("n"), F.sum(row.cast("decimal(20,0)")).alias("hashes"))
    return sums.select(F.struct("_part", "_slice").alias("place"), F.struct("n", "hashes").alias(name))


def differing_slices(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``_part, _slice`` of the slices whose checksums differ between two sliced versions."""
    both = _checksums(old, columns, "old").join(_checksums(new, columns, "new"), "place", "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("place.*")


def diff_versions(old: DataFrame, new: DataFrame, key: str, part: str | None = None) -> DataFrame:
    """``key, change, changed_columns`` for every row that differs between two versions of a table.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns`` follows the order of the
    columns and is empty for rows that only one version has. Values are compared exactly, NULLs
    being equal. The key is unique in each version. ``part`` names a time that goes with the key for
    good, since differences gather in few days.

    Each version is first reduced to one checksum for each slice of each day. Where all are equal,
    that is all: no row is shuffled. Else only rows of differing slices meet by key. Different slices
    have equal checksums with a probability of 2**-64.
    """
    columns = new.columns
    sides = [_sliced(version.select(*columns), key, part) for version in (old, new)]
    # Stored, so that Spark knows how few they are when it plans the joins.
    wanted = store_rows(differing_slices(*sides, columns), "differing-slices")
    rows = []
    for name, side in zip(("old", "new"), sides, strict=True):
        here = side["_part"].eqNullSafe(wanted["_part"]) & (side["_slice"] == wanted["_slice"])
        rows.append(side.join(wanted, here, "left_semi").select(key, F.struct(*columns).alias(name)))
    both = rows[0].join(rows[1], key, "full")
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    differ = [F.when(in_both & ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns if c != key]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("changed_columns") > 0, "changed")
    changed = both.withColumn("changed_columns", F.array_compact(F.array(*differ))).withColumn("change", change)
    return changed.where("change IS NOT NULL").select(key, "change", "changed_columns")
