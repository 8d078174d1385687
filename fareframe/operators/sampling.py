"""Deterministic lowest-hash sampling, overall or per group, without a global sort.

Taking the ``n`` rows with the smallest hash by sorting everything (or by a
per-partition top-n merged in one task) does not scale: the merge task gets
``n`` rows from every partition. Instead, since a good hash is uniform:

1. count the rows of each group (one small row per group);
2. keep only candidates whose hash prefix lies below a per-group threshold
   chosen so that about ``oversample * n`` rows pass;
3. collapse exact repeats among the candidates to one row with a copy count
   (so a key repeated on a third of all rows becomes one row per partition);
4. rank the few remaining distinct candidates per group by
   ``(hash, tie-break hash, columns)`` and expand copies up to ``n``.

The sample is stored in the shared folder and its per-group row counts are checked there: a group that falls short of
``min(n, group size)`` (many repeats above the threshold) gets a four times
wider threshold and is sampled again, so the result is exact. A run reads the
source twice (group sizes, then the sample). Sizes and thresholds stay in Spark,
so there may be any number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareframe.sources.storage import store_rows

# Hash prefixes are compared as 32-bit numbers.
_PREFIX_SPACE = 1 << 32


def hash_prefix(hex_hash: Column) -> Column:
    """The first 8 hex digits of a hex hash as a number in [0, 2^32)."""
    return F.conv(F.substring(hex_hash, 1, 8), 16, 10).cast("long")


def _same_group(left: DataFrame, right: DataFrame, by: Sequence[str]) -> Column:
    """Both rows belong to one group; NULLs are equal, and without ``by`` there is one group."""
    return reduce(Column.__and__, (left[b].eqNullSafe(right[f"_g_{b}"]) for b in by), F.lit(True))


def lowest_hash_sample(
    df: DataFrame,
    hash_col: Column,
    n: int,
    by: Sequence[str] = (),
    hash_name: str = "sample_hash",
    oversample: float = 2.0,
) -> DataFrame:
    """The ``n`` rows of each group (or overall) with the smallest ``hash_col``.

    ``hash_col`` must be a hex string (such as an MD5). Ties at the cut-off are
    broken by a second hash of the whole row and then the row's values, so the
    same input always gives the same rows, whatever the file order or
    partitioning. Exact repeats are indistinguishable, so any copies taken are
    the same rows. The result carries ``hash_name``.
    """
    data_cols, groups = list(df.columns), [f"_g_{b}" for b in by]
    hashed = df.withColumn(hash_name, hash_col).withColumn("_prefix", hash_prefix(F.col(hash_name)))
    named = df.select(*(F.col(b).alias(g) for b, g in zip(by, groups, strict=True)))
    sizes = named.groupBy(*groups).agg(F.count(F.lit(1)).alias("_size"))
    wanted = F.ceil(F.lit(oversample * n * _PREFIX_SPACE) / F.greatest("_size", F.lit(1))) + 1
    limits = store_rows(sizes.withColumn("_threshold", F.least(wanted, F.lit(_PREFIX_SPACE))), "sample-groups")

    while True:
        near = hashed.join(limits, _same_group(hashed, limits, by)).where(F.col("_prefix") < F.col("_threshold"))
        sample = store_rows(_take_lowest(near.select(*data_cols, hash_name), data_cols, hash_name, n, list(by)), "sample")
        taken = sample.groupBy(*by).agg(F.count(F.lit(1)).alias("_taken"))
        counted = limits.join(taken, _same_group(taken, limits, by), "left")
        short = (F.coalesce("_taken", F.lit(0)) < F.least("_size", F.lit(n))) & (F.col("_threshold") < _PREFIX_SPACE)
        if counted.where(short).isEmpty():
            return sample
        wider = F.when(short, F.least(F.col("_threshold") * 4, F.lit(_PREFIX_SPACE))).otherwise(F.col("_threshold"))
        limits = store_rows(counted.select(*groups, "_size", wider.alias("_threshold")), "sample-groups")


def _take_lowest(cand: DataFrame, data_cols: list[str], hash_name: str, n: int, by: list[str]) -> DataFrame:
    """From candidates, the ``n`` rows per group with the lowest hash, copies expanded."""
    versions = cand.groupBy(*data_cols, hash_name).agg(F.count(F.lit(1)).alias("_copies"))
    tie = F.xxhash64(*[F.col(c) for c in data_cols])
    order = [F.col(hash_name), tie, *[F.col(c).asc_nulls_first() for c in data_cols]]
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = versions.withColumn("_upto", F.sum("_copies").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    before = F.col("_upto") - F.col("_copies")
    take = F.least(F.col("_copies"), F.lit(n) - before)
    chosen = ranked.where(before < F.lit(n)).withColumn("_take", take)
    expanded = chosen.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_take"))))
    return expanded.select(*data_cols, hash_name)
