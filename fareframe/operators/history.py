"""Keeping every version of a keyed table's rows, each with the period in which it held.

A load is a full copy of the table and the date from which it holds. Applied to the history, it
closes the rows that it changes or no longer has and opens new ones. ``valid_to`` is the first day
on which a row no longer holds, and NULL while it does. ``last_load`` is the date of the newest
load when the row last held, so the history itself tells which loads it has seen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD = ["valid_from", "valid_to", "last_load"]


def _one_per_key(load: DataFrame, key: str) -> DataFrame:
    """One row for each key, the smallest if there are several; rows without a key say nothing."""
    others = [c for c in load.columns if c != key]
    return load.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*others)).alias("row")).select(key, "row.*")


def _opened(load: DataFrame, held_from: dt.date) -> list[Column]:
    return [*(F.col(c) for c in load.columns), F.lit(held_from).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(held_from).alias("last_load")]


def start_history(load: DataFrame, held_from: dt.date, key: str) -> DataFrame:
    """The history after its first load."""
    rows = _one_per_key(load, key)
    return rows.select(*_opened(rows, held_from))


def rows_at(history: DataFrame, day: dt.date) -> DataFrame:
    """The rows that held on ``day``."""
    return history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))


def _same(tracked: Sequence[str]) -> Column:
    """Whether a joined row's old and new sides agree in all tracked columns, NULLs being equal."""
    same = F.col("old").isNotNull() & F.col("new").isNotNull()
    for c in tracked:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    return same


def _beside(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    sides = [rows.select(key, F.struct(*rows.columns).alias(name)) for name, rows in (("old", old), ("new", new))]
    return sides[0].join(sides[1], key, "full")


def apply_load(history: DataFrame, load: DataFrame, held_from: dt.date, key: str, tracked: Sequence[str]) -> DataFrame:
    """The history after ``load``, which holds from ``held_from`` on.

    A row goes on as long as its ``tracked`` columns stay the same. The newest load may be applied
    again, also in a corrected form, which then takes its place. An older load changes nothing if
    the history agrees with it, and is refused if not. The only shuffle is by key.
    """
    rows = _one_per_key(load, key)
    newest = history.agg(F.max(F.greatest("last_load", "valid_to"))).first()[0]
    if newest is not None and held_from < newest:
        if not _beside(rows_at(history, held_from), rows, key).where(~_same(tracked)).isEmpty():
            raise ValueError(f"the history already holds other rows for {held_from}; loads must come in the order of their dates")
        return history
    if held_from == newest:  # undo it first
        reopened = F.when(F.col("valid_to") < F.lit(held_from), F.col("valid_to"))
        history = history.where(F.col("valid_from") < F.lit(held_from)).withColumn("valid_to", reopened)
    both = _beside(history.where("valid_to IS NULL"), rows.select(*_opened(rows, held_from)), key)
    both = both.withColumn("same", _same(tracked))
    goes_on = F.col("old").withField("last_load", F.lit(held_from))
    closed = F.col("old").withField("valid_to", F.lit(held_from))
    old = F.when(F.col("same"), goes_on).when(F.col("old").isNotNull(), closed)
    changed = both.select(F.inline(F.array_compact(F.array(old, F.when(~F.col("same"), F.col("new"))))))
    return history.where("valid_to IS NOT NULL").unionByName(changed)


def attach_versions(
    rows: DataFrame, history: DataFrame, key: str, roles: Mapping[str, str], attributes: Sequence[str], at: str
) -> DataFrame:
    """Append ``<role>_<attribute>`` columns: the version of each role's key that held at the time ``at``.

    ``roles`` maps a role to its key column. The versions of a key travel as one array, as many as
    it had changes, so this is a plain join by key: Spark broadcasts a small history, and then the
    rows are neither shuffled nor sorted by time. Rows without a version keep NULL attributes.
    """
    version = F.struct(F.col("valid_from").cast("timestamp_ntz").alias("since"), F.col("valid_to").cast("timestamp_ntz").alias("until"), *attributes)
    packed = history.groupBy(key).agg(F.collect_list(version).alias("versions"))
    time = F.col(at)
    for role, column in roles.items():
        side = packed.select(F.col(key).alias("_key"), F.col("versions").alias("_versions"))
        held = F.filter("_versions", lambda v: (v["since"] <= time) & (v["until"].isNull() | (time < v["until"])))
        rows = rows.join(side, rows[column] == side["_key"], "left").withColumn("_held", F.get(held, F.lit(0)))
        rows = rows.withColumns({f"{role}_{a}": F.col(f"_held.{a}") for a in attributes}).drop("_key", "_versions", "_held")
    return rows
