"""Finding what follows in time, and runs without a long pause, with no task holding all rows of a busy key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareframe.functions import epoch_ticks


def next_within(events: DataFrame, candidates: DataFrame, keys: Sequence[str], at: str, minutes: int, bucket_minutes: int = 60) -> DataFrame:
    """``events`` with ``next``: the first row of ``candidates`` of the same keys after ``at``, up to ``minutes`` later.

    Both sides have the ``keys`` and the time ``at``. ``next`` holds the candidate's time and its
    other columns, the smallest row if several are equally early, and is NULL if there is none. A
    candidate at the very time of the event does not follow it; NULL keys equal nothing.

    Time is cut into buckets, and a candidate also goes to the earlier buckets from which it can be
    reached. So each bucket is complete by itself: sorted backwards once, it hands the latest
    candidate seen to every event, and a busy key is spread over as many tasks as it has buckets.
    """
    reach, size = F.expr(f"INTERVAL {minutes} MINUTES"), 60 * bucket_minutes
    carried = [c for c in candidates.columns if c not in keys and c != at]
    event = events.select(*keys, at, epoch_ticks(at, size).alias("_bucket"), F.struct(*events.columns).alias("_event"))
    buckets = F.sequence(epoch_ticks(F.col(at) - reach, size), epoch_ticks(at, size))
    candidate = candidates.dropna(subset=[*keys, at]).select(*keys, at, F.explode(buckets).alias("_bucket"), F.struct(at, *carried).alias("_next"))
    # Backwards in time, events come before candidates of the same moment, and the smallest candidate last.
    later = Window.partitionBy(*keys, "_bucket").orderBy(F.desc(at), F.col("_next").isNotNull(), F.desc("_next")).rowsBetween(Window.unboundedPreceding, 0)
    both = event.unionByName(candidate, allowMissingColumns=True)
    found = both.withColumn("_found", F.last("_next", ignorenulls=True).over(later)).where("_event IS NOT NULL")
    return found.select("_event.*", F.when(F.col(f"_found.{at}") <= F.col(at) + reach, F.col("_found")).alias("next"))


def merge_spells(parts: DataFrame, keys: Sequence[str], first: str, last: str, count: str, pause_minutes: int) -> DataFrame:
    """Join spells of the same keys that no pause of more than ``pause_minutes`` parts, adding up their counts.

    Spells may overlap and come in any order. Merging merged spells with further ones gives what
    merging all at once gives, so parts can be stored and joined later.
    """
    by_start = Window.partitionBy(*keys).orderBy(first, last)
    so_far = F.max(last).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = so_far.isNull() | (F.col(first) > so_far + F.expr(f"INTERVAL {pause_minutes} MINUTES"))
    number = F.sum(F.col("_begins").cast("long")).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    numbered = parts.withColumn("_begins", begins).withColumn("_spell", number)
    merged = numbered.groupBy(*keys, "_spell").agg(F.min(first).alias(first), F.max(last).alias(last), F.sum(count).alias(count))
    return merged.drop("_spell")


def find_spells(rows: DataFrame, keys: Sequence[str], at: str, pause_minutes: int) -> DataFrame:
    """``first, last, n`` of each run of rows in which none comes more than ``pause_minutes`` after the one before.

    Spells are found day by day and then joined over midnight, so a busy key is sorted in one piece
    only as spells, of which a day has few.
    """
    times = rows.groupBy(*keys, at).agg(F.count(F.lit(1)).alias("n"))
    points = times.select(*keys, F.to_date(at).alias("_day"), F.col(at).alias("first"), F.col(at).alias("last"), "n")
    daily = merge_spells(points, [*keys, "_day"], "first", "last", "n", pause_minutes)
    return merge_spells(daily.drop("_day"), keys, "first", "last", "n", pause_minutes)
