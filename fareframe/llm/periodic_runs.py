"""Finding and collapsing passages that repeat themselves at once, such as a loop of the same few words.

A run is a stretch of words with a smallest period ``q``: words ``q`` apart are the same. It
counts from four periods and six words on. Laid over itself ``q`` words later, a run agrees over
at least its shortest length less ``q``. So the word sequences of that guaranteed length are
indexed, and a sequence that comes again after ``q`` words is a seed on the diagonal of lag ``q``.
From the first seed the diagonal is followed to its end; seeds before the furthest word covered
for that lag belong to the same run and are skipped.

Lags are searched in classes that double. In each, sequences are longer than the lag, so inside a
run a sequence comes again after one period and no sooner. Each occurrence is therefore paired
with its next one only, and a text of ``n`` words gives at most ``n`` pairs a class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareframe.llm.words import covered, split_words

#: The fewest words and the fewest periods of a run.
LEAST_WORDS, LEAST_PERIODS = 6, 4

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def least_length(period: int) -> int:
    """How many words a run of this period has at least."""
    return max(LEAST_WORDS, LEAST_PERIODS * period)


def number_words(words: list[bytes]) -> np.ndarray:
    """The words as numbers: equal words have equal numbers."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    numbers.default_factory = None  # it refers back to the table
    return ids


def _name_pairs(names: np.ndarray, step: int) -> np.ndarray:
    """One number for each pair of names ``step`` places apart."""
    n = max(0, len(names) - step)
    return np.unique(names[:n] * (len(names) + 1) + names[step:], return_inverse=True)[1].astype(np.int64)


def _seeds(grams: np.ndarray, low: int) -> tuple[np.ndarray, np.ndarray]:
    """Lags from ``low`` to under ``2 * low`` after which a sequence comes next, and where, by lag and place."""
    order = np.argsort(grams, kind="stable")
    lag = np.diff(order)
    seed = (np.diff(grams[order]) == 0) & (lag >= low) & (lag < 2 * low)
    start, lag = order[:-1][seed], lag[seed]
    order = np.lexsort((start, lag))
    return lag[order], start[order]


def _follow(ids: np.ndarray, at: int, lag: int) -> int:
    """The first word from ``at`` on that differs from the one ``lag`` later, or the last that has one."""
    end, step = at, 64
    while True:
        here = ids[end : end + step]
        there = ids[end + lag : end + lag + step]
        differs = here[: len(there)] != there
        if differs.any():
            return end + int(differs.argmax())
        end += len(there)
        if len(there) < step:
            return end
        step *= 2


def find_runs(ids: np.ndarray) -> np.ndarray:
    """``start, length, period`` of every run in a sequence of numbered words, by start and period."""
    runs: list[tuple[int, int, int]] = []
    names, width, low = ids, 1, 1
    while least_length(low) <= len(ids):
        overlap = least_length(low) - low
        while 2 * width <= overlap:
            names, width = _name_pairs(names, width), 2 * width
        # Two overlapping sequences of a known width name every sequence of the guaranteed length.
        lags, starts = _seeds(_name_pairs(names, overlap - width), low)
        for lag, seeds in zip(*_by_lag(lags, starts), strict=True):
            furthest = next_seed = 0
            while next_seed < len(seeds):
                start = int(seeds[next_seed])
                furthest = _follow(ids, start, lag)
                if furthest + lag - start >= least_length(lag):
                    runs.append((start, furthest + lag - start, lag))
                next_seed = int(np.searchsorted(seeds, furthest))
        if len(np.unique(names)) == len(names):
            break  # no longer sequence comes twice
        low *= 2
    found = np.array(sorted(runs, key=lambda run: (run[0], run[2])), np.int64)
    return found.reshape(-1, 3)


def _by_lag(lags: np.ndarray, starts: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    distinct, first = np.unique(lags, return_index=True)
    return distinct.tolist(), np.split(starts, first[1:]) if len(distinct) else []


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, runs, kept = [], [], []
        for text in batch.column(1):
            words = split_words(text.as_py())
            sizes.append(len(words))
            found = find_runs(number_words(words))
            runs.append([{"start": s, "length": n, "period": q} for s, n, q in found.tolist()])
            if len(found):
                start, length, period = found.T
                gone = covered(start + period, length - period, len(words))
                words = [w for w, out in zip(words, gone, strict=True) if not out]
            kept.append(b" ".join(words).decode())
        yield pa.record_batch(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(RUN)), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "runs", "text"],
        )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, text`` for every row of ``doc_id, text``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period``, by start and then
    period; runs may overlap. ``text`` keeps the first period of each run: words that any run
    contains beyond its first period are removed, the others joined by one space. Null, empty and
    blank texts have no words and no runs. Repeated rows give repeated results, an empty table an
    empty one; other columns are ignored.
    """
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.select("doc_id", "text").mapInArrow(_scan, schema)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared as exact fractions; of equal ones the first, null if there is none."""

    def stronger(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), stronger)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """For every row of ``doc_id, text``: how many runs it has, the strongest one, and digests of all runs and of the collapsed text."""
    rows = collapse_runs(docs).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
