"""Sampling a corpus so that sources, languages and topics reach their target weights.

The tokens of each combination of source, language and topic form a table.
Iterative proportional fitting scales it to the target shares of one column
after another until all of them hold. A token budget then sets how often each
combination is taken: documents of plentiful ones are thinned out, those of scarce
ones repeated, so that a scarce combination does not shrink the rest of the corpus.
A document is repeated a limited number of times. The fitting respects that limit, so
other combinations of the same source, language or topic make up for one that reaches
it; :func:`compare_shares` reports the targets that stay out of reach.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareframe.llm.stored import store

MARGINS = ("source", "lang", "topic")
#: Exponent of the default targets: below 1, large groups give way to small ones.
EVENNESS = 0.7
#: Most copies of a document by default; more teach a model little.
MAX_COPIES = 4
TOLERANCE, MAX_SWEEPS = 1e-4, 30
MISSING = "(none)"

#: Terms that mark a coarse topic; the first match counts, the rest is general.
TOPIC_TERMS = {
    "legal": r"(?i)\b(licen[sc]ed?|copyright|lizenz|licence|licencia)\b",
    "contact": r"@[A-Za-z0-9-]+\.|\+[0-9]",
    "technical": r"(?i)\b(password|token|key|config)\b *=",
    "tables": r"\S \| \S",
}


def coarse_topic(text: Column) -> Column:
    """A topic by key terms, for corpora that carry none."""
    return reduce(lambda rest, term: F.when(text.rlike(term[1]), term[0]).otherwise(rest), reversed(TOPIC_TERMS.items()), F.lit("general"))


def count_tokens(text: Column) -> Column:
    """The number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def target_shares(cells: DataFrame, margin: str, evenness: float = EVENNESS) -> DataFrame:
    """``margin`` and its ``target``: present shares raised to ``evenness``, which sum to 1."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(evenness)).alias("power"))
    total = sums.agg(F.sum("power")).scalar()
    return sums.select(margin, (F.col("power") / total).alias("target"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], most: Column | None = None) -> DataFrame:
    """Add ``share`` to ``cells``: fitted to the target shares of every margin, and at most ``most``.

    Combinations without tokens stay empty. Without ``most`` the shares sum to 1. Where it keeps a
    value from its target, they sum to less. Targets that no table can meet at once end after
    :data:`MAX_SWEEPS` rounds with the last margin met.
    """
    cells = cells.where("tokens > 0").withColumn("share", F.col("tokens").cast("double"))
    for margin, target in targets.items():
        cells = cells.join(target.select(margin, F.col("target").alias(f"target_{margin}")), margin)
    for _ in range(MAX_SWEEPS):
        cells = cells.withColumn("before", F.col("share"))
        for margin in targets:
            cells = cells.withColumn("own", F.sum("share").over(Window.partitionBy(margin)))
            fitted = F.col("share") * F.col(f"target_{margin}") / F.col("own")
            cells = cells.withColumn("share", fitted if most is None else F.least(fitted, most)).drop("own")
        cells = store(cells, "mix-cells")
        moved = cells.agg(F.max(F.abs(F.col("share") / F.col("before") - 1))).first()[0]
        cells = cells.drop("before")
        if moved is None or moved <= TOLERANCE:
            break
    return cells.drop(*(f"target_{m}" for m in targets))


def budget_scale(fitted: DataFrame, budget: float, max_copies: float = MAX_COPIES) -> float:
    """The factor of ``share`` that fills ``budget`` tokens when no document is taken over ``max_copies`` times."""
    scale, most = float(budget), max_copies * F.col("tokens")
    for _ in range(MAX_SWEEPS):
        full = F.col("share") * scale >= most
        capped, rest = fitted.agg(F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(~full, F.col("share")))).first()
        if not rest or capped >= budget:
            break
        last, scale = scale, (budget - capped) / rest
        if abs(scale / last - 1) <= TOLERANCE:
            break
    return scale


def _named(margins: Sequence[str]) -> dict[str, Column]:
    return {m: F.coalesce(F.col(m).cast("string"), F.lit(MISSING)) for m in margins}


def keep_probabilities(docs: DataFrame, margins: Sequence[str] = MARGINS, targets: Mapping[str, DataFrame] | None = None, budget_share: float | None = None, max_copies: int = MAX_COPIES) -> DataFrame:
    """Every column of ``docs``, the ``rate`` at which each row is taken, and the ``probability`` that it is taken at all.

    ``docs`` has ``n_tokens`` and the margins; a null margin counts as :data:`MISSING`.
    ``targets`` maps margins to tables of their values and ``target`` shares; the default is
    :func:`target_shares`. ``budget_share`` is the number of tokens to take, as a share of all
    present ones; rates over 1 ask for copies, up to ``max_copies``. Without it nothing is repeated: the combination
    that is rarest against its target is kept whole and all others give way. Rows without tokens
    weigh nothing and get a rate of 1.
    """
    named = _named(margins)
    cells = store(docs.select(*(c.alias(m) for m, c in named.items()), "n_tokens").groupBy(*margins).agg(F.sum("n_tokens").alias("tokens")), "mix-tokens")
    targets = targets or {m: target_shares(cells, m) for m in margins}
    factor = F.col("share") / F.col("tokens")
    budget = budget_share and budget_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    if not budget:
        fitted = rake(cells, targets)
        rate = factor / fitted.agg(F.max(factor)).scalar()
    else:
        fitted = rake(cells, targets, F.col("tokens") * max_copies / budget)
        rate = F.least(factor * budget_scale(fitted, budget, max_copies), F.lit(float(max_copies)))
    keys = store(fitted.select(*(F.col(m).alias(f"_{m}") for m in margins), rate.alias("rate")), "mix-rates")
    matches = reduce(Column.__and__, (named[m] == F.col(f"_{m}") for m in margins))
    joined = docs.drop("rate", "probability").join(keys, matches, "left").drop(*(f"_{m}" for m in margins))
    return joined.withColumn("rate", F.when(F.col("n_tokens") > 0, F.col("rate")).otherwise(1.0)).withColumn("probability", F.least("rate", F.lit(1.0)))


def compare_shares(rated: DataFrame, margins: Sequence[str] = MARGINS, targets: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """``margin, value, target, reached`` for every source, language and topic: its share of tokens as wanted and as taken.

    ``rated`` has the margins, ``n_tokens`` and ``rate``. A value falls short where even the most
    copies of all its documents don't fill its target.
    """
    taken = F.sum(F.col("n_tokens") * F.col("rate")).alias("taken")
    named = (c.alias(m) for m, c in _named(margins).items())
    cells = store(rated.select(*named, "n_tokens", "rate").groupBy(*margins).agg(F.sum("n_tokens").alias("tokens"), taken), "mix-taken")
    total = cells.agg(F.sum("taken")).scalar()

    def compare(margin: str) -> DataFrame:
        target = target_shares(cells, margin) if targets is None else targets[margin]
        sums = cells.groupBy(margin).agg((F.sum("taken") / total).alias("reached"))
        return sums.join(target, margin, "left").select(F.lit(margin).alias("margin"), F.col(margin).alias("value"), "target", "reached")

    return reduce(DataFrame.unionByName, map(compare, margins))


def draw_copies(doc_id: Column, rate: Column, seed: int = 11) -> Column:
    """How often a document is taken, ``rate`` on average: the same in every run, by the document's hash."""
    return F.ceil(rate - F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52))


def mix_documents(docs: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``doc_id, source, lang, topic, n_tokens, probability, sampled, copies, rate`` for every row of ``doc_id, text, lang, source``.

    As many tokens are taken as the corpus has. ``copies`` is how often a document is taken, 0 if not
    ``sampled`` and at most ``max_copies``; on average it is ``rate``.
    Null texts have no tokens. Repeated rows are drawn alike; an empty table gives an empty
    result; other columns are ignored.
    """
    light = store(docs.select("doc_id", "source", "lang", coarse_topic(F.coalesce("text", F.lit(""))).alias("topic"), count_tokens(F.col("text")).alias("n_tokens")), "mix-documents")
    drawn = keep_probabilities(light, budget_share=1.0, max_copies=max_copies).withColumn("copies", draw_copies(F.col("doc_id"), F.col("rate")))
    return drawn.withColumn("sampled", F.col("copies") > 0).select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled", "copies", "rate")


def mix_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """Calibrate and sample all documents under ``root``."""
    return mix_documents(spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"))
