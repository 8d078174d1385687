"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareframe.llm.stored import store


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every vertex of ``edges (a, b)``: the smallest id that it reaches.

    Neighbours are relinked in turns to the smallest neighbour of a vertex until only stars
    are left, which takes a number of turns logarithmic in the longest path. Only minima are
    gathered for a vertex, never its neighbours, so a vertex may have any number of them. The minima
    are stored before they are joined to the edges: so each plan has a single join, whose
    two sides are plain tables, and Spark can split the edges of a vertex with very many.
    """
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    now = store(edges.where("a <> b").select(*pair).distinct(), "edges")
    state = _state(now)
    while True:
        # Every edge leads from its larger end a to its smaller end b.
        ends = now.select("a", "b").unionByName(now.select(F.col("b").alias("a"), F.col("b")))
        least = store(ends.groupBy("a").agg(F.min("b").alias("m")), "minima")
        larger = store(now.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("m").alias("b")).distinct(), "edges")
        lowest = store(larger.groupBy("a").agg(F.min("b").alias("m")), "minima")
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b")
        now = store(smaller.distinct(), "edges")
        before, state = state, _state(now)
        if state == before:
            break
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
