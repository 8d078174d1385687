"""Exact search for the vectors with the largest inner products, in buckets of similar length.

Vectors are grouped by length. For a query, the fifth best score known so far,
divided by the lengths of the query and of a bucket's longest vector, is the
cosine that a member of the bucket must reach. Above one, the bucket is not sent
to the query at all. In the others, a low threshold leaves only the length to
prune by, and a high one lets half of the coordinates rule vectors out, since
the other half adds at most the product of its lengths. What remains is checked
by exact integer products.

A bucket of any size is cut into blocks, and so are the queries; a task compares
one block with another.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareframe.llm.stored import store

SCALE = 256
#: Vectors in a block, and queries in a block.
BLOCK_ROWS, QUERY_ROWS = 8192, 2048
#: Length classes for each doubling of the length.
CLASSES = 4
#: Local cosine from which coordinates prune better than lengths.
COORDINATE_COSINE = 0.3
_HITS = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id, v, size, length``: components as ``floor(256 x)``; rows without a usable vector are left out."""
    x = F.col(column).cast("array<double>")
    usable = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    v = F.transform(x, lambda c: F.floor(c * SCALE).cast("long"))
    rows = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & usable).select("vec_id", v.alias("v"))
    square = F.aggregate("v", F.lit(0.0), lambda a, c: a + c.cast("double") * c.cast("double"))
    return rows.select("vec_id", "v", F.size("v").alias("size"), F.sqrt(square).alias("length"))


def _best(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best different vectors of each query; equal scores go to the smaller id."""
    hits = pd.DataFrame({"query_id": owner, "vec_id": ids, "score": scores})
    hits = hits.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True], kind="stable")
    return hits.drop_duplicates(["query_id", "vec_id"]).groupby("query_id", sort=False).head(k)


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` of ``vectors`` for each query, without those that cannot reach its ``least`` score."""
    if not len(queries) or not len(vectors):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    q, v = np.array(queries["v"].tolist(), np.int64), np.array(vectors["v"].tolist(), np.int64)
    q_length, v_length = queries["length"].to_numpy(), vectors["length"].to_numpy()
    least = queries["least"].to_numpy(np.float64)
    slack = 1e-9 * np.outer(q_length, v_length) + 1e-6
    reachable = np.outer(q_length, v_length)
    if q.shape[1] > 1 and np.median(least / np.maximum(q_length * v_length.max(), 1e-9)) >= COORDINATE_COSINE:
        half = q.shape[1] // 2
        rest = np.outer(np.sqrt((q[:, half:].astype(float) ** 2).sum(axis=1)), np.sqrt((v[:, half:].astype(float) ** 2).sum(axis=1)))
        reachable = q[:, :half].astype(float) @ v[:, :half].astype(float).T + rest
    ids, vec_ids, found = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy(), []
    for i, row in enumerate(reachable + slack >= least[:, None]):
        others = np.flatnonzero(row & (vec_ids != ids[i]))
        scores = v[others] @ q[i]
        if len(others) > 4 * k:
            near = scores >= np.partition(scores, -4 * k)[-4 * k]
            # Repeated ids could fill the best places: keep everything unless the ids differ.
            if len(np.unique(vec_ids[others[near]])) >= k:
                others, scores = others[near], scores[near]
        found.append((np.full(len(others), ids[i]), vec_ids[others], scores))
    return _best(*(np.concatenate(c) for c in zip(*found, strict=True)), k)


def _search_cells(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    cell = ["size", "bucket", "block", "query_block"]
    return queries.groupBy(*cell).cogroup(vectors.groupBy(*cell)).applyInPandas(lambda q, v: search_block(q, v, k), _HITS)


def _top(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` largest inner products with other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` selects the queries among its rows.
    Equal scores rank by the smaller ``vec_id``. Vectors that are null, or hold a null or a
    non-finite component, take no part. Only vectors of the same number of components are
    compared. Rows with the same id count as one vector with several versions, of which the best
    scores; they are not each other's neighbours. Empty tables give an empty result.
    """
    length_class = F.floor(F.log2(F.greatest("length", F.lit(0.5))) * CLASSES).cast("int")
    rows = store(whole_vectors(vectors).withColumn("bucket", length_class), "vectors")
    asked = rows.where(is_query)
    buckets = rows.groupBy("size", "bucket").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest")).collect()
    n_queries = asked.count()
    if not n_queries:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    query_blocks = -(-n_queries // QUERY_ROWS)
    blocks = F.lit(1)
    for b in buckets:
        blocks = F.when((F.col("size") == b["size"]) & (F.col("bucket") == b["bucket"]), F.lit(-(-b["n"] // BLOCK_ROWS))).otherwise(blocks)
    every_query_block = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block")
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int")).select("*", every_query_block)
    asked = asked.withColumn("query_block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).cast("int"))

    # A first bound for each query: its best scores in one block of its own length class.
    start = asked.withColumns({"block": F.lit(0), "least": F.lit(float("-inf"))})
    first = _top(_search_cells(start, dealt.where("block = 0"), k), k)
    bounds = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k)
    bounded = asked.drop("bucket").join(bounds.select(F.col("query_id").alias("vec_id"), "least"), "vec_id", "left")
    bounded = store(bounded.withColumn("least", F.coalesce(F.col("least").cast("double"), F.lit(float("-inf")))), "queries")

    targets = F.array(*(F.struct(F.lit(b["size"]).alias("s"), F.lit(b["bucket"]).alias("bucket"), F.lit(b["longest"]).alias("longest"), F.lit(-(-b["n"] // BLOCK_ROWS)).alias("blocks")) for b in buckets))
    sent = (
        bounded.select("*", F.inline(targets))
        .where((F.col("s") == F.col("size")) & (F.col("length") * F.col("longest") * (1 + 1e-9) + 1e-6 >= F.col("least")))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        .drop("s", "longest", "blocks")
    )
    return _top(_search_cells(sent, dealt, k), k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best neighbours of every fiftieth embedding under ``root``."""
    return top_products(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
