"""Exact top-k search by inner product over k-d trees, one tree for each shard of the vectors.

Vectors are scaled and rounded down to integers, so scores are exact.  Each shard's vectors
are split at the median of their widest component until a leaf holds few of them; every leaf
keeps its tight bounding box.  For a query and a box, the largest inner product that any
vector in the box can reach is ``sum(max(q * low, q * high))``.  A query visits its boxes in
the order of this bound and stops when the bound falls below its k-th best score so far.
The k-th score that the first shard gives each query is passed on to all others, which then
open only the boxes that can still matter.

Queries are a stated set (every n-th vector) and travel in blocks; no pair of vectors
becomes a row.  Every shard returns at most k candidates for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menulake.operators.shipping import ship_with_tasks
from menulake.sources.tables import read_table, write_and_reload
from menulake.workspace import run_folder

ship_with_tasks(__name__)

HITS = "query_id long, vec_id long, score long"
LARGEST = 2 ** 63 - 1  # scores beyond it count as it


def whole_numbers(vector: str, scale: float) -> Column:
    """floor(scale * x) of each component; NULL for a vector with a missing or non-finite one.

    A component beyond the range of 64-bit integers counts as the nearest number in it.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    good = F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.when(good, F.transform(scaled, lambda x: F.floor(F.greatest(F.least(x, F.lit(2.0 ** 63 - 1024)), F.lit(-2.0 ** 63 + 1024))).cast("long")))


class KdTree:
    """Leaves of at most ``leaf`` vectors, each with its bounding box."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 256):
        order, todo, cuts = np.argsort(ids, kind="stable"), [(0, len(ids))], []
        while todo:
            a, b = todo.pop()
            if b - a <= leaf:
                cuts.append((a, b))
                continue
            part = vectors[order[a:b]]
            wide = int(np.argmax(part.max(0) - part.min(0)))
            middle = (b - a) // 2
            order[a:b] = order[a:b][np.argpartition(part[:, wide], middle)]
            todo += [(a, a + middle), (a + middle, b)]
        self.ids, self.vectors, self.leaves = ids[order], vectors[order], cuts
        self.low = np.array([self.vectors[a:b].min(0) for a, b in cuts])
        self.high = np.array([self.vectors[a:b].max(0) for a, b in cuts])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> Iterator[tuple]:
        """(query's place, vector ids, scores): the k best of each query that reach its ``floor``."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        nearest_first = np.argsort(-bounds, axis=1)
        best = [(np.zeros(0, np.int64), np.zeros(0, queries.dtype))] * len(ids)
        kth, live = floor.copy(), np.arange(len(ids))
        for step in range(len(self.leaves)):
            leaf = nearest_first[live, step]
            reach = bounds[live, leaf] >= kth[live]  # equal scores may still win by their smaller id
            live, leaf = live[reach], leaf[reach]
            if not len(live):
                break
            for n in np.unique(leaf):  # queries that open the same leaf share one matrix product
                a, b = self.leaves[n]
                asking = live[leaf == n]
                scores = queries[asking] @ self.vectors[a:b].T
                for q, row in zip(asking, scores, strict=True):
                    fit = np.flatnonzero((row >= kth[q]) & (self.ids[a:b] != ids[q]))
                    if len(fit):
                        i = np.concatenate([best[q][0], self.ids[a:b][fit]])
                        s = np.concatenate([best[q][1], row[fit]])
                        top = np.lexsort((i, -s))[:k]
                        best[q] = i[top], s[top]
                        if len(top) == k:
                            kth[q] = max(kth[q], s[top[-1]])
        for q, (i, s) in enumerate(best):
            if len(i):
                yield q, i, s


def _matrix(column: pd.Series) -> np.ndarray:
    """Vectors as rows of exact numbers: doubles hold every inner product below 2**53, Python integers the rest."""
    m = np.array(column.tolist(), np.int64).reshape(len(column), -1)
    largest = max(int(m.max(initial=0)), -int(m.min(initial=0)))
    return m.astype(np.float64 if largest * largest * m.shape[1] < 2 ** 53 else object)


def _search_shard(k: int):
    """Search one shard's tree (left rows) for one block of queries (right rows)."""

    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            v, q = _matrix(vectors["v"]), _matrix(queries["v"])
            if v.dtype != q.dtype:
                v, q = v.astype(object), q.astype(object)
            ids, floor = queries["vec_id"].to_numpy(), queries["floor"].to_numpy().astype(q.dtype)
            for n, i, s in KdTree(vectors["vec_id"].to_numpy(), v).search(ids, q, k, floor):
                found.append(pd.DataFrame({"query_id": ids[n], "vec_id": i, "score": np.clip(s, -LARGEST, LARGEST).astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return search


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: Column, k: int = 20, scale: float = 64.0, vec_id: str = "vec_id",
          vector: str = "embedding", shard_rows: int = 20_000, block_rows: int = 5_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the highest inner product for each query.

    ``queries`` is a condition on ``vectors``; a query never finds its own id, and vectors of another
    length are not compared.  Equal scores go to the smaller id.  A query with fewer than ``k``
    others gets all of them.  Vectors that are NULL, empty, or hold a NULL or non-finite component take no part.  A shard has about ``shard_rows`` vectors.
    """
    spark = vectors.sparkSession
    known = vectors.select(F.col(vec_id).alias("vec_id"), whole_numbers(vector, scale).alias("v"),
                           F.coalesce(queries, F.lit(False)).alias("asks"))
    known = write_and_reload(known.where(F.size("v") > 0), run_folder(spark, "top_k_vectors"))
    shards = max(2, -(-known.count() // shard_rows))
    by_id = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    trees = known.select("vec_id", "v", F.size("v").alias("length"), by_id(shards, 0).alias("shard"))
    asked = known.where("asks")
    blocks = max(1, -(-asked.count() // block_rows))
    asked = asked.select("vec_id", "v", F.size("v").alias("length"), by_id(blocks, 1).alias("block"))
    groups = ["length", "shard", "block"]

    def search(shard: Column, ask: DataFrame) -> DataFrame:
        """Every block of queries meets every chosen shard."""
        copies = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
        ask = ask.toDF(*ask.columns)  # columns of its own, apart from those of the trees
        left = trees.where(shard).select("vec_id", "v", "length", "shard", copies)
        return left.groupBy(groups).cogroup(ask.groupBy(groups)).applyInPandas(_search_shard(k), HITS)

    first = asked.withColumn("shard", F.lit(0)).withColumn("floor", F.lit(-LARGEST))
    near = write_and_reload(search(F.col("shard") == 0, first), run_folder(spark, "top_k_first_shard"))
    kth = near.groupBy("query_id").agg(F.min("score").alias("low"), F.count(F.lit(1)).alias("n")).select(
        F.col("query_id").alias("vec_id"), F.when(F.col("n") == k, F.col("low")).alias("kth"))
    others = F.explode(F.sequence(F.lit(1), F.lit(shards - 1))).alias("shard")
    rest = asked.join(kth, "vec_id", "left").select(
        "vec_id", "v", "length", "block", F.coalesce("kth", F.lit(-LARGEST)).alias("floor"), others)
    hits = near.unionByName(search(F.col("shard") > 0, rest))
    return _best(hits, k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, lake: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth embedding, by exact integer inner product."""
    return top_k(read_table(spark, lake, "embeddings"), F.col("vec_id") % 20 == 0)
