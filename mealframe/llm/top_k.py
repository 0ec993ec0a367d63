"""Exact top-k search by inner product with a ball tree per shard of vectors.

Each shard of bounded size becomes a ball tree. A query visits the tree's nodes
in order of the largest inner product they can hold and stops where that falls
below its current k-th best score. Every query starts with the k-th score it
reached in a first shard, so most other shards are left early.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mealframe.sources.tables import cut_lineage

SHARD_ROWS = 8192
QUERY_ROWS = 512
LEAF_ROWS = 128
SCALE = 1024
RESULT = "query_id long, vec_id long, score long"


class BallTree:
    """Balls over rows of integer vectors; a node's rows lie together in `order`."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.arange(len(vectors))
        self.nodes: list[tuple[int, int, np.ndarray, float, int, int]] = []
        self._build(0, len(vectors))

    def _build(self, start: int, end: int) -> int:
        rows = self.vectors[self.order[start:end]].astype(np.float64)
        centre = rows.mean(axis=0)
        away = np.linalg.norm(rows - centre, axis=1)
        number = len(self.nodes)
        self.nodes.append((start, end, centre, float(away.max()), -1, -1))
        if end - start > LEAF_ROWS and away.max() > 0:
            one = rows[away.argmax()]
            other = rows[np.linalg.norm(rows - one, axis=1).argmax()]
            half = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(rows @ (other - one), half)]
            left, right = self._build(start, start + half), self._build(start + half, end)
            self.nodes[number] = (*self.nodes[number][:4], left, right)
        return number


def search(tree: BallTree, ids: np.ndarray, query: np.ndarray, own: int, k: int,
           floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows for `query`, without those named `own`.

    Rows that score below `floor` may be missing. Ties go to the smaller id.
    """
    exact = query.astype(np.float64)
    norm = float(np.linalg.norm(exact))

    def bound(number: int) -> float:
        _, _, centre, radius, _, _ = tree.nodes[number]
        top = float(centre @ exact) + norm * radius
        return top + 1e-9 * (abs(top) + norm * radius) + 1e-6

    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    heap = [(-bound(0), 0)]
    while heap and -heap[0][0] >= floor:
        number = heapq.heappop(heap)[1]
        start, end, _, _, left, right = tree.nodes[number]
        if left >= 0:
            for child in (left, right):
                heapq.heappush(heap, (-bound(child), child))
            continue
        rows = tree.order[start:end]
        scores = (tree.vectors[rows] @ query).astype(np.int64)
        kept = (scores >= floor) & (ids[rows] != own)
        best_ids, best = np.concatenate((best_ids, ids[rows][kept])), np.concatenate((best, scores[kept]))
        if len(best) > k:
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        if len(best) == k:
            floor = max(floor, float(best.min()))
    return best_ids, best


def _matrix(rows: pd.Series) -> np.ndarray:
    """Vectors as rows of whole numbers; floats where all products stay exact in them."""
    out = np.floor(np.array(rows.tolist(), np.float64) * SCALE)
    small = out.size == 0 or np.abs(out).max() ** 2 * out.shape[1] < 2 ** 52
    return out if small else out.astype(np.int64)


def _searcher(k: int):
    def run(key, shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(queries):
            vectors, asked = _matrix(shard["vector"]), _matrix(queries["vector"])
            if vectors.dtype != asked.dtype:
                vectors, asked = vectors.astype(np.int64), asked.astype(np.int64)
            tree, ids = BallTree(vectors), shard["id"].to_numpy()
            for own, query, floor in zip(queries["id"], asked, queries["floor"]):
                near, scores = search(tree, ids, query, own, k, floor)
                found += zip([own] * len(near), near.tolist(), scores.tolist())
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")
    return run


def top_k(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
          shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each query, the k other rows with the largest inner product: `query_id`, `rank`, `vec_id`, `score`.

    Components are turned into floor(1024 * x), and scores are exact whole
    numbers as long as they fit 64 bits. `is_query` picks the queries among the
    rows. Vectors that are null or hold null or non-finite components take no
    part, nor do rows without an id; only vectors of one length are compared.
    Equal scores are ranked by id; a repeated row competes as often as it occurs, but asks
    once: of queries that share an id, the shortest and then smallest vector counts.
    A query with fewer than k others gets them all.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    rows = cut_lineage(vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.size(vector_col).alias("length"), is_query.alias("asks")), "search-vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, math.ceil(total / shard_rows)), max(1, math.ceil(asking / QUERY_ROWS))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))

    def run(candidates: DataFrame, queries: DataFrame, keys: list[str]) -> DataFrame:
        return candidates.select(*keys, "id", "vector").groupBy(*keys).cogroup(
            queries.select(*keys, "id", "vector", "floor").groupBy(*keys)).applyInPandas(_searcher(k), RESULT)

    asked = cut_lineage(dealt.where("asks").groupBy("id", "shard").agg(F.min(F.struct("length", "vector")).alias("own"))
                        .select("id", "shard", "own.*", F.lit(-math.inf).alias("floor")), "queries")
    first = cut_lineage(run(dealt, asked, ["length", "shard"]), "first-shard")
    floors = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).select(
        F.col("query_id").alias("id"), F.when(F.col("n") >= k, F.col("least").cast("double")).alias("reached"))
    others = cut_lineage(
        asked.withColumnRenamed("shard", "home").join(floors, "id", "left")
        .withColumn("floor", F.coalesce("reached", "floor"))
        .withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != home"),
        "queries")
    every_block = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = first.unionByName(run(every_block, others, ["length", "shard", "block"])) if shards > 1 else first
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
