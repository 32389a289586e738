"""Exact top-k search by inner product with a KD-tree for each shard of the vectors.

Trees are split at the median of the widest dimension and keep a tight box for each node. A search
visits nodes in the order of the best score that their box allows and stops when no box can beat the
k-th result. Each query first searches its own shard; the k-th score found there goes with it to the
other shards, so that most of their nodes are never opened.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush, heappushpop

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.llm.common import read_table
from curbflow.session import ensure_checkpoint_dir, ship_package

SHARD_ROWS = 8192
LEAF_ROWS = 64
NEIGHBOURS = 20
SCALE = 64
FOUND = "array<struct<query_id:long,vec_id:long,score:long>>"


class Tree:
    """A balanced KD-tree in arrays: node i has the children 2i+1 and 2i+2, leaves hold equal slices."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        depth = max(0, int(np.ceil(np.log2(max(1, len(ids)) / LEAF_ROWS))))
        nodes = 2 ** (depth + 1) - 1
        self.first_leaf = 2 ** depth - 1
        order = np.arange(len(ids))
        self.spans = np.zeros((nodes, 2), np.int64)
        self.spans[0] = 0, len(ids)
        for node in range(self.first_leaf):
            a, b = self.spans[node]
            half = (a + b) // 2
            part = vectors[order[a:b]]
            order[a:b] = order[a:b][np.argpartition(part[:, np.ptp(part, axis=0).argmax()], half - a)]
            self.spans[2 * node + 1], self.spans[2 * node + 2] = (a, half), (half, b)
        self.ids, self.vectors = ids[order], vectors[order]
        self.low = np.array([self.vectors[a:b].min(axis=0) for a, b in self.spans])
        self.high = np.array([self.vectors[a:b].max(axis=0) for a, b in self.spans])
        self.smallest_id = np.array([self.ids[a:b].min() for a, b in self.spans])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, known: list[tuple] | None = None) -> list[list[tuple]]:
        """For each query up to ``k`` pairs (score, -vec_id), unsorted, leaving out its own id.

        ``known`` holds for each query a pair that results must exceed.
        """
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        spans, smallest = self.spans.tolist(), self.smallest_id.tolist()
        results = []
        for q, (own, query) in enumerate(zip(query_ids.tolist(), queries, strict=True)):
            bound = bounds[q].tolist()
            best: list[tuple] = []
            limit = known[q] if known else (-np.inf, 0)
            open_nodes = [(-bound[0], 0)]
            while open_nodes and -open_nodes[0][0] >= limit[0]:
                node = heappop(open_nodes)[1]
                if (bound[node], -smallest[node]) <= limit:
                    continue
                if node < self.first_leaf:
                    for child in (2 * node + 1, 2 * node + 2):
                        if bound[child] >= limit[0]:
                            heappush(open_nodes, (-bound[child], child))
                    continue
                a, b = spans[node]
                scores = self.vectors[a:b] @ query
                for i in np.flatnonzero(scores >= limit[0]).tolist():
                    entry = (scores[i], -int(self.ids[a + i]))
                    if entry > limit and entry[1] != -own:
                        if len(best) < k:
                            best.append(entry)
                            if len(best) == k:
                                heapify(best)
                        else:
                            heappushpop(best, entry)
                        if len(best) == k:
                            limit = max(limit, best[0])
            results.append(best)
        return results


def _rows(query_ids: np.ndarray, results: list[list[tuple]]) -> list[dict]:
    return [{"query_id": q, "vec_id": -i, "score": int(s)} for q, best in zip(query_ids.tolist(), results, strict=True) for s, i in best]


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best other vectors for each query.

    Takes vec_id and vector (array of whole numbers); scores are exact below 2**53. Ties go to the
    smaller vec_id. Rows with a null id take no part, vectors are compared with those of the same
    length, and of an id that occurs several times the smallest vector counts.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    vectors = vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")).where(F.size("vector") > 0)
    vectors = vectors.select("vec_id", is_query.alias("is_query"), F.col("vector").cast("array<double>").alias("vector"), F.size("vector").alias("size")).checkpoint()
    shards = vectors.count() // SHARD_ROWS + 1

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        ids, points, asked = rows["vec_id"].to_numpy(np.int64), np.stack(rows["vector"]), rows["is_query"].to_numpy(bool)
        results = Tree(ids, points).search(ids[asked], points[asked], k)
        last = np.array([min(best) if len(best) == k else (-np.inf, 0) for best in results], np.float64).reshape(-1, 2)
        return pd.DataFrame([{
            "size": rows["size"].iloc[0], "shard": rows["shard"].iloc[0], "ids": ids.tobytes(), "points": points.tobytes(), "query_ids": ids[asked].tobytes(),
            "queries": points[asked].tobytes(), "known": last.tobytes(), "found": _rows(ids[asked], results)}])

    indexed = (vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).groupBy("size", "shard")
               .applyInPandas(index, f"size int, shard long, ids binary, points binary, query_ids binary, queries binary, known binary, found {FOUND}").checkpoint())
    # The queries of a shard go as one block to every other shard.
    blocks = indexed.where(F.length("query_ids") > 0).select("size", F.col("shard").alias("home"), "query_ids", "queries", "known", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    visits = blocks.where("shard <> home").join(indexed.select("size", "shard", "ids", "points"), ["size", "shard"])

    def visit(batches):
        built: tuple = (None, None)
        for batch in batches:
            for row in batch.itertuples():
                if built[0] != (row.size_, row.shard):
                    built = (row.size_, row.shard), Tree(np.frombuffer(row.ids, np.int64), np.frombuffer(row.points).reshape(-1, row.size_))
                query_ids = np.frombuffer(row.query_ids, np.int64)
                known = [(s, int(i)) for s, i in np.frombuffer(row.known).reshape(-1, 2).tolist()]
                results = built[1].search(query_ids, np.frombuffer(row.queries).reshape(-1, row.size_), k, known)
                yield pd.DataFrame(_rows(query_ids, results), columns=["query_id", "vec_id", "score"])

    elsewhere = visits.withColumnRenamed("size", "size_").mapInPandas(visit, "query_id long, vec_id long, score long")
    found = indexed.select(F.inline("found")).union(elsewhere)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(embedding: str, scale: int = SCALE) -> Column:
    """The components times ``scale`` rounded down; null if the vector or a component is null or not finite."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", scaled("embedding").alias("vector")).where("vector is not null")
    return nearest(vectors, F.col("vec_id") % 20 == 0)
