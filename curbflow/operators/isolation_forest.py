"""Stage 6a learned score: an isolation forest (Liu, Ting and Zhou 2008) fitted and applied with Spark.

Fitting. Every tree is grown on 256 rows drawn without replacement from all rows. A seeded hash of
tree, ticket and copy decides which rows a tree considers, about 4 x 256 of them, and the 256 with the
smallest hash are taken. If a tree gets too few candidates, all rows are considered, so the draw is
exact. Trees are grown by a grouped pandas function, one group of 256 rows per tree.

Scoring. The forest (200 trees of at most 511 nodes) is small and bounded by its parameters, so it
is collected and shipped with the scoring function. Ticket features are discrete, so the distinct
feature vectors are scored once (``mapInPandas``) and joined back to the tickets by their features.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbflow.session import group_parallelism, ship_package, stored

N_TREES = 200
SAMPLE_SIZE = 256
SEED = 42
CANDIDATE_FACTOR = 4


def average_path(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + 0.5772156649015329) - 2.0 * (n - 1.0) / n


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict:
    """Random axis-aligned splits until a node has one row, is constant or reaches max_depth."""
    feat, thr, left, right, size = [], [], [], [], []

    def node(idx, depth):
        nid = len(feat)
        feat.append(-1)
        thr.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(idx))
        if len(idx) <= 1 or depth >= max_depth:
            return nid
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return nid
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        if t <= lo[f] or t >= hi[f]:
            t = float((lo[f] + hi[f]) / 2.0)
        mask = sub[:, f] < t
        feat[nid], thr[nid] = f, t
        left[nid] = node(idx[mask], depth + 1)
        right[nid] = node(idx[~mask], depth + 1)
        return nid

    node(np.arange(len(x)), 0)
    return {"feature": feat, "threshold": thr, "left": left, "right": right, "size": size}


def path_lengths(tree: dict, x: np.ndarray) -> np.ndarray:
    """Depth of the leaf each row reaches plus c(leaf size)."""
    feat = np.asarray(tree["feature"])
    thr = np.asarray(tree["threshold"])
    left = np.asarray(tree["left"])
    right = np.asarray(tree["right"])
    size = np.asarray(tree["size"], dtype=float)
    node = np.zeros(len(x), dtype=int)
    depth = np.zeros(len(x))
    active = feat[node] >= 0
    while active.any():
        f = feat[node[active]]
        go_left = x[active, f] < thr[node[active]]
        node[active] = np.where(go_left, left[node[active]], right[node[active]])
        depth[active] += 1
        active = feat[node] >= 0
    leaf_c = tree.get("_leaf_c")
    if leaf_c is None:
        leaf_c = np.array([average_path(s) for s in size])
        tree["_leaf_c"] = leaf_c
    return depth + leaf_c[node]


def _tree_schema(n_features: int) -> str:
    return ("tree int, feature array<int>, threshold array<double>, left array<int>, right array<int>, "
            "size array<int>")


def fit(features: DataFrame, columns: list[str], key: str = "violation_id", n_trees: int = N_TREES,
        sample_size: int = SAMPLE_SIZE, seed: int = SEED) -> list[dict]:
    """Grow the forest on a seeded hash sample; returns the trees as plain lists (a bounded model)."""
    spark = features.sparkSession
    ship_package(spark)
    copies = Window.partitionBy(key)
    rows = features.select(key, *columns).withColumn("_copy", F.row_number().over(copies.orderBy(F.lit(1))))
    n = features.count()
    psi = min(sample_size, n)

    def candidates(tau: float) -> DataFrame:
        # Generated code hashes each pair of row and tree as it comes and keeps few; arrays of them would be far slower.
        pairs = rows.select(*columns, key, "_copy", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"))
        u = F.xxhash64(F.lit(seed + 1), "tree", key, "_copy").bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))
        drawn = pairs.withColumn("u", u).select("tree", "u", key, "_copy", *columns)
        return drawn.where(F.col("u") < tau) if tau < 1.0 else drawn

    tau = min(1.0, CANDIDATE_FACTOR * psi / max(n, 1))
    # About CANDIDATE_FACTOR x psi rows for each tree, however many rows there are; stored, since they are read twice.
    cand = candidates(tau).checkpoint(eager=True)
    short = cand.groupBy("tree").count().filter(F.col("count") >= psi).count() < n_trees
    if short and tau < 1.0:
        cand = candidates(1.0)
    w = Window.partitionBy("tree").orderBy("u", key, "_copy")
    sample = cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= psi).drop("_r")
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    cols = list(columns)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["u", key, "_copy"])
        t = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, t])
        tree = grow_tree(pdf[cols].to_numpy(dtype=float), rng, max_depth)
        return pd.DataFrame([{"tree": t, **tree}])

    sample = sample.repartition(group_parallelism(spark), "tree")
    grown = sample.groupBy("tree").applyInPandas(grow, _tree_schema(len(cols)))
    trees = sorted((r.asDict() for r in grown.collect()), key=lambda d: d["tree"])
    for tr in trees:
        tr["psi"] = psi
    return trees


def score_vectors(vectors: DataFrame, columns: list[str], trees: list[dict], out: str = "anomaly_score") -> DataFrame:
    """2^(-E[h] / c(psi)) for each row of ``vectors`` (rounded to 4 places)."""
    psi = trees[0]["psi"] if trees else SAMPLE_SIZE
    c = average_path(psi)
    cols = list(columns)
    schema = T.StructType(list(vectors.schema.fields) + [T.StructField(out, T.DoubleType())])

    def score(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            mean_h = np.mean([path_lengths(t, x) for t in trees], axis=0) if len(x) else np.zeros(0)
            pdf[out] = np.round(np.power(2.0, -mean_h / c), 4) if c > 0 else 1.0
            yield pdf

    ship_package(vectors.sparkSession)
    spread = vectors.repartition(group_parallelism(vectors.sparkSession))
    return spread.mapInPandas(score, schema)


def vector_scores(features: DataFrame, columns: list[str], key: str = "violation_id", **kw) -> DataFrame:
    """(_v0, _v1, ..., anomaly_score) for every distinct feature vector, from a forest fitted on ``features``."""
    trees = fit(features, columns, key, **kw)
    vectors = features.select(*[F.col(c).alias(f"_v{i}") for i, c in enumerate(columns)]).distinct()
    return stored(score_vectors(vectors, vectors.columns, trees))


def attach_scores(df: DataFrame, columns: list[str], vectors: DataFrame) -> DataFrame:
    """``df`` with the anomaly_score of each row's feature vector."""
    cond = [F.col(c).eqNullSafe(F.col(f"_v{i}")) for i, c in enumerate(columns)]
    return df.join(vectors, cond, "left").drop(*[f"_v{i}" for i in range(len(columns))])


def anomaly_scores(features: DataFrame, columns: list[str], key: str = "violation_id", **kw) -> DataFrame:
    """(key, anomaly_score) for every row: fit, score distinct vectors, join back on the features."""
    return attach_scores(features, columns, vector_scores(features, columns, key, **kw)).select(key, "anomaly_score")
