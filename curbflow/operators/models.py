"""Fitting the ticket models: many boosted-tree fits side by side, one Spark task each.

Model A forecasts hourly ticket counts (Poisson loss), Model B whether a ticket is forwarded
(logistic loss). A fit learns from at most ``FIT_ROWS`` labelled rows, a seeded uniform sample of
them where there are more; predictions and metrics cover all rows.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.operators import boosted_trees
from curbflow.operators.boosted_trees import BoostedTrees
from curbflow.session import ship_package

FIT_ROWS = 200_000
MAX_ROUNDS = 400
PATIENCE = 50
TRIAL_PATIENCE = 30
DEEPEST = 16.0
DEFAULTS = {"learning_rate": 0.1, "max_depth": 6.0, "num_leaves": 31.0, "min_rows": 20.0, "l1": 0.0, "l2": 1.0,
            "row_fraction": 0.8, "feature_fraction": 0.9}


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Nulls read as 0, then one vector column."""
    filled = df.na.fill(0, subset=features)
    return filled.withColumn(out, array_to_vector(F.array(*[F.col(c).cast("double") for c in features])))


def fit_side_by_side(rows: DataFrame, settings: list[dict], loss: str, patience: int = PATIENCE, refit: bool = True,
                     fit_rows: int = FIT_ROWS) -> list[BoostedTrees]:
    """One model per entry of ``settings``, fitted on the rows whose ``fits`` array holds its position.

    ``rows`` has fits, features, label, weight and valid. The valid rows choose the number of trees;
    with ``refit`` the model is then fitted again with that number on all its rows. An entry
    ``rounds`` in the settings fixes the number instead. A fit without rows gives a model that
    predicts one constant. The same rows give the same models, in whatever order they come.
    """
    ship_package(rows.sparkSession)
    total = rows.count()
    rows = rows.select("fits", vector_to_array("features").alias("x"), "label", "weight", "valid")
    share = F.pmod(F.xxhash64(F.lit(42), "x", "label"), F.lit(2 ** 30)) / F.lit(2.0 ** 30)
    sampled = rows.where(share < fit_rows / total) if total > fit_rows else rows

    def fit(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        chosen = DEFAULTS | settings[key[0]]
        x, y, weight = np.stack(table["x"].to_numpy()), table["label"].to_numpy(float), table["weight"].to_numpy(float)
        valid, everything = table["valid"].to_numpy(bool), np.zeros(len(y), bool)
        order = np.lexsort((valid, weight, y, *x.T))
        x, y, weight, valid = x[order], y[order], weight[order], valid[order]
        rounds = int(chosen.get("rounds", 0))
        if not rounds and not valid.all():
            model = boosted_trees.fit(x, y, weight, valid, loss, chosen, MAX_ROUNDS, patience)
            rounds = len(model.trees)
        if refit or "rounds" in chosen or valid.all():
            model = boosted_trees.fit(x, y, weight, everything, loss, chosen, rounds, patience)
        return pd.DataFrame({"fit": [key[0]], "model": [pickle.dumps(model)]})

    each = task_per_fit(sampled.select(F.explode("fits").alias("fit"), "x", "label", "weight", "valid"), len(settings))
    models = {r["fit"]: pickle.loads(r["model"]) for r in each.groupBy("fit").applyInPandas(fit, "fit int, model binary").collect()}
    return [models.get(i, BoostedTrees(loss, 0.0, [])) for i in range(len(settings))]


def task_per_fit(rows: DataFrame, fits: int) -> DataFrame:
    """Deal rows out by ``fit``, over so many partitions that no two of ten fits share one, which would double the time."""
    return rows.repartition(10 * fits, "fit")


def positive_probability(model: BoostedTrees, df: DataFrame, out: str = "raw_score") -> DataFrame:
    return model.predict(df, out)


def draw_trials(model: str, n: int = 10, seed: int = 42) -> list[dict]:
    """Seeded random search space; the same seed gives the same trials."""
    rng = np.random.default_rng(seed if model == "A" else seed + 1)
    out = []
    for _ in range(n):
        if model == "A":
            t = {"num_leaves": float(rng.integers(31, 128)), "min_rows": float(rng.integers(10, 61)),
                 "learning_rate": float(math.exp(rng.uniform(math.log(0.02), math.log(0.12)))),
                 "max_depth": float(rng.integers(4, 9)), "l1": float(rng.uniform(0, 1.0)), "l2": float(rng.uniform(0, 5.0))}
        else:
            t = {"num_leaves": float(rng.integers(15, 64)), "min_rows": float(rng.integers(30, 101)),
                 "learning_rate": float(math.exp(rng.uniform(math.log(0.01), math.log(0.1)))),
                 "l1": float(rng.uniform(0, 2.0)), "l2": float(rng.uniform(0, 5.0))}
            t["max_depth"] = DEEPEST
        t["row_fraction"] = float(rng.uniform(0.6, 1.0))
        t["feature_fraction"] = float(rng.uniform(0.6, 1.0))
        out.append(t)
    return out
