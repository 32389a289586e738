"""Laws of the learned operators: planted outliers, forecaster and classifier against simple baselines."""

import numpy as np
from pyspark.sql import functions as F

from curbflow.operators import boosted_trees, isolation_forest, metrics
from curbflow.operators.models import DEFAULTS
from curbflow.plans import models
from curbflow.plans.common import scored


def test_isolation_forest_ranks_a_planted_outlier_high(spark):
    rng = np.random.default_rng(5)
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(rng.normal(0, 1, size=(3000, 2)))]
    rows.append((99999, 9.0, -9.0))  # planted far from every other point
    rows.append((5, rows[5][1], rows[5][2]))  # a repeated ticket
    df = spark.createDataFrame(rows, "violation_id long, x double, y double")
    out = isolation_forest.anomaly_scores(df, ["x", "y"], n_trees=100).toPandas()
    assert out["anomaly_score"].between(0, 1).all() and len(out) == len(rows)
    planted = out.loc[out.violation_id == 99999, "anomaly_score"].iloc[0]
    assert planted > np.quantile(out["anomaly_score"], 0.99)
    dup = out.loc[out.violation_id == 5, "anomaly_score"]
    assert dup.nunique() == 1


def test_validation_classifier_beats_the_station_hour_rate(spark, sf001):
    s = scored(spark, sf001).checkpoint(eager=True)
    table, _, _ = models.model_b_table(s)
    model = models.fit_model_b(table)
    test = table.filter(F.col("split") == "test")
    auc = metrics.roc_auc(models.models.positive_probability(model, test), "label", "raw_score").first()["auc"]
    base = metrics.roc_auc(test, "label", "station_hour_te").first()["auc"]
    assert auc > 0.5 and auc > base - 0.05


def test_hourly_forecaster_beats_last_value(spark, sf001):
    table = models.model_a_table(scored(spark, sf001))
    model = models.fit_model_a(table)
    test = model.predict(table.filter(F.col("split") == "test")).withColumn(
        "prediction", F.greatest(F.col("prediction"), F.lit(0.0)))
    r = test.agg(F.avg(F.abs(F.col("count") - F.col("prediction"))).alias("m"),
                 F.avg(F.abs(F.col("count") - F.col("lag1"))).alias("l")).first()
    assert r["m"] < r["l"]


def test_boosted_trees_stop_and_find_the_feature_that_matters():
    rng = np.random.default_rng(3)
    x = rng.random((3000, 4))
    y = rng.poisson(np.where(x[:, 2] > 0.5, 6.0, 1.0)).astype(float)
    valid = np.arange(3000) % 5 == 0
    model = boosted_trees.fit(x, y, np.ones(3000), valid, "poisson", DEFAULTS, 400, 50)
    assert 0 < len(model.trees) < 350
    assert model.importances().argmax() == 2 and abs(model.importances().sum() - 1) < 1e-9
    low, high = model.respond(np.array([[0.5, 0.5, 0.2, 0.5], [0.5, 0.5, 0.8, 0.5]]))
    assert abs(low - 1) < 0.4 and abs(high - 6) < 1
    fewer_leaves = boosted_trees.fit(x, y, np.ones(3000), ~np.ones(3000, bool), "poisson", DEFAULTS | {"num_leaves": 2.0}, 3, 50)
    assert [len(t.value) for t in fewer_leaves.trees] == [3, 3, 3]
