"""Stored models: the same predictions after loading, and scoring a later export without fitting."""

import numpy as np

from curbflow.operators import boosted_trees, models
from curbflow.plans import models as model_plans, saved_models


def test_tuned_models_are_kept_and_score_without_fitting(spark, sf001, tmp_path, monkeypatch):
    report = {r["model"]: r for r in saved_models.tuned_models(spark, sf001, str(tmp_path), trials=2).collect()}
    a, b = report["A"], report["B"]
    assert a["rounds"] > 0 and a["test_rows"] > 0 and a["auc"] is None and b["auc"] > 0.5 and 0 < b["ap"] <= 1 and b["mae"] is None
    table = model_plans.model_a_table(model_plans.scored(spark, sf001))
    lag = table.where("split = 'test'").selectExpr("avg(abs(count - lag1)) as mae").first()["mae"]
    assert a["mae"] < lag

    monkeypatch.setattr(boosted_trees, "fit", None)
    forecast = saved_models.saved_forecast(spark, sf001, str(tmp_path))
    error = forecast.join(table.where("split = 'test'").select("junction_name", "date", "hour"), ["junction_name", "date", "hour"]).selectExpr("avg(abs(count - predicted_count)) as mae", "count(*) as n").first()
    assert error["n"] == a["test_rows"] and abs(error["mae"] - a["mae"]) < 0.05
    scores = saved_models.saved_forwarding_scores(spark, sf001, str(tmp_path)).selectExpr("count(*) as n", "min(raw_score) as low", "max(raw_score) as high").first()
    assert scores["n"] > b["test_rows"] and 0 <= scores["low"] < scores["high"] <= 1
