"""Tuned models that are kept: fitted once with the best settings found, then used to score any later export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.numeric import round_half_even
from curbflow.operators import encoding, features as feat_ops, metrics, models
from curbflow.plans.common import output_dir, scored
from curbflow.plans.models import TRIALS, fit_model_a, fit_model_b, model_a_table, model_b_table, side_by_side, tune_model_a, tune_model_b
from curbflow.sources.model_store import load_model, save_model, save_tables

REPORT = ("model string, trial int, params map<string,double>, rounds int, test_rows bigint, mae double, r2 double, "
          "auc double, ap double")


def _best(trials: list[tuple[dict, int, float]], largest: bool) -> tuple[int, dict]:
    trial = min(range(len(trials)), key=lambda i: -trials[i][2] if largest else trials[i][2])
    return trial, trials[trial][0]


def _tuned_forecaster(table: DataFrame, path: str, trials: int, seed: int) -> tuple:
    trial, settings = _best(tune_model_a(table, trials, seed), largest=False)
    model = fit_model_a(table, settings)
    by_hour, by_weekday = feat_ops.training_means(table.where("split = 'train'"))
    save_tables({"hours": by_hour, "weekdays": by_weekday, "junctions": table.select("junction_name", "junction_code").distinct()}, path)
    save_model(table.sparkSession, model, feat_ops.FEATURES_A, path)
    test = model.predict(table.where("split = 'test'")).withColumn("prediction", F.greatest("prediction", F.lit(0.0)))
    found = metrics.regression_metrics(test).first()
    return "A", trial, {k: float(v) for k, v in settings.items()}, len(model.trees), found["n"], found["mae"], found["r2"], None, None


def _tuned_classifier(table: DataFrame, dictionaries: DataFrame, path: str, trials: int, seed: int) -> tuple:
    trial, settings = _best(tune_model_b(table, trials, seed), largest=True)
    model = fit_model_b(table, settings)
    rates, mean = encoding.station_hour_encoding(table)
    save_tables({"codes": dictionaries, "station_hours": rates, "mean": table.limit(1).select(mean.alias("station_hour_te"))}, path)
    save_model(table.sparkSession, model, encoding.FEATURES_B, path)
    test = models.positive_probability(model, table.where("split = 'test'")).select("label", "raw_score").checkpoint()
    auc, ap = metrics.roc_auc(test, "label", "raw_score").first()["auc"], metrics.average_precision(test, "label", "raw_score").first()["ap"]
    return "B", trial, {k: float(v) for k, v in settings.items()}, len(model.trees), test.count(), None, None, auc, ap


def tuned_models(spark: SparkSession, data_dir: str, out_dir: str | None = None, trials: int = TRIALS, seed: int = 42) -> DataFrame:
    """Search settings for both models, fit each with its best ones, save both and report their held-out quality.

    ``out_dir`` receives the folders A (hourly counts) and B (forwarding), which ``saved_forecast`` and
    ``saved_forwarding_scores`` read. A model without training rows is left out.
    """
    path = output_dir(spark, "models", out_dir)
    s = scored(spark, data_dir)

    def forecaster() -> list[tuple]:
        hours = model_a_table(s)
        return [] if hours.where("split = 'train'").isEmpty() else [_tuned_forecaster(hours, f"{path}/A", trials, seed)]

    def classifier() -> list[tuple]:
        tickets, _, dictionaries = model_b_table(s, seed)
        return [] if tickets.where("split = 'train'").isEmpty() else [_tuned_classifier(tickets, dictionaries, f"{path}/B", trials, seed)]

    rows = [row for found in side_by_side(spark, forecaster, classifier) for row in found]
    return spark.createDataFrame(rows, REPORT)


def saved_forecast(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Hourly counts expected by a saved model A for every signal row of an export, without fitting.

    Junctions that the model has not seen get code 0 and the mean of their last day.
    """
    model, features = load_model(spark, f"{model_dir}/A")
    by_hour, by_weekday, codes = (spark.read.parquet(f"{model_dir}/A/{name}") for name in ("hours", "weekdays", "junctions"))
    signal = feat_ops.signal_filter(feat_ops.dense_features(scored(spark, data_dir)))
    table = feat_ops.calendar_features(feat_ops.attach_means(signal, by_hour, by_weekday)).join(codes, "junction_name", "left")
    expected = F.greatest("prediction", F.lit(0.0))
    return model.predict(models.assemble(table, features)).select("junction_name", "date", "hour", "count", round_half_even(expected, 1).alias("predicted_count"))


def saved_forwarding_scores(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """The uncalibrated forwarding score of a saved model B for every dated ticket of an export, without fitting."""
    model, features = load_model(spark, f"{model_dir}/B")
    codes, rates, mean = (spark.read.parquet(f"{model_dir}/B/{name}") for name in ("codes", "station_hours", "mean"))
    rows = encoding.apply_station_hour(encoding.encode(encoding.model_b_rows(scored(spark, data_dir)), codes), rates, mean.scalar())
    return models.positive_probability(model, models.assemble(rows, features)).select("violation_id", "raw_score")
