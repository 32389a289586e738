"""Model jobs: Model A (hourly counts), Model B (forwarding), calibration, search and validation.

Training tables are the hourly signal table (bounded by busy junctions x hours) and the reviewed
tickets; both are checkpointed before the fitting loops read them repeatedly.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbflow.functions.numeric import round_half_even
from curbflow.operators import encoding, features as feat_ops, metrics, models
from curbflow.operators.attribution import mean_abs_shapley
from curbflow.operators.anomaly import ANOMALY_FEATURES, feature_rows, flag_above_quantile, z_scores
from curbflow.operators import isolation_forest
from curbflow.operators.quantiles import exact_quantile
from curbflow.operators.stress_model import stress_forecast
from curbflow.operators.timeseries import hourly_counts, stress_profile
from curbflow.plans.common import output_dir, scored
from curbflow.session import ship_package, stored
from curbflow.sources.sinks import write_parquet

T_ = TypeVar("T_")
SEARCH_PARALLELISM = 4
TRIALS = 10
VALIDATION_QUANTILE = 0.9


def side_by_side(spark: SparkSession, *jobs: Callable[[], T_]) -> list[T_]:
    """Results of independent jobs that run at the same time, as a fit keeps only a few cores busy."""
    ship_package(spark)  # once, before the jobs ask for it
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [future.result() for future in [pool.submit(job) for job in jobs]]


# ---------------------------------------------------------------- Model A
def model_a_table(s: DataFrame) -> DataFrame:
    """Signal rows with Model A features, the split and an early-stopping slice of the training period."""
    table = models.assemble(feat_ops.hourly_feature_table(s), feat_ops.FEATURES_A)
    train = table.filter(F.col("split") == "train")
    secs = train.select((F.unix_date("date").cast("double") * 86400.0).alias("_s"))
    vcut = exact_quantile(secs, "_s", VALIDATION_QUANTILE).alias("vcut")
    last = F.lit(table.sparkSession.range(1).select(vcut).first()["vcut"])
    return table.withColumn("_valid", (F.col("split") == "train") & (feat_ops.date_instant() > F.timestamp_micros((last * 1e6).cast("long"))))


def _rows_a(table: DataFrame, fits=None) -> DataFrame:
    fits = F.when(F.col("split") == "train", F.array(F.lit(0))) if fits is None else fits
    return table.select(fits.alias("fits"), "features", F.col("count").cast("double").alias("label"), F.lit(1.0).alias("weight"),
                        F.col("_valid").alias("valid"), "split").where(F.size("fits") > 0)


def fit_model_a(table: DataFrame, settings: dict | None = None):
    """Fit on the training period; its last tenth chooses the number of trees first."""
    return models.fit_side_by_side(_rows_a(table), [settings or {}], "poisson")[0]


def tune_model_a(table: DataFrame, trials: int = TRIALS, seed: int = 42) -> list[tuple[dict, int, float]]:
    """(settings, number of trees, mean absolute error on the test rows) of each trial."""
    drawn = models.draw_trials("A", trials, seed)
    every = F.when(F.col("split") == "train", F.array(*[F.lit(i) for i in range(trials)]))
    fitted = models.fit_side_by_side(_rows_a(table, every), drawn, "poisson", models.TRIAL_PATIENCE, refit=False)
    test = table.where("split = 'test'")
    return _scored_trials(drawn, fitted, lambda m: metrics.regression_metrics(m.predict(test)).first()["mae"])


def _scored_trials(drawn: list[dict], fitted: list, score) -> list[tuple[dict, int, float]]:
    """Score the trials' models, several at a time as Spark's own tuners do."""
    with ThreadPoolExecutor(SEARCH_PARALLELISM) as pool:
        return [(p, len(m.trees), s) for p, m, s in zip(drawn, fitted, pool.map(score, fitted), strict=True)]


def best_settings(trials: list[tuple[dict, int, float]], largest: bool) -> dict:
    """Settings of the best trial, with its number of trees as ``rounds``; ties go to the earlier trial."""
    settings, rounds, _ = min(trials, key=lambda t: -t[2] if largest else t[2])
    return settings | {"rounds": rounds}


def hourly_count_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model A: Poisson boosted trees on the earlier 80% of signal rows, scored on every signal row."""
    table = model_a_table(scored(spark, data_dir))
    model = fit_model_a(table)
    pred = model.predict(table)
    return pred.select("junction_name", "date", "hour", "split", "count",
                       round_half_even(F.greatest(F.col("prediction"), F.lit(0.0)), 1).alias("predicted_count"))


def expanding_window_cv(spark: SparkSession, data_dir: str, folds: int = 4) -> DataFrame:
    """Four time-ordered folds: train on all earlier date blocks, test on the next block."""
    table = model_a_table(scored(spark, data_dir))
    return expanding_window_errors(table, best_settings(tune_model_a(table), largest=False), folds)


def expanding_window_errors(table: DataFrame, settings: dict, folds: int = 4) -> DataFrame:
    """Errors per fold of models with the given settings and number of trees, then their mean and deviation."""
    spark = table.sparkSession
    dates = [r[0] for r in table.select("date").distinct().orderBy("date").collect()]
    b = len(dates) // (folds + 1)
    out = []
    ends = [dates[k * b - 1] for k in range(1, folds + 1)] if b else []
    fits = F.filter(F.array(*[F.when(F.col("date") <= F.lit(end), F.lit(i)) for i, end in enumerate(ends)]), lambda i: i.isNotNull())
    fitted = models.fit_side_by_side(_rows_a(table, fits), [settings] * len(ends), "poisson") if ends else []
    for k, model in enumerate(fitted, 1):
        test = dates[k * b:(k + 1) * b]
        m = metrics.regression_metrics(model.predict(table.where(F.col("date").between(F.lit(test[0]), F.lit(test[-1]))))).first()
        n_train = table.where(F.col("date") <= F.lit(ends[k - 1])).count()
        out.append((k, None, test[0], test[-1], n_train, m["n"], m["mae"], m["r2"]))
    schema = ("fold int, stat string, first_test_date date, last_test_date date, train_rows bigint, test_rows bigint, "
              "mae double, r2 double")
    df = spark.createDataFrame(out, schema)
    summary = df.agg(F.avg("mae").alias("mae_m"), F.stddev_pop("mae").alias("mae_s"), F.avg("r2").alias("r2_m"),
                     F.stddev_pop("r2").alias("r2_s"))
    mean_row = summary.select(F.lit(0).alias("fold"), F.lit("mean").alias("stat"), F.lit(None).cast("date").alias("first_test_date"),
                              F.lit(None).cast("date").alias("last_test_date"), F.lit(None).cast("long").alias("train_rows"),
                              F.lit(None).cast("long").alias("test_rows"), F.col("mae_m").alias("mae"), F.col("r2_m").alias("r2"))
    std_row = summary.select(F.lit(0).alias("fold"), F.lit("std").alias("stat"), F.lit(None).cast("date").alias("first_test_date"),
                             F.lit(None).cast("date").alias("last_test_date"), F.lit(None).cast("long").alias("train_rows"),
                             F.lit(None).cast("long").alias("test_rows"), F.col("mae_s").alias("mae"), F.col("r2_s").alias("r2"))
    return df.unionByName(mean_row).unionByName(std_row)


# ---------------------------------------------------------------- Model B
def model_b_table(s: DataFrame, seed: int = 42, encoder: tuple | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(training table, all dated rows encoded, dictionaries) for Model B.

    The encoded tickets are stored once, in the columns that the model and its reports read; both tables are views of them.
    ``encoder`` is what ``ticket_encoder`` gave for the reviewed tickets, if it has been fitted already.
    """
    rows = encoding.model_b_rows(s)
    dicts, encode = encoder or encoding.ticket_encoder(encoding.reviewed(rows))
    enc_all = encode(rows).select("violation_id", "police_station", "month_filled", "validated", "label", *encoding.FEATURES_B)
    enc_all = metrics.numbered_copies(enc_all, "violation_id", F.col("month_filled") != encoding.HELD_OUT_MONTH, keys=rows)
    enc_all = models.assemble(enc_all, encoding.FEATURES_B)
    train = metrics.stratified_assignment(encoding.reviewed(enc_all), "label", "violation_id", 0.2, seed)
    # an early-stopping slice of the training split, chosen by a seeded hash of the ticket
    u = F.xxhash64(F.lit(seed + 7), F.col("violation_id")).bitwiseAND(F.lit(1023)) / F.lit(1024.0)
    return train.withColumn("_valid", (F.col("split") == "train") & (u < 0.1)), enc_all, dicts


def _rows_b(table: DataFrame, fits) -> DataFrame:
    """Rows to fit on; positive rows weigh negatives over positives of the table's training rows."""
    train = table.where("split = 'train'")
    ratio = train.agg((F.count_if(F.col("label") == 0) / F.greatest(F.count_if(F.col("label") == 1), F.lit(1))).alias("w")).first()["w"]
    return train.select(fits.alias("fits"), "features", F.col("label").cast("double").alias("label"),
                        F.when(F.col("label") == 1, F.lit(float(ratio or 1.0))).otherwise(1.0).alias("weight"), F.col("_valid").alias("valid"))


def fit_model_b(table: DataFrame, settings: dict | None = None):
    """Fit on the training split; a tenth of it chooses the number of trees first."""
    return models.fit_side_by_side(_rows_b(table, F.array(F.lit(0))), [settings or {}], "logistic")[0]


def tune_model_b(table: DataFrame, trials: int = TRIALS, seed: int = 42) -> list[tuple[dict, int, float]]:
    """(settings, number of trees, area under the ROC curve on the test rows) of each trial."""
    drawn = models.draw_trials("B", trials, seed)
    every = F.array(*[F.lit(i) for i in range(trials)])
    fitted = models.fit_side_by_side(_rows_b(table, every), drawn, "logistic", models.TRIAL_PATIENCE, refit=False)
    test = table.where("split = 'test'")
    return _scored_trials(drawn, fitted, lambda m: metrics.roc_auc(m.predict(test, "raw_score"), "label", "raw_score").first()["auc"])


def validation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model B raw scores for every reviewed ticket, with its split."""
    table, _, _ = model_b_table(scored(spark, data_dir))
    model = fit_model_b(table)
    return models.positive_probability(model, table).select("violation_id", "split", "validated", "raw_score")


def validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated forwarding probability of every dated ticket, April included."""
    table, enc_all, _ = model_b_table(scored(spark, data_dir))
    model = fit_model_b(table)
    test = models.positive_probability(model, table.filter(F.col("split") == "test"))
    iso, _ = metrics.fit_isotonic(test, "label", "raw_score")
    allp = models.positive_probability(model, enc_all)
    cal = metrics.calibrate(iso, allp, "raw_score", "_cal")
    return cal.select("violation_id", round_half_even(F.least(F.greatest("_cal", F.lit(0.0)), F.lit(1.0)), 4)
                      .alias("validation_proba"))


def stratified_cv(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Five shuffled stratified folds; each re-weighted, re-calibrated on its own scores, with AUC and F1s."""
    table, enc_all, _ = model_b_table(scored(spark, data_dir), seed)
    return stratified_scores(enc_all, best_settings(tune_model_b(table, seed=seed), largest=True), folds, seed)


def stratified_scores(encoded: DataFrame, settings: dict, folds: int = 5, seed: int = 42) -> DataFrame:
    """Scores per fold of models with the given settings and number of trees, then their mean and deviation."""
    spark = encoded.sparkSession
    rows = metrics.stratified_assignment(encoding.reviewed(encoded), "label", "violation_id", seed=seed, folds=folds).withColumn("_valid", F.lit(False))

    def scores_of(k: int) -> tuple:
        fold = rows.withColumn("split", F.when(F.col("fold") == k, "test").otherwise("train"))
        model = fit_model_b(fold, settings)
        test = stored(models.positive_probability(model, fold.filter(F.col("split") == "test")).select("label", "raw_score"))
        iso, _ = metrics.fit_isotonic(test, "label", "raw_score")
        cal = stored(metrics.calibrate(iso, test, "raw_score", "p").select("label", "p"))
        auc = metrics.roc_auc(cal, "label", "p").first()["auc"]
        t = metrics.best_threshold(cal, "label", "p").first()["best_threshold"]
        row = metrics.threshold_table(cal, "label", "p", [t]).first()
        return k, None, test.count(), auc, row["f1_pos"], row["f1_neg"]

    out = side_by_side(spark, *[partial(scores_of, k) for k in range(1, folds + 1)])
    df = spark.createDataFrame(out, "fold int, stat string, test_rows bigint, auc double, f1_pos double, f1_neg double")
    agg = [F.avg(c).alias(c) for c in ("auc", "f1_pos", "f1_neg")]
    sd = [F.stddev_pop(c).alias(c) for c in ("auc", "f1_pos", "f1_neg")]
    mean = df.agg(*agg).select(F.lit(0).alias("fold"), F.lit("mean").alias("stat"), F.lit(None).cast("long").alias("test_rows"), "*")
    std = df.agg(*sd).select(F.lit(0).alias("fold"), F.lit("std").alias("stat"), F.lit(None).cast("long").alias("test_rows"), "*")
    return df.unionByName(mean).unionByName(std)


# ---------------------------------------------------------------- search and importances
def hyperparameter_search(spark: SparkSession, data_dir: str, trials: int = TRIALS, seed: int = 42) -> DataFrame:
    """Seeded random search, ten trials per model scored on the held-out rows, best trial marked."""
    s = scored(spark, data_dir)
    found = dict(zip("AB", side_by_side(spark, lambda: tune_model_a(model_a_table(s), trials, seed),
                                        lambda: tune_model_b(model_b_table(s, seed)[0], trials, seed)), strict=True))
    rows = [(name, i, {k: float(v) for k, v in settings.items()}, float(score))
            for name, results in found.items() for i, (settings, _, score) in enumerate(results)]
    schema = T.StructType([T.StructField("model", T.StringType()), T.StructField("trial", T.IntegerType()),
                           T.StructField("params", T.MapType(T.StringType(), T.DoubleType())),
                           T.StructField("metric", T.DoubleType())])
    df = spark.createDataFrame(rows, schema)
    order = F.when(F.col("model") == "A", F.col("metric")).otherwise(-F.col("metric"))
    best = F.row_number().over(Window.partitionBy("model").orderBy(order, "trial")) == 1
    return df.withColumn("is_best", best)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 12 Model A and top 10 Model B features by normalised split gain."""
    s = scored(spark, data_dir)
    a, b = side_by_side(spark, lambda: fit_model_a(model_a_table(s)), lambda: fit_model_b(model_b_table(s)[0]))
    rows = []
    for name, feats, imp, k in (("A", feat_ops.FEATURES_A, a.importances(), 12),
                                ("B", encoding.FEATURES_B, b.importances(), 10)):
        total = float(sum(imp)) or 1.0
        ranked = sorted(zip(feats, [float(v) / total for v in imp]), key=lambda t: (-t[1], t[0]))[:k]
        rows += [(name, i + 1, f, v) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")


# ---------------------------------------------------------------- stage 1 and 6 learned outputs
def junction_stress_table(s: DataFrame) -> DataFrame:
    hourly = hourly_counts(s).checkpoint(eager=True)
    prof = stress_profile(hourly)
    fc = stress_forecast(hourly)
    return prof.join(fc, "junction_name", "left").select(
        "junction_name", "predicted_stress_next_h", F.col("mean_stress").alias("historical_mean_stress"),
        F.col("peak_stress").alias("historical_peak_stress"), "total_violations", "data_hours")


def junction_stress_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage 1: stress profile and learned next-hour stress per junction; overwrites the stress table."""
    path = output_dir(spark, "junction_stress", out_dir)
    write_parquet(junction_stress_table(scored(spark, data_dir)), path)
    return spark.read.parquet(path)


def forest_tables(s: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ticket scores, scored tickets with anomaly_score and is_anomaly).

    Scores are attached by the tickets' features, so that whole tickets needn't be shuffled to find their ids.
    """
    rows = feature_rows(s)
    z, cols = z_scores(rows), [f"z_{f}" for f in ANOMALY_FEATURES]
    features = rows.select("violation_id", *z)
    vectors = isolation_forest.vector_scores(features, cols)
    scores = stored(isolation_forest.attach_scores(features, cols, vectors).select("violation_id", "anomaly_score"))
    tickets = isolation_forest.attach_scores(s.select("*", *z), cols, vectors).drop(*cols)
    return scores, flag_above_quantile(tickets, "anomaly_score", of=scores)


def anomaly_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Isolation-forest score of every ticket; writes the anomaly table (scored tickets, score, flag)."""
    scores, tickets = forest_tables(scored(spark, data_dir))
    write_parquet(tickets, output_dir(spark, "anomaly_scores", out_dir))
    return scores


# ---------------------------------------------------------------- attribution of predictions
SHAP_ROWS = 2000


def _explain_rows(df: DataFrame, keys: list[str], n: int = SHAP_ROWS, seed: int = 42) -> DataFrame:
    """At most n rows, a uniform choice that only the seed and the rows' keys decide."""
    chosen = df.select("features", F.xxhash64(F.lit(seed), *keys).alias("_h")).orderBy("_h").limit(n)
    return chosen.withColumn("_row", F.row_number().over(Window.orderBy("_h"))).checkpoint(eager=True)


def _baseline(train: DataFrame, n_features: int) -> list[float]:
    from pyspark.ml.stat import Summarizer

    mean = train.agg(Summarizer.mean(F.col("features")).alias("m")).first()["m"]
    return [float(v) for v in mean.toArray()] if mean is not None else [0.0] * n_features


def feature_attribution(spark: SparkSession, data_dir: str, permutations: int = 8) -> DataFrame:
    """Mean absolute sampled Shapley value per feature for both models over at most 2000 held-out rows."""
    s = scored(spark, data_dir)
    a_table, b_table = model_a_table(s), model_b_table(s)[0]
    parts = []
    for name, table, model, features, keys in (
            ("A", a_table, fit_model_a(a_table), feat_ops.FEATURES_A, ["junction_name", "date", "hour"]),
            ("B", b_table, fit_model_b(b_table), encoding.FEATURES_B, ["violation_id"])):
        rows = _explain_rows(table.where("split = 'test'"), keys)
        baseline = _baseline(table.where("split = 'train'"), len(features))
        parts.append(mean_abs_shapley(rows, model.respond, baseline, features, permutations).select(F.lit(name).alias("model"), "feature", "mean_abs_shap"))
    return parts[0].unionByName(parts[1])


def with_probability(tickets: DataFrame, encode: Callable[[DataFrame], DataFrame], model, calibration) -> DataFrame:
    """Dated tickets with their calibrated ``validation_proba``, worked out in place, so that no ticket is shuffled."""
    rows = encode(encoding.model_b_rows(tickets.withColumn("_ticket", F.struct(*tickets.columns))))
    raw = models.positive_probability(model, models.assemble(rows, encoding.FEATURES_B))
    return metrics.calibrate(calibration, raw, "raw_score", "_cal").select(
        "_ticket.*", round_half_even(F.least(F.greatest("_cal", F.lit(0.0)), F.lit(1.0)), 4).alias("validation_proba"))


def attribute_records(s: DataFrame) -> DataFrame:
    """Stage 4 output: every dated ticket with Model A's hourly prediction, congestion share,
    Model B's calibrated probability and the rule-based driver label."""
    from curbflow.operators.reports import driver_label

    def hourly() -> DataFrame:
        table = model_a_table(s)
        model = fit_model_a(table, best_settings(tune_model_a(table), largest=False))
        predicted = round_half_even(F.greatest(F.col("prediction"), F.lit(0.0)), 1)
        return stored(model.predict(table).select("junction_name", "date", "hour", predicted.alias("predicted_count"), "count"))

    def classifier() -> Callable[[DataFrame], DataFrame]:
        encoder = encoding.ticket_encoder(encoding.reviewed(encoding.model_b_rows(s)))
        table = model_b_table(s, encoder=encoder)[0]
        model = fit_model_b(table, best_settings(tune_model_b(table), largest=True))
        test = models.positive_probability(model, table.filter(F.col("split") == "test"))
        iso, _ = metrics.fit_isotonic(test, "label", "raw_score")
        return partial(with_probability, encode=encoder[1], model=model, calibration=iso)

    counts, scored_by_classifier = side_by_side(s.sparkSession, hourly, classifier)
    attached = feat_ops.attach_predictions(s, counts)
    labelled = driver_label(attached).withColumnRenamed("top_driver", "top_shap_feature").withColumn(
        "top_shap_value", round_half_even(F.col("cis"), 4))
    return scored_by_classifier(labelled.select("violation_id", *[c for c in labelled.columns if c != "violation_id"]))


def record_attribution(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage 4: hourly features, both models, and predictions attached to every dated ticket; writes the table."""
    path = output_dir(spark, "attribution", out_dir)
    write_parquet(attribute_records(scored(spark, data_dir)), path)
    return spark.read.parquet(path)


def model_evaluation(spark: SparkSession, data_dir: str, trials: int = TRIALS) -> DataFrame:
    """Evaluator: both models' held-out metrics against naive baselines, with both cross-validations.

    Returns long rows (section, name, value).
    """
    from curbflow.plans.features import baseline_table

    s = scored(spark, data_dir)

    def counts() -> list[list[tuple]]:
        table = model_a_table(s)
        settings = best_settings(tune_model_a(table, trials), largest=False)
        model = fit_model_a(table, settings)
        pred = stored(model.predict(table).withColumn("prediction", F.greatest(F.col("prediction"), F.lit(0.0))).drop("features"))
        found = metrics.regression_metrics(pred.filter(F.col("split") == "test")).first().asDict()
        rows = [("model_a", k, float(v) if v is not None else None) for k, v in found.items()]
        for r in baseline_table(pred, "prediction").collect():
            rows.append(("model_a_baseline", f"{r['baseline']}_mae", r["baseline_mae"]))
            rows.append(("model_a_baseline", f"{r['baseline']}_improvement_pct", r["improvement_pct"]))
        folds = []
        for r in expanding_window_errors(table, settings).filter(F.col("fold") == 0).collect():
            folds += [("model_a_cv", f"{r['stat']}_mae", r["mae"]), ("model_a_cv", f"{r['stat']}_r2", r["r2"])]
        return [rows, folds]

    def forwarding() -> list[list[tuple]]:
        table, encoded, _ = model_b_table(s)
        settings = best_settings(tune_model_b(table, trials), largest=True)
        model = fit_model_b(table, settings)
        test = stored(models.positive_probability(model, table.filter(F.col("split") == "test")).select("label", "raw_score"))
        iso, _ = metrics.fit_isotonic(test, "label", "raw_score")
        cal = stored(metrics.calibrate(iso, test, "raw_score", "p").select("label", "p"))
        best = metrics.best_threshold(cal, "label", "p", metrics.EVALUATOR_THRESHOLDS).first()
        rows = [("model_b", "roc_auc", metrics.roc_auc(cal, "label", "p").first()["auc"]),
                ("model_b", "average_precision", metrics.average_precision(cal, "label", "p").first()["ap"]),
                ("model_b", "brier", metrics.brier_score(cal, "label", "p").first()["brier"]),
                ("model_b", "best_threshold", best["best_threshold"]), ("model_b", "best_macro_f1", best["best_macro_f1"])]
        folds = stratified_scores(encoded, settings).filter(F.col("fold") == 0).collect()
        return [rows, [("model_b_cv", f"{r['stat']}_auc", r["auc"]) for r in folds]]

    (a_rows, a_folds), (b_rows, b_folds) = side_by_side(spark, counts, forwarding)
    return spark.createDataFrame(a_rows + b_rows + a_folds + b_folds, "section string, name string, value double")
