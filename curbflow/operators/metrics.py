"""Model evaluation as DataFrames: regression errors, ranking metrics and threshold tables.

Classification metrics first reduce the scored rows to one row per distinct score with its
positive and negative counts (map-side combined), then work on that table: running sums for the
ROC and precision-recall curves use the distributed prefix sums of :mod:`ranking`, and threshold
tables assign each distinct score to its threshold bucket with an exact comparison.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.numeric import round_half_even
from curbflow.operators.ranking import prefix_sums
from curbflow.session import stored

SEARCH_THRESHOLDS = tuple(k / 100 for k in range(20, 80))
EVALUATOR_THRESHOLDS = tuple(k / 100 for k in range(20, 90))
SENSITIVITY_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8)
COUNT_BUCKETS = (("zero", 0, 0), ("1-2", 1, 2), ("3-5", 3, 5), ("6-10", 6, 10), ("11+", 11, 9999))
SLICE_BITS = 12  # rows are split by the first bits of their hash into so many slices


def regression_metrics(df: DataFrame, label: str = "count", pred: str = "prediction") -> DataFrame:
    """n, MAE, RMSE and R^2 (1 when the labels are constant and every error is 0, else 0 then)."""
    y, p = F.col(label).cast("double"), F.col(pred).cast("double")
    ybar = df.agg(F.avg(F.col(label).cast("double"))).scalar()
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        F.sum((y - ybar) * (y - ybar)).alias("_sst"),
    )
    r2 = (F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
          .when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return agg.select("n", "mae", "rmse", r2.alias("r2"))


def error_by_bucket(df: DataFrame, label: str = "count", pred: str = "prediction") -> DataFrame:
    """n and MAE per true-count bucket; empty buckets are omitted."""
    b = None
    for name, lo, hi in COUNT_BUCKETS:
        cond = F.col(label).between(lo, hi)
        b = F.when(cond, F.lit(name)) if b is None else b.when(cond, F.lit(name))
    return df.withColumn("bucket", b).filter(F.col("bucket").isNotNull()).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col(label) - F.col(pred))).alias("mae"))


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row per distinct score: positives and negatives."""
    y = F.col(label).cast("int")
    return df.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.sum(y).cast("long").alias("pos"), F.sum(F.lit(1) - y).cast("long").alias("neg"))


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """P(score of a random positive > that of a random negative), ties one half; and the positive rate."""
    sc = score_counts(df, label, score)
    cum = prefix_sums(sc, [F.col("score")], ["neg"])
    # negatives strictly below = running sum up to this score minus this score's negatives
    part = cum.agg(
        F.sum(F.col("pos") * (F.col("neg_cum") - F.col("neg")) + F.lit(0.5) * F.col("pos") * F.col("neg")).alias("_u"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return part.select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p") * F.col("_n"))).alias("auc"),
        (F.col("_p") / (F.col("_p") + F.col("_n"))).alias("positive_rate"),
    )


def average_precision(df: DataFrame, label: str, score: str) -> DataFrame:
    """Step-wise area under the precision-recall curve; tied scores form one step; null without positives."""
    sc = score_counts(df, label, score)
    cum = prefix_sums(sc, [F.col("score").desc()], ["pos", "neg"])
    total_pos = sc.agg(F.sum("pos")).scalar()
    precision = F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))
    return cum.agg(F.sum(F.col("pos") / total_pos * precision).alias("_ap")).select(
        F.when(total_pos > 0, F.col("_ap")).alias("ap"))


def brier_score(df: DataFrame, label: str, score: str) -> DataFrame:
    d = F.col(score) - F.col(label).cast("double")
    return df.agg(F.avg(d * d).alias("brier"))


def _safe_div(a, b):
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def threshold_table(df: DataFrame, label: str, score: str, thresholds: Sequence[float]) -> DataFrame:
    """Confusion counts and F1 scores at each threshold (positive when score >= t).

    Each distinct score falls into bucket j = number of thresholds <= score (an exact comparison
    with the same doubles); positives at threshold j are the rows in buckets >= j. The running sum
    runs over at most len(thresholds) + 1 buckets.
    """
    thr = [float(t) for t in thresholds]
    arr = F.array(*[F.lit(t) for t in thr])
    sc = score_counts(df, label, score).withColumn("b", F.size(F.filter(arr, lambda t: t <= F.col("score"))))
    per_b = sc.groupBy("b").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    spark = df.sparkSession
    grid = spark.createDataFrame([(j + 1, t) for j, t in enumerate(thr)], "b int, threshold double")
    totals = sc.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    big_p, big_n = totals.select("P").scalar(), totals.select("N").scalar()
    allb = grid.select("b", "threshold").join(per_b, "b", "full").withColumn("pos", F.coalesce("pos", F.lit(0))).withColumn(
        "neg", F.coalesce("neg", F.lit(0)))
    w = Window.orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = allb.withColumn("tp", F.sum("pos").over(w)).withColumn("fp", F.sum("neg").over(w)).filter(
        F.col("threshold").isNotNull())
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = big_p - tp, big_n - fp
    return cum.select(
        "threshold", tp.cast("long").alias("tp"), fp.cast("long").alias("fp"), tn.cast("long").alias("tn"),
        fn.cast("long").alias("fn"),
    ).withColumn("precision", _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))).withColumn(
        "recall", _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))).withColumn(
        "f1_pos", _safe_div(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))).withColumn(
        "f1_neg", _safe_div(2 * F.col("tn"), 2 * F.col("tn") + F.col("fn") + F.col("fp"))).withColumn(
        "macro_f1", (F.col("f1_pos") + F.col("f1_neg")) / 2)


def best_threshold(df: DataFrame, label: str, score: str, thresholds: Sequence[float] = SEARCH_THRESHOLDS) -> DataFrame:
    """Smallest threshold reaching the highest macro F1 (0.5 when every macro F1 is 0), and that F1."""
    t = threshold_table(df, label, score, thresholds)
    best = t.agg(F.max("macro_f1").alias("m"))
    m = best.select("m").scalar()
    first = t.filter(F.col("macro_f1") == m).agg(F.min("threshold")).scalar()
    return best.select(
        F.when(F.col("m") > 0, first).otherwise(F.lit(0.5)).alias("best_threshold"),
        round_half_even(F.coalesce(F.col("m"), F.lit(0.0)), 4).alias("best_macro_f1"),
    )


def _f1(p, r):
    return _safe_div(2 * p * r, p + r)


def classification_report(df: DataFrame, label: str, score: str, threshold) -> DataFrame:
    """Per-class precision, recall, F1 and support, macro and weighted means, and an 'all' row."""
    y = F.col(label).cast("int")
    yhat = (F.col(score) >= threshold).cast("int")
    c = df.agg(
        F.count_if((y == 1) & (yhat == 1)).alias("tp"), F.count_if((y == 0) & (yhat == 1)).alias("fp"),
        F.count_if((y == 0) & (yhat == 0)).alias("tn"), F.count_if((y == 1) & (yhat == 0)).alias("fn"),
    ).checkpoint(eager=True)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    total = s1 + s0
    nulls = [F.lit(None).cast("long").alias(x) for x in ("tp", "fp", "tn", "fn")] + [
        F.lit(None).cast("double").alias("fpr"), F.lit(None).cast("double").alias("tpr")]
    rows = [
        c.select(F.lit("0").alias("label"), p0.alias("precision"), r0.alias("recall"), _f1(p0, r0).alias("f1"),
                 s0.cast("long").alias("support"), *nulls),
        c.select(F.lit("1").alias("label"), p1.alias("precision"), r1.alias("recall"), _f1(p1, r1).alias("f1"),
                 s1.cast("long").alias("support"), *nulls),
        c.select(F.lit("macro avg").alias("label"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"),
                 ((_f1(p0, r0) + _f1(p1, r1)) / 2).alias("f1"), total.cast("long").alias("support"), *nulls),
        c.select(F.lit("weighted avg").alias("label"), _safe_div(p0 * s0 + p1 * s1, total).alias("precision"),
                 _safe_div(r0 * s0 + r1 * s1, total).alias("recall"),
                 _safe_div(_f1(p0, r0) * s0 + _f1(p1, r1) * s1, total).alias("f1"), total.cast("long").alias("support"),
                 *nulls),
        c.select(F.lit("all").alias("label"), _safe_div(tp + tn, total).alias("precision"),
                 F.lit(None).cast("double").alias("recall"), F.lit(None).cast("double").alias("f1"),
                 total.cast("long").alias("support"), tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
                 tn.cast("long").alias("tn"), fn.cast("long").alias("fn"), _safe_div(fp, fp + tn).alias("fpr"),
                 _safe_div(tp, tp + fn).alias("tpr")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def fit_isotonic(df: DataFrame, label: str, score: str):
    """Fit a non-decreasing calibration map with Spark ML's distributed pool-adjacent-violators.

    Rows with equal scores are pooled first (their mean label, weighted by their count), so the
    fit sees one point per distinct score.
    """
    pooled = df.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.avg(F.col(label).cast("double")).alias("_y"), F.count(F.lit(1)).cast("double").alias("_w"))
    model = IsotonicRegression(featuresCol="score", labelCol="_y", weightCol="_w", isotonic=True,
                               predictionCol="calibrated").fit(pooled)
    return model, pooled


def calibrate(model, df: DataFrame, score: str, out: str = "calibrated") -> DataFrame:
    """Apply a fitted calibration map: linear between fitted scores, end values outside."""
    return model.setFeaturesCol(score).setPredictionCol(out).transform(df)


def numbered_copies(df: DataFrame, key: str, *within: Column, keys: DataFrame | None = None) -> DataFrame:
    """Number the rows with the same key from 1 on (``_copy``), so that a hash can tell them apart; the result is stored.

    Only rows whose key repeats are shuffled. The others are stored in the order they come in, where columns compress
    best. ``keys`` is a table with the same keys as ``df`` that costs less to read.
    """
    counted = (df if keys is None else keys).groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    marked = stored(df.join(stored(counted.where("_n > 1")), F.col(key).eqNullSafe(F.col("_key")), "left")
                    .withColumn("_copy", F.when(F.col("_n").isNull(), 1)).drop("_key", "_n"))
    place = F.row_number().over(Window.partitionBy(key, *within).orderBy(F.lit(1)))
    return marked.where("_copy is not null").unionByName(stored(marked.where("_copy is null").withColumn("_copy", place)))


def stratified_assignment(df: DataFrame, label: str, key: str, test_fraction: float = 0.2, seed: int = 42,
                          folds: int | None = None) -> DataFrame:
    """Seeded stratified split (``split`` = train/test) or fold numbers (``fold`` 1..folds) per row.

    Rows are ordered within each label by a seeded hash of (key, copy number). The split takes
    ceil(fraction x n) test rows, shared out between labels by the largest remainders, as stratified
    samplers do; folds are equal stretches of the order. Rows are counted per label and slice of the
    hash's range, so only the slices that hold the last row of a part are sorted, and no other row is
    moved. Rows that ``numbered_copies`` has prepared aren't numbered again.
    """
    rows = df if "_copy" in df.columns else numbered_copies(df, key)
    rows = rows.withColumn("_lab", F.col(label).cast("int")).withColumn("_h", F.xxhash64(F.lit(seed), F.col(key), F.col("_copy")))
    rows = rows.withColumn("_slice", F.shiftright("_h", 64 - SLICE_BITS).cast("int"))
    helpers = ("_copy", "_lab", "_h", "_slice")
    counts = sorted((r for r in rows.groupBy("_lab", "_slice").count().collect()), key=lambda r: (r["_lab"] is not None, r["_lab"], r["_slice"]))
    totals: dict[int | None, int] = {}
    before = []
    for r in counts:
        before.append((r["_lab"], r["_slice"], totals.get(r["_lab"], 0)))
        totals[r["_lab"]] = totals.get(r["_lab"], 0) + r["count"]
    rows = rows.where("_lab is not null")
    if folds is not None:
        ends = {lab: [n * k // folds for k in range(1, folds)] for lab, n in totals.items() if lab is not None}
        passed = _places_passed(rows, ["_h", key, "_copy"], before, ends)
        return rows.withColumn("fold", sum((p.cast("int") for p in passed), F.lit(1))).drop(*helpers)
    exact = {lab: n * test_fraction for lab, n in totals.items()}
    spare = math.ceil(sum(totals.values()) * test_fraction) - sum(math.floor(x) for x in exact.values())
    by_remainder = sorted(exact, key=lambda lab: (math.floor(exact[lab]) - exact[lab], lab is not None, lab))
    n_test = {lab: [math.floor(exact[lab]) + (i < spare)] for i, lab in enumerate(by_remainder) if lab is not None}
    passed = _places_passed(rows, ["_h", key, "_copy"], before, n_test)[0]
    return rows.withColumn("split", F.when(passed, "train").otherwise("test")).drop(*helpers)


def _places_passed(rows: DataFrame, order: list[str], before: list[tuple], places: dict[int, list[int]]) -> list[Column]:
    """For each position in the lists of ``places``, whether a row comes after that many rows of its label.

    ``before`` has (label, slice, rows of the label in earlier slices), in order.
    """
    found = {(lab, place): (part, place - off) for lab, part, off in before for place in places.get(lab, ()) if off < place}
    wanted, last = F.lit(False), F.lit(False)
    for (lab, _), (part, place) in found.items():
        here = (F.col("_lab") == lab) & (F.col("_slice") == part)
        wanted, last = wanted | here, last | (here & (F.col("_place") == place))
    numbered = F.row_number().over(Window.partitionBy("_lab", "_slice").orderBy(*order)).alias("_place")
    rows_there = rows.where(wanted).select("_lab", "_slice", *order, numbered).where(last).collect() if found else []
    ends = {(r["_lab"], (r["_slice"], r["_place"])): r for r in rows_there}

    def after(lab: int, place: int) -> Column:
        if not place:
            return F.col("_lab") == lab
        end = ends[lab, found[lab, place]]
        limit = F.struct(*[F.lit(end[c]).cast(rows.schema[c].dataType).alias(c) for c in order])
        return (F.col("_lab") == lab) & (F.struct(*order) > limit)

    length = max(map(len, places.values()), default=1)
    return [reduce(or_, (after(lab, ends_of[i]) for lab, ends_of in places.items()), F.lit(False)) for i in range(length)]
