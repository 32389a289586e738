"""Operators on small hand-built tables: known answers, laws and brute-force equivalents."""

import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbflow.operators import features, graph, metrics, ranking, reports, spatial, timeseries


def test_smoothing_known_answer(spark):
    hourly = spark.createDataFrame(
        [("J", i, c) for i, c in enumerate([4, 2, 1])], "junction_name string, h int, count long"
    ).withColumn("hour_bucket", F.timestamp_seconds(F.col("h") * 3600))
    got = timeseries.smoothed_stress(hourly).first()
    assert got["smoothed_stress"] == pytest.approx(0.67, abs=1e-4)  # 1.0, 0.5, 0.25 smoothed with 0.3


def test_stress_tiers_are_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (0.25,), (0.2501,), (0.75,), (1.0,)], "smoothed_stress double")
    got = {r["tier"]: r["junctions"] for r in timeseries.stress_tier_counts(df).collect()}
    assert got == {"Low": 2, "Medium": 1, "High": 1, "Critical": 1}


def test_radius_join_equals_brute_force(spark):
    rng = random.Random(7)
    pts = [(f"J{i}", 12.9 + rng.random() * 0.03, 77.5 + rng.random() * 0.03) for i in range(60)]
    pts.append(("same-a", 12.91, 77.51))
    pts.append(("same-b", 12.91, 77.51))
    pts.append(("no-coords", None, None))
    df = spark.createDataFrame(pts, "junction_name string, lat double, lon double")
    pairs = {(r[0], r[1]) for r in spatial.pairs_within_radius(df, 600.0).collect()}
    from curbflow.functions.geo import utm_xy

    x, y = utm_xy(F.col("lat"), F.col("lon"))
    proj = {r[0]: (r[1], r[2]) for r in df.dropna().select("junction_name", x, y).collect()}
    brute = {(a, b) for a in proj for b in proj if a != b and math.dist(proj[a], proj[b]) <= 600.0}
    assert pairs == brute
    assert ("same-a", "same-b") in pairs


def test_spillover_edges_equal_stress_both_ways(spark):
    pairs = spark.createDataFrame([("A", "B", 100.0), ("B", "A", 100.0)], "junction_a string, junction_b string, distance_m double")
    stress = spark.createDataFrame([("A", 0.5), ("B", 0.5)], "junction_name string, stress double")
    e = graph.spillover_edges(pairs, stress).collect()
    assert len(e) == 2 and all(r["weight"] == pytest.approx(0.009901) for r in e)


def test_pagerank_sums_to_one_and_matches_power_iteration(spark):
    nodes = spark.createDataFrame([(n,) for n in "ABCDE"], "id string")
    edges_l = [("A", "B", 1.0), ("A", "C", 0.5), ("B", "C", 1.0), ("C", "A", 0.2)]
    edges = spark.createDataFrame(edges_l, "source string, target string, weight double")
    pr = {r["id"]: r["centrality"] for r in graph.pagerank(nodes, edges, "id").collect()}
    assert sum(pr.values()) == pytest.approx(1.0, abs=1e-6)
    ids = list("ABCDE")
    n = len(ids)
    w = np.zeros((n, n))
    for s, t, wt in edges_l:
        w[ids.index(s), ids.index(t)] = wt
    out = w.sum(axis=1)
    x = np.full(n, 1 / n)
    for _ in range(100):
        dangling = x[out == 0].sum()
        nxt = 0.85 * (x[out > 0] @ (w[out > 0] / out[out > 0, None]) + dangling / n) + 0.15 / n
        if np.abs(nxt - x).sum() < n * 1e-6:
            x = nxt
            break
        x = nxt
    for i, k in enumerate(ids):
        assert pr[k] == pytest.approx(x[i], abs=1e-6)
    assert pr["D"] == pytest.approx(min(pr.values()))


def test_sample_draws_copies_independently(spark):
    rows = spark.range(400).selectExpr("id % 200 as violation_id")
    drawn = reports.seeded_sample(rows, 200).groupBy("violation_id").count().collect()
    assert sum(r["count"] for r in drawn) == 200 and {r["count"] for r in drawn} == {1, 2}


def test_csv_columns_are_found_by_name(spark, tmp_path):
    from curbflow.sources.tables import RAW_COLUMNS, MissingColumnError, read_violations_csv

    values = {c: "" for c in RAW_COLUMNS} | {"violation_id": "7", "police_station": "North PS", "latitude": "12.5", "hour_ist": "x", "extra": "1"}
    names = sorted(values)
    (tmp_path / "tickets.csv").write_text(",".join(names) + "\n" + ",".join(values[n] for n in names) + "\n")
    row = read_violations_csv(spark, str(tmp_path / "tickets.csv")).first()
    assert (row["violation_id"], row["police_station"], row["latitude"], row["hour_ist"]) == (7, "North PS", 12.5, None)
    (tmp_path / "short.csv").write_text("violation_id\n7\n")
    with pytest.raises(MissingColumnError):
        read_violations_csv(spark, str(tmp_path / "short.csv"))


def test_ewm_and_daily_rank_known_answers(spark):
    g = spark.createDataFrame([("J", 0, 1), ("J", 1, 2), ("J", 2, 3)], "junction_name string, hour int, count long"
                              ).withColumn("date", F.lit("2024-01-01").cast("date"))
    e = [r["ewm6"] for r in features.ewm_feature(g).orderBy("hour").collect()]
    assert e == pytest.approx([0.0, 1.0, 19 / 12])
    d = spark.createDataFrame([(f"J{i}", c) for i, c in enumerate([0, 0, 0, 5])], "junction_name string, count long"
                              ).withColumn("date", F.lit("2024-01-01").cast("date"))
    r = [x["count_rank"] for x in features.daily_count_rank(d).orderBy("junction_name").collect()]
    assert r == [0.5, 0.5, 0.5, 1.0]


def test_lag_rolling_features_match_pandas(spark):
    import pandas as pd

    rng = np.random.default_rng(0)
    counts = rng.poisson(1.0, 900)
    rows = [("J", int(i // 24), int(i % 24), int(c)) for i, c in enumerate(counts)]
    g = spark.createDataFrame(rows, "junction_name string, d int, hour int, count long").withColumn(
        "date", F.date_add(F.lit("2024-01-01").cast("date"), F.col("d")))
    got = features.lag_rolling(g).orderBy("date", "hour").toPandas()
    s = pd.Series(counts, dtype=float)
    sh = s.shift(1)
    assert np.allclose(got["lag24"], s.shift(24).fillna(0))
    assert np.allclose(got["roll24"], sh.rolling(24, min_periods=1).mean().fillna(0))
    assert np.allclose(got["roll_std6"], sh.rolling(6, min_periods=2).std().fillna(0))
    assert np.allclose(got["lag168_roll3"], s.shift(168).rolling(504, min_periods=1).mean().fillna(0))


def test_average_tie_auc_and_ap(spark):
    rows = [(1, 0.9), (0, 0.9), (1, 0.8), (0, 0.3), (1, 0.3), (0, 0.1)]
    df = spark.createDataFrame(rows, "label int, score double")
    auc = metrics.roc_auc(df, "label", "score").first()["auc"]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc == pytest.approx(brute)
    ap = metrics.average_precision(df, "label", "score").first()["ap"]
    assert ap == pytest.approx((1 / 3) * 0.5 + (1 / 3) * (2 / 3) + (1 / 3) * (3 / 5))


def test_isotonic_is_monotone_and_keeps_the_mean(spark):
    rng = np.random.default_rng(1)
    s = rng.random(500)
    y = (rng.random(500) < s).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "score double, label int")
    model, pooled = metrics.fit_isotonic(df, "label", "score")
    cal = metrics.calibrate(model, df, "score").orderBy("score").toPandas()
    assert (np.diff(cal["calibrated"]) >= -1e-12).all()
    assert cal["calibrated"].mean() == pytest.approx(y.mean(), abs=1e-9)


def test_stratified_split_counts(spark):
    rows = [(i, i % 7 == 0) for i in range(1000)] + [(5, False)]  # one repeated ticket
    df = spark.createDataFrame(rows, "violation_id long, validated boolean").withColumn("label", F.col("validated").cast("int"))
    out = metrics.stratified_assignment(df, "label", "violation_id", 0.2, 42)
    n = out.count()
    test = out.filter("split = 'test'")
    assert n == 1001 and test.count() == math.ceil(0.2 * n)
    for lab in (0, 1):
        n_lab = df.filter(F.col("label") == lab).count()
        assert abs(test.filter(F.col("label") == lab).count() - 0.2 * n_lab) <= 1
    again = metrics.stratified_assignment(df.repartition(5), "label", "violation_id", 0.2, 42)
    assert sorted(map(tuple, out.select("violation_id", "split").collect())) == sorted(
        map(tuple, again.select("violation_id", "split").collect()))


def test_distributed_row_number_is_dense_and_ordered(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    out = ranking.distributed_row_number(df, [F.col("k").desc()], "r").toPandas().sort_values("r")
    assert out["r"].tolist() == list(range(1, 5001))
    assert out["k"].tolist() == sorted(out["k"], reverse=True)


def test_pagerank_after_a_fixed_number_of_rounds(spark):
    # d has no outgoing edge, e no edge at all.
    edges = [("a", "b", 1.0), ("a", "c", 3.0), ("b", "c", 1.0), ("c", "a", 2.0), ("c", "d", 2.0)]
    nodes = spark.createDataFrame([(n,) for n in "abcde"], "id string")
    for rounds in (0, 1, 13):
        rank = dict.fromkeys("abcde", 0.2)
        for _ in range(rounds):
            lost = rank["d"] + rank["e"]
            rank = {n: 0.03 + 0.85 * (lost / 5 + sum(rank[s] * w / sum(x for a, _, x in edges if a == s) for s, t, w in edges if t == n)) for n in rank}
        found = graph.pagerank(nodes, spark.createDataFrame(edges, "source string, target string, weight double"), fixed_rounds=rounds).collect()
        assert {r["id"]: round(r["centrality"], 12) for r in found} == {n: round(v, 12) for n, v in rank.items()}


def test_dense_grid_fills_and_signal_by_hand(spark):
    day = lambda d: datetime(2024, 1, d).date()
    profile = spark.createDataFrame([("a", day(1), 5, 2, 1.5), ("a", day(3), 7, 4, None), ("b", day(2), 0, 1, 3.0)], "junction_name string, date date, hour int, count long, avg_weight double")
    grid = features.fill_descriptors(features.dense_grid(profile), ("avg_weight",))
    rows = {(r["junction_name"], r["date"].day, r["hour"]): r for r in grid.collect()}
    assert len(rows) == 2 * 3 * 24 and sum(r["count"] for r in rows.values()) == 7
    assert rows["b", 3, 1]["days_since_start"] == 2 and {r["avg_weight"] for k, r in rows.items() if k[0] == "a"} == {1.5}
    # Before its first ticket a junction takes that one's value, later ones follow the last known value.
    assert rows["b", 1, 0]["avg_weight"] == rows["b", 3, 23]["avg_weight"] == 3.0
    signal = {(r["junction_name"], r["date"].day, r["hour"]) for r in features.signal_filter(features.lag_rolling(grid)).collect()}
    assert {k for k in signal if k[0] == "b"} == {("b", 2, h) for h in range(24)} | {("b", 3, 0)}
