"""The tables that models are fitted on: their size on disk, exact splits and the leaves that rows reach."""

import os

import numpy as np
from pyspark.sql import functions as F

from curbflow.operators import boosted_trees, metrics
from curbflow.operators.models import DEFAULTS
from curbflow.operators.scoring import score_violations
from curbflow.plans import models
from curbflow.session import scratch_dir
from curbflow.sources.tables import VIOLATIONS_SCHEMA


def _tickets(spark, n):
    """Tickets made up for the test."""
    i = F.col("id")
    made = {
        "violation_id": i, "created_datetime": F.concat(F.lit("2024-01-"), F.lpad((i % 28 + 1).cast("string"), 2, "0"), F.lit(" 10:11:12+00:00")),
        "latitude": 12.9 + i % 997 / 1e4, "longitude": 77.5 + i % 991 / 1e4, "junction_name": F.concat(F.lit("J"), i % 9), "vehicle_type": F.lit("CAR"),
        "violation_type": F.lit("['NO PARKING', 'PARKING NEAR ROAD CROSSING']"), "offence_code": F.lit("['112', '107']"), "police_station": F.concat(F.lit("S"), i % 5),
        "data_sent_to_scita": F.when(i % 3 == 0, "TRUE"), "hour_ist": i % 24, "weekday_num": i % 7, "month": F.lit(1)}
    return spark.range(n).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in VIOLATIONS_SCHEMA])


def test_classifier_tables_take_little_disk(spark):
    root = scratch_dir(spark, "")
    size = lambda: sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files)
    before, n = size(), 40_000
    train, encoded, _ = models.model_b_table(score_violations(_tickets(spark, n)))
    assert (train.count(), encoded.count()) == (n, n)
    assert size() - before < 100 * n


def test_only_rows_with_a_repeated_key_are_moved_to_number_them(spark):
    n = 5000
    df = spark.range(n, numPartitions=3).select("id", (F.col("id") * 7919 % n).alias("key"), F.lit(1).alias("part"))
    repeated = spark.createDataFrame([(n, 7, 1), (n + 1, 7, 2), (n + 2, None, 1), (n + 3, None, 1)], "id long, key long, part int")
    rows = metrics.numbered_copies(df.union(repeated), "key", F.col("part")).select("*", F.spark_partition_id().alias("task")).collect()
    assert len(rows) == n + 4
    assert sorted(r["_copy"] for r in rows if r["key"] == 7) == [1, 1, 2] and sorted(r["_copy"] for r in rows if r["key"] is None) == [1, 2]
    once = [r for r in rows if r["key"] not in (7, None)]
    assert {r["_copy"] for r in once} == {1}
    # In the order of the input; moved rows would be sorted by key.
    assert all(a["id"] < b["id"] for a, b in zip(once, once[1:], strict=False) if a["task"] == b["task"])


def test_splits_and_folds_follow_the_order_of_the_hash(spark):
    ids = [i // 2 if i < 40 else i for i in range(3000)]
    df = spark.createDataFrame([(i, int(i % 7 == 0)) for i in ids], "violation_id long, label int")
    split = metrics.stratified_assignment(df, "label", "violation_id", 0.2, 42).where("violation_id >= 40").withColumn("h", F.xxhash64(F.lit(42), "violation_id", F.lit(1)))
    ends = {(r["label"], r["split"]): r for r in split.groupBy("label", "split").agg(F.min("h").alias("lo"), F.max("h").alias("hi")).collect()}
    assert all(ends[lab, "test"]["hi"] < ends[lab, "train"]["lo"] for lab in (0, 1))
    dealt = metrics.stratified_assignment(df, "label", "violation_id", folds=5).groupBy("label", "fold").count().collect()
    numbered = metrics.numbered_copies(df, "violation_id")
    plan = metrics.stratified_assignment(numbered, "label", "violation_id", folds=5)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan  # no row is moved to deal it
    for lab in (0, 1):
        sizes = [r["count"] for r in dealt if r["label"] == lab]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1 and sum(sizes) == df.where(F.col("label") == lab).count()


def test_rows_reach_the_leaf_that_the_cuts_lead_to():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 5))
    deep = DEFAULTS | {"num_leaves": 150.0, "max_depth": 30.0, "min_rows": 5.0}
    model = boosted_trees.fit(x, rng.poisson(3 * x[:, 0] + x[:, 1]).astype(float), np.ones(4000), np.zeros(4000, bool), "poisson", deep, 2, 1)
    bins = boosted_trees.binned(x, model.edges)
    for tree in model.trees:
        assert tree.feature.count(-1) > 128
        reached = []
        for row in bins.T:
            node = 0
            while tree.feature[node] >= 0:
                node = tree.left[node] if row[tree.feature[node]] <= tree.cut[node] else tree.right[node]
            reached.append(tree.value[node])
        np.testing.assert_array_equal(tree.predict(bins), reached)
