"""How jobs over many tickets are planned: what is read again, joined on and shuffled."""

import numpy as np
from pyspark.sql import functions as F

from curbflow.functions.text import strip_ws
from curbflow.operators import encoding, features, metrics, models as fits
from curbflow.operators.boosted_trees import BoostedTrees, binned
from curbflow.operators.graph import pagerank
from curbflow.operators.scoring import score_violations
from curbflow.operators.stress_model import stress_forecast
from curbflow.plans import anomalies, features as feature_plans, models, stages
from curbflow.plans.common import scored
from curbflow.session import group_parallelism
from curbflow.sources.tables import VIOLATIONS_SCHEMA


def _tickets(spark, n=400):
    """Made-up tickets of two junctions; every tenth has no position."""
    rows = [(i, f"2024-01-{1 + i % 28:02d} {i % 24:02d}:00:00", None if i % 10 == 0 else 13.0 + i % 7 / 100, 80.2, f"J{i % 2}", "CAR",
             "['NO PARKING']", "['5101']", f"S{i % 3}", "7", "TRUE" if i % 4 else "FALSE", i % 24, i % 7, 1, 0, 0, "Monday") for i in range(n)]
    return score_violations(spark.createDataFrame(rows, VIOLATIONS_SCHEMA))


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def _joined_on_ids(df):
    return [line for line in _optimized(df).splitlines() if "Join" in line and "violation_id" in line]


def test_flagged_tickets_are_not_scored_again(spark, sf0001):
    for job in (anomalies.anomalies_by_hour, anomalies.top_anomalous_junctions):
        assert "created_datetime" not in _optimized(job(spark, sf0001)) and "data_sent_to_scita" not in _optimized(job(spark, sf0001))
        assert "regexp" not in _optimized(job(spark, sf0001)).lower()


def test_outer_white_space_goes_before_unusual_line_ends_too(spark):
    texts = {" bus \t\n": "bus", "bus \u2028": "bus\u2028", "\x0bmini  bus\r\n": "mini  bus", " \n": "", "": ""}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_ws(F.col("t"))).collect()
    assert {r[0]: r[1] for r in rows} == texts


def test_offences_are_searched_without_a_function_for_each_item(spark, sf0001):
    tickets = scored(spark, sf0001).select("violation_id", "near_crossing")
    assert "exists(" not in _optimized(tickets)


def test_forest_scores_reach_tickets_by_their_features(spark):
    s = _tickets(spark)
    scores, tickets = models.forest_tables(s)
    assert not _joined_on_ids(tickets)
    assert tickets.columns == [*s.columns, "anomaly_score", "is_anomaly"]
    both = tickets.join(scores.withColumnRenamed("anomaly_score", "expected"), "violation_id").where("anomaly_score = expected")
    assert both.count() == tickets.count() == 400


def test_junctions_are_forecast_in_more_tasks_than_cores(spark):
    hourly = spark.sql("select concat('J', id % 3) junction_name, timestamp_seconds(id * 3600) hour_bucket, 1 + id % 5 count from range(60)")
    plan = _optimized(stress_forecast(hourly))
    assert "RepartitionByExpression [junction_name" in plan and f", {4 * group_parallelism(spark)}" in plan


def test_hourly_series_are_spread_over_more_tasks_than_cores(spark):
    profile = features.hourly_record_profile(features.rich_junction_records(_tickets(spark), 1))
    grid = features.dense_grid(profile)
    assert grid.rdd.getNumPartitions() > group_parallelism(spark)
    assert grid.count() == 2 * 28 * 24 and grid.agg(F.sum("count")).first()[0] == 400


def test_hourly_forecast_is_broadcast_to_tickets(spark, sf0001):
    for job in (feature_plans.forecast_attachment, feature_plans.congestion_by_vehicle):
        plan = job(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_station_hour_rates_come_from_stored_counts(spark):
    rows = encoding.model_b_rows(_tickets(spark))
    table, mean = encoding.station_hour_encoding(rows)
    assert "Aggregate [police_station" not in _optimized(table)
    assert spark.range(1).select(mean).first()[0] == 0.75


def test_probabilities_are_added_to_tickets_in_place(spark):
    tickets = _tickets(spark)
    _, encode = encoding.ticket_encoder(encoding.reviewed(encoding.model_b_rows(tickets)))
    known = spark.createDataFrame([(0, 0.2), (1, 0.8)], "label int, raw_score double")
    calibration, _ = metrics.fit_isotonic(known, "label", "raw_score")
    out = models.with_probability(tickets, encode, BoostedTrees("logistic", 0.0, []), calibration)
    assert not _joined_on_ids(out)
    assert out.columns == [*tickets.columns, "validation_proba"] and {r[0] for r in out.select("validation_proba").collect()} == {0.5}
    assert out.drop("validation_proba").exceptAll(tickets).isEmpty() and out.where("latitude is null").count() == 40


def test_no_two_of_ten_fits_share_a_task(spark):
    rows = spark.range(10).select(F.col("id").cast("int").alias("fit"))
    assert fits.task_per_fit(rows, 10).select(F.spark_partition_id()).distinct().count() == 10


def test_bins_take_one_byte_each():
    values = np.array([[0.5, 7.0], [1.5, np.nan]])
    bins = binned(values, [np.array([1.0]), np.arange(63.0)])
    assert bins.dtype == np.uint8 and bins.tolist() == [[0, 1], [7, 0]]


def test_hours_get_their_encodings_and_ranks_where_they_are(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = features.hourly_feature_table(_tickets(spark), 1)
        plan = table._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    grid = features.dense_grid(features.hourly_record_profile(features.rich_junction_records(_tickets(spark), 1)))
    assert "rank(" not in _optimized(features.daily_count_rank(grid))


def test_descriptors_are_filled_in_two_sorted_passes(spark):
    grid = features.dense_grid(features.hourly_record_profile(features.rich_junction_records(_tickets(spark), 1)))
    assert _optimized(features.fill_descriptors(grid)).count("Window [") == 2


def test_long_means_read_running_sums(spark):
    grid = spark.sql("select 'J' junction_name, date'2024-01-01' date, cast(id as int) hour, id % 3 count from range(24)")
    for described in (features.lag_rolling(grid), features.ewm_feature(grid)):
        assert not any(text in _optimized(described) for text in ("avg(", "collect_list"))


def test_spillover_stage_reads_positions_of_tickets_once(spark, tmp_path, monkeypatch):
    _tickets(spark).write.parquet(str(tmp_path / "scored"))
    spark.sql("select 'J0' junction_name, 0.5D predicted_stress_next_h, 200L total_violations").write.parquet(str(tmp_path / "junction_stress"))
    ranked = []
    monkeypatch.setattr(stages, "pagerank", lambda nodes, edges, key: ranked.append(_optimized(nodes)) or pagerank(nodes, edges, key))
    stages.stage2_spillover(spark, None, str(tmp_path))
    assert len(ranked) == 1 and "latitude" not in ranked[0]
    assert spark.read.json(str(tmp_path / "spillover_graph/nodes")).count() == 2
