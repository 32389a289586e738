"""Reports that join several tables: nearest junctions, returns before and after the feed, late reviews, export checks."""

import datetime as dt
import math

import numpy as np
import pytest
from curbflow.operators.spatial import nearest_within
from curbflow.plans import  hotspots, priorities, stress
from curbflow.sources.tables import VIOLATION_FIELDS, VIOLATIONS_SCHEMA

# Made up for the tests: one plain ticket, which each row changes in some fields.
PLAIN = {"violation_id": 1, "created_datetime": "2024-01-05 03:30:00+00:00", "latitude": 12.97, "longitude": 77.5, "junction_name": "A", "vehicle_type": "CAR",
         "violation_type": "['NO PARKING']", "offence_code": None, "police_station": "P", "center_code": "1", "data_sent_to_scita": "TRUE", "hour_ist": 9, "weekday_num": 4,
         "month": 1, "weekend": 0, "peak_hour": 1, "day_of_week": "Friday"}


def _tickets(spark, *changes):
    return spark.createDataFrame([tuple((PLAIN | c)[f.name] for f in VIOLATION_FIELDS) for c in changes], VIOLATIONS_SCHEMA)


def _metres(a, b):
    (lat, lon), (lat2, lon2) = np.radians(a), np.radians(b)
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(half))


@pytest.mark.parametrize(("limit", "middle", "spread"), [(200, (12.97, 77.5), 0.004), (50_000, (84.0, 179.9), 3.0), (3_000_000, (-60.0, 0.0), 30.0)])
def test_nearest_place_equals_brute_force(spark, limit, middle, spread):
    random = np.random.default_rng(int(limit))
    place = lambda: (float(middle[0] + random.uniform(-1, 1) * spread), float((middle[1] + random.uniform(-1, 1) * spread + 180) % 360 - 180))
    points, places = [place() for _ in range(300)], [place() for _ in range(60)]
    places += places[:10]  # ties go to the smaller name
    expected = {}
    for i, point in enumerate(points):
        metres, name = min((_metres(point, other), f"{k:03}") for k, other in enumerate(places))
        if metres <= limit:
            expected[i] = name, round(metres, 3)
    asked = spark.createDataFrame([(i, *p) for i, p in enumerate(points)] + [(999, None, 77.5)], "id long, lat double, lon double")
    offered = spark.createDataFrame([(f"{k:03}", *p) for k, p in enumerate(places)] + [("0", None, None)], "name string, lat double, lon double")
    found = nearest_within(asked, offered, limit, "id", "name").collect()
    assert {r["id"]: (r["name"], round(r["distance_m"], 3)) for r in found} == expected and len(expected) > 50


def test_hotspots_are_covered_by_the_nearest_junction(spark, sf0001, tmp_path):
    cover = hotspots.hotspot_junction_cover(spark, sf0001, out_dir=str(tmp_path)).collect()
    written = spark.read.option("header", True).csv(str(tmp_path)).collect()
    assert {(r["grid_id"], str(r["near_junction"])) for r in cover} == {(r["grid_id"], r["near_junction"]) for r in written}
    assert all((r["nearest_junction"] is None) == (r["distance_m"] is None) and (r["distance_m"] or 0) <= 200 for r in cover)
    assert any(r["nearest_junction"] for r in cover) and {r["near_junction"] for r in cover} == {0, 1}


def test_station_plans_cover_each_junction_once(spark, sf001):
    plans = priorities.station_patrol_plans(spark, sf001).toPandas()
    assert not plans.duplicated(["junction_name"]).any()
    for _, plan in plans.sort_values("position").groupby("police_station"):
        size = len(plan)
        assert plan["position"].tolist() == list(range(1, size + 1)) and size <= 15 and plan["rank"].iloc[0] == plan["rank"].min()
        assert plan["officer_id"].tolist() == [i // -(-size // 3) + 1 for i in range(size)]
        assert size > 1 or plan["route_km"].tolist() == [0.0]


def test_scorecard_has_each_junction_once(spark, sf0001, tmp_path):
    card = priorities.junction_scorecard(spark, sf0001, str(tmp_path)).toPandas()
    ranking = {r["junction_name"]: r["rank"] for r in priorities.priority_ranking(spark, sf0001).collect()}
    assert dict(zip(card["junction_name"], card["rank"], strict=True)) == ranking and len(card) == len(ranking)
    assert card["spill_out"].sum() == card["spill_in"].sum() and card[["flagged", "critical_cells"]].notna().all().all()
    tickets = priorities.scored(spark, sf0001)
    flagged = priorities.flag_above_quantile(priorities.standin_scores(tickets, keep=("junction_name",))).where("is_anomaly and junction_name <> 'No Junction'").count()
    assert card["flagged"].sum() == flagged
    assert "historical_peak_stress" in spark.read.option("header", True).csv(str(tmp_path)).columns


def test_repeatable_stress_table_has_every_junction(spark, sf0001):
    table = stress.junction_stress_forecast_fallback_only(spark, sf0001)
    forecast = {r["junction_name"]: r["smoothed_stress"] for r in stress.smoothed_stress_forecast(spark, sf0001).collect()}
    assert {r["junction_name"]: r["predicted_stress_next_h"] for r in table.collect()} == forecast
    assert table.where("historical_peak_stress <> 1 or historical_mean_stress > 1").isEmpty()
