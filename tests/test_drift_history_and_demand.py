"""Corridors, ticket versions, surges, drift, review revenue and demand rosters on small made-up tickets with hand-worked answers."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from curbflow.operators import demand_roster, drift, graph
from curbflow.sources.tables import RAW_COLUMNS


def _ticket(number, created="2024-01-01 10:00:00", junction="J1", vehicle="CAR", offences="['NO PARKING']", sent="FALSE"):
    known = {"violation_id": number, "created_datetime": created, "junction_name": junction, "vehicle_type": vehicle,
             "violation_type": offences, "data_sent_to_scita": sent, "police_station": "P"}
    return tuple(known.get(c) for c in RAW_COLUMNS)


def _message(received, *args, **kwargs):
    number, *rest = _ticket(*args, **kwargs)
    return (number, received, *rest)


def test_components_of_chains_and_rings(spark):
    chain = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(40)]
    links = spark.createDataFrame([*reversed(chain), ("x", "y"), ("y", "x"), ("z", "x"), ("w", "w")], "a string, b string")
    found = {r["node"]: r["component"] for r in graph.connected_components(links).collect()}
    assert found == {f"c{i:02d}": "c00" for i in range(41)} | {"x": "x", "y": "x", "z": "x"}


def test_corridors_by_hand(spark):
    junctions = spark.createDataFrame([("a", 1, 1.0, 0.5), ("b", 3, 2.0, 0.5), ("c", 3, 3.0, 0.1), ("d", 9, 4.0, 0.0)],
                                      "junction_name string, tickets long, total_cis double, stress double")
    links = spark.createDataFrame([("c", "b"), ("b", "a")], "a string, b string")
    rows = sorted(tuple(r) for r in graph.corridors(junctions, links).collect())
    assert rows == [("a", 3, 7, 6.0, 0.6, "b"), ("d", 1, 9, 4.0, 0.4, "d")]
    alone = graph.corridors(junctions, links.where("false")).collect()
    assert sorted(r["corridor"] for r in alone) == ["a", "b", "c", "d"]


def test_drift_by_hand(spark):
    rows = spark.createDataFrame([("a", 1.0, True), ("c", 3.0, True), ("a", 1.0, False), ("a", 2.0, False), ("b", None, False), (None, 4.0, False)],
                                 "kind string, size double, now boolean").withColumn("same", F.lit(7))
    found = {r["input"]: (r["drift"], r["unseen_share"]) for r in drift.input_drift(rows, "now", ["kind"], ["size", "same"]).collect()}
    # Shares of a, b, c and null: 1/2, 0, 1/2, 0 against 1/2, 1/4, 0, 1/4. Up to 0: 0 against 1/4; up to 2: 1/2 against 3/4.
    assert found == {"kind": (0.5, 0.5), "size": (0.25, None), "same": (0.0, None)}
    assert {r["drift"] for r in drift.input_drift(rows.where("now"), "now", ["kind"], ["size"]).collect()} == {None}


def test_roster_follows_the_weekdays(spark):
    # Ten weeks: each morning has 2 tickets at A and 1 at B, Mondays 10 more at B, and one date ten times as many.
    start, rows = date(2024, 1, 1), []
    for day in range(70):
        d = start + timedelta(days=day)
        rows += ([("A", d, 7)] * 2 + [("B", d, 13)] + [("B", d, 8)] * (10 * (day % 7 == 0))) * (10 if day == 50 else 1)
    roster = demand_roster.demand_roster(spark.createDataFrame(rows, "junction_name string, date date, hour int")).orderBy("date").collect()
    assert len(roster) == 42 and roster[0]["date"] == start + timedelta(days=63) and roster[-1]["date"] == start + timedelta(days=76)
    mornings = [r for r in roster if r["shift"] == "Morning"]
    assert [r["predicted_tickets"] for r in mornings] == [13.0, 3.0, 3.0, 3.0, 3.0, 3.0, 3.0] * 2
    assert [r["tickets"] for r in mornings] == [13, 3, 3, 3, 3, 3, 3] + [None] * 7
    assert [r["zones_assigned"] for r in mornings[:2]] == [["B", "A"], ["A", "B"]]
    assert {r["tickets"] for r in roster[:21] if r["shift"] == "Night"} == {0} and all(r["predicted_tickets"] > 0 for r in roster)
    assert sum(r["officer_count"] for r in roster[:21]) == sum(r["officer_count"] for r in roster[21:]) == 61


@pytest.mark.parametrize(("predicted", "officers"), [([1.0, 1.0, 1.0], [3, 2, 2]), ([3.0, 1.0, 0.0], [4, 2, 1]), ([0.0, 1.0, 1.0], [1, 3, 3])])
def test_officers_by_largest_remainder(spark, predicted, officers):
    shifts = spark.createDataFrame([(1, 1, i, p) for i, p in enumerate(predicted)], "week int, date int, shift int, predicted_tickets double")
    assert [r["officer_count"] for r in demand_roster.assign_officers(shifts, 7).orderBy("shift").collect()] == officers
