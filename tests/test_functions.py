"""Column expressions on small hand-built rows, odd rows included."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from curbflow.functions.geo import haversine_km, utm_xy
from curbflow.functions.numeric import round_half_even
from curbflow.functions.scoring import fine_amount, proximity_score, time_multiplier, vehicle_weight
from curbflow.functions.text import near_junction_flag, normalize_vehicle, parse_list_text, validated_flag
from curbflow.functions.timeparse import iso_year, parse_utc_timestamp


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_list_text_parsing(spark):
    rows = [(None,), ("[]",), ("NO PARKING",), ("['NO PARKING', 'PARKING NEAR ROAD CROSSING']",),
            ('["NO PARKING"]',), ("[ 'A' ,  \"B\" ]",), ("[1, 2]",), ("['unclosed'",), ("",)]
    got = _one(spark, parse_list_text(F.col("s")), rows, "s string")
    assert got == [[], [], ["NO PARKING"], ["NO PARKING", "PARKING NEAR ROAD CROSSING"], ["NO PARKING"],
                   ["A", "B"], ["[1, 2]"], ["['unclosed'"], [""]]


def test_utc_time_parsing(spark):
    rows = [("2024-01-05 13:22:10+00:00",), ("2024-01-05T13:22:10Z",), ("2024-01-05 13:22:10",),
            ("2023-10-31 19:19:06.250000+00:00",), ("2024-02-30 10:00:00",), ("31/12/2023 25:61",), ("NA",), ("",),
            (None,)]
    got = _one(spark, parse_utc_timestamp(F.col("s")), rows, "s string")
    base = datetime.datetime(2024, 1, 5, 13, 22, 10)
    assert got[:3] == [base, base, base]
    assert got[3] == datetime.datetime(2023, 10, 31, 19, 19, 6, 250000)
    assert got[4:] == [None] * 5


def test_iso_year_at_year_edges(spark):
    rows = [(datetime.date(2024, 12, 30),), (datetime.date(2021, 1, 3),), (datetime.date(2024, 6, 1),)]
    assert _one(spark, iso_year(F.col("d")), rows, "d date") == [2025, 2020, 2024]


def test_vehicle_normalisation_and_weight(spark):
    rows = [(" Car ",), ("Car\t",), (None,), ("tanker",), ("TEMPO",), ("motor cycle",)]
    norm = _one(spark, normalize_vehicle(F.col("v")), rows, "v string")
    assert norm == ["CAR", "CAR", "UNKNOWN", "TANKER", "TEMPO", "MOTOR CYCLE"]
    w = _one(spark, vehicle_weight(normalize_vehicle(F.col("v"))), rows, "v string")
    assert w == [1.0, 1.0, 1.0, 3.0, 1.0, 0.5]


def test_validated_flag(spark):
    rows = [("TRUE",), ("true",), ("1",), ("1.0",), (" TRUE",), ("",), (None,), ("FALSE",)]
    assert _one(spark, validated_flag(F.col("s")), rows, "s string") == [True, True, True, False, False, False,
                                                                      False, False]


def test_near_junction_flag(spark):
    rows = [("No Junction",), ("nan",), ("",), ("  no junction ",), ("HQ001 - Market",), (" ",)]
    assert _one(spark, near_junction_flag(F.col("j")), rows, "j string") == [0, 0, 0, 0, 1, 0]


def test_time_multiplier_and_proximity(spark):
    rows = [(20, 0), (21, 0), (22, 1), (None, 0), (12, None), (8, 1)]
    got = _one(spark, time_multiplier(F.col("h"), F.col("w")), rows, "h int, w int")
    assert got == pytest.approx([1.5, 1.2, 0.51, 1.0, 1.0, 1.275])
    prox_rows = [(1, 1, 0), (1, 0, 1), (0, 1, 1), (0, 0, 1), (0, 0, 0)]
    got = _one(spark, proximity_score(F.col("a"), F.col("b"), F.col("c")), prox_rows, "a int, b int, c int")
    assert got == [1.0, 0.8, 0.6, 0.5, 0.3]


def test_fines(spark):
    rows = [([],), (["PARKING IN A MAIN ROAD", "PARKING NEAR ROAD CROSSING"],), (["  parking in a main road "],),
            (["NO PARKING"],), (["SOMETHING ELSE"],)]
    assert _one(spark, fine_amount(F.col("o")), rows, "o array<string>") == [500, 1000, 750, 500, 500]


def test_round_half_even(spark):
    rows = [(0.125,), (0.135,), (2.5,), (3.5,), (-2.5,), (None,)]
    assert _one(spark, round_half_even(F.col("x"), 2), rows[:2], "x double") == [0.12, 0.14]
    assert _one(spark, round_half_even(F.col("x"), 0), rows[2:], "x double") == [2.0, 4.0, -2.0, None]


def test_haversine_and_utm_distance(spark):
    rows = [(12.97, 77.59, 12.98, 77.60)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    km = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    p1, p2 = math.radians(12.97), math.radians(12.98)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(0.01) / 2) ** 2
    assert km == pytest.approx(2 * 6371 * math.asin(math.sqrt(h)), rel=1e-12)
    x1, y1 = utm_xy(F.col("a"), F.col("b"))
    x2, y2 = utm_xy(F.col("c"), F.col("d"))
    r = df.select(x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2")).first()
    for lat, lon, key in ((12.97, 77.59, "1"), (12.98, 77.60, "2")):
        ex, ny = _snyder_utm(lat, lon, 75.0)
        assert r["x" + key] == pytest.approx(ex, abs=0.05)
        assert r["y" + key] == pytest.approx(ny, abs=0.05)
    planar = ((r["x1"] - r["x2"]) ** 2 + (r["y1"] - r["y2"]) ** 2) ** 0.5
    assert planar / 1000 == pytest.approx(km, rel=6e-3)


def _snyder_utm(lat, lon, lon0):
    """Independent transverse Mercator series (Snyder 1987, USGS PP 1395) for WGS84 and k0 = 0.9996."""
    a, f, k0 = 6378137.0, 1 / 298.257223563, 0.9996
    e2 = f * (2 - f)
    ep2 = e2 / (1 - e2)
    phi = math.radians(lat)
    n = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = ep2 * math.cos(phi) ** 2
    aa = math.cos(phi) * math.radians(lon - lon0)
    m = a * ((1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256) * phi
             - (3 * e2 / 8 + 3 * e2 ** 2 / 32 + 45 * e2 ** 3 / 1024) * math.sin(2 * phi)
             + (15 * e2 ** 2 / 256 + 45 * e2 ** 3 / 1024) * math.sin(4 * phi)
             - (35 * e2 ** 3 / 3072) * math.sin(6 * phi))
    x = k0 * n * (aa + (1 - t + c) * aa ** 3 / 6 + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * aa ** 5 / 120) + 500000.0
    y = k0 * (m + n * math.tan(phi) * (aa ** 2 / 2 + (5 - t + 9 * c + 4 * c * c) * aa ** 4 / 24
                                       + (61 - 58 * t + t * t + 600 * c - 330 * ep2) * aa ** 6 / 720))
    return x, y


def test_times_keep_their_fraction_and_zone_and_refuse_other_texts(spark):
    texts = {"2024-01-05 13:22:10.1234567Z": "2024-01-05 13:22:10.123456", "2024-01-05T13:22:10": "2024-01-05 13:22:10", "2024-01-05 13:22:10+00:00\n": "2024-01-05 13:22:10",
             "2024-02-30 13:22:10": None, "2024-01-05 24:00:00": None, "2024-01-05 13:22:10+05:30": None, " 2024-01-05 13:22:10": None, "2024-01-05": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = df.select("t", parse_utc_timestamp("t").cast("string").alias("at")).collect()
    assert {r["t"]: r["at"] for r in found} == texts
