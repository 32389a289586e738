"""Stage 2 geometry: junction centroids, the radius self-join in projected metres, and the nearest place on the sphere."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.geo import EARTH_RADIUS_KM, conformal_angles, haversine_km, utm_from_angles
from curbflow.operators.scoring import named_junctions

SPILLOVER_RADIUS_M = 600.0
UTM_ZONE = 43


def junction_centroids(scored: DataFrame) -> DataFrame:
    """Mean ticket position per named junction (timed or not, repeats counted); null without coordinates."""
    return named_junctions(scored).groupBy("junction_name").agg(
        F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon")
    )


def pairs_within_radius(points: DataFrame, radius_m: float = SPILLOVER_RADIUS_M, zone: int = UTM_ZONE,
                        key: str = "junction_name") -> DataFrame:
    """All ordered pairs (a, b), a != b, whose UTM planar distance is at most ``radius_m``.

    Points are bucketed into square cells of side ``radius_m``; each point is replicated into the
    3 x 3 block of cells around it on one side only, so the theta join becomes an equi-join on the
    cell and only candidates in neighbouring cells are compared. No Cartesian product is formed.
    """
    xi, eta = conformal_angles(F.col("lat"), F.col("lon"), zone)
    x, y = utm_from_angles(F.col("_xi"), F.col("_eta"))
    pts = (
        points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select(F.col(key).alias("_k"), xi.alias("_xi"), eta.alias("_eta"))
        .select("_k", x.alias("_x"), y.alias("_y"))
        .checkpoint(eager=True)  # both sides of the join read the points; filters on cells would repeat the projection
        .withColumn("_cx", F.floor(F.col("_x") / radius_m))
        .withColumn("_cy", F.floor(F.col("_y") / radius_m))
    )
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    probe = pts.select(
        F.col("_k").alias("a"), F.col("_x").alias("ax"), F.col("_y").alias("ay"),
        F.explode(offsets).alias("_o"), "_cx", "_cy",
    ).select("a", "ax", "ay", (F.col("_cx") + F.col("_o.dx")).alias("_cx"), (F.col("_cy") + F.col("_o.dy")).alias("_cy"))
    build = pts.select(F.col("_k").alias("b"), F.col("_x").alias("bx"), F.col("_y").alias("by"), "_cx", "_cy")
    joined = probe.join(build, ["_cx", "_cy"])
    dist = F.sqrt(F.pow(F.col("ax") - F.col("bx"), 2) + F.pow(F.col("ay") - F.col("by"), 2))
    return (
        joined.filter(F.col("a") != F.col("b"))
        .withColumn("distance_m", dist)
        .filter(F.col("distance_m") <= F.lit(float(radius_m)))
        .select(F.col("a").alias("junction_a"), F.col("b").alias("junction_b"), "distance_m")
    )


def nearest_within(points: DataFrame, places: DataFrame, limit_m: float, point_key: str, place_key: str) -> DataFrame:
    """The nearest place of each point by great-circle distance, at most ``limit_m`` away; ties go to the smallest key.

    Both tables hold lat and lon in degrees; rows without them match nothing. The sphere is cut into
    bands as high as the limit and each band into cells at least as wide, so that a point has all
    places in reach in its own or a neighbouring cell. Places are copied to these nine cells, points
    stay single, and the join is on the cell.
    """
    angle = limit_m / 1000 / EARTH_RADIUS_KM
    height = math.degrees(angle) * (1 + 1e-9)

    def cells_around(band: Column) -> Column:
        """How many cells the band has, wide enough for its own and both neighbouring bands."""
        pole = F.greatest(F.abs(band - 1), F.abs(band + 2)) * height
        narrowest = F.cos(F.radians(F.least(pole, F.lit(90.0))))
        reach = F.degrees(2 * F.asin(F.least(F.lit(math.sin(angle / 2)) / F.greatest(narrowest, F.lit(1e-12)), F.lit(1.0)))) * (1 + 1e-9)
        return F.greatest(F.floor(360 / reach), F.lit(1))

    def cell(band: Column, lon: Column) -> Column:
        count = cells_around(band)
        return F.least(F.floor(F.pmod(lon + 180, F.lit(360.0)) * count / 360), count - 1)

    located = "lat is not null and lon is not null"
    own = F.floor(F.col("lat") / height)
    asked = points.where(located).select(F.col(point_key).alias("_point"), "lat", "lon", own.alias("_band")).withColumn("_cell", cell(F.col("_band"), F.col("lon")))
    near = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    offered = (places.where(located).select(F.col(place_key).alias("_place"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), F.explode(F.transform(near, lambda d: own + d)).alias("_band"))
               .withColumn("_middle", cell(F.col("_band"), F.col("_lon"))).withColumn("_cells", cells_around(F.col("_band")))
               .withColumn("_cell", F.explode(F.array_distinct(F.transform(near, lambda d: F.pmod(F.col("_middle") + d, F.col("_cells")))))))
    distance = 1000 * haversine_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
    best = (asked.join(offered.drop("_middle", "_cells"), ["_band", "_cell"]).withColumn("distance_m", distance).where(F.col("distance_m") <= limit_m)
            .groupBy("_point").agg(F.min(F.struct("distance_m", "_place")).alias("_best")))
    return best.select(F.col("_point").alias(point_key), F.col("_best._place").alias(place_key), F.col("_best.distance_m").alias("distance_m"))
