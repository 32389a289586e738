"""Stage 6 hotspot jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.numeric import round_half_even
from curbflow.operators import hotspots as ops
from curbflow.operators.spatial import junction_centroids, nearest_within
from curbflow.plans.common import output_dir, scored
from curbflow.plans.priorities import planned_routes, priorities_from_scored
from curbflow.sources.sinks import write_csv_report


def repeat_hotspots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ranked, tiered 0.001-degree hotspot cells; writes the CSV report, with each cell's junction flag, ordered by rank."""
    table = ops.repeat_hotspots(scored(spark, data_dir)).checkpoint(eager=True)
    write_csv_report(table, output_dir(spark, "repeat_locations", out_dir), ["hotspot_rank"])
    return table.drop("near_junction")


def approx_hotspot_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotspot tiers from approximate percentiles, for very many cells."""
    return ops.approx_hotspot_tiers(scored(spark, data_dir))


def hotspot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells, cells per tier and mean persistence."""
    return ops.hotspot_summary(ops.repeat_hotspots(scored(spark, data_dir)))


def hotspot_map_layer(spark: SparkSession, data_dir: str, tiers=()) -> DataFrame:
    """Cells of the chosen tiers (all by default) at their snapped centre."""
    return ops.hotspot_map_layer(ops.repeat_hotspots(scored(spark, data_dir)), tiers)


def hotspot_junction_cover(spark: SparkSession, data_dir: str, limit_m: float = 200.0, out_dir: str | None = None) -> DataFrame:
    """Each hotspot cell with its nearest junction within ``limit_m`` and the officer who patrols there.

    Cells without one are hotspots that patrols between junctions miss. Writes the hotspot report, too.
    """
    s = scored(spark, data_dir)
    cells = ops.repeat_hotspots(s).checkpoint()
    write_csv_report(cells, output_dir(spark, "repeat_locations", out_dir), ["hotspot_rank"])
    centres = cells.select("grid_id", (F.col("cell_y") * F.lit(ops.GRID_DEG)).alias("lat"), (F.col("cell_x") * F.lit(ops.GRID_DEG)).alias("lon"))
    near = nearest_within(centres, junction_centroids(s), limit_m, "grid_id", "junction_name")
    _, routes = planned_routes(priorities_from_scored(s))
    officers = routes.select(F.col("junction_name").alias("nearest_junction"), F.col("officer_id").alias("officer_assigned"))
    near = near.select("grid_id", F.col("junction_name").alias("nearest_junction"), round_half_even(F.col("distance_m"), 1).alias("distance_m")).join(officers, "nearest_junction", "left")
    return cells.join(near, "grid_id", "left").select(
        "grid_id", "tier", "hotspot_rank", "near_junction", "nearest_junction", "distance_m", "officer_assigned")
