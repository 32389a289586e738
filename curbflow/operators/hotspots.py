"""Stage 6b: persistent hotspots on a 0.001-degree grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.numeric import minmax_norm, round_half_even
from curbflow.functions.timeparse import iso_week, utc_date
from curbflow.operators.quantiles import approx_quantiles, exact_quantiles
from curbflow.operators.ranking import distributed_row_number

GRID_DEG = 0.001
HOTSPOT_WEIGHTS = (0.40, 0.30, 0.30)  # volume, mean impact, persistence
TIER_CUTS = (0.95, 0.80, 0.50)  # Critical, High, Medium lower bounds as score percentiles


def grid_cells(scored: DataFrame, grid: float = GRID_DEG) -> DataFrame:
    """Snap each ticket with coordinates to the nearest grid multiple (ties to even) and name its cell."""
    cy = F.rint(F.col("latitude") / F.lit(grid)).cast("long")
    cx = F.rint(F.col("longitude") / F.lit(grid)).cast("long")
    return (
        scored.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .withColumn("cell_y", cy)
        .withColumn("cell_x", cx)
        .withColumn("grid_id", F.concat_ws("_", F.col("cell_y").cast("string"), F.col("cell_x").cast("string")))
        .withColumn("week", F.coalesce(iso_week(utc_date(F.col("created_ts"))), F.lit(0)))
    )


def cell_scores(scored: DataFrame, grid: float = GRID_DEG) -> DataFrame:
    """Per cell: volume, impact, active weeks and months, modal hour, vehicle and station, persistence, score.

    Distinct weeks and months use ``collect_set`` (at most 53 and 12 entries per cell) and the modes
    use Spark's ``mode`` (ties to the smallest value), so the aggregation stays one partial + final
    hash aggregate without an Expand of the rows.
    """
    cells = grid_cells(scored, grid)
    total_weeks = cells.agg(F.size(F.collect_set("week"))).scalar()
    agg = cells.groupBy("grid_id", "cell_y", "cell_x").agg(
        F.count(F.lit(1)).alias("total_viol"),
        F.avg("cis").alias("avg_cis"),
        F.max("cis").alias("max_cis"),
        F.size(F.collect_set("week")).cast("long").alias("weeks_active"),
        F.size(F.collect_set("month")).cast("long").alias("months_active"),
        F.mode("hour_ist", True).alias("peak_hour"),
        F.mode("vehicle_type", True).alias("top_vehicle"),
        F.mode("police_station", True).alias("police_station"),
        F.max("near_junction").alias("near_junction"),
    )
    agg = agg.withColumn(
        "persistence",
        round_half_even(F.least(F.col("weeks_active") / F.greatest(total_weeks, F.lit(1)), F.lit(1.0)), 4),
    )
    tv_lo, tv_hi = agg.agg(F.min("total_viol")).scalar(), agg.agg(F.max("total_viol")).scalar()
    ci_lo, ci_hi = agg.agg(F.min("avg_cis")).scalar(), agg.agg(F.max("avg_cis")).scalar()
    w_tv, w_cis, w_p = HOTSPOT_WEIGHTS
    score = (F.lit(w_tv) * minmax_norm(F.col("total_viol"), tv_lo, tv_hi)
             + F.lit(w_cis) * minmax_norm(F.col("avg_cis"), ci_lo, ci_hi)
             + F.lit(w_p) * F.col("persistence"))
    return agg.withColumn("hotspot_score", round_half_even(score, 4))


def tier_of(score, q95, q80, q50):
    return (F.when(score >= q95, F.lit("Critical")).when(score >= q80, F.lit("High"))
            .when(score >= q50, F.lit("Medium")).otherwise(F.lit("Low")))


def repeat_hotspots(scored: DataFrame, grid: float = GRID_DEG) -> DataFrame:
    """Ranked and tiered hotspot cells; tiers use exact linear-interpolated percentiles of the scores."""
    cells = cell_scores(scored, grid).checkpoint(eager=True)
    qs = exact_quantiles(cells, "hotspot_score", TIER_CUTS)
    q95, q80, q50 = (qs.select(f"q{i}").scalar() for i in range(3))
    ranked = distributed_row_number(
        cells.withColumn("tier", tier_of(F.col("hotspot_score"), q95, q80, q50)),
        [F.col("hotspot_score").desc_nulls_last(), F.col("grid_id")], "hotspot_rank",
    )
    return ranked.withColumn("hotspot_rank", F.col("hotspot_rank").cast("int")).select(
        "grid_id", "cell_y", "cell_x", "total_viol", "avg_cis", "max_cis", "weeks_active", "months_active",
        F.col("peak_hour").cast("int").alias("peak_hour"), "top_vehicle", "police_station", "persistence",
        "hotspot_score", "hotspot_rank", "tier", "near_junction",
    )


def approx_hotspot_tiers(scored: DataFrame, grid: float = GRID_DEG, accuracy: int = 10000) -> DataFrame:
    """Tiers from approximate percentiles (rank error about 1/accuracy) for very many cells."""
    cells = cell_scores(scored, grid)
    qs = approx_quantiles(cells, "hotspot_score", TIER_CUTS, accuracy)
    q95, q80, q50 = (qs.select(f"q{i}").scalar() for i in range(3))
    return cells.select("grid_id", "hotspot_score", tier_of(F.col("hotspot_score"), q95, q80, q50).alias("tier"))


def hotspot_summary(hotspots: DataFrame) -> DataFrame:
    return hotspots.agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("tier") == "Critical").alias("critical"),
        F.count_if(F.col("tier") == "High").alias("high"),
        F.count_if(F.col("tier") == "Medium").alias("medium"),
        F.count_if(F.col("tier") == "Low").alias("low"),
        F.avg("persistence").alias("avg_persistence"),
    )


def hotspot_map_layer(hotspots: DataFrame, tiers=(), grid: float = GRID_DEG) -> DataFrame:
    """Cells of the chosen tiers (empty = all) at their snapped centre."""
    h = hotspots.filter(F.col("tier").isin(*tiers)) if tiers else hotspots
    return h.select(
        "grid_id",
        (F.col("cell_y") * F.lit(grid)).alias("lat"),
        (F.col("cell_x") * F.lit(grid)).alias("lon"),
        "tier", "hotspot_score", "total_viol",
    )
