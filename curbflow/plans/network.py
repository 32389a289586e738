"""Stage 2 jobs: centroids, radius pairs, spillover edges and centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.spatial import junction_centroids as centroids_op
from curbflow.operators.spatial import pairs_within_radius
from curbflow.operators.graph import corridors
from curbflow.operators.graph import spillover_edges as edges_op
from curbflow.operators.scoring import named_junctions
from curbflow.operators.timeseries import hourly_counts
from curbflow.plans.common import scored, spillover, standin_stress


def junction_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ticket position per named junction."""
    return centroids_op(scored(spark, data_dir))


def junction_pairs_within_radius(spark: SparkSession, data_dir: str, radius_m: float = 600.0) -> DataFrame:
    """Ordered pairs of distinct junctions within ``radius_m`` in UTM zone 43N metres."""
    return pairs_within_radius(centroids_op(scored(spark, data_dir)), radius_m)


def spillover_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed edges from higher to lower smoothed stress between junctions within 600 m."""
    s = scored(spark, data_dir)
    return edges_op(pairs_within_radius(centroids_op(s)), standin_stress(hourly_counts(s)))


def _centrality(spark: SparkSession, data_dir: str, fixed_rounds: int | None = None) -> DataFrame:
    s = scored(spark, data_dir)
    hourly = hourly_counts(s).checkpoint(eager=True)
    stress = standin_stress(hourly).checkpoint(eager=True)
    totals = hourly.groupBy("junction_name").agg(F.sum("count").alias("total_violations"))
    centroids, _, ranks = spillover(centroids_op(s).checkpoint(eager=True), stress, fixed_rounds=fixed_rounds)
    return (
        centroids.select("junction_name")
        .join(stress, "junction_name", "left")
        .join(totals, "junction_name", "left")
        .join(ranks, "junction_name", "left")
        .select(
            "junction_name",
            F.coalesce(F.col("stress"), F.lit(0.0)).alias("stress"),
            F.coalesce(F.col("total_violations"), F.lit(0)).cast("long").alias("total_violations"),
            "centrality",
        )
    )


def spillover_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of every junction with coordinates, with its stress and ticket total."""
    return _centrality(spark, data_dir)


def spillover_centrality_fixed_rounds(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    """The same after exactly ``rounds`` rounds, so that runs on other systems can be compared with it."""
    return _centrality(spark, data_dir, rounds)


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes, directed edges and the highest centrality of the spillover graph."""
    s = scored(spark, data_dir)
    stress = standin_stress(hourly_counts(s)).checkpoint(eager=True)
    _, edges, ranks = spillover(centroids_op(s).checkpoint(eager=True), stress)
    return ranks.agg(
        F.count(F.lit(1)).alias("nodes"),
        F.max("centrality").alias("max_centrality"),
    ).select("nodes", edges.agg(F.count(F.lit(1))).scalar().alias("edges"), "max_centrality")


def congestion_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Junctions that pass congestion on to each other, as areas to restrict or patrol as a whole.

    Of two junctions within the spillover radius, at least one passes congestion on to the other, so
    every such pair is a link.
    """
    s = scored(spark, data_dir).select("junction_name", "created_ts", "latitude", "longitude", "cis")
    junctions = named_junctions(s).groupBy("junction_name").agg(F.count(F.lit(1)).alias("tickets"), F.sum("cis").alias("total_cis"))
    junctions = junctions.join(standin_stress(hourly_counts(s)), "junction_name", "left").fillna(0.0, subset=["stress"]).checkpoint()
    pairs = pairs_within_radius(centroids_op(s).checkpoint())
    return corridors(junctions, pairs.select(F.col("junction_a").alias("a"), F.col("junction_b").alias("b")))
