"""Inputs shared by the named jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.graph import pagerank, spillover_edges
from curbflow.operators.scoring import score_violations
from curbflow.operators.spatial import pairs_within_radius
from curbflow.operators.timeseries import smoothed_stress
from curbflow.session import scratch_dir
from curbflow.sources.tables import read_violations


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored ticket table of a data folder (stage 0 without writing)."""
    return score_violations(read_violations(spark, data_dir))


def output_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Where a job writes its report: ``out_dir`` if given, else a fresh folder for this run."""
    if out_dir:
        return out_dir
    return scratch_dir(spark, os.path.join("reports", f"{name}-{uuid.uuid4().hex[:12]}"))


def standin_stress(hourly: DataFrame) -> DataFrame:
    """Smoothed stress per named junction as (junction_name, stress): the fallback forecast."""
    return smoothed_stress(hourly).select("junction_name", F.col("smoothed_stress").alias("stress"))


def spillover(junctions: DataFrame, stress: DataFrame, radius_m: float = 600.0, fixed_rounds: int | None = None):
    """(nodes, edges, centrality) of the spillover graph for a stress table (junction_name, stress).

    ``junctions`` (junction_name, lat, lon) is read several times, so pass a stored table.
    """
    centroids = junctions.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    pairs = pairs_within_radius(centroids, radius_m)
    edges = spillover_edges(pairs, stress).checkpoint(eager=True)
    nodes = centroids.select(F.col("junction_name").alias("id"), "lat", "lon")
    ranks = pagerank(nodes, edges, "id", fixed_rounds=fixed_rounds)
    return centroids, edges, ranks.select(F.col("id").alias("junction_name"), "centrality")
