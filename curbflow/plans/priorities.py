"""Stage 3 jobs: junction profiles, priorities, patrol tours, officer routes and the weekly roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.timeparse import utc_date
from curbflow.operators import economics, hotspots, planning
from curbflow.operators.anomaly import flag_above_quantile, standin_scores
from curbflow.operators.demand_roster import demand_roster
from curbflow.operators.scoring import dated, named_junctions
from curbflow.operators.timeseries import hourly_counts, stress_profile
from curbflow.plans.common import output_dir, scored, spillover, standin_stress
from curbflow.sources.sinks import write_csv_report


def priorities_from_scored(s: DataFrame, stress: DataFrame | None = None) -> DataFrame:
    """Priority ranking of a scored table with the given stress, smoothed stress by default.

    Only tables with one row per junction are stored; the tickets are read and aggregated, never written.
    """
    profile = planning.junction_profile(s).checkpoint(eager=True)
    stress = (stress if stress is not None else standin_stress(hourly_counts(s))).checkpoint(eager=True)
    _, _, ranks = spillover(profile, stress)
    return planning.priority_ranking(profile, stress, ranks).checkpoint(eager=True)


def junction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean impact, count, centroid, latest ticket time and validated share per junction."""
    return planning.junction_profile(scored(spark, data_dir))


def recency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How recent each junction's latest ticket is relative to the newest junction, 0-1."""
    return planning.recency_scores(planning.junction_profile(scored(spark, data_dir))).select(
        "junction_name", "age_h", "recency_score")


def priority_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforcement priority per junction, ranked."""
    return priorities_from_scored(scored(spark, data_dir))


def zone_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Haversine km between all ordered pairs of the top 15 zones."""
    zones = planning.top_zones(priority_ranking(spark, data_dir))
    return planning.zone_distance_matrix(zones).select("zone_a", "zone_b", "km")


def planned_routes(priorities: DataFrame, territory: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Tours over the top zones and officers' routes, for the city or for each value of a ``territory`` column."""
    zones = planning.top_zones(priorities, territory_col=territory)
    tours = planning.patrol_tours(zones).checkpoint(eager=True)
    return tours, planning.officer_routes(tours, zones)


def _tour_and_routes(spark: SparkSession, data_dir: str):
    pri = priority_ranking(spark, data_dir)
    return pri, *planned_routes(pri)


def patrol_tour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visiting order over the top 15 zones: nearest neighbour from rank 1, improved by 2-opt."""
    _, tours, _ = _tour_and_routes(spark, data_dir)
    return tours.select("position", "junction_name", "leg_km")


def officer_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tour cut into consecutive chunks for 3 officers, with route length and hours."""
    _, _, routes = _tour_and_routes(spark, data_dir)
    return routes.drop("territory")


def routed_priorities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stage-3 priority table with patrol stop, officer and route km; written as CSV by rank."""
    pri, _, routes = _tour_and_routes(spark, data_dir)
    table = planning.routed_priorities(pri, routes).checkpoint(eager=True)
    write_csv_report(table, output_dir(spark, "enforcement_priorities", out_dir), ["rank"])
    return table.select("junction_name", "rank", "priority_score", "patrol_stop", "officer_assigned", "route_km").orderBy("rank")


def priority_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four raw score inputs of the top 15 zones, in long form."""
    return planning.priority_components(priority_ranking(spark, data_dir))


def shift_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly shift roster over the ranked zones."""
    return planning.shift_roster(priority_ranking(spark, data_dir)).drop("day_order", "shift_order")


def roster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts, mean officers per shift and peak shifts of the roster."""
    return planning.roster_summary(planning.shift_roster(priority_ranking(spark, data_dir)))


def roster_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Officers per shift and weekday, wide."""
    return planning.roster_pivot(planning.shift_roster(priority_ranking(spark, data_dir))).orderBy(
        "shift_order").drop("shift_order")


def enforcement_priorities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage 3: ranked priorities, a patrol tour over the top 15 split among 3 officers; writes the table."""
    return routed_priorities(spark, data_dir, out_dir)


def station_patrol_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every police station, its top 15 zones in visiting order, split among 3 officers.

    A junction belongs to the station that wrote most of its tickets. Stations are planned side by side.
    """
    s = scored(spark, data_dir)
    pri = priorities_from_scored(s)
    stations = named_junctions(s).groupBy("junction_name").agg(F.mode("police_station", True).alias("police_station"))
    zones = pri.where("lat is not null and lon is not null").join(stations, "junction_name").where("police_station is not null")
    tours, routes = planned_routes(zones, "police_station")
    return (routes.join(tours.select("territory", "junction_name", "position"), ["territory", "junction_name"]).join(pri.select("junction_name", "rank"), "junction_name")
            .select(F.col("territory").alias("police_station"), "position", "officer_id", "stop", "junction_name", "rank", "route_km", "est_hours"))


def junction_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per junction with its priority, stress, patrol, spillover, hotspots, anomalies and return.

    Everything is reduced to one row per junction before it is joined. Writes the priority table with
    each junction's peak stress.
    """
    s = scored(spark, data_dir)
    hourly = hourly_counts(s).checkpoint()
    stress = standin_stress(hourly).checkpoint()
    profile = planning.junction_profile(s).checkpoint()
    _, edges, ranks = spillover(profile, stress)
    pri = planning.priority_ranking(profile, stress, ranks).checkpoint()
    past = stress_profile(hourly).select("junction_name", F.col("mean_stress").alias("historical_mean_stress"), F.col("peak_stress").alias("historical_peak_stress"))
    table = planning.routed_priorities(pri, planned_routes(pri)[1], past).checkpoint()
    write_csv_report(table.drop("historical_mean_stress"), output_dir(spark, "enforcement_priorities", out_dir), ["rank"])

    count = lambda rows, column, name: rows.groupBy(F.col(column).alias("junction_name")).agg(F.count(F.lit(1)).alias(name))
    flagged = named_junctions(flag_above_quantile(standin_scores(s, keep=("junction_name",)))).where("is_anomaly")
    critical = hotspots.repeat_hotspots(s).where("tier = 'Critical'").select("grid_id")
    held = named_junctions(hotspots.grid_cells(s)).select("junction_name", "grid_id").distinct().join(critical, "grid_id")
    counts = {"spill_out": count(edges, "source", "spill_out"), "spill_in": count(edges, "target", "spill_in"),
              "flagged": count(flagged, "junction_name", "flagged"), "critical_cells": count(held, "junction_name", "critical_cells")}
    for counted in counts.values():
        table = table.join(counted, "junction_name", "left")
    table = table.join(economics.junction_roi(s).select("junction_name", "roi_ratio", "roi_rank"), "junction_name", "left").fillna(0, subset=list(counts))
    return table.select("junction_name", "rank", "priority_score", "historical_mean_stress", "historical_peak_stress", "centrality",
                        "officer_assigned", "patrol_stop", *counts, "roi_ratio", "roi_rank")


def week_ahead_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many officers each shift of next week needs and which junctions they cover, beside last week's plan and tickets."""
    tickets = named_junctions(dated(scored(spark, data_dir))).select(
        "junction_name", utc_date(F.col("created_ts")).alias("date"), F.coalesce("hour_ist", F.lit(0)).alias("hour"))
    return demand_roster(tickets)
