"""The staged batch run: stages 0 to 7 from the raw export, in dependency order.

Every stage reads the stored outputs of earlier stages and writes its own under one run folder,
so stored tables, not lineage, carry work from stage to stage. A stage is complete when its
output folder holds Spark's ``_SUCCESS`` marker. ``run_stages(..., resume=True)`` reuses complete
outputs and redoes the rest, so an interrupted run ends with the same tables as an uninterrupted
one. The first failing stage stops the run with :class:`StageFailed`.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators import economics, hotspots, planning
from curbflow.operators.graph import pagerank, spillover_edges
from curbflow.operators.scoring import score_violations
from curbflow.operators.spatial import junction_centroids, pairs_within_radius
from curbflow.plans import models as model_jobs
from curbflow.plans.common import output_dir
from curbflow.sources.sinks import write_csv_report, write_graph, write_json_report, write_parquet
from curbflow.sources.tables import read_violations

NODE_SCHEMA = "id string, lat double, lon double, stress double, total_violations bigint, spillover_centrality double"
EDGE_SCHEMA = "source string, target string, distance_m double, weight double"


class StageFailed(RuntimeError):
    """A stage raised; the run stops there."""


def _finished_at(spark: SparkSession, path: str) -> int | None:
    """When the output at ``path`` was completed, in milliseconds; None if it wasn't."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).getModificationTime() if fs.exists(p) else None


def _p(out: str, name: str) -> str:
    return os.path.join(out, name)


def stage0_ingest(spark, data_dir, out):
    write_parquet(score_violations(read_violations(spark, data_dir)), _p(out, "scored"))


def _scored(spark, out) -> DataFrame:
    return spark.read.parquet(_p(out, "scored"))


def stage1_stress(spark, data_dir, out):
    write_parquet(model_jobs.junction_stress_table(_scored(spark, out)), _p(out, "junction_stress"))


def _stress(spark, out) -> DataFrame:
    return spark.read.parquet(_p(out, "junction_stress"))


def stage2_spillover(spark, data_dir, out):
    s = _scored(spark, out)
    st = _stress(spark, out).select("junction_name", F.col("predicted_stress_next_h").alias("stress"), "total_violations")
    cents = junction_centroids(s).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).checkpoint(eager=True)
    edges = spillover_edges(pairs_within_radius(cents), st).checkpoint(eager=True)
    nodes = cents.join(st, "junction_name", "left").select(
        F.col("junction_name").alias("id"), "lat", "lon", F.coalesce("stress", F.lit(0.0)).alias("stress"),
        F.coalesce("total_violations", F.lit(0)).cast("long").alias("total_violations"))
    ranks = pagerank(nodes, edges, "id")
    write_graph(nodes.join(ranks.withColumnRenamed("centrality", "spillover_centrality"), "id", "left"), edges,
                _p(out, "spillover_graph"))


def _graph(spark, out):
    nodes = spark.read.schema(NODE_SCHEMA).json(_p(out, "spillover_graph/nodes"))
    edges = spark.read.schema(EDGE_SCHEMA).json(_p(out, "spillover_graph/links"))
    return nodes, edges


def stage3_priorities(spark, data_dir, out):
    s = _scored(spark, out)
    st = _stress(spark, out).select("junction_name", F.col("predicted_stress_next_h").alias("stress"))
    nodes, _ = _graph(spark, out)
    cent = nodes.select(F.col("id").alias("junction_name"), F.col("spillover_centrality").alias("centrality"))
    pri = planning.priority_ranking(planning.junction_profile(s), st, cent).checkpoint(eager=True)
    zones = planning.top_zones(pri)
    tours = planning.patrol_tours(zones).checkpoint(eager=True)
    peaks = _stress(spark, out).select("junction_name", "historical_peak_stress")
    routed = planning.routed_priorities(pri, planning.officer_routes(tours, zones), peaks)
    write_parquet(routed, _p(out, "priorities"))
    write_csv_report(spark.read.parquet(_p(out, "priorities")), _p(out, "enforcement_priorities_csv"), ["rank"])


def _priorities(spark, out) -> DataFrame:
    return spark.read.parquet(_p(out, "priorities"))


def stage4_attribution(spark, data_dir, out):
    write_parquet(model_jobs.attribute_records(_scored(spark, out)), _p(out, "attribution"))


def stage5_policy(spark, data_dir, out):
    recs = spark.read.parquet(_p(out, "attribution"))
    scen = economics.top_zone_scenarios(_priorities(spark, out))
    write_json_report(economics.restriction_what_if(recs, scen), _p(out, "policy_report"), ["scenario_id"])


def stage6_anomalies(spark, data_dir, out):
    s = _scored(spark, out)
    _, tickets = model_jobs.forest_tables(s)
    write_parquet(tickets, _p(out, "anomaly_scores"))
    write_csv_report(hotspots.repeat_hotspots(s), _p(out, "repeat_locations"), ["hotspot_rank"])


def stage7_roi(spark, data_dir, out):
    s = _scored(spark, out)
    pri = _priorities(spark, out)
    roi = economics.junction_roi(s, pri).select(*economics.ROI_COLUMNS)
    write_csv_report(roi, _p(out, "roi_report"), ["roi_rank"])
    roster = planning.shift_roster(pri)
    write_json_report(roster.drop("day_order", "shift_order"), _p(out, "shift_schedule/shifts"),
                      ["day_order", "shift_order"])
    write_json_report(planning.roster_summary(roster), _p(out, "shift_schedule/summary"))


# (name, function, output folder that marks completion, stages whose outputs it reads)
STAGES: list[tuple[str, Callable, str, tuple[str, ...]]] = [
    ("ingest", stage0_ingest, "scored", ()),
    ("junction_stress", stage1_stress, "junction_stress", ("ingest",)),
    ("spillover", stage2_spillover, "spillover_graph/links", ("ingest", "junction_stress")),
    ("priorities", stage3_priorities, "enforcement_priorities_csv", ("ingest", "junction_stress", "spillover")),
    ("attribution", stage4_attribution, "attribution", ("ingest",)),
    ("policy", stage5_policy, "policy_report", ("priorities", "attribution")),
    ("anomalies_hotspots", stage6_anomalies, "repeat_locations", ("ingest",)),
    ("roi", stage7_roi, "shift_schedule/summary", ("ingest", "priorities")),
]


def _up_to_date(spark: SparkSession, out: str, marker: str, inputs: tuple[str, ...]) -> bool:
    """Whether a stage's output is complete and no older than the outputs it was made from."""
    finished = _finished_at(spark, _p(out, marker))
    made_from = [_finished_at(spark, _p(out, stage[2])) for stage in STAGES if stage[0] in inputs]
    return finished is not None and all(t is not None and t <= finished for t in made_from)


def run_stages(spark: SparkSession, data_dir: str, out: str, resume: bool = False, stop_after: str | None = None,
               only: list[str] | None = None) -> DataFrame:
    """Run the stages in order; returns (stage, output, status, seconds) per stage run or reused.

    With ``resume``, a stage is reused if its output is complete and none of its inputs was made anew since.
    """
    log = []
    for i, (name, fn, marker, inputs) in enumerate(STAGES):
        if only is not None and name not in only:
            continue
        target = _p(out, marker)
        if resume and _up_to_date(spark, out, marker, inputs):
            log.append((i, name, target, "reused", 0.0))
        else:
            t0 = time.time()
            try:
                fn(spark, data_dir, out)
            except Exception as exc:
                raise StageFailed(f"stage {i} ({name}) failed: {exc}") from exc
            log.append((i, name, target, "done", round(time.time() - t0, 3)))
        if stop_after == name:
            break
    return spark.createDataFrame(log, "stage int, name string, output string, status string, seconds double")


def full_batch_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stages 0 to 7 from the raw export into one run folder, stopping at the first failing stage."""
    return run_stages(spark, data_dir, output_dir(spark, "batch_run", out_dir))


def resume_after_stop(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      stop_after: str = "priorities") -> DataFrame:
    """Run until ``stop_after`` (an interruption), then restart with resume: completed outputs are
    reused and the remaining stages run, ending with the tables of an uninterrupted run."""
    out = output_dir(spark, "batch_run", out_dir)
    run_stages(spark, data_dir, out, stop_after=stop_after)
    return run_stages(spark, data_dir, out, resume=True)


def spillover_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage 2 with its inputs: the node-link graph written as JSON; returns the nodes."""
    out = output_dir(spark, "batch_run", out_dir)
    run_stages(spark, data_dir, out, only=["ingest", "junction_stress", "spillover"])
    nodes, _ = _graph(spark, out)
    return nodes


def anomaly_and_hotspots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage 6 with its input: anomaly table and hotspot report written; returns the ticket anomaly table."""
    out = output_dir(spark, "batch_run", out_dir)
    run_stages(spark, data_dir, out, only=["ingest", "anomalies_hotspots"])
    return spark.read.parquet(_p(out, "anomaly_scores")).select("violation_id", "anomaly_score", "is_anomaly")
