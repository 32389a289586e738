"""Stage 2 graph: directed spillover edges and weighted PageRank centrality.

The graph is kept as two DataFrames, nodes and edges. PageRank runs several rounds in one job, each a
join and a grouped sum over the edges; only sums over all nodes reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.numeric import round_half_even
from curbflow.session import ensure_checkpoint_dir

DAMPING = 0.85
MAX_ROUNDS = 100
ROUNDS_PER_JOB = 10
TOLERANCE = 1e-6


def spillover_edges(pairs: DataFrame, stress: DataFrame, stress_col: str = "stress") -> DataFrame:
    """Edges source -> target for nearby pairs where stress(source) >= stress(target).

    ``stress`` has (junction_name, <stress_col>); a junction without a value has stress 0.
    distance_m is rounded to 1 place and weight = 1 / (d + 1) to 6 places, both from the exact d.
    """
    s = stress.select(F.col("junction_name").alias("_j"), F.col(stress_col).alias("_s"))
    sa = s.select(F.col("_j").alias("junction_a"), F.col("_s").alias("_sa"))
    sb = s.select(F.col("_j").alias("junction_b"), F.col("_s").alias("_sb"))
    e = pairs.join(sa, "junction_a", "left").join(sb, "junction_b", "left")
    e = e.filter(F.coalesce(F.col("_sa"), F.lit(0.0)) >= F.coalesce(F.col("_sb"), F.lit(0.0)))
    return e.select(
        F.col("junction_a").alias("source"),
        F.col("junction_b").alias("target"),
        round_half_even(F.col("distance_m"), 1).alias("distance_m"),
        round_half_even(F.lit(1.0) / (F.col("distance_m") + F.lit(1.0)), 6).alias("weight"),
    )


def pagerank(nodes: DataFrame, edges: DataFrame, node_col: str = "id", damping: float = DAMPING,
             max_rounds: int = MAX_ROUNDS, tol: float = TOLERANCE,
             fixed_rounds: int | None = None) -> DataFrame:
    """Weighted PageRank with uniform start and teleport, and dangling mass spread evenly.

    Out-weights are normalised per source. The result is that of the first round whose L1 change is
    below N * tol, or of round ``max_rounds``; ``fixed_rounds`` takes exactly that many instead.
    Returns (``node_col``, centrality).

    What a round adds evenly to all nodes depends on a sum over the nodes, which would need a job for
    each round. But rounds are linear: each node keeps what reaches it when one unit starts at every
    node and moves 0, 1, 2 ... steps. All ranks are weighted sums of these parts, and the weights
    follow from their totals. So several rounds run in one job, each a join and an aggregate.
    """
    ids = nodes.select(F.col(node_col).alias("node")).distinct()
    n_nodes = ids.count()
    if n_nodes == 0:
        return nodes.sparkSession.createDataFrame([], f"{node_col} string, centrality double")
    out_w = edges.groupBy("source").agg(F.sum("weight").alias("_ow"))
    moves = edges.join(out_w, "source").select("source", F.col("target").alias("node"), (F.lit(damping) * F.col("weight") / F.col("_ow")).alias("p"))
    # Each node also passes its own parts on to itself.
    keeps = ids.select(F.col("node").alias("source"), "node", F.lit(None).cast("double").alias("p"))
    steps = moves.join(ids, "node", "left_semi").select("source", "node", "p").unionByName(keeps).checkpoint(eager=True)
    parts = ids.join(out_w.select(F.col("source").alias("node"), F.lit(False).alias("_out")), "node", "left").select(
        "node", F.col("_out").isNull().alias("dangling"), F.array(F.lit(1.0)).alias("parts"))

    last = fixed_rounds if fixed_rounds is not None else max_rounds
    weights, done = [[1.0 / n_nodes]], 0
    while done < last:
        ahead = min(ROUNDS_PER_JOB, last - done)
        for _ in range(ahead):
            own = F.col("p").isNull()
            parts = (steps.join(parts.withColumnRenamed("node", "source"), "source").groupBy("node").agg(
                F.first(F.when(own, F.struct("dangling", "parts")), ignorenulls=True).alias("_own"),
                F.sum(F.when(own, 0.0).otherwise(F.col("p") * F.element_at("parts", -1))).alias("_next"))
                .select("node", "_own.dangling", F.array_append("_own.parts", F.col("_next")).alias("parts")))
        parts = parts.checkpoint(eager=True)
        done += ahead
        totals = parts.where("dangling").agg(*[F.sum(F.col("parts")[k]) for k in range(done)]).first()
        while len(weights) <= done:
            held = sum(w * (t or 0.0) for w, t in zip(weights[-1], totals))
            weights.append([(1.0 - damping + damping * held) / n_nodes, *weights[-1]])
        if fixed_rounds is None:
            rounds = range(done - ahead + 1, done + 1)
            changes = parts.agg(*[F.sum(F.abs(_weighted(weights[r]) - _weighted(weights[r - 1]))) for r in rounds]).first()
            settled = [r for r, change in zip(rounds, changes) if change < n_nodes * tol]
            if settled:
                last = done = settled[0]
    return parts.select(F.col("node").alias(node_col), _weighted(weights[last]).alias("centrality"))


def _weighted(weights: list[float]) -> Column:
    """The sum of a node's first parts, each times its weight."""
    pairs = F.zip_with(F.slice("parts", 1, len(weights)), F.array(*[F.lit(w) for w in weights]), lambda part, weight: part * weight)
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b); a component is named by its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node
    near it, until only stars are left; the number of rounds grows with the logarithm of the size.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
        before = state
        both = stars.union(stars.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        stars = smaller.union(lowest).distinct().checkpoint()


def corridors(junctions: DataFrame, links: DataFrame) -> DataFrame:
    """Groups of junctions that chains of ``links`` (a, b) connect, with their tickets and the junction that is worst off.

    ``junctions`` has junction_name, tickets, total_cis and stress, one row each, and is read several
    times. A junction without links is a corridor of its own. The worst off is the one with the highest
    stress; ties go to more tickets, then to the smaller name.
    """
    members = connected_components(links).select(F.col("node").alias("junction_name"), "component")
    worst = F.struct(-F.col("stress"), -F.col("tickets"), "junction_name")
    total = junctions.agg(F.sum("total_cis")).scalar()
    return (junctions.join(members, "junction_name", "left").groupBy(F.coalesce("component", "junction_name").alias("corridor"))
            .agg(F.count(F.lit(1)).alias("junctions"), F.sum("tickets").alias("tickets"), F.sum("total_cis").alias("total_cis"),
                 F.min_by("junction_name", worst).alias("source_junction"))
            .withColumn("cis_share", F.try_divide("total_cis", total))
            .select("corridor", "junctions", "tickets", "total_cis", "cis_share", "source_junction"))
