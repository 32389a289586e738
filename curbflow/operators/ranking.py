"""Ordinal ranks, top-k and prefix sums.

Three sizes of input are handled differently:

* top-k with a small k: ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``, a per-partition
  heap merged at the end, so only k rows per partition move;
* key-level tables whose size is bounded by the number of junctions or stations: a global
  ``row_number`` window;
* tables that grow with the data (cells, tickets, distinct scores): a range-partitioned sort, a
  position inside each partition and per-partition offsets from a tiny broadcast table, so no single
  task ever holds the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.session import stored


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def rank_small(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """1-based ordinal rank over a key-level table (size bounded by the number of keys)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*_cols(order))).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, name: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with a 1-based rank; the order must include a tie-breaker."""
    head = df.orderBy(*_cols(order)).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*_cols(order))).cast("int"))


def _with_partition_positions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-sort and tag each row with its partition id and position inside the partition."""
    ordered = df.orderBy(*_cols(order))
    return (
        ordered.withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
        .drop("_mid")
    )


def distributed_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """1-based global row number for a large table without a single-partition window.

    The sorted table is stored once, compressed by column, in the session's checkpoint folder,
    so that the per-partition counts and the numbered rows come from the same sort.
    """
    tagged = stored(_with_partition_positions(df, order))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"),
    )
    # one row per partition of the sort: bounded by the partition count, never by the data
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, (F.col("_off") + F.col("_pos") + 1)).drop("_pid", "_pos", "_off")


def prefix_sums(df: DataFrame, order: Sequence[Column | str], sums: Sequence[str], suffix: str = "_cum") -> DataFrame:
    """Running sums of ``sums`` columns in ``order`` (inclusive), computed per range partition plus offsets."""
    tagged = stored(_with_partition_positions(df, order))
    w_local = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    local = tagged
    for c in sums:
        local = local.withColumn(c + "_local", F.sum(c).over(w_local))
    totals = tagged.groupBy("_pid").agg(*[F.sum(c).alias(c + "_ptot") for c in sums])
    w_prev = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(c + "_ptot").over(w_prev), F.lit(0)).alias(c + "_off")
                                      for c in sums])
    out = local.join(F.broadcast(offsets), "_pid")
    for c in sums:
        out = out.withColumn(c + suffix, F.col(c + "_local") + F.col(c + "_off"))
    return out.drop("_pid", "_pos", *[c + "_local" for c in sums], *[c + "_off" for c in sums])
