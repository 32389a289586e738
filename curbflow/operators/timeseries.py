"""Stage 1: sparse hourly series per junction, stress profiles, smoothing and training windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.numeric import round_half_even
from curbflow.functions.timeparse import utc_hour_bucket
from curbflow.operators.scoring import named_junctions

SMOOTHING_ALPHA = 0.3
SEQUENCE_LENGTH = 8


def hourly_counts(scored: DataFrame) -> DataFrame:
    """Tickets per junction and UTC hour of creation; only observed hours, undated tickets dropped.

    Partial aggregation combines rows map-side, so the hot junction costs one row per hour per
    partition in the shuffle, not one row per ticket.
    """
    return (
        scored.filter(F.col("created_ts").isNotNull())
        .groupBy("junction_name", utc_hour_bucket(F.col("created_ts")).alias("hour_bucket"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def normalized_series(hourly: DataFrame) -> DataFrame:
    """Named junctions' hourly series divided by their own maximum, with position and length.

    The series table has one row per junction-hour, so windows partitioned by junction hold at
    most the hours of the covered period per task.
    """
    by_j = Window.partitionBy("junction_name")
    ordered = by_j.orderBy("hour_bucket")
    return (
        named_junctions(hourly)
        .withColumn("x", F.col("count") / F.max("count").over(by_j))
        .withColumn("i", F.row_number().over(ordered))
        .withColumn("n", F.count(F.lit(1)).over(by_j))
    )


def stress_profile(hourly: DataFrame) -> DataFrame:
    """Mean and peak normalised stress, total tickets and observed hours per named junction."""
    return normalized_series(hourly).groupBy("junction_name").agg(
        round_half_even(F.avg("x"), 4).alias("mean_stress"),
        round_half_even(F.max("x"), 4).alias("peak_stress"),
        F.sum("count").cast("long").alias("total_violations"),
        F.count(F.lit(1)).cast("long").alias("data_hours"),
    )


def smoothed_stress(hourly: DataFrame, alpha: float = SMOOTHING_ALPHA) -> DataFrame:
    """Exponential smoothing s1 = x1, s_i = alpha x_i + (1 - alpha) s_(i-1); last state clipped to [0, 1].

    The recursion has the closed form s_n = (1-a)^(n-1) x1 + sum_{i>=2} a (1-a)^(n-i) x_i, so it is
    one grouped sum instead of a sequential loop.
    """
    keep = 1.0 - alpha
    series = normalized_series(hourly)
    term = F.when(F.col("i") == 1, F.pow(F.lit(keep), F.col("n") - 1) * F.col("x")).otherwise(
        F.lit(alpha) * F.pow(F.lit(keep), F.col("n") - F.col("i")) * F.col("x")
    )
    return series.groupBy("junction_name").agg(
        round_half_even(F.least(F.greatest(F.sum(term), F.lit(0.0)), F.lit(1.0)), 4).alias("smoothed_stress"),
        F.count(F.lit(1)).cast("long").alias("data_hours"),
    )


def stress_sequences(hourly: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every run of ``length`` consecutive normalised values with the next value as target."""
    w = Window.partitionBy("junction_name").orderBy("hour_bucket").rowsBetween(-length, -1)
    return (
        normalized_series(hourly)
        .withColumn("window", F.collect_list(F.col("x").cast("float")).over(w))
        .filter(F.size("window") == length)
        .select(
            "junction_name",
            F.col("hour_bucket").alias("target_hour"),
            F.col("window").cast("array<float>").alias("window"),
            F.col("x").cast("float").alias("target"),
        )
    )


STRESS_TIERS = (("Low", 1, 0.0, 0.25), ("Medium", 2, 0.25, 0.5), ("High", 3, 0.5, 0.75), ("Critical", 4, 0.75, 1.01))


def stress_tier(stress):
    """Right-closed tiers: <= 0.25 Low, <= 0.5 Medium, <= 0.75 High, <= 1.01 Critical."""
    return (F.when(stress <= 0.25, F.lit("Low")).when(stress <= 0.5, F.lit("Medium"))
            .when(stress <= 0.75, F.lit("High")).when(stress <= 1.01, F.lit("Critical")))


def stress_tier_counts(stress_df: DataFrame, column: str = "smoothed_stress") -> DataFrame:
    """Junctions per stress tier; all four tiers always present."""
    counts = stress_df.groupBy(stress_tier(F.col(column)).alias("tier")).agg(F.count(F.lit(1)).alias("_n"))
    spark = stress_df.sparkSession
    tiers = spark.createDataFrame([(t, o) for t, o, _, _ in STRESS_TIERS], "tier string, tier_order int")
    return tiers.join(counts, "tier", "left").select(
        "tier", "tier_order", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("junctions")
    )
