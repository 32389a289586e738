"""Stage 1 jobs: hourly series, stress profiles and forecasts per junction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.ranking import top_k
from curbflow.operators.timeseries import (hourly_counts, smoothed_stress, stress_profile,
                                           stress_tier_counts)
from curbflow.operators.timeseries import stress_sequences as sequences_op
from curbflow.plans.common import scored


def hourly_junction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per junction and UTC creation hour, observed hours only."""
    return hourly_counts(scored(spark, data_dir))


def junction_stress_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and peak normalised stress, total tickets and observed hours per junction."""
    return stress_profile(hourly_counts(scored(spark, data_dir)))


def smoothed_stress_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential smoothing (alpha 0.3) of each junction's normalised hourly series."""
    return smoothed_stress(hourly_counts(scored(spark, data_dir)))


def stress_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training windows of 8 normalised values and the next value, per junction."""
    return sequences_op(hourly_counts(scored(spark, data_dir)))


def top_stressed_junctions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k junctions with the highest smoothed stress forecast."""
    hourly = hourly_counts(scored(spark, data_dir))
    joined = smoothed_stress(hourly).join(stress_profile(hourly).select("junction_name", "total_violations"),
                                          "junction_name")
    return top_k(joined, [F.col("smoothed_stress").desc(), F.col("junction_name")], k).select(
        "rank", "junction_name", "smoothed_stress", "total_violations")


def stress_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Junctions per right-closed stress tier."""
    return stress_tier_counts(smoothed_stress(hourly_counts(scored(spark, data_dir))))


def junction_stress_forecast_fallback_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The junction stress table with the smoothing forecast for every junction: repeatable, and nothing is trained."""
    hourly = hourly_counts(scored(spark, data_dir)).checkpoint()
    forecast = smoothed_stress(hourly).select("junction_name", "smoothed_stress")
    return stress_profile(hourly).join(forecast, "junction_name").select(
        "junction_name", F.col("smoothed_stress").alias("predicted_stress_next_h"), F.col("mean_stress").alias("historical_mean_stress"),
        F.col("peak_stress").alias("historical_peak_stress"), "total_violations", "data_hours")
