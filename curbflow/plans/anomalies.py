"""Stage 6 anomaly jobs and the overview KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators import anomaly as ops
from curbflow.operators import hotspots
from curbflow.operators.ranking import top_k
from curbflow.operators.timeseries import hourly_counts, stress_profile
from curbflow.plans.common import scored


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight anomaly features of every ticket as population z-scores."""
    return ops.standardize(scored(spark, data_dir))


def _flags(s: DataFrame) -> DataFrame:
    keep = ("violation_id", "junction_name", "vehicle_type", "hour_ist", "cis")
    return ops.flag_above_quantile(ops.standin_scores(s, keep=keep))


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-z anomaly score per ticket and whether it lies strictly above the 95th percentile."""
    return _flags(scored(spark, data_dir)).select("violation_id", "score", "is_anomaly")


def approx_anomaly_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 95th-percentile cutoff of the anomaly score and the tickets above it."""
    return ops.approx_cutoff(ops.standin_scores(scored(spark, data_dir)))


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, flagged tickets, flagged share and highest score."""
    f = _flags(scored(spark, data_dir))
    return f.agg(F.count(F.lit(1)).alias("total"), F.count_if("is_anomaly").alias("flagged"),
                 F.max("score").alias("max_score")).select(
        "total", "flagged", (F.col("flagged") / F.col("total")).alias("rate"), "max_score")


def anomalies_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged tickets per local hour."""
    f = _flags(scored(spark, data_dir))
    return f.filter(F.col("is_anomaly") & F.col("hour_ist").isNotNull()).groupBy("hour_ist").agg(
        F.count(F.lit(1)).alias("flagged"))


def top_anomalous_junctions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k junctions with most flagged tickets, with mean score and mean impact of those tickets."""
    f = _flags(scored(spark, data_dir)).filter("is_anomaly")
    g = f.groupBy("junction_name").agg(F.count(F.lit(1)).alias("flagged"), F.avg("score").alias("avg_score"),
                                       F.avg("cis").alias("avg_cis"))
    return top_k(g, [F.col("flagged").desc(), F.col("junction_name")], k).select(
        "rank", "junction_name", "flagged", "avg_score", "avg_cis")


def top_anomalous_records(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The k tickets with the highest anomaly score."""
    f = _flags(scored(spark, data_dir))
    return top_k(f, [F.col("score").desc(), F.col("violation_id")], k).select(
        "rank", "violation_id", "junction_name", "vehicle_type", "hour_ist", "cis", "score")


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview: tickets, stressed junctions, mean impact, peak share, anomaly rate, critical cells."""
    s = scored(spark, data_dir).checkpoint(eager=True)
    named = stress_profile(hourly_counts(s)).agg(F.count(F.lit(1))).scalar()
    rate = _flags(s).agg(F.avg(F.col("is_anomaly").cast("double"))).scalar()
    critical = hotspots.repeat_hotspots(s).agg(F.count_if(F.col("tier") == "Critical")).scalar()
    return s.agg(
        F.count(F.lit(1)).alias("records"), F.avg("cis").alias("avg_cis"), F.avg("peak_hour").alias("peak_share")
    ).select("records", named.alias("named_junctions"), "avg_cis", "peak_share", rate.alias("anomaly_rate"),
             critical.alias("critical_hotspots"))
