"""Per-ticket jobs (stage 0) and the simple ticket reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.timeparse import (hour_cos, hour_sin, iso_week, iso_year, parse_utc_timestamp, peak_flag,
                                          utc_date, utc_hour_bucket)
from curbflow.operators import reports
from curbflow.operators.economics import collection_rate as collection_rate_op
from curbflow.operators.scoring import IMPACT_COLUMNS, SCORED_COLUMNS, add_fines, parse_offence_lists, score_violations
from curbflow.plans.common import output_dir, scored
from curbflow.sources.sinks import write_parquet
from curbflow.sources.tables import read_violations, read_violations_csv


def scored_violations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage 0: read the export with its declared schema, score every ticket and overwrite the scored table.

    The written table is read back, so later steps start from stored data, not from the lineage.
    """
    path = output_dir(spark, "scored", out_dir)
    write_parquet(score_violations(read_violations(spark, data_dir)), path)
    return spark.read.parquet(path).select(*SCORED_COLUMNS)


def scored_from_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Stage 0 from a raw CSV export: score every record and overwrite the scored table."""
    path = output_dir(spark, "scored", out_dir)
    write_parquet(score_violations(read_violations_csv(spark, csv_path)), path)
    return spark.read.parquet(path).select(*SCORED_COLUMNS)


def record_impact_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised vehicle and junction, weight, location flags, proximity, time factor and cis per ticket."""
    return scored(spark, data_dir).select(*IMPACT_COLUMNS)


def offence_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offence and offence-code list text parsed into arrays, and offences per ticket."""
    return parse_offence_lists(read_violations(spark, data_dir))


def record_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed UTC creation time, hour bucket, UTC date, ISO week and filled calendar inputs per ticket."""
    raw = read_violations(spark, data_dir)
    ts = parse_utc_timestamp("created_datetime")
    df = raw.select("violation_id", ts.alias("created_ts"), "hour_ist", "weekday_num", "month")
    d = utc_date(F.col("created_ts"))
    hour = F.coalesce(F.col("hour_ist"), F.lit(0))
    weekday = F.coalesce(F.col("weekday_num"), F.lit(0))
    return df.select(
        "violation_id",
        "created_ts",
        utc_hour_bucket(F.col("created_ts")).alias("hour_bucket"),
        d.alias("utc_date"),
        iso_year(d).alias("iso_year"),
        iso_week(d).alias("iso_week"),
        hour.alias("hour"),
        weekday.alias("weekday"),
        F.coalesce(F.col("month"), F.lit(1)).alias("month_filled"),
        F.when(weekday >= 5, F.lit(1)).otherwise(F.lit(0)).alias("weekend_flag"),
        peak_flag(hour).alias("peak_flag"),
        hour_sin(hour).alias("hour_sin"),
        hour_cos(hour).alias("hour_cos"),
    )


def violation_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest scheduled fine matched by any offence of each ticket."""
    return add_fines(scored(spark, data_dir)).select("violation_id", "fine_amount")


def collection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forwarded share of all tickets and the expected collection rate (clamped to 0.3-0.9)."""
    return collection_rate_op(scored(spark, data_dir))


def record_driver_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based main congestion driver of every ticket, valued by its cis."""
    return reports.driver_label(scored(spark, data_dir)).select("violation_id", "top_driver", "driver_value")


def driver_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated tickets per congestion-driver label."""
    s = scored(spark, data_dir).filter(F.col("created_ts").isNotNull())
    return reports.driver_counts(reports.driver_label(s))


def record_slice(spark: SparkSession, data_dir: str, vehicles=None, hours=(0, 23), day_type: str = "all") -> DataFrame:
    """Dashboard filter by vehicle types, hour range and day type."""
    return reports.record_slice(scored(spark, data_dir), vehicles, hours, day_type)


def seeded_sample(spark: SparkSession, data_dir: str, n: int = 8000, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of exactly min(n, rows) scored tickets for the maps."""
    return reports.seeded_sample(scored(spark, data_dir), n, seed).select("violation_id", "latitude", "longitude", "cis")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the export."""
    return reports.dataset_profile(scored(spark, data_dir))


def violations_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per local hour of day."""
    return reports.violations_by_hour(read_violations(spark, data_dir))


def top_vehicle_types(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent normalised vehicle types."""
    return reports.top_vehicle_types(scored(spark, data_dir), k)


def cis_day_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean impact by weekday and local hour, Monday first."""
    return reports.cis_day_hour_pivot(scored(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    """Equal-width histogram of cis."""
    return reports.score_histogram(scored(spark, data_dir), "cis", bins)


def top_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k stations with most tickets and their mean impact."""
    return reports.top_stations(scored(spark, data_dir), k)
