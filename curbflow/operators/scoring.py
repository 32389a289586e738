"""Stage 0: per-ticket parsing and the congestion impact score (CIS)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.numeric import round_half_even
from curbflow.functions.scoring import fine_amount, proximity_score, time_multiplier, vehicle_weight
from curbflow.functions.text import (
    any_item_contains,
    near_junction_flag,
    normalize_junction,
    normalize_vehicle,
    parse_list_text,
    validated_flag,
)
from curbflow.functions.timeparse import parse_utc_timestamp

SCORED_COLUMNS = [
    "violation_id", "created_ts", "latitude", "longitude", "junction_name", "vehicle_type",
    "violation_types", "offence_codes", "police_station", "center_code", "hour_ist", "weekday_num",
    "month", "weekend", "peak_hour", "vehicle_weight", "near_junction", "near_crossing", "main_road",
    "prox_score", "time_mult", "cis", "validated",
]

IMPACT_COLUMNS = [
    "violation_id", "junction_name", "vehicle_type", "vehicle_weight", "near_junction", "near_crossing",
    "main_road", "prox_score", "time_mult", "cis",
]


def parse_offence_lists(raw: DataFrame) -> DataFrame:
    """violation_type and offence_code list text -> arrays, plus the number of offences per ticket."""
    return raw.select(
        "violation_id",
        parse_list_text("violation_type").alias("violation_types"),
        parse_list_text("offence_code").alias("offence_codes"),
    ).withColumn("violation_richness", F.size("violation_types").cast("int"))


def add_impact_columns(df: DataFrame) -> DataFrame:
    """Vehicle weight, location flags, proximity score and time multiplier of normalised rows."""
    return (
        df.withColumn("vehicle_weight", vehicle_weight(F.col("vehicle_type")))
        .withColumn("near_junction", near_junction_flag(F.col("junction_name")))
        .withColumn("near_crossing", any_item_contains(F.col("violation_types"), "CROSSING"))
        .withColumn("main_road", any_item_contains(F.col("violation_types"), "MAIN ROAD"))
        .withColumn("prox_score", proximity_score(F.col("near_junction"), F.col("near_crossing"), F.col("main_road")))
        .withColumn("time_mult", time_multiplier(F.col("hour_ist"), F.col("weekend")))
    )


def add_cis(df: DataFrame) -> DataFrame:
    """cis = raw / max(raw) * 10 at 4 places, raw = prox_score * vehicle_weight * time_mult.

    The maximum over the whole table is a scalar subquery: Catalyst runs it once as a pruned
    aggregate and inlines the value, so nothing is collected by hand and no join is needed.
    """
    raw = F.col("prox_score") * F.col("vehicle_weight") * F.col("time_mult")
    with_raw = df.withColumn("_raw_cis", raw)
    raw_max = with_raw.agg(F.max("_raw_cis")).scalar()
    return with_raw.withColumn("cis", round_half_even(F.col("_raw_cis") / raw_max * F.lit(10.0), 4)).drop("_raw_cis")


def score_violations(raw: DataFrame, keep_extra: bool = True) -> DataFrame:
    """Raw export rows -> scored rows, one per input row (repeats stay).

    Extra columns kept when ``keep_extra`` is true: ``day_of_week``, ``violation_richness``.
    """
    base = raw.select(
        "violation_id",
        parse_utc_timestamp("created_datetime").alias("created_ts"),
        "latitude",
        "longitude",
        normalize_junction("junction_name").alias("junction_name"),
        normalize_vehicle("vehicle_type").alias("vehicle_type"),
        parse_list_text("violation_type").alias("violation_types"),
        parse_list_text("offence_code").alias("offence_codes"),
        "police_station",
        "center_code",
        "hour_ist",
        "weekday_num",
        "month",
        "weekend",
        "peak_hour",
        "day_of_week",
        validated_flag("data_sent_to_scita").alias("validated"),
    )
    scored = add_cis(add_impact_columns(base))
    cols = list(SCORED_COLUMNS)
    if keep_extra:
        scored = scored.withColumn("violation_richness", F.size("violation_types").cast("int"))
        cols += ["day_of_week", "violation_richness"]
    return scored.select(*cols)


def add_fines(scored: DataFrame) -> DataFrame:
    """The fine each ticket carries: the largest scheduled fine matched by any offence."""
    return scored.withColumn("fine_amount", fine_amount(F.col("violation_types")))


def dated(scored: DataFrame) -> DataFrame:
    """Tickets with a valid creation time."""
    return scored.filter(F.col("created_ts").isNotNull())


def named_junctions(df: DataFrame, column: str = "junction_name") -> DataFrame:
    """Drop the exact 'No Junction' sentinel; other names, even blank ones, stay junctions."""
    return df.filter(F.col(column) != F.lit("No Junction"))
