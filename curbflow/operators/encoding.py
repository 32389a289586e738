"""Model B inputs: smoothed target encoding, dictionary codes and the reviewed-month filter."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.operators.scoring import dated
from curbflow.session import stored

SMOOTHING = 20.0
HELD_OUT_MONTH = 4  # labels of this month were mostly not yet reviewed at export time
CATEGORICAL_B = ("police_station", "vehicle_type", "offence_code", "center_code", "junction_name")


def model_b_rows(scored: DataFrame) -> DataFrame:
    """Dated tickets with the filled hour and month and the category texts Model B encodes."""
    return (
        dated(scored)
        .withColumn("hour", F.coalesce(F.col("hour_ist"), F.lit(0)))
        .withColumn("weekday", F.coalesce(F.col("weekday_num"), F.lit(0)))
        .withColumn("month_filled", F.coalesce(F.col("month"), F.lit(1)))
        .withColumn("weekend_flag", F.when(F.col("weekday") >= 5, F.lit(1)).otherwise(F.lit(0)))
        .withColumn("offence_code", F.to_json(F.col("offence_codes")))
        .withColumn("label", F.col("validated").cast("int"))
    )


def reviewed(rows: DataFrame) -> DataFrame:
    """Rows whose label is trustworthy: every month but the held-out one."""
    return rows.filter(F.col("month_filled") != HELD_OUT_MONTH)


def station_hour_encoding(train: DataFrame, smoothing: float = SMOOTHING):
    """(table, global mean): per (station, hour) (validated + k g) / (n + k), g the training mean.

    Both come from counts per station and hour, stored, so that the tickets are read once and the table is known to be small.
    """
    counts = stored(train.groupBy("police_station", "hour").agg(
        F.sum(F.col("validated").cast("double")).alias("_positive"), F.count("validated").alias("_known"), F.count(F.lit(1)).alias("_n")))
    g = counts.agg(F.try_divide(F.sum("_positive"), F.sum("_known"))).scalar()
    table = counts.filter(F.col("police_station").isNotNull()).select(
        "police_station", "hour", ((F.col("_positive") + F.lit(smoothing) * g) / (F.col("_n") + F.lit(smoothing))).alias("station_hour_te"))
    return table, g


def apply_station_hour(rows: DataFrame, table: DataFrame, g) -> DataFrame:
    """Attach the encoding; a key without training rows, or a null station, gets the global mean."""
    return rows.join(table, ["police_station", "hour"], "left").withColumn(
        "station_hour_te", F.coalesce(F.col("station_hour_te"), g))


def category_text(col: str):
    return F.coalesce(F.col(col).cast("string"), F.lit("None"))


def dictionaries(train: DataFrame, columns=CATEGORICAL_B) -> DataFrame:
    """(column_name, value, code): sorted 0-based codes of the distinct texts of each column.

    One distinct pass over the stacked (column, text) pairs; the numbering window is partitioned
    by column, so each partition holds one column's distinct values.
    """
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), category_text(c).alias("value")) for c in columns])).alias("_kv")
    ).select("_kv.*").distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return stacked.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def encode(rows: DataFrame, dicts: DataFrame, columns=CATEGORICAL_B) -> DataFrame:
    """Replace each category by its code; values missing from the dictionary get code 0.

    Each dictionary is bounded by the distinct values of its column (stations, junctions, centres,
    vehicle classes, offence lists), so it is joined as a broadcast only below Spark's size
    threshold and as a shuffle join otherwise.
    """
    out = rows
    for c in columns:
        d = dicts.filter(F.col("column_name") == c).select(F.col("value").alias("_v"), F.col("code").alias(f"{c}_code"))
        out = out.withColumn("_v", category_text(c)).join(d, "_v", "left").drop("_v").withColumn(
            f"{c}_code", F.coalesce(F.col(f"{c}_code"), F.lit(0)))
    return out


def ticket_encoder(train: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """(dictionaries, function that adds codes and station-hour rates to any rows), fitted on the training rows."""
    dicts = stored(dictionaries(train))
    table, g = station_hour_encoding(train)
    table = stored(table)
    return dicts, lambda rows: apply_station_hour(encode(rows, dicts), table, g)


FEATURES_B = [f"{c}_code" for c in CATEGORICAL_B] + [
    "latitude", "longitude", "hour", "weekday", "weekend_flag", "station_hour_te", "violation_richness"]
