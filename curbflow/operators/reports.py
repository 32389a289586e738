"""Report tables behind the dashboard views: counts, top-k lists, pivots, histograms and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.timeparse import utc_date
from curbflow.operators.ranking import top_k

DAY_ORDER = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def violations_by_hour(raw_or_scored: DataFrame) -> DataFrame:
    return (raw_or_scored.filter(F.col("hour_ist").isNotNull()).groupBy("hour_ist")
            .agg(F.count(F.lit(1)).alias("count")))


def top_vehicle_types(scored: DataFrame, k: int = 10) -> DataFrame:
    counts = scored.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.col("count").desc(), F.col("vehicle_type")], k).select("rank", "vehicle_type", "count")


def cis_day_hour_pivot(scored: DataFrame) -> DataFrame:
    """Mean cis by weekday (rows, Monday first) and local hour (columns h00..h23)."""
    days = F.create_map(*[x for i, d in enumerate(DAY_ORDER) for x in (F.lit(d), F.lit(i + 1))])
    rows = scored.filter(F.col("day_of_week").isin(*DAY_ORDER) & F.col("hour_ist").isNotNull())
    wide = rows.groupBy("day_of_week").pivot("hour_ist", list(range(24))).agg(F.avg("cis"))
    return wide.select(
        "day_of_week",
        days[F.col("day_of_week")].cast("int").alias("day_order"),
        *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)],
    ).orderBy("day_order")


def score_histogram(df: DataFrame, column: str = "cis", bins: int = 60) -> DataFrame:
    """Equal-width histogram over [min, max]; the last bin holds the maximum; empty bins have count 0."""
    vals = df.filter(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("v"))
    lo = vals.agg(F.min("v")).scalar()
    hi = vals.agg(F.max("v")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    idx = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - lo) / width), F.lit(bins - 1))).cast("int")
    counts = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    spark = df.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (lo + F.col("bin") * width).alias("lower"),
        (lo + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("count"),
    )


def top_stations(scored: DataFrame, k: int = 10) -> DataFrame:
    g = scored.filter(F.col("police_station").isNotNull()).groupBy("police_station").agg(
        F.count(F.lit(1)).alias("violations"), F.avg("cis").alias("avg_cis"))
    return top_k(g, [F.col("violations").desc(), F.col("police_station")], k).select(
        "rank", "police_station", "violations", "avg_cis")


def record_slice(scored: DataFrame, vehicles=None, hours=(0, 23), day_type: str = "all") -> DataFrame:
    """Tickets of chosen vehicle types, an inclusive hour range and a day type (all, weekday, weekend).

    ``vehicles=None`` means the six alphabetically first distinct types, an empty list means all.
    """
    if vehicles is None:
        first6 = (scored.select("vehicle_type").distinct().orderBy("vehicle_type").limit(6)
                  .agg(F.collect_list("vehicle_type")).scalar())
        keep = F.array_contains(first6, F.col("vehicle_type"))
    elif len(vehicles) == 0:
        keep = F.lit(True)
    else:
        keep = F.col("vehicle_type").isin(*vehicles)
    h1, h2 = hours
    cond = keep & F.col("hour_ist").between(h1, h2)
    if day_type == "weekday":
        cond = cond & (F.col("weekend") == 0)
    elif day_type == "weekend":
        cond = cond & (F.col("weekend") == 1)
    return scored.filter(F.coalesce(cond, F.lit(False))).select("violation_id", "vehicle_type", "hour_ist", "weekend", "cis")


def seeded_sample(df: DataFrame, n: int = 8000, seed: int = 42, key: str = "violation_id") -> DataFrame:
    """Exactly min(n, rows) rows, uniform without replacement, fixed by the seed and the rows.

    Rows are ordered by a seeded hash of the key and the number of the copy, and the first n are kept:
    a distributed top-n (per-partition heaps), so the choice does not depend on partitioning and
    copies of a row are drawn independently.
    """
    copy = F.row_number().over(Window.partitionBy(key).orderBy(F.lit(1)))
    return df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key), copy)).orderBy("_h", key).limit(n).drop("_h")


def dataset_profile(scored: DataFrame) -> DataFrame:
    """Rows, dated rows, date range, named rows, and size and validated rate of April against other months."""
    dated = F.col("created_ts").isNotNull()
    month = F.coalesce(F.col("month"), F.lit(1))
    april = dated & (month == 4)
    other = dated & (month != 4)
    v = F.col("validated").cast("double")
    d = utc_date(F.col("created_ts"))
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(dated).alias("dated_rows"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.count_if(dated & (F.col("junction_name") != "No Junction")).alias("named_rows"),
        F.count_if(april).alias("april_rows"),
        F.avg(F.when(april, v)).alias("april_validated_rate"),
        F.count_if(other).alias("other_rows"),
        F.avg(F.when(other, v)).alias("other_validated_rate"),
    )


def driver_label(scored: DataFrame) -> DataFrame:
    """Rule-based main congestion driver per ticket, valued by its cis (first matching rule)."""
    wk = F.coalesce(F.col("weekend"), F.lit(0))
    pk = F.coalesce(F.col("peak_hour"), F.lit(0))
    nj = F.col("near_junction")
    label = (
        F.when(wk == 1, F.lit("weekend_pattern"))
        .when((nj == 1) & (pk == 0), F.lit("junction_proximity"))
        .when(F.col("vehicle_weight") >= 2.0,
              F.when(nj == 1, F.lit("heavy_vehicle + junction")).otherwise(F.lit("heavy_vehicle")))
        .when(pk == 1, F.when(nj == 1, F.lit("peak_hour + junction")).otherwise(F.lit("peak_hour")))
        .otherwise(F.lit("time_of_day"))
    )
    return scored.withColumn("top_driver", label).withColumn("driver_value", F.col("cis"))


def driver_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("top_driver").agg(F.count(F.lit(1)).alias("count"))
