"""Stage 4a: Model A's dense hourly table per busy junction, with descriptors, lags, ranks and encodings.

The dense grid has one row per junction, date and hour, so its size is junctions x days x 24: it
grows with the number of busy junctions and the covered period, not with the ticket volume. Every
window below is partitioned by junction (or by date for the daily rank) over that grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.numeric import round_half_even
from curbflow.functions.timeparse import hour_cos, hour_sin, peak_flag, utc_date
from curbflow.operators.quantiles import exact_quantile
from curbflow.operators.scoring import dated, named_junctions
from curbflow.session import group_parallelism, stored

MIN_JUNCTION_RECORDS = 500
DESCRIPTORS = ("heavy_pct", "avg_weight", "lat", "lon", "weekday", "month")
LAGS = (1, 2, 24, 48, 168)
ROLLS = (3, 6, 24, 48)
EWM_SPAN = 6
EWM_HORIZON = 128  # weights (5/7)^i below 1e-18 beyond this many rows are dropped
EWM_BLOCK = 8
SEASONAL_FROM, SEASONAL_TO = 168, 671
TRAIN_QUANTILE = 0.8
KEY = ("junction_name", "date", "hour")
SERIES_TASKS_PER_CORE = 4


def rich_junction_records(scored: DataFrame, min_records: int = MIN_JUNCTION_RECORDS) -> DataFrame:
    """Dated tickets of named junctions with at least ``min_records`` dated tickets (a semi-join)."""
    d = named_junctions(dated(scored))
    rich = d.groupBy("junction_name").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_records)
    # one row per busy junction, so the tickets needn't be shuffled to it
    return d.join(F.broadcast(rich.select("junction_name")), "junction_name", "left_semi")


def _first_by_id(col: str):
    """Value of the earliest ticket (smallest violation_id) that has a non-null value."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("violation_id")))


def hourly_record_profile(rich: DataFrame) -> DataFrame:
    """Per junction, UTC date and local hour: count, heavy share, mean weight, first position, weekday, month."""
    rows = (
        rich.withColumn("date", utc_date(F.col("created_ts")))
        .withColumn("hour", F.coalesce(F.col("hour_ist"), F.lit(0)))
        .withColumn("weekday", F.coalesce(F.col("weekday_num"), F.lit(0)))
        .withColumn("month", F.coalesce(F.col("month"), F.lit(1)))
    )
    return rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg((F.col("vehicle_weight") >= 2.0).cast("double")).alias("heavy_pct"),
        F.avg("vehicle_weight").alias("avg_weight"),
        _first_by_id("latitude").alias("lat"),
        _first_by_id("longitude").alias("lon"),
        _first_by_id("weekday").alias("weekday"),
        _first_by_id("month").alias("month"),
    )


def dense_grid(profile: DataFrame) -> DataFrame:
    """Every profiled junction x every date of the global range x hours 0-23; missing counts are 0.

    The date range is two scalar subqueries; each junction row generates its own dates and hours with
    ``explode``. The series are dealt out by junction over many tasks, as a short list of junctions
    makes a large grid. Profiled hours go with them and are merged there, so that the grid moves once.
    """
    lo = profile.agg(F.min("date")).scalar()
    hi = profile.agg(F.max("date")).scalar()
    described = [f for f in profile.schema.fields if f.name not in KEY]
    empty = (
        profile.select("junction_name").distinct().select("junction_name", F.explode(F.sequence(lo, hi)).alias("date"))
        .select("junction_name", "date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
        .select(*KEY, *[F.lit(None).cast(f.dataType).alias(f.name) for f in described])
    )
    known = profile.filter(F.col("hour").between(0, 23)).select(*empty.columns)
    series = empty.union(known).repartition(SERIES_TASKS_PER_CORE * group_parallelism(profile.sparkSession), "junction_name")
    # An hour has at most one row with values, beside its empty one.
    filled = series.groupBy(*KEY).agg(*[F.max(f.name).alias(f.name) for f in described])
    return filled.withColumns({"count": F.coalesce(F.col("count"), F.lit(0)).cast("long"), "days_since_start": F.datediff(F.col("date"), lo)})


def _w():
    return Window.partitionBy("junction_name").orderBy("date", "hour")


def fill_descriptors(grid: DataFrame, columns=DESCRIPTORS) -> DataFrame:
    """Forward fill, then backward fill, each descriptor within its junction in time order.

    Both fills look back, the second one in reversed order, so that time grows with the length of a series.
    """
    fwd = _w().rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy("junction_name").orderBy(F.desc("date"), F.desc("hour")).rowsBetween(Window.unboundedPreceding, 0)
    return grid.withColumns({c: F.coalesce(F.last(c, ignorenulls=True).over(fwd), F.last(c, ignorenulls=True).over(bwd)) for c in columns})


def lag_rolling(grid: DataFrame) -> DataFrame:
    """Lags, trailing means, trailing deviation and the seasonal mean of earlier hours of the same junction.

    Means are differences of running sums, so each row reads two values however long the window is.
    """
    w = _w()
    w6 = w.rowsBetween(-6, -1)
    out = grid.withColumns({f"lag{k}": F.lag("count", k, 0).over(w).cast("long") for k in LAGS} | {
        "roll_std6": F.when(F.count("count").over(w6) >= 2, F.stddev_samp("count").over(w6)).otherwise(F.lit(0.0)),
        "_cum": F.sum("count").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_i": F.row_number().over(w),
    })

    def mean_back(nearest: int, farthest: int):
        """Mean count of the existing rows so many rows back, 0 if there are none."""
        total = F.lag("_cum", nearest, 0).over(w) - F.lag("_cum", farthest + 1, 0).over(w)
        rows = F.least(F.col("_i") - nearest, F.lit(farthest - nearest + 1))
        return F.when(rows > 0, total / F.greatest(rows, F.lit(1))).otherwise(F.lit(0.0))

    means = {f"roll{k}": mean_back(1, k) for k in ROLLS} | {"lag168_roll3": mean_back(SEASONAL_FROM, SEASONAL_TO)}
    return out.withColumns(means).drop("_cum", "_i")


def ewm_feature(grid: DataFrame, span: int = EWM_SPAN) -> DataFrame:
    """Exponentially weighted mean (adjusted form) of all earlier counts, r = 1 - 2 / (span + 1).

    The weighted sum over EWM_HORIZON rows is made of sums over EWM_BLOCK rows, so that a row reads few others.
    """
    r, w = 1.0 - 2.0 / (span + 1.0), _w()
    block = sum((F.lag("count", k + 1, 0).over(w) * F.lit(r ** k) for k in range(EWM_BLOCK)), F.lit(0.0))
    out = grid.withColumns({"_block": block, "_before": F.row_number().over(w) - 1})
    total = sum((F.lag("_block", k, 0.0).over(w) * F.lit(r ** k) for k in range(EWM_BLOCK, EWM_HORIZON, EWM_BLOCK)), F.col("_block"))
    weights = (F.lit(1.0) - F.pow(F.lit(r), F.least(F.col("_before"), F.lit(EWM_HORIZON)))) / F.lit(1.0 - r)
    return out.withColumn("ewm6", F.when(F.col("_before") > 0, total / F.greatest(weights, F.lit(1.0))).otherwise(F.lit(0.0))).drop("_block", "_before")


def daily_count_rank(grid: DataFrame) -> DataFrame:
    """Average-tie percentile rank of count among all junction hours of the same date.

    Ranks follow from how often each count occurs on a date. That table is short, as few different
    counts fit into a day's tickets, so it goes to the grid and the grid's rows stay where they are.
    """
    tallies = grid.groupBy("date", "count").agg(F.count(F.lit(1)).alias("_t"))
    by_date = Window.partitionBy("date")
    first = F.sum("_t").over(by_date.orderBy("count")) - F.col("_t") + 1
    ranks = tallies.select("date", "count", ((first + (F.col("_t") - 1) / 2.0) / F.sum("_t").over(by_date)).alias("count_rank"))
    return grid.join(F.broadcast(ranks), ["date", "count"], "left").select(*grid.columns, "count_rank")


def signal_filter(df: DataFrame) -> DataFrame:
    """Hours with a ticket now, an hour ago, a day ago or in the last 24 hours."""
    return df.filter((F.col("count") > 0) | (F.col("lag1") > 0) | (F.col("lag24") > 0) | (F.col("roll24") > 0))


def date_instant(col: str = "date"):
    return F.timestamp_seconds(F.unix_date(F.col(col)).cast("long") * 86400)


def split_cutoff(signal: DataFrame, q: float = TRAIN_QUANTILE):
    """Scalar-subquery timestamp: the q-quantile of the row dates (as midnight instants), interpolated."""
    secs = signal.select((F.unix_date(F.col("date")).cast("double") * 86400.0).alias("_s"))
    return F.timestamp_micros((exact_quantile(secs, "_s", q) * 1e6).cast("long"))


def training_means(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mean count per (junction, hour) and per (junction, weekday) of training rows."""
    return (train.groupBy("junction_name", "hour").agg(F.avg("count").alias("junc_hour_mean")),
            train.groupBy("junction_name", "weekday").agg(F.avg("count").alias("junc_dow_mean")))


def attach_means(signal: DataFrame, by_hour: DataFrame, by_weekday: DataFrame) -> DataFrame:
    """Attach training means; unseen keys get roll24.

    There are at most 24 means for each busy junction, so they go to the rows, which stay where they are.
    """
    return (
        signal.join(F.broadcast(by_hour), ["junction_name", "hour"], "left")
        .join(F.broadcast(by_weekday), ["junction_name", "weekday"], "left")
        .withColumn("junc_hour_mean", F.coalesce(F.col("junc_hour_mean"), F.col("roll24")))
        .withColumn("junc_dow_mean", F.coalesce(F.col("junc_dow_mean"), F.col("roll24")))
    )


def target_encodings(signal: DataFrame, cutoff) -> DataFrame:
    """Training-period mean count per (junction, hour) and (junction, weekday); unseen keys get roll24."""
    return attach_means(signal, *training_means(signal.filter(date_instant() <= cutoff)))


def calendar_features(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("weekend", F.when(F.col("weekday") >= 5, F.lit(1)).otherwise(F.lit(0)))
        .withColumn("peak_hour", peak_flag(F.col("hour")))
        .withColumn("day_of_month", F.dayofmonth("date"))
        .withColumn("hour_sin", hour_sin(F.col("hour")))
        .withColumn("hour_cos", hour_cos(F.col("hour")))
    )


def junction_codes(grid: DataFrame) -> DataFrame:
    """Sorted 0-based codes of the grid's junction names (a dictionary of at most the busy junctions)."""
    names = grid.select("junction_name").distinct()
    return names.withColumn("junction_code", (F.row_number().over(Window.orderBy("junction_name")) - 1).cast("int"))


FEATURES_A = [
    "hour", "hour_sin", "hour_cos", "weekday", "month", "weekend", "peak_hour", "day_of_month", "days_since_start",
    "junction_code", "lat", "lon", "count_rank", "heavy_pct", "avg_weight", "lag1", "lag2", "lag24", "lag48",
    "lag168", "roll3", "roll6", "roll24", "roll48", "roll_std6", "ewm6", "lag168_roll3", "junc_hour_mean",
    "junc_dow_mean",
]


def dense_features(scored: DataFrame, min_records: int = MIN_JUNCTION_RECORDS) -> DataFrame:
    """Every hour of the dense grid with its descriptors, lags, rolling statistics and daily rank."""
    profile = stored(hourly_record_profile(rich_junction_records(scored, min_records)))
    return ewm_feature(lag_rolling(fill_descriptors(daily_count_rank(dense_grid(profile)))))


def hourly_feature_table(scored: DataFrame, min_records: int = MIN_JUNCTION_RECORDS) -> DataFrame:
    """Signal rows of the dense grid with all Model A features, the count and the train/test split.

    Signal rows are stored once; what each read adds comes from their own columns and short stored tables.
    """
    signal = stored(signal_filter(dense_features(scored, min_records)))
    found = signal.sparkSession.range(1).select(F.unix_micros(split_cutoff(signal)).alias("cutoff")).first()["cutoff"]
    cutoff = F.timestamp_micros(F.lit(found).cast("long"))
    means = [stored(m) for m in training_means(signal.filter(date_instant() <= cutoff))]
    # every junction of the grid has an hour with tickets, so it has signal rows
    codes = stored(junction_codes(signal))
    table = calendar_features(attach_means(signal, *means)).join(F.broadcast(codes), "junction_name", "left")
    return table.withColumn("split", F.when(date_instant() <= cutoff, F.lit("train")).otherwise(F.lit("test")))


def attach_predictions(scored: DataFrame, hourly: DataFrame, prediction: str = "predicted_count") -> DataFrame:
    """Attach an hourly prediction to every dated ticket by (junction, UTC date, local hour).

    congestion_pct = round(prediction / max(M, 1) x 100, 2), M the largest prediction over matched
    tickets; unmatched tickets get prediction 0 and a null count.
    """
    recs = dated(scored).withColumn("date", utc_date(F.col("created_ts"))).withColumn(
        "hour", F.coalesce(F.col("hour_ist"), F.lit(0)))
    h = hourly.select(*KEY, F.col(prediction).alias("_p"), F.col("count"))
    joined = recs.join(h, list(KEY), "left")
    m = joined.agg(F.max("_p")).scalar()
    return joined.withColumn("predicted_count", F.coalesce(F.col("_p"), F.lit(0.0))).withColumn(
        "congestion_pct",
        round_half_even(F.col("predicted_count") / F.greatest(F.coalesce(m, F.lit(0.0)), F.lit(1.0)) * F.lit(100.0), 2),
    ).drop("_p")
