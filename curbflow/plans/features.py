"""Stage 4 feature jobs: Model A's hourly table and the forecast attachment to tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.numeric import round_half_even
from curbflow.operators import features as ops
from curbflow.operators import metrics
from curbflow.operators.ranking import top_k
from curbflow.plans.common import scored
from curbflow.session import stored

KEY = list(ops.KEY)


def rich_junction_records(spark: SparkSession, data_dir: str, min_records: int = ops.MIN_JUNCTION_RECORDS) -> DataFrame:
    """Dated tickets of junctions with at least ``min_records`` dated tickets."""
    return ops.rich_junction_records(scored(spark, data_dir), min_records).select("violation_id", "junction_name", "cis")


def _profile(spark, data_dir, min_records=ops.MIN_JUNCTION_RECORDS):
    return ops.hourly_record_profile(ops.rich_junction_records(scored(spark, data_dir), min_records))


def hourly_record_profile(spark: SparkSession, data_dir: str, min_records: int = ops.MIN_JUNCTION_RECORDS) -> DataFrame:
    """Count, heavy share, mean weight and first position, weekday and month per junction, date and hour."""
    return _profile(spark, data_dir, min_records)


def _grid(spark, data_dir, min_records=ops.MIN_JUNCTION_RECORDS):
    profile = stored(_profile(spark, data_dir, min_records))
    return ops.dense_grid(profile), profile


def dense_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled grid: busy junctions x every date of the range x 24 hours."""
    grid, _ = _grid(spark, data_dir)
    return grid.select(*KEY, "count", "days_since_start")


def filled_hourly_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptors carried into empty hours: forward fill, then backward fill, per junction."""
    grid, _ = _grid(spark, data_dir)
    return ops.fill_descriptors(grid).select(*KEY, *ops.DESCRIPTORS)


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags, trailing means, trailing deviation and the seasonal mean per junction hour."""
    grid, _ = _grid(spark, data_dir)
    cols = [f"lag{k}" for k in ops.LAGS] + [f"roll{k}" for k in ops.ROLLS] + ["roll_std6", "lag168_roll3"]
    return ops.lag_rolling(grid).select(*KEY, *cols)


def ewm_count_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted mean (span 6) of all earlier hourly counts."""
    grid, _ = _grid(spark, data_dir)
    return ops.ewm_feature(grid).select(*KEY, "ewm6")


def daily_count_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile rank of each grid row's count among all junction hours of its date."""
    grid, _ = _grid(spark, data_dir)
    return ops.daily_count_rank(grid).select(*KEY, "count_rank")


def _signal(spark, data_dir):
    grid, _ = _grid(spark, data_dir)
    return stored(ops.signal_filter(ops.lag_rolling(grid)))


def signal_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid hours with a ticket now, an hour ago, a day ago or in the last 24 hours."""
    return _signal(spark, data_dir).select(*KEY, "count", "lag1", "lag24", "roll24")


def time_split_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0.8 quantile of the signal rows' dates, and the train and test row counts."""
    sig = _signal(spark, data_dir)
    cutoff = ops.split_cutoff(sig)
    return sig.agg(
        F.count_if(ops.date_instant() <= cutoff).alias("train_rows"),
        F.count_if(ops.date_instant() > cutoff).alias("test_rows"),
    ).select(cutoff.alias("cutoff"), "train_rows", "test_rows")


def junction_hour_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-period mean count per (junction, hour) and (junction, weekday) on every signal row."""
    grid, _ = _grid(spark, data_dir)
    filled = ops.lag_rolling(ops.fill_descriptors(grid, ("weekday",)))
    sig = stored(ops.signal_filter(filled).select(*KEY, "count", "weekday", "roll24"))
    enc = ops.target_encodings(sig, ops.split_cutoff(sig))
    return enc.select(*KEY, "junc_hour_mean", "junc_dow_mean")


def hourly_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model A's full training table: signal rows with every feature, the count and the split."""
    feats = [c for c in ops.FEATURES_A if c not in KEY]
    return ops.hourly_feature_table(scored(spark, data_dir)).select(*KEY, "count", "split", *feats)


def standin_hourly_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal rows with the trailing 24-hour mean as the prediction (clipped at 0) and the split."""
    sig = _signal(spark, data_dir)
    cutoff = ops.split_cutoff(sig)
    return sig.withColumn("prediction", F.greatest(F.col("roll24"), F.lit(0.0))).withColumn(
        "split", F.when(ops.date_instant() <= cutoff, F.lit("train")).otherwise(F.lit("test")))


def _attachment(spark, data_dir):
    s = scored(spark, data_dir)
    pred = standin_hourly_predictions(spark, data_dir).withColumn(
        "predicted_count", round_half_even(F.col("prediction"), 1))
    return ops.attach_predictions(s, pred)


def forecast_attachment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated ticket with its hour's prediction and congestion percentage."""
    return _attachment(spark, data_dir).select("violation_id", *KEY, "predicted_count", "count", "congestion_pct")


def forecast_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean positive predicted hourly count per local hour over attributed tickets."""
    a = _attachment(spark, data_dir).filter(F.col("predicted_count") > 0)
    return a.groupBy("hour").agg(F.avg("predicted_count").alias("avg_predicted"))


def congestion_by_vehicle(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """The k vehicle types with the highest mean congestion percentage."""
    g = _attachment(spark, data_dir).groupBy("vehicle_type").agg(F.avg("congestion_pct").alias("avg_congestion_pct"))
    return top_k(g, [F.col("avg_congestion_pct").desc(), F.col("vehicle_type")], k).select(
        "rank", "vehicle_type", "avg_congestion_pct")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-period MAE, RMSE and R^2 of the trailing-mean prediction."""
    test = standin_hourly_predictions(spark, data_dir).filter(F.col("split") == "test")
    return metrics.regression_metrics(test)


def naive_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of the training mean, lag1 and roll24 on test rows, and the prediction's improvement over each."""
    rows = standin_hourly_predictions(spark, data_dir).checkpoint(eager=True)
    return baseline_table(rows, "prediction")


def baseline_table(rows: DataFrame, prediction: str) -> DataFrame:
    train_mean = rows.filter(F.col("split") == "train").agg(F.avg("count")).scalar()
    test = rows.filter(F.col("split") == "test")
    agg = test.agg(
        F.avg(F.abs(F.col("count") - train_mean)).alias("train_mean"),
        F.avg(F.abs(F.col("count") - F.col("lag1"))).alias("lag1"),
        F.avg(F.abs(F.col("count") - F.col("roll24"))).alias("roll24"),
        F.avg(F.abs(F.col("count") - F.col(prediction))).alias("_model"),
    )
    long = agg.unpivot(["_model"], ["train_mean", "lag1", "roll24"], "baseline", "baseline_mae")
    return long.select(
        "baseline", "baseline_mae", F.col("_model").alias("model_mae"),
        F.when(F.col("baseline_mae") != 0, (F.col("baseline_mae") - F.col("_model")) / F.col("baseline_mae") * 100)
        .alias("improvement_pct"),
    )


def error_by_count_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-period MAE of the trailing-mean prediction by true-count bucket."""
    test = standin_hourly_predictions(spark, data_dir).filter(F.col("split") == "test")
    return metrics.error_by_bucket(test)
