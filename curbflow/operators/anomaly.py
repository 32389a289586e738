"""Stage 6a: standardised ticket features, anomaly scores and flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.operators.quantiles import approx_quantiles, exact_quantile
from curbflow.session import stored

ANOMALY_FEATURES = ("cis", "vehicle_weight", "prox_score", "time_mult", "hour_ist", "weekday_num",
                    "near_junction", "near_crossing")
CONTAMINATION = 0.05


def feature_rows(scored: DataFrame, features=ANOMALY_FEATURES, keep=("violation_id",)) -> DataFrame:
    """The features and the columns to keep, stored: scalers, cutoffs and flags all read them, and scoring tickets is slow."""
    return stored(scored.select(*dict.fromkeys([*keep, *features])))


def z_scores(rows: DataFrame, features=ANOMALY_FEATURES) -> list[Column]:
    """z = (x - mean) / population std over ``rows``, nulls read as 0; a constant feature gives 0.

    Means and deviations are fitted in one aggregate pass and applied as constants, so the columns fit any table with the features.
    """
    x = {f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features}
    stats = rows.agg(*[F.avg(x[f]).alias(f"m_{f}") for f in features], *[F.stddev_pop(x[f]).alias(f"s_{f}") for f in features]).first()
    cols = []
    for f in features:
        m, sd = stats[f"m_{f}"], stats[f"s_{f}"]
        if sd is None or sd <= 0 or m is None:
            cols.append(F.lit(0.0).alias(f"z_{f}"))
        else:
            cols.append(((x[f] - F.lit(m)) / F.lit(sd)).alias(f"z_{f}"))
    return cols


def standardize(scored: DataFrame, features=ANOMALY_FEATURES, keep=("violation_id",)) -> DataFrame:
    """The features of every ticket as z scores over all tickets."""
    rows = feature_rows(scored, features, keep)
    return rows.select(*keep, *z_scores(rows, features))


def standin_scores(scored: DataFrame, features=ANOMALY_FEATURES, keep=("violation_id",)) -> DataFrame:
    """Sum of squared z-scores: a deterministic anomaly score used by checks and light reports."""
    z = standardize(scored, features, keep)
    total = None
    for f in features:
        term = F.col(f"z_{f}") * F.col(f"z_{f}")
        total = term if total is None else total + term
    return z.select(*keep, total.alias("score"))


def flag_above_quantile(scores: DataFrame, column: str = "score", contamination: float = CONTAMINATION,
                        of: DataFrame | None = None) -> DataFrame:
    """is_anomaly = score strictly above the exact (1 - contamination) quantile of all scores.

    ``of`` is a table with the same scores that costs less to read.
    """
    cutoff = exact_quantile(scores if of is None else of, column, 1.0 - contamination)
    return scores.withColumn("is_anomaly", F.coalesce(F.col(column) > cutoff, F.lit(False)))


def approx_cutoff(scores: DataFrame, column: str = "score", contamination: float = CONTAMINATION,
                  accuracy: int = 10000) -> DataFrame:
    """Approximate (1 - contamination) quantile of the scores and the rows strictly above it."""
    q = approx_quantiles(scores, column, [1.0 - contamination], accuracy).select("q0").scalar()
    return scores.agg(F.count_if(F.col(column) > q).alias("flagged")).select(q.alias("cutoff"), "flagged")
