"""Exact and approximate quantiles that stay distributed.

Exact quantiles pre-aggregate to (value, count) pairs first, so the map side combines repeated
values and the final ``percentile`` buffer holds one entry per distinct value, not per row.
Scores built from discrete ticket attributes have few distinct values even at very large scale.
When a column is continuous and huge, the approximate variants use ``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> DataFrame:
    """One row with columns q0, q1, ...: linear-interpolated quantiles (pandas' default method)."""
    counted = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    return counted.agg(*[F.percentile(F.col("_v"), float(p), F.col("_n")).alias(f"q{i}") for i, p in enumerate(probs)])


def exact_quantile(df: DataFrame, column: str, prob: float) -> Column:
    """Scalar-subquery column holding one exact quantile."""
    return exact_quantiles(df, column, [prob]).select("q0").scalar()


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """One row with columns q0, q1, ...: Greenwald-Khanna approximations with rank error about 1/accuracy."""
    arr = F.percentile_approx(F.col(column), [float(p) for p in probs], accuracy)
    return df.agg(arr.alias("_qs")).select(*[F.col("_qs")[i].alias(f"q{i}") for i in range(len(probs))])
