"""Numeric helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int = 0) -> Column:
    """Round to ``places`` decimals, ties to even, the way numpy and pandas round.

    The value is scaled, rounded with ``rint`` and scaled back, so 0.125 -> 0.12 at two places.
    Spark's ``round`` rounds half up and ``bround`` works on the decimal expansion; neither
    matches numpy on binary fractions.
    """
    c = F.col(col) if isinstance(col, str) else col
    if places == 0:
        return F.rint(c)
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def clip(col: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; null stays null."""
    return F.when(col.isNull(), None).otherwise(F.least(F.greatest(col, F.lit(lo)), F.lit(hi)))


def minmax_norm(col: Column, lo: Column, hi: Column, eps: float = 1e-9) -> Column:
    """(x - min) / (max - min + eps); a constant column maps to 0."""
    return (col - lo) / (hi - lo + F.lit(eps))
