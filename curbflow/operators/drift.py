"""How far the inputs of a model have moved away from the rows it learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.operators.encoding import category_text
from curbflow.operators.ranking import prefix_sums


def input_drift(rows: DataFrame, current: str, categories: list[str], numbers: list[str]) -> DataFrame:
    """(input, drift, unseen_share) per column, between the rows where ``current`` is true and all others.

    For a category, drift is half the sum of differences between the shares of its values, and
    unseen_share the share of current rows with a value that the others lack. For a number, it is the
    largest difference between the cumulative shares. A null is a category of its own, or the number 0.
    Both are null if there are no current or no other rows.

    All columns are counted in one pass. Numbers may have as many values as there are rows, so their
    running sums are taken over range partitions.
    """
    names = categories + numbers
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    values = [F.struct(F.lit(i).alias("i"), category_text(c).alias("text"), F.lit(None).cast("double").alias("number")) for i, c in enumerate(categories)]
    values += [F.struct(F.lit(len(categories) + i).alias("i"), F.lit(None).cast("string").alias("text"), number(c).alias("number")) for i, c in enumerate(numbers)]
    counted = (rows.select(F.col(current).cast("long").alias("now"), F.explode(F.array(*values)).alias("v")).groupBy("v.i", "v.text", "v.number")
               .agg(F.sum("now").alias("now"), F.sum(1 - F.col("now")).alias("then")).checkpoint())
    sizes = counted.where("i = 0").agg(F.sum("now").alias("now"), F.sum("then").alias("then")).first()
    inputs = rows.sparkSession.createDataFrame(list(enumerate(names)), "i int, input string")
    if not sizes["now"] or not sizes["then"]:
        return inputs.select("input", F.lit(None).cast("double").alias("drift"), F.lit(None).cast("double").alias("unseen_share"))

    gap = lambda now, then: F.abs(now / sizes["now"] - then / sizes["then"])
    moved = counted.where("text is not null").groupBy("i").agg(
        (F.sum(gap(F.col("now"), F.col("then"))) / 2).alias("drift"), (F.sum(F.when(F.col("then") == 0, F.col("now")).otherwise(0)) / sizes["now"]).alias("unseen_share"))
    # Every row counts once for each number, so the sums of the numbers before are known.
    before = F.col("i") - len(categories)
    shifted = prefix_sums(counted.where("number is not null"), ["i", "number"], ["now", "then"]).groupBy("i").agg(
        F.max(gap(F.col("now_cum") - before * sizes["now"], F.col("then_cum") - before * sizes["then"])).alias("drift"))
    return inputs.join(moved.unionByName(shifted, allowMissingColumns=True), "i").select("input", "drift", "unseen_share")
