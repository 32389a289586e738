"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_fold(column: str, folds: int) -> Column:
    """The fold of an id: CRC-32 of its decimal text modulo ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds


def sample_per_label(labels: DataFrame, docs: DataFrame, label: str, rows: int) -> DataFrame:
    """(label, text) of up to ``rows`` documents of each label, drawn by a hash of doc_id.

    ``labels`` holds doc_id and the label column. Rows without label, id or text are left out.
    """
    order = Window.partitionBy("_label").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (labels.select("doc_id", F.col(label).alias("_label")).dropna()
           .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= rows))
    # At most ``rows`` ids for each label, so they fit every executor.
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    return texts.join(F.broadcast(ids), "doc_id").select(F.col("_label").alias("label"), "text")
