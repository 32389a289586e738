"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. All stages but the last return the columns of the
documents table (doc_id, text, lang, source, n_chars); the last returns each document's place in
the packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.llm.common import read_table, tokenizer_file
from curbflow.llm.language import DIMENSIONS, document_languages
from curbflow.llm.packing import packed_documents
from curbflow.llm.pseudonyms import pseudonymised, session_key
from curbflow.llm.quality import learn_quality, score_quality
from curbflow.llm.similarity_join import similar_documents
from curbflow.session import ensure_checkpoint_dir

CHANCE = DIMENSIONS ** -0.5  # the cosine of two unrelated profiles, by size


def _beside(docs: DataFrame) -> DataFrame:
    """doc_id, text and the other columns in one, so that no name clashes with what a stage finds out."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def _columns(docs: DataFrame, names: list[str]) -> DataFrame:
    return docs.select(*[F.col(c) if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in names])


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality network, fitted to the labels of ``data_dir``, rejects."""
    weights = learn_quality(read_table(spark, data_dir, "labels"), docs)
    return _columns(score_quality(_beside(docs), weights).where("predicted = 1"), docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those no nearer to any language than chance; fill in a missing ``lang``.

    If no document has a ``lang``, all with letters stay.
    """
    found = document_languages(_beside(docs), docs)
    kept = found.where(F.coalesce(F.col("cosine") > CHANCE, F.col("text").rlike(r"\p{L}")))
    language = F.coalesce(F.col("others.lang"), F.when(F.col("cosine").isNotNull(), F.col("lang_pred")))
    return _columns(kept.withColumn("others", F.col("others").withField("lang", language)), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share 80 percent of their runs of five words, keep the one with the smallest id.

    Of rows with equal id and text, one stays. Rows without an id stay unless they repeat.
    """
    copies = similar_documents(docs, words=5, percent=80).where("component_id < doc_id").select("doc_id").distinct()
    same_id = Window.partitionBy("doc_id").orderBy("text")
    return (docs.join(copies, "doc_id", "left_anti")
            .withColumn("_before", F.lag(F.struct("text")).over(same_id))
            .where(F.col("_before").isNull() | ~F.col("_before.text").eqNullSafe(F.col("text"))).select(docs.columns))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data and secrets."""
    return pseudonymised(docs, session_key(spark)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packed_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is stored in the shared folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
