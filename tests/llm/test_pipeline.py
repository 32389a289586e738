"""The corpus pipeline, stage by stage and as a whole, on small made-up corpora."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string"


def _text(choose, words):
    return " ".join(choose.choice("the of and to in is was for it with as his on be at by had".split()) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose, junk (odd ids from 100 on), a near copy, repeated rows, nulls and columns named like results."""
    choose, folder = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: _text(choose, 80) if i < 100 or i % 2 == 0 else "$$$ ### %%% &&& " * 30 for i in range(200)}
    texts[300] = texts[0] + " And more."
    texts[301] = None
    rows = [(i, t, "en" if i % 3 else None, "s", len(t or ""), 7.0, "x") for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[1]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100 or i % 2 == 0)) for i in range(0, 200)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_decide_and_keep_the_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    good = corpus_pipeline.keep_good_documents(spark, docs, corpus)
    assert good.columns == docs.columns and good.where("score <> 7 or lang_pred <> 'x'").isEmpty()
    ids = {r[0] for r in good.select("doc_id").collect()}
    assert not ids & set(range(101, 200, 2)) and set(range(100)) <= ids

    known = corpus_pipeline.keep_known_languages(spark, good, corpus)
    assert known.columns == docs.columns and known.where("lang is null or lang <> 'en' or text is null").isEmpty()
    no_language = corpus_pipeline.keep_known_languages(spark, good.withColumn("lang", F.lit(None).cast("string")), corpus)
    assert no_language.count() == good.where("text is not null").count()

    single = corpus_pipeline.keep_one_of_each_group(spark, known, corpus)
    assert sorted(r[0] for r in single.select("doc_id").collect()) == sorted(ids - {300, 301})


def test_every_document_that_is_kept_is_packed(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} >= set(range(100))


def test_an_empty_corpus_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
