"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound into one vector by
multiplying the letters' vectors after permuting (rotating) them by their position. The vectors of
all runs of a text are bundled (added up) into its profile. Languages are prototypes bundled from
labelled texts; a text takes the language whose prototype is nearest by cosine.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm.common import map_rows, read_table, text_slices
from curbflow.llm.labelled_sample import hash_fold, sample_per_label

DIMENSIONS = 512
LETTERS = 64  # 0 is any other character, a to z have their own number, other letters share the rest
TEXTS_PER_LANGUAGE = 400
SHARPNESS = 12.0
UNKNOWN = "und"
HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2


@lru_cache(maxsize=1)
def _letter_numbers() -> np.ndarray:
    numbers = np.array([27 + code % (LETTERS - 27) if chr(code).isalpha() else 0 for code in range(sys.maxunicode + 1)], np.uint8)
    numbers[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return numbers


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))


def profiles(texts: list[str], block: int = 64) -> np.ndarray:
    """The unit-length profile of each whole text; a text without letters has the zero vector."""
    lowered = [f" {t.lower()} " for t in texts]
    letters = _letter_numbers()[np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    runs = np.flatnonzero((b > 0) & (owner[:-2] == owner[2:]))
    codes = (a[runs].astype(np.int64) * LETTERS + b[runs]) * LETTERS + c[runs]
    owner = owner[runs]
    seen = np.bincount(codes, minlength=LETTERS ** 3) > 0
    distinct = np.flatnonzero(seen)
    codes = (np.cumsum(seen) - 1)[codes]

    vectors = _letter_vectors()
    bound = (np.roll(vectors, 2, 1)[distinct // LETTERS ** 2] * np.roll(vectors, 1, 1)[distinct // LETTERS % LETTERS]
             * vectors[distinct % LETTERS]).astype(np.float32)
    result = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(texts), block) if len(distinct) else ():
        rows = min(block, len(texts) - start)
        low, high = np.searchsorted(owner, [start, start + rows])
        counts = np.bincount((owner[low:high] - start) * len(distinct) + codes[low:high], minlength=rows * len(distinct))
        result[start:start + rows] = counts.reshape(rows, -1).astype(np.float32) @ bound
    return result / np.maximum(np.linalg.norm(result, axis=1, keepdims=True), 1e-9)


def learn_prototypes(sample: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of a bounded sample (label, text) and the unit-length prototype of each."""

    def bundle(batch: pa.RecordBatch):
        labels, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for part in text_slices(texts):
            yield {"label": labels[part], "profile": list(profiles(texts[part]))}

    rows = map_rows(sample, bundle, "label string, profile array<float>").collect()
    languages = sorted({row["label"] for row in rows})
    prototypes = np.zeros((len(languages), DIMENSIONS), np.float32)
    for row in rows:
        prototypes[languages.index(row["label"])] += np.asarray(row["profile"], np.float32)
    return languages, prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)


def identify(docs: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``cosine`` to documents, from their texts alone.

    The score is the language's share when the cosines are weighed against each other, from 0 to 1;
    ``cosine`` is the one with the nearest prototype, null if no language was learned.
    A null text, one without letters, or any text if no language was learned, is ``und`` with score 0.
    """

    def predict(batch: pa.RecordBatch):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        for part in text_slices(texts):
            vectors = profiles(texts[part])
            known = vectors.any(axis=1) & bool(languages)
            cosines = vectors @ prototypes.T if languages else np.zeros((len(vectors), 1))
            weight = np.exp(SHARPNESS * cosines)
            best = weight.argmax(axis=1)
            rows = batch.slice(part.start, part.stop - part.start)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array([languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)], pa.string()),
                 pa.array(np.where(known, weight.max(axis=1) / weight.sum(axis=1), 0.0), pa.float64()),
                 pa.array(cosines.max(axis=1), pa.float64(), mask=np.full(len(vectors), not languages))],
                names=[*rows.schema.names, "lang_pred", "score", "cosine"])

    columns = [c for c in docs.columns if c not in ("lang_pred", "score", "cosine")]
    added = {"lang_pred": F.lit(""), "score": F.lit(0.0), "cosine": F.lit(None).cast("double")}
    return map_rows(docs.select(columns), predict, docs.select(columns).withColumns(added).schema)


def document_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with the language predicted from prototypes of ``labelled`` (doc_id, text, lang)."""
    languages, prototypes = learn_prototypes(sample_per_label(labelled, labelled, "lang", TEXTS_PER_LANGUAGE))
    return identify(docs, languages, prototypes)


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document. Ids of one fold are held out of learning, to measure accuracy on."""
    docs = read_table(spark, data_dir, "documents")
    held_out = hash_fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT_FOLD
    found = document_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
