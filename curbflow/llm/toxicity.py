"""Toxicity of whole texts, learned from confirmed toxic examples and unlabelled text.

Nobody labels what is harmless, so the classifier is fitted with the non-negative estimate of the risk:
the unlabelled texts count as harmless, less the share of toxic ones that the class prior expects among
them. Where more is taken off than they hold, the fit has begun to learn single texts by heart; the step
then goes back instead.

A text is described by its words and their first letters, hashed; their weights are added up and weighed
against the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm.common import map_rows, read_table, text_slices
from curbflow.llm.labelled_sample import hash_fold
from curbflow.llm.shingles import mixed

FEATURE_BITS = 18
STARTS = (3, 5)  # letters at the start of a word that count as features, besides the whole word
FEW_WORDS = 20  # shorter texts are weighed as if they had so many more words
TOXIC_TEXTS, OTHER_TEXTS, SAMPLED_CHARS = 1500, 3000, 5000  # the most that a fit looks at
USUAL_PRIOR = 0.1
LONGEST_PIECE = 1_000_000
RARE, LEAST_CONTRAST = 6, 1.2
STEPS, STEP, SHRINK = 200, 0.03, 1e-4
TOXIC_FROM = 0.5
HELD_OUT_FOLDS, HELD_OUT_FOLD = 5, 0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(2 ** 16)])


def word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the features of all words of all texts, a row for each word, and where each text's words begin."""
    lowered = [t.lower() + " " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")
    inside = _letters()[np.minimum(codes, 2 ** 16 - 1)]
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    ends = np.flatnonzero(inside & ~np.r_[inside[1:], False]) + 1
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) for t in lowered]))
    if not len(starts):
        return np.zeros((0, len(STARTS) + 1), np.int64), bounds
    lengths = ends - starts
    at = np.flatnonzero(inside)
    place = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    letters = mixed(codes[at].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32)))
    before = np.r_[np.uint64(0), np.cumsum(letters)]
    first = np.cumsum(lengths) - lengths
    hashes = [before[first + np.minimum(lengths, n)] - before[first] + np.uint64(n) for n in STARTS] + [before[first + lengths] - before[first]]
    return np.stack([(mixed(h) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) for h in hashes], axis=1), bounds


def _feature_uses(texts: list[str]) -> tuple[np.ndarray, ...]:
    """The words of each text, and (text, feature, uses) for each feature it has."""
    words, pairs, uses, done = [], [], [], 0
    for part in text_slices(texts, 300_000):
        features, bounds = word_features(texts[part])
        words.append(np.diff(bounds))
        text = done + np.repeat(np.arange(len(words[-1])), words[-1])
        found, count = np.unique(features + (text << FEATURE_BITS)[:, None], return_counts=True)
        pairs.append(found)
        uses.append(count.astype(np.int32))
        done += len(words[-1])
    found = np.concatenate(pairs)
    return np.concatenate(words), (found >> FEATURE_BITS).astype(np.int32), (found & 2 ** FEATURE_BITS - 1).astype(np.int32), np.concatenate(uses)


def fit(toxic: list[str], unlabelled: list[str], prior: float) -> np.ndarray:
    """Weights of all features and, at the end, the threshold. ``prior`` is the share of toxic texts among the unlabelled."""
    texts, n_toxic = len(toxic) + len(unlabelled), len(toxic)
    words, text, feature, uses = _feature_uses(toxic + unlabelled)
    # How much more often toxic texts use a feature than its use elsewhere lets expect; features used alike are left out.
    expected = np.bincount(feature[text >= n_toxic], uses[text >= n_toxic], 2 ** FEATURE_BITS) * words[:n_toxic].sum() / max(1, words[n_toxic:].sum())
    contrast = np.log((np.bincount(feature[text < n_toxic], uses[text < n_toxic], 2 ** FEATURE_BITS) + RARE) / (expected + RARE))
    telling = np.abs(contrast[feature]) > LEAST_CONTRAST
    text, feature = text[telling], feature[telling]
    values = 100 * uses[telling] / (words[text] + FEW_WORDS) * contrast[feature]
    kept, feature = np.unique(feature, return_inverse=True)

    weights = np.r_[np.ones(len(kept)), 1.0]
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    known = np.arange(texts) < n_toxic
    for step in range(1, STEPS + 1):
        score = np.bincount(text, values * weights[feature], texts) - weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        slope = chance * (1 - chance)
        as_toxic = np.where(known, -prior * slope / n_toxic, 0)
        as_harmless = np.where(known, -prior * slope / n_toxic, slope / max(1, texts - n_toxic))
        over = chance[~known].mean() < prior * chance[known].mean()
        change = -as_harmless if over else as_toxic + as_harmless
        gradient = np.r_[np.bincount(feature, values * change[text], len(kept)) + SHRINK * (weights[:-1] - 1), -change.sum()]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        weights = weights - STEP * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    result = np.zeros(2 ** FEATURE_BITS + 1)
    result[kept], result[-1] = weights[:-1] * contrast[kept], weights[-1]
    return result


def _pieces(text: str) -> Iterator[str]:
    """Long texts in pieces that end between words, where there is a space."""
    start = 0
    while len(text) - start > LONGEST_PIECE:
        end = text.rfind(" ", start, start + LONGEST_PIECE) + 1 or start + LONGEST_PIECE
        yield text[start:end]
        start = end
    yield text[start:]


def predict(weights: np.ndarray, texts: list[str]) -> np.ndarray:
    """The probability that each whole text is toxic."""
    owners, pieces = zip(*[(i, piece) for i, text in enumerate(texts) for piece in _pieces(text)], strict=True) if texts else ((), ())
    total, words = np.zeros(len(texts)), np.zeros(len(texts))
    for part in text_slices(list(pieces)):
        features, bounds = word_features(list(pieces[part]))
        sums = np.r_[0, np.cumsum(weights[features].sum(axis=1, dtype=np.float64))]
        np.add.at(total, list(owners[part]), sums[bounds[1:]] - sums[bounds[:-1]])
        np.add.at(words, list(owners[part]), np.diff(bounds))
    return 1 / (1 + np.exp(np.clip(weights[-1] - 100 * total / (words + FEW_WORDS), -30, 30)))


def _sampled_texts(ids: DataFrame, docs: DataFrame, rows: int) -> list[str]:
    """A part of SAMPLED_CHARS characters of up to ``rows`` texts, those of the ids with the smallest hashes."""
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = ids.where("doc_id is not null").distinct().orderBy(*order).limit(rows)
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLED_CHARS, F.lit(1)))
    texts = docs.where("text is not null").join(F.broadcast(chosen), "doc_id").select("doc_id", F.substring("text", start.cast("int"), F.lit(SAMPLED_CHARS)).alias("text"))
    return [row["text"] for row in texts.orderBy(*order, "text").limit(rows).collect()]


def learn_toxicity(labelled: DataFrame, docs: DataFrame, prior: float | None = None) -> np.ndarray:
    """Fit to the documents that ``labelled`` (doc_id, toxic) confirms as toxic and to those it says nothing of.

    ``prior`` is the share of toxic documents among the unlabelled ones. Without it, their share among
    the labelled ones is taken, or USUAL_PRIOR if all of these are toxic. Nothing but this share is read
    from the other labels. Without a confirmed example no document counts as toxic.
    """
    labelled = labelled.where("toxic is not null")
    if prior is None:
        share = labelled.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
        prior = USUAL_PRIOR if share in (None, 1.0) else share
    toxic = _sampled_texts(labelled.where("toxic = 1").select("doc_id"), docs, TOXIC_TEXTS)
    if not toxic:
        return np.r_[np.zeros(2 ** FEATURE_BITS), 30.0]
    return fit(toxic, _sampled_texts(docs.select("doc_id").join(labelled, "doc_id", "left_anti"), docs, OTHER_TEXTS), prior)


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from TOXIC_FROM on) of each document, from its whole text alone.

    A null text counts as empty; other columns are ignored.
    """

    def score(batch: pa.RecordBatch) -> Iterator[dict]:
        scores = predict(weights, [t or "" for t in batch.column("text").to_pylist()])
        yield {"doc_id": batch.column("doc_id"), "score": scores, "predicted": (scores >= TOXIC_FROM).astype(np.int32)}

    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), score, "doc_id long, score double, predicted int")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document. Ids of one fold are held out of learning, to measure accuracy on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = hash_fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT_FOLD
    weights = learn_toxicity(read_table(spark, data_dir, "labels").where(~held_out), docs.where(~held_out))
    return score_toxicity(docs, weights).select("doc_id", held_out.alias("held_out"), "score", "predicted")
