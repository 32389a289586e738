"""A byte-level convolutional network that scores the quality of whole texts, in numpy.

Learned filters run over the bytes of a text, and one fixed filter tells how closely the bytes
repeat those shortly before them. Their mean responses describe overlapping chunks that cover the
whole text. A second layer looks at each chunk; its strongest responses over all chunks are combined
into one probability, so that a bad passage counts wherever it stands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm.common import map_rows, read_table, text_slices
from curbflow.llm.labelled_sample import hash_fold, sample_per_label

CELL, CHUNK = 64, 4  # bytes in a cell, cells in a chunk; a chunk starts at every cell
BLOCK_CELLS = 1 << 16  # cells whose filter responses are held at once
LEAST_BYTES = 32  # shorter texts are weighed as if they had so many bytes
WIDTH, FILTERS, HIDDEN = 3, 8, 8
ECHOES = range(2, 49)
TEXTS_PER_LABEL, LONGEST = 500, 30_000
STEPS, BATCH, STEP = 450, 20, 0.02
ACCEPTED = 0.3
HELD_OUT_FOLDS, HELD_OUT_FOLD = 5, 0

Weights = dict[str, np.ndarray]


class Cells:
    """Texts as bytes laid out in cells, each followed by empty cells that keep it from the next one."""

    def __init__(self, texts: list[str]):
        encoded = [t.encode() for t in texts]
        sizes = [-(-len(b) // CELL) + CHUNK for b in encoded]
        self.data = np.frombuffer(b"".join(b.ljust(n * CELL, b"\0") for b, n in zip(encoded, sizes, strict=True)), np.uint8)
        self.starts = np.r_[0, np.cumsum(sizes)]
        bytes_in = self.over_chunks((self.data.reshape(-1, CELL) > 0).sum(axis=1, dtype=np.float32))
        self.bytes_in = np.maximum(bytes_in, LEAST_BYTES)
        # The last chunks of a text may hold too few bytes to judge; its first one always counts.
        self.judged = bytes_in >= CHUNK * CELL / 2
        self.judged[self.starts[:-1]] = True
        self.judged[self.data[::CELL] == 0] = False
        self.echo = self._echo()

    @staticmethod
    def over_chunks(cells: np.ndarray) -> np.ndarray:
        """For the chunk that starts at each cell, the sum over its cells."""
        padded = np.concatenate([cells, np.zeros((CHUNK, *cells.shape[1:]), cells.dtype)])
        return sum(padded[k:k + len(cells)] for k in range(CHUNK))

    def _echo(self) -> np.ndarray:
        """How many bytes of each cell equal those at some fixed distance before them, at the best distance."""
        best = np.zeros(len(self.data) // CELL, np.uint64)
        equal = np.zeros(len(self.data), bool)
        used = self.data > 0
        for distance in ECHOES:
            np.equal(self.data[distance:], self.data[:-distance], out=equal[distance:])
            equal &= used
            # Eight counts at a time, then added up across the bytes of one number.
            counts = equal.view(np.uint64).reshape(-1, CELL // 8).sum(axis=1) * np.uint64(0x0101010101010101) >> np.uint64(56)
            np.maximum(best, counts, out=best)
        return best.astype(np.float32)


def _filter_responses(weights: Weights, data: np.ndarray) -> np.ndarray:
    """Responses of the learned filters at each byte."""
    total = weights["filters"][0][data]
    for k in range(1, WIDTH):
        total[:-k] += weights["filters"][k][data[k:]]
    total += weights["filter_shift"]
    np.maximum(total, 0, out=total)
    total[data == 0] = 0
    return total


def _cell_responses(weights: Weights, data: np.ndarray) -> np.ndarray:
    """Responses added up per cell. They take 32 times the room of the bytes, so long texts go block by block."""
    size = BLOCK_CELLS * CELL
    return np.concatenate([_filter_responses(weights, data[a:a + size + WIDTH - 1])[:size].reshape(-1, CELL, FILTERS).sum(axis=1)
                           for a in range(0, max(len(data), 1), size)])


def _forward(weights: Weights, cells: Cells) -> tuple[np.ndarray, ...]:
    responses = _cell_responses(weights, cells.data)
    chunks = cells.over_chunks(np.c_[responses, cells.echo]) / cells.bytes_in[:, None]
    hidden = np.maximum(chunks @ weights["inner"] + weights["inner_shift"], 0)
    hidden[~cells.judged] = 0
    pooled = np.maximum.reduceat(hidden, cells.starts[:-1], axis=0)
    logits = pooled @ weights["outer"] + weights["outer_shift"]
    return chunks, hidden, pooled, 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _gradients(weights: Weights, cells: Cells, labels: np.ndarray) -> Weights:
    """Gradients of the mean log loss. Only the chunks that won the pooling carry any."""
    chunks, hidden, pooled, scores = _forward(weights, cells)
    error = ((scores - labels) / len(labels)).astype(np.float32)
    winners = np.array([a + hidden[a:b].argmax(axis=0) for a, b in zip(cells.starts, cells.starts[1:], strict=False)])
    to_hidden = np.where(pooled > 0, error[:, None] * weights["outer"], 0)
    to_chunks = np.zeros_like(chunks)
    np.add.at(to_chunks, winners.ravel(), (to_hidden[:, :, None] * weights["inner"].T).reshape(-1, FILTERS + 1))
    to_chunks /= cells.bytes_in[:, None]
    to_cells = Cells.over_chunks(to_chunks[::-1])[::-1, :FILTERS]
    touched = np.flatnonzero(to_cells.any(axis=1))
    at = (touched[:, None] * CELL + np.arange(CELL)).ravel()
    data = np.concatenate([cells.data, np.zeros(WIDTH, np.uint8)])
    near = np.stack([data[at + k] for k in range(WIDTH)])
    active = (sum(weights["filters"][k][near[k]] for k in range(WIDTH)) + weights["filter_shift"] > 0) & (near[0] > 0)[:, None]
    to_bytes = np.repeat(to_cells[touched], CELL, axis=0) * active
    return {
        "filters": np.array([[np.bincount(row, to_bytes[:, f], 256) for f in range(FILTERS)] for row in near]).transpose(0, 2, 1),
        "filter_shift": to_bytes.sum(axis=0),
        "inner": np.einsum("tgf,tg->fg", chunks[winners], to_hidden),
        "inner_shift": to_hidden.sum(axis=0),
        "outer": pooled.T @ error,
        "outer_shift": error.sum(),
    }


def fit(texts: list[str], labels: list[int], seed: int = 3) -> Weights:
    """Fit the network to texts labelled 1 (good) or 0, with Adam steps over small batches."""
    random = np.random.default_rng(seed)
    weights = {
        "filters": random.normal(0, 0.3, (WIDTH, 256, FILTERS)), "filter_shift": np.zeros(FILTERS),
        "inner": random.normal(0, 1, (FILTERS + 1, HIDDEN)), "inner_shift": np.full(HIDDEN, 0.1),
        "outer": random.normal(0, 0.5, HIDDEN), "outer_shift": np.zeros(()),
    }
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    order = random.permutation(len(texts))
    batches = [(Cells([texts[i] for i in part]), np.array([labels[i] for i in part], np.float32))
               for part in np.array_split(order, max(1, len(texts) // BATCH)) if len(part)]
    steps = 0
    for _ in range(-(-STEPS // len(batches)) if batches else 0):
        for b in random.permutation(len(batches)):
            steps += 1
            for k, g in _gradients(weights, *batches[b]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                weights[k] = (weights[k] - STEP * (first[k] / (1 - 0.9 ** steps)) / (np.sqrt(second[k] / (1 - 0.99 ** steps)) + 1e-6)).astype(np.float32)
    return weights


def predict(weights: Weights, texts: list[str]) -> np.ndarray:
    """The probability that each text is good."""
    return _forward(weights, Cells(texts))[-1] if texts else np.zeros(0)


def learn_quality(labelled: DataFrame, docs: DataFrame) -> Weights:
    """Fit on up to TEXTS_PER_LABEL texts of each label of ``labelled`` (doc_id, quality), of long ones on LONGEST characters.

    Raises an error if there are documents but not texts of both labels, for nothing could be learned then.
    """
    start = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - LONGEST, F.lit(1)))
    part = F.substring("text", start.cast("int"), F.lit(LONGEST)).alias("text")
    rows = sorted(sample_per_label(labelled, docs, "quality", TEXTS_PER_LABEL).select("label", part).collect())
    if {row["label"] for row in rows} < {0, 1} and not docs.isEmpty():
        raise ValueError("learning quality needs texts labelled 0 and texts labelled 1")
    return fit([row["text"] for row in rows], [row["label"] for row in rows])


def score_quality(docs: DataFrame, weights: Weights) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if accepted) to documents, from their whole texts alone.

    A null text counts as empty; empty texts get the score of a text that shows nothing bad.
    """

    def score(batch: pa.RecordBatch):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        for part in text_slices(texts, 500_000):
            scores = predict(weights, texts[part]).astype(np.float64)
            rows = batch.slice(part.start, part.stop - part.start)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores), pa.array((scores >= ACCEPTED).astype(np.int32))],
                                             names=[*rows.schema.names, "score", "predicted"])

    columns = [c for c in docs.columns if c not in ("score", "predicted")]
    return map_rows(docs.select(columns), score, docs.select(columns).withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document. Ids of one fold are held out of learning, to measure accuracy on."""
    docs = read_table(spark, data_dir, "documents")
    held_out = hash_fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT_FOLD
    weights = learn_quality(read_table(spark, data_dir, "labels").where(~held_out), docs)
    return score_quality(docs.select("doc_id", "text"), weights).select("doc_id", held_out.alias("held_out"), "score", "predicted")
