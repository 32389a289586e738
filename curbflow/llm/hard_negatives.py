"""Hard negatives for contrastive training, found with angles to reference directions.

Each vector stores its angles to a few reference directions. By the triangle inequality, the angle
between two vectors lies between the difference and the sum of their angles to any reference. Cosines of
these limits, times the norms, bound the vectors' score from both sides. An anchor asks for scores in
certain windows; only rows whose bounds overlap a window are scored, in whole numbers.

Rows are kept together by nearest reference, so the bounds hold for whole places, and for short runs of
rows inside one. Anchors travel to the places they need and pass the rows there in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbflow.llm.common import map_rows
from curbflow.session import ensure_checkpoint_dir, ship_package

REFERENCES, SAMPLED_ROWS = 16, 4096
LABEL_GROUPS = 8
PART_ROWS, RUN_ROWS, ANCHORS_TOGETHER = 32_768, 128, 64
SLACK = 1e-6  # more than the rounding errors of angles and products
RECORD = "place int, part long, kind int, id long, label long, vector array<double>, angles array<double>, low array<long>, high array<long>"


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of numbers; shorter ones are filled up with zeros."""
    sizes = np.asarray(lists.value_lengths())
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    rows = np.zeros((len(sizes), width), flat.dtype)
    rows[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return rows


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def reference_directions(sample: np.ndarray, count: int = REFERENCES, rounds: int = 6) -> np.ndarray:
    """Directions amid those of a sample: each is the mean of the rows nearest to it."""
    points = _directions(sample)
    references = points[np.random.default_rng(5).permutation(len(points))[:count]]
    for _ in range(rounds):
        nearest = (points @ references.T).argmax(axis=1)
        means = np.array([points[nearest == i].sum(axis=0) for i in range(len(references))])
        references = np.where(means.any(axis=1, keepdims=True), _directions(means), references)
    return references


def score_bounds(angles: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray, least_norm: np.ndarray, most_norm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the scores of each anchor with each set of rows.

    ``angles`` and ``norms`` belong to the anchors; ``low`` and ``high`` hold the smallest and largest
    angles of each set of rows, ``least_norm`` and ``most_norm`` its norms.
    """
    near, far = np.zeros((len(angles), len(low))), np.full((len(angles), len(low)), np.pi)
    for own, a, b in zip(angles.T, low.T, high.T, strict=True):
        own = own[:, None]
        np.maximum(near, np.maximum(own - b, a - own), out=near)
        np.minimum(far, np.minimum(own + b, 2 * np.pi - own - a), out=far)
    best, worst = np.cos(np.maximum(near - SLACK, 0)), np.cos(np.minimum(far + SLACK, np.pi))
    most, least = norms[:, None] * most_norm, norms[:, None] * least_norm
    slack = 1 + SLACK * most
    return np.where(worst < 0, most, least) * worst - slack, np.where(best < 0, least, most) * best + slack


class Rows:
    """The rows of one part of a place, in runs of similar angle."""

    def __init__(self, place: int, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, angles: np.ndarray):
        order = np.argsort(angles[:, place % angles.shape[1]], kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.arange(0, len(ids), RUN_ROWS)
        norms = np.linalg.norm(self.vectors, axis=1)
        self.box = (np.minimum.reduceat(angles[order], self.starts), np.maximum.reduceat(angles[order], self.starts),
                    np.minimum.reduceat(norms, self.starts), np.maximum.reduceat(norms, self.starts))

    def best(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, angles: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> Iterator[tuple[np.ndarray, ...]]:
        """For each window: anchors' numbers, row ids and scores of the ``k`` best rows of each anchor inside it."""
        lowest, highest = score_bounds(angles, np.linalg.norm(vectors, axis=1), *self.box)
        wanted = ((highest[:, :, None] >= low[:, None]) & (lowest[:, :, None] <= high[:, None])).any(axis=2)
        scores = np.full((len(ids), len(self.ids)), np.nan)
        for run in np.flatnonzero(wanted.any(axis=0)).tolist():
            at, rows = np.flatnonzero(wanted[:, run]), slice(run * RUN_ROWS, (run + 1) * RUN_ROWS)
            scores[at, rows] = vectors[at] @ self.vectors[rows].T
        scores[((labels[:, None] == self.labels) != same_label) | (ids[:, None] == self.ids)] = np.nan
        for w in range(low.shape[1]):
            inside = np.where((scores >= low[:, w, None]) & (scores <= high[:, w, None]), scores, -np.inf)
            least = np.partition(inside, -k, axis=1)[:, -k, None] if inside.shape[1] > k else -np.inf
            anchor, row = np.nonzero((inside >= least) & (inside > -np.inf))
            order = np.lexsort((self.ids[row], -inside[anchor, row], anchor))
            anchor, row = anchor[order], row[order]
            first = np.arange(len(anchor)) - np.searchsorted(anchor, anchor) < k
            yield anchor[first], self.ids[row[first]], inside[anchor[first], row[first]].astype(np.int64)


class Places:
    """What is known of the rows of each place: their number, labels, angles and norms. There are at most REFERENCES * LABEL_GROUPS."""

    def __init__(self, rows: DataFrame):
        angle = F.col("angles")
        found = rows.groupBy("place").agg(
            F.count(F.lit(1)), F.min("label"), F.max("label"), F.min("norm"), F.max("norm"),
            F.array(*[F.min(angle[i]) for i in range(REFERENCES)]), F.array(*[F.max(angle[i]) for i in range(REFERENCES)])).collect()
        self.place, self.rows = np.array([r[0] for r in found], np.int64), np.array([r[1] for r in found], np.int64)
        self.parts = -(-self.rows // PART_ROWS)
        self.only_label = np.array([r[2] if r[2] == r[3] else np.nan for r in found], np.float64)
        self.box = tuple(np.array([r[i] for r in found], np.float64) for i in (6, 7, 4, 5))

    def part(self) -> Column:
        """Places with many rows are dealt to several parts."""
        parts = F.create_map(*[F.lit(int(x)) for pair in zip(self.place, self.parts, strict=True) for x in pair])
        return F.pmod(F.xxhash64("id"), parts[F.col("place")].cast("long"))

    def least_score(self, labels: np.ndarray, lowest: np.ndarray, k: int) -> np.ndarray:
        """A score that the k-th best row of the same label reaches at least, told by the places that hold only this label."""
        order = np.argsort(-lowest, axis=1)
        rows = np.where(labels[:, None] == self.only_label, self.rows, 0)
        enough = np.take_along_axis(rows, order, 1).cumsum(axis=1) > k  # one of them may be the anchor
        at = np.take_along_axis(lowest, order, 1)[np.arange(len(labels)), enough.argmax(axis=1)]
        return np.where(enough.any(axis=1), np.floor(at), -2.0 ** 62).astype(np.int64)


def _whole_percent(score: Column, percent: int) -> Column:
    """``percent`` percent of a whole number, rounded down."""
    total = score * percent
    return F.call_function("div", total - F.pmod(total, F.lit(100)), F.lit(100))


def _best_in_windows(rows: DataFrame, anchors: DataFrame, places: Places, width: int, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, window, id, score, rank): the ``k`` best rows for each window (low, high) of each anchor."""

    def send(batch: pa.RecordBatch) -> Iterator[dict]:
        labels, angles = batch.column("label").to_numpy(), _matrix(batch.column("angles"), REFERENCES)
        lowest, highest = score_bounds(angles, batch.column("norm").to_numpy(), *places.box)
        low, high = _matrix(batch.column("low"), batch.column("low").value_lengths().to_numpy().max()), _matrix(batch.column("high"), batch.column("high").value_lengths().to_numpy().max())
        if same_label:
            low = np.maximum(low, places.least_score(labels, lowest, k)[:, None])
        visits = ((highest[:, :, None] >= low[:, None]) & (lowest[:, :, None] <= high[:, None]) & (low <= high)[:, None]).any(axis=2)
        if same_label:
            visits &= (places.place // REFERENCES) == (labels % LABEL_GROUPS)[:, None]
        else:
            visits &= labels[:, None] != places.only_label
        anchor, at = np.nonzero(visits)
        for start in range(0, len(anchor), 2000):
            some, where = anchor[start:start + 2000], at[start:start + 2000]
            parts = places.parts[where]
            some, where = np.repeat(some, parts), np.repeat(where, parts)
            taken = batch.take(pa.array(some))
            yield {"place": places.place[where], "part": np.arange(len(some)) - np.repeat(np.cumsum(parts) - parts, parts), "kind": np.ones(len(some), np.int32), "low": list(low[some]), "high": list(high[some])} | {
                c: taken.column(c) for c in ("id", "label", "vector", "angles")}

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, waiting, part = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("place", "part", "kind")])
            edges = np.r_[0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, len(batch)] if len(batch) else [0]
            for a, b in zip(edges, edges[1:], strict=False):
                place, number, kind = keys[:, a].tolist()
                some = batch.slice(a, b - a)
                values = some.column("id").to_numpy(), some.column("label").to_numpy(), _matrix(some.column("vector"), width), _matrix(some.column("angles"), REFERENCES)
                if kind == 0:
                    if here != (place, number):
                        here, waiting = (place, number), []
                    waiting.append(values)
                    part = None
                    continue
                if here != (place, number):
                    continue
                part = part or Rows(place, *(np.concatenate(column) for column in zip(*waiting, strict=True)))
                low, high = (_matrix(some.column(c), some.column(c).value_lengths().to_numpy().max()) for c in ("low", "high"))
                for start in range(0, len(some), ANCHORS_TOGETHER):
                    block = slice(start, start + ANCHORS_TOGETHER)
                    for window, (anchor, ids, scores) in enumerate(part.best(*(v[block] for v in values), low[block], high[block], same_label, k)):
                        if len(anchor):
                            yield pa.RecordBatch.from_arrays([pa.array(values[0][block][anchor]), pa.array(np.full(len(ids), window, np.int32)), pa.array(ids), pa.array(scores)], schema=to_arrow_schema(found))

    found = StructType.fromDDL("anchor_id long, window int, id long, score long")
    none = F.lit(None).cast("array<long>")
    held = rows.select("place", places.part().alias("part"), F.lit(0).alias("kind"), "id", "label", "vector", "angles", none.alias("low"), none.alias("high"))
    records = held.union(map_rows(anchors.select("id", "label", "vector", "angles", "norm", "low", "high"), send, RECORD))
    best = records.repartition("place", "part").sortWithinPartitions("place", "part", "kind").mapInArrow(visit, found)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, k: int = 5, lowest: int = 80, highest: int = 100) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score of each anchor's hard negatives.

    Takes vec_id, label (a whole number) and vector (array of whole numbers); the score of two rows is
    their inner product, exact below 2**53. An anchor's positives are its ``k`` best other rows of the
    same label. For each one, the ``k`` best rows of other labels follow that score at least ``lowest``
    and at most ``highest`` percent of the positive. Higher scores come first, then smaller ids.

    Rows without id, label or vector take no part, of rows that repeat an id the one with the smallest
    label and vector does, and other columns are ignored. Shorter vectors count as filled up with zeros.
    A negative score of a positive leaves an empty window.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows = (vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"))
            .where("id is not null and label is not null and vector is not null")
            .groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    if not width:
        return spark.createDataFrame([], result)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLED_ROWS).select("vector").toArrow().column(0).combine_chunks()
    references = reference_directions(_matrix(sample, width))
    references = np.concatenate([references, np.repeat(references[:1], REFERENCES - len(references), axis=0)])

    def describe(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        points = _matrix(batch.column("vector"), width)
        cosines = _directions(points) @ references.T
        place = batch.column("label").to_numpy() % LABEL_GROUPS * REFERENCES + cosines.argmax(axis=1)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place.astype(np.int32)), pa.array(np.linalg.norm(points, axis=1)), pa.array(list(np.arccos(np.clip(cosines, -1, 1))), pa.list_(pa.float64()))],
                                         names=[*batch.schema.names, "place", "norm", "angles"])

    rows = map_rows(rows, describe, "id long, label long, vector array<double>, is_anchor boolean, place int, norm double, angles array<double>").checkpoint()
    places = Places(rows)
    anchors = rows.where("is_anchor")
    every = anchors.withColumns({"low": F.array(F.lit(-2 ** 62)), "high": F.array(F.lit(2 ** 62))})
    positives = _best_in_windows(rows, every, places, width, True, k).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank") - 1).toDF(
        "anchor_id", "positive_id", "positive_score", "window").checkpoint()

    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("window", "positive_score"))).alias("positives"))
    low = F.transform("positives", lambda p: -_whole_percent(-p["positive_score"], lowest))
    high = F.transform("positives", lambda p: _whole_percent(p["positive_score"], highest))
    asked = anchors.join(windows, "id").withColumns({"low": low, "high": high})
    negatives = _best_in_windows(rows, asked, places, width, False, k)
    return (negatives.select("anchor_id", "window", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(positives, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
