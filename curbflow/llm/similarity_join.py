"""Exact Jaccard join of documents on word shingles, with grouped prefixes.

Two sets can only be similar enough if they share a shingle among the first few of each, in an order
common to all sets. Shingles that many documents share come last in that order, so few documents
meet by chance. Documents whose sets have equal size and equal first shingles form one group. Pairs
of groups that share enough first shingles are kept as candidates.

Candidates that hang together are expanded to their members and compared in one place, where each
whole set is sent once. Groups that share a shingle with very many others are not paired up but
compared as a list. Long lists are compared in blocks. A comparison returns a spanning forest of the
links it finds, not all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbflow.llm.common import map_rows, read_table, text_slices
from curbflow.llm.shingles import mixed, shingle_sets
from curbflow.operators.graph import connected_components
from curbflow.session import ensure_checkpoint_dir, ship_package

LONG_LIST = 48  # groups that share a shingle are paired one by one up to so many; more are compared as a list
BLOCK = 400
COUNTED_TOGETHER = 3_000_000  # shingles added to the counters at a time
COUNTERS = 2 ** 22
SLICES = 16
FILTER_BITS = 2 ** 23


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def _set_id(shingles: np.ndarray) -> int:
    return int(mixed(np.array([mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents hold the shingles that fall to each of a fixed number of counters, in steps of an eighth of a doubling.

    Each task adds up its own counters; they are then added across tasks, slice by slice. Only the steps, one byte each,
    reach the driver and go out to the tasks again.
    """
    ship_package(docs.sparkSession)
    schema = StructType.fromDDL("slice int, counts binary")
    arrow = to_arrow_schema(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        waiting: list[np.ndarray] = []
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            for part in text_slices(texts):
                waiting += shingle_sets(texts[part], words)
                if sum(map(len, waiting)) > COUNTED_TOGETHER:
                    total += np.bincount(_counter(np.concatenate(waiting)), minlength=COUNTERS)
                    waiting.clear()
        if waiting:
            total += np.bincount(_counter(np.concatenate(waiting)), minlength=COUNTERS)
        for i, part in enumerate(total.reshape(SLICES, -1)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"slice": [i], "counts": [part.astype(np.uint32).tobytes()]}, schema=arrow)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[i] = sums.get(i, np.int64(0)) + np.frombuffer(counts.as_buffer(), np.uint32)
        for i, counts in sums.items():
            steps = np.minimum(np.round(8 * np.log2(counts + 1)), 255).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"slice": [i], "counts": [steps.tobytes()]}, schema=arrow)

    counts = np.zeros((SLICES, COUNTERS // SLICES), np.uint8)
    for row in docs.select("text").mapInArrow(count, schema).repartition(SLICES, "slice").mapInArrow(add, schema).collect():
        counts[row["slice"]] = np.frombuffer(row["counts"], np.uint8)
    return counts.ravel()


def first_shingles(docs: DataFrame, words: int, percent: int, counts: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, set_id, group_id and the first shingles of each document's set.

    The set has another one at ``percent`` similarity only if one of these shingles is among the
    other's, too. Shingles are ordered by their counter in ``counts``, then by value.
    """

    def describe(batch: pa.RecordBatch):
        doc_ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
        for part in text_slices(texts):
            rows = []
            for shingles in shingle_sets(texts[part], words):
                size = len(shingles)
                first = shingles[np.argsort(counts[_counter(shingles)], kind="stable")[:size + size * percent // -100 + 1]] if size else shingles
                rows.append((size, _set_id(shingles), _set_id(np.r_[first, np.uint64(size)]), first.view(np.int64)))
            sizes, sets, groups, firsts = zip(*rows, strict=True)
            yield {"doc_id": doc_ids[part], "n_shingles": sizes, "set_id": sets, "group_id": groups, "first": firsts}

    return map_rows(docs.select("doc_id", "text"), describe, "doc_id long, n_shingles long, set_id long, group_id long, first array<long>")


def _meetings(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of groups that share a first shingle, once for each shingle.

    The groups on a long list are not paired; each is returned with the shingle as b and null sizes.
    """
    schema = StructType.fromDDL("a long, size_a long, b long, size_b long")
    arrow = to_arrow_schema(schema)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        long_list = None

        def listing(rows: np.ndarray) -> pa.RecordBatch:
            none = pa.nulls(rows.shape[1], pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(rows[1]), none, pa.array(rows[0]), none], schema=arrow)

        def pairs(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            shingle, group, size = rows
            begin = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]]) if len(shingle) else np.zeros(0, int)
            lengths = np.repeat(np.diff(np.r_[begin, len(shingle)]), np.diff(np.r_[begin, len(shingle)]))
            for at in begin[lengths[begin] > LONG_LIST] if len(begin) else ():
                yield listing(rows[:, at:at + lengths[at]])
            keep = (lengths > 1) & (lengths <= LONG_LIST)
            shingle, group, size = rows[:, keep]
            for shift in range(1, LONG_LIST):
                near = np.flatnonzero(shingle[shift:] == shingle[:-shift])
                if not len(near):
                    return
                small, large = np.minimum(size[near], size[near + shift]), np.maximum(size[near], size[near + shift])
                near = near[100 * small >= percent * large]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (group[near], size[near], group[near + shift], size[near + shift])], schema=arrow)

        for batch in batches:
            rows = np.concatenate([held, np.array([c.to_numpy() for c in batch.columns])], axis=1)
            if long_list is not None:
                more = int(np.searchsorted(rows[0], long_list, side="right"))
                yield listing(rows[:, :more])
                rows = rows[:, more:]
            if not rows.shape[1]:
                held = rows
                continue
            last = int(np.searchsorted(rows[0], rows[0, -1]))
            yield from pairs(rows[:, :last])
            held, long_list = rows[:, last:], None
            if held.shape[1] > LONG_LIST:
                long_list = held[0, 0]
                yield listing(held)
                held = held[:, :0]
        yield from pairs(held)

    shared = groups.select(F.explode("first").alias("shingle"), "group_id", "n_shingles")
    parts = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shared.repartition(parts, "shingle").sortWithinPartitions("shingle", "group_id").mapInArrow(meet, schema)


def _similar(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def _forest(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set that links lead to, directly or by way of others."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(uses > 1, np.cumsum(uses > 1) - 1, -1)[column]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max()) + 1, 8192):
        inside = (column >= start) & (column < start + 8192)
        holds = np.zeros((len(sets), 8192), np.float32)
        holds[owner[inside], column[inside] - start] = 1
        common += holds @ holds.T
    linked = _similar(common.astype(np.int64), sizes[:, None], sizes, percent)
    np.fill_diagonal(linked, True)
    root = np.arange(len(sets))
    while True:
        lower = np.where(linked, root, len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _whole_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """set_id and shingles of the documents in ``wanted`` (doc_id), and of a few others; one row for each set.

    A bit array of fixed size tells the tasks which documents may be wanted. Where many are, copies
    of a wanted document pass, too, so equal sets are merged before they are sent on.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words_of_bits = (wanted.select(place.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word"))
                     .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toPandas())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words_of_bits["word"].to_numpy(np.int64)] = words_of_bits["bits"].to_numpy(np.int64)

    def read(batch: pa.RecordBatch):
        at = batch.column("place").to_numpy()
        batch = batch.filter(pa.array((bits[at // 64] >> (at % 64) & 1).astype(bool)))
        texts = [t or "" for t in batch.column("text").to_pylist()]
        for part in text_slices(texts):
            sets = shingle_sets(texts[part], words)
            yield {"set_id": [_set_id(s) for s in sets], "shingles": [s.tobytes() for s in sets]}

    return (map_rows(docs.select("text", place.alias("place")), read, "set_id long, shingles binary")
            .groupBy("set_id").agg(F.first("shingles").alias("shingles")))


def _links(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar sets of each list of candidates (list, size, set_id)."""
    blocks = F.floor(F.col("size") / BLOCK) + 1
    placed = candidates.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks"))).join(sets, "set_id")
    pairs = (placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("list", "set_id", "shingles", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_id")
        ids = rows["set_id"].to_numpy()
        root = _forest([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent)
        return pd.DataFrame({"a": ids, "b": ids[root]})[root != np.arange(len(root))]

    return pairs.groupBy("list", "i", "j").applyInPandas(link, "a long, b long")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of each document.

    Two documents are linked if their sets of shingles have at least ``percent`` percent of their
    union in common; component_id is the smallest doc_id that links lead to. Documents without words
    are linked with none. Rows that repeat an id are joined like others, each by its own text; a
    missing id counts as larger than all others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("doc_id"), "text")
    described = first_shingles(docs, words, percent, shingle_counts(docs, words)).checkpoint()
    filled = described.where("n_shingles > 0")
    groups = filled.groupBy("group_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("first").alias("first"))
    # Of two similar sets, the common shingles that are not among the first ones of one are at most the rest of that set.
    rest = lambda size: F.floor(F.col(size) * percent / 100)
    needed = F.ceil(percent * (F.col("size_a") + F.col("size_b")) / (100 + percent) - 1e-9) - F.greatest(rest("size_a"), rest("size_b"))
    met = _meetings(groups, percent).checkpoint()
    pairs = met.where("size_a is not null").groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared"))
    together = connected_components(pairs.where(F.col("shared") >= needed).select("a", "b"))

    members = filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("group_id").alias("node"))
    listed = members.join(met.where("size_a is null").select(F.col("a").alias("node"), F.col("b").alias("list")), "node")
    members = members.join(together, "node", "left").select("set_id", "doc_id", F.coalesce("component", "node").alias("list"))
    members = members.union(listed.select("set_id", "doc_id", "list"))
    lists = members.groupBy("list").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = members.join(lists, "list").checkpoint()
    links = _links(members.select("list", "size", "set_id"), _whole_sets(docs, members, words), percent)

    first_ids = members.select("set_id", F.col("doc_id").alias("node")).distinct()
    named = (links.join(first_ids.withColumnRenamed("set_id", "a"), "a").withColumnRenamed("node", "first")
             .join(first_ids.withColumnRenamed("set_id", "b"), "b").select(F.col("first").alias("a"), F.col("node").alias("b")))
    components = connected_components(named)
    smallest = filled.groupBy("set_id").agg(F.min("doc_id").alias("node")).join(components, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    # A document without words has the empty set, which is linked with nothing.
    key = F.when(F.col("n_shingles") > 0, F.col("set_id"))
    return (described.select("doc_id", "n_shingles", key.alias("set_id")).join(smallest, "set_id", "left")
            .select(F.when(F.col("doc_id") < 2 ** 63 - 1, F.col("doc_id")).alias("doc_id"), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def joined_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of all documents that share 85 percent of their runs of four words."""
    return similar_documents(read_table(spark, data_dir, "documents"), words=4, percent=85)
