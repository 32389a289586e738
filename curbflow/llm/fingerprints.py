"""Document fingerprints from randomised edit embeddings.

A random walk reads a text: at each step it copies the character it stands on and then, by a coin
that belongs to the step and the character, stays or moves on. All texts share the coins, so the
walks of texts that differ by few edits fall back into step, and edit distance becomes Hamming
distance between the copies. Walks start at many places of a text, told by the characters there, so
that an edit moves no start but those next to it. For each digit, a fingerprint samples a position of
the walk whose first characters have the smallest hash; bands of sampled positions find candidates, and whole fingerprints verify them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbflow.llm.common import map_rows, read_table, text_slices
from curbflow.llm.shingles import mixed
from curbflow.operators.graph import connected_components
from curbflow.session import ensure_checkpoint_dir, ship_package

BLOCK = 128  # the most characters from one start to the next
STEPS = 2 * BLOCK  # a walk moves on at every other step; so many take it through a block
WINDOW = 16  # characters that tell whether a walk starts
APART = 32  # characters before a start without another, but for those that BLOCK adds
LENGTH = 256  # hexadecimal digits in a fingerprint; 0 marks a position after the end of the text
BANDS, BAND_DIGITS = 16, 9  # two texts that agree in 80 percent of their digits share a band nine times in ten
NEAR = 0.8
BLOCK_ROWS = 200  # fingerprints of a band that are compared with each other at a time
FINGERPRINTED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
                 " near_edited double, near_next double, class_id long")

_random = np.random.default_rng(11)
_COINS = _random.integers(0, 2, (STEPS, 1024), np.int64)
_POSITIONS = _random.integers(0, STEPS, LENGTH)
_SALTS = _random.integers(0, 2 ** 63, LENGTH).astype(np.uint64)
_DIGITS = _random.integers(1, 16, (LENGTH, 1024)).astype(np.uint8)
_BAND_ORDERS = [_random.permutation(LENGTH) for _ in range(BANDS)]
_DIGIT_HASHES = _random.integers(0, 2 ** 63, (LENGTH, 16)).astype(np.uint64)


def _window_hashes(symbols: np.ndarray) -> np.ndarray:
    """A hash of the WINDOW symbols from each place on; those after the last count as 0."""
    hashes, width = mixed(symbols.astype(np.uint64)), 1
    while width < WINDOW:
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + np.r_[hashes[width:], np.zeros(min(width, len(hashes)), np.uint64)]
        hashes, width = hashes ^ hashes >> np.uint64(29), 2 * width
    return mixed(hashes)


def _starts(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where walks start: at the begin of each text, where the hash says so, and BLOCK after the last start."""
    inside = np.zeros(len(hashes) + 1, np.int8)
    inside[begin] += 1
    inside[end] -= 1
    told = (hashes % np.uint64(BLOCK) == 0) & (np.cumsum(inside[:-1]) > 0)
    before = np.r_[np.zeros(APART, np.int64), 0, np.cumsum(told)]
    told &= before[APART:-1] == before[:-APART - 1]
    told[begin] = True
    starts = np.flatnonzero(told)
    until = np.minimum(np.r_[starts[1:], len(hashes)], end[np.searchsorted(begin, starts, side="right") - 1])
    count = -(-(until - starts) // BLOCK)
    return np.repeat(starts, count) + BLOCK * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))


def fingerprints(texts: list[str]) -> np.ndarray:
    """The digits of each whole text's fingerprint, as a row of numbers from 0 to 15."""
    result = np.zeros((len(texts), LENGTH), np.uint8)
    some = [i for i, t in enumerate(texts) if t]
    if not some:
        return result
    # Zeros after each text keep it apart from the next.
    characters = np.frombuffer("".join(texts[i] + "\0" * APART for i in some).encode("utf-32-le"), "<u4")
    symbols = np.where(characters == 0, 0, 1 + characters % 1023).astype(np.int64)
    lengths = np.array([len(texts[i]) for i in some])
    end = np.cumsum(lengths + APART) - APART
    begin = end - lengths
    hashes = _window_hashes(symbols)
    starts = _starts(hashes, begin, end)
    at, last = starts.copy(), end[np.searchsorted(begin, starts, side="right") - 1]
    copies = np.empty((STEPS, len(starts)), np.int16)
    for step in range(STEPS):
        standing = symbols[at]
        copies[step] = standing
        at += _COINS[step][standing]
        np.minimum(at, last, out=at)

    first, keys = np.searchsorted(starts, begin), hashes[starts]
    number, low = np.arange(len(starts), dtype=np.uint64), np.uint64(2 ** 24 - 1)
    for digit in range(LENGTH):
        # The lower bits carry the walk's number, so the smallest hash names its walk.
        smallest = np.minimum.reduceat(mixed(keys ^ _SALTS[digit]) & ~low | number, first)
        sampled = copies[_POSITIONS[digit], (smallest & low).astype(np.int64)]
        result[some, digit] = np.where(sampled > 0, _DIGITS[digit, sampled], 0)
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal digits among positions that either text reaches; 1 for two empty texts."""
    reached = (a > 0) | (b > 0)
    return np.where(reached.any(axis=-1), ((a == b) & reached).sum(axis=-1) / np.maximum(reached.sum(axis=-1), 1), 1.0)


def to_hex(digits: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in digits[:, ::2] << 4 | digits[:, 1::2]]


def _packed(digits: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in digits[:, ::2] << 4 | digits[:, 1::2]]


def _digits(packed: pa.Array) -> np.ndarray:
    pairs = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, LENGTH // 2)
    return np.stack([pairs >> 4, pairs & 15], axis=2).reshape(-1, LENGTH)


def _bands(digits: np.ndarray) -> np.ndarray:
    """A hash of each fingerprint's BAND_DIGITS first digits in the order of each band, positions after the text's end left out."""
    worth = _DIGIT_HASHES[np.arange(LENGTH), digits]
    reached = digits > 0
    found = np.empty((len(digits), BANDS), np.uint64)
    for band, order in enumerate(_BAND_ORDERS):
        taken = reached[:, order]
        taken &= np.cumsum(taken, axis=1) <= BAND_DIGITS
        found[:, band] = mixed((worth[:, order] * taken).sum(axis=1) + np.uint64(band))
    return found


def _compared(batches: Iterator[pa.RecordBatch], least: float, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect the similar fingerprints of each group; rows come sorted by group."""
    columns = ("band", "i", "j", "id", "fingerprint")
    held = None

    def link(rows: pa.Table) -> pa.RecordBatch:
        keys = np.stack([rows.column(c).to_numpy() for c in columns[:3]])
        ids, digits = rows.column("id").to_numpy(), _digits(rows.column("fingerprint"))
        pairs = [np.zeros((2, 0), np.int64)]
        for shift in range(1, len(ids)):
            at = np.flatnonzero((keys[:, shift:] == keys[:, :-shift]).all(axis=0))
            if not len(at):
                break
            at = at[likeness(digits[at], digits[at + shift]) >= least]
            pairs.append(np.stack([at, at + shift]))
        first, second = np.concatenate(pairs, axis=1)
        root = np.arange(len(ids))
        while True:
            lower = np.minimum(root[first], root[second])
            before = root.copy()
            np.minimum.at(root, first, lower)
            np.minimum.at(root, second, lower)
            root = root[root]
            if (root == before).all():
                break
        linked = root != np.arange(len(ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], schema=schema)

    for batch in batches:
        rows = pa.Table.from_batches([batch]).select(columns)
        rows = (pa.concat_tables([held, rows]) if held else rows).combine_chunks()
        keys = np.stack([rows.column(c).to_numpy() for c in columns[:3]])
        # The last group may go on in the next batch.
        last = int(np.flatnonzero((keys != keys[:, -1:]).any(axis=0)).max(initial=-1)) + 1 if len(rows) else 0
        if last:
            yield link(rows.slice(0, last).combine_chunks())
        held = rows.slice(last)
    if held:
        yield link(held.combine_chunks())


def near_classes(docs: DataFrame, least: float = NEAR) -> DataFrame:
    """(doc_id, class_id) of the documents that follow another one in their class of near copies.

    Documents are linked if they share a band and their fingerprints agree in ``least`` of their digits;
    class_id is the smallest doc_id that links lead to. Equal fingerprints are merged first, so large
    groups of copies cost no more than one text. All different fingerprints of a band are compared, in
    blocks. Rows without an id take no part.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)

    def describe(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        for part in text_slices(texts, 1_000_000):
            yield {"doc_id": batch.column("doc_id").to_pylist()[part], "fingerprint": _packed(fingerprints(texts[part]))}

    prints = map_rows(docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text"), describe, "doc_id long, fingerprint binary").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))

    def bands(batch: pa.RecordBatch) -> Iterator[dict]:
        found = _bands(_digits(batch.column("fingerprint")))
        yield {"id": np.repeat(batch.column("id").to_numpy(), BANDS), "band": found.ravel().view(np.int64)}

    banded = map_rows(distinct, bands, "id long, band long").checkpoint()
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    blocks = F.floor(F.col("rows") / BLOCK_ROWS) + 1
    placed = (banded.join(shared, "band").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id"))
    links = StructType.fromDDL("a long, b long")
    arrow = to_arrow_schema(links)
    # Each block of a band meets every other one, and itself, in one place.
    near = (placed.join(distinct, "id").repartition("band", "i", "j").sortWithinPartitions("band", "i", "j", "id")
            .mapInArrow(lambda batches: _compared(batches, least, arrow), links))
    classes = connected_components(near.distinct())
    return (prints.join(distinct, "fingerprint").join(classes.withColumnRenamed("node", "id"), "id", "left")
            .select("doc_id", F.coalesce("component", "id").alias("class_id")).where("class_id < doc_id"))


def in_id_order(docs: DataFrame, notes: DataFrame | None = None) -> DataFrame:
    """doc_id and text sorted by doc_id over partitions, each ending with a copy of the row that follows it.

    The copies have ``ahead`` = 1; the last partition ends with the first row of all. ``notes``
    (doc_id, class_id) come as rows of their own, before those of their document.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce("doc_id", F.lit(-2 ** 63))
    bounds = np.array(docs.agg(F.percentile_approx(key, [k / parts for k in range(1, parts)] or [0.5])).first()[0] or [0], np.int64)
    bounds = np.unique(bounds)

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(np.int64)).astype(np.int32))

    # One row for each partition.
    firsts = docs.select(key.alias("id")).distinct().groupBy(part_of("id").alias("part")).agg(F.min("id")).orderBy("part").collect()
    heads = {row[1]: firsts[k - 1][0] for k, row in enumerate(firsts)}
    before = F.create_map(*[F.lit(x) for pair in heads.items() for x in pair]) if heads else F.lit(None).cast("map<long,int>")
    own = F.struct(part_of(key).alias("part"), F.lit(0).alias("ahead"))
    copy = F.struct(F.try_element_at(before, key).alias("part"), F.lit(1).alias("ahead"))
    places = F.when(key.isin(*heads), F.array(own, copy)).otherwise(F.array(own)) if heads else F.array(own)
    rows = docs.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.*", F.lit(None).cast("long").alias("class_id"))
    if notes is not None:
        rows = rows.unionByName(notes.select("doc_id", F.lit(None).cast("string").alias("text"), part_of("doc_id").alias("part"), F.lit(0).alias("ahead"), "class_id"))
    return (rows.repartitionById(max(parts, len(bounds) + 1), F.col("part")).sortWithinPartitions("part", "ahead", "doc_id", F.desc("class_id"), "text")
            .select("doc_id", "text", "ahead", "class_id"))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many first characters of ``following``."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each whole text, its edited text, and compare it with both the edit and the next document.

    Documents follow each other by doc_id, then text; the first follows the last. A null text counts
    as empty. ``class_id`` names the document's class of near copies by its smallest doc_id.
    """
    ship_package(docs.sparkSession)
    schema = StructType.fromDDL(FINGERPRINTED)
    arrow = to_arrow_schema(schema)

    def compare(rows: list[tuple], classes: dict[int, int]) -> pa.RecordBatch:
        texts = [text for _, text, _ in rows]
        changed = [edited(a, b) for a, b in zip(texts, texts[1:], strict=False)]
        own, other = fingerprints(texts), fingerprints(changed)
        columns = [[doc_id for doc_id, _, _ in rows[:-1]], [len(t) for t in texts[:-1]], [hashlib.sha256(t.encode()).hexdigest() for t in changed],
                   to_hex(own[:-1]), to_hex(other), likeness(own[:-1], other), likeness(own[:-1], own[1:]), [classes.get(doc_id, doc_id) for doc_id, _, _ in rows[:-1]]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[tuple] = []
        classes: dict[int, int] = {}
        recent: dict[int, int] = {}
        for batch in batches:
            noted = batch.column("class_id").is_valid()
            notes = batch.filter(noted)
            # A note comes right before its document, but the document may be in the next batch or wait for its follower.
            classes = {row[0]: classes[row[0]] for row in last if row[0] in classes} | recent
            recent = dict(zip(notes.column("doc_id").to_pylist(), notes.column("class_id").to_pylist(), strict=True))
            classes |= recent
            batch = batch.filter(pc.invert(noted))
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = list(zip(batch.column("doc_id").to_pylist(), texts, batch.column("ahead").to_pylist(), strict=True))
            for part in text_slices(texts, 1_000_000):
                window = last + rows[part]
                # Rows up to the first copy that is ahead; what follows it repeats the same id.
                ahead = next((k for k, row in enumerate(window) if row[2]), len(window) - 1)
                if ahead:
                    yield compare(window[:ahead + 1], classes)
                last = [window[ahead]]
                if last[0][2]:
                    return

    return in_id_order(docs, near_classes(docs)).mapInArrow(run, schema)


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likeness and classes of near copies."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
