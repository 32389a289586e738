"""Best-fit packing of token sequences.

Documents are packed into sequences of at most ``capacity`` tokens in bulk sweeps. A sweep sorts
the waiting documents and the gaps of the open sequences together by size, matches each document
with its successor gap (the smallest that holds it and is still free), settles conflicts by rank
and updates the gaps. Long documents go first, in classes of falling length. A class is swept until
no gap holds any of its waiting documents; only then new sequences are opened for them.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.llm.byte_tokens import encode, load_encoding
from curbflow.llm.common import map_rows, read_table, text_slices, tokenizer_file
from curbflow.operators.ranking import prefix_sums
from curbflow.session import ensure_checkpoint_dir

CAPACITY = 2048
END_OF_DOCUMENT = 0


def length_classes(capacity: int) -> list[tuple[int, int]]:
    """Ranges (above, up to) of document lengths, each half as long as the one before; the last takes the rest."""
    tops = [capacity]
    while tops[-1] > max(capacity // 128, 1):
        tops.append(tops[-1] // 2)
    return list(zip([*tops[1:], 0], tops, strict=True))


def match_successor_gaps(waiting: DataFrame, gaps: DataFrame, longest: int) -> DataFrame:
    """Give documents (``row``, ``length`` up to ``longest``) a gap each of ``gaps`` (``sequence_id``, ``gap``).

    Returns row, length and sequence_id, null for documents that no free gap holds. A gap with room
    for several documents of length ``longest`` is offered in as many equal parts.

    From large to small, a gap raises a running balance by one and a document lowers it. So gaps and
    documents pair up like brackets: a document takes the last gap that reached the level it leaves.
    A level has at most one gap and one document of each size, so its group stays small even if
    most documents are equally long.
    """
    parts = gaps.withColumn("parts", F.greatest(F.lit(1), F.expr(f"gap div {longest}")))
    offers = parts.select(F.expr("gap div parts").alias("size"), F.lit(1).alias("step"), F.col("sequence_id").alias("owner"),
                          F.explode(F.sequence(F.lit(1), F.col("parts").cast("int"))).alias("part"))
    requests = waiting.select(F.col("length").cast("long").alias("size"), F.lit(-1).alias("step"), F.col("row").alias("owner"), F.lit(0).alias("part"))
    large_first = [F.col("size").desc(), F.col("step").desc()]
    balance = prefix_sums(offers.union(requests), [*large_first, F.col("owner"), F.col("part")], ["step"])
    is_gap = F.col("step") == 1
    level = Window.partitionBy("level").orderBy(*large_first)
    return (balance.withColumn("level", F.when(is_gap, F.col("step_cum")).otherwise(F.col("step_cum") + 1))
            .withColumn("sequence_id", F.lag(F.when(is_gap, F.col("owner"))).over(level))
            .where(~is_gap).select(F.col("owner").alias("row"), F.col("size").alias("length"), "sequence_id"))


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (both long) to rows with a column ``length`` from 1 to ``capacity``.

    Sequences are filled from offset 0 without gaps. Equal rows are placed one by one. An empty table
    stays empty. Raises ValueError if a length is null or out of range.
    """
    spark = items.sparkSession
    ensure_checkpoint_dir(spark)
    rows = items.select(F.struct(*items.columns).alias("item"), "length", F.monotonically_increasing_id().alias("row")).checkpoint()
    classes = length_classes(capacity)
    sizes = rows.agg(F.count_if(F.col("length").between(1, capacity)).alias("valid"), F.count(F.lit(1)).alias("all"), F.sum("length").alias("tokens"),
                     *[F.count_if((F.col("length") > low) & (F.col("length") <= top)).alias(f"to_{top}") for low, top in classes]).first()
    if sizes["valid"] < sizes["all"]:
        raise ValueError(f"lengths must lie between 1 and {capacity}")

    def empty_sequences(first: int, count: int) -> DataFrame:
        return spark.range(first, first + count).select(F.col("id").alias("sequence_id"), F.lit(capacity).cast("long").alias("gap"))

    sequences = -(-(sizes["tokens"] or 0) // capacity)
    gaps, largest = empty_sequences(0, sequences), capacity
    placed = [rows.select("row", F.col("length").cast("long"), F.lit(None).cast("long").alias("sequence_id")).limit(0)]
    for low, top in classes:
        if not sizes[f"to_{top}"]:
            continue
        waiting = rows.where((F.col("length") > low) & (F.col("length") <= top))
        while (left := waiting.agg(F.count(F.lit(1)).alias("count"), F.sum("length").alias("tokens"), F.min("length").alias("shortest"),
                                   F.max("length").alias("longest")).first())["count"]:
            if largest < left["shortest"]:
                # So many are needed in any case; documents that are left over then open more.
                opened = max(-(-left["tokens"] // capacity), -(-left["count"] // (capacity // left["shortest"])))
                gaps, sequences, largest = gaps.union(empty_sequences(sequences, opened)), sequences + opened, capacity
            matched = match_successor_gaps(waiting, gaps.where(F.col("gap") >= left["shortest"]), min(left["longest"], largest)).checkpoint()
            waiting, found = matched.where("sequence_id IS NULL"), matched.where("sequence_id IS NOT NULL")
            placed.append(found)
            filled = found.groupBy("sequence_id").agg(F.sum("length").alias("filled"))
            gaps = (gaps.join(filled, "sequence_id", "left").select("sequence_id", (F.col("gap") - F.coalesce("filled", F.lit(0))).alias("gap"))
                    .where("gap > 0").checkpoint())
            largest = gaps.agg(F.max("gap")).first()[0] or 0
    earlier = Window.partitionBy("sequence_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    places = reduce(DataFrame.union, placed).select("row", "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
    return rows.join(places, "row").select("item.*", "sequence_id", "offset")


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """The token ids of each document, ended by id 0 and cut to pieces of at most ``capacity`` ids.

    Returns doc_id, piece (from 0), start (ids of the document before the piece), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers) and, if asked for, ids. Only the
    first piece of a cut document may be shorter than ``capacity``. A null text counts as empty.
    """
    end = np.asarray([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batch: pa.RecordBatch):
        encoding = load_encoding(tokenizer_path)
        doc_ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
        for part in text_slices(texts):
            rows = []
            for doc_id, ids in zip(doc_ids[part], (encode(encoding, text) for text in texts[part]), strict=True):
                ids += end
                total = len(ids) // 4
                bounds = [0, *range(total % capacity or capacity, total + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]), np.frombuffer(ids[4 * a:4 * b], "<u4") if with_ids else None)
                         for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
            yield dict(zip(names, map(list, zip(*rows, strict=True)), strict=False))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return map_rows(docs.select("doc_id", "text"), cut, schema)


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Each piece of each document with its place in the packed sequences."""
    return pack(token_pieces(docs, tokenizer_path, capacity, with_ids=False), capacity)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
