"""The trie of conversation prefixes, from fingerprints that can be put together.

Many stored conversations begin alike, and a fork is stored only as "the first turns of another one,
then its own". A run of turns has a fingerprint that behaves like a product: that of two runs in a row
follows from the fingerprints of both. So the fingerprint of every prefix of a fork is combined from
the head of its base and its own later turns, and no text is put together or moved.

Equal prefixes have equal fingerprints and form one node. Every member refers to its stored last turn
by the SHA-256 of role and text, and to its parent's fingerprint; a node holds only members that agree
in both, and a fingerprint that names two nodes makes the trie start again with another one.

The members' smallest conversation names a node. The nodes it names form one chain going down, so sums
over subtrees are sums along chains, plus those of the chains that hang on them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbflow.llm.common import map_rows
from curbflow.session import ensure_checkpoint_dir, ship_package

PRIME = 2 ** 127 - 1
BLOCK = 4096  # turns of a conversation, or nodes of a chain, that are handled in one group
IDS_TOGETHER = 1000
NOTHING = hashlib.sha256(b"").hexdigest()


def _factor(attempt: int) -> int:
    return int.from_bytes(hashlib.sha256(b"turns %d" % attempt).digest()[:15])


def _number(turn: bytes) -> int:
    return int.from_bytes(turn[:16]) % PRIME


def _numbered_turns(turns: DataFrame, factor: int) -> DataFrame:
    """conv_id, position (from 1), value (the fingerprint of all turns so far), turn and n_bytes.

    Turns are sorted over all partitions. A conversation that continues from one partition to the
    next takes its count and fingerprint along; there is one such row for each partition.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    placed = (turns.where("conv_id is not null")
              .select(F.col("conv_id").cast("long"), F.col("turn").alias("at"), role.alias("role"), F.substring(text, 1, 64).alias("start"),
                      F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("turn"),
                      F.octet_length(text).cast("long").alias("n_bytes")))
    order = ["conv_id", "at", "role", "start", "turn"]
    placed = (placed.repartitionByRange(*order).sortWithinPartitions(*order)
              .select(F.spark_partition_id().alias("part"), "conv_id", "turn", "n_bytes").checkpoint())

    def runs(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[bytes]]]:
        rows = zip(batch.column("part").to_pylist(), batch.column("conv_id").to_pylist(), batch.column("turn").to_pylist(), strict=True)
        for (part, conv), group in groupby(rows, lambda row: row[:2]):
            yield part, conv, [turn for _, _, turn in group]

    def last_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, last, length, value = None, None, None, 0, 0
        for batch in batches:
            for part, conv, added in runs(batch):
                first = conv if first is None else first
                if conv != last:
                    last, length, value = conv, 0, 0
                length += len(added)
                for turn in added:
                    value = (value * factor + _number(turn)) % PRIME
        if part is not None:
            yield pa.RecordBatch.from_pydict({"part": [part], "first": [first], "last": [last], "length": [length], "value": [value.to_bytes(16)]},
                                             schema=to_arrow_schema(ends))

    ends = StructType.fromDDL("part int, first long, last long, length long, value binary")
    carried: dict[int, tuple[int, int, int]] = {}
    held = (None, 0, 0)
    for row in sorted(placed.mapInArrow(last_run, ends).collect()):
        carried[row["part"]] = held
        value, length = int.from_bytes(row["value"]), row["length"]
        if held[0] == row["first"] == row["last"]:
            value, length = (held[2] * pow(factor, length, PRIME) + value) % PRIME, length + held[1]
        held = row["last"], length, value

    schema = StructType.fromDDL("conv_id long, position long, value binary, turn binary, n_bytes long")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, length, value, begun = None, 0, 0, False
        for batch in batches:
            positions, values = [], []
            for part, conv, added in runs(batch):
                if not begun:
                    (last, length, value), begun = carried[part], True
                if conv != last:
                    last, length, value = conv, 0, 0
                for turn in added:
                    length += 1
                    value = (value * factor + _number(turn)) % PRIME
                    positions.append(length)
                    values.append(value.to_bytes(16))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(positions, pa.int64()), pa.array(values, pa.binary()), batch.column("turn"), batch.column("n_bytes")],
                                             schema=to_arrow_schema(schema))

    return placed.mapInArrow(number, schema).checkpoint()


def _members(turns: DataFrame, forks: DataFrame, factor: int) -> DataFrame:
    """A row for each prefix of each conversation: conv_id, depth, key, parent, turn, n_bytes, ends."""
    forks = forks.where("conv_id is not null").groupBy("conv_id").agg(F.max(F.struct("n_head", "base_id")).alias("fork")).select("conv_id", "fork.*")
    longest = forks.agg(F.max("n_head")).first()[0] or 0
    first = F.when(F.col("position") <= longest, F.struct("position", "value", "turn", "n_bytes"))
    stored = turns.groupBy("conv_id").agg(F.max("position").alias("length"), F.sort_array(F.collect_list(first)).alias("head"))
    zero = F.lit(bytes(16))
    forked = (stored.join(forks, "conv_id", "left").join(stored.select(F.col("conv_id").alias("base_id"), F.col("head").alias("base")), "base_id", "left")
              .withColumn("n_head", F.greatest(F.coalesce("n_head", F.lit(0)).cast("long"), F.lit(0)))
              .withColumn("base", F.expr("slice(coalesce(base, array()), 1, int(n_head))"))
              .select("conv_id", "length", "n_head", "base", F.size("base").cast("long").alias("n_base"),
                      F.coalesce(F.expr("try_element_at(base, -1).value"), zero).alias("base_value"),
                      F.coalesce(F.expr("try_element_at(slice(head, 1, int(n_head)), -1).value"), zero).alias("own_value")).checkpoint())

    from_base = forked.select("conv_id", F.explode("base").alias("at"), "n_base", (F.col("length") <= F.col("n_head")).alias("short")).select(
        "conv_id", F.col("at.position").alias("depth"), F.col("at.value").alias("value"), F.lit(0).cast("long").alias("after"), zero.alias("base_value"), zero.alias("own_value"),
        "at.turn", "at.n_bytes", (F.col("short") & (F.col("at.position") == F.col("n_base"))).alias("ends"))
    # Long conversations are joined block by block, so that no task gets a whole one.
    block = F.floor(F.col("position") / BLOCK)
    blocks = forked.where("length > n_head").drop("base").withColumn("block", F.explode(F.sequence(F.floor(F.col("n_head") / BLOCK), F.floor(F.col("length") / BLOCK))))
    own = turns.withColumn("block", block).join(blocks, ["conv_id", "block"]).where("position > n_head").select(
        "conv_id", (F.col("n_base") + F.col("position") - F.col("n_head")).alias("depth"), "value", (F.col("position") - F.col("n_head")).alias("after"),
        "base_value", "own_value", "turn", "n_bytes", (F.col("position") == F.col("length")).alias("ends"))
    back = pow(factor, -1, PRIME)

    def combine(batch: pa.RecordBatch) -> Iterator[dict]:
        rows = batch.to_pydict()
        keys, parents = [], []
        for value, after, base, own, turn in zip(*(rows[c] for c in ("value", "after", "base_value", "own_value", "turn")), strict=True):
            key = int.from_bytes(value)
            if base != own:
                key = (key + (int.from_bytes(base) - int.from_bytes(own)) * pow(factor, after, PRIME)) % PRIME
            keys.append(key.to_bytes(16))
            parents.append(((key - _number(turn)) * back % PRIME).to_bytes(16))
        yield {c: rows[c] for c in ("conv_id", "depth", "turn", "n_bytes", "ends")} | {"key": keys, "parent": parents}

    prefixes = map_rows(from_base.unionByName(own), combine, "conv_id long, depth long, key binary, parent binary, turn binary, n_bytes long, ends boolean")
    roots = forked.select("conv_id", F.lit(0).cast("long").alias("depth"), zero.alias("key"), F.lit(None).cast("binary").alias("parent"), F.lit(None).cast("binary").alias("turn"),
                          F.lit(0).cast("long").alias("n_bytes"), ((F.col("n_base") == 0) & (F.col("length") <= F.col("n_head"))).alias("ends"))
    return prefixes.unionByName(roots).checkpoint()


def _ids_digest(ends: DataFrame) -> DataFrame:
    """key, depth and ends_sha256 of the sorted, comma-joined conversations that end at each node.

    Ids are sorted and joined in pieces over all partitions; only the pieces meet, and are hashed as they come.
    """
    spark = ends.sparkSession
    pieces_of = StructType.fromDDL("key binary, depth long, first long, ids string")
    digests_of = StructType.fromDDL("key binary, depth long, ends_sha256 string")

    def join(batch: pa.RecordBatch) -> Iterator[dict]:
        rows = zip(*(batch.column(c).to_pylist() for c in ("depth", "key", "conv_id")), strict=True)
        pieces = []
        for (depth, key), group in groupby(rows, lambda row: row[:2]):
            ids = [conv for _, _, conv in group]
            pieces += [(key, depth, ids[i], ",".join(map(str, ids[i:i + IDS_TOGETHER]))) for i in range(0, len(ids), IDS_TOGETHER)]
        yield dict(zip(pieces_of.names, zip(*pieces, strict=True), strict=True)) if pieces else {c: [] for c in pieces_of.names}

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed = None, None
        for batch in batches:
            done = []
            for key, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("key", "depth", "ids")), strict=True):
                if (key, depth) == node:
                    hashed.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, hashed.hexdigest()))
                node, hashed = (key, depth), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_pydict(dict(zip(digests_of.names, zip(*done, strict=True), strict=True)), schema=to_arrow_schema(digests_of))
        if node:
            yield pa.RecordBatch.from_pydict({"key": [node[0]], "depth": [node[1]], "ends_sha256": [hashed.hexdigest()]}, schema=to_arrow_schema(digests_of))

    ship_package(spark)
    order = ["depth", "key", "conv_id"]
    pieces = map_rows(ends.select(order).repartitionByRange(*order).sortWithinPartitions(*order), join, pieces_of)
    return pieces.repartition("key", "depth").sortWithinPartitions("key", "depth", "first").mapInArrow(digest, digests_of)


def _chain_totals(chains: DataFrame, root: int) -> DataFrame:
    """For each chain but the root's, leaves and saved of all chains below and including it.

    ``chains`` holds chain, parent, leaves and saved. Each round adds what chains twice as far below
    have gathered, so the number of rounds grows with the logarithm of the trie's height.
    """
    totals = chains.select("chain", "leaves", "saved")
    above = chains.where(F.col("parent") != root).select("chain", "parent").checkpoint()
    while not above.isEmpty():
        added = above.join(totals, "chain").groupBy("parent").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        totals = (totals.join(added.withColumnRenamed("parent", "chain"), "chain", "left")
                  .select("chain", (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"), (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")).checkpoint())
        above = above.join(above.select(F.col("chain").alias("parent"), F.col("parent").alias("next")), "parent").select("chain", F.col("next").alias("parent")).checkpoint()
    return totals


def prefix_trie(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """The nodes of the trie of all conversations: what they share, how they branch and what sharing saves.

    ``turns`` holds conv_id, turn, role and text; null roles and texts count as empty. Turns are ordered
    by ``turn``, null first, then by role and text. ``forks`` holds conv_id, base_id and n_head: such a
    conversation consists of the first n_head stored turns of its base (fewer if it has fewer, none if
    there is no such base), then its own stored turns after its first n_head. Others stand as stored.
    Heads should be short, as each is copied to its forks without its texts. Rows without conv_id take
    no part, repeated rows are turns like others, other columns are ignored, and without turns there are
    no nodes.

    For each node: conv_id, its smallest member; depth; parent_conv_id (null for the root); n_convs, its
    members; n_children; n_leaves, the childless nodes in its subtree, itself included; saved_tokens, the
    bytes of text that sharing saves in its subtree; ends_sha256 of the ids that end there, sorted and
    joined by commas.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    for attempt in count():
        factor = _factor(attempt)
        members = _members(_numbered_turns(turns, factor), forks, factor)
        nodes = members.groupBy("depth", "key", "parent", "turn").agg(
            F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min(F.when(F.col("ends"), F.col("conv_id"))).alias("first_end"), F.max("n_bytes").alias("n_bytes"))
        nodes = nodes.select("conv_id", "depth", "key", "parent", "n_convs", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"),
                             (~F.col("conv_id").eqNullSafe(F.col("first_end"))).alias("continues")).checkpoint()
        if nodes.groupBy("depth", "key").count().where("count > 1").isEmpty():
            break

    root = (nodes.where("depth = 0").select("conv_id").first() or [-1])[0]
    chains = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.min_by("parent", "depth").alias("parent"), F.max("depth").alias("bottom"), F.sum("saved").alias("saved"))
    hanging = chains.where("top > 0").withColumn("at", F.col("top") - 1)
    from_root = hanging.where("at = 0").withColumn("parent_conv_id", F.lit(root).cast("long"))
    above = nodes.where("depth > 0").select(F.col("key").alias("parent"), F.col("depth").alias("at"), F.col("conv_id").alias("parent_conv_id"))
    edges = from_root.unionByName(hanging.where("at > 0").join(above, ["parent", "at"])).select("conv_id", "parent_conv_id", "at", "bottom", "saved").checkpoint()
    branched = edges.select(F.col("parent_conv_id").alias("conv_id"), F.col("at").alias("bottom"), F.lit(0).alias("leaves")).distinct()
    chains = edges.join(branched, ["conv_id", "bottom"], "left").select(F.col("conv_id").alias("chain"), F.col("parent_conv_id").alias("parent"), F.coalesce("leaves", F.lit(1)).cast("long").alias("leaves"), "saved")

    below = (edges.select(F.col("conv_id").alias("chain"), "parent_conv_id", "at").join(_chain_totals(chains, root), "chain")
             .groupBy(F.col("parent_conv_id").alias("conv_id"), F.col("at").alias("depth")).agg(F.count(F.lit(1)).alias("branches"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("more")))
    tops = edges.select("conv_id", (F.col("at") + 1).alias("depth"), "parent_conv_id")
    none = F.lit(0).cast("long")
    nodes = (nodes.join(below, ["conv_id", "depth"], "left").join(tops, ["conv_id", "depth"], "left")
             .withColumn("n_children", F.coalesce("branches", none) + F.col("continues").cast("long"))
             .withColumn("leaves", F.coalesce("leaves", none) + (F.col("n_children") == 0).cast("long"))
             .withColumn("saved", F.col("saved") + F.coalesce("more", none))
             .withColumn("block", F.floor(F.col("depth") / BLOCK)).checkpoint())
    down = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (nodes.groupBy("conv_id", "block").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
              .select("conv_id", "block", F.sum("leaves").over(deeper).alias("deeper_leaves"), F.sum("saved").over(deeper).alias("deeper_saved")))
    return (nodes.withColumn("leaves", F.sum("leaves").over(down)).withColumn("saved", F.sum("saved").over(down))
            .join(blocks, ["conv_id", "block"]).join(_ids_digest(members.where("ends")), ["key", "depth"], "left")
            .select("conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
                    (F.col("leaves") + F.coalesce("deeper_leaves", none)).alias("n_leaves"), (F.col("saved") + F.coalesce("deeper_saved", none)).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))
