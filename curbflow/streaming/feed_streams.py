"""Streaming views of the message feed.

Both jobs read the feed as a file stream with its declared schema, keep per-ticket state in
Spark's state store (a streaming aggregation keyed by ticket, output mode ``update``) and merge
each micro-batch into a keyed table with ``foreachBatch``. The checkpoint folder holds the source
offsets and the state, so a restarted query resumes after the last committed batch. The merge
replaces a ticket's row by its full aggregate, so replaying a batch after a failure writes the same
table again instead of counting twice.

The keyed table is written as numbered versions (``v<batch>``); a version is complete once its
``_SUCCESS`` marker exists, and readers take the newest complete version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.text import normalize_junction, validated_flag
from curbflow.functions.timeparse import parse_utc_timestamp, utc_hour_bucket
from curbflow.sources.tables import FEED_SCHEMA


def _fs_path(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path for ``path``, so versions work on any storage Spark can write."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _complete(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, p = _fs_path(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v") and name[1:].isdigit() and _complete(spark, st.getPath().toString()):
            out.append(int(name[1:]))
    return sorted(out)


def read_keyed_table(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Newest complete version of a keyed table written by a feed stream (empty if none)."""
    vs = _versions(spark, table_dir)
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(table_dir, f"v{vs[-1]:012d}"))


def _merge_writer(table_dir: str, key: str, schema: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = os.path.join(table_dir, f"v{batch_id:012d}")
        if _complete(spark, target):
            return  # this batch was merged before a restart
        previous = [v for v in _versions(spark, table_dir) if v < batch_id]
        changed = batch.select(*[c.split()[0] for c in schema.split(", ")])
        if previous:
            old = spark.read.schema(schema).parquet(os.path.join(table_dir, f"v{previous[-1]:012d}"))
            merged = old.join(changed.select(key), key, "left_anti").unionByName(changed)
        else:
            merged = changed
        merged.write.mode("overwrite").parquet(target)
    return merge


def read_feed_stream(spark: SparkSession, feed_path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a file stream: a folder of Parquet files, or one Parquet file read from its folder."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    fs, p = _fs_path(spark, feed_path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(feed_path)


PLACEMENT_SCHEMA = "violation_id bigint, received_at timestamp, junction_name string, hour_bucket timestamp"
STATUS_SCHEMA = "violation_id bigint, last_received_at timestamp, validated boolean, messages bigint"


def run_ticket_placements(spark: SparkSession, feed_path: str, checkpoint_dir: str, table_dir: str,
                          files_per_trigger: int | None = None) -> None:
    """Keep each ticket's latest placement (junction, UTC creation hour) as the feed streams in."""
    stream = read_feed_stream(spark, feed_path, files_per_trigger)
    latest = stream.groupBy("violation_id").agg(
        F.max_by(F.struct("received_at", "junction_name", "created_datetime"), F.col("received_at")).alias("_m"))
    placed = latest.select(
        "violation_id", F.col("_m.received_at").alias("received_at"),
        normalize_junction(F.col("_m.junction_name")).alias("junction_name"),
        utc_hour_bucket(parse_utc_timestamp(F.col("_m.created_datetime"))).alias("hour_bucket"),
    )
    q = (placed.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
         .foreachBatch(_merge_writer(table_dir, "violation_id", PLACEMENT_SCHEMA)).trigger(availableNow=True).start())
    q.awaitTermination()


def hourly_counts_from_placements(spark: SparkSession, table_dir: str) -> DataFrame:
    placements = read_keyed_table(spark, table_dir, PLACEMENT_SCHEMA)
    return placements.filter(F.col("hour_bucket").isNotNull()).groupBy("junction_name", "hour_bucket").agg(
        F.count(F.lit(1)).alias("tickets"))


def run_latest_status(spark: SparkSession, feed_path: str, checkpoint_dir: str, table_dir: str,
                      files_per_trigger: int | None = None) -> None:
    """Upsert each ticket's latest forwarded status and message count as the feed streams in."""
    stream = read_feed_stream(spark, feed_path, files_per_trigger)
    status = stream.groupBy("violation_id").agg(
        F.max("received_at").alias("last_received_at"),
        F.max_by(F.col("data_sent_to_scita"), F.col("received_at")).alias("_flag"),
        F.collect_set("received_at").alias("_times"),
    ).select("violation_id", "last_received_at", validated_flag(F.col("_flag")).alias("validated"),
             F.size("_times").cast("long").alias("messages"))
    q = (status.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
         .foreachBatch(_merge_writer(table_dir, "violation_id", STATUS_SCHEMA)).trigger(availableNow=True).start())
    q.awaitTermination()
