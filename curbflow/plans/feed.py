"""Jobs over the message feed: the batch upsert and the two streaming views."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.feed import CURRENT_COLUMNS, junction_surges, ticket_versions, upsert
from curbflow.plans.common import output_dir
from curbflow.sources.sinks import write_parquet
from curbflow.sources.tables import read_feed, read_violations, table_path
from curbflow.streaming import feed_streams


def feed_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the export and the feed to the current-ticket table and overwrite it (one row per ticket).

    The table in ``out_dir`` may hold tickets of earlier runs; an older message never replaces them.
    """
    path = output_dir(spark, "current_tickets", out_dir)
    current = upsert(read_violations(spark, data_dir), read_feed(spark, data_dir))
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:  # the first run
        stored = None
    if stored is not None:
        # stored away from the table first, because that is overwritten
        current = upsert(current, stored).withColumn(
            "source", F.when(F.col("received_at").isNull(), "export").otherwise("feed")).checkpoint()
    write_parquet(current, path)
    return spark.read.parquet(path).select(*CURRENT_COLUMNS)


def feed_hourly_counts_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct tickets per junction and UTC creation hour, each placed by its latest feed message.

    The feed is read as a stream until the end of the available input; ``work_dir`` holds the
    checkpoint and the per-ticket table, so a second call with the same folder resumes.
    """
    base = output_dir(spark, "feed_hourly_counts", work_dir)
    feed_streams.run_ticket_placements(spark, table_path(data_dir, "violation_feed"),
                                       os.path.join(base, "checkpoint"), os.path.join(base, "placements"))
    return feed_streams.hourly_counts_from_placements(spark, os.path.join(base, "placements"))


def feed_latest_status_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per ticket in the feed: latest receipt time, forwarded status of that message and message count."""
    base = output_dir(spark, "feed_latest_status", work_dir)
    feed_streams.run_latest_status(spark, table_path(data_dir, "violation_feed"),
                                   os.path.join(base, "checkpoint"), os.path.join(base, "status"))
    return feed_streams.read_keyed_table(spark, os.path.join(base, "status"), feed_streams.STATUS_SCHEMA)


def ticket_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of every ticket, to rerun reports as of a past date and to trace corrections."""
    path = output_dir(spark, "ticket_history", out_dir)
    write_parquet(ticket_versions(read_violations(spark, data_dir), read_feed(spark, data_dir)), path)
    return spark.read.parquet(path)


def junction_surge_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None, least_tickets: int = 5, times_usual: float = 2.0) -> DataFrame:
    """Junction hours that get far more tickets than usual, as the feed streams in.

    A second call with the same ``work_dir`` resumes after the messages that were already read.
    """
    base = output_dir(spark, "junction_surges", work_dir)
    placements = os.path.join(base, "placements")
    feed_streams.run_ticket_placements(spark, table_path(data_dir, "violation_feed"), os.path.join(base, "checkpoint"), placements)
    placed = feed_streams.read_keyed_table(spark, placements, feed_streams.PLACEMENT_SCHEMA)
    return junction_surges(placed, read_violations(spark, data_dir), least_tickets, times_usual)
