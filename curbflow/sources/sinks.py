"""Sinks for stage outputs and reports.

Tables are written with overwrite semantics so a rerun replaces, never appends. Reports are
written by Spark's own writers: CSV with a header (null as an empty field), JSON lines with one
object per row, and node-link graphs as a nodes table plus an edges table of JSON lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a stage table, compressed with zstd; array columns stay arrays."""
    df.write.mode("overwrite").parquet(path, compression="zstd")


def write_csv_report(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Overwrite a CSV report with a header, null written as an empty field.

    When ``order_by`` is given the rows are range-partitioned and sorted, so the part files read in
    order give the ranked report; no single task has to hold the whole report.
    """
    out = df.orderBy(*order_by) if order_by else df
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("nullValue", "").option("emptyValue", "").csv(path))


def write_json_report(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Overwrite a JSON-lines report, one object per row, nested arrays kept."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json_report(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_graph(nodes: DataFrame, edges: DataFrame, path: str) -> None:
    """Write a directed graph as node-link JSON lines: ``<path>/nodes`` and ``<path>/links``.

    Each node row carries ``id`` and its attributes; each link row carries ``source``, ``target``
    and its attributes, as a node-link document does.
    """
    nodes.write.mode("overwrite").option("ignoreNullFields", False).json(os.path.join(path, "nodes"))
    edges.write.mode("overwrite").option("ignoreNullFields", False).json(os.path.join(path, "links"))


def read_graph(spark: SparkSession, path: str, node_schema: str, edge_schema: str) -> tuple[DataFrame, DataFrame]:
    """Read a graph written by :func:`write_graph`."""
    nodes = spark.read.schema(node_schema).json(os.path.join(path, "nodes"))
    edges = spark.read.schema(edge_schema).json(os.path.join(path, "links"))
    return nodes, edges

