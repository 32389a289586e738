"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbflow.session import ship_package
from curbflow.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def map_rows(df: DataFrame, function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch | dict]], schema: str | StructType) -> DataFrame:
    """Apply ``function`` to each Arrow batch; it yields batches, or dicts of column lists, of ``schema``."""
    ship_package(df.sparkSession)
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for out in function(batch):
                yield pa.RecordBatch.from_pydict(out, schema=arrow) if isinstance(out, dict) else out

    return df.mapInArrow(run, fields)


def text_slices(texts: list[str], chars: int = 2_000_000) -> Iterator[slice]:
    """Slices of a batch holding about ``chars`` characters each, so that working memory stays bounded."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
