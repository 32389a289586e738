"""Declared schemas and readers for the input tables.

Readers project the declared columns (so Parquet scans read only those) and fail early when a
column is missing instead of inferring a schema.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VIOLATION_FIELDS = [
    T.StructField("violation_id", T.LongType(), False),
    T.StructField("created_datetime", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("junction_name", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("violation_type", T.StringType()),
    T.StructField("offence_code", T.StringType()),
    T.StructField("police_station", T.StringType()),
    T.StructField("center_code", T.StringType()),
    T.StructField("data_sent_to_scita", T.StringType()),
    T.StructField("hour_ist", T.IntegerType()),
    T.StructField("weekday_num", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("weekend", T.IntegerType()),
    T.StructField("peak_hour", T.IntegerType()),
    T.StructField("day_of_week", T.StringType()),
]
VIOLATIONS_SCHEMA = T.StructType(VIOLATION_FIELDS)
RAW_COLUMNS = [f.name for f in VIOLATION_FIELDS]

FEED_SCHEMA = T.StructType(
    [VIOLATION_FIELDS[0], T.StructField("received_at", T.TimestampType(), False)] + VIOLATION_FIELDS[1:]
)

SCENARIOS_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.LongType(), False),
        T.StructField("junction_name", T.StringType()),
        T.StructField("restriction_pct", T.DoubleType()),
    ]
)


class MissingColumnError(ValueError):
    """Raised when an input lacks a declared column."""


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Select the declared columns in order, cast to the declared types; fail if one is missing."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{what} lacks declared column(s): {', '.join(missing)}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    return conform(spark.read.parquet(path), schema, what)


def read_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ticket export of a data folder."""
    return read_parquet_table(spark, table_path(data_dir, "violations"), VIOLATIONS_SCHEMA, "violations")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message feed of later ticket versions."""
    return read_parquet_table(spark, table_path(data_dir, "violation_feed"), FEED_SCHEMA, "violation_feed")


def read_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if restriction requests."""
    return read_parquet_table(spark, table_path(data_dir, "restriction_scenarios"), SCENARIOS_SCHEMA,
                              "restriction_scenarios")


#: Texts that stand for a missing value in an exported file.
NULL_TEXTS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")


def _from_text(field: T.StructField, text: Column) -> Column:
    """A field of a file as its declared type; null where it doesn't fit. Whole numbers may be written as 8.0."""
    if field.dataType not in (T.IntegerType(), T.LongType()):
        return text.try_cast(field.dataType)
    number = text.try_cast("decimal(38,6)")
    return F.coalesce(text.try_cast(field.dataType), F.when(number == F.floor(number), number.try_cast(field.dataType)))


def read_violations_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ticket export as UTF-8 CSV files with a header; columns are found by name and may come in any order.

    White space, commas, quotes and line breaks inside quoted fields are kept. NULL_TEXTS and values
    that don't fit their column's type become null. As a field may hold line breaks, one task reads
    each file, so write large exports as many files.
    """
    df = spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"').csv(path)
    # Spreadsheets may put a byte order mark before the first name.
    df = df.toDF(*[name.lstrip("\ufeff") for name in df.columns])
    missing = [name for name in RAW_COLUMNS if name not in df.columns]
    if missing:
        raise MissingColumnError(f"violations csv lacks declared column(s): {', '.join(missing)}")
    fields = {f.name: F.when(~df[f.name].isin(*NULL_TEXTS), df[f.name]) for f in VIOLATION_FIELDS}
    return df.select(*[_from_text(f, fields[f.name]).alias(f.name) for f in VIOLATION_FIELDS])
