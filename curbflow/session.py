"""Session helpers: a local session for tests and tools, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "curbflow") -> SparkSession:
    """Build (or reuse) a local session configured the way the library expects.

    The session time zone is UTC because tickets carry UTC creation times; the UI is off.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, setting a private one only when none is configured.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as is. In local runs,
    where it is unset, a fresh folder under the system temporary directory is created for this run.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not conf_dir and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not conf_dir:
        conf_dir = tempfile.mkdtemp(prefix="curbflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    spark.sparkContext.setCheckpointDir(conf_dir)
    return spark.sparkContext.getCheckpointDir() or conf_dir


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint folder for intermediate tables written by a job."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, name)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to a fresh folder under the checkpoint folder and read from there.

    Unlike ``checkpoint``, the rows are compressed by column, later reads take only the columns they need, and Spark
    knows the table's size, so small tables are broadcast to joins.
    """
    path = scratch_dir(df.sparkSession, f"tables/{uuid.uuid4().hex}")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``curbflow`` importable in Python workers before a grouped pandas function runs.

    The package is zipped once per session into a fresh temporary folder and added with
    ``addPyFile``, which distributes it to every executor.
    """
    import zipfile

    app_id = spark.sparkContext.applicationId
    if app_id in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="curbflow-pkg-"), "curbflow.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(app_id)


def group_parallelism(spark: SparkSession) -> int:
    """Partitions for grouped pandas work: one per available core, so groups spread over executors."""
    return max(1, spark.sparkContext.defaultParallelism)
