"""Session helpers shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def get_session(app_name: str = "daybook", master: str | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on.

    All business dates and day boundaries are UTC, adaptive execution stays
    on so that shuffle partitions coalesce and skewed joins split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    return spark


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make the daybook package importable by the Python workers of this session.

    Grouped pandas functions and Arrow decoders run in worker processes,
    which import daybook by name. When the package is not installed on the
    workers' path, it is zipped once and added with ``addPyFile``, exactly
    as ``--py-files`` would ship it.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" not in pkg_dir:
        out = os.path.join(tempfile.mkdtemp(prefix="daybook-lib-"), "daybook.zip")
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py"):
                        full = os.path.join(base, f)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        spark.sparkContext.addPyFile(out)
    _SHIPPED.add(app)


def use_utc(spark: SparkSession) -> None:
    """Prepare a session for daybook jobs: UTC day boundaries and the library on the workers."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_library(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder, shared by all executors, in which jobs stage intermediate tables.

    It is the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Where neither is set it lies in the warehouse, which executors
    share too; a machine-local temporary folder is never used.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/staging"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's staging, deleted when the session's JVM ends."""
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table once and read it back.

    Later steps then read files that every executor sees instead of
    computing the rows again, Spark knows their size when it plans joins,
    and a lost executor costs no recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
