"""Batch logs: idempotent per-micro-batch outputs of streaming jobs.

Every micro-batch writes its result into its own folder ``batch_id=N``
under a log root, replacing that folder if the batch is replayed after a
restart. Readers reduce the log with an aggregation (latest wins, sums,
minimums), which Spark runs with partial aggregation. Nothing is ever
deleted in place.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").format(fmt).save(batch_path(root, batch_id))


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batches of a log with a ``batch_id`` column (empty when nothing was written yet)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).option("basePath", root).parquet(root)
    except AnalysisException:
        # Nothing has been written to this log yet.
        return spark.createDataFrame([], full)
