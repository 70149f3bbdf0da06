"""Reading the stored tables.

Every table is a Parquet dataset named after the table under one root
folder. Reads select only the columns a job uses, so scans prune columns,
and filters on top-level columns reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of a table under a root folder (``<root>/<name>.parquet``)."""
    single = os.path.join(root, f"{name}.parquet")
    if os.path.exists(single) or "://" in root:
        return single
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(root, name))
