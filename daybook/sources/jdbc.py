"""Bulk reads and writes of the stored tables in an external relational database.

Reads are partitioned on a numeric key so that every executor pulls its own
key range in parallel; writes are batched inserts from every partition.
Nothing here opens a database: the caller passes a JDBC URL and properties
for a database that is already running, and the JDBC driver must be on the
classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The stored tables, their keys and the numeric column that splits reads.
TABLES = {
    "series_catalog": {"key": ["job_idx", "metric_id"], "split": "job_idx"},
    "series_points": {"key": ["job_idx", "metric_id", "metric_timestamp"], "split": "job_idx"},
    "extract_runs": {"key": ["run_id"], "split": "run_id"},
    "forecast_configs": {"key": ["config_id"], "split": "config_id"},
}


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict, partitions: int = 64,
                    split_column: str | None = None) -> DataFrame:
    """Read a table in parallel key ranges of ``split_column`` (bounds from the table itself)."""
    split = split_column or TABLES.get(table, {}).get("split")
    if not split:
        return spark.read.jdbc(url, table, properties=properties)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({split}) AS lo, MAX({split}) AS hi FROM {table}) b", properties=properties
    ).first()
    if bounds is None or bounds.lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=split, lowerBound=int(bounds.lo), upperBound=int(bounds.hi) + 1,
        numPartitions=partitions, properties=properties,
    )


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append",
                     batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Batched inserts from every partition (``partitions`` caps concurrent connections)."""
    out = df.coalesce(partitions) if partitions else df
    out.write.option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED").jdbc(
        url, table, mode=mode, properties=properties
    )


def sync_tables(spark: SparkSession, root_reader, url: str, properties: dict,
                tables: list[str] | None = None) -> dict[str, int]:
    """Copy stored tables into the database; ``root_reader(name)`` returns each table's DataFrame.

    Map columns are stored as sorted JSON text, since relational tables have no map type.
    """
    counts = {}
    for name in tables or list(TABLES):
        df = root_reader(name)
        for field in df.schema.fields:
            if field.dataType.typeName() == "map":
                df = df.withColumn(field.name, F.to_json(F.map_from_entries(F.array_sort(F.map_entries(field.name)))))
        write_jdbc_table(df, url, name, properties)
        counts[name] = df.count()
    return counts
