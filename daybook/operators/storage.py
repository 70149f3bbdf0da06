"""Partitioned storage of points and retention.

Points are stored partitioned by month and by a job bucket
(``job_idx mod 8``) and sorted by series and time inside each file, so that
scans by time range or by job prune whole folders and series reads are
sequential. A large partition has several files, each with its own range of
series. Writes use dynamic partition overwrite: re-writing a month replaces
that month's folders and leaves the others alone. Retention archives the
expired rows and leaves it to the operator to remove folders of old months.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import scratch_path

BUCKETS = 8
PARTITION = ["month", "bucket"]
ORDER = ["job_idx", "metric_id", "metric_timestamp"]


def with_layout(points: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Add ``month`` (first day of the UTC month) and ``bucket`` (job_idx mod buckets)."""
    return points.withColumn("month", F.trunc(F.to_date("metric_timestamp"), "month")).withColumn(
        "bucket", F.pmod(F.col("job_idx"), F.lit(buckets)).cast("int")
    )


def _write_laid_out(laid: DataFrame, path: str) -> None:
    """Replace the partitions of ``laid`` in the table at ``path``."""
    (
        laid.sortWithinPartitions(*PARTITION, *ORDER)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION)
        .parquet(path)
    )


def write_points(points: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Write points partitioned by month and bucket; each task writes one range of the table's order."""
    _write_laid_out(with_layout(points, buckets).repartitionByRange(*PARTITION, *ORDER), path)


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned points table; filters on month and bucket prune folders."""
    return spark.read.option("basePath", path).parquet(path)


def retention_split(points: DataFrame, as_of: _dt.date, retention_days: int) -> tuple[DataFrame, DataFrame, _dt.date]:
    """(retained, dropped, cutoff): rows whose UTC date is on or after the cutoff are retained."""
    cutoff = as_of - _dt.timedelta(days=retention_days)
    d = F.to_date("metric_timestamp")
    return points.filter(d >= F.lit(cutoff)), points.filter(d < F.lit(cutoff)), cutoff


def apply_retention(points: DataFrame, as_of: _dt.date, retention_days: int, archive_path: str) -> tuple[DataFrame, dict]:
    """Archive the rows older than the cutoff; returns the retained rows and a report.

    Expired rows are merged into the archive, so it keeps those of earlier runs and a
    repeated run changes nothing. Retained rows are not written again: the cutoff is a
    filter on whole dates. The report has ``cutoff``, the rows ``dropped``, how many of
    them are ``archived``, and ``removable_before``: folders of months before it hold
    archived rows only.
    """
    spark = points.sparkSession
    retained, dropped, cutoff = retention_split(points, as_of, retention_days)
    archived = 0
    if upsert_partitioned(spark, archive_path, dropped, scratch_path(spark, "archive")):
        stored = read_points(spark, archive_path).select(*ORDER)
        archived = dropped.join(stored.distinct(), ORDER, "left_semi").count()
    return retained, {"cutoff": cutoff, "dropped": dropped.count(), "archived": archived, "removable_before": cutoff.replace(day=1)}


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at a path."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(folder) and len(files.listStatus(folder)) > 0


def upsert_partitioned(spark: SparkSession, path: str, incoming: DataFrame, staging: str,
                       buckets: int = BUCKETS) -> int:
    """Merge incoming points into a partitioned points table, rewriting only touched partitions.

    ``incoming`` has the points columns. The (month, bucket) partitions it
    touches are read, merged (an incoming point replaces the stored one with
    the same series and time) and written to ``staging``; the table is then
    overwritten from the staged copy with dynamic partition overwrite, so no
    plan overwrites the files it reads. Incoming rows without series or time
    are ignored, and a table that doesn't exist yet is created. Returns the number of partitions rewritten.
    """
    inc = with_layout(incoming.select(*ORDER, "metric_value", "run_id").dropna(subset=ORDER), buckets)
    touched = [(r["month"], r["bucket"]) for r in inc.select(*PARTITION).distinct().collect()]  # months x buckets
    if not touched:
        return 0
    if not has_files(spark, path):
        _write_laid_out(inc.repartitionByRange(*PARTITION, *ORDER), path)
        return len(touched)
    by_bucket: dict[int, list[_dt.date]] = {}
    for month, bucket in touched:
        by_bucket.setdefault(bucket, []).append(month)
    # Literal filters on the partition columns keep untouched folders out of the scan.
    hit = reduce(or_, [(F.col("bucket") == b) & F.col("month").isin(months) for b, months in by_bucket.items()])
    kept = read_points(spark, path).filter(hit).join(inc.select(*ORDER), ORDER, "left_anti")
    _write_laid_out(kept.unionByName(inc.select(*kept.columns)).repartitionByRange(*PARTITION, *ORDER), staging)
    _write_laid_out(read_points(spark, staging), path)
    return len(touched)


def compact_old_partitions(spark: SparkSession, path: str, older_than: _dt.date, staging: str) -> int:
    """Rewrite partitions of months before ``older_than`` as few sorted files.

    Old months stop changing, so that is the cheapest layout to scan. The
    rewrite goes through a staging copy and dynamic partition overwrite, like
    ``upsert_partitioned``. Returns the number of partitions rewritten.
    """
    old = read_points(spark, path).filter(F.col("month") < F.lit(older_than.replace(day=1)))
    parts = old.select(*PARTITION).distinct().count()
    if parts:
        _write_laid_out(old.repartitionByRange(*PARTITION, *ORDER), staging)
        _write_laid_out(read_points(spark, staging), path)
    return parts
