"""Streaming jobs run to completion over the stored tables.

Each job streams one stored table (a file stream over its Parquet file or folder),
processes everything available with ``trigger(availableNow=True)`` and
returns the resulting table. State and logs go to a fresh folder under the
session's checkpoint root, so a stopped run can be restarted from its
checkpoint.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import reports
from daybook.plans.report import REPORT_END, REPORT_METRIC, REPORT_START
from daybook.session import scratch_path, use_utc
from daybook.sources.tables import table_path
from daybook.streaming import convert as sconvert
from daybook.streaming import ingest as singest
from daybook.streaming import reports as sreports


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one stored table."""
    use_utc(spark)
    schema = spark.read.parquet(table_path(root, name)).schema
    path = table_path(root, name)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return singest.sample_stream(spark, path, schema, max_files=max_files)
    return singest.sample_stream(spark, root, schema, glob=f"{name}.parquet", max_files=max_files)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def push_ingest_stream(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The daily table built by the streaming ingest after the whole table was consumed."""
    store = singest.IngestStore(store_root or scratch_path(spark, "ingest-stream"))
    _run(singest.start_ingest_stream(table_stream(spark, root, "metric_samples"), store))
    return singest.daily_table(spark, store).drop("created_at", "updated_at")


def stream_counts(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Arrival counts per job in 1m, 5m, 1d tumbling and 7d sliding windows."""
    base = store_root or scratch_path(spark, "count-stream")
    _run(sreports.start_count_stream(table_stream(spark, root, "metric_samples"), base))
    return sreports.window_counts(spark, f"{base}/counts_log")


def stream_attempts(
    spark: SparkSession,
    root: str,
    store_root: str | None = None,
    metric: str = REPORT_METRIC,
    start: _dt.datetime = REPORT_START,
    end: _dt.datetime = REPORT_END,
) -> DataFrame:
    """Submission attempts detected by the streaming bucket counter."""
    base = store_root or scratch_path(spark, "attempt-stream")
    rows = reports.report_rows(table_stream(spark, root, "metric_samples"), metric, start, end, dedupe=False)
    width = reports.bucket_width_ms((end - start).days)
    _run(sreports.start_attempt_stream(rows, base, width))
    return sreports.attempts_from_log(spark, base, width)


def stream_convert(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Converted samples produced by the streaming business-date conversion."""
    store = sconvert.ConvertStore(store_root or scratch_path(spark, "convert-stream"))
    _run(sconvert.start_convert_stream(table_stream(spark, root, "export_lines"), store))
    return sconvert.converted_samples(spark, store)
