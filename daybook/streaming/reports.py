"""Streaming submission counts and submission attempts.

Both streams drop replayed rows with ``dropDuplicatesWithinWatermark`` on
``seq`` (copies carry the same event time, and the watermark bounds the
dedup state to the one-day lateness the streams accept), then count each
micro-batch in ``foreachBatch`` and append the partial counts to a batch
log. Final counts are the sums over the log, so late rows that arrive in
later batches still land in their window, and a replayed batch replaces
its own folder instead of adding to the totals.

Windows are closed once the watermark (latest event time minus the allowed
lateness) passes their end; ``closed_windows`` returns those only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators import reports
from daybook.streaming.log import read_log, write_batch

SIZES_SECONDS = {"1m": 60, "5m": 300, "1d": 86_400}
SLIDING_7D = 7

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("n", T.LongType()),
        T.StructField("max_event", T.TimestampType()),
    ]
)


def window_assignments(rows: DataFrame, ts_col: str = "received_at") -> DataFrame:
    """Each row's windows: tumbling 1m, 5m, 1d (epoch aligned) and the seven 7d windows holding it."""
    secs = F.unix_seconds(F.col(ts_col))
    tumbling = [
        F.struct(
            F.lit(name).alias("size"),
            F.timestamp_seconds(F.floor(secs / size) * size).alias("start"),
            F.lit(size).alias("len"),
        )
        for name, size in SIZES_SECONDS.items()
    ]
    day = F.floor(secs / 86_400) * 86_400
    sliding = [
        F.struct(
            F.lit("7d").alias("size"),
            F.timestamp_seconds(day - k * 86_400).alias("start"),
            F.lit(SLIDING_7D * 86_400).alias("len"),
        )
        for k in range(SLIDING_7D)
    ]
    return rows.select("*", F.explode(F.array(*tumbling, *sliding)).alias("w"))


def count_batch(batch: DataFrame, batch_id: int, log_root: str) -> None:
    """Partial window counts of one micro-batch, appended to the count log."""
    rows = batch.select(F.coalesce("job", F.lit("")).alias("job"), "received_at")
    counts = window_assignments(rows).groupBy("job", F.col("w.size").alias("size"), F.col("w.start").alias(
        "window_start"
    ), F.col("w.len").alias("len")).agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("max_event"))
    out = counts.select(
        "job", "size", "window_start",
        F.timestamp_seconds(F.unix_seconds("window_start") + F.col("len")).alias("window_end"),
        "n", "max_event",
    )
    write_batch(out, log_root, batch_id)


def window_counts(spark: SparkSession, log_root: str) -> DataFrame:
    """Total rows per (job, size, window_start) over the whole log."""
    log = read_log(spark, log_root, COUNT_SCHEMA)
    return log.groupBy("job", "size", "window_start", "window_end").agg(F.sum("n").alias("n"))


def closed_windows(spark: SparkSession, log_root: str, lateness_seconds: int = 86_400) -> DataFrame:
    """Windows whose end is at or before the watermark (latest event minus the lateness)."""
    latest = read_log(spark, log_root, COUNT_SCHEMA).agg(F.max("max_event")).first()[0]
    counts = window_counts(spark, log_root)
    if latest is None:
        return counts.limit(0)
    wm = F.timestamp_seconds(F.lit(int(latest.timestamp()) - lateness_seconds))
    return counts.filter(F.col("window_end") <= wm)


def start_count_stream(source: DataFrame, root: str, lateness: str = "1 day", available_now: bool = True):
    """Start the count stream: dedup within the lateness bound, then log partial counts."""
    deduped = source.withWatermark("received_at", lateness).dropDuplicatesWithinWatermark(["seq"])
    w = deduped.writeStream.foreachBatch(
        lambda df, bid: count_batch(df, bid, os.path.join(root, "counts_log"))
    ).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


BUCKET_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("biz_date_raw", T.StringType()),
        T.StructField("bucket_ms", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


def bucket_batch(batch: DataFrame, batch_id: int, log_root: str, width_ms: int) -> None:
    """Partial bucket counts of one micro-batch, appended to the bucket log."""
    b = reports.submission_buckets(batch, width_ms).select("job", "biz_date_raw", "bucket_ms", "n")
    write_batch(b, log_root, batch_id)


def start_attempt_stream(source: DataFrame, root: str, width_ms: int = reports.BUCKET_MS_LONG,
                         lateness: str = "1 day", available_now: bool = True):
    """Start the attempt stream over report rows (``seq, job, biz_date_raw, sample_ts_ms``)."""
    timed = source.withColumn("event_time", F.timestamp_millis("sample_ts_ms"))
    deduped = timed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["seq"])
    w = deduped.writeStream.foreachBatch(
        lambda df, bid: bucket_batch(df, bid, os.path.join(root, "bucket_log"), width_ms)
    ).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def attempts_from_log(spark: SparkSession, root: str, width_ms: int = reports.BUCKET_MS_LONG) -> DataFrame:
    """Attempts over the summed bucket counts of the log."""
    log = read_log(spark, os.path.join(root, "bucket_log"), BUCKET_SCHEMA)
    buckets = log.groupBy("job", "biz_date_raw", "bucket_ms").agg(F.sum("n").alias("n")).withColumn(
        "bucket_end", F.timestamp_millis("bucket_ms")
    )
    return reports.submission_attempts(buckets, width_ms)
