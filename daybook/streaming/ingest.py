"""Push ingest as a Structured Streaming job.

Each micro-batch is judged with the batch rules; accepted samples are
resolved to one row per (series, business date) within the batch and the
winners are appended to the daily log, rejected samples to the dead-letter
log, new series to the registry log and accepted samples to the forward
log as text lines (best effort: a failed forward is recorded, not raised).
Every write goes to the batch's own folder, so a batch replayed after a
restart replaces its earlier attempt. The stored daily table is the log
reduced by "latest submission wins", which is associative, so the result
does not depend on how the input was cut into batches.

Late resubmissions simply arrive in a later batch and win the reduction;
nothing is dropped for lateness, because the state lives in the daily log
rather than in a watermark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators import ingest
from daybook.streaming.log import read_log, write_batch

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("metric_name", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("series_key", T.StringType()),
        T.StructField("biz_date", T.DateType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("metric_timestamp", T.TimestampType()),
        T.StructField("submission_timestamp", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("metric_name", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("series_key", T.StringType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("first_seen_labels", T.MapType(T.StringType(), T.StringType())),
    ]
)


class IngestStore:
    """Folder layout of the ingest logs under one root."""

    def __init__(self, root: str):
        self.root = root
        self.daily = os.path.join(root, "daily_log")
        self.registry = os.path.join(root, "registry_log")
        self.rejected = os.path.join(root, "rejected_log")
        self.forward = os.path.join(root, "forward_log")
        self.forward_failures = os.path.join(root, "forward_failures")
        self.checkpoint = os.path.join(root, "_checkpoint")


def ingest_batch(batch: DataFrame, batch_id: int, store: IngestStore, n_days: int = 365) -> None:
    """Process one micro-batch: validate, resolve, and append to the logs.

    Each log reads the columns it needs from ``batch``. A copy in memory would hold
    many times the size of the files, a whole row group in each task.
    """
    judged = ingest.judge_samples(batch, n_days)
    now = F.current_timestamp()
    accepted = judged.filter(F.col("reason").isNull())
    daily = ingest.resolve_daily(accepted, n_days).withColumn("processed_at", now)
    write_batch(daily.select(*[f.name for f in DAILY_SCHEMA.fields]), store.daily, batch_id)
    reg = ingest.series_registry(accepted).select(*[f.name for f in REGISTRY_SCHEMA.fields])
    write_batch(reg, store.registry, batch_id)
    rejected = judged.filter(F.col("reason").isNotNull()).select(
        "seq", "endpoint_path", "reason", "metric_name", F.col("job").alias("metric_job_name"),
        F.col("labels")["biz_date"].alias("biz_date_raw"), F.col("labels").alias("provided_labels"),
        F.col("value").alias("sample_value"), F.col("sample_ts_ms").alias("sample_timestamp_ms"),
        "received_at",
    )
    write_batch(rejected, store.rejected, batch_id)
    try:
        lines = ingest.exposition_lines(accepted, n_days).select("seq", "line").dropDuplicates(["seq"])
        lines.select("line").write.mode("overwrite").text(os.path.join(store.forward, f"batch_id={batch_id}"))
    except Exception as e:  # forwarding is best effort; the failure is recorded for a later retry
        batch.sparkSession.createDataFrame([(batch_id, str(e))], "batch_id long, error string") \
            .write.mode("overwrite").parquet(os.path.join(store.forward_failures, f"batch_id={batch_id}"))


def daily_table(spark: SparkSession, store: IngestStore) -> DataFrame:
    """The stored daily table: latest submission (then highest seq) per series and date.

    ``created_at`` is when the key was first stored and ``updated_at`` when
    its winning value was stored.
    """
    log = read_log(spark, store.daily, DAILY_SCHEMA)
    key = ["metric_name", "job", "series_key", "biz_date"]
    agg = log.groupBy(*key).agg(
        F.max_by(
            F.struct("metric_value", "metric_timestamp", "submission_timestamp", "processed_at"),
            F.struct("submission_timestamp", "seq", (-F.unix_micros("processed_at")).alias("first")),
        ).alias("w"),
        F.min("processed_at").alias("created_at"),
    )
    return agg.select(
        *key,
        F.col("w.metric_value").alias("metric_value"),
        F.col("w.metric_timestamp").alias("metric_timestamp"),
        F.col("w.submission_timestamp").alias("submission_timestamp"),
        "created_at",
        F.col("w.processed_at").alias("updated_at"),
    )


def registry_table(spark: SparkSession, store: IngestStore) -> DataFrame:
    """Registered series with their first-seen labels; the id is the first seq."""
    log = read_log(spark, store.registry, REGISTRY_SCHEMA)
    agg = log.groupBy("metric_name", "job", "series_key").agg(
        F.min("first_seq").alias("first_seq"),
        F.min_by("first_seen_labels", "first_seq").alias("first_seen_labels"),
    )
    return agg.withColumn("metric_id", F.col("first_seq"))


def rejected_table(spark: SparkSession, store: IngestStore) -> DataFrame:
    """Dead-letter rows, one per rejected sample (replays collapse on seq)."""
    schema = T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("endpoint_path", T.StringType()),
            T.StructField("reason", T.StringType()),
            T.StructField("metric_name", T.StringType()),
            T.StructField("metric_job_name", T.StringType()),
            T.StructField("biz_date_raw", T.StringType()),
            T.StructField("provided_labels", T.MapType(T.StringType(), T.StringType())),
            T.StructField("sample_value", T.DoubleType()),
            T.StructField("sample_timestamp_ms", T.LongType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    )
    return read_log(spark, store.rejected, schema).dropDuplicates(["seq"]).drop("batch_id")


def start_ingest_stream(source: DataFrame, store: IngestStore, n_days: int = 365, available_now: bool = True):
    """Start the ingest stream over a streaming DataFrame of pushed samples."""
    writer = source.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, store, n_days)).option(
        "checkpointLocation", store.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def sample_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """A file stream of pushed samples (new Parquet files in a folder)."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)
