"""Business-date conversion as a stream of exported lines.

The conversion keeps two kinds of state between runs: a source mark per
job (the latest source time already converted; samples at or before it are
not converted again) and a slot counter per (converted job, business date)
(the next free second of that day). Both live in batch logs next to the
converted samples. Each micro-batch reads the marks written by earlier
batches, converts only newer series, places them after the day's used
slots, and writes its samples and new marks under its own batch folder, so
a replay after a restart replaces its earlier attempt.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions import dates
from daybook.functions import labels as lab
from daybook.operators import convert
from daybook.operators.ranking import rank_within
from daybook.sources import payloads
from daybook.streaming.log import read_log, write_batch

CONVERTED_SCHEMA = T.StructType(
    [
        T.StructField("metric_name", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("series_key", T.StringType()),
        T.StructField("biz_date", T.DateType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("source_ts", T.TimestampType()),
        T.StructField("src_job", T.StringType()),
        T.StructField("slot", T.LongType()),
    ]
)


class ConvertStore:
    def __init__(self, root: str):
        self.converted = os.path.join(root, "converted_log")
        self.failures = os.path.join(root, "missing_job_log")
        self.checkpoint = os.path.join(root, "_checkpoint")


def convert_batch(batch: DataFrame, batch_id: int, store: ConvertStore, suffix: str = "_converted") -> None:
    """Convert one micro-batch of export lines, continuing the stored marks."""
    spark = batch.sparkSession
    history = read_log(spark, store.converted, CONVERTED_SCHEMA).filter(F.col("batch_id") < batch_id)
    marks = history.groupBy("src_job").agg(F.max("source_ts").alias("mark"))
    slots = history.groupBy("src_job", "biz_date").agg(F.max("slot").alias("used"))

    latest = convert.latest_per_source(payloads.parse_export_lines(batch.select("line_id", "line")))
    job = F.col("labels")["job"]
    missing = latest.filter(job.isNull() | (job == "")).agg(F.count(F.lit(1)).alias("series"))
    write_batch(missing, store.failures, batch_id)

    dated = latest.filter(job.isNotNull() & (job != "")).select(
        "metric_name",
        job.alias("src_job"),
        F.expr("labels['biz_date']").alias("_raw"),
        "labels",
        "source_ts",
        "value",
        "_src",
    )
    dated = dated.select(
        "metric_name", "src_job", dates.parse_day_first(F.col("_raw")).alias("biz_date"),
        lab.series_key(F.col("labels"), ["biz_date", "job", "__name__"]).alias("series_key"),
        "source_ts", "value", "_src",
    ).filter(F.col("biz_date").isNotNull())
    fresh = dated.join(marks, "src_job", "left").filter(
        F.col("mark").isNull() | (F.col("source_ts") > F.col("mark"))
    ).drop("mark")
    ranked = rank_within(fresh, ["src_job", "biz_date"], ["source_ts", "series_key", "_src"], "k")
    placed = ranked.join(slots, ["src_job", "biz_date"], "left").withColumn(
        "slot", F.coalesce(F.col("used"), F.lit(0)) + F.col("k")
    )
    sec = F.least(F.col("slot") - 1, F.lit(convert.LAST_SLOT))
    out = placed.select(
        "metric_name",
        F.concat("src_job", F.lit(suffix)).alias("job"),
        "series_key",
        "biz_date",
        F.timestamp_seconds(F.unix_date("biz_date").cast("long") * 86400 + sec).alias("ts"),
        "value",
        "source_ts",
        "src_job",
        F.col("slot").cast("long").alias("slot"),
    )
    write_batch(out, store.converted, batch_id)


def start_convert_stream(source: DataFrame, store: ConvertStore, available_now: bool = True):
    w = source.writeStream.foreachBatch(lambda df, bid: convert_batch(df, bid, store)).option(
        "checkpointLocation", store.checkpoint
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def converted_samples(spark: SparkSession, store: ConvertStore) -> DataFrame:
    """All converted samples with their source times."""
    return read_log(spark, store.converted, CONVERTED_SCHEMA).drop("batch_id", "slot", "src_job")


def source_marks(spark: SparkSession, store: ConvertStore) -> DataFrame:
    """Per source job: the latest converted source time."""
    return read_log(spark, store.converted, CONVERTED_SCHEMA).groupBy("src_job").agg(
        F.max("source_ts").alias("source_mark")
    )


def slot_marks(spark: SparkSession, store: ConvertStore) -> DataFrame:
    """Per converted (job, date): slots used so far (the next free second)."""
    return read_log(spark, store.converted, CONVERTED_SCHEMA).groupBy("job", "biz_date").agg(
        F.max("slot").alias("slots_used")
    )
