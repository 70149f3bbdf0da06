"""Jobs over landed payloads: push bodies, text lines, exports, range answers, collector records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import ingest
from daybook.session import use_utc
from daybook.sources import payloads, remote_write
from daybook.sources.tables import read_table


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def read_exposition(spark: SparkSession, root: str) -> DataFrame:
    """Text exposition lines parsed into samples."""
    lines = _table(spark, root, "exposition_lines").select("line_id", "line")
    return payloads.parse_exposition(lines).select(
        "line_id", "metric_name", "job", "labels", "value", "timestamp_ms"
    )


def read_export_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Exported series lines parsed into one row per sample."""
    lines = _table(spark, root, "export_lines").select("line_id", "line")
    return payloads.parse_export_lines(lines).select(
        "line_id", "sample_index", "metric_name", "labels", "ts", "value"
    )


def read_range_json(spark: SparkSession, root: str) -> DataFrame:
    """Stored range-query answers parsed into one row per valid point."""
    resp = _table(spark, root, "range_responses").select("response_id", "body")
    return payloads.parse_range_bodies(resp).select(
        "response_id", "series_index", "point_index", "metric_name", "labels", "ts", "value"
    )


def read_dated_records(spark: SparkSession, root: str) -> DataFrame:
    """Collected bodies split into records, with whether each belongs to its requested date."""
    recs = _table(spark, root, "dated_records").select("record_id", "requested_date", "body")
    return payloads.parse_dated_records(recs).select(
        "record_id", "record_index", "requested_date", "business_date_raw", "kept"
    )


def collector_publish(spark: SparkSession, root: str) -> DataFrame:
    """Numeric fields of kept records as samples at the requested date's midnight."""
    recs = _table(spark, root, "dated_records").select("record_id", "collector", "requested_date", "body")
    kept = payloads.parse_dated_records(recs).filter("kept")
    fields = payloads.record_numeric_fields(kept)
    return fields.select(
        "record_id",
        "record_index",
        "field",
        F.concat("collector", F.lit("_"), "field").alias("metric_name"),
        F.to_timestamp(F.col("requested_date")).alias("ts"),
        "value",
    )


def read_remote_write(spark: SparkSession, root: str) -> DataFrame:
    """Push request bodies decoded into one row per sample."""
    return remote_write.read_remote_write(_table(spark, root, "write_requests"))


def remote_write_ingest(spark: SparkSession, root: str, n_days: int = 365) -> DataFrame:
    """Per request: decodable or not, and how many samples were accepted and rejected."""
    dec = remote_write.decode_requests(_table(spark, root, "write_requests"))
    reason, _ = ingest.verdict(F.col("job"), F.col("timestamp_ms"), F.col("labels")["biz_date"], n_days)
    judged = dec.withColumn("reason", reason)
    has_sample = F.col("sample_index").isNotNull()
    return judged.groupBy("request_id").agg(
        F.when(F.bool_and("decoded"), F.lit("ok")).otherwise(F.lit("undecodable")).alias("status"),
        F.count_if(has_sample & F.col("reason").isNull()).alias("accepted"),
        F.count_if(has_sample & F.col("reason").isNotNull()).alias("rejected"),
    )
