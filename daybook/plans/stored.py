"""Jobs over the stored series dimension, points, ledgers and range answers."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import catalog as cat
from daybook.operators import collect, convert, extract, runs, storage
from daybook.plans.profile import load_points
from daybook.plans.push import load_samples
from daybook.session import scratch_path, use_utc
from daybook.sources import payloads
from daybook.sources.tables import read_table

UTC = _dt.timezone.utc


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def resolve_series(spark: SparkSession, root: str) -> DataFrame:
    """Every stored point with its series' job, name and key."""
    return cat.resolve_series(load_points(spark, root), _t(spark, root, "series_catalog"))


def labels_contain(
    spark: SparkSession,
    root: str,
    pairs: dict[str, str] | None = None,
    start: _dt.datetime = _dt.datetime(2025, 5, 29, tzinfo=UTC),
    end: _dt.datetime = _dt.datetime(2025, 6, 28, tzinfo=UTC),
) -> DataFrame:
    """Series whose labels contain the given pairs and that have points in the range."""
    pairs = {"region": "emea", "env": "prod"} if pairs is None else pairs
    return cat.labels_contain(_t(spark, root, "series_catalog"), load_points(spark, root), pairs, start, end)


def select_series(spark: SparkSession, root: str) -> DataFrame:
    """Every (configuration, series) pair whose selector matches, enabled or not."""
    m = cat.match_configs(_t(spark, root, "forecast_configs"), _t(spark, root, "series_catalog"))
    return m.select("config_id", "job_idx", "metric_id")


def assign_forecast_configs(spark: SparkSession, root: str) -> DataFrame:
    """The enabled configuration governing each stored series, with defaults."""
    return cat.assign_configs(_t(spark, root, "forecast_configs"), _t(spark, root, "series_catalog"))


def _range_points(spark: SparkSession, root: str) -> DataFrame:
    resp = _t(spark, root, "range_responses").select("response_id", "selector", "fetched_at", "body")
    return payloads.parse_range_bodies(resp)


def register_series(spark: SparkSession, root: str) -> DataFrame:
    """Get-or-create ids for every series seen in range answers."""
    seen = cat.seen_series(_range_points(spark, root))
    return cat.register_series(_t(spark, root, "series_catalog"), seen)


def upsert_points(spark: SparkSession, root: str) -> DataFrame:
    """Stored points merged with every parsed range point; incoming points win."""
    pts = extract.keyed_range_points(_range_points(spark, root))
    incoming = extract.latest_points(
        pts, ["job_id", "metric_name", "series_key", F.col("ts").alias("metric_timestamp")]
    )
    return extract.upsert_points(load_points(spark, root), _t(spark, root, "series_catalog"), incoming)


def incremental_extract(
    spark: SparkSession,
    root: str,
    as_of: _dt.datetime = _dt.datetime(2025, 7, 1, tzinfo=UTC),
    lookback_days: int = 30,
) -> DataFrame:
    """Per selector, range points newer than its stored high-water mark."""
    return extract.incremental_points(
        _range_points(spark, root), _t(spark, root, "extract_runs"), as_of, _dt.timedelta(days=lookback_days)
    )


def stale_dates(
    spark: SparkSession, root: str, as_of: _dt.datetime = _dt.datetime(2025, 7, 1, tzinfo=UTC)
) -> DataFrame:
    """Per job and recent weekday, whether the snapshot must be reloaded."""
    return extract.stale_dates(load_samples(spark, root), _t(spark, root, "snapshot_runs"), as_of)


def snapshot_extract(
    spark: SparkSession, root: str, as_of: _dt.datetime = _dt.datetime(2025, 7, 1, tzinfo=UTC)
) -> DataFrame:
    """Snapshot rows for every (job, weekday) whose source is newer than the ledger."""
    samples = load_samples(spark, root)
    plan = extract.stale_dates(samples, _t(spark, root, "snapshot_runs"), as_of)
    return extract.snapshot_rows(samples, plan)


def business_date_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Exported series converted to one dated sample each (first run, no stored marks)."""
    lines = _t(spark, root, "export_lines").select("line_id", "line")
    latest = convert.latest_per_source(payloads.parse_export_lines(lines))
    return convert.convert(latest).drop("slot_count")


AS_OF_COLLECT = _dt.datetime(2025, 4, 1, tzinfo=UTC)


def plan_collection(spark: SparkSession, root: str, as_of: _dt.datetime = AS_OF_COLLECT) -> DataFrame:
    """Weekdays each collector fetches next."""
    return collect.plan_collection(_t(spark, root, "dated_records"), as_of)


def reprocess_window(spark: SparkSession, root: str, as_of: _dt.datetime = AS_OF_COLLECT) -> DataFrame:
    """Planned weekdays extended by a trailing seven-day reprocessing window."""
    return collect.reprocess_window(collect.plan_collection(_t(spark, root, "dated_records"), as_of), 7)


def subtract_business_days(spark: SparkSession, root: str) -> DataFrame:
    """Each requested collection date stepped back 0..10 weekdays."""
    return collect.subtract_days_table(_t(spark, root, "dated_records"))


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Extract-run ledger figures as metric samples."""
    return runs.run_metrics(_t(spark, root, "extract_runs"))


def run_history(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The latest extract runs per selector."""
    return runs.run_history(_t(spark, root, "extract_runs"), k)


def write_partitioned_points(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Points written partitioned by month and job bucket, read back."""
    out = out or os.path.join(scratch_path(spark, "points"), "points")
    storage.write_points(load_points(spark, root), out)
    return storage.read_points(spark, out).select(
        "job_idx", "metric_id", "metric_timestamp", "metric_value", "run_id", "month", "bucket"
    )


def apply_retention(
    spark: SparkSession,
    root: str,
    as_of: _dt.date = _dt.date(2025, 6, 28),
    retention_days: int = 365,
) -> DataFrame:
    """Points kept by the retention policy; older rows are archived before being left out."""
    archive = os.path.join(scratch_path(spark, "retention"), "archive")
    retained, _ = storage.apply_retention(load_points(spark, root), as_of, retention_days, archive)
    return retained.select("job_idx", "metric_id", "metric_timestamp", "metric_value", "run_id")
