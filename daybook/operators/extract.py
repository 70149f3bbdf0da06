"""Incremental loading: range-answer extracts, point upserts and daily snapshots.

Incremental jobs remember how far they got. The range extract keeps a
high-water mark per selector in its run ledger; the snapshot extract keeps
the newest source time it loaded per (job, business date). Each job reads
those marks as a small table, joins them to the new input on their key,
and keeps only what is newer: no per-row lookups and no driver loops.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import dates
from daybook.functions import labels as lab
from daybook.operators.catalog import DEFAULT_JOB, resolve_series


def keyed_range_points(parsed: DataFrame) -> DataFrame:
    """Parsed range points with ``job_id`` (label, else the default job) and ``series_key``."""
    return parsed.select(
        "*",
        F.coalesce(F.col("labels")["job"], F.lit(DEFAULT_JOB)).alias("job_id"),
        lab.series_key(F.col("labels"), ["job"]).alias("series_key"),
    )


def latest_points(points: DataFrame, key: list[str]) -> DataFrame:
    """One point per key: the latest ``fetched_at``, then the highest ``response_id``.

    A point repeated inside one response keeps its last occurrence in the
    body, as an upsert applied in body order would.
    """
    order = F.struct("fetched_at", "response_id", "series_index", "point_index")
    return points.groupBy(*key).agg(F.max_by(F.col("value"), order).alias("metric_value"))


def selector_marks(runs: DataFrame) -> DataFrame:
    """Per selection_value, ``last_timestamp`` of its latest run that recorded one."""
    return (
        runs.filter(F.col("last_timestamp").isNotNull())
        .groupBy("selection_value")
        .agg(F.max_by("last_timestamp", F.struct("run_timestamp", "run_id")).alias("mark"))
    )


def incremental_points(
    parsed: DataFrame, runs: DataFrame, as_of: _dt.datetime, default_lookback: _dt.timedelta
) -> DataFrame:
    """Points of each selector newer than its mark (else ``as_of - lookback``), up to ``as_of``."""
    marks = selector_marks(runs)
    pts = keyed_range_points(parsed).join(marks, parsed["selector"] == marks["selection_value"], "left")
    start = F.coalesce(F.col("mark"), F.lit(as_of - default_lookback))
    window = pts.filter((F.col("ts") >= start) & (F.col("ts") <= F.lit(as_of)))
    key = ["selector", "job_id", "metric_name", "series_key", F.col("ts").alias("metric_timestamp")]
    return latest_points(window, key)


def upsert_points(stored_points: DataFrame, catalog: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored points named through the catalog, merged with incoming points.

    ``incoming`` holds ``job_id, metric_name, series_key, metric_timestamp,
    metric_value``. An incoming point replaces a stored one with the same
    key. The stored side is reduced with an anti-join on the incoming keys,
    so untouched stored points are never aggregated.
    """
    key = ["job_id", "metric_name", "series_key", "metric_timestamp"]
    stored = resolve_series(stored_points, catalog).select(*key, "metric_value")
    kept = stored.join(incoming.select(*key), key, "left_anti")
    return kept.withColumn("origin", F.lit("stored")).unionByName(
        incoming.select(*key, "metric_value").withColumn("origin", F.lit("incoming"))
    )


def snapshot_marks(snapshot_runs: DataFrame) -> DataFrame:
    """Per (job, business date), ``max_data_timestamp`` of the latest execution."""
    return snapshot_runs.groupBy("job_id", "biz_date").agg(
        F.max_by("max_data_timestamp", "execution_timestamp").alias("stored_max")
    )


def stale_dates(
    samples: DataFrame, snapshot_runs: DataFrame, as_of: _dt.datetime, offset_days: int = 30,
    cutoff_hour: int = 6,
) -> DataFrame:
    """Per job and recent weekday: stored mark, source maximum and load / skip / current."""
    jobs = snapshot_runs.select("job_id").distinct()
    end = dates.business_date(F.lit(as_of), cutoff_hour)
    spine = jobs.select("job_id", F.explode(dates.weekday_spine(end, offset_days)).alias("biz_date"))
    lo = F.date_sub(end, offset_days)
    src = (
        samples.filter(dates.valid_epoch_ms(F.col("sample_ts_ms")))
        .select(
            F.col("job").alias("job_id"),
            dates.parse_day_first(F.col("labels")["biz_date"]).alias("biz_date"),
            "sample_ts_ms",
        )
        .filter((F.col("biz_date") >= lo) & (F.col("biz_date") <= end))
        .groupBy("job_id", "biz_date")
        .agg(F.timestamp_millis(F.max("sample_ts_ms")).alias("source_max"))
    )
    out = spine.join(snapshot_marks(snapshot_runs), ["job_id", "biz_date"], "left").join(
        src, ["job_id", "biz_date"], "left"
    )
    action = (
        F.when(F.col("source_max").isNull(), F.lit("skip"))
        .when(F.col("stored_max").isNull() | (F.col("stored_max") < F.col("source_max")), F.lit("load"))
        .otherwise(F.lit("current"))
    )
    return out.select("job_id", "biz_date", "stored_max", "source_max", action.alias("action"))


SNAPSHOT_DROP = ("job", "source", "auid", "biz_date")


def snapshot_rows(samples: DataFrame, plan: DataFrame) -> DataFrame:
    """Latest value of every auid series for each (job, date) the plan loads.

    One row per (job, date, metric, auid, other labels): the latest sample
    time wins, then the lowest seq. Values are rounded to 8 places (null if
    not finite) and the other labels are stored as sorted JSON.
    """
    load = plan.filter(F.col("action") == "load").select("job_id", "biz_date")
    auid = F.col("labels")["auid"]
    src = samples.filter(dates.valid_epoch_ms(F.col("sample_ts_ms")) & auid.isNotNull() & (auid != "")).select(
        F.col("job").alias("job_id"),
        dates.parse_day_first(F.col("labels")["biz_date"]).alias("biz_date"),
        auid.alias("auid"),
        F.when(F.coalesce("metric_name", F.lit("")) == "", F.lit("unknown"))
        .otherwise(F.col("metric_name"))
        .alias("metric_name"),
        lab.series_key(F.col("labels"), SNAPSHOT_DROP).alias("metric_labels"),
        "sample_ts_ms",
        "seq",
        "value",
    )
    rows = src.join(load, ["job_id", "biz_date"], "left_semi")
    best = rows.groupBy("job_id", "biz_date", "metric_name", "auid", "metric_labels").agg(
        F.max_by(
            F.struct("value", "sample_ts_ms"), F.struct(F.col("sample_ts_ms"), (-F.col("seq")).alias("s"))
        ).alias("w")
    )
    v = F.col("w.value")
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return best.select(
        "job_id",
        "biz_date",
        "auid",
        "metric_name",
        F.when(finite, F.expr("try_cast(round(w.value, 8) AS DECIMAL(20, 8))")).alias("value"),
        F.timestamp_millis("w.sample_ts_ms").alias("timestamp"),
        "metric_labels",
    )


def snapshot_ledger(rows: DataFrame, plan: DataFrame, execution: _dt.datetime) -> DataFrame:
    """One ledger row per loaded (job, date): records written and the source maximum it covers.

    The mark is the newest source time the plan saw for that date (rows
    without an auid included), so a re-run finds the date current.
    """
    loaded = plan.filter(F.col("action") == "load").select("job_id", "biz_date", "source_max")
    counts = rows.groupBy("job_id", "biz_date").agg(F.count(F.lit(1)).cast("int").alias("records_processed"))
    return loaded.join(counts, ["job_id", "biz_date"], "left").select(
        "job_id",
        "biz_date",
        F.coalesce("records_processed", F.lit(0)).alias("records_processed"),
        F.lit(0).alias("records_failed"),
        F.col("source_max").alias("max_data_timestamp"),
        F.lit(execution).alias("execution_timestamp"),
    )
