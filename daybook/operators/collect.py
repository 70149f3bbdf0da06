"""Collector planning: which business dates each collector fetches next.

A collector fetches one set of records per business date. Its watermark is
the newest date it fetched; the next run covers the weekdays after the
watermark up to the business date minus a lag, newest first and at most a
fixed number per run. Everything is per collector, so plans are a join of
the collector list with its watermark and a generated date spine.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import dates


def collection_end(as_of: _dt.datetime, lag_days: int = 1, cutoff_hour: int = 6):
    """The last date a run may collect: the business date minus max(lag, 1) weekdays."""
    return dates.subtract_weekdays(dates.business_date(F.lit(as_of), cutoff_hour), max(lag_days, 1))


def watermarks(records: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per collector, the newest requested date fetched before ``as_of`` (null if none)."""
    collectors = records.select("collector").distinct()
    seen = (
        records.filter(F.col("fetched_at") < F.lit(as_of))
        .groupBy("collector")
        .agg(F.max("requested_date").alias("watermark"))
    )
    return collectors.join(seen, "collector", "left")


def plan_collection(
    records: DataFrame,
    as_of: _dt.datetime,
    lag_days: int = 1,
    max_days_per_run: int = 5,
    backfill_date: _dt.date | None = None,
    backfill_days: int = 20,
    newest_first: bool = True,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Planned (collector, date) pairs for the next run.

    A watermark at or after the end date is clamped to the day before it.
    Without a watermark the run starts at the backfill date, else
    ``backfill_days`` before the end. Only ``max_days_per_run`` weekdays are
    kept, the newest by default (oldest with ``newest_first=False``).
    ``stored`` (collector, stored) holds watermarks of earlier runs, which
    count instead of the newest fetched date.
    """
    end = collection_end(as_of, lag_days)
    wm = watermarks(records, as_of)
    if stored is not None:
        wm = wm.join(stored, "collector", "left").withColumn("watermark", F.coalesce("stored", "watermark"))
    clamped = F.when(F.col("watermark") >= end, F.date_sub(end, 1)).otherwise(F.col("watermark"))
    fallback = F.lit(backfill_date) if backfill_date else F.date_sub(end, backfill_days)
    start = F.coalesce(F.date_add(clamped, 1), fallback)
    days = wm.select(
        "collector",
        F.explode(F.filter(F.sequence(start, F.greatest(start, end)), lambda d: (F.weekday(d) < 5) & (d <= end)))
        .alias("planned_date"),
    )
    order = F.desc("planned_date") if newest_first else F.asc("planned_date")
    w = Window.partitionBy("collector").orderBy(order)
    return days.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= max_days_per_run).drop("_r")


def reprocess_window(plan: DataFrame, window_days: int = 7) -> DataFrame:
    """Planned dates plus the weekdays up to ``window_days`` calendar days before each."""
    expanded = plan.select(
        "collector",
        F.explode(F.sequence(F.date_sub("planned_date", window_days), F.col("planned_date"))).alias("date"),
    )
    return expanded.filter(F.weekday("date") < 5).distinct()


def subtract_days_table(records: DataFrame, max_n: int = 10) -> DataFrame:
    """Every distinct requested date stepped back 0..max_n weekdays."""
    d = records.select("requested_date").distinct()
    rows = d.select("requested_date", F.explode(F.sequence(F.lit(0), F.lit(max_n))).alias("n"))
    return rows.select(
        "requested_date", F.col("n").cast("int").alias("n"),
        dates.subtract_weekdays(F.col("requested_date"), F.col("n")).alias("result"),
    )
