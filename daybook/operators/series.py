"""Stored series preparation: daily values, grids, frames and as-of sampling.

Stored points are keyed by ``(job_idx, metric_id, metric_timestamp)``. Every
analysis first reduces a series to one value per UTC day and then lays it on
a grid. Grids are generated without a self-join: each observed day carries
the span up to the next observed day (``lead``) and ``explode(sequence(...))``
emits the filled days. Windows are partitioned by series, and a series is
bounded by its history length, so no window partition grows with the data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import dates

SERIES = ["job_idx", "metric_id"]


def _is_finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def series_window(*order) -> Window:
    return Window.partitionBy(*SERIES).orderBy(*order)


def by_series(points: DataFrame) -> DataFrame:
    """Hash-partition points by series once; every later per-series step reuses it.

    The daily reduction, the grid windows and the per-series aggregations
    all require clustering by (job_idx, metric_id) or a superset of it, so
    after this one shuffle none of them moves rows again. A series is
    bounded by its history, so no partition key is hot.
    """
    return points.repartition(*SERIES)


def daily_last(points: DataFrame) -> DataFrame:
    """Last non-NaN value per series and UTC day (infinities count as values).

    Output: ``job_idx, metric_id, ds, y``.
    """
    return (
        by_series(points)
        .filter(~F.isnan("metric_value"))
        .groupBy(*SERIES, F.to_date("metric_timestamp").alias("ds"))
        .agg(F.max_by("metric_value", "metric_timestamp").alias("y"))
    )


def _fill_days(daily: DataFrame, method: str = "ffill") -> DataFrame:
    """Calendar days from each series' first to last observed day.

    ``y`` is the observed value or a fill; ``filled`` marks filled days.
    Methods: ffill (previous observed value), bfill (next observed value),
    interpolate (linear in days), mean (the series' mean of observed days).
    """
    w = series_window("ds")
    spans = (
        daily.withColumn("next_ds", F.lead("ds").over(w))
        .withColumn("next_y", F.lead("y").over(w))
        .withColumn("prev_y", F.lag("y").over(w))
    )
    if method == "mean":
        spans = spans.withColumn("mean_y", F.avg("y").over(Window.partitionBy(*SERIES)))
    span_end = F.coalesce(F.date_sub("next_ds", 1), F.col("ds"))
    rows = spans.select(
        "*", F.explode(F.sequence(F.col("ds"), F.greatest(span_end, F.col("ds")))).alias("day")
    )
    filled = F.col("day") != F.col("ds")
    if method == "bfill":
        y = F.when(filled, F.col("next_y")).otherwise(F.col("y"))
    elif method == "interpolate":
        frac = F.datediff("day", "ds") / F.datediff("next_ds", "ds")
        y = F.when(filled, F.col("y") + (F.col("next_y") - F.col("y")) * frac).otherwise(F.col("y"))
    elif method == "mean":
        y = F.when(filled, F.col("mean_y")).otherwise(F.col("y"))
    else:
        y = F.col("y")
    return rows.select(*SERIES, F.col("day").alias("ds"), y.alias("y"), filled.alias("filled"))


def regularize(points: DataFrame, method: str = "ffill") -> DataFrame:
    """Regular daily grid from each series' first to last day.

    Unknown methods mean ffill; a series with a single day passes through.
    """
    if method not in ("ffill", "bfill", "interpolate", "mean"):
        method = "ffill"
    return _fill_days(daily_last(points), method)


def grid(points: DataFrame) -> DataFrame:
    """The analysis grid: forward-filled daily values with infinities removed.

    Output: ``job_idx, metric_id, ds, y, filled, i`` where ``i`` numbers the
    remaining rows 1..n in date order.
    """
    g = _fill_days(daily_last(points), "ffill").filter(_is_finite(F.col("y")))
    return g.withColumn("i", F.row_number().over(series_window("ds")))


def all_series(points: DataFrame) -> DataFrame:
    """Raw per-series facts: rows, finite rows and their extremes, NaN and infinity flags."""
    v = F.col("metric_value")
    finite = _is_finite(v)
    return points.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(finite, F.lit(1))).alias("data_points"),
        F.min(F.when(finite, v)).alias("min"),
        F.max(F.when(finite, v)).alias("max"),
        F.bool_and(F.isnan(v)).alias("all_nan"),
        F.bool_or(F.abs(v) == F.lit(float("inf"))).alias("has_inf"),
        F.max("metric_timestamp").alias("last_ts"),
    )


def training_frame(points: DataFrame) -> DataFrame:
    """Weekday training frame per series.

    Series holding an infinite value are left out. Weekend days are dropped
    and missing weekdays between observed ones are linearly interpolated by
    weekday position. Output: ``job_idx, metric_id, ds, y, interpolated``.
    """
    v = F.col("metric_value")
    per_day = (
        by_series(points)
        .groupBy(*SERIES, F.to_date("metric_timestamp").alias("ds"))
        .agg(
            F.max_by(v, F.when(~F.isnan(v), F.col("metric_timestamp"))).alias("y"),
            F.bool_or(F.abs(v) == F.lit(float("inf"))).alias("_inf"),
        )
        .withColumn("_bad", F.max(F.col("_inf").cast("int")).over(Window.partitionBy(*SERIES)))
    )
    daily = per_day.filter((F.col("_bad") == 0) & F.col("y").isNotNull() & ~F.isnan("y"))
    daily = daily.filter(F.weekday("ds") < 5).withColumn("p", dates.weekday_position(F.col("ds")))
    w = series_window("p")
    spans = daily.withColumn("next_p", F.lead("p").over(w)).withColumn("next_y", F.lead("y").over(w))
    last_p = F.coalesce(F.col("next_p") - 1, F.col("p"))
    rows = spans.select("*", F.explode(F.sequence(F.col("p"), F.greatest(last_p, F.col("p")))).alias("q"))
    interp = F.col("q") != F.col("p")
    y = F.when(
        interp,
        F.col("y") + (F.col("next_y") - F.col("y")) * (F.col("q") - F.col("p")) / (F.col("next_p") - F.col("p")),
    ).otherwise(F.col("y"))
    weeks = F.floor(F.col("q") / 5)
    ds = F.date_add(F.lit(_dt.date(1970, 1, 5)), (weeks * 7 + (F.col("q") - weeks * 5)).cast("int"))
    return rows.select(*SERIES, ds.alias("ds"), y.alias("y"), interp.alias("interpolated"))


def zscore(g: DataFrame) -> DataFrame:
    """Standardise grid values per series; centre only when the deviation is 0 or undefined."""
    w = Window.partitionBy(*SERIES)
    mean = F.avg("y").over(w)
    sd = F.stddev_samp("y").over(w)
    z = F.when(sd.isNull() | (sd == 0), F.col("y") - mean).otherwise((F.col("y") - mean) / sd)
    return g.select(*SERIES, "ds", "y", z.alias("z"))


def last_over_time(points: DataFrame, as_of: _dt.datetime, lookback: _dt.timedelta) -> DataFrame:
    """Latest point of each series in ``(as_of - lookback, as_of]``; NaN kept."""
    lo = as_of - lookback
    rows = points.filter((F.col("metric_timestamp") > F.lit(lo)) & (F.col("metric_timestamp") <= F.lit(as_of)))
    agg = rows.groupBy(*SERIES).agg(
        F.max_by(F.struct("metric_timestamp", "metric_value"), "metric_timestamp").alias("w")
    )
    return agg.select(*SERIES, F.col("w.metric_timestamp").alias("ts"), F.col("w.metric_value").alias("value"))


def resample_asof(
    points: DataFrame,
    start: _dt.datetime,
    end: _dt.datetime,
    step: _dt.timedelta,
    lookback: _dt.timedelta | None = None,
) -> DataFrame:
    """Sample each series at ``start + k*step`` up to ``end``.

    A step s takes the latest point in ``(s - lookback, s]`` (lookback
    defaults to the step). Each point fills the steps from its own time until
    the next point's or the end of its lookback, so every step is made once,
    however long the lookback is.
    """
    lookback = lookback or step
    step_us = int(step.total_seconds() * 1_000_000)
    look_us = int(lookback.total_seconds() * 1_000_000)
    start_us = int(start.timestamp() * 1_000_000)
    last_k = (int(end.timestamp() * 1_000_000) - start_us) // step_us

    def first_step(t: Column) -> Column:
        return F.ceil((F.unix_micros(t) - F.lit(start_us)) / F.lit(step_us))

    rows = points.filter((F.col("metric_timestamp") > F.lit(start - lookback)) & (F.col("metric_timestamp") <= F.lit(end)))
    rows = rows.withColumn("_next", F.lead("metric_timestamp").over(series_window("metric_timestamp")))
    out_of_reach = F.ceil((F.unix_micros("metric_timestamp") + F.lit(look_us - start_us)) / F.lit(step_us))
    first = F.greatest(first_step(F.col("metric_timestamp")), F.lit(0))
    last = F.least(out_of_reach, first_step(F.col("_next")), F.lit(last_k + 1)) - 1  # least passes over null
    steps = rows.select(*SERIES, "metric_timestamp", "metric_value", first.alias("_first"), last.alias("_last")).filter("_first <= _last")
    return steps.select(
        *SERIES,
        F.explode(F.transform(F.sequence("_first", "_last"), lambda k: F.timestamp_micros(F.lit(start_us) + k * F.lit(step_us)))).alias("step_ts"),
        F.col("metric_value").alias("value"),
        F.col("metric_timestamp").alias("source_ts"),
    )


USES = [("forecast", 30), ("features", 60), ("backtest", 84)]


def eligible_series(points: DataFrame, uses=USES) -> DataFrame:
    """Whether each series can be forecast, profiled or backtested, with the reason when not."""
    facts = all_series(points)
    table = F.array(*[F.struct(F.lit(u).alias("use"), F.lit(m).alias("min_rows")) for u, m in uses])
    rows = facts.select(*SERIES, "rows", "all_nan", "has_inf", F.explode(table).alias("u"))
    reason = (
        F.when(F.col("rows") < F.col("u.min_rows"), F.lit("too_short"))
        .when(F.col("all_nan"), F.lit("all_nan"))
        .when(F.col("has_inf"), F.lit("infinite"))
    )
    return rows.select(*SERIES, F.col("u.use").alias("use"), F.col("rows").alias("n"), reason.alias("reason"))


def future_business_days(points: DataFrame, horizon: int = 20) -> DataFrame:
    """The next ``horizon`` weekdays after each series' last observed UTC date."""
    last = points.groupBy(*SERIES).agg(F.to_date(F.max("metric_timestamp")).alias("last_date"))
    steps = last.select(*SERIES, "last_date", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(*SERIES, "step", dates.add_weekdays(F.col("last_date"), F.col("step")).alias("ds"))
