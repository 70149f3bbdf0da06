"""Push ingest: validate samples, resolve resubmissions, register series.

A producer pushes samples labelled with a business date. Each sample is
judged by ordered rules (the first failure names the reason); accepted
samples are reduced to one final value per series and business date, the
latest submission winning. The reduction is a single aggregation with
partial (map-side) combining, so a hot series or job never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions import dates, labels as lab

REASON_MISSING_JOB = "missing job"
REASON_INVALID_TS = "invalid timestamp"
REASON_MISSING_DATE = "missing biz_date"
REASON_BAD_FORMAT = "bad date format"
REASON_OUT_OF_WINDOW = "out of window"


def verdict(job: Column, ts_ms: Column, date_label: Column, n_days: int = 365,
            parsed: Column | None = None) -> tuple[Column, Column]:
    """(reason, biz_date) for one sample; reason is null when every rule passes.

    Rules, first failure wins: missing job, invalid timestamp (outside years
    1-9999), missing biz_date label, bad date format (not strict d/m/yyyy),
    out of window (submitted before the date's midnight or more than
    ``n_days`` after it). Pass ``parsed`` (a column already holding the
    day-first parse of the label) to parse each label only once.
    """
    n = n_days if n_days > 0 else 365
    biz = parsed if parsed is not None else dates.parse_day_first(date_label)
    start_ms = dates.date_start_ms(biz)
    reason = (
        F.when(job.isNull() | (job == ""), F.lit(REASON_MISSING_JOB))
        .when(ts_ms.isNull() | ~dates.valid_epoch_ms(ts_ms), F.lit(REASON_INVALID_TS))
        .when(date_label.isNull() | (date_label == ""), F.lit(REASON_MISSING_DATE))
        .when(biz.isNull(), F.lit(REASON_BAD_FORMAT))
        .when(
            (ts_ms < start_ms) | (ts_ms > start_ms + F.lit(n * dates.MS_PER_DAY)),
            F.lit(REASON_OUT_OF_WINDOW),
        )
    )
    return reason, biz


def judge_samples(samples: DataFrame, n_days: int = 365) -> DataFrame:
    """Add ``reason`` and ``biz_date`` columns to canonical samples.

    Expects ``job``, ``labels`` and ``sample_ts_ms`` columns.
    """
    parsed = samples.withColumn("biz_date", dates.parse_day_first(F.col("labels")["biz_date"]))
    reason, _ = verdict(
        F.col("job"), F.col("sample_ts_ms"), F.col("labels")["biz_date"], n_days, F.col("biz_date")
    )
    return parsed.withColumn("reason", reason)


def with_series_identity(df: DataFrame, drop=("biz_date",)) -> DataFrame:
    """Null metric names become '' and ``series_key`` is added."""
    return df.withColumn("metric_name", F.coalesce(F.col("metric_name"), F.lit(""))).withColumn(
        "series_key", lab.series_key(F.col("labels"), drop)
    )


def resolve_daily(accepted: DataFrame, n_days: int = 365, arrival_order: bool = False) -> DataFrame:
    """One final row per (metric_name, job, series_key, biz_date).

    The latest submission wins, then the highest ``seq`` (so replayed
    batches are harmless). With ``arrival_order`` the highest ``seq`` alone
    wins, as a plain last-write-wins upsert would.
    """
    order = (
        F.col("seq") if arrival_order else F.struct(F.col("sample_ts_ms"), F.col("seq"))
    )
    winners = (
        with_series_identity(accepted)
        .groupBy("metric_name", "job", "series_key", "biz_date")
        .agg(
            F.max_by(F.struct("value", "sample_ts_ms", "seq"), order).alias("w"),
        )
    )
    return winners.select(
        "metric_name",
        "job",
        "series_key",
        "biz_date",
        F.col("w.value").alias("metric_value"),
        dates.manufactured_timestamp(F.col("biz_date"), F.col("w.sample_ts_ms"), n_days).alias(
            "metric_timestamp"
        ),
        F.timestamp_millis(F.col("w.sample_ts_ms")).alias("submission_timestamp"),
        F.col("w.seq").alias("seq"),
    )


def series_registry(accepted: DataFrame) -> DataFrame:
    """First-seen row of every (metric_name, job, series_key) among accepted samples."""
    return (
        with_series_identity(accepted)
        .groupBy("metric_name", "job", "series_key")
        .agg(
            F.min("seq").alias("first_seq"),
            F.min_by(F.col("labels"), F.col("seq")).alias("first_seen_labels"),
        )
    )


def exposition_head(metric_name: Column, job: Column, labels: Column) -> Column:
    """``name{k="v",...}`` with job and ``__name__`` among the sorted labels."""
    full = F.map_concat(
        lab.drop_labels(labels, ["biz_date", "job", "__name__"]),
        F.create_map(F.lit("job"), job, F.lit("__name__"), metric_name),
    )
    return F.concat(metric_name, lab.render_labels(full))


def format_double(v: Column) -> Column:
    """Text of a double that parses back to the same value (NaN, +Inf, -Inf)."""
    return (
        F.when(F.isnan(v), F.lit("NaN"))
        .when(v == F.lit(float("inf")), F.lit("+Inf"))
        .when(v == F.lit(float("-inf")), F.lit("-Inf"))
        .otherwise(v.cast("string"))
    )


def exposition_lines(accepted: DataFrame, n_days: int = 365) -> DataFrame:
    """Text exposition line per accepted sample at its manufactured time (ms)."""
    ts = dates.manufactured_timestamp(F.col("biz_date"), F.col("sample_ts_ms"), n_days)
    head = exposition_head(F.coalesce(F.col("metric_name"), F.lit("")), F.col("job"), F.col("labels"))
    return (
        accepted.select(
            "seq",
            head.alias("head"),
            F.floor(F.unix_micros(ts) / 1000).cast("long").alias("timestamp_ms"),
            format_double(F.col("value")).alias("_v"),
        )
        .withColumn(
            "line",
            F.concat_ws(" ", F.col("head"), F.col("_v"), F.col("timestamp_ms").cast("string")),
        )
        .drop("_v")
    )
