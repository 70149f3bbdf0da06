"""Operational views over pushed samples: counts, latest values, discovery.

These are the dashboard questions: how many samples did each job send per
day and per week, when did each job last submit each business date, which
series and label values are active, and how many distinct series arrive.
All are aggregations with partial combining; windows run only over the
already-aggregated per-day rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import dates
from daybook.functions import labels as lab
from daybook.operators.reports import _epoch_ms

# Groups whose estimated distinct count is at or below this are counted exactly.
EXACT_CARDINALITY_LIMIT = 200


def latest_sample(samples: DataFrame, drop=("biz_date",), newer_than_ms: int | None = None) -> DataFrame:
    """Each series' value at its latest valid submission time (lowest seq on a tie).

    With ``newer_than_ms`` only samples after that watermark take part, so
    series without newer samples are left out.
    """
    valid = samples.filter(dates.valid_epoch_ms(F.col("sample_ts_ms")))
    if newer_than_ms is not None:
        valid = valid.filter(F.col("sample_ts_ms") > F.lit(newer_than_ms))
    keyed = valid.select(
        F.coalesce("metric_name", F.lit("")).alias("metric_name"),
        F.coalesce("job", F.lit("")).alias("job"),
        lab.series_key(F.col("labels"), drop).alias("series_key"),
        "sample_ts_ms",
        "seq",
        "value",
    )
    agg = keyed.groupBy("metric_name", "job", "series_key").agg(
        F.max_by(
            F.struct("sample_ts_ms", "seq", "value"),
            F.struct(F.col("sample_ts_ms"), (-F.col("seq")).alias("neg_seq")),
        ).alias("w")
    )
    return agg.select(
        "metric_name",
        "job",
        "series_key",
        F.timestamp_millis("w.sample_ts_ms").alias("ts"),
        F.col("w.value").alias("value"),
        F.col("w.seq").alias("seq"),
    )


def sample_counts(samples: DataFrame) -> DataFrame:
    """Samples per job and UTC arrival day, and over the trailing seven days."""
    daily = (
        samples.dropDuplicates(["seq"])
        .groupBy(
            F.coalesce("job", F.lit("")).alias("job"),
            F.to_date("received_at").alias("day"),
        )
        .agg(F.count(F.lit(1)).alias("daily"))
    )
    w = Window.partitionBy("job").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select("job", "day", "daily", F.sum("daily").over(w).alias("trailing_7d"))


def latest_submission(samples: DataFrame, as_of: _dt.datetime, lookback_days: int = 30) -> DataFrame:
    """Last submission time (ms) per job and raw business-date label, newest first."""
    hi = _epoch_ms(as_of)
    lo = hi - lookback_days * dates.MS_PER_DAY
    raw = F.col("labels")["biz_date"]
    rows = samples.filter(
        (F.col("sample_ts_ms") >= lo)
        & (F.col("sample_ts_ms") <= hi)
        & F.col("job").isNotNull()
        & (F.col("job") != "")
    ).select("job", raw.alias("biz_date_raw"), "sample_ts_ms")
    rows = rows.filter(F.col("biz_date_raw").isNotNull() & (F.col("biz_date_raw") != ""))
    return (
        rows.groupBy("job", "biz_date_raw")
        .agg(F.max("sample_ts_ms").alias("last_ms"))
        .orderBy(F.desc("last_ms"), "job", "biz_date_raw")
    )


def active_series(samples: DataFrame, as_of: _dt.datetime, lookback_days: int, drop=("biz_date",)) -> DataFrame:
    """Distinct series with a sample in ``[as_of - lookback, as_of]``, job non-empty.

    Output: ``metric_name, job, series_key, labels`` (labels without ``drop``).
    """
    hi = _epoch_ms(as_of)
    lo = hi - lookback_days * dates.MS_PER_DAY
    rows = samples.filter(
        (F.col("sample_ts_ms") >= lo)
        & (F.col("sample_ts_ms") <= hi)
        & F.col("job").isNotNull()
        & (F.col("job") != "")
    )
    kept = lab.drop_labels(F.col("labels"), drop)
    return (
        rows.select(
            F.coalesce("metric_name", F.lit("")).alias("metric_name"),
            "job",
            lab.labels_json(kept).alias("series_key"),
            lab.sorted_entries(kept).alias("entries"),
        )
        .groupBy("metric_name", "job", "series_key")
        .agg(F.first("entries").alias("entries"))
    )


def discover_label_values(
    samples: DataFrame,
    as_of: _dt.datetime,
    lookback_days: int = 30,
    deny_regex: str = r"^(biz_date|note)$",
) -> DataFrame:
    """Distinct label values per job over active series, minus denied label names."""
    series = active_series(samples, as_of, lookback_days)
    per_job = series.groupBy(F.col("job").alias("_job")).agg(F.count(F.lit(1)).alias("job_series"))
    pairs = (
        series.select("job", F.explode("entries").alias("e"))
        .select("job", F.col("e.key").alias("label"), F.col("e.value").alias("value"))
        .filter(~F.col("label").rlike(deny_regex))
        .groupBy("job", "label", "value")
        .agg(F.count(F.lit(1)).alias("n_series"))
    )
    return pairs.join(per_job, pairs["job"] == per_job["_job"], "inner").select(
        "job", "label", "value", "n_series", "job_series"
    )


def series_cardinality(samples: DataFrame, drop=("biz_date",)) -> DataFrame:
    """Estimated distinct series per job and UTC arrival day.

    A HyperLogLog++ sketch (1% relative error) runs with partial aggregation;
    groups whose estimate is small are recounted exactly, which touches only
    the rows of small groups.
    """
    keyed = samples.select(
        F.coalesce("job", F.lit("")).alias("job"),
        F.to_date("received_at").alias("day"),
        F.xxhash64(
            F.coalesce("metric_name", F.lit("")),
            F.coalesce("job", F.lit("")),
            lab.series_key(F.col("labels"), drop),
        ).alias("sid"),
        F.coalesce("metric_name", F.lit("")).alias("metric_name"),
        lab.series_key(F.col("labels"), drop).alias("series_key"),
    )
    approx = keyed.groupBy("job", "day").agg(
        F.approx_count_distinct("sid", 0.01).alias("approx")
    )
    small = approx.filter(F.col("approx") <= EXACT_CARDINALITY_LIMIT).select(
        F.col("job").alias("sj"), F.col("day").alias("sd")
    )
    exact = (
        keyed.join(small, (keyed["job"] == small["sj"]) & (keyed["day"] == small["sd"]), "left_semi")
        .select("job", "day", "metric_name", "series_key")
        .distinct()
        .groupBy(F.col("job").alias("ej"), F.col("day").alias("ed"))
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    out = approx.join(exact, (approx["job"] == exact["ej"]) & (approx["day"] == exact["ed"]), "left")
    return out.select(
        "job",
        "day",
        F.coalesce(F.col("exact"), F.col("approx")).cast("double").alias("approx_series"),
    )
