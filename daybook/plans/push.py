"""Jobs over pushed samples (the ``metric_samples`` table).

Each function takes a session and the folder holding the stored tables and
returns the job's result as a DataFrame; parameters default to the values
the scheduled jobs use and can be overridden.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import dates
from daybook.functions import labels as lab
from daybook.operators import deletes, ingest, monitoring
from daybook.session import use_utc
from daybook.sources.tables import read_table

UTC = _dt.timezone.utc
SAMPLE_COLUMNS = [
    "seq",
    "received_at",
    "endpoint_path",
    "metric_name",
    "job",
    "labels",
    "sample_ts_ms",
    "value",
]


def load_samples(spark: SparkSession, root: str) -> DataFrame:
    """Pushed samples with the columns the ingest jobs use."""
    use_utc(spark)
    return read_table(spark, root, "metric_samples").select(*SAMPLE_COLUMNS)


def validate_samples(spark: SparkSession, root: str, n_days: int = 365) -> DataFrame:
    """Ingest verdict of every distinct sample: failing rule (or null) and parsed date."""
    s = load_samples(spark, root).select("seq", "job", "labels", "sample_ts_ms").dropDuplicates(["seq"])
    return ingest.judge_samples(s, n_days).select("seq", "reason", "biz_date")


def rejected_samples(spark: SparkSession, root: str, n_days: int = 365) -> DataFrame:
    """Dead-letter rows: every distinct rejected sample with its reason and raw input."""
    s = load_samples(spark, root).dropDuplicates(["seq"])
    judged = ingest.judge_samples(s, n_days).filter(F.col("reason").isNotNull())
    return judged.select(
        "seq",
        "endpoint_path",
        "reason",
        "metric_name",
        F.col("job").alias("metric_job_name"),
        F.col("labels")["biz_date"].alias("biz_date_raw"),
        F.col("labels").alias("provided_labels"),
        F.col("value").alias("sample_value"),
        F.col("sample_ts_ms").alias("sample_timestamp_ms"),
        "received_at",
    )


def accepted_samples(spark: SparkSession, root: str, n_days: int = 365) -> DataFrame:
    """Samples passing every ingest rule, with their parsed business date."""
    return ingest.judge_samples(load_samples(spark, root), n_days).filter(F.col("reason").isNull())


def push_ingest_daily(spark: SparkSession, root: str, n_days: int = 365) -> DataFrame:
    """The stored daily table: one final value per series and business date."""
    return ingest.resolve_daily(accepted_samples(spark, root, n_days), n_days).drop("seq")


def ingest_series_registry(spark: SparkSession, root: str, n_days: int = 365) -> DataFrame:
    """Ingested series with their first-seen labels.

    The id of a series is the ``seq`` of its first sample: distinct per
    series and unchanged when later samples arrive.
    """
    reg = ingest.series_registry(accepted_samples(spark, root, n_days))
    return reg.select(
        F.col("first_seq").alias("metric_id"),
        "metric_name",
        "job",
        "series_key",
        "first_seen_labels",
        "first_seq",
    )


def write_exposition(spark: SparkSession, root: str, n_days: int = 365) -> DataFrame:
    """Accepted samples as text exposition lines for forwarding."""
    acc = accepted_samples(spark, root, n_days).dropDuplicates(["seq"])
    return ingest.exposition_lines(acc, n_days)


def series_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every pushed series' identity and selector text."""
    s = load_samples(spark, root)
    kept = lab.drop_labels(F.col("labels"), ["biz_date"])
    keyed = s.select(
        F.coalesce("metric_name", F.lit("")).alias("metric_name"),
        F.coalesce("job", F.lit("")).alias("job"),
        lab.labels_json(kept).alias("series_key"),
        kept.alias("kept"),
    )
    series = keyed.groupBy("metric_name", "job", "series_key").agg(F.first("kept").alias("kept"))
    return series.select(
        "metric_name",
        "job",
        "series_key",
        lab.selector_text(F.col("metric_name"), lab.with_label(F.col("kept"), "job", F.col("job"))).alias(
            "selector"
        ),
    )


def business_dates(spark: SparkSession, root: str, cutoff_hour: int = 6) -> DataFrame:
    """Business date of every distinct submission from its arrival time."""
    s = load_samples(spark, root).select("seq", "received_at").dropDuplicates(["seq"])
    return s.select("seq", dates.business_date(F.col("received_at"), cutoff_hour).alias("business_date"))


def classify_biz_dates(spark: SparkSession, root: str) -> DataFrame:
    """Format class and meaning of every distinct raw business-date label."""
    raw = (
        load_samples(spark, root)
        .select(F.col("labels")["biz_date"].alias("biz_date_raw"))
        .filter(F.col("biz_date_raw").isNotNull())
        .distinct()
    )
    fmt = dates.date_format_class(F.col("biz_date_raw"))
    iso = F.when(fmt.isin("ddmm", "ddmm_ambiguous"), dates.parse_day_first(F.col("biz_date_raw"))).when(
        fmt == "mmdd", dates.parse_month_first(F.col("biz_date_raw"))
    )
    return raw.select("biz_date_raw", fmt.alias("date_format"), iso.alias("iso_date"), (fmt == "mmdd").alias("wrong"))


def latest_samples(spark: SparkSession, root: str) -> DataFrame:
    """Each pushed series' latest submitted value."""
    return monitoring.latest_sample(load_samples(spark, root))


def sample_counts(spark: SparkSession, root: str) -> DataFrame:
    """Samples per job per arrival day and over the trailing seven days."""
    return monitoring.sample_counts(load_samples(spark, root))


def latest_submissions(
    spark: SparkSession, root: str, as_of: _dt.datetime = _dt.datetime(2025, 7, 1, tzinfo=UTC)
) -> DataFrame:
    """Last submission per job and raw business date over thirty days, newest first."""
    return monitoring.latest_submission(load_samples(spark, root), as_of, 30)


def discover_series(
    spark: SparkSession, root: str, as_of: _dt.datetime = _dt.datetime(2025, 7, 1, tzinfo=UTC)
) -> DataFrame:
    """Label values of active series per job, with series counts."""
    return monitoring.discover_label_values(load_samples(spark, root), as_of, 30)


def series_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct series per job and arrival day."""
    return monitoring.series_cardinality(load_samples(spark, root))


def delete_by_biz_date(
    spark: SparkSession,
    root: str,
    op: str = "lt",
    threshold: _dt.date = _dt.date(2025, 2, 1),
    as_of: _dt.datetime = _dt.datetime(2025, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Dry-run plan of series to delete by business date, among recently active ones."""
    return deletes.plan_delete_by_biz_date(load_samples(spark, root), op, threshold, as_of, 30)


def delete_by_timestamp(spark: SparkSession, root: str, second: int = 1740000000) -> DataFrame:
    """Dry-run plan of series having a sample within one second."""
    return deletes.plan_delete_by_timestamp(load_samples(spark, root), second)
