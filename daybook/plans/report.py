"""Completeness-report jobs for one report metric over a submission window.

The report follows the metric every job sends once per business date
(``cash_balance_eod`` by default) over ``[start, end)`` of submission time,
with five-minute right-closed buckets for lookbacks of 21 days or more.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import reports
from daybook.plans.push import load_samples
from daybook.session import use_utc
from daybook.sources.tables import read_table

UTC = _dt.timezone.utc
REPORT_METRIC = "cash_balance_eod"
REPORT_START = _dt.datetime(2025, 5, 29, tzinfo=UTC)
REPORT_END = _dt.datetime(2025, 6, 28, tzinfo=UTC)


def _rows(spark, root, metric, start, end):
    return reports.report_rows(load_samples(spark, root), metric, start, end)


def _width(start, end):
    return reports.bucket_width_ms((end - start).days)


def submission_buckets(
    spark: SparkSession, root: str, metric: str = REPORT_METRIC, start=REPORT_START, end=REPORT_END
) -> DataFrame:
    """Submissions per job, raw business date and bucket."""
    b = reports.submission_buckets(_rows(spark, root, metric, start, end), _width(start, end))
    return b.drop("bucket_ms")


def submission_attempts(
    spark: SparkSession, root: str, metric: str = REPORT_METRIC, start=REPORT_START, end=REPORT_END
) -> DataFrame:
    """Submission attempts: runs of consecutive non-empty buckets."""
    w = _width(start, end)
    return reports.submission_attempts(reports.submission_buckets(_rows(spark, root, metric, start, end), w), w)


def completeness_report(
    spark: SparkSession, root: str, metric: str = REPORT_METRIC, start=REPORT_START, end=REPORT_END
) -> DataFrame:
    """Attempts per job and raw date with the date's format and the job's expected count."""
    w = _width(start, end)
    att = reports.submission_attempts(reports.submission_buckets(_rows(spark, root, metric, start, end), w), w)
    use_utc(spark)
    return reports.completeness(att, read_table(spark, root, "job_expectations"))


def wrong_format_dates(
    spark: SparkSession, root: str, metric: str = REPORT_METRIC, start=REPORT_START, end=REPORT_END
) -> DataFrame:
    """Month-first dates per job and whether the right format also arrived."""
    return reports.wrong_format_dates(_rows(spark, root, metric, start, end))


def daily_reconciliation(
    spark: SparkSession, root: str, metric: str = REPORT_METRIC, start=REPORT_START, end=REPORT_END
) -> DataFrame:
    """Expected against received submissions per job and business date."""
    rows = _rows(spark, root, metric, start, end)
    return reports.daily_reconciliation(
        rows, read_table(spark, root, "job_expectations"), read_table(spark, root, "snapshot_runs")
    )


def report_summary(
    spark: SparkSession, root: str, metric: str = REPORT_METRIC, start=REPORT_START, end=REPORT_END
) -> DataFrame:
    """One-row summary of the completeness report."""
    return reports.report_summary(_rows(spark, root, metric, start, end))
