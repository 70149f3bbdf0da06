"""Every job that has reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import os

import pytest

from daybook.plans import (
    outliers, profile, profile_sql, push, push_sql, report, report_sql, stored, stored_sql, streams, streams_sql,
)
from tests.compare import duck, same_rows

CASES = [
    ("outlier_days", outliers.outlier_days, outliers.OUTLIER_DAYS_SQL),
    ("validate_samples", push.validate_samples, push_sql.VALIDATE_SAMPLES_SQL),
    ("push_ingest_daily", push.push_ingest_daily, push_sql.PUSH_INGEST_DAILY_SQL),
    ("rejected_samples", push.rejected_samples, push_sql.REJECTED_SAMPLES_SQL),
    ("ingest_series_registry", push.ingest_series_registry, push_sql.INGEST_SERIES_REGISTRY_SQL),
    ("series_key", push.series_keys, push_sql.SERIES_KEY_SQL),
    ("business_date", push.business_dates, push_sql.BUSINESS_DATE_SQL),
    ("classify_biz_date", push.classify_biz_dates, push_sql.CLASSIFY_BIZ_DATE_SQL),
    ("latest_sample", push.latest_samples, push_sql.LATEST_SAMPLE_SQL),
    ("sample_counts", push.sample_counts, push_sql.SAMPLE_COUNTS_SQL),
    ("latest_submission", push.latest_submissions, push_sql.LATEST_SUBMISSION_SQL),
    ("discover_series", push.discover_series, push_sql.DISCOVER_SERIES_SQL),
    ("delete_by_biz_date", push.delete_by_biz_date, push_sql.DELETE_BY_BIZ_DATE_SQL),
    ("delete_by_timestamp", push.delete_by_timestamp, push_sql.DELETE_BY_TIMESTAMP_SQL),
    ("submission_buckets", report.submission_buckets, report_sql.SUBMISSION_BUCKETS_SQL),
    ("submission_attempts", report.submission_attempts, report_sql.SUBMISSION_ATTEMPTS_SQL),
    ("completeness_report", report.completeness_report, report_sql.COMPLETENESS_REPORT_SQL),
    ("wrong_format_dates", report.wrong_format_dates, report_sql.WRONG_FORMAT_DATES_SQL),
    ("daily_reconciliation", report.daily_reconciliation, report_sql.DAILY_RECONCILIATION_SQL),
    ("report_summary", report.report_summary, report_sql.REPORT_SUMMARY_SQL),
    ("daily_last", profile.daily_last, profile_sql.DAILY_LAST_SQL),
    ("last_over_time", profile.last_over_time, profile_sql.LAST_OVER_TIME_SQL),
    ("eligible_series", profile.eligible_series, profile_sql.ELIGIBLE_SERIES_SQL),
    ("future_business_days", profile.future_business_days, profile_sql.FUTURE_BUSINESS_DAYS_SQL),
    ("resample_asof", profile.resample_asof, profile_sql.RESAMPLE_ASOF_SQL),
    ("regularize", profile.regularize, profile_sql.REGULARIZE_SQL),
    ("training_frame", profile.training_frame, profile_sql.TRAINING_FRAME_SQL),
    ("zscore", profile.zscore, profile_sql.ZSCORE_SQL),
    ("basic_stats", profile.basic_stats, profile_sql.BASIC_STATS_SQL),
    ("variation", profile.variation, profile_sql.VARIATION_SQL),
    ("autocorrelation", profile.autocorrelation, profile_sql.AUTOCORRELATION_SQL),
    ("stability", profile.stability, profile_sql.STABILITY_SQL),
    ("shape_stats", profile.shape_stats, profile_sql.SHAPE_STATS_SQL),
    ("value_entropy", profile.value_entropy, profile_sql.VALUE_ENTROPY_SQL),
    ("oscillation_counts", profile.oscillation_counts, profile_sql.OSCILLATION_COUNTS_SQL),
    ("neighbourhood_peaks", profile.neighbourhood_peaks, profile_sql.NEIGHBOURHOOD_PEAKS_SQL),
    ("iqr_outliers", profile.iqr_outliers, profile_sql.IQR_OUTLIERS_SQL),
    ("resolve_series", stored.resolve_series, stored_sql.RESOLVE_SERIES_SQL),
    ("labels_contain", stored.labels_contain, stored_sql.LABELS_CONTAIN_SQL),
    ("select_series", stored.select_series, stored_sql.SELECT_SERIES_SQL),
    ("assign_forecast_configs", stored.assign_forecast_configs, stored_sql.ASSIGN_FORECAST_CONFIGS_SQL),
    ("subtract_business_days", stored.subtract_business_days, stored_sql.SUBTRACT_BUSINESS_DAYS_SQL),
    ("run_metrics", stored.run_metrics, stored_sql.RUN_METRICS_SQL),
    ("run_history", stored.run_history, stored_sql.RUN_HISTORY_SQL),
    ("apply_retention", stored.apply_retention, stored_sql.APPLY_RETENTION_SQL),
    ("write_partitioned_points", stored.write_partitioned_points, stored_sql.WRITE_PARTITIONED_POINTS_SQL),
    ("plan_collection", stored.plan_collection, stored_sql.PLAN_COLLECTION_SQL),
    ("reprocess_window", stored.reprocess_window, stored_sql.REPROCESS_WINDOW_SQL),
    ("stale_dates", stored.stale_dates, stored_sql.STALE_DATES_SQL),
    ("snapshot_extract", stored.snapshot_extract, stored_sql.SNAPSHOT_EXTRACT_SQL),
    ("push_ingest_stream", streams.push_ingest_stream, push_sql.PUSH_INGEST_DAILY_SQL),
    ("stream_attempts", streams.stream_attempts, report_sql.SUBMISSION_ATTEMPTS_SQL),
    ("stream_counts", streams.stream_counts, streams_sql.STREAM_COUNTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_set(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return d, duck(d)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, table_set, name, job, sql):
    root, con = table_set
    ok, detail = same_rows(job(spark, root), con, sql)
    assert ok, f"{name}: {detail}"
