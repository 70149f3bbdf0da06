"""Reference SQL (DuckDB dialect) for the completeness-report jobs in ``daybook.plans.report``."""

from daybook.plans.push_sql import day_first, month_first

# Report rows: distinct submissions of cash_balance_eod in [2025-05-29, 2025-06-28).
_ROWS = """
  SELECT DISTINCT ON (seq) seq, job, labels['biz_date'] AS biz_date_raw, sample_ts_ms
  FROM metric_samples
  WHERE metric_name = 'cash_balance_eod' AND job <> '' AND labels['biz_date'] <> ''
    AND sample_ts_ms >= 1748476800000 AND sample_ts_ms < 1751068800000
"""

_BUCKETS = f"""
  SELECT job, biz_date_raw, (ceil(sample_ts_ms / 300000.0) * 300000)::BIGINT AS bucket_ms, count(*) AS n
  FROM ({_ROWS}) GROUP BY ALL
"""

_ATTEMPTS = f"""
  SELECT job, biz_date_raw, attempt::INT AS attempt, make_timestamp(min(bucket_ms) * 1000) AS first_bucket,
    make_timestamp(max(bucket_ms) * 1000) AS last_bucket, sum(n)::BIGINT AS n
  FROM (
    SELECT *, sum(brk) OVER (PARTITION BY job, biz_date_raw ORDER BY bucket_ms) AS attempt FROM (
      SELECT *, CASE WHEN bucket_ms - lag(bucket_ms) OVER (PARTITION BY job, biz_date_raw ORDER BY bucket_ms)
                     = 300000 THEN 0 ELSE 1 END AS brk
      FROM ({_BUCKETS})))
  GROUP BY job, biz_date_raw, attempt
"""


def _classified(src: str) -> str:
    dd, mm = day_first("biz_date_raw"), month_first("biz_date_raw")
    return f"""
  SELECT *, CASE WHEN {dd} IS NOT NULL AND {mm} IS NOT NULL THEN 'ddmm_ambiguous' WHEN {dd} IS NOT NULL THEN 'ddmm'
      WHEN {mm} IS NOT NULL THEN 'mmdd' ELSE 'invalid' END AS date_format,
    coalesce({dd}, {mm}) AS iso_date
  FROM ({src})
"""


_EXPECTED = """
  SELECT job_id, arg_max(expected_count, observed_at) AS expected FROM job_expectations GROUP BY job_id
"""

SUBMISSION_BUCKETS_SQL = f"""
SELECT job, biz_date_raw, make_timestamp(bucket_ms * 1000) AS bucket_end, n FROM ({_BUCKETS})
"""

SUBMISSION_ATTEMPTS_SQL = _ATTEMPTS

COMPLETENESS_REPORT_SQL = f"""
SELECT a.job, a.biz_date_raw, a.attempt, a.n, a.date_format, a.iso_date, coalesce(e.expected, 0)::BIGINT AS expected
FROM ({_classified(_ATTEMPTS)}) a LEFT JOIN ({_EXPECTED}) e ON a.job = e.job_id
ORDER BY a.job, a.biz_date_raw, a.attempt
"""

WRONG_FORMAT_DATES_SQL = f"""
WITH c AS ({_classified(f"SELECT DISTINCT job, biz_date_raw FROM ({_ROWS})")})
SELECT w.job, w.biz_date_raw, w.iso_date,
  EXISTS (SELECT 1 FROM c r WHERE r.job = w.job AND r.date_format IN ('ddmm', 'ddmm_ambiguous')
          AND r.iso_date = w.iso_date) AS correct_exists
FROM c w WHERE w.date_format = 'mmdd'
"""

DAILY_RECONCILIATION_SQL = f"""
WITH c AS ({_classified(_ROWS)}),
a AS (SELECT job, iso_date AS biz_date, count(*) AS actual FROM c
      WHERE date_format IN ('ddmm', 'ddmm_ambiguous') GROUP BY ALL),
l AS (SELECT job_id, max(biz_date) AS latest_exported FROM snapshot_runs GROUP BY job_id)
SELECT a.job, a.biz_date, coalesce(e.expected, 0)::BIGINT AS expected, a.actual::BIGINT AS actual,
  (coalesce(e.expected, 0) - a.actual)::BIGINT AS missing, l.latest_exported
FROM a LEFT JOIN ({_EXPECTED}) e ON a.job = e.job_id LEFT JOIN l ON a.job = l.job_id
"""

REPORT_SUMMARY_SQL = f"""
WITH c AS ({_classified(_ROWS)}),
w AS (SELECT DISTINCT job, biz_date_raw, iso_date FROM c WHERE date_format = 'mmdd')
SELECT
  count(*) FILTER (WHERE date_format = 'ddmm') AS ddmm,
  count(*) FILTER (WHERE date_format = 'ddmm_ambiguous') AS ddmm_ambiguous,
  count(*) FILTER (WHERE date_format = 'mmdd') AS mmdd,
  count(*) FILTER (WHERE date_format = 'invalid') AS invalid,
  count(DISTINCT job) AS jobs,
  (SELECT count(*) FROM w) AS wrong_dates,
  (SELECT count(*) FROM w WHERE EXISTS (SELECT 1 FROM c r WHERE r.job = w.job
     AND r.date_format IN ('ddmm', 'ddmm_ambiguous') AND r.iso_date = w.iso_date)) AS wrong_with_correct
FROM c
"""
