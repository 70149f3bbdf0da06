"""Reference SQL (DuckDB dialect) for the jobs in ``daybook.plans.stored``."""

from daybook.plans.push_sql import day_first, sorted_json

_CATALOG = f"""
  SELECT DISTINCT ON (job_idx, metric_id) job_idx, metric_id, job_id, metric_name, metric_labels,
    {sorted_json('metric_labels')} AS series_key
  FROM series_catalog
"""

RESOLVE_SERIES_SQL = f"""
SELECT p.job_idx, p.metric_id, p.metric_timestamp, c.job_id, c.metric_name, c.series_key, p.metric_value
FROM series_points p JOIN ({_CATALOG}) c USING (job_idx, metric_id)
"""

LABELS_CONTAIN_SQL = f"""
SELECT c.job_idx, c.metric_id, count(*) AS points
FROM ({_CATALOG}) c JOIN series_points p USING (job_idx, metric_id)
WHERE c.metric_labels['region'] = 'emea' AND c.metric_labels['env'] = 'prod'
  AND p.metric_timestamp >= TIMESTAMPTZ '2025-05-29 00:00:00+00' AND p.metric_timestamp < TIMESTAMPTZ '2025-06-28 00:00:00+00'
GROUP BY ALL
"""

_MATCHER = '([a-zA-Z_][a-zA-Z0-9_]*)\\s*(=~|!~|!=|=)\\s*"((?:[^"\\\\]|\\\\.)*)"'

_MATCHES = f"""
  WITH cfg AS (
    SELECT *, nullif(regexp_extract(selection_value, '^\\s*([a-zA-Z_:][a-zA-Z0-9_:]*)?', 1), '') AS sel_name,
      list_zip(regexp_extract_all(regexp_extract(selection_value, '\\{{(.*)\\}}\\s*$', 1), '{_MATCHER}', 1),
               regexp_extract_all(regexp_extract(selection_value, '\\{{(.*)\\}}\\s*$', 1), '{_MATCHER}', 2),
               regexp_extract_all(regexp_extract(selection_value, '\\{{(.*)\\}}\\s*$', 1), '{_MATCHER}', 3)) AS ms
    FROM forecast_configs
  ), cat AS (
    SELECT job_idx, metric_id, metric_name,
      map_concat(map_from_entries(list_filter(map_entries(metric_labels), lambda e: e.key <> 'job')),
                 map(['job'], [job_id])) AS labels
    FROM ({_CATALOG})
  )
  SELECT cfg.*, cat.job_idx, cat.metric_id FROM cfg JOIN cat
    ON cfg.sel_name IS NULL OR cfg.sel_name = cat.metric_name
  WHERE len(list_filter(ms, lambda m:
     NOT CASE m[2]
       WHEN '=' THEN coalesce(cat.labels[m[1]], '') = replace(replace(replace(m[3], '\\\\', chr(0)), '\\"', '"'), chr(0), '\\')
       WHEN '!=' THEN coalesce(cat.labels[m[1]], '') <> replace(replace(replace(m[3], '\\\\', chr(0)), '\\"', '"'), chr(0), '\\')
       WHEN '=~' THEN regexp_full_match(coalesce(cat.labels[m[1]], ''), m[3])
       WHEN '!~' THEN NOT regexp_full_match(coalesce(cat.labels[m[1]], ''), m[3])
     END)) = 0
"""

SELECT_SERIES_SQL = f"SELECT config_id, job_idx, metric_id FROM ({_MATCHES})"

ASSIGN_FORECAST_CONFIGS_SQL = f"""
SELECT job_idx, metric_id, config_id,
  coalesce(history_days, 365)::INT AS history_days, coalesce(history_offset_days, 0)::INT AS history_offset_days,
  coalesce(history_step_hours, 24)::INT AS history_step_hours,
  coalesce(forecast_horizon_days, 20)::INT AS forecast_horizon_days,
  coalesce(min_history_points, 30)::INT AS min_history_points
FROM (SELECT *, row_number() OVER (PARTITION BY job_idx, metric_id ORDER BY config_id DESC) AS rn
      FROM ({_MATCHES}) WHERE enabled)
WHERE rn = 1
"""

SUBTRACT_BUSINESS_DAYS_SQL = """
WITH d AS (SELECT DISTINCT requested_date FROM dated_records),
steps AS (
  SELECT requested_date, n::INT AS n,
    CASE WHEN n = 0 THEN requested_date ELSE (
      SELECT max(requested_date - k::INT) FROM (
        SELECT k, sum(CASE WHEN isodow(requested_date - k::INT) <= 5 THEN 1 ELSE 0 END)
                    OVER (ORDER BY k) AS c
        FROM range(1, 30) t(k)) WHERE c = n AND isodow(requested_date - k::INT) <= 5) END AS result
  FROM d, range(0, 11) t(n)
)
SELECT * FROM steps
"""

RUN_METRICS_SQL = """
SELECT run_id, metric_name, job_id AS job, run_timestamp AS ts, value FROM (
  SELECT run_id, job_id, run_timestamp, 'job_run_seconds' AS metric_name, duration_seconds::DOUBLE AS value FROM extract_runs
  UNION ALL SELECT run_id, job_id, run_timestamp, 'job_start_time_seconds', epoch_us(started_at) / 1e6 FROM extract_runs
  UNION ALL SELECT run_id, job_id, run_timestamp, 'job_end_time_seconds', epoch_us(completed_at) / 1e6 FROM extract_runs
  UNION ALL SELECT run_id, job_id, run_timestamp, 'job_series_processed', series_count::DOUBLE FROM extract_runs
  UNION ALL SELECT run_id, job_id, run_timestamp, 'job_points_saved', metrics_saved_count::DOUBLE FROM extract_runs
  UNION ALL SELECT run_id, job_id, run_timestamp, 'job_success', CASE WHEN status = 'success' THEN 1.0 ELSE 0.0 END
    FROM extract_runs)
WHERE value IS NOT NULL
"""

RUN_HISTORY_SQL = """
SELECT selection_value, rank::INT AS rank, run_id, status, run_timestamp, duration_seconds, metrics_saved_count,
  last_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY selection_value ORDER BY run_timestamp DESC, run_id DESC) AS rank
      FROM extract_runs)
WHERE rank <= 3
"""

APPLY_RETENTION_SQL = """
SELECT job_idx, metric_id, metric_timestamp, metric_value, run_id FROM series_points
WHERE (metric_timestamp AT TIME ZONE 'UTC')::DATE >= DATE '2024-06-28'
"""

WRITE_PARTITIONED_POINTS_SQL = """
SELECT job_idx, metric_id, metric_timestamp, metric_value, run_id,
  date_trunc('month', (metric_timestamp AT TIME ZONE 'UTC')::DATE)::DATE AS month, (job_idx % 8)::INT AS bucket
FROM series_points
"""

# as_of 2025-04-01 00:00 UTC: business date 2025-03-31, end = one weekday earlier, 2025-03-28.
_PLAN = """
  WITH c AS (SELECT DISTINCT collector FROM dated_records),
  w AS (SELECT collector, max(requested_date) AS wm FROM dated_records
        WHERE fetched_at < TIMESTAMPTZ '2025-04-01 00:00:00+00' GROUP BY ALL),
  s AS (SELECT c.collector,
          coalesce(CASE WHEN w.wm >= DATE '2025-03-28' THEN DATE '2025-03-27' ELSE w.wm END + 1,
                   DATE '2025-03-28' - 20) AS start
        FROM c LEFT JOIN w USING (collector)),
  d AS (SELECT collector, (start + k::INT) AS planned_date FROM s, range(0, 400) t(k)
        WHERE start + k::INT <= DATE '2025-03-28' AND isodow(start + k::INT) <= 5)
  SELECT collector, planned_date FROM (
    SELECT *, row_number() OVER (PARTITION BY collector ORDER BY planned_date DESC) AS r FROM d) WHERE r <= 5
"""

PLAN_COLLECTION_SQL = _PLAN

REPROCESS_WINDOW_SQL = f"""
SELECT DISTINCT collector, planned_date - k::INT AS date
FROM ({_PLAN}), range(0, 8) t(k)
WHERE isodow(planned_date - k::INT) <= 5
"""

# as_of 2025-07-01 00:00 UTC: business date 2025-06-30; weekdays in [2025-05-31, 2025-06-30].
_STALE = f"""
  WITH j AS (SELECT DISTINCT job_id FROM snapshot_runs),
  d AS (SELECT DATE '2025-05-31' + k::INT AS biz_date FROM range(0, 31) t(k) WHERE isodow(DATE '2025-05-31' + k::INT) <= 5),
  m AS (SELECT job_id, biz_date, arg_max_null(max_data_timestamp, execution_timestamp) AS stored_max
        FROM snapshot_runs GROUP BY ALL),
  s AS (SELECT job AS job_id, {day_first("labels['biz_date']")} AS biz_date,
          make_timestamp(max(sample_ts_ms) * 1000) AS source_max
        FROM metric_samples WHERE sample_ts_ms >= -62135596800000 AND sample_ts_ms < 253402300800000
        GROUP BY ALL)
  SELECT j.job_id, d.biz_date, m.stored_max, s.source_max,
    CASE WHEN s.source_max IS NULL THEN 'skip'
         WHEN m.stored_max IS NULL OR m.stored_max < s.source_max THEN 'load' ELSE 'current' END AS action
  FROM j CROSS JOIN d LEFT JOIN m USING (job_id, biz_date) LEFT JOIN s USING (job_id, biz_date)
"""

STALE_DATES_SQL = _STALE

SNAPSHOT_EXTRACT_SQL = f"""
WITH plan AS (SELECT job_id, biz_date FROM ({_STALE}) WHERE action = 'load'),
src AS (
  SELECT job AS job_id, {day_first("labels['biz_date']")} AS biz_date, labels['auid'] AS auid,
    CASE WHEN coalesce(metric_name, '') = '' THEN 'unknown' ELSE metric_name END AS metric_name,
    {sorted_json('labels', ('job', 'source', 'auid', 'biz_date'))} AS metric_labels, sample_ts_ms, seq, value
  FROM metric_samples
  WHERE sample_ts_ms >= -62135596800000 AND sample_ts_ms < 253402300800000 AND labels['auid'] <> ''
), r AS (
  SELECT src.*, row_number() OVER (PARTITION BY src.job_id, src.biz_date, metric_name, auid, metric_labels
                                   ORDER BY sample_ts_ms DESC, seq) AS rn
  FROM src SEMI JOIN plan USING (job_id, biz_date)
)
SELECT job_id, biz_date, auid, metric_name,
  CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE round(value, 8)::DECIMAL(20, 8) END AS value,
  make_timestamp(sample_ts_ms * 1000) AS timestamp, metric_labels
FROM r WHERE rn = 1
"""
