"""Reference SQL (DuckDB dialect) for the pushed-sample jobs.

Each constant states, over the stored tables registered as views under
their own names, what the job of the same name in ``daybook.plans.push``
returns. The tests run both and compare.
"""

# Strict day-first (d/m/yyyy) and month-first parses of a raw label.
_DATE_SHAPE = "'^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'"


def day_first(s: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({s}, {_DATE_SHAPE}) THEN try_cast(printf('%04d-%02d-%02d', "
        f"split_part({s}, '/', 3)::INT, split_part({s}, '/', 2)::INT, split_part({s}, '/', 1)::INT) AS DATE) END)"
    )


def month_first(s: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({s}, {_DATE_SHAPE}) THEN try_cast(printf('%04d-%02d-%02d', "
        f"split_part({s}, '/', 3)::INT, split_part({s}, '/', 1)::INT, split_part({s}, '/', 2)::INT) AS DATE) END)"
    )


def sorted_json(m: str, drop: tuple[str, ...] = ()) -> str:
    """JSON object text of a map with sorted keys, optionally without some keys."""
    entries = f"map_entries({m})"
    if drop:
        names = ", ".join(f"'{d}'" for d in drop)
        entries = f"list_filter({entries}, lambda e: e.key NOT IN ({names}))"
    return (
        f"('{{' || array_to_string(list_transform(list_sort({entries}), "
        f"lambda e: to_json(e.key) || ':' || to_json(e.value)), ',') || '}}')"
    )


def date_ms(d: str) -> str:
    return f"(date_diff('day', DATE '1970-01-01', {d})::BIGINT * 86400000)"


def _verdict(n_days: int = 365) -> str:
    biz = day_first("raw")
    return f"""CASE
      WHEN job IS NULL OR job = '' THEN 'missing job'
      WHEN sample_ts_ms < -62135596800000 OR sample_ts_ms >= 253402300800000 THEN 'invalid timestamp'
      WHEN raw IS NULL OR raw = '' THEN 'missing biz_date'
      WHEN {biz} IS NULL THEN 'bad date format'
      WHEN sample_ts_ms < {date_ms(biz)} OR sample_ts_ms > {date_ms(biz)} + {n_days} * 86400000::BIGINT THEN 'out of window'
    END"""


VALIDATE_SAMPLES_SQL = f"""
WITH s AS (
  SELECT DISTINCT ON (seq) seq, job, labels['biz_date'] AS raw, sample_ts_ms FROM metric_samples
)
SELECT seq, {_verdict()} AS reason, {day_first('raw')} AS biz_date FROM s
"""

_ACCEPTED = f"""
  SELECT *, {day_first('raw')} AS biz_date FROM (
    SELECT seq, coalesce(metric_name, '') AS metric_name, job, labels, labels['biz_date'] AS raw,
           sample_ts_ms, value FROM metric_samples)
  WHERE ({_verdict()}) IS NULL
"""

PUSH_INGEST_DAILY_SQL = f"""
WITH a AS ({_ACCEPTED}),
k AS (
  SELECT *, {sorted_json('labels', ('biz_date',))} AS series_key,
    row_number() OVER (PARTITION BY metric_name, job, {sorted_json('labels', ('biz_date',))}, biz_date
                       ORDER BY sample_ts_ms DESC, seq DESC) AS rn
  FROM a
)
SELECT metric_name, job, series_key, biz_date, value AS metric_value,
  make_timestamp({date_ms('biz_date')} * 1000
    + (sample_ts_ms * 1000 - {date_ms('biz_date')} * 1000) // 365) AS metric_timestamp,
  make_timestamp(sample_ts_ms * 1000) AS submission_timestamp
FROM k WHERE rn = 1
"""

INGEST_SERIES_REGISTRY_SQL = f"""
WITH a AS ({_ACCEPTED}),
k AS (
  SELECT *, {sorted_json('labels', ('biz_date',))} AS series_key,
    row_number() OVER (PARTITION BY metric_name, job, {sorted_json('labels', ('biz_date',))}
                       ORDER BY seq) AS rn
  FROM a
)
SELECT seq AS metric_id, metric_name, job, series_key, labels AS first_seen_labels, seq AS first_seq
FROM k WHERE rn = 1
"""

SERIES_KEY_SQL = f"""
WITH s AS (
  SELECT DISTINCT coalesce(metric_name, '') AS metric_name, coalesce(job, '') AS job,
    {sorted_json('labels', ('biz_date',))} AS series_key,
    list_sort(list_filter(map_entries(labels), lambda e: e.key NOT IN ('biz_date', 'job'))
      || CASE WHEN coalesce(job, '') = '' THEN [] ELSE [{{'key': 'job', 'value': job}}] END) AS ent
  FROM metric_samples
)
SELECT metric_name, job, series_key,
  metric_name || CASE WHEN len(ent) = 0 THEN '' ELSE '{{' || array_to_string(list_transform(ent,
    lambda e: e.key || '="' || replace(replace(replace(e.value, '\\', '\\\\'), '"', '\\"'), chr(10), '\\n') || '"'), ',') || '}}' END
  AS selector
FROM s
"""

BUSINESS_DATE_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) seq, received_at AT TIME ZONE 'UTC' AS t FROM metric_samples)
SELECT seq, CASE
  WHEN isodow(t) <= 5 AND hour(t) >= 6 THEN t::DATE
  WHEN isodow(t) = 6 THEN t::DATE - 1
  WHEN isodow(t) = 7 THEN t::DATE - 2
  WHEN isodow(t) = 1 THEN t::DATE - 3
  ELSE t::DATE - 1 END AS business_date
FROM s
"""

CLASSIFY_BIZ_DATE_SQL = f"""
WITH r AS (SELECT DISTINCT labels['biz_date'] AS raw FROM metric_samples WHERE labels['biz_date'] IS NOT NULL),
c AS (SELECT raw, {day_first('raw')} AS dd, {month_first('raw')} AS mm FROM r)
SELECT raw AS biz_date_raw,
  CASE WHEN dd IS NOT NULL AND mm IS NOT NULL THEN 'ddmm_ambiguous' WHEN dd IS NOT NULL THEN 'ddmm'
       WHEN mm IS NOT NULL THEN 'mmdd' ELSE 'invalid' END AS date_format,
  coalesce(dd, mm) AS iso_date,
  (dd IS NULL AND mm IS NOT NULL) AS wrong
FROM c
"""

LATEST_SAMPLE_SQL = f"""
WITH k AS (
  SELECT coalesce(metric_name, '') AS metric_name, coalesce(job, '') AS job,
    {sorted_json('labels', ('biz_date',))} AS series_key, sample_ts_ms, seq, value
  FROM metric_samples WHERE sample_ts_ms >= -62135596800000 AND sample_ts_ms < 253402300800000
), r AS (
  SELECT *, row_number() OVER (PARTITION BY metric_name, job, series_key ORDER BY sample_ts_ms DESC, seq) AS rn FROM k
)
SELECT metric_name, job, series_key, make_timestamp(sample_ts_ms * 1000) AS ts, value, seq FROM r WHERE rn = 1
"""

SAMPLE_COUNTS_SQL = """
WITH d AS (
  SELECT coalesce(job, '') AS job, (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS daily
  FROM (SELECT DISTINCT ON (seq) * FROM metric_samples) GROUP BY ALL
)
SELECT a.job, a.day, a.daily, sum(b.daily) AS trailing_7d
FROM d a JOIN d b ON a.job = b.job AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.job, a.day, a.daily
"""

LATEST_SUBMISSION_SQL = """
SELECT job, labels['biz_date'] AS biz_date_raw, max(sample_ts_ms) AS last_ms
FROM metric_samples
WHERE job <> '' AND labels['biz_date'] <> ''
  AND sample_ts_ms BETWEEN 1751328000000 - 30 * 86400000::BIGINT AND 1751328000000
GROUP BY ALL ORDER BY last_ms DESC, job, biz_date_raw
"""

DISCOVER_SERIES_SQL = f"""
WITH a AS (
  SELECT DISTINCT coalesce(metric_name, '') AS metric_name, job,
    {sorted_json('labels', ('biz_date',))} AS series_key,
    list_filter(map_entries(labels), lambda e: e.key <> 'biz_date') AS ent
  FROM metric_samples
  WHERE job <> '' AND sample_ts_ms BETWEEN 1751328000000 - 30 * 86400000::BIGINT AND 1751328000000
), j AS (SELECT job, count(*) AS job_series FROM (SELECT DISTINCT metric_name, job, series_key FROM a) GROUP BY job),
p AS (
  SELECT DISTINCT metric_name, job, series_key, e.key AS label, e.value AS value
  FROM (SELECT metric_name, job, series_key, unnest(ent) AS e FROM a)
  WHERE NOT regexp_full_match(e.key, '(biz_date|note)')
)
SELECT p.job, label, value, count(*) AS n_series, any_value(j.job_series) AS job_series
FROM p JOIN j USING (job) GROUP BY p.job, label, value
"""

DELETE_BY_BIZ_DATE_SQL = f"""
WITH s AS (
  SELECT DISTINCT coalesce(metric_name, '') AS metric_name, job, {sorted_json('labels')} AS labels_key,
    labels['biz_date'] AS raw
  FROM metric_samples
  WHERE job <> '' AND sample_ts_ms BETWEEN 1751328000000 - 30 * 86400000::BIGINT AND 1751328000000
)
SELECT metric_name, job, labels_key, {day_first('raw')} AS biz_date,
  CASE WHEN raw IS NULL OR raw = '' THEN 'missing'
       WHEN {day_first('raw')} IS NULL THEN 'unparseable'
       WHEN {day_first('raw')} < DATE '2025-02-01' THEN 'delete' ELSE 'keep' END AS decision
FROM s
"""

DELETE_BY_TIMESTAMP_SQL = f"""
SELECT coalesce(metric_name, '') AS metric_name, job, {sorted_json('labels')} AS labels_key,
  list_sort(list(sample_ts_ms)) AS matched_ms
FROM (SELECT DISTINCT ON (seq) * FROM metric_samples
      WHERE sample_ts_ms BETWEEN 1740000000000 AND 1740000000999)
GROUP BY ALL
"""

REJECTED_SAMPLES_SQL = f"""
WITH s AS (SELECT DISTINCT ON (seq) *, labels['biz_date'] AS raw FROM metric_samples)
SELECT seq, endpoint_path, {_verdict()} AS reason, metric_name, job AS metric_job_name, raw AS biz_date_raw,
  labels AS provided_labels, value AS sample_value, sample_ts_ms AS sample_timestamp_ms, received_at
FROM s WHERE ({_verdict()}) IS NOT NULL
"""
