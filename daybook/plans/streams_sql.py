"""Reference SQL (DuckDB dialect) for the streaming jobs in ``daybook.plans.streams``."""

STREAM_COUNTS_SQL = """
WITH r AS (
  SELECT coalesce(job, '') AS job, floor(epoch(received_at))::BIGINT AS s
  FROM (SELECT DISTINCT ON (seq) * FROM metric_samples)
), w AS (
  SELECT job, '1m' AS size, (s // 60) * 60 AS st, 60 AS len FROM r
  UNION ALL SELECT job, '5m', (s // 300) * 300, 300 FROM r
  UNION ALL SELECT job, '1d', (s // 86400) * 86400, 86400 FROM r
  UNION ALL SELECT job, '7d', (s // 86400 - k) * 86400, 604800 FROM r, range(0, 7) t(k)
)
SELECT job, size, make_timestamp(st * 1000000) AS window_start, make_timestamp((st + len) * 1000000) AS window_end,
  count(*) AS n
FROM w GROUP BY ALL
"""
