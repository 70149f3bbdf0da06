"""Reference SQL (DuckDB dialect) for the stored-series jobs in ``daybook.plans.profile``."""

_DAILY = """
  SELECT job_idx, metric_id, (metric_timestamp AT TIME ZONE 'UTC')::DATE AS ds,
    arg_max(metric_value, metric_timestamp) AS y
  FROM series_points WHERE NOT isnan(metric_value) GROUP BY ALL
"""

# Calendar days from first to last observed day, forward filled.
_FILLED = f"""
  SELECT job_idx, metric_id, ds + off::INT AS ds, y, off > 0 AS filled FROM (
    SELECT *, unnest(range(0, coalesce(nds - ds, 1))) AS off FROM (
      SELECT *, lead(ds) OVER (PARTITION BY job_idx, metric_id ORDER BY ds) AS nds FROM ({_DAILY})))
"""

# The analysis grid: filled days without infinities, numbered 1..n.
GRID = f"""
  SELECT *, row_number() OVER (PARTITION BY job_idx, metric_id ORDER BY ds) AS i,
    count(*) OVER (PARTITION BY job_idx, metric_id) AS n
  FROM ({_FILLED}) WHERE NOT isinf(y)
"""

_SERIES = "SELECT DISTINCT job_idx, metric_id FROM series_points"

DAILY_LAST_SQL = _DAILY

REGULARIZE_SQL = _FILLED

LAST_OVER_TIME_SQL = """
SELECT job_idx, metric_id, max(metric_timestamp) AS ts, arg_max(metric_value, metric_timestamp) AS value
FROM series_points
WHERE metric_timestamp > TIMESTAMPTZ '2025-06-28 00:00:00+00' - INTERVAL 30 DAY
  AND metric_timestamp <= TIMESTAMPTZ '2025-06-28 00:00:00+00'
GROUP BY ALL
"""

ELIGIBLE_SERIES_SQL = """
WITH f AS (
  SELECT job_idx, metric_id, count(*) AS n, bool_and(isnan(metric_value)) AS all_nan,
    bool_or(isinf(metric_value)) AS has_inf
  FROM series_points GROUP BY ALL
), u AS (SELECT * FROM (VALUES ('forecast', 30), ('features', 60), ('backtest', 84)) t(use, m))
SELECT job_idx, metric_id, use, n,
  CASE WHEN n < m THEN 'too_short' WHEN all_nan THEN 'all_nan' WHEN has_inf THEN 'infinite' END AS reason
FROM f, u
"""

FUTURE_BUSINESS_DAYS_SQL = """
WITH l AS (
  SELECT job_idx, metric_id, (max(metric_timestamp) AT TIME ZONE 'UTC')::DATE AS d FROM series_points GROUP BY ALL
), c AS (
  SELECT job_idx, metric_id, d + k::INT AS ds FROM l, range(1, 40) t(k) WHERE isodow(d + k::INT) <= 5
)
SELECT job_idx, metric_id, step::INT AS step, ds FROM (
  SELECT *, row_number() OVER (PARTITION BY job_idx, metric_id ORDER BY ds) AS step FROM c)
WHERE step <= 20
"""

RESAMPLE_ASOF_SQL = """
WITH s AS (
  SELECT TIMESTAMPTZ '2025-01-01 00:00:00+00' + k * INTERVAL 1 DAY AS step_ts
  FROM range(0, 179) t(k)
)
SELECT p.job_idx, p.metric_id, s.step_ts, arg_max(p.metric_value, p.metric_timestamp) AS value,
  max(p.metric_timestamp) AS source_ts
FROM s JOIN series_points p
  ON p.metric_timestamp > s.step_ts - INTERVAL 1 DAY AND p.metric_timestamp <= s.step_ts
GROUP BY ALL
"""

TRAINING_FRAME_SQL = f"""
WITH d AS (
  SELECT * FROM ({_DAILY})
  WHERE isodow(ds) <= 5 AND (job_idx, metric_id) NOT IN
    (SELECT job_idx, metric_id FROM series_points WHERE isinf(metric_value))
), p AS (
  SELECT *, (date_diff('day', DATE '1970-01-05', ds) // 7) * 5 + isodow(ds) - 1 AS pos FROM d
), s AS (
  SELECT *, lead(pos) OVER w AS npos, lead(y) OVER w AS ny FROM p
  WINDOW w AS (PARTITION BY job_idx, metric_id ORDER BY pos)
), e AS (
  SELECT *, unnest(range(0, coalesce(npos - pos, 1))) AS off FROM s
)
SELECT job_idx, metric_id,
  DATE '1970-01-05' + (((pos + off) // 5) * 7 + (pos + off) % 5)::INT AS ds,
  CASE WHEN off = 0 THEN y ELSE y + (ny - y) * off / (npos - pos) END AS y,
  off > 0 AS interpolated
FROM e
"""

ZSCORE_SQL = f"""
SELECT job_idx, metric_id, ds, y,
  CASE WHEN coalesce(stddev_samp(y) OVER w, 0) = 0 THEN y - avg(y) OVER w
       ELSE (y - avg(y) OVER w) / stddev_samp(y) OVER w END AS z
FROM ({GRID}) WINDOW w AS (PARTITION BY job_idx, metric_id)
"""

BASIC_STATS_SQL = f"""
WITH g AS (SELECT job_idx, metric_id, avg(y) AS mean, stddev_pop(y) AS std, var_pop(y) AS variance
           FROM ({GRID}) GROUP BY ALL),
r AS (SELECT job_idx, metric_id,
        min(metric_value) FILTER (WHERE NOT isnan(metric_value) AND NOT isinf(metric_value)) AS min,
        max(metric_value) FILTER (WHERE NOT isnan(metric_value) AND NOT isinf(metric_value)) AS max,
        count(*) FILTER (WHERE NOT isnan(metric_value) AND NOT isinf(metric_value)) AS data_points
      FROM series_points GROUP BY ALL)
SELECT r.job_idx, r.metric_id, mean, std, variance, min, max, max - min AS range, data_points
FROM r LEFT JOIN g USING (job_idx, metric_id)
"""

_MOMENTS = f"""
  SELECT job_idx, metric_id, count(*) AS n, avg(y) AS mean, stddev_pop(y) AS std, var_pop(y) AS var,
    quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3
  FROM ({GRID}) GROUP BY ALL
"""

VARIATION_SQL = f"""
WITH m AS ({_MOMENTS}),
v AS (
  SELECT job_idx, metric_id,
    CASE WHEN n < 2 THEN 'NaN'::DOUBLE WHEN mean = 0 THEN 'Infinity'::DOUBLE WHEN std = 0 THEN 'NaN'::DOUBLE
         ELSE std / abs(mean) END AS cv,
    CASE WHEN n < 2 OR mean = 0 OR std = 0 THEN 'NaN'::DOUBLE ELSE std / mean END AS cv_signed
  FROM m)
SELECT s.job_idx, s.metric_id, coalesce(cv, 'NaN'::DOUBLE) AS cv, coalesce(cv_signed, 'NaN'::DOUBLE) AS cv_signed,
  CASE WHEN cv_signed > 0 AND NOT isnan(cv_signed) THEN 1 / (1 + cv_signed) ELSE 0 END AS cv_score
FROM ({_SERIES}) s LEFT JOIN v USING (job_idx, metric_id)
"""


def _acf(k: int) -> str:
    return (
        f"covar_pop(y, y{k}) FILTER (WHERE y{k} IS NOT NULL) / "
        f"nullif(stddev_pop(y) FILTER (WHERE y{k} IS NOT NULL) * stddev_pop(y{k}), 0)"
    )


AUTOCORRELATION_SQL = f"""
WITH l AS (
  SELECT *, lead(y, 1) OVER w AS y1, lead(y, 7) OVER w AS y7, lead(y, 30) OVER w AS y30,
    lead(y, 90) OVER w AS y90, lead(y, 365) OVER w AS y365
  FROM ({GRID}) WINDOW w AS (PARTITION BY job_idx, metric_id ORDER BY i)
), a AS (
  SELECT job_idx, metric_id, count(*) AS n, var_pop(y) AS var,
    {_acf(1)} AS r1, {_acf(7)} AS r7, {_acf(30)} AS r30, {_acf(90)} AS r90, {_acf(365)} AS r365
  FROM l GROUP BY ALL
), c AS (
  SELECT job_idx, metric_id,
    CASE WHEN n < 2 OR var = 0 THEN 'NaN'::DOUBLE WHEN r1 IS NULL OR isnan(r1) THEN 0 ELSE r1 END AS acf1,
    CASE WHEN n <= 7 OR r7 IS NULL OR isnan(r7) THEN 0 ELSE r7 END AS acf7,
    CASE WHEN n <= 30 OR r30 IS NULL OR isnan(r30) THEN 0 ELSE r30 END AS acf30,
    CASE WHEN n <= 90 OR r90 IS NULL OR isnan(r90) THEN 0 ELSE r90 END AS acf90,
    CASE WHEN n <= 365 OR r365 IS NULL OR isnan(r365) THEN 0 ELSE r365 END AS acf365
  FROM a
)
SELECT s.job_idx, s.metric_id, coalesce(acf1, 'NaN'::DOUBLE) AS acf1, coalesce(acf7, 0) AS acf7,
  coalesce(acf30, 0) AS acf30, coalesce(acf90, 0) AS acf90, coalesce(acf365, 0) AS acf365,
  coalesce(abs(acf7) > 0.3, false) AS weekly, coalesce(abs(acf30) > 0.3, false) AS monthly,
  coalesce(abs(acf90) > 0.3, false) AS quarterly, coalesce(abs(acf365) > 0.3, false) AS yearly
FROM ({_SERIES}) s LEFT JOIN c USING (job_idx, metric_id)
"""

STABILITY_SQL = f"""
WITH g AS (SELECT *, avg(y) OVER (PARTITION BY job_idx, metric_id) AS m FROM ({GRID})),
a AS (SELECT job_idx, metric_id, count(*) AS n, any_value(m) AS mean, avg(abs(y - m)) AS mad,
        stddev_pop(y) AS std FROM g GROUP BY ALL),
r AS (SELECT *, CASE WHEN abs(mean) > 0 THEN mad / abs(mean) WHEN std > 0 THEN mad / std END AS r FROM a)
SELECT s.job_idx, s.metric_id,
  coalesce(CASE WHEN n < 2 OR r IS NULL THEN 'NaN'::DOUBLE WHEN r > 0 THEN 1 / (1 + r) ELSE 1 END, 'NaN'::DOUBLE)
  AS stability
FROM ({_SERIES}) s LEFT JOIN r USING (job_idx, metric_id)
"""

def _quartile(xs: str, p: float) -> str:
    """Linear interpolation between order statistics at (n - 1) p, in the same arithmetic as the job."""
    pos = f"((len({xs}) - 1) * {p})"
    lo, hi = f"floor({pos})", f"ceil({pos})"
    return (
        f"(CASE WHEN {lo} = {hi} THEN {xs}[{lo}::INT + 1] "
        f"ELSE ({hi} - {pos}) * {xs}[{lo}::INT + 1] + ({pos} - {lo}) * {xs}[{hi}::INT + 1] END)"
    )


SHAPE_STATS_SQL = f"""
WITH g AS (SELECT *, avg(y) OVER (PARTITION BY job_idx, metric_id) AS m FROM ({GRID})),
a AS (SELECT job_idx, metric_id, avg((y - m) ^ 2) AS m2, avg((y - m) ^ 3) AS m3, avg((y - m) ^ 4) AS m4,
        var_pop(y) AS v, list_sort(list(y)) AS ys FROM g GROUP BY ALL),
q AS (SELECT *, {_quartile('ys', 0.75)} - {_quartile('ys', 0.25)} AS iqr FROM a)
SELECT s.job_idx, s.metric_id,
  CASE WHEN coalesce(v, 0) = 0 THEN 'NaN'::DOUBLE ELSE m3 / m2 ^ 1.5 END AS skewness,
  CASE WHEN coalesce(v, 0) = 0 THEN 'NaN'::DOUBLE ELSE m4 / m2 ^ 2 - 3 END AS kurtosis,
  coalesce(iqr, 'NaN'::DOUBLE) AS iqr
FROM ({_SERIES}) s LEFT JOIN q USING (job_idx, metric_id)
"""

VALUE_ENTROPY_SQL = f"""
WITH c AS (SELECT job_idx, metric_id, y, count(*) AS c FROM ({GRID}) GROUP BY ALL),
p AS (SELECT *, c / sum(c) OVER (PARTITION BY job_idx, metric_id) AS p,
        sum(c) OVER (PARTITION BY job_idx, metric_id) AS n FROM c),
e AS (SELECT job_idx, metric_id, any_value(n) AS n, -sum(p * log2(p)) AS bits FROM p GROUP BY ALL)
SELECT s.job_idx, s.metric_id, coalesce(bits, 0) + 0.0 AS entropy_bits,
  CASE WHEN coalesce(n, 0) < 2 THEN 'NaN'::DOUBLE ELSE bits / log2(n) END AS entropy_norm
FROM ({_SERIES}) s LEFT JOIN e USING (job_idx, metric_id)
"""

OSCILLATION_COUNTS_SQL = f"""
WITH l AS (SELECT *, lag(y) OVER w AS p, lead(y) OVER w AS nx FROM ({GRID})
           WINDOW w AS (PARTITION BY job_idx, metric_id ORDER BY i)),
a AS (SELECT job_idx, metric_id,
        count(*) FILTER (WHERE p IS NOT NULL AND sign(p) <> sign(y))::INT AS zero_crossings,
        count(*) FILTER (WHERE y > p AND y > nx)::INT AS maxima,
        count(*) FILTER (WHERE y < p AND y < nx)::INT AS minima
      FROM l GROUP BY ALL)
SELECT s.job_idx, s.metric_id, coalesce(zero_crossings, 0) AS zero_crossings, coalesce(maxima, 0) AS maxima,
  coalesce(minima, 0) AS minima
FROM ({_SERIES}) s LEFT JOIN a USING (job_idx, metric_id)
"""

NEIGHBOURHOOD_PEAKS_SQL = f"""
WITH l AS (
  SELECT *, max(y) OVER (PARTITION BY job_idx, metric_id ORDER BY i ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS b,
    max(y) OVER (PARTITION BY job_idx, metric_id ORDER BY i ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING) AS a
  FROM ({GRID})),
c AS (SELECT job_idx, metric_id, count(*) FILTER (WHERE i > 10 AND i <= n - 10 AND y > a AND y > b)::INT AS peaks
      FROM l GROUP BY ALL)
SELECT s.job_idx, s.metric_id, coalesce(peaks, 0) AS peaks FROM ({_SERIES}) s LEFT JOIN c USING (job_idx, metric_id)
"""

IQR_OUTLIERS_SQL = f"""
WITH gq AS (SELECT job_idx, metric_id, list_sort(list(y)) AS ys FROM ({GRID}) GROUP BY ALL),
gf AS (SELECT job_idx, metric_id, {_quartile('ys', 0.25)} AS q1, {_quartile('ys', 0.75)} AS q3 FROM gq),
r AS (SELECT g.job_idx, g.metric_id, CASE WHEN count(*) < 10 THEN 0
        ELSE avg(CASE WHEN y < q1 - 1.5 * (q3 - q1) OR y > q3 + 1.5 * (q3 - q1) THEN 1.0 ELSE 0.0 END) END AS ratio
      FROM ({GRID}) g JOIN gf USING (job_idx, metric_id) GROUP BY ALL),
fin AS (SELECT * FROM series_points WHERE NOT isnan(metric_value) AND NOT isinf(metric_value)),
fq AS (SELECT job_idx, metric_id, list_sort(list(metric_value)) AS vs FROM fin GROUP BY ALL),
ff AS (SELECT job_idx, metric_id, {_quartile('vs', 0.25)} AS q1, {_quartile('vs', 0.75)} AS q3 FROM fq),
d AS (SELECT job_idx, metric_id, list_sort(list(DISTINCT (metric_timestamp AT TIME ZONE 'UTC')::DATE)) AS dates
      FROM fin JOIN ff USING (job_idx, metric_id)
      WHERE q3 > q1 AND (metric_value < q1 - 1.5 * (q3 - q1) OR metric_value > q3 + 1.5 * (q3 - q1))
      GROUP BY ALL)
SELECT s.job_idx, s.metric_id, coalesce(ratio, 0) AS outlier_ratio, coalesce(dates, []::DATE[]) AS outlier_dates
FROM ({_SERIES}) s LEFT JOIN r USING (job_idx, metric_id) LEFT JOIN d USING (job_idx, metric_id)
"""
