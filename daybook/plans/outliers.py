"""Jobs on outliers that stored series have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import shared_outliers
from daybook.plans.profile import load_points

OUTLIER_DAYS_SQL = """
WITH f AS (SELECT job_idx, metric_id, CAST(metric_timestamp AS DATE) AS date, metric_value AS v FROM series_points
           WHERE metric_value IS NOT NULL AND isfinite(metric_value)),
q AS (SELECT job_idx, metric_id, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM f GROUP BY ALL),
o AS (SELECT f.date, count(DISTINCT (job_idx, metric_id)) AS n FROM f JOIN q USING (job_idx, metric_id)
      WHERE q3 <> q1 AND (v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) GROUP BY 1),
s AS (SELECT date, count(DISTINCT (job_idx, metric_id)) AS n FROM f GROUP BY 1)
SELECT date, o.n AS outlier_series, s.n AS observed_series, o.n / s.n AS share FROM o JOIN s USING (date)
"""


def outlier_days(spark: SparkSession, root: str) -> DataFrame:
    """Dates on which some series has an outlier, with their share of the series observed."""
    return shared_outliers.outlier_day_shares(load_points(spark, root))


def outlier_series(spark: SparkSession, root: str) -> DataFrame:
    """Series with outliers: how many days, and how many of these are widely shared."""
    return shared_outliers.outlier_series(load_points(spark, root))
