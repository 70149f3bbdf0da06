"""Days on which many series move at once, and the series that move with them.

Everything is counted per series or per day; series are never paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.features import outlier_days
from daybook.operators.series import SERIES


def outlier_day_shares(points: DataFrame) -> DataFrame:
    """Per date with an outlier: series with one, series observed and the share of the first in the second."""
    v = F.col("metric_value")
    finite = points.filter(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    observed = finite.select(*SERIES, F.to_date("metric_timestamp").alias("date")).distinct()
    outliers = outlier_days(points).groupBy(F.col("ds").alias("date")).agg(F.count(F.lit(1)).alias("outlier_series"))
    return (
        observed.groupBy("date")
        .agg(F.count(F.lit(1)).alias("observed_series"))
        .join(outliers, "date")
        .select("date", "outlier_series", "observed_series", (F.col("outlier_series") / F.col("observed_series")).alias("share"))
    )


def outlier_series(points: DataFrame, widely: float = 0.1) -> DataFrame:
    """Per series with outliers: its outlier days, and how many of them a share of ``widely`` of all series has too."""
    shares = outlier_day_shares(points).select(F.col("date").alias("ds"), "share")
    return (
        outlier_days(points)
        .join(shares, "ds")
        .groupBy(*SERIES)
        .agg(F.count(F.lit(1)).alias("outlier_days"), F.count_if(F.col("share") >= widely).alias("shared_days"))
    )
