"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

POINT_SCHEMA = T.StructType(
    [
        T.StructField("job_idx", T.LongType()),
        T.StructField("metric_id", T.IntegerType()),
        T.StructField("metric_timestamp", T.TimestampType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("run_id", T.LongType()),
    ]
)

UTC = dt.timezone.utc


def points(spark, rows):
    """rows: (job_idx, metric_id, date or datetime, value)."""
    out = []
    for j, m, d, v in rows:
        if isinstance(d, dt.date) and not isinstance(d, dt.datetime):
            d = dt.datetime(d.year, d.month, d.day, tzinfo=UTC)
        out.append((j, m, d, float(v), 1))
    return spark.createDataFrame(out, POINT_SCHEMA)


def day_series(spark, values, start=dt.date(2024, 1, 1), job_idx=1, metric_id=1):
    return points(
        spark, [(job_idx, metric_id, start + dt.timedelta(days=k), v) for k, v in enumerate(values)]
    )
