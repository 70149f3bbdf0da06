"""Cardinality estimates against exact distinct counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from daybook.functions import labels as lab
from daybook.plans import push


def test_cardinality_within_bounds(spark, sf_small):
    samples = push.load_samples(spark, sf_small)
    exact = samples.select(
        F.coalesce("job", F.lit("")).alias("job"), F.to_date("received_at").alias("day"),
        F.coalesce("metric_name", F.lit("")).alias("m"), lab.series_key(F.col("labels")).alias("k"),
    ).distinct().groupBy("job", "day").agg(F.count(F.lit(1)).alias("exact"))
    est = push.series_cardinality(spark, sf_small)
    rows = est.join(exact, ["job", "day"], "full").collect()
    assert all(r.exact is not None and r.approx_series is not None for r in rows)
    errs = [abs(r.approx_series - r.exact) / r.exact for r in rows]
    assert all(r.approx_series == r.exact for r in rows if r.exact <= 50)
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
