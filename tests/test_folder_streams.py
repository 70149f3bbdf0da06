"""Streams over a table stored as a folder of part files give the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from daybook.plans import modelling, push, streams
from daybook.sources.tables import read_table


def test_stream_reads_every_part_file(spark, data_root, tmp_path):
    small = os.path.join(data_root, "sf0.001")
    read_table(spark, small, "metric_samples").repartition(3).write.parquet(str(tmp_path / "metric_samples.parquet"))
    key = ["series_key", "biz_date", "metric_value"]
    got = streams.push_ingest_stream(spark, str(tmp_path)).select(key)
    expected = push.push_ingest_daily(spark, small).select(key)
    assert expected.count() > 0
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_backtest_classes(spark):
    rows = [
        # id, fits that succeeded, MAPE, RMSE, mean, weekly
        (1, 3, 29.0, 49.0, 100.0, False, "Predictable"),
        (2, 3, 31.0, 49.0, 100.0, False, "Low Predictability"),
        (3, 3, 49.0, 79.0, 100.0, True, "Predictable"),
        (4, 3, 49.0, 81.0, 100.0, True, "Low Predictability"),
        (5, 0, 1.0, 1.0, 100.0, True, "Not Suitable"),
        (6, 3, 1.0, 1.0, 0.0, False, "Not Suitable"),
        (7, 3, None, 1.0, 100.0, False, "Not Suitable"),
    ]
    t = spark.createDataFrame(
        rows, "metric_id int, successful int, mape_mean double, rmse_mean double, mean double, weekly boolean, expected string"
    ).withColumn("job_idx", F.lit(1).cast("long"))
    summary = t.select("job_idx", "metric_id", F.lit("m").alias("model"), "successful", "mape_mean", "rmse_mean")
    feats = t.select("job_idx", "metric_id", "mean", "weekly", F.lit(False).alias("monthly"), F.lit(False).alias("yearly"))
    got = {r["metric_id"]: r["category"] for r in modelling.classify_backtests(summary, feats).collect()}
    assert got == {r[0]: r[-1] for r in rows}
