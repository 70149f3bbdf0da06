"""Partitioned points: exact round trip, touched-partition upserts and compaction."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from daybook.operators import storage
from tests.compare import norm
from tests.helpers import points


def _rows(df):
    return sorted(norm(tuple(r)) for r in df.select("job_idx", "metric_id", "metric_timestamp", "metric_value",
                                                    "run_id").collect())


def test_round_trip_upsert_and_compaction(spark):
    base = tempfile.mkdtemp(prefix="points-")
    path = os.path.join(base, "points")
    rows = [(j, m, dt.date(2025, mo, d), float(j * 100 + m * 10 + d)) for j in (1, 9) for m in (1, 2)
            for mo in (1, 2, 3) for d in (1, 15)]
    rows.append((1, 1, dt.date(2025, 1, 2), float("nan")))
    pts = points(spark, rows)
    storage.write_points(pts, path)
    back = storage.read_points(spark, path)
    assert _rows(back) == _rows(pts)
    assert {(r.month, r.bucket) for r in back.select("month", "bucket").distinct().collect()} == {
        (dt.date(2025, mo, 1), j % 8) for j in (1, 9) for mo in (1, 2, 3)}
    march = glob.glob(os.path.join(path, "month=2025-03-01", "bucket=1", "*.parquet"))
    before = {f: os.path.getmtime(f) for f in glob.glob(os.path.join(path, "month=2025-01-01", "*", "*.parquet"))}
    incoming = points(spark, [(1, 1, dt.date(2025, 3, 1), -1.0), (1, 1, dt.date(2025, 3, 20), -2.0)]) \
        .withColumn("run_id", F.lit(7).cast("long"))
    touched = storage.upsert_partitioned(spark, path, incoming, os.path.join(base, "stage1"))
    assert touched == 1
    after = storage.read_points(spark, path)
    expect = {k: v for k, v in ((r[:3], r) for r in _rows(pts))}
    for r in _rows(incoming):
        expect[r[:3]] = r
    assert _rows(after) == sorted(expect.values())
    assert {f: os.path.getmtime(f) for f in before} == before
    assert march
    parts = storage.compact_old_partitions(spark, path, dt.date(2025, 3, 1), os.path.join(base, "stage2"))
    assert parts == 2  # January and February; job_idx 1 and 9 share bucket 1
    assert _rows(storage.read_points(spark, path)) == sorted(expect.values())


def test_large_partition_is_split_into_sorted_ranges(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="points-"), "points")
    rows = spark.range(40_000).select(
        F.lit(1).cast("long").alias("job_idx"), (F.col("id") % 400).cast("int").alias("metric_id"),
        F.timestamp_seconds(F.lit(1_735_700_000) + F.col("id")).alias("metric_timestamp"),
        F.col("id").cast("double").alias("metric_value"), F.lit(1).cast("long").alias("run_id"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if the rows filled several tasks
    try:
        storage.write_points(rows, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = glob.glob(os.path.join(path, "month=2025-01-01", "bucket=1", "*.parquet"))
    assert len(files) > 1
    ranges = []
    for f in files:
        keys = [tuple(r) for r in spark.read.parquet(f).select("metric_id", "metric_timestamp").collect()]
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:], strict=False))
    assert storage.read_points(spark, path).count() == 40_000


def test_retention_archives_what_it_drops(spark):
    archive = os.path.join(tempfile.mkdtemp(prefix="points-"), "archive")
    pts = points(spark, [(1, 1, dt.date(2024, mo, d), mo + d) for mo in (4, 5, 6) for d in (1, 27, 28)])
    retained, report = storage.apply_retention(pts, dt.date(2025, 6, 28), 365, archive)
    assert _rows(retained) == _rows(points(spark, [(1, 1, dt.date(2024, 6, 28), 34)]))
    assert report == {"cutoff": dt.date(2024, 6, 28), "dropped": 8, "archived": 8, "removable_before": dt.date(2024, 6, 1)}
    assert _rows(retained.union(storage.read_points(spark, archive).select(*retained.columns))) == _rows(pts)


def test_upsert_ignores_rows_without_time(spark):
    base = tempfile.mkdtemp(prefix="points-")
    pts = points(spark, [(1, 1, dt.date(2025, 1, 1), 1)])
    storage.write_points(pts, os.path.join(base, "points"))
    assert storage.upsert_partitioned(spark, os.path.join(base, "points"), points(spark, [(1, 1, None, 5)]),
                                      os.path.join(base, "stage")) == 0
    assert _rows(storage.read_points(spark, os.path.join(base, "points"))) == _rows(pts)


def test_retention_without_old_rows_archives_nothing(spark):
    archive = os.path.join(tempfile.mkdtemp(prefix="points-"), "archive")
    pts = points(spark, [(1, 1, dt.date(2025, 6, 1), 1)])
    retained, report = storage.apply_retention(pts, dt.date(2025, 6, 28), 365, archive)
    assert _rows(retained) == _rows(pts)
    assert (report["dropped"], report["archived"]) == (0, 0)


def test_later_retention_keeps_what_was_archived_in_the_same_month(spark):
    archive = os.path.join(tempfile.mkdtemp(prefix="points-"), "archive")
    pts = points(spark, [(1, 1, dt.date(2024, 6, d), d) for d in range(1, 29)])
    for day, dropped in ((11, 10), (11, 0), (21, 10)):
        retained, report = storage.apply_retention(pts, dt.date(2025, 6, day), 365, archive)
        pts = points(spark, [tuple(r)[:4] for r in retained.collect()])
        assert (report["dropped"], report["archived"]) == (dropped, dropped)
    assert storage.read_points(spark, archive).count() == 20
    assert pts.count() == 8


def test_upsert_creates_a_missing_table(spark):
    base = tempfile.mkdtemp(prefix="points-")
    pts = points(spark, [(1, 1, dt.date(2025, m, 1), m) for m in (1, 2)])
    for stage in ("a", "b"):
        assert storage.upsert_partitioned(spark, os.path.join(base, "new"), pts, os.path.join(base, stage)) == 2
        assert _rows(storage.read_points(spark, os.path.join(base, "new"))) == _rows(pts)
