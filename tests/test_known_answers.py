"""Known answers for column functions, reports, folds, ranking and statistics."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from daybook.functions import dates
from daybook.operators import convert, features, forecast, ingest, models, ranking
from daybook.operators import series as sr
from tests.helpers import UTC, day_series, points

MIDNIGHT = dt.datetime(2026, 5, 1, tzinfo=UTC)


def _ms(t: dt.datetime) -> int:
    return int(t.timestamp() * 1000)


def _one(spark, col, schema="x int", row=(1,)):
    return spark.createDataFrame([row], schema).select(col.alias("v")).first().v


@pytest.mark.parametrize(
    "submitted,n_days,expected",
    [
        (MIDNIGHT, 365, dt.datetime(2026, 5, 1)),
        (MIDNIGHT + dt.timedelta(days=365), 365, dt.datetime(2026, 5, 2)),
        (MIDNIGHT + dt.timedelta(days=365), 0, dt.datetime(2026, 5, 2)),
    ],
)
def test_manufactured_timestamp(spark, submitted, n_days, expected):
    got = _one(spark, dates.manufactured_timestamp(F.lit(dt.date(2026, 5, 1)), F.lit(_ms(submitted)), n_days))
    assert got.replace(tzinfo=None) == expected


def test_out_of_window_is_rejected(spark):
    ts = _ms(dt.datetime(2026, 6, 1, 0, 0, 1, tzinfo=UTC))
    reason, _ = ingest.verdict(F.lit("job"), F.lit(ts), F.lit("01/05/2026"), 30)
    assert _one(spark, reason) == "out of window"


@pytest.mark.parametrize(
    "job,ts,label,reason",
    [
        (None, 0, "01/05/2026", "missing job"),
        ("", 0, "01/05/2026", "missing job"),
        ("j", 253402300800000, "01/05/2026", "invalid timestamp"),
        ("j", 0, None, "missing biz_date"),
        ("j", 0, "", "missing biz_date"),
        ("j", 0, " 1/5/2026", "bad date format"),
        ("j", 0, "2026-05-01", "bad date format"),
        ("j", 0, "31/02/2026", "bad date format"),
        ("j", _ms(MIDNIGHT) - 1, "1/5/2026", "out of window"),
        ("j", _ms(MIDNIGHT), "1/5/2026", None),
    ],
)
def test_rule_order(spark, job, ts, label, reason):
    r, _ = ingest.verdict(F.lit(job).cast("string"), F.lit(ts).cast("long"), F.lit(label).cast("string"))
    assert _one(spark, r) == reason


@pytest.mark.parametrize(
    "ts,expected",
    [
        (dt.datetime(2024, 1, 8, 5, 59, tzinfo=UTC), dt.date(2024, 1, 5)),
        (dt.datetime(2024, 1, 8, 6, 0, tzinfo=UTC), dt.date(2024, 1, 8)),
        (dt.datetime(2024, 1, 7, 12, 0, tzinfo=UTC), dt.date(2024, 1, 5)),
        (dt.datetime(2024, 1, 6, 12, 0, tzinfo=UTC), dt.date(2024, 1, 5)),
        (dt.datetime(2024, 1, 10, 2, 0, tzinfo=UTC), dt.date(2024, 1, 9)),
    ],
)
def test_business_date(spark, ts, expected):
    assert _one(spark, dates.business_date(F.lit(ts))) == expected


def test_weekday_arithmetic(spark):
    fri, sat = dt.date(2024, 1, 5), dt.date(2024, 1, 6)
    assert [_one(spark, dates.add_weekdays(F.lit(fri), k)) for k in (1, 2, 3)] == [
        dt.date(2024, 1, 8), dt.date(2024, 1, 9), dt.date(2024, 1, 10)
    ]
    assert _one(spark, dates.subtract_weekdays(F.lit(sat), 0)) == sat
    assert _one(spark, dates.subtract_weekdays(F.lit(sat), -2)) == sat
    assert _one(spark, dates.subtract_weekdays(F.lit(sat), 1)) == fri
    assert _one(spark, dates.subtract_weekdays(F.lit(dt.date(2024, 1, 8)), 1)) == fri
    assert _one(spark, dates.subtract_weekdays(F.lit(dt.date(2024, 1, 8)), 6)) == dt.date(2023, 12, 29)


def test_training_frame_interpolates_by_weekday_position(spark):
    p = points(spark, [(1, 1, dt.date(2024, 1, 1), 10), (1, 1, dt.date(2024, 1, 3), 30)])
    rows = sorted((r.ds, r.y, r.interpolated) for r in sr.training_frame(p).collect())
    assert rows == [(dt.date(2024, 1, 1), 10.0, False), (dt.date(2024, 1, 2), 20.0, True),
                    (dt.date(2024, 1, 3), 30.0, False)]
    p = points(spark, [(1, 1, dt.date(2024, 1, 5), 10), (1, 1, dt.date(2024, 1, 6), 99),
                       (1, 1, dt.date(2024, 1, 9), 30)])
    got = {r.ds: r.y for r in sr.training_frame(p).collect()}
    assert got == {dt.date(2024, 1, 5): 10.0, dt.date(2024, 1, 8): 20.0, dt.date(2024, 1, 9): 30.0}


def test_walk_forward_fold_lengths(spark):
    assert forecast.fold_train_rows(130, 5, 14, 60) == [60, 74, 88, 102, 116]
    assert forecast.fold_train_rows(129, 5, 14, 60) == []
    g = sr.grid(day_series(spark, list(range(130))))
    folds = forecast.walk_forward_folds(g).orderBy("fold").collect()
    assert [f.train_rows for f in folds] == [60, 74, 88, 102, 116]
    assert folds[0].train_end == dt.date(2024, 1, 1) + dt.timedelta(days=59)
    assert folds[0].test_end == dt.date(2024, 1, 1) + dt.timedelta(days=73)


def test_day_slots_without_marks(spark):
    rows = [("m", {"job": "j", "biz_date": "03/02/2025", "k": str(i)}, dt.datetime(2025, 2, 3, 9, i, tzinfo=UTC),
             float(i), f"s{i}") for i in range(3)]
    latest = spark.createDataFrame(
        rows, "metric_name string, labels map<string,string>, source_ts timestamp, value double, _src string"
    )
    out = sorted(r.ts.replace(tzinfo=None) for r in convert.convert(latest).collect())
    assert out == [dt.datetime(2025, 2, 3, 0, 0, k) for k in range(3)]


def test_rank_within_matches_row_number(spark):
    rng = np.random.default_rng(3)
    data = [("hot" if rng.random() < 0.4 else f"g{int(rng.integers(0, 20))}", int(v), int(i))
            for i, v in enumerate(rng.integers(0, 1000, 3000))]
    df = spark.createDataFrame(data, "g string, v long, id long")
    got = ranking.rank_within(df, ["g"], ["v", "id"], "r", partitions=7)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())


def test_student_t_p_values():
    assert abs(features.student_t_two_sided(1.0, 1) - 0.5) < 1e-9
    assert abs(features.student_t_two_sided(2.0, 10) - 0.07338803) < 1e-6
    assert abs(features.student_t_two_sided(1.959963985, 1e7) - 0.05) < 1e-5


def test_persistence_matches_direct_sums(spark):
    rng = np.random.default_rng(11)
    y = np.cumsum(rng.normal(size=80))
    g = sr.grid(day_series(spark, list(y)))
    got = features.persistence(g).first().persistence
    m = y.mean()
    den = np.sum((y - m) ** 2)
    want = next((k for k in range(1, len(y)) if np.sum((y[:-k] - m) * (y[k:] - m)) / den < 1 / math.e), len(y))
    assert got == want


def test_stationarity_tests_separate_noise_from_random_walk():
    rng = np.random.default_rng(5)
    noise = rng.normal(size=400)
    walk = np.cumsum(rng.normal(size=400))
    assert models.adf_test(noise)[1] < 0.05
    assert models.adf_test(walk)[1] > 0.05
    assert models.kpss_test(noise)[1] > 0.05
    assert models.kpss_test(walk)[1] < 0.05
    assert models.kpss_test(noise)[2] < 5 < models.kpss_test(walk)[2]  # lags follow the correlation
    assert models.kpss_lags(np.zeros(50)) == 0


def test_forecast_laws(spark):
    start = dt.date(2024, 1, 1)
    rows, d, k = [], start, 0
    while len(rows) < 60:
        if d.weekday() < 5:
            rows.append((1, 1, d, 100.0 + 2.0 * k))
            k += 1
        d += dt.timedelta(days=1)
    frame = sr.training_frame(points(spark, rows))
    for model in ("trend_seasonal", "arima", "bounded"):
        fc = forecast.forecasts_only(forecast.forecast_frames(frame, model)).orderBy("ds").collect()
        assert len(fc) == 20
        assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in fc)
        assert all(np.isfinite([r.yhat, r.yhat_lower, r.yhat_upper]).all() for r in fc)
        if model == "trend_seasonal":
            for step, r in enumerate(fc, start=1):
                expected = 100.0 + 2.0 * (59 + step)
                assert abs(r.yhat - expected) <= 0.01 * expected
        if model == "arima":
            widths = [r.yhat_upper - r.yhat_lower for r in fc]
            assert all(b >= a - 1e-9 for a, b in zip(widths, widths[1:]))
        if model == "bounded":
            cap = 1.5 * max(v for *_, v in rows)
            assert all(0 <= r.yhat <= cap for r in fc)


@pytest.mark.parametrize(
    "method,expected",
    [
        ("ffill", [10.0, 10.0, 10.0, 40.0]),
        ("bfill", [10.0, 40.0, 40.0, 40.0]),
        ("interpolate", [10.0, 20.0, 30.0, 40.0]),
        ("mean", [10.0, 25.0, 25.0, 40.0]),
        ("unknown", [10.0, 10.0, 10.0, 40.0]),
    ],
)
def test_regularize_methods(spark, method, expected):
    p = points(spark, [(1, 1, dt.date(2024, 1, 1), 10), (1, 1, dt.date(2024, 1, 4), 40)])
    got = [r.y for r in sr.regularize(p, method).orderBy("ds").collect()]
    assert got == expected


def test_rank_within_with_unused_columns_and_many_rows(spark):
    from pyspark.sql import Window

    df = spark.range(300_000).select(
        (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"), "id", F.sha2(F.col("id").cast("string"), 256).alias("unused")
    )
    got = ranking.rank_within(df, ["g"], ["v", "id"], "r", partitions=7)
    exact = F.row_number().over(Window.partitionBy("g").orderBy("v", "id"))
    assert got.withColumn("exact", exact).where("r != exact").count() == 0
