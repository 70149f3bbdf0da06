"""Known answers of the modelling jobs: sweeps, backtest scores and classes, parameters and comparisons."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.operators import forecast
from daybook.operators import packed as pk
from daybook.operators import series as sr
from daybook.plans import modelling, profile
from tests.helpers import day_series, points

SUMMARY = "job_idx long, metric_id int, model string, successful int, mape_mean double, rmse_mean double"
FEATURES = "job_idx long, metric_id int, mean double, weekly boolean, monthly boolean, yearly boolean"


def test_sweep_fits_every_series_under_every_configuration(spark):
    pts = day_series(spark, [10 + k % 5 + k / 10 for k in range(120)]).union(day_series(spark, range(90), metric_id=2)) \
        .union(day_series(spark, range(10), metric_id=3))  # too short
    frame = sr.training_frame(pts)
    texts = {1: '{"interval_width": 0.5}', 2: '{"interval_width": 0.95, "weekly_seasonality": false}'}
    configs = spark.createDataFrame(list(texts.items()), "config_id int, params string")
    got = modelling.sweep(frame, configs).cache()
    columns = ["job_idx", "metric_id", "yhat", "yhat_lower", "yhat_upper"]
    for config_id, text in texts.items():
        want = forecast.forecasts_only(forecast.forecast_frames(frame, "trend_seasonal", params=text)).select(*columns)
        mine = got.where(F.col("config_id") == config_id).select(*columns)
        assert {r.metric_id for r in mine.collect()} == {1, 2}
        np.testing.assert_allclose(sorted(map(tuple, mine.collect())), sorted(map(tuple, want.collect())))


def test_backtest_scores(spark):
    folds = forecast.backtest_folds(sr.grid(day_series(spark, [100.0 + k for k in range(200)])))
    summary = {r.model: r for r in forecast.backtest_summary(folds).collect()}
    assert summary["trend_seasonal"].folds == summary["trend_seasonal"].successful == 5
    assert summary["trend_seasonal"].mape_mean < 1
    assert summary["arima"].mape_mean < 1
    mape, rmse, mae = forecast._score(np.array([0.0, 10, 20]), np.array([1.0, 9, 24]))
    assert (mape, rmse, mae) == pytest.approx((15.0, (18 / 3) ** 0.5, 2.0))


def test_packed_series_are_tested_like_their_grid(spark):
    nan = float("nan")
    pts = day_series(spark, [100.0 + k % 7 + k / 9 for k in range(200)]).union(day_series(spark, [nan, nan], metric_id=2))
    packed, grid = pk.packed_series(pts), sr.grid(pts)
    for test in (forecast.backtest_folds, lambda s: forecast.stationarity(s, "adf"), lambda s: forecast.stationarity(s, "kpss")):
        got, want = (sorted(map(tuple, test(s).drop("aic", "bic").collect())) for s in (packed, grid))
        assert got == want and want


def test_backtest_study_sorts_no_grid(spark, sf_small):
    """A window over the grid held every day of a task's series in memory, once for each lag."""
    summary, feats, classes = modelling._study(spark, sf_small)
    for part in (summary, feats, classes, profile.autocorrelation(spark, sf_small)):
        assert "Window" not in part._jdf.queryExecution().executedPlan().toString()


def test_backtest_classes(spark):
    cases = [  # successful, mape, rmse, mean, weekly, class
        (5, 29.0, 49.0, 100.0, False, "Predictable"),
        (5, 30.0, 49.0, 100.0, False, "Low Predictability"),
        (5, 29.0, 50.0, 100.0, False, "Low Predictability"),
        (5, 49.0, 79.0, 100.0, True, "Predictable"),
        (5, 50.0, 79.0, 100.0, True, "Low Predictability"),
        (0, None, None, 100.0, True, "Not Suitable"),
        (5, 1.0, 1.0, 0.0, False, "Not Suitable"),
        (5, float("inf"), 1.0, 100.0, False, "Not Suitable"),
    ]
    summary = spark.createDataFrame([(1, i, "arima", c[0], c[1], c[2]) for i, c in enumerate(cases)], SUMMARY)
    feats = spark.createDataFrame([(1, i, c[3], c[4], False, False) for i, c in enumerate(cases)], FEATURES)
    got = {r.metric_id: r.category for r in modelling.classify_backtests(summary, feats).collect()}
    assert [got[i] for i in range(len(cases))] == [c[-1] for c in cases]


def test_category_parameters_need_a_fifth_of_the_members(spark):
    rows = [("Predictable", i < 2, i < 1, i < 1) for i in range(10)]
    classes = spark.createDataFrame(rows, "category string, weekly boolean, monthly boolean, yearly boolean")
    row = modelling.category_params_from(classes).first()
    assert (row.n_series, row.weekly_seasonality, row.yearly_seasonality, row.monthly_seasonality) == (10, True, False, True)
    assert (row.changepoint_prior_scale, row.seasonality_prior_scale, row.interval_width) == (0.5, 10.0, 0.8)


def test_model_comparison_ties_within_one_percent_point(spark):
    mapes = {1: (5.0, 5.9), 2: (5.0, 6.0), 3: (7.0, 5.0), 4: (5.0, None)}
    rows = [(1, i, m, 0 if x is None else 5, x, 1.0) for i, pair in mapes.items()
            for m, x in zip(("trend_seasonal", "arima"), pair, strict=True)]
    got = modelling.compare_per_series(spark.createDataFrame(rows, SUMMARY)).collect()
    assert {r.metric_id: r.winner for r in got} == {1: "tie", 2: "trend_seasonal", 3: "arima"}


def test_failing_user_model_is_counted_not_raised(spark):
    def broken(history, params):
        raise KeyError("made up for the test")

    frame = sr.training_frame(day_series(spark, range(30)))
    rows = {r.model: r for r in modelling.run_user_models(frame, {"drift": modelling.drift, "broken": broken}).collect()}
    assert rows["drift"].ok and rows["drift"].rows == 20
    assert not rows["broken"].ok and "KeyError" in rows["broken"].error
