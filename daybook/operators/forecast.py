"""Forecasting, backtesting and stationarity tests for every series at once.

Spark prepares each series' frame (weekday training frame or daily grid),
groups by series and hands each group to a NumPy kernel in
``daybook.operators.models`` through ``applyInPandas``. A group is one
series, bounded by its history length, so groups never grow with the data;
the number of groups does, and Spark spreads them over tasks. A series
whose fit fails yields a status row instead of stopping the others.
Scores are aggregated back in Spark.
"""

from __future__ import annotations

import datetime as _dt
import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators import models as mdl
from daybook.operators.series import SERIES

_MONDAY = np.datetime64("1970-01-05")
WEEKDAYS_PER_YEAR = 365.25 * 5.0 / 7.0

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("job_idx", T.LongType()),
        T.StructField("metric_id", T.IntegerType()),
        T.StructField("ds", T.DateType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_lower", T.DoubleType()),
        T.StructField("yhat_upper", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)


def weekday_position(ds: pd.Series) -> np.ndarray:
    days = (pd.to_datetime(ds).values.astype("datetime64[D]") - _MONDAY).astype(np.int64)
    weeks = np.floor_divide(days, 7)
    return weeks * 5 + np.minimum(days - weeks * 7, 5)


def position_to_date(q: np.ndarray) -> np.ndarray:
    q = np.asarray(q, dtype=np.int64)
    weeks = np.floor_divide(q, 5)
    return (_MONDAY + (weeks * 7 + (q - weeks * 5)).astype("timedelta64[D]")).astype("datetime64[D]")


def params_from_json(text: str | None, base: mdl.TrendSeasonalParams | None = None) -> mdl.TrendSeasonalParams:
    """Model options from a JSON parameter object (unknown keys are ignored)."""
    p = base or mdl.TrendSeasonalParams()
    try:
        d = json.loads(text) if text else {}
    except ValueError:
        d = {}
    if not isinstance(d, dict):
        d = {}
    if "changepoint_prior_scale" in d:
        p.changepoint_prior_scale = float(d["changepoint_prior_scale"])
    if "seasonality_prior_scale" in d:
        p.seasonality_prior_scale = float(d["seasonality_prior_scale"])
    if d.get("seasonality_mode") in ("additive", "multiplicative"):
        p.seasonality_mode = d["seasonality_mode"]
    if "interval_width" in d:
        p.interval_width = float(d["interval_width"])
    if "n_changepoints" in d:
        p.n_changepoints = int(d["n_changepoints"])
    if d.get("weekly_seasonality") is False:
        p.weekly_period = None
    if d.get("yearly_seasonality") is False:
        p.yearly_period = None
    return p


def _rows(key, ds, yhat, lo, hi, status="ok"):
    n = len(ds)
    return pd.DataFrame(
        {
            "job_idx": [key[0]] * n,
            "metric_id": [key[1]] * n,
            "ds": ds,
            "yhat": yhat,
            "yhat_lower": np.minimum(lo, yhat),
            "yhat_upper": np.maximum(hi, yhat),
            "status": [status] * n,
        }
    )


def _failed(key, status):
    return pd.DataFrame(
        {"job_idx": [key[0]], "metric_id": [key[1]], "ds": [None], "yhat": [None], "yhat_lower": [None],
         "yhat_upper": [None], "status": [status]}
    )


def weekday_forecaster(model: str, horizon: int = 20, min_points: int = 30, default_params: str | None = None):
    """A grouped function forecasting one series' weekday frame ``(ds, y[, params, horizon, min_points])``."""

    def run(key, pdf):
        pdf = pdf.sort_values("ds")
        h = int(pdf["horizon"].iloc[0]) if "horizon" in pdf else horizon
        need = int(pdf["min_points"].iloc[0]) if "min_points" in pdf else min_points
        if len(pdf) < need:
            return _failed(key, "skipped: too short")
        pos = weekday_position(pdf["ds"])
        y = pdf["y"].to_numpy(dtype=float)
        fut = np.arange(pos[-1] + 1, pos[-1] + 1 + h)
        ds = position_to_date(fut)
        text = pdf["params"].iloc[0] if "params" in pdf else default_params
        try:
            if model == "arima":
                yhat, lo, hi, _ = mdl.forecast_arima111(y, h, 0.95)
            elif model == "bounded":
                cap = mdl.logistic_cap(y)
                yhat, lo, hi = mdl.forecast_logistic(pos, y, fut, cap, 0.0, weekly_period=5.0, interval_width=0.95)
            else:
                p = params_from_json(text, mdl.TrendSeasonalParams(
                    weekly_period=5.0, yearly_period=WEEKDAYS_PER_YEAR, interval_width=0.8))
                yhat, lo, hi = mdl.forecast_trend_seasonal(pos, y, fut, p)
        except (ValueError, np.linalg.LinAlgError, FloatingPointError) as e:
            return _failed(key, f"failed: {e}")
        if not (np.all(np.isfinite(yhat)) and np.all(np.isfinite(lo)) and np.all(np.isfinite(hi))):
            return _failed(key, "failed: non-finite forecast")
        return _rows(key, pd.Series(ds).dt.date, yhat, lo, hi)

    return run


def forecast_frames(frame: DataFrame, model: str, horizon: int = 20, min_points: int = 30,
                    params: str | None = None) -> DataFrame:
    """Forecast every series of a weekday frame ``(job_idx, metric_id, ds, y, ...)``.

    Returns forecast rows plus one status row (null ``ds``) per series that
    was skipped or failed.
    """
    cols = [c for c in ("params", "horizon", "min_points") if c in frame.columns]
    return frame.select(*SERIES, "ds", "y", *cols).groupBy(*SERIES).applyInPandas(
        weekday_forecaster(model, horizon, min_points, params), FORECAST_SCHEMA
    )


def forecasts_only(fc: DataFrame) -> DataFrame:
    return fc.filter(F.col("ds").isNotNull()).drop("status")


# --- Adaptive forecast on the daily grid -----------------------------------

ADAPTIVE_SCHEMA = T.StructType(
    [
        T.StructField("job_idx", T.LongType()),
        T.StructField("metric_id", T.IntegerType()),
        T.StructField("ds", T.DateType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("cap", T.DoubleType()),
    ]
)


def _adaptive(key, pdf):
    pdf = pdf.sort_values("ds")
    days = (pd.to_datetime(pdf["ds"]).values.astype("datetime64[D]")).astype(np.int64).astype(float)
    y = pdf["y"].to_numpy(dtype=float)
    horizon = int(pdf["horizon_days"].iloc[0])
    raw = pdf["params"].iloc[0]
    d = json.loads(raw) if raw else {}
    p = mdl.TrendSeasonalParams(
        changepoint_prior_scale=float(d.get("changepoint_prior_scale", 0.05)),
        seasonality_prior_scale=float(d.get("seasonality_prior_scale", 10.0)),
        seasonality_mode="additive",
        weekly_period=7.0 if d.get("weekly_seasonality") else None,
        yearly_period=None,
        extra=[(float(s["period"]), int(s["fourier_order"])) for s in (d.get("extra_seasonalities") or [])],
        interval_width=float(d.get("interval_width", 0.8)),
    )
    anchors = d.get("changepoints") or []
    if anchors:
        p.changepoints = [float((np.datetime64(a) - np.datetime64("1970-01-01")).astype(int)) for a in anchors]
    cap = mdl.logistic_cap(y)
    fut = days[-1] + np.arange(1, horizon + 1)
    frac = np.clip(y / cap, 1e-3, 1 - 1e-3)
    z = np.log(frac / (1 - frac))
    try:
        fit = mdl.fit_trend_seasonal(days, z, p)
        zhat, _ = fit.predict(fut)
    except (ValueError, np.linalg.LinAlgError):
        return pd.DataFrame(columns=[f.name for f in ADAPTIVE_SCHEMA.fields])
    yhat = cap / (1.0 + np.exp(-np.clip(zhat, -50, 50)))
    ds = (np.datetime64("1970-01-01") + fut.astype(np.int64).astype("timedelta64[D]")).astype("datetime64[D]")
    return pd.DataFrame(
        {"job_idx": key[0], "metric_id": key[1], "ds": pd.Series(ds).dt.date, "yhat": yhat, "cap": cap}
    )


def forecast_adaptive(grid: DataFrame, params: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Logistic forecasts on the daily grid with per-series parameters (``params`` JSON)."""
    g = grid.select(*SERIES, "ds", "y").join(params.select(*SERIES, "params"), SERIES, "inner")
    g = g.withColumn("horizon_days", F.lit(horizon_days))
    return g.groupBy(*SERIES).applyInPandas(_adaptive, ADAPTIVE_SCHEMA)


# --- Backtests -------------------------------------------------------------

FOLD_SCHEMA = T.StructType(
    [
        T.StructField("job_idx", T.LongType()),
        T.StructField("metric_id", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("mape", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("aic", T.DoubleType()),
        T.StructField("bic", T.DoubleType()),
    ]
)

MODELS = ("trend_seasonal", "arima")


def fold_train_rows(n: int, k: int, h: int, m: int) -> list[int]:
    """Expanding-window training lengths; empty when the series is too short."""
    if n < m + h * k:
        return []
    if k == 1:
        return [m]
    return [int(math.floor(m + i * (n - m - h) / (k - 1))) for i in range(k)]


def _score(y, yhat):
    err = y - yhat
    nz = y != 0
    mape = float(np.mean(100.0 * np.abs(err[nz]) / np.abs(y[nz]))) if nz.any() else float("nan")
    return mape, float(np.sqrt(np.mean(err**2))), float(np.mean(np.abs(err)))


def _series_values(series: DataFrame) -> DataFrame:
    """What ``_values`` needs of grid rows (numbered by ``i``) or of packed series (``y`` is an array)."""
    if "i" in series.columns:
        return series.select(*SERIES, "i", "y")
    return series.select(*SERIES, "y").where(F.size("y") > 0)


def _values(pdf: pd.DataFrame) -> np.ndarray:
    """The values of one series in order of time."""
    return pdf.sort_values("i")["y"].to_numpy(dtype=float) if "i" in pdf else np.concatenate([np.zeros(0), *pdf["y"]])


def backtester(k: int = 5, h: int = 14, m: int = 60):
    def run(key, pdf):
        y = _values(pdf)
        t = np.arange(len(y), dtype=float)
        out = []
        for fold, tr in enumerate(fold_train_rows(len(y), k, h, m)):
            ytr, yte = y[:tr], y[tr:tr + h]
            for model in MODELS:
                aic = bic = None
                try:
                    if model == "arima":
                        yhat, _, _, f = mdl.forecast_arima111(ytr, h)
                        aic, bic = f.aic, f.bic
                    else:
                        p = mdl.TrendSeasonalParams(weekly_period=7.0, yearly_period=365.25)
                        fit = mdl.fit_trend_seasonal(t[:tr], ytr, p)
                        yhat, _ = fit.predict(t[tr:tr + h])
                    if not np.all(np.isfinite(yhat)):
                        raise ValueError("non-finite forecast")
                    mape, rmse, mae = _score(yte, yhat)
                    out.append((key[0], key[1], model, fold, True, mape, rmse, mae, aic, bic))
                except (ValueError, np.linalg.LinAlgError):
                    out.append((key[0], key[1], model, fold, False, None, None, None, None, None))
        return pd.DataFrame(out, columns=[f.name for f in FOLD_SCHEMA.fields])

    return run


def backtest_folds(series: DataFrame, k: int = 5, h: int = 14, m: int = 60) -> DataFrame:
    """Per (series, model, fold) scores of both models over expanding windows.

    Takes packed series or their grid; packed ones need far less memory in a task.
    """
    return _series_values(series).groupBy(*SERIES).applyInPandas(backtester(k, h, m), FOLD_SCHEMA)


def backtest_summary(folds: DataFrame) -> DataFrame:
    """Means and population standard deviations of fold scores per series and model."""
    ok = F.col("ok")

    def m(c):
        return F.avg(F.when(ok, F.col(c)))

    def s(c):
        return F.stddev_pop(F.when(ok, F.col(c)))

    return folds.groupBy(*SERIES, "model").agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.count_if(ok).cast("int").alias("successful"),
        m("mape").alias("mape_mean"),
        s("mape").alias("mape_std"),
        m("rmse").alias("rmse_mean"),
        s("rmse").alias("rmse_std"),
        m("mae").alias("mae_mean"),
        s("mae").alias("mae_std"),
        F.when(F.col("model") == "arima", m("aic")).alias("aic"),
        F.when(F.col("model") == "arima", m("bic")).alias("bic"),
    )


def walk_forward_folds(grid: DataFrame, k: int = 5, h: int = 14, m: int = 60) -> DataFrame:
    """Fold boundaries per series: training rows and the dates ending training and test."""
    lengths = grid.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= m + h * k)
    folds = lengths.select(*SERIES, "n", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    if k == 1:
        tr = F.lit(m)
    else:
        tr = F.floor(F.lit(m) + F.col("fold") * (F.col("n") - m - h) / F.lit(k - 1))
    folds = folds.withColumn("train_rows", tr.cast("int"))
    ends = grid.select(*SERIES, "i", "ds")
    a = ends.select(*SERIES, F.col("i").alias("train_rows"), F.col("ds").alias("train_end"))
    b = ends.select(*SERIES, (F.col("i") - h).alias("train_rows"), F.col("ds").alias("test_end"))
    return (
        folds.join(a, [*SERIES, "train_rows"], "left")
        .join(b, [*SERIES, "train_rows"], "left")
        .select(*SERIES, F.col("fold").cast("int").alias("fold"), "train_rows", "train_end", "test_end")
    )


# --- Stationarity tests ----------------------------------------------------

TEST_SCHEMA = T.StructType(
    [
        T.StructField("job_idx", T.LongType()),
        T.StructField("metric_id", T.IntegerType()),
        T.StructField("statistic", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("lags", T.IntegerType()),
        T.StructField("stationary", T.BooleanType()),
    ]
)


def _stationarity(kind: str):
    def run(key, pdf):
        y = _values(pdf)
        try:
            if kind == "adf":
                stat, p, lags = mdl.adf_test(y)
                stationary = p < 0.05
            else:
                stat, p, lags = mdl.kpss_test(y)
                stationary = p > 0.05
        except (ValueError, np.linalg.LinAlgError):
            stat, p, lags, stationary = None, None, None, False
        return pd.DataFrame(
            {"job_idx": [key[0]], "metric_id": [key[1]], "statistic": [stat], "p_value": [p],
             "lags": [lags], "stationary": [bool(stationary)]}
        ).astype({"lags": "Int32"})

    return run


def stationarity(series: DataFrame, kind: str) -> DataFrame:
    """ADF (``kind='adf'``) or KPSS (``kind='kpss'``) on the values of every series, packed or as a grid."""
    return _series_values(series).groupBy(*SERIES).applyInPandas(_stationarity(kind), TEST_SCHEMA)


def history_window(frame_points: DataFrame, business_day: _dt.date) -> DataFrame:
    """Points inside each series' configured history window.

    ``end`` = business date - offset days, through the end of that day;
    ``start`` = end's date - history_days at midnight. Needs the columns
    ``history_days`` and ``history_offset_days`` on each point.
    """
    end_date = F.date_sub(F.lit(business_day), F.col("history_offset_days"))
    start = F.to_timestamp(F.date_sub(end_date, F.col("history_days")))
    end_excl = F.to_timestamp(F.date_add(end_date, 1))
    return frame_points.filter((F.col("metric_timestamp") >= start) & (F.col("metric_timestamp") < end_excl))
