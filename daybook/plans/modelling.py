"""Forecasting and backtesting jobs over stored series."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators import catalog as cat
from daybook.operators import classify, forecast
from daybook.operators import features as fx
from daybook.operators import packed as pk
from daybook.operators import series as sr
from daybook.operators.classify import LOW, NOT_SUITABLE, PREDICTABLE
from daybook.operators.series import SERIES
from daybook.operators.spread import spread_join
from daybook.plans.profile import load_points, packed_values
from daybook.session import staged, use_utc
from daybook.sources.tables import read_table


def _frame(spark: SparkSession, root: str) -> DataFrame:
    return sr.training_frame(load_points(spark, root))


def forecast_trend_seasonal(spark: SparkSession, root: str, horizon: int = 20) -> DataFrame:
    """Trend plus weekly and yearly seasonality forecasts of every series, 80% interval."""
    return forecast.forecasts_only(forecast.forecast_frames(_frame(spark, root), "trend_seasonal", horizon, 30))


def forecast_arima(spark: SparkSession, root: str, horizon: int = 20) -> DataFrame:
    """ARIMA(1,1,1) forecasts of every series, 95% bounds."""
    return forecast.forecasts_only(forecast.forecast_frames(_frame(spark, root), "arima", horizon, 30))


def forecast_bounded(spark: SparkSession, root: str, horizon: int = 20) -> DataFrame:
    """Logistic-growth forecasts between 0 and 1.5 x the series maximum."""
    frame = _frame(spark, root)
    caps = frame.groupBy(*SERIES).agg(F.max("y").alias("_m")).select(
        *SERIES, F.when(F.col("_m") > 0, 1.5 * F.col("_m")).otherwise(F.lit(1.0)).alias("cap")
    )
    fc = forecast.forecasts_only(forecast.forecast_frames(frame, "bounded", horizon, 30))
    return fc.join(caps, SERIES, "inner")


def forecast_adaptive(spark: SparkSession, root: str, horizon_days: int = 90) -> DataFrame:
    """Class-adapted logistic forecasts; Not Suitable and short series are skipped."""
    points = load_points(spark, root)
    packed = staged(pk.packed_series(points), "packed-series")
    ft = classify.stored_features(points, packed)
    params = classify.with_params(classify.with_class(ft))
    usable = staged(
        params.filter((F.col("category") != NOT_SUITABLE) & (F.col("rows") >= 60)).select(
            *SERIES, "category", F.to_json("params").alias("params")
        ),
        "params",
    )
    fc = forecast.forecast_adaptive(pk.grid_rows(packed), usable, horizon_days)
    return fc.join(usable.select(*SERIES, "category"), SERIES).select(*SERIES, "ds", "yhat", "category")


SWEEP_SCHEMA = T.StructType(
    [
        T.StructField("job_idx", T.LongType()),
        T.StructField("metric_id", T.IntegerType()),
        T.StructField("config_id", T.IntegerType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_lower", T.DoubleType()),
        T.StructField("yhat_upper", T.DoubleType()),
    ]
)


def sweep(frame: DataFrame, configs: DataFrame, horizon: int = 20, min_points: int = 30) -> DataFrame:
    """Forecasts of every series of a weekday frame under every configuration (config_id, params).

    A series is packed into one row before it meets the configurations, so it is copied
    once for each. The fits are dealt to tasks by number, since small rows take long.
    """
    fit = forecast.weekday_forecaster("trend_seasonal", horizon, min_points)

    def run(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                out = fit((row.job_idx, row.metric_id), pd.DataFrame({"ds": row.ds, "y": row.y, "params": row.params}))
                yield out[out["ds"].notna()].assign(config_id=row.config_id)[SWEEP_SCHEMA.fieldNames()]

    packed = frame.groupBy(*SERIES).agg(F.sort_array(F.collect_list(F.struct("ds", "y"))).alias("p"))
    pairs = spread_join(packed.select(*SERIES, "p.ds", "p.y"), configs.select("config_id", "params"), [], SERIES)
    tasks = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(tasks, *SERIES, "config_id").mapInPandas(run, SWEEP_SCHEMA)


def parameter_sweep(spark: SparkSession, root: str, horizon: int = 20) -> DataFrame:
    """Every series forecast under each stored model configuration, compared by level and spread."""
    options = F.from_json("model_params", "map<string,string>")
    configs = read_table(spark, root, "forecast_configs").filter(F.size(options) > 0)
    rows = sweep(_frame(spark, root), configs.select("config_id", F.col("model_params").alias("params")), horizon)
    return rows.groupBy(*SERIES, "config_id").agg(
        F.avg("yhat").alias("mean_yhat"),
        F.stddev_samp("yhat").alias("std_yhat"),
        F.avg("yhat_lower").alias("mean_lower"),
        F.avg("yhat_upper").alias("mean_upper"),
        F.avg(F.col("yhat_upper") - F.col("yhat_lower")).alias("mean_width"),
    )


BUSINESS_DAY = _dt.date(2025, 6, 27)


def forecast_run_frame(spark: SparkSession, root: str, business_day: _dt.date = BUSINESS_DAY) -> DataFrame:
    """Weekday frames of every configured series, cut to its history window, with its parameters."""
    use_utc(spark)
    configs = read_table(spark, root, "forecast_configs")
    catalog_t = read_table(spark, root, "series_catalog")
    assigned = cat.assign_configs(configs, catalog_t).join(
        configs.select("config_id", F.col("model_params").alias("params")), "config_id"
    )
    pts = load_points(spark, root).join(
        assigned.select(*SERIES, "history_days", "history_offset_days"), SERIES, "inner"
    )
    frame = sr.training_frame(forecast.history_window(pts, business_day))
    return frame.join(
        assigned.select(
            *SERIES, "config_id", "params",
            F.col("forecast_horizon_days").alias("horizon"), F.col("min_history_points").alias("min_points"),
        ),
        SERIES,
    )


def forecast_run(spark: SparkSession, root: str, business_day: _dt.date = BUSINESS_DAY) -> DataFrame:
    """The scheduled forecast: configs matched to series, windows, frames and forecasts."""
    frame = forecast_run_frame(spark, root, business_day)
    fc = forecast.forecast_frames(frame, "trend_seasonal")
    ids = frame.select(*SERIES, "config_id").distinct()
    return forecast.forecasts_only(fc).join(ids, SERIES)


def forecast_audit(spark: SparkSession, root: str, business_day: _dt.date = BUSINESS_DAY) -> DataFrame:
    """Per series and run: features (non-finite numbers as null), class, and the parameters used and suggested.

    The forecast uses the parameters of the series' configuration (null: the defaults).
    """
    points = load_points(spark, root)
    ft = classify.stored_features(points)
    configs = read_table(spark, root, "forecast_configs")
    assigned = cat.assign_configs(configs, read_table(spark, root, "series_catalog")).join(
        configs.select("config_id", F.col("model_params").alias("used_params")), "config_id"
    )
    run_id = int(business_day.strftime("%Y%m%d"))
    finite = [
        F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.col(c)).alias(c) if dtype == "double" else F.col(c)
        for c, dtype in ft.dtypes if c not in SERIES
    ]
    joined = classify.with_params(classify.with_class(ft)).join(
        assigned.select(*SERIES, "config_id", "used_params"), SERIES, "left"
    )
    meta = F.to_json(
        F.struct(
            F.struct(*finite).alias("features"),
            F.col("category"),
            F.col("reason"),
            F.col("used_params").alias("params"),
            F.col("params").alias("suggested_params"),
            F.col("config_id"),
        )
    )
    return joined.select(*SERIES, F.lit(run_id).cast("long").alias("run_id"), meta.alias("metadata"))


# --- Backtest study ----------------------------------------------------------


def _grid(spark: SparkSession, root: str) -> DataFrame:
    return sr.grid(load_points(spark, root))


def walk_forward_folds(spark: SparkSession, root: str) -> DataFrame:
    """Expanding-window fold boundaries (5 folds, 14-day horizon) of every long series."""
    return forecast.walk_forward_folds(_grid(spark, root))


def backtest(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the trend-seasonal model and ARIMA(1,1,1) over expanding folds."""
    return forecast.backtest_summary(forecast.backtest_folds(packed_values(spark, root)))


def backtest_features(packed: DataFrame) -> DataFrame:
    """Mean and seasonal flags as the backtest classification reads them (minimum lengths 14, 60, 730)."""

    def seasonal(lag: int, least: int) -> Column:
        return (F.size("y") >= least) & (F.abs(fx.lag_correlation(lag)) > 0.3)

    return packed.select(
        *SERIES,
        pk.mean(F.col("y")).alias("mean"),
        seasonal(7, 14).alias("weekly"),
        seasonal(30, 60).alias("monthly"),
        seasonal(365, 730).alias("yearly"),
    )


#: Largest MAPE and RMSE (both in percent, RMSE of the mean) of a predictable series, without and with seasonality.
ERROR_LIMITS = {False: (30, 50), True: (50, 80)}


def classify_backtests(summary: DataFrame, feats: DataFrame) -> DataFrame:
    """Class of each series and model by its backtest errors; seasonal series may have larger ones.

    A series without finite errors, or whose mean is not positive, is not suitable.
    """
    t = summary.join(feats, SERIES, "left").withColumn("rmse_pct", F.when(F.col("mean") > 0, 100 * F.col("rmse_mean") / F.col("mean")))
    seasonal = F.coalesce(F.col("weekly") | F.col("monthly") | F.col("yearly"), F.lit(False))
    within = {s: (F.col("mape_mean") < m) & (F.col("rmse_pct") < r) for s, (m, r) in ERROR_LIMITS.items()}
    infinite = F.lit(float("inf"))
    scored = (F.col("successful") > 0) & (F.col("mape_mean") < infinite) & (F.col("rmse_pct") < infinite)
    category = (
        F.when(~F.coalesce(scored, F.lit(False)), NOT_SUITABLE)
        .when(F.when(seasonal, within[True]).otherwise(within[False]), PREDICTABLE)
        .otherwise(LOW)
    )
    rule = F.concat(F.when(~F.coalesce(scored, F.lit(False)), "no errors").when(seasonal, "seasonal limits").otherwise("plain limits"))
    return t.select(*SERIES, "model", category.alias("category"), rule.alias("reason"), "mape_mean", "rmse_mean", "rmse_pct", "weekly", "monthly", "yearly")


def _study(spark: SparkSession, root: str):
    """Backtest scores (written once, since the models take long), features and classes."""
    packed = packed_values(spark, root)
    summary = staged(forecast.backtest_summary(forecast.backtest_folds(packed)), "backtests")
    feats = backtest_features(packed)
    return summary, feats, classify_backtests(summary, feats)


def classify_by_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Backtest class of every backtested series and model."""
    return _study(spark, root)[2]


CATEGORY_PRIORS = {
    # category: (changepoint prior scale, seasonality prior scale, interval width)
    PREDICTABLE: (0.5, 10.0, 0.80),
    LOW: (0.05, 0.01, 0.95),
    NOT_SUITABLE: (0.1, 0.01, 0.95),
}


def category_params_from(classes: DataFrame) -> DataFrame:
    """Recommended parameters per category from how many members carry each seasonality."""
    agg = classes.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.count_if(F.col("weekly")).alias("n_weekly"),
        F.count_if(F.col("monthly")).alias("n_monthly"),
        F.count_if(F.col("yearly")).alias("n_yearly"),
    )
    need = F.greatest(F.lit(1), F.floor(F.col("n_series") * 0.2))
    prior = {k: F.create_map(*[x for c, v in CATEGORY_PRIORS.items() for x in (F.lit(c), F.lit(v[i]))])
             for i, k in enumerate(("changepoint_prior_scale", "seasonality_prior_scale", "interval_width"))}
    return agg.select(
        "category",
        "n_series",
        (F.col("n_weekly") >= need).alias("weekly_seasonality"),
        (F.col("n_yearly") >= need).alias("yearly_seasonality"),
        (F.col("n_monthly") > 0).alias("monthly_seasonality"),
        *[prior[k][F.col("category")].alias(k) for k in prior],
    )


def category_params(spark: SparkSession, root: str) -> DataFrame:
    """Model parameters recommended for each backtest category (trend-seasonal model classes)."""
    classes = classify_by_backtest(spark, root).filter(F.col("model") == "trend_seasonal")
    return category_params_from(classes)


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per feature class: size, share, seasonal and changepoint shares, feature and error averages."""
    points = load_points(spark, root)
    ft = classify.stored_features(points)
    summary, _, _ = _study(spark, root)
    errs = summary.filter(F.col("model") == "trend_seasonal").select(*SERIES, "mape_mean", "rmse_mean")
    t = classify.with_class(ft).join(errs, SERIES, "left")
    total = F.sum("n_series").over(Window.partitionBy())
    seasonal = F.col("weekly") | F.col("monthly") | F.col("quarterly") | F.col("yearly")
    agg = t.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.avg(seasonal.cast("double")).alias("seasonal_share"),
        F.avg((F.col("changepoints") > 0).cast("double")).alias("changepoint_share"),
        *[F.avg(c).alias(f"mean_{c}") for c in ("cv", "acf1", "stability", "mape_mean", "rmse_mean")],
        *[F.median(c).alias(f"median_{c}") for c in ("cv", "acf1", "stability", "mape_mean", "rmse_mean")],
    )
    return agg.withColumn("share", F.col("n_series") / total)


def compare_per_series(summary: DataFrame, tie_margin: float = 1.0) -> DataFrame:
    """Per series where both models succeeded: the winner by MAPE, a tie within the margin."""
    wide = summary.filter(F.col("successful") > 0).groupBy(*SERIES).pivot("model", list(forecast.MODELS)).agg(
        F.first("mape_mean")
    )
    both = wide.filter(F.col("trend_seasonal").isNotNull() & F.col("arima").isNotNull())
    diff = F.col("trend_seasonal") - F.col("arima")
    winner = F.when(F.abs(diff) < tie_margin, F.lit("tie")).when(diff < 0, F.lit("trend_seasonal")).otherwise(
        F.lit("arima")
    )
    return both.select(
        *SERIES, F.col("trend_seasonal").alias("trend_seasonal_mape"), F.col("arima").alias("arima_mape"),
        winner.alias("winner"),
    )


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Wins of each model and ties over all series where both succeeded."""
    per = compare_per_series(_study(spark, root)[0])
    return per.groupBy("winner").agg(F.count(F.lit(1)).alias("series"))


def predictability_report(spark: SparkSession, root: str) -> DataFrame:
    """The backtest study end to end: scores of both models, classes, comparison and parameters."""
    summary, _, classes = _study(spark, root)
    classes = staged(classes, "backtest-classes")
    ts = classes.filter(F.col("model") == "trend_seasonal").select(
        *SERIES, F.col("category").alias("ts_category"), F.col("mape_mean").alias("ts_mape"),
        F.col("rmse_pct").alias("ts_rmse_pct"), "weekly", "monthly", "yearly",
    )
    ar = classes.filter(F.col("model") == "arima").select(
        *SERIES, F.col("category").alias("arima_category"), F.col("mape_mean").alias("arima_mape"),
        F.col("rmse_pct").alias("arima_rmse_pct"),
    )
    per = compare_per_series(summary).select(*SERIES, "winner")
    params = category_params_from(classes.filter(F.col("model") == "trend_seasonal")).select(
        F.col("category").alias("ts_category"), "changepoint_prior_scale", "seasonality_prior_scale",
        "interval_width",
    )
    return ts.join(ar, SERIES, "full").join(per, SERIES, "left").join(params, "ts_category", "left")


# --- Stationarity -------------------------------------------------------------


def adf_test(spark: SparkSession, root: str) -> DataFrame:
    """Augmented Dickey-Fuller test of every series; stationary when p < 0.05."""
    return forecast.stationarity(packed_values(spark, root), "adf")


def kpss_test(spark: SparkSession, root: str) -> DataFrame:
    """KPSS trend-stationarity test of every series; stationary when p > 0.05."""
    return forecast.stationarity(packed_values(spark, root), "kpss")


# --- User-supplied models -----------------------------------------------------

UserModel = Callable[[pd.DataFrame, dict], pd.DataFrame]


def naive_last(history: pd.DataFrame, params: dict) -> pd.DataFrame:
    """Repeat the last value over the horizon."""
    h = int(params.get("horizon", 20))
    pos = forecast.weekday_position(history["ds"])
    ds = forecast.position_to_date(np.arange(pos[-1] + 1, pos[-1] + 1 + h))
    return pd.DataFrame({"ds": pd.Series(ds).dt.date, "yhat": float(history["y"].iloc[-1])})


def drift(history: pd.DataFrame, params: dict) -> pd.DataFrame:
    """Continue the line from the first to the last value."""
    h = int(params.get("horizon", 20))
    y = history["y"].to_numpy(dtype=float)
    if len(y) < 2:
        raise ValueError("drift needs two points")
    slope = (y[-1] - y[0]) / (len(y) - 1)
    pos = forecast.weekday_position(history["ds"])
    ds = forecast.position_to_date(np.arange(pos[-1] + 1, pos[-1] + 1 + h))
    return pd.DataFrame({"ds": pd.Series(ds).dt.date, "yhat": y[-1] + slope * np.arange(1, h + 1)})


MODEL_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("job_idx", T.LongType()),
        T.StructField("metric_id", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("rows", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)


def run_user_models(frame: DataFrame, models: dict[str, UserModel], params: dict | None = None) -> DataFrame:
    """Run each user function on every series; one status row per (series, model)."""
    params = dict(params or {})

    def run(key, pdf):
        hist = pdf.sort_values("ds")[["ds", "y"]].reset_index(drop=True)
        out = []
        for name, fn in models.items():
            try:
                res = fn(hist, params)
                finite = bool(np.all(np.isfinite(res["yhat"].to_numpy(dtype=float))))
                out.append((key[0], key[1], name, finite, len(res), None if finite else "non-finite forecast"))
            except Exception as e:  # a user function may fail in any way; the series is counted as failed
                out.append((key[0], key[1], name, False, 0, f"{type(e).__name__}: {e}"))
        return pd.DataFrame(out, columns=[f.name for f in MODEL_STATUS_SCHEMA.fields])

    return frame.select(*SERIES, "ds", "y").groupBy(*SERIES).applyInPandas(run, MODEL_STATUS_SCHEMA)


def custom_model(spark: SparkSession, root: str, models: dict[str, UserModel] | None = None) -> DataFrame:
    """Processed and failed series counts per user-supplied forecasting function."""
    models = models or {"naive_last": naive_last, "drift": drift}
    status = run_user_models(_frame(spark, root), models, {"horizon": 20})
    return status.groupBy("model").agg(
        F.count(F.lit(1)).alias("processed"), F.count_if(~F.col("ok")).alias("failed")
    )
