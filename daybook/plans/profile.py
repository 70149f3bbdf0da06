"""Jobs over stored series (``series_points``): preparation and features.

Every feature is computed for all series at once. Series whose grid is
empty (all values NaN or infinite) still get a row with the feature's
undefined value, so the result always covers every stored series.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import features as fx
from daybook.operators import packed as pk
from daybook.operators import series as sr
from daybook.operators.series import SERIES
from daybook.session import staged, use_utc
from daybook.sources.tables import read_table

UTC = _dt.timezone.utc


def _nan():
    return F.lit(float("nan"))


def load_points(spark: SparkSession, root: str) -> DataFrame:
    """Stored points with the columns analyses use."""
    use_utc(spark)
    return read_table(spark, root, "series_points").select(
        "job_idx", "metric_id", "metric_timestamp", "metric_value", "run_id"
    )


def packed_values(spark: SparkSession, root: str) -> DataFrame:
    """The grid's values as one row for each series, written once.

    Filters and functions over the arrays would otherwise work them out again for every value.
    """
    return staged(pk.packed_series(load_points(spark, root)).select(*SERIES, "y"), "packed-series")


def _series_ids(points: DataFrame) -> DataFrame:
    return points.select(*SERIES).distinct()


def _for_all_series(points: DataFrame, feat: DataFrame, defaults: dict) -> DataFrame:
    out = _series_ids(points).join(feat, SERIES, "left")
    cols = [F.coalesce(F.col(c), v).alias(c) if c in defaults else F.col(c) for c, v in
            ((c, defaults.get(c)) for c in out.columns)]
    return out.select(*cols)


def daily_last(spark: SparkSession, root: str) -> DataFrame:
    """Last non-NaN value per series and UTC day."""
    return sr.daily_last(load_points(spark, root))


def last_over_time(
    spark: SparkSession,
    root: str,
    as_of: _dt.datetime = _dt.datetime(2025, 6, 28, tzinfo=UTC),
    lookback_days: int = 30,
) -> DataFrame:
    """Latest point per series within the lookback before ``as_of``."""
    return sr.last_over_time(load_points(spark, root), as_of, _dt.timedelta(days=lookback_days))


def eligible_series(spark: SparkSession, root: str) -> DataFrame:
    """Forecast, feature and backtest eligibility of every series."""
    return sr.eligible_series(load_points(spark, root))


def future_business_days(spark: SparkSession, root: str, horizon: int = 20) -> DataFrame:
    """Forecast dates: the next weekdays after each series' last date."""
    return sr.future_business_days(load_points(spark, root), horizon)


def resample_asof(
    spark: SparkSession,
    root: str,
    start: _dt.datetime = _dt.datetime(2025, 1, 1, tzinfo=UTC),
    end: _dt.datetime = _dt.datetime(2025, 6, 28, tzinfo=UTC),
    step_hours: int = 24,
    lookback_hours: int = 24,
) -> DataFrame:
    """Each series sampled on a regular grid, last value at or before each step."""
    return sr.resample_asof(
        load_points(spark, root), start, end, _dt.timedelta(hours=step_hours), _dt.timedelta(hours=lookback_hours)
    )


def regularize(spark: SparkSession, root: str, method: str = "ffill") -> DataFrame:
    """Each series on a regular daily grid between its first and last day."""
    return sr.regularize(load_points(spark, root), method)


def training_frame(spark: SparkSession, root: str) -> DataFrame:
    """Weekday training frame of every series."""
    return sr.training_frame(load_points(spark, root))


def zscore(spark: SparkSession, root: str) -> DataFrame:
    """Standardised grid values of every series."""
    return sr.zscore(sr.grid(load_points(spark, root)))


def basic_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, spread, extremes and point count of every series."""
    p = load_points(spark, root)
    return fx.basic_stats(sr.grid(p), sr.all_series(p))


def variation(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient of variation of every series."""
    p = load_points(spark, root)
    return _for_all_series(p, fx.variation(fx.moments(sr.grid(p))),
                           {"cv": _nan(), "cv_signed": _nan(), "cv_score": F.lit(0.0)})


def autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    """Lagged autocorrelations and seasonality flags of every series."""
    p = load_points(spark, root)
    d = {"acf1": _nan(), **{f"acf{k}": F.lit(0.0) for k in (7, 30, 90, 365)},
         **{k: F.lit(False) for k in ("weekly", "monthly", "quarterly", "yearly")}}
    return _for_all_series(p, fx.autocorrelation(packed_values(spark, root)), d)


def stability(spark: SparkSession, root: str) -> DataFrame:
    """Stability score of every series."""
    p = load_points(spark, root)
    return _for_all_series(p, fx.stability(sr.grid(p)).drop("mad"), {"stability": _nan()})


def shape_stats(spark: SparkSession, root: str) -> DataFrame:
    """Skewness, excess kurtosis and interquartile range of every series."""
    p = load_points(spark, root)
    return _for_all_series(p, fx.shape(fx.moments(sr.grid(p))),
                           {"skewness": _nan(), "kurtosis": _nan(), "iqr": _nan()})


def linear_trend(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line fit of every series with at least three grid values."""
    return fx.linear_trend(sr.grid(load_points(spark, root)))


def value_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Entropy of the values of every series."""
    p = load_points(spark, root)
    return _for_all_series(p, fx.value_entropy(sr.grid(p)),
                           {"entropy_bits": F.lit(0.0), "entropy_norm": _nan()})


def persistence_lag(spark: SparkSession, root: str) -> DataFrame:
    """First lag where each series' autocorrelation falls below 1/e."""
    p = load_points(spark, root)
    return _for_all_series(p, fx.persistence(sr.grid(p)), {})


def oscillation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sign changes and strict local extrema of every series."""
    p = load_points(spark, root)
    zero = F.lit(0)
    return _for_all_series(p, fx.oscillation(sr.grid(p)),
                           {"zero_crossings": zero, "maxima": zero, "minima": zero})


def neighbourhood_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Points above their ten neighbours on each side, per series."""
    p = load_points(spark, root)
    return _for_all_series(p, fx.neighbourhood_peaks(sr.grid(p)), {"peaks": F.lit(0)})


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Outlier share of the grid and raw outlier dates of every series."""
    p = load_points(spark, root)
    return _for_all_series(p, fx.iqr_outliers(sr.grid(p), p),
                           {"outlier_ratio": F.lit(0.0),
                            "outlier_dates": F.array().cast("array<date>")})


def changepoint_count(spark: SparkSession, root: str) -> DataFrame:
    """Variance changepoint count of every series."""
    p = load_points(spark, root)
    out = fx.changepoint_count(fx.changepoint_rows(sr.grid(p)))
    return _for_all_series(p, out, {"n": F.lit(0).cast("long"), "w": F.lit(0), "changepoints": F.lit(0)})


def changepoint_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each variance changepoint run of every series with its date."""
    p = load_points(spark, root)
    return fx.changepoint_dates(fx.changepoint_rows(sr.grid(p)))


def changepoint_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Forecast changepoint anchors per series."""
    p = load_points(spark, root)
    cps = fx.changepoint_dates(fx.changepoint_rows(sr.grid(p)))
    return fx.changepoint_anchors(cps, sr.daily_last(p))
