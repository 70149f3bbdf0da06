"""Per-series features over the analysis grid.

The grid (see ``daybook.operators.series.grid``) holds y_1..y_n per series.
Most features are one aggregation per series; neighbourhoods and rolling
variances come from windows partitioned by series and ordered by the row
index. Lagged correlations come from packed series, since windows for long lags
take much memory. The series' own kernels that need all lags at once
(persistence, unit-root tests) run as grouped pandas functions, one series
per group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators import packed as pk
from daybook.operators.series import SERIES, series_window

ACF_LAGS = (1, 7, 30, 90, 365)
SEASONAL_THRESHOLD = 0.3


def _nan() -> Column:
    return F.lit(float("nan"))


def _nan_if_null(c: Column) -> Column:
    return F.coalesce(c, _nan())


def basic_stats(g: DataFrame, facts: DataFrame) -> DataFrame:
    """Mean, population std and variance over the grid; extremes and count over raw finite rows."""
    gs = g.groupBy(*SERIES).agg(
        F.avg("y").alias("mean"), F.stddev_pop("y").alias("std"), F.var_pop("y").alias("variance")
    )
    out = facts.join(gs, SERIES, "left")
    return out.select(
        *SERIES,
        "mean",
        "std",
        "variance",
        "min",
        "max",
        (F.col("max") - F.col("min")).alias("range"),
        F.col("data_points").cast("long").alias("data_points"),
    )


def moments(g: DataFrame) -> DataFrame:
    """Per-series n, mean, population std, shape and quartiles of the grid."""
    return g.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("mean"),
        F.stddev_pop("y").alias("std"),
        F.var_pop("y").alias("var"),
        F.skewness("y").alias("_skew"),
        F.kurtosis("y").alias("_kurt"),
        F.percentile("y", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"),
    )


def variation(m: DataFrame) -> DataFrame:
    """Coefficient of variation, its signed form and the backtest score."""
    n, mean, sd = F.col("n"), F.col("mean"), F.col("std")
    cv = (
        F.when(n.isNull() | (n < 2), _nan())
        .when(mean == 0, F.lit(float("inf")))
        .when(sd == 0, _nan())
        .otherwise(sd / F.abs(mean))
    )
    signed = F.when(n.isNull() | (n < 2) | (mean == 0) | (sd == 0), _nan()).otherwise(sd / mean)
    score = F.when(~F.isnan(signed) & (signed > 0), 1 / (1 + signed)).otherwise(F.lit(0.0))
    return m.select(*SERIES, cv.alias("cv"), signed.alias("cv_signed"), score.alias("cv_score"))


def lag_correlation(lag: int) -> Column:
    """Pearson correlation of a packed series with itself ``lag`` steps later; 0 where it is too short or constant."""
    r = F.coalesce(pk.correlation(F.col("y"), lag), F.lit(0.0))
    return F.when(F.size("y") > lag, F.nanvl(r, F.lit(0.0))).otherwise(F.lit(0.0))


def autocorrelation(packed: DataFrame, lags=ACF_LAGS) -> DataFrame:
    """Pearson correlation of each packed series with itself shifted by each lag, and seasonal flags.

    The first is NaN for a constant series.
    """
    out = packed.select(*SERIES, "y", *[lag_correlation(k).alias(f"acf{k}") for k in lags])
    if 1 in lags:
        varies = F.array_min("y") < F.array_max("y")
        out = out.withColumn("acf1", F.when(varies, F.col("acf1")).otherwise(_nan()))
    names = {7: "weekly", 30: "monthly", 90: "quarterly", 365: "yearly"}
    return out.select(
        *SERIES,
        *[f"acf{k}" for k in lags],
        *[(F.abs(F.col(f"acf{k}")) > SEASONAL_THRESHOLD).alias(names[k]) for k in lags if k in names],
    )


def stability(g: DataFrame) -> DataFrame:
    """``1 / (1 + MAD / |mean|)``; divides by the std when the mean is 0."""
    w = Window.partitionBy(*SERIES)
    dev = g.select(*SERIES, "y", F.avg("y").over(w).alias("m"))
    agg = dev.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("m").alias("mean"),
        F.avg(F.abs(F.col("y") - F.col("m"))).alias("mad"),
        F.stddev_pop("y").alias("std"),
    )
    r = (
        F.when(F.abs("mean") > 0, F.col("mad") / F.abs("mean"))
        .when(F.col("std") > 0, F.col("mad") / F.col("std"))
    )
    s = (
        F.when(F.col("n") < 2, _nan())
        .when(r.isNull(), _nan())
        .when(r > 0, 1 / (1 + r))
        .otherwise(F.lit(1.0))
    )
    return agg.select(*SERIES, s.alias("stability"), "mad")


def shape(m: DataFrame) -> DataFrame:
    """Population skewness, excess kurtosis and interquartile range."""
    flat = (F.col("var") == 0) | F.col("var").isNull()
    return m.select(
        *SERIES,
        F.when(flat, _nan()).otherwise(_nan_if_null(F.col("_skew"))).alias("skewness"),
        F.when(flat, _nan()).otherwise(_nan_if_null(F.col("_kurt"))).alias("kurtosis"),
        (F.col("_q")[1] - F.col("_q")[0]).alias("iqr"),
    )


@F.pandas_udf(T.DoubleType())
def _t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided p-value of a t statistic (regularized incomplete beta)."""
    return pd.Series([student_t_two_sided(a, b) for a, b in zip(t, df)], dtype="float64")


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 300):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 3e-16:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(lbeta)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or (isinstance(t, float) and math.isnan(t)) or dof <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return incomplete_beta(dof / 2.0, 0.5, dof / (dof + t * t))


def linear_trend(g: DataFrame) -> DataFrame:
    """Least-squares line of y against row position, its strength, fit and p-value."""
    x = (F.col("i") - 1).cast("double")
    agg = g.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, "y").alias("sxy"),
        F.var_pop(x).alias("vx"),
        F.var_pop("y").alias("vy"),
    ).filter(F.col("n") >= 3)
    slope = F.col("sxy") / F.col("vx")
    r2 = F.coalesce(F.try_divide(F.col("sxy") * F.col("sxy"), F.col("vx") * F.col("vy")), F.lit(0.0))
    r2 = F.least(r2, F.lit(1.0))
    dof = F.col("n") - 2
    t = F.when(r2 >= 1.0, F.lit(float("inf"))).otherwise(
        F.sqrt(r2) * F.sqrt(dof / (1 - r2))
    )
    base = agg.select(*SERIES, slope.alias("slope"), r2.alias("r2"), t.alias("t"), dof.alias("dof"))
    return base.select(
        *SERIES,
        "slope",
        F.abs("slope").alias("trend_strength"),
        "r2",
        F.when(F.col("r2") == 0, F.lit(1.0))
        .otherwise(_t_two_sided_p(F.col("t"), F.col("dof").cast("double")))
        .alias("p_value"),
    )


def value_entropy(g: DataFrame) -> DataFrame:
    """Shannon entropy (bits) of each series' value distribution, raw and over log2(n)."""
    counts = g.groupBy(*SERIES, "y").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*SERIES)
    p = counts.withColumn("n", F.sum("c").over(w)).withColumn("p", F.col("c") / F.col("n"))
    agg = p.groupBy(*SERIES).agg(
        F.first("n").alias("n"), (-F.sum(F.col("p") * F.log2("p"))).alias("entropy_bits")
    )
    bits = F.col("entropy_bits") + F.lit(0.0)
    return agg.select(
        *SERIES,
        bits.alias("entropy_bits"),
        F.when(F.col("n") < 2, _nan()).otherwise(bits / F.log2(F.col("n"))).alias("entropy_norm"),
    )


def oscillation(g: DataFrame) -> DataFrame:
    """Sign changes, strict local maxima and strict local minima."""
    w = series_window("i")
    prev, nxt = F.lag("y").over(w), F.lead("y").over(w)
    marks = g.select(
        *SERIES,
        (prev.isNotNull() & (F.signum(prev) != F.signum("y"))).alias("zc"),
        (prev.isNotNull() & nxt.isNotNull() & (F.col("y") > prev) & (F.col("y") > nxt)).alias("mx"),
        (prev.isNotNull() & nxt.isNotNull() & (F.col("y") < prev) & (F.col("y") < nxt)).alias("mn"),
    )
    return marks.groupBy(*SERIES).agg(
        F.count_if("zc").cast("int").alias("zero_crossings"),
        F.count_if("mx").cast("int").alias("maxima"),
        F.count_if("mn").cast("int").alias("minima"),
    )


def neighbourhood_peaks(g: DataFrame, radius: int = 10) -> DataFrame:
    """Points strictly above all ``radius`` neighbours on each side."""
    w = series_window("i")
    before = w.rowsBetween(-radius, -1)
    after = w.rowsBetween(1, radius)
    marks = g.select(
        *SERIES,
        (
            (F.count(F.lit(1)).over(before) == radius)
            & (F.count(F.lit(1)).over(after) == radius)
            & (F.col("y") > F.max("y").over(before))
            & (F.col("y") > F.max("y").over(after))
        ).alias("pk"),
    )
    return marks.groupBy(*SERIES).agg(F.count_if("pk").cast("int").alias("peaks"))


def iqr_outliers(g: DataFrame, points: DataFrame) -> DataFrame:
    """Share of outlying grid values and the raw dates that are outliers.

    Fences are ``[Q1 - 1.5 IQR, Q3 + 1.5 IQR]`` with quartiles by linear
    interpolation; the ratio is 0 under 10 grid values and the date list is
    empty when the raw IQR is 0.
    """
    w = Window.partitionBy(*SERIES)
    q = F.percentile("y", F.array(F.lit(0.25), F.lit(0.75))).over(w)
    gq = g.select(*SERIES, "y", q.alias("q"))
    lo = F.col("q")[0] - 1.5 * (F.col("q")[1] - F.col("q")[0])
    hi = F.col("q")[1] + 1.5 * (F.col("q")[1] - F.col("q")[0])
    ratio = gq.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.avg(((F.col("y") < lo) | (F.col("y") > hi)).cast("double")).alias("r")
    ).select(*SERIES, F.when(F.col("n") < 10, F.lit(0.0)).otherwise(F.col("r")).alias("outlier_ratio"))
    dates_ = outlier_dates(points)
    return ratio.join(dates_, SERIES, "full").select(
        *SERIES,
        F.coalesce("outlier_ratio", F.lit(0.0)).alias("outlier_ratio"),
        F.coalesce("outlier_dates", F.array().cast("array<date>")).alias("outlier_dates"),
    )


def outlier_days(points: DataFrame) -> DataFrame:
    """Distinct (series, UTC date) of raw finite rows outside the IQR fences (none when IQR is 0)."""
    v = F.col("metric_value")
    finite = points.filter(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    w = Window.partitionBy(*SERIES)
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.75))).over(w)
    rq = finite.select(*SERIES, "metric_timestamp", v.alias("v"), q.alias("q"))
    iqr = F.col("q")[1] - F.col("q")[0]
    out = rq.filter(
        (iqr != 0)
        & ((F.col("v") < F.col("q")[0] - 1.5 * iqr) | (F.col("v") > F.col("q")[1] + 1.5 * iqr))
    )
    return out.select(*SERIES, F.to_date("metric_timestamp").alias("ds")).distinct()


def outlier_dates(points: DataFrame) -> DataFrame:
    """Sorted outlier dates per series (series without outliers get no row)."""
    return outlier_days(points).groupBy(*SERIES).agg(
        F.array_sort(F.collect_list("ds")).alias("outlier_dates")
    )


PERSISTENCE_SCHEMA = T.StructType(
    [
        T.StructField("job_idx", T.LongType()),
        T.StructField("metric_id", T.IntegerType()),
        T.StructField("persistence", T.IntegerType()),
    ]
)


def decorrelation_lag(y: np.ndarray) -> int | None:
    """First lag at which the autocorrelation about the global mean is below 1/e; the length if none, null if constant.

    All lags come from one Fourier transform. Those within its rounding error of the limit are worked out directly.
    """
    n = len(y)
    if n < 2 or np.all(y == y[0]):
        return None
    d = y - y.mean()
    power = float(np.dot(d, d))
    spectrum = np.fft.rfft(d, 2 * n)
    r = np.fft.irfft(spectrum * np.conj(spectrum), 2 * n)[1:n] / power
    for k in np.flatnonzero(r < 1 / math.e + 1e-9):
        if r[k] < 1 / math.e - 1e-9 or np.dot(d[k + 1 :], d[: n - k - 1]) / power < 1 / math.e:
            return int(k + 1)
    return n


def _persistence_group(pdf: pd.DataFrame) -> pd.DataFrame:
    lag = decorrelation_lag(pdf.sort_values("i")["y"].to_numpy(dtype="float64"))
    return pd.DataFrame(
        {"job_idx": [pdf["job_idx"].iloc[0]], "metric_id": [pdf["metric_id"].iloc[0]], "persistence": [lag]}
    ).astype({"persistence": "Int32"})


@F.pandas_udf(T.IntegerType())
def packed_persistence(y: pd.Series) -> pd.Series:
    """``persistence`` of series packed as arrays."""
    return pd.Series([decorrelation_lag(v) for v in y], dtype="Int32")


def persistence(g: DataFrame) -> DataFrame:
    """First lag at which the autocorrelation (global mean) falls below 1/e; n if none."""
    return g.select(*SERIES, "i", "y").groupBy(*SERIES).applyInPandas(_persistence_group, PERSISTENCE_SCHEMA)


# --- Variance changepoints -------------------------------------------------

MAX_CP_WINDOW = 20


def changepoint_rows(g: DataFrame) -> DataFrame:
    """Grid rows with the centred rolling variance and run marks.

    ``w = min(20, n // 4)``; ``v_i`` is the sample variance of rows
    ``i - w//2 .. i + ceil(w/2) - 1`` when that window lies inside 1..n.
    Window sums come from running sums of the series-centred values read at
    fixed offsets (``lag``/``lead`` for every offset up to the widest
    window), so each series is sorted once and every step stays in
    generated code. Output adds ``n, w, v, threshold, above, run_start,
    cp_ds``.
    """
    ws = series_window("i")
    whole = Window.partitionBy(*SERIES)
    half = MAX_CP_WINDOW // 2
    base = g.select(
        *SERIES,
        "ds",
        "y",
        "i",
        F.count(F.lit(1)).over(whole).alias("n"),
        (F.col("y") - F.avg("y").over(whole)).alias("_c"),
        F.abs(F.col("y") - F.lag("y").over(ws)).alias("jump"),
    ).withColumn("w", F.least(F.lit(MAX_CP_WINDOW), F.floor(F.col("n") / 4)).cast("int"))
    run = ws.rowsBetween(Window.unboundedPreceding, 0)
    base = base.withColumn("_s1", F.sum("_c").over(run)).withColumn("_s2", F.sum(F.col("_c") * F.col("_c")).over(run))
    # Running sums just before the window start (lag a + 1) and at its end (lead b).
    lag1 = [F.coalesce(F.lag("_s1", k).over(ws), F.lit(0.0)) for k in range(1, half + 2)]
    lag2 = [F.coalesce(F.lag("_s2", k).over(ws), F.lit(0.0)) for k in range(1, half + 2)]
    lead1 = [F.lead("_s1", k).over(ws) if k else F.col("_s1") for k in range(0, half)]
    lead2 = [F.lead("_s2", k).over(ws) if k else F.col("_s2") for k in range(0, half)]
    a = F.floor(F.col("w") / 2).cast("int")
    b = (F.ceil(F.col("w") / 2) - 1).cast("int")
    rows = base.select(
        "*",
        F.array(*lag1).alias("_l1"),
        F.array(*lag2).alias("_l2"),
        F.array(*lead1).alias("_r1"),
        F.array(*lead2).alias("_r2"),
        F.array(*[F.lead("jump", k).over(ws) for k in range(1, MAX_CP_WINDOW + 1)]).alias("_ahead"),
        F.array(*[F.lead("ds", k).over(ws) for k in range(1, MAX_CP_WINDOW + 1)]).alias("_ahead_ds"),
    )
    defined = (F.col("w") >= 5) & (F.col("i") - a >= 1) & (F.col("i") + b <= F.col("n"))
    s1 = F.element_at("_r1", b + 1) - F.element_at("_l1", a + 1)
    s2 = F.element_at("_r2", b + 1) - F.element_at("_l2", a + 1)
    v = F.when(defined, F.greatest((s2 - s1 * s1 / F.col("w")) / (F.col("w") - 1), F.lit(0.0)))
    rows = rows.withColumn("v", v)
    vm, vs = F.avg("v").over(whole), F.stddev_samp("v").over(whole)
    rows = rows.withColumn(
        "threshold", F.when(F.col("w") >= 5, F.when(vs == 0, 2 * vm).otherwise(vm + 2 * vs))
    )
    rows = rows.withColumn("above", F.coalesce(F.col("v") > F.col("threshold"), F.lit(False)))
    rows = rows.withColumn(
        "run_start", F.col("above") & ~F.coalesce(F.lag("above").over(ws), F.lit(False))
    )
    # Largest jump among rows i+1 .. min(i+w, n); the earliest wins a tie; row i if all are 0.
    cands = F.zip_with(
        F.slice("_ahead", 1, F.col("w")),
        F.slice("_ahead_ds", 1, F.col("w")),
        lambda j, d: F.struct(j.alias("jump"), d.alias("ds")),
    )
    best = F.aggregate(
        cands,
        F.struct(F.lit(0.0).alias("jump"), F.col("ds").alias("ds")),
        lambda acc, x: F.when(x["jump"] > acc["jump"], x).otherwise(acc),
    )
    out = rows.withColumn("cp_ds", F.when(F.col("run_start"), best["ds"]))
    return out.drop("_l1", "_l2", "_r1", "_r2", "_ahead", "_ahead_ds", "_s1", "_s2", "_c")


def changepoint_count(rows: DataFrame) -> DataFrame:
    """Per series: n, w, threshold and the number of runs above the threshold."""
    return rows.groupBy(*SERIES).agg(
        F.first("n").cast("long").alias("n"),
        F.first("w").alias("w"),
        F.first("threshold").alias("threshold"),
        F.count_if("run_start").cast("int").alias("changepoints"),
    ).select(
        *SERIES,
        "n",
        "w",
        F.when(F.col("w") >= 5, F.col("threshold")).alias("threshold"),
        F.when(F.col("w") >= 5, F.col("changepoints")).otherwise(F.lit(0)).alias("changepoints"),
    )


def changepoint_dates(rows: DataFrame) -> DataFrame:
    """One row per changepoint run: run number, run start date and changepoint date."""
    starts = rows.filter(F.col("run_start"))
    w = series_window("i")
    return starts.select(
        *SERIES,
        F.row_number().over(w).cast("int").alias("run"),
        F.col("ds").alias("run_start"),
        F.col("cp_ds").alias("changepoint"),
    )


def changepoint_anchors(cps: DataFrame, daily: DataFrame) -> DataFrame:
    """Changepoint dates plus, for observed changepoints, the previous observed date."""
    w = series_window("ds")
    prev = daily.select(*SERIES, "ds", F.lag("ds").over(w).alias("prev_obs"))
    joined = cps.join(prev, (cps["job_idx"] == prev["job_idx"]) & (cps["metric_id"] == prev["metric_id"])
                      & (cps["changepoint"] == prev["ds"]), "left")
    pairs = joined.select(
        cps["job_idx"], cps["metric_id"], F.array_compact(F.array(cps["changepoint"], prev["prev_obs"])).alias("a")
    )
    return pairs.groupBy(*SERIES).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("a")))).alias("anchors")
    )
