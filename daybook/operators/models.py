"""Per-series model kernels (NumPy), run by Spark one series per group.

These are the numeric cores the forecasting and backtesting jobs call
inside ``applyInPandas``: each takes one series' values and returns its
fit, forecast or test statistic. They hold no Spark logic; partitioning,
grouping, fold generation and scoring are Spark's.

* ``fit_trend_seasonal``: piecewise-linear trend with changepoints and
  Fourier seasonal terms, solved as penalised least squares (ridge priors
  on changepoint deltas and seasonal coefficients), additive or
  multiplicative (after Taylor and Letham, 2018).
* ``fit_logistic``: logistic growth between a floor and a cap, fitted on the
  logit scale with the same seasonal terms.
* ``fit_arima111``: ARIMA(1,1,1) with drift by the Hannan-Rissanen two-step
  regression; analytic forecast variance from the psi weights.
* ``adf_test`` and ``kpss_test``: unit-root and trend-stationarity tests
  (Dickey and Fuller 1979 with MacKinnon 1994 p-values; Kwiatkowski et al.
  1992 with their critical-value table).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np


@dataclass
class TrendSeasonalParams:
    """Model options; names follow the usual trend-seasonal forecasting parameters."""

    changepoint_prior_scale: float = 0.05
    seasonality_prior_scale: float = 10.0
    seasonality_mode: str = "additive"
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoints: list[float] | None = None  # positions on the time axis
    weekly_period: float | None = 7.0
    weekly_order: int = 3
    yearly_period: float | None = 365.25
    yearly_order: int = 10
    extra: list[tuple[float, int]] = field(default_factory=list)  # (period, order)
    interval_width: float = 0.8


def fourier(t: np.ndarray, period: float, order: int) -> np.ndarray:
    k = np.arange(1, order + 1)
    ang = 2.0 * np.pi * np.outer(t, k) / period
    return np.hstack([np.sin(ang), np.cos(ang)])


def _seasonal_design(t: np.ndarray, p: TrendSeasonalParams, span: float) -> np.ndarray:
    cols = []
    if p.weekly_period and span >= 2 * p.weekly_period:
        cols.append(fourier(t, p.weekly_period, p.weekly_order))
    if p.yearly_period and span >= 2 * p.yearly_period:
        cols.append(fourier(t, p.yearly_period, p.yearly_order))
    for period, order in p.extra:
        if span >= period:
            cols.append(fourier(t, period, order))
    return np.hstack(cols) if cols else np.zeros((len(t), 0))


@dataclass
class LinearFit:
    beta: np.ndarray
    sigma: float
    scale: float
    t0: float
    t_span: float
    cps: np.ndarray
    params: TrendSeasonalParams
    span: float
    n: int
    seasonal_cols: int
    multiplicative: bool

    def design(self, t: np.ndarray) -> np.ndarray:
        ts = (t - self.t0) / self.t_span
        trend = [np.ones_like(ts), ts]
        cs = (self.cps - self.t0) / self.t_span
        hinge = np.maximum(ts[:, None] - cs[None, :], 0.0) if len(cs) else np.zeros((len(ts), 0))
        return np.hstack([np.column_stack(trend), hinge, _seasonal_design(t, self.params, self.span)])

    def predict(self, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = self.design(t)
        n_trend = 2 + len(self.cps)
        trend = x[:, :n_trend] @ self.beta[:n_trend]
        seas = x[:, n_trend:] @ self.beta[n_trend:] if self.seasonal_cols else np.zeros(len(t))
        if self.multiplicative:
            return trend * (1.0 + seas) * self.scale, trend * self.scale
        return (trend + seas) * self.scale, trend * self.scale


def fit_trend_seasonal(t: np.ndarray, y: np.ndarray, p: TrendSeasonalParams) -> LinearFit:
    """Penalised least-squares fit of trend, changepoints and seasonality."""
    t = np.asarray(t, dtype=float)
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 2:
        raise ValueError("need at least two points")
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    t0, span = float(t.min()), float(t.max() - t.min()) or 1.0
    if p.changepoints is not None:
        cps = np.array(sorted(c for c in p.changepoints if t0 < c < t0 + span), dtype=float)
    else:
        k = min(p.n_changepoints, max(0, int(n * p.changepoint_range) - 1))
        hist = t[: max(1, int(np.ceil(n * p.changepoint_range)))]
        cps = np.unique(np.quantile(hist, np.linspace(0, 1, k + 2)[1:-1])) if k > 0 else np.zeros(0)
    fit = LinearFit(np.zeros(0), 0.0, scale, t0, span, cps, p, span, n, 0, p.seasonality_mode == "multiplicative")
    x = fit.design(t)
    n_trend = 2 + len(cps)
    fit.seasonal_cols = x.shape[1] - n_trend
    lam = np.zeros(x.shape[1])
    lam[2:n_trend] = 1.0 / max(p.changepoint_prior_scale, 1e-6) ** 2 * 1e-3
    lam[n_trend:] = 1.0 / max(p.seasonality_prior_scale, 1e-6) ** 2 * 1e-3
    if fit.multiplicative and fit.seasonal_cols:
        # Trend first, then seasonal shape on the ratio to the trend.
        xt = x[:, :n_trend]
        bt = np.linalg.solve(xt.T @ xt + np.diag(lam[:n_trend]) + 1e-9 * np.eye(n_trend), xt.T @ ys)
        tr = xt @ bt
        safe = np.where(np.abs(tr) > 1e-9, tr, 1e-9)
        xs = x[:, n_trend:] * safe[:, None]
        bs = np.linalg.solve(xs.T @ xs + np.diag(lam[n_trend:]) + 1e-9 * np.eye(xs.shape[1]), xs.T @ (ys - tr))
        beta = np.concatenate([bt, bs])
    else:
        beta = np.linalg.solve(x.T @ x + np.diag(lam) + 1e-9 * np.eye(x.shape[1]), x.T @ ys)
    fit.beta = beta
    fitted, _ = fit.predict(t)
    resid = y - fitted
    dof = max(n - x.shape[1], 1)
    fit.sigma = float(np.sqrt(np.sum(resid**2) / dof))
    return fit


def z_value(width: float) -> float:
    return NormalDist().inv_cdf(0.5 + width / 2.0)


def forecast_trend_seasonal(t: np.ndarray, y: np.ndarray, t_future: np.ndarray, p: TrendSeasonalParams):
    """Point forecast and interval; the interval widens with the distance from the data."""
    fit = fit_trend_seasonal(t, y, p)
    yhat, _ = fit.predict(np.asarray(t_future, dtype=float))
    step = (np.asarray(t_future, dtype=float) - float(np.max(t))) / max(fit.t_span, 1.0)
    sd = fit.sigma * np.sqrt(1.0 + np.maximum(step, 0.0) * 4.0 + 1.0 / max(fit.n, 1))
    z = z_value(p.interval_width)
    return yhat, yhat - z * sd, yhat + z * sd


def logistic_cap(y: np.ndarray, floor: float = 0.0) -> float:
    """Cap of the bounded model: 1.5 x max, or floor + 1 when the maximum is at or below the floor."""
    m = float(np.max(y))
    return 1.5 * m if m > floor else floor + 1.0


def forecast_logistic(t, y, t_future, cap: float, floor: float = 0.0, weekly_period: float | None = 7.0,
                      interval_width: float = 0.95):
    """Logistic growth between floor and cap, fitted as a line (plus weekly terms) on the logit scale."""
    t = np.asarray(t, dtype=float)
    y = np.asarray(y, dtype=float)
    rng = cap - floor
    eps = 1e-3
    frac = np.clip((y - floor) / rng, eps, 1 - eps)
    z = np.log(frac / (1 - frac))
    p = TrendSeasonalParams(
        changepoint_prior_scale=0.05, n_changepoints=0, weekly_period=weekly_period, yearly_period=None,
        interval_width=interval_width,
    )
    zhat, lo, hi = forecast_trend_seasonal(t, z, np.asarray(t_future, dtype=float), p)

    def back(v):
        return floor + rng / (1.0 + np.exp(-np.clip(v, -50, 50)))

    return back(zhat), back(lo), back(hi)


@dataclass
class ArimaFit:
    phi: float
    theta: float
    c: float
    sigma2: float
    last_y: float
    last_d: float
    last_e: float
    n: int
    aic: float
    bic: float


def fit_arima111(y: np.ndarray) -> ArimaFit:
    """ARIMA(1,1,1) with drift by Hannan-Rissanen: long AR for innovations, then OLS."""
    y = np.asarray(y, dtype=float)
    d = np.diff(y)
    m = len(d)
    if m < 8:
        raise ValueError("series too short for ARIMA(1,1,1)")
    p_long = int(min(max(2, round(math.log(m) ** 2)), m // 3))
    rows = np.column_stack([np.ones(m - p_long)] + [d[p_long - j - 1: m - j - 1] for j in range(p_long)])
    coef, *_ = np.linalg.lstsq(rows, d[p_long:], rcond=None)
    e_hat = np.zeros(m)
    e_hat[p_long:] = d[p_long:] - rows @ coef
    start = p_long + 1
    x = np.column_stack([np.ones(m - start), d[start - 1: m - 1], e_hat[start - 1: m - 1]])
    b, *_ = np.linalg.lstsq(x, d[start:], rcond=None)
    c, phi, theta = float(b[0]), float(np.clip(b[1], -0.99, 0.99)), float(np.clip(b[2], -0.99, 0.99))
    e = np.zeros(m)
    for i in range(1, m):
        e[i] = d[i] - c - phi * d[i - 1] - theta * e[i - 1]
    resid = e[1:]
    sigma2 = float(np.mean(resid**2)) if len(resid) else 0.0
    nobs = len(resid)
    ll = -0.5 * nobs * (math.log(2 * math.pi * max(sigma2, 1e-300)) + 1)
    k = 4
    return ArimaFit(phi, theta, c, sigma2, float(y[-1]), float(d[-1]), float(e[-1]), nobs,
                    -2 * ll + 2 * k, -2 * ll + k * math.log(max(nobs, 1)))


def forecast_arima111(y: np.ndarray, horizon: int, interval_width: float = 0.95):
    """Point forecast and bounds; the variance accumulates the integrated psi weights."""
    f = fit_arima111(y)
    dhat = np.zeros(horizon)
    prev_d, prev_e = f.last_d, f.last_e
    for h in range(horizon):
        dhat[h] = f.c + f.phi * prev_d + f.theta * prev_e
        prev_d, prev_e = dhat[h], 0.0
    yhat = f.last_y + np.cumsum(dhat)
    psi = np.ones(horizon)
    if horizon > 1:
        psi[1] = f.phi + f.theta
        for j in range(2, horizon):
            psi[j] = f.phi * psi[j - 1]
    big_psi = np.cumsum(psi)
    var = f.sigma2 * np.cumsum(big_psi**2)
    sd = np.sqrt(var)
    z = z_value(interval_width)
    return yhat, yhat - z * sd, yhat + z * sd, f


# --- Stationarity tests -----------------------------------------------------

# MacKinnon (1994) response-surface coefficients for the constant-only ADF
# regression (one variable): small-p and large-p polynomials and the
# statistic range they cover.
_ADF_TAU_MAX = 2.74
_ADF_TAU_MIN = -18.83
_ADF_TAU_STAR = -1.61
_ADF_SMALLP = (2.1659, 1.4412, 0.038269)
_ADF_LARGEP = (1.7339, 0.93202, -0.12745, -0.010368)


def _poly(coefs, x):
    return sum(c * x**i for i, c in enumerate(coefs))


def adf_pvalue(stat: float) -> float:
    """Approximate p-value of the ADF statistic (constant, no trend)."""
    if stat > _ADF_TAU_MAX:
        return 1.0
    if stat < _ADF_TAU_MIN:
        return 0.0
    coefs = _ADF_SMALLP if stat <= _ADF_TAU_STAR else _ADF_LARGEP
    return NormalDist().cdf(_poly(coefs, stat))


def adf_test(y: np.ndarray, max_lag: int | None = None) -> tuple[float, float, int]:
    """ADF statistic, p-value and lag chosen by AIC (constant in the regression)."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if max_lag is None:
        max_lag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    max_lag = max(0, min(max_lag, n // 2 - 2))
    dy = np.diff(y)
    best = None
    nobs = len(dy) - max_lag
    if nobs < 5:
        raise ValueError("series too short for the ADF test")
    for lag in range(max_lag + 1):
        cols = [np.ones(nobs), y[max_lag: max_lag + nobs]]
        for j in range(1, lag + 1):
            cols.append(dy[max_lag - j: max_lag - j + nobs])
        x = np.column_stack(cols)
        target = dy[max_lag:]
        beta, *_ = np.linalg.lstsq(x, target, rcond=None)
        resid = target - x @ beta
        ssr = float(resid @ resid)
        aic = nobs * math.log(max(ssr / nobs, 1e-300)) + 2 * x.shape[1]
        if best is None or aic < best[0]:
            best = (aic, lag, x, beta, ssr)
    _, lag, x, beta, ssr = best
    dof = max(x.shape[0] - x.shape[1], 1)
    s2 = ssr / dof
    cov = s2 * np.linalg.pinv(x.T @ x)
    se = math.sqrt(max(cov[1, 1], 1e-300))
    stat = float(beta[1] / se)
    return stat, adf_pvalue(stat), lag


# Kwiatkowski et al. (1992), trend-stationary case: critical values at
# 10%, 5%, 2.5% and 1%.
_KPSS_CT = ((0.119, 0.10), (0.146, 0.05), (0.176, 0.025), (0.216, 0.01))


def kpss_lags(residuals: np.ndarray) -> int:
    """Lag length for the long-run variance, chosen from the data (Hobijn, Franses and Ooms, 1998)."""
    n = len(residuals)
    covariances = [float(residuals[k:] @ residuals[: n - k]) * 2 / n for k in range(1, int(n ** (2 / 9)) + 1)]
    total = float(residuals @ residuals) / n + sum(covariances)
    if total <= 0:
        return 0
    slope = sum(k * c for k, c in enumerate(covariances, 1)) / total
    return min(int(1.1447 * (slope * slope) ** (1 / 3) * n ** (1 / 3)), n - 1)


def kpss_test(y: np.ndarray) -> tuple[float, float, int]:
    """KPSS statistic around a linear trend, p-value interpolated (0.01..0.10) and lags."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 4:
        raise ValueError("series too short for the KPSS test")
    t = np.arange(n, dtype=float)
    x = np.column_stack([np.ones(n), t])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    e = y - x @ beta
    lags = kpss_lags(e)
    s = np.cumsum(e)
    gamma0 = float(e @ e) / n
    lr = gamma0
    for k in range(1, lags + 1):
        w = 1.0 - k / (lags + 1.0)
        lr += 2.0 * w * float(e[k:] @ e[:-k]) / n
    stat = float(np.sum(s**2) / (n**2 * lr)) if lr > 0 else float("inf")
    crit = [c for c, _ in _KPSS_CT]
    pv = [p for _, p in _KPSS_CT]
    p = float(np.interp(stat, crit, pv)) if stat == stat else float("nan")
    return stat, p, lags
