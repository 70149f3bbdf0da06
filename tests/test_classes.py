"""Predictability classes recomputed in Python from the separately computed features."""

from __future__ import annotations

import math

from daybook.plans import classes, profile


def _by_series(df):
    return {(r.job_idx, r.metric_id): r.asDict() for r in df.collect()}


def _num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _gt(a, b):
    return a is not None and a > b


def test_classes_follow_the_rules(spark, sf_small):
    basic = _by_series(profile.basic_stats(spark, sf_small))
    acf = _by_series(profile.autocorrelation(spark, sf_small))
    stab = _by_series(profile.stability(spark, sf_small))
    pers = _by_series(profile.persistence_lag(spark, sf_small))
    shape = _by_series(profile.shape_stats(spark, sf_small))
    osc = _by_series(profile.oscillation_counts(spark, sf_small))
    trend = _by_series(profile.linear_trend(spark, sf_small))
    outl = _by_series(profile.iqr_outliers(spark, sf_small))
    cps = _by_series(profile.changepoint_count(spark, sf_small))
    elig = {(r.job_idx, r.metric_id): r.reason is None
            for r in profile.eligible_series(spark, sf_small).filter("use = 'features'").collect()}
    got = {(r.job_idx, r.metric_id): (r.category, r.rule) for r in classes.classify_by_features(spark, sf_small).collect()}
    for key, (category, rule) in got.items():
        n = cps[key]["n"]
        full = n >= 10 and _gt(basic[key]["variance"], 0)

        def f(table, col):
            return _num(table.get(key, {}).get(col)) if full else None

        mean, dp = basic[key]["mean"], basic[key]["data_points"]
        zc, skew, kurt, iqr = f(osc, "zero_crossings"), f(shape, "skewness"), f(shape, "kurtosis"), f(shape, "iqr")
        neg = sum([
            zc is not None and dp and zc / dp > 0.3,
            skew is not None and abs(skew) > 2,
            _gt(kurt, 5),
            iqr is not None and mean not in (None, 0) and iqr / abs(mean) > 1,
        ])
        a1, st, ps = f(acf, "acf1"), f(stab, "stability"), f(pers, "persistence")
        season = full and any(acf[key][k] for k in ("weekly", "monthly", "quarterly"))
        ratio = outl[key]["outlier_ratio"] if full else 0.0
        ncp = cps[key]["changepoints"] if full else 0
        ts = f(trend, "trend_strength")
        if not elig[key] or ratio > 0.2 or ncp > 5:
            want = ("Not Suitable", 1)
        elif season and neg <= 1 and _gt(a1, 0.3):
            want = ("Predictable", 2)
        elif _gt(a1, 0.5) and _gt(st, 0.7):
            want = ("Predictable" if neg <= 1 else "Low Predictability", 3)
        elif _gt(a1, 0.2) and _gt(st, 0.5):
            want = ("Predictable" if _gt(ps, 10) and neg <= 1 else "Low Predictability", 4)
        elif (a1 is not None and a1 < 0.2) or season or a1 is not None or ts is not None:
            want = ("Low Predictability", 5)
        else:
            want = ("Not Suitable", 6)
        assert (category, rule) == want, key
