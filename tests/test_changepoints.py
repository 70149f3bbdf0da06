import datetime as dt
import math

import numpy as np
import pandas as pd

from daybook.operators import features as fx
from daybook.operators import series as sr
from tests.helpers import day_series, points


def _step_series(spark):
    vals = [100.0] * 49 + [200.0] * 51
    for day in (10, 20, 30, 70, 80):
        vals[day - 1] = math.nan
    return day_series(spark, vals)


def test_step_with_gaps_has_one_run(spark):
    # Missing days are forward filled, so the grid keeps all 100 days.
    rows = fx.changepoint_rows(sr.grid(_step_series(spark)))
    c = fx.changepoint_count(rows).collect()[0]
    assert (c.n, c.w, c.changepoints) == (100, 20, 1)
    assert abs(c.threshold - 2145.93896) < 1e-4


def test_step_changepoint_lands_on_the_jump(spark):
    rows = fx.changepoint_rows(sr.grid(_step_series(spark)))
    cps = fx.changepoint_dates(rows).collect()
    assert [(r.run, r.run_start, r.changepoint) for r in cps] == [
        (1, dt.date(2024, 2, 15), dt.date(2024, 2, 19))
    ]


def test_short_series_has_no_threshold(spark):
    rows = fx.changepoint_rows(sr.grid(day_series(spark, [1.0, 5.0, 2.0] * 5)))
    c = fx.changepoint_count(rows).collect()[0]
    assert c.w == 3 and c.threshold is None and c.changepoints == 0


def _brute_force(y):
    """Direct transcription of the rule: centred sample variance, runs, largest jump."""
    n = len(y)
    w = min(20, n // 4)
    if w < 5:
        return 0, []
    a, b = w // 2, math.ceil(w / 2) - 1
    v = [np.var(y[i - a:i + b + 1], ddof=1) if i - a >= 0 and i + b < n else np.nan for i in range(n)]
    v = np.array(v)
    d = v[~np.isnan(v)]
    sd = np.std(d, ddof=1)
    thr = d.mean() + 2 * sd if sd != 0 else 2 * d.mean()
    above = np.where(np.isnan(v), False, v > thr)
    out = []
    for i in range(n):
        if above[i] and (i == 0 or not above[i - 1]):
            best, arg = 0.0, i
            for j in range(i + 1, min(i + w, n - 1) + 1):
                ch = abs(y[j] - y[j - 1])
                if ch > best:
                    best, arg = ch, j
            out.append(arg)
    return len(out), out


def test_matches_brute_force_on_random_series(spark):
    rng = np.random.default_rng(7)
    rows, expect = [], {}
    start = dt.date(2024, 1, 1)
    for m in range(1, 9):
        n = int(rng.integers(30, 200))
        y = rng.normal(0, 1, n).cumsum() + np.where(np.arange(n) > n // 2, 15.0, 0.0)
        y[rng.integers(0, n, 3)] += rng.normal(0, 30, 3)
        for k, val in enumerate(y):
            rows.append((1, m, start + dt.timedelta(days=k), float(val)))
        cnt, idx = _brute_force(y)
        expect[m] = (cnt, [start + dt.timedelta(days=int(i)) for i in idx])
    r = fx.changepoint_rows(sr.grid(points(spark, rows)))
    counts = {row.metric_id: row.changepoints for row in fx.changepoint_count(r).collect()}
    dates = pd.DataFrame([x.asDict() for x in fx.changepoint_dates(r).collect()])
    for m, (cnt, ds) in expect.items():
        assert counts[m] == cnt
        got = [] if dates.empty else list(dates[dates.metric_id == m].sort_values("run").changepoint)
        assert got == ds
