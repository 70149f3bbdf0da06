"""Features of packed series against numpy and against the row-wise operators."""

from __future__ import annotations

import datetime as dt
import math
import time

import numpy as np
from daybook.operators import features as fx
from daybook.operators import packed as pk
from daybook.operators import series as sr
from daybook.plans import classes
from tests.helpers import points

START = dt.date(2024, 1, 1)


def test_grid_equals_the_row_wise_one(spark):
    inf, nan = math.inf, math.nan
    days = {1: {0: 1, 3: nan, 4: 2, 9: -1}, 2: {0: 5, 2: inf, 5: 6}, 3: {0: nan}, 4: {1: inf}, 5: {7: 0}}
    rows = [(1, m, START + dt.timedelta(days=d), v) for m, values in days.items() for d, v in values.items()]
    rows += [(1, 1, dt.datetime(2024, 1, 1, 18, 30, tzinfo=dt.timezone.utc), 1.5)]
    pts = points(spark, rows)
    wanted = sr.grid(pts).select("job_idx", "metric_id", "ds", "y")
    assert sorted(pk.grid_rows(pk.packed_series(pts)).collect()) == sorted(wanted.collect())
    assert pk.packed_series(pts).count() == 5


def test_table_reads_and_groups_the_points_once(spark, sf_small):
    plan = classes.feature_table(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == plan.count("Exchange ") == 1
    assert "Join" not in plan and "Window" not in plan


def test_decorrelation_lag(spark):
    rng = np.random.default_rng(4)
    for n in (2, 3, 50, 700):
        y = rng.normal(0, 1, n).cumsum()
        d = y - y.mean()
        lags = [k for k in range(1, n) if np.dot(d[k:], d[: n - k]) / np.dot(d, d) < 1 / math.e]
        assert fx.decorrelation_lag(y) == (lags[0] if lags else n)
    assert fx.decorrelation_lag(np.ones(9)) is None
    start = time.perf_counter()
    fx.decorrelation_lag(rng.normal(0, 1, 100_000).cumsum())
    assert time.perf_counter() - start < 1
