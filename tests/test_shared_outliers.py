"""Shared outlier days on made-up series with known spikes."""

from __future__ import annotations

import datetime as dt

from daybook.operators.shared_outliers import outlier_day_shares, outlier_series
from tests.helpers import points


def test_shares_of_planted_spikes(spark):
    start = dt.date(2024, 1, 1)
    spikes = {1: {5, 9}, 2: {5}, 3: set(), 4: {5, 20}}
    rows = [
        (1, m, start + dt.timedelta(days=d), 100.0 + d % 5 + (1000.0 if d in days else 0.0))
        for m, days in spikes.items()
        for d in range(30)
        if (m, d) != (3, 5)
    ]
    pts = points(spark, rows)
    got = {(r["date"] - start).days: (r["outlier_series"], r["observed_series"], r["share"]) for r in outlier_day_shares(pts).collect()}
    assert got == {5: (3, 3, 1.0), 9: (1, 4, 0.25), 20: (1, 4, 0.25)}
    assert {r["metric_id"]: (r["outlier_days"], r["shared_days"]) for r in outlier_series(pts, widely=0.5).collect()} == {
        1: (2, 1), 2: (1, 1), 4: (2, 1)
    }
