"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from daybook.operators import series as sr
from daybook.plans import profile, report, stored


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_grid_shuffles_points_once(spark, sf_small):
    plan = _plan(sr.grid(profile.load_points(spark, sf_small)))
    assert len(re.findall(r"Exchange hashpartitioning\(job_idx", plan)) == 1


def test_report_filters_reach_the_scan(spark, sf_small, capsys):
    report.submission_buckets(spark, sf_small).explain(mode="formatted")
    plan = capsys.readouterr().out
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "EqualTo(metric_name,cash_balance_eod)" in pushed
    assert "GreaterThanOrEqual(sample_ts_ms" in pushed and "LessThan(sample_ts_ms" in pushed
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "value" not in schema and "received_at" not in schema


def test_no_cartesian_or_nested_loop_joins(spark, sf_small):
    for df in (stored.select_series(spark, sf_small), stored.assign_forecast_configs(spark, sf_small),
               report.report_summary(spark, sf_small), stored.labels_contain(spark, sf_small)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
