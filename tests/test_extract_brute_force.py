"""Extract-side jobs against plain-Python readings of the same tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pandas as pd

from daybook.plans import stored
from tests.compare import norm

UTC = dt.timezone.utc
DEFAULT_JOB = "metrics_extract_daily"


def _key(labels: dict) -> str:
    return json.dumps(dict(sorted(labels.items())), separators=(",", ":"), ensure_ascii=False)


def _day_first(raw):
    if not isinstance(raw, str) or not re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", raw):
        return None
    d, m, y = (int(x) for x in raw.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _range_points(sf_small):
    """Every valid point of every range answer: (response_id, selector, fetched_at, name, labels, ts, value)."""
    pdf = pd.read_parquet(os.path.join(sf_small, "range_responses.parquet"))
    out = []
    for rid, sel, fetched, body in zip(pdf.response_id, pdf.selector, pdf.fetched_at, pdf.body):
        try:
            obj = json.loads(body)
        except ValueError:
            continue
        if isinstance(obj, dict):
            if obj.get("status") != "success":
                continue
            result = (obj.get("data") or {}).get("result") or []
        else:
            result = obj
        for si, item in enumerate(result):
            m = item.get("metric") or {}
            if "__name__" not in m:
                continue
            labels = {k: v for k, v in m.items() if k != "__name__"}
            for pi, pair in enumerate(item.get("values") or []):
                if not isinstance(pair, list) or len(pair) != 2:
                    continue
                try:
                    t = float(pair[0])
                    v = float(pair[1])
                except (TypeError, ValueError):
                    continue
                ts = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(t * 1_000_000))
                out.append((int(rid), sel, fetched, m["__name__"], labels, ts, v, si, pi))
    return out


def _latest(points):
    best = {}
    for rid, sel, fetched, name, labels, ts, v, si, pi in points:
        key = (labels.get("job", DEFAULT_JOB), name, _key({k: x for k, x in labels.items() if k != "job"}), ts)
        rank = (fetched, rid, si, pi)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, v)
    return {k: v for k, (_, v) in best.items()}


def test_incremental_extract(spark, sf_small):
    runs = pd.read_parquet(os.path.join(sf_small, "extract_runs.parquet"))
    as_of = dt.datetime(2025, 7, 1)
    marks = {}
    for sel, g in runs[runs.last_timestamp.notna()].groupby("selection_value"):
        g = g.sort_values(["run_timestamp", "run_id"])
        marks[sel] = g.last_timestamp.iloc[-1].tz_convert(None).to_pydatetime()
    pts = _range_points(sf_small)
    expect = {}
    by_sel = {}
    for p in pts:
        by_sel.setdefault(p[1], []).append(p)
    for sel, ps in by_sel.items():
        start = marks.get(sel, as_of - dt.timedelta(days=30))
        kept = [p for p in ps if start <= p[5] <= as_of]
        for (job, name, key, ts), v in _latest(kept).items():
            expect[(sel, job, name, key, ts)] = norm(v)
    got = {
        (r.selector, r.job_id, r.metric_name, r.series_key, r.metric_timestamp.replace(tzinfo=None)): norm(r.metric_value)
        for r in stored.incremental_extract(spark, sf_small).collect()
    }
    assert got == expect


def test_upsert_and_register(spark, sf_small):
    cat = pd.read_parquet(os.path.join(sf_small, "series_catalog.parquet")).drop_duplicates(["job_idx", "metric_id"])
    names = {(r.job_idx, r.metric_id): (r.job_id, r.metric_name, _key(dict(r.metric_labels)))
             for r in cat.itertuples()}
    incoming = _latest(_range_points(sf_small))
    got = {(r.job_id, r.metric_name, r.series_key, r.metric_timestamp.replace(tzinfo=None)): (norm(r.metric_value), r.origin)
           for r in stored.upsert_points(spark, sf_small).collect()}
    sp = pd.read_parquet(os.path.join(sf_small, "series_points.parquet"))
    expect = {}
    for r in sp.itertuples():
        if (r.job_idx, r.metric_id) in names:
            job, name, key = names[(r.job_idx, r.metric_id)]
            expect[(job, name, key, r.metric_timestamp.tz_convert(None).to_pydatetime())] = (norm(r.metric_value), "stored")
    for k, v in incoming.items():
        expect[k] = (norm(v), "incoming")
    assert got == expect

    reg = stored.register_series(spark, sf_small).collect()
    existing = {(job, name, key): ids for ids, (job, name, key) in names.items()}
    seen = {(k[0], k[1], k[2]) for k in incoming}
    assert {(r.job_id, r.metric_name, r.series_key) for r in reg} == set(existing) | seen
    for r in reg:
        k = (r.job_id, r.metric_name, r.series_key)
        if k in existing:
            assert (r.job_idx, r.metric_id) == existing[k] and not r.is_new
    new = sorted((r for r in reg if r.is_new), key=lambda r: (r.job_id, r.metric_name, r.series_key))
    assert len({(r.job_idx, r.metric_id) for r in reg}) == len(reg)
    for job in {r.job_id for r in new}:
        ids = [r.metric_id for r in new if r.job_id == job]
        top = max((i[1] for i, (j, _, _) in names.items() if j == job), default=0)
        assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_business_date_conversion(spark, sf_small):
    pdf = pd.read_parquet(os.path.join(sf_small, "export_lines.parquet"))
    latest = {}
    for lid, line in zip(pdf.line_id, pdf.line):
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("metric"), dict):
            continue
        m, vals, tss = obj["metric"], obj.get("values") or [], obj.get("timestamps") or []
        if "__name__" not in m or not vals or not tss:
            continue
        src = _key(m)
        for i, (v, t) in enumerate(zip(vals, tss)):
            rank = (t, -lid, -i)
            if src not in latest or rank > latest[src][0]:
                latest[src] = (rank, m, float(v), t)
    groups = {}
    for src, (_, m, v, t) in latest.items():
        job = m.get("job")
        day = _day_first(m.get("biz_date"))
        if not job or day is None:
            continue
        key = _key({k: x for k, x in m.items() if k not in ("biz_date", "job", "__name__")})
        groups.setdefault((job, day), []).append((t, key, src, m["__name__"], v))
    expect = set()
    for (job, day), items in groups.items():
        for k, (t, key, src, name, v) in enumerate(sorted(items)):
            ts = dt.datetime(day.year, day.month, day.day) + dt.timedelta(seconds=min(k, 86399))
            expect.add((name, job + "_converted", key, day, ts, norm(v),
                        dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t)))
    got = {(r.metric_name, r.job, r.series_key, r.biz_date, r.ts.replace(tzinfo=None), norm(r.value),
            r.source_ts.replace(tzinfo=None)) for r in stored.business_date_conversion(spark, sf_small).collect()}
    assert got == expect
