"""Job runners: idempotent re-runs, ledgers as commit markers, marks and stream restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from daybook.operators import storage
from daybook.plans import jobs, push
from daybook.streaming import ingest as singest
from tests.compare import norm


def _daily(spark, store):
    return sorted(
        (norm(tuple(r)) for r in singest.daily_table(spark, store).drop("created_at", "updated_at").collect()),
        key=repr,
    )


def test_push_ingest_rerun_changes_nothing(spark, sf_small):
    root = tempfile.mkdtemp(prefix="ingest-")
    samples = push.load_samples(spark, sf_small)
    first = jobs.run_push_ingest(spark, samples, root)
    store = singest.IngestStore(root)
    before = _daily(spark, store)
    created = {tuple(r[:4]): r.created_at for r in singest.daily_table(spark, store).collect()}
    second = jobs.run_push_ingest(spark, samples, root)
    assert second["batch_id"] == first["batch_id"] + 1
    assert _daily(spark, store) == before
    again = {tuple(r[:4]): (r.created_at, r.updated_at) for r in singest.daily_table(spark, store).collect()}
    assert all(again[k][0] == created[k] for k in created)
    assert first["daily_rows"] == second["daily_rows"] == len(before)
    assert os.path.isdir(os.path.join(root, "forward_log", "batch_id=0"))


def test_incremental_extract_second_run_adds_nothing(spark, sf_small):
    root = tempfile.mkdtemp(prefix="extract-")
    store = jobs.ExtractStore(root)
    base_points = spark.read.parquet(os.path.join(sf_small, "series_points.parquet"))
    jobs.run_incremental_extract(spark, sf_small, root)
    after_first = jobs.stored_points(spark, base_points, store).count()
    ledger = jobs.run_incremental_extract(spark, sf_small, root)
    after_second = jobs.stored_points(spark, base_points, store).count()
    assert after_first == after_second
    assert set(r.status for r in ledger.collect()) <= {"success", "partial_success", "error"}


def test_merged_extract_equals_the_stored_points(spark, sf_small):
    root = tempfile.mkdtemp(prefix="merge-")
    table = os.path.join(root, "points")
    base = spark.read.parquet(os.path.join(sf_small, "series_points.parquet")).dropDuplicates(storage.ORDER)
    storage.write_points(base, table)
    jobs.run_incremental_extract(spark, sf_small, root)

    def rows(df):
        return sorted(norm(tuple(r)) for r in df.select(*storage.ORDER, "metric_value").collect())

    want = rows(jobs.stored_points(spark, base, jobs.ExtractStore(root)))
    for _ in range(2):  # the second merge changes nothing
        assert jobs.merge_extract(spark, root, 0, table) > 0
        assert rows(storage.read_points(spark, table)) == want
    assert jobs.compact_points(spark, table, dt.date(2025, 7, 1)) > 0
    assert rows(storage.read_points(spark, table)) == want


def test_snapshot_rerun_loads_nothing(spark, sf_small):
    root = tempfile.mkdtemp(prefix="snap-")
    first = jobs.run_snapshot_extract(spark, sf_small, root)
    second = jobs.run_snapshot_extract(spark, sf_small, root)
    assert first["rows"] > 0 and first["dates_loaded"] > 0
    assert second["rows"] == 0 and second["dates_loaded"] == 0


def test_forecast_run_stores_series_audit_and_ledger(spark, sf_small):
    root = tempfile.mkdtemp(prefix="fc-")
    ledger = jobs.run_forecast(spark, sf_small, root).first()
    assert ledger.success_count > 0
    pts = spark.read.parquet(os.path.join(root, "points_log"))
    cat = spark.read.parquet(os.path.join(root, "catalog_log"))
    assert pts.count() > 0
    assert cat.filter(F.col("job_id").endswith("_forecast")).count() > 0
    assert cat.filter(F.col("series_key").contains('"forecast_type":"trend"')).count() > 0
    # No two forecasts share a series: each has one value a day.
    assert pts.groupBy("job_idx", "metric_id", "metric_timestamp").count().where("count > 1").isEmpty()
    assert cat.select("job_id", "metric_name", "series_key").distinct().count() == cat.count() == 3 * ledger.success_count
    audit = spark.read.parquet(os.path.join(root, "forecast_audit_log")).select(
        F.get_json_object("metadata", "$.config_id").cast("int").alias("config_id"), F.get_json_object("metadata", "$.params").alias("used"))
    configs = spark.read.parquet(os.path.join(sf_small, "forecast_configs.parquet"))
    forecast = audit.join(configs, "config_id")
    assert forecast.count() > 0
    assert forecast.where(~F.col("used").eqNullSafe(F.col("model_params"))).isEmpty()


def test_collector_advances_watermarks(spark, sf_small):
    root = tempfile.mkdtemp(prefix="coll-")
    marks = {r.collector: r.watermark for r in jobs.run_collector(spark, sf_small, root).collect()}
    assert all(v is not None for v in marks.values())
    lines = spark.read.text(os.path.join(root, "published", "batch_id=0"))
    assert lines.filter(F.col("value").rlike(r'^[a-z_]+\{biz_date="\d\d/\d\d/\d{4}",job="[a-z_]+"\} \S+ \d+$')).count() \
        == lines.count() > 0


def test_conversion_writes_lines_and_goes_on_behind_its_marks(spark):
    # Made-up exports of one business day; the second run finds one series with a newer sample.
    base = tempfile.mkdtemp(prefix="conversion-")

    def export(series, job, ts):
        labels = {"__name__": "cash", "biz_date": "03/03/2025", "desk": series} | ({"job": job} if job else {})
        return json.dumps({"metric": labels, "values": [1.5], "timestamps": [ts]})

    first = [export("a", "eod", 1_000), export("b", "eod", 2_000), export("c", None, 3_000)]
    counts = []
    for k, lines in enumerate([first, first, [*first, export("a", "eod", 9_000)]]):
        root = os.path.join(base, str(k))
        spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").write.parquet(os.path.join(root, "export_lines.parquet"))
        row = jobs.run_conversion(spark, root, os.path.join(base, "store")).first()
        counts.append((row["converted"], row["without_job"]))
    assert counts == [(2, 1), (0, 1), (1, 1)]
    midnight = 1_740_960_000_000
    found = sorted(r[0] for r in spark.read.text(os.path.join(base, "store", "converted")).select("value").collect())
    head = 'cash{__name__="cash",desk="%s",job="eod_converted"} 1.5 %d'
    assert found == sorted([head % ("a", midnight), head % ("b", midnight + 1000), head % ("a", midnight + 2000)])


def test_collector_fetches_every_date_in_turn(spark):
    # Made-up records: one for each weekday of March, of which the first run knows the start only.
    base = tempfile.mkdtemp(prefix="collector-")
    days = [d for d in (dt.date(2025, 3, k) for k in range(3, 32)) if d.weekday() < 5]
    sent = [dt.datetime(2025, 3, 3, 12) if d.day == 3 else dt.datetime(2025, 5, 1) for d in days]
    rows = [(i, "fx", d, t, '{"rate": 1}') for i, (d, t) in enumerate(zip(days, sent, strict=True))]
    schema = "record_id long, collector string, requested_date date, fetched_at timestamp, body string"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(base, "dated_records.parquet"))
    marks = []
    for _ in range(4):
        found = jobs.run_collector(spark, base, os.path.join(base, "store"), dt.datetime(2025, 4, 1, 12, tzinfo=dt.timezone.utc)).collect()
        marks += [r.watermark for r in found]
    assert marks == [days[5], days[10], days[15], days[20]]
    lines = spark.read.text(os.path.join(base, "store", "published")).distinct().count()
    assert lines == len(days) - 1


def test_collector_plans_from_stored_watermarks(spark):
    import datetime as dt

    from daybook.operators import collect

    # Made-up records: both collectors fetched Thursday, but one run's mark stayed on Tuesday.
    day = dt.date(2025, 3, 27)
    records = spark.createDataFrame([("a", day, dt.datetime(2025, 3, 28)), ("b", day, dt.datetime(2025, 3, 28))],
                                    "collector string, requested_date date, fetched_at timestamp")
    stored = spark.createDataFrame([("a", dt.date(2025, 3, 25))], "collector string, stored date")
    plan = collect.plan_collection(records, dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc), stored=stored).collect()
    days = {c: sorted(r.planned_date.day for r in plan if r.collector == c) for c in "ab"}
    assert days == {"a": [26, 27, 28], "b": [28]}


def test_pushed_bodies_are_stored_rejected_and_forwarded(spark, sf_small):
    from daybook.plans import landing

    root = tempfile.mkdtemp(prefix="bodies-")
    requests = spark.read.parquet(os.path.join(sf_small, "write_requests.parquet"))
    report = landing.remote_write_ingest(spark, sf_small).agg(F.sum("accepted"), F.sum("rejected")).first()
    first = jobs.run_remote_write_ingest(spark, requests, root)
    assert first["rejected"] == report[1]
    assert spark.read.text(os.path.join(root, "forward_log", "batch_id=0")).count() == report[0] >= first["daily_rows"] > 0
    second = jobs.run_remote_write_ingest(spark, requests, root)
    assert second == first | {"batch_id": 1}


def _stage_in_parts(spark, sf_small, parts: int) -> str:
    """Split the samples table into several files by seq, in arrival order, to drive a stream."""
    folder = tempfile.mkdtemp(prefix="landing-")
    table = pq.read_table(os.path.join(sf_small, "metric_samples.parquet")).sort_by("seq")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_ingest_keeps_no_copy_of_a_batch_in_memory(spark, sf_small, monkeypatch):
    plans = []

    def write(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(singest, "write_batch", write)
    samples = spark.read.parquet(os.path.join(sf_small, "metric_samples.parquet"))
    singest.ingest_batch(samples, 0, singest.IngestStore(tempfile.mkdtemp(prefix="store-")))
    assert len(plans) == 3 and not any("InMemoryTableScan" in p for p in plans)


def test_stream_ingest_is_independent_of_batches_and_restarts(spark, sf_small):
    folder = _stage_in_parts(spark, sf_small, 4)
    schema = spark.read.parquet(os.path.join(sf_small, "metric_samples.parquet")).schema
    root = tempfile.mkdtemp(prefix="stream-")
    store = singest.IngestStore(root)
    q = singest.start_ingest_stream(singest.sample_stream(spark, folder, schema, max_files=1), store)
    q.awaitTermination()
    batches = spark.read.parquet(store.daily).select("batch_id").distinct().count()
    assert batches == 4
    # A restart on the same checkpoint finds nothing new and changes nothing.
    before = _daily(spark, store)
    q = singest.start_ingest_stream(singest.sample_stream(spark, folder, schema, max_files=1), store)
    q.awaitTermination()
    assert _daily(spark, store) == before
    batch = sorted((norm(tuple(r)) for r in push.push_ingest_daily(spark, sf_small).collect()), key=repr)
    assert before == batch


def test_convert_stream_single_batch_equals_batch_conversion(spark, sf_small):
    from daybook.plans import stored, streams

    got = sorted(norm(tuple(r)) for r in streams.stream_convert(spark, sf_small, tempfile.mkdtemp()).collect())
    want = sorted(norm(tuple(r)) for r in stored.business_date_conversion(spark, sf_small).collect())
    assert got == want


def test_convert_stream_keeps_marks_and_slots_across_runs(spark):
    import datetime as dt
    import json

    import pandas as pd

    from daybook.streaming import convert as sconvert

    def line(i, name, k, ts):
        # Made-up export lines for the test.
        return json.dumps({"metric": {"__name__": name, "job": "j", "biz_date": "03/02/2025", "k": k},
                           "values": [float(i)], "timestamps": [ts]})

    t0 = 1738573200000  # 2025-02-03 09:00 UTC
    folder = tempfile.mkdtemp(prefix="exports-")
    pd.DataFrame({"line_id": [1, 2], "line": [line(1, "m", "a", t0), line(2, "m", "b", t0 + 1000)]}) \
        .to_parquet(os.path.join(folder, "part-0.parquet"))
    store = sconvert.ConvertStore(tempfile.mkdtemp(prefix="convert-"))
    schema = "line_id long, line string"
    q = sconvert.start_convert_stream(spark.readStream.schema(schema).parquet(folder), store)
    q.awaitTermination()
    # A later run: one newer series and one older than the job's mark (not converted again).
    pd.DataFrame({"line_id": [3, 4], "line": [line(3, "m", "c", t0 + 5000), line(4, "m", "d", t0 - 1000)]}) \
        .to_parquet(os.path.join(folder, "part-1.parquet"))
    q = sconvert.start_convert_stream(spark.readStream.schema(schema).parquet(folder), store)
    q.awaitTermination()
    out = sorted((r.series_key, r.ts.replace(tzinfo=None)) for r in sconvert.converted_samples(spark, store).collect())
    day = dt.datetime(2025, 2, 3)
    assert out == [('{"k":"a"}', day), ('{"k":"b"}', day + dt.timedelta(seconds=1)),
                   ('{"k":"c"}', day + dt.timedelta(seconds=2))]


def test_count_stream_resumes_without_loss_or_double_counting(spark, sf_small):
    import shutil

    from daybook.streaming import reports as sreports

    parts = _stage_in_parts(spark, sf_small, 3)
    schema = spark.read.parquet(os.path.join(sf_small, "metric_samples.parquet")).schema
    landing = tempfile.mkdtemp(prefix="landing-live-")
    base = tempfile.mkdtemp(prefix="counts-resume-")
    shutil.copy(os.path.join(parts, "part-000.parquet"), landing)
    sreports.start_count_stream(singest.sample_stream(spark, landing, schema), base).awaitTermination()
    for name in ("part-001.parquet", "part-002.parquet"):
        shutil.copy(os.path.join(parts, name), landing)
    sreports.start_count_stream(singest.sample_stream(spark, landing, schema), base).awaitTermination()
    resumed = sorted(tuple(r) for r in sreports.window_counts(spark, os.path.join(base, "counts_log")).collect())
    once = tempfile.mkdtemp(prefix="counts-single-")
    sreports.start_count_stream(singest.sample_stream(spark, parts, schema), once).awaitTermination()
    single = sorted(tuple(r) for r in sreports.window_counts(spark, os.path.join(once, "counts_log")).collect())
    assert resumed == single
