"""Scheduled jobs with their side effects: stores, ledgers, marks and re-runs.

The query functions in the other plan modules return results. The runners
here also keep the state a scheduled job keeps between runs, under a store
folder the caller chooses:

* ``run_push_ingest``: registry, daily table, dead letters and forwarded
  text lines; re-running the same input changes nothing.
  ``run_remote_write_ingest`` does the same for push request bodies.
* ``run_incremental_extract``: series ids, upserted points and one ledger
  row per selector; a second run with the new marks adds nothing.
  ``merge_extract`` brings a run's points into a partitioned table, and
  ``compact_points`` tidies its old months.
* ``run_snapshot_extract``: snapshot rows, then one ledger row per loaded
  (job, date) written last as the commit marker; a re-run loads nothing.
* ``run_forecast``: forecasts stored as trend / lower / upper series of
  ``<job>_forecast``, the audit of features, class and parameters per
  series, and one run ledger row with success and failure counts.
* ``run_collector``: published samples as text lines and watermarks that
  advance only through unbroken successful dates.
* ``apply_deletes``: the samples table without the planned series,
  written as a new table.

Every other write goes to a new folder (a run or batch folder); stored tables
are the reductions over those folders, so nothing is overwritten while it
is being read and a failed run can simply be repeated.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions import labels as lab
from daybook.operators import catalog as cat
from daybook.operators import collect, convert, deletes, extract, forecast, ingest, storage
from daybook.operators.series import SERIES
from daybook.plans.modelling import forecast_audit, forecast_run_frame
from daybook.session import scratch_path, staged, use_utc
from daybook.sources import payloads, remote_write
from daybook.sources.tables import read_table
from daybook.streaming import ingest as singest
from daybook.streaming.log import read_log, write_batch


def _next_batch(spark: SparkSession, root: str) -> int:
    log = read_log(spark, root, T.StructType([]))
    last = log.agg(F.max("batch_id")).first()[0]
    return 0 if last is None else int(last) + 1


# --- Push ingest ----------------------------------------------------------------


def run_push_ingest(spark: SparkSession, samples: DataFrame, store_root: str, n_days: int = 365) -> dict:
    """Ingest one batch of pushed samples into the store; returns table sizes."""
    use_utc(spark)
    store = singest.IngestStore(store_root)
    batch_id = _next_batch(spark, store.daily)
    singest.ingest_batch(samples, batch_id, store, n_days)
    return {
        "batch_id": batch_id,
        "daily_rows": singest.daily_table(spark, store).count(),
        "series": singest.registry_table(spark, store).count(),
        "rejected": singest.rejected_table(spark, store).count(),
    }


def run_remote_write_ingest(spark: SparkSession, requests: DataFrame, store_root: str, n_days: int = 365) -> dict:
    """Ingest the samples in one batch of push request bodies like other pushed samples; returns table sizes."""
    use_utc(spark)
    return run_push_ingest(spark, staged(remote_write.pushed_samples(requests), "pushed-samples"), store_root, n_days)


# --- Incremental extract ------------------------------------------------------

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_timestamp", T.TimestampType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("selection_value", T.StringType()),
        T.StructField("series_count", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("last_timestamp", T.TimestampType()),
        T.StructField("metrics_saved_count", T.IntegerType()),
    ]
)

POINTS_SCHEMA = T.StructType(
    [
        T.StructField("job_idx", T.LongType()),
        T.StructField("metric_id", T.IntegerType()),
        T.StructField("metric_timestamp", T.TimestampType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("run_id", T.LongType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("job_idx", T.LongType()),
        T.StructField("metric_id", T.IntegerType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("series_key", T.StringType()),
    ]
)


class ExtractStore:
    def __init__(self, root: str):
        self.ledger = os.path.join(root, "extract_runs_log")
        self.points = os.path.join(root, "points_log")
        self.catalog = os.path.join(root, "catalog_log")


def stored_catalog(spark: SparkSession, catalog: DataFrame, store: ExtractStore) -> DataFrame:
    """The series dimension: the given catalog plus every series the store registered."""
    base = cat.keyed_catalog(catalog).select(*CATALOG_SCHEMA.fieldNames())
    added = read_log(spark, store.catalog, CATALOG_SCHEMA).drop("batch_id")
    return base.unionByName(added).dropDuplicates(SERIES)


def stored_points(spark: SparkSession, points: DataFrame, store: ExtractStore) -> DataFrame:
    """Points after every stored run: a later run's point replaces an earlier one at the same key."""
    log = read_log(spark, store.points, POINTS_SCHEMA)
    base = points.select(*POINTS_SCHEMA.fieldNames()).withColumn("batch_id", F.lit(-1).cast("long"))
    both = base.unionByName(log)
    key = [*SERIES, "metric_timestamp"]
    return both.groupBy(*key).agg(
        F.max_by(F.struct("metric_value", "run_id"), "batch_id").alias("w")
    ).select(*key, F.col("w.metric_value").alias("metric_value"), F.col("w.run_id").alias("run_id"))


def run_incremental_extract(
    spark: SparkSession, root: str, store_root: str,
    as_of: _dt.datetime = _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc), lookback_days: int = 30,
) -> DataFrame:
    """One extract run: new points per selector, ids, upserted points and ledger rows."""
    use_utc(spark)
    store = ExtractStore(store_root)
    run_id = _next_batch(spark, store.ledger)
    runs = read_table(spark, root, "extract_runs").select(*LEDGER_SCHEMA.fieldNames()).unionByName(
        read_log(spark, store.ledger, LEDGER_SCHEMA).drop("batch_id")
    )
    resp = read_table(spark, root, "range_responses").select("response_id", "selector", "fetched_at", "body")
    parsed = payloads.parse_range_bodies(resp)
    new_points = extract.incremental_points(parsed, runs, as_of, _dt.timedelta(days=lookback_days))
    catalog = stored_catalog(spark, read_table(spark, root, "series_catalog"), store)
    ids = cat.register_series(
        catalog.withColumn("metric_labels", F.from_json("series_key", "map<string,string>")),
        new_points.select("job_id", "metric_name", "series_key").distinct(),
    )
    write_batch(ids.filter("is_new").select(*CATALOG_SCHEMA.fieldNames()), store.catalog, run_id)
    keyed = new_points.join(ids.select(*SERIES, "job_id", "metric_name", "series_key"),
                            ["job_id", "metric_name", "series_key"])
    write_batch(keyed.select(*SERIES, "metric_timestamp", "metric_value", F.lit(run_id).cast("long").alias("run_id")),
                store.points, run_id)
    ok_bodies = F.startswith(F.ltrim("body"), F.lit("[")) | F.get_json_object("body", "$.status").eqNullSafe(
        F.lit("success"))
    health = resp.groupBy("selector").agg(F.count_if(ok_bodies).alias("ok"), F.count(F.lit(1)).alias("all"))
    saved = new_points.groupBy("selector").agg(
        F.count_distinct("job_id", "metric_name", "series_key").alias("series_count"),
        F.count(F.lit(1)).alias("metrics_saved_count"),
        F.max("metric_timestamp").alias("last_saved"),
    )
    ledger = health.join(saved, "selector", "left").select(
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(as_of).alias("run_timestamp"),
        F.lit(cat.DEFAULT_JOB).alias("job_id"),
        F.col("selector").alias("selection_value"),
        F.coalesce("series_count", F.lit(0)).cast("int").alias("series_count"),
        F.when(F.col("ok") == 0, F.lit("error"))
        .when(F.col("ok") < F.col("all"), F.lit("partial_success"))
        .otherwise(F.lit("success")).alias("status"),
        F.coalesce("last_saved", F.lit(as_of)).alias("last_timestamp"),
        F.coalesce("metrics_saved_count", F.lit(0)).cast("int").alias("metrics_saved_count"),
    )
    write_batch(ledger, store.ledger, run_id)
    return read_log(spark, store.ledger, LEDGER_SCHEMA).filter(F.col("batch_id") == run_id)


def merge_extract(spark: SparkSession, store_root: str, run_id: int, table: str) -> int:
    """Merge the points of one extract run into a partitioned points table; returns the partitions rewritten.

    A second merge of the same run changes nothing.
    """
    use_utc(spark)
    log = read_log(spark, ExtractStore(store_root).points, POINTS_SCHEMA).filter(F.col("batch_id") == run_id)
    # Two selectors can fetch the same point.
    points = log.groupBy(*storage.ORDER).agg(F.max(F.struct("metric_value", "run_id")).alias("p")).select(
        *storage.ORDER, "p.metric_value", "p.run_id"
    )
    return storage.upsert_partitioned(spark, table, points, scratch_path(spark, "merge"))


def compact_points(spark: SparkSession, table: str, as_of: _dt.date, days: int = 30) -> int:
    """Compact the months of a partitioned points table that ended ``days`` or more before ``as_of``."""
    return storage.compact_old_partitions(spark, table, as_of - _dt.timedelta(days=days), scratch_path(spark, "compact"))


# --- Snapshot extract ---------------------------------------------------------

SNAPSHOT_LEDGER = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("biz_date", T.DateType()),
        T.StructField("records_processed", T.IntegerType()),
        T.StructField("records_failed", T.IntegerType()),
        T.StructField("max_data_timestamp", T.TimestampType()),
        T.StructField("execution_timestamp", T.TimestampType()),
    ]
)


def run_snapshot_extract(
    spark: SparkSession, root: str, store_root: str,
    as_of: _dt.datetime = _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc),
) -> dict:
    """Load stale (job, date) snapshots; the ledger rows are written last as the commit marker."""
    use_utc(spark)
    ledger_root = os.path.join(store_root, "snapshot_runs_log")
    rows_root = os.path.join(store_root, "snapshots_log")
    run = _next_batch(spark, ledger_root)
    ledger = read_table(spark, root, "snapshot_runs").select(*SNAPSHOT_LEDGER.fieldNames()).unionByName(
        read_log(spark, ledger_root, SNAPSHOT_LEDGER).drop("batch_id")
    )
    samples = read_table(spark, root, "metric_samples")
    plan_path = os.path.join(store_root, "plans", f"run={run}")
    extract.stale_dates(samples, ledger, as_of).write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    rows = extract.snapshot_rows(samples, plan).withColumn("extracted_at", F.lit(as_of))
    write_batch(rows, rows_root, run)
    written = spark.read.parquet(os.path.join(rows_root, f"batch_id={run}"))
    marks = extract.snapshot_ledger(written, plan, as_of).select(*SNAPSHOT_LEDGER.fieldNames())
    write_batch(marks, ledger_root, run)
    return {"run": run, "rows": written.count(), "dates_loaded": marks.count()}


# --- Forecast run -------------------------------------------------------------

FORECAST_DROP = ("job", "auid", "biz_date", "forecast")


def forecast_series_rows(fc: DataFrame, catalog: DataFrame, suffix: str = "_forecast") -> DataFrame:
    """Forecast values as points of separate series: trend (yhat), lower and upper.

    Each source series maps to ``<job>_forecast`` with ``auid``, ``biz_date``
    and ``forecast`` labels dropped and ``forecast_type`` added, at UTC
    midnight of each forecast date; NaN values are dropped. ``source_series``
    keeps series apart that differ in the dropped labels only.
    """
    keyed = cat.keyed_catalog(catalog).select(*SERIES, "job_id", "metric_name", "metric_labels")
    kinds = F.array(
        F.struct(F.lit("trend").alias("t"), F.col("yhat").alias("v")),
        F.struct(F.lit("lower").alias("t"), F.col("yhat_lower").alias("v")),
        F.struct(F.lit("upper").alias("t"), F.col("yhat_upper").alias("v")),
    )
    rows = fc.join(keyed, SERIES).select("*", F.explode(kinds).alias("k")).filter(~F.isnan("k.v"))
    labels = F.map_concat(lab.drop_labels(F.col("metric_labels"), FORECAST_DROP),
                          F.create_map(F.lit("forecast_type"), F.col("k.t"),
                                       F.lit("source_series"), F.concat_ws("/", *[F.col(c).cast("string") for c in SERIES])))
    return rows.select(
        F.concat("job_id", F.lit(suffix)).alias("job_id"),
        "metric_name",
        lab.labels_json(labels).alias("series_key"),
        F.to_timestamp("ds").alias("metric_timestamp"),
        F.col("k.v").alias("metric_value"),
    )


def run_forecast(spark: SparkSession, root: str, store_root: str,
                 business_day: _dt.date = _dt.date(2025, 6, 27)) -> DataFrame:
    """The scheduled forecast with its stores; returns the run's ledger row."""
    use_utc(spark)
    store = ExtractStore(store_root)
    run_id = _next_batch(spark, os.path.join(store_root, "forecast_runs_log"))
    frame = forecast_run_frame(spark, root, business_day)
    fc_all = forecast.forecast_frames(frame, "trend_seasonal")
    fc_path = os.path.join(store_root, "forecasts", f"run={run_id}")
    fc_all.write.parquet(fc_path)
    fc_all = spark.read.parquet(fc_path)
    fc = forecast.forecasts_only(fc_all)
    catalog = stored_catalog(spark, read_table(spark, root, "series_catalog"), store)
    series_rows = forecast_series_rows(
        fc, catalog.withColumn("metric_labels", F.from_json("series_key", "map<string,string>"))
    )
    ids = cat.register_series(
        catalog.withColumn("metric_labels", F.from_json("series_key", "map<string,string>")),
        series_rows.select("job_id", "metric_name", "series_key").distinct(),
    )
    write_batch(ids.filter("is_new").select(*CATALOG_SCHEMA.fieldNames()), store.catalog, 1_000_000 + run_id)
    pts = series_rows.join(ids.select(*SERIES, "job_id", "metric_name", "series_key"),
                           ["job_id", "metric_name", "series_key"])
    write_batch(pts.select(*SERIES, "metric_timestamp", "metric_value",
                           F.lit(1_000_000 + run_id).cast("long").alias("run_id")), store.points, 1_000_000 + run_id)
    audit = forecast_audit(spark, root, business_day).withColumn("run_id", F.lit(run_id).cast("long"))
    write_batch(audit, os.path.join(store_root, "forecast_audit_log"), run_id)
    status = fc_all.groupBy(*SERIES).agg(F.min("status").alias("status"))  # series too short are skipped, not failed
    ledger = status.agg(
        F.count_if(F.col("status") == "ok").cast("int").alias("success_count"),
        F.count_if(F.startswith("status", F.lit("failed"))).cast("int").alias("failed_count"),
    ).select(
        F.lit(run_id).cast("long").alias("run_id"), F.lit(business_day).alias("business_date"), "*",
        F.when(F.col("success_count") == 0, F.lit("error"))
        .when(F.col("failed_count") > 0, F.lit("partial_success")).otherwise(F.lit("success")).alias("status"),
    )
    write_batch(ledger, os.path.join(store_root, "forecast_runs_log"), run_id)
    return spark.read.parquet(os.path.join(store_root, "forecast_runs_log", f"batch_id={run_id}"))


# --- Collector ---------------------------------------------------------------


WATERMARKS = T.StructType([T.StructField("collector", T.StringType()), T.StructField("watermark", T.DateType())])


def run_collector(spark: SparkSession, root: str, store_root: str,
                  as_of: _dt.datetime = _dt.datetime(2025, 4, 1, tzinfo=_dt.timezone.utc)) -> DataFrame:
    """Publish collected records of planned dates and advance watermarks; returns the new watermarks.

    A planned date succeeds when at least one of its records is kept. The
    watermark moves to the last date of the unbroken run of successes
    starting at the oldest planned date, and the next run plans from there. The
    oldest dates are planned first, so none is passed over.
    """
    use_utc(spark)
    records = read_table(spark, root, "dated_records")
    log = read_log(spark, os.path.join(store_root, "watermarks_log"), WATERMARKS)
    plan = collect.plan_collection(records, as_of, newest_first=False,
                                   stored=log.groupBy("collector").agg(F.max("watermark").alias("stored")))
    fetched = records.join(plan, (records["collector"] == plan["collector"])
                           & (records["requested_date"] == plan["planned_date"]), "left_semi")
    recs = payloads.parse_dated_records(fetched.select("record_id", "collector", "requested_date", "body"))
    fields = payloads.record_numeric_fields(recs.filter("kept"))
    head = F.concat(F.col("collector"), F.lit("_"), F.col("field"), F.lit('{biz_date="'),
                    F.date_format("requested_date", "dd/MM/yyyy"), F.lit('",job="'), F.col("collector"), F.lit('"}'))
    ms = F.unix_date("requested_date").cast("long") * F.lit(86_400_000)
    lines = fields.select(F.concat_ws(" ", head, ingest.format_double(F.col("value")), ms.cast("string")).alias("line"))
    run = _next_batch(spark, os.path.join(store_root, "watermarks_log"))
    lines.write.mode("overwrite").text(os.path.join(store_root, "published", f"batch_id={run}"))
    ok = recs.filter("kept").select("collector", F.col("requested_date").alias("planned_date")).distinct() \
        .withColumn("ok", F.lit(True))
    status = plan.join(ok, ["collector", "planned_date"], "left").withColumn("ok", F.coalesce("ok", F.lit(False)))
    first_fail = status.groupBy("collector").agg(
        F.min(F.when(~F.col("ok"), F.col("planned_date"))).alias("fail"),
    )
    advanced = status.join(first_fail, "collector").filter(
        F.col("ok") & (F.col("fail").isNull() | (F.col("planned_date") < F.col("fail")))
    ).groupBy("collector").agg(F.max("planned_date").alias("watermark"))
    write_batch(advanced, os.path.join(store_root, "watermarks_log"), run)
    return advanced


# --- Business-date conversion ------------------------------------------------

SLOT_MARKS = T.StructType([T.StructField("job", T.StringType()), T.StructField("biz_date", T.DateType()), T.StructField("slots_used", T.LongType())])
SOURCE_MARKS = T.StructType([T.StructField("job", T.StringType()), T.StructField("source_mark", T.TimestampType())])


def run_conversion(spark: SparkSession, root: str, store_root: str, suffix: str = "_converted") -> DataFrame:
    """Convert exported series newer than their job's mark and write the samples as text lines.

    Returns one row: the run, its converted samples, and the series that failed for
    want of a job. Marks are written last, so a run that broke off is done again.
    """
    use_utc(spark)
    slots_log, sources_log = (os.path.join(store_root, name) for name in ("slot_marks_log", "source_marks_log"))
    run = _next_batch(spark, sources_log)
    used = read_log(spark, slots_log, SLOT_MARKS).where(F.col("batch_id") < run).groupBy("job", "biz_date").agg(F.max("slots_used").alias("slots_used"))
    done = read_log(spark, sources_log, SOURCE_MARKS).groupBy(F.col("job").alias("_job")).agg(F.max("source_mark").alias("mark"))
    latest = convert.latest_per_source(payloads.parse_export_lines(read_table(spark, root, "export_lines").select("line_id", "line")))
    new = latest.join(done, F.concat(F.col("labels")["job"], F.lit(suffix)) == F.col("_job"), "left").where("mark IS NULL OR source_ts > mark")
    converted = staged(convert.convert(new.drop("_job", "mark"), suffix, used), "converted")
    convert.converted_lines(converted).write.mode("overwrite").text(os.path.join(store_root, "converted", f"batch_id={run}"))
    write_batch(convert.slot_marks(converted).withColumn("slots_used", F.col("slots_used").cast("long")), slots_log, run)
    write_batch(convert.source_marks(converted), sources_log, run)
    failed = latest.where(F.coalesce(F.col("labels")["job"], F.lit("")) == "").agg(F.count(F.lit(1)).alias("without_job"))
    return failed.select(F.lit(run).alias("run_id"), F.lit(converted.count()).alias("converted"), "without_job")


# --- Deletes -----------------------------------------------------------------


def apply_deletes(samples: DataFrame, plan: DataFrame, out: str, dry_run: bool = True) -> dict:
    """Report a delete plan and, unless it is a dry run, write the samples without the planned series.

    Plans with a ``decision`` column are counted per decision; plans without
    one list only series to delete.
    """
    if "decision" in plan.columns:
        report = {r.decision: r.series for r in deletes.delete_counts(plan).collect()}
    else:
        report = {"delete": plan.count()}
    if not dry_run:
        deletes.apply_delete(samples, plan).write.parquet(out)
    return report
