"""Business-date conversion: one dated sample per exported series.

Exported series carry their business date as a label. Conversion takes
each source series' latest sample and re-times it into its business day:
within (job, date) the series are ordered by that sample's time and then
by key, and the k-th one is placed k seconds after midnight (capped at the
day's last second), so every converted series of a day has its own slot.
The job is renamed ``<job>_converted`` and the date label is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import dates
from daybook.functions import labels as lab
from daybook.operators.ingest import exposition_head, format_double
from daybook.operators.ranking import rank_within

LAST_SLOT = 86399


def latest_per_source(samples: DataFrame) -> DataFrame:
    """Each source series' latest sample (greatest time; the first listed wins a tie).

    ``samples`` comes from the export parser: ``line_id, sample_index,
    metric_name, labels, ts, value``. A source series is the full label set
    with its name.
    """
    full = lab.labels_json(F.map_concat(F.create_map(F.lit("__name__"), F.col("metric_name")), F.col("labels")))
    keyed = samples.withColumn("_src", full)
    best = keyed.groupBy("_src").agg(
        F.max_by(
            F.struct("metric_name", "labels", "ts", "value"),
            F.struct(F.col("ts"), (-F.col("line_id")).alias("l"), (-F.col("sample_index")).alias("s")),
        ).alias("w")
    )
    return best.select(
        "_src",
        F.col("w.metric_name").alias("metric_name"),
        F.col("w.labels").alias("labels"),
        F.col("w.ts").alias("source_ts"),
        F.col("w.value").alias("value"),
    )


def convert(latest: DataFrame, suffix: str = "_converted", used: DataFrame | None = None) -> DataFrame:
    """Dated samples placed at distinct seconds of their business day.

    Series without a job are not converted (and counted by the caller);
    series whose date label is missing or not d/m/yyyy are skipped. ``used`` holds
    the slots that earlier runs took (see ``slot_marks``); new samples go behind them.
    """
    job = F.col("labels")["job"]
    dated = latest.filter(job.isNotNull() & (job != "")).select(
        "metric_name",
        job.alias("src_job"),
        dates.parse_day_first(F.col("labels")["biz_date"]).alias("biz_date"),
        lab.series_key(F.col("labels"), ["biz_date", "job", "__name__"]).alias("series_key"),
        "source_ts",
        "value",
        "_src",
    ).filter(F.col("biz_date").isNotNull())
    ranked = rank_within(dated, ["src_job", "biz_date"], ["source_ts", "series_key", "_src"], "slot")
    job = F.concat("src_job", F.lit(suffix))
    if used is not None:
        marks = used.select(F.col("job").alias("_job"), F.col("biz_date").alias("_date"), "slots_used")
        ranked = ranked.join(marks, (job == F.col("_job")) & (F.col("biz_date") == F.col("_date")), "left")
        ranked = ranked.withColumn("slot", F.col("slot") + F.coalesce("slots_used", F.lit(0)))
    slot = F.least(F.col("slot") - 1, F.lit(LAST_SLOT))
    return ranked.select(
        "metric_name",
        job.alias("job"),
        "series_key",
        "biz_date",
        F.timestamp_seconds(F.unix_date("biz_date").cast("long") * 86400 + slot).alias("ts"),
        "value",
        "source_ts",
        F.col("slot").alias("slot_count"),
    )


def slot_marks(converted: DataFrame) -> DataFrame:
    """Per (job, date): how many seconds after midnight are taken."""
    return converted.groupBy("job", "biz_date").agg(F.max("slot_count").alias("slots_used"))


def source_marks(converted: DataFrame) -> DataFrame:
    """Per converted job: the latest source time."""
    return converted.groupBy("job").agg(F.max("source_ts").alias("source_mark"))


def converted_lines(converted: DataFrame) -> DataFrame:
    """``line``: each converted sample as exposition text with its time in milliseconds."""
    head = exposition_head(F.col("metric_name"), F.col("job"), F.from_json("series_key", "map<string,string>"))
    return converted.select(F.concat_ws(" ", head, format_double(F.col("value")), F.unix_millis("ts").cast("string")).alias("line"))
