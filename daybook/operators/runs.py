"""Run ledgers: history queries, published run figures and run status.

Every job run leaves one ledger row. These operators read ledgers as
tables: the latest runs per selector (a top-k per group that Spark plans as
a window group limit), the figures of each run as metric samples, and the
status a run gets from its per-series outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def _figures():
    return [
        ("job_run_seconds", F.col("duration_seconds").cast("double")),
        ("job_start_time_seconds", F.unix_micros("started_at") / F.lit(1_000_000.0)),
        ("job_end_time_seconds", F.unix_micros("completed_at") / F.lit(1_000_000.0)),
        ("job_series_processed", F.col("series_count").cast("double")),
        ("job_points_saved", F.col("metrics_saved_count").cast("double")),
        ("job_success", F.when(F.col("status") == "success", 1.0).otherwise(0.0)),
    ]


def run_metrics(runs: DataFrame) -> DataFrame:
    """Each run's figures as samples at the run time, missing figures omitted."""
    figs = F.array(*[F.struct(F.lit(n).alias("metric_name"), v.alias("value")) for n, v in _figures()])
    rows = runs.select("run_id", "job_id", "run_timestamp", F.explode(figs).alias("f"))
    return rows.filter(F.col("f.value").isNotNull()).select(
        "run_id",
        F.col("f.metric_name").alias("metric_name"),
        F.col("job_id").alias("job"),
        F.col("run_timestamp").alias("ts"),
        F.col("f.value").alias("value"),
    )


def run_history(runs: DataFrame, k: int = 3) -> DataFrame:
    """The k latest runs of each selection_value, rank 1 the latest."""
    w = Window.partitionBy("selection_value").orderBy(F.desc("run_timestamp"), F.desc("run_id"))
    return (
        runs.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "selection_value",
            F.col("rank").cast("int").alias("rank"),
            "run_id",
            "status",
            "run_timestamp",
            "duration_seconds",
            "metrics_saved_count",
            "last_timestamp",
        )
    )


def run_status(outcomes: DataFrame) -> DataFrame:
    """Run status from per-series outcomes (``ok`` boolean per series).

    error: every series failed or there was nothing to do; partial_success:
    some failed; success: none failed.
    """
    agg = outcomes.agg(
        F.count_if(F.col("ok")).alias("success_count"), F.count_if(~F.col("ok")).alias("failed_count")
    )
    status = (
        F.when(F.col("success_count") == 0, F.lit("error"))
        .when(F.col("failed_count") > 0, F.lit("partial_success"))
        .otherwise(F.lit("success"))
    )
    return agg.withColumn("status", status)
