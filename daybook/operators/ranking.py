"""Exact ranking within groups that may be very large.

``row_number().over(Window.partitionBy(group))`` sends a whole group to one
task. When one job or one business date can hold a third of all rows, that
task becomes the job. ``rank_within`` gives the same 1-based numbers but
splits every group across tasks:

1. range-partition by (group, order) and sort within partitions, so each
   partition holds a contiguous slice of the global order, and write the rows
   with their places: a second run could cut the slices elsewhere;
2. take each row's position inside its partition from
   ``monotonically_increasing_id`` (partition id in the high bits);
3. count rows per (partition, group), a table no larger than
   partitions x groups, and turn the counts into the offset at which each
   group's slice starts in each partition;
4. join the offsets back: rank = offset + position - first position + 1.

The order columns must make the order total within a group, so the ranks
do not depend on how rows fall into partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import staged

_POS_MASK = (1 << 33) - 1


def rank_within(df: DataFrame, group: list[str], order: list[str], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group's order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = group + order
    placed = staged(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_POS_MASK))),
        "ranked",
    )
    slices = placed.groupBy("_pid", *group).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).drop("_cnt")
    joined = placed.join(offsets, ["_pid", *group], "inner")
    return joined.withColumn(
        name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    ).drop("_mid", "_pid", "_pos", "_first", "_offset")
