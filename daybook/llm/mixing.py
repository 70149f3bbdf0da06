"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Every source is cut into blocks of one average size, that of a document unless
told otherwise, so small corpora are mixed as finely as large ones. The mix is a
sequence of slots of one block each. A source of weight w releases its k-th block
at k / w and must have placed it by (k + 1) / w; taking the released block with
the earliest deadline keeps every source within less than one block of its weight
at any time. Weights are rounded to multiples of 1 / CYCLE, so the schedule
repeats every CYCLE slots and one cycle serves any amount of data.

Sources that deserve fewer than ``LEAST_SHARE`` slots of a cycle share slots, which
are scheduled by the sum of their weights. On this second level each has a time
line of its own with the same releases, shifted by a phase, so no task needs to
rank the blocks of all. A shared slot holds one block on average, and each source
stays as close to its weight.

Documents are dealt to blocks by a hash, so the text in a block varies by chance.
No document is dropped or repeated: when a source has run out, its slots stay
empty and the others go on in their proportions.

Defined results: a null source is a source of its own. Where weights are given,
the sources without a positive one together have the smallest, divided by size.
Null texts count as one character. Rows that repeat another get the same slot.
An empty table gives an empty mix.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import staged

CYCLE = 1 << 17
LEAST_SHARE = 64  # slots; at most CYCLE / LEAST_SHARE sources have slots of their own


def cycle_shares(weights: Sequence[float]) -> list[int]:
    """Slots of a cycle for each weight, by largest remainder. One weight at most may deserve less than a slot; it gets one."""
    total = sum(weights)
    exact = [CYCLE * w / total for w in weights]
    shares = [max(1, int(x)) for x in exact]
    for i in sorted(range(len(exact)), key=lambda i: shares[i] - exact[i])[: CYCLE - sum(shares)]:
        shares[i] += 1
    return shares


def pfair_cycle(shares: Sequence[int]) -> list[int]:
    """Whose block each slot of a cycle takes, by earliest deadline first."""
    releases = sorted(((k * CYCLE // n, -(-(k + 1) * CYCLE // n), i) for i, n in enumerate(shares) for k in range(n)), reverse=True)
    order: list[int] = []
    ready: list[tuple[int, int]] = []
    for t in range(CYCLE):
        while releases and releases[-1][0] <= t:
            heapq.heappush(ready, releases.pop()[1:])
        order.append(heapq.heappop(ready)[1])
    return order


def source_weights(docs: DataFrame, weights: Mapping[str | None, float] | None, flatten: float) -> DataFrame:
    """source, size (its characters), n_docs and weight."""
    size = F.sum(F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1))).alias("size")
    sizes = docs.groupBy("source").agg(size, F.count(F.lit(1)).alias("n_docs")).withColumn("weight", F.pow("size", F.lit(flatten)))
    sizes = staged(sizes, "source-sizes")
    targets = [(s, float(w)) for s, w in (weights or {}).items() if w > 0]
    if not targets:
        return sizes
    known = sizes.join(
        F.broadcast(docs.sparkSession.createDataFrame(targets, "target string, given double")),
        F.col("source").eqNullSafe(F.col("target")),
        "left",
    )
    others = known.where("given IS NULL").agg(F.sum("weight")).first()[0] or 1.0
    weight = F.coalesce("given", F.col("weight") * (min(w for _, w in targets) / others))
    return staged(known.select("source", "size", "n_docs", weight.alias("weight")), "source-weights")


def with_slots(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, flatten: float = 0.5, block_chars: int | None = None, seed: int = 0
) -> DataFrame:
    """``row`` (the document whole) with its block and slot in the mix.

    ``docs`` needs doc_id, source and text. ``weights`` are the target shares by
    source; without them each source weighs its size to the power ``flatten``,
    which lifts small sources. A document's block is drawn by a hash, so blocks
    need no ranking and no shuffle, and hold ``block_chars`` characters on average;
    without it, as many as a document does.
    """
    spark = docs.sparkSession
    sources = source_weights(docs, weights, flatten)
    total, size, n_docs = sources.agg(F.sum("weight"), F.sum("size"), F.sum("n_docs")).first()
    block_chars = block_chars or -(-(size or 1) // (n_docs or 1))
    own = F.col("weight") * CYCLE >= (total or 1.0) * LEAST_SHARE
    heavy = sources.where(own).orderBy(F.desc("weight"), "source").collect()
    others = sources.where(~own).agg(F.sum("weight")).first()[0] or 0.0
    held = [r["weight"] for r in heavy] + [others] * (others > 0 or not heavy)  # the last is for all other sources
    shares = cycle_shares(held) if total else [CYCLE]
    order = np.array(pfair_cycle(shares))
    slots = np.argsort(order, kind="stable")
    turns = np.concatenate([np.arange(n) for n in shares])
    cycle = pa.table({"slot_holder": order[slots], "slot_turn": turns, "slot_place": slots})
    known = spark.createDataFrame([(r["source"], i, shares[i]) for i, r in enumerate(heavy)], "name string, own_holder long, own_share long")
    phase = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    alone = F.col("own_holder").isNotNull()
    places = sources.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name")), "left").select(
        F.col("source").alias("mixed_source"),
        F.coalesce("own_holder", F.lit(len(heavy))).alias("holder"),
        F.coalesce("own_share", F.lit(shares[-1])).alias("share"),
        F.ceil(F.col("size") / block_chars).alias("n_blocks"),
        F.when(alone, 1.0).otherwise(others / F.col("weight")).alias("pace"),
        F.when(alone, 0.0).otherwise(phase).alias("phase"),
    )
    places = staged(places, "source-places")  # so that Spark knows its size and moves no documents for it
    return (
        docs.select(F.struct("*").alias("row"), "source")
        .join(places, F.col("source").eqNullSafe(F.col("mixed_source")))
        .withColumn("block", F.pmod(F.xxhash64("row.doc_id", F.lit(seed)), "n_blocks"))
        .withColumn("turn", F.floor((F.col("block") + F.col("phase")) * F.col("pace")))
        .join(F.broadcast(spark.createDataFrame(cycle)), (F.col("holder") == F.col("slot_holder")) & (F.col("turn") % F.col("share") == F.col("slot_turn")))
        .withColumn("slot", F.floor(F.col("turn") / F.col("share")) * CYCLE + F.col("slot_place"))
        .select("row", "block", "slot")
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The documents in the order of the mix, with their own columns."""
    return with_slots(docs, **options).orderBy("slot", F.xxhash64("row.doc_id")).select("row.*")
