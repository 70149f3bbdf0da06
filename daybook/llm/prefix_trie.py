"""Prefix trie of conversations: what they share from their first turn on.

A node stands for a distinct sequence of first turns, the root for none. It is
known by a digest of its turns, chained from turn to turn, so texts are read once
and never shuffled. Every task works on the conversations of an Arrow batch, a
shard, with a node table of its own:

1. the distinct digests are enumerated, and a minimal perfect hash gives each a
   slot, which is verified by the digest kept there;
2. counts are scattered into flat arrays by slot, and Spark adds up the shards;
3. each node belongs to its smallest member, which brings its weight into one
   shard. There weights go from slot to parent slot, the deepest first, and Spark
   adds up the sums that the shards have found for a node.

A first turn that very many conversations share is one row for each shard, so no
task holds a large subtree.

Defined results: a null role or text is empty. Rows without a conversation id
are left out; of rows with the same id the one with the most turns counts. A null
list of turns has none. An empty table has no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import ship_library, staged

WIDTH = 16  # bytes of a digest
ROOT = bytes(WIDTH)


class SlotTable:
    """Slots 0 to n - 1 for distinct digests, by a minimal perfect hash.

    Digests that meet no other in a level's table stay in it, the others go on to the next.
    """

    def __init__(self, digests: np.ndarray):
        self.seed = 0
        distinct = np.unique(digests)
        while not self.built(distinct):  # only if two digests agree in the mixed 64 bits
            self.seed += 1

    def keys(self, digests: np.ndarray) -> np.ndarray:
        halves = np.frombuffer(digests.tobytes(), np.uint64).reshape(-1, 2)
        return halves[:, 0] ^ (halves[:, 1] * np.uint64(2 * self.seed + 1))

    def built(self, distinct: np.ndarray) -> bool:
        rest = self.keys(distinct)
        if len(np.unique(rest)) < len(rest):
            return False
        self.levels, taken = [], 0
        while len(rest):
            place = self.places(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(place, minlength=2 * len(rest)) == 1
            self.levels.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            rest = rest[~alone[place]]
        self.digests = np.empty_like(distinct)
        self.digests[self.slots_of(distinct)] = distinct
        return True

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        return ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(20)).astype(np.int64) % size

    def slots_of(self, digests: np.ndarray) -> np.ndarray:
        slots, open_ = np.full(len(digests), -1), np.arange(len(digests))
        keys = self.keys(digests)
        for level, (alone, number) in enumerate(self.levels):
            place = self.places(keys[open_], level, len(alone))
            found = alone[place]
            slots[open_[found]] = number[place[found]]
            open_ = open_[~found]
        return slots

    def __getitem__(self, digests: np.ndarray) -> np.ndarray:
        slots = self.slots_of(digests)
        if (self.digests[slots] != digests).any():
            raise KeyError("a digest is not in the table")
        return slots


class Shard:
    """The nodes on the paths of a batch of conversations, in flat arrays."""

    def __init__(self, paths: pa.Array):
        data = b"".join(p.as_py() for p in paths)
        self.digests = np.frombuffer(data, f"V{WIDTH}")
        self.lengths = np.array([len(p.as_py()) // WIDTH for p in paths], np.int64)
        self.ends = np.cumsum(self.lengths) - 1
        self.depth = np.arange(len(self.digests)) - np.repeat(self.ends + 1 - self.lengths, self.lengths)
        self.table = SlotTable(self.digests)
        self.slots = self.table[self.digests]
        n = len(self.table.digests)
        self.parent, self.depth_of = np.full(n, -1), np.zeros(n, np.int64)
        below = np.flatnonzero(self.depth)
        self.parent[self.slots[below]] = self.slots[below - 1]
        self.depth_of[self.slots] = self.depth

    def summed_up(self, weights: np.ndarray) -> np.ndarray:
        """For each slot, the weights in its subtree, itself included."""
        sums = weights.copy()
        order = np.argsort(-self.depth_of, kind="stable")
        order = order[self.depth_of[order] > 0]
        for slots in np.split(order, np.flatnonzero(np.diff(self.depth_of[order])) + 1):
            np.add.at(sums, self.parent[slots], sums[slots])
        return sums

    def digest_column(self, slots: np.ndarray) -> pa.Array:
        return pa.array([d.tobytes() for d in self.table.digests[slots]], pa.binary())


def turn_paths(conversations: DataFrame) -> DataFrame:
    """conv_id, path (the digests of its nodes from the root on) and sizes, the bytes of each node's last text."""

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, sizes = [], []
            for turns in batch.column("turns"):
                path, size = [ROOT], [0]
                for turn in turns.as_py() or []:
                    role, text = ((turn or {}).get(k) or b"" for k in ("role", "text"))
                    path.append(blake2b(b"%s%d:%s%s" % (path[-1], len(role), role, text), digest_size=WIDTH).digest())
                    size.append(len(text))
                paths.append(b"".join(path))
                sizes.append(size)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.binary()), pa.array(sizes, pa.list_(pa.int64()))], ["conv_id", "path", "sizes"])

    turns = F.transform("turns", lambda t: F.struct(t["role"].cast("binary").alias("role"), t["text"].cast("binary").alias("text")))
    rows = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), turns.alias("turns"))
    found = rows.mapInArrow(chained, "conv_id long, path binary, sizes array<long>").groupBy("conv_id")
    longest = found.agg(F.max_by(F.struct("path", "sizes"), F.struct(F.length("path"), "path")).alias("p"))
    return staged(longest.select("conv_id", "p.*"), "turn-paths")


def distinct_nodes(paths: DataFrame) -> DataFrame:
    """node, conv_id (its smallest member), n_convs, n_ends (members without further turns), depth and parent."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            shard = Shard(batch.column("path"))
            n = len(shard.table.digests)
            ids = batch.column("conv_id").to_numpy()
            least = np.full(n, np.iinfo(np.int64).max)
            np.minimum.at(least, shard.slots, np.repeat(ids, shard.lengths))
            counts = [np.bincount(shard.slots, minlength=n), np.bincount(shard.slots[shard.ends], minlength=n)]
            numbers = [pa.array(x, pa.int64()) for x in (least, *counts, shard.depth_of)]
            yield pa.RecordBatch.from_arrays([shard.digest_column(np.arange(n)), *numbers], ["node", "conv_id", "n_convs", "n_ends", "depth"])

    rows = paths.select("conv_id", "path").mapInArrow(counted, "node binary, conv_id long, n_convs long, n_ends long, depth long")
    sums = [F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"), F.any_value("depth").alias("depth")]
    return staged(rows.groupBy("node").agg(*sums), "trie-nodes")


def subtree_sums(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """node, n_children, n_leaves, saved (bytes) and parent, which is null but for nodes whose parent has a smaller member."""
    owned = nodes.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "n_convs", "n_ends"))).alias("owned"))

    def accumulated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            shard = Shard(batch.column("path"))
            n = len(shard.table.digests)
            counts = batch.column("owned").flatten()
            depth, n_convs, n_ends = (counts.field(k).to_numpy() for k in ("depth", "n_convs", "n_ends"))
            each = np.array([len(x) for x in batch.column("owned")])
            start = shard.ends + 1 - shard.lengths
            at = np.repeat(start, each) + depth
            own = shard.slots[at]
            leaves, saved, children = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
            leaves[own] = n_convs == n_ends
            saved[own] = (n_convs - 1) * batch.column("sizes").flatten().to_numpy()[at]
            np.add.at(children, shard.parent[own[depth > 0]], 1)
            top = np.zeros(n, bool)
            top[shard.slots[at[np.cumsum(each) - each]]] = True
            top &= shard.parent >= 0
            parents = np.array([None] * n, object)
            parents[top] = [d.tobytes() for d in shard.table.digests[shard.parent[top]]]
            numbers = [pa.array(x, pa.int64()) for x in (children, shard.summed_up(leaves), shard.summed_up(saved))]
            yield pa.RecordBatch.from_arrays([shard.digest_column(np.arange(n)), *numbers, pa.array(parents, pa.binary())], ["node", "n_children", "n_leaves", "saved", "parent"])

    rows = paths.join(owned, "conv_id").select("path", "sizes", "owned")
    sums = rows.mapInArrow(accumulated, "node binary, n_children long, n_leaves long, saved long, parent binary").groupBy("node")
    return sums.agg(*[F.sum(x).alias(x) for x in ("n_children", "n_leaves", "saved")], F.max("parent").alias("parent"))


def ends_digests(paths: DataFrame) -> DataFrame:
    """end and ends_sha256: digest of the sorted ids of the conversations that end at a node.

    Ids are sorted and written out by all tasks, so what one task hashes in turn
    for a node are long strings.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("end").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
            runs = [(end, [c for _, c in run]) for end, run in groupby(rows, key=lambda r: r[0])]
            columns = [pa.array([r[0] for r in runs], pa.binary()), pa.array([r[1][0] for r in runs], pa.int64()), pa.array([",".join(map(str, r[1])) for r in runs])]
            yield pa.RecordBatch.from_arrays(columns, ["end", "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("end").to_pylist(), batch.column("ids").to_pylist(), strict=True))
        for end, run in groupby(rows, key=lambda r: r[0]):
            digest = sha256(next(run)[1].encode())
            for _, ids in run:
                digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([end], pa.binary()), pa.array([digest.hexdigest()])], ["end", "ends_sha256"])

    ends = paths.select(F.expr(f"substring(path, -{WIDTH}, {WIDTH})").alias("end"), "conv_id")
    runs = ends.repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id").mapInArrow(written, "end binary, first long, ids string")
    return runs.repartition("end").sortWithinPartitions("end", "first").mapInArrow(hashed, "end binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the trie of conversations (conv_id, turns: array of role and text).

    conv_id is the smallest member; members begin with the node's turns. Returns
    conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves (childless nodes of
    the subtree), saved_tokens (bytes of text that a cache of prefixes saves in the
    subtree) and ends_sha256 (ids of the members that have no further turn).
    """
    ship_library(conversations.sparkSession)
    paths = turn_paths(conversations)
    nodes = distinct_nodes(paths)
    sums = staged(subtree_sums(paths, nodes), "trie-sums")
    above = sums.where("parent IS NOT NULL").select(F.col("node").alias("top"), "parent")
    parents = above.join(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_id")), "parent").select("top", "parent_id")
    found = nodes.join(sums.drop("parent"), "node").join(parents, F.col("node") == F.col("top"), "left").join(ends_digests(paths), F.col("node") == F.col("end"), "left")
    return found.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.coalesce("parent_id", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
