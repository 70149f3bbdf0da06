"""Exact similarity join of documents by the Jaccard index of their n-grams.

A document is the set of its distinct word n-grams (five words), and two are
linked when the sets' Jaccard index is at least 3/4. No link is missed:

1. A linked document shares three quarters of its n-grams with another. A bitmap
   of fixed size marks n-grams found in two documents or more, and documents with
   fewer marked n-grams are done. That leaves copies and near copies.
2. Equal sets become one. Two linked sets share one of their rarest n-grams,
   counted over a quarter of the set; sets that do so, directly or through
   others, form a cluster. How rare an n-gram is gets counted over all sets, so
   that passages found in many documents don't tie their clusters together.
3. In each cluster a signature tree finds the links. Its nodes hold the combined
   bitmaps and the size range of the sets below. Two nodes are compared before
   their children are, and left when no pair below can overlap enough, or when
   all sets below are connected already.
4. Large clusters are split into blocks, each joined in a task of its own. Links
   between blocks need a rare n-gram that both have. The sets with one send their
   bitmaps, an eighth of their size, to the pairs of blocks that share any, where a
   signature tree tells which sets may be linked. Only these meet whole, and no task
   holds more than two blocks have. A block has thousands of sets, as all pairs of a
   cluster's blocks may have to meet.

Marks that collide only cost time. Sets are told apart by 64-bit hashes.

Defined results: a text of fewer than five words is one n-gram. A text without
words, or null, has an empty set and no links. Rows with equal texts are linked,
repeated rows too. A null id never names a component that has other ids. An
empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from daybook.llm.batches import slices
from daybook.llm.components import connected
from daybook.llm.repeats import Words, run_hashes
from daybook.session import ship_library, staged

WORDS = 5
SHARDS = 256  # of the 2 ** 32 places that an n-gram's hash can mark
PLACES = (1 << 32) // SHARDS
FOLD = 16  # places that share a bit of the bitmap, which takes 32 MB
RUN = 256  # places that share a byte of the table of frequencies, which takes 16 MB
BITS = 4096
FANOUT = 8
BLOCK = 4096  # sets of a block, where longer ones count for each started 512 n-grams: 16 MB at most


def ngrams(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of a text, A-Z lower-cased."""
    words = text.lower().split()
    return np.unique(run_hashes(Words.hashes(words), min(WORDS, len(words)))) if words else np.zeros(0, np.uint64)


def required(n: np.ndarray | int) -> np.ndarray | int:
    """The least overlap that a set of ``n`` has with a linked one."""
    return -(-3 * n // 4)


def places_by_shard(sets: list[np.ndarray]) -> pa.RecordBatch:
    """The sorted places that the n-grams of some sets mark, a row for each shard."""
    places = np.sort((np.concatenate([np.zeros(0, np.uint64), *sets]) >> np.uint64(32)).astype(np.uint32))
    cuts = np.searchsorted(places, np.arange(SHARDS + 1, dtype=np.uint64) * np.uint64(PLACES))
    # Differences by byte planes: the upper planes are mostly zero and compress away.
    packed = [np.diff(places[i:j], prepend=np.uint32(s * PLACES)).view(np.uint8).reshape(-1, 4).T.tobytes() for s, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False))]
    return pa.RecordBatch.from_arrays([pa.array(range(SHARDS), pa.int32()), pa.array(packed, pa.binary())], ["shard", "places"])


def table_of_places(rows: DataFrame, summary: Callable[[Iterator[np.ndarray]], np.ndarray]) -> np.ndarray:
    """The summaries of all shards in a row, each made from the places that ``rows`` has for it."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("shard").to_pylist(), batch.column("places"), strict=True))
        for shard, parts in groupby(rows, key=lambda r: r[0]):
            steps = (np.frombuffer(part.as_py(), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel() for _, part in parts)
            table = summary(np.cumsum(s, dtype=np.int64) for s in steps)
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([table.tobytes()])], ["shard", "bytes"])

    sorted_rows = rows.repartition("shard").sortWithinPartitions("shard")
    # Written first, as the iterator runs a job for each partition, one after another.
    summaries = staged(sorted_rows.mapInArrow(summed, "shard int, bytes binary"), "summaries")
    table = np.tile(summary(iter([])), (SHARDS, 1))
    for row in summaries.toLocalIterator():
        table[row["shard"]] = np.frombuffer(row["bytes"], np.uint8)
    return table.ravel()


def repeated_marks(docs: DataFrame) -> np.ndarray:
    """Bitmap of the n-grams in two documents or more."""

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield places_by_shard([ngrams(x.as_py() or b"") for x in batch.column("text")])

    def marked(parts: Iterator[np.ndarray]) -> np.ndarray:
        once, twice = np.zeros(PLACES, bool), np.zeros(PLACES, bool)
        for at in parts:
            twice[at[1:][at[1:] == at[:-1]]] = True
            twice[at[once[at]]] = True
            once[at] = True
        return np.packbits(twice.reshape(-1, FOLD).any(axis=1), bitorder="little")

    return table_of_places(docs.select("text").mapInArrow(sent, "shard int, places binary"), marked)


def frequencies(sets: DataFrame) -> np.ndarray:
    """How many sets have an n-gram, by its place: eight times the binary logarithm, so 0 for one set.

    Places that share a byte have the largest of their values.
    """

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield places_by_shard([np.frombuffer(x.as_py(), np.uint64) for x in batch.column("grams")])

    def counted(parts: Iterator[np.ndarray]) -> np.ndarray:
        counts = np.zeros(PLACES, np.uint32)
        for part in parts:
            at, n = np.unique(part, return_counts=True)
            counts[at] += n.astype(np.uint32)
        most = counts.reshape(-1, RUN).max(axis=1)
        return np.minimum(8 * np.log2(np.maximum(most, 1)), 255).astype(np.uint8)

    return table_of_places(sets.select("grams").mapInArrow(sent, "shard int, places binary"), counted)


def document_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n, node (hash of the set) and ``grams``, the set, once for each node of a batch that may have links."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated_marks(docs))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for batch in slices(batches):
            sizes, nodes, kept, seen = [], [], [], set()
            for x in batch.column("text"):
                grams = ngrams(x.as_py() or b"")
                bit = grams >> np.uint64(36)
                known = np.count_nonzero(marks[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                data = grams.tobytes()
                node = xxh3_64_intdigest(data) - (1 << 63)
                suspect = len(grams) > 0 and known >= required(len(grams))
                sizes.append(len(grams))
                nodes.append(node if suspect else None)
                kept.append(data if suspect and node not in seen else None)
                seen.add(node)
            columns = [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n", "node", "grams"])

    found = staged(docs.mapInArrow(sets, "doc_id long, n long, node long, grams binary"), "sets")
    shared.destroy()
    return found


def rare_first_keys(sets: DataFrame) -> DataFrame:
    """key and node: each set with its rarest n-grams, one more than a linked set may lack.

    N-grams of a single set are left out, and so are sets that have too many of them to be linked.
    """
    shared = sets.sparkSession.sparkContext.broadcast(frequencies(sets))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        for batch in slices(batches):
            keys, sizes = [np.zeros(0, np.uint64)], []
            for x in batch.column("grams"):
                grams = np.frombuffer(x.as_py(), np.uint64)
                count = often[(grams >> np.uint64(32)) // np.uint64(RUN)]
                rarest = np.argsort(count, kind="stable")[: len(grams) - required(len(grams)) + 1]
                found = rarest[count[rarest] > 0] if np.count_nonzero(count) >= required(len(grams)) else rarest[:0]
                keys.append(grams[found])
                sizes.append(len(found))
            nodes = np.repeat(batch.column("node").to_numpy(), np.array(sizes, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(nodes, pa.int64())], ["key", "node"])

    found = staged(sets.select("node", "grams").mapInArrow(keyed, "key long, node long"), "keys")
    shared.destroy()
    return found


def signatures(sets: list[np.ndarray], bits: int = BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bitmap and size of each set, and how many of its n-grams share a bit with another."""
    marked = np.zeros((len(sets), bits), bool)
    for i, s in enumerate(sets):
        marked[i, (s & np.uint64(bits - 1)).astype(np.int64)] = True
    sizes = np.array([len(s) for s in sets])
    return np.packbits(marked, axis=1, bitorder="little").view(np.uint64), sizes, sizes - marked.sum(axis=1)


class SignatureTree:
    """Finds the pairs of leaves that may hold linked sets of different components.

    A leaf is a set. ``level`` has for each node: combined bitmap, least and largest
    size, most hidden n-grams, least and largest component.
    """

    combined = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.minimum, np.maximum)

    def __init__(self, level: tuple[np.ndarray, ...]):
        self.levels = [level]
        while len(level[0]) > 1:
            at = np.arange(0, len(level[0]), FANOUT)
            level = tuple(how.reduceat(x, at) for how, x in zip(self.combined, level, strict=True))
            self.levels.append(level)

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of different leaves, by dual traversal from the root."""
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            level, a, b = stack.pop()
            if len(a) > 1 << 14:  # bounds the memory of a step
                half = len(a) // 2
                stack += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            bits, low, high, hidden, first, last = self.levels[level]
            overlap = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
            connected_already = (first[a] == last[a]) & (first[b] == last[b]) & (first[a] == first[b])
            possible = (7 * overlap >= 3 * (low[a] + low[b])) & (4 * high[a] >= 3 * low[b]) & (4 * high[b] >= 3 * low[a])
            kept = np.flatnonzero(possible & ~connected_already)
            a, b = a[kept], b[kept]
            if level == 0:
                yield a[a != b], b[a != b]
                continue
            steps = np.arange(FANOUT)
            x = np.broadcast_to((a[:, None] * FANOUT + steps)[:, :, None], (len(a), FANOUT, FANOUT)).ravel()
            y = np.broadcast_to((b[:, None] * FANOUT + steps)[:, None, :], (len(a), FANOUT, FANOUT)).ravel()
            inside = (x <= y) & (y < len(self.levels[level - 1][0]))
            if level == 1:
                inside &= x < y
            if inside.any():
                stack.append((level - 1, x[inside], y[inside]))


def joined_components(sets: list[np.ndarray], components: np.ndarray) -> np.ndarray:
    """For each set the index of one that stands for its component, once the components known before are joined by all links."""
    n = len(sets)
    _, first, of = np.unique(components, return_index=True, return_inverse=True)
    root = first[of]

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def compare(i: int, j: int) -> None:
        a, b = find(i), find(j)
        if a != b:
            both = np.concatenate([sets[i], sets[j]])
            both.sort()
            overlap = int(np.count_nonzero(both[1:] == both[:-1]))
            if 100 * overlap >= 75 * (len(both) - overlap):
                root[b] = a

    for i in range(1, n):  # most links are between neighbours or lead to the middle
        compare(i - 1, i)
        compare(n // 2, i)
    bits, sizes, hidden = signatures(sets)
    found = np.array([find(i) for i in range(n)])
    for a, b in SignatureTree((bits, sizes, sizes, hidden, found, found)).pairs():
        for i, j in zip(a.tolist(), b.tolist(), strict=True):
            compare(i, j)
    return np.array([find(i) for i in range(n)])


def in_blocks(members: DataFrame, label: str, most: int) -> DataFrame:
    """Add ``block``: small labels of a cluster together, labels of a weight over ``most`` apart and split.

    A label's first set is in all its blocks, so that links to it connect them.
    ``members`` has node, weight, cluster, n (weight of the cluster) and the label, but no sets.
    """
    sizes = staged(members.groupBy("cluster", label).agg(F.sum("weight").alias("alike"), F.min("node").alias("first")), "labels")
    parts = F.ceil(F.col("alike") / most)
    pool = F.pmod(F.xxhash64(label), F.ceil(F.col("n") / most))
    part = F.when(F.col("node") == F.col("first"), F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("node"), parts)))
    placed = members.join(sizes, ["cluster", label]).withColumn("part", F.explode(part))
    return placed.withColumn("block", F.xxhash64("cluster", F.when(F.col("alike") > most, F.col(label)).otherwise(pool), "part")).drop("alike", "first", "part")


def block_links(placed: DataFrame) -> DataFrame:
    """Links (a, b) from the sets of each block to the smallest node they are connected with there; columns block, node, component, grams."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for _, members in groupby(rows, key=lambda r: r[0].as_py()):
            sets = [(np.frombuffer(g.as_py(), np.uint64), node.as_py(), c.as_py()) for _, node, c, g in members]
            sets.sort(key=lambda s: (int(s[0][0]), len(s[0])))  # similar sets mostly have the same smallest hash
            of = joined_components([s for s, _, _ in sets], np.array([c for _, _, c in sets]))
            nodes = np.array([node for _, node, _ in sets])
            smallest = nodes.copy()
            np.minimum.at(smallest, of, nodes)
            linked = nodes != smallest[of]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(smallest[of][linked])], ["a", "b"])

    rows = placed.select("block", "node", "component", "grams").repartition("block").sortWithinPartitions("block")
    return rows.mapInArrow(joined, "a long, b long")


def sets_near_other_blocks(keys: DataFrame, placed: DataFrame) -> DataFrame:
    """pair, node and component: the sets with a rare n-gram that another component has too, by pairs of blocks that share such n-grams."""
    found = keys.join(placed.select("node", "component", "block"), "node")
    spread = found.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sort_array(F.collect_set("block")).alias("blocks"))
    spread = staged(spread.where("low != high").select("key", "blocks"), "shared-keys")
    pairs = spread.select("blocks").distinct().select("blocks", F.explode("blocks").alias("block")).select("block", F.explode("blocks").alias("other")).distinct()
    near = found.join(spread, "key", "left_semi").select("node", "component", "block").distinct()
    return near.join(pairs, "block").select(F.xxhash64(F.least("block", "other"), F.greatest("block", "other")).alias("pair"), "node", "component").distinct()


def possible_links(near: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``near`` whose set may be linked to another of its pair of blocks, judged by bitmaps."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for grams in batch.column("grams"):
                grams = np.frombuffer(grams.as_py(), np.uint64)
                bits, _, _ = signatures([grams], max(BITS, 1 << (8 * len(grams)).bit_length()))
                rows.append((bits.tobytes(), len(grams)))
            columns = [pa.array([b for b, _ in rows], pa.binary()), pa.array([n for _, n in rows], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("node"), *columns], ["node", "bits", "size"])

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for pair, members in groupby(rows, key=lambda r: r[0].as_py()):
            nodes, components, bits, sizes = zip(*[[x.as_py() for x in r[1:]] for r in members], strict=True)
            kept, widths, sizes = np.zeros(len(nodes), bool), np.array([len(b) for b in bits]), np.array(sizes)
            components = np.array(components)
            for width in np.unique(widths):
                # Linked sets differ by a third in size at most, so their bitmaps by a factor of two.
                at = np.flatnonzero((widths == width) | (widths == 2 * width))
                at = at[np.lexsort((sizes[at], components[at]))]  # sets of a component side by side are left together
                folded = np.stack([np.bitwise_or.reduce(np.frombuffer(bits[i], np.uint64).reshape(-1, width // 8)) for i in at])
                hidden = sizes[at] - np.bitwise_count(folded).sum(axis=1, dtype=np.int64)
                for a, b in SignatureTree((folded, sizes[at], sizes[at], hidden, components[at], components[at])).pairs():
                    kept[at[a]] = kept[at[b]] = True
            found = np.flatnonzero(kept)
            columns = [np.full(len(found), pair), np.array(nodes)[found], components[found]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["pair", "node", "component"])

    signs = staged(sets.join(near.select("node").distinct(), "node").select("node", "grams").mapInArrow(signed, "node long, bits binary, size long"), "bitmaps")
    rows = near.join(signs, "node").select("pair", "node", "component", "bits", "size")
    return rows.repartition("pair").sortWithinPartitions("pair").mapInArrow(met, "pair long, node long, component long")


def cluster_links(sets: DataFrame, keys: DataFrame, clusters: DataFrame, most: int) -> DataFrame:
    """Links (a, b) between nodes that connect all linked sets; ``keys`` has their rare n-grams, ``clusters`` node and cluster."""
    least = F.xxhash64(F.substring("grams", 1, 8)).alias("least")  # the smallest hash of a set
    members = staged(clusters.join(sets.select("node", F.ceil(F.length("grams") / 4096).alias("weight"), least), "node"), "members")
    members = members.join(staged(members.groupBy("cluster").agg(F.sum("weight").alias("n")), "cluster-sizes"), "cluster")
    near = sets.join(in_blocks(members, "least", most), "node").withColumn("component", F.col("node"))
    links = staged(block_links(near), "block-links")
    large = members.where(F.col("n") > most)
    if large.isEmpty():
        return links
    known = connected(links)
    components = large.join(known, "node", "left").select("node", "weight", "cluster", "n", F.coalesce("root", "node").alias("component"))
    near = staged(sets_near_other_blocks(keys, in_blocks(components, "component", most)), "near-blocks")
    possible = staged(possible_links(near, sets), "possible-links")
    rest = block_links(possible.withColumnRenamed("pair", "block").join(sets, "node"))
    return known.toDF("a", "b").union(rest)


def near_duplicates(docs: DataFrame, block_sets: int = BLOCK) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id that links lead to, for every document (doc_id, text).

    Clusters of more than ``block_sets`` distinct sets are split into blocks of about that size. A set
    counts once for each started 512 n-grams.
    """
    ship_library(docs.sparkSession)
    rows = document_sets(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")))
    sets = staged(rows.where("grams is not null").groupBy("node").agg(F.any_value("grams").alias("grams")), "distinct-sets")
    keys = rare_first_keys(sets)
    groups = staged(keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last").select("key", "hub"), "key-groups")
    clusters = connected(keys.join(groups, "key").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    members = clusters.union(clusters.select("root", "root").distinct()).toDF("node", "cluster")
    links = connected(cluster_links(sets, keys, members, block_sets))
    named = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("smallest"))
    rooted = named.join(links, "node", "left").select("node", "smallest", F.coalesce("root", "node").alias("root"))
    rooted = staged(rooted, "roots")
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    components = staged(rooted.join(smallest, "root").select(F.col("node").alias("of"), "component_id"), "components")
    found = rows.drop("grams").join(components, F.col("node") == F.col("of"), "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without those linked to one with a smaller id, with their own columns."""
    dropped = staged(near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct(), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
