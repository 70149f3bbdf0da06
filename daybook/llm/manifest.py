"""Merkle manifest of a document collection, by trees of SHA-256 midstates.

Every document has a leaf, the digest of its fields. Leaves form one tree for each
source, and the trees' roots form one more, whose root stands for the whole
collection. A document is proven by its siblings on the way up.

A parent is the hash of its children one after another. It keeps a copy of the
hash state before each child's slot, so folding a changed child up resumes
that state with the replacement and the siblings to its right; what stands to the
left is never hashed again. States can't leave a process, so Spark cuts trees into
subtrees of 4,096 leaves, each built in a task. Subtrees' roots are the
leaves of the next pass, and two passes serve sixteen million documents a source.
Then each subtree gets its way up to the root and folds its own documents.

Defined results: a null field differs from an empty one. Documents with the same id
are ordered by their leaves, and a null source or id comes first. An empty table
has no rows.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.ranking import rank_within
from daybook.session import ship_library, staged

FANOUT = 16
LEVELS = 3  # of a subtree that one task builds
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of the fields, each written as its byte count, a colon and its value, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Parent:
    """A node with the hash state before each child's slot."""

    def __init__(self, children: list[bytes]):
        self.children = children
        self.states = []
        state = sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def folded(self, slot: int, child: bytes) -> bytes:
        state = self.states[slot].copy()
        state.update(child)
        state.update(self.right(slot))
        return state.hexdigest().encode()

    def left(self, slot: int) -> bytes:
        return b"".join(self.children[:slot])

    def right(self, slot: int) -> bytes:
        return b"".join(self.children[slot + 1 :])


class Step:
    """A level above a subtree: its left siblings as a hash state, and those to the right."""

    def __init__(self, left: bytes, right: bytes):
        self.state, self.rest = sha256(left), right

    def folded(self, child: bytes) -> bytes:
        state = self.state.copy()
        state.update(child)
        state.update(self.rest)
        return state.hexdigest().encode()


class Subtree:
    """Parents over neighbouring nodes: ``levels`` of them, or without a number all up to the tree's root."""

    def __init__(self, nodes: list[bytes], levels: int | None):
        self.levels: list[list[Parent]] = []
        while len(nodes) > 1 if levels is None else len(self.levels) < levels:
            self.levels.append([Parent(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)])
            nodes = [p.digest for p in self.levels[-1]]
        self.root = nodes[0]

    def way_up(self, at: int) -> list[tuple[Parent, int]]:
        """The parents above a node, each with the slot that leads to it."""
        steps = []
        for level in self.levels:
            at, slot = divmod(at, FANOUT)
            steps.append((level[at], slot))
        return steps


def ways_of_nodes(nodes: DataFrame, ways: DataFrame, levels: int) -> DataFrame:
    """tree, place, root, left and right for each of ``nodes`` (tree, place from 0, digest).

    ``left`` and ``right`` are the siblings at each level between the node and its tree's
    root; ``ways`` has them for the node's subtree.
    """

    def placed(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        way = above.to_pylist()[0]
        tree = Subtree(table["digest"].to_pylist(), None if way["alone"] else levels)
        steps = [tree.way_up(i) for i in range(table.num_rows)]
        left = [[p.left(slot) for p, slot in up] + way["left"] for up in steps]
        right = [[p.right(slot) for p, slot in up] + way["right"] for up in steps]
        root = pa.array([way["root"]] * table.num_rows, pa.binary())
        siblings = [pa.array(x, pa.list_(pa.binary())) for x in (left, right)]
        return pa.Table.from_arrays([table["tree"], table["place"], root, *siblings], ["tree", "place", "root", "left", "right"])

    pairs = in_parts(nodes, levels).groupBy("tree", "part").cogroup(ways.groupBy("tree", "part"))
    return pairs.applyInArrow(placed, "tree string, place long, root binary, left array<binary>, right array<binary>")


def in_parts(nodes: DataFrame, levels: int) -> DataFrame:
    """Add ``part``, the subtree that a node lies in."""
    return nodes.withColumn("part", F.floor(F.col("place") / FANOUT**levels))


def ways_to_root(nodes: DataFrame, levels: int) -> DataFrame:
    """tree, part, alone, root, left and right for each subtree of ``nodes``: its siblings up to the tree's root."""

    def built(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        digests = table["digest"].to_pylist()
        roots = [pa.array([Subtree(digests, n).root], pa.binary()) for n in (levels, None)]
        return pa.Table.from_arrays([table["tree"][:1], table["part"][:1], *roots], ["tree", "part", "inner", "whole"])

    parts = in_parts(nodes, levels).groupBy("tree", "part").applyInArrow(built, "tree string, part long, inner binary, whole binary")
    parts = staged(parts, "subtrees")
    parts = parts.join(parts.groupBy("tree").agg(F.count(F.lit(1)).alias("parts")), "tree")
    none = F.array().cast("array<binary>")
    single = parts.where("parts = 1").select("tree", "part", F.lit(True).alias("alone"), F.col("whole").alias("root"), none.alias("left"), none.alias("right"))
    rest = parts.where("parts > 1").select("tree", F.col("part").alias("place"), F.col("inner").alias("digest"))
    if rest.isEmpty():
        return single
    upper = ways_of_nodes(rest, ways_to_root(rest, levels), levels)
    return single.union(upper.select("tree", F.col("place").alias("part"), F.lit(False).alias("alone"), "root", "left", "right"))


def verified_documents(docs: DataFrame, found: dict[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """The manifest of ``docs``, and whether the documents as found now still belong to it.

    ``docs`` has the columns ``FIELDS``; ``found`` gives those that may have changed since.
    Returns doc_id, leaf, subroot (of its source), root, proof_sha256 (of all siblings,
    from the leaf up), folded_root (from the document as found) and verified. A task
    builds ``levels`` levels of a tree.
    """
    ship_library(docs.sparkSession)
    original = {name: F.col(name) for name in FIELDS}
    digests = [leaf_digest([*fields.values()]).cast("binary") for fields in (original, original | (found or {}))]
    tree = F.coalesce(F.concat(F.lit("."), "source"), F.lit(""))  # a null source comes first
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), digests[0].alias("digest"), digests[1].alias("found"))
    nodes = from_zero(rank_within(leaves, ["tree"], ["doc_id", "digest", "found"], "place"))
    ways = staged(ways_to_root(nodes.select("tree", "place", "digest"), levels), "ways")

    sources = ways.select(F.col("tree").alias("source"), F.col("root").alias("digest")).distinct().withColumn("tree", F.lit(""))
    sources = staged(from_zero(rank_within(sources, ["tree"], ["source"], "place")), "source-roots")
    roots = sources.drop("source")
    tops = ways_of_nodes(roots, ways_to_root(roots, levels), levels).select("place", F.col("root").alias("top"), F.col("left").alias("l"), F.col("right").alias("r"))
    tops = sources.select(F.col("source").alias("tree"), "place").join(tops, "place").drop("place")
    ways = ways.join(tops, "tree").select("tree", "part", "alone", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("left", "l").alias("left"), F.concat("right", "r").alias("right"))

    def folded(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        way = above.to_pylist()[0]
        tree = Subtree(table["digest"].to_pylist(), None if way["alone"] else levels)
        steps = [Step(left, right) for left, right in zip(way["left"], way["right"], strict=True)]
        beyond = b"".join(chain.from_iterable(zip(way["left"], way["right"], strict=True)))
        proofs, roots = [], []
        for i, node in enumerate(table["found"].to_pylist()):
            up = tree.way_up(i)
            if i % FANOUT == 0:  # the siblings of the parents are the same for all its children
                shared = b"".join(p.left(slot) + p.right(slot) for p, slot in up[1:]) + beyond
            proofs.append(sha256(b"".join([p.left(slot) + p.right(slot) for p, slot in up[:1]] + [shared])).hexdigest())
            for parent, slot in up:
                node = parent.folded(slot, node)
            for step in steps:
                node = step.folded(node)
            roots.append(node.decode())
        same = [pa.array([way[k].decode()] * table.num_rows) for k in ("subroot", "root")]
        return pa.Table.from_arrays([table["doc_id"], table["digest"].cast(pa.string()), *same, pa.array(proofs), pa.array(roots)], names)

    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
    pairs = in_parts(nodes, levels).groupBy("tree", "part").cogroup(ways.groupBy("tree", "part"))
    rows = pairs.applyInArrow(folded, "doc_id long, " + ", ".join(f"{x} string" for x in names[1:]))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def from_zero(ranked: DataFrame) -> DataFrame:
    return ranked.withColumn("place", F.col("place") - 1)
