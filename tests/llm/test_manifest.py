"""The manifest against trees hashed level by level."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from daybook.llm.manifest import verified_documents

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(fields):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])


def root_and_siblings(nodes):
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for i in below[k]:
                    siblings[i].append((nodes[run[0] : k], nodes[k + 1 : run[-1] + 1]))
        below = [[i for k in run for i in below[k]] for run in runs]
        nodes = [digest(*nodes[run[0] : run[-1] + 1]) for run in runs]
    return nodes[0], siblings


def manifest_of(rows, changed):
    sources = defaultdict(list)
    for r in rows:
        sources[r[1]].append((r[0] is not None, r[0] or 0, leaf(r), leaf(changed(r)), r[0]))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: root_and_siblings([x[2] for x in sorted(sources[s])]) for s in names}
    root, tops = root_and_siblings([trees[s][0] for s in names])
    found = []
    for s, top in zip(names, tops, strict=True):
        for x, siblings in zip(sorted(sources[s]), trees[s][1], strict=True):
            node = x[3]
            for left, right in siblings + top:
                node = digest(*left, node, *right)
            proof = digest(*[y for left, right in siblings + top for y in left + right])
            found.append((x[4], x[2], trees[s][0], root, proof, node, node == root))
    return sorted(found, key=str)


@pytest.mark.parametrize("levels", [1, 3])
def test_equals_trees_hashed_level_by_level(spark, levels):
    rows = [(i, "hot", "en", i, f"Text {i}") for i in range(300)]
    rows += [(i, f"s{i % 19}é", None, None, None if i % 3 else "") for i in range(1000, 1040)]
    rows += [(None, None, "en", 1, "No id"), (5, None, "en", 1, "Again"), (5, None, "en", 1, "Again"), (2000, "S", "de", 0, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4)
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    found = verified_documents(docs, {"text": changed}, levels=levels)
    wanted = manifest_of(rows, lambda r: (*r[:4], r[4].lower() if r[4] and r[0] is not None and r[0] % 5 == 0 else r[4]))
    assert sorted((tuple(r) for r in found.collect()), key=str) == wanted


def test_unchanged_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "en", 3, "One", "x")], SCHEMA)
    row = verified_documents(docs).first()
    assert row["verified"] and row["leaf"] == row["subroot"] == row["root"]
    assert verified_documents(docs.limit(0)).count() == 0
