"""Near duplicates and components against brute force over made-up texts."""

from __future__ import annotations

import random

from collections import defaultdict
from itertools import combinations

import numpy as np

from pyspark.sql import functions as F

from daybook.llm import components
from daybook.llm.near_duplicates import block_links, near_duplicates, ngrams, one_of_each_group, possible_links, rare_first_keys, sets_near_other_blocks


def made_up_texts() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts: list[list[str]] = []
    for _ in range(20):
        texts.append([rng.choice(words) for _ in range(rng.choice([3, 8, 30, 120, 400]))])
        for _ in range(rng.randint(0, 12)):
            copy = list(rng.choice(texts[-3:]))
            for _ in range(rng.randint(0, max(1, len(copy) // 25))):
                k = rng.randrange(len(copy) + 1)
                copy[k : k + rng.randint(0, 2)] = [rng.choice(words)] * rng.randint(0, 3)
            texts.append(copy)
    rows = [(i * 7 % 1000, " ".join(t).upper() if i % 9 == 0 else "\n".join(t)) for i, t in enumerate(texts)]
    return rows + [(2001, None), (2002, ""), (2003, " \t")]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((i, len(s), smallest[g]) for (i, _), s, g in zip(rows, sets, group, strict=True))


def test_components_equal_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    expected = brute_force(rows)
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == expected
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, _, c in expected})


def test_clusters_split_into_blocks_keep_all_links(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicates(docs, block_sets=2).collect()) == brute_force(rows)


def test_frequent_passages_do_not_tie_clusters(spark):
    # Made-up sets: 400 pairs of near copies. Each set has a quarter of its own pair's n-grams and three
    # quarters from one of 40 passages, so that a passage is in some 20 sets, but in few of any batch.
    rng = np.random.default_rng(4)
    passages = rng.integers(0, 1 << 64, (40, 90), np.uint64)
    own = rng.integers(0, 1 << 64, (400, 40), np.uint64)
    sets = [np.sort(np.concatenate([own[i // 2][i % 2 :], passages[i // 2 % 40]])) for i in range(800)]
    rows = [(i, bytearray(s.tobytes())) for i, s in enumerate(sets)]
    keys = rare_first_keys(spark.createDataFrame(rows, "node long, grams binary").repartition(50)).collect()
    holders = defaultdict(set)
    for key, node in keys:
        holders[key].add(node // 2)
    assert {node for _, node in keys} == {*range(800)}
    assert all(len(pairs) == 1 for pairs in holders.values())


def test_large_family_meets_in_few_pairs_of_blocks(spark):
    # A made-up family of 600 sets in 3 blocks, no two linked, that all share 100 n-grams.
    placed = spark.range(600).selectExpr("id node", "id component", "id % 3 block")
    keys = spark.range(600).selectExpr("explode(sequence(1, 100)) key", "id node").selectExpr("cast(key as long) key", "node")
    near = sets_near_other_blocks(keys, placed)
    assert near.count() == 600 * 3
    assert near.select("pair").distinct().count() == 6


def test_family_around_the_limit_split_into_blocks(spark):
    # Made-up near copies of one text, changed so much that some are linked and some are not.
    rng = random.Random(8)
    text = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(150):
        copy = list(text)
        for _ in range(rng.randint(1, 6)):
            copy[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    expected = brute_force(rows)
    assert 5 < len({c for _, _, c in expected}) < 100
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicates(docs, block_sets=20).collect()) == expected


def test_sets_that_only_share_passages_stay_in_their_blocks(spark):
    # Made-up documents, each of three passages out of eleven: any two share two passages at most.
    rng = random.Random(2)
    passages = [" ".join(rng.choice("abcdefghij") * 3 + str(rng.randrange(999)) for _ in range(100)) for _ in range(11)]
    texts = [" ".join(chosen) for chosen in combinations(passages, 3)]
    texts += [t + " more" for t in texts[:5]]  # these are linked to another
    rows = [(i, ngrams(t.encode())) for i, t in enumerate(texts)]
    sets = spark.createDataFrame([(i, bytearray(g.tobytes())) for i, g in rows], "node long, grams binary")
    keys = spark.createDataFrame([(int(k) - (1 << 63), i) for i, g in rows for k in g[:80]], "key long, node long")
    near = sets_near_other_blocks(keys, sets.select("node", F.col("node").alias("component"), (F.col("node") % 16).alias("block")))
    assert near.count() > 1000
    assert {r["node"] for r in possible_links(near, sets).collect()} == {*range(5), *range(165, 170)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_links_of_a_block_are_components_without_further_rounds(spark, monkeypatch):
    # Each made-up set shares 90 of 100 n-grams with the next, so only neighbours are linked.
    rows = [(1, 50 - i, 50 - i, np.arange(10 * i, 10 * i + 100, dtype=np.uint64).tobytes()) for i in range(30)]
    links = block_links(spark.createDataFrame(rows, "block long, node long, component long, grams binary"))
    written = []
    monkeypatch.setattr(components, "staged", lambda df, name, write=components.staged: written.append(name) or write(df, name))
    assert sorted(tuple(r) for r in components.connected(links).collect()) == [(node, 21) for node in range(22, 51)]
    assert written == ["links"]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i * 37 % 101, (i + 1) * 37 % 101) for i in range(100)] + [(200, 201), (201, 200), (300, 300)], "a long, b long")
    assert sorted(tuple(r) for r in components.connected(edges).collect()) == [(node, 0) for node in range(1, 101)] + [(201, 200)]
