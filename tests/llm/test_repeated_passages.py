"""Repeated passages against a brute-force search over made-up texts."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from daybook.llm.repeated_bytes import SuffixRuns, decoded_run, front_coded, merged, without_repeated_bytes
from daybook.llm.repeated_words import without_repeated_words


def made_up_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    base = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 4))) for _ in range(400)]
    rows: list[tuple[int | None, str | None]] = []
    for _ in range(80):
        words: list[str] = []
        for _ in range(rng.randint(0, 4)):
            start = rng.randint(0, 380)
            words += base[start : start + rng.randint(1, 90)]
            if rng.random() < 0.5:
                words += [rng.choice("xyz")] * rng.randint(0, 70)
        rows.append((rng.randint(0, 10**6), " ".join(words)))
    return rows + rows[:3] + [(5, None), (6, ""), (7, "q" * 5000), (None, " ".join(base[:120]))]


def brute_force(rows, window, split, join, earlier_only):
    last = 1 << 63
    places = defaultdict(list)
    texts = [(last if i is None else i, split((t or "").encode())) for i, t in rows]
    for i, symbols in texts:
        for k in range(len(symbols) - window + 1):
            places[tuple(symbols[k : k + window])].append(i)
    out = []
    for i, symbols in texts:
        gone = [False] * len(symbols)
        for k in range(len(symbols) - window + 1):
            found = places[tuple(symbols[k : k + window])]
            if min(found) < i if earlier_only else len(found) > 1:
                gone[k : k + window] = [True] * window
        runs = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(symbols), sum(gone), runs, join([s for s, g in zip(symbols, gone, strict=True) if not g])))
    return sorted(out)


@pytest.mark.parametrize(
    ("remove", "window", "split", "join", "earlier_only"),
    [(without_repeated_words, 50, bytes.split, b" ".join, True), (without_repeated_bytes, 200, bytes, bytes, False)],
)
def test_removes_what_brute_force_removes(spark, remove, window, split, join, earlier_only):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, key int")
    got = sorted((1 << 63 if r[0] is None else r[0], *r[1:4], bytes(r[4])) for r in remove(docs).collect())
    expected = brute_force(rows, window, split, join, earlier_only)
    assert got == expected
    assert sum(r[2] for r in expected) > 1000
    assert remove(docs.limit(0)).count() == 0


def test_loser_tree_merges_runs_with_their_common_prefixes():
    rng = random.Random(1)
    runs = [sorted("".join(rng.choice("ab") for _ in range(rng.randint(1, 12))).encode() for _ in range(n)) for n in (40, 1, 0, 25, 7)]
    coded = [front_coded([(s, b"", [i]) for s in run]) for i, run in enumerate(runs)]
    out = list(merged([decoded_run(*c) for c in coded]))
    strings = [s for s, *_ in out]
    assert strings == sorted(s for run in runs for s in run)
    for before, (s, _, _, shared) in zip([b"", *strings], out, strict=False):
        n = next((k for k, (a, b) in enumerate(zip(before, s, strict=False)) if a != b), min(len(before), len(s)))
        assert shared == n


def test_segments_of_bytes_are_matched_in_small_groups():
    """Their window hashes take many times the memory of the segments."""
    rng = random.Random(1)
    places = {(i, 0, rng.randbytes(300)): [i, i, 0, i + 1, i + 1, 0] for i in range(20_000)}
    runs = SuffixRuns(1, 200)
    groups = list(runs.received(iter(list(runs.sent(places)))))
    assert {s for g in groups for s in g} == {segment for _, _, segment in places}
    assert max(sum(map(len, g)) for g in groups) < 3 << 20


def test_runs_of_segments_are_sent_compressed():
    rng = random.Random(1)
    segments = ["".join(rng.choice("abcdefgh") for _ in range(300)).encode() for _ in range(1000)]  # 3 bits a letter
    data, _ = front_coded([(s, b"", [i]) for i, s in enumerate(sorted(segments))])
    assert len(data) < 300_000 / 2
