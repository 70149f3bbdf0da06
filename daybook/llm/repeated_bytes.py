"""Substring duplicates by bytes: a merge sort of suffixes that never compares a known prefix twice.

The suffixes that start at anchors are sorted. Each task sorts its own into runs
and front-codes them: of a suffix only the part is sent that differs from the
one before, and the run is compressed. A shard merges its runs with a loser tree. Each suffix at the front
of a run knows how many bytes it shares with the last one taken, so most
comparisons are between two numbers, and others begin behind the shared bytes.

In the merged order the neighbours of a suffix share the longest prefix with it.
Where that, with the bytes in front of the anchor, can't fill a window, the
segment is done; equal windows of the others are found by their hashes.

Strings are judged on the input: a byte goes if a string of ``window`` bytes
that covers it also starts anywhere else, in the same document or in a repeated
row too. Defined results: a null text is empty. What stays may cut a character
in two, so it is binary. An empty table gives an empty result, and other columns
are ignored.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, groupby

from pyspark.sql import DataFrame

from daybook.llm.repeats import SHARD_BYTES, Bytes, Places, hash_matcher, without_repeats

#: Bytes of segments that are matched at once. A window starts at nearly every byte, and its hashes take 40 times its room.
GROUP_BYTES = SHARD_BYTES // 8
ENTRY = struct.Struct("<IIII")  # shared bytes, own bytes, bytes in front of the anchor, numbers of its places

#: A suffix, the bytes in front of it, its places, and how many bytes it shares with the one before.
Suffix = tuple[bytes, bytes, list[int], int]


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    while end - known > 1:
        middle = (known + end) // 2
        if a[known:middle] == b[known:middle]:
            known = middle
        else:
            end = middle
    return known


def front_coded(run: list[tuple[bytes, bytes, list[int]]]) -> tuple[bytes, list[int]]:
    """A sorted run as one compressed string, and the places of its suffixes in turn."""
    parts, places, before = [], [], b""
    for suffix, front, where in run:
        n = shared_prefix(before, suffix)
        parts += (ENTRY.pack(n, len(suffix) - n, len(front), len(where)), suffix[n:], front)
        places += where
        before = suffix
    return zlib.compress(b"".join(parts), 1), places


def decoded_run(data: bytes, places: list[int]) -> Iterator[Suffix]:
    """The suffixes of a front-coded run."""
    at, spot, suffix, data = 0, 0, b"", zlib.decompress(data)
    while at < len(data):
        n, own, front, count = ENTRY.unpack_from(data, at)
        at += ENTRY.size
        suffix = suffix[:n] + data[at : at + own]
        at += own + front
        yield suffix, data[at - front : at], places[spot : spot + count], n
        spot += count


def merged(runs: list[Iterator[Suffix]]) -> Iterator[Suffix]:
    """Merge sorted runs with a loser tree; each suffix comes with the bytes it shares with the one before."""
    n = len(runs)
    heads = [next(r, None) for r in runs]
    shared = [0] * n  # with the suffix taken last, which has beaten all on its way up

    def contest(i: int, j: int) -> tuple[int, int]:
        """Winner and loser of two runs."""
        if heads[i] is None or heads[j] is None:
            return (j, i) if heads[i] is None else (i, j)
        if shared[i] != shared[j]:
            return (i, j) if shared[i] > shared[j] else (j, i)
        a, b = heads[i][0], heads[j][0]
        common = shared_prefix(a, b, shared[i])
        if b[common : common + 1] < a[common : common + 1]:
            i, j = j, i
        shared[j] = common
        return i, j

    winners, losers = [0] * n + list(range(n)), [0] * n
    for node in range(n - 1, 0, -1):
        winners[node], losers[node] = contest(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    while head := heads[winner]:
        yield *head[:3], shared[winner]
        heads[winner] = head = next(runs[winner], None)
        shared[winner] = head[3] if head else 0
        node = (winner + n) // 2
        while node:
            winner, losers[node] = contest(winner, losers[node])
            node //= 2


class SuffixRuns:
    """Sends the segments of some documents as one front-coded run for each shard."""

    documents = 2500

    def __init__(self, shards: int, window: int):
        self.shards, self.window = shards, window

    def sent(self, places: Places) -> Iterator[tuple[int, bytes, list[int]]]:
        runs: dict[int, list[tuple[bytes, bytes, list[int]]]] = defaultdict(list)
        for (anchor, at, segment), where in places.items():
            runs[anchor % self.shards].append((segment[at:], segment[:at], where))
        for shard, run in runs.items():
            run.sort()
            yield shard, *front_coded(run)

    def received(self, rows: Iterator[tuple[int, bytes, list[int]]]) -> Iterator[dict[bytes, list[int]]]:
        """Segments that may hold a repeated window, in groups of whole anchors of about GROUP_BYTES."""
        kept: dict[bytes, list[int]] = defaultdict(list)
        size = 0
        for _, runs in groupby(rows, key=lambda r: r[0]):
            before: Suffix = (b"", b"", [], 0)
            for suffix in chain(merged([decoded_run(data, places) for _, data, places in runs]), [(b"", b"", [], 0)]):
                _, front, where, common = before
                if len(where) > 3 or max(common, suffix[3]) + len(front) >= self.window:
                    kept[front + before[0]] += where
                    size += len(front) + len(before[0]) + 8 * len(where)
                if size >= GROUP_BYTES and suffix[3] < Bytes.anchor:
                    yield kept
                    kept, size = defaultdict(list), 0
                before = suffix
        yield kept


def without_repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove strings of ``window`` bytes or more that stand elsewhere too.

    Returns doc_id, n (bytes), n_removed, n_spans (maximal removed runs) and kept (the other bytes).
    """
    shards = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return without_repeats(docs, Bytes, window, SuffixRuns(shards, window), hash_matcher(Bytes, window), earlier_only=False)
