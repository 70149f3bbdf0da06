"""Passages that stand in several places: the work that both substring operators share.

A passage is a window of a fixed number of symbols (words or bytes). Two equal
windows have the same anchor, the run of ``ANCHOR`` symbols with the smallest
hash in it. So texts are cut into segments, each holding the windows with one
anchor, and only segments with the same anchor need to meet:

1. every task hashes the anchors of its texts, and Spark counts them;
2. a bitmap of fixed size marks the anchors found more than once;
3. segments with a marked anchor go to the shard of their anchor, once for all
   equal segments of an Arrow batch;
4. a matcher finds the windows that stand in several segments of the shard;
5. the ranges found are joined to the texts.

The bitmap lets all repeated anchors pass and, as it fills up, others too; that
costs time but never changes a result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from daybook.llm.batches import slices
from daybook.session import ship_library

MARKS = 27  # bits of an anchor's hash that pick its place in the bitmap, which takes 16 MB
SHARD_BYTES = 16 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

#: Segments of a text by anchor hash, with the anchor's place in the segment; each has its places (key, owner, start) in turn.
Places = dict[tuple[int, int, bytes], list[int]]
#: Takes distinct segments, their numbers of places and smallest owners to spans of repeated windows by segment.
Matcher = Callable[[list[bytes], np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]]
ROWS = ["shard", "data", "places"]


class WordHashes(dict[bytes, int]):
    """Hashes by word, kept for the next texts of the worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        value = xxh3_64_intdigest(word)
        if len(word) <= 40:
            self[word] = value
        return value


_words = WordHashes()


class Words:
    """Texts as words between ASCII white space."""

    anchor = 16
    joint = b" ".join

    @staticmethod
    def split(text: bytes) -> list[bytes]:
        return text.split()

    @staticmethod
    def hashes(symbols: list[bytes]) -> np.ndarray:
        return np.fromiter(map(_words.__getitem__, symbols), np.uint64, len(symbols))


class Bytes:
    """Texts as UTF-8 bytes."""

    anchor = 32
    joint = bytes

    @staticmethod
    def split(text: bytes) -> bytes:
        return text

    @staticmethod
    def hashes(symbols: bytes) -> np.ndarray:
        return np.frombuffer(symbols, np.uint8).astype(np.uint64) + np.uint64(1)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` symbols from each position, by doubling."""
    done, out, size, part = 0, None, 1, hashes
    while True:
        if length & size:
            tail = part[done:]
            out = tail if out is None else _mixed(out[: len(tail)], tail)
            done += size
        size *= 2
        if size > length:
            return out[: max(0, len(hashes) - length + 1)]
        part = _mixed(part[: max(0, len(part) - size // 2)], part[size // 2 :])


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    out = first * _FACTOR
    out += second
    out ^= out >> np.uint64(32)
    out *= _FACTOR
    out ^= out >> np.uint64(29)
    return out


def anchored(hashes: np.ndarray, window: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start of each segment, where its anchor stands, and the anchor's hash."""
    runs = run_hashes(hashes, length)
    span = window - length + 1
    if len(runs) < span:
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros(0, np.uint64)
    low = np.uint64(0xFFFFFFFF)
    least = (runs & ~low) | np.arange(len(runs), dtype=np.uint64)  # of equal hashes the first counts
    size = 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if span > size:
        least = np.minimum(least[: len(least) - span + size], least[span - size :])
    at = (least & low).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return first, np.append(first[1:], len(at)) - 1, at[first], runs[at[first]]


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for x in batch.column("text"):
        yield x.as_py() or b""


def marked_anchors(docs: DataFrame, kind: type, window: int) -> np.ndarray:
    """The bitmap of anchors found more than once."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [anchored(kind.hashes(kind.split(t)), window, kind.anchor)[-1] for t in _texts(batch)]
            values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *each]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["anchor", "n"])

    repeated = docs.select("text").mapInArrow(found, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    place = F.shiftrightunsigned("anchor", 64 - MARKS)
    # 64 places to a row: at most 2 ** (MARKS - 6) rows reach the driver.
    rows = repeated.groupBy(F.shiftright(place, 6).cast("int").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(anchor, %d) & 63 as int))" % (64 - MARKS))).alias("bits"))
    table = rows.toArrow()
    marks = np.zeros(1 << (MARKS - 6), np.int64)
    marks[table["at"].to_numpy()] = table["bits"].to_numpy()
    return marks.view(np.uint64)


class AnchorRows:
    """Sends each segment as a row of its own to the shard of its anchor."""

    documents = 10_000  # whose segments are in memory at once

    @staticmethod
    def sent(places: Places) -> Iterator[tuple[int, bytes, list[int]]]:
        for (anchor, _, segment), where in places.items():
            yield anchor, segment, where

    @staticmethod
    def received(rows: Iterator[tuple[int, bytes, list[int]]]) -> Iterator[dict[bytes, list[int]]]:
        """Distinct segments with their places, in groups of whole anchors of about SHARD_BYTES."""
        shard: dict[bytes, list[int]] = defaultdict(list)
        size, before = 0, None
        for anchor, segment, where in rows:
            if anchor != before and size >= SHARD_BYTES:
                yield shard
                shard, size = defaultdict(list), 0
            before = anchor
            shard[segment] += where
            size += len(segment) + 8 * len(where)
        yield shard


def repeated_spans(docs: DataFrame, kind: type, window: int, exchange, matcher: Matcher, earlier_only: bool) -> DataFrame:
    """Spans of repeated windows: key, spans (first and last window start, in turn).

    ``docs`` has key, owner and text (binary). A window counts as repeated if it
    stands elsewhere too or, with ``earlier_only``, in a text with a smaller owner.
    """
    shared = docs.sparkSession.sparkContext.broadcast(marked_anchors(docs, kind, window))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for batch in slices(batches, exchange.documents):
            places: Places = defaultdict(list)
            for key, owner, text in zip(batch.column("key").to_pylist(), batch.column("owner").to_pylist(), _texts(batch), strict=True):
                symbols = kind.split(text)
                found = anchored(kind.hashes(symbols), window, kind.anchor)
                place = found[-1] >> np.uint64(64 - MARKS)
                kept = np.flatnonzero((marks[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1))
                for i, j, at, anchor in zip(*(x[kept].astype(np.int64).tolist() for x in found), strict=True):
                    places[anchor, at - i, kind.joint(symbols[i : j + window])] += (key, owner, i)
            rows = list(exchange.sent(places))
            columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.int64(), pa.binary(), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays(columns, ROWS)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for shard in exchange.received(rows):
            found: dict[int, list[int]] = defaultdict(list)
            segments = list(shard)
            places = [np.array(shard[s], np.int64).reshape(-1, 3) for s in segments]
            if not segments:
                continue
            for at, spans in matcher(segments, np.array([len(x) for x in places]), np.array([x[:, 1].min() for x in places])):
                for key, owner, start in places[at].tolist():
                    own = spans[spans[:, 2] < owner, :2] if earlier_only else spans[:, :2]
                    found[key] += (own + start).ravel().tolist()
            columns = [pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "spans"])

    last = (1 << 63) - 1
    rows = docs.select("key", F.coalesce("owner", F.lit(last)).alias("owner"), "text").mapInArrow(cut, "shard long, data binary, places array<long>")
    found = rows.repartition("shard").sortWithinPartitions("shard").mapInArrow(match, "key long, spans array<long>")
    return found.groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def covered(spans: list[int] | None, window: int, n: int) -> np.ndarray:
    """Which of ``n`` symbols lie in a window of the spans."""
    steps = np.zeros(n + 1, np.int64)
    if spans:
        pairs = np.array(spans, np.int64).reshape(-1, 2)
        np.add.at(steps, pairs[:, 0], 1)
        np.add.at(steps, pairs[:, 1] + window, -1)
    return np.cumsum(steps[:-1]) > 0


def spans_of(repeated: np.ndarray, number: np.ndarray, at: np.ndarray, least: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Join neighbouring repeated windows to spans.

    For every window, in order: whether it is repeated, the segment it lies in,
    where it starts there, and the smallest owner of its places.
    """
    kept = np.flatnonzero(repeated)
    if not len(kept):
        return
    number, at, least = number[kept], at[kept], least[kept]
    new = np.ones(len(kept), bool)
    new[1:] = (number[1:] != number[:-1]) | (at[1:] != at[:-1] + 1) | (least[1:] != least[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(kept)) - 1
    spans = np.stack([at[first], at[last], least[first]], axis=1)
    owners = number[first]
    edges = np.flatnonzero(np.diff(owners, prepend=-1))
    for i, j in zip(edges.tolist(), [*edges[1:].tolist(), len(owners)], strict=True):
        yield int(owners[i]), spans[i:j]


def hash_matcher(kind: type, window: int) -> Matcher:
    """Finds equal windows by their hashes."""

    def match(segments: list[bytes], counts: np.ndarray, owners: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        parts = [run_hashes(kind.hashes(kind.split(s)), window) for s in segments]
        sizes = np.array([len(x) for x in parts])
        number = np.repeat(np.arange(len(parts)), sizes)
        at = np.arange(len(number)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        _, group = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.bincount(group, counts[number])
        least = np.full(len(total), np.iinfo(np.int64).max)
        np.minimum.at(least, group, owners[number])
        yield from spans_of(total[group] > 1, number, at, least[group])

    return match


def without_repeats(docs: DataFrame, kind: type, window: int, exchange, matcher: Matcher, earlier_only: bool) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n, n_removed, n_spans (removed runs), kept (the rest, binary)."""
    ship_library(docs.sparkSession)
    body = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.xxhash64("doc_id", body).alias("key"), F.col("doc_id").cast("long").alias("owner"), body.alias("text"))
    spans = repeated_spans(rows, kind, window, exchange, matcher, earlier_only).withColumnRenamed("key", "found")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            done = []
            for text, found in zip(_texts(batch), batch.column("spans").to_pylist(), strict=True):
                symbols = kind.split(text)
                gone = covered(found, window, len(symbols))
                kept = kind.joint(compress(symbols, (~gone).tolist()) if found else symbols)
                done.append((len(symbols), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), kept))
            columns = [pa.array([r[i] for r in done], k) for i, k in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("owner"), *columns], ["doc_id", "n", "n_removed", "n_spans", "kept"])

    # Spans unpack to many times their size, so they are never broadcast.
    joined = rows.join(spans.hint("merge"), F.col("key") == F.col("found"), "left").select("owner", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n long, n_removed long, n_spans long, kept binary")
