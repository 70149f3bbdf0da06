"""Packing documents into training sequences by non-negative least squares.

Each task packs the documents that it reads, a block at a time:

1. A document of more than a window fills whole windows; its rest and the shorter
   documents are counted by length, in steps of ``STEP`` tokens.
2. A recipe is a set of up to ``DEPTH`` lengths that fill one window. Non-negative
   least squares finds how often to use each so that all recipes together come
   closest to the counted lengths. The numbers are rounded and the recipes
   carried out while documents last.
3. The documents left over are cut to fill the small gaps that rounding lengths up
   has left, then further windows. The end of a block is split into sequences
   whose lengths are powers of two, which need no padding.

So no sequence has padding, and most documents of up to a window stay whole.
No text is shuffled, and a task holds the ids of one block.

Defined results: a null or empty text is the end id alone. Rows that repeat
another are packed each, and an empty table gives an empty result. Other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.word_ids import word_ids
from daybook.session import ship_library, staged

STEPS = 64  # lengths that a window is divided into
DEPTH = 4
BLOCK_TOKENS = 1 << 22
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def fillings(total: int, depth: int, most: int) -> Iterator[tuple[int, ...]]:
    """The ways to write ``total`` as a sum of up to ``depth`` falling numbers of at most ``most``."""
    if total == 0:
        yield ()
    elif depth:
        for first in range(min(total, most), -(-total // depth) - 1, -1):
            for rest in fillings(total - first, depth - 1, first):
                yield (first, *rest)


RECIPES = list(fillings(STEPS, DEPTH, STEPS - 1))
#: How many pieces of each length a recipe takes.
USED = np.array([np.bincount(r, minlength=STEPS + 1) for r in RECIPES], float).T


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least ``|a x - b|``, by active sets."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[active] = 0
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (trial <= 0)
            if not low.any():
                break
            step = (x[low] / np.maximum(x[low] - trial[low], 1e-300)).min()
            x += step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
        x = trial
    return x


def by_recipes(lengths: np.ndarray, window: int) -> tuple[np.ndarray, int]:
    """The sequence of each length, or -1 where none of the recipes took it, and the number of sequences."""
    size = -(-lengths * STEPS // window)
    order = np.argsort(size, kind="stable")
    counts = np.bincount(size, minlength=STEPS + 1)
    first = np.cumsum(counts) - counts
    sequence, done = np.full(len(lengths), -1), 0
    times = np.rint(nonnegative_least_squares(USED, counts.astype(float))).astype(int)
    for i in np.argsort(-times, kind="stable")[: np.count_nonzero(times)]:
        needed = USED[:, i].astype(int)
        n = min(times[i], (counts[needed > 0] // needed[needed > 0]).min())
        for part in RECIPES[i]:
            sequence[order[first[part] : first[part] + n]] = np.arange(done, done + n)
            first[part] += n
            counts[part] -= n
        done += n
    alone = order[size[order] == STEPS]
    alone = alone[sequence[alone] < 0]
    sequence[alone] = np.arange(done, done + len(alone))
    return sequence, done + len(alone)


def packed(sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces (document, start, length, sequence, offset) of documents with these sizes, and the sequences' lengths."""
    whole, rest = np.divmod(sizes, window)
    full = np.repeat(np.arange(len(sizes)), whole)
    part = np.arange(len(full)) - np.repeat(np.cumsum(whole) - whole, whole)
    pieces = [np.stack([full, part * window, np.full_like(full, window), np.arange(len(full)), np.zeros_like(full)])]
    docs = np.flatnonzero(rest)
    length = rest[docs]
    sequence, n = by_recipes(length, window)
    used = np.bincount(sequence[sequence >= 0], length[sequence >= 0], n).astype(int)
    # The last sequences are taken apart where the documents left over can't fill all gaps.
    short = (window - used).sum() - length[sequence < 0].sum()
    if short > 0:
        n -= int(np.searchsorted(np.cumsum(np.full(n, window)), short) + 1)
        sequence[sequence >= n] = -1
        used = used[:n]
    kept = np.flatnonzero(sequence >= 0)
    kept = kept[np.argsort(sequence[kept], kind="stable")]
    ends = np.cumsum(length[kept])
    base = np.cumsum(used) - used
    offset = ends - length[kept] - base[sequence[kept]]
    pieces.append(np.stack([docs[kept], whole[docs[kept]] * window, length[kept], sequence[kept] + len(full), offset]))
    # What is left is one stream of tokens, cut where a document or a room ends.
    left = np.flatnonzero(sequence < 0)
    left = left[np.argsort(-length[left], kind="stable")]
    gaps = window - used
    more, tail = divmod(int(length[left].sum() - gaps.sum()), window)
    ends_of_block = [1 << k for k in range(tail.bit_length() - 1, -1, -1) if tail >> k & 1]
    new = np.array([window] * more + ends_of_block, int)
    rooms = np.concatenate([gaps, new])
    doc_ends, room_ends = np.cumsum(length[left]), np.cumsum(rooms)
    cuts = np.unique(np.concatenate([doc_ends, room_ends, np.zeros(1, int)]))
    at, size = cuts[:-1], np.diff(cuts)
    doc, room = np.searchsorted(doc_ends, at, "right"), np.searchsorted(room_ends, at, "right")
    start = at - (doc_ends - length[left])[doc] + (whole[docs[left]] * window)[doc]
    filled = np.concatenate([used, np.zeros(len(new), int)])
    pieces.append(np.stack([docs[left][doc], start, size, room + len(full), at - (room_ends - rooms)[room] + filled[room]]))
    return np.concatenate(pieces, axis=1), np.concatenate([np.full(len(full) + n, window), new])


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = 4096) -> DataFrame:
    """Pieces of documents (doc_id, text) with their place in a sequence: doc_id, start, length, doc_tokens, sequence_id, offset, ids.

    ``tokenizer`` is the path of a tokenizers file on every worker. ``end_id`` closes
    each document, and ``ids`` are packed as little-endian 32-bit numbers.
    Sequence ids are unique but not consecutive. The result is written once, so a
    repeated task can't pack documents in two ways.
    """
    ship_library(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def pack(ids: list[tuple[int | None, bytes]], first: int) -> tuple[pa.RecordBatch, int]:
        sizes = np.array([len(x) // 4 for _, x in ids])
        pieces, lengths = packed(sizes, window)
        doc, start, length, sequence, offset = pieces[:, np.lexsort((pieces[4], pieces[3]))]
        parts = [ids[d][1][4 * s : 4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
        numbers = [start, length, sizes[doc], sequence + first, offset]
        columns = [pa.array([ids[d][0] for d in doc.tolist()], pa.int64()), *(pa.array(x, pa.int64()) for x in numbers), pa.array(parts, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names), len(lengths)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(tokenizer)
        first = TaskContext.get().partitionId() << 33
        block, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                block.append((doc_id, table(text.as_py() or b"") + end))
                size += len(block[-1][1]) // 4
                if size >= BLOCK_TOKENS:
                    done, n = pack(block, first)
                    yield done
                    block, size, first = [], 0, first + n
        if block:
            yield pack(block, first)[0]

    names = [x.split()[0] for x in SCHEMA.split(", ")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return staged(texts.mapInArrow(rows, SCHEMA), "packed")
