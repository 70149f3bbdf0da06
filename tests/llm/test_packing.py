"""Packed sequences hold every token once, without padding."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from daybook.llm.packing import USED, nonnegative_least_squares, packed, packed_documents
from daybook.llm.word_ids import WordIds, treats_words_alone

RANDOM = np.random.default_rng(5)
SIZES = {
    "mixed": RANDOM.integers(1, 9000, 3000),
    "short": RANDOM.lognormal(5, 1, 4000).astype(int) + 1,
    "equal thirds": np.full(900, 1365),
    "just under a window": np.full(9, 4090),
    "whole windows": np.array([4096, 8192]),
    "one token": np.array([1]),
    "none": np.zeros(0, int),
}


@pytest.mark.parametrize("name", SIZES)
def test_every_token_has_one_place(name):
    sizes = SIZES[name]
    pieces, lengths = packed(sizes, 4096)
    taken, filled = [np.zeros(n, int) for n in sizes], [np.zeros(n, int) for n in lengths]
    for doc, start, length, sequence, offset in pieces.T.tolist():
        taken[doc][start : start + length] += 1
        filled[sequence][offset : offset + length] += 1
    assert all((x == 1).all() for x in taken + filled)
    assert all(n == 4096 or n & (n - 1) == 0 for n in lengths.tolist())


def test_most_short_documents_stay_whole():
    pieces, _ = packed(SIZES["short"], 4096)
    assert np.mean(np.bincount(pieces[0])[SIZES["short"] <= 4096] == 1) > 0.7


def test_least_squares_recover_numbers_of_recipes():
    wanted = np.zeros(USED.shape[1])
    wanted[[3, 70, 900]] = [5, 2, 9]
    found = nonnegative_least_squares(USED, USED @ wanted)
    assert (found >= 0).all()
    assert np.allclose(USED @ found, USED @ wanted, atol=1e-6)


TEXTS = ["Made-up words, 12 of them!", None, "", "it's  two\tspaces\nand　a wide one", "a" * 3000 + " b" * 9000, "x <|endoftext|> Y", "X <|EndOfText|>. Y", "It's Odd..., isn't it? No.1, e,g. ΑΣ. Ω, a,\u0301 b", "Made-up words, 12 of them!"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_hold_the_ids_of_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, start long").repartition(2)
    rows = packed_documents(docs, path, end_id=2).collect()
    tokenizer, found = Tokenizer.from_file(path), defaultdict(dict)
    for r in rows:
        found[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["length"] == len(r["ids"]) // 4
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [x for start in sorted(found[i]) for x in found[i][start]] == ids
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]


def test_empty_table_packs_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0


def test_only_tokenizers_that_drop_white_space_treat_words_alone():
    kinds = {name: treats_words_alone(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).to_str()) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")}
    assert kinds == {"word_bpe_49k.json": True, "byte_bpe_50k.json": False}


def test_words_of_known_runs_skip_the_tokenizer(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = ["naïve", "Été", "größe,", "a1b22", "x_y-3$", "it's", "<b>", "漢"]  # made up
    table, asked = WordIds(path), []
    library = {w.encode(): ids for w, ids in zip(words, table.encoded([w.encode() for w in words]), strict=True)}
    encoded = table.encoded
    monkeypatch.setattr(table, "encoded", lambda texts: asked.extend(texts) or encoded(texts))
    assert table.encoded_words(list(library)) == library
    assert asked == [b"it's", b"<b>", "漢".encode()]
