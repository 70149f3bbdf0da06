"""Token counts and piece ids against the libraries, over made-up texts with odd characters."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daybook.llm.jobs import tokenizer_file
from daybook.llm.piece_codec import decoded, encoded, round_trip_digests
from daybook.llm.token_counts import WordLengths, token_counts, vocabulary_words

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")

PARTS = ["a", "B", "the", " ", "  ", "\n", "\t", "▁", "é", "é", " ", "\x1c", "漢", "<|endoftext|>", "</s>", "<s>", "Σ", "İ", "'s", "12", "\x00", "😀", "."]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12))) for _ in range(1500)]
    return [*made, " ", "", "a ", " a", "x" * 5000, None]


@pytest.mark.parametrize(("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_token_counts_equal_the_library(spark, texts, name, by_word):
    from tokenizers import Tokenizer

    path = tokenizer_file(name)
    assert WordLengths(path, {}).by_word == by_word
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r for r in token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, limit=5).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert tuple(got[i]) == (i, len((text or "").encode()), n, n > 5), text


def test_words_are_not_shuffled(spark):
    counts = token_counts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), tokenizer_file("word_bpe_49k.json"))
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()


def test_token_counts_read_no_text_before_they_are_asked_for(spark):
    unreadable = spark.range(3).selectExpr("id AS doc_id", "cast(raise_error('read') AS string) AS text")
    assert token_counts(unreadable, tokenizer_file("word_bpe_49k.json")).columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]


def test_vocabulary_words_are_whole_words():
    from tokenizers import Tokenizer

    words = vocabulary_words(Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")))
    assert {b"the", b"serendipity"} <= words
    assert b"rendous</w>" not in words and b"miff" not in words


def test_piece_ids_and_decoded_texts_equal_the_library(spark, texts):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    digest = lambda text: sha256(text.encode()).hexdigest()
    digests = {r["doc_id"]: tuple(r)[1:] for r in round_trip_digests(docs, path).collect()}
    for row in decoded(encoded(docs, path), path).collect():
        ids = library.encode(row["text"] or "")
        assert row["ids"] == ids, row["text"]
        assert row["decoded"] == (library.decode(ids) or "")
        assert digests[row["doc_id"]] == (len(ids), digest(",".join(map(str, ids))), digest(row["decoded"]))


def test_piece_ids_can_be_put_in_the_order_of_the_mix(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "concat('s', id % 3) AS source", "repeat('a b ', 1 + id % 50) AS text")
    in_order = corpus_pipeline.in_target_mix(spark, docs, "").collect()
    shuffled = spark.createDataFrame(in_order).repartition(7, "doc_id")  # files come back in any order
    got = corpus_pipeline.as_piece_ids(spark, shuffled, "").orderBy("slot", F.xxhash64("doc_id")).collect()
    assert [r["doc_id"] for r in got] == [r["doc_id"] for r in in_order]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert encoded(none, tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_piece_ids_leave_the_worker_in_small_batches(spark, monkeypatch):
    taken = []
    docs = spark.createDataFrame([], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda rows, work, schema: taken.append(work) or rows)
    encoded(docs, tokenizer_file("piece_bpe_32k.model"))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(2500)), "text": ["a b"] * 2500})
    assert [b.num_rows for b in taken[0](iter([batch]))] == [1000, 1000, 500]
