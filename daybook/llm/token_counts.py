"""Token counts by a two-tier lookup of word lengths.

Tokenizers that drop white space treat each word alone, so a text's token count
is the sum over its words. The first tier is a broadcast table with the token
counts of the words in the tokenizer's own vocabulary; the second is a cache in
each Python worker, filled with the tokenizer's own answers for the other words.
Words are never shuffled: each task counts where it reads. Other tokenizers get
every text whole, which is slower.

Both tiers only save time, and their bounds don't change results. Defined results:
null and empty texts have no tokens. Special tokens written in a text count as
the tokenizer's default has it. Repeated rows are counted each, and an empty
table gives an empty result.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import ship_library

LONGEST_KEPT = 40  # bytes; with the number of words it bounds both tiers
CACHED_WORDS = 1_000_000

#: Normalizers that change no character because of another word, by type.
WITHIN_WORDS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}
ONE_SPACE = {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}

#: The table that a Python worker keeps from task to task, by job.
_lengths: dict[str, WordLengths] = {}


def treats_words_alone(tokenizer) -> bool:
    """Whether a text has the tokens of its words, white space having none, by the parts of the tokenizer."""
    parts = json.loads(tokenizer.to_str())
    normalizer, splitter = parts["normalizer"] or {"normalizers": []}, parts["pre_tokenizer"] or {}
    first = splitter.get("pretokenizers", [splitter])[0]
    if first.get("type") == "Split":
        splits = first["behavior"] == "Removed" and first["invert"]
    else:
        splits = first.get("type") in {"Whitespace", "WhitespaceSplit", "BertPreTokenizer"}
    probe = "".join(f"a{s}1{s}.{s}{s}'s{s}" for s in " \t\n\v\f\r")
    return (
        splits
        and sum(len(piece) for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(probe)) == len("".join(probe.split()))
        and all(n["type"] in WITHIN_WORDS or n == ONE_SPACE for n in normalizer.get("normalizers", [normalizer]))
        and not any(re.search(r"\s", t["content"]) for t in parts["added_tokens"])
    )


class WordLengths(dict[bytes, int]):
    """Token counts by word: the known words, and as a cache the words met since."""

    def __init__(self, path: str, known: dict[bytes, int]):
        from tokenizers import Tokenizer

        super().__init__(known)
        self.known = known
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = treats_words_alone(self.tokenizer)

    def count(self, text: bytes) -> int:
        """Number of tokens of a text."""
        return sum(map(self.__getitem__, text.split() if self.by_word else [text]))

    def __missing__(self, word: bytes) -> int:
        n = len(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False))
        if len(word) <= LONGEST_KEPT:
            if len(self) > CACHED_WORDS:
                self.clear()
                self.update(self.known)
            self[word] = n
        return n


def texts_of(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The texts as UTF-8, null ones empty."""
    for x in batch.column("text").cast(pa.binary()):
        yield x.as_py() or b""


def vocabulary_words(tokenizer) -> set[bytes]:
    """The words that a tokenizer's vocabulary spells out, without its mark for the end of a word."""
    from tokenizers.decoders import ByteLevel

    parts = json.loads(tokenizer.to_str())
    end = parts["model"].get("end_of_word_suffix") or ""
    pieces = [p.removesuffix(end) for p in tokenizer.get_vocab(with_added_tokens=False) if p.endswith(end)]
    if "ByteLevel" in json.dumps(parts["pre_tokenizer"]):
        pieces = [ByteLevel().decode([p]) for p in pieces]
    words = (p.encode() for p in pieces)
    return {w for w in words if w.split() == [w] and len(w) <= LONGEST_KEPT}


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every document.

    ``tokenizer`` is the path of a tokenizers file on every worker.
    """
    spark = docs.sparkSession
    ship_library(spark)
    lengths = WordLengths(tokenizer, {})
    known = {w: lengths[w] for w in vocabulary_words(lengths.tokenizer)} if lengths.by_word else {}
    key = uuid.uuid4().hex
    shared = spark.sparkContext.broadcast(known)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _lengths:
            _lengths.clear()
            _lengths[key] = WordLengths(tokenizer, shared.value)
        count = _lengths[key].count
        for batch in batches:
            sizes, tokens = [], []
            for text in texts_of(batch):
                sizes.append(len(text))
                tokens.append(count(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
