"""One job per operator over the stored tables, with production parameters.

Each function takes (spark, tables folder) and returns the operator's whole result.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import exact_dedup, mixing, packing, piece_codec, pseudonyms, quality, repeated_bytes, repeated_words, token_counts, warc
from daybook.llm import near_duplicates as similarity
from daybook.session import use_utc
from daybook.sources.tables import read_table


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies of another when white space is ignored."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document and whether it is worth keeping."""
    return quality.quality_verdicts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The order in which training reads the documents: small sources lifted, each within a block of its weight."""
    slots = mixing.with_slots(read_table(spark, root, "documents"))
    return slots.select("row.doc_id", "row.source", "block", "slot").orderBy("slot", F.xxhash64("doc_id"))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents with personal data replaced, under the key in the environment variable PSEUDONYM_KEY.

    Without it every run draws a key of its own, so pseudonyms are linked within a run only.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymised(docs, os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16))


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens each document has, and which exceed a context of 2,048."""
    return token_counts.token_counts(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    return piece_codec.round_trip_digests(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    return warc.archived(read_table(spark, root, "pages"))


def repeated_words_removed(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the passages of 50 words that an earlier one has."""
    done = repeated_words.without_repeated_words(read_table(spark, root, "documents"))
    return done.select("doc_id", F.col("n").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the strings of 200 bytes that stand elsewhere too."""
    done = repeated_bytes.without_repeated_bytes(read_table(spark, root, "documents"))
    return done.select("doc_id", F.col("n").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by nearly equal texts."""
    return similarity.near_duplicates(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of a document lies in sequences of 4,096 tokens, with a checksum of its ids."""
    pieces = packing.packed_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
