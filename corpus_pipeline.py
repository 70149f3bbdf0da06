"""From raw documents to token ids: filter, deduplicate, mix, encode.

Every stage takes (spark, documents, tables folder) and works on all that the
one before it kept. ``run`` writes each result as Parquet before the next stage
reads it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import exact_dedup, mixing, near_duplicates, piece_codec, quality
from daybook.llm.jobs import tokenizer_file
from daybook.session import staged
from daybook.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.passing_documents(docs, read_table(spark, root, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.distinct_documents(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group linked by nearly equal texts."""
    return near_duplicates.one_of_each_group(docs)


def in_target_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give the documents their block and slot in a mix where every source keeps to its weight, and order them by slot."""
    return mixing.with_slots(docs).orderBy("slot", F.xxhash64("row.doc_id")).select("row.*", "block", "slot")


def as_piece_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace the texts by their piece ids.

    Files are not read back in the order of their rows, so block and slot stay
    with the ids: sorted by slot, they are in the order of the mix.
    """
    encoded = piece_codec.encoded(docs.select("doc_id", "source", "block", "slot", "text"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "source", "block", "slot", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", good_quality),
    ("exact dedup", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("source mix", in_target_mix),
    ("piece ids", as_piece_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
