"""Exact duplicates by content-defined chunk recipes.

A text is normalised (white space deleted) and cut where its own content says
so, at sentence ends, so that equal passages give equal chunks wherever they
stand. Each chunk gets a 64-bit identifier, which is verified: if one
identifier stands for two different chunks (told apart by SHA-256), the run
uses the SHA-256 digests as identifiers instead. A document's recipe is the
ordered list of its identifiers, and two texts are equal when their recipes
are. Only recipes are shuffled, about 1 % of the text; the documents are read
once and never move.

Defined results: a null text counts as empty, and all empty texts are equal.
Rows that repeat a document whole are copies like any other, and one of them
stays. A row with a null id loses against rows with an id. An empty table gives
an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.session import staged

WHITE_SPACE = r"[ \t-\r]+"
#: 256 to 2,048 characters up to a sentence end, or 2,048 where none comes.
CHUNK = r"(?s).{256,2048}?[.!?。]|.{1,2048}"


def chunk_recipes(docs: DataFrame, identifier: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row for each of row_id, doc_id and text: also n_points, text_sha256, chunks (identifier and digest each, in order)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (
        docs.select("row_id", "doc_id", F.length(text).alias("n_points"), F.regexp_replace(text, WHITE_SPACE, "").alias("plain"))
        .select(
            "row_id",
            "doc_id",
            "n_points",
            F.sha2("plain", 256).alias("text_sha256"),
            F.transform(
                F.regexp_extract_all("plain", F.lit(CHUNK), F.lit(0)),
                lambda c: F.struct(identifier(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")),
            ).alias("chunks"),
        )
    )


def clashing_identifiers(recipes: DataFrame) -> DataFrame:
    """Identifiers that stand for more than one chunk."""
    distinct = recipes.select(F.explode("chunks").alias("c")).select("c.id", "c.digest").distinct()
    return distinct.groupBy("id").count().where("count > 1").select("id")


def exact_duplicates(docs: DataFrame, identifier: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Group equal texts and choose the row that stays.

    ``docs`` needs doc_id and text. Of equal texts the row with the most code
    points stays, then the one with the smallest doc_id. Returns one row per
    input row: doc_id, keep_id, group_size, kept, text_sha256.
    """
    return grouped(docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text"), identifier).drop("row_id")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with its own columns."""
    numbered = staged(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")), "numbered")
    dropped = grouped(numbered.select("row_id", "row.doc_id", "row.text"), F.xxhash64).where("not kept").select("row_id")
    return numbered.join(staged(dropped, "dropped"), "row_id", "left_anti").select("row.*")


def grouped(docs: DataFrame, identifier: Callable[[Column], Column]) -> DataFrame:
    """The columns of ``exact_duplicates`` and row_id."""
    recipes = staged(chunk_recipes(docs, identifier), "recipes")
    verified = clashing_identifiers(recipes).isEmpty()
    rows = recipes.select(
        "row_id", "doc_id", "n_points", "text_sha256", F.col("chunks.id" if verified else "chunks.digest").alias("recipe")
    )
    groups = rows.groupBy("recipe").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.max_by(F.struct("doc_id", "row_id"), F.struct("n_points", -F.col("doc_id"), -F.col("row_id"))).alias("keep"),
    )
    # Written first, so that the join below can split a text that a third of all rows share.
    groups = staged(groups.where("group_size > 1"), "copies").withColumnRenamed("recipe", "shared")
    return rows.join(groups, F.col("recipe") == F.col("shared"), "left").select(
        "row_id",
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("keep").isNull() | (F.col("keep.row_id") == F.col("row_id"))).alias("kept"),
        "text_sha256",
    )
