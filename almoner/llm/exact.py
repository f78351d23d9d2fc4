"""Exact duplicates by content hash.

Texts are grouped by a 128-bit hash together with their bytes, so that two texts
sharing a hash never share a group. Copies meet in the map-side aggregate: of a
text that makes up a third of the corpus, each task sends one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_hash(text: Column) -> Column:
    """128 bits of the text's UTF-8 bytes."""
    return F.unhex(F.md5(text))


def copy_groups(docs: DataFrame, keep: str = "smallest", key: str = "doc_id", text: str = "text",
                hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the ``keep`` ("smallest" or "largest") id among the documents
    with the same text. A NULL text counts as empty. A NULL id is kept only if its
    group has no other; rows repeating the kept id are all marked as kept. Other
    columns are ignored, and an empty table gives an empty result.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    texts = texts.withColumn("_hash", hashed(F.col("_text")))
    groups = (texts.groupBy("_hash", "_text")
              .agg(chosen("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select(F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size"))
    # Members find their group by digest, so no text takes part in the join.
    members = texts.select("doc_id", F.sha2("_text", 256).alias("text_sha256"))
    return members.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, keep: str = "smallest", key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row for each text, that of the ``keep`` id.

    All columns stay as they are, a kept NULL text included. Of rows that repeat
    the kept id, one stays. NULL ids give way to any other id.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    first = F.struct(F.col(key).isNull(), F.col(key)) if keep == "smallest" else F.struct(F.col(key))
    chosen = F.min_by if keep == "smallest" else F.max_by
    body = F.coalesce(F.col(text), F.lit(""))
    groups = docs.groupBy(content_hash(body).alias("_hash"), body.alias("_text")).agg(chosen(row, first).alias("_row"))
    return groups.select("_row.*")
