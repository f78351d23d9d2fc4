"""Exact histogram of encoded document lengths, and what it answers.

The corpus is encoded once; everything about any context limit (how much text fits,
how much is cut, which length a quantile has) then comes from sums over the
histogram, whose size is the number of distinct lengths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.llm.tokens import encoded


def length_histogram(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``n_tokens, documents``: how many documents have each encoded length.
    NULL and empty texts have length 0; an empty table has no rows."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids in encoded(batches, definition):
            lengths, n = np.unique([len(x) // 4 for x in ids], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64()), pa.array(n, pa.int64())], ["n_tokens", "documents"])

    parts = docs.select(F.col(text).alias("text")).mapInArrow(count, "n_tokens bigint, documents bigint")
    return parts.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For each length of the histogram, taken as a context limit:

    ``documents`` of just that length, ``documents_within`` and ``tokens_within`` of
    those that fit, ``documents_over`` of the longer ones, ``tokens_kept`` and
    ``tokens_cut`` if all are truncated to the limit, and ``quantile``, the share of
    documents that fit. Sums run over distinct lengths, not over documents.
    """
    up_to = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    over = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.col("n_tokens") * F.col("documents")
    sums = histogram.select(
        "n_tokens", "documents", F.sum("documents").over(up_to).alias("documents_within"), F.sum(tokens).over(up_to).alias("tokens_within"),
        F.coalesce(F.sum("documents").over(over), F.lit(0)).alias("documents_over"),
        F.coalesce(F.sum(tokens).over(over), F.lit(0)).alias("_longer"))
    beyond = F.col("n_tokens") * F.col("documents_over")
    return sums.select("n_tokens", "documents", "documents_within", "tokens_within", "documents_over",
                       (F.col("tokens_within") + beyond).alias("tokens_kept"), (F.col("_longer") - beyond).alias("tokens_cut"),
                       (F.col("documents_within") / (F.col("documents_within") + F.col("documents_over"))).alias("quantile"))


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``context_limit, documents_over, tokens_kept, tokens_cut`` for any limits, whether
    or not a document has just that length."""
    asked = F.explode(F.array(*[F.lit(x).cast("bigint") for x in limits])).alias("context_limit")
    kept = F.least("n_tokens", "context_limit") * F.col("documents")
    return histogram.select("*", asked).groupBy("context_limit").agg(
        F.sum(F.when(F.col("n_tokens") > F.col("context_limit"), F.col("documents")).otherwise(0)).alias("documents_over"),
        F.sum(kept).alias("tokens_kept"), F.sum(F.col("n_tokens") * F.col("documents") - kept).alias("tokens_cut"))


def length_quantiles(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """``share, n_tokens``: the smallest length that at least ``share`` of the documents do not exceed."""
    asked = F.explode(F.array(*[F.lit(float(x)) for x in shares])).alias("share")
    return (context_limits(histogram).select("n_tokens", "quantile", asked).filter(F.col("quantile") >= F.col("share"))
            .groupBy("share").agg(F.min("n_tokens").alias("n_tokens")))
