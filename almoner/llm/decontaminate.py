"""Benchmark passages in training documents.

Words are compared after lower-casing A-Z. A benchmark item's windows are its runs
of ten consecutive words (all its words if it has fewer). They form a broadcast hash
set, each filed under its rarest word. Every word of every document looks itself up
there, and where it is found, the window around it is compared word by word. A
benchmark with more windows than one broadcast should hold is searched for in blocks.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from almoner.plans.workspace import new_run_dir, write_table

WINDOW = 10
BLOCK = 1_000_000
"""Most benchmark windows in one broadcast (some 100 MB)."""

_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text: runs of 0-9, a-z and everything beyond ASCII."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), _SEPARATOR), "")


def benchmark_windows(items: DataFrame, window: int = WINDOW, key: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct windows: ``words, length, items`` (ids of the items that have it),
    ``anchor`` (the window's word that the benchmark uses least) and its ``place``."""
    split = items.select(F.col(key).cast("string").alias("item"), words(F.col(text)).alias("w"))
    split = split.filter(F.size("w") > 0).withColumn("length", F.least(F.size("w"), F.lit(window)))
    at = F.explode(F.sequence(F.lit(1), F.size("w") - F.col("length") + 1)).alias("at")
    runs = split.select("item", "w", "length", at).select("item", "length", F.slice("w", F.col("at"), F.col("length")).alias("words"))
    distinct = runs.groupBy("words", "length").agg(F.collect_set("item").alias("items"))
    used = split.select(F.explode("w").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.min(F.struct("n", -F.length("word"), "place", "word")).alias("rarest")
    return (distinct.select("*", F.posexplode("words").alias("place", "word")).join(used, "word")
            .groupBy("words", "length", "items").agg(rarest)
            .select("words", "length", "items", F.col("rarest.word").alias("anchor"), F.col("rarest.place").alias("place")))


def find_hits(docs: DataFrame, windows: DataFrame, key: str = "doc_id", text: str = "text",
              block: int = BLOCK) -> DataFrame:
    """One row per occurrence of a benchmark window: ``doc_id, text_hash, at, length,
    items``, where ``at`` counts words from 0."""
    blocks = max(1, -(-windows.count() // block))
    split = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_hash"), words(F.col(text)).alias("w"))
    # The outer form keeps Spark from splitting texts once more to filter out empty ones.
    each = split.select("*", F.posexplode_outer("w").alias("i", "word"))
    at = F.col("i") - F.col("place")
    same = (each["word"] == F.col("anchor")) & F.when(at >= 0, F.slice("w", at + 1, F.col("length")) == F.col("words"))
    hits = [each.join(F.broadcast(windows.filter(F.pmod(F.xxhash64("anchor", "words"), F.lit(blocks)) == b) if blocks > 1 else windows), same)
            .select("doc_id", "text_hash", at.alias("at"), "length", "items") for b in range(blocks)]
    return reduce(DataFrame.unionByName, hits)


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, key: str = "doc_id",
                  text: str = "text", item_key: str = "item_id", block: int = BLOCK) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit`` (words inside any occurrence
    of a window), ``n_items, items`` (sorted ids of items with an occurring window) and
    ``contaminated``.

    A NULL or empty text has no words and is never hit, nor is anything hit by an
    item without words. Rows that repeat an id are judged each by its own text.
    """
    spark = docs.sparkSession
    windows = write_table(benchmark_windows(items, window, item_key), f"{new_run_dir(spark, 'benchmark')}/windows")
    hits = write_table(find_hits(docs, windows, key, text, block), f"{new_run_dir(spark, 'benchmark')}/hits")
    row = ["doc_id", "text_hash"]
    # Hits in order of their place: each adds the words behind the furthest end so far.
    spots = hits.groupBy(*row, "at").agg(F.max("length").alias("length"))
    end = F.col("at") + F.col("length")
    before = F.max(end).over(Window.partitionBy(*row).orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    covered = (spots.select(*row, (end - F.greatest("at", F.least(F.coalesce(before, F.lit(0)), end))).alias("new"))
               .groupBy(*row).agg(F.sum("new").alias("n_hit")))
    named = (hits.select(*row, "items").distinct().select(*row, F.explode("items").alias("item")).distinct()
             .groupBy(*row).agg(F.array_sort(F.collect_list("item")).alias("items")))
    # Items without an id hit a document, too, but name nothing.
    found = covered.join(named, [covered[c].eqNullSafe(named[c]) for c in row], "left").select(
        *[covered[c].alias(f"_{c}") for c in row], "n_hit", "items")
    every = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                        F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), _SEPARATOR), "")).cast("bigint").alias("n_words"))
    joined = every.join(found, [every[c].eqNullSafe(found[f"_{c}"]) for c in row], "left")
    items_hit = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return joined.select("doc_id", "text_hash", "n_words", n_hit.alias("n_hit"), F.size(items_hit).cast("bigint").alias("n_items"),
                         items_hit.alias("items"), (n_hit > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, key: str = "doc_id",
                      text: str = "text", item_key: str = "item_id", block: int = BLOCK) -> DataFrame:
    """The documents without any occurrence of a benchmark window, all columns as they are."""
    spark = docs.sparkSession
    windows = write_table(benchmark_windows(items, window, item_key), f"{new_run_dir(spark, 'benchmark')}/windows")
    hit = write_table(find_hits(docs, windows, key, text, block).select("doc_id", "text_hash").distinct(),
                      f"{new_run_dir(spark, 'benchmark')}/documents")
    return docs.join(hit, docs[key].eqNullSafe(hit["doc_id"]) & (F.xxhash64(docs[text]) == hit["text_hash"]), "left_anti")


def cut_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, key: str = "doc_id",
                 text: str = "text", item_key: str = "item_id", block: int = BLOCK) -> DataFrame:
    """All documents with the words inside benchmark windows, and what follows each up to
    the next word, cut from ``text``. Other documents and columns stay as they are."""
    spark = docs.sparkSession
    windows = write_table(benchmark_windows(items, window, item_key), f"{new_run_dir(spark, 'benchmark')}/windows")
    hits = write_table(find_hits(docs, windows, key, text, block), f"{new_run_dir(spark, 'benchmark')}/hits")
    spots = (hits.select("doc_id", "text_hash", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("at"))
             .groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("_cut")))
    found = docs.join(spots, docs[key].eqNullSafe(spots["doc_id"]) & (F.xxhash64(docs[text]) == spots["text_hash"]), "left")
    body = docs[text]
    # Each word with what follows it, split before every word that does not start the text.
    other = _SEPARATOR[:-1]
    lead = F.regexp_extract(body, f"^{other}*", 0)
    parts = F.split(F.substring(body, F.length(lead) + 1, F.length(body)), f"(?<={other})(?!{other})(?!$)")
    kept = F.filter(parts, lambda _, i: ~F.array_contains("_cut", i))
    left = F.when(F.col("_cut").isNull(), body).otherwise(F.concat(lead, F.array_join(kept, "")))
    return found.select(*[left.alias(c) if c == text else docs[c] for c in docs.columns])
