"""The corpus operators over a folder of tables, as functions of (spark, folder).

Each reads its whole table and returns one row per document (or histogram length,
piece, candidate), with digests in place of long outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm import decontaminate, exact, language, lengths, middle, near, packed_ids, packing, personal, pieces
from almoner.llm.tokens import vocabulary
from almoner.plans.workspace import new_run_dir

END_ID = 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_length_limits(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit keeps and cuts of the corpus."""
    histogram = lengths.length_histogram(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))
    return lengths.context_limits(histogram)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page from its text, markup and address."""
    html = F.col("html")
    rows = _table(spark, folder, "pages").select(
        F.col("page_id").alias("id"), language.visible_text(html).alias("text"), language.declared_language(html).alias("declared"),
        language.host_of(F.col("url")).alias("host"))
    return language.identify(rows).drop("text_hash").withColumnRenamed("id", "page_id")


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus written as bit-packed ids and read back: place, length and checksum per document."""
    path = f"{new_run_dir(spark, 'token_ids')}/ids"
    packed_ids.write_ids(_table(spark, folder, "documents"), path, vocabulary("word_bpe_49k.json"), END_ID)
    return packed_ids.read_checksums(spark, path)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, the one of the largest id."""
    return exact.copy_groups(_table(spark, folder, "documents"), keep="largest")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and in which items."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), END_ID)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near.near_groups(_table(spark, folder, "documents"), words=4, percent=85)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in each document; ``base_sha256`` covers the
    addresses and numbers, ``spans`` also web addresses and accounts."""
    found = personal.personal_spans(_table(spark, folder, "documents"))
    base = ["email", "ip", "card", "phone"]
    spans = F.transform(F.arrays_zip("kinds", "starts", "ends"), lambda s: F.concat_ws(":", s["kinds"], s["starts"], s["ends"]))
    counts = [(F.size("kinds") - F.size(F.array_remove("kinds", kind))).cast("bigint").alias(f"n_{kind}") for kind in base]
    first = F.filter(spans, lambda s: F.split_part(s, F.lit(":"), F.lit(1)).isin(base))
    return found.select("doc_id", *counts, F.sha2(F.array_join(first, ","), 256).alias("base_sha256"), F.array_join(spans, ",").alias("spans"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text that the ids give back."""
    found = pieces.encode_pieces(_table(spark, folder, "documents"), pieces.model_file("piece_bpe_32k.model"), decode=True)
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def filled_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for learning to fill in a middle, and restored again."""
    found = middle.fill_in_middle(_table(spark, folder, "documents"))
    prefix, inside = middle.part_lengths(F.col("output"), F.col("form"))
    return found.select("doc_id", F.col("n_units").alias("n"), "form", prefix.alias("prefix_chars"), inside.alias("middle_chars"),
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
