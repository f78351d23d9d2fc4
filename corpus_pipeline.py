"""A training corpus from raw documents, stage by stage.

Documents without a recognisable language go, then exact copies, near copies and
documents that hold benchmark passages; what is left is packed into sequences. Every
stage writes its result, so a run that is stopped loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almoner.llm import decontaminate, exact, language, near, packing
from almoner.llm.queries import END_ID
from almoner.llm.tokens import vocabulary
from almoner.plans.workspace import new_run_dir, write_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognisable language; their source stands for the host."""
    return language.drop_unidentified(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, that of the smallest id."""
    return exact.drop_copies(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near.drop_near_copies(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten words in a row of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of training sequences, with their token ids."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), END_ID, with_ids=True)


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_content),
    ("benchmark passages", clean_of_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
