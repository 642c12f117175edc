"""Turns the documents table into packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as Parquet
and read again for the next one. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docscan.llm import exact, jaccard, packing, passages, toxicity
from docscan.llm.queries import read
from docscan.llm.windows import write_and_read


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity network, trained on the labels table, doesn't reject."""
    network = toxicity.train_on_labels(docs, read(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, network).where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact.find_copies(docs).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of the smallest id in each group of near copies. Documents without an id stay."""
    dropped = jaccard.link_documents(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those left without any word go, those without repeats stay as they are."""
    left = passages.remove_repeats(docs).where("n_removed < n_words or n_words = 0")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("other.n_chars"))
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": n_chars}
    return left.select(*(columns.get(c, F.col(f"other.`{c}`")).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1,024 tokens, with their token ids."""
    return packing.pack_documents(docs, size=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
