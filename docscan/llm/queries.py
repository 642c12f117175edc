"""Jobs that run the operators over whole tables, with the settings meant for production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docscan.llm import best_fit, exact, jaccard, lexicon, packing, passages, token_counts, toxicity, url_rules, vectors


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token count of each document, and whether it exceeds a context of 1,024 tokens."""
    counts = token_counts.count_tokens(read(spark, tables_dir, "documents"), budget=1024)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"), "budget_chars")


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    decoded = lexicon.decode_ids(lexicon.encode_texts(read(spark, tables_dir, "documents")))
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1,024 tokens."""
    pieces = packing.pack_documents(read(spark, tables_dir, "documents"), size=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whole_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document stands in as few training sequences of 4,096 tokens as possible, cut only when longer."""
    pieces = best_fit.cut_documents(read(spark, tables_dir, "documents"), size=4096)
    digests = pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    return best_fit.pack_pieces(digests, size=4096)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rule decides about each crawled page, and how."""
    return url_rules.judge_urls(read(spark, tables_dir, "pages"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in an earlier one, in passages of 13 words or more, and what is left."""
    left = passages.remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"), size=13)
    words = F.trim(exact.normalise(F.col("text")))  # the words that stay, with one space between
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to: five-word shingles, a similarity of 0.8 or more."""
    return jaccard.link_documents(read(spark, tables_dir, "documents"), size=5, percent=80)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of those with equal texts."""
    found = exact.find_copies(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, by a network trained on the labelled ones that aren't held out."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity.train_on_labels(docs, read(spark, tables_dir, "labels")))
    return scored.select(
        "row.doc_id", toxicity.is_held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each vector belongs to, within its label."""
    return vectors.link_vectors(read(spark, tables_dir, "embeddings"), least=0.93)
