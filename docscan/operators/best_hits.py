"""The best hits of many searches at once, without scoring every match.

A term's postings are dealt into blocks by their weight in their document. How many postings each block
holds, and its greatest and least weight, tell before any posting is read what the best ``k`` hits of a search
score at least. A document can only get there when one of the search's terms weighs enough in it, so
the blocks that lie below are skipped. The documents left are scored for all searches at once, block after
block of documents, so that nothing stored or shuffled grows with searches times documents.

The hits, their scores and their order are those of ``search.top_hits`` over ``search.score_matches``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docscan.operators.scoring import distinct_searches, score_blocks
from docscan.operators.search import term_weight, top_hits
from docscan.session import store

BLOCKS_PER_OCTAVE = 4  # blocks between a weight and its double
SLACK = 2e-6  # scores are rounded to six places before they are ranked
BUCKET_POSTINGS = 5_000_000
BLOCK_COLUMNS = "term string, block int, n long, most double, least double"


def in_blocks(postings: DataFrame) -> DataFrame:
    """Postings (``term, doc_id, tf, doc_length``) with their ``impact``, the weight without the term's rarity, and ``block``."""
    weighed = postings.select("term", "doc_id", "tf", "doc_length", F.sqrt(F.col("tf") / F.col("doc_length")).alias("impact"))
    return weighed.withColumn("block", F.floor(-BLOCKS_PER_OCTAVE * F.log2("impact")).cast("int"))


def describe_blocks(blocked: DataFrame) -> DataFrame:
    """``BLOCK_COLUMNS``: a row for each block of each term, counted before anything is shuffled."""
    return blocked.groupBy("term", "block").agg(F.count("tf").alias("n"), F.max("impact").alias("most"), F.min("impact").alias("least"))


def needed_impacts(searches: DataFrame, blocks: DataFrame, n_docs: int, k: int) -> DataFrame:
    """``search, term, df, enough, floor`` for the terms of each search (``search, term``).

    A document whose terms all weigh less than ``enough`` isn't among the search's best ``k``, which
    score at least ``floor``.
    """
    heavier = Window.partitionBy("term").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    reached = blocks.withColumn("reached", F.sum("n").over(heavier))
    terms = reached.groupBy("term").agg(
        F.sum("n").alias("df"), F.max("most").alias("most"), F.coalesce(F.max(F.when(F.col("reached") >= k, F.col("least"))), F.lit(0.0)).alias("sure")
    )
    rarity = F.lit(1.0) + F.log(F.lit(float(n_docs)) / (F.col("df") + 1))
    rated = searches.join(terms, "term").withColumns({"sure": F.col("sure") * rarity, "greatest": F.col("most") * rarity})
    one = Window.partitionBy("search")
    # k documents score at least the best "sure" weight. If every term stayed below its share of that, so would their sum.
    share = (F.max("sure").over(one) - SLACK) / F.sum("greatest").over(one)
    return rated.select("search", "term", "df", (share * F.col("most")).alias("enough"), F.max("sure").over(one).alias("floor"))


def candidates(blocked: DataFrame, blocks: DataFrame, needed: DataFrame) -> DataFrame:
    """``search, doc_id``: the documents that can be among the best hits. Postings of blocks below are not looked at."""
    open_blocks = needed.join(blocks.select("term", "block", "most"), "term").where("most >= enough").select("search", "term", "block", "enough")
    found = blocked.select("term", "block", "doc_id", "impact").join(store(open_blocks, "open-blocks"), ["term", "block"])
    return found.where("impact >= enough").select("search", "doc_id").distinct()


def best_hits(blocked: DataFrame, blocks: DataFrame, qterms: DataFrame, n_docs: int, k: int = 10) -> DataFrame:
    """``query_id, doc_id, score, rank`` of the best ``k`` documents for each query (``query_id, term``)."""
    searches, asked = distinct_searches(qterms)
    terms = searches.select("search", F.explode("terms").alias("term"))
    blocks = store(blocks.join(terms.select("term").distinct(), "term", "left_semi"), "term-blocks")
    # What the least demanding search needs of each term: a document is listed once, not for each search.
    needed = store(needed_impacts(terms, blocks, n_docs, k), "needed-by-search")
    least = needed.groupBy("term", "df").agg(F.min("enough").alias("enough"))
    least = store(least.withColumn("search", F.lit(0)), "needed-impacts")
    wanted = store(candidates(blocked, blocks, least).select("doc_id"), "candidates")
    weights = blocked.join(wanted, "doc_id", "left_semi").join(least.select("term", "df"), "term").withColumn("w", term_weight(n_docs))
    # Blocks pass on only scores that can be among the best of all, so what they give doesn't grow with their number.
    floors = needed.groupBy("search").agg(F.max("floor").alias("floor"))
    found = score_blocks(weights, searches.join(floors, "search"), n_docs, k).select(F.col("search").alias("query_id"), "doc_id", "score")
    best = top_hits(found, k).withColumnRenamed("query_id", "search")
    return asked.join(best, "search").select("query_id", "doc_id", "score", "rank")


def write_index(postings: DataFrame, path: str, n_docs: int) -> None:
    """Stores postings in the new folder ``path``: in buckets of terms, as many as their number asks for, and in the order of their blocks."""
    blocked = in_blocks(postings)
    blocks = store(describe_blocks(blocked), "term-blocks")
    buckets = int(blocks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]) // BUCKET_POSTINGS + 1
    bucket = F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int")
    # Ranges spread a term found in every document over many tasks.
    order = ["bucket", "term", "block", "doc_id"]
    sorted_postings = blocked.withColumn("bucket", bucket).repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_postings.write.partitionBy("bucket").parquet(f"{path}/postings")
    blocks.repartitionByRange("term").sortWithinPartitions("term").write.parquet(f"{path}/blocks")
    postings.sparkSession.createDataFrame([(int(n_docs), buckets)], "n_docs long, buckets int").coalesce(1).write.parquet(f"{path}/stats")


def search_index(spark: SparkSession, path: str, qterms: DataFrame, k: int = 10) -> DataFrame:
    """:func:`best_hits` from a stored index. Only the buckets of the searched terms are read, and no text."""
    stats = spark.read.parquet(f"{path}/stats").first()
    qterms = store(qterms, "query-terms")
    buckets = [r.b for r in qterms.select(F.pmod(F.xxhash64("term"), F.lit(stats.buckets)).cast("int").alias("b")).distinct().collect()]
    blocked = spark.read.parquet(f"{path}/postings").where(F.col("bucket").isin(buckets)).drop("bucket")
    return best_hits(blocked, spark.read.schema(BLOCK_COLUMNS).parquet(f"{path}/blocks"), qterms, stats.n_docs, k)
