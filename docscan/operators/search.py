"""Full-text search as Spark jobs: term index, matching, TF-IDF scoring, top hits and totals.

A corpus is a DataFrame with one row per document: ``doc_id``, its ``tokens`` (lower-cased runs of
letters and digits, in order) and ``doc_length`` (token count). The score of a document for a query is

    sum over the query's distinct terms t present in it of  sqrt(tf) * (1 + ln(N / (df(t) + 1))) / sqrt(doc_length)

with ``N`` and ``df`` over the whole corpus, so scores never depend on how the data is partitioned.
Several terms in one query mean OR. Scores are rounded to 6 decimals before ranking.

Scale notes: a document is one row, so its terms are counted inside the row. Tokenising, counting and the
filter to query terms run without a shuffle; document frequencies are counted only for query terms. Query
terms are stored first, so that the planner broadcasts them only when their measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docscan.functions.text import tokens, tokens_of
from docscan.operators.scoring import distinct_searches, score_blocks
from docscan.session import store

# Record columns that are searched, in the order their tokens are concatenated.
RECORD_TEXT_COLUMNS = ("description", "medical_specialty", "sample_name", "transcription", "keywords")


def distinct_records(records: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per record id, where rows sharing an id are copies of one record.

    Repeated ids are found on the id column alone. Rows with a unique id then pass through where
    they are as long as the repeated ids are few enough to broadcast, and only the copies are
    shuffled (collapsed map-side first, so an id copied very many times costs one row per task).
    """
    repeated = store(records.groupBy(key).count().filter(F.col("count") > 1).select(key), "repeated-ids")
    once = records.join(repeated, key, "left_anti")
    return once.unionByName(records.join(repeated, key, "left_semi").dropDuplicates([key]))


def shuffled_distinct_records(records: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per record id by one shuffle of all rows on the id; the result stays partitioned
    by id, so a later per-record aggregation needs no further shuffle."""
    return records.dropDuplicates([key])


def corpus(docs: DataFrame, id_col, text_cols) -> DataFrame:
    """Documents → ``doc_id, tokens, doc_length``. ``id_col`` may be a column name or expression."""
    doc_id = F.col(id_col) if isinstance(id_col, str) else id_col
    toks = tokens_of(*text_cols)
    return docs.select(doc_id.alias("doc_id"), toks.alias("tokens")).withColumn(
        "doc_length", F.size("tokens").cast("long")
    )


def corpus_words(corpus_df: DataFrame) -> DataFrame:
    """``doc_id, doc_length, term``: one row per token."""
    # Wrapped once more, the tokens are computed once: Spark filters on the size of what it explodes.
    pinned = corpus_df.select("doc_id", "doc_length", F.explode(F.array("tokens")).alias("tokens"))
    return pinned.select("doc_id", "doc_length", F.explode("tokens").alias("term"))


def count_terms(words: DataFrame) -> DataFrame:
    """Postings without document frequency: ``term, doc_id, doc_length, tf``."""
    return words.groupBy("term", "doc_id", "doc_length").agg(F.count(F.lit(1)).alias("tf"))


def document_terms(corpus_df: DataFrame) -> DataFrame:
    """Postings (``term, doc_id, doc_length, tf``) of a corpus with one row per document, without a shuffle."""
    # Each step's array is exploded from an array of one, so that it is computed once for a row.
    ordered = corpus_df.where("doc_length > 0").select("doc_id", "doc_length", F.explode(F.array(F.array_sort("tokens"))).alias("t"))
    places = F.sequence(F.lit(0), F.size("t") - 1)
    starts = F.filter(places, lambda i: (i == 0) | (F.get("t", i) != F.get("t", i - 1)))
    runs = ordered.select("doc_id", "doc_length", "t", F.explode(F.array(starts)).alias("starts"))
    counted = F.transform("starts", lambda start, at: F.struct(F.get("t", start).alias("term"), (F.coalesce(F.get("starts", at + 1), F.size("t")) - start).cast("long").alias("tf")))
    return runs.select("doc_id", "doc_length", F.explode(counted).alias("p")).select("p.term", "doc_id", "doc_length", "p.tf")


def with_document_frequency(postings: DataFrame) -> DataFrame:
    """Adds ``df``: the number of documents holding each term.

    The per-term count is combined map-side, so a term found in every document costs one row per
    task before the shuffle; the join back is left to adaptive execution, which splits skewed terms.
    """
    df = postings.groupBy("term").agg(F.count("tf").alias("df"))
    return postings.join(df, "term")


def build_index(corpus_df: DataFrame) -> DataFrame:
    """The searchable term index: ``term, doc_id, tf, doc_length, df``."""
    return with_document_frequency(count_terms(corpus_words(corpus_df)))


def query_terms(queries: DataFrame, query_col: str = "query") -> DataFrame:
    """``query_id, term``: each query's distinct tokens. Null or blank queries have none."""
    return queries.select("query_id", F.explode(F.array_distinct(tokens(query_col))).alias("term"))


def matching_postings(corpus_df: DataFrame, qterms: DataFrame) -> DataFrame:
    """Postings (``term, doc_id, doc_length, tf``) restricted to terms some query asks for."""
    return document_terms(corpus_df).join(qterms.select("term"), "term", "left_semi")


def match_documents(corpus_df: DataFrame, qterms: DataFrame, n_docs: int) -> DataFrame:
    """``query_id, doc_id``: documents holding at least one term of each query."""
    qterms = store(qterms, "query-terms")
    searches, asked = distinct_searches(qterms)
    held = matching_postings(corpus_df, qterms).withColumn("w", F.lit(1.0))
    return asked.join(score_blocks(held, searches, n_docs), "search").select("query_id", "doc_id")


def term_weight(n_docs: int) -> F.Column:
    """TF-IDF weight of one term in one document (columns ``tf``, ``df``, ``doc_length``)."""
    idf = F.lit(1.0) + F.log(F.lit(float(n_docs)) / (F.col("df") + F.lit(1.0)))
    return F.sqrt(F.col("tf").cast("double")) * idf / F.sqrt(F.col("doc_length").cast("double"))


def score_matches(corpus_df: DataFrame, qterms: DataFrame, n_docs: int) -> DataFrame:
    """``query_id, doc_id, score`` for every matching document of every query.

    Per-term weights are added in term order, so the floating-point sum is the same whatever the
    partitioning.
    The matching postings feed both the document frequencies and the weights, so they are stored:
    their size is that of the matches, not of the corpus, which is tokenised once.
    """
    qterms = store(qterms, "query-terms")
    return score_postings(store(matching_postings(corpus_df, qterms), "matching-postings"), qterms, n_docs)


def weigh_postings(hits: DataFrame, n_docs: int) -> DataFrame:
    """``term, doc_id, w``: what each term adds to the score of each document."""
    df = hits.groupBy("term").agg(F.count("tf").alias("df"))
    return hits.join(df, "term").select("term", "doc_id", term_weight(n_docs).alias("w"))


def score_postings(hits: DataFrame, qterms: DataFrame, n_docs: int) -> DataFrame:
    """``query_id, doc_id, score`` from all postings (``term, doc_id, doc_length, tf``) of the queries' terms."""
    searches, asked = distinct_searches(qterms)
    return asked.join(score_blocks(weigh_postings(hits, n_docs), searches, n_docs), "search").select("query_id", "doc_id", "score")


def best_and_total(corpus_df: DataFrame, qterms: DataFrame, n_docs: int, k: int) -> DataFrame:
    """``query_id, doc_id, score, rank, total``: the ``k`` best documents per query, and how many match it."""
    qterms = store(qterms, "query-terms")
    searches, asked = distinct_searches(qterms)
    hits = store(matching_postings(corpus_df, qterms), "matching-postings")
    found = store(score_blocks(weigh_postings(hits, n_docs), searches, n_docs, k), "best-of-blocks")
    totals = found.groupBy("search").agg(F.sum("matched").alias("total"))
    best = top_hits(found.select(F.col("search").alias("query_id"), "doc_id", "score"), k).withColumnRenamed("query_id", "search")
    return asked.join(best.join(totals, "search"), "search").select("query_id", "doc_id", "score", "rank", "total")


def top_hits(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents per query, ties by smaller ``doc_id``; adds ``rank`` from 1.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per query on each task before the shuffle.
    """
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("doc_id"))
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def search_summary(scored: DataFrame, queries: DataFrame) -> DataFrame:
    """``query_id, total, max_score`` for every query; no hits gives total 0 and a null best score."""
    agg = scored.groupBy("query_id").agg(F.count(F.lit(1)).alias("total"), F.max("score").alias("max_score"))
    return (
        queries.select("query_id")
        .join(agg, "query_id", "left")
        .select("query_id", F.coalesce("total", F.lit(0)).cast("long").alias("total"), "max_score")
    )
